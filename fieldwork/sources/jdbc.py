"""Relational sources: partitioned JDBC reads and table-to-files extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              num_partitions: int = 1, push_down_predicate: bool = True) -> DataFrame:
    """Read a database table, split into ``num_partitions`` range queries on ``partition_column``.

    A numeric ``partition_column`` with bounds lets every task run its own
    query, so the read is parallel instead of one connection pulling the whole
    table.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**properties)
    reader = reader.option("pushDownPredicate", str(push_down_predicate).lower())
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", num_partitions))
    return reader.load()


def import_table(spark: SparkSession, url: str, table: str, properties: dict[str, str], target_dir: str,
                 **partitioning) -> DataFrame:
    """Copy a database table to header-less comma-separated files, then return them parsed back."""
    from fieldwork.sinks.files import read_back_csv, write_csv

    df = read_jdbc(spark, url, table, properties, **partitioning)
    write_csv(df, target_dir)
    return read_back_csv(spark, target_dir, df.columns)
