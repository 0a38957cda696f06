"""Column profiles of the raw inputs, for data-quality checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldwork.schemas import TABLE_SCHEMAS
from fieldwork.sources import read_table


def _leaf_columns(schema: T.StructType, prefix: str = "") -> list[str]:
    """Names of all columns, with the fields inside a struct in its place ('cop.area')."""
    names = []
    for field in schema.fields:
        inside = isinstance(field.dataType, T.StructType)
        names += _leaf_columns(field.dataType, f"{prefix}{field.name}.") if inside else [prefix + field.name]
    return names


def profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, blank texts and exact distinct values of every column of ``tables``.

    All columns are counted together: first per value, which is combined before the shuffle, then per column. No
    column's values gather in one task. Empty tables have their rows too, with counts of 0.
    """
    columns = {name: _leaf_columns(df.schema) for name, df in tables.items()}
    values = reduce(DataFrame.unionByName, [
        df.select(*[F.col(c).cast("string").alias(c) for c in columns[name]])
        .unpivot([], [f"`{c}`" for c in columns[name]], "column_name", "value").withColumn("table_name", F.lit(name))
        for name, df in tables.items()])
    per_value = values.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    counted = per_value.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("n_null"),
        F.sum(F.when(F.trim("value") == "", F.col("n"))).alias("n_blank"), F.count("value").alias("n_distinct"))
    spark = next(iter(tables.values())).sparkSession
    listed = spark.createDataFrame([(t, c) for t, cs in columns.items() for c in cs], "table_name string, column_name string")
    return listed.join(counted, ["table_name", "column_name"], "left").na.fill(0)


def inputs_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile every column of all raw inputs."""
    return profile({name: read_table(spark, base_dir, name) for name in TABLE_SCHEMAS})


#: The same in DuckDB's SQL, for comparison.
PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{table}', '{column}', count(*), count(*) - count({column}),
    count(*) FILTER (trim({column}::VARCHAR, ' ') = ''), count(DISTINCT {column}) FROM {table}"""
    for table, schema in TABLE_SCHEMAS.items() for column in _leaf_columns(schema))
