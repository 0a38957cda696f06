"""Catalog sinks: managed tables, position-matched inserts and cached views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def save_table(df: DataFrame, table: str) -> None:
    """Replace catalog table ``db.table`` (schema included), creating the database if needed."""
    if "." in table:
        db = table.split(".", 1)[0]
        df.sparkSession.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
    df.write.mode("overwrite").saveAsTable(table)


def insert_by_position(df: DataFrame, table: str) -> None:
    """Append ``df`` to an existing table, matching columns by position, not name."""
    df.write.insertInto(table)


def cache_table(spark: SparkSession, df: DataFrame, view: str) -> DataFrame:
    """Register ``df`` as view ``view`` and keep it in memory for the queries that follow."""
    df.createOrReplaceTempView(view)
    spark.catalog.cacheTable(view)
    return spark.table(view)


def external_csv_table(spark: SparkSession, table: str, columns: list[str], location: str, sep: str = ",", **options: str) -> None:
    """Declare a table of text columns over existing delimited files; dropping it keeps the files.

    ``options`` are further options of the CSV reader, to match how the files were written.
    """
    cols = ", ".join(f"`{c}` STRING" for c in columns)
    further = "".join(f", {name} '{value}'" for name, value in options.items())
    spark.sql(
        f"CREATE TABLE {table} ({cols}) USING csv OPTIONS (sep '{sep}', header 'false', "
        f"nullValue '\\u0001', emptyValue ''{further}) LOCATION '{location}'"
    )


def managed_text_table(spark: SparkSession, table: str, schema_ddl: str, sep: str = ",") -> None:
    """Declare an empty managed table stored as delimited text."""
    spark.sql(f"CREATE TABLE {table} ({schema_ddl}) USING csv OPTIONS (sep '{sep}')")
