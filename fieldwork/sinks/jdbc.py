"""Relational sinks: create-and-fill or append, with declared column types."""

from __future__ import annotations

from pyspark.sql import DataFrame


def text_column_types(columns: list[str], width: int = 100) -> str:
    """A ``createTableColumnTypes`` value declaring every column as VARCHAR(width)."""
    return ", ".join(f"{c} VARCHAR({width})" for c in columns)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str], mode: str = "errorifexists",
               column_types: str | None = None, batch_size: int = 10000) -> None:
    """Write ``df`` to a database table; each task inserts its partition in batches.

    ``mode="errorifexists"`` creates the table and fails if it exists (nothing
    is changed); ``mode="append"`` adds rows, so a rerun doubles them.
    ``column_types`` declares the column types used when the table is created.
    """
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).options(**properties)
    writer = writer.option("batchsize", batch_size)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.mode(mode).save()
