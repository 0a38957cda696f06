"""Stored input tables, one Parquet file or folder per dataset below a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldwork.schemas import TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read dataset ``name`` stored as Parquet below ``base_dir``.

    Known datasets are read with their declared schema, so a file that lacks a
    column fails at once instead of producing NULLs, and the scan stays
    prunable: later ``select``/``filter`` calls reach the Parquet reader as
    ``ReadSchema`` and ``PushedFilters``.
    """
    path = table_path(base_dir, name)
    schema = TABLE_SCHEMAS.get(name)
    df = spark.read.parquet(path)
    if schema is None:
        return df
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{path} lacks columns {missing}")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
