"""Delimited text: splitting lines into fields, binding fields to names, header handling.

Raw record files here are split on a plain separator (``::``, ``,`` or ``;``)
with no quoting, so they are read as text lines and split with a column
expression rather than with the CSV reader, which would merge fields after a
stray quote and keep repeated header lines. Every step stays a JVM expression,
so scans remain splittable and whole-stage code generation covers the parse.
"""

from __future__ import annotations

import re
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldwork.sources.text import read_lines


def split_fields(line: Column | str, sep: str) -> Column:
    """Split a line on a literal separator, keeping empty fields, trailing ones included."""
    return F.split(F.col(line) if isinstance(line, str) else line, re.escape(sep), -1)


def _strict_value(field: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return field
    return field.try_cast(dtype)


def read_delimited(
    spark: SparkSession,
    path: str,
    sep: str,
    schema: T.StructType,
    on_bad: str = "fail",
) -> DataFrame:
    """Read ``sep``-separated lines and bind the fields to ``schema`` by position.

    Fields after the last schema column are ignored. A line with too few fields,
    or a numeric field that does not parse, is bad: ``on_bad="fail"`` stops the
    job naming the line, ``on_bad="drop"`` leaves the line out. The check sits
    in a filter over all fields, so the rows returned never depend on which
    columns a later step selects.
    """
    if on_bad not in ("fail", "drop"):
        raise ValueError("on_bad must be 'fail' or 'drop'")
    parts = read_lines(spark, path).select("line", split_fields("line", sep).alias("_f"))
    n = len(schema.fields)
    values = [
        _strict_value(F.get(F.col("_f"), i), f.dataType).alias(f.name)
        for i, f in enumerate(schema.fields)
    ]
    checks = [F.size("_f") >= n] + [
        F.get(F.col("_f"), i).isNull() | F.get(F.col("_f"), i).try_cast(f.dataType).isNotNull()
        for i, f in enumerate(schema.fields)
        if not isinstance(f.dataType, T.StringType)
    ]
    ok = reduce(lambda a, b: a & b, checks)
    if on_bad == "fail":
        guard = F.when(ok, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("malformed record: "), F.col("line")))
        )
    else:
        guard = ok
    return parts.where(guard).select(*values)


def bind_by_position(df: DataFrame, names: list[str]) -> DataFrame:
    """Rename the leading columns of ``df`` to ``names`` in order; further columns are dropped."""
    if len(df.columns) < len(names):
        raise ValueError(f"expected at least {len(names)} fields, found {len(df.columns)}")
    return df.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(df.columns, names)])


def bind_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Require every column of ``schema`` by name (case-insensitive), cast it, keep any others."""
    by_lower = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in by_lower]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    wanted = {f.name.lower() for f in schema.fields}
    bound = [F.col(f"`{by_lower[f.name.lower()]}`").cast(f.dataType).alias(f.name) for f in schema.fields]
    rest = [F.col(f"`{c}`") for c in df.columns if c.lower() not in wanted]
    return df.select(*bound, *rest)


def is_header_row(names: list[str]) -> Column:
    """True for a row whose every named field holds its own column name."""
    return reduce(lambda a, b: a & b, [F.col(f"`{n}`").eqNullSafe(F.lit(n)) for n in names])


def drop_header_rows(df: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Remove header lines that were read as data: rows whose fields equal the column names."""
    return df.where(~is_header_row(names or df.columns))


def first_line(spark: SparkSession, lines: DataFrame) -> str | None:
    """The first line of the first input file, in file-name order (one row to the driver)."""
    files = sorted(lines.inputFiles())
    if not files:
        return None
    # One file read on its own: its first partition is its first block, and a
    # limit takes rows from the first partition first.
    row = spark.read.text(files[0]).limit(1).collect()
    return row[0][0] if row else None


def drop_first_line_copies(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Remove every line equal to the input's first line (the header), wherever it occurs."""
    header = first_line(spark, lines)
    if header is None:
        return lines
    return lines.where(F.col("line") != F.lit(header))


def read_csv(
    spark: SparkSession,
    path: str,
    header: bool = True,
    sep: str = ",",
    encoding: str = "UTF-8",
    schema: T.StructType | None = None,
    enforce_header: bool = False,
) -> DataFrame:
    """Quote-aware CSV, every column as text unless ``schema`` says otherwise.

    With ``enforce_header`` and a schema, a file whose header names differ from
    the schema's is rejected by the scan itself.
    """
    reader = spark.read.option("header", header).option("sep", sep).option("encoding", encoding)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", not enforce_header)
    else:
        reader = reader.option("inferSchema", False)
    return reader.csv(path)


def exact_csv_reader(spark: SparkSession, multi_line: bool = True) -> DataFrameReader:
    """Reads CSV values as they were written: spaces kept, ``""`` inside quotes a quote, a field of nothing at all NULL, ``""`` the empty text.

    With ``multi_line``, values in quotes may hold line breaks; each file is then read by one task.
    """
    # The parser puts the NULL mark where a field has nothing, so it must be a text that no file holds.
    return spark.read.options(inferSchema=False, multiLine=multi_line, escape='"', ignoreLeadingWhiteSpace=False,
                              ignoreTrailingWhiteSpace=False, nullValue=uuid.uuid4().hex, emptyValue="")


def read_json(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """JSON Lines. Pass a narrow ``schema`` to skip the inference pass and prune nested fields."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def drop_header_rows_narrow(df: DataFrame, names: list[str], needed: list[str]) -> DataFrame:
    """The ``needed`` columns of ``df`` without header lines, reading few columns.

    A header line holds every column's own name. A row whose ``needed`` fields
    are not all their names therefore cannot be one, and is kept after reading
    only ``needed``. The rare rows whose ``needed`` fields do equal their names
    are checked across all fields; that branch filters on the names, which
    Parquet row-group statistics and dictionaries use to skip almost all data.
    """
    named = reduce(lambda a, b: a & b, [F.col(f"`{c}`").eqNullSafe(F.lit(c)) for c in needed])
    cols = [F.col(f"`{c}`") for c in needed]
    plain = df.where(~named).select(*cols)
    look_alike = df.where(named & ~is_header_row(names)).select(*cols)
    return plain.unionByName(look_alike)
