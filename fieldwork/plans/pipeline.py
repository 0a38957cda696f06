"""Config-driven SQL job: read CSV or JSON, check format and headers, transform, write.

A configuration names the input format, the expected input and output
columns and the SQL to apply. The job checks the input files' format before
reading, the input columns after reading, and the result columns before
writing; any difference stops the job with an error naming it, and nothing is
written. Configurations are JSON objects (see :class:`JobConfig`).
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.schemas import all_strings
from fieldwork.sinks.files import write_quoted_csv
from fieldwork.sources.delimited import exact_csv_reader

FORMATS = {"csv": (".csv",), "json": (".json", ".jsonl")}
COMPRESSION_SUFFIXES = (".gz", ".bz2", ".deflate", ".snappy", ".zst", ".lz4")


class HeaderMismatch(ValueError):
    """Columns differ from the configured header."""


class FormatMismatch(ValueError):
    """An input file is not of the configured format."""


@dataclass
class JobConfig:
    read_file_format: str
    input_header: list[str]
    output_header: list[str]
    final_sql: str
    input_view: str = "input"
    output_format: str = "csv"
    options: dict[str, str] = field(default_factory=dict)

    @staticmethod
    def from_json(text: str) -> "JobConfig":
        raw = json.loads(text)
        return JobConfig(**raw)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "JobConfig":
        """Read a JSON configuration file (any Hadoop path) as one whole-file row."""
        text = spark.read.text(path, wholetext=True).first()[0]
        return JobConfig.from_json(text)


def check_format(spark: SparkSession, path: str, fmt: str) -> None:
    """Fail when a data file under ``path`` lacks an extension of ``fmt``.

    File names are listed by Spark (content is not read); at most one offending
    name comes back to the driver.
    """
    if fmt not in FORMATS:
        raise FormatMismatch(f"unsupported read_file_format {fmt!r}; expected one of {sorted(FORMATS)}")
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        .select(F.lower(F.element_at(F.split("path", "/"), -1)).alias("name"))
    )
    for suffix in COMPRESSION_SUFFIXES:
        files = files.withColumn("name", F.regexp_replace("name", rf"\{suffix}$", ""))
    ok = None
    for ext in FORMATS[fmt]:
        cond = F.col("name").endswith(ext)
        ok = cond if ok is None else ok | cond
    bad = files.where(~ok & ~F.col("name").startswith("_") & ~F.col("name").startswith(".")).limit(1).collect()
    if bad:
        raise FormatMismatch(f"file {bad[0][0]!r} is not {fmt}")


def read_input(spark: SparkSession, path: str, config: JobConfig) -> DataFrame:
    reader = spark.read.options(**config.options)
    if config.read_file_format == "csv":
        return exact_csv_reader(spark).option("header", True).options(**config.options).csv(path)
    return reader.json(path)


def check_columns(actual: list[str], expected: list[str], what: str, ordered: bool = True) -> None:
    """Raise :class:`HeaderMismatch` naming missing, extra or misordered columns."""
    if ordered and actual == expected:
        return
    if not ordered and sorted(actual) == sorted(expected):
        return
    missing = [c for c in expected if c not in actual]
    extra = [c for c in actual if c not in expected]
    parts = []
    if missing:
        parts.append(f"missing {missing}")
    if extra:
        parts.append(f"unexpected {extra}")
    if not parts:
        parts.append(f"order {actual} instead of {expected}")
    raise HeaderMismatch(f"{what} columns differ: " + "; ".join(parts))


def run(spark: SparkSession, config: JobConfig, input_path: str, output_path: str) -> DataFrame:
    """Check, read, transform, check again, then write; returns the written rows."""
    check_format(spark, input_path, config.read_file_format)
    df = read_input(spark, input_path, config)
    check_columns(df.columns, config.input_header, "input", ordered=config.read_file_format == "csv")
    df.createOrReplaceTempView(config.input_view)
    result = spark.sql(config.final_sql)
    check_columns(result.columns, config.output_header, "output")
    if config.output_format == "csv":
        write_quoted_csv(result, output_path)
        return exact_csv_reader(spark).schema(all_strings(result.columns)).option("header", True).csv(output_path)
    result.write.mode("errorifexists").format(config.output_format).save(output_path)
    return spark.read.format(config.output_format).load(output_path)
