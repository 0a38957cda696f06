"""Loads that start from files as they arrive: rating lines, officer records, and post extracts served as a table."""

from __future__ import annotations

import uuid
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.functions import decimal_number, whole_number
from fieldwork.plans.crime import flatten_officers
from fieldwork.plans.posts import without_headers
from fieldwork.schemas import OFFICERS, POST_COLUMNS, ZIP_COLUMNS, all_strings
from fieldwork.session import work_dir
from fieldwork.sinks.catalog import external_csv_table
from fieldwork.sinks.files import write_text
from fieldwork.sources import read_table
from fieldwork.sources.delimited import exact_csv_reader, read_json, split_fields
from fieldwork.sources.text import read_lines

#: Every value is quoted and a quote inside it doubled, so any text comes back as it was.
QUOTED_CSV = {"quoteAll": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "emptyValue": ""}


def load_rating_lines(spark: SparkSession, path: str, rejected_path: str) -> DataFrame:
    """Typed ratings from lines of ``userId::movieId::rating::ts`` at ``path``, a file or a folder.

    Lines with fewer fields, or with a rating or time that is no whole number of its type, are written
    unchanged to ``rejected_path``. Fields after the fourth are ignored.
    """
    fields = split_fields("line", "::")
    lines = read_lines(spark, path).select(
        "line", F.get(fields, F.lit(0)).alias("userId"), F.get(fields, F.lit(1)).alias("movieId"),
        whole_number(F.get(fields, F.lit(2)), "int").alias("rating"), whole_number(F.get(fields, F.lit(3))).alias("ts"))
    good = F.col("rating").isNotNull() & F.col("ts").isNotNull()
    write_text(lines.where(~good).select("line"), rejected_path)
    return lines.where(good).drop("line")


def load_census_folder(spark: SparkSession, folder: str, rejected_path: str) -> DataFrame:
    """Typed population figures from a folder of many small comma-separated files, each with its own header line.

    First the header of every file is checked: where one differs from the seven names in their order, the load stops
    and names the file. Rows with a figure that is no number of its type are written unchanged to ``rejected_path``, as Parquet.
    """
    head = F.split(F.regexp_replace(F.substring_index("content", "\n", 1), "[\"\r\ufeff]", ""), ",", -1)
    files = spark.read.text(folder, wholetext=True).select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("content"))
    wrong = files.where(head != F.array(*map(F.lit, ZIP_COLUMNS))).select("file", F.array_join(head, ",").alias("head")).limit(1).collect()
    if wrong:
        raise ValueError(f"{wrong[0]['file']} starts with {wrong[0]['head']!r} instead of {','.join(ZIP_COLUMNS)!r}")
    rows = exact_csv_reader(spark).schema(all_strings(ZIP_COLUMNS)).option("header", True).csv(folder)
    typed = {c: decimal_number(c) if c in ("Median_Age", "Average_Household_Size") else whole_number(c) for c in ZIP_COLUMNS[1:]}
    good = reduce(and_, [F.col(c).isNull() | value.isNotNull() for c, value in typed.items()])
    rows.where(~good).write.parquet(rejected_path)
    return rows.where(good).select("Zip_Code", *[value.alias(c) for c, value in typed.items()])


def load_officers(spark: SparkSession, path: str) -> DataFrame:
    """Case number, area and officer name from JSON lines at ``path``."""
    return flatten_officers(read_json(spark, path, OFFICERS))


def publish_posts(posts: DataFrame, folder: str, table: str) -> DataFrame:
    """Write posts without header lines as comma-separated files and declare external table ``table`` over them."""
    spark = posts.sparkSession
    without_headers(posts).select(*POST_COLUMNS).write.options(**QUOTED_CSV).csv(folder)
    external_csv_table(spark, table, POST_COLUMNS, folder, escape='"', multiLine="true", lineSep="\\n")
    return spark.table(table)


def posts_external_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The page posts, read through an external table over comma-separated files."""
    return publish_posts(read_table(spark, base_dir, "posts"), work_dir(spark, "posts-extract"), f"posts_extract_{uuid.uuid4().hex[:12]}")
