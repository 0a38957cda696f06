"""Line-oriented readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line, column ``line``. Splittable, so large files spread over tasks."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of each file, read whole-file-at-a-time.

    Returns ``path``, ``line_no`` (1-based) and ``line``. Line ends may be
    ``\\n`` or ``\\r\\n``; the empty piece after a final line end is not a line.
    Each file is one task, so this suits many small files; for large files use
    :func:`read_lines`, which splits them.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("content")
    )
    body = F.regexp_replace("content", r"\r?\n$", "")
    lines = F.when(F.col("content") == "", F.array().cast("array<string>")).otherwise(
        F.split(body, r"\r?\n")
    )
    return files.select("path", F.posexplode(lines).alias("pos", "line")).select(
        "path", (F.col("pos") + 1).alias("line_no"), "line"
    )
