"""Data layout: how rows are spread over partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.session import setting


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows per non-empty partition (``partition``, ``n``), to spot skew or too few partitions.

    Counted where the rows are, so nothing but one row per partition moves.
    """
    return df.groupBy(F.spark_partition_id().alias("partition")).agg(F.count(F.lit(1)).alias("n"))


#: Ranges are cut after looking at so many rows for each file, so sizes differ by about one percent.
SAMPLED_PER_FILE = 10_000


def write_in_ranges(df: DataFrame, path: str, key: str, files: int) -> None:
    """Write ``df`` as ``files`` Parquet files of about equal size, each holding one range of ``key``, in the order of the keys.

    Spark samples the keys to find the borders. A key with many rows is divided over neighbouring files by a hash of the whole row,
    so only equal rows have to stay together. With few rows some files may be missing.
    """
    with setting(df.sparkSession, "spark.sql.execution.rangeExchange.sampleSizePerPartition", str(SAMPLED_PER_FILE)):
        df.repartitionByRange(files, key, F.xxhash64(*df.columns)).write.parquet(path)


def file_ranges(spark: SparkSession, path: str, key: str) -> DataFrame:
    """``file_no, first, last, n`` of every file that :func:`write_in_ranges` has written to ``path``."""
    number = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("int")
    return spark.read.parquet(path).select(key, number.alias("file_no")).groupBy("file_no").agg(
        F.min(key).alias("first"), F.max(key).alias("last"), F.count(F.lit(1)).alias("n"))
