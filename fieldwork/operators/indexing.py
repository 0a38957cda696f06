"""Dense integer ids for arbitrary keys, assigned without a driver-side dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1024


def dense_ids(keys: DataFrame, key: str, id_col: str, buckets: int = BUCKETS) -> DataFrame:
    """Map each distinct ``key`` to a bigint in 0..n-1.

    Keys are hashed into ``buckets`` groups; each group is numbered in its own
    task (a window per bucket, so no task sees more than about n / buckets
    keys), and the groups are laid end to end using their sizes - ``buckets``
    numbers, the only thing that reaches the driver.
    """
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct().withColumn(
        "_b", F.pmod(F.xxhash64(key), F.lit(buckets)))
    sizes = distinct.groupBy("_b").agg(F.count(F.lit(1)).alias("n")).collect()
    offsets, running = {}, 0
    for row in sorted(sizes, key=lambda r: r["_b"]):
        offsets[row["_b"]] = running
        running += row["n"]
    spark = keys.sparkSession
    starts = spark.createDataFrame([(b, o) for b, o in offsets.items()], "_b bigint, _o bigint")
    numbered = distinct.withColumn("_r", F.row_number().over(Window.partitionBy("_b").orderBy(key)))
    return numbered.join(F.broadcast(starts), "_b").select(
        key, (F.col("_o") + F.col("_r") - 1).alias(id_col))
