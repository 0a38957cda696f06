"""Joins that stay balanced when a few keys carry a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys holding at least this share of all rows are treated as hot. At most
# 1 / HOT_SHARE keys can qualify, which bounds the broadcast side.
HOT_SHARE = 0.001


def attach_counts(occurrences: DataFrame, counts: DataFrame, key: str, total: int,
                  hot_share: float = HOT_SHARE) -> DataFrame:
    """Join every occurrence row to its key's count row, splitting hot keys off.

    ``counts`` has one row per key with a bigint ``n`` summing to ``total``.
    Keys with ``n >= hot_share * total`` number at most ``1 / hot_share``, so
    they are broadcast and joined map-side without a shuffle; the remaining keys
    each hold under ``hot_share`` of the rows and go through an ordinary
    shuffled join, where no task receives a hot key's occurrences.
    """
    threshold = hot_share * total
    hot = counts.where(F.col("n") >= threshold)
    cold = counts.where(F.col("n") < threshold)
    hot_part = occurrences.join(F.broadcast(hot), key)
    cold_part = occurrences.join(F.broadcast(hot.select(key)), key, "left_anti").join(cold, key)
    return hot_part.unionByName(cold_part)


def hot_keys(df: DataFrame, key: str, hot_share: float = HOT_SHARE) -> DataFrame:
    """Keys of ``df`` holding at least ``hot_share`` of its rows (at most ``1 / hot_share`` keys)."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = df.count()
    return counts.where(F.col("_n") >= hot_share * total).select(key)


def split_join(facts: DataFrame, dims: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """Inner-join ``facts`` to ``dims`` (one row per key) with hot keys joined map-side.

    ``hot`` lists keys that carry a large share of ``facts`` (bounded in number,
    see :func:`hot_keys`). Their ``dims`` rows are broadcast, so their fact rows
    never gather in one task; all other keys take the ordinary shuffled join.
    """
    hot_dims = dims.join(F.broadcast(hot), key)
    hot_part = facts.join(F.broadcast(hot_dims), key)
    cold_part = facts.join(F.broadcast(hot), key, "left_anti").join(dims.join(F.broadcast(hot), key, "left_anti"), key)
    return hot_part.unionByName(cold_part)
