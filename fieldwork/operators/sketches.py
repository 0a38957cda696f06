"""Bounded-memory summaries: frequent items with guaranteed error, distinct counts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(values: DataFrame, col: str, share: float = 0.01) -> DataFrame:
    """Values making up at least ``share`` of all rows, with an estimated count ``n_approx``.

    One aggregation pass builds a mergeable frequent-items sketch per task
    (``approx_top_k``) together with the exact row total; the sketches merge
    into a fixed-size summary whatever the data size. An item is reported when
    its estimate reaches three quarters of ``share``: every item at or above
    ``share`` is kept and every item under half of it is dropped, since the
    estimate error is below a quarter of ``share``. The summary's size follows from ``share``.
    """
    # At most 2 / share items pass; an item's count is off by about 3.5 / tracked of the total.
    returned, tracked = math.ceil(2 / share), max(1024, math.ceil(16 / share))
    summary = values.agg(
        F.expr(f"approx_top_k(`{col}`, {returned}, {tracked})").alias("top"),
        F.count(F.lit(1)).alias("total"),
    )
    items = summary.select(F.explode("top").alias("t"), "total")
    return items.where(F.col("t.count") >= 0.75 * share * F.col("total")).select(
        F.col("t.item").alias(col), F.col("t.count").cast("bigint").alias("n_approx")
    )


def approx_distinct(values: DataFrame, col: str, name: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct values of ``col``."""
    return values.agg(F.approx_count_distinct(col, rsd).cast("bigint").alias(name))
