"""Running totals and exact quantiles of groups of any size, without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def totals_before(rows: DataFrame, keys: list[str], at: str, values: dict[str, Column], block: float) -> DataFrame:
    """``rows`` with, for every name in ``values``, the sum of that value over the rows of the same ``keys`` with a smaller ``at``.

    Rows with equal ``at`` don't count for each other. The scale of ``at`` is cut into stretches of length ``block``: one running sum goes over
    the totals of stretches, another over the rows within a stretch. So a task holds a key's rows of one stretch, or one
    number per stretch, but never all rows of a key. Rows where ``at`` or a key is NULL get 0.
    """
    known = F.col(at).isNotNull()
    for k in keys:
        known = known & F.col(k).isNotNull()
    dealt = rows.withColumn("_block", F.floor(F.col(at) / block))
    blocks = dealt.where(known).groupBy(*keys, "_block").agg(*[F.sum(v).alias(f"_{name}") for name, v in values.items()])
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select(*keys, "_block", *[F.sum(f"_{name}").over(earlier).alias(f"_{name}") for name in values])
    # Up to the row before the first of equal ones: all rows so far less those of the same place.
    so_far = Window.partitionBy(*keys, "_block").orderBy(at).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    same = Window.partitionBy(*keys, "_block", at)
    zero = F.lit(0)
    sums = {name: F.when(known, F.coalesce(f"_{name}", zero) + F.coalesce(F.sum(v).over(so_far), zero) - F.coalesce(F.sum(v).over(same), zero)).otherwise(zero)
            for name, v in values.items()}
    return dealt.join(before, [*keys, "_block"], "left").select(*rows.columns, *[total.alias(name) for name, total in sums.items()])


def exact_quantiles(rows: DataFrame, keys: list[str], value: str, quarters: list[int], block: float) -> DataFrame:
    """``keys`` and ``q1``, ``q2``, ...: for every number in ``quarters`` the smallest value that so many quarters of the group do not exceed.

    Equal values each count, NULL ones don't. Values are counted first, so the work after that grows with different values only; ``block``
    is the length of the stretches for :func:`totals_before`.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    sizes = counts.groupBy(*keys).agg(F.sum("_n").alias("_size"))
    upto = totals_before(counts, keys, value, {"_before": F.col("_n")}, block).join(sizes, keys)
    return upto.groupBy(*keys).agg(*[
        F.min(F.when(4 * (F.col("_before") + F.col("_n")) >= q * F.col("_size"), F.col(value))).alias(f"q{q}") for q in quarters])
