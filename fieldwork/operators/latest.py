"""Pick one row per key by an ordering, as an aggregation rather than a sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: list[str], order: list[Column], payload: list[str]) -> DataFrame:
    """For each key, the ``payload`` columns of the row that sorts first under ``order``.

    ``order`` is a list of ascending sort expressions; the winner is the
    smallest ``struct(order..., payload...)``. Being a ``min`` aggregate it runs
    as a partial aggregation before the shuffle, so a key with many rows costs
    one row per task, not a sort of the whole group.
    """
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                      *[F.col(f"`{p}`").alias(p) for p in payload])
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    return best.select(*keys, *[F.col("_best")[p].alias(p) for p in payload if p not in keys])
