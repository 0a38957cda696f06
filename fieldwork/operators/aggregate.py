"""Counting operators whose NULL semantics differ from the obvious built-in call."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_rows(df: DataFrame, name: str = "n") -> DataFrame:
    """One row holding the number of rows (0 for an empty input)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_distinct_values(df: DataFrame, col: str, name: str) -> DataFrame:
    """Number of distinct values of ``col``, NULL counting as one value.

    ``count(DISTINCT col)`` skips NULL, so the values are de-duplicated first
    (a partial, map-side de-duplication, then one shuffle) and then counted.
    """
    return df.select(col).distinct().agg(F.count(F.lit(1)).alias(name))


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (as a bigint, 0 when none)."""
    return F.count(F.when(cond, F.lit(1)))
