"""Ordering operators: global top-k with ranks, the nth row, top-n within groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows under ``order``, optionally numbered 1..k in ``rank_col``.

    The limit is applied first, so Spark plans a bounded per-task top-k
    (``TakeOrderedAndProject``) and only ``k`` rows per task meet; the numbering
    window then runs over at most ``k`` rows.
    """
    head = df.orderBy(*order).limit(k)
    if rank_col is None:
        return head
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def nth_row(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The ``n``th row under ``order`` (the nth row, not the nth distinct value); empty if fewer."""
    ranked = top_k(df, order, n, "_pos")
    return ranked.where(F.col("_pos") == n).drop("_pos")


def top_n_per_group(
    df: DataFrame, keys: list[str], order: list[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """Rows numbered 1..n within each group of ``keys`` under ``order``.

    Written as ``row_number() <= n`` so that Spark inserts a partial
    ``WindowGroupLimit`` before the shuffle: each task keeps only ``n`` rows per
    group, so a hot group never sends all of its rows to one task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= n)
