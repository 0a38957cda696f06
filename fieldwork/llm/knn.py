"""Exact top-k search by inner product: a Voronoi join of queries and vectors.

1. Pivots are fitted on a bounded sample, and every vector joins the cell of its nearest pivot.
2. A summary of each cell (its radius and the distances of its innermost vectors) bounds
   every inner product with a query q: for a vector x at distance d from pivot p,
   q.p - |q| d <= q.x <= q.p + |q| d. The lower bounds of the innermost vectors give a
   score that a query's k-th result reaches for sure.
3. A query is sent to a cell only if the cell's upper bound reaches that score.
4. Cells are solved locally in blocks of bounded size, and the blocks' best are merged.

The bounds only save work; the result is exact whatever the pivots are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldwork.session import cut_lineage

PIVOTS = 64
PIVOT_SAMPLE = 4_096
BLOCK_VECTORS = 8_192
BLOCK_QUERIES = 4_096


def whole_vectors(table: DataFrame, id_col: str, vector_col: str, scale: int = 256) -> DataFrame:
    """``id, vec``: each component x as floor(scale * x).

    Vectors that are NULL or empty or hold a NULL or non-finite component are left out. Of rows
    that repeat an id, the one with the largest vector counts.
    """
    x = F.col(vector_col)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    return table.where(x.isNotNull() & (F.size(x) > 0) & F.coalesce(finite, F.lit(False))).select(
        F.col(id_col).cast("bigint").alias("id"), F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("vec"),
    ).where("id is not null").groupBy("id").agg(F.max("vec").alias("vec"))


def fit_pivots(vectors: DataFrame, pivots: int = PIVOTS, sample: int = PIVOT_SAMPLE, rounds: int = 8) -> np.ndarray:
    """Cluster centres of at most ``sample`` vectors, chosen by the hash of their id."""
    rows = vectors.orderBy(F.xxhash64("id"), "id").limit(sample).select("vec").collect()
    if not rows:
        return np.zeros((0, 0))
    x = np.array([r["vec"] for r in rows], float)
    centres = x[:pivots].copy()
    for _ in range(rounds):
        nearest = _squared(x, centres).argmin(axis=1)
        for i in np.unique(nearest):
            centres[i] = x[nearest == i].mean(axis=0)
    return centres


def _squared(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((x * x).sum(1)[:, None] - 2 * x @ centres.T + (centres * centres).sum(1), 0)


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(float)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, pivots: int = PIVOTS) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, never the query's own id.

    Both inputs hold ``id, vec`` with one row per id and whole-number vectors. A vector shorter than others counts as if
    zeros followed. Scores have to fit into 64 bits.
    Returns ``query_id, rank, vec_id, score``; ties go to the smaller id; fewer rows
    where there are fewer vectors. Empty inputs give an empty result.
    """
    longest = vectors.select("vec").unionByName(queries.select("vec")).agg(F.max(F.size("vec"))).first()[0] or 0
    even = F.when(F.size("vec") == longest, F.col("vec")).otherwise(F.concat("vec", F.array_repeat(F.lit(0).cast("bigint"), longest - F.size("vec"))))
    vectors, queries = (table.select("id", even.alias("vec")) for table in (vectors, queries))
    centres = fit_pivots(vectors, pivots)
    if not len(centres):
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")

    @F.pandas_udf("cell int, dist double")
    def nearest(vecs: pd.Series) -> pd.DataFrame:
        d = _squared(_matrix(vecs), centres)
        cell = d.argmin(axis=1)
        return pd.DataFrame({"cell": cell.astype("int32"), "dist": np.sqrt(d[np.arange(len(d)), cell])})

    placed = cut_lineage(vectors.withColumn("at", nearest("vec")).select("id", "vec", "at.cell", "at.dist"), "cells")
    inner = Window.partitionBy("cell").orderBy("dist", "id")
    # One more than k, as a query's own vector may be among them.
    summary = {r["cell"]: r for r in placed.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("dist").alias("radius")).collect()}
    innermost = placed.select("cell", "dist", "id").withColumn("r", F.row_number().over(inner)).where(
        F.col("r") <= k + 1).select("cell", "dist").collect()
    cells = np.array(sorted(summary))
    radius = np.array([summary[c]["radius"] for c in cells])
    blocks = np.array([-(-summary[c]["n"] // BLOCK_VECTORS) for c in cells])
    inner_cell, inner_dist = (np.array([r[i] for r in innermost]) for i in (0, 1))

    @F.pandas_udf("array<struct<cell:int,blocks:int,floor:double>>")
    def visits(vecs: pd.Series) -> pd.Series:
        q = _matrix(vecs)
        to_pivot, norm = q @ centres.T, np.sqrt((q * q).sum(1))[:, None]
        slack = 1e-6 * (1 + np.abs(to_pivot).max(initial=0) + norm * radius.max())
        sure = np.sort(to_pivot[:, inner_cell] - norm * inner_dist, axis=1)
        floor = (sure[:, -(k + 1)] if sure.shape[1] > k else np.full(len(q), -np.inf)) - slack[:, 0]
        reach = to_pivot[:, cells] + norm * radius >= floor[:, None]
        return pd.Series([[(int(cells[j]), int(blocks[j]), float(f)) for j in np.flatnonzero(row)] for row, f in zip(reach, floor)])

    asked = cut_lineage(queries.select("id", "vec", F.explode(visits("vec")).alias("to")).select(
        "id", "vec", "to.cell", "to.blocks", "to.floor"), "visits")
    # Queries of a cell are dealt into groups of bounded size too; the number of groups is small per cell.
    groups = asked.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK_QUERIES).alias("groups"), F.first("blocks").alias("blocks"))
    left = placed.select("id", "vec", "cell").join(F.broadcast(groups), "cell").select(
        "cell", F.pmod(F.xxhash64("id"), "blocks").alias("block"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("groups") - 1)).alias("group"), "id", "vec")
    right = asked.join(F.broadcast(groups.select("cell", "groups")), "cell").select(
        "cell", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks").cast("bigint") - 1)).alias("block"),
        F.pmod(F.xxhash64("id"), "groups").alias("group"), "id", "vec", "floor")

    def solve(data: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(data) and len(asking):
            data = data.sort_values("id")
            ids, x = data["id"].to_numpy(), _matrix(data["vec"]).T
            for i in range(0, len(asking), 256):
                part = asking.iloc[i:i + 256]
                own, q = part["id"].to_numpy(), _matrix(part["vec"])
                score = _products(q, x)
                best = _best(np.where(own[:, None] == ids, np.iinfo(np.int64).min, score), min(k, len(ids)))
                rows = np.arange(len(q))[:, None]
                found = (own[:, None] != ids[best]) & (score[rows, best] >= part["floor"].to_numpy()[:, None])
                out.append(pd.DataFrame({"query_id": np.broadcast_to(own[:, None], best.shape)[found],
                                         "vec_id": ids[best][found], "score": score[rows, best][found]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    key = ["cell", "block", "group"]
    local = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(solve, "query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return local.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _best(score: np.ndarray, take: int) -> np.ndarray:
    """Columns of the ``take`` highest scores of each row, of equal ones the first, in any order."""
    n = score.shape[1]
    lowest = np.iinfo(np.int64).min
    known = np.where(score == lowest, 0, score)
    if max(int(known.max(initial=0)), -int(known.min(initial=0))) < 2**62 // n:
        # One number orders by score, then by column.
        order = np.where(score == lowest, lowest, known * n + np.arange(n)[::-1])
        return np.argpartition(order, n - take, axis=1)[:, n - take:]
    return n - 1 - np.argsort(score[:, ::-1], axis=1, kind="stable")[:, n - take:]


def _products(q: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Inner products as whole numbers; floating point is used only while it is exact."""
    if np.abs(q).max(initial=0) * np.abs(x).max(initial=0) * len(x) < 2**53:
        return (q @ x).astype(np.int64)
    return q.astype(np.int64) @ x.astype(np.int64)
