"""Exact k-means: refine centers until every point's nearest center reproduces them.

Points are first reduced to distinct locations with their number of points, which are kept in
memory. A grid over them, with the mean location and the number of points of each cell, is small however many
points there are, so good first centers are found on it at once.

Then each pass over all locations, a plain aggregation over k groups with the centers inlined as literals, gives the mean of every
cluster. As long as no center moves far, only locations about as near to a second center can change their cluster. A fixed number of these
comes along with the pass, and the rounds that they decide run on them alone. A pass whose clusters have
their centers as means ends it, so assigning points to the returned centers (ties to the lower index) gives the returned means and counts.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.session import cut_lineage

#: The grid has so many cells each way.
GRID_CELLS = 256
#: First centers are sought from so many random starts.
STARTS = 8
#: So many locations between two clusters come along with a pass.
OPEN_LOCATIONS = 20_000
#: Centers and means are the same if they differ by less than this share of the largest coordinate: sums vary by the order of their parts.
SAME = 1e-10
#: A pass is short, so each of its tasks gets up to so many locations.
TASK_LOCATIONS = 200_000


def _squares(centers: list[tuple[float, float]]) -> list[Column]:
    return [(F.col("x") - F.lit(cx)) ** 2 + (F.col("y") - F.lit(cy)) ** 2 for cx, cy in centers]


def _nearest(centers: list[tuple[float, float]]) -> Column:
    d = _squares(centers)
    best = F.least(*d) if len(d) > 1 else d[0]
    pick = None
    for i, di in enumerate(d):
        pick = F.when(di == best, F.lit(i)) if pick is None else pick.when(di == best, F.lit(i))
    return pick


def weighted_locations(points: DataFrame) -> DataFrame:
    """``x, y, n``: every distinct location and its number of points."""
    return points.groupBy("x", "y").agg(F.count(F.lit(1)).alias("n"))


def _sums(locations: DataFrame, centers: list[tuple[float, float]]) -> np.ndarray:
    """For each center, the sum of x, the sum of y and the number of its points."""
    rows = locations.select(_nearest(centers).alias("cluster"), "x", "y", "n").groupBy("cluster").agg(
        F.sum(F.col("x") * F.col("n")).alias("x"), F.sum(F.col("y") * F.col("n")).alias("y"), F.sum("n").alias("n")).collect()
    sums = np.zeros((len(centers), 3))
    for r in rows:
        sums[r["cluster"]] = r["x"], r["y"], r["n"]
    return sums


def _apart(places: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Squared distance of each place from each center."""
    return (places[:, :1] - centers[:, 0]) ** 2 + (places[:, 1:2] - centers[:, 1]) ** 2


def _open_rounds(locations: DataFrame, centers: list[tuple[float, float]], sums: np.ndarray, most: int = OPEN_LOCATIONS) -> list[tuple[float, float]]:
    """Centers after all rounds that the locations nearest to a border between clusters decide, given the ``sums`` of ``centers``.

    A location that is farther from its second center than from its first by m keeps its cluster while no center moves by m / 2.
    """
    distances = F.array_sort(F.array(*[F.sqrt(d) for d in _squares(centers)]))
    rows = locations.select("x", "y", "n", (distances[1] - distances[0]).alias("margin")).orderBy("margin", "x", "y").limit(most + 1).collect()
    reach = rows[-1]["margin"] / 2 if len(rows) > most else np.inf
    x = np.array([(r["x"], r["y"], r["n"]) for r in rows[:most]], float)
    weighted = np.column_stack([x[:, :2] * x[:, 2:], x[:, 2]])
    nearest = lambda c: _apart(x, c).argmin(axis=1)
    added = lambda taken: np.stack([np.bincount(taken, weighted[:, i], len(centers)) for i in range(3)], axis=1)
    start = np.array(centers)
    taken = nearest(start)
    fixed, now = sums - added(taken), sums
    while True:
        means = now[:, :2] / now[:, 2:]
        after = nearest(means)
        moved = np.sqrt(((means - start) ** 2).sum(axis=1)).max()
        now = fixed + added(after)
        if (after == taken).all() or moved >= reach or now[:, 2].min() < 0.5:
            return [(float(a), float(b)) for a, b in means]
        taken = after


def _grid(locations: DataFrame, cells: int = GRID_CELLS) -> np.ndarray:
    """Rows ``x, y, n`` of the grid's cells that have points: at most ``cells`` squared."""
    low_x, high_x, low_y, high_y = locations.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()
    cell = lambda c, low, high: F.least(F.floor((F.col(c) - low) * (cells / ((high - low) or 1.0))), F.lit(cells - 1))
    rows = locations.groupBy(cell("x", low_x, high_x).alias("i"), cell("y", low_y, high_y).alias("j")).agg(
        (F.sum(F.col("x") * F.col("n")) / F.sum("n")).alias("x"), (F.sum(F.col("y") * F.col("n")) / F.sum("n")).alias("y"),
        F.sum("n").alias("n")).orderBy("i", "j").select("x", "y", "n").collect()
    return np.array(rows, float)


def _first_centers(grid: np.ndarray, k: int, seed: int, starts: int = STARTS) -> list[tuple[float, float]]:
    """The best of several k-means runs over the grid's cells. There can be fewer than ``k`` centers."""
    places, n = grid[:, :2], grid[:, 2]
    random = np.random.default_rng(seed)
    best, least = places[:1], np.inf
    for _ in range(starts):
        centers = places[random.choice(len(places), 1, p=n / n.sum())]
        while len(centers) < min(k, len(places)):
            far = _apart(places, centers).min(axis=1) * n
            centers = np.vstack([centers, places[random.choice(len(places), 1, p=far / far.sum())]])
        taken, after = None, _apart(places, centers).argmin(axis=1)
        while taken is None or (after != taken).any():
            left, taken = np.unique(after, return_inverse=True)
            sums = [np.bincount(taken, c, len(left)) for c in (places[:, 0] * n, places[:, 1] * n, n)]
            centers = np.column_stack([sums[0] / sums[2], sums[1] / sums[2]])
            after = _apart(places, centers).argmin(axis=1)
        if (cost := (_apart(places, centers).min(axis=1) * n).sum()) < least:
            best, least = centers, cost
    return [(float(x), float(y)) for x, y in best]


def _farthest_point(locations: DataFrame, centers: list[tuple[float, float]]) -> tuple[float, float]:
    d = _squares(centers)
    nearest = F.least(*d) if len(d) > 1 else d[0]
    row = locations.select("x", "y", nearest.alias("d")).orderBy(F.desc("d"), "x", "y").limit(1).collect()[0]
    return (row["x"], row["y"])


def stable_kmeans(points: DataFrame, k: int = 8, seed: int = 1) -> DataFrame:
    """Cluster (x, y) points into ``k`` non-empty clusters at a Lloyd fixed point.

    Returns ``cluster, center_x, center_y, n``. Fails if the points have fewer
    than ``k`` distinct locations.
    """
    locations = cut_lineage(weighted_locations(points), "locations")
    if (found := locations.count()) < k:
        raise ValueError(f"{k} clusters need as many distinct locations, but there are {found}")
    held = locations.coalesce(-(-found // TASK_LOCATIONS)).persist()
    try:
        centers = _first_centers(_grid(held), k, seed)
        while len(centers) < k:
            centers.append(_farthest_point(held, centers))
        while True:
            sums = _sums(held, centers)
            if sums[:, 2].min() == 0:
                empty = int(sums[:, 2].argmin())
                centers[empty] = _farthest_point(held, centers[:empty] + centers[empty + 1:])
                continue
            means = sums[:, :2] / sums[:, 2:]
            if np.abs(means - np.array(centers)).max() <= SAME * np.abs(means).max():
                break
            centers = _open_rounds(held, centers, sums) if k > 1 else [(float(means[0, 0]), float(means[0, 1]))]
    finally:
        held.unpersist()
    rows = [(i, *centers[i], int(sums[i, 2])) for i in range(k)]
    return points.sparkSession.createDataFrame(rows, "cluster int, center_x double, center_y double, n bigint")
