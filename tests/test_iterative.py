"""Iterative analyses checked against brute-force answers computed here."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldwork.operators import bias_model, clustering
from fieldwork.operators.components import connected_components
from fieldwork.plans import iterative
from tests.oracle import duck


def _components_brute(pairs):
    parent = {}

    def find(a):
        while parent.setdefault(a, a) != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    by_auction = {}
    for bidder, auction in pairs:
        find(bidder)
        if auction in by_auction:
            ra, rb = find(by_auction[auction]), find(bidder)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
        else:
            by_auction[auction] = bidder
    groups = {}
    for b in parent:
        groups.setdefault(find(b), []).append(b)
    out = {}
    for members in groups.values():
        smallest = min(members)
        for m in members:
            out[m] = (smallest, len(members))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bidder_components(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    got = {r["bidder"]: (r["component"], r["size"]) for r in iterative.bidder_components(spark, base).collect()}
    pairs = duck(base).execute("SELECT bidder, auctionId FROM bids WHERE bidder IS NOT NULL AND auctionId IS NOT NULL").fetchall()
    assert got == _components_brute(pairs)


def test_components_chain(spark):
    # A made-up chain a-x-b-y-c plus a separate pair: labels must travel the whole chain.
    df = spark.createDataFrame([("c", "y"), ("b", "y"), ("b", "x"), ("a", "x"), ("e", "z"), ("d", "z")], "bidder string, auctionId string")
    got = {r["bidder"]: (r["component"], r["size"]) for r in iterative.bidder_groups(df).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 2), "e": ("d", 2)}


def test_long_chain_takes_few_rounds(spark):
    # A made-up chain of 5,000 randomly numbered nodes, and a node linked to itself.
    order = np.random.default_rng(3).permutation(5000).tolist()
    chain = spark.createDataFrame(list(zip(order, order[1:])) + [(9000, 9000), (None, 1)], "a bigint, b bigint")
    labels, rounds = connected_components(chain, "a", "b")
    assert {tuple(r) for r in labels.collect()} == {(n, 0) for n in order} | {(9000, 9000)}
    assert rounds < 30


def test_components_of_no_edges(spark):
    labels, _ = connected_components(spark.createDataFrame([], "a bigint, b bigint"), "a", "b")
    assert labels.collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_location_clusters_are_stable(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    got = sorted(tuple(r) for r in iterative.crime_location_clusters(spark, base).collect())
    assert len(got) == 8 and all(r[3] > 0 for r in got)
    pts = np.array(duck(base).execute(
        "SELECT CAST(BLOCKXCOORD AS DOUBLE), CAST(BLOCKYCOORD AS DOUBLE) FROM incidents "
        "WHERE CCN <> 'CCN' AND TRY_CAST(BLOCKXCOORD AS DOUBLE) IS NOT NULL AND TRY_CAST(BLOCKYCOORD AS DOUBLE) IS NOT NULL"
    ).fetchall())
    centers = np.array([[r[1], r[2]] for r in got])
    d = ((pts[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    assign = d.argmin(axis=1)
    for i, r in enumerate(got):
        members = pts[assign == i]
        assert len(members) == r[3]
        mean = members.mean(axis=0)
        assert np.allclose(mean, centers[i], rtol=1e-6, atol=0)


def _bias_brute(rows, lam=10.0):
    users = sorted({u for u, _, _ in rows})
    items = sorted({i for _, i, _ in rows})
    ui = {u: k for k, u in enumerate(users)}
    ii = {i: k for k, i in enumerate(items)}
    r = np.array([x for _, _, x in rows], dtype=float)
    mu = r.mean()
    u_idx = np.array([ui[u] for u, _, _ in rows])
    i_idx = np.array([ii[i] + len(users) for _, i, _ in rows])
    n = len(users) + len(items)

    def matvec(b):
        pred = b[u_idx] + b[i_idx]
        out = lam * b
        np.add.at(out, u_idx, pred)
        np.add.at(out, i_idx, pred)
        return out

    rhs = np.zeros(n)
    np.add.at(rhs, u_idx, r - mu)
    np.add.at(rhs, i_idx, r - mu)
    x = np.zeros(n)
    res = rhs - matvec(x)
    p = res.copy()
    for _ in range(5000):
        ap = matvec(p)
        alpha = res @ res / (p @ ap)
        x += alpha * p
        new = res - alpha * ap
        if np.sqrt(new @ new) < 1e-12:
            break
        p = new + (new @ new) / (res @ res) * p
        res = new
    return {("user", u): x[k] for u, k in ui.items()} | {("movie", i): x[k + len(users)] for i, k in ii.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_bias_model_matches_exact_minimiser(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    rows = duck(base).execute(
        "SELECT userId, movieId, CAST(trim(rating) AS DOUBLE) FROM ratings WHERE regexp_full_match(trim(rating), '[+-]?[0-9]+')"
    ).fetchall()
    want = _bias_brute(rows)
    got = {(r["kind"], r["id"]): r["bias"] for r in iterative.ratings_bias_model(spark, base).collect()}
    assert set(got) == set(want)
    assert max(abs(got[k] - want[k]) for k in want) < 1e-4


def test_clusters_settle_with_few_open_locations(spark, monkeypatch):
    """However few locations come along with a pass, each point's nearest center is the mean of its cluster."""
    r = random.Random(4)
    points = [(r.gauss(4000 + 90 * (i % 5), 40), r.gauss(1000 + 70 * (i % 3), 40)) for i in range(3000)] + [(4000.0, 1000.0)] * 50
    df = spark.createDataFrame(points, "x double, y double")
    monkeypatch.setattr(clustering._open_rounds, "__defaults__", (100,))
    for k in (1, 6):
        rows = clustering.stable_kmeans(df, k).orderBy("cluster").collect()
        groups = [[] for _ in rows]
        for x, y in points:
            groups[min(range(k), key=lambda i: (x - rows[i].center_x) ** 2 + (y - rows[i].center_y) ** 2)].append((x, y))
        for row, group in zip(rows, groups):
            assert row.n == len(group)
            assert [sum(c) / len(group) for c in zip(*group)] == pytest.approx([row.center_x, row.center_y], rel=1e-9)


def test_offsets_from_lists_of_pairs(spark, monkeypatch):
    monkeypatch.setattr(bias_model, "LIST_PAIRS", 4)
    rows = [(f"u{u}", f"i{i}", float((u * i + u) % 5 + 1)) for u in range(30) for i in range(12) if i == 0 or (u + i) % 3 == 0] * 2
    ratings = spark.createDataFrame(rows, "user string, item string, r double")
    mu, users, items = bias_model.fit_biases(ratings, "user", "item", "r", lam=2.0)
    names = sorted({u for u, _, _ in rows}) + sorted({i for _, i, _ in rows})
    x = np.zeros((len(rows), len(names)))
    for k, (u, i, _) in enumerate(rows):
        x[k, names.index(u)] = x[k, names.index(i)] = 1
    want = np.linalg.solve(x.T @ x + 2 * np.eye(len(names)), x.T @ (np.array([r for _, _, r in rows]) - mu))
    got = {r[0]: r.b for r in users.unionByName(items.withColumnRenamed("item", "user")).collect()}
    assert [got[n] for n in names] == pytest.approx(want, abs=1e-4)
    # A step joins lists, not single pairs.
    pairs = ratings.groupBy("user", "item").agg(F.count("r").cast("double").alias("c"), F.sum("r").alias("s"))
    lists = bias_model._System(pairs, "user", "item", 2.0).lists
    assert all(x.count() < pairs.count() / 2 for x in lists.values())
