"""Running totals, exact quantiles, visits and balanced exports on rows made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from fieldwork.operators.running import exact_quantiles, totals_before
from fieldwork.plans import rating_history
from fieldwork.schemas import RATINGS


@pytest.mark.parametrize("block", [1, 7, 1000])
def test_totals_before_match_brute_force(spark, block):
    r = random.Random(2)
    rows = [(r.choice(["a", "a", "a", "b", None]), r.choice([None, *range(-20, 20)]), r.randint(-3, 9)) for _ in range(300)]
    got = totals_before(spark.createDataFrame(rows, "k string, at int, v int"), ["k"], "at", {"n": F.lit(1), "s": F.col("v")}, block).collect()
    want = []
    for k, at, v in rows:
        less = [w for q, b, w in rows if None not in (k, at, b) and q == k and b < at]
        want.append((k, at, v, len(less), sum(less)))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_quantiles_are_exact(spark):
    r = random.Random(3)
    rows = [("hot", float(r.choice([1, 2, 2.5, -7, r.random() * 90]))) for _ in range(501)] + [("one", 4.0), ("one", None), ("none", None), ("two", 1.0), ("two", 2.0)]
    got = {x["k"]: tuple(x)[1:] for x in exact_quantiles(spark.createDataFrame(rows, "k string, v double"), ["k"], "v", [1, 2, 3], 10).collect()}

    def quantile(values, q):
        return min(v for v in values if 4 * sum(w <= v for w in values) >= q * len(values))

    groups = {k: [v for g, v in rows if g == k and v is not None] for k in ("hot", "one", "two")}
    assert got == {k: tuple(quantile(vs, q) for q in (1, 2, 3)) for k, vs in groups.items()}


def test_visits_end_after_a_pause(spark):
    rows = [("u", "m", "5", t) for t in (0, 1799, 1799, 3598, 5398, 9000, -1)] + [("v", "m", None, 0)]
    got = sorted(tuple(x) for x in rating_history.visits(spark.createDataFrame(rows, RATINGS)).collect())
    assert got == [("u", -1, 3598, 5), ("u", 5398, 5398, 1), ("u", 9000, 9000, 1), ("v", 0, 0, 1)]


@pytest.mark.parametrize("hot", [0.0, 0.5, 1.0])
def test_export_files_are_even_and_in_order(spark, scratch, hot):
    r = random.Random(5)
    rows = [(str(i), "1" if r.random() < hot else str(r.randint(1, 400)), "3", i) for i in range(8000)]
    ratings = spark.createDataFrame(rows, RATINGS).repartition(5)
    before = spark.conf.get("spark.sql.execution.rangeExchange.sampleSizePerPartition")
    files = sorted(tuple(x) for x in rating_history.export_by_film(ratings, f"{scratch}/out").collect())
    assert spark.conf.get("spark.sql.execution.rangeExchange.sampleSizePerPartition") == before
    assert [f[0] for f in files] == list(range(16)) and sum(f[3] for f in files) == len(rows)
    assert all(0.75 * 500 <= f[3] <= 1.25 * 500 for f in files)
    assert all(a[2] <= b[1] for a, b in zip(files, files[1:]))
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/out").collect())) == sorted(rows)


def test_stored_ratings_export_evenly(spark, sf001):
    files = rating_history.ratings_balanced_export(spark, sf001).collect()
    total = spark.read.parquet(f"{sf001}/ratings.parquet").count()
    assert len(files) == 16 and sum(f["n"] for f in files) == total
    assert all(0.75 * total / 16 <= f["n"] <= 1.25 * total / 16 for f in files)
