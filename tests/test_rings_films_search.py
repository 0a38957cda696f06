"""Bidder rings, films listed twice, word search, weekly forecasts, rating predictions and the archive by month."""

from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldwork.operators.search_index import add_documents, search
from fieldwork.operators.smoothing import WEIGHTS, smoothed_forecasts
from fieldwork.plans import incident_trends, rating_history, rings, same_film, words
from tests.oracle import check

CASES = [
    (rings.bidder_rings, rings.RINGS_SQL),
    (same_film.movies_same_film, same_film.SAME_FILM_SQL),
    (words.words_search, words.SEARCH_SQL),
    (rating_history.ratings_archive_job, rating_history.ARCHIVE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, query, sql):
    base = f"{data_root}/{folder}"
    check(query(spark, base), base, sql)


def test_rings_among_many_meetings(spark, monkeypatch):
    monkeypatch.setattr(rings, "BLOCK", 5)
    # Everybody meets in auction 0; further auctions hold overlapping groups.
    auctions = {0: set(range(40))} | {i: {(i * k * k + k) % 40 for k in range(2 + i % 7)} for i in range(1, 60)}
    rows = [(f"b{b:02d}", str(a)) for a, bidders in auctions.items() for b in bidders]
    got = {tuple(r) for r in rings.rings(spark.createDataFrame(rows + rows[:50], "bidder string, auctionId string")).collect()}
    held = {f"b{b:02d}": {a for a, bidders in auctions.items() if b in bidders} for b in range(40)}
    linked = {(a, b) for a, b in combinations(sorted(held), 2) if len(held[a] & held[b]) > 1}
    want = {(a, b, c, len(held[a] & held[b] & held[c])) for a, b, c in combinations(sorted(held), 3) if {(a, b), (a, c), (b, c)} <= linked}
    assert len(want) > 20 and got == want


def test_rings_are_complete_in_their_groups(spark, monkeypatch):
    monkeypatch.setattr(rings, "GROUP_MEETINGS", 60)
    rows = [(f"b{b:02d}", str(a)) for a in range(30) for b in range(24) if (a * b + a + b) % 5 < 2]
    found = rings.rings(spark.createDataFrame(rows, "bidder string, auctionId string"))
    held = {b: {a for x, a in rows if x == b} for b, _ in rows}
    want = sorted((a, b, c, len(held[a] & held[b] & held[c])) for a, b, c in combinations(sorted(held), 3)
                  if min(len(held[a] & held[b]), len(held[a] & held[c]), len(held[b] & held[c])) > 1)
    assert len(want) > 20 and sorted(tuple(r) for r in found.collect()) == want
    # Far more numerous than links, they are not joined with anything.
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()


def test_triangles_some_at_a_time(monkeypatch):
    monkeypatch.setattr(rings, "PATHS", 7)
    pairs = [(a, b) for a, b in combinations(range(20), 2) if (a * b) % 3 != 1]
    a, b = np.array(pairs).T
    parts = list(rings.triangles(a, b))
    got = sorted(tuple(sorted({*a[links], *b[links]})) for part in parts for links in part)
    assert len(parts) > 5 and got == [t for t in combinations(range(20), 3) if set(combinations(t, 2)) <= set(pairs)]


def test_one_large_auction_links_nobody(spark):
    rows = [(f"b{i}", "large") for i in range(300)] + [(f"b{i}", f"own{i}") for i in range(300)]
    assert rings.links(spark.createDataFrame(rows, "bidder string, auctionId string")).count() == 0


def test_same_films_by_words_and_year(spark):
    films = [("1", "The Long Voyage Home (1990)"), ("2", "Home, the long VOYAGE (1991) "), ("3", "The Long Voyage Home (1992)"),
             ("4", "The Long Voyage Home"), ("5", "the long voyage home!"), ("6", "(1990)"), ("7", "?! (1990)"), ("8", "The Long Voyage Homes (1990)")]
    got = {(r.movie_a, r.movie_b): r.similarity for r in same_film.same_films(spark.createDataFrame(films, "movieId string, movieName string")).collect()}
    assert set(got) == {("1", "2"), ("2", "3"), ("4", "5"), ("1", "8"), ("2", "8")}
    assert got["1", "2"] == got["4", "5"] == 1.0 and 0.8 <= got["1", "8"] < 1


def test_index_grows_and_takes_new_versions(spark, scratch):
    docs = [("a", "red apple"), ("a", ""), ("b", "red red pear"), ("c", None), ("d", "Green apple, green pear")]
    frame = lambda rows: spark.createDataFrame(rows, "doc_name string, line string")
    found = lambda index: [tuple(r) for r in search(spark, index, {1: "RED pear", 2: "nothing"}).orderBy("search", "rank").collect()]
    add_documents(frame(docs), f"{scratch}/once")
    add_documents(frame([("a", "an older text: pear"), *docs[2:3]]), f"{scratch}/often")
    add_documents(frame(docs[:2]), f"{scratch}/often")
    add_documents(frame(docs[2:]), f"{scratch}/often")
    assert [r[2] for r in found(f"{scratch}/once")] == ["b", "a", "d"]
    assert found(f"{scratch}/often") == found(f"{scratch}/once")


def test_smoothing_follows_its_rule(spark):
    series = [5, 9, 4, 4, 30, 7, 0, 12, 11]
    levels, errors, want = [0.0] * len(WEIGHTS), [0.0] * len(WEIGHTS), []
    for i, value in enumerate(series):
        errors = [e + abs(value - level) * (i > 0) for e, level in zip(errors, levels)]
        levels = [level + max(w, 1 / (i + 1)) * (value - level) for level, w in zip(levels, WEIGHTS)]
        want.append(levels[errors.index(min(errors))])
    got = spark.createDataFrame([(series,)], "s array<bigint>").select(smoothed_forecasts("s")).first()[0]
    assert got == pytest.approx(want)


def test_forecasts_beat_last_week(spark, sf001):
    rows = incident_trends.crime_weekly_forecast(spark, sf001).collect()
    by_place = {(r.DISTRICT, r.week): r for r in rows}
    assert len(by_place) == len(rows)
    last = max(r.week for r in rows)
    assert all((r.n is None) == (r.week == last) and r.week.weekday() == 0 and r.forecast >= 0 for r in rows)
    recent = [(r, by_place[r.DISTRICT, r.week - timedelta(7)]) for r in rows if last - timedelta(7 * 26) <= r.week < last]
    assert sum(abs(r.n - r.forecast) for r, _ in recent) < sum(abs(r.n - before.n) for r, before in recent)


def test_forecast_weeks(spark):
    # From a Tuesday to a Sunday nine weeks later: eight whole weeks, so only the coming one is forecast.
    first = date(2013, 1, 1)
    days = [first + timedelta(i) for i in range(62)]
    rows = [("A", f"{d.month}/{d.day}/{d.year} 1:00:00 PM", str(i)) for i, d in enumerate(days)]
    told = incident_trends.weekly_forecast(spark.createDataFrame(rows + [("B", "1/9/2013", "x"), ("C", "", "y")], "DISTRICT string, REPORTDATETIME string, CCN string"))
    got = {(r.DISTRICT, r.week, r.n): r.forecast for r in told.collect()}
    assert set(got) == {("A", date(2013, 3, 4), None), ("B", date(2013, 3, 4), None)}
    assert got["A", date(2013, 3, 4), None] == pytest.approx(7)
    assert incident_trends.weekly_forecast(spark.createDataFrame(rows[:20], "DISTRICT string, REPORTDATETIME string, CCN string")).count() == 0


def test_predictions_beat_the_mean_and_see_no_test_ratings(spark, sf001):
    ratings = spark.read.parquet(f"{sf001}/ratings.parquet")
    told = rating_history.prediction_backtest(ratings)
    last = told.agg(F.max("ts")).first()[0]
    learnt = rating_history.valid(ratings).where(F.col("ts") <= last - rating_history.TEST_SECONDS)
    mean = learnt.agg(F.avg("rating")).first()[0]
    ours, plain = told.agg(F.avg((F.col("rating") - F.col("predicted_rating")) ** 2), F.avg((F.col("rating") - mean) ** 2)).first()
    assert ours ** 0.5 <= 0.9 * plain ** 0.5
    changed = ratings.withColumn("rating", F.when(F.col("ts") > last - rating_history.TEST_SECONDS, "1").otherwise(F.col("rating")))
    key = ["userId", "movieId", "ts"]
    other = rating_history.prediction_backtest(changed).select(*key, F.col("predicted_rating").alias("again")).distinct()
    assert told.join(other, key).where(F.abs(F.col("again") - F.col("predicted_rating")) > 1e-3).count() == 0


def test_months_are_replaced_whole(spark, scratch):
    frame = lambda rows: spark.createDataFrame([("u", m, r, t) for m, r, t in rows], "userId string, movieId string, rating string, ts bigint")
    february = 31 * 86_400
    archive = f"{scratch}/archive"
    rating_history.deliver_months(frame([("1", "4", 0), ("1", "4", 0), ("2", " 5", february), ("3", "x", february)]), archive)
    rows = lambda: sorted((r.movieId, r.rating, r.rated_on) for r in rating_history.archived_ratings(spark, archive).collect())
    assert rows() == [("1", 4, "1970-01-01"), ("1", 4, "1970-01-01"), ("2", 5, "1970-02-01")]
    # A corrected February without any valid rating.
    rating_history.deliver_months(frame([("9", None, february)]), archive)
    assert rows() == [("1", 4, "1970-01-01"), ("1", 4, "1970-01-01")]
    assert [r.movieId for r in rating_history.set_aside_ratings(spark, archive).collect()] == ["9"]
