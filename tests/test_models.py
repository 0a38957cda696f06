"""Learned models: held-out quality against simple baselines, and exact recommendation rules."""

import statistics

import pytest
from pyspark.sql import functions as F

from fieldwork.plans import models
from fieldwork.plans.crime import without_headers as clean_incidents
from fieldwork.plans.posts import without_headers as clean_posts
from fieldwork.schemas import BIDS
from fieldwork.sources import read_table


def _split(df, key):
    h = F.abs(F.xxhash64(key, F.monotonically_increasing_id())) % 5
    return df.where(h != 0), df.where(h == 0)


def test_offense_classifier_beats_majority_on_held_out(spark, sf001):
    feats = models.offense_features(clean_incidents(read_table(spark, sf001, "incidents"))).cache()
    train, test = _split(feats, "CCN")
    model = models.fit_offense_classifier(train)
    scored = models.predict_offense(model, test)
    acc = scored.agg(F.avg((F.col("OFFENSE") == F.col("predicted_offense")).cast("double"))).collect()[0][0]
    majority = train.groupBy("OFFENSE").count().orderBy(F.desc("count")).first()["OFFENSE"]
    base = test.agg(F.avg((F.col("OFFENSE") == majority).cast("double"))).collect()[0][0]
    assert acc >= base - 0.01


def test_interactions_model_beats_mean_on_held_out(spark, sf001):
    feats = models.post_features(clean_posts(read_table(spark, sf001, "posts"))).cache()
    train, test = _split(feats.where(F.col("total_interactions").isNotNull()), "type")
    model = models.fit_interactions_model(train)
    mean = train.agg(F.avg("total_interactions")).collect()[0][0]
    pred = model.transform(test)
    rmse = pred.agg(F.sqrt(F.avg((F.col("prediction") - F.col("total_interactions")) ** 2))).collect()[0][0]
    base = test.agg(F.sqrt(F.avg((F.lit(mean) - F.col("total_interactions")) ** 2))).collect()[0][0]
    assert rmse <= base * 1.05


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recommendations_are_unrated_and_complete(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    recs = models.ratings_recommend_top10(spark, base).cache()
    ratings = read_table(spark, base, "ratings").where("rating IS NOT NULL AND trim(rating) RLIKE '^[+-]?[0-9]+$'")
    movies = read_table(spark, base, "movies").select("movieId").distinct()
    rated = ratings.join(movies, "movieId").select("userId", "movieId").distinct()
    assert recs.join(rated, ["userId", "movieId"]).count() == 0
    n_movies = movies.count()
    want = rated.groupBy("userId").agg(F.least(F.lit(10), F.lit(n_movies) - F.count("*")).alias("want"))
    got = recs.groupBy("userId").agg(F.count("*").alias("got"), F.max("rank").alias("top"))
    cmp = want.join(got, "userId", "left").where(F.coalesce("got", F.lit(0)) != F.col("want"))
    assert cmp.count() == 0


def test_classifier_finds_a_planted_relation(spark):
    # Made-up incidents: shift and method decide the offense.
    rows = [(str(i), {"DAY": "THEFT", "EVENING": "ROBBERY"}[s] if m == "GUN" else "ARSON", s, m, f"D{i % 7}", f"{i % 12 + 1}/3/2013 9:05:07 PM")
            for i in range(600) for s, m in [(("DAY", "EVENING")[i % 2], ("GUN", "KNIFE", "OTHERS")[i // 2 % 3])]]
    feats = models.offense_features(spark.createDataFrame(rows, ["CCN", "OFFENSE", "SHIFT", "METHOD", "DISTRICT", "REPORTDATETIME"]))
    train, test = _split(feats, "CCN")
    scored = models.predict_offense(models.fit_offense_classifier(train), test).collect()
    assert sum(r["OFFENSE"] == r["predicted_offense"] for r in scored) > 0.95 * len(scored) > 0


def test_interactions_model_finds_a_planted_relation(spark):
    # Made-up posts: type and category add up to the number of interactions.
    rows = [(t, str(c), "0", str(i % 12 + 1), str(i % 7 + 1), str(i % 24), str(100 * (t == "Photo") + 10 * c))
            for i in range(600) for t, c in [(("Photo", "Link")[i % 2], i // 2 % 3 + 1)]]
    feats = models.post_features(spark.createDataFrame(rows, ["type", "category", "paid", "post_month", "post_weekday", "post_hour", "total_interactions"]))
    train, test = _split(feats, "post_hour")
    pred = models.fit_interactions_model(train).transform(test).collect()
    assert pred and max(abs(r["prediction"] - r["total_interactions"]) for r in pred) < 5


def test_uncatalogued_films_train_the_recommender_and_candidates_are_bounded(spark):
    # Made-up ratings: one user has rated 200 films, the others up to 10, and film x is not in the catalogue.
    rows = [("heavy", f"m{i}", "4", i) for i in range(200)] + [(f"u{u}", f"m{i * u % 300}", "3", i) for u in range(1, 40) for i in range(10)]
    ratings = spark.createDataFrame(rows + [("u1", "x", "5", 1), ("u1", "x", "2", 2), ("u2", None, "2", 2)], "userId string, movieId string, rating string, ts bigint")
    indexed, users, films = models.indexed_ratings(ratings)
    x = indexed.join(films.where("movieId = 'x'"), "i").join(users, "u").collect()
    assert [(r["userId"], r["r"]) for r in x] == [("u1", 2.0)]
    model = models.ALS(userCol="u", itemCol="i", ratingCol="r", rank=2, maxIter=1, seed=1).fit(indexed)
    sizes = models.candidates(model, indexed, 10, 1, films.count()).groupBy("u").count().join(users, "u").collect()
    assert all(r["count"] <= 10 + 1 + 32 for r in sizes if r["userId"] != "heavy") and len(sizes) == 40
    recs = models.recommend_unrated(ratings, films.where("movieId <> 'x'").select("movieId"))
    assert {r["count"] for r in recs.groupBy("userId").count().collect()} == {10} and recs.where("movieId = 'x'").count() == 0


def test_candidates_are_the_best_unrated_films_however_many_are_not_catalogued(spark, monkeypatch):
    # Made-up ratings of 60 films, of which the catalogue has every fourth; small blocks, so that users and films take several.
    monkeypatch.setattr(models, "USER_BLOCK", 8)
    monkeypatch.setattr(models, "FILM_BLOCK", 16)
    rows = [(u, i, float((u * i) % 5 + 1)) for u in range(20) for i in range(60) if (u + i) % 3 == 0 or u == 7]
    rated = spark.createDataFrame(rows, "u bigint, i bigint, r float")
    model = models.ALS(userCol="u", itemCol="i", ratingCol="r", rank=3, maxIter=2, seed=1).fit(rated)
    users, films = ({r["id"]: r["features"] for r in f.collect()} for f in (model.userFactors, model.itemFactors))
    seen = {(u, i) for u, i, _ in rows}
    got = models.candidates(model, rated, 4, 0, 60, spark.range(0, 60, 4).toDF("i")).collect()
    assert {r["u"] for r in got} == set(users) - {7}
    for u in set(users) - {7}:
        score = {i: sum(a * b for a, b in zip(users[u], films[i])) for i in range(0, 60, 4) if (u, i) not in seen}
        mine = sorted(((r["score"], r["i"]) for r in got if r["u"] == u), reverse=True)
        assert len(mine) <= 4 * 4 and all(abs(s - score[i]) < 1e-4 for s, i in mine)
        assert all(abs(s - best) < 1e-4 for (s, _), best in zip(mine[:4], sorted(score.values(), reverse=True)[:4], strict=True))


def test_auction_prices_are_predicted_far_better_than_by_their_median(spark, sf001):
    rows = models.auctions_price_model(spark, sf001).collect()
    assert len(rows) == len({r["auctionId"] for r in rows}) == read_table(spark, sf001, "bids").select("auctionId").distinct().count()
    assert all(0 < r["predicted_price"] < float("inf") for r in rows)
    priced = [(r["price"], r["predicted_price"]) for r in rows if r["price"]]
    middle = statistics.median(p for p, _ in priced)
    error = statistics.median(abs(q - p) / p for p, q in priced)
    assert error <= statistics.median(abs(middle - p) / p for p, _ in priced) / 2


def test_auction_prices_without_any_known_price(spark):
    # Made-up bids for this test.
    bids = spark.createDataFrame([(str(i), "1", "0", "b", "1", "x", None, "", "7") for i in range(5)], BIDS)
    assert {r["predicted_price"] for r in models.predict_prices(models.auction_features(bids)).collect()} == {1.0}
