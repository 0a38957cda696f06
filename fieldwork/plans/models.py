"""Learned models with Spark ML: offense classifier, post-interaction and auction-price regressors, film recommender.

Features are built with column expressions and encoded with Spark ML
indexers and one-hot encoders, so training and scoring are distributed
passes over the data; no rows are collected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.functions import bid_amount, count_number, is_valid_rating, rating_value, report_date
from fieldwork.operators.indexing import dense_ids
from fieldwork.operators.joins import hot_keys, split_join
from fieldwork.operators.ranking import top_n_per_group
from fieldwork.plans.crime import without_headers as incidents_without_headers
from fieldwork.plans.movies import latest_per_pair
from fieldwork.plans.posts import without_headers as posts_without_headers
from fieldwork.session import cut_lineage, setting
from fieldwork.sources import read_table

# Clock time after the date in a report text: hour, minutes, seconds, AM or PM.
CLOCK = r"\s([0-9]{1,2}):[0-9]{2}:[0-9]{2}\s*(AM|PM)"


def _level(col: str):
    """A categorical value as a non-empty label (ML attribute names cannot be empty)."""
    c = F.col(col)
    return F.when(c.isNull(), "(missing)").when(c == "", "(blank)").otherwise(c).alias(col)


def _categorical(cols: list[str]) -> tuple[list, list[str]]:
    """Index and one-hot encode ``cols``; each stage handles all columns in one pass."""
    idx = [f"{c}_idx" for c in cols]
    vec = [f"{c}_vec" for c in cols]
    stages = [
        StringIndexer(inputCols=cols, outputCols=idx, handleInvalid="keep"),
        OneHotEncoder(inputCols=idx, outputCols=vec, handleInvalid="keep"),
    ]
    return stages, vec


# ---- offense classifier --------------------------------------------------------------------

OFFENSE_FEATURES = ["SHIFT", "METHOD", "DISTRICT", "report_hour", "report_month", "report_weekday"]


def offense_features(incidents: DataFrame) -> DataFrame:
    hour = F.regexp_extract("REPORTDATETIME", CLOCK, 1)
    pm = F.regexp_extract("REPORTDATETIME", CLOCK, 2) == "PM"
    hour24 = F.when(hour != "", (hour.cast("int") % 12 + F.when(pm, 12).otherwise(0)).cast("string"))
    d = report_date("REPORTDATETIME")
    return incidents.select(
        "CCN", "OFFENSE", _level("SHIFT"), _level("METHOD"), _level("DISTRICT"),
        F.coalesce(hour24, F.lit("unknown")).alias("report_hour"),
        F.coalesce(F.month(d).cast("string"), F.lit("unknown")).alias("report_month"),
        F.coalesce(F.dayofweek(d).cast("string"), F.lit("unknown")).alias("report_weekday"),
    )


def fit_offense_classifier(features: DataFrame) -> PipelineModel:
    """Multinomial logistic regression of OFFENSE on one-hot encoded shift, method, district and time."""
    stages, vectors = _categorical(OFFENSE_FEATURES)
    label = StringIndexer(inputCol="OFFENSE", outputCol="label", handleInvalid="skip")
    assemble = VectorAssembler(inputCols=vectors, outputCol="features")
    lr = LogisticRegression(family="multinomial", maxIter=30, regParam=0.001)
    return Pipeline(stages=[label, *stages, assemble, lr]).fit(features)


def predict_offense(model: PipelineModel, features: DataFrame) -> DataFrame:
    labels = model.stages[0].labels
    scored = model.transform(features)
    named = IndexToString(inputCol="prediction", outputCol="predicted_offense", labels=labels).transform(scored)
    return named.select("CCN", "OFFENSE", "predicted_offense",
                        F.array_max(vector_to_array("probability")).alias("confidence"))


def crime_offense_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the offense classifier on every incident row and score every row."""
    features = offense_features(incidents_without_headers(read_table(spark, base_dir, "incidents")))
    return predict_offense(fit_offense_classifier(features), features)


# ---- post interactions regressor -----------------------------------------------------------

POST_FEATURES = ["type", "category", "post_month_n", "post_weekday_n", "post_hour_n", "paid"]


def post_features(posts: DataFrame) -> DataFrame:
    return posts.select(
        _level("type"), _level("category"), _level("paid"), "post_month", "post_weekday", "post_hour",
        F.coalesce(count_number("post_month").cast("string"), F.lit("unknown")).alias("post_month_n"),
        F.coalesce(count_number("post_weekday").cast("string"), F.lit("unknown")).alias("post_weekday_n"),
        F.coalesce(count_number("post_hour").cast("string"), F.lit("unknown")).alias("post_hour_n"),
        count_number("total_interactions").cast("double").alias("total_interactions"),
    )


def fit_interactions_model(features: DataFrame) -> PipelineModel:
    """Least-squares regression of total interactions on one-hot encoded type, category, timing, paid."""
    stages, vectors = _categorical(POST_FEATURES)
    assemble = VectorAssembler(inputCols=vectors, outputCol="features")
    lr = LinearRegression(labelCol="total_interactions", regParam=0.01, elasticNetParam=0.0)
    return Pipeline(stages=[*stages, assemble, lr]).fit(features.where(F.col("total_interactions").isNotNull()))


def posts_interactions_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the interactions model on posts with a known total and predict every post."""
    features = post_features(posts_without_headers(read_table(spark, base_dir, "posts")))
    model = fit_interactions_model(features)
    return model.transform(features).select(
        "type", "category", "post_month", "post_weekday", "post_hour", "paid", "total_interactions",
        F.col("prediction").alias("predicted_interactions"))


# ---- auction price regressor ---------------------------------------------------------------

PRICE_FOLDS = 3


def auction_features(bids: DataFrame) -> DataFrame:
    """One row per auction: closing price, and what is known when it opens."""
    opened = bids.groupBy("auctionId").agg(
        F.max("price").alias("price"), F.min("item").alias("item"), F.min("daystolive").alias("daystolive"), F.min(bid_amount("openbid")).alias("open"))
    usable = F.col("open") > 0
    return opened.select("auctionId", "price", _level("item"), _level("daystolive"), F.when(usable, F.log("open")).otherwise(0.0).alias("log_open"),
                         F.when(usable, 0.0).otherwise(1.0).alias("no_open"), F.when(F.col("price") > 0, F.log("price")).alias("log_price"))


def predict_prices(features: DataFrame, folds: int = PRICE_FOLDS) -> DataFrame:
    """Predict every auction's price by a model fitted on the other folds, so never on itself.

    Logarithms of prices are fitted: errors then count in proportion to the price, and predictions are above 0. Without
    any priced auction in the other folds the prediction is 1.
    """
    features = cut_lineage(features.withColumn("fold", F.pmod(F.xxhash64("auctionId"), F.lit(folds))), "auction-features")
    stages, vectors = _categorical(["item", "daystolive"])
    assemble = VectorAssembler(inputCols=[*vectors, "log_open", "no_open"], outputCol="features")
    pipeline = Pipeline(stages=[*stages, assemble, LinearRegression(labelCol="log_price", regParam=0.001)])
    predicted = []
    for fold in range(folds):
        own, others = features.where(F.col("fold") == fold), features.where((F.col("fold") != fold) & F.col("log_price").isNotNull())
        scored = own.withColumn("prediction", F.lit(0.0)) if others.isEmpty() else pipeline.fit(others).transform(own)
        # Within the range of numbers, however odd the opening bid.
        price = F.exp(F.least(F.greatest("prediction", F.lit(-500.0)), F.lit(500.0)))
        predicted.append(scored.select("auctionId", "price", price.alias("predicted_price")))
    return reduce(DataFrame.unionByName, predicted)


def auctions_price_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict each auction's closing price from its item, opening bid and length."""
    return predict_prices(auction_features(read_table(spark, base_dir, "bids")))


# ---- film recommender ----------------------------------------------------------------------

RECOMMENDATIONS = 10
#: So many users and films are scored together.
USER_BLOCK = 1024
FILM_BLOCK = 4096


def indexed_ratings(ratings: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Every user's current valid rating of every film as ``u, i, r``, and the tables that name ``u`` and ``i``.

    Films that the catalogue lacks count too: they tell about their raters' taste.
    """
    current = cut_lineage(latest_per_pair(ratings).where("userId is not null and movieId is not null and rating is not null").select(
        "userId", "movieId", F.col("rating").cast("float").alias("r")), "current-ratings")
    users = cut_lineage(dense_ids(current, "userId", "u"), "user-ids")
    films = cut_lineage(dense_ids(current, "movieId", "i"), "film-ids")
    popular = cut_lineage(hot_keys(current, "movieId"), "popular-films")
    indexed = split_join(current, films, "movieId", popular).join(users, "userId").select("u", "i", "r")
    return cut_lineage(indexed, "indexed-ratings"), users, films


def _blocks(factors: DataFrame, name: str, size: int) -> DataFrame:
    """Factors of ``size`` consecutive ids per row: ``<name>_block``, the ids and, one after the other, their factors."""
    rows = factors.groupBy(F.floor(F.col("id") / size).alias(f"{name}_block")).agg(F.collect_list(F.struct("id", "features")).alias("rows"))
    return rows.select(f"{name}_block", F.col("rows.id").alias(f"{name}_ids"), F.flatten("rows.features").alias(f"{name}_factors"))


def _best(scored: pd.DataFrame, most: int) -> pd.DataFrame:
    return scored.sort_values(["u", "score", "i"], ascending=[True, False, True]).groupby("u").head(most)


def candidates(model: ALSModel, rated: DataFrame, k: int, others: int, n_films: int, among: DataFrame | None = None) -> DataFrame:
    """``u, i, score``: at least the ``k + others`` best of ``n_films`` films that each user has not rated, of those in ``among`` if given.

    Blocks of users meet blocks of films. A task leaves out rated films before it ranks the rest, so what it hands on
    does not grow with the number of films, nor with what a user has rated.
    """
    most = min(n_films, k + others)
    films = model.itemFactors if among is None else model.itemFactors.join(among.select(F.col("i").alias("id")), "id", "left_semi")
    # A rating's place in the table of scores of its two blocks.
    place = (F.col("u") % USER_BLOCK * FILM_BLOCK + F.col("i") % FILM_BLOCK).cast("int")
    places = rated.groupBy(F.floor(F.col("u") / USER_BLOCK).alias("user_block"), F.floor(F.col("i") / FILM_BLOCK).alias("film_block")).agg(
        F.collect_list(place).alias("places")).groupBy("user_block").agg(F.map_from_entries(F.collect_list(F.struct("film_block", "places"))).alias("rated"))
    spark = rated.sparkSession
    users = _blocks(model.userFactors, "user", USER_BLOCK).join(places, "user_block").repartition(4 * spark.sparkContext.defaultParallelism, "user_block")
    pairs = users.crossJoin(cut_lineage(_blocks(films, "film", FILM_BLOCK), "film-blocks")).select(
        "user_block", "user_ids", "user_factors", "film_ids", "film_factors", F.col("rated")[F.col("film_block")].alias("rated"))

    def ranked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, held = None, None
        for batch in batches:
            for user_block, user_ids, user_factors, film_ids, film_factors, seen in batch.itertuples(index=False):
                scores = np.full((USER_BLOCK, FILM_BLOCK), -np.inf, "float32")
                scores[np.ix_(user_ids % USER_BLOCK, film_ids % FILM_BLOCK)] = (
                    user_factors.reshape(len(user_ids), -1) @ film_factors.reshape(len(film_ids), -1).T)
                if seen is not None:
                    scores.reshape(-1)[seen] = -np.inf
                cut = max(FILM_BLOCK - most, 0)
                least = np.partition(scores, cut, axis=1)[:, cut, None]
                u, i = np.nonzero((scores >= least) & (scores > -np.inf))
                found = _best(pd.DataFrame({"u": u + user_block * USER_BLOCK, "i": i + film_ids[0] // FILM_BLOCK * FILM_BLOCK, "score": scores[u, i]}), most)
                # The films of one block of users mostly come one after the other: only the best of all are handed on.
                if held is not None and user_block == block:
                    found = _best(pd.concat([held, found]), most)
                elif held is not None:
                    yield held
                block, held = user_block, found
        if held is not None:
            yield held

    # Every row is two blocks, so a few make a large batch.
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "16"):
        return cut_lineage(pairs.mapInPandas(ranked, "u bigint, i bigint, score float"), "candidates")


def recommend_unrated(ratings: DataFrame, movies: DataFrame, k: int = RECOMMENDATIONS, seed: int = 7) -> DataFrame:
    """Top ``k`` catalogued films each user has not rated, scored by an ALS factor model of valid ratings.

    Rated and uncatalogued films are removed before the model ranks the others.
    """
    indexed, users, films = indexed_ratings(ratings)
    model = ALS(userCol="u", itemCol="i", ratingCol="r", rank=10, maxIter=10, regParam=0.1,
                coldStartStrategy="drop", seed=seed).fit(indexed)
    catalogued = cut_lineage(films.join(movies.select("movieId").distinct(), "movieId", "left_semi"), "catalogued-films")
    n_films = films.count()
    if not n_films:
        return users.select("userId", F.lit(0).alias("rank"), F.lit("").alias("movieId"), F.lit(0.0).cast("float").alias("score"))
    unrated = candidates(model, indexed, k, 0, n_films, catalogued).join(catalogued, "i")
    top = top_n_per_group(unrated, ["u"], [F.desc("score"), F.asc("i")], k)
    return top.join(users, "u").select("userId", "rank", "movieId", "score")


def ratings_recommend_top10(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten unrated films per user from an ALS model of all valid ratings."""
    return recommend_unrated(read_table(spark, base_dir, "ratings"), read_table(spark, base_dir, "movies"))
