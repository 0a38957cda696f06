"""What raters have in common: films that the same users like, and how long new users stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork.functions import epoch_day, is_valid_rating, rating_value
from fieldwork.operators.joins import attach_counts
from fieldwork.plans.movies import VALID_RATINGS_SQL
from fieldwork.session import cut_lineage
from fieldwork.sources import read_table

LIKED = 4
COMMON_SHARE = 100


def liked_together(ratings: DataFrame, liked: int = LIKED, share: int = COMMON_SHARE) -> DataFrame:
    """Pairs of films that at least one in ``share`` users like both, with their lift.

    A user's current rating decides: the latest, and the largest of several at one time. A film liked by
    fewer users than a pair needs can't be in a pair, so only frequent films are paired, user by user.
    """
    valid = ratings.where(is_valid_rating("rating"))
    good = F.coalesce(rating_value("rating", "decimal(38,0)") >= liked, F.lit(False)).cast("bigint")
    # Time and verdict in one number, so choosing the current rating is a plain maximum.
    current = cut_lineage(valid.groupBy("userId", "movieId").agg(F.max(F.col("ts") * 2 + good).alias("last")).select(
        "userId", "movieId", (F.pmod("last", F.lit(2)) == 1).alias("likes")), "current-verdicts")
    users = current.select("userId").distinct().count()
    likes = current.where("likes").select("userId", "movieId")
    films = cut_lineage(likes.groupBy("movieId").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") * share >= users), "liked-films")
    lists = attach_counts(likes, films, "movieId", likes.count()).groupBy("userId").agg(
        F.sort_array(F.collect_list(F.struct("movieId", "n"))).alias("films"))
    pairs = lists.select("films", F.posexplode("films").alias("at", "a")).select(
        "a", F.explode(F.slice("films", F.col("at") + 2, F.size("films"))).alias("b"))
    both = pairs.groupBy(F.col("a.movieId").alias("movie_a"), F.col("b.movieId").alias("movie_b"),
                         F.col("a.n").alias("n_a"), F.col("b.n").alias("n_b")).agg(F.count(F.lit(1)).alias("n_both"))
    lift = F.col("n_both").cast("double") * users / (F.col("n_a").cast("double") * F.col("n_b"))
    return both.where(F.col("n_both") * share >= users).select("movie_a", "movie_b", "n_both", lift.alias("lift"))


def cohort_retention(ratings: DataFrame) -> DataFrame:
    """Users still rating in each month, by the UTC month of their first valid rating."""
    day = epoch_day("ts")
    months = ratings.where(is_valid_rating("rating") & F.col("ts").isNotNull()).select(
        "userId", (F.year(day) * 12 + F.month(day) - 1).alias("month")).distinct()
    started = months.withColumn("start", F.min("month").over(Window.partitionBy("userId")))
    active = started.groupBy("start", (F.col("month") - F.col("start")).alias("months_since")).agg(F.count(F.lit(1)).alias("n_active"))
    # Everyone of a cohort is active in its first month, so the largest count is the cohort's size.
    size = F.max("n_active").over(Window.partitionBy("start"))
    name = F.format_string("%04d-%02d", F.floor(F.col("start") / 12), F.col("start") % 12 + 1)
    return active.select(name.alias("cohort"), "months_since", "n_active", (F.col("n_active") / size).alias("retention"))


def movies_liked_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of films that many of the same users like."""
    return liked_together(read_table(spark, base_dir, "ratings"))


def ratings_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many of each month's new raters still rate in each later month."""
    return cohort_retention(read_table(spark, base_dir, "ratings"))


# ---- the same in DuckDB's SQL, for comparison ----------------------------------------------

LIKED_TOGETHER_SQL = f"""
WITH c AS (SELECT * FROM ({VALID_RATINGS_SQL}) QUALIFY row_number() OVER (PARTITION BY userId, movieId ORDER BY ts DESC, rating DESC) = 1),
u AS (SELECT count(DISTINCT userId) AS users FROM c),
l AS (SELECT userId, movieId, count(*) OVER (PARTITION BY movieId) AS n FROM c WHERE rating >= 4)
SELECT a.movieId, b.movieId, count(*) AS n_both, count(*) * any_value(users)::DOUBLE / (any_value(a.n) * any_value(b.n))
FROM u, l AS a JOIN l AS b ON a.userId = b.userId AND a.movieId < b.movieId
GROUP BY a.movieId, b.movieId HAVING count(*) >= any_value(users) / 100
"""

COHORT_RETENTION_SQL = f"""
WITH m AS (SELECT DISTINCT userId, date_trunc('month', make_timestamp(ts * 1000000)) AS month FROM ({VALID_RATINGS_SQL})),
s AS (SELECT *, min(month) OVER (PARTITION BY userId) AS start FROM m),
n AS (SELECT start, date_diff('month', start, month) AS since, count(*) AS n FROM s GROUP BY ALL)
SELECT strftime(start, '%Y-%m'), since::INT, n, n / first_value(n) OVER (PARTITION BY start ORDER BY since) FROM n
"""
