"""Ratings over time: what a film's ratings were before each new one, how well they foretell it, users' visits, exports by film, an archive by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork.functions import epoch_day, rating_value
from fieldwork.operators.bias_model import fit_biases
from fieldwork.operators.layout import file_ranges, write_in_ranges
from fieldwork.operators.running import totals_before
from fieldwork.session import cut_lineage, work_dir
from fieldwork.sinks.files import delivery_number
from fieldwork.sources import read_table

HOUR = 3600
#: A pause of so many seconds ends a visit.
PAUSE = 1800
EXPORT_FILES = 16
#: Ratings of the last so many seconds are predicted from those before.
TEST_SECONDS = 365 * 86_400
REGULARISATION = 10.0


def valid(ratings: DataFrame) -> DataFrame:
    """``userId, movieId, ts, rating`` of the rows whose rating is a whole number."""
    return ratings.select("userId", "movieId", "ts", rating_value("rating").alias("rating")).where("rating is not null")


def mean_before(ratings: DataFrame) -> DataFrame:
    """Every valid rating with the number and mean of the film's valid ratings at earlier times.

    Ratings at the same time don't count for each other, so none has a part in its own mean.
    """
    told = totals_before(valid(ratings), ["movieId"], "ts", {"n_before": F.lit(1), "sum_before": F.col("rating")}, HOUR)
    return told.select("userId", "movieId", "ts", "rating", F.col("n_before").cast("bigint").alias("n_before"),
                       F.when(F.col("n_before") > 0, F.col("sum_before") / F.col("n_before")).alias("mean_before"))


def join_visits(parts: DataFrame, pause: int = PAUSE) -> DataFrame:
    """Visits ``userId, start_ts, end_ts, n`` from parts of visits with the same columns, in any order and overlapping or not."""
    by_start = Window.partitionBy("userId").orderBy("start_ts", "end_ts")
    last = F.max("end_ts").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    begun = parts.withColumn("_new", F.coalesce(F.col("start_ts") - last >= pause, F.lit(True)).cast("int"))
    return begun.withColumn("_visit", F.sum("_new").over(by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow))).groupBy(
        "userId", "_visit").agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), F.sum("n").alias("n")).drop("_visit")


def visit_parts(ratings: DataFrame, pause: int = PAUSE) -> DataFrame:
    """Ratings of a user within one stretch of ``pause`` seconds, which always are of one visit.

    They are put together before anything is sorted, so a user with very many ratings is one row per stretch.
    """
    return ratings.groupBy("userId", F.floor(F.col("ts") / pause).alias("_stretch")).agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("n")).drop("_stretch")


def visits(ratings: DataFrame, pause: int = PAUSE) -> DataFrame:
    """``userId, start_ts, end_ts, n`` of every visit: ratings of a user that follow one another within less than ``pause`` seconds."""
    return join_visits(visit_parts(ratings, pause), pause)


def export_by_film(ratings: DataFrame, path: str, files: int = EXPORT_FILES) -> DataFrame:
    """Write all ratings to ``files`` files of about equal size, each with one range of films, and tell what each holds."""
    write_in_ranges(ratings, path, "movieId", files)
    return file_ranges(ratings.sparkSession, path, "movieId").select(
        "file_no", F.col("first").alias("first_movie"), F.col("last").alias("last_movie"), "n")


def prediction_backtest(ratings: DataFrame, test_seconds: int = TEST_SECONDS, lam: float = REGULARISATION) -> DataFrame:
    """The ratings of the last ``test_seconds``, each with ``predicted_rating`` as it would have been predicted before them.

    The prediction is the mean earlier rating plus what user and film deviate from it. Users and films without earlier ratings deviate by nothing.
    """
    known = cut_lineage(valid(ratings), "valid-ratings")
    last = known.agg(F.max("ts")).first()[0] or 0
    earlier = known.where(F.col("ts") <= last - test_seconds).select("userId", "movieId", F.col("rating").cast("double").alias("r"))
    mean, users, films = fit_biases(earlier, "userId", "movieId", "r", lam)
    return known.where(F.col("ts") > last - test_seconds).join(users.withColumnRenamed("b", "of_user"), "userId", "left").join(
        films.withColumnRenamed("b", "of_film"), "movieId", "left").select("userId", "movieId", "ts", "rating", (
            F.lit(mean) + F.coalesce("of_user", F.lit(0.0)) + F.coalesce("of_film", F.lit(0.0))).alias("predicted_rating"))


_ARCHIVE = "userId string, movieId string, rating string, ts bigint, month string, delivery bigint"


def deliver_months(ratings: DataFrame, archive: str) -> None:
    """Add all ratings of one or more months (UTC) to the folder ``archive``, in place of what it held of these months.

    Files are only added. The list of months is written last, and readers go by the latest delivery it names for a month. So a
    failed delivery changes nothing and can be repeated, and nobody reads a month that is half written.
    """
    delivery = delivery_number()
    rows = f"{archive}/rows/delivery={delivery}"
    ratings.select("userId", "movieId", "rating", "ts", F.date_format(epoch_day("ts"), "yyyy-MM").alias("month")).hint(
        "rebalance", "month").write.partitionBy("month").parquet(rows)
    ratings.sparkSession.read.schema("userId string, month string").parquet(rows).select("month").distinct().coalesce(1).write.parquet(
        f"{archive}/months/delivery={delivery}")


def _delivered(spark: SparkSession, archive: str) -> DataFrame:
    latest = spark.read.schema("month string, delivery bigint").parquet(f"{archive}/months").groupBy("month").agg(F.max("delivery").alias("delivery"))
    # One row per month, so small enough for every task.
    return spark.read.schema(_ARCHIVE).parquet(f"{archive}/rows").join(F.broadcast(latest), ["month", "delivery"])


def archived_ratings(spark: SparkSession, archive: str) -> DataFrame:
    """``userId, movieId, rating, ts, rated_on`` of every valid rating in the archive; a filter on ``month`` reads that month only."""
    return _delivered(spark, archive).withColumn("rating", rating_value("rating")).where("rating is not null").select(
        "userId", "movieId", "rating", "ts", epoch_day("ts").cast("string").alias("rated_on"), "month")


def set_aside_ratings(spark: SparkSession, archive: str) -> DataFrame:
    """The archive's rows whose rating is no whole number, unchanged."""
    return _delivered(spark, archive).where(rating_value("rating").isNull()).select("userId", "movieId", "rating", "ts", "month")


# ---- queries over stored tables ------------------------------------------------------------

def ratings_mean_before(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid rating with the mean rating that its film had before it."""
    return mean_before(read_table(spark, base_dir, "ratings"))


def ratings_balanced_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """All ratings written to sixteen files of about equal size, each with one range of films."""
    return export_by_film(read_table(spark, base_dir, "ratings"), work_dir(spark, "ratings-by-film"))


def ratings_prediction_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last year's ratings, each with its prediction from earlier years."""
    return prediction_backtest(read_table(spark, base_dir, "ratings"))


def ratings_archive_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ratings in an archive divided by month, after its latest month was delivered a second time."""
    ratings = read_table(spark, base_dir, "ratings")
    archive = work_dir(spark, "ratings-archive")
    deliver_months(ratings, archive)
    month = F.date_trunc("month", epoch_day("ts"))
    latest = ratings.agg(F.max("ts").alias("ts")).select(F.unix_date(month.cast("date")).cast("bigint") * 86_400).first()[0]
    deliver_months(ratings.where(F.col("ts") >= latest), archive)
    return archived_ratings(spark, archive).drop("month")


# ---- the same in DuckDB's SQL, for comparison ----------------------------------------------

MEAN_BEFORE_SQL = """
WITH v AS (SELECT userId, movieId, ts, TRY_CAST(trim(rating) AS INTEGER) AS rating FROM ratings WHERE regexp_full_match(trim(rating), '[+-]?[0-9]+'))
SELECT userId, movieId, ts, rating, count(*) OVER w AS n_before, avg(rating) OVER w AS mean_before FROM v WHERE rating IS NOT NULL
WINDOW w AS (PARTITION BY movieId ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

VISITS_SQL = """
WITH r AS (SELECT userId, ts, ts - lag(ts) OVER (PARTITION BY userId ORDER BY ts) < 1800 AS same FROM ratings),
v AS (SELECT userId, ts, sum(CASE WHEN same THEN 0 ELSE 1 END) OVER (PARTITION BY userId ORDER BY ts RANGE UNBOUNDED PRECEDING) AS visit FROM r)
SELECT userId, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n FROM v GROUP BY userId, visit
"""

ARCHIVE_SQL = """
SELECT userId, movieId, TRY_CAST(trim(rating) AS INTEGER) AS rating, ts, strftime(make_timestamp(ts * 1000000), '%Y-%m-%d') AS rated_on
FROM ratings WHERE regexp_full_match(trim(rating), '[+-]?[0-9]+') AND TRY_CAST(trim(rating) AS INTEGER) IS NOT NULL
"""
