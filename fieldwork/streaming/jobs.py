"""The streaming jobs. Each ``start_*`` function runs one stream over a source DataFrame
until it has caught up; each ``*_result`` function reads the job's output as it stands.

Running aggregates use update mode: the running per-key state lives in the
stream's state store, and each micro-batch merges the keys it changed into the
output table, which holds one row per key after every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldwork.functions import epoch_day, is_valid_rating, modified_epoch_seconds, rating_value, tokens
from fieldwork.plans.rating_history import join_visits, visit_parts
from fieldwork.schemas import INCIDENT_COLUMNS
from fieldwork.sources import drop_header_rows
from fieldwork.streaming.io import (
    batch_writer,
    current_rows,
    merge_writer,
    read_batches,
    run_until_caught_up,
)

RATINGS_OUT = T.StructType([
    T.StructField("userId", T.StringType()), T.StructField("movieId", T.StringType()),
    T.StructField("rating", T.IntegerType()), T.StructField("ts", T.LongType()),
])
RATINGS_RAW = T.StructType([
    T.StructField("userId", T.StringType()), T.StructField("movieId", T.StringType()),
    T.StructField("rating", T.StringType()), T.StructField("ts", T.LongType()),
])


def upsert_stream(aggregated: DataFrame, key: str, out: str, checkpoint: str) -> None:
    """Keep the running aggregate per ``key`` current in the table at ``out``."""
    run_until_caught_up(aggregated.writeStream.outputMode("update").foreachBatch(merge_writer(out, [key])), checkpoint)


# ---- ingest: valid rows to the ratings table, the rest set aside ---------------------------

def start_ratings_ingest(ratings: DataFrame, table: str, quarantine: str, checkpoint: str) -> None:
    def valid(b: DataFrame) -> DataFrame:
        return b.where(is_valid_rating("rating")).select(
            "userId", "movieId", rating_value("rating").alias("rating"), "ts")

    def invalid(b: DataFrame) -> DataFrame:
        return b.where(~is_valid_rating("rating"))

    writer = ratings.writeStream.foreachBatch(batch_writer({table: valid, quarantine: invalid}))
    run_until_caught_up(writer, checkpoint)


def ratings_ingest_result(spark: SparkSession, table: str) -> DataFrame:
    return read_batches(spark, table, RATINGS_OUT).drop("batch_id")


# ---- visits of each user --------------------------------------------------------------------

VISITS = T.StructType([
    T.StructField("userId", T.StringType()), T.StructField("start_ts", T.LongType()), T.StructField("end_ts", T.LongType()),
    T.StructField("n", T.LongType()),
])


def start_visits(ratings: DataFrame, out: str, checkpoint: str) -> None:
    """Keep a table of all users' visits current as ratings arrive, in any order.

    A late rating joins the visit it belongs to, or makes one of two, because each batch joins its own
    visits with those stored for the same users. No time limit applies, and no state is kept outside the table.
    """

    def merge(batch: DataFrame, held: DataFrame) -> DataFrame:
        return join_visits(visit_parts(batch.select("userId", "ts")).unionByName(held.select(*VISITS.names)))

    run_until_caught_up(ratings.writeStream.foreachBatch(merge_writer(out, ["userId"], merge, schema=VISITS)), checkpoint)


def visits_result(spark: SparkSession, out: str) -> DataFrame:
    return current_rows(spark, out, VISITS)


# ---- running per-movie count and mean ------------------------------------------------------

MOVIE_STATS = T.StructType([
    T.StructField("movieId", T.StringType()), T.StructField("n", T.LongType()),
    T.StructField("total", T.LongType()),
])


def start_movie_stats(ratings: DataFrame, out: str, checkpoint: str) -> None:
    agg = ratings.where(is_valid_rating("rating")).groupBy("movieId").agg(
        F.count(F.lit(1)).alias("n"), F.sum(rating_value("rating", "bigint")).alias("total"))
    upsert_stream(agg, "movieId", out, checkpoint)


def movie_stats_result(spark: SparkSession, out: str) -> DataFrame:
    cur = current_rows(spark, out, MOVIE_STATS)
    return cur.select("movieId", "n", (F.col("total") / F.col("n")).alias("avg_rating"))


# ---- running per-auction bid count and highest price ----------------------------------------

AUCTION_MAX = T.StructType([
    T.StructField("auctionId", T.StringType()), T.StructField("n_bids", T.LongType()),
    T.StructField("max_price", T.DoubleType()),
])


def start_auction_max(bids: DataFrame, out: str, checkpoint: str) -> None:
    agg = bids.groupBy("auctionId").agg(F.count(F.lit(1)).alias("n_bids"), F.max("price").alias("max_price"))
    upsert_stream(agg, "auctionId", out, checkpoint)


def auction_max_result(spark: SparkSession, out: str) -> DataFrame:
    return current_rows(spark, out, AUCTION_MAX)


# ---- running incident count per offense ----------------------------------------------------

OFFENSE_COUNTS = T.StructType([T.StructField("OFFENSE", T.StringType()), T.StructField("n", T.LongType())])


def start_offense_counts(incidents: DataFrame, out: str, checkpoint: str) -> None:
    agg = drop_header_rows(incidents, INCIDENT_COLUMNS).groupBy("OFFENSE").agg(F.count(F.lit(1)).alias("n"))
    upsert_stream(agg, "OFFENSE", out, checkpoint)


def offense_counts_result(spark: SparkSession, out: str) -> DataFrame:
    return current_rows(spark, out, OFFENSE_COUNTS)


# ---- current incident per case -------------------------------------------------------------

VERSION_COLUMNS = ["CCN", "REPORTDATETIME", "SHIFT", "OFFENSE", "METHOD", "LASTMODIFIEDDATE"]
CURRENT_INCIDENTS = T.StructType([T.StructField(c, T.StringType()) for c in VERSION_COLUMNS])


def start_incident_upsert(incidents: DataFrame, out: str, checkpoint: str) -> None:
    """Merge arriving report rows into the current-incidents table by CCN.

    The state store keeps, per case, the best version so far: the latest
    modification time (unreadable counts oldest), then the smallest OFFENSE,
    METHOD, SHIFT and REPORTDATETIME. A batch writes the cases whose version it
    replaced, so the table ends equal to the batch answer whatever the arrival
    order of the rows.
    """
    clean = drop_header_rows(incidents, INCIDENT_COLUMNS)
    t = modified_epoch_seconds("LASTMODIFIEDDATE")
    rank = F.struct(
        F.coalesce(-t, F.lit(2**63 - 1)).alias("o0"), F.col("OFFENSE").alias("o1"),
        F.col("METHOD").alias("o2"), F.col("SHIFT").alias("o3"), F.col("REPORTDATETIME").alias("o4"),
        F.col("LASTMODIFIEDDATE").alias("o5"),
    )
    agg = clean.groupBy("CCN").agg(F.min(rank).alias("best")).select(
        "CCN", F.col("best.o4").alias("REPORTDATETIME"), F.col("best.o3").alias("SHIFT"),
        F.col("best.o1").alias("OFFENSE"), F.col("best.o2").alias("METHOD"),
        F.col("best.o5").alias("LASTMODIFIEDDATE"),
    )
    upsert_stream(agg, "CCN", out, checkpoint)


def incident_upsert_result(spark: SparkSession, out: str) -> DataFrame:
    return current_rows(spark, out, CURRENT_INCIDENTS).select(*VERSION_COLUMNS)


# ---- running token counts ------------------------------------------------------------------

WORD_COUNTS = T.StructType([T.StructField("word", T.StringType()), T.StructField("n", T.LongType())])


def start_word_counts(lines: DataFrame, out: str, checkpoint: str) -> None:
    agg = lines.select(F.explode(tokens("line")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    upsert_stream(agg, "word", out, checkpoint)


def word_counts_result(spark: SparkSession, out: str) -> DataFrame:
    return current_rows(spark, out, WORD_COUNTS)


# ---- de-duplication ------------------------------------------------------------------------

def start_ratings_dedup(ratings: DataFrame, out: str, checkpoint: str) -> None:
    """Append each distinct (userId, movieId, rating, ts) row once, however far apart copies arrive.

    The state store remembers every row seen (NULL equal to NULL); the file
    sink's commit log makes each append exactly-once across restarts.
    """
    distinct = ratings.dropDuplicates(["userId", "movieId", "rating", "ts"])
    writer = distinct.writeStream.outputMode("append").format("parquet").option("path", out)
    run_until_caught_up(writer, checkpoint)


def ratings_dedup_result(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(RATINGS_RAW).parquet(out)


# ---- valid ratings per day of their own time ----------------------------------------------

DAILY = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("n", T.LongType()), T.StructField("total", T.LongType()),
])


def start_daily_counts(ratings: DataFrame, out: str, checkpoint: str) -> None:
    """Count valid ratings per UTC day of ``ts``; late rows still update their own day.

    Days are few (one key per calendar day), so the state needs no watermark
    and no late row is ever dropped.
    """
    agg = ratings.where(is_valid_rating("rating")).groupBy(epoch_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(rating_value("rating", "bigint")).alias("total"))
    upsert_stream(agg, "day", out, checkpoint)


def daily_counts_result(spark: SparkSession, out: str) -> DataFrame:
    cur = current_rows(spark, out, DAILY)
    return cur.select("day", "n", (F.col("total") / F.col("n")).alias("avg_rating"))


# ---- hourly counts per movie, closed after a lateness allowance ---------------------------

HOURLY = T.StructType([
    T.StructField("hour_start", T.TimestampType()), T.StructField("movieId", T.StringType()),
    T.StructField("n", T.LongType()),
])


def start_hourly_watermarked(ratings: DataFrame, out: str, checkpoint: str, lateness: str = "2 hours") -> None:
    """Hourly rating counts per movie; an hour is final once the event time seen so far
    passes its end by ``lateness``, and rows arriving after that are dropped.

    Append mode writes each hour once, when it closes, so the output never
    changes after it is written and the state holds only open hours.
    """
    timed = ratings.withColumn("event_time", F.timestamp_seconds("ts")).withWatermark("event_time", lateness)
    agg = timed.groupBy(F.window("event_time", "1 hour"), "movieId").agg(F.count(F.lit(1)).alias("n")).select(
        F.col("window.start").alias("hour_start"), "movieId", "n")
    writer = agg.writeStream.outputMode("append").format("parquet").option("path", out)
    run_until_caught_up(writer, checkpoint)


def hourly_watermarked_result(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(HOURLY).parquet(out)


# ---- set-aside rating rows per reason ------------------------------------------------------

QUARANTINE_COUNTS = T.StructType([T.StructField("reason", T.StringType()), T.StructField("n", T.LongType())])


def start_quarantine_counts(ratings: DataFrame, out: str, checkpoint: str) -> None:
    """Running count of rating rows that are not whole numbers, per reason."""
    from fieldwork.functions import rating_reason

    agg = ratings.where(~is_valid_rating("rating")).groupBy(rating_reason("rating").alias("reason")).agg(
        F.count(F.lit(1)).alias("n"))
    upsert_stream(agg, "reason", out, checkpoint)


def quarantine_counts_result(spark: SparkSession, out: str) -> DataFrame:
    return current_rows(spark, out, QUARANTINE_COUNTS)
