"""The streaming jobs run over stored tables: each reads its table as a stream into a
fresh folder below the checkpoint folder, runs until caught up, and returns the output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldwork.session import work_dir
from fieldwork.streaming import jobs
from fieldwork.streaming.io import stream_table


def ratings_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid rating rows ingested exactly once into the ratings table."""
    root = work_dir(spark, "ratings-ingest")
    jobs.start_ratings_ingest(stream_table(spark, base_dir, "ratings"), f"{root}/table",
                              f"{root}/quarantine", f"{root}/_checkpoint")
    return jobs.ratings_ingest_result(spark, f"{root}/table")


def ratings_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every user's visits, kept up to date from streamed ratings."""
    root = work_dir(spark, "visits")
    jobs.start_visits(stream_table(spark, base_dir, "ratings"), f"{root}/out", f"{root}/_checkpoint")
    return jobs.visits_result(spark, f"{root}/out")


def ratings_stream_movie_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running count and mean of valid ratings per movie."""
    root = work_dir(spark, "movie-stats")
    jobs.start_movie_stats(stream_table(spark, base_dir, "ratings"), f"{root}/out", f"{root}/_checkpoint")
    return jobs.movie_stats_result(spark, f"{root}/out")


def bids_stream_auction_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running bid count and highest price per auction."""
    root = work_dir(spark, "auction-max")
    jobs.start_auction_max(stream_table(spark, base_dir, "bids"), f"{root}/out", f"{root}/_checkpoint")
    return jobs.auction_max_result(spark, f"{root}/out")


def crime_stream_offense_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running incident count per offense."""
    root = work_dir(spark, "offense-counts")
    jobs.start_offense_counts(stream_table(spark, base_dir, "incidents"), f"{root}/out", f"{root}/_checkpoint")
    return jobs.offense_counts_result(spark, f"{root}/out")


def crime_stream_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current incidents, one per case, upserted as reports stream in."""
    root = work_dir(spark, "incident-upsert")
    jobs.start_incident_upsert(stream_table(spark, base_dir, "incidents"), f"{root}/out", f"{root}/_checkpoint")
    return jobs.incident_upsert_result(spark, f"{root}/out")


def words_stream_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running token counts."""
    root = work_dir(spark, "word-counts")
    jobs.start_word_counts(stream_table(spark, base_dir, "text_lines"), f"{root}/out", f"{root}/_checkpoint")
    return jobs.word_counts_result(spark, f"{root}/out")


def ratings_stream_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct rating row written once."""
    root = work_dir(spark, "ratings-dedup")
    jobs.start_ratings_dedup(stream_table(spark, base_dir, "ratings"), f"{root}/out", f"{root}/_checkpoint")
    return jobs.ratings_dedup_result(spark, f"{root}/out")


def ratings_stream_daily_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid ratings per UTC day of their own time."""
    root = work_dir(spark, "daily-counts")
    jobs.start_daily_counts(stream_table(spark, base_dir, "ratings"), f"{root}/out", f"{root}/_checkpoint")
    return jobs.daily_counts_result(spark, f"{root}/out")


def ratings_stream_hourly_watermarked(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closed hourly rating counts per movie."""
    root = work_dir(spark, "hourly")
    jobs.start_hourly_watermarked(stream_table(spark, base_dir, "ratings"), f"{root}/out", f"{root}/_checkpoint")
    return jobs.hourly_watermarked_result(spark, f"{root}/out")


# ---- reference SQL (DuckDB) for the final results, used by the tests -----------------------

_VALID = """SELECT userId, movieId, CAST(trim(rating) AS BIGINT) AS rating, ts FROM ratings
WHERE regexp_full_match(trim(rating), '[+-]?[0-9]+')"""
INGEST_SQL = f"SELECT userId, movieId, CAST(rating AS INTEGER) AS rating, ts FROM ({_VALID})"
MOVIE_STATS_SQL = f"SELECT movieId, count(*) AS n, avg(rating) AS avg_rating FROM ({_VALID}) GROUP BY movieId"
AUCTION_MAX_SQL = "SELECT auctionId, count(*) AS n_bids, max(price) AS max_price FROM bids GROUP BY auctionId"
DEDUP_SQL = "SELECT DISTINCT userId, movieId, rating, ts FROM ratings"
DAILY_COUNTS_SQL = f"""SELECT make_date(1970, 1, 1) + CAST(floor(ts / 86400) AS INTEGER) AS day,
  count(*) AS n, avg(rating) AS avg_rating FROM ({_VALID}) GROUP BY 1"""


def ratings_stream_quarantine_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running counts of set-aside rating rows per reason."""
    root = work_dir(spark, "quarantine-counts")
    jobs.start_quarantine_counts(stream_table(spark, base_dir, "ratings"), f"{root}/out", f"{root}/_checkpoint")
    return jobs.quarantine_counts_result(spark, f"{root}/out")


QUARANTINE_COUNTS_SQL = """SELECT CASE WHEN rating IS NULL THEN 'missing' WHEN trim(rating) = '' THEN 'empty'
  ELSE 'not_integer' END AS reason, count(*) AS n
FROM ratings WHERE rating IS NULL OR NOT regexp_full_match(trim(rating), '[+-]?[0-9]+') GROUP BY 1"""


def crime_stream_latest_by_district(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current-incident counts per district, kept up to date from streamed report rows."""
    from fieldwork.streaming import districts

    root = work_dir(spark, "district-counts")
    districts.start_district_counts(stream_table(spark, base_dir, "incidents"), f"{root}/out", f"{root}/_checkpoint")
    return districts.district_counts_result(spark, f"{root}/out")
