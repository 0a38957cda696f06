"""Streams: final results equal the batch answers, across restarts and in any arrival order."""

import glob
import os
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldwork.plans import crime, rating_history, words
from fieldwork.schemas import TABLE_SCHEMAS
from fieldwork.session import setting
from fieldwork.streaming import districts, jobs, queries
from fieldwork.streaming.io import current_rows, merge_writer, stream_files
from tests.oracle import check, duck, rows_equal

CASES = [
    (queries.ratings_stream_ingest, queries.INGEST_SQL),
    (queries.ratings_sessions, rating_history.VISITS_SQL),
    (queries.ratings_stream_movie_stats, queries.MOVIE_STATS_SQL),
    (queries.bids_stream_auction_max, queries.AUCTION_MAX_SQL),
    (queries.crime_stream_offense_counts, crime.BY_OFFENSE_SQL),
    (queries.crime_stream_upsert, crime.LATEST_INCIDENTS_SQL),
    (queries.words_stream_count, words.WORD_COUNT_SQL),
    (queries.ratings_stream_dedup, queries.DEDUP_SQL),
    (queries.ratings_stream_daily_counts, queries.DAILY_COUNTS_SQL),
    (queries.ratings_stream_quarantine_counts, queries.QUARANTINE_COUNTS_SQL),
    (queries.crime_stream_latest_by_district, crime.LATEST_BY_DISTRICT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_final_equals_batch(spark, odd, query, sql):
    check(query(spark, odd), odd, sql)


def _stage_shuffled(spark, base, table, folder, parts, seed):
    """Split a table into ``parts`` files, rows shuffled, to feed a stream in pieces."""
    df = spark.read.parquet(f"{base}/{table}.parquet").withColumn("_r", F.rand(seed))
    pieces = df.randomSplit([1.0] * parts, seed)
    names = []
    for i, p in enumerate(pieces):
        path = f"{folder}/staged/{i:03d}"
        p.drop("_r").orderBy(F.rand(seed + i)).coalesce(1).write.parquet(path)
        names.append(path)
    random.Random(seed).shuffle(names)
    return names


def _feed(spark, staged, incoming):
    """Copy staged part files into the stream's input folder (made-up arrival order)."""
    import glob
    import shutil

    os.makedirs(incoming, exist_ok=True)
    for path in staged:
        for f in glob.glob(f"{path}/*.parquet"):
            shutil.copy(f, f"{incoming}/{os.path.basename(path)}-{os.path.basename(f)}")


STREAMS = [
    ("ratings", jobs.start_visits, jobs.visits_result, rating_history.VISITS_SQL),
    ("ratings", jobs.start_movie_stats, jobs.movie_stats_result, queries.MOVIE_STATS_SQL),
    ("incidents", jobs.start_incident_upsert, jobs.incident_upsert_result, crime.LATEST_INCIDENTS_SQL),
    ("ratings", jobs.start_ratings_dedup, jobs.ratings_dedup_result, queries.DEDUP_SQL),
    ("text_lines", jobs.start_word_counts, jobs.word_counts_result, words.WORD_COUNT_SQL),
    ("incidents", districts.start_district_counts, districts.district_counts_result, crime.LATEST_BY_DISTRICT_SQL),
]


@pytest.mark.parametrize("table,start,result,sql", STREAMS, ids=[s[1].__name__ for s in STREAMS])
def test_restart_and_order_do_not_change_result(spark, odd, scratch, table, start, result, sql):
    staged = _stage_shuffled(spark, odd, table, scratch, 4, 7)
    incoming, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    schema = TABLE_SCHEMAS[table]
    for step in (staged[:2], staged[2:3], staged[3:]):
        _feed(spark, step, incoming)
        start(stream_files(spark, incoming, schema, max_files_per_trigger=1), out, ckpt)
    got = result(spark, out).collect()
    ok, why = rows_equal(got, duck(odd).execute(sql).fetchall())
    assert ok, why


def test_ingest_exactly_once_across_restart(spark, odd, scratch):
    staged = _stage_shuffled(spark, odd, "ratings", scratch, 3, 11)
    incoming = f"{scratch}/in"
    for step in (staged[:1], staged[1:]):
        _feed(spark, step, incoming)
        jobs.start_ratings_ingest(stream_files(spark, incoming, TABLE_SCHEMAS["ratings"], max_files_per_trigger=1),
                                  f"{scratch}/table", f"{scratch}/quarantine", f"{scratch}/ckpt")
    got = jobs.ratings_ingest_result(spark, f"{scratch}/table").collect()
    ok, why = rows_equal(got, duck(odd).execute(queries.INGEST_SQL).fetchall())
    assert ok, why
    set_aside = spark.read.parquet(f"{scratch}/quarantine").count()
    assert set_aside == duck(odd).execute(
        "SELECT count(*) FROM ratings WHERE rating IS NULL OR NOT regexp_full_match(trim(rating), '[+-]?[0-9]+')"
    ).fetchall()[0][0]


def test_hourly_watermark_drops_rows_behind_closed_hours(spark, scratch):
    # Rows made up for the test: a late row for an hour that has already closed is dropped.
    incoming = f"{scratch}/in"
    schema = TABLE_SCHEMAS["ratings"]
    batches = [
        [("u1", "m1", "5", 3600 * 10 + 5), ("u2", "m1", "4", 3600 * 10 + 50)],
        [("u3", "m1", "3", 3600 * 20)],
        [("u4", "m1", "3", 3600 * 10 + 70)],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{incoming}/b{i}")
    files = []
    for i in range(3):
        src = f"{incoming}/b{i}"
        files += [os.path.join(src, f) for f in os.listdir(src) if f.endswith(".parquet")]
    feed = f"{scratch}/feed"
    os.makedirs(feed)
    import shutil
    for i, f in enumerate(files):
        shutil.copy(f, f"{feed}/{i:03d}.parquet")
        jobs.start_hourly_watermarked(stream_files(spark, feed, schema), f"{scratch}/out", f"{scratch}/ckpt")
    got = [(r["hour_start"].hour, r["movieId"], r["n"]) for r in jobs.hourly_watermarked_result(spark, f"{scratch}/out").collect()]
    assert got == [(10, "m1", 2)]


def test_merged_table_has_one_row_per_key_after_every_batch(spark, scratch):
    # Made-up batches; the second one is replayed, as after a failure.
    batches = [[("a", 1), (None, 1)], [("a", 2), ("b", 1)], [("a", 2), ("b", 1)], [(None, 0)], [("c", None)]]
    want = [{"a": 1, None: 1}, {"a": 2, "b": 1, None: 1}, {"a": 2, "b": 1, None: 1}, {"a": 2, "b": 1, None: 0}, {"a": 2, "b": 1, None: 0, "c": None}]
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType())])
    assert current_rows(spark, f"{scratch}/out", schema).collect() == []
    write = merge_writer(f"{scratch}/out", ["k"])
    for batch_id, rows, state in zip([0, 1, 1, 2, 3], batches, want):
        write(spark.createDataFrame(rows, schema), batch_id)
        got = [tuple(r) for r in current_rows(spark, f"{scratch}/out", schema).collect()]
        assert len(got) == len(state) and dict(got) == state
        assert len(os.listdir(f"{scratch}/out")) <= 2


def _stored(folder):
    """Time of every data file below ``folder``."""
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, files in os.walk(folder) for f in files if f.endswith(".parquet")}


def test_a_batch_writes_only_the_parts_it_changes(spark, scratch):
    # Made-up table of 5,000 keys; later batches change one of them.
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("n", T.LongType())])
    write = merge_writer(f"{scratch}/out", ["k"])
    write(spark.range(5000).select(F.col("id").alias("k"), F.lit(0).cast("bigint").alias("n")), 0)
    whole = sum(map(os.path.getsize, _stored(f"{scratch}/out")))
    for batch_id in (1, 2, 2, 2, 3):
        before = _stored(f"{scratch}/out")
        write(spark.createDataFrame([(7, batch_id)], schema), batch_id)
        new = set(_stored(f"{scratch}/out")) - set(before)
        assert 0 < sum(map(os.path.getsize, new)) < whole / 16
        rows = {r["k"]: r["n"] for r in current_rows(spark, f"{scratch}/out", schema).collect()}
        assert len(rows) == 5000 and rows[7] == batch_id and sum(rows.values()) == batch_id
    write(spark.createDataFrame([], schema), 4)
    assert current_rows(spark, f"{scratch}/out", schema).count() == 5000


@pytest.mark.parametrize("query", [queries.ratings_stream_dedup, queries.bids_stream_auction_max])
def test_a_table_of_several_files_streams_like_one(spark, sf0001, scratch, query):
    for name in ("ratings", "bids"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    rows = lambda base: sorted(map(str, query(spark, base).collect()))
    assert rows(scratch) == rows(sf0001) != []


def test_a_large_part_of_a_merged_table_is_written_by_several_tasks(spark, scratch):
    rows = spark.range(40_000).selectExpr("id", "uuid() AS text")
    # Sizes scaled down with the data.
    with setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "100KB"), setting(
            spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "10KB"):
        merge_writer(f"{scratch}/t", ["id"], parts=1)(rows, 0)
    assert len(glob.glob(f"{scratch}/t/versions/*/part=0/*.parquet")) > 3
    assert current_rows(spark, f"{scratch}/t", rows.schema).distinct().count() == 40_000
