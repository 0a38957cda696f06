"""Readers and sinks on small files written by the tests (made-up rows, odd ones included)."""

import os

import pytest

from fieldwork import schemas
from fieldwork.sources import (
    bind_by_position,
    bind_schema,
    drop_first_line_copies,
    read_delimited,
    read_lines,
    read_whole_files,
)


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        f.write(text)


def test_delimited_keeps_quotes_and_binds_by_position(spark, scratch):
    _write(f"{scratch}/m/a.dat", '1::"Q" Tale, The (2001)::Drama\n')
    got = read_delimited(spark, f"{scratch}/m", "::", schemas.MOVIES).collect()
    assert [tuple(r) for r in got] == [("1", '"Q" Tale, The (2001)', "Drama")]


def test_delimited_ignores_extra_fields_and_casts(spark, scratch):
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("userId", T.StringType()), T.StructField("movieId", T.StringType()),
                           T.StructField("rating", T.IntegerType())])
    _write(f"{scratch}/r/a.dat", "7::1::5::999\n")
    assert [tuple(r) for r in read_delimited(spark, f"{scratch}/r", "::", schema).collect()] == [("7", "1", 5)]


@pytest.mark.parametrize("line", ["7::1", "7::1::x"])
def test_delimited_bad_rows_fail_or_drop(spark, scratch, line):
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("userId", T.StringType()), T.StructField("movieId", T.StringType()),
                           T.StructField("rating", T.IntegerType())])
    _write(f"{scratch}/r/a.dat", line + "\n8::2::3\n")
    with pytest.raises(Exception, match="malformed"):
        read_delimited(spark, f"{scratch}/r", "::", schema).select("userId").collect()
    kept = read_delimited(spark, f"{scratch}/r", "::", schema, on_bad="drop").select("userId").collect()
    assert [r[0] for r in kept] == ["8"]


def test_delimited_keeps_blank_last_field(spark, scratch):
    _write(f"{scratch}/c/a.csv", "a,b,\n")
    got = read_delimited(spark, f"{scratch}/c", ",", schemas.all_strings(["x", "y", "z"])).collect()
    assert tuple(got[0]) == ("a", "b", "")


def test_whole_files_split_lines(spark, scratch):
    _write(f"{scratch}/w/a.csv", "a,b\r\n1,2\r\n")
    got = [r["line"] for r in read_whole_files(spark, f"{scratch}/w").orderBy("line_no").collect()]
    assert got == ["a,b", "1,2"]


def test_header_copies_removed(spark, scratch):
    _write(f"{scratch}/h/a.csv", "a,b\n1,2\na,b\n3,4\n")
    lines = read_lines(spark, f"{scratch}/h")
    assert sorted(r[0] for r in drop_first_line_copies(spark, lines).collect()) == ["1,2", "3,4"]


def test_bind_helpers(spark):
    df = spark.createDataFrame([("1", "2", "3")], "p string, q string, r string")
    assert bind_by_position(df, ["a", "b"]).columns == ["a", "b"]
    with pytest.raises(ValueError):
        bind_by_position(df, ["a", "b", "c", "d"])
    bound = bind_schema(df, schemas.all_strings(["Q", "P"]))
    assert bound.columns == ["Q", "P", "r"]


def test_json_with_narrow_schema_flattens(spark, scratch):
    from fieldwork.plans.crime import flatten_officers
    from fieldwork.sources import read_json
    # Made-up officer records: a missing struct and a missing field.
    _write(f"{scratch}/j/a.json", '{"ccn": "1", "cop": {"area": "A", "name": "N"}}\n{"ccn": "2"}\n{"ccn": "3", "cop": {"area": "B"}}\n')
    got = sorted(tuple(r) for r in flatten_officers(read_json(spark, f"{scratch}/j", schemas.OFFICERS)).collect())
    assert got == [("1", "A", "N"), ("2", None, None), ("3", "B", None)]


def test_csv_header_enforced_against_schema(spark, scratch):
    from fieldwork.sources import read_csv
    _write(f"{scratch}/c/a.csv", "b,a\n1,2\n")
    with pytest.raises(Exception):
        read_csv(spark, f"{scratch}/c", schema=schemas.all_strings(["a", "b"]), enforce_header=True).collect()
    got = read_csv(spark, f"{scratch}/c").collect()
    assert [tuple(r) for r in got] == [("1", "2")]
