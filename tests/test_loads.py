import os

import pytest

from fieldwork.plans import loads
from fieldwork.plans.posts import CLEAN_SQL
from fieldwork.schemas import POST_COLUMNS, POSTS, ZIP_COLUMNS
from tests.oracle import check


def test_rating_lines_are_typed_or_set_aside(spark, scratch):
    # Made-up lines for this test.
    good = ["007::1::4::978300760", "1:: 2 :: +5 ::-3::more::fields", "::::3::0"]
    bad = ["", "1::2::3", "1::2::4.5::7", "1::2::3000000000::7", "1::2::3::99999999999999999999", "  a line  "]
    os.mkdir(f"{scratch}/in")
    for i, lines in enumerate([good[:1] + bad, good[1:]]):
        with open(f"{scratch}/in/part-{i}", "w") as f:
            f.write("\n".join(lines) + "\n")
    rows = loads.load_rating_lines(spark, f"{scratch}/in", f"{scratch}/rejected").collect()
    assert sorted(map(tuple, rows)) == [("", "", 3, 0), ("007", "1", 4, 978300760), ("1", " 2 ", 5, -3)]
    assert sorted(r[0] for r in spark.read.text(f"{scratch}/rejected").collect()) == sorted(bad)


def test_officers_come_back_from_json_lines(spark, scratch):
    # Made-up records for this test.
    with open(f"{scratch}/officers.json", "w") as f:
        f.write('{"ccn": "0012", "cop": {"name": "O\\"Neil\\n", "area": ""}}\n{"cop": null, "ccn": "3"}\n{"ccn": "4", "cop": {"area": "x"}}\n')
    rows = loads.load_officers(spark, f"{scratch}/officers.json").collect()
    assert sorted(map(tuple, rows), key=str) == [("0012", "", 'O"Neil\n'), ("3", None, None), ("4", "x", None)]


def test_census_folder_is_typed_or_stopped(spark, scratch):
    # Made-up files for this test.
    head = ",".join(ZIP_COLUMNS)
    good = ['01234, 5 ,2.5,+3,-4,,0\n', '"0\n1,""",1,2,3,4,5,6.0\n']
    bad = ["1,2.5,2,3,4,5,6\n", '2,"",2,3,4,5,6\n', "3,1,2.,3,4,5,6\n", "4,99999999999999999999,2,3,4,5,6\n"]
    os.mkdir(f"{scratch}/in")
    for i, lines in enumerate([good[:1] + bad[:2], good[1:2], bad[2:], []]):
        with open(f"{scratch}/in/{i}.csv", "w") as f:
            f.write(f"{head}\n" + "".join(lines))
    rows = loads.load_census_folder(spark, f"{scratch}/in", f"{scratch}/rejected").collect()
    assert sorted(map(tuple, rows)) == [('0\n1,"', 1, 2.0, 3, 4, 5, 6.0), ("01234", 5, 2.5, 3, -4, None, 0.0)]
    aside = sorted(tuple(r)[:3] for r in spark.read.parquet(f"{scratch}/rejected").collect())
    assert aside == [("1", "2.5", "2"), ("2", "", "2"), ("3", "1", "2."), ("4", "99999999999999999999", "2")]
    with open(f"{scratch}/in/late.csv", "w") as f:
        f.write(head.replace("Median_Age", "Age") + "\n")
    with pytest.raises(ValueError, match="late.csv.*Age"):
        loads.load_census_folder(spark, f"{scratch}/in", f"{scratch}/none")
    assert not os.path.exists(f"{scratch}/none")


def test_external_table_keeps_any_text_and_its_files(spark, scratch):
    # Made-up values that are hard to write as comma-separated text.
    hard = ["", " a ", "a,b", '"', 'a"b', '""', "a\nb", "a\r\nb", "\r", "\\", 'x\\"', "a\\,", "#", "\t", "null", "é"]
    rows = [tuple(hard[(i + j) % len(hard)] for j in range(len(POST_COLUMNS))) for i in range(len(hard))]
    posts = spark.createDataFrame([*rows, rows[0], tuple(POST_COLUMNS)], POSTS)
    table = loads.publish_posts(posts, f"{scratch}/posts", "hard_posts")
    assert sorted(map(tuple, table.collect())) == sorted([*rows, rows[0]])
    spark.sql("DROP TABLE hard_posts")
    assert spark.read.text(f"{scratch}/posts").count() > 0


def test_external_table_holds_the_stored_posts(spark, sf001):
    check(loads.posts_external_table(spark, sf001), sf001, CLEAN_SQL)
