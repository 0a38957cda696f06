import pytest

from fieldwork.functions import tokens
from fieldwork.operators.sketches import heavy_hitters
from fieldwork.plans import words
from tests.oracle import check, duck

CASES = [
    (words.word_count_job, words.WORD_COUNT_SQL, False),
    (words.words_with_counts, words.WITH_COUNTS_SQL, False),
    (words.words_top_k, words.TOP_K_SQL, True),
    (words.words_per_document, words.PER_DOCUMENT_SQL, False),
    (words.words_document_frequency, words.DOCUMENT_FREQUENCY_SQL, False),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, query, sql, ordered):
    base = f"{data_root}/{folder}"
    df = query(spark, base)
    if ordered:
        df = df.orderBy("rank")
    check(df, base, sql, ordered)


def test_tokens_follow_single_space_rule(spark):
    df = spark.createDataFrame([(" a  b  ",), ("",), ("  ",), ("The the.\tx",)], "line string")
    got = [r[0] for r in df.select(tokens("line")).collect()]
    assert got == [["", "a", "", "b"], [""], [], ["The", "the.\tx"]]
    counts = {r["word"]: r["n"] for r in words.word_count(df.limit(3)).collect()}
    assert counts == {"a": 1, "b": 1, "": 3}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitters_bounds(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    got = {r["word"]: r["n_approx"] for r in words.words_heavy_hitters(spark, base).collect()}
    exact = dict(duck(base).execute(f"SELECT word, n FROM ({words.WORD_COUNT_SQL}) WHERE word <> ''").fetchall())
    total = sum(exact.values())
    for w, n in exact.items():
        if n >= 0.01 * total:
            assert w in got
        if n < 0.005 * total:
            assert w not in got
    for w, n in got.items():
        assert abs(n - exact[w]) <= 0.001 * total


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_bound(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    got = words.words_approx_distinct(spark, base).collect()[0][0]
    exact = duck(base).execute(f"SELECT count(DISTINCT word) FROM ({words.TOKENS_SQL}) WHERE word <> ''").fetchall()[0][0]
    assert abs(got - exact) <= 0.05 * exact


def test_heavy_hitters_returns_all_that_qualify(spark):
    values = spark.range(20_000).selectExpr("cast(id % 2000 as string) as word")
    assert heavy_hitters(values, "word", share=0.0005).count() == 2000
