import pytest

from fieldwork.functions import count_number
from fieldwork.plans import posts
from tests.oracle import check

CASES = [
    (posts.posts_december_max_likes, posts.DECEMBER_MAX_LIKES_SQL),
    (posts.posts_third_most_shared, posts.THIRD_MOST_SHARED_SQL),
    (posts.posts_max_likes_by_category, posts.MAX_LIKES_BY_CATEGORY_SQL),
    (posts.posts_engagement_by_type, posts.ENGAGEMENT_BY_TYPE_SQL),
    (posts.posts_paid_vs_unpaid, posts.PAID_VS_UNPAID_SQL),
    (posts.posts_top_shared_per_category, posts.TOP_SHARED_PER_CATEGORY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, query, sql):
    base = f"{data_root}/{folder}"
    check(query(spark, base), base, sql)


def test_count_number(spark):
    df = spark.createDataFrame([(s,) for s in ["", " 7 ", "3.9", "-3.9", "x", "3000000000", "43.0", None, "012"]], "s string")
    assert [r[0] for r in df.select(count_number("s")).collect()] == [None, 7, 3, -3, None, None, 43, None, 12]


def test_third_row_not_third_value(spark):
    df = spark.createDataFrame(
        [("1", "Photo", "9"), ("2", "Link", "9"), ("3", "Status", "7"), ("1", "Video", "")],
        "category string, type string, shares string",
    )
    assert posts.third_most_shared(df).collect()[0]["shares"] == 7
    assert posts.third_most_shared(df.limit(2)).count() == 0
