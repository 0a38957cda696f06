import pytest

from fieldwork.plans import movies
from tests.oracle import check

CASES = [
    (movies.movies_unique_raters, movies.UNIQUE_RATERS_SQL, False),
    (movies.movies_most_rated, movies.MOST_RATED_SQL, True),
    (movies.movies_avg_rating, movies.AVG_RATING_SQL, False),
    (movies.movies_top_rated, movies.TOP_RATED_SQL, True),
    (movies.movies_top_rated_mean, movies.TOP_RATED_MEAN_SQL, False),
    (movies.movies_worst_rated, movies.WORST_RATED_SQL, True),
    (movies.movies_genre_ratings, movies.GENRE_RATINGS_SQL, False),
    (movies.movies_rating_histogram, movies.RATING_HISTOGRAM_SQL, False),
    (movies.movies_top_by_genre, movies.TOP_BY_GENRE_SQL, False),
    (movies.ratings_quarantine, movies.QUARANTINE_SQL, False),
    (movies.ratings_user_activity, movies.USER_ACTIVITY_SQL, False),
    (movies.ratings_latest_per_pair, movies.LATEST_PER_PAIR_SQL, False),
    (movies.ratings_monthly_trend, movies.MONTHLY_TREND_SQL, False),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, query, sql, ordered):
    base = f"{data_root}/{folder}"
    check(query(spark, base), base, sql, ordered)


def test_edge_ratings(spark):
    # Ratings made up for the test: exact 4 and 2 means must qualify for neither list.
    movies_df = spark.createDataFrame(
        [("1", "A (2000)", "Drama"), ("2", "B (2001)", "Drama|"), ("3", "C (2002)", "")],
        "movieId string, movieName string, genre string",
    )
    ratings_df = spark.createDataFrame(
        [("u1", "1", "4", 1), ("u2", "1", " 4", 2), ("u1", "2", "2", 3), ("u3", "3", "5", 4),
         ("u3", "3", "4.5", 5), ("u4", "3", None, 6), ("u5", "9", "+5", 7), ("u6", "2", "x", 8)],
        "userId string, movieId string, rating string, ts bigint",
    )
    assert movies.top_rated(ratings_df, movies_df).collect()[0]["movieName"] == "C (2002)"
    assert movies.top_rated(ratings_df, movies_df).count() == 1
    assert movies.worst_rated(ratings_df, movies_df).count() == 0
    assert movies.unique_raters(ratings_df).collect()[0][0] == 4
    genres = {r["genre"]: r["n_ratings"] for r in movies.genre_ratings(ratings_df, movies_df).collect()}
    assert genres == {"Drama": 3}
    reasons = sorted(r["reason"] for r in movies.quarantine(ratings_df).collect())
    assert reasons == ["missing", "not_integer", "not_integer"]


def test_top_rated_mean_empty_is_null(spark):
    movies_df = spark.createDataFrame([("1", "A", "x")], "movieId string, movieName string, genre string")
    ratings_df = spark.createDataFrame([("u", "1", "3", 1)], "userId string, movieId string, rating string, ts bigint")
    assert movies.top_rated_mean(ratings_df, movies_df).collect()[0][0] is None


def test_approx_unique_raters_within_bound(spark, sf001):
    approx = movies.ratings_approx_unique_raters(spark, sf001).collect()[0][0]
    exact = movies.movies_unique_raters(spark, sf001).collect()[0][0]
    assert abs(approx - exact) <= 0.05 * exact


def test_top_by_genre_plan_limits_before_shuffle(spark, sf001):
    plan = movies.movies_top_by_genre(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan or "windowgrouplimit" in plan.lower()


def test_latest_per_pair_order_on_edges(spark):
    # Made-up rows: negative and equal times, extreme and oversize ratings.
    rows = [("u", "m", "3", 5), ("u", "m", "4", 5), ("u", "m", "9", -7), ("v", "m", "-2147483648", -1),
            ("v", "m", "-5", -1), ("w", "m", "99999999999", 10), ("w", "m", "1", 9), ("x", "m", "2", 9223372036)]
    df = spark.createDataFrame(rows, "userId string, movieId string, rating string, ts bigint")
    got = {(r["userId"]): (r["rating"], r["ts"]) for r in movies.latest_per_pair(df).collect()}
    assert got == {"u": (4, 5), "v": (-5, -1), "w": (None, 10), "x": (2, 9223372036)}


def test_approx_unique_raters_on_odd_rows(spark, odd):
    approx = movies.ratings_approx_unique_raters(spark, odd).collect()[0][0]
    exact = movies.movies_unique_raters(spark, odd).collect()[0][0]
    assert abs(approx - exact) <= 0.05 * exact
