import pytest

from fieldwork.plans import auctions, crime, movies, posts
from fieldwork.sources import read_table
from tests.oracle import check


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_movie_ratings_job(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    check(movies.movie_ratings_job_query(spark, base), base, movies.TITLE_STATS_SQL)


def test_movie_ratings_job_twice_replaces_tables(spark, data_root, scratch):
    base = f"{data_root}/sf0.001"
    m, r = read_table(spark, base, "movies"), read_table(spark, base, "ratings")
    first = movies.movie_ratings_job(spark, m, r, "fieldwork_test", "t1", f"{scratch}/a").count()
    second = movies.movie_ratings_job(spark, m, r, "fieldwork_test", "t1", f"{scratch}/b").count()
    assert first == second
    assert spark.table("fieldwork_test.ratings_t1").schema["rating"].dataType.typeName() == "integer"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_auction_job(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    check(auctions.auction_job_query(spark, base), base, auctions.ITEM_REPORT_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_crime_job(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    check(crime.crime_job_query(spark, base), base, crime.OFFICER_JOIN_SQL)


def test_crime_job_refuses_existing_folder(spark, data_root, scratch):
    base = f"{data_root}/sf0.001"
    i, o = read_table(spark, base, "incidents"), read_table(spark, base, "officers")
    crime.crime_job(spark, i, o, f"{scratch}/out")
    with pytest.raises(Exception):
        crime.crime_job(spark, i, o, f"{scratch}/out")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_crime_sql_job(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    check(crime.crime_sql_job_query(spark, base), base, crime.SQL_BY_METHOD_SQL)


def test_crime_sql_job_requires_columns(spark, data_root):
    raw = read_table(spark, f"{data_root}/sf0.001", "incidents").drop("WARD")
    with pytest.raises(ValueError, match="WARD"):
        crime.crime_sql_job(spark, raw, "incidents_missing")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_posts_intermediate_job(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    check(posts.posts_intermediate_job(spark, base), base, posts.INTERMEDIATE_SQL)
