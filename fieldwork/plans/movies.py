"""Movie-rating analyses: raters, per-title counts and means, best and worst titles, genres.

Ratings are the large, skewed table (one film draws about a tenth of all rows);
movies is a reference table. Every per-title or per-genre result is built by
aggregating ratings per ``movieId`` first - a partial, map-side aggregation
that turns the hot film into one row per task - and only then joining the
much smaller per-film aggregate to movies. Because ``movieId`` identifies a
film, aggregating before the join gives the same counts and sums as joining
every rating row, without shuffling the rating rows through a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.functions import is_valid_rating, rating_reason, rating_value
from fieldwork.operators.aggregate import count_distinct_values, count_if
from fieldwork.operators.ranking import top_k, top_n_per_group
from fieldwork.sources import read_table

TOP_THRESHOLD = 4.0
TOP_COUNT = 10
WORST_THRESHOLD = 2.0
WORST_COUNT = 20


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rating rows whose text is a whole number, with ``rating`` as an int."""
    return ratings.where(is_valid_rating("rating")).withColumn("rating", rating_value("rating"))


def per_movie(ratings: DataFrame) -> DataFrame:
    """Per movieId: number ``n`` and sum ``total`` of valid ratings (repeats count each time)."""
    v = ratings.where(is_valid_rating("rating"))
    return v.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("n"), F.sum(rating_value("rating", "bigint")).alias("total")
    )


def per_title(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per movieName: ``n`` joined valid ratings and their mean ``avg_rating``."""
    joined = per_movie(ratings).join(movies.select("movieId", "movieName"), "movieId")
    return joined.groupBy("movieName").agg(
        F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("avg_rating")
    )


def unique_raters(ratings: DataFrame) -> DataFrame:
    return count_distinct_values(ratings.where(is_valid_rating("rating")), "userId", "n_users")


def most_rated(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    return per_title(ratings, movies).select("movieName", "n").orderBy(F.desc("n"), F.asc("movieName"))


def avg_rating(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    return per_title(ratings, movies).select("movieName", "avg_rating")


def top_rated(ratings: DataFrame, movies: DataFrame, threshold: float = TOP_THRESHOLD,
              k: int = TOP_COUNT) -> DataFrame:
    """The ``k`` titles with the highest mean rating above ``threshold`` (no minimum of votes)."""
    titles = avg_rating(ratings, movies).where(F.col("avg_rating") > threshold)
    return top_k(titles, [F.desc("avg_rating"), F.asc("movieName")], k)


def top_rated_mean(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Unweighted mean of the top titles' means; NULL when none qualifies."""
    return top_rated(ratings, movies).agg(F.avg("avg_rating").alias("avg_rating"))


def worst_rated(ratings: DataFrame, movies: DataFrame, threshold: float = WORST_THRESHOLD,
                k: int = WORST_COUNT) -> DataFrame:
    titles = avg_rating(ratings, movies).where(F.col("avg_rating") < threshold)
    return top_k(titles, [F.asc("avg_rating"), F.asc("movieName")], k)


def movie_genres(movies: DataFrame) -> DataFrame:
    """One row per (movieId, genre): the distinct non-empty pieces of ``genre`` between '|'."""
    return (
        movies.select("movieId", "movieName", F.explode(F.array_distinct(F.split("genre", r"\|", -1))).alias("g"))
        .where(F.col("g") != "")
        .withColumnRenamed("g", "genre")
    )


def genre_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rating count and mean per genre; a film counts toward every genre it lists."""
    per_genre = per_movie(ratings).join(movie_genres(movies), "movieId")
    return per_genre.groupBy("genre").agg(
        F.sum("n").alias("n_ratings"), (F.sum("total") / F.sum("n")).alias("avg_rating")
    )


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Counts of valid ratings at each star value 1..5, per movieId with a valid rating."""
    v = valid_ratings(ratings)
    return v.groupBy("movieId").agg(
        *[count_if(F.col("rating") == s).alias(f"n_{s}") for s in range(1, 6)]
    )


def top_by_genre(ratings: DataFrame, movies: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` best-rated films of each genre (mean desc, count desc, movieId asc)."""
    films = per_movie(ratings).join(movie_genres(movies), "movieId").select(
        "genre", "movieId", "movieName", (F.col("total") / F.col("n")).alias("avg_rating"), "n"
    )
    ranked = top_n_per_group(
        films, ["genre"], [F.desc("avg_rating"), F.desc("n"), F.asc("movieId")], n
    )
    return ranked.select("genre", "rank", "movieId", "movieName", "avg_rating", "n")


def quarantine(ratings: DataFrame) -> DataFrame:
    """Rating rows whose rating is not a whole number, with the reason."""
    return ratings.where(~is_valid_rating("rating")).select(
        "userId", "movieId", "rating", "ts", rating_reason("rating").alias("reason"))


def user_activity(ratings: DataFrame) -> DataFrame:
    v = valid_ratings(ratings)
    return v.groupBy("userId").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg("rating").alias("avg_rating"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def latest_per_pair(ratings: DataFrame) -> DataFrame:
    """Each user's current rating of each film: largest ts, then largest rating.

    The pair (ts, rating) is packed into one exact decimal whose order is the
    pair's order - ts times 2^33 plus the rating shifted to 1..2^32 (0 for a
    rating beyond 32 bits) - so the choice is a plain ``max`` with a fixed-width
    buffer: a hash aggregation combined map-side, with no sort of the ratings.
    """
    shift = F.lit(2**33).cast("decimal(38,0)")
    low = F.coalesce(F.col("rating").cast("decimal(38,0)") + F.lit(2**31 + 1), F.lit(0).cast("decimal(38,0)"))
    packed = F.col("ts").cast("decimal(38,0)") * shift + low
    v = valid_ratings(ratings).select("userId", "movieId", packed.cast("decimal(38,0)").alias("k"))
    best = v.groupBy("userId", "movieId").agg(F.max("k").alias("k"))
    ts = F.floor(F.col("k") / shift)
    part = F.col("k") - ts * shift
    return best.select(
        "userId", "movieId",
        F.when(part > 0, (part - F.lit(2**31 + 1)).cast("int")).alias("rating"),
        ts.cast("bigint").alias("ts"),
    )


def monthly_trend(ratings: DataFrame) -> DataFrame:
    """Number and mean of valid ratings per UTC calendar month ('yyyy-MM') of ``ts``."""
    from fieldwork.functions import epoch_day

    v = valid_ratings(ratings).withColumn("month", F.date_format(epoch_day("ts"), "yyyy-MM"))
    return v.groupBy("month").agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("avg_rating"))


# ---- queries over stored tables ------------------------------------------------------------

def _ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ratings")


def _movies(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "movies")


def movies_unique_raters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct users with at least one valid rating."""
    return unique_raters(_ratings(spark, base_dir))


def movies_most_rated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid ratings per title, largest first."""
    return most_rated(_ratings(spark, base_dir), _movies(spark, base_dir))


def movies_avg_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean valid rating per title."""
    return avg_rating(_ratings(spark, base_dir), _movies(spark, base_dir))


def movies_top_rated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten best titles among those with a mean above 4."""
    return top_rated(_ratings(spark, base_dir), _movies(spark, base_dir))


def movies_top_rated_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unweighted mean of the ten best titles' means."""
    return top_rated_mean(_ratings(spark, base_dir), _movies(spark, base_dir))


def movies_worst_rated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twenty worst titles among those with a mean below 2."""
    return worst_rated(_ratings(spark, base_dir), _movies(spark, base_dir))


def movies_genre_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating count and mean per genre."""
    return genre_ratings(_ratings(spark, base_dir), _movies(spark, base_dir))


def movies_rating_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Star-value histogram per rated movieId."""
    return rating_histogram(_ratings(spark, base_dir))


def movies_top_by_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three best-rated films per genre."""
    return top_by_genre(_ratings(spark, base_dir), _movies(spark, base_dir))


def ratings_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating rows set aside as not whole numbers, with the reason."""
    return quarantine(_ratings(spark, base_dir))


def ratings_user_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: count, mean, first and last time of valid ratings."""
    return user_activity(_ratings(spark, base_dir))


def ratings_latest_per_pair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current rating per user and film."""
    return latest_per_pair(_ratings(spark, base_dir))


def ratings_monthly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid ratings per calendar month."""
    return monthly_trend(_ratings(spark, base_dir))


def ratings_approx_unique_raters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct raters estimated in one pass with a HyperLogLog++ sketch (about 1% error)."""
    v = _ratings(spark, base_dir).where(is_valid_rating("rating"))
    return v.agg(F.approx_count_distinct("userId", 0.01).cast("bigint").alias("n_users_approx"))


# ---- reference SQL (DuckDB), used by the tests -------------------------------------------

VALID_RATINGS_SQL = """
    SELECT userId, movieId, CAST(trim(rating) AS BIGINT) AS rating, ts
    FROM ratings WHERE regexp_full_match(trim(rating), '[+-]?[0-9]+')
"""

UNIQUE_RATERS_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL})
SELECT count(*) AS n_users FROM (SELECT DISTINCT userId FROM v)
"""

TITLE_STATS_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL})
SELECT m.movieName, count(*) AS n, avg(v.rating) AS avg_rating
FROM v JOIN movies m ON v.movieId = m.movieId GROUP BY m.movieName
"""

MOST_RATED_SQL = f"""
SELECT movieName, n FROM ({TITLE_STATS_SQL}) ORDER BY n DESC, movieName
"""

AVG_RATING_SQL = f"""
SELECT movieName, avg_rating FROM ({TITLE_STATS_SQL})
"""

TOP_RATED_SQL = f"""
SELECT movieName, avg_rating FROM ({TITLE_STATS_SQL}) WHERE avg_rating > 4
ORDER BY avg_rating DESC, movieName LIMIT 10
"""

TOP_RATED_MEAN_SQL = f"""
SELECT avg(avg_rating) AS avg_rating FROM ({TOP_RATED_SQL})
"""

WORST_RATED_SQL = f"""
SELECT movieName, avg_rating FROM ({TITLE_STATS_SQL}) WHERE avg_rating < 2
ORDER BY avg_rating, movieName LIMIT 20
"""

GENRE_RATINGS_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL}),
g AS (SELECT movieId, unnest(string_split(genre, '|')) AS genre FROM movies)
SELECT g.genre, count(*) AS n_ratings, avg(v.rating) AS avg_rating
FROM v JOIN g ON v.movieId = g.movieId WHERE g.genre <> '' GROUP BY g.genre
"""

RATING_HISTOGRAM_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL})
SELECT movieId,
  count(*) FILTER (WHERE rating = 1) AS n_1, count(*) FILTER (WHERE rating = 2) AS n_2,
  count(*) FILTER (WHERE rating = 3) AS n_3, count(*) FILTER (WHERE rating = 4) AS n_4,
  count(*) FILTER (WHERE rating = 5) AS n_5
FROM v GROUP BY movieId
"""

TOP_BY_GENRE_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL}),
f AS (SELECT movieId, count(*) AS n, avg(rating) AS avg_rating FROM v GROUP BY movieId),
g AS (SELECT movieId, movieName, unnest(string_split(genre, '|')) AS genre FROM movies),
r AS (
  SELECT g.genre, f.movieId, g.movieName, f.avg_rating, f.n,
         row_number() OVER (PARTITION BY g.genre ORDER BY f.avg_rating DESC, f.n DESC, f.movieId) AS rk
  FROM f JOIN g ON f.movieId = g.movieId WHERE g.genre <> '')
SELECT genre, CAST(rk AS INTEGER) AS rank, movieId, movieName, avg_rating, n FROM r WHERE rk <= 3
"""

QUARANTINE_SQL = """
SELECT userId, movieId, rating, ts,
  CASE WHEN rating IS NULL THEN 'missing' WHEN trim(rating) = '' THEN 'empty' ELSE 'not_integer' END AS reason
FROM ratings
WHERE rating IS NULL OR NOT regexp_full_match(trim(rating), '[+-]?[0-9]+')
"""

USER_ACTIVITY_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL})
SELECT userId, count(*) AS n_ratings, avg(rating) AS avg_rating, min(ts) AS first_ts, max(ts) AS last_ts
FROM v GROUP BY userId
"""

LATEST_PER_PAIR_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL})
SELECT userId, movieId, CAST(rating AS INTEGER) AS rating, ts FROM v
QUALIFY row_number() OVER (PARTITION BY userId, movieId ORDER BY ts DESC, rating DESC) = 1
"""

MONTHLY_TREND_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL})
SELECT strftime(make_date(1970, 1, 1) + CAST(floor(ts / 86400) AS INTEGER), '%Y-%m') AS month,
       count(*) AS n, avg(rating) AS avg_rating
FROM v GROUP BY 1
"""


# ---- the load-and-publish job --------------------------------------------------------------

def movie_ratings_job(spark: SparkSession, movies_raw: DataFrame, ratings_raw: DataFrame,
                      database: str, suffix: str, out_dir: str) -> DataFrame:
    """Load movies and ratings, publish both as catalog tables, and report on them.

    Fields of both inputs are bound by position. Rating rows whose rating is not
    a whole number are set aside (written with their reason under
    ``out_dir/quarantine``); the rest are published with an integer rating.
    The unique-rater count, ten best and twenty worst titles are written under
    ``out_dir``; the returned rating count and mean per title is computed from
    the published tables.
    """
    from fieldwork.schemas import MOVIE_COLUMNS, RATING_COLUMNS
    from fieldwork.sinks import save_table, write_parquet
    from fieldwork.sources import bind_by_position

    m = bind_by_position(movies_raw, MOVIE_COLUMNS)
    r = bind_by_position(ratings_raw, RATING_COLUMNS)
    write_parquet(quarantine(r), f"{out_dir}/quarantine")
    movies_table = f"{database}.movies_{suffix}"
    ratings_table = f"{database}.ratings_{suffix}"
    save_table(m, movies_table)
    save_table(valid_ratings(r), ratings_table)
    published_m, published_r = spark.table(movies_table), spark.table(ratings_table)
    write_parquet(unique_raters(published_r), f"{out_dir}/unique_raters")
    write_parquet(top_rated(published_r, published_m), f"{out_dir}/top_rated")
    write_parquet(worst_rated(published_r, published_m), f"{out_dir}/worst_rated")
    return per_title(published_r, published_m).select("movieName", "n", "avg_rating")


def movie_ratings_job_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the load-and-publish job on the stored tables with fresh table names."""
    import uuid

    from fieldwork.session import work_dir

    return movie_ratings_job(spark, _movies(spark, base_dir), _ratings(spark, base_dir),
                             "fieldwork_movies", uuid.uuid4().hex[:12], work_dir(spark, "movie-ratings-job"))


# ---- release-year view of ratings ----------------------------------------------------------

# A release year in parentheses at the end of a title, e.g. 'Heat (1995)'.
TITLE_YEAR = r"\(([0-9]{4})\)\s*$"


def by_release_year(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Valid ratings per release year taken from the title: films, ratings and mean rating.

    Titles without a trailing '(yyyy)' form the NULL year. Ratings are aggregated
    per film before the join, so a popular film is one row when it meets movies.
    """
    films = movies.select("movieId", F.regexp_extract("movieName", TITLE_YEAR, 1).alias("y")).select(
        "movieId", F.when(F.col("y") != "", F.col("y").cast("int")).alias("release_year"))
    joined = per_movie(ratings).join(films, "movieId")
    return joined.groupBy("release_year").agg(
        F.count(F.lit(1)).alias("n_movies"), F.sum("n").alias("n_ratings"),
        (F.sum("total") / F.sum("n")).alias("avg_rating"))


def movies_by_release_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rated films, valid ratings and mean rating per release year."""
    return by_release_year(_ratings(spark, base_dir), _movies(spark, base_dir))


BY_RELEASE_YEAR_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL}),
f AS (SELECT movieId, count(*) AS n, sum(rating) AS total FROM v GROUP BY movieId),
m AS (SELECT movieId, CAST(nullif(regexp_extract(movieName, '\\(([0-9]{{4}})\\)\\s*$', 1), '') AS INTEGER) AS release_year
      FROM movies)
SELECT m.release_year, count(*) AS n_movies, CAST(sum(f.n) AS BIGINT) AS n_ratings,
  CAST(sum(f.total) AS DOUBLE) / sum(f.n) AS avg_rating
FROM f JOIN m ON f.movieId = m.movieId GROUP BY m.release_year
"""
