"""Films listed more than once under equal or slightly different titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.functions.words import letter_words
from fieldwork.operators.joins import attach_counts
from fieldwork.session import cut_lineage
from fieldwork.sources import read_table

PERCENT = 80
#: Stands for a missing year; no written year is next to it.
NO_YEAR = -9
_YEAR = r"\(([0-9]{4})\) *\z"


def title_pieces(movies: DataFrame) -> DataFrame:
    """``movieId, year, pieces``: the different runs of three characters in a title's words, a space put around each word.

    Films without a word are left out.
    """
    year = F.regexp_extract("movieName", _YEAR, 1)
    return movies.select("movieId", F.when(year == "", NO_YEAR).otherwise(year.try_cast("int")).alias("year"),
                         letter_words(F.regexp_replace("movieName", _YEAR, "")).alias("words")).select(
        "movieId", "year", F.array_sort(F.array_distinct(F.expr(
            "flatten(transform(words, w -> transform(sequence(1, length(w)), i -> substring(concat(' ', w, ' '), i, 3))))"))).alias("pieces")
    ).where(F.size("pieces") > 0)


def similar_titles(titles: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``a, b, similarity`` of different titles (``title, year, pieces``) at most a year apart that share ``percent`` of their pieces.

    Two such titles share one of their rarest pieces: with n pieces, of which they may lack (100 - percent) %, one more than
    that is enough to look at. So only titles with a rare piece in common are compared.
    """
    single = titles.select("title", F.explode("pieces").alias("piece"))
    counts = cut_lineage(single.groupBy("piece").agg(F.count(F.lit(1)).alias("n")), "piece-counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    ordered = attach_counts(single, counts, "piece", total).groupBy("title").agg(F.array_sort(F.collect_list(F.struct("n", "piece"))).alias("by_rarity"))
    rare = cut_lineage(titles.join(ordered, "title").select("title", "year", "pieces", F.explode(F.slice(
        F.col("by_rarity.piece"), F.lit(1), F.expr(f"int(size(pieces) * {100 - percent} div 100) + 1"))).alias("piece")), "rare-pieces")
    a = rare.select("piece", "year", F.col("title").alias("a"), F.col("pieces").alias("a_pieces"))
    b = rare.select("piece", F.explode(F.array(*[F.col("year") + i for i in (-1, 0, 1)])).alias("year"),
                    F.col("title").alias("b"), F.col("pieces").alias("b_pieces"))
    shared = F.size(F.array_intersect("a_pieces", "b_pieces"))
    return a.join(b, ["piece", "year"]).where("a < b").where(
        100 * F.least(F.size("a_pieces"), F.size("b_pieces")) >= percent * F.greatest(F.size("a_pieces"), F.size("b_pieces"))).select(
        "a", "b", shared.alias("shared"), (F.size("a_pieces") + F.size("b_pieces") - shared).alias("all")).where(
        100 * F.col("shared") >= percent * F.col("all")).distinct().select("a", "b", (F.col("shared") / F.col("all")).alias("similarity"))


def same_films(movies: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Pairs of films at most a year apart whose titles share ``percent`` of their pieces, see :func:`title_pieces`.

    Films with the same pieces and year are compared with others only once. Films without a year pair with each other only.
    """
    films = title_pieces(movies)
    titles = cut_lineage(films.groupBy("year", "pieces").agg(F.min("movieId").alias("title")), "different-titles")
    members = cut_lineage(films.join(titles, ["year", "pieces"]).select("title", "movieId"), "films-by-title")
    one, other = members.toDF("a", "movie_1"), members.toDF("b", "movie_2")
    alike = similar_titles(titles, percent).join(one, "a").join(other, "b")
    equal = one.join(other, F.col("a") == F.col("b")).where("movie_1 < movie_2").withColumn("similarity", F.lit(1.0))
    return alike.unionByName(equal).select(
        F.least("movie_1", "movie_2").alias("movie_a"), F.greatest("movie_1", "movie_2").alias("movie_b"), "similarity")


def movies_same_film(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of films of the catalogue that look like the same film."""
    return same_films(read_table(spark, base_dir, "movies"))


# ---- the same in DuckDB's SQL, for comparison ----------------------------------------------

SAME_FILM_SQL = r"""
WITH t AS (SELECT movieId AS id, TRY_CAST(regexp_extract(movieName, '\(([0-9]{4})\) *$', 1) AS INTEGER) AS year,
  list_transform(regexp_extract_all(regexp_replace(movieName, '\([0-9]{4}\) *$', ''), '[\p{L}\p{Nd}]+'), lambda w: ' ' || lower(w) || ' ') AS words FROM movies),
p AS (SELECT id, year, list_distinct(flatten(list_transform(words, lambda w: list_transform(range(1, length(w) - 1), lambda i: substring(w, i, 3))))) AS s FROM t),
j AS (SELECT a.id AS movie_a, b.id AS movie_b, len(list_intersect(a.s, b.s)) AS n, len(a.s) + len(b.s) AS m FROM p a JOIN p b
  ON a.id < b.id AND (abs(a.year - b.year) <= 1 OR a.year IS NULL AND b.year IS NULL) AND len(a.s) > 0 AND len(b.s) > 0)
SELECT movie_a, movie_b, n / (m - n) AS similarity FROM j WHERE 5 * n >= 4 * (m - n)
"""
