"""Word-frequency analyses over text lines: counts, top words, per-document figures.

Tokens are the pieces of a line between single spaces (see
:func:`fieldwork.functions.tokens`). A few very common words dominate the
text, so counts are always aggregated map-side, and the one place where
occurrences meet their word's total (:func:`with_counts`) splits the hot words
off into a bounded broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.functions import tokens
from fieldwork.operators.joins import attach_counts
from fieldwork.operators.ranking import top_k, top_n_per_group
from fieldwork.operators.search_index import add_documents, search
from fieldwork.operators.sketches import approx_distinct, heavy_hitters
from fieldwork.session import cut_lineage, work_dir
from fieldwork.sources import read_table

TOP_WORDS = 100


def occurrences(lines: DataFrame, *keep: str) -> DataFrame:
    """One row per token occurrence: the ``keep`` columns, ``token_pos`` (1-based) and ``word``."""
    return lines.select(*keep, F.posexplode(tokens("line")).alias("pos", "word")).select(
        *keep, (F.col("pos") + 1).cast("int").alias("token_pos"), "word"
    )


def words(lines: DataFrame) -> DataFrame:
    return lines.select(F.explode(tokens("line")).alias("word"))


def non_empty_words(lines: DataFrame) -> DataFrame:
    return words(lines).where(F.col("word") != "")


def word_count(lines: DataFrame) -> DataFrame:
    """Occurrences per distinct token, the empty token included."""
    return words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def with_counts(lines: DataFrame) -> DataFrame:
    """Every token occurrence with its line, position and the token's total count."""
    occ = occurrences(lines, "line_id")
    # The vocabulary with its counts is stored once, so the hot and cold halves of
    # the join and the total all read it instead of re-aggregating the text.
    counts = cut_lineage(occ.groupBy("word").agg(F.count(F.lit(1)).alias("n")), "word-counts")
    total = counts.agg(F.sum("n")).collect()[0][0] or 0
    joined = attach_counts(occ, counts, "word", total)
    return joined.select("line_id", "token_pos", "word", "n")


def top_words(lines: DataFrame, k: int = TOP_WORDS) -> DataFrame:
    counts = non_empty_words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, [F.desc("n"), F.asc("word")], k, "rank").select("rank", "word", "n")


def per_document(lines: DataFrame) -> DataFrame:
    """Lines, non-empty token occurrences and distinct non-empty tokens per document."""
    line_counts = lines.groupBy("doc_name").agg(F.count(F.lit(1)).alias("n_lines"))
    per_word = (
        occurrences(lines, "doc_name").where(F.col("word") != "")
        .groupBy("doc_name", "word").agg(F.count(F.lit(1)).alias("n"))
    )
    token_counts = per_word.groupBy("doc_name").agg(
        F.sum("n").cast("bigint").alias("n_tokens"), F.count(F.lit(1)).alias("n_distinct")
    )
    return line_counts.join(token_counts, "doc_name", "left").select(
        "doc_name", "n_lines", F.coalesce("n_tokens", F.lit(0)).cast("bigint").alias("n_tokens"),
        F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
    )


def document_frequency(lines: DataFrame) -> DataFrame:
    per_doc = (
        occurrences(lines, "doc_name").where(F.col("word") != "")
        .groupBy("word", "doc_name").agg(F.count(F.lit(1)).alias("n"))
    )
    return per_doc.groupBy("word").agg(
        F.count("doc_name").alias("n_docs"), F.sum("n").cast("bigint").alias("n")
    )


# ---- queries over stored tables ------------------------------------------------------------

def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "text_lines")


def word_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every token of every line."""
    return word_count(_lines(spark, base_dir))


def words_with_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token occurrences with their line and the token's total."""
    return with_counts(_lines(spark, base_dir))


def words_top_k(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hundred most frequent non-empty tokens."""
    return top_words(_lines(spark, base_dir))


def words_per_document(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line, token and distinct-token counts per document."""
    return per_document(_lines(spark, base_dir))


def words_document_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents holding each non-empty token."""
    return document_frequency(_lines(spark, base_dir))


def words_approx_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of distinct non-empty tokens."""
    return approx_distinct(non_empty_words(_lines(spark, base_dir)), "word", "n_words_approx")


def words_heavy_hitters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens making up at least 1% of non-empty occurrences, in bounded memory."""
    return heavy_hitters(non_empty_words(_lines(spark, base_dir)), "word", 0.01)


# ---- reference SQL (DuckDB), used by the tests -------------------------------------------

TOKENS_SQL = """
SELECT line_id, doc_name, pos AS token_pos, word FROM (
  SELECT line_id, doc_name,
    unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ' '), ' ') END) AS word,
    generate_subscripts(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ' '), ' ') END, 1) AS pos
  FROM text_lines)
"""
WORD_COUNT_SQL = f"SELECT word, count(*) AS n FROM ({TOKENS_SQL}) GROUP BY word"
WITH_COUNTS_SQL = f"""SELECT line_id, CAST(token_pos AS INTEGER) AS token_pos, word,
  count(*) OVER (PARTITION BY word) AS n FROM ({TOKENS_SQL})"""
TOP_K_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM ({WORD_COUNT_SQL}) WHERE word <> '' ORDER BY n DESC, word LIMIT 100"""
PER_DOCUMENT_SQL = f"""SELECT d.doc_name, d.n_lines, coalesce(t.n_tokens, 0) AS n_tokens,
  coalesce(t.n_distinct, 0) AS n_distinct
FROM (SELECT doc_name, count(*) AS n_lines FROM text_lines GROUP BY doc_name) d
LEFT JOIN (SELECT doc_name, count(*) AS n_tokens, count(DISTINCT word) AS n_distinct
           FROM ({TOKENS_SQL}) WHERE word <> '' GROUP BY doc_name) t ON d.doc_name = t.doc_name"""
DOCUMENT_FREQUENCY_SQL = f"""SELECT word, count(DISTINCT doc_name) AS n_docs, count(*) AS n
FROM ({TOKENS_SQL}) WHERE word <> '' GROUP BY word"""


# ---- characteristic terms ------------------------------------------------------------------

def characteristic_terms(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` non-empty tokens of each document that are frequent there and in few other documents.

    The score is n * ln(D / d): n occurrences in the document, d of D documents with the token. Ties go to the smaller token.
    """
    counts = cut_lineage(lines.select("doc_name", F.explode(tokens("line")).alias("word")).where(F.col("word") != "").groupBy(
        "doc_name", "word").agg(F.count(F.lit(1)).alias("n_here")), "document-words")
    documents = lines.select("doc_name").distinct().count()
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    scored = attach_counts(counts, spread, "word", counts.count()).select(
        "doc_name", "word", F.col("n_here").alias("n"), F.round(F.col("n_here") * F.log(documents / F.col("n")), 6).alias("score"))
    return top_n_per_group(scored, ["doc_name"], [F.desc("score"), F.asc("word")], k).select("doc_name", "rank", "word", "n", "score")


def words_characteristic_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most characteristic tokens of each document."""
    return characteristic_terms(read_table(spark, base_dir, "text_lines"))


CHARACTERISTIC_TERMS_SQL = f"""
WITH c AS (SELECT l.doc_name, t.word, count(*) AS n FROM ({TOKENS_SQL}) AS t JOIN text_lines AS l USING (line_id) WHERE t.word <> '' GROUP BY ALL),
s AS (SELECT *, round(n * ln((SELECT count(DISTINCT doc_name) FROM text_lines) / count(*) OVER (PARTITION BY word)), 6) AS score FROM c)
SELECT doc_name, row_number() OVER (PARTITION BY doc_name ORDER BY score DESC, word)::INT AS rank, word, n, score FROM s QUALIFY rank <= 10
"""


# ---- search --------------------------------------------------------------------------------

SEARCHES = {1: "licensed terms", 2: "is that the collection", 3: "In café"}


def words_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best documents for each of three searches, from an index built in two deliveries."""
    lines = read_table(spark, base_dir, "text_lines").select("doc_name", "line")
    index = work_dir(spark, "word-index")
    early = F.pmod(F.xxhash64("doc_name"), F.lit(2)) == 0
    add_documents(lines.where(early), index)
    add_documents(lines.where(~early), index)
    return search(spark, index, SEARCHES)


SEARCH_SQL = r"""
WITH s(search, text) AS (VALUES (1, 'licensed terms'), (2, 'is that the collection'), (3, 'In café')),
q AS (SELECT DISTINCT search, lower(unnest(regexp_extract_all(text, '[\p{L}\p{Nd}]+'))) AS word FROM s),
l AS (SELECT doc_name, regexp_extract_all(line, '[\p{L}\p{Nd}]+') AS words FROM text_lines),
docs AS (SELECT doc_name, coalesce(sum(len(words)), 0) AS len FROM l GROUP BY doc_name),
total AS (SELECT count(*) AS docs, avg(len) AS mean FROM docs),
p AS (SELECT doc_name, word, count(*) AS n FROM (SELECT doc_name, lower(unnest(words)) AS word FROM l) GROUP BY ALL),
h AS (SELECT *, count(*) OVER (PARTITION BY word) AS held FROM p),
r AS (SELECT search, doc_name, round(sum(ln(1 + (docs - held + 0.5) / (held + 0.5)) * 2.2 * n / (n + 1.2 * (0.25 + 0.75 * len / mean))), 6) AS score
      FROM q JOIN h USING (word) JOIN docs d USING (doc_name) CROSS JOIN total GROUP BY ALL)
SELECT search, row_number() OVER (PARTITION BY search ORDER BY score DESC, doc_name) AS rank, doc_name, score FROM r QUALIFY rank <= 10
"""
