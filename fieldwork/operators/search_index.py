"""A stored word index over documents, and ranked search in it.

The index is a folder with two tables that only grow:

- ``postings``: how often each word occurs in each document, divided by delivery and by a hash of the word, sorted by word,
  so a search reads only the parts that can hold its words.
- ``documents``: the length of each document, written last. What it doesn't list doesn't count, so a failed
  delivery leaves no trace in the results, and can simply be repeated.

A document delivered again replaces its earlier version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.functions.words import letter_words
from fieldwork.operators.ranking import top_n_per_group
from fieldwork.sinks.files import delivery_number

BUCKETS = 32
#: How soon further occurrences of a word count less, and how much long documents are marked down.
SATURATION, LENGTH_SHARE = 1.2, 0.75

_POSTINGS = "word string, doc_name string, n bigint, delivery bigint, bucket int"
_DOCUMENTS = "doc_name string, n_words bigint, delivery bigint"


def _bucket(word: str) -> F.Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def add_documents(lines: DataFrame, index: str) -> None:
    """Add whole documents, given as rows ``doc_name, line`` in any order, to the index in folder ``index`` (made if missing)."""
    delivery = delivery_number()
    postings = f"{index}/postings/delivery={delivery}"
    # A line without words keeps its document known.
    lines.select("doc_name", F.explode_outer(letter_words("line")).alias("word")).groupBy("word", "doc_name").agg(
        F.count("word").alias("n")).withColumn("bucket", _bucket("word")).hint("rebalance", "bucket").sortWithinPartitions(
        "bucket", "word").write.partitionBy("bucket").parquet(postings)
    lines.sparkSession.read.schema("doc_name string, n bigint").parquet(postings).groupBy("doc_name").agg(
        F.sum("n").alias("n_words")).write.parquet(f"{index}/documents/delivery={delivery}")


def search(spark: SparkSession, index: str, searches: dict[int, str], best: int = 10) -> DataFrame:
    """``search, rank, doc_name, score``: the ``best`` documents for each text in ``searches``, holding any of its words.

    A word counts more the fewer documents hold it and the more often the document does, measured by its length (BM25). Equal scores,
    rounded to six decimals, are ranked by name.
    """
    wanted = spark.createDataFrame(list(searches.items()), "search int, text string").select(
        "search", F.explode(F.array_distinct(letter_words("text"))).alias("word")).withColumn("bucket", _bucket("word"))
    asked = wanted.select("word", "bucket").distinct().collect()
    documents = spark.read.schema(_DOCUMENTS).parquet(f"{index}/documents").groupBy("doc_name").agg(
        F.max(F.struct("delivery", "n_words")).alias("last")).select("doc_name", "last.*")
    n_documents, mean_words = documents.agg(F.count(F.lit(1)), F.avg("n_words")).first()
    hits = spark.read.schema(_POSTINGS).parquet(f"{index}/postings").where(
        F.col("bucket").isin([r["bucket"] for r in asked]) & F.col("word").isin([r["word"] for r in asked])).join(
        documents, ["doc_name", "delivery"])
    held = hits.groupBy("word").agg(F.count(F.lit(1)).alias("d"))
    rarity = F.log(1 + (n_documents - F.col("d") + 0.5) / (F.col("d") + 0.5))
    length = 1 - LENGTH_SHARE + LENGTH_SHARE * F.col("n_words") / F.lit(mean_words)
    # One row per word of the searches, so both sides of these joins are small.
    terms = F.broadcast(wanted.drop("bucket").join(held, "word").select("search", "word", rarity.alias("rarity")))
    scored = hits.join(terms, "word").groupBy("search", "doc_name").agg(F.round(F.sum(
        F.col("rarity") * (SATURATION + 1) * F.col("n") / (F.col("n") + SATURATION * length)), 6).alias("score"))
    return top_n_per_group(scored, ["search"], [F.desc("score"), F.asc("doc_name")], best).select("search", "rank", "doc_name", "score")
