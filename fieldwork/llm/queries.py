"""The training-data operators applied to stored tables, as functions of ``(spark, base_dir)``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.llm import (decontamination, exact_dedup, knn, language, line_dedup, mixing, phrases, pieces, quality, simhash, spelling, stages,
                           toxicity, training_order)
from fieldwork.session import work_dir
from fieldwork.sources import read_table

#: Texts and ids as stored, to compare :func:`exact_duplicates` with.
EXACT_DUPLICATES_SQL = """
WITH d AS (SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256 FROM documents)
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size, doc_id = max(doc_id) OVER w AS kept, text_sha256
FROM (SELECT DISTINCT * FROM d) WINDOW w AS (PARTITION BY text_sha256)
"""

#: Every query's five best inner products of whole-number vectors.
NEAREST_VECTORS_SQL = """
WITH v AS (SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vec FROM embeddings
           WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
s AS (SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vec, v.vec)::BIGINT AS score
      FROM v AS q JOIN v ON q.vec_id <> v.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id, row_number() OVER w AS rank, vec_id, score FROM s
WINDOW w AS (PARTITION BY query_id ORDER BY score DESC, vec_id) QUALIFY rank <= 5
"""


def _fold(doc_id: str, folds: int) -> Column:
    """Fold of a document by the checksum of its id, the same in every run."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five closest vectors, by inner product, of every fiftieth embedding."""
    vectors = knn.whole_vectors(read_table(spark, base_dir, "embeddings"), "vec_id", "embedding")
    return knn.top_k(vectors, vectors.where("id % 50 = 0"), k=5)


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document stays for every text, ignoring the case of A-Z."""
    index = exact_dedup.DigestIndex(spark, f"digest_index_{uuid.uuid4().hex[:12]}", work_dir(spark, "digest-index"))
    found = exact_dedup.deduplicate(read_table(spark, base_dir, "documents"), index)
    return found.withColumn("digest", F.lower(F.hex("digest"))).withColumnRenamed("digest", "text_sha256")


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score and toxic passages of every document; a fifth of the labels is held out."""
    docs = read_table(spark, base_dir, "documents")
    labels = read_table(spark, base_dir, "labels").where(_fold("doc_id", 5) != 0)
    model = toxicity.fit(docs, labels)
    return docs.select("doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), toxicity.toxicity(model, F.col("text")).alias("t")).select(
        "doc_id", "held_out", "t.score", (F.col("t.score") >= 0.5).cast("int").alias("predicted"), "t.passages")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document; a third of the documents is held out from learning."""
    docs = read_table(spark, base_dir, "documents")
    prototypes = language.fit(docs.where(_fold("doc_id", 3) != 1))
    return docs.select("doc_id", (_fold("doc_id", 3) == 1).alias("held_out"), language.language(prototypes, F.col("text")).alias("l")).select(
        "doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked by few differing bits."""
    found = simhash.near_duplicates(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def deduplicated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that an earlier document has, exactly or but for one character."""
    return line_dedup.remove_repeated_lines(read_table(spark, base_dir, "documents")).select("row.doc_id", "text", "removed")


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of every document in an order that holds the target mix of sources throughout."""
    return mixing.mix(read_table(spark, base_dir, "documents").select("doc_id", "source")).select("row.*", "slot", "place", "block")


def encoded_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text back."""
    return pieces.encode(stages.piece_model(), read_table(spark, base_dir, "documents"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out."""
    docs = read_table(spark, base_dir, "documents")
    model = quality.fit(docs, read_table(spark, base_dir, "labels").where(_fold("doc_id", 5) != 0))
    scored = docs.select("doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), quality.quality(model, F.col("text"), F.col("lang"), F.col("source")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def training_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token sequences in a random order and tell where each sequence is."""
    encoder = training_order.RankEncoder.load(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return training_order.write_in_training_order(
        read_table(spark, base_dir, "documents"), encoder, work_dir(spark, "training-shards"), encoder.end_token)


def spelling_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every word with its near spellings' number, its more frequent form and the root it leads to; one word in 97 has lost a letter."""
    words = spelling.count_words(read_table(spark, base_dir, "documents"), gaps=97)
    return spelling.spelling_variants(words)


def fixed_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 most fixed phrases of two to five words of each language."""
    return phrases.collocations(phrases.frequent_phrases(read_table(spark, base_dir, "documents")))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document are benchmark text, and of which items."""
    found = decontamination.benchmark_overlap(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
