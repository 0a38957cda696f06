"""The stages of corpus preparation: an operator's decisions applied to a table of documents.

Every stage takes ``(spark, docs, base_dir)`` with ``docs`` holding at least ``doc_id, text, source``. Other columns
pass through, whatever their names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.llm import line_dedup, mixing, pieces, simhash, toxicity
from fieldwork.sources import read_table

PIECE_MODEL = "piece_bpe_32k.model"


def piece_model(folder: str | None = None) -> pieces.PieceModel:
    """The piece vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return pieces.PieceModel.load(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic, by a model of the labelled ones. NULL and empty texts stay."""
    model = toxicity.fit(docs, read_table(spark, base_dir, "labels"))
    scored = docs.select(F.struct(*docs.columns).alias("row"), toxicity.toxicity(model, F.col("text"))["score"].alias("score"))
    return scored.where((F.col("score") < 0.5) | F.coalesce(F.col("row.text") == "", F.lit(True))).select("row.*")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, without the lines that an earlier document has; ``n_chars`` follows the text."""
    found = line_dedup.remove_repeated_lines(docs)
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return found.select(*[new[c].alias(c) if c in new else F.col("row")[c].alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id.

    Rows are one document if they repeat both id and text; different texts with one id are judged each on its own.
    Documents without an id can't be told apart and all stay.
    """
    tag = F.xxhash64("text")
    named = docs.where("doc_id is not null")
    groups = simhash.near_duplicates(named.select(F.struct("doc_id", tag.alias("tag")).alias("doc_id"), "text"))
    first = groups.where("doc_id = component_id").select(F.col("doc_id.doc_id").alias("id"), "doc_id.tag").distinct()
    rows = named.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("id"), tag.alias("tag"))
    kept = rows.join(first, ["id", "tag"], "left_semi").dropDuplicates(["id", "tag"]).select("row.*")
    return kept.unionByName(docs.where("doc_id is null"))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, sorted so that every stretch has the target mix of sources."""
    return mixing.mix(docs).orderBy("slot", "place").select("row.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """``doc_id, source, slot, place, piece_ids, n_pieces, exact`` of every document.

    Sort by ``slot, place`` to get the mixed order: stored rows do not keep theirs, as Spark reads large files first.
    """
    mixed = mixing.mix(docs.select("doc_id", "source", "text")).select("row.*", "slot", "place")
    return pieces.encode(piece_model(), mixed, keep=["doc_id", "source", "slot", "place"])
