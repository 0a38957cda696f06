"""Corpus preparation from raw documents to token ids, one stage after another.

Each stage takes ``(spark, docs, sf_dir)``: the documents that the stage before it kept, and the folder of the
stored tables. All but the last return the columns of ``documents``. :func:`run` stores every
stage's result before the next one starts, so a lost executor never costs more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldwork.llm import stages
from fieldwork.session import cut_lineage
from fieldwork.sources import read_table

STAGES = [
    ("drop toxic documents", stages.drop_toxic),
    ("remove repeated lines", stages.remove_repeated_lines),
    ("keep one of near-duplicates", stages.drop_near_duplicates),
    ("mix sources", stages.mix_sources),
    ("encode as pieces", stages.encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored ``documents``: token ids of the kept texts.

    Sorted by ``slot, place`` they are in training order.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, sf_dir), "corpus-stage")
    return STAGES[-1][1](spark, docs, sf_dir)
