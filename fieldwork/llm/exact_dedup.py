"""Exact de-duplication against a persistent index of text digests.

The index is a table of digests that is bucketed and sorted by digest. A batch of new
documents is reduced to one row per digest, compared with the index by a
sort-merge anti-join, and what is new is appended. Stored digests are
never moved again: only the batch is shuffled.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.operators.joins import attach_counts
from fieldwork.session import cut_lineage

BUCKETS = 64


def text_digest(text: Column) -> Column:
    """SHA-256 of a text after lower-casing A-Z only; NULL counts as the empty text."""
    folded = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.unhex(F.sha2(folded, 256))


class DigestIndex:
    """Digests seen so far with the id of the document that stays, stored at ``path``.

    ``table`` is the catalog name to use in this session; files already at ``path``
    are taken over, so the index outlives the session. Choose ``buckets`` so that a bucket
    stays within a few hundred MB (48 bytes a digest); it can't change later.
    """

    def __init__(self, spark: SparkSession, table: str, path: str, buckets: int = BUCKETS):
        self.table, self.buckets, self._spark = table, buckets, spark
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id BIGINT) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'")

    def read(self) -> DataFrame:
        return self._spark.table(self.table)

    def append_new(self, groups: DataFrame) -> None:
        """Append the digests of ``groups`` (``digest, keep_id``; one row each) that the index lacks."""
        batch = groups.select("digest", "keep_id").repartition(self.buckets, "digest")
        fresh = batch.join(self.read().select("digest").hint("merge"), "digest", "left_anti")
        # Stored first: a table can't be read and written by one statement.
        cut_lineage(fresh, "new-digests").repartition(self.buckets, "digest").write.insertInto(self.table)
        self._spark.catalog.refreshTable(self.table)


def deduplicate(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add the texts of ``docs`` to ``index`` and tell which documents stay.

    Returns one row per document: ``doc_id, keep_id, group_size, kept, digest``. Of equal
    texts in a batch the largest id stays; a text that the index had before keeps the
    document named there, so running a batch again gives the same answer. ``group_size``
    counts the batch's documents with the text.

    NULL and empty texts are one text. Rows that repeat both id and text are one document. A NULL id
    stays only where no other document has the text. Other columns are ignored.
    """
    seen = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), text_digest(F.col(text_col)).alias("digest"))
    members = cut_lineage(seen.distinct(), "digests")
    groups = cut_lineage(members.groupBy("digest").agg(
        F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("keep_id")), "digest-groups")
    index.append_new(groups)
    found = groups.select("digest", "n").join(index.read(), "digest")
    return attach_counts(members, found, "digest", members.count()).select(
        "doc_id", "keep_id", F.col("n").alias("group_size"), F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")
