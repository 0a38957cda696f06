"""Benchmark text inside documents, found by a prefix-filtered set join of word shingles.

Every benchmark item is cut into windows of ``WINDOW`` consecutive words; a shorter item is one window. A window
is a set of shingles of ``SHINGLE`` words, and a document holds the window only if it holds all of them. So it is enough to
look for one of them, the rarest:

1. Count all shingles of the benchmark in the documents. A window with a shingle that no document has is done with.
2. Join the documents with the rarest shingle of each remaining window.
3. A place counts if the window fits into the document there, before and after the shingle, and if its words are the same.

The documents are read twice. What travels is a few words around each place found, never whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.llm.fingerprints import KeyFilter, Words, byte_table, count_keys, text_runs
from fieldwork.session import cut_lineage

WINDOW = 10
SHINGLE = 5

#: Words are runs of letters and digits; all characters beyond ASCII count as letters.
_TABLE = byte_table(bytes(c for c in range(128) if not chr(c).isalnum()))


def windows(items: DataFrame, id_col: str = "item_id", text_col: str = "text", window: int = WINDOW, shingle: int = SHINGLE) -> DataFrame:
    """``item_id, window, size, shingles``: the windows of every item, their words joined by spaces, and the keys of their shingles."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in text_runs(batches):
            words = Words.of(list(rows["text"]), _TABLE)
            keys = {size: words.phrases(size)[0].view(np.int64) for size in range(1, shingle + 1)}
            out, ends = [], np.searchsorted(words.text, np.arange(len(rows) + 1))
            for item, first, end in zip(rows["item_id"], ends.tolist(), ends[1:].tolist()):
                size = min(window, end - first)
                width = min(shingle, size)
                out += [(item, words.spell(i, size).decode("utf-8", "replace"), size, keys[width][i:i + size - width + 1])
                        for i in range(first, end - size + 1) if size]
            yield pd.DataFrame(out, columns=["item_id", "window", "size", "shingles"])

    return items.select(F.col(id_col).cast("string").alias("item_id"), F.col(text_col).cast("binary").alias("text")).where("text is not null").mapInPandas(
        cut, "item_id string, window string, size int, shingles array<bigint>")


def _count_shingles(texts: DataFrame, wanted: KeyFilter, widths: list[int]) -> DataFrame:
    """``key, n`` of the ``wanted`` shingles that ``texts`` have."""

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[np.ndarray]:
        for rows in text_runs(batches):
            words = Words.of(list(rows["text"]), _TABLE)
            for width in widths:
                keys, whole = words.phrases(width)
                yield keys[whole & wanted.has(keys)]

    return texts.mapInPandas(lambda batches: count_keys(found(batches)), "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))


def _places(texts: DataFrame, wanted: KeyFilter, widths: list[int], around: int) -> DataFrame:
    """``doc_id, tag, n_words, places`` of every row; a place is that of a wanted shingle, with up to ``around`` words on either side."""

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in text_runs(batches):
            words = Words.of(list(rows["text"]), _TABLE)
            ends = np.searchsorted(words.text, np.arange(len(rows) + 1))
            places: list[list] = [[] for _ in range(len(rows))]
            for width in widths:
                keys, whole = words.phrases(width)
                at = np.flatnonzero(whole & wanted.has(keys))
                for i, key in zip(at.tolist(), keys[at].view(np.int64).tolist()):
                    doc = words.text[i]
                    first, end = max(ends[doc], i - around), min(ends[doc + 1], i + width + around)
                    places[doc].append((key, i - ends[doc], first - ends[doc], words.spell(first, end - first).decode("utf-8", "replace")))
            yield rows[["doc_id", "tag"]].assign(n_words=np.diff(ends), places=places)

    return texts.mapInPandas(found, "doc_id string, tag bigint, n_words bigint, places array<struct<key:bigint,place:int,first:int,words:string>>")


def _covered(spans: Column) -> Column:
    """Number of words in at least one of ``spans``, an array of ``start, end``."""
    start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).alias("upto"))
    return F.aggregate(F.array_sort(spans), start, lambda seen, span: F.struct(
        (seen["n"] + F.greatest(span["end"] - F.greatest(span["start"], seen["upto"]), F.lit(0))).alias("n"),
        F.greatest(seen["upto"], span["end"]).alias("upto")), lambda seen: seen["n"])


def benchmark_overlap(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
                      item_text_col: str = "text", window: int = WINDOW, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id, n_words, n_hit, items`` for every row of ``docs``.

    ``n_hit`` is the number of words inside a window of ``items``, and ``items`` the sorted ids (text) of the items with such windows.
    Case of A-Z, signs and spacing don't matter. A NULL or empty text has no words; an item without words is found nowhere,
    and one without an id marks words but isn't listed. Repeated rows each get a row. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("string").alias("doc_id"), F.xxhash64(text_col).alias("tag"),
                        F.col(text_col).cast("binary").alias("text"))
    cut = cut_lineage(windows(items, item_id_col, item_text_col, window, shingle), "benchmark-windows")
    distinct = cut.dropDuplicates(["window"]).select("window", "size", F.posexplode("shingles").alias("offset", "key"))
    widths = sorted(r[0] for r in cut.select(F.least("size", F.lit(shingle))).distinct().collect())
    counts = _count_shingles(texts.select("text"), KeyFilter.of(distinct.select("key").distinct()), widths)
    rarest = distinct.join(counts, "key").groupBy("window", "size").agg(
        F.count(F.lit(1)).alias("found"), F.min(F.struct("n", "key", "offset")).alias("rarest")).where(
        F.col("found") == F.col("size") - F.least("size", F.lit(shingle)) + 1)
    chosen = cut_lineage(rarest.select("window", "size", "rarest.key", "rarest.offset"), "benchmark-keys")
    rows = cut_lineage(_places(texts.select("doc_id", "tag", "text"), KeyFilter.of(chosen.select("key").distinct()), widths, max(window - shingle, 0)), "benchmark-places")

    start = F.col("place") - F.col("offset")
    fits = (start >= 0) & (start + F.col("size") <= F.col("n_words"))
    same = F.array_join(F.slice(F.split("words", " "), start - F.col("first") + 1, F.col("size")), " ") == F.col("window")
    hits = cut_lineage(rows.select("doc_id", "tag", "n_words", F.inline("places")).join(chosen, "key").where(fits).where(same).select(
        "doc_id", "tag", "window", start.alias("start"), (start + F.col("size")).alias("end")), "benchmark-hits")
    spans = hits.groupBy("doc_id", "tag").agg(_covered(F.collect_set(F.struct("start", "end"))).alias("n_hit"))
    named = hits.select("doc_id", "tag", "window").distinct().join(cut.select("window", "item_id").distinct(), "window").groupBy("doc_id", "tag").agg(
        F.array_sort(F.collect_set("item_id")).alias("items"))
    same_row = lambda a, b: a["doc_id"].eqNullSafe(b["doc_id"]) & (a["tag"] == b["tag"])
    found = spans.join(named, same_row(spans, named)).select(spans["doc_id"], spans["tag"], "n_hit", "items")
    return rows.join(found, same_row(rows, found), "left").select(
        rows["doc_id"].cast(docs.schema[id_col].dataType).alias("doc_id"), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
