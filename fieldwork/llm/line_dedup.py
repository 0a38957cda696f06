"""Remove lines that repeat an earlier line of the corpus, exactly or but for one character.

Equal lines are found by their hash. For the others a deletion-neighbourhood join finds
pairs within one edit: every line is hashed with each of its characters left out, and

* two lines that differ in one character are equal without it: same variant, same place;
* a line that has one character more than another has it as a variant.

Only lines that can have such a partner go through this. If one edit separates two lines, their
first or their last halves are equal, so a line whose halves no other line of about its length
shares has none. Hashes only propose pairs; the edit distance decides.

The variants of a line are computed from running hashes over its characters, in time and rows
proportional to its length. The number of lines that share a variant at a place is at most that of
characters, so there are no hot keys, however many lines are alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldwork.operators.joins import attach_counts
from fieldwork.session import cut_lineage

def _halves(line: Column) -> Column:
    """Keys of which two lines within one edit share one, for lines of equal length or one apart."""
    n = F.length(line)

    def keys(length: Column) -> list[Column]:
        half = F.floor(length / 2).cast("int")
        return [F.xxhash64(F.lit("first"), length, F.left(line, half)), F.xxhash64(F.lit("last"), length, F.right(line, length - half))]

    return F.array(*keys(n), *keys(n - 1))


def _variants(lines: DataFrame) -> DataFrame:
    """``line, place, variant`` for every character left out, and with ``place`` 0 for the whole line."""
    chars = lines.select("line", F.posexplode(F.split("text", "")).alias("i", "c")).where("c <> ''").select(
        "line", (F.col("i") + 1).alias("i"), F.xxhash64("c", F.col("i") + 1).alias("here"), F.xxhash64("c", F.col("i")).alias("moved"))
    whole = Window.partitionBy("line").orderBy("i").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    so_far = Window.partitionBy("line").orderBy("i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = chars.select(
        "line", "i", "here", F.bit_xor("here").over(so_far).alias("head"), F.bit_xor("here").over(whole).alias("all"),
        F.bit_xor("moved").over(so_far).alias("gone"), F.bit_xor("moved").over(whole).alias("all_moved"))
    without = F.col("head").bitwiseXOR(F.col("here")).bitwiseXOR(F.col("gone")).bitwiseXOR(F.col("all_moved"))
    return sums.select("line", F.explode(F.when(F.col("i") == 1, F.array(
        F.struct(F.lit(0).alias("place"), F.col("all").alias("variant")), F.struct(F.col("i").alias("place"), without.alias("variant")),
    )).otherwise(F.array(F.struct(F.col("i").alias("place"), without.alias("variant"))))).alias("v")).select("line", "v.*")


def near_repeats(lines: DataFrame) -> DataFrame:
    """Lines that an earlier one is within one edit of: the ``line`` column of ``lines`` (``line, first, text``).

    ``line`` names a distinct text and ``first`` orders them.
    """
    variants = _variants(lines)
    order = lines.select("line", "first")
    places = variants.where("place > 0").join(order, "line")
    nearest = F.min(F.struct("first", "line")).over(Window.partitionBy("variant", "place"))
    replaced = places.select("line", nearest["line"].alias("other")).where("line <> other")
    longer = variants.where("place > 0").select("variant", "line").join(
        variants.where("place = 0").select("variant", F.col("line").alias("other")), "variant").where("line <> other").select("line", "other")
    pairs = replaced.unionByName(longer).distinct()
    a, b = lines.alias("a"), lines.alias("b")
    both = pairs.join(a, F.col("a.line") == pairs["line"]).join(b, F.col("b.line") == pairs["other"])
    close = F.levenshtein("a.text", "b.text", 1) >= 0
    return both.where(close).select(F.when(F.col("a.first") > F.col("b.first"), F.col("a.line")).otherwise(
        F.col("b.line")).alias("line")).distinct()


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, tag, places``: the places (from 0) of lines to remove, for documents that have any.

    ``tag`` is a hash of the text. The earliest line by document id and place stays. Blank lines have nothing to repeat.
    """
    text = F.col(text_col)
    places = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("tag"), F.posexplode(F.split(text, "\n")).alias("place", "text")).where(
        F.col("text").rlike(r"\S"))
    # Two independent hashes name a line.
    second = F.xxhash64(F.lit("line"), "text")
    named = places.select("doc_id", "tag", "place", F.xxhash64("text").alias("line"), second.alias("check"), "text")
    first = F.struct("doc_id", "place", "tag")
    distinct = cut_lineage(named.groupBy("line", "check").agg(
        F.count(F.lit(1)).alias("n"), F.min(first).alias("first"), F.min(_halves(F.col("text"))).alias("halves")), "distinct-lines")
    halves = distinct.select("line", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("line").alias("a"), F.max("line").alias("b")).where("a <> b").select("half")
    able = halves.join(shared, "half", "left_semi").select("line").distinct()
    chosen = distinct.join(able, "line", "left_semi").select("line", "first")
    texts = cut_lineage(places.join(chosen.select("line", "first", "first.*"), ["doc_id", "place", "tag"]).select(
        "line", "first", "text").dropDuplicates(["line"]), "lines-to-compare")
    close = texts.join(near_repeats(texts), "line", "left_semi").select("line", second.alias("check"), F.lit(True).alias("close"))
    verdict = cut_lineage(distinct.select("line", "check", "n", "first").join(close, ["line", "check"], "left").where("n > 1 or close").withColumnRenamed(
        "check", "own_check"), "repeats")
    total = verdict.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    found = attach_counts(named.select("doc_id", "tag", "place", "line", "check"), verdict, "line", total).where("check = own_check")
    return found.where(F.coalesce("close", F.lit(False)) | (F.struct("doc_id", "place", "tag") != F.col("first"))).groupBy(
        "doc_id", "tag").agg(F.collect_set("place").alias("places"))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``row, text, removed``: every row of ``docs`` as a struct, its text without repeated lines, and their number.

    Blank lines stay. A NULL text stays NULL, an empty one empty, and a text of
    repeated lines only becomes empty. Rows that repeat id and text keep the same lines. A document without an id is left
    as it is. Other columns pass through ``row``, whatever their names.
    """
    repeats = repeated_lines(docs.where(F.col(id_col).isNotNull()), id_col, text_col)
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("tag"), F.col(text_col).alias("text"))
    kept = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("places", i))
    return rows.join(repeats, ["doc_id", "tag"], "left").select(
        "row", F.when(F.col("places").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.coalesce(F.size("places"), F.lit(0)).alias("removed"))
