"""Put documents of several sources into an order in which every stretch has the target mix.

With a share w of all slots, a source's document j (from 0) is released at slot j / w and due by slot
(j + 1) / w. Documents are sorted by a moment between the two, so at any moment every source is less than one
document away from its exact share. The moments come from the exact weights over the whole run, however long
it is, and every source has its own, however small it is.

Slots are the ranks of these moments. They differ from the moments by the sum of all sources' roundings, so of n sources one with share w is
less than 1 + w * n documents away from its share at any slot, as long as no source has run out. Sources of about
the same weight take different moments between release and due time, so that most of this sum cancels out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Slots are numbered in cycles of about this many, so a task's share does not grow with the corpus.
CYCLE = 1_000
BLOCK_DOCUMENTS = 64
#: Documents are numbered in shards of about this many, so a task's share does not grow with the corpus.
SHARD_DOCUMENTS = 8_192


def tempered_weights(docs: DataFrame, source_col: str = "source", exponent: float = 0.5) -> DataFrame:
    """``source, weight``: document counts to the power of ``exponent``, which lifts small sources."""
    return docs.groupBy(F.col(source_col).alias("source")).agg(F.pow(F.count(F.lit(1)), F.lit(exponent)).alias("weight"))


def paces(weights: DataFrame) -> DataFrame:
    """``stream, share, phase`` of every source (``source, weight``): its share of all slots, and where between release and due time its documents go.

    A source that is alone in its power of two of weights goes halfway; the more there are, the further they spread.
    """
    size = F.floor(F.log2("weight"))
    total = weights.agg(F.sum("weight").alias("total"))
    # One row for every power of two.
    alike = weights.groupBy(size.alias("size")).agg(F.count(F.lit(1)).alias("alike"))
    spread = F.pmod(F.xxhash64(F.lit("phase"), "source"), F.lit(1 << 20)) / (1 << 20) - 0.5
    return weights.withColumn("size", size).join(F.broadcast(alike), "size").crossJoin(F.broadcast(total)).select(
        F.xxhash64("source").alias("stream"), (F.col("weight") / F.col("total")).alias("share"), (0.5 + spread * (1 - 1 / F.col("alike"))).alias("phase"))


def _starts(rows: DataFrame, part: str, *by: str) -> DataFrame:
    """``*by, part, start``: how many rows with the same ``by`` have a smaller ``part``."""
    sizes = rows.groupBy(*by, part).agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy(*by).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select(*by, part, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))


def mix(docs: DataFrame, weights: DataFrame | None = None, id_col: str = "doc_id", source_col: str = "source",
        block_documents: int = BLOCK_DOCUMENTS, cycle: int = CYCLE) -> DataFrame:
    """Give every row of ``docs`` its place in the mix: ``row, slot, place, block``.

    Sort by ``slot, place`` to get the mixed order. ``slot`` counts all rows from 0, ``place`` those of the row's source, and
    ``block`` is the place in blocks of ``block_documents``. ``weights`` (``source, weight``) defaults to
    :func:`tempered_weights`. No document is lost or repeated: when a source runs out, the others go on in
    proportion. NULL is a source like any other. Sources without a positive weight come
    last. Repeated rows each get a place. Other columns pass through ``row``, whatever their names. Slots are numbered
    in parallel, about ``cycle`` at a time.
    """
    weights = weights if weights is not None else tempered_weights(docs, source_col)
    known = docs.select(F.col(source_col).alias("source")).distinct().join(
        weights.select(F.col("source").alias("s"), "weight"), F.col("source").eqNullSafe(F.col("s")), "left").select(
        "source", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(1e-12)).alias("weight"))
    shards = docs.count() // SHARD_DOCUMENTS + 1
    tagged = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("id"), F.xxhash64(source_col).alias("stream"),
                         F.pmod(F.xxhash64(id_col), F.lit(shards)).alias("shard"))
    # Numbering works shard by shard, so a large source isn't one task.
    starts = _starts(tagged, "shard", "stream").join(paces(known), "stream")
    within = F.row_number().over(Window.partitionBy("stream", "shard").orderBy(F.xxhash64("id"), "id"))
    placed = tagged.withColumn("nth", within).join(starts, ["stream", "shard"]).withColumn("place", F.col("start") + F.col("nth") - 1)
    timed = placed.select("row", "stream", "place", ((F.col("place") + F.col("phase")) / F.col("share")).alias("moment")).withColumn(
        "cycle", F.floor(F.col("moment") / cycle))
    rank = F.row_number().over(Window.partitionBy("cycle").orderBy("moment", "stream", "place"))
    return timed.withColumn("nth", rank).join(_starts(timed, "cycle"), "cycle").select(
        "row", (F.col("start") + F.col("nth") - 1).alias("slot"), "place", F.expr(f"place div {block_documents}").alias("block"))
