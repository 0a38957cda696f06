"""Rings of three bidders who keep meeting in the same auctions, a hint of arranged bidding."""

from __future__ import annotations

import math
from typing import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.operators.joins import attach_counts
from fieldwork.session import cut_lineage
from fieldwork.sources import read_table

#: Bidders of a large auction are paired in blocks of about so many, one task's work each.
BLOCK = 1000
#: Links are searched for rings in groups that hold about so many common auctions.
GROUP_MEETINGS = 2_000_000
#: Bidders are dealt into so many classes at least, so that small tables are several tasks' work too.
LEAST_CLASSES = 3
#: So many pairs of links are looked at together.
PATHS = 1 << 20


def links(entries: DataFrame) -> DataFrame:
    """``bidder_a, bidder_b, auctions``: any two bidders with at least two auctions in common, and the numbers of these auctions.

    ``entries`` has one row per ``bidder`` and ``auctionId``. Auctions are put in order of size. Of two bidders, let ``y`` be
    the one whose largest auction comes later (or is the same). What they share besides that auction is found by
    joining all of ``x`` with all of ``y`` but its largest. So the largest auction of all, where most bidders meet, pairs nobody.
    """
    total = entries.count()
    sizes = cut_lineage(entries.groupBy("auctionId").agg(F.count(F.lit(1)).alias("n")).withColumn("auction", F.monotonically_increasing_id()), "auction-sizes")
    sized = cut_lineage(attach_counts(entries, sizes, "auctionId", total).select("bidder", "auction", F.col("n").alias("size")), "sized-entries")
    largest = sized.groupBy("bidder").agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("size", "auction")).alias("last")).where("n > 1")
    known = cut_lineage(attach_counts(sized, largest, "bidder", total).withColumn(
        "blocks", F.ceil(F.col("size") / BLOCK).cast("int")), "entries-with-largest")
    place = F.struct("last", "bidder")
    x = known.select("auction", F.pmod(F.hash("bidder"), "blocks").alias("block"), place.alias("x"))
    y = known.where("auction != last.auction").select(
        "auction", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), place.alias("y"))
    met = x.join(y, ["auction", "block"]).where("x < y").select(
        F.least("x.bidder", "y.bidder").alias("bidder_a"), F.greatest("x.bidder", "y.bidder").alias("bidder_b"), "auction",
        F.when(F.col("x.last") == F.col("y.last"), F.col("x.last.auction")).alias("last"))
    return met.groupBy("bidder_a", "bidder_b").agg(F.collect_list("auction").alias("auctions"), F.max("last").alias("last")).select(
        "bidder_a", "bidder_b", F.when(F.col("last").isNull(), F.col("auctions")).otherwise(F.array_append("auctions", F.col("last"))).alias("auctions")).where(
        F.size("auctions") > 1)


def _blocks(sizes: np.ndarray) -> Iterator[slice]:
    """Stretches of ``sizes`` that sum up to about ``PATHS`` at most; a larger one is on its own."""
    ends = np.cumsum(sizes)
    at = 0
    while at < len(sizes):
        to = max(int(np.searchsorted(ends, ends[at] - sizes[at] + PATHS, "right")), at + 1)
        yield slice(at, to)
        at = to


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``sizes`` numbers from each of ``starts`` on."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def triangles(a: np.ndarray, b: np.ndarray) -> Iterator[np.ndarray]:
    """Rows of the three links among any three points linked with one another, once each, some at a time. Link ``i`` is between ``a[i]`` and ``b[i]``.

    Each link is followed only from its end with fewer links, so a point linked with very many others starts few paths.
    """
    degrees = np.bincount(np.r_[a, b])
    rank = np.empty(len(degrees), np.int64)
    rank[np.argsort(degrees, kind="stable")] = np.arange(len(degrees))
    low, high = np.minimum(rank[a], rank[b]), np.maximum(rank[a], rank[b])
    order = np.lexsort((high, low))
    low, high = low[order], high[order]
    keys = low * len(rank) + high
    later = np.searchsorted(low, low, "right") - np.arange(len(low)) - 1
    for block in _blocks(later):
        first = np.repeat(np.arange(block.start, block.stop), later[block])
        second = _ranges(np.arange(block.start, block.stop) + 1, later[block])
        wanted = high[first] * len(rank) + high[second]
        third = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        found = keys[third] == wanted
        yield order[np.c_[first[found], second[found], third[found]]]


def _rings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rings among the links of one group, see :func:`rings`."""
    found = pa.Table.from_batches(batches).combine_chunks()
    ends, names = pd.factorize(np.r_[found["bidder_a"].to_numpy(), found["bidder_b"].to_numpy()], sort=True)
    a, b = ends[:len(found)], ends[len(found):]
    elsewhere = found["elsewhere"].to_numpy()
    sizes = pc.list_value_length(found["auctions"]).to_numpy().astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    auctions, different = pd.factorize(pc.list_flatten(found["auctions"]).to_numpy())
    meetings = np.sort(np.repeat(np.arange(len(found)), sizes) * len(different) + auctions)
    for ring in triangles(a, b):
        ring = ring[~elsewhere[ring].all(axis=1)]
        first, second = ring[:, 0], ring[:, 1]
        together = np.zeros(len(ring), np.int64)
        for block in _blocks(sizes[first]):
            n = sizes[first[block]]
            wanted = np.repeat(second[block], n) * len(different) + auctions[_ranges(starts[first[block]], n)]
            same = meetings[np.minimum(np.searchsorted(meetings, wanted), len(meetings) - 1)] == wanted
            together[block] = np.bincount(np.repeat(np.arange(len(n)), n), same, len(n))
        # Each bidder is the end of two links.
        least, last = a[ring].min(axis=1), b[ring].max(axis=1)
        middle = (a[ring] + b[ring]).sum(axis=1) // 2 - least - last
        yield pa.RecordBatch.from_arrays([*[pa.array(names[x], pa.string()) for x in (least, middle, last)], pa.array(together)],
                                         ["bidder_a", "bidder_b", "bidder_c", "n_together"])


def rings(bids: DataFrame) -> DataFrame:
    """Any three bidders of whom each two share at least two auctions, and in how many auctions all three bid.

    Bidders are dealt into classes, and there is a group for any three classes. A link goes to all groups that have the classes of both
    its ends, so the three links of a ring meet in one group and the ring is complete there: neither paths nor rings are shuffled.
    """
    entries = cut_lineage(bids.select("bidder", "auctionId").distinct(), "auction-entries")
    linked = cut_lineage(links(entries), "bidder-links")
    meetings = linked.agg(F.sum(F.size("auctions"))).first()[0] or 0
    # With c classes, a group holds 6 / c**2 of all links.
    classes = max(LEAST_CLASSES, math.ceil((6 * meetings / GROUP_MEETINGS) ** 0.5))
    class_of = lambda bidder: F.pmod(F.xxhash64(bidder), F.lit(classes)).cast("int")
    group = F.array_sort(F.array("class_a", "class_b", "class_c"))
    dealt = linked.withColumns({"class_a": class_of("bidder_a"), "class_b": class_of("bidder_b")}).withColumn(
        "class_c", F.explode(F.sequence(F.lit(0), F.lit(classes - 1)))).select(
        group.alias("group"), "bidder_a", "bidder_b", "auctions",
        # Links within one class meet in several groups; a ring of three such links counts in the group of this class alone.
        ((F.col("class_a") == F.col("class_b")) & (F.col("class_a") != F.col("class_c"))).alias("elsewhere"))
    return dealt.groupBy("group").applyInArrow(_rings, "bidder_a string, bidder_b string, bidder_c string, n_together bigint")


def bidder_rings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rings of three bidders who keep meeting in the same auctions."""
    return rings(read_table(spark, base_dir, "bids"))


# ---- the same in DuckDB's SQL, for comparison ----------------------------------------------

RINGS_SQL = """
WITH e AS (SELECT DISTINCT auctionId, bidder FROM bids),
l AS (SELECT x.bidder AS a, y.bidder AS b FROM e x JOIN e y ON x.auctionId = y.auctionId AND x.bidder < y.bidder GROUP BY ALL HAVING count(*) > 1),
r AS (SELECT p.a, p.b, q.b AS c FROM l p JOIN l q ON p.a = q.a AND p.b < q.b JOIN l s ON s.a = p.b AND s.b = q.b)
SELECT a AS bidder_a, b AS bidder_b, c AS bidder_c, (SELECT count(*) FROM e x JOIN e y USING (auctionId) JOIN e z USING (auctionId)
  WHERE x.bidder = a AND y.bidder = b AND z.bidder = c) AS n_together FROM r
"""
