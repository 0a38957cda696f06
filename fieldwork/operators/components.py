"""Connected components of a graph given as a table of edges.

Every node points to a parent with a smaller id; trees of pointers merge and
flatten until each component is one node pointed to by all others. A round
does three things at once: a node's parent takes the smallest grandparent seen
among the node's neighbours (whole trees merge), the node itself takes it too,
and every pointer is replaced by the pointer it leads to (paths halve). The
number of rounds grows with the logarithm of the longest chain, not with its
length.

A round works on one row per node and one per edge, whatever the degrees are:
no pairs of neighbours are formed. Nodes with a large share of the edges are
joined map-side (``split_join``). State is stored between rounds, so a lost
executor recomputes one round at most, and superseded state is deleted.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.operators.indexing import dense_ids
from fieldwork.operators.joins import hot_keys, split_join
from fieldwork.session import RoundTables, cut_lineage

_log = logging.getLogger(__name__)


def connected_components(edges: DataFrame, a: str, b: str) -> tuple[DataFrame, int]:
    """Label every node of the edges (``a``, ``b``; bigint ids) with the smallest node of its component.

    Returns the table ``node, label`` and the number of rounds taken. Edges with a
    NULL end are ignored; a node without edges can be given as an edge to itself.
    """
    tables = RoundTables(edges.sparkSession, "components")
    ends = edges.select(F.col(a).cast("bigint").alias("node"), F.col(b).cast("bigint").alias("other")).where(
        "node is not null and other is not null")
    both = tables.store("edges", ends.unionByName(
        ends.select(F.col("other").alias("node"), F.col("node").alias("other"))).distinct())
    hot = tables.store("hot", hot_keys(both, "node"))
    # The first round's result is known from the edges alone: the smallest neighbour.
    state = _flatten(tables, both.groupBy("node").agg(F.least("node", F.min("other")).alias("parent")))
    before, rounds = None, 1
    while (now := _progress(state)) != before:
        before = now
        seen = split_join(both, state.select("node", "grand"), "node", hot).groupBy(
            F.col("other").alias("node")).agg(F.min("grand").alias("near"))
        moves = state.join(seen, "node").select(F.explode(F.array(
            F.struct("node", F.least("parent", "grand", "near").alias("parent")),
            F.struct(F.col("parent").alias("node"), F.least("grand", "near").alias("parent")),
        )).alias("move")).select("move.*")
        state = _flatten(tables, moves.groupBy("node").agg(F.min("parent").alias("parent")))
        rounds += 1
    _log.info("components settled after %d rounds", rounds)
    tables.drop("edges", "hot")
    return state.select("node", F.col("grand").alias("label")), rounds


def _flatten(tables: RoundTables, parents: DataFrame) -> DataFrame:
    """Add to every node the parent of its parent (``grand``)."""
    above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("grand"))
    return tables.store("state", parents.join(above, "parent").select("node", "parent", "grand"))


def _progress(state: DataFrame) -> tuple:
    """Pointers only ever fall, so their sums tell whether any has moved."""
    exact = "decimal(38,0)"
    return tuple(state.agg(F.sum(F.col("parent").cast(exact)), F.sum(F.col("grand").cast(exact))).first())


def bipartite_components(edges: DataFrame, member: str, hub: str) -> DataFrame:
    """For each distinct ``member``, the smallest member of its component (``component``).

    Members (e.g. bidders) are linked through hubs (e.g. auctions). Both are
    numbered with dense integer ids, hubs with negative ones, so rounds work on
    integers; the smallest member name of each component is looked up at the end.
    """
    clean = edges.select(member, hub).where(F.col(member).isNotNull() & F.col(hub).isNotNull()).distinct()
    member_ids = cut_lineage(dense_ids(clean, member, "m"), "member-ids")
    hub_ids = cut_lineage(dense_ids(clean, hub, "h"), "hub-ids")
    numbered = split_join(clean, member_ids, member, hot_keys(clean, member))
    numbered = split_join(numbered, hub_ids, hub, hot_keys(clean, hub))
    labels, _ = connected_components(numbered.select("m", (-F.col("h") - 1).alias("h")), "m", "h")
    named = member_ids.join(labels, member_ids["m"] == labels["node"]).select(member, "label")
    smallest = named.groupBy("label").agg(F.min(member).alias("component"))
    return split_join(named, smallest, "label", hot_keys(named, "label")).select(member, "component")


def with_component_sizes(components: DataFrame, member: str) -> DataFrame:
    """Add ``size``, the number of members of each row's component.

    The largest components are attached map-side, so a giant component does not
    pull all of its members into one task.
    """
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    hot = hot_keys(components, "component")
    return split_join(components, sizes, "component", hot).select(member, "component", "size")
