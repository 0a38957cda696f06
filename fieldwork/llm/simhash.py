"""Near-duplicate documents by 64-bit SimHash fingerprints.

1. Each text gets a fingerprint: a bit is set if it is set in over half of the
   hashes of the text's word shingles. Texts that share most shingles get
   fingerprints that differ in few bits.
2. A self-join of the distinct fingerprints finds those within ``max_bits``
   of each other. It walks a binary trie of the fingerprints in pairs of nodes,
   adds up the bits in which the two paths differ and leaves a pair as soon
   as the sum exceeds the budget.
3. Connected components of the links are the groups of near-duplicates.

To spread the join, the 64 bits are cut into ``max_bits + 2`` blocks. Two
fingerprints within the budget agree in at least two whole blocks, so for every choice
of two blocks the fingerprints are grouped by those bits, and each group is
a trie of its own. A group above ``GROUP_ROWS`` fingerprints is dealt into parts and joined part
by part, so a task's memory is bounded and no link is lost. Tasks return the
links of a spanning forest, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.operators.components import connected_components
from fieldwork.operators.joins import attach_counts
from fieldwork.session import cut_lineage

SHINGLE_WORDS = 4
MAX_BITS = 4
GROUP_ROWS = 16_384
FRONTIER = 1 << 19
HASH_SEED = 42


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of UTF-8 ``text`` as a signed 64-bit number; 0 for a text without words.

    A-Z are lower-cased and words are separated by ASCII white space, which is what
    ``bytes.lower`` and ``bytes.split`` do. A text shorter than a shingle is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    width = min(shingle_words, len(words))
    starts = (ends - lengths)[: len(words) - width + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[width - 1:].tolist())], ">u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65_536):
        ones += np.unpackbits(hashes[i:i + 65_536].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fp`` for every row of ``docs``."""

    @F.pandas_udf("bigint")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select(F.col(id_col).alias("doc_id"), hashed(F.col(text_col).cast("binary")).alias("fp"))


def close_pairs(values: np.ndarray, groups: np.ndarray, max_bits: int) -> np.ndarray:
    """Label every value with the first position of its linked set within its group.

    ``values`` (unsigned 64-bit) are sorted within each run of equal ``groups``. Values
    of a group link when they differ in at most ``max_bits`` bits.
    """
    n = len(values)
    labels = np.arange(n)
    firsts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    lasts = np.r_[firsts[1:], n]
    several = lasts - firsts > 1
    a, b = firsts[several], lasts[several]
    # A pair of trie nodes: rows [la, ha) and [lb, hb) share a path each; ``differ`` bits of the paths differ.
    stack = [(63, a, b, a, b, np.zeros(len(a), np.int64))] if len(a) else []
    ones = {}
    while stack:
        bit, la, ha, lb, hb, differ = stack.pop()
        if len(la) > FRONTIER:
            half = len(la) // 2
            stack += [(bit, *(x[half:] for x in (la, ha, lb, hb, differ))), (bit, *(x[:half] for x in (la, ha, lb, hb, differ)))]
            continue
        # Nodes whose rows are all linked to each other already have nothing to add.
        changes = np.r_[0, np.cumsum(labels[1:] != labels[:-1])]
        open_ = (changes[la] != changes[ha - 1]) | (changes[lb] != changes[hb - 1]) | (labels[la] != labels[lb])
        la, ha, lb, hb, differ = (x[open_] for x in (la, ha, lb, hb, differ))
        leaves = (ha - la == 1) & (hb - lb == 1)
        near = np.bitwise_count(values[la[leaves]] ^ values[lb[leaves]]) <= max_bits
        _link(labels, la[leaves][near], lb[leaves][near])
        la, ha, lb, hb, differ = (x[~leaves] for x in (la, ha, lb, hb, differ))
        if not len(la):
            continue
        if bit not in ones:
            ones[bit] = np.r_[0, np.cumsum((values >> np.uint64(bit)) & np.uint64(1)).astype(np.int64)]
        count = ones[bit]
        ma, mb = ha - (count[ha] - count[la]), hb - (count[hb] - count[lb])
        own = (la == lb) & (ha == hb)
        children = [
            (la, ma, lb, mb, differ), (ma, ha, mb, hb, differ), (la, ma, mb, hb, differ + 1),
            tuple(x[~own] for x in (ma, ha, lb, mb, differ + 1)),
        ]
        la, ha, lb, hb, differ = (np.concatenate(x) for x in zip(*children))
        keep = (la < ha) & (lb < hb) & (differ <= max_bits) & ((la != lb) | (ha - la > 1) | (hb - lb > 1))
        if keep.any():
            stack.append((bit - 1, *(x[keep] for x in (la, ha, lb, hb, differ))))
    return labels


def _link(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of ``a[i]`` and ``b[i]``, in place; a set's label is its smallest position."""
    while len(a):
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        apart = low != high
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(labels, high[apart], low[apart])
        while (up := labels[labels]).tobytes() != labels.tobytes():
            labels[:] = up


def near_links(nodes: DataFrame, max_bits: int = MAX_BITS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints ``fp`` that join all those within ``max_bits`` of each other."""
    blocks = max_bits + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [sum(1 << bit for bit in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    masks = [(x | y) - (1 << 64 if (x | y) >> 63 else 0) for x, y in combinations(parts, 2)]
    routes = nodes.select("fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in masks])).alias("t", "k"))
    large = cut_lineage(routes.groupBy("t", "k").count().where(F.col("count") > group_rows).select(
        "t", "k", F.ceil(F.col("count") / group_rows).alias("m")), "large-groups")
    mine = F.pmod(F.xxhash64("fp"), F.col("m"))
    pairs = F.when(F.col("m").isNull(), F.array(F.struct(F.lit(0).cast("bigint").alias("i"), F.lit(0).cast("bigint").alias("j")))).otherwise(
        F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("m") - 1),
                    lambda other: F.struct(F.least(mine, other).alias("i"), F.greatest(mine, other).alias("j"))))
    dealt = routes.join(large, ["t", "k"], "left").select("t", "k", "fp", F.explode(pairs).alias("p")).select(
        "t", "k", "p.i", "p.j", "fp")

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        key = rows[["t", "k", "i", "j"]].to_numpy(np.int64)
        group = np.r_[0, np.cumsum((key[1:] != key[:-1]).any(axis=1))]
        fp = rows["fp"].to_numpy(np.int64)
        # Flipping the top bit turns the order of signed numbers into that of unsigned ones.
        label = close_pairs(fp.view(np.uint64) ^ np.uint64(1 << 63), group, max_bits)
        linked = label != np.arange(len(label))
        return pd.DataFrame({"a": fp[linked], "b": fp[label[linked]]})

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) < 8 * group_rows:
                continue
            rows = pd.concat(held, ignore_index=True)
            # The last group may go on in the next batch.
            cut = int((rows[["t", "k", "i", "j"]] != rows[["t", "k", "i", "j"]].iloc[-1]).any(axis=1).to_numpy().nonzero()[0].max(initial=-1)) + 1
            held = [rows.iloc[cut:]]
            if cut:
                yield solve(rows.iloc[:cut])
        if held and len(rows := pd.concat(held, ignore_index=True)):
            yield solve(rows)

    return dealt.repartition("t", "k", "i", "j").sortWithinPartitions("t", "k", "i", "j", "fp").mapInPandas(
        walk, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, fp, component_id``.

    ``component_id`` is the smallest id reachable over links of at most ``max_bits``
    differing bits. NULL and empty texts and texts without words have fingerprint 0 and
    are linked like any other. Repeated rows each get a row. A NULL id takes part, and
    a group of NULL ids alone has a NULL ``component_id``. Other columns are ignored.
    """
    prints = cut_lineage(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    nodes = cut_lineage(prints.groupBy("fp").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first")), "distinct-fingerprints")
    links = cut_lineage(near_links(nodes, max_bits), "links")
    labels, _ = connected_components(links, "a", "b")
    grouped = nodes.join(labels.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "n", "first", F.coalesce("label", "fp").alias("label"))
    smallest = grouped.groupBy("label").agg(F.min("first").alias("component_id"))
    found = cut_lineage(grouped.join(smallest, "label").select("fp", "n", "component_id"), "groups")
    return attach_counts(prints, found, "fp", prints.count()).select("doc_id", "fp", "component_id")
