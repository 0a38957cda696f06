"""Fixed phrases of a corpus: words that stand together far more often than chance would have it.

1. Rabin-Karp fingerprints number all words and pairs of words, and their counts are summed by fingerprint. Only fingerprints
   travel, so nothing is spelled out for the many phrases that are rare.
2. The same for longer phrases, but for those that hold a rare pair: they are rare themselves.
3. With its count, a fingerprint carries a pointer to one small group of documents. Frequent phrases are spelled out from there.
4. It also carries a second hash. Where that differs between occurrences, phrases collide: they are counted again by their text.

A phrase scores how many times more often it occurs than its two parts would meet by chance, at the cut where
that is least. Phrases that nearly always are part of a longer one are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.llm.fingerprints import KeyFilter, Words, byte_table, mixed, text_runs
from fieldwork.operators.ranking import top_n_per_group
from fieldwork.session import cut_lineage

MOST_WORDS = 5
LEAST_COUNT = 100
#: A phrase is left out if a longer one that holds it has so many percent of its occurrences.
PART_PERCENT = 100
BEST = 2000
#: The best phrases of a language are first sought in so many groups.
GROUPS = 256
#: Documents fall into groups by so many bits of a hash.
GROUP_BITS = 16
#: Counted keys are handed to Spark so many at a time.
SENT_KEYS = 1 << 17
#: A task hands its phrases on when it holds so many.
HELD_PHRASES = 500_000

_TABLE = byte_table(b" \t", b".,;:!?\n\x0b\x0c\r")


def _keys(words: Words, salts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the phrases of ``size`` words in their languages, and which are phrases."""
    keys, whole = words.phrases(size)
    return mixed(keys + salts[words.text[:len(keys)]]), whole


def _texts(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, Words, np.ndarray]]:
    for rows in text_runs(batches):
        salts = {lang: xxhash.xxh64_intdigest(lang) for lang in rows["lang"].unique()}
        yield rows, Words.of(list(rows["text"]), _TABLE), rows["lang"].map(salts).to_numpy(np.uint64)


def _marks(words: Words, salts: np.ndarray, groups: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """A second, short hash of each phrase of ``size`` words that starts ``at``, above the group of its document, in one number of 32 bits."""
    text = words.text[at]
    check = salts[text]
    for i in range(size):
        check = mixed(check ^ words.hashes[at + i])
    return ((check >> np.uint64(48) << np.uint64(GROUP_BITS)) | groups[text]).astype(np.uint32).view(np.int32)


def _counted(found: Iterator[tuple[np.ndarray, np.ndarray]], held: int = 1 << 21) -> Iterator[pd.DataFrame]:
    """``key, n, low, high`` of keys with marks: occurrences, least and greatest mark, taken over at least ``held`` keys at a time."""
    taken, size = [], 0

    def counted() -> Iterator[pd.DataFrame]:
        keys, marks = (np.concatenate(x) for x in zip(*taken))
        taken.clear()
        order = np.argsort(keys)
        keys, marks = keys[order], marks[order]
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        out = pd.DataFrame({"key": keys[first].view(np.int64), "n": np.diff(np.r_[first, len(keys)]),
                            "low": np.minimum.reduceat(marks, first), "high": np.maximum.reduceat(marks, first)})
        # Spark holds a whole batch outside its heap, so batches are small.
        return (out[i:i + SENT_KEYS] for i in range(0, len(out), SENT_KEYS))

    for keys, marks in found:
        taken.append((keys, marks))
        size += len(keys)
        if size >= held:
            yield from counted()
            size = 0
    if size:
        yield from counted()


def _frequent(texts: DataFrame, sizes: range, least: int, pairs: KeyFilter | None = None) -> DataFrame:
    """``key, n, low, high`` of phrases of ``sizes`` words that occur ``least`` times, given the frequent ``pairs``."""

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for rows, words, salts in _texts(batches):
            groups = rows["group"].to_numpy(np.uint64)
            if pairs is not None:
                keys, whole = _keys(words, salts, 2)
                known = whole & pairs.has(keys)
            for size in sizes:
                keys, whole = _keys(words, salts, size)
                if pairs is not None:
                    for i in range(size - 1):
                        whole = whole & known[i:i + len(whole)]
                at = np.flatnonzero(whole)
                yield keys[at], _marks(words, salts, groups, at, size)

    counts = texts.mapInPandas(lambda batches: _counted(found(batches)), "key bigint, n bigint, low int, high int").groupBy("key").agg(
        F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"))
    return cut_lineage(counts.where(F.col("n") >= least), "frequent-keys")


def _places(counts: DataFrame) -> KeyFilter:
    """The keys of ``counts``, each for the least group of documents that has it."""
    group = F.col("low").bitwiseAND(F.lit((1 << GROUP_BITS) - 1)).cast("bigint")
    return KeyFilter.of(counts.select(F.col("key").bitwiseXOR(group).bitwiseXOR(F.shiftleft(group, 20)).bitwiseXOR(F.shiftleft(group, 40)).alias("key")))


def _pointed(texts: DataFrame, places: KeyFilter, sizes: range) -> DataFrame:
    """``key, low, lang, size, phrase, words, doc_id``: each phrase where ``places`` has its key in the document's group, and with size 0 the number of words.

    Few documents share a group, so a phrase is spelled out about once, however many tasks and documents have it.
    """

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, words, salts in _texts(batches):
            groups = rows["group"].to_numpy(np.uint64)
            spread = groups ^ groups << np.uint64(20) ^ groups << np.uint64(40)
            langs, docs = rows["lang"].tolist(), rows["doc_id"].tolist()
            n = np.bincount(words.text, minlength=len(rows))
            out = {(0, 0, lang, 0, b""): (int(total), None) for lang, total in pd.Series(n).groupby(rows["lang"]).sum().items()}
            for size in sizes:
                keys, whole = _keys(words, salts, size)
                at = np.flatnonzero(whole & places.has(keys ^ spread[words.text[:len(keys)]]))
                for i, key, mark in zip(at.tolist(), keys[at].view(np.int64).tolist(), _marks(words, salts, groups, at, size).tolist()):
                    text = words.text[i]
                    out.setdefault((key, mark, langs[text], size, words.spell(i, size)), (0, docs[text]))
            yield pd.DataFrame([(*place, phrase.decode("utf-8", "replace"), total, doc) for (*place, phrase), (total, doc) in out.items()],
                               columns=["key", "low", "lang", "size", "phrase", "words", "doc_id"]).astype({"doc_id": object})

    return texts.mapInPandas(found, "key bigint, low int, lang string, size int, phrase string, words bigint, doc_id string")


def _occurrences(keys: np.ndarray, at: np.ndarray, size: int, ids: np.ndarray, langs: np.ndarray) -> Iterator[tuple[int, int]]:
    """Places of the different phrases among those of ``size`` words that start ``at``, and how often each occurs.

    The first place of a fingerprint stands for all places with the same words (``ids`` tell words apart) and language.
    Any other that collides with it stands for itself.
    """
    _, first, group = np.unique(keys[at], return_index=True, return_inverse=True)
    first = at[first]
    same = langs[at] == langs[first[group]]
    for i in range(size):
        same &= ids[at + i] == ids[first[group] + i]
    yield from zip(first.tolist(), np.bincount(group[same], minlength=len(first)).tolist())
    yield from ((i, 1) for i in at[~same].tolist())


def _recounted(texts: DataFrame, collided: KeyFilter, sizes: range) -> DataFrame:
    """``lang, size, phrase, n, doc_id`` for the phrases in ``collided``, counted by their text."""

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[tuple, list] = {}

        def taken() -> pd.DataFrame:
            out = [(lang, size, phrase.decode("utf-8", "replace"), n, doc) for (lang, size, phrase), (n, doc) in held.items()]
            held.clear()
            return pd.DataFrame(out, columns=["lang", "size", "phrase", "n", "doc_id"]).astype({"doc_id": object})

        for rows, words, salts in _texts(batches):
            ids = pd.factorize(np.array(words.data.split(), dtype=object))[0]
            codes, langs = pd.factorize(rows["lang"])
            codes, docs = codes[words.text], rows["doc_id"].tolist()
            for size in sizes:
                keys, whole = _keys(words, salts, size)
                for i, n in _occurrences(keys, np.flatnonzero(whole & collided.has(keys)), size, ids, codes):
                    held.setdefault((langs[codes[i]], size, words.spell(i, size)), [0, docs[words.text[i]]])[0] += n
            if len(held) > HELD_PHRASES:
                yield taken()
        yield taken()

    return texts.mapInPandas(found, "lang string, size int, phrase string, n bigint, doc_id string").groupBy("lang", "size", "phrase").agg(
        F.sum("n").alias("n"), F.min("doc_id").alias("doc_id"))


def frequent_phrases(docs: DataFrame, most_words: int = MOST_WORDS, least: int = LEAST_COUNT, id_col: str = "doc_id",
                     text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``lang, size, phrase, n, doc_id`` of all phrases of up to ``most_words`` words that occur ``least`` times in their language.

    A-Z are lower-cased, words lie between spaces and tabs, and no phrase reaches over punctuation or a line's end. Overlapping
    occurrences count. ``doc_id`` (text) is a document that has the phrase. A row of size 0 holds the number of all words of
    the language. A NULL text has none, and a NULL language is ``und``.
    """
    texts = docs.select(F.col(id_col).cast("string").alias("doc_id"), F.col(text_col).cast("binary").alias("text"),
                        F.coalesce(F.col(lang_col), F.lit("und")).alias("lang")).where("text is not null").withColumn(
        "group", F.xxhash64("doc_id", "text").bitwiseAND(F.lit((1 << GROUP_BITS) - 1)))
    short = _frequent(texts, range(1, 3), least)
    long = _frequent(texts, range(3, most_words + 1), least, KeyFilter.of(short))
    sizes = range(1, most_words + 1)
    found = short.unionByName(long).groupBy("key").agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"))
    same = F.shiftright("low", GROUP_BITS) == F.shiftright("high", GROUP_BITS)
    counts, collided = found.where(same), found.where(~same)
    spelled = _pointed(texts, _places(counts), sizes).join(counts.select("key", "low", "n"), ["key", "low"], "left").where("n is not null or size = 0").groupBy(
        "lang", "size", "phrase").agg(F.when(F.col("size") == 0, F.sum("words")).otherwise(F.max("n")).alias("n"), F.min("doc_id").alias("doc_id"))
    if not collided.isEmpty():
        again = _recounted(texts, KeyFilter.of(collided), sizes).where(F.col("n") >= least)
        spelled = spelled.unionByName(again).dropDuplicates(["lang", "size", "phrase"])
    return cut_lineage(spelled, "frequent-phrases")


def collocations(phrases: DataFrame, best: int = BEST, part_percent: int = PART_PERCENT) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score, doc_id``: the ``best`` phrases of each language in ``phrases``, see :func:`frequent_phrases`.

    ``score`` is 1000 times the occurrences ``a`` over those expected from the parts' ``l`` and ``r`` among ``n`` words, rounded down. The cut
    with the lowest score counts. Phrases of which ``part_percent`` percent are part of one longer phrase are left out.
    """
    words = F.split("phrase", " ")
    part = lambda first, size: F.array_join(F.slice(words, first, size), " ")
    several = phrases.where("size > 1")
    counts = phrases.where("size > 0").select("lang", "phrase", "n")
    total = phrases.where("size = 0").select("lang", F.col("n").alias("words"))
    cuts = several.select("lang", "phrase", "size", "doc_id", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).withColumns(
        {"head": part(F.lit(1), F.col("k")), "tail": part(F.col("k") + 1, F.col("size") - F.col("k"))})
    scored = cuts.join(counts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"]).join(
        counts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r")), ["lang", "tail"]).join(total, "lang").withColumn(
        # Decimals hold 38 digits, so the products are exact.
        "score", F.expr("(1000BD * cast(a as decimal(19, 0)) * cast(words as decimal(19, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))"))
    lowest = scored.groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"), F.min("a").alias("a"), F.min("words").alias("n"), F.min("doc_id").alias("doc_id"))
    # A longer phrase that holds this one has no more occurrences than the one with one word more.
    longer = several.where("size > 2").select("lang", F.explode(F.array(part(F.lit(1), F.col("size") - 1), part(F.lit(2), F.col("size") - 1))).alias("phrase"), "n").groupBy(
        "lang", "phrase").agg(F.max("n").alias("in_longer"))
    own = lowest.join(longer, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("in_longer") < part_percent * F.col("a"), F.lit(True))).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score", "doc_id", F.pmod(F.xxhash64("phrase"), F.lit(GROUPS)).alias("group"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    return top_n_per_group(top_n_per_group(own, ["lang", "group"], order, best), ["lang"], order, best).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score", "doc_id")
