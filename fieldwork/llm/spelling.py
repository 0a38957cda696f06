"""Groups of words that are spelling variants of one another.

Two words are near if one letter inserted, deleted or replaced turns one into the other. Near words are found as a
similarity join of letter multisets. A multiset is a binary vector with one place for the first ``a``, one for the
second ``a`` and so on, and one edit changes at most two places.

1. Deal the places into ``PARTS`` parts. Two changes touch at most two of them, so near words agree in all others.
2. Every choice of the other parts gives a signature. One edit also leaves three quarters of the shorter word
   as they are, so each signature is joined with every three quarters, which keeps groups of short words small.
3. Words with an equal signature are candidates; their edit distance decides.

Every word then points to its most frequent near word if that is much more frequent. Following these
pointers to the end gives the root, in a number of joins that grows with the logarithm of the longest chain.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations
from zlib import crc32

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.session import RoundTables, cut_lineage

RUN = re.compile("[a-zÀ-ÿ]+")
GAP = re.compile("[^a-zÀ-ÿ]")
PARTS = 3
STRETCHES = 4
LEAST_LETTERS = 5
LEAST_COUNT = 3
#: A word's form is at least so many times as frequent as the word.
FORM_RATIO = 2
#: Texts are searched for words in blocks of about so many characters.
BLOCK_CHARS = 1 << 20
#: A task hands its word counts on when it holds so many different words.
HELD_WORDS = 500_000


def _counted(text: str) -> Counter:
    """Letter runs of ``text`` with A-Z in lower case, with their counts."""
    # Lower-casing bytes leaves all letters but A-Z alone.
    text, found, start = text.encode("utf-8", "replace").lower().decode(), Counter(), 0
    while start < len(text):
        gap = GAP.search(text, start + BLOCK_CHARS)
        end = gap.start() if gap else len(text)
        found.update(RUN.findall(text, start, end))
        start = end
    return found


def with_gaps(word: str, seed: int, one_in: int) -> str:
    """``word``, or for one in ``one_in`` combinations with ``seed`` (a checksum) the word less one letter."""
    h = crc32(word.encode(), seed)
    if h % one_in:
        return word
    k = h % len(word)
    return word[:k] + word[k + 1:]


def count_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", gaps: int | None = None,
                least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word, n`` for letter runs of at least ``least_letters`` letters that occur ``least_count`` times.

    A-Z are lower-cased. With ``gaps``, one in so many pairs of document and word loses a letter, which
    gives a corpus known misspellings; a NULL id then counts as empty. A NULL text has no words.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter = Counter()

        def taken() -> pd.DataFrame:
            out = pd.DataFrame({"word": list(total.keys()), "n": list(total.values())})
            total.clear()
            return out

        for batch in batches:
            for doc, text in zip(batch["id"], batch["text"]):
                seed = crc32(f"{doc}:".encode())
                for word, n in _counted(text).items():
                    if gaps:
                        word = with_gaps(word, seed, gaps)
                    if len(word) >= least_letters:
                        total[word] += n
                if len(total) > HELD_WORDS:
                    yield taken()
        yield taken()

    texts = docs.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"), F.col(text_col).alias("text"))
    return texts.where("text is not null").mapInPandas(counted, "word string, n bigint").groupBy("word").agg(
        F.sum("n").alias("n")).where(F.col("n") >= least_count)


@lru_cache(maxsize=100_000)
def _place(letter: str, nth: int) -> tuple[int, int]:
    """Part and hash of the place for the ``nth`` such letter."""
    h = xxhash.xxh64_intdigest(f"{letter}{nth}")
    return h % PARTS, h


def signatures(word: str) -> list[int]:
    """Signed 64-bit numbers of which any two near words share one."""
    parts, seen = [0] * PARTS, {}
    for letter in word:
        seen[letter] = seen.get(letter, 0) + 1
        part, h = _place(letter, seen[letter])
        parts[part] += h
    kept = [f"{chosen}:{sum(parts[p] * (p + 1) for p in chosen)}" for chosen in combinations(range(PARTS), PARTS - 2)]
    rest = []
    # The shorter of two near words has this word's length or one letter less. The edit is in one of its stretches.
    for length in (len(word), len(word) - 1):
        cuts = [length * i // STRETCHES for i in range(STRETCHES + 1)]
        rest += [f"{length}:{i}:{word[:a]}:{word[len(word) - length + b:]}" for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    return [xxhash.xxh64_intdigest(f"{k}:{r}") - (1 << 63) for k in kept for r in rest]


def near_words(words: DataFrame) -> DataFrame:
    """``word, other, other_n`` for all near words in ``words`` (``word, n``, each word once), in both directions."""

    @F.pandas_udf("array<bigint>")
    def signed(found: pd.Series) -> pd.Series:
        return pd.Series(list(map(signatures, found)), dtype=object)

    keys = words.where("word is not null").select("word", "n", F.explode(signed("word")).alias("key"))
    # A word has many keys, so even a small table of words makes too many of them to send to every task.
    a, b = keys.alias("a"), keys.hint("merge").alias("b")
    close = F.levenshtein("a.word", "b.word", 1) == 1
    pairs = a.join(b, F.col("a.key") == F.col("b.key")).where((F.col("a.word") < F.col("b.word")) & close).select(
        F.col("a.word").alias("word"), F.col("a.n").alias("n"), F.col("b.word").alias("other"), F.col("b.n").alias("other_n")).distinct()
    both = F.array(F.struct("word", "other", "other_n"), F.struct(F.col("other").alias("word"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    return pairs.select(F.inline(both))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: the last word reached from each word of ``forms`` (``word, form``), which has no circles."""
    tables = RoundTables(forms.sparkSession, "word-roots")
    roots = tables.store("roots", forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = tables.store("roots", roots.join(further.hint("merge"), "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of ``words`` (``word, n``, each word once).

    ``form`` is the most frequent near word (the first in code-point order if several are) if it is at least
    ``ratio`` times as frequent, else NULL. ``root`` is the last word of the chain of forms, a word without form its own.
    """
    words = cut_lineage(words, "words")
    first = F.min(F.struct((-F.col("other_n")).alias("less"), "other"))
    best = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), first.alias("best"))
    told = cut_lineage(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.col("best.other").alias("other"), (-F.col("best.less")).alias("other_n")).withColumn(
        "led", F.coalesce(F.col("other_n") >= ratio * F.col("n"), F.lit(False))), "near-words")
    forms = told.where("led").select("word", F.col("other").alias("form"))
    return told.join(_roots(forms).hint("merge"), "word", "left").select(
        "word", F.when(F.col("led"), F.col("other")).alias("form"), F.coalesce("root", "word").alias("root"), "n", "n_near",
        F.when(F.col("led"), F.col("other_n")).alias("form_n"))
