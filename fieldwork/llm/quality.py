"""Document quality by co-training two classifiers that see different things.

One sees the content: words and pairs of neighbouring words, by naive Bayes. The other sees the page without its words: length, lines, share of
capitals, signs and digits, language and source, by logistic regression. Both start from the labelled documents. In every
round each labels all unlabelled documents that it is sure of, and the other learns from them too.
Some labelled documents are kept back: they tell how sure each view may be, and at the end a logistic curve
fitted on them weighs both views into one calibrated probability.

Labelled documents are a bounded sample; all others take part in every round. Each text is read once for this: what
the views need of it is stored, its words as numbers, and the rounds pass over that.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.llm.fingerprints import RUN_BYTES, Words, byte_table, mixed, text_runs
from fieldwork.llm.logistic import fit_logistic
from fieldwork.session import RoundTables, setting

#: At most so many labelled documents are used for fitting, in the order of a hash of their id.
LABELLED_DOCUMENTS = 20_000
#: So many documents at a time are handed to Python, which bounds memory where texts are long.
BATCH_DOCUMENTS = 1_000
#: Word numbers are worked on in runs of so many bytes: each takes many times its own size while its terms are counted.
WORD_BYTES = RUN_BYTES // 8
ROUNDS = 4
SURE = 0.95
SOURCE_GROUPS = 8
#: Words and word pairs are hashed to terms of so many bits.
TERM_BITS = 18
TERMS = 1 << TERM_BITS

_UPPER, _LOWER, _DIGITS = (x.encode() for x in (string.ascii_uppercase, string.ascii_lowercase, string.digits))
_SIGNS = string.punctuation.encode()


_TABLE = byte_table(bytes(c for c in range(128) if not chr(c).isalnum()))


def word_numbers(texts: list[bytes | None]) -> list[bytes]:
    """The words of each UTF-8 text, without case of A-Z, as 32-bit numbers below ``TERMS``."""
    words = Words.of(texts, _TABLE)
    numbers = _term(words.hashes).astype("<u4")
    ends = np.searchsorted(words.text, np.arange(len(texts) + 1)).tolist()
    return [numbers[a:b].tobytes() for a, b in zip(ends, ends[1:])]


def _term(keys: np.ndarray) -> np.ndarray:
    return keys >> np.uint64(64 - TERM_BITS)


def terms(documents: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Terms of all words and pairs of neighbouring words, given as :func:`word_numbers`, and the place of the document of each.

    A word that follows itself is the same pair whatever the word.
    """
    words = np.frombuffer(b"".join(documents), "<u4").astype(np.uint64)
    doc = np.repeat(np.arange(len(documents)), [len(d) // 4 for d in documents])
    first, second = words[:-1], words[1:]
    pairs = _term(mixed(np.where(first == second, np.uint64(1), first * np.uint64(TERMS) + second + np.uint64(2))))
    together = doc[:-1] == doc[1:]
    return np.r_[words, pairs[together]].astype(np.int64), np.r_[doc, doc[:-1][together]]


def page_view(data: bytes | None, lang: str | None, source: str | None) -> list[float]:
    """What the page tells without its words: size, lines, kinds of characters, language and source."""
    data = data or b""
    n, lines = len(data) or 1, data.count(b"\n") + 1
    share = [1 - len(data.translate(None, kind)) / n for kind in (_UPPER, _LOWER, _DIGITS, _SIGNS, b" \n\t")]
    groups = [0.0] * (2 * SOURCE_GROUPS)
    groups[crc32((lang or "").encode()) % SOURCE_GROUPS] = 1.0
    groups[SOURCE_GROUPS + crc32((source or "").encode()) % SOURCE_GROUPS] = 1.0
    return [math.log1p(len(data)), math.log(lines), math.log(n / lines), *share, *groups]


def _curve(odds: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of the columns of ``odds``, and a constant, that make them calibrated log odds."""
    return fit_logistic(np.c_[odds, np.ones(len(odds))], y)


@dataclass
class WordView:
    """Naive Bayes: how much each term speaks for a good document."""

    weights: np.ndarray

    def log_odds(self, documents: pd.Series) -> np.ndarray:
        """Sums over terms, divided by the root of their number: neighbouring words are far from independent."""
        odds = [np.zeros(0)]
        for run in text_runs([pd.DataFrame({"words": documents})], "words", WORD_BYTES):
            found, doc = terms(list(run["words"]))
            n = np.bincount(doc, minlength=len(run))
            odds.append(np.bincount(doc, self.weights[found], len(run)) / np.sqrt(np.maximum(n, 1)))
        return np.concatenate(odds)


@dataclass
class PageView:
    """Logistic regression on the page's figures and their squares."""

    weights: np.ndarray
    constant: float

    @staticmethod
    def features(texts: pd.Series, langs: pd.Series, sources: pd.Series) -> np.ndarray:
        x = np.array([page_view(*row) for row in zip(texts, langs, sources)])
        return np.c_[x, x * x]

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return x @ self.weights + self.constant

    def odds(self, features: Column) -> Column:
        """:meth:`log_odds` of a stored array without Python: a task that counts words then needs one Python process, not two."""
        weights = F.array(*[F.lit(float(w)) for w in self.weights])
        return F.aggregate(F.zip_with(features, weights, lambda x, w: x * w), F.lit(float(self.constant)), lambda total, x: total + x)


@dataclass
class QualityModel:
    """Both views' classifiers and the curve that joins them; without views every document scores ``base``."""

    base: float
    words: WordView | None = None
    page: PageView | None = None
    joint: np.ndarray | None = None


def _fit_words(told: DataFrame) -> WordView:
    """Naive Bayes on ``words, told``, the latter 1 good, 0 poor."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = np.zeros((2, TERMS), np.int64)
        for run in text_runs(batches, "words", WORD_BYTES):
            found, doc = terms(list(run["words"]))
            good = (run["told"].to_numpy() == 1)[doc]
            n += [np.bincount(found[~good], minlength=TERMS), np.bincount(found[good], minlength=TERMS)]
        seen = np.flatnonzero(n.any(axis=0))
        yield pd.DataFrame({"term": seen, "poor": n[0][seen], "good": n[1][seen]})

    # One row per term, of which there are TERMS at most.
    counts = told.mapInPandas(counted, "term int, poor bigint, good bigint").groupBy("term").agg(F.sum("poor").alias("poor"), F.sum("good").alias("good")).toPandas()
    poor, good = np.ones(TERMS), np.ones(TERMS)
    poor[counts["term"]] += counts["poor"]
    good[counts["term"]] += counts["good"]
    return WordView(np.log(good / good.sum()) - np.log(poor / poor.sum()))


def _fit_page(told: DataFrame) -> PageView:
    """Logistic regression on ``page, told``, the latter 1 good, 0 poor."""
    model = LogisticRegression(labelCol="told", featuresCol="x", regParam=1e-4, maxIter=50).fit(
        told.select(F.col("told").cast("double").alias("told"), array_to_vector("page").alias("x")))
    return PageView(model.coefficients.toArray(), model.intercept)


def _told(odds: Column, curve: np.ndarray, sure: float) -> Column:
    """The label of a document to learn from: its own, or else the other view's where that is sure."""
    limit = math.log(sure / (1 - sure))
    calibrated = odds * float(curve[0]) + float(curve[1])
    return F.when(F.col("y").isNotNull(), F.when(~F.col("kept"), F.col("y"))).when(F.abs(calibrated) >= limit, (calibrated > 0).cast("int"))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality", labelled: int = LABELLED_DOCUMENTS,
        rounds: int = ROUNDS, sure: float = SURE) -> QualityModel:
    """Fit on ``docs`` (``id_col, text, lang, source``) and ``labels`` (``label_col``: 1 good, 0 poor).

    NULL labels are skipped. With examples of one kind only, every document scores their share.
    """
    chosen = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("y")).where("id is not null and y in (0, 1)").orderBy(
        F.xxhash64("id"), "id", "y").limit(labelled).groupBy("id").agg(F.max("y").alias("y")).withColumn("kept", F.pmod(F.xxhash64(F.lit("kept"), "id"), F.lit(4)) == 0)
    # At most ``labelled`` ids are broadcast.
    rows = docs.select(F.col(id_col).alias("id"), "text", "lang", "source").join(F.broadcast(chosen), "id", "left").drop("id")
    sizes = {(r["kept"], r["y"]): r["count"] for r in rows.where("y is not null").groupBy("kept", "y").count().collect()}
    base = (sum(n for (_, y), n in sizes.items() if y == 1) + 0.5) / (sum(sizes.values()) + 1)
    if len(sizes) < 4:
        return QualityModel(base)

    tables = RoundTables(docs.sparkSession, "quality-views")
    views = rows.withColumn("text", F.col("text").cast("binary")).mapInPandas(_views, "y int, kept boolean, words binary, page array<double>")
    with setting(docs.sparkSession, "spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_DOCUMENTS)):
        seen = tables.store("seen", views)
        told = F.when(~F.col("kept"), F.col("y"))
        for _ in range(rounds):
            words = _fit_words(seen.select("words", told.alias("told")).where("told is not null"))
            views = tables.store("views", seen.select("y", "kept", "page", _word_odds(words, F.col("words")).alias("odds")))
            kept = views.where("kept").select("y", "page", "odds").toPandas()
            y, by_words = kept["y"].to_numpy(float), kept["odds"].to_numpy()
            page = _fit_page(views.select("page", _told(F.col("odds"), _curve(by_words, y), sure).alias("told")).where("told is not null"))
            by_page = page.log_odds(np.stack(kept["page"]))
            told = _told(page.odds(F.col("page")), _curve(by_page, y), sure)
    tables.drop("views", "seen")
    return QualityModel(base, words, page, _curve(np.c_[by_words, by_page], y))


def _views(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What both classifiers see of each document, a bounded run of texts at a time."""
    for run in text_runs(batches):
        page = PageView.features(run["text"], run["lang"], run["source"])
        yield pd.DataFrame({"y": run["y"].astype("Int32"), "kept": run["kept"].astype("boolean"), "words": word_numbers(list(run["text"])), "page": list(page)})


def _word_odds(words: WordView, numbers: Column) -> Column:
    @F.pandas_udf("double")
    def odds(found: pd.Series) -> pd.Series:
        return pd.Series(words.log_odds(found), dtype=float)

    return odds(numbers)


def quality(model: QualityModel, text: Column, lang: Column, source: Column) -> Column:
    """Probability that a document is good. A NULL text counts as empty; NULL language and source are values of their own."""
    if model.joint is None:
        return F.lit(model.base)

    @F.pandas_udf("double")
    def scored(texts: pd.Series, langs: pd.Series, sources: pd.Series) -> pd.Series:
        found = [np.zeros(0)]
        for run in text_runs([pd.DataFrame({"text": texts, "lang": langs, "source": sources})]):
            by_words = model.words.log_odds(pd.Series(word_numbers(list(run["text"])), dtype=object))
            by_page = model.page.log_odds(PageView.features(run["text"], run["lang"], run["source"]))
            both = np.c_[by_words, by_page, np.ones(len(run))]
            found.append(1 / (1 + np.exp(-np.clip(both @ model.joint, -30, 30))))
        return pd.Series(np.concatenate(found))

    return scored(text.cast("binary"), lang, source)
