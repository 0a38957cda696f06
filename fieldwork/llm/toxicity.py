"""Toxic passages and a toxicity score for every document.

1. Words get log-odds of occurring in toxic rather than clean labelled documents. A Dirichlet
   prior holds rare words back, and it is hierarchical: a word's prior is the estimate
   for its stem, so an inflected form that no labelled document has is scored by its stem.
2. A linear scan finds all maximal-scoring segments of a text: the
   passages in which toxic words outweigh the neutral ones between them.
3. Extreme-value statistics of clean documents turn a segment's score into the number of such
   segments expected by chance in a text of that length, which makes texts of any
   length comparable; a logistic curve turns that into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.llm.logistic import fit_logistic
from fieldwork.session import cut_lineage

WORD = re.compile(r"\w+")
STEMS = (4, 5, 6)
#: A model is fitted on at most so many labelled documents, taken in the order of a hash of their id.
LABELLED_DOCUMENTS = 100_000
#: Words in less than this share of the toxic documents are scored by their stem. This bounds the model's size.
LEAST_SHARE = 0.002
PRIOR_DOCUMENTS = 2.0
#: A word scores its log-odds less so many standard errors, or nothing: among millions of words many lean to one side by chance.
STANDARD_ERRORS = 4.0
#: Every word costs this much, so that a segment ends where toxic words get rare.
WORD_COST = 0.1
#: A passage is significant if clean text of the same length has fewer such segments than this.
EXPECTED_BY_CHANCE = 0.01
PASSAGE = "struct<start:int,end:int,score:double,expected:double>"


def _stems(word: str) -> list[str]:
    """The word's prefixes from short to long, itself last."""
    return [word[:k] for k in STEMS if len(word) > k] + [word]


def maximal_segments(scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments of ``scores`` as ``(start, end, score)``.

    They are disjoint; none can be extended or joined with another for a higher score. One pass.
    """
    # Start, end, total before, total after, and the last earlier segment with a smaller total before it. Jumping along these keeps the pass linear.
    found: list[tuple[int, int, float, float, int]] = []
    total = 0.0
    for i, score in enumerate(scores):
        before, total = total, total + score
        if score <= 0:
            continue
        start, left, k = i, before, len(found) - 1
        while True:
            while k >= 0 and found[k][2] >= left:
                k = found[k][4]
            if k < 0 or found[k][3] >= total:
                break
            # An earlier segment and this one gain from being one.
            start, left, further = found[k][0], found[k][2], found[k][4]
            del found[k:]
            k = further
        found.append((start, i + 1, left, total, k))
    return [(a, b, high - low) for a, b, low, high, _ in found]


@dataclass
class ToxicityModel:
    """Fitted scores and calibration; see :func:`fit`."""

    log_odds: dict[str, float] = field(default_factory=dict)
    decay: float = 1.0
    rate: float = 0.0
    slope: float = 0.0
    intercept: float = -3.0

    def __post_init__(self):
        self._known: dict[str, float] = {}

    def word_score(self, word: str) -> float:
        score = self._known.get(word)
        if score is None:
            score = next((self.log_odds[s] for s in reversed(_stems(word)) if s in self.log_odds), 0.0) - WORD_COST
            if len(self._known) > 500_000:
                self._known.clear()
            self._known[word] = score
        return score

    def segments(self, text: str | None) -> tuple[int, list[tuple[int, int, float]]]:
        """Number of words, and the maximal segments in words."""
        scores = list(map(self.word_score, WORD.findall((text or "").lower())))
        return len(scores), maximal_segments(scores) if scores and max(scores) > 0 else []

    def expected(self, score: float, words: int) -> float:
        """Segments of at least this score to expect in clean text of so many words."""
        return self.rate * words * math.exp(-self.decay * score)

    def evidence(self, words: int, best: float) -> float:
        """-log of the chance that clean text of so many words has a segment of the best one's score."""
        if best <= 0:
            return 0.0
        return min(50.0, -math.log(max(-math.expm1(-self.expected(best, words)), 1e-22)))

    def score(self, text: str | None) -> tuple[float, list[tuple[int, int, float, float]]]:
        words, found = self.segments(text)
        best = max((s for _, _, s in found), default=0.0)
        passages = [(a, b, s, e) for a, b, s in found if (e := self.expected(s, words)) <= EXPECTED_BY_CHANCE]
        if passages:
            # Lower-casing can change a text's length; then offsets are those of the lower-cased text.
            spans = [m.span() for m in WORD.finditer(text.lower())]
            passages = [(spans[a][0], spans[b - 1][1], s, e) for a, b, s, e in passages]
        return 1 / (1 + math.exp(-(self.intercept + self.slope * self.evidence(words, best)))), passages


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = {0: Counter(), 1: Counter()}

    def taken() -> pd.DataFrame:
        words = list(counts[0].keys() | counts[1].keys())
        out = pd.DataFrame({"word": words, "toxic": [counts[1][w] for w in words], "clean": [counts[0][w] for w in words]})
        counts[0].clear(), counts[1].clear()
        return out

    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"]):
            counts[toxic].update({s for w in set(WORD.findall(text.lower())) for s in _stems(w)})
            if len(counts[0]) + len(counts[1]) > 500_000:
                yield taken()
    yield taken()


def _log_odds(rows: list, base: float) -> dict[str, float]:
    counts = {r["word"]: (r["toxic"], r["toxic"] + r["clean"]) for r in rows}
    logit = lambda p: math.log(p / (1 - p))
    out = {}
    for word in counts:
        p = base
        for stem in _stems(word):
            if stem in counts:
                toxic, both = counts[stem]
                p = (toxic + PRIOR_DOCUMENTS * p) / (both + PRIOR_DOCUMENTS)
        toxic, both = counts[word]
        error = math.sqrt(1 / (toxic + PRIOR_DOCUMENTS * base) + 1 / (both - toxic + PRIOR_DOCUMENTS * (1 - base)))
        out[word] = max(0.0, logit(p) - logit(base) - STANDARD_ERRORS * error)
    return out


def _extreme_values(words: np.ndarray, best: np.ndarray) -> tuple[float, float]:
    """Most likely ``decay, rate`` for the best scores of clean texts of so many words.

    The chance of no segment above x in n words is exp(-rate * n * exp(-decay * x)).
    One made-up text of average length with a score of 1 keeps both finite.
    """
    words, best = np.r_[words, words.mean()], np.r_[best, 1.0]
    hit = best > 0
    top = (-np.inf, 1.0, 0.0)
    for decay in np.geomspace(0.05, 3, 60):
        rate = hit.sum() / (words * np.where(hit, np.exp(-decay * best), 1)).sum()
        top = max(top, (float((np.log(rate * decay * words[hit]) - decay * best[hit]).sum()), float(decay), float(rate)))
    return top[1], top[2]


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
        most: int = LABELLED_DOCUMENTS) -> ToxicityModel:
    """Fit a model on the documents that ``labels`` (``id_col``, ``label_col``: 1 toxic, 0 clean) covers.

    NULL labels and texts are skipped, and repeated texts count once. Without any toxic
    or any clean example every document scores the share of toxic examples.
    """
    # At most ``most`` ids and labels are broadcast.
    chosen = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).where(
        "id is not null and toxic in (0, 1)").orderBy(F.xxhash64("id"), "id", "toxic").limit(most)
    examples = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null").join(
        F.broadcast(chosen), "id")
    once = cut_lineage(examples.dropDuplicates(["text", "toxic"]).select("text", "toxic"), "toxicity-examples")
    n = {r["toxic"]: r["count"] for r in once.groupBy("toxic").count().collect()}
    toxic, clean = n.get(1, 0), n.get(0, 0)
    base = (toxic + 0.5) / (toxic + clean + 1)
    if not toxic or not clean:
        return ToxicityModel(intercept=math.log(base / (1 - base)) if toxic or clean else -3.0)
    rows = once.mapInPandas(_count_words, "word string, toxic bigint, clean bigint").groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where(F.col("toxic") >= max(2, LEAST_SHARE * toxic)).collect()
    model = ToxicityModel(_log_odds(rows, base))

    @F.pandas_udf("words int, best double")
    def found(texts: pd.Series) -> pd.DataFrame:
        out = [(n, max((s for _, _, s in segments), default=0.0)) for n, segments in map(model.segments, texts)]
        return pd.DataFrame(out, columns=["words", "best"])

    seen = once.select("toxic", found("text").alias("f")).select("toxic", "f.words", "f.best").where("words > 0").collect()
    if not seen:
        return model
    y, words, best = np.array([tuple(r) for r in seen], float).T
    if (y == 0).any():
        model.decay, model.rate = _extreme_values(words[y == 0], best[y == 0])
    evidence = np.array([model.evidence(*x) for x in zip(words, best)])
    model.slope, model.intercept = fit_logistic(np.c_[evidence, np.ones(len(y))], y, ridge=0.01).tolist()
    return model


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """``struct<score, passages>`` of a text: the probability that it is toxic and its significant passages.

    Passages hold character offsets, the segment's score and how many such segments clean text of
    that length would have. A NULL or empty text has no passage and the lowest score.
    """

    @F.pandas_udf(f"score double, passages array<{PASSAGE}>")
    def scored(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.score(t) for t in texts], columns=["score", "passages"])

    return scored(text)
