"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. Three letters in a row are bound into one
vector: the first two are rotated by two places and by one, and the three are multiplied. The
sum of a text's trigram vectors is its profile. The sum over all texts of a language is the
language's prototype, and a text gets the language whose prototype has the highest cosine.

Profiles are linear in trigram counts, so tasks count trigrams and bind each one once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
SEED = 20_081
CHUNK_CHARS = 1 << 20
UNKNOWN = "und"


class Letters:
    """Numbers the letters that a process meets and keeps their vectors; 0 is all that is between words."""

    def __init__(self):
        self._number = np.full(0x110000, -1, np.int32)
        self.vectors = np.ones((1, DIMENSIONS), np.int8)
        self.vectors[0] = self._random(0)

    @staticmethod
    def _random(code: int) -> np.ndarray:
        return np.random.default_rng([SEED, code]).integers(0, 2, DIMENSIONS, np.int8) * 2 - 1

    def number(self, codes: np.ndarray) -> np.ndarray:
        found = self._number[codes]
        if (found < 0).any():
            for code in np.unique(codes[found < 0]).tolist():
                if chr(code).isalpha():
                    self._number[code] = len(self.vectors)
                    self.vectors = np.vstack([self.vectors, self._random(code)])
                else:
                    self._number[code] = 0
            found = self._number[codes]
        return found

    def bind(self, first: np.ndarray, second: np.ndarray, third: np.ndarray) -> np.ndarray:
        return np.roll(self.vectors, 2, axis=1)[first] * np.roll(self.vectors, 1, axis=1)[second] * self.vectors[third]


_letters: Letters | None = None


def _process_letters() -> Letters:
    global _letters
    _letters = _letters or Letters()
    return _letters


def _trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The trigrams of ``texts``: the row each is in, its number among the distinct ones, and their vectors."""
    letters = _process_letters()
    padded = [f" {t.lower()} " for t in texts]
    number = letters.number(np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32))
    row = np.repeat(np.arange(len(texts)), [len(t) for t in padded])
    # One separator between words, however long the gap.
    keep = np.r_[True, (number[1:] != 0) | (number[:-1] != 0) | (row[1:] != row[:-1])]
    number, row = number[keep].astype(np.int64), row[keep]
    inside = row[2:] == row[:-2]
    size = len(letters.vectors)
    code = ((number[:-2] * size + number[1:-1]) * size + number[2:])[inside]
    if size <= 256:
        seen = np.zeros(size**3, bool)
        seen[code] = True
        distinct = np.flatnonzero(seen)
        place = np.empty(size**3, np.int32)
        place[distinct] = np.arange(len(distinct))
        which = place[code]
    else:
        distinct, which = np.unique(code, return_inverse=True)
    return row[:-2][inside], which, letters.bind(distinct // size**2, distinct // size % size, distinct % size)


def _chunks(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts of about ``CHUNK_CHARS`` characters with the place of their first."""
    start, chars, run = 0, 0, []
    for i, text in enumerate(texts):
        run.append(text or "")
        chars += len(run[-1])
        if chars >= CHUNK_CHARS:
            yield start, run
            start, chars, run = i + 1, 0, []
    if run:
        yield start, run


def profiles(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray]]:
    """Profiles of ``texts`` in runs of rows, each with the place of its first; no letters: all zero."""
    for start, run in _chunks(texts):
        row, which, vectors = _trigrams(run)
        vectors = vectors.astype(np.float32)
        firsts = np.searchsorted(row, np.arange(0, len(run) + 64, 64))
        for i in range(0, len(run), 64):
            a, b = firsts[i // 64], firsts[i // 64 + 1]
            rows = min(64, len(run) - i)
            counts = np.bincount((row[a:b] - i) * len(vectors) + which[a:b], minlength=rows * len(vectors))
            yield start + i, counts.reshape(rows, -1).astype(np.float32) @ vectors


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """Unit-length prototypes of all languages in ``docs``, from every text with a language.

    Tasks bundle their texts into one vector per language, so what is shuffled and collected depends
    on the number of languages only. Rows with a NULL text or language are skipped.
    """

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for start, run in _chunks(batch["text"].tolist()):
                langs, codes = np.unique(batch["lang"].to_numpy()[start:start + len(run)].astype(str), return_inverse=True)
                row, which, vectors = _trigrams(run)
                counts = np.bincount(codes[row] * len(vectors) + which, minlength=len(langs) * len(vectors))
                for lang, vector in zip(langs, counts.reshape(len(langs), -1).astype(float) @ vectors):
                    total[lang] = total.get(lang, 0) + vector
        for lang, vector in total.items():
            yield pd.DataFrame({"lang": lang, "i": np.arange(DIMENSIONS), "v": vector})

    known = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    sums = known.mapInPandas(bundle, "lang string, i int, v double").groupBy("lang", "i").agg(F.sum("v").alias("v"))
    out: dict[str, np.ndarray] = {}
    for r in sums.collect():
        out.setdefault(r["lang"], np.zeros(DIMENSIONS))[r["i"]] = r["v"]
    return {lang: v / norm for lang, v in sorted(out.items()) if (norm := np.linalg.norm(v)) > 0}


def language(prototypes: dict[str, np.ndarray], text: Column) -> Column:
    """``struct<lang, score>`` of a text: the closest language and its cosine (0 to 1).

    ``und`` with score 0 stands for a NULL text, a text without a letter, or no prototypes at all. Ties go
    to the first language in alphabetical order.
    """
    names = list(prototypes)
    matrix = np.array([prototypes[n] for n in names], np.float32).reshape(len(names), DIMENSIONS).T

    @F.pandas_udf("lang string, score double")
    def closest(texts: pd.Series) -> pd.DataFrame:
        lang, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        for start, vectors in profiles(texts.tolist()) if names else ():
            norm = np.linalg.norm(vectors, axis=1)
            cosine = vectors @ matrix / np.maximum(norm, 1e-9)[:, None]
            best = cosine.argmax(axis=1)
            lang[start:start + len(vectors)] = np.array(names, object)[best]
            score[start:start + len(vectors)] = np.clip(cosine.max(axis=1), 0, 1)
        blank = np.array([t is None or not any(map(str.isalpha, t)) for t in texts], bool)
        lang[blank], score[blank] = UNKNOWN, 0.0
        return pd.DataFrame({"lang": lang, "score": score})

    return closest(text)
