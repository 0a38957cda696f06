"""Fingerprints of the words and phrases of many texts at once, by Rabin-Karp prefix polynomials in numpy.

The hash of a stretch is the difference of two prefix sums times a power of the base, modulo 2**64. So every word is
hashed from one pass over the bytes, and every phrase of any length from one pass over the word hashes.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Texts are put together until they have so many bytes; a longer text is on its own.
RUN_BYTES = 1 << 22
#: So many bytes are hashed at a time. Blocks end between words.
BLOCK_BYTES = 1 << 18
#: A filter has about so many bits for each key, but never more than ``MOST_BITS``, which bounds what is sent to the tasks.
KEY_BITS = 32
MOST_BITS = 1 << 28

#: A key sets the bits that its low digits name after shifts by so many bits.
_SHIFTS = (0, 17, 34)

_BASE = 0x9E3779B97F4A7C15 | 1
_ONE = np.uint64(1)


def mixed(keys: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit ``keys``, one to one, with all bits depending on all."""
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers = {_BASE: np.ones(1, np.uint64), pow(_BASE, -1, 1 << 64): np.ones(1, np.uint64)}


def _first_powers(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        _powers[base] = np.cumprod(np.r_[_ONE, np.full(n + n // 4, base, np.uint64)])
    return _powers[base][:n]


def _stretches(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Polynomial hash of ``values[start:end]`` for every pair of ``start, end``, wherever the stretch is."""
    sums = np.r_[np.uint64(0), np.cumsum(values * _first_powers(_BASE, len(values)))]
    return (sums[end] - sums[start]) * _first_powers(pow(_BASE, -1, 1 << 64), len(values) + 1)[start]


def byte_table(spaces: bytes, breaks: bytes = b"") -> bytes:
    """For ``bytes.translate``: A-Z to lower case, ``spaces`` between words to a space, ``breaks`` between phrases to a line feed."""
    return bytes.maketrans(string.ascii_uppercase.encode() + spaces + breaks,
                           string.ascii_lowercase.encode() + b" " * len(spaces) + b"\n" * len(breaks))


@dataclass
class Words:
    """The words of some texts: where they are in ``data``, the text and the unbroken piece of it they belong to, and their hashes."""

    data: bytes
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    piece: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes | None], table: bytes) -> Words:
        texts = [(t or b"").translate(table) for t in texts]
        data = b"\n".join(texts)
        found, at, breaks = [], 0, 0
        while at < len(data):
            cut = data.find(b" ", at + BLOCK_BYTES)
            block = np.frombuffer(data, np.uint8, (cut if cut >= 0 else len(data)) - at, at)
            new = block == 10
            edges = np.flatnonzero(np.diff(new | (block == 32), prepend=True, append=True))
            start, end = edges[::2], edges[1::2]
            pieces = breaks + np.cumsum(new)
            found.append((start + at, end + at, pieces[start], _stretches(_BYTE_VALUES[block], start, end)))
            at, breaks = at + len(block), int(pieces[-1])
        if not found:
            found = [(np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)]
        start, end, piece, hashes = (np.concatenate(x) for x in zip(*found))
        firsts = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])
        return cls(data, start, end, np.searchsorted(firsts, start, "right") - 1, piece, mixed(hashes))

    @cached_property
    def _sums(self) -> np.ndarray:
        return np.r_[np.uint64(0), np.cumsum(self.hashes * _first_powers(_BASE, len(self.hashes)))]

    def phrases(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprint of the ``size`` words from each word on, and whether they are one phrase, without a break."""
        n = max(len(self.start) - size + 1, 0)
        keys = (self._sums[size:size + n] - self._sums[:n]) * _first_powers(pow(_BASE, -1, 1 << 64), n)
        return mixed(keys), self.piece[:n] == self.piece[size - 1:size - 1 + n]

    def spell(self, first: int, size: int) -> bytes:
        """The ``size`` words from ``first`` on, with one space between two."""
        found = self.data[self.start[first]:self.end[first + size - 1]]
        return b" ".join(found.split()) if b"  " in found else found


def text_runs(batches: Iterable[pd.DataFrame], column: str = "text", size: int = RUN_BYTES) -> Iterator[pd.DataFrame]:
    """The rows of ``batches`` in runs whose texts together have about ``size`` bytes at most."""
    for batch in batches:
        sizes = np.cumsum([len(t or b"") for t in batch[column]])
        for _, run in batch.groupby(sizes // size):
            yield run.reset_index(drop=True)


@dataclass
class KeyFilter:
    """Tells which 64-bit keys may be in a set; it never misses one that is.

    A Bloom filter of bounded size: a set too large for it lets more other keys pass, and they drop out of the joins that follow.
    """

    bits: np.ndarray

    @classmethod
    def of(cls, keys: DataFrame) -> KeyFilter:
        """Of the ``key`` column of ``keys``."""
        size = min(max(1 << (KEY_BITS * keys.count()).bit_length(), 1 << 12), MOST_BITS)
        places = F.explode(F.array(*[F.shiftrightunsigned("key", n).bitwiseAND(F.lit(size - 1)) for n in _SHIFTS]))
        rows = keys.select(places.alias("place")).select(F.shiftright("place", 6).alias("at"), F.expr("shiftleft(1L, cast(place & 63 as int))").alias("bit")).groupBy(
            "at").agg(F.bit_or("bit").alias("bits")).toPandas()
        bits = np.zeros(size // 64, np.uint64)
        bits[rows["at"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(np.uint64)
        return cls(bits)

    def has(self, keys: np.ndarray) -> np.ndarray:
        found = np.ones(len(keys), bool)
        for n in _SHIFTS:
            # Most keys are out after the first look.
            left = np.flatnonzero(found)
            place = (keys[left] >> np.uint64(n)) & np.uint64(64 * len(self.bits) - 1)
            found[left] = (self.bits[place >> np.uint64(6)] >> (place & np.uint64(63))) & _ONE == 1
        return found


def count_keys(found: Iterable[np.ndarray], held: int = 1 << 22) -> Iterator[pd.DataFrame]:
    """``key, n`` of the keys in all arrays of ``found``, counted over at least ``held`` keys at a time."""
    keys, size = [], 0

    def counted() -> pd.DataFrame:
        key, n = np.unique(np.concatenate(keys), return_counts=True)
        return pd.DataFrame({"key": key.view(np.int64), "n": n})

    for more in found:
        keys.append(more)
        size += len(more)
        if size >= held:
            yield counted()
            keys, size = [], 0
    if size:
        yield counted()
