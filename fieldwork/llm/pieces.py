"""SentencePiece encoding and decoding with a unigram model.

A text is cut into the vocabulary's pieces so that the sum of their log scores is highest. The
pieces lie in a double-array trie, so that all pieces starting at a character are found in one
walk, and a Viterbi pass picks the best path. Characters that no piece has are written as
bytes. Spaces belong to the pieces (shown as a marker in the vocabulary), so decoding joins pieces and gives the text back exactly.

No piece goes over the start of a word, so the best path of a text is that of its words, and
tasks remember the words they have seen.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType

MARKER = "▁"
#: Words with the spaces before them. Where no piece holds a line break, words end at those too.
WORDS = re.compile(" *[^ ]+| +")
WORDS_IN_LINES = re.compile(r" *[^ \n]+| +|\n+")
REMEMBERED_WORDS = 300_000
#: Texts are cut up in runs of about so many characters, and so many words are solved together.
RUN_CHARS = 2_000_000
RUN_ROWS = 512
TOGETHER = 8_192
#: Bytes above which a word is solved alone; shorter ones are solved together by length.
LONG_WORD = 48


@dataclass
class Trie:
    """Double-array trie: from state s, byte c leads to ``base[s] + c`` if ``check`` there is s."""

    base: list[int]
    check: list[int]
    piece: list[int]

    @classmethod
    def build(cls, pieces: dict[bytes, int]) -> Trie:
        children: dict[bytes, set[int]] = {}
        for key in pieces:
            for i in range(len(key)):
                children.setdefault(key[:i], set()).add(key[i])
        size = 512 + 2 * (len(pieces) + len(children))
        base, check, piece = [0] * size, [-1] * size, [-1] * size
        check[0] = -2
        states = {b"": 0}
        # Branching nodes go ahead and leave gaps, which those with one child fill.
        gap = ahead = 1
        for prefix in sorted(children, key=len):
            letters = sorted(children[prefix])
            if len(letters) == 1:
                while check[gap] != -1 or gap <= letters[0]:
                    gap += 1
                at = gap - letters[0]
            else:
                at = ahead
                while any(check[at + c] != -1 for c in letters):
                    at += 1
                ahead = at
            if at + 1024 > len(check):
                base, check, piece = base + [0] * size, check + [-1] * size, piece + [-1] * size
            state = states.pop(prefix)
            base[state] = at
            for c in letters:
                word = prefix + bytes([c])
                check[at + c], piece[at + c] = state, pieces.get(word, -1)
                if word in children:
                    states[word] = at + c
        # A state without children keeps base 0, where no check names it.
        return cls(base, check, piece)


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, np.int32).tobytes()


class PieceModel:
    """A vocabulary with log scores.

    ``texts[i]`` is piece i as bytes, with spaces for markers; ``scores[i]`` is its log score, or None if encoding
    doesn't use it; ``byte_ids[b]`` is the piece for byte b.
    """

    def __init__(self, texts: list[bytes], scores: list[float | None], byte_ids: list[int]):
        self.texts, self.scores, self.byte_ids = texts, scores, byte_ids
        self.trie = Trie.build({t: i for i, (t, s) in enumerate(zip(texts, scores)) if s is not None and t})
        self.unknown = min((s for s in scores if s is not None), default=0.0) - 10
        self._arrays = tuple(map(np.array, (self.trie.base, self.trie.check, self.trie.piece, [s or 0.0 for s in scores], byte_ids)))
        self._words = WORDS if any(b"\n" in t and s is not None for t, s in zip(texts, scores)) else WORDS_IN_LINES
        self._seen: dict[str, bytes] = {}

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a SentencePiece model file with byte pieces.

        Files of merge pairs hold ranks instead of log scores. These become log
        probabilities by Zipf's law, the usual relation of rank and frequency.
        """
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(f"{path} has no byte pieces")
        plain = [not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)) for i in range(len(names))]
        scores = [model.get_score(i) if ok else None for i, ok in enumerate(plain)]
        real = [s for s in scores if s is not None]
        if all(s == int(s) for s in real):
            total = math.log(sum(1 / (2.7 - s) for s in real))
            scores = [None if s is None else -math.log(2.7 - s) - total for s in scores]
        texts = [name.replace(MARKER, " ").encode() if ok else b"" for name, ok in zip(names, plain)]
        for b, i in enumerate(byte_ids):
            texts[i] = bytes([b])
        return cls(texts, scores, byte_ids)

    def __reduce__(self):
        return PieceModel, (self.texts, self.scores, self.byte_ids)

    def best_path(self, data: bytes) -> list[int]:
        """Piece ids of the highest-scoring segmentation of UTF-8 ``data``."""
        base, check, piece, scores = self.trie.base, self.trie.check, self.trie.piece, self.scores
        n = len(data)
        best, start, ends_with = [-math.inf] * (n + 1), [0] * (n + 1), [-1] * (n + 1)
        best[0] = 0.0
        for i in range(n):
            here = best[i]
            if here == -math.inf:
                continue
            first = data[i]
            char = i + (1 if first < 0x80 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4)
            state, known = 0, False
            for j in range(i, n):
                step = base[state] + data[j]
                if check[step] != state:
                    break
                state = step
                p = piece[state]
                if p >= 0:
                    known = known or j + 1 == char
                    total = here + scores[p]
                    if total > best[j + 1]:
                        best[j + 1], start[j + 1], ends_with[j + 1] = total, i, p
            if not known and here + self.unknown > best[min(char, n)]:
                char = min(char, n)
                best[char], start[char], ends_with[char] = here + self.unknown, i, -1
        path, at = [], n
        while at:
            i = start[at]
            path += [ends_with[at]] if ends_with[at] >= 0 else [self.byte_ids[b] for b in reversed(data[i:at])]
            at = i
        return path[::-1]

    def best_paths(self, words: list[bytes]) -> list[bytes]:
        """:meth:`best_path` of many words of one length, all at once, packed."""
        base, check, piece, scores, byte_ids = self._arrays
        n, count = len(words[0]), len(words)
        data = np.frombuffer(b"".join(words), np.uint8).reshape(count, n).T.astype(np.int64)
        char = np.arange(n)[:, None] + 1 + (data >= 0xC0) + (data >= 0xE0) + (data >= 0xF0)
        best = np.full((n + 1, count), -np.inf)
        start, ends_with = np.zeros((n + 1, count), np.int32), np.full((n + 1, count), -1, np.int32)
        best[0] = 0.0

        def improve(end: np.ndarray | int, word: np.ndarray, total: np.ndarray, i: int, ids: np.ndarray | int) -> None:
            better = total > best[end, word]
            pick = lambda x: x[better] if isinstance(x, np.ndarray) else x
            at = pick(end), word[better]
            best[at], start[at], ends_with[at] = total[better], i, pick(ids)

        for i in range(n):
            word = np.flatnonzero(best[i] > -np.inf)
            known, state, walking = np.zeros(count, bool), np.zeros(len(word), np.int64), word
            for j in range(i, n):
                step = base[state] + data[j, walking]
                on = check[step] == state
                state, walking = step[on], walking[on]
                if not len(walking):
                    break
                ids = piece[state]
                hit = ids >= 0
                ids, ending = ids[hit], walking[hit]
                improve(j + 1, ending, best[i, ending] + scores[ids], i, ids)
                known[ending[char[i, ending] == j + 1]] = True
            rest = word[~known[word]]
            single = np.where(char[i, rest] == i + 1, byte_ids[data[i, rest]], -1)
            improve(np.minimum(char[i, rest], n), rest, best[i, rest] + self.unknown, i, single)
        # Walk all paths back at once; a finished one leaves gaps at the front.
        column, at, steps = np.arange(count), np.full(count, n), []
        while at.any():
            steps.append(np.where(at > 0, ends_with[at, column], -2))
            at = np.where(at > 0, start[at, column], 0)
        ids = np.array(steps[::-1], np.int32).T
        ends = np.cumsum((ids != -2).sum(axis=1)) * 4
        flat = ids[ids != -2].tobytes()
        paths = [flat[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]
        for i in np.flatnonzero((ids == -1).any(axis=1)).tolist():
            paths[i] = _packed(self.best_path(words[i]))
        return paths

    def _learn(self, words: set[str]) -> dict[str, bytes]:
        """Piece ids of words, as the bytes of 32-bit numbers; remembers them while there is room."""
        ids: dict[str, bytes] = {}
        by_length: dict[int, tuple[list[str], list[bytes]]] = {}
        for word in words:
            data = word.encode("utf-8", "replace")
            if len(data) > LONG_WORD:
                ids[word] = _packed(self.best_path(data))
            else:
                names, group = by_length.setdefault(len(data), ([], []))
                names.append(word), group.append(data)
        for names, group in by_length.values():
            for i in range(0, len(group), TOGETHER):
                new = dict(zip(names[i:i + TOGETHER], self.best_paths(group[i:i + TOGETHER])))
                ids |= new
                if len(self._seen) < REMEMBERED_WORDS:
                    self._seen |= new
        return ids

    def encode(self, texts: list[str | None]) -> list[np.ndarray | None]:
        """Piece ids of texts, each taken as if it began with a space. An empty text has none; None stays None."""
        out: list[np.ndarray | None] = []
        run, chars = [], 0
        for i, text in enumerate(texts):
            run.append(text)
            chars += len(text or "")
            if chars >= RUN_CHARS or i + 1 == len(texts):
                out += self._encode_run(run)
                run, chars = [], 0
        return out

    def _encode_run(self, texts: list[str | None]) -> list[np.ndarray | None]:
        cut = [self._words.findall(" " + t) if t else [] for t in texts]
        words = set().union(*cut)
        known = {w: ids for w in words if (ids := self._seen.get(w))}
        known |= self._learn(words - known.keys())
        return [None if t is None else np.frombuffer(b"".join(map(known.__getitem__, w)), np.int32) for t, w in zip(texts, cut)]

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids. Control pieces and ids outside the vocabulary stand for nothing."""
        texts, n = self.texts, len(self.texts)
        return b"".join([texts[i] for i in ids.tolist() if 0 <= i < n])[1:].decode("utf-8", "replace")


def encode(model: PieceModel, docs: DataFrame, text_col: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of ``docs`` with ``piece_ids, n_pieces, exact``.

    ``exact`` tells that decoding gives the text back. A NULL text has NULL ``piece_ids``, an empty one none, and both
    are exact. Texts go through in small runs, so a task needs little memory whatever their length.
    """

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, RUN_ROWS):
                part = batch.slice(i, RUN_ROWS)
                texts = part.column(len(keep)).to_pylist()
                ids = model.encode(texts)
                exact = [t is None or model.decode(x) == t for t, x in zip(texts, ids)]
                sizes = [0 if x is None else len(x) for x in ids]
                values = np.concatenate([x for x in ids if x is not None] or [np.zeros(0, np.int32)])
                lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32)), pa.array(values, pa.int32()),
                                                 mask=pa.array([x is None for x in ids]))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], lists, pa.array(sizes, pa.int32()), pa.array(exact, pa.bool_())],
                                                 names=[*keep, "piece_ids", "n_pieces", "exact"])

    rows = docs.select(*keep, F.col(text_col).alias("text to encode"))
    schema = StructType([*rows.schema.fields[:-1], StructField("piece_ids", ArrayType(IntegerType())), StructField("n_pieces", IntegerType()),
                         StructField("exact", BooleanType())])
    return rows.mapInArrow(coded, schema)


def decode(model: PieceModel, ids: Column) -> Column:
    """The text that piece ids stand for; NULL for NULL. NULL ids in an array stand for nothing."""

    @F.pandas_udf("string")
    def decoded(arrays: pd.Series) -> pd.Series:
        return pd.Series([None if a is None else model.decode(np.asarray(a)) for a in arrays], dtype=object)

    return decoded(F.array_compact(ids))
