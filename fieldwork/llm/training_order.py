"""Write token sequences to disk in a random training order that can be read on from any point.

1. Every document is encoded, closed with an end token and cut into sequences of one length.
2. A sequence's number (task and place in the task) goes through a keyed permutation of all
   possible numbers: a Feistel network over a power of four, repeated until the result is
   in range again. The same key gives the same order; another key gives another epoch's.
3. Permuted numbers are cut into equal ranges, one a shard. A task sorts its range and writes one file
   of sequences of equal size, so sequence n of a shard starts at byte n * stride.

Texts are encoded once and token ids are shuffled once, compressed and without filling. A shard appears under its name only
when complete, so tasks can be repeated at any time.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldwork.session import cut_lineage

LENGTH = 1_024
SHARDS = 64
#: Sequences that one task can number.
TASK_NUMBERS = 1 << 32
Encoder = Callable[[list[str]], list[np.ndarray]]


def permute(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """A permutation of 0..``size``-1 that depends on ``key``, applied to ``numbers``."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    keys = np.random.default_rng(key).integers(0, 2**63, 6, np.uint64)
    out, open_ = numbers.astype(np.uint64), np.ones(len(numbers), bool)
    while open_.any():
        left, right = out[open_] >> np.uint64(half), out[open_] & mask
        for k in keys:
            mixed = (right ^ k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(32))) & mask)
        out[open_] = (left << np.uint64(half)) | right
        open_ = out >= size
    return out.astype(np.int64)


def packed(tokens: np.ndarray) -> bytes:
    """A sequence as it is shuffled: one pass of light compression takes more off token ids than the shuffle's own."""
    return zlib.compress(tokens.tobytes(), 1)


def filled(data: bytes, end: bytes) -> bytes:
    """The bytes of a :func:`packed` sequence, filled up from ``end``, a whole sequence of end tokens."""
    tokens = zlib.decompress(data)
    return tokens + end[len(tokens):]


def write_in_training_order(docs: DataFrame, encoder: Encoder, folder: str, end_token: int, key: int = 1, length: int = LENGTH,
                            shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the token ids of ``docs`` to ``folder``/shard-<n>.bin and tell where each sequence is.

    Returns ``doc_id, part, tokens, slot, shard, place``: ``part`` counts a document's sequences, ``slot`` the
    training order over all shards, ``place`` within the shard. Sequences hold ``length`` little-endian numbers
    of 16 bits (32 if ``end_token`` needs them); the last one of a document is filled up with ``end_token``.

    A NULL or empty text is one sequence of end tokens. Repeated rows and rows without an id are written like any
    other. ``folder`` is any place that pyarrow can write to from all machines.
    """
    kind = np.dtype("<u2" if end_token < 1 << 16 else "<u4")
    tasks = max(1, docs.select(F.spark_partition_id().alias("p")).agg(F.max("p")).first()[0] or 0) + 1
    size = tasks * TASK_NUMBERS
    end = np.full(length, end_token, kind).tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() % tasks * TASK_NUMBERS
        for batch in batches:
            for i in range(0, len(batch), 512):
                ids, rows = batch["doc_id"].iloc[i:i + 512], []
                for doc_id, tokens in zip(ids, encoder(batch["text"].iloc[i:i + 512].fillna("").tolist())):
                    parts = [tokens[at:at + length].astype(kind) for at in range(0, len(tokens) + 1, length)]
                    rows += [(doc_id, p, len(part), packed(part)) for p, part in enumerate(parts)]
                out = pd.DataFrame(rows, columns=["doc_id", "part", "tokens", "data"])
                out["at"] = permute(np.arange(number, number + len(out)), size, key)
                number += len(out)
                yield out

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        store, root = fs.FileSystem.from_uri(folder)
        file, part, place = None, f"{root}/part-{uuid.uuid4().hex}", 0
        for batch in batches:
            if file is None:
                store.create_dir(root, recursive=True)
                file, shard = store.open_output_stream(part), int(batch["shard"].iloc[0])
            file.write(b"".join([filled(data, end) for data in batch["data"]]))
            yield batch[["doc_id", "part", "tokens", "shard"]].assign(place=np.arange(place, place + len(batch)))
            place += len(batch)
        if file is not None:
            file.close()
            store.move(part, f"{root}/shard-{shard:05d}.bin")

    source = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    cut_up = source.mapInPandas(cut, "doc_id bigint, part int, tokens int, data binary, at bigint")
    dealt = cut_up.withColumn("shard", F.floor(F.col("at") / (size / shards)).cast("int")).repartitionById(shards, F.col("shard"))
    written = cut_lineage(dealt.sortWithinPartitions("at").mapInPandas(
        write, "doc_id bigint, part int, tokens int, shard int, place bigint"), "training-order")
    before = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    starts = written.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).select("shard", F.coalesce(before, F.lit(0)).alias("start"))
    return written.join(F.broadcast(starts), "shard").select(
        "doc_id", "part", "tokens", (F.col("start") + F.col("place")).alias("slot"), "shard", "place")


def read_sequences(folder: str, shard: int, place: int, count: int, end_token: int, length: int = LENGTH) -> np.ndarray:
    """``count`` sequences of a shard from ``place`` on, fewer at its end: one seek and one read."""
    from pyarrow import fs

    kind = np.dtype("<u2" if end_token < 1 << 16 else "<u4")
    store, root = fs.FileSystem.from_uri(folder)
    with store.open_input_file(f"{root}/shard-{shard:05d}.bin") as file:
        file.seek(place * length * kind.itemsize)
        return np.frombuffer(file.read(count * length * kind.itemsize), kind).reshape(-1, length)


class RankEncoder:
    """Encoder for a byte-pair vocabulary stored as ranks (one ``base64 rank`` a line), loaded once per process."""

    PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.end_token, self._coder = ranks, max(ranks.values()) + 1, None

    @classmethod
    def load(cls, path: str) -> RankEncoder:
        import base64

        with open(path, "rb") as lines:
            return cls({base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)})

    def __reduce__(self):
        return RankEncoder, (self.ranks,)

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        import tiktoken

        self._coder = self._coder or tiktoken.Encoding("ranks", pat_str=self.PATTERN, mergeable_ranks=self.ranks, special_tokens={})
        return [np.array(self._coder.encode_ordinary(t), np.int64) for t in texts]
