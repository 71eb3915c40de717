"""Byte-level BPE on padded numpy matrices.

Distinct words are put into matrices by length, one row each. In every round each row merges its
leftmost pair of least rank, found through a hash table of pairs; rows without a further merge
leave the matrix, and the others close the gap.
"""

from __future__ import annotations

import base64
import heapq
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.tokens import ChunkEncoder, tokenizer_path
from stockroom.llm.words import binary_array, slices, text_bytes

#: How texts are split before merging: contractions, words, numbers, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_MERGE = np.int32(2**31 - 1)
#: Longer words are merged one by one with a queue, as each round of a matrix passes over its rows.
LONGEST_ROW = 256
ROW_BUCKETS = (4, 8, 12, 16, 24, 32, 64, 128, LONGEST_ROW)


class PairTable:
    """A hash table from two neighbouring ids to the id, which is also the rank, of their union."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = [(ranks[token[:i]], ranks[token[i:]], rank) for token, rank in ranks.items()
                 for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        left, right, merged = np.array(pairs, np.int64).reshape(-1, 3).T
        self.bits = max(4, int(len(pairs) * 4).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.merged = np.full(1 << self.bits, NO_MERGE, np.int32)
        self.probes = 0
        keys, slots = left << 32 | right, self.slot(left << 32 | right)
        while len(keys):
            free = self.keys[slots] < 0
            self.keys[slots[free]] = keys[free]  # of several keys for one slot the last one stays
            placed = self.keys[slots] == keys
            self.merged[slots[placed]] = merged[placed]
            keys, merged = keys[~placed], merged[~placed]
            slots = (slots[~placed] + 1) & ((1 << self.bits) - 1)
            self.probes += 1

    def slot(self, keys: np.ndarray) -> np.ndarray:
        hashed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (hashed >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged id of each pair, NO_MERGE where there is none."""
        keys = left.astype(np.int64) << 32 | right
        slots = self.slot(keys)
        out = np.where(self.keys[slots] == keys, self.merged[slots], NO_MERGE)
        open_ = np.flatnonzero((self.keys[slots] != keys) & (self.keys[slots] >= 0))
        for _ in range(self.probes - 1):
            if not len(open_):
                break
            slots[open_] = (slots[open_] + 1) & ((1 << self.bits) - 1)
            held = self.keys[slots[open_]]
            hit = held == keys[open_]
            out[open_[hit]] = self.merged[slots[open_[hit]]]
            open_ = open_[~hit & (held >= 0)]
        return out


def merge_rows(rows: np.ndarray, pairs: PairTable) -> np.ndarray:
    """Merge every row of ids (padded at the right with -1) until no pair has a rank."""
    out = np.full_like(rows, -1)
    left = np.arange(len(rows))
    ranks = np.full((rows.shape[0], rows.shape[1]), NO_MERGE, np.int32)
    row, col = np.nonzero(rows[:, 1:] >= 0)
    ranks[row, col] = pairs.find(rows[row, col], rows[row, col + 1])
    columns = np.arange(rows.shape[1])
    while len(rows):
        at = ranks.argmin(axis=1)
        every = np.arange(len(rows))
        best = ranks[every, at]
        going = best < NO_MERGE
        if not going.all():
            out[left[~going], :rows.shape[1]] = rows[~going]
            rows, ranks, left, at, best = rows[going], ranks[going], left[going], at[going], best[going]
            every = every[:len(rows)]
            if not len(rows):
                break
        source = columns[None, :-1] + (columns[None, :-1] > at[:, None])
        rows, ranks = np.take_along_axis(rows, source, 1), np.take_along_axis(ranks, source, 1)
        columns = columns[:-1]
        rows[every, at] = best
        for shift in (-1, 0):  # only the pairs that the new id belongs to have new ranks
            first = at + shift
            ok = (first >= 0) & (first + 1 < rows.shape[1])
            first, which = first[ok], every[ok]
            second = rows[which, first + 1]
            ranks[which, first] = np.where(second >= 0, pairs.find(rows[which, first], second), NO_MERGE)
            ranks[every[~ok & (at + shift >= 0)], at[~ok & (at + shift >= 0)] + shift] = NO_MERGE
    return out


def merge_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one long word: pairs wait in a queue, ordered by rank and place."""
    ends = list(range(1, len(word) + 1))  # the piece that begins at i ends at ends[i]
    before = list(range(-1, len(word) - 1))
    alive = [True] * len(word)

    def offer(i: int) -> None:
        if i >= 0 and ends[i] < len(word):
            end = ends[ends[i]]
            if (rank := ranks.get(word[i:end])) is not None:
                heapq.heappush(queue, (rank, i, end))

    queue: list[tuple[int, int, int]] = []
    for i in range(len(word)):
        offer(i)
    while queue:
        _, i, end = heapq.heappop(queue)
        if alive[i] and ends[i] < end and ends[ends[i]] == end:
            alive[ends[i]] = False
            ends[i] = end
            if end < len(word):
                before[end] = i
            offer(i)
            offer(before[i])
    return [ranks[word[i:ends[i]]] for i in range(len(word)) if alive[i]]


class MatrixEncoder(ChunkEncoder):
    """Encodes ordinary text by a file of ranks; special tokens have no meaning in it."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, "rb") as file:
            self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
        self.pairs = PairTable(self.ranks)
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.vocabulary = pa.array([t for t, _ in sorted(self.ranks.items(), key=lambda x: x[1])], pa.large_binary())
        self.pattern = regex.compile(PATTERN)
        self.plain = re.compile(rb" ?[a-zA-Z]+").fullmatch

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, which has at least one byte."""
        out: list[bytes] = [b""] * len(words)
        open_ = []
        for i, word in enumerate(words):
            if (rank := self.ranks.get(word)) is not None:
                out[i] = rank.to_bytes(4, "little")
            elif len(word) > LONGEST_ROW:
                out[i] = np.array(merge_long(word, self.ranks), "<u4").tobytes()
            else:
                open_.append(i)
        lengths = np.fromiter((len(words[i]) for i in open_), np.int64, len(open_))
        buckets = np.searchsorted(ROW_BUCKETS, lengths)
        for bucket in np.unique(buckets):
            width, picked = ROW_BUCKETS[bucket], np.flatnonzero(buckets == bucket)
            for begin in range(0, len(picked), 1 << 14):
                some = [open_[i] for i in picked[begin:begin + (1 << 14)]]
                data = np.frombuffer(b"".join(words[i].ljust(width, b"\0") for i in some), np.uint8)
                rows = self.bytes[data].reshape(-1, width)
                rows[np.arange(width)[None, :] >= lengths[picked[begin:begin + (1 << 14)], None]] = -1
                merged = merge_rows(rows, self.pairs)
                counts = (merged >= 0).sum(axis=1)
                joined = merged[merged >= 0].astype("<u4").tobytes()
                ends = np.cumsum(counts) * 4
                for i, end, n in zip(some, ends.tolist(), (counts * 4).tolist()):
                    out[i] = joined[end - n:end]
        return out

    def encode_chunks(self, chunks: list[bytes]) -> list[bytes]:
        words, counts = [], []
        for chunk in chunks:
            if self.plain(chunk):
                words.append(chunk)
                counts.append(1)
            else:
                found = self.pattern.findall(chunk.decode("utf-8", "replace"))
                words.extend(w.encode() for w in found)
                counts.append(len(found))
        encoded = iter(self.encode_words(words))
        return [next(encoded) if n == 1 else b"".join(next(encoded) for _ in range(n)) for n in counts]


@lru_cache(maxsize=2)
def matrix_encoder(path: str) -> MatrixEncoder:
    """The worker's encoder for a file of ranks, kept between tasks."""
    return MatrixEncoder(path)


def encode_texts(docs: DataFrame, ranks: str, key: str = "doc_id") -> DataFrame:
    """Each document's number of ids and the ids, as little-endian 32-bit numbers.

    A null or empty text has none. Repeated rows stay, other columns are ignored.
    """
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = matrix_encoder(ranks)
        for batch in batches:
            for rows in slices(batch):
                ids, counts = encoder.encode(rows.column("text"))
                yield pa.RecordBatch.from_pydict({
                    "key": rows.column("key"), "n_tokens": counts,
                    "ids": binary_array(ids.view(np.uint8), counts * 4).cast(pa.binary())})

    texts = docs.select(F.col(key).alias("key"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, f"key {kind}, n_tokens long, ids binary").withColumnRenamed("key", key)


def decode_texts(encoded: DataFrame, ranks: str) -> DataFrame:
    """The encoded documents with the bytes that their ids stand for in ``decoded``."""
    schema = encoded.schema.simpleString()[len("struct<"):-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = matrix_encoder(ranks).vocabulary
        for batch in batches:
            for rows in slices(batch, "ids", 8 << 20):
                ids, bounds = text_bytes(rows.column("ids"))
                data, edges = text_bytes(vocabulary.take(pa.array(ids.view(np.uint32))))
                decoded = binary_array(data, np.diff(edges[bounds // 4])).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([*rows.columns, decoded], [*rows.schema.names, "decoded"])

    return encoded.mapInArrow(run, f"{schema}, decoded binary")


def run_encode_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text that they decode to."""
    ranks = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    encoded = encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), ranks)
    return decode_texts(encoded, ranks).select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                                               F.sha2("decoded", 256).alias("decoded_sha256"))
