"""Columnar text splitting inside tasks.

A batch of texts is cut into words or lines with whole-array operations on its UTF-8 bytes,
and every distinct piece is kept once, so the work that follows (hashing, tokenizing) runs
per distinct piece instead of per occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes that end a word: space, and tab to carriage return.
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
NEWLINE = np.arange(256) == 0x0A
#: Turns A-Z into a-z and leaves every other byte.
LOWERED = np.where(np.isin(np.arange(256), np.arange(65, 91)), np.arange(256) + 32, np.arange(256)).astype(np.uint8)

#: Text bytes worked on at a time; one longer text is a slice of its own.
SLICE_BYTES = 2 << 20


class Pieces(NamedTuple):
    """The words or lines of some texts, in order."""

    ids: np.ndarray  #: number of each piece in ``distinct``
    bounds: np.ndarray  #: the pieces of text i are bounds[i] to bounds[i + 1]
    distinct: pa.Array  #: each distinct piece once, as binary
    starts: np.ndarray  #: first byte of each piece in the texts' joined bytes
    lengths: np.ndarray  #: bytes of each piece


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined UTF-8 bytes of the texts (null: none) and where each begins and ends."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(batch: pa.RecordBatch, column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts hold about ``limit`` bytes."""
    if not batch.num_rows:
        return
    _, bounds = text_bytes(batch.column(column))
    groups = bounds[1:] // limit
    cuts = np.flatnonzero(np.diff(groups)) + 1
    for begin, end in zip([0, *cuts], [*cuts, batch.num_rows]):
        yield batch.slice(begin, end - begin)


def binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Binary values that lie one after another in ``data``."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return pa.Array.from_buffers(pa.large_binary(), len(lengths),
                                 [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def split(data: np.ndarray, bounds: np.ndarray, separators: np.ndarray = SPACES) -> Pieces:
    """The longest runs of bytes that are not separators, none reaching into the next text."""
    inside = ~separators[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = bounds[:-1][bounds[:-1] < bounds[1:]]
    first[begins] = inside[begins]
    starts = np.flatnonzero(first)
    before = np.cumsum(inside, dtype=np.int64)
    offsets = np.append(before[starts] - 1, before[-1] if len(before) else 0)
    lengths = np.diff(offsets)
    coded = binary_array(data[inside], lengths).dictionary_encode()
    return Pieces(coded.indices.to_numpy(), np.searchsorted(starts, bounds), coded.dictionary,
                  starts, lengths)


def count_in(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many marks are set between each pair of neighbouring bounds."""
    total = np.zeros(len(marks) + 1, np.int64)
    np.cumsum(marks, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def owners(bounds: np.ndarray) -> np.ndarray:
    """The number of the text that each piece belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def mix(values: np.ndarray) -> np.ndarray:
    """A 64-bit hash of 64-bit values (the finalizer of SplitMix64)."""
    values = values.astype(np.uint64, copy=True)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def windows(keys: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every ``size`` words in a row within one text, and where each window begins.

    ``keys`` holds one 64-bit number for each word. Texts with fewer words have no window.
    """
    n = len(keys) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashed = np.zeros(n, np.uint64)
    for k in range(size):
        hashed = hashed * np.uint64(0x9E3779B97F4A7C15) + keys[k:k + n]
        if k % 2:
            hashed ^= hashed >> np.uint64(29)
    last = np.repeat(bounds[1:], np.diff(bounds))[:n]
    at = np.flatnonzero(np.arange(n) + size <= last)
    return mix(hashed[at]), at
