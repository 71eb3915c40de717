"""Token ids of whole texts from the tokenizers library, one call per distinct chunk.

Words repeat far more often than texts do. Each text is cut only where the tokenizer cuts
anyway, every distinct chunk is encoded once and remembered by the Python worker, and the ids
are laid out again in text order with array operations.
"""

from __future__ import annotations

import json
import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stockroom.llm.words import SPACES, binary_array, mix, text_bytes

#: Bytes of distinct chunks, with their ids and hashes, that a worker remembers before it starts anew.
#: Most chunks take about 50, but one without spaces or stops can be as long as its text.
REMEMBERED = 40 << 20
#: First bytes of characters that may be white space, and control characters that some
#: definitions count as such. No text is cut before them.
MAYBE_SPACE = SPACES | np.isin(np.arange(256), [0x1C, 0x1D, 0x1E, 0x1F, 0xC2, 0xE1, 0xE2, 0xE3])
LETTERS = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))
STOPS = np.isin(np.arange(256), list(b".,;:!?"))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in the given folder, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def stop_cuts(data: np.ndarray) -> np.ndarray:
    """Whether each byte is a stop or comma after an ASCII letter, where letter runs end for all tokenizers."""
    cut = STOPS[data]
    cut[1:] &= LETTERS[data[:-1]]
    return cut


def space_cuts(data: np.ndarray, bounds: np.ndarray, closed: np.ndarray = MAYBE_SPACE) -> np.ndarray:
    """Where chunks begin: at each text, at stops, and at each space that a visible character follows.

    Byte-level tokenizers join exactly that space to the word after it, so no token spans a cut.
    """
    cut = np.zeros(len(data), bool)
    cut[:-1] = (data[:-1] == 0x20) & ~closed[data[1:]]
    cut |= stop_cuts(data)
    ends = bounds[1:][bounds[:-1] < bounds[1:]] - 1
    cut[ends[data[ends] == 0x20]] = False  # the next byte belongs to another text
    cut[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
    return np.flatnonzero(cut)


def lay_out(distinct: pa.Array, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The uint32 ids of all chunks in order, and how many each has.

    ``distinct`` holds each distinct chunk's ids as bytes, ``ids`` the number of each chunk.
    """
    laid = distinct.take(pa.array(ids))
    data, bounds = text_bytes(laid)
    return data.view(np.uint32), np.diff(bounds) // 4


def chunk_hashes(chunks: pa.Array) -> np.ndarray:
    """A 64-bit hash of each chunk; none is empty."""
    data, bounds = text_bytes(chunks)
    if not len(data):
        return np.zeros(0, np.uint64)
    lengths = np.diff(bounds)
    powers = np.cumprod(np.full(lengths.max(), 0x9E3779B97F4A7C15, np.uint64))
    place = np.arange(len(data)) - np.repeat(bounds[:-1], lengths)
    return mix(np.add.reduceat((data.astype(np.uint64) + np.uint64(1)) * powers[place], bounds[:-1]))


class ChunkMemory:
    """Chunks met before and their ids: two Arrow columns, found by sorted hashes and then compared."""

    def __init__(self) -> None:
        self.chunks = self.ids = pa.array([], pa.large_binary())
        self.hashes, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    @property
    def nbytes(self) -> int:
        return sum(held.nbytes for held in (self.chunks, self.ids, self.hashes, self.places))

    def find(self, chunks: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """The place of each chunk, or -1."""
        found = np.full(len(chunks), -1)
        at = np.searchsorted(self.hashes, hashes)
        at[at == len(self.hashes)] = 0
        alike = np.flatnonzero(self.hashes[at] == hashes) if len(self.hashes) else np.zeros(0, np.int64)
        places = self.places[at[alike]]
        same = pc.equal(self.chunks.take(pa.array(places)), chunks.take(pa.array(alike))).to_numpy(zero_copy_only=False)
        found[alike[same]] = places[same]
        return found

    def add(self, chunks: pa.Array, hashes: np.ndarray, ids: pa.Array) -> None:
        """Remember new chunks."""
        order = np.argsort(hashes)
        at = np.searchsorted(self.hashes, hashes[order])
        self.hashes = np.insert(self.hashes, at, hashes[order])
        self.places = np.insert(self.places, at, order + len(self.chunks))
        self.chunks, self.ids = pa.concat_arrays([self.chunks, chunks]), pa.concat_arrays([self.ids, ids])


class ChunkEncoder:
    """Encodes batches of texts chunk by chunk; subclasses encode the chunks not met before."""

    #: White space never reaches the vocabulary, so words can be encoded one by one.
    drops_space = False
    closed = MAYBE_SPACE

    def __init__(self) -> None:
        self.memory = ChunkMemory()

    def encode_chunks(self, chunks: list[bytes]) -> list[bytes]:
        """The ids of each chunk, as little-endian 32-bit numbers."""
        raise NotImplementedError

    def chunk_ids(self, distinct: pa.Array) -> pa.Array:
        """The ids of each distinct chunk, as bytes."""
        if self.memory.nbytes > REMEMBERED:
            self.memory = ChunkMemory()
        hashes = chunk_hashes(distinct)
        places = self.memory.find(distinct, hashes)
        missing = np.flatnonzero(places < 0)
        if len(missing):
            chunks = distinct.take(pa.array(missing))
            places[missing] = len(self.memory.chunks) + np.arange(len(missing))
            self.memory.add(chunks, hashes[missing],
                            pa.array(self.encode_chunks(chunks.to_pylist()), pa.large_binary()))
        return self.memory.ids.take(pa.array(places))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after another, and the number of ids of each text."""
        data, bounds = text_bytes(texts)
        if self.drops_space:
            inside = ~SPACES[data]
            first = inside.copy()
            first[1:] &= ~inside[:-1]
            first |= stop_cuts(data)
            begins = bounds[:-1][bounds[:-1] < bounds[1:]]
            first[begins] = inside[begins]
            starts = np.flatnonzero(first)
            before = np.append(0, np.cumsum(inside))
            lengths = np.diff(np.append(before[starts], before[-1]))
            data = data[inside]
        else:
            starts = space_cuts(data, bounds, self.closed)
            lengths = np.diff(np.append(starts, len(data)))
        coded = binary_array(data, lengths).dictionary_encode()
        ids, counts = lay_out(self.chunk_ids(coded.dictionary), coded.indices.to_numpy())
        total = np.append(0, np.cumsum(counts))
        edges = total[np.searchsorted(starts, bounds)]
        return ids, np.diff(edges)


class LibraryEncoder(ChunkEncoder):
    """Gives the ids of the tokenizers library's own ``encode``, without added special tokens."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core for each Spark task
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.drops_space = '"Removed"' in json.dumps(spec["pre_tokenizer"])
        first = [token["content"].encode()[0] for token in spec["added_tokens"]]
        self.closed = MAYBE_SPACE | np.isin(np.arange(256), first)

    def encode_chunks(self, chunks: list[bytes]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast([c.decode("utf-8", "replace") for c in chunks],
                                                   add_special_tokens=False)
        return [array("I", one.ids).tobytes() for one in encoded]


@lru_cache(maxsize=2)
def chunk_encoder(path: str) -> LibraryEncoder:
    """The worker's encoder for a vocabulary file, kept between tasks."""
    return LibraryEncoder(path)
