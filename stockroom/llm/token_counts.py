"""Token counts from a finite-state machine instead of a tokenizer.

BPE is deterministic from left to right: which token ends at a symbol depends only on the last few
tokens before it. So the vocabulary compiles into a transducer over bytes whose transitions say by
how many tokens the count changes (by less than one where a longer token replaces shorter ones).
States are compiled when a text first reaches them.

Texts are cut into chunks at white space and stops, where the machine is always in its first state.
Each distinct chunk maps that state to itself with a count, such maps compose by addition, and a
prefix sum over all chunks gives the count of every text.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.tokens import stop_cuts, tokenizer_path
from stockroom.llm.words import SPACES, binary_array, slices, text_bytes

LIMIT = 2048
WORD_END = "</w>"
#: Added to the last byte of a word, which the vocabulary tells apart from others.
LAST = 256
#: States kept before the machine is compiled afresh.
MOST_STATES = 300_000
#: Distinct chunks whose counts a worker remembers.
REMEMBERED = 400_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies, turned round.

    Printable Latin-1 letters stand for themselves, the other bytes for the letters from 256 on.
    """
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class CountingTransducer:
    """Counts tokens as the library would for a vocabulary with word ends and dropped white space."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.normalize = Tokenizer.from_file(path).normalizer.normalize_str
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        letters = byte_letters()

        def symbols(token: str) -> str:
            last = token.endswith(WORD_END)
            codes = [letters[c] for c in token.removesuffix(WORD_END)]
            return "".join(map(chr, codes[:-1])) + chr(codes[-1] + LAST * last)

        added = {t["content"] for t in spec["added_tokens"]}
        self.tokens = {symbols(t) for t in spec["model"]["vocab"] if t not in added}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.ranks = {(symbols(a), symbols(b)): i for i, (a, b) in enumerate(pairs)}
        self.openings = {t[:i] for t in self.tokens for i in range(len(t))}
        self.fitting: dict[tuple[str | None, str], bool] = {}
        self.known: dict[bytes, int] = {}
        self.reset()

    def reset(self) -> None:
        """Forget all states but the first: no symbol read since the word began."""
        self.states = [("", (None,), (0,))]
        self.numbers = {self.states[0]: 0}
        self.moves: list[dict[str, tuple[int, int]]] = [{}]

    def fits(self, before: str | None, token: str) -> bool:
        """Whether merging leaves ``token`` whole and apart from the token before it."""
        if (found := self.fitting.get((before, token))) is None:
            parts = list((before or "") + token)
            while len(parts) > 1:
                rank, at = min((self.ranks.get(pair, 1 << 30), i) for i, pair in enumerate(zip(parts, parts[1:])))
                if rank == 1 << 30:
                    break
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            found = self.fitting[before, token] = parts == ([before, token] if before else [token])
        return found

    def compile_move(self, state: int, symbol: str) -> tuple[int, int]:
        """The state that follows and the change of the count.

        A state knows the read symbols that may still belong to a longer token and, for every place
        between them, the token that ends there and the count up to it.
        """
        read, ended, counts = self.states[state]
        at = next(i for i in range(len(read) + 1)
                  if read[i:] + symbol in self.tokens and self.fits(ended[i], read[i:] + symbol))
        change = counts[at] + 1
        if ord(symbol) >= LAST:
            move = 0, change
        else:
            ended, counts, whole = (*ended, read[at:] + symbol), (*counts, change), read + symbol
            first = next(i for i in range(len(whole) + 1) if whole[i:] in self.openings)
            following = whole[first:], ended[first:], tuple(c - change for c in counts[first:])
            if (number := self.numbers.get(following)) is None:
                number = self.numbers[following] = len(self.states)
                self.states.append(following)
                self.moves.append({})
            move = number, change
        self.moves[state][symbol] = move
        return move

    def count_word(self, word: str) -> int:
        """The tokens of one word."""
        read = word.encode("utf-8").decode("latin-1")
        state = total = 0
        for symbol in read[:-1] + chr(ord(read[-1]) + LAST):
            state, change = self.moves[state].get(symbol) or self.compile_move(state, symbol)
            total += change
        return total

    def count_chunk(self, chunk: str) -> int:
        """The tokens of a chunk; each special string in it is one."""
        plain = self.special.split(chunk)
        return len(plain) - 1 + sum(self.count_word(w) for part in plain if part for w in self.words.findall(
            part.lower() if part.isascii() else self.normalize(part)))

    def count(self, texts: pa.Array) -> np.ndarray:
        """The tokens of each text."""
        data, bounds = text_bytes(texts)
        inside = ~SPACES[data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        first |= stop_cuts(data)
        begins = bounds[:-1][bounds[:-1] < bounds[1:]]
        first[begins] = inside[begins]
        starts = np.flatnonzero(first)
        before = np.append(0, np.cumsum(inside))
        coded = binary_array(data[inside], np.diff(np.append(before[starts], before[-1]))).dictionary_encode()
        if len(self.known) > REMEMBERED:
            self.known = {}
        if len(self.states) > MOST_STATES:
            self.reset()
            self.fitting = {}
        counts = np.zeros(len(coded.dictionary), np.int64)
        for i, chunk in enumerate(coded.dictionary.to_pylist()):
            if (n := self.known.get(chunk)) is None:
                n = self.known[chunk] = self.count_chunk(chunk.decode("utf-8", "replace"))
            counts[i] = n
        running = np.append(0, np.cumsum(counts[coded.indices.to_numpy()]))
        return np.diff(running[np.searchsorted(starts, bounds)])


@lru_cache(maxsize=2)
def transducer(path: str) -> CountingTransducer:
    """The worker's machine for a vocabulary file, kept between tasks."""
    return CountingTransducer(path)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = LIMIT, key: str = "doc_id") -> DataFrame:
    """Each document's bytes and tokens, and whether the tokens exceed the limit.

    A null or empty text has none of either. Repeated rows stay, other columns are ignored.
    """
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = transducer(tokenizer)
        for batch in batches:
            for rows in slices(batch):
                texts = rows.column("text")
                yield pa.RecordBatch.from_pydict({"key": rows.column("key"), "n_bytes": np.diff(text_bytes(texts)[1]),
                                                  "n_tokens": machine.count(texts)})

    counted = docs.select(F.col(key).alias("key"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, f"key {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit).withColumnRenamed("key", key)


def run_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents."""
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_path("word_bpe_49k.json"))
