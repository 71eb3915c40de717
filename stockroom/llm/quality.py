"""Line-first quality rules: clean each text line by line, then judge what is left.

Every line is tested on its own for navigation bars, boilerplate, symbol noise, shouting and
missing punctuation. Failing lines are removed, and a document that loses too much of its text,
or whose whole text is too short or repeats itself, is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.words import (NEWLINE, SPACES, Pieces, binary_array, count_in, mix, owners, slices,
                                 split, text_bytes, windows)

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5
#: A document is rejected when removed lines hold more than this share of its words.
MAX_LOST = 0.65

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
BARS = np.isin(np.arange(256), list(b"|>\xbb"))
UPPER = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
LOWER = np.isin(np.arange(256), np.arange(ord("a"), ord("z") + 1))
#: Last bytes of sentence-ending characters: . ! ? " ' ) ] : ; and the closing quotes, the
#: ellipsis and the full stops of wider scripts.
ENDINGS = np.isin(np.arange(256), list(b".!?\"')]:;") + [0x9D, 0x99, 0xA6, 0x82, 0xBB])

#: Phrases of page furniture and notices, searched without regard to case.
BOILERPLATE = "|".join((
    "all rights reserved", "terms of (use|service)", "privacy policy", "cookie policy",
    "accept (all )?cookies", "enable javascript", "sign up for our newsletter", "click here to",
    "licensed under", "released under the", "skip to (main )?content", "lorem ipsum"))

METRICS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "n_lines long, n_removed_lines long, n_removed_words long, base_failed boolean, kept boolean")


def repeated_words(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per text, the words lying in five-word windows that occur in it more than once."""
    marks = np.zeros(len(ids) + 1, np.int64)
    hashed, at = windows(mix(ids.astype(np.uint64) + np.uint64(1)), bounds, WINDOW)
    if len(hashed):
        keys = mix(hashed + owners(bounds)[at].astype(np.uint64))
        ordered = np.sort(keys)
        again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        if len(again):
            found = np.searchsorted(again, keys)
            hit = at[again[np.minimum(found, len(again) - 1)] == keys]
            np.add.at(marks, hit, 1)
            np.add.at(marks, hit + WINDOW, -1)
    return count_in(np.cumsum(marks[:-1]) > 0, bounds)


def failing_lines(data: np.ndarray, lines: Pieces, line_words: np.ndarray, stutters: np.ndarray,
                  repeated: np.ndarray) -> np.ndarray:
    """Whether each line breaks one of the line rules."""
    edges = np.append(lines.starts, len(data))
    ends = lines.starts + lines.lengths

    def share(table: np.ndarray) -> np.ndarray:
        total = np.zeros(len(data) + 1, np.int64)
        np.cumsum(table[data], out=total[1:])
        return total[ends] - total[edges[:-1]]

    upper, lower, words = share(UPPER), share(LOWER), np.maximum(line_words, 1)
    last = np.ones(len(ends), bool)
    if len(ends):
        spaced = np.maximum.accumulate(np.where(SPACES[data], 0, np.arange(len(data))))
        last = ENDINGS[data[spaced[ends - 1]]]
    phrase = pc.match_substring_regex(lines.distinct, BOILERPLATE, ignore_case=True)
    furniture = phrase.to_numpy(zero_copy_only=False)[lines.ids] if len(lines.ids) else np.zeros(0, bool)
    return ((share(BARS) * 5 > words) & (words >= 3)  # navigation: a bar for every few words
            | (share(SYMBOLS) * 2 > words)  # symbol noise
            | (upper > 4 * lower) & (upper >= 20)  # shouting
            | ~last & (words < 5)  # a fragment that no punctuation ends
            | furniture & (words <= 40)
            | (2 * stutters > words)  # the same word again and again
            | repeated)


def judge(texts: pa.Array, with_text: bool) -> dict[str, pa.Array]:
    """The metrics and verdicts of some texts, and their cleaned texts if asked for."""
    data, bounds = text_bytes(texts)
    words, lines = split(data, bounds), split(data, bounds, NEWLINE)
    n_words = np.diff(words.bounds)
    in_word = np.zeros(len(data) + 1, np.int64)
    np.cumsum(~SPACES[data] & ((data & 0xC0) != 0x80), out=in_word[1:])

    line_bounds = np.append(np.searchsorted(words.starts, lines.starts), len(words.starts))
    line_words = np.diff(line_bounds)
    same = np.zeros(len(words.ids), bool)
    same[1:] = words.ids[1:] == words.ids[:-1]
    owner = owners(lines.bounds)
    keys = owner * (len(lines.distinct) + 1) + lines.ids
    repeated = np.ones(len(keys), bool)
    repeated[np.unique(keys, return_index=True)[1]] = False
    repeated &= line_words > 0

    failed = failing_lines(data, lines, line_words, count_in(same, line_bounds), repeated)
    lost = np.bincount(owner, failed * line_words, len(texts)).astype(np.int64)
    repeats = repeated_words(words.ids, words.bounds)
    base_failed = (n_words < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * n_words)
    out = {
        "n_words": n_words,
        "word_chars": in_word[bounds[1:]] - in_word[bounds[:-1]],
        "n_symbols": count_in(SYMBOLS[data], bounds),
        "n_dup_lines": count_in(repeated, lines.bounds),
        "n_repeat_words": repeats,
        "n_lines": np.diff(lines.bounds),
        "n_removed_lines": count_in(failed, lines.bounds),
        "n_removed_words": lost,
        "base_failed": base_failed,
        "kept": ~base_failed & (lost <= MAX_LOST * n_words),
    }
    if with_text:
        change = np.zeros(len(data) + 1, np.int8)
        text_end = bounds[1:][owner]
        stop = np.minimum(lines.starts + lines.lengths + 1, text_end)  # with its line break
        np.add.at(change, lines.starts[failed], 1)
        np.add.at(change, stop[failed], -1)
        stays = np.cumsum(change[:-1], dtype=np.int8) == 0
        out["clean_text"] = binary_array(data[stays], count_in(stays, bounds)).cast(pa.large_string()).cast(pa.string())
    return {name: pa.array(value) for name, value in out.items()}


def score_lines(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row for each document: its key, counts over its whole text, and the verdict.

    A null or empty text has no words and fails. Words are runs of anything but ASCII white
    space. Repeated documents give repeated rows; other columns are ignored.
    """
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_pydict({"key": part.column("key")} | judge(part.column("text"), False))

    scored = docs.select(F.col(key).alias("key"), F.col("text").cast("string").alias("text"))
    return scored.mapInArrow(run, f"key {kind}, {METRICS}").withColumnRenamed("key", key)


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with failing lines taken out of their texts.

    All columns are kept, whatever their names; ``n_chars``, where there is one, is counted anew.
    """
    carried = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"),
                          docs["text"].cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                seen = judge(part.column("text"), True)
                yield pa.RecordBatch.from_pydict(
                    {"row": part.column("row"), "text": seen["clean_text"]}).filter(seen["kept"])

    rest = docs.select(*(c for c in docs.columns if c != "text"))
    carried = carried.withColumn("row", F.struct(*(F.col("row")[c].alias(c) for c in rest.columns)))
    cleaned = carried.mapInArrow(run, f"row {carried.schema['row'].dataType.simpleString()}, text string")
    return cleaned.select(*(
        F.col("text") if c == "text"
        else F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars"
        else F.col("row")[c].alias(c) for c in docs.columns))


def run_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return score_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
