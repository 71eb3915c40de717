"""Toxicity by compression distance.

Two zstandard dictionaries are trained on labelled texts. Both hold the common words of ordinary
text; one also holds what is typical of toxic text alone. Every word of a document is a window that
is compressed with either dictionary, and a window that the toxic one shortens by enough bytes
counts against the document. How typical a piece must be, the number of bytes and of windows, and
the allowance for chance are calibrated on labelled texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import product
from math import log
from operator import or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.words import LOWERED, count_in, slices, split, text_bytes

#: Labelled texts of either class that a classifier is fitted on, at most. All documents are scored.
SAMPLE_TEXTS = 2000
#: Typical pieces of toxic text are this long, and one of these many times as frequent there as in
#: ordinary texts. The calibration chooses which.
PIECE_LENGTHS, RATIOS = range(4, 13), (10, 20, 40, 80)
#: A piece lies in so many toxic texts that fewer than this many pieces would by chance, or in this
#: share of them if that is less. So a language with few toxic texts has its words learned as well.
CHANCE_PIECES, ENOUGH_SHARE = 0.1, 0.06
LONGEST_WORD = 63
COMMON_WORDS = 2000
#: How often, and with how many words at a time, ordinary words that look toxic join the common part.
CORRECTIONS, CORRECTED_WORDS = 2, 100
#: Ends every window and both dictionaries, as zstandard seeks no match in a block's last bytes.
PAD = b"\n" * 12
REMEMBERED = 400_000


class ToxicityModel(NamedTuple):
    """Two dictionaries and what was calibrated with them."""

    toxic: bytes
    ordinary: bytes
    least_gain: int  #: bytes by which a window counts as toxic
    windows: float  #: toxic windows that make either class as likely
    noise: float  #: share of a text's windows that may count as toxic by chance


def pieces(word: bytes) -> set[bytes]:
    """The substrings of a word, with the spaces around it, that a dictionary may learn."""
    padded = b" " + word + b" "
    return {padded[i:i + n] for n in PIECE_LENGTHS for i in range(len(padded) - n + 1)}


def text_frequency(texts: Iterable[set[bytes]]) -> Counter[bytes]:
    """In how many texts each lower-case word occurs."""
    found: Counter[bytes] = Counter()
    for text in texts:
        found.update(text)
    return found


def frequent_pieces(words: Counter[bytes], least: float) -> Counter[bytes]:
    """The pieces that occur at least so often. Longer ones are counted only where their parts are frequent."""
    found: Counter[bytes] = Counter()
    for size in PIECE_LENGTHS:
        counts: Counter[bytes] = Counter()
        for word, n in words.items():
            padded = b" " + word + b" "
            counts.update(dict.fromkeys((
                padded[i:i + size] for i in range(len(padded) - size + 1) if size == PIECE_LENGTHS[0]
                or padded[i:i + size - 1] in found and padded[i + 1:i + size] in found), n))
        found.update({p: n for p, n in counts.items() if n >= least})
    return found


class TypicalPieces:
    """Finds the pieces of words that mark toxic texts, given the sets of words of texts of either class."""

    def __init__(self, toxic: list[set[bytes]], ordinary: list[set[bytes]]):
        words, others = ({w: n for w, n in text_frequency(texts).items() if len(w) <= LONGEST_WORD}
                         for texts in (toxic, ordinary))
        self.odds = len(toxic) / len(ordinary)
        possible = 1 + sum(max(0, len(w) + 3 - n) for w in words for n in PIECE_LENGTHS)
        by_chance = log(possible / CHANCE_PIECES) / log(1 + 1 / self.odds)
        self.least = max(2, min(by_chance, ENOUGH_SHARE * len(toxic)))
        counts = frequent_pieces(words, self.least)
        self.elsewhere: Counter[bytes] = Counter()
        for word, n in others.items():
            self.elsewhere.update(dict.fromkeys(pieces(word) & counts.keys(), n))
        likely = {p for p, n in counts.items() if n >= min(RATIOS) * self.odds * self.elsewhere[p]}
        self.holders: dict[bytes, set[bytes]] = {p: set() for p in likely}
        for word in words:
            for piece in pieces(word) & likely:
                self.holders[piece].add(word)
        #: The texts that hold a word, as the bits of a number.
        self.texts = dict.fromkeys(set().union(*self.holders.values()), 0)
        for i, text in enumerate(toxic):
            for word in text & self.texts.keys():
                self.texts[word] |= 1 << i

    def __call__(self, ratio: float) -> list[bytes]:
        """Pieces ``ratio`` times as frequent in toxic texts, the best first, each for words without another one."""
        picked, holders = [], self.holders
        while True:
            excess = {}
            for piece, words in holders.items():
                more = sum(self.texts[w].bit_count() for w in words) - ratio * self.odds * self.elsewhere[piece]
                if more >= 0 and reduce(or_, (self.texts[w] for w in words), 0).bit_count() >= self.least:
                    excess[piece] = more
            if not excess:
                return picked
            picked.append(max(excess, key=lambda p: (excess[p], len(p), p)))
            holders = {p: holders[p] - holders[picked[-1]] for p in excess}


class WindowGains:
    """By how many bytes the toxic dictionary shortens each word more than the ordinary one."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        self.compressors = [zstandard.ZstdCompressor(
            level=5, write_content_size=False, write_checksum=False, write_dict_id=False,
            dict_data=zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT))
            for data in (toxic, ordinary)]
        self.known: dict[bytes, int] = {}

    def __call__(self, words: list[bytes]) -> np.ndarray:
        if len(self.known) > REMEMBERED:
            self.known = {}
        out = np.zeros(len(words), np.int64)
        for i, word in enumerate(words):
            if (gain := self.known.get(word)) is None:
                window = b" " + word + b" " + PAD
                toxic, ordinary = (len(c.compress(window)) for c in self.compressors)
                gain = self.known[word] = ordinary - toxic
            out[i] = gain
        return out


@lru_cache(maxsize=2)
def window_gains(toxic: bytes, ordinary: bytes) -> WindowGains:
    """The worker's compressors for two dictionaries, kept between tasks."""
    return WindowGains(toxic, ordinary)


def lower_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    data, bounds = text_bytes(texts)
    words = split(LOWERED[data], bounds)
    return words.ids, words.bounds, words.distinct.to_pylist()


def calibrate(typical: bytes, common: list[bytes], checked: list[list[list[bytes]]]) -> tuple[float, ToxicityModel]:
    """The thresholds that tell toxic from ordinary texts best with these dictionaries, and how well they do."""
    # Equal lengths, and the common part last in both, so that other windows compress alike.
    shared = b" " + b" ".join(common) + b" " + PAD
    dictionaries = typical + shared, bytes(len(typical)) + shared
    gains = window_gains(*dictionaries)
    found = [[gains(text) for text in one] for one in checked]
    lengths = [np.array([len(g) for g in one]) for one in found]
    best = None
    for least in range(1, 7):
        counts = [np.array([(g >= least).sum() for g in one]) for one in found]
        share = counts[1].sum() / lengths[1].sum()
        # Look-alikes may gather in one language, so more of them than on average may be allowed for.
        for noise, windows in product((share, 2 * share, 4 * share), (0.5, 1.5, 2.5, 4.5)):
            right = [(c > windows + 2 * noise * n) for c, n in zip(counts, lengths)]
            accuracy = right[0].mean() + 1 - right[1].mean()
            if best is None or accuracy > best[0]:
                best = accuracy, ToxicityModel(*dictionaries, least, windows, float(noise))
    return best


def train(texts: DataFrame, sample: int = SAMPLE_TEXTS) -> ToxicityModel:
    """Fit the dictionaries and thresholds on rows of (text, toxic), at most ``sample`` texts of each class.

    Without texts of both classes nothing counts as toxic.
    """
    held = []
    for label in (1, 0):
        rows = texts.where(F.col("toxic") == label).select("text").distinct().orderBy(F.xxhash64("text")).limit(sample)
        ids, bounds, distinct = lower_words(pa.array([r["text"] for r in rows.collect()], pa.string()))
        held.append([[distinct[i] for i in ids[a:b]] for a, b in zip(bounds, bounds[1:])])
    return fit(*held)


def fit(toxic: list[list[bytes]], ordinary: list[list[bytes]]) -> ToxicityModel:
    """Fit the dictionaries and thresholds on the words of toxic and of ordinary texts."""
    toxic, ordinary = ([t for t in one if t] for one in (toxic, ordinary))
    if not toxic or not ordinary:
        return ToxicityModel(PAD, PAD, 1 << 30, 1.0, 0.0)
    # Every third text is kept for the calibration, unless there are too few.
    fitted = [[t for i, t in enumerate(one) if i % 3 or len(one) < 30] for one in (toxic, ordinary)]
    checked = [one[::3] if len(one) >= 30 else one for one in (toxic, ordinary)]
    typical_pieces = TypicalPieces(*([set(t) for t in one] for one in fitted))
    seen = text_frequency(map(set, fitted[1]))
    common, words = [w for w, _ in seen.most_common(COMMON_WORDS)], list(seen)
    tried = dict.fromkeys(b"".join(reversed(typical_pieces(ratio))) for ratio in RATIOS)
    accuracy, model, typical = max(((*calibrate(t, common, checked), t) for t in tried), key=lambda found: found[0])
    latest = model
    for _ in range(CORRECTIONS):
        gains = window_gains(latest.toxic, latest.ordinary)
        wrong = Counter({words[i]: seen[words[i]] for i in np.flatnonzero(gains(words) >= 2)})
        common = [w for w, _ in wrong.most_common(CORRECTED_WORDS)] + common
        corrected, latest = calibrate(typical, common, checked)
        if corrected > accuracy:
            accuracy, model = corrected, latest
    return model


def scores(texts: pa.Array, model: ToxicityModel) -> tuple[np.ndarray, np.ndarray]:
    """The score and the number of toxic windows of each text."""
    ids, bounds, distinct = lower_words(texts)
    gains = window_gains(model.toxic, model.ordinary)
    hits = count_in((gains(distinct) >= model.least_gain)[ids], bounds)
    return hits / (hits + model.windows + 2 * model.noise * np.diff(bounds)), hits


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id") -> DataFrame:
    """Each document's score from 0 to 1, and 1 as ``predicted`` from 0.5 on.

    A null, empty or blank text has score 0. Repeated rows stay, other columns are ignored.
    """
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                score, hits = scores(rows.column("text"), model)
                yield pa.RecordBatch.from_pydict({"key": rows.column("key"), "score": score, "toxic_windows": hits})

    scored = docs.select(F.col(key).alias("key"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, f"key {kind}, score double, toxic_windows long")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int")).withColumnRenamed("key", key)


def held_out(key: str = "doc_id") -> Column:
    """Whether a labelled row is kept from training: one in five, by its key's checksum."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def labelled_texts(docs: DataFrame, labels: DataFrame, key: str = "doc_id", sample: int = SAMPLE_TEXTS) -> DataFrame:
    """(text, toxic) of labelled documents that may be learned from, at most ``sample`` of each class.

    The few chosen keys are broadcast, so no text is shuffled to find them.
    """
    usable = labels.where(~held_out(key)).select(key, "toxic")
    chosen = [usable.where(F.col("toxic") == label).orderBy(F.xxhash64(key)).limit(sample) for label in (1, 0)]
    return docs.select(key, F.col("text").cast("string").alias("text")).join(
        F.broadcast(chosen[0].union(chosen[1])), key).select("text", "toxic")


def drop_toxic(docs: DataFrame, labels: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents that do not look toxic, in the columns that they came with.

    Rows are judged where they are read, so no text is shuffled.
    """
    model = train(labelled_texts(docs, labels, key))
    carried = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"),
                          docs["text"].cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                clean = scores(rows.column("text"), model)[0] < 0.5
                yield rows.select(["row"]).filter(pa.array(clean))

    kept = carried.select("row", "text").mapInArrow(run, f"row {carried.schema['row'].dataType.simpleString()}")
    return kept.select(*(F.col("row")[c].alias(c) for c in docs.columns))


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document, and whether its label was held out from training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train(labelled_texts(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted",
                                              "toxic_windows")
