"""Concatenate-and-cut packing of documents into fixed training sequences.

First pass: every task encodes its documents, writes the ids and their place within the task, and
so leaves a token total for each task. Second pass: the running sum of those totals gives every
document its offset in one endless stream, which is cut into windows of equal length. A document
that crosses a window's edge is recorded once for each window it touches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.tokens import chunk_encoder, tokenizer_path
from stockroom.llm.words import binary_array, slices, text_bytes
from stockroom.session import scratch_dir

SEQUENCE_LENGTH = 2048
END_ID = 1


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int, key: str = "doc_id") -> DataFrame:
    """Each document's ids, little-endian 32-bit in ``ids``, its end id included, and its place.

    ``part`` numbers the task that encoded it, ``at`` counts the ids before it in that task. A null
    text counts as empty. The rows must be written before use: places hold only for one run.
    """
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, at = chunk_encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in slices(batch):
                ids, counts = encoder.encode(rows.column("text"))
                ids = np.insert(ids, np.cumsum(counts), end_id)
                counts = counts + 1
                ends = at + np.cumsum(counts)
                yield pa.RecordBatch.from_pydict({
                    "key": rows.column("key"), "part": pa.array(np.full(len(counts), part, np.int32)),
                    "at": ends - counts, "n_tokens": counts,
                    "ids": binary_array(ids.view(np.uint8), counts * 4).cast(pa.binary())})
                at = int(ends[-1])

    encoded = (docs.select(F.col(key).alias("key"), F.col("text").cast("string").alias("text"))
               .mapInArrow(run, f"key {kind}, part int, at long, n_tokens long, ids binary"))
    return encoded.withColumnRenamed("key", key)


def cut_windows(encoded: DataFrame, length: int = SEQUENCE_LENGTH, key: str = "doc_id") -> DataFrame:
    """One row for each piece of a document that lies within one window of the stream.

    ``encoded`` is a written result of :func:`encode_documents`. Only one total for each task that
    wrote it reaches Spark's driver.
    """
    kind = encoded.schema[key].dataType.simpleString()
    totals = dict(encoded.groupBy("part").agg(F.sum("n_tokens")).collect())
    offsets, before = {}, 0
    for part in sorted(totals):
        offsets[part] = before
        before += totals[part]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            first = np.array([offsets[p] for p in batch.column("part").to_pylist()], np.int64)
            begin = first + batch.column("at").to_numpy()
            n_tokens = batch.column("n_tokens").to_numpy()
            end = begin + n_tokens
            pieces = (end - 1) // length - begin // length + 1
            row = np.repeat(np.arange(len(pieces)), pieces)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            window = begin[row] // length + nth
            left, right = np.maximum(begin[row], window * length), np.minimum(end[row], (window + 1) * length)
            data, _ = text_bytes(batch.column("ids"))
            yield pa.RecordBatch.from_pydict({
                "key": batch.column("key").take(pa.array(row)), "start": left - begin[row], "length": right - left,
                "doc_tokens": n_tokens[row], "sequence_id": window, "offset": left - window * length,
                "ids": binary_array(data, (right - left) * 4).cast(pa.binary())})

    return encoded.select(F.col(key).alias("key"), "part", "at", "n_tokens", "ids").mapInArrow(
        run, f"key {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    ).withColumnRenamed("key", key)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = END_ID, length: int = SEQUENCE_LENGTH,
                   key: str = "doc_id") -> DataFrame:
    """The pieces of all documents in full sequences of ``length`` ids; only the last may be short.

    Null and empty texts give one piece that holds the end id. Repeated rows are packed each time
    they occur, other columns are ignored, and an empty table has no pieces.
    """
    spark, folder = docs.sparkSession, scratch_dir(docs.sparkSession, "encoded")
    encode_documents(docs, tokenizer, end_id, key).write.option("compression", "zstd").parquet(folder)
    return cut_windows(spark.read.parquet(folder), length, key)


def join_pieces(pieces: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row for each sequence: its ids and, in order, the documents that they come from."""
    part = F.struct("offset", F.col(key).alias("key"), "start", "length", "ids")
    rows = pieces.groupBy("sequence_id").agg(F.sort_array(F.collect_list(part)).alias("parts"))
    return rows.select("sequence_id", F.expr("aggregate(parts, X'', (a, p) -> concat(a, p.ids))").alias("ids"),
                       F.expr("transform(parts, p -> struct(p.key, p.start, p.length, p.offset))").alias("documents"))


def run_pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document in sequences of 2048 ids, with a checksum of its ids."""
    pieces = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_path("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
