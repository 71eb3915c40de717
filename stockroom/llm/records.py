"""Token files of length-delimited records, with an offset index for shuffled reads.

A record is framed as its payload's length (8 bytes), a masked checksum of that length (4 bytes),
the payload, a masked checksum of the payload (4 bytes) and a line feed. The payload is the
document's key (8 bytes), the width of an id in bytes (1 byte) and the ids. All numbers are
little-endian. Records lie in ascending key order through the files in the order of their numbers.

Spark's own writer puts the files down, so a lost or repeated task leaves no partial file, and any
file system that Spark can write to will do.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.llm.tokens import chunk_encoder, tokenizer_path
from stockroom.llm.words import slices
from stockroom.session import scratch_dir

HEAD = struct.Struct("<QI")
PAYLOAD = struct.Struct("<qB")
#: Stands for a missing key, so records without one come first.
NO_KEY = -(1 << 63)
CHECK = struct.Struct("<I")
#: Bytes of a frame besides its payload: head, payload checksum, line feed.
FRAME = HEAD.size + CHECK.size + 1
END_ID = 2
#: Records in one file at most, so that a file fits easily into a task's memory.
RECORDS_PER_FILE = 20_000


def masked_crc32(data: bytes) -> int:
    """A CRC-32, rotated and shifted so that data that hold checksums themselves stay safe."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(key: int, ids: np.ndarray) -> bytes:
    """One record without its line feed."""
    payload = PAYLOAD.pack(key, ids.itemsize) + ids.tobytes()
    length = struct.pack("<Q", len(payload))
    return b"".join((length, CHECK.pack(masked_crc32(length)), payload, CHECK.pack(masked_crc32(payload))))


def record_at(content: bytes | memoryview, offset: int) -> tuple[int, np.ndarray, int]:
    """The key and ids of the record that begins at ``offset``, and where the next one begins."""
    length, check = HEAD.unpack_from(content, offset)
    begin = offset + HEAD.size
    payload = content[begin:begin + length]
    if (check != masked_crc32(struct.pack("<Q", length)) or len(payload) != length
            or CHECK.unpack_from(content, begin + length)[0] != masked_crc32(payload)):
        raise ValueError(f"damaged record at byte {offset}")
    key, width = PAYLOAD.unpack_from(payload)
    return key, np.frombuffer(payload, f"<u{width}", offset=PAYLOAD.size), offset + length + FRAME


def read_record(file: BinaryIO, offset: int, length: int) -> tuple[int, np.ndarray]:
    """One record of an open file, found through the index."""
    file.seek(offset)
    return record_at(file.read(length), 0)[:2]


def write_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID, key: str = "doc_id") -> None:
    """Encode every document, end it with ``end_id`` and write the records in ascending key order.

    A null or empty text gives a record with the end id alone. Repeated keys lie side by side, rows
    without a key come first, and an empty table gives no records.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_encoder(tokenizer)
        kind = np.dtype("<u2" if max(end_id, encoder.tokenizer.get_vocab_size() - 1) < 1 << 16 else "<u4")
        for batch in batches:
            for rows in slices(batch):
                ids, counts = encoder.encode(rows.column("text"))
                ids = np.insert(ids, np.cumsum(counts), end_id).astype(kind)
                ends = np.cumsum(counts + 1)
                yield pa.RecordBatch.from_pydict({"record": pa.array(
                    [frame(k, ids[e - n - 1:e]) for k, e, n in zip(rows.column("key").to_pylist(), ends, counts)],
                    pa.binary())})

    text = F.col("text").cast("string")
    (docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("key"), text.alias("text"))
     .repartitionByRange("key").sortWithinPartitions("key", "text")
     .mapInArrow(run, "record binary")
     .select(F.col("record").cast("string"))
     .write.option("compression", "none").option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record with its place: file, byte offset and length there, and the ids before it there.

    The ids come as bytes of little-endian 32-bit numbers, a missing key as null. A damaged record is an error.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                content, offset, before, rows = memoryview(content.as_buffer()), 0, 0, []
                while offset < len(content):
                    key, ids, following = record_at(content, offset)
                    rows.append((path.as_py(), offset, following - offset, before, None if key == NO_KEY else key, len(ids),
                                 ids.astype("<u4").tobytes()))
                    before, offset = before + len(ids), following
                    if len(rows) == 2000 or offset >= len(content):
                        yield pa.RecordBatch.from_pydict(dict(zip(
                            ("file", "offset", "length", "before", "key", "n_tokens", "ids"), zip(*rows))))
                        rows = []

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("path", "content").mapInArrow(
        run, "file string, offset long, length long, before long, key long, n_tokens long, ids binary")


def write_index(spark: SparkSession, folder: str, index: str) -> DataFrame:
    """Write where each record of the files lies; a shuffled reader permutes these rows and seeks."""
    read_records(spark, folder).drop("ids").write.parquet(index)
    return spark.read.parquet(index)


def file_starts(index: DataFrame) -> DataFrame:
    """The ids in all files before each file, a running sum over one row for each file."""
    totals = index.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    numbers = [F.regexp_extract("file", pattern, 1).try_cast("long") for pattern in (r"part-(\d+)", r"-c(\d+)\.[^/]*$")]
    before = Window.orderBy(*numbers).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))


def run_token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as token records, and what the files hold when read back."""
    folder = scratch_dir(spark, "token-records")
    write_records(spark.read.parquet(f"{data_dir}/documents.parquet"), f"{folder}/files",
                  tokenizer_path("byte_bpe_50k.json"))
    starts = file_starts(write_index(spark, f"{folder}/files", f"{folder}/index"))
    # The ids are summed up before the join, so they take part in no shuffle.
    read = read_records(spark, f"{folder}/files").withColumn("ids", F.crc32("ids"))
    return read.join(starts, "file").select(
        F.col("key").alias("doc_id"), (F.col("first") + F.col("before")).alias("start"), "n_tokens",
        F.col("ids").alias("ids_crc32"))
