"""File trees as DataFrames: one row per file with (path, size, modified_at, content).

Paths are relative to a root, '/'-separated. Listing a real folder uses Spark's
``binaryFile`` source, which pushes filters on path, length and modification time below
the read, so a job that selects only paths never opens the files. Writing a tree is a
sink that runs on the executors: each task writes the files of its rows.
"""

from __future__ import annotations

import gzip
import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom import session

FILE_SCHEMA = "path string, size bigint, modified_at timestamp_ntz, content binary"


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root`` as (path, size, modified_at, content); content is read
    only when a query uses it. Empty files are not listed by ``binaryFile``."""
    base = session.qualify(spark, root).rstrip("/") + "/"
    df = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root))
    return df.select(F.expr(f"substring(path, {len(base) + 1})").alias("path"),
                     F.col("length").alias("size"),
                     F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
                     "content")


def _open_fs(root: str):
    """A pyarrow filesystem and path for ``root`` (local paths, file:, hdfs:, s3a: as s3:)."""
    import pyarrow.fs as pafs
    if "://" in root:
        uri = root.replace("s3a://", "s3://", 1) if root.startswith("s3a://") else root
        return pafs.FileSystem.from_uri(uri)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return pafs.LocalFileSystem(), root


def write_files(df: DataFrame, root: str) -> DataFrame:
    """Sink: write each row's ``content`` bytes to ``root/path`` unchanged.

    Returns a lazy DataFrame of (path, size) for the files written; run it with an action.
    A retried task rewrites the same bytes to the same paths. Modification times are
    carried over from ``modified_at`` when the column is present on a local filesystem.
    """
    has_time = "modified_at" in df.columns
    cols = ["path", "content"] + (["modified_at"] if has_time else [])

    def write(batches):
        fs, base = _open_fs(root)
        for pdf in batches:
            sizes = []
            for i, (p, c) in enumerate(zip(pdf["path"], pdf["content"])):
                full = f"{base.rstrip('/')}/{p}"
                fs.create_dir(full.rsplit("/", 1)[0], recursive=True)
                data = bytes(c) if c is not None else b""
                with fs.open_output_stream(full, compression=None) as out:
                    out.write(data)
                if has_time and pdf["modified_at"].iloc[i] is not None and os.path.exists(full):
                    ts = pd.Timestamp(pdf["modified_at"].iloc[i]).timestamp()
                    os.utime(full, (ts, ts))
                sizes.append(len(data))
            yield pd.DataFrame({"path": pdf["path"], "size": pd.Series(sizes, dtype="int64")})

    return df.select(*cols).mapInPandas(write, "path string, size bigint")


@F.pandas_udf(T.BinaryType())
def gunzip(content: pd.Series) -> pd.Series:
    """Decompressed bytes of gzip content (NULL stays NULL)."""
    return content.map(lambda b: None if b is None else gzip.decompress(bytes(b)))


def uncompressed(files: DataFrame) -> DataFrame:
    """Replace the content of ``.gz`` files by their decompressed bytes.

    Only the gzip rows pass through Python; the rest stay in the JVM.
    """
    gz = F.col("path").endswith(".gz")
    return (files.where(~gz).unionByName(
        files.where(gz).withColumn("content", gunzip("content"))))


def gzip_files(df: DataFrame, root: str) -> DataFrame:
    """Sink: write each row's content gzip-compressed to ``root/<path>.gz``, read the
    written file back and return (path, gz_md5), the MD5 of its decompressed bytes."""
    import hashlib

    def write(batches):
        fs, base = _open_fs(root)
        for pdf in batches:
            sums = []
            for p, c in zip(pdf["path"], pdf["content"]):
                full = f"{base.rstrip('/')}/{p}.gz"
                fs.create_dir(full.rsplit("/", 1)[0], recursive=True)
                with fs.open_output_stream(full, compression=None) as out:
                    out.write(gzip.compress(bytes(c) if c is not None else b""))
                with fs.open_input_stream(full, compression=None) as back:
                    sums.append(hashlib.md5(gzip.decompress(back.read())).hexdigest())
            yield pd.DataFrame({"path": pdf["path"], "gz_md5": sums})

    return df.select("path", "content").mapInPandas(write, "path string, gz_md5 string")
