"""A drop folder ingested as a stream: files that arrive are loaded into a keyed table.

The stream lists new files with the ``binaryFile`` source (paths only, contents are not
read by the stream itself); each micro-batch then reads its files with the header-aware
CSV reader, so files whose headers drift still bind by name. Rows keep their file name
and record number, and the merge keeps, per key, the row last in (file name, record)
order among the stored row and the new ones, so the table does not depend on how files
are grouped into micro-batches or on restarts. Records still wider than their header
after the trailing-comma repair are set aside under ``_rejected``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockroom.operators.merge import drop_null_keys
from stockroom.operators.store import KeyedTable
from stockroom.plans.landed import TableSpec, data_columns, split_wide
from stockroom.sources.csv import HeaderError, read_csv_text

ORDER = ["_name", "_row"]
#: Files that one micro-batch takes at most. Each micro-batch merges into the whole table, so a folder
#: of many small files is loaded in few of them.
FILES_PER_BATCH = 1000


def merge_files(spark: SparkSession, paths: list[str], spec: TableSpec, table_root: str,
                batch_id: int) -> None:
    if not paths:
        return
    stored = KeyedTable(spark, table_root, spec.key).read()
    records = read_csv_text(spark, sorted(paths), encoding=spec.encoding,
                            skip_rows=spec.skip_rows, record_numbers=True, keep_raw=True)
    good, wide = split_wide(records)
    wide.select(F.col("_file").alias("source_file"), "source_row", "_raw").write.mode("overwrite") \
        .parquet(f"{table_root.rstrip('/')}/_rejected/batch={batch_id}")
    cols = data_columns(good.drop("fields", "changed", "too_wide"))
    if stored is not None:
        # A name the table already holds numbered (x_1, x_2 from a file that repeated it)
        # fills x_1 when a later file has it once, as in a read of all files together.
        for c in cols:
            if c not in stored.columns and f"{c}_1" in stored.columns:
                good = good.withColumnRenamed(c, f"{c}_1")
        cols = data_columns(good.drop("fields", "changed", "too_wide"))
    missing = [k for k in spec.key if k not in cols]
    if missing:
        raise HeaderError(f"key columns {missing} are not in {cols}")
    rows = (drop_null_keys(good, list(spec.key))
            .select(*cols, F.regexp_extract("_file", r"([^/]*?)(\.gz)?$", 1).alias("_name"),
                    F.col("source_row").alias("_row")))
    KeyedTable(spark, table_root, spec.key).upsert(rows, ORDER, newest=True)


def start(spark: SparkSession, drop_dir: str, spec: TableSpec, table_root: str,
          checkpoint: str, max_files_per_trigger: int = FILES_PER_BATCH,
          available_now: bool = True) -> StreamingQuery:
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    files = (spark.readStream.format("binaryFile").schema(schema)
             .option("pathGlobFilter", "*.csv*")
             .option("maxFilesPerTrigger", max_files_per_trigger).load(drop_dir).select("path"))

    def each(df: DataFrame, bid: int) -> None:
        merge_files(spark, [r["path"] for r in df.collect()], spec, table_root, bid)

    writer = files.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_table(spark: SparkSession, table_root: str, spec: TableSpec) -> DataFrame | None:
    t = KeyedTable(spark, table_root, spec.key).read()
    return None if t is None else t.select(*[c for c in t.columns if c not in ORDER])
