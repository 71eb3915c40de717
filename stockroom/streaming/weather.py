"""Continuous weather ingestion: parse, drop repeated deliveries, quarantine errors.

A repeated delivery may arrive long after the first, so no watermark can bound how long a
request id must be remembered. The stream drops duplicates by request id in Spark's state
store, partitioned by id across the cluster and checkpointed with the stream's progress,
so a restart still recognises ids seen before it. Payloads are parsed before the
duplicate check, so the state and the shuffle carry small flat rows. Late rows are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockroom import session
from stockroom.sources.weather import OBSERVATION_COLS, observation_fields, parse_payloads

PAYLOAD_SCHEMA = "request_id string, received_at timestamp_ntz, payload string"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def write_micro_batch(table_root: str, quarantine_root: str, rows: DataFrame, batch_id: int) -> None:
    """Write one micro-batch's observations and error payloads to ``batch=<id>`` folders.

    Folders are written with overwrite, so a retried micro-batch (which sees the same
    input and state) rewrites only its own output.
    """
    rows = rows.persist()
    try:
        rows.where("is_success").select("request_id", *OBSERVATION_COLS).write.mode("overwrite") \
            .parquet(f"{table_root.rstrip('/')}/batch={batch_id}")
        rows.where(~F.col("is_success")).select("request_id", "received_at", "payload") \
            .write.mode("overwrite").parquet(f"{quarantine_root.rstrip('/')}/batch={batch_id}")
    finally:
        rows.unpersist()


def start(spark: SparkSession, source_dir: str, table_root: str, quarantine_root: str,
          checkpoint: str, max_files_per_trigger: int = 1, available_now: bool = True,
          rocksdb_state: bool = True) -> StreamingQuery:
    """Start the stream over payload files arriving in ``source_dir``.

    With ``rocksdb_state`` the duplicate state is kept in RocksDB on executor disks
    rather than on the JVM heap (set before the stream's first start).
    """
    if rocksdb_state:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    stream = (spark.readStream.schema(PAYLOAD_SCHEMA)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir))
    parsed = parse_payloads(stream).select(
        "request_id", "received_at", "payload", "is_success", *observation_fields())
    # Error payloads keep their raw text; success rows need only the parsed fields.
    slim = parsed.withColumn("payload", F.when(~F.col("is_success"), F.col("payload")))
    unique = slim.dropDuplicates(["request_id"])
    writer = (unique.writeStream.foreachBatch(
        lambda df, bid: write_micro_batch(table_root, quarantine_root, df, bid))
        .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_table(spark: SparkSession, table_root: str) -> DataFrame:
    cols = ["request_id", *OBSERVATION_COLS]
    if not session.list_dirs(spark, f"{table_root.rstrip('/')}/batch=*"):
        return spark.createDataFrame([], "request_id string, city string, temperature double, "
                                         "weather_descriptions string, wind_speed double, "
                                         "time timestamp_ntz, utc_offset string")
    return spark.read.parquet(table_root).select(*cols)
