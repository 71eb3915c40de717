"""Continuous ratings ingestion: each micro-batch is upserted into a keyed table.

The table keeps each row's arrival-order lineage (batch id, source file, source row), and
a merge replaces a stored row only with a row that comes later in that order. The final table is therefore the same whatever the grouping of batches into
micro-batches and however often the stream is stopped and restarted. Late data is settled
by arrival: a back-dated batch that lands later still wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockroom.operators.merge import drop_null_keys
from stockroom.operators.store import KeyedTable

RATING_ROWS_SCHEMA = ("batch_id string, run_date string, source_file string, source_row bigint, "
                      "userid string, movieid string, rating string, rated_at string, "
                      "channel string")
KEY = ["userid", "movieid"]
VALUES = ["userid", "movieid", "rating", "rated_at", "channel"]
ARRIVAL = ["_batch_id", "_source_file", "_source_row"]


def arrivals(rows: DataFrame) -> DataFrame:
    """Rows with a key, dealt out by it before any sort, so no task sorts a whole piece of an input file."""
    return (drop_null_keys(rows, KEY)
            .select(*VALUES, F.col("batch_id").alias("_batch_id"),
                    F.col("source_file").alias("_source_file"),
                    F.col("source_row").alias("_source_row")).repartition(*KEY))


def merge_micro_batch(spark: SparkSession, table_root: str, rows: DataFrame) -> None:
    """Upsert one micro-batch; a retried one finds its rows stored and changes nothing."""
    KeyedTable(spark, table_root, KEY).upsert(arrivals(rows), ARRIVAL, newest=True)


def start(spark: SparkSession, source_dir: str, table_root: str, checkpoint: str,
          max_files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the stream over landed rating rows arriving as Parquet files in
    ``source_dir``. With ``available_now`` it processes all available input, then stops."""
    stream = (spark.readStream.schema(RATING_ROWS_SCHEMA)
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(source_dir))
    writer = (stream.writeStream.foreachBatch(
        lambda df, _: merge_micro_batch(spark, table_root, df))
        .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The ingested ratings table (text values, lineage dropped)."""
    t = KeyedTable(spark, table_root, KEY).read()
    if t is None:
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in VALUES))
    return t.select(*VALUES)
