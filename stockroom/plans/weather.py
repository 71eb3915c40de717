"""Weather jobs: an append-only observation table with increasing ids, and daily means."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom import session
from stockroom.functions.keys import sequence_key
from stockroom.plans.reports import moving_average
from stockroom.sources.tables import read_table
from stockroom.sources.weather import OBSERVATION_COLS, flatten_observations, flatten_payloads, quarantine

TABLE_COLS = ["id", *OBSERVATION_COLS, "inserted_at"]


def read_observation_table(spark: SparkSession, table_root: str) -> DataFrame | None:
    runs = [r for r in session.list_dirs(spark, f"{table_root.rstrip('/')}/run=*")
            if session.exists(spark, f"{r}/_SUCCESS")]
    return spark.read.parquet(*runs).select(*TABLE_COLS) if runs else None


def append_observations(spark: SparkSession, payloads: DataFrame, table_root: str,
                        quarantine_root: str, load_time: dt.datetime, run_id: str) -> int:
    """Append one run of payloads to the observation table; returns the rows appended.

    The table is created on first use. Each success row (repeats included) gets the next
    id in (received_at, request_id) order, continuing from the table's greatest id, and
    the run's load time. Rows and error payloads land in folders named after the caller's
    ``run_id``. A run that was cut short is written again; one that was finished appends
    nothing more.
    """
    run = f"{table_root.rstrip('/')}/run={run_id}"
    if session.exists(spark, f"{run}/_SUCCESS"):
        return 0
    existing = read_observation_table(spark, table_root)
    last = 0 if existing is None else (existing.agg(F.max("id")).first()[0] or 0)
    rows = flatten_payloads(payloads, keep=["request_id", "received_at"])
    numbered = sequence_key(rows, ["received_at", "request_id"], "id", start=last + 1)
    out = numbered.select("id", *OBSERVATION_COLS,
                          F.lit(load_time).cast("timestamp").alias("inserted_at"))
    quarantine(payloads).write.mode("overwrite").parquet(f"{quarantine_root.rstrip('/')}/run={run_id}")
    out.write.mode("overwrite").parquet(run)
    return spark.read.parquet(run).count()


def daily_moving_average(observations: DataFrame) -> DataFrame:
    """Per city, the daily mean temperature and its trailing three-row moving average."""
    daily = (observations.where(F.col("temperature").isNotNull() & F.col("time").isNotNull())
             .groupBy("city", F.to_date("time").alias("day"))
             .agg(F.avg("temperature").alias("daily_avg")))
    return moving_average(daily, "city", "day", "daily_avg")


def run_flatten_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_observations(read_table(spark, data_dir, "weather_payloads"))


def run_weather_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    obs = flatten_observations(read_table(spark, data_dir, "weather_payloads"))
    return daily_moving_average(obs)


def run_append_observations(spark: SparkSession, data_dir: str,
                            split: str = "2025-07-01 00:00:00") -> DataFrame:
    """Two runs in arrival order: payloads received before ``split``, then the rest."""
    payloads = read_table(spark, data_dir, "weather_payloads")
    work = session.scratch_dir(spark, "append_observations")
    cut = F.lit(split).cast("timestamp_ntz")
    for run_id, part in (("1", payloads.where(F.col("received_at") < cut)),
                         ("2", payloads.where(F.col("received_at") >= cut))):
        append_observations(spark, part, f"{work}/observations", f"{work}/quarantine",
                            dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), run_id)
    return read_observation_table(spark, f"{work}/observations")


def run_quarantined_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error payloads set aside by the weather jobs, with request id and arrival time."""
    return quarantine(read_table(spark, data_dir, "weather_payloads"))
