"""Loading landed ratings and tags into keyed text tables.

The landed rows carry their lineage (run date, batch id, source file, source row); that
is the load order, and the last row per key in it wins. Values stay text exactly as
landed: nothing is trimmed, recased or cast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom import session
from stockroom.operators.merge import dedupe_last_wins, drop_null_keys, replace_by_keys, upsert
from stockroom.operators.quality import check_not_null, check_unique, group_having, run_tests
from stockroom.operators.store import KeyedTable, snapshot_table
from stockroom.sources.tables import read_table

LOAD_ORDER = ["run_date", "batch_id", "source_file", "source_row"]
RATING_KEY = ["userid", "movieid"]
RATING_COLS = ["userid", "movieid", "rating", "rated_at", "channel"]
TAG_KEY = ["userid", "movieid", "tagged_at"]
TAG_COLS = ["userid", "movieid", "tagged_at", "tag"]


def today() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d")


def load_rows(rows: DataFrame, keys: list[str], cols: list[str],
              target: DataFrame | None = None, order: list[str] = LOAD_ORDER) -> DataFrame:
    """Drop rows with missing keys and upsert the rest, last row per key in load order."""
    batch = drop_null_keys(rows, keys).select(*cols, *order)
    return upsert(target, batch, keys, order)


def ingest(spark: SparkSession, rows: DataFrame, keys: list[str], cols: list[str],
           table_root: str, snapshot_root: str | None = None, name: str = "table",
           snapshot_date: str | None = None) -> DataFrame:
    """Upsert landed rows into the keyed table at ``table_root`` and optionally write a dated
    snapshot. Returns the stored table."""
    table = KeyedTable(spark, table_root, keys)
    table.upsert(drop_null_keys(rows, keys).select(*cols, *LOAD_ORDER), LOAD_ORDER)
    stored = table.read()
    if snapshot_root:
        snapshot_table(stored, snapshot_root, snapshot_date or today(), name)
    return stored


def newest_batch(rows: DataFrame) -> tuple[str, str]:
    """The batch with the greatest run date, then the greatest batch id (one small row)."""
    top = rows.agg(F.max(F.struct("run_date", "batch_id")).alias("b")).first()
    if top is None or top["b"] is None:
        raise ValueError("no batch to promote")
    return top["b"]["run_date"], top["b"]["batch_id"]


# Jobs over a data folder holding the landed row tables.

def run_drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_null_keys(read_table(spark, data_dir, "rating_rows"), RATING_KEY)


def run_dedupe_last_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    tags = drop_null_keys(read_table(spark, data_dir, "tag_rows"), TAG_KEY)
    return dedupe_last_wins(tags, TAG_KEY, LOAD_ORDER)


def run_group_having(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_having(read_table(spark, data_dir, "rating_rows"), RATING_KEY)


def run_ingest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    work = session.scratch_dir(spark, "ingest_ratings")
    return ingest(spark, read_table(spark, data_dir, "rating_rows"), RATING_KEY, RATING_COLS,
                  f"{work}/ratings", f"{work}/snapshots", "ratings")


def run_ingest_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    work = session.scratch_dir(spark, "ingest_tags")
    return ingest(spark, read_table(spark, data_dir, "tag_rows"), TAG_KEY, TAG_COLS,
                  f"{work}/tags", f"{work}/snapshots", "tags")


def run_upsert_rating_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table from every batch but the newest, then upsert the newest one."""
    rows = read_table(spark, data_dir, "rating_rows")
    run_date, batch_id = newest_batch(rows)
    is_newest = (F.col("run_date") == run_date) & (F.col("batch_id") == batch_id)
    work = session.scratch_dir(spark, "upsert_rating_batch")
    ingest(spark, rows.where(~is_newest), RATING_KEY, RATING_COLS, f"{work}/ratings")
    return ingest(spark, rows.where(is_newest), RATING_KEY, RATING_COLS, f"{work}/ratings")


def replay(spark: SparkSession, rows: DataFrame, since: str, table_root: str,
           snapshot_root: str | None = None) -> DataFrame:
    """Reload every batch with run_date >= ``since`` as one upsert into the existing table
    (which is not emptied first)."""
    return ingest(spark, rows.where(F.col("run_date") >= since), RATING_KEY, RATING_COLS,
                  table_root, snapshot_root, "ratings")


def run_replay_ratings(spark: SparkSession, data_dir: str, since: str = "20250701") -> DataFrame:
    rows = read_table(spark, data_dir, "rating_rows")
    work = session.scratch_dir(spark, "replay_ratings")
    ingest(spark, rows.where(F.col("run_date") < since), RATING_KEY, RATING_COLS,
           f"{work}/ratings")
    return replay(spark, rows, since, f"{work}/ratings", f"{work}/snapshots")


def run_replace_by_keys(spark: SparkSession, data_dir: str, since: str = "20250701") -> DataFrame:
    """Target from batches before ``since``; the later rows replace every user they name."""
    rows = read_table(spark, data_dir, "rating_rows")
    target = load_rows(rows.where(F.col("run_date") < since), RATING_KEY, RATING_COLS)
    batch = dedupe_last_wins(drop_null_keys(rows.where(F.col("run_date") >= since), RATING_KEY),
                             RATING_KEY, LOAD_ORDER).select(*RATING_COLS)
    return replace_by_keys(target, batch, ["userid"])


def run_snapshot_table(spark: SparkSession, data_dir: str, date: str = "20260105") -> DataFrame:
    work = session.scratch_dir(spark, "snapshot_table")
    table = load_rows(read_table(spark, data_dir, "rating_rows"), RATING_KEY, RATING_COLS)
    path = snapshot_table(table, f"{work}/snapshots", date, "ratings")
    return spark.read.parquet(path)


def run_check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_not_null(read_table(spark, data_dir, "order_headers"), "order_headers")


UNIQUE_TESTS = [
    ("rating_rows", ["userid", "movieid"]),
    ("tag_rows", ["userid", "movieid", "tagged_at"]),
    ("weather_payloads", ["request_id"]),
    ("landing_files", ["path"]),
    ("order_details", ["salesorderdetailid"]),
]


def run_check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_tests([check_unique(read_table(spark, data_dir, t), t, cols)
                      for t, cols in UNIQUE_TESTS])
