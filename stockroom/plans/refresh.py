"""Refreshing the stored star schema and wide table from a newer sales export.

Dimensions are small beside the fact, so they are computed anew and merged. The fact takes only lines
whose order or line changed since the last refresh. The wide table takes those, and the lines that refer
to a dimension row which is new or changed. Rows are shuffled with their ids, before keys are hashed
and most attributes are added, and both tables keep the lines of an order together.
"""

from __future__ import annotations

import datetime as dt
import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom import session
from stockroom.operators.merge import dedupe_last_wins
from stockroom.operators.quality import run_tests
from stockroom.operators.store import KeyedTable, Merged
from stockroom.plans.marts import (STAR, WAREHOUSE_TESTS, fact_columns, line_attributes, model_tests, order_attributes,
                                   star_dimensions, wide_columns)
from stockroom.sources.tables import sales_tables

FACT_KEY = "sales_key"
ORDER = "salesorderid"
ORDER_COLUMNS = ["customerid", "creditcardid", "shiptoaddressid", "status", "orderdate"]
LINE = [ORDER, "salesorderdetailid"]
LINE_COLUMNS = ["productid", "unitprice", "orderqty"]
CHANGED = "changed"


def since(column: str, kind: str, at: dt.datetime) -> Column:
    """Whether a time, with or without a zone, is at or after a moment in UTC; unknown times count as later."""
    bound = F.timestamp_seconds(F.lit(at.timestamp())) if kind == "timestamp" else F.lit(at.replace(tzinfo=None)).cast(kind)
    return F.coalesce(F.col(column) >= bound, F.lit(True))


def newest(rows: DataFrame, ids: list[str], changed: str, columns: list[str]) -> DataFrame:
    """One row for each id: the last changed, an unknown time counting as later. Among equals the columns decide, so
    that the fact and the wide table take the same row."""
    return dedupe_last_wins(rows, ids, [F.col(changed).isNull(), changed, *columns])


def refresh_warehouse(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Bring all eight models below ``root`` up to date with ``tables``, the whole export so far.

    Returns the rows inserted, changed and unchanged in each model. The declared column tests run
    on the result and are written to ``root/column_tests``; then the newest change seen is noted, from
    which the next refresh reads on. A refresh that stopped can simply be run again.
    """
    root = root.rstrip("/")
    work, noted = session.scratch_dir(spark, "refresh"), session.read_text_file(spark, f"{root}/mark.json")
    headers, lines = tables["order_headers"], tables["order_details"]
    merged: dict[str, Merged] = {}

    def merge(name: str, key: str, rows: DataFrame) -> None:
        merged[name] = KeyedTable(spark, f"{root}/{name}", [key]).upsert(rows, [F.lit(0)], changes=f"{work}/{name}")

    def stored(name: str, key: str) -> DataFrame:
        return KeyedTable(spark, f"{root}/{name}", [key]).read()

    orders = headers.select(ORDER, *ORDER_COLUMNS, F.col("modifieddate").alias("order_changed"))
    order_lines = lines.select(*LINE, *LINE_COLUMNS, F.col("modifieddate").alias("line_changed"))
    due = F.lit(True)
    if noted:
        mark = dt.datetime.fromisoformat(json.loads(noted)["mark"]).replace(tzinfo=dt.timezone.utc)
        due = (since("order_changed", dict(orders.dtypes)["order_changed"], mark)
               | since("line_changed", dict(order_lines.dtypes)["line_changed"], mark))

    def sales(orders: DataFrame) -> DataFrame:
        """Order lines with the columns of their order, dealt out by order; one row for each line."""
        return newest(table.deal(order_lines, ORDER), LINE, "line_changed", LINE_COLUMNS).join(
            newest(table.deal(orders, ORDER), [ORDER], "order_changed", ORDER_COLUMNS), ORDER)

    table = KeyedTable(spark, f"{root}/fct_sales", [FACT_KEY], near=ORDER)
    dims = star_dimensions(tables)
    with ThreadPoolExecutor(max_workers=4) as pool:
        jobs = [pool.submit(merge, f"dim_{name}", STAR[name][1], rows) for name, rows in dims.items()]
        facts = sales(orders).where(due).select(*fact_columns())
        merged["fct_sales"] = table.upsert_dealt(facts, ORDER)
        for job in jobs:
            job.result()

    fact = stored("fct_sales", FACT_KEY)
    dims = {name: stored(f"dim_{name}", STAR[name][1]) for name in dims}
    marked = dict(dims)
    for name in dims:
        if noted and merged[f"dim_{name}"].folders:
            changed = spark.read.parquet(f"{work}/dim_{name}").withColumn(CHANGED, F.lit(True))
            marked[name] = dims[name].join(changed, STAR[name][1], "left")
            due |= F.col(f"`{name}.{CHANGED}`").isNotNull()
    wide = line_attributes(sales(order_attributes(orders, marked)), marked).where(due)
    merged["obt_sales"] = KeyedTable(spark, f"{root}/obt_sales", [FACT_KEY], near=ORDER).upsert_dealt(
        wide.select(*wide_columns(dims)), ORDER)

    models = {f"dim_{name}": rows for name, rows in dims.items()} | {
        "fct_sales": fact, "obt_sales": stored("obt_sales", FACT_KEY)}
    run_tests([test for name in WAREHOUSE_TESTS for test in model_tests(name, models[name])]).write.mode(
        "overwrite").parquet(f"{root}/column_tests")
    times = [t.agg(F.max(F.col("modifieddate").cast("timestamp_ntz"))).first()[0] for t in (headers, lines)]
    if any(times):
        session.write_text_file(spark, f"{root}/mark.json", json.dumps({"mark": max(filter(None, times)).isoformat()}))
    counts = [(name, m.inserted, m.changed, models[name].count() - m.inserted - m.changed) for name, m in merged.items()]
    return spark.createDataFrame(counts, "model string, inserted bigint, changed bigint, unchanged bigint")


def run_refresh_warehouse(spark: SparkSession, data_dir: str,
                          cut: dt.datetime = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Store the models from rows changed before ``cut``, then refresh them with all others."""
    tables, root = sales_tables(spark, data_dir), session.scratch_dir(spark, "warehouse")
    first = {name: t.where(~since("modifieddate", dict(t.dtypes)["modifieddate"], cut)) for name, t in tables.items()}
    refresh_warehouse(spark, first, root)
    return refresh_warehouse(spark, tables, root)
