"""Refreshing the warehouse gives what building it anew gives, and counts what changed."""

import datetime as dt

from pyspark.sql import functions as F

from stockroom.operators.store import PART, KeyedTable
from stockroom.plans import marts, refresh
from stockroom.sources.tables import sales_tables
from tests.helpers import norm, rows_of

CUT = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def models_of(tables):
    """Every model built from scratch, by its key."""
    dims = marts.star_dimensions(tables)
    fact = marts.fct_sales(tables["order_headers"], tables["order_details"])
    models = {f"dim_{name}": (marts.STAR[name][1], rows) for name, rows in dims.items()}
    models |= {"fct_sales": ("sales_key", fact), "obt_sales": ("sales_key", marts.obt_sales(fact, dims))}
    return {name: {r[key]: {c: norm(v) for c, v in r.asDict().items()} for r in rows.collect()}
            for name, (key, rows) in models.items()}


def test_refresh_equals_building_anew(spark, sf01, tmp_path):
    tables = sales_tables(spark, sf01)
    first = {n: t.where(~refresh.since("modifieddate", dict(t.dtypes)["modifieddate"], CUT)) for n, t in tables.items()}
    before, after = models_of(first), models_of(tables)
    refresh.refresh_warehouse(spark, first, str(tmp_path))
    found = {r.model: tuple(r)[1:] for r in refresh.refresh_warehouse(spark, tables, str(tmp_path)).collect()}
    assert found == {name: (len(rows.keys() - before[name].keys()),
                            sum(rows[k] != old for k, old in before[name].items()),
                            sum(rows[k] == old for k, old in before[name].items())) for name, rows in after.items()}
    assert found["obt_sales"][1] > 0  # late customers and addresses reached stored lines
    stored = KeyedTable(spark, str(tmp_path / "obt_sales"), ["sales_key"]).read()
    assert {r["sales_key"]: {c: norm(v) for c, v in r.asDict().items()} for r in stored.collect()} == after["obt_sales"]
    again = refresh.refresh_warehouse(spark, tables, str(tmp_path)).collect()
    assert all((r.inserted, r.changed) == (0, 0) for r in again)
    assert spark.read.parquet(str(tmp_path / "column_tests")).count() == 43


def test_lines_of_an_order_are_stored_together(spark, sf01, tmp_path):
    tables = sales_tables(spark, sf01)
    refresh.refresh_warehouse(spark, tables, str(tmp_path))
    for name in ("fct_sales", "obt_sales"):
        folders = spark.read.parquet(str(tmp_path / name)).groupBy("salesorderid").agg(F.count_distinct(PART).alias("n"))
        assert folders.where("n > 1").count() == 0 and folders.count() > 1000
    wide = marts.obt_sales(marts.fct_sales(tables["order_headers"], tables["order_details"]), marts.star_dimensions(tables))
    assert KeyedTable(spark, str(tmp_path / "obt_sales"), ["sales_key"]).read().dtypes == wide.dtypes


def test_the_last_changed_row_of_an_order_counts(spark, sf01, tmp_path):
    tables = sales_tables(spark, sf01)
    order = tables["order_headers"].join(tables["order_details"], "salesorderid", "left_semi").where("status is not null").limit(1)
    later = order.withColumns({"status": F.lit(None).cast("smallint"), "modifieddate": F.lit("2031-01-01").cast("timestamp_ntz")})
    lines = tables["order_details"].join(order, "salesorderid", "left_semi").count()
    refresh.refresh_warehouse(spark, tables, str(tmp_path))
    both = tables | {"order_headers": tables["order_headers"].unionByName(later)}
    found = {r.model: (r.inserted, r.changed) for r in refresh.refresh_warehouse(spark, both, str(tmp_path)).collect()}
    assert found["fct_sales"] == found["obt_sales"] == (0, lines)


def test_late_orders_with_the_newest_change_time_are_loaded(spark, sf01, tmp_path):
    t = sales_tables(spark, sf01)
    newest = t["order_headers"].agg(F.max("modifieddate")).first()[0]
    headers = t["order_headers"].withColumn("modifieddate", F.when(F.col("salesorderid") % 2 == 0, F.col("modifieddate"))
                                            .otherwise(F.lit(newest).cast("timestamp_ntz")))
    root, state = str(tmp_path / "f"), str(tmp_path / "mark.json")
    late = F.col("salesorderid") % 4 == 1
    marts.incremental_fact(spark, headers.where(~late), t["order_details"], root, state)
    assert marts.incremental_fact(spark, headers, t["order_details"], root, state).inserted > 0
    assert marts.incremental_fact(spark, headers, t["order_details"], root, state).folders == 0
    assert rows_of(KeyedTable(spark, root, ["sales_key"]).read()) == rows_of(marts.fct_sales(headers, t["order_details"]))
