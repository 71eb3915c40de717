"""Plan checks: filters reach the scan, merges cut hot keys before the shuffle, and a key
holding a third of the rows still merges correctly."""

from pyspark.sql import functions as F

from stockroom.operators import landing
from stockroom.operators.merge import upsert
from stockroom.plans import ingest, reports
from stockroom.sources.tables import read_table


def formatted(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_key_filters_reach_the_scan_and_hot_keys_shrink_map_side(spark, sf01):
    df = ingest.load_rows(read_table(spark, sf01, "rating_rows"), ingest.RATING_KEY,
                          ingest.RATING_COLS)
    text = formatted(df)
    assert "PushedFilters: [IsNotNull(userid), Not(EqualTo(userid,))" in text
    assert text.count("WindowGroupLimit") >= 2 and "Partial" in text


def test_year_reaches_the_order_scan(spark, sf01):
    text = formatted(reports.run_revenue_breakdown(spark, sf01))
    assert "GreaterThanOrEqual(orderdate,2024-01-01T00:00)" in text


def test_catalog_does_not_read_contents(spark, sf01):
    text = formatted(landing.batch_catalog(read_table(spark, sf01, "landing_files")))
    assert "ReadSchema: struct<path:string,size:bigint>" in text


def test_hot_key_merge(spark):
    # One key holds a third of the rows; the last one in load order must win.
    n = 30000
    rows = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("k"),
        F.col("id").cast("string").alias("v"), F.col("id").alias("o"))
    out = upsert(None, rows, ["k"], ["o"])
    got = {r.k: r.v for r in out.collect()}
    assert len(got) == 1 + (n - n // 3)
    assert got["hot"] == str(max(i for i in range(n) if i % 3 == 0))


def test_results_do_not_depend_on_partition_count(spark, sf01):
    from tests.helpers import rows_of
    jobs = [lambda: ingest.load_rows(read_table(spark, sf01, "rating_rows"), ingest.RATING_KEY,
                                     ingest.RATING_COLS),
            lambda: reports.run_top_products_report(spark, sf01),
            lambda: reports.run_sequence_key(spark, sf01)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = [rows_of(j()) for j in jobs]
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = [rows_of(j()) for j in jobs]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_batch_at_a_time_equals_one_load_and_reloading_changes_nothing(spark, odd):
    from tests.helpers import rows_of
    rows = read_table(spark, odd, "rating_rows")
    full = ingest.load_rows(rows, ingest.RATING_KEY, ingest.RATING_COLS)
    batches = sorted((r.run_date, r.batch_id) for r in rows.select("run_date", "batch_id").distinct().collect())
    table = None
    for run_date, batch_id in batches:
        part = rows.where((F.col("run_date") == run_date) & (F.col("batch_id") == batch_id))
        table = ingest.load_rows(part, ingest.RATING_KEY, ingest.RATING_COLS, table)
    assert rows_of(table) == rows_of(full)
    again = ingest.load_rows(rows, ingest.RATING_KEY, ingest.RATING_COLS, full)
    assert rows_of(again) == rows_of(full)
