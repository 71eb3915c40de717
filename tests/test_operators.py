"""Edge cases of the merge, key, report and landing operators on rows the tests build."""

import datetime as dt
import json

from pyspark.sql import functions as F

from stockroom.functions.dates import safe_date
from stockroom.functions.keys import sequence_key, surrogate_key
from stockroom.operators import landing
from stockroom.operators.merge import dedupe_last_wins, drop_null_keys, replace_by_keys, upsert
from stockroom.operators.quality import check_unique, compare_relations
from stockroom.plans import marts, reports
from tests.helpers import rows_of


def test_drop_null_keys_keeps_whitespace(spark):
    df = spark.createDataFrame([(None, "a"), ("", "b"), (" ", "c"), ("1", "d")], "k string, v string")
    assert rows_of(drop_null_keys(df, ["k"])) == [(" ", "c"), ("1", "d")]


def test_dedupe_last_wins_compares_text(spark):
    df = spark.createDataFrame([("1", "x", "a", 1), ("1", "y", "a", 2), ("1", "z", "b", 1),
                                ("01", "w", "b", 2)], "k string, v string, f string, r int")
    assert rows_of(dedupe_last_wins(df, ["k"], ["f", "r"]).select("k", "v")) == [("01", "w"), ("1", "z")]


def test_upsert_replaces_whole_rows(spark):
    target = spark.createDataFrame([("1", "x"), ("2", "y")], "k string, v string")
    batch = spark.createDataFrame([("1", None, 1), ("3", "z", 1)], "k string, v string, o int")
    out = upsert(target, batch, ["k"], ["o"])
    assert rows_of(out) == [("1", None), ("2", "y"), ("3", "z")]
    again = upsert(out, batch, ["k"], ["o"])
    assert rows_of(again) == rows_of(out)


def test_upsert_adds_new_columns(spark):
    target = spark.createDataFrame([("1", "x")], "k string, v string")
    batch = spark.createDataFrame([("2", "y", "web", 1)], "k string, v string, channel string, o int")
    assert upsert(target, batch, ["k"], ["o"]).columns == ["k", "v", "channel"]
    assert upsert(target, batch, ["k"], ["o"], auto_add_columns=False).columns == ["k", "v"]


def test_replace_by_keys(spark):
    target = spark.createDataFrame([("u1", "m1", "1"), ("u1", "m2", "2"), ("u2", "m1", "3")],
                                   "u string, m string, r string")
    batch = spark.createDataFrame([("u1", "m3", "9")], "u string, m string, r string")
    assert rows_of(replace_by_keys(target, batch, ["u"])) == [("u1", "m3", "9"), ("u2", "m1", "3")]


def test_surrogate_key_hashes_text_with_null_marker(spark):
    import hashlib
    df = spark.createDataFrame([(1, None), (10, dt.date(2024, 2, 29))], "a bigint, d date")
    got = [r[0] for r in df.orderBy("a").select(surrogate_key("a", "d")).collect()]
    want = [hashlib.md5(b"1-_dbt_utils_surrogate_key_null_").hexdigest(),
            hashlib.md5(b"10-2024-02-29").hexdigest()]
    assert got == want


def test_sequence_key_is_gap_free(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("c"))
    out = sequence_key(df, ["c"], "seq", partitions=7)
    assert [(r.c, r.seq) for r in out.orderBy("c").collect()] == [(i, i + 1) for i in range(1000)]


def test_full_name_and_status_labels(spark):
    shoppers = spark.createDataFrame([(1, 5, None, "Ann", None, "Lee", None),
                                      (2, None, 7, "X", "Y", "Z", "Shop")],
                                     "customerid bigint, personid bigint, storeid bigint, firstname string,"
                                     " middlename string, lastname string, storename string")
    got = {r.customerid: (r.fullname, r.storename) for r in marts.dim_customer(shoppers).collect()}
    assert got == {1: ("Ann  Lee", None), 2: (None, "Shop")}
    heads = spark.createDataFrame([(7,), (None,), (5,)], "status smallint")
    names = {r.order_status: r.order_status_name for r in marts.dim_order_status(heads).collect()}
    assert names == {7: "no_status", None: "no_status", 5: "shipped"}


def test_moving_average_uses_rows(spark):
    df = spark.createDataFrame([("c", 2001, 10.0), ("c", 2002, 20.0), ("c", 2005, 30.0),
                                ("c", 2006, 40.0)], "g string, y int, v double")
    got = [r.moving_avg for r in reports.moving_average(df, "g", "y", "v").orderBy("y").collect()]
    assert got == [10.0, 15.0, 20.0, 30.0]


def test_top_products_report_unfilled_rank(spark):
    obt = spark.createDataFrame([(dt.date(2024, 1, 3), 1, 30), (dt.date(2024, 1, 9), 2, 10)],
                                "date_day date, productid bigint, revenue int") \
        .withColumn("revenue", F.col("revenue").cast("decimal(25,4)"))
    r = reports.top_products_report(obt, "month", 3).first()
    assert (r.top_1_product_id, r.top_1_sales_pct, r.top_2_sales_pct, r.top_3_product_id) == (1, 0.75, 0.25, None)


def test_safe_date(spark):
    df = spark.createDataFrame([("2025-09", "1"), ("2025-09", "31"), ("2025-02", "30"),
                                ("2024-02", "29"), ("2025-01", "0")], "m string, d string")
    got = [r[0] for r in df.select(safe_date("m", "d")).collect()]
    assert got == [dt.date(2025, 9, 1), None, None, dt.date(2024, 2, 29), None]


def test_check_unique_and_compare(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), (None,), ("b",)], "k string")
    assert check_unique(df, "t", ["k"]).first().failures == 1
    a = spark.createDataFrame([("1", None), ("2", "x")], "k string, v string")
    b = spark.createDataFrame([("1", None), ("3", "y")], "k string, v string")
    got = {(r.in_a, r.in_b): (r["count"], r.percent_of_total)
           for r in compare_relations(a, b).collect()}
    assert got == {(True, True): (1, 33.33), (True, False): (1, 33.33), (False, True): (1, 33.33)}


def files_frame(spark, entries):
    rows = [(p, len(c), dt.datetime(2025, 1, 1), bytearray(c)) for p, c in entries]
    return spark.createDataFrame(rows, "path string, size bigint, modified_at timestamp_ntz, content binary")


def test_validation_problems(spark):
    b = "landing/namespace=n/table=t/run_date=20250101/batch_id="
    files = files_frame(spark, [(b + "A/manifest.json", b"{}"), (b + "A/parts/readme.txt", b"x"),
                                (b + "B/other.txt", b"x"),
                                (b + "C/manifest.json", json.dumps({"namespace": "n", "table": "t",
                                 "run_date": "1", "batch_id": "C", "files": None}).encode()),
                                (b + "C/parts/x.csv", b"k\n1\n")])
    got = sorted((r.batch_id, r.problem) for r in landing.validate_batches(files).collect())
    assert got == sorted([("A", f"missing key: {k}") for k in
                          ["namespace", "table", "run_date", "batch_id", "files"]]
                         + [("A", "no csv"), ("B", "missing manifest")])


def test_retention_plan(spark):
    entries = []
    for d in ["20250801", "20250802", "20250803", "20250804", "20250805"]:
        entries.append((f"landing/namespace=n/table=t/run_date={d}/batch_id={d}T000000Z_00000000/parts/p.csv", b"k\n"))
    entries.append(("landing/namespace=n/table=t/run_date=20251735/batch_id=x/parts/p.csv", b"k\n"))
    plan = landing.landing_retention(files_frame(spark, entries), dt.datetime(2025, 11, 15, 6, 0))
    got = {r.run_date: (r.protected, r.compress, r.delete) for r in plan.collect()}
    # The unparseable run date still ranks (it sorts last as text), so it takes one of the
    # three protected places and is never marked.
    assert got == {"20250801": (False, True, True), "20250802": (False, True, True),
                   "20250803": (False, True, True), "20250804": (True, True, False),
                   "20250805": (True, True, False), "20251735": (True, False, False)}


def test_materialize_and_scan(spark, tmp_path):
    from stockroom.operators.store import materialize, snapshot_table
    from stockroom.sources.tables import scan
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string")
    stored = materialize(df, str(tmp_path / "wh"), "demo_model", "table", " marts ")
    assert rows_of(stored) == [(1, "a"), (2, "b")]
    assert rows_of(scan(spark, "SELECT id FROM marts_demo_model WHERE v = 'b'")) == [(2,)]
    materialize(df.where("id = 1"), str(tmp_path / "wh"), "demo_view", "view")
    assert rows_of(scan(spark, "demo_view")) == [(1, "a")]
    path = snapshot_table(df, str(tmp_path / "snap"), "20260105", "demo")
    snapshot_table(df.where("id = 2"), str(tmp_path / "snap"), "20260105", "demo")
    assert rows_of(scan(spark, path)) == [(2, "b")]
