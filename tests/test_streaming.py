"""Streams: a stop and restart loses and repeats nothing; a retried micro-batch rewrites
the same result."""

import datetime as dt

from stockroom.streaming import ratings, weather
from tests.helpers import rows_of

ROWS = "batch_id string, run_date string, source_file string, source_row bigint, userid string, " \
       "movieid string, rating string, rated_at string, channel string"


def rating_rows(spark, rows):
    return spark.createDataFrame(rows, ROWS)


def test_ratings_stream_restart(spark, tmp_path):
    src, table, ckpt = str(tmp_path / "src"), str(tmp_path / "t"), str(tmp_path / "c")
    # Made-up landed rows: a repeated key, an empty key, then a back-dated batch.
    first = [("B1", "20250101", "r1.csv", 1, "1", "10", "4.0", "1", None),
             ("B1", "20250101", "r1.csv", 2, "1", "10", "5.0", "2", None),
             ("B1", "20250101", "r1.csv", 3, "", "11", "1.0", "3", None)]
    # A back-dated batch that lands later still wins: arrival order decides.
    later = [("B2", "20240101", "r1.csv", 1, "1", "10", "NA", "9", "web"),
             ("B2", "20240101", "r1.csv", 2, "2", "10", "3.0", "9", "app")]
    rating_rows(spark, first).write.parquet(f"{src}/p1")
    ratings.start(spark, f"{src}/*", table, ckpt).awaitTermination()
    assert rows_of(ratings.read_table(spark, table)) == [("1", "10", "5.0", "2", None)]
    rating_rows(spark, later).write.parquet(f"{src}/p2")
    ratings.start(spark, f"{src}/*", table, ckpt).awaitTermination()
    ratings.start(spark, f"{src}/*", table, ckpt).awaitTermination()
    assert rows_of(ratings.read_table(spark, table)) == [("1", "10", "NA", "9", "web"),
                                                         ("2", "10", "3.0", "9", "app")]


def test_ratings_micro_batch_retry_is_idempotent(spark, tmp_path):
    table = str(tmp_path / "t")
    df = rating_rows(spark, [("B1", "1", "f", 1, "1", "1", "1", "1", None)])
    ratings.merge_micro_batch(spark, table, df)
    ratings.merge_micro_batch(spark, table, rating_rows(spark, [("B2", "1", "f", 1, "1", "1", "2", "2", None)]))
    ratings.merge_micro_batch(spark, table, rating_rows(spark, [("B2", "1", "f", 1, "1", "1", "2", "2", None)]))
    assert rows_of(ratings.read_table(spark, table)) == [("1", "1", "2", "2", None)]


def test_weather_stream_drops_repeats_across_restarts(spark, tmp_path):
    src, table, quar, ckpt = (str(tmp_path / n) for n in ("src", "t", "q", "c"))
    t = dt.datetime(2025, 1, 1)
    # Made-up payloads in the API's shape: a success, an error object.
    ok = '{"location": {"name": "A", "localtime": "2025-01-01 10:00", "utc_offset": "1.0"}, "current": {"temperature": 1}}'
    bad = '{"success": false, "error": {"code": 1}}'
    schema = "request_id string, received_at timestamp_ntz, payload string"
    spark.createDataFrame([("r1", t, ok), ("r2", t, bad)], schema).write.parquet(f"{src}/p1")
    weather.start(spark, f"{src}/*", table, quar, ckpt).awaitTermination()
    spark.createDataFrame([("r1", t, ok), ("r3", t, ok)], schema).write.parquet(f"{src}/p2")
    weather.start(spark, f"{src}/*", table, quar, ckpt).awaitTermination()
    assert sorted(r.request_id for r in weather.read_table(spark, table).collect()) == ["r1", "r3"]
    assert [r.request_id for r in spark.read.parquet(quar).collect()] == ["r2"]


def test_drop_folder_stream_loads_in_name_order(spark, tmp_path):
    from stockroom.plans.landed import TableSpec
    from stockroom.streaming import drop_folder
    drop = tmp_path / "drop"
    drop.mkdir()
    (drop / "b.csv").write_bytes(b"k,v\n1,late\n2,x,,\n3,y,z\n")
    spec = TableSpec("n", "t", ("k",))
    table, ckpt = str(tmp_path / "t"), str(tmp_path / "c")
    drop_folder.start(spark, str(drop), spec, table, ckpt).awaitTermination()
    # A file named earlier that arrives later does not override later-named files.
    (drop / "a.csv").write_bytes(b"v,k\nearly,1\nfirst,4\n")
    drop_folder.start(spark, str(drop), spec, table, ckpt).awaitTermination()
    got = rows_of(drop_folder.read_table(spark, table, spec).select("k", "v"))
    assert got == [("1", "late"), ("2", "x"), ("4", "first")]


def test_drop_folder_stream_merges_many_files_at_once(spark, tmp_path):
    from stockroom.plans.landed import TableSpec
    from stockroom.streaming import drop_folder
    drop = tmp_path / "drop"
    drop.mkdir()
    for i in range(6):
        (drop / f"{i}.csv").write_text(f"k,v\n{i},own\nall,{i}\n")
    spec, table = TableSpec("n", "t", ("k",)), tmp_path / "t"
    drop_folder.start(spark, str(drop), spec, str(table), str(tmp_path / "c")).awaitTermination()
    assert len(list((table / "_rejected").glob("batch=*"))) == 1
    got = rows_of(drop_folder.read_table(spark, str(table), spec).select("k", "v"))
    assert got == [*((str(i), "own") for i in range(6)), ("all", "5")]


def test_ratings_are_sorted_only_after_the_shuffle(spark):
    from stockroom.operators.merge import dedupe_last_wins
    rows = rating_rows(spark, [("B1", "1", "f", 1, "1", "1", "1", "1", None)])
    latest = dedupe_last_wins(ratings.arrivals(rows), ratings.KEY, ratings.ARRIVAL)
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert plan.count(" Sort [") == 1 and plan.index(" Sort [") < plan.index("Exchange hashpartitioning")
