"""Keyed tables: merges touch only what changes, and a stopped one leaves the old rows."""

import pathlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockroom.operators.store import PART, KeyedTable


def files(root):
    return {p: p.stat().st_mtime_ns for p in pathlib.Path(root).glob(f"{PART}=*/*.parquet")}


def rows_of(table):
    return sorted((tuple(r) for r in table.read().collect()), key=repr)


def test_merges_equal_a_dictionary(spark, tmp_path):
    rng = np.random.default_rng(2)
    table, want = str(tmp_path / "t"), {}
    for batch in range(4):
        rows = [(str(rng.integers(0, 40)), rng.choice(["a", "b", None]), int(i)) for i in range(30)]
        for key, value, _ in rows:
            want[key] = (key, value)
        frame = spark.createDataFrame(rows, "k string, v string, at int").repartition(3)
        KeyedTable(spark, table, ["k"], parts=7).upsert(frame, ["at"])
        assert rows_of(KeyedTable(spark, table, ["k"])) == sorted(want.values(), key=repr)


def test_a_small_batch_leaves_other_folders_alone(spark, tmp_path):
    rows = spark.range(1000).select(F.col("id").cast("string").alias("k"), F.lit("old").alias("v"), F.lit(0).alias("at"))
    table = KeyedTable(spark, str(tmp_path), ["k"], parts=16)
    assert table.upsert(rows, ["at"]) == (16, 1000, 0)
    before = files(tmp_path)
    assert table.upsert(rows.limit(50), ["at"]) == (0, 0, 0) and files(tmp_path) == before
    assert table.upsert(spark.createDataFrame([("7", "new", 1), ("8", "old", 1)], "k string, V string, at int"), ["at"]) == (1, 0, 1)
    after = files(tmp_path)
    assert len({p.parent for p in before.keys() ^ after.keys()}) == 1
    assert table.read().where("v = 'new'").count() == 1 and table.read().count() == 1000
    assert table.upsert(spark.createDataFrame([("9", "old", "x", 1)], "k string, v string, w string, at int"), ["at"]) == (1, 0, 1)
    assert table.read().columns == ["k", "v", "w"] and table.read().where("w is null").count() == 999


def test_a_stopped_merge_leaves_the_old_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"], parts=4)
    table.upsert(spark.range(50).selectExpr("cast(id as string) k", "'old' v", "0 at"), ["at"])
    failing = spark.range(50).selectExpr("cast(id as string) k", "if(id = 49, raise_error('stopped'), 'new') v", "0 at")
    with pytest.raises(Exception, match="stopped"):
        table.upsert(failing, ["at"])
    assert {r.v for r in KeyedTable(spark, str(tmp_path), ["k"]).read().collect()} == {"old"}


def test_newest_rows_win_whatever_the_order_of_arrival(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"])
    for value, at in (("b", 2), ("a", 1), ("c", 3), ("c", 3)):
        written = table.upsert(spark.createDataFrame([("x", value, at)], "k string, v string, at int"), ["at"], newest=True)
    assert written.folders == 0 and rows_of(table) == [("x", "c", 3)]


def test_all_rows_of_a_key_are_replaced_together(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["user"])
    for rows in ([("a", 1), ("a", 2), ("b", 3)], [("a", 9), ("c", 4), ("c", 5)]):
        table.replace(spark.createDataFrame(rows, "user string, item int"))
    assert rows_of(table) == [("a", 9), ("b", 3), ("c", 4), ("c", 5)]


@pytest.mark.parametrize("near", ["o", None])
def test_dealt_merges_equal_a_dictionary(spark, tmp_path, near):
    rng = np.random.default_rng(3)
    want = {}
    for batch in range(4):
        table = KeyedTable(spark, str(tmp_path), ["k"], parts=7, near=near)
        rows = {f"{o}-{i}": (f"{o}-{i}", int(o), rng.choice(["a", "b", None])) for o in rng.integers(0, 30, 12) for i in range(3)}
        done = (len(rows.keys() - want.keys()), sum(k in want and want[k] != row for k, row in rows.items()))
        want |= rows
        frame = table.deal(spark.createDataFrame(list(rows.values()), "k string, o bigint, v string"), "o")
        assert table.upsert_dealt(frame, "o")[1:] == done
        assert rows_of(KeyedTable(spark, str(tmp_path), ["k"])) == sorted(want.values(), key=repr)


def test_dealt_rows_of_a_task_belong_to_one_folder(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"], parts=7, near="o")
    rows = spark.range(5000).selectExpr("cast(id as string) k", "id div 3 o")
    table.upsert_dealt(table.deal(rows, "o"), "o")
    assert len(files(tmp_path)) == table.deal(rows, "o").rdd.getNumPartitions()
