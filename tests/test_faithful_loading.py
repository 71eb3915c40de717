"""Nothing is lost or numbered twice, whatever the size or the spelling of the input."""

import csv
import io

import pytest
from pyspark.sql import functions as F

from stockroom.functions.keys import sequence_key
from stockroom.operators.merge import replace_by_keys, upsert


def test_sequence_numbers_have_no_gaps_beyond_the_range_sample(spark):
    rows = spark.range(1_500_000).select(F.xxhash64("id").alias("k"), F.col("id").cast("string").alias("extra"))
    numbered = sequence_key(rows, ["k"], "n")
    found = numbered.agg(F.count("n"), F.countDistinct("n"), F.min("n"), F.max("n")).first()
    assert tuple(found) == (1_500_000, 1_500_000, 1, 1_500_000)


def test_columns_differing_in_case_keep_their_values(spark):
    old = spark.createDataFrame([("1", "5"), ("2", "5")], "k string, Rating string")
    new = spark.createDataFrame([("1", "4", 1)], "K string, rating string, at int").withColumnRenamed("K", "k")
    rows = upsert(old, new, ["k"], ["at"]).orderBy("k").collect()
    assert [tuple(r) for r in rows] == [("1", "4"), ("2", "5")]


def test_replacing_columns_that_differ_in_case_keeps_their_values(spark):
    old = spark.createDataFrame([("1", "5"), ("2", "5")], "k string, Rating string")
    new = spark.createDataFrame([("1", "4")], "K string, rating string")
    assert sorted(map(tuple, replace_by_keys(old, new, ["k"]).collect())) == [("1", "4"), ("2", "5")]
