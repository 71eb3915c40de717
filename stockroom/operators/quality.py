"""Column tests and table comparison.

Every test returns rows of (model, column_name, test, failures), so a suite is the union
of its tests and a column passes when its failures are 0.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TEST_SCHEMA = "model string, column_name string, test string, failures bigint"


def check_not_null(df: DataFrame, model: str, cols: list[str] | None = None) -> DataFrame:
    """NULL count of every listed column, all in one pass over the table."""
    cols = list(cols or df.columns)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = counts.unpivot([], cols, "column_name", "failures")
    return long.select(F.lit(model).alias("model"), "column_name",
                       F.lit("not_null").alias("test"), F.col("failures").cast("bigint"))


def check_unique(df: DataFrame, model: str, cols: list[str]) -> DataFrame:
    """Number of distinct key values that occur in more than one row. Rows with a NULL key
    part are ignored; the count is partial-aggregated before the shuffle."""
    present = df.select(*cols).where(reduce(lambda a, b: a & b,
                                            [F.col(c).isNotNull() for c in cols]))
    dup = present.groupBy(*cols).count().where(F.col("count") > 1)
    return dup.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(model).alias("model"), F.lit(",".join(cols)).alias("column_name"),
        F.lit("unique").alias("test"), F.col("failures").cast("bigint"))


def run_tests(tests: list[DataFrame]) -> DataFrame:
    """Union of test results; every test runs, whatever the others find."""
    return reduce(lambda a, b: a.unionByName(b), tests)


def compare_relations(a: DataFrame, b: DataFrame) -> DataFrame:
    """How far two tables agree over distinct whole rows (NULL equal to NULL).

    One tagged union grouped by every column, then a count per (in_a, in_b) combination
    with its percentage of all distinct rows, rounded half up to two decimals.
    """
    cols = a.columns
    tagged = (a.select(*cols, F.lit(True).alias("_a"), F.lit(False).alias("_b"))
              .unionByName(b.select(*cols, F.lit(False).alias("_a"), F.lit(True).alias("_b"))))
    rows = tagged.groupBy(*cols).agg(F.max("_a").alias("in_a"), F.max("_b").alias("in_b"))
    combos = rows.groupBy("in_a", "in_b").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy(F.lit(1)))
    pct = F.round(F.col("count").cast("decimal(38,6)") * 100 / total, 2).cast("double")
    return combos.select("in_a", "in_b", "count", pct.alias("percent_of_total"))


def group_having(df: DataFrame, keys: list[str], min_rows: int = 2) -> DataFrame:
    """Groups of ``keys`` (NULL forming its own group) with at least ``min_rows`` rows."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") >= min_rows))
