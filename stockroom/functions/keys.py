"""Surrogate keys for the star schema and gap-free sequence keys.

A hashed key lets facts and dimensions agree on a key without a lookup join: each side
hashes the same natural key and gets the same text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom import session

# Text that stands for a NULL key part before hashing, so (NULL, 1) and ('', 1) differ.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"

# monotonically_increasing_id holds the partition above this many bits of the place in it.
PARTITION_SHIFT = 33


def surrogate_key(*cols: str | Column) -> Column:
    """Lower-case hex MD5 of the parts' text joined by '-', NULL parts as a fixed marker.

    Integers hash as plain digits and dates as yyyy-MM-dd. Callers must cast both sides of
    a key to the same type first (never hash doubles, whose text differs between engines).
    """
    parts = [F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"),
                        F.lit(NULL_KEY_PART)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def natural_key(*cols: str | Column) -> Column:
    """Concatenated natural key: the parts as text joined by '-' (NULL if any part is)."""
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    out = parts[0].cast("string")
    for p in parts[1:]:
        out = F.concat(out, F.lit("-"), p.cast("string"))
    return out


def sequence_key(df: DataFrame, order_cols: list[str], name: str = "seq",
                 start: int | Column = 1, partitions: int | None = None) -> DataFrame:
    """Number rows 1..n (plus ``start`` - 1) in ``order_cols`` order without a global window.

    The rows are range-partitioned on the order, sorted and written once to the shared
    folder, each with its partition and its place there. Sums over the partitions, one small
    row each, then give the offsets. Both steps read the same written rows, so the numbers
    have no gaps or repeats however the range bounds were sampled.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    folder = session.scratch_dir(spark, "sequence")
    (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
     .withColumn("_seq_at", F.monotonically_increasing_id()).write.parquet(folder))
    placed = (spark.read.parquet(folder)
              .withColumn("_seq_pid", F.shiftright("_seq_at", PARTITION_SHIFT)))
    counts = placed.groupBy("_seq_pid").agg(F.count(F.lit(1)).alias("_seq_n"))
    before = Window.orderBy("_seq_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_seq_pid", F.coalesce(F.sum("_seq_n").over(before), F.lit(0)).alias("_seq_off"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    place = F.col("_seq_at") - F.shiftleft("_seq_pid", PARTITION_SHIFT)
    return (placed.join(F.broadcast(offsets), "_seq_pid")
            .withColumn(name, (start_col + F.col("_seq_off") + place).cast("bigint"))
            .drop("_seq_pid", "_seq_at", "_seq_off"))
