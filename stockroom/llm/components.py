"""Connected components by alternating large-star and small-star steps.

Every step is one aggregation and one join of narrow rows, so a node with very many links is no
burden on a single task, and no link ever reaches Spark's driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.session import scratch_dir


def saved(frame: DataFrame, name: str) -> DataFrame:
    """The frame written to the shared folder and read again, so lost executors cost no recomputation."""
    folder = scratch_dir(frame.sparkSession, name)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def star(links: DataFrame, large: bool) -> DataFrame:
    """Link neighbours to the least node around each node: larger ones in a large step, the rest in a small one."""
    turned = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    near = links.union(turned) if large else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    moved = near.join(least, "a").where("b > a" if large else "b <> root").select(F.col("b").alias("a"), "root")
    if not large:
        moved = moved.union(least.select("a", "root"))
    return moved.where("a <> root").select("a", F.col("root").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The least node that each linked node can reach, as (node, component).

    ``links`` has two columns of nodes. Self-links and repeated links do no harm; nodes without a
    link to another node are left out, as are links with a null end.
    """
    first, second = links.columns
    links = saved(links.select(F.col(first).alias("a"), F.col(second).alias("b")).where("a <> b").distinct(), "links")
    state = None
    while True:
        links = saved(star(star(links, True), False), "stars")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        state = now
