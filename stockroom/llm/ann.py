"""Approximate nearest neighbours through balanced posting lists.

A bounded sample is split by repeated two-means until every part is small, so lists stay balanced.
The parts' centroids form a small proximity graph that each task searches in memory. Every vector
joins the list of its nearest centroid, and of others nearly as near: vectors on a boundary lie in
several lists. A query reads only the lists whose distance is within a ratio of the nearest one's.
Found candidates are scored exactly with the original vectors in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.llm.components import saved

NEAREST = 20
#: Vectors that the centroids are fitted on, at most; every vector is indexed.
SAMPLE_ROWS = 20_000
#: Sampled vectors in one part at most, and lists at most, so that centroids stay small enough to broadcast.
PART_ROWS, MOST_LISTS = 100, 4096
#: A vector joins up to this many lists within this ratio of the nearest centroid's distance.
REPLICAS, REPLICA_RATIO = 4, 1.15
#: A query reads up to this many lists within this ratio.
PROBES, PROBE_RATIO = 48, 1.6
GRAPH_LINKS, BEAM = 24, 96
#: Rows of one list that meet a query in one task; longer lists are dealt to several.
BLOCK_ROWS = 4000


def balanced_centroids(vectors: np.ndarray, part_rows: int, seed: int = 0) -> np.ndarray:
    """Centres of parts of at most ``part_rows`` vectors, halved along the line between two means."""
    rng, parts, centres = np.random.default_rng(seed), [vectors], []
    while parts:
        part = parts.pop()
        if len(part) <= part_rows:
            centres.append(part.mean(axis=0))
            continue
        ends = part[rng.choice(len(part), 2, replace=False)]
        for _ in range(8):
            along = part @ (ends[1] - ends[0])
            order = np.argsort(along, kind="stable")
            halves = part[order[:len(part) // 2]], part[order[len(part) // 2:]]
            ends = np.array([half.mean(axis=0) for half in halves])
        parts.extend(halves)
    return np.array(centres)


class CentroidGraph:
    """Centroids linked to their nearest others, searched from several entry points at once."""

    def __init__(self, centres: np.ndarray):
        self.centres = centres
        self.squares = (centres**2).sum(axis=1)
        apart = self.squares[:, None] + self.squares - 2 * centres @ centres.T
        self.links = np.argsort(apart, axis=1, kind="stable")[:, :GRAPH_LINKS + 1]
        self.entries = np.unique(np.linspace(0, len(centres) - 1, min(len(centres), 16)).astype(np.int64))

    def nearest(self, vector: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroids found and their distances, nearest first."""
        seen = np.zeros(len(self.centres), bool)
        beam, far = np.zeros(0, np.int64), np.zeros(0)
        new = self.entries
        while len(new):
            seen[new] = True
            beam = np.append(beam, new)
            far = np.append(far, self.squares[new] - 2 * self.centres[new] @ vector)
            order = np.argsort(far, kind="stable")[:max(BEAM, wanted)]
            beam, far = beam[order], far[order]
            new = np.unique(self.links[beam])
            new = new[~seen[new]]
        return beam[:wanted], np.sqrt(np.maximum(far[:wanted] + vector @ vector, 0))


def usable(vectors: DataFrame, key: str, column: str) -> DataFrame:
    """Vectors as doubles, without those that have no id, are null or zero, or hold a null or non-finite part."""
    whole = F.col(column).cast("array<double>")
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return vectors.select(F.col(key).cast("long").alias("id"), whole.alias("vector")).where(
        F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more part that makes all as long as the longest.

    Among such vectors the nearest by distance is the one with the largest inner product.
    """
    missing = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
    return np.column_stack([vectors, missing])


def fit_graph(vectors: DataFrame, longest: float) -> CentroidGraph:
    """Fit the centroids on the sampled vectors with the least hashes; their number is bounded."""
    rows = vectors.orderBy(F.xxhash64("vector"), "id").limit(SAMPLE_ROWS).select("vector").collect()
    sample = lifted(np.array([r["vector"] for r in rows], float), longest)
    return CentroidGraph(balanced_centroids(sample, max(PART_ROWS, -(-len(sample) // MOST_LISTS))))


def in_lists(vectors: DataFrame, graph: Broadcast, longest: float, wanted: int, ratio: float,
             queries: bool = False) -> DataFrame:
    """Each row once for every list whose centroid is near enough."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lists, vectors = [], np.array(batch.vector.tolist(), float).reshape(len(batch), -1)
            if queries:
                vectors *= longest / np.linalg.norm(vectors, axis=1, keepdims=True)
            for vector in lifted(vectors, longest) if len(batch) else ():
                found, far = graph.value.nearest(vector, wanted)
                lists.append(found[far <= far[0] * ratio + 1e-12])
            yield batch.assign(list=lists).explode("list").astype({"list": "int32"})

    schema = vectors.schema.simpleString()[len("struct<"):-1]
    return vectors.mapInPandas(run, f"{schema}, list int")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, key: str = "vec_id", column: str = "embedding",
                       nearest: int = NEAREST, exact: bool = False) -> DataFrame:
    """The nearest rows of ``vectors`` to each query by inner product, the query's own id left out.

    Ties go to the lesser id. Equal vectors are indexed once with their least ids, as more than
    ``nearest`` + 1 of them can never be asked for. Vectors that are null, zero or hold a null or
    non-finite part take no part, nor do rows without an id. All vectors must have one length; an empty side
    gives no rows. An ``exact`` search reads every list for every query.
    """
    spark = vectors.sparkSession
    all_rows, asked = saved(usable(vectors, key, column), "vectors"), usable(queries, key, column)
    if all_rows.isEmpty():
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    longest = all_rows.agg(F.max(F.sqrt(square))).first()[0]
    graph = spark.sparkContext.broadcast(fit_graph(all_rows, longest))
    # Copies are cut to their least ids within salted groups first, so one very common vector is no burden.
    salted = all_rows.withColumn("salt", F.pmod("id", F.lit(64))).withColumn(
        "nth", F.row_number().over(Window.partitionBy("vector", "salt").orderBy("id"))).where(F.col("nth") <= nearest + 1)
    distinct = salted.groupBy("vector").agg(F.slice(F.sort_array(F.collect_list("id")), 1, nearest + 1).alias("ids"))
    lists = saved(in_lists(distinct, graph, longest, REPLICAS, REPLICA_RATIO).withColumn(
        "place", F.row_number().over(Window.partitionBy("list").orderBy(F.element_at("ids", 1)))), "lists")
    blocks = lists.withColumn("block", F.floor((F.col("place") - 1) / BLOCK_ROWS).cast("int"))
    sizes = blocks.groupBy("list").agg(F.max("block").alias("last"))
    near = (asked.withColumn("list", F.explode(F.sequence(F.lit(0), F.lit(len(graph.value.centres) - 1)))) if exact
            else in_lists(asked, graph, longest, PROBES, PROBE_RATIO, queries=True))
    reading = near.join(sizes, "list").select(
        "id", "vector", "list", F.explode(F.sequence(F.lit(0), "last")).alias("block"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if left.num_rows and right.num_rows:
            asked_ids, ids = left.column("id").to_numpy(), right.column("ids").to_pylist()
            wanted, held = (np.stack(t.column("vector").to_numpy()).astype(float) for t in (left, right))
            counts = np.fromiter(map(len, ids), np.int64, len(ids))
            flat, owner = np.concatenate(ids), np.repeat(np.arange(len(ids)), counts)
            for own, vector in zip(asked_ids, wanted):
                score = (held * vector).sum(axis=1)[owner]
                if len(score) > 2 * nearest:
                    least = np.partition(score, -nearest - 1)[-nearest - 1]
                    near = np.flatnonzero(score >= least)
                else:
                    near = np.arange(len(score))
                near = near[flat[near] != own]
                near = near[np.lexsort((flat[near], -score[near]))][:nearest]
                out["query_id"].append(np.full(len(near), own))
                out["vec_id"].append(flat[near])
                out["score"].append(score[near])
        kinds = {"query_id": np.int64, "vec_id": np.int64, "score": np.float64}
        return pa.table({c: np.concatenate([np.zeros(0, kinds[c]), *v]).astype(kinds[c]) for c, v in out.items()})

    found = reading.groupBy("list", "block").cogroup(blocks.select("list", "block", "ids", "vector").groupBy(
        "list", "block")).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest)
            .select("query_id", F.col("rank").cast("int"), "vec_id", "score"))


def run_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth vector."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
