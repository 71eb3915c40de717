"""Even shards through fixed virtual slots.

Every record hashes into one of a fixed number of virtual slots. A small, versioned map says
which shard holds each slot; it is drawn up from the bytes per slot and edited, a few slots at a
time, when shards drift apart or their number changes. Records move only with their slot.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.session import exists, list_dirs, scratch_dir

SLOTS = 8192
#: Bytes counted for each record besides its text.
RECORD_BYTES = 8
#: Shards may exceed the mean by this share before slots are moved.
TOLERANCE = 0.01


def virtual_slot(key: Column, text_crc32: Column, slots: int = SLOTS) -> Column:
    """The slot of a record; the text's checksum spreads rows that share a key."""
    return F.pmod(F.xxhash64(key, text_crc32), F.lit(slots)).cast("int")


def place_slots(sizes: dict[int, int], shards: int, current: dict[int, int] | None = None,
                tolerance: float = TOLERANCE) -> dict[int, int]:
    """A shard for every slot so that shards hold nearly equal bytes.

    Without a current map the largest slots are dealt first, each to the emptiest shard. With
    one, slots leave only shards above the tolerance or beyond the new number of shards.
    """
    total = sum(sizes.values())
    limit = total / shards * (1 + tolerance)
    placed, homeless, load = {}, [], [0] * shards
    for slot in sorted(sizes, key=lambda s: (-sizes[s], s)):
        shard = (current or {}).get(slot)
        if shard is None or shard >= shards or load[shard] + sizes[slot] > limit:
            homeless.append(slot)
        else:
            placed[slot] = shard
            load[shard] += sizes[slot]
    emptiest = [(held, shard) for shard, held in enumerate(load)]
    heapq.heapify(emptiest)
    for slot in homeless:
        held, shard = heapq.heappop(emptiest)
        placed[slot] = shard
        heapq.heappush(emptiest, (held + sizes[slot], shard))
    return placed


def latest_map(spark: SparkSession, folder: str) -> tuple[int, dict[int, int]]:
    """The newest version of the map in a folder and its number (0 and an empty map: none yet)."""
    versions = [int(d.rpartition("=")[2]) for d in list_dirs(spark, f"{folder}/version=*")
                if exists(spark, f"{d}/_SUCCESS")] if exists(spark, folder) else []
    if not versions:
        return 0, {}
    rows = spark.read.parquet(f"{folder}/version={max(versions)}").collect()
    return max(versions), {r["virtual_slot"]: r["shard"] for r in rows}


def rebalance(records: DataFrame, shards: int, folder: str, slots: int = SLOTS) -> DataFrame:
    """Bring the map in ``folder`` up to date with the records' bytes and return it.

    ``records`` has virtual_slot and size. At most ``slots`` rows reach Spark's driver, whatever the
    input. A new version is written only if some slot moves; older versions stay readable.
    """
    spark = records.sparkSession
    found = records.groupBy("virtual_slot").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    sizes = dict.fromkeys(range(slots), 0) | {r["virtual_slot"]: r["size"] for r in found}
    rows = {r["virtual_slot"]: r["rows"] for r in found}
    version, current = latest_map(spark, folder)
    placed = place_slots(sizes, shards, current)
    if placed != current:
        version += 1
        (spark.createDataFrame(sorted(placed.items()), "virtual_slot int, shard int")
         .coalesce(1).write.parquet(f"{folder}/version={version}"))
    first, filled = {}, [0] * shards
    for slot in range(slots):
        first[slot] = filled[placed[slot]]
        filled[placed[slot]] += rows.get(slot, 0)
    return spark.createDataFrame([(s, placed[s], first[s]) for s in range(slots)],
                                 "virtual_slot int, shard int, first long")


def assign_shards(docs: DataFrame, shards: int, folder: str, key: str = "doc_id") -> DataFrame:
    """Every record's shard, and its place in that shard counted from 0 without gaps.

    A null text has size 8 and the checksum of no bytes. Repeated rows are separate records. The
    map's versions lie in ``folder``; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    narrow = docs.select(F.col(key), (F.octet_length(text) + F.lit(RECORD_BYTES)).cast("long").alias("size"),
                         F.crc32(text.cast("binary")).alias("text_crc32"))
    narrow = narrow.withColumn("virtual_slot", virtual_slot(F.col(key), F.col("text_crc32")))
    records_dir = scratch_dir(spark, "shard-records")
    narrow.write.parquet(records_dir)
    records = spark.read.parquet(records_dir)
    slot_map = rebalance(records, shards, folder)
    return (records
            .selectExpr("*", f"row_number() over (partition by virtual_slot order by `{key}`, text_crc32) as place")
            .join(F.broadcast(slot_map), "virtual_slot")
            .select(key, "size", "text_crc32", "shard", (F.col("first") + F.col("place") - 1).alias("slot"),
                    "virtual_slot"))


def run_shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt to 24 shards of nearly equal bytes."""
    placed = assign_shards(spark.read.parquet(f"{data_dir}/documents.parquet"), 24, scratch_dir(spark, "slot-map"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
