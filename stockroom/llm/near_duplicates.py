"""Near-duplicate documents by HyperMinHash registers, banding and exact confirmation.

The distinct five-word shingles of a text fall into 128 buckets by their hash. Each bucket keeps its
least hash in 16 bits: the count of leading zeros and ten bits after them. Four registers form a
band, and documents that agree in a band are candidates. An estimate corrected for chance
agreement drops most false ones, and full shingle sets confirm every link.

Texts with equal shingle sets are one class and take part once. Within a band's bucket all members
are first compared with one leader, and large buckets with further ones while that joins many. Where a
bucket still spans several components, its members' full sets are intersected in blocks, and a block
returns no more links than it takes to join components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.components import connected_components, saved
from stockroom.llm.words import LOWERED, mix, owners, slices, split, text_bytes, windows

SHINGLE = 5
SIMILAR_PERCENT = 75
REGISTERS, BAND_ROWS = 128, 4
MANTISSA_BITS = 10
#: Bits of a shingle's hash: 7 choose its bucket, 45 are its value there. The other 12 bits of a
#: 64-bit number tell the documents of one slice apart while they are sorted.
HASH_BITS, VALUE_BITS = 52, 45
SLICE_ROWS = 1 << (64 - HASH_BITS)
#: A true link's estimate lies less than this many standard errors below the threshold.
ERRORS = 5
#: Members and shingles of a bucket in one block at most, on average. Two blocks are compared at once.
BLOCK_ROWS, BLOCK_SHINGLES = 1000, 1_000_000
#: Large buckets get new leaders while each leaves at most this share of the members apart that were so before.
SETTLING = 0.9
#: For each register a fixed random order of registers to borrow from when it is empty.
DONORS = (mix(np.arange(1, REGISTERS * 4096 + 1)) % np.uint64(REGISTERS)).astype(np.int64).reshape(4096, REGISTERS)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of each text, and where each text's begin and end.

    A text with fewer than five words has one shingle, all its words; without words it has none.
    """
    data, bounds = text_bytes(texts)
    words = split(LOWERED[data], bounds)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words.distinct.to_pylist()), np.uint64, len(words.distinct))
    keys = hashes[words.ids] if len(words.ids) else np.zeros(0, np.uint64)
    hashed, at = windows(keys, words.bounds, SHINGLE)
    owner = owners(words.bounds)[at]
    counts = np.diff(words.bounds)
    for size in range(1, SHINGLE):
        short = np.flatnonzero(counts == size)
        if len(short):
            whole, begins = windows(keys[(words.bounds[short][:, None] + np.arange(size)).ravel()],
                                    np.arange(len(short) + 1) * size, size)
            hashed = np.append(hashed, mix(whole + np.uint64(size)))
            owner = np.append(owner, short[begins // size])
    keyed = np.sort(owner.astype(np.uint64) << np.uint64(HASH_BITS) | hashed >> np.uint64(64 - HASH_BITS))
    first = np.ones(len(keyed), bool)
    first[1:] = keyed[1:] != keyed[:-1]
    keyed = keyed[first]
    edges = np.searchsorted(keyed >> np.uint64(HASH_BITS), np.arange(len(texts) + 1).astype(np.uint64))
    return keyed & np.uint64((1 << HASH_BITS) - 1), edges


def registers(shingles: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """One row of 16-bit registers for each text; texts without shingles have zeros."""
    out = np.zeros((len(edges) - 1, REGISTERS), np.uint16)
    filled = np.zeros(out.shape, bool)
    owner, bucket = owners(edges), (shingles >> np.uint64(VALUE_BITS)).astype(np.int64)
    place = owner * REGISTERS + bucket
    least = np.ones(len(place), bool)
    least[1:] = place[1:] != place[:-1]  # sorted, so the first of a bucket is its least
    mantissa, exponent = np.frexp((shingles[least] & np.uint64((1 << VALUE_BITS) - 1)).astype(np.float64))
    zeros = VALUE_BITS - exponent
    bits = np.maximum((mantissa * 2 - 1) * (1 << MANTISSA_BITS), 0).astype(np.int64)
    out.ravel()[place[least]] = zeros << MANTISSA_BITS | bits
    filled.ravel()[place[least]] = True
    own, had = out.copy(), filled.copy()
    row, col = np.nonzero(~filled & (np.diff(edges) > 0)[:, None])
    for donors in DONORS:
        if not len(row):
            break
        donor = donors[col]
        found = had[row, donor]
        out[row[found], col[found]] = own[row[found], donor[found]]
        row, col = row[~found], col[~found]
    return out


def signatures(rows: DataFrame) -> DataFrame:
    """Each row's set size, a digest of its set and its registers, given its number, key and text."""
    kind = rows.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices(batch):
                for begin in range(0, some.num_rows, SLICE_ROWS):
                    rows = some.slice(begin, SLICE_ROWS)
                    shingles, edges = shingle_sets(rows.column("text"))
                    held = registers(shingles, edges)
                    total = np.append(np.uint64(0), np.cumsum(mix(shingles + np.uint64(1))))
                    other = np.append(np.uint64(0), np.cumsum(mix(shingles ^ np.uint64(0x5BD1E995A5A5A5A5))))
                    yield pa.RecordBatch.from_pydict({
                        "number": rows.column("number"), "key": rows.column("key"), "n_shingles": np.diff(edges),
                        "set_a": (total[edges[1:]] - total[edges[:-1]]).view(np.int64),
                        "set_b": (other[edges[1:]] - other[edges[:-1]]).view(np.int64),
                        "registers": pa.array([r.tobytes() for r in held], pa.binary())})

    return rows.select("number", "key", "text").mapInArrow(
        run, f"number long, key {kind}, n_shingles long, set_a long, set_b long, registers binary")


def chance_agreement(n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """The share of registers of two unrelated sets of these sizes that agree by chance."""
    zeros = np.arange(VALUE_BITS)[:, None]
    held = [(1 - 2.0 ** -(zeros + 1)) ** np.maximum(size / REGISTERS, 1) - (1 - 2.0 ** -zeros) ** np.maximum(
        size / REGISTERS, 1) for size in (n, m)]
    return (held[0] * held[1]).sum(axis=0) / (1 << MANTISSA_BITS)


def may_link(agreeing: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Whether sets of these sizes may be similar enough, given the share of registers that agree."""
    share = SIMILAR_PERCENT / 100
    chance = chance_agreement(n, m)
    error = np.sqrt(share * (1 - share) * (1 / REGISTERS + 1 / np.minimum(n, m)))
    return ((agreeing - chance) / (1 - chance) >= share - ERRORS * error) & (
        np.minimum(n, m) >= share * np.maximum(n, m))


def likely(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """The pairs whose sizes and registers allow a link."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                left, right = (text_bytes(batch.column(c))[0].view(np.uint16).reshape(-1, REGISTERS) for c in "rs")
                good = may_link((left == right).mean(axis=1), batch.column("n").to_numpy(), batch.column("m").to_numpy())
                yield batch.select(["a", "b"]).filter(pa.array(good))

    kind = members.schema["id"].dataType.simpleString()
    one = members.select(F.col("id").alias("a"), F.col("n_shingles").alias("n"), F.col("registers").alias("r"))
    two = members.select(F.col("id").alias("b"), F.col("n_shingles").alias("m"), F.col("registers").alias("s"))
    near = pairs.join(one, "a").join(two, "b").where(f"100 * least(n, m) >= {SIMILAR_PERCENT} * greatest(n, m)")
    return near.select("a", "b", "n", "m", "r", "s").mapInArrow(run, f"a {kind}, b {kind}")


def common_shingles(shingles: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """For every two sets the number of shingles that they share."""
    owner = owners(edges)
    order = np.argsort(shingles, kind="stable")
    first = np.ones(len(order), bool)
    first[1:] = shingles[order[1:]] != shingles[order[:-1]]
    number = np.cumsum(first) - 1
    several = np.bincount(number) > 1
    column = np.cumsum(several) - 1
    kept = several[number]
    rows, columns = owner[order][kept], column[number[kept]]
    shared = np.zeros((len(edges) - 1,) * 2, np.float32)
    for begin in range(0, int(several.sum()), 4096):
        low, high = np.searchsorted(columns, (begin, begin + 4096))
        held = np.zeros((len(edges) - 1, 4096), np.float32)
        held[rows[low:high], columns[low:high] - begin] = 1
        shared += held @ held.T
    return shared


def joining_links(texts: pa.Array, component: np.ndarray) -> list[tuple[int, int]]:
    """Links between similar texts of different components, no more than join all that can be joined."""
    parts = [shingle_sets(texts.slice(i, SLICE_ROWS)) for i in range(0, len(texts), SLICE_ROWS)]
    sizes = np.concatenate([np.diff(edges) for _, edges in parts])
    shared = common_shingles(np.concatenate([shingles for shingles, _ in parts]), np.append(0, np.cumsum(sizes)))
    similar = (100 + SIMILAR_PERCENT) * shared >= SIMILAR_PERCENT * (sizes[:, None] + sizes)
    one, two = np.nonzero(np.triu(similar & (component[:, None] != component), 1))
    _, which = np.unique(np.stack([component[one], component[two]]), axis=1, return_index=True)
    root = {c: c for c in component.tolist()}

    def find(c: int) -> int:
        while root[c] != c:
            root[c] = c = root[root[c]]
        return c

    links = []
    for i, j in zip(one[which].tolist(), two[which].tolist()):
        a, b = find(int(component[i])), find(int(component[j]))
        if a != b:
            root[a] = b
            links.append((i, j))
    return links


def unsettled(buckets: DataFrame, labels: DataFrame, members: DataFrame) -> DataFrame:
    """The members of each bucket that spans several components, as (bucket, id, component, main, rest_blocks, main_blocks).

    ``main`` is the component that most of the bucket's members belong to. They make ``main_blocks``
    blocks of bounded size, and all others ``rest_blocks``. Similar texts meet in many bands, so of
    buckets with the same members only one is returned.
    """
    held = buckets.where("size > 2").groupBy("id").agg(F.collect_list("bucket").alias("buckets"))
    placed = held.join(labels.withColumnRenamed("node", "id"), "id", "left").join(members.select("id", "n_shingles"), "id").select(
        F.explode("buckets").alias("bucket"), "id", F.coalesce("component", "id").alias("component"), "n_shingles")
    digests = [F.bit_xor(F.xxhash64("id", F.lit(i))).alias(f"digest_{i}") for i in range(2)]
    parts = placed.groupBy("bucket", "component").agg(
        F.count("*").alias("size"), F.sum("n_shingles").alias("weight"), *digests)
    main = F.max(F.struct("size", "component", "weight"))
    sizes = parts.groupBy("bucket").agg(
        main.alias("most"), F.sum("size").alias("size"), F.sum("weight").alias("weight"),
        *(F.bit_xor(f"digest_{i}").alias(f"digest_{i}") for i in range(2)))
    sizes = sizes.where("size > most.size").groupBy("digest_0", "digest_1", "size", "weight", "most").agg(
        F.min("bucket").alias("bucket"))
    rest = (F.col("size") - F.col("most.size"), F.col("weight") - F.col("most.weight"))

    def blocks(size: Column, weight: Column) -> Column:
        return F.greatest(F.ceil(size / BLOCK_ROWS), F.ceil(weight / BLOCK_SHINGLES)).cast("int")

    return placed.drop("n_shingles").join(sizes.select(
        "bucket", F.col("most.component").alias("main"), blocks(*rest).alias("rest_blocks"),
        blocks(F.col("most.size"), F.col("most.weight")).alias("main_blocks")), "bucket")


def dealt_to_blocks(open_: DataFrame) -> DataFrame:
    """The members of unsettled buckets once for each pair (i, j) of blocks that they take part in.

    Members of the main component are joined already, so their blocks meet only those of the rest, and
    copies grow with the bucket, not with its square. The rest's blocks, numbered first, also meet each other.
    """
    is_main, own = F.col("component") == F.col("main"), F.xxhash64("id")
    block = F.when(is_main, F.col("rest_blocks") + F.pmod(own, "main_blocks")).otherwise(F.pmod(own, "rest_blocks"))
    last = F.when(is_main, F.col("rest_blocks")).otherwise(F.col("rest_blocks") + F.col("main_blocks")) - 1
    met = open_.withColumn("block", block.cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), last)))
    return met.where("block <> other").select("bucket", F.least("block", "other").alias("i"),
                                              F.greatest("block", "other").alias("j"), "id", "component")


def texts_of(ids: DataFrame, docs: DataFrame, key: str) -> DataFrame:
    """The (id, text) of the documents with these ids, which may repeat.

    Few texts take part in any comparison. The written ids let Spark see how few, and leave the others where they are.
    """
    texts = docs.select(F.col(key).alias("id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.join(saved(ids.distinct(), "compared"), "id", "left_semi")


def across_components(open_: DataFrame, docs: DataFrame, key: str) -> DataFrame:
    """Links that join the components which meet in a bucket, found by their full shingle sets.

    Each pair of blocks is a group of its own, so no task holds more than two blocks.
    """
    kind = open_.schema["id"].dataType.simpleString()

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        _, component = np.unique(rows.column("component").to_numpy(), return_inverse=True)
        links = joining_links(rows.column("text").combine_chunks(), component) if component.any() else []
        ids = rows.column("id")
        return pa.table({c: ids.take(pa.array([link[i] for link in links], pa.int64())) for i, c in enumerate("ab")})

    dealt = dealt_to_blocks(open_).join(texts_of(open_.select("id"), docs, key), "id").select("bucket", "i", "j", "id", "component", "text")
    return dealt.groupBy("bucket", "i", "j").applyInArrow(run, f"a {kind}, b {kind}").distinct()


def confirmed(pairs: DataFrame, docs: DataFrame, key: str) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    kind = pairs.schema["a"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 512):
                rows = batch.slice(begin, 512)
                coded = [rows.column(c).dictionary_encode() for c in ("text_a", "text_b")]
                (left, at), (right, to) = (shingle_sets(c.dictionary) for c in coded)
                good = []
                for i, j in zip(coded[0].indices.to_pylist(), coded[1].indices.to_pylist()):
                    one, two = left[at[i]:at[i + 1]], right[to[j]:to[j + 1]]
                    both = len(np.intersect1d(one, two, assume_unique=True))
                    good.append(100 * both >= SIMILAR_PERCENT * (len(one) + len(two) - both))
                yield rows.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    texts = texts_of(pairs.select(F.explode(F.array("a", "b")).alias("id")), docs, key)
    found = (pairs.join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a"))
    return found.select("a", "b", "text_a", "text_b").mapInArrow(run, f"a {kind}, b {kind}")


def link_classes(members: DataFrame, docs: DataFrame, key: str) -> DataFrame:
    """The component of every class member that is linked to another, as (node, component)."""
    width = 2 * BAND_ROWS
    bands = [F.xxhash64(F.lit(i), F.substring("registers", i * width + 1, width)) for i in range(REGISTERS // BAND_ROWS)]
    # Dealt out once, for the sizes of the buckets and for the join with them.
    banded = members.select("id", F.explode(F.array(*bands)).alias("bucket")).repartition("bucket")
    shared = banded.groupBy("bucket").agg(F.min("id").alias("leader"), F.count("*").alias("size")).where("size > 1")
    buckets = saved(banded.join(shared, "bucket"), "buckets")
    pairs = buckets.where("id <> leader").select(F.col("leader").alias("a"), F.col("id").alias("b"))
    links, before = None, None
    while True:
        found = saved(confirmed(saved(likely(pairs.distinct(), members), "likely"), docs, key), "confirmed")
        links = saved(connected_components(found if links is None else links.union(found)), "labels")
        open_ = saved(unsettled(buckets, links, members), "unsettled")
        large = open_.where("rest_blocks + main_blocks > 2")
        apart = large.where("component <> main").count()
        if not apart or before is not None and apart > SETTLING * before:
            break
        before = apart
        # Any member leads next, so the larger a part of the bucket, the sooner it is led by its own.
        leaders = large.groupBy("bucket").agg(
            F.min_by(F.struct("id", "component"), F.xxhash64("id", F.lit(apart))).alias("leader"))
        pairs = large.join(leaders, "bucket").where("component <> leader.component").select(
            F.col("leader.id").alias("a"), F.col("id").alias("b"))
    more = saved(across_components(open_, docs, key), "joining")
    return saved(connected_components(links.union(more)), "labels")


def numbered(docs: DataFrame) -> DataFrame:
    """A written copy of the rows, each with a number of its own, as (number, row)."""
    return saved(docs.select(F.monotonically_increasing_id().alias("number"),
                             F.struct(*(docs[c] for c in docs.columns)).alias("row")), "numbered")


def grouped(rows: DataFrame, key: str) -> DataFrame:
    """The group of each numbered row: number, key, n_shingles, component_id and kept."""
    rows = rows.select("number", F.col("row")[key].alias("key"), F.col("row")["text"].cast("string").alias("text"))
    signed = saved(signatures(rows), "signatures")
    # The least key leads, then the least number; rows without a key come last.
    order = F.struct(F.col("key").isNull().alias("keyless"), "key", "number")
    classes = saved(signed.where("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles").agg(
        F.min(order).alias("first"), F.min_by("registers", "number").alias("registers")), "classes")
    members = classes.select(F.col("first.number").alias("id"), "n_shingles", "registers")
    labels = link_classes(members, rows, "number")
    firsts = classes.select("set_a", "set_b", "n_shingles", "first", F.col("first.number").alias("node"))
    leaders = firsts.join(labels, "node").groupBy("component").agg(F.min("first").alias("leader"))
    named = firsts.join(labels.join(leaders, "component"), "node", "left").select(
        "set_a", "set_b", "n_shingles", F.coalesce("leader", "first").alias("leader"))
    return (signed.select("number", "key", "set_a", "set_b", "n_shingles")
            .join(named, ["set_a", "set_b", "n_shingles"], "left")
            .select("number", "key", "n_shingles",
                    F.when(F.col("leader").isNull(), F.col("key")).otherwise(F.col("leader.key")).alias("component_id"),
                    F.coalesce(F.col("leader.number") == F.col("number"), F.lit(True)).alias("kept")))


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row for each row of the documents: its set size, its component and whether it is the one to keep.

    A component is named by its least key, and one row of it is kept, also where keys are repeated or
    null. Null, empty and blank texts have no shingles and are linked with nothing, so they are all
    kept. An empty table gives none.
    """
    return grouped(numbered(docs.select(key, "text")), key).select(
        F.col("key").alias(key), "n_shingles", "component_id", "kept")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents with one row left of each group, in the columns that they came with."""
    rows = numbered(docs)
    left = rows.join(grouped(rows, key).where("not kept").select("number"), "number", "left_anti")
    return left.select(*(F.col("row")[c].alias(c) for c in docs.columns))


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
