"""The trie of conversation openings, with how many conversations share each and what sharing saves.

Conversations are sorted by their turns and dealt to shards at splitters, paths taken from a sample.
The prefixes of the splitters are the skeleton, the only nodes whose conversations can lie in several
shards. Each shard walks its conversations in order and finishes all other nodes by itself; for nodes
of the skeleton it gives partial figures, which are then combined.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.components import saved

#: Bytes that stand for one turn in a path.
STEP = 16
#: Splitters hold at most this many turns, so the skeleton has at most this many nodes for each shard.
SPLITTER_TURNS = 64
#: Paths drawn for each shard to place the splitters; they only balance the shards.
SAMPLED = 20
#: Conversations for each shard.
SHARD_ROWS = 20_000
WORD = r"[^\x20\x09-\x0D]+"
NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string, words long, skeleton int, parent_skeleton int")
FIELDS = [part.split()[0] for part in NODE.split(", ")]
#: Digest of the ids of no conversation.
NO_ENDS = hashlib.sha256().hexdigest()


def conversation_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conversation: conv_id, path (16 bytes a turn) and the words of each turn.

    A conversation's turns are gathered as digests and counts only, never as texts.
    """
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    said = turns.where("conv_id is not null").select("conv_id", F.struct(
        "turn", role.alias("role"), digest.alias("digest"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words")).alias("said"))
    gathered = said.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    known = conversations.select("conv_id").where("conv_id is not null").distinct()
    return known.join(gathered, "conv_id", "full").select(
        "conv_id", F.unhex(F.concat_ws("", F.coalesce("said.digest", F.array().cast("array<string>")))).alias("path"),
        F.coalesce("said.words", F.array().cast("array<long>")).alias("words"))


def draw_splitters(paths: DataFrame, shards: int) -> list[bytes]:
    """Paths that cut the sorted conversations into shards of near equal size."""
    short = F.substring("path", 1, STEP * SPLITTER_TURNS).alias("path")
    drawn = sorted(bytes(row.path) for row in paths.select(short, F.xxhash64("conv_id").alias("at"))
                   .orderBy("at").limit(SAMPLED * shards).collect())
    return sorted({drawn[len(drawn) * i // shards] for i in range(1, shards)}) if drawn else []


class Node:
    """A node whose conversations are being read."""

    __slots__ = ("number", "words", "least", "count", "children", "leaves", "saved", "ends", "waiting")

    def __init__(self, number: int | None, words: int):
        self.number, self.words, self.least, self.ends = number, words, None, None
        self.count = self.children = self.leaves = self.saved = 0
        self.waiting: list[list] = []

    def add(self, least: int, count: int) -> None:
        """Count some more members."""
        self.count += count
        if self.least is None or least < self.least:
            self.least = least

    def end_here(self, conv_id: int) -> None:
        """Add a conversation whose last turn this is."""
        self.add(conv_id, 1)
        if self.ends is None:
            self.ends = hashlib.sha256(b"%d" % conv_id)
        else:
            self.ends.update(b",%d" % conv_id)


def shared_turns(one: bytes, other: bytes) -> int:
    """How many first turns two paths have in common."""
    low, high = 0, min(len(one), len(other)) // STEP
    while low < high:
        middle = (low + high + 1) // 2
        if one[low * STEP:middle * STEP] == other[low * STEP:middle * STEP]:
            low = middle
        else:
            high = middle - 1
    return low


def walk_shard(rows: Iterator[tuple[bytes, list[int], int]], skeleton: dict[bytes, int]) -> Iterator[list]:
    """The nodes of conversations sorted by path, then id; nodes of the skeleton with this shard's part of the figures.

    Nodes below an open one wait for the least conversation of their parent. Those below the skeleton
    leave at once, with its number in its place.
    """
    stack = [Node(skeleton[b""], 0)]
    last = b""

    def close() -> Iterator[list]:
        node, depth = stack.pop(), len(stack)
        for row in node.waiting:
            row[2] = node.least
            yield row
        ends = node.ends.hexdigest() if node.ends else None
        if stack:
            stack[-1].add(node.least, node.count)
        if node.number is not None:
            yield [node.least, depth, None, node.count, node.children, node.leaves, node.saved, ends, node.words,
                   node.number, None]
            return
        leaves, gain = node.leaves or 1, node.saved + (node.count - 1) * node.words
        above = stack[-1]
        above.children, above.leaves, above.saved = above.children + 1, above.leaves + leaves, above.saved + gain
        row = [node.least, depth, None, node.count, node.children, leaves, gain, ends or NO_ENDS, node.words, None,
               above.number]
        if above.number is None:
            above.waiting.append(row)
        else:
            yield row

    for path, words, conv_id in rows:
        shared = shared_turns(path, last)
        while len(stack) > shared + 1:
            yield from close()
        for depth in range(shared + 1, len(words) + 1):
            number = skeleton.get(path[:depth * STEP]) if depth <= SPLITTER_TURNS else None
            stack.append(Node(number, words[depth - 1]))
        stack[-1].end_here(conv_id)
        last = path
    if stack[-1].count:  # there was a conversation
        while stack:
            yield from close()


def combine_skeleton(parts: list, skeleton: dict[bytes, int]) -> list[list]:
    """Whole figures of the skeleton's nodes from one row of sums for each, children before their parents."""
    paths = {number: path for path, number in skeleton.items()}
    rows = {row.skeleton: row for row in parts}
    sums = {number: [row.n_children, row.n_leaves, row.saved_tokens] for number, row in rows.items()}
    result = []
    for number in sorted(rows, key=lambda n: -len(paths[n])):
        row, (children, leaves, gain) = rows[number], sums[number]
        leaves, gain = leaves or 1, gain + (row.n_convs - 1) * row.words
        parent = skeleton[paths[number][:-STEP]] if paths[number] else None
        if parent is not None:
            sums[parent] = [sums[parent][0] + 1, sums[parent][1] + leaves, sums[parent][2] + gain]
        result.append([row.conv_id, len(paths[number]) // STEP, None if parent is None else rows[parent].conv_id,
                       row.n_convs, children, leaves, gain, row.ends_sha256 or NO_ENDS, row.words, number, None])
    return result


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, from the empty one on.

    ``turns`` has conv_id (a whole number), turn, role and text; ``conversations`` may name more conv_ids, which then
    have no turns. Turns are ordered by turn, nulls first, equal ones by role and digest; null roles and texts count as
    empty. Rows without a conv_id are left out, and without any conversation there are no nodes. Each node is named by
    depth and conv_id, its least member; n_convs counts members, n_leaves the childless nodes below or at it,
    saved_tokens the words that all but one member of each node in its subtree need not repeat, and ends_sha256 digests
    the ids of the members that end there. One conversation's digests, 16 bytes a turn, must fit in a task.
    """
    spark = turns.sparkSession
    paths = saved(conversation_paths(turns, turns if conversations is None else conversations), "paths")
    shards = paths.count() // SHARD_ROWS + 1
    splitters = draw_splitters(paths, shards)
    prefixes = {splitter[:end] for splitter in splitters for end in range(0, len(splitter) + 1, STEP)} | {b""}
    skeleton = {path: number for number, path in enumerate(sorted(prefixes))}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard = [bisect_right(splitters, path) for path in batch.column("path").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(shard, pa.int32()), *batch.columns],
                                             ["shard", *batch.schema.names])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("path", "words", "conv_id"))))
        block = []
        for node in walk_shard(rows, skeleton):
            block.append(node)
            if len(block) == 10_000:
                yield node_batch(block)
                block = []
        yield node_batch(block)

    dealt = paths.select(F.col("conv_id").cast("long").alias("conv_id"), "path", "words").mapInArrow(
        place, "shard int, conv_id long, path binary, words array<long>")
    nodes = saved(dealt.repartition(shards, "shard").sortWithinPartitions("path", "conv_id").mapInArrow(walk, NODE), "nodes")
    parts = nodes.where("skeleton is not null").groupBy("skeleton").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.max("ends_sha256").alias("ends_sha256"), F.max("words").alias("words")).collect()
    whole = spark.createDataFrame(combine_skeleton(parts, skeleton), NODE)
    above = whole.select(F.col("skeleton").alias("parent_skeleton"), F.col("conv_id").alias("above"))
    rest = nodes.where("skeleton is null").join(F.broadcast(above), "parent_skeleton", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return whole.select(*FIELDS[:8]).union(rest.select(*FIELDS[:8]))


def node_batch(rows: list[list]) -> pa.RecordBatch:
    """Finished nodes as an Arrow batch."""
    kinds = [pa.string() if name == "ends_sha256" else pa.int32() if "skeleton" in name else pa.int64() for name in FIELDS]
    columns = list(zip(*rows)) or [[]] * len(FIELDS)
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], FIELDS)
