"""Training conversations from reply trees.

Iterated self-joins walk from every leaf towards its root, doubling the distance in each round, so
a tree of depth d takes log2(d) joins. The paths of a tree are ranked by score, and each chosen
path is written as one conversation with marked turns and character spans for the loss.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.llm.components import saved

#: What marks turns here and in other common templates. A text never holds one of these bare: a
#: backslash after its first character sets it apart, one more than it had.
CONTROL = re.compile(r"([<\[])(\\*)(/?s>|/?INST\]|/?SYS>>|\|)")
ESCAPED = re.compile(r"([<\[])\\(\\*)(/?s>|/?INST\]|/?SYS>>|\|)")


def escape(text: str) -> str:
    """Break up the control strings in a text."""
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return ESCAPED.sub(r"\1\2\3", text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """One string for the (role, text) turns, and the spans of the assistant's texts in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"<s>{escape(role)}<|text|>", escape(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts.append(f"{head}{body}</s>")
        at += len(parts[-1])
    return "".join(parts), spans


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation."""
    turns = [turn.removeprefix("<s>").split("<|text|>") for turn in formatted.split("</s>")[:-1]]
    return [(unescape(role), unescape(text)) for role, text in turns]


def rooted(links: DataFrame) -> DataFrame:
    """The links of nodes that have a root; those of a cycle, and all replies below one, have none.

    Where parents have lesser numbers than their replies there is no cycle to look for.
    """
    if links.where("parent >= node").isEmpty():
        return links
    largest = links.groupBy("tree").count().agg(F.max("count")).first()[0]
    jumps = links.select("tree", "node", F.col("parent").alias("up")).join(
        links.select("tree", F.col("node").alias("up")), ["tree", "up"])
    for _ in range(largest.bit_length()):  # a way longer than the largest tree never ends
        jumps = saved(jumps, "jumps")
        further = jumps.select("tree", F.col("node").alias("up"), F.col("up").alias("top"))
        jumps = jumps.join(further, ["tree", "up"]).select("tree", "node", F.col("top").alias("up"))
    return links.join(jumps, ["tree", "node"], "left_anti")


def leaf_paths(nodes: DataFrame) -> DataFrame:
    """Every node on the way from each leaf to its root: tree, leaf, node and its distance from the leaf.

    ``nodes`` has tree (never null), node and parent (null or not on file: a root). Nodes of a cycle and
    all replies below them have no root and are left out.
    """
    links = rooted(nodes.select("tree", "node", "parent"))
    parents = links.where("parent is not null").select("tree", F.col("parent").alias("node")).distinct()
    paths = saved(links.join(parents, ["tree", "node"], "left_anti").select(
        "tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("distance")), "paths")
    known = links.select("tree", F.col("node").alias("up"))
    jumps = saved(links.select("tree", "node", F.col("parent").alias("up")).join(known, ["tree", "up"]), "jumps")
    step = 1
    while not jumps.isEmpty():
        further = paths.join(jumps, ["tree", "node"]).select(
            "tree", "leaf", F.col("up").alias("node"), (F.col("distance") + step).alias("distance"))
        paths = saved(paths.union(further), "paths")
        second = jumps.select("tree", F.col("node").alias("up"), F.col("up").alias("top"))
        jumps = saved(jumps.join(second, ["tree", "up"]).select("tree", "node", F.col("top").alias("up")), "jumps")
        step *= 2
    return paths


def format_trees(nodes: DataFrame, branches: int | None = None) -> DataFrame:
    """Each tree's best root-to-leaf paths as formatted conversations, all of them by default.

    ``nodes`` has tree, node, parent, role, text and score. A branch's rank is its mean score, ties
    going to the lesser leaf. Null roles and texts count as empty and null scores as 0. Nodes
    without a tree make up one tree, which is null. The result has tree, leaf, branch (from 1),
    formatted and loss_spans.
    """
    # A struct is never null itself, so joins find the nodes without a tree as well.
    nodes = nodes.withColumn("tree", F.struct(F.col("tree").alias("value")))
    content = nodes.select("tree", "node", F.coalesce("role", F.lit("")).alias("role"),
                           F.coalesce("text", F.lit("")).alias("text"), F.coalesce("score", F.lit(0.0)).alias("score"))
    paths = leaf_paths(nodes)
    ranked = paths.join(content.select("tree", "node", "score"), ["tree", "node"]).groupBy("tree", "leaf").agg(
        F.avg("score").alias("mean")).withColumn(
        "branch", F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("mean"), "leaf")))
    chosen = ranked.where(F.col("branch") <= branches) if branches else ranked
    turn = F.struct((-F.col("distance")).alias("at"), "role", "text")
    whole = (paths.join(chosen.drop("mean"), ["tree", "leaf"]).join(content, ["tree", "node"])
             .groupBy("tree", "leaf", "branch").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
             .select(F.col("tree.value").alias("tree"), "leaf", "branch", "turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [format_turns([(t["role"], t["text"]) for t in turns])
                    for turns in batch.column("turns").to_pylist()]
            yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in ("tree", "leaf", "branch")} | {
                "formatted": pa.array([d[0] for d in done], pa.string()),
                "loss_spans": pa.array([d[1] for d in done], pa.list_(pa.list_(pa.int64())))})

    kinds = [whole.schema[c].dataType.simpleString() for c in ("tree", "leaf")]
    return whole.mapInArrow(run, f"tree {kinds[0]}, leaf {kinds[1]}, branch int, formatted string, "
                                 "loss_spans array<array<long>>")


def conversation_nodes(conversations: DataFrame) -> DataFrame:
    """Plain conversations as trees of one branch: each row replies to the row before it.

    Rows are ordered by turn, then by role and text, so repeated turns all stay; null turns come first.
    Rows without a conv_id make up one conversation.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = conversations.select("conv_id", "role", "text", F.row_number().over(order).cast("long").alias("node"))
    return saved(numbered.select(F.col("conv_id").alias("tree"), "node", F.when(F.col("node") > 1, F.col("node") - 1)
                                 .alias("parent"), "role", "text", F.lit(0.0).alias("score")), "nodes")


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Counts and digests of the turns and loss texts read back from formatted conversations."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("formatted").to_pylist(), batch.column("loss_spans").to_pylist()):
                turns = parse_turns(text)
                loss = "".join(unescape(text[begin:end]) for begin, end in spans)
                rows.append({"n_turns": len(turns), "turns_sha256": hashlib.sha256("".join(
                    f"{role}\n{said}\n" for role, said in turns).encode()).hexdigest(), "loss_chars": len(loss),
                    "loss_sha256": hashlib.sha256(loss.encode()).hexdigest(), "formatted_chars": len(text)})
            if rows:
                digests = pa.RecordBatch.from_pylist(rows)
                yield pa.RecordBatch.from_arrays([batch.column("tree"), *digests.columns],
                                                 ["conv_id", *digests.schema.names])

    kind = formatted.schema["tree"].dataType.simpleString()
    return formatted.select("tree", "formatted", "loss_spans").mapInArrow(
        run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
             "formatted_chars long")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and return what the formatted strings hold when read back."""
    return digest_conversations(format_trees(conversation_nodes(conversations)))
