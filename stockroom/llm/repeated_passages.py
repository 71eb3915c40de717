"""Removing passages that an earlier document already holds, byte by byte.

Every string of 50 bytes belongs to the least hash among its 20-byte strings, its anchor, so equal
strings have equal anchors wherever they occur. Neighbouring strings with one anchor form a piece.
Equal pieces are settled by their hashes: all but those of the least document go. Only pieces that
share an anchor and still differ are compared as text: their suffixes are sorted, and the nearest
entries of lesser documents before and after each suffix give its longest previous factor.

A piece that many documents share leaves a task once for each block of texts, however often the
block holds it, so no task receives a row for each copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.components import saved
from stockroom.llm.words import binary_array, mix, slices, text_bytes

#: Least number of bytes of a repeated passage.
PASSAGE = 50
#: Bytes of an anchor. Longer ones are rarer by chance, shorter ones leave fewer pieces.
ANCHOR = 20
#: Text bytes for each bucket of pieces, which one task holds in memory.
BUCKET_BYTES = 24 << 20
#: Pieces that a task gathers before it sends them on, each distinct one once.
GATHERED = 1_500_000
#: Differing pieces compared in one group, and for one anchor. An anchor with more has each of its
#: 50-byte strings looked up by itself.
COMPARED = 40_000
CROWD = 20_000
#: The place of rows without a key: after all others.
LAST = (1 << 63) - 1
#: Random odd codes for the 256 bytes, and the factor of the polynomial hash.
CODES = np.random.default_rng(7).integers(0, 1 << 62, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
FACTOR = 0x9E3779B97F4A7C15


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes that begin at each byte; the last ones reach past the end."""
    whole, done, part, size = np.zeros(len(data), np.uint64), 0, CODES[data], 1
    while size <= length:
        factor = np.uint64(pow(FACTOR, size, 1 << 64))
        if length & size:
            whole *= factor
            whole[:len(data) - done] += part[done:]
            done += size
        longer = part * factor
        longer[:-size] += part[size:]
        part, size = longer, size * 2
    return mix(whole)


def least_ahead(values: np.ndarray, count: int) -> np.ndarray:
    """The least of the ``count`` values that begin at each place."""
    least, size = values.copy(), 1
    while size < count:
        step = min(size, count - size)
        np.minimum(least[:-step], least[step:], out=least[:-step])
        size += step
    return least


def find_pieces(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """The pieces of some texts: row, first byte in it, size, and the hashes of the anchor and of the whole piece."""
    room = np.maximum(np.diff(bounds) - PASSAGE + 1, 0)
    if not room.any():
        return {name: np.zeros(0, kind) for name, kind in PIECE.items()}
    grams = string_hashes(data, ANCHOR)
    place = np.arange(len(data), dtype=np.uint64)
    ranked = (grams >> np.uint64(32) << np.uint64(32)) | place  # of equal hashes the first one counts
    anchors = (least_ahead(ranked, PASSAGE - ANCHOR + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    row = np.repeat(np.arange(len(room)), room)
    starts = np.arange(len(row)) + (bounds[:-1] - np.cumsum(room) + room)[row]
    anchors = anchors[starts]
    first = np.flatnonzero(np.diff(anchors, prepend=-1))
    begin, end = starts[first], starts[np.append(first[1:], len(starts)) - 1] + PASSAGE
    content = (end - begin).astype(np.uint64)
    for at in (begin, begin + ANCHOR, end - 2 * ANCHOR, end - ANCHOR):  # these cover a piece
        content = mix(content * np.uint64(FACTOR) + grams[at])
    return {"row": row[first], "begin": (begin - bounds[row[first]]).astype(np.uint32),
            "size": (end - begin).astype(np.uint8), "anchor": grams[anchors[first]], "content": content}


PIECE = {"row": np.int64, "begin": np.uint32, "size": np.uint8, "anchor": np.uint64, "content": np.uint64}
PACKED = {"keys": np.int64, "marks": np.int32, "counts": np.uint32, "begin": np.uint32, "size": np.uint8,
          "anchor": np.uint32, "content": np.uint64}
SENT = ", ".join(["bucket int", *(f"{name} binary" for name in PACKED)])
FOUND = "key long, mark int, begin int, end int, anchor int, crowded boolean"


def packed(values: np.ndarray) -> bytes:
    """The numbers with their first bytes together, then their second ones and so on, which compresses well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def unpacked(data: bytes, kind: type) -> np.ndarray:
    """Undo :func:`packed`."""
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).reshape(-1).view(kind)


def first_holders(key: np.ndarray, *groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least key among the rows with equal groups, for each row, and the order that puts them together."""
    order = np.lexsort((key, *groups))
    new = np.zeros(len(key), bool)
    new[:1] = True
    for group in groups:
        new[1:] |= group[order][1:] != group[order][:-1]
    least = np.empty_like(key)
    least[order] = key[order][np.flatnonzero(new)[np.cumsum(new) - 1]]
    return least, order


def send_pieces(gathered: list[dict[str, np.ndarray]], buckets: int) -> Iterator[pa.RecordBatch]:
    """The distinct pieces of a block of texts by bucket; those that lesser documents of the block hold, as found."""
    piece = {name: np.concatenate([g[name] for g in gathered]) for name in gathered[0]}
    least, _ = first_holders(piece["key"], piece["content"], piece["anchor"])
    sent = piece["key"] == least
    bucket = np.where(sent, (piece["anchor"] >> np.uint64(32)).astype(np.int64) % buckets, -1 - piece["key"] % buckets)
    order = np.argsort(bucket, kind="stable")
    edges = np.append(np.flatnonzero(np.diff(bucket[order], prepend=buckets)), len(order))
    for begin, end in zip(edges[:-1], edges[1:]):
        part = {name: values[order[begin:end]] for name, values in piece.items()}
        new = np.flatnonzero(np.append(True, (np.diff(part["key"]) != 0) | (np.diff(part["mark"]) != 0)))
        part |= {"keys": part["key"][new], "marks": part["mark"][new],
                 "counts": np.diff(np.append(new, end - begin))}
        yield pa.RecordBatch.from_pydict({"bucket": pa.array([bucket[order[begin]]], pa.int32())} | {
            name: [packed(part[name].astype(kind))] for name, kind in PACKED.items()})


def settle_pieces(rows: pa.Table) -> pa.Table:
    """The pieces of one bucket that an earlier document holds too, and those to be compared as text."""
    part = {name: np.concatenate([unpacked(value, kind) for value in rows.column(name).to_pylist()])
            for name, kind in PACKED.items()}
    key, mark = (np.repeat(part[name], part["counts"]) for name in ("keys", "marks"))
    if rows.column("bucket")[0].as_py() < 0:  # found where they were read
        kept, compared, crowd = np.ones(len(key), bool), np.zeros(len(key), bool), np.zeros(len(key), np.int64)
    else:
        least, order = first_holders(key, part["content"], part["anchor"])
        compared = key == least
        anchor = part["anchor"][order]
        group = np.empty(len(key), np.int64)
        group[order] = np.cumsum(np.diff(anchor, prepend=anchor[:1]) != 0)
        edges = np.flatnonzero(np.diff(group[order], prepend=-1))
        several = np.minimum.reduceat(key[order], edges) < np.maximum.reduceat(key[order], edges)
        several &= np.minimum.reduceat(part["content"][order], edges) < np.maximum.reduceat(part["content"][order], edges)
        crowd = np.bincount(group, compared)[group]
        kept = ~compared | several[group]
    begin = part["begin"].astype(np.int32)
    return pa.table({
        "key": key[kept], "mark": mark[kept], "begin": begin[kept], "end": (begin + part["size"])[kept],
        "anchor": pa.array(part["anchor"].view(np.int32)[kept], mask=~compared[kept]), "crowded": crowd[kept] > CROWD})


def previous_lesser(values: np.ndarray) -> np.ndarray:
    """The nearest place before each with a lesser value, or -1."""
    at = np.arange(-1, len(values) - 1)
    active = np.flatnonzero(at >= 0)
    while len(active):
        active = active[values[at[active]] >= values[active]]
        at[active] = at[at[active]]
        active = active[at[active] >= 0]
    return at


def longest_previous(data: np.ndarray, starts: np.ndarray, key: np.ndarray) -> np.ndarray:
    """How many of the 50 bytes from each start also begin at a start with a lesser key, the most over all of them."""
    strings = np.zeros((len(starts), -(-PASSAGE // 8) * 8), np.uint8)
    strings[:, :PASSAGE] = np.lib.stride_tricks.sliding_window_view(data, PASSAGE)[starts]
    order = np.lexsort(strings.view(">u8").astype(np.uint64).T[::-1])
    strings, key = strings[order, :PASSAGE], key[order]
    before, after = previous_lesser(key), len(key) - 1 - previous_lesser(key[::-1])[::-1]
    longest = np.zeros(len(key), np.int64)
    for other in (before, after):
        has = np.flatnonzero((other >= 0) & (other < len(key)))
        differs = strings[has] != strings[other[has]]
        longest[has] = np.maximum(longest[has], np.where(differs.any(axis=1), differs.argmax(axis=1), PASSAGE))
    result = np.empty_like(longest)
    result[order] = longest
    return result


def compare_pieces(rows: pa.Table) -> pa.Table:
    """The parts of some pieces that pieces of lesser documents hold as well."""
    data, bounds = text_bytes(rows.column("piece"))
    room = np.diff(bounds) - PASSAGE + 1
    row = np.repeat(np.arange(len(room)), room)
    offset = np.arange(len(row)) - np.repeat(np.cumsum(room) - room, room)
    key = rows.column("key").to_numpy()
    found = np.flatnonzero(longest_previous(data, bounds[row] + offset, key[row]) >= PASSAGE)
    first = found[np.flatnonzero((np.diff(found, prepend=-2) != 1) | (np.diff(row[found], prepend=-1) != 0))]
    last = found[np.searchsorted(found, first[1:]) - 1]
    last = np.append(last, found[-1:])
    begin = rows.column("begin").to_numpy()[row[first]]
    return pa.table({"key": key[row[first]], "mark": rows.column("mark").to_numpy()[row[first]],
                     "begin": (begin + offset[first]).astype(np.int32),
                     "end": (begin + offset[last] + PASSAGE).astype(np.int32)})


def piece_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the pieces listed for each text; a crowded one gives each of its 50-byte strings."""
    for batch in batches:
        for rows in slices(batch):
            data, bounds = text_bytes(rows.column("text"))
            pieces = rows.column("pieces")
            listed = pieces.flatten()
            row = np.repeat(np.arange(len(pieces)), pieces.value_lengths().to_numpy())
            begin, end = (listed.field(name).to_numpy().astype(np.int64) for name in ("begin", "end"))
            crowded = listed.field("crowded").to_numpy(zero_copy_only=False)
            copies = np.where(crowded, end - begin - PASSAGE + 1, 1)
            at = np.repeat(np.arange(len(row)), copies)
            begin = begin[at] + np.arange(len(at)) - np.repeat(np.cumsum(copies) - copies, copies)
            size = np.where(crowded[at], PASSAGE, end[at] - begin)
            source = np.repeat(bounds[row[at]] + begin - np.cumsum(size) + size, size) + np.arange(size.sum())
            owner = pa.array(row[at])
            yield pa.RecordBatch.from_pydict({
                "key": rows.column("key").take(owner), "mark": rows.column("mark").take(owner),
                "begin": begin.astype(np.int32), "anchor": listed.field("anchor").take(pa.array(at)),
                "crowded": crowded[at], "piece": binary_array(data[source], size).cast(pa.binary())})


def cut_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the bytes that its spans cover, and counts of both."""
    for batch in batches:
        for rows in slices(batch):
            data, bounds = text_bytes(rows.column("text"))
            spans = rows.column("spans")
            listed = spans.flatten()
            lengths = spans.value_lengths().fill_null(0).to_numpy()
            base = np.repeat(bounds[:-1], lengths)
            depth = np.bincount(base + listed.field("begin").to_numpy(), minlength=len(data) + 1)
            depth -= np.bincount(base + listed.field("end").to_numpy(), minlength=len(data) + 1)
            covered = np.cumsum(depth)[:len(data)] > 0
            starts = covered.copy()
            starts[1:] &= ~covered[:-1]
            edges = bounds[:-1][bounds[:-1] < bounds[1:]]
            starts[edges] = covered[edges]
            removed, runs = (np.diff(np.append(0, np.cumsum(marks))[bounds]) for marks in (covered, starts))
            yield pa.RecordBatch.from_pydict({
                "key": rows.column("doc"), "n_bytes": np.diff(bounds), "n_removed": removed, "n_spans": runs,
                "kept": binary_array(data[~covered], np.diff(bounds) - removed).cast(pa.binary())})


def repeated_spans(texts: DataFrame) -> DataFrame:
    """(key, mark, begin, end) of parts of texts that texts with a lesser key hold as well; parts may overlap.

    ``texts`` has key (a long, never null), mark (tells texts with one key apart) and text.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, count = [], 0
        for batch in batches:
            for rows in slices(batch, limit=1 << 20):
                piece = find_pieces(*text_bytes(rows.column("text")))
                row = piece.pop("row")
                gathered.append(piece | {name: rows.column(name).to_numpy()[row] for name in ("key", "mark")})
                count += len(row)
                if count > GATHERED:
                    yield from send_pieces(gathered, buckets)
                    gathered, count = [], 0
        if count:
            yield from send_pieces(gathered, buckets)

    found = saved(texts.mapInArrow(read, SENT).repartition(buckets, "bucket").groupBy("bucket").applyInArrow(
        settle_pieces, FOUND), "pieces")
    open_pieces = found.where("anchor is not null")
    spans = found.where("anchor is null").select("key", "mark", "begin", "end")
    compared, crowded = open_pieces.agg(F.count("*"), F.count_if("crowded")).first()
    if not compared:
        return spans

    def texts_of(listed: DataFrame) -> DataFrame:
        # All joins are parts of one query, in which Spark deals the texts out by key and mark only once.
        lists = listed.groupBy("key", "mark").agg(
            F.collect_list(F.struct("begin", "end", "anchor", "crowded")).alias("pieces"))
        return texts.join(lists, ["key", "mark"]).mapInArrow(
            piece_texts, "key long, mark int, begin int, anchor int, crowded boolean, piece binary")

    if crowded:
        strings = texts_of(open_pieces.where("crowded"))
        first = strings.groupBy("piece").agg(F.min("key").alias("first"))
        spans = spans.union(strings.join(first, "piece").where("key > first").select(
            "key", "mark", "begin", F.col("begin") + PASSAGE))
    pieces = texts_of(open_pieces.where("not crowded"))
    groups = compared // COMPARED + 1
    dealt = pieces.select("key", "mark", "begin", "piece", F.pmod(F.hash("anchor"), F.lit(groups)).alias("part"))
    return spans.union(dealt.repartition(groups, "part").groupBy("part").applyInArrow(
        compare_pieces, "key long, mark int, begin int, end int"))


def cut_repeated_passages(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Each document without the bytes of 50-byte strings that a document with a lesser key also holds.

    ``key`` is a whole number. The result has it, n_bytes, n_removed, n_spans (runs of removed bytes) and kept, the
    remaining bytes; a cut may fall within a character. All strings are judged on the given texts. Null texts count as
    empty. Rows with one key never cut each other, repeated rows included; rows without a key come after all others.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(LAST)).alias("key"), F.hash(text).alias("mark"),
                        text.alias("text"))
    spans = repeated_spans(texts).groupBy("key", "mark").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    doc = F.when(F.col("key") != LAST, F.col("key")).alias("doc")
    return texts.join(spans, ["key", "mark"], "left").select(doc, "text", "spans").mapInArrow(
        cut_spans, "key long, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("key", key)


def run_cut_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a digest of what is left."""
    cut = cut_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
