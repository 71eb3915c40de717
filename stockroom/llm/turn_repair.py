"""Repair of conversations whose turns are damaged or do not alternate.

The roles of a sound conversation are nothing, or an optional system turn and then user and assistant
in turn. A conversation is aligned to every length that such a sequence can have, by edit distance: a
turn is kept, given another role or deleted, and empty turns are inserted. All lengths end alike, so
they share one table of costs for the turns that are left. A quick repair sets the first cost to beat,
and the table holds only the band of cells that a cheaper one can pass.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INSERT, REROLE, DELETE, TRUNCATED = 2, 2, 3, 1
#: More than any repair costs.
NEVER = 1 << 40
ROLES = {"u": "user", "a": "assistant"}
LEGAL = {"su", "ua", "au"}
LAST_CHARACTER = re.compile(r"[^\x20\x09-\x0D](?=[\x20\x09-\x0D]*\Z)")
REPAIRED = ("conv_id {}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
            "repaired array<struct<role: string, text: string>>")


def find_faults(turns: list[tuple[str, str]]) -> str:
    """One letter for each turn, its first fault: blank, duplicate of an earlier turn, truncated, or none (-)."""
    seen, faults = set(), []
    for turn in turns:
        last = LAST_CHARACTER.search(turn[1])
        faults.append("b" if not last else "d" if turn in seen else "-" if last[0] in ".!?" else "t")
        seen.add(turn)
    return "".join(faults)


def quick_cost(initials: tuple[str, ...], faults: str) -> int:
    """The cost of a sound repair found in one pass, which inserts what is missing before each turn."""
    cost, expected = 0, "u"
    for initial, fault in zip(initials, faults):
        if fault in "bd":
            cost += DELETE
            continue
        cost += TRUNCATED * (fault == "t")
        if initial not in ROLES:
            cost, initial = cost + REROLE, expected
        if initial != expected:
            cost += INSERT
        expected = "a" if initial == "u" else "u"
    return cost + INSERT * (expected == "a")


@lru_cache(maxsize=100_000)
def cheapest_edits(initials: tuple[str, ...], faults: str) -> tuple[int, str, str]:
    """The least cost of a repair, its edits and the roles' initials it gives.

    Edits are K (keep), R (give another role), D (delete) and I (insert); of equally cheap ones the
    first in ASCII order is taken.
    """
    count, bound = len(faults), quick_cost(initials, faults)
    fewer = bound // DELETE  # the band: how many more turns than places may be left, and how many fewer
    width = fewer + bound // INSERT + 1
    stay = [{letter: NEVER if fault in "bd" else REROLE * (initial != letter) + TRUNCATED * (fault == "t")
             for letter in ROLES} for initial, fault in zip(initials, faults)]
    # costs[i][k]: turns from i on against the last (count - i - fewer + k) places, which end in "a".
    costs = np.full((count + 1, width), NEVER)
    costs[count, fewer:] = INSERT * np.arange(width - fewer)
    steps = INSERT * np.arange(width)
    for i in range(count - 1, -1, -1):
        left = count - i - fewer + np.arange(width)
        cost = np.where(left % 2, stay[i]["a"], stay[i]["u"]) + costs[i + 1]
        cost[:-1] = np.minimum(cost[:-1], DELETE + costs[i + 1, 1:])
        cost[left < 0] = NEVER
        costs[i] = np.minimum(np.minimum.accumulate(cost - steps) + steps, NEVER)

    def cost_of(i: int, left: int) -> int:
        k = left - count + i + fewer
        return int(costs[i, k]) if 0 <= k < width else NEVER

    def trace(i: int, left: int) -> str:
        edits = []
        while i < count or left:
            cost, letter = cost_of(i, left), "a" if left % 2 else "u"
            if i < count and cost == DELETE + cost_of(i + 1, left):
                edit, i = "D", i + 1
            elif left and cost == INSERT + cost_of(i, left - 1):
                edit, left = "I", left - 1
            else:
                edit, i, left = "K" if initials[i] == letter else "R", i + 1, left - 1
            edits.append(edit)
        return "".join(edits)

    lengths = range(0, count + bound // INSERT + 1, 2)
    targets = [(cost_of(0, left), 0, left, "") for left in lengths]
    for i in range(min(count, fewer + 1)):  # turn i opens as the system's, those before it go
        if initials[i] == "s" and faults[i] in "-t":
            opening = DELETE * i + TRUNCATED * (faults[i] == "t")
            targets += [(opening + cost_of(i + 1, left), i + 1, left, "D" * i + "K") for left in lengths[1:]]
    least = min(targets)[0]
    audit, system, left = min((before + trace(i, left), "s" * bool(before), left)
                              for cost, i, left, before in targets if cost == least)
    return least, audit, system + "ua" * (left // 2)


def apply_edits(turns: list[tuple[str, str]], audit: str, letters: str) -> list[tuple[str, str]]:
    """The turns after the edits."""
    given, places, result = iter(turns), iter(letters), []
    for edit in audit:
        turn = ("", "") if edit == "I" else next(given)
        if edit != "D":
            letter = next(places)
            result.append(turn if edit == "K" else (ROLES[letter], turn[1]))
    return result


def repair_turns(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conversation: its faults, the cheapest repair and the repaired turns.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may name more conv_ids, which then have no turns.
    Turns are ordered by turn, nulls first, equal ones by role and text. Null roles and texts count as empty, and rows
    without a conv_id make up one conversation. gaps counts missing turn numbers between the least and the greatest;
    blank, duplicate and truncated count turns by their first fault, and illegal counts neighbours whose roles cannot
    follow each other. Blank and duplicate turns are always deleted, and each truncated turn that stays adds 1 to the
    cost. A conversation without turns needs no repair. One conversation must fit in a task.
    """
    said = F.struct("turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    number = F.col("turn")
    gathered = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(said)).alias("turns"),
        F.coalesce(F.max(number) - F.min(number) + 1 - F.size(F.collect_set(number)), F.lit(0)).cast("long").alias("gaps"))
    if conversations is not None:
        known = conversations.select(F.col("conv_id").alias("known")).distinct()
        gathered = known.join(gathered, F.col("known").eqNullSafe(F.col("conv_id")), "left").select(
            F.col("known").alias("conv_id"), "turns", "gaps")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for turns, gaps in zip(batch.column("turns").to_pylist(), batch.column("gaps").to_pylist()):
                said = [(turn["role"], turn["text"]) for turn in turns or ()]
                initials, faults = tuple(role[:1] for role, _ in said), find_faults(said)
                cost, audit, letters = cheapest_edits(initials, faults)
                rows.append((gaps or 0, *map(faults.count, "bdt"),
                             sum(a + b not in LEGAL for a, b in zip(initials, initials[1:])), cost, audit,
                             [{"role": role, "text": text} for role, text in apply_edits(said, audit, letters)]))
            kinds = [pa.int64()] * 6 + [pa.string(), pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))]
            columns = list(zip(*rows)) or [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), *(pa.array(c, kind) for c, kind in zip(columns, kinds))],
                ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return gathered.select("conv_id", "turns", "gaps").mapInArrow(run, REPAIRED.format(kind))
