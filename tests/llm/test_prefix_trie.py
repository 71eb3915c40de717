import hashlib
import re

import numpy as np
import pytest

from stockroom.llm import prefix_trie


def plain_trie(rows, more=()):
    """All nodes of the trie, by listing every prefix of every conversation."""
    convs = {c: [] for c in more if c is not None} | {r[0]: [] for r in rows if r[0] is not None}
    for conv, turn, role, text in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[1] is not None, r[1] or 0)):
        convs[conv].append((role or "", text or ""))
    members = {}
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    result = []
    for path, inside in members.items():
        subtree = [p for p in members if p[:len(path)] == path]
        parents = {p[:-1] for p in members if p}
        ends = ",".join(map(str, sorted(c for c in inside if len(convs[c]) == len(path))))
        result.append((min(inside), len(path), min(members[path[:-1]]) if path else None, len(inside),
                       sum(len(p) == len(path) + 1 for p in subtree), sum(p not in parents for p in subtree),
                       sum((len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in subtree if p),
                       hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(result, key=str)


def made_up_turns():
    rng = np.random.default_rng(4)
    texts = ["go on", "why", "", None, "a  b\tc", "\n"]  # made-up turns
    rows = [(conv, turn, str(rng.choice(["user", "assistant"])) if rng.random() < 0.9 else None,
             texts[int(rng.choice(6, p=[0.5, 0.2, 0.1, 0.1, 0.05, 0.05]))])
            for conv in range(-3, 90) for turn in range(int(rng.integers(1, 9)))]
    rows += [(200 + conv, turn, "user", "same") for conv in range(40) for turn in range(3)]
    return rows + [(300, turn, "user", "same") for turn in range(150)] + [(301, None, "user", "same"), (None, 1, "user", "x")]


@pytest.mark.parametrize("size", [prefix_trie.SHARD_ROWS, 10])
def test_nodes_equal_a_plain_version(spark, monkeypatch, size):
    monkeypatch.setattr(prefix_trie, "SHARD_ROWS", size)
    rows, more = made_up_turns(), [0, 500, 501, None]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, path string")
    found = prefix_trie.prefix_trie(turns.repartition(5), spark.createDataFrame([(c,) for c in more], "conv_id long"))
    assert sorted(map(tuple, found.collect()), key=str) == plain_trie(rows, more)


def test_no_conversations_and_none_with_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_trie(turns).count() == 0
    only = prefix_trie.prefix_trie(turns, spark.createDataFrame([(7,), (3,)], "conv_id long")).collect()
    assert [tuple(r) for r in only] == plain_trie([], [7, 3])
