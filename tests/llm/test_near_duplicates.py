import random

import pytest

from stockroom.llm import near_duplicates


def test_rows_with_repeated_or_missing_keys_are_judged_one_by_one(spark):
    # Made-up texts. Key 2 has a copy of the first text and one of its own.
    first, own, keyless = "one two three four five six", "red green blue white black grey", "a b c d e f g"
    rows = [(1, first), (1, first), (2, first), (2, own), (None, keyless), (None, keyless), (None, own), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = near_duplicates.drop_near_duplicates(docs).collect()
    assert sorted(map(tuple, left), key=str) == sorted([(1, first), (2, own), (None, keyless), (3, None)], key=str)
    groups = near_duplicates.near_duplicate_groups(docs).collect()
    assert len(groups) == len(rows) and sum(r.kept for r in groups) == 4


def plain_groups(texts, start):
    """The least id reachable from each text, by comparing the word shingles of every two texts."""
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, one in enumerate(sets):
        for j in range(i):
            both = len(one & sets[j])
            if 100 * both >= 75 * (len(one) + len(sets[j]) - both):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {start + i: start + find(i) for i in range(len(texts))}


@pytest.mark.parametrize("rows", [4, 1000])
def test_chains_of_near_copies_equal_a_plain_version(spark, monkeypatch, rows):
    # Made-up texts: windows that move along one long run of words, mostly by small steps.
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", rows)
    rng, at, texts = random.Random(3), 0, []
    for _ in range(1500):
        at += rng.choice([1, 1, 1, 1, 2, 3]) if rng.random() < 0.99 else rng.randint(10, 25)
        texts.append(" ".join(f"w{at + i}" for i in range(80)))
    want = plain_groups(texts, 7)
    docs = spark.createDataFrame(list(enumerate(texts, 7)), "doc_id long, text string").repartition(4)
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert found == want and 1 < len(set(want.values())) < 100


def test_copies_for_blocks_grow_with_the_bucket(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 10)
    buckets = spark.range(2000).selectExpr("1L as bucket", "id", "2000L as size")
    members = spark.range(2000).selectExpr("id", "50L as n_shingles")
    labels = spark.range(1985).selectExpr("id as node", "0L as component")
    open_ = near_duplicates.unsettled(buckets, labels, members)
    met = near_duplicates.dealt_to_blocks(open_).groupBy("i", "j").count().collect()
    main, rest = 199, 2  # blocks of the one component, and of the 15 members apart from it
    assert {(r.i, r.j) for r in met} == {(0, 1), *((i, rest + j) for i in range(rest) for j in range(main))}
    assert sum(r["count"] for r in met) == 1985 * rest + 15 * (main + rest - 1)


def test_buckets_with_the_same_members_are_compared_once(spark):
    buckets = spark.createDataFrame([(b, i, 3) for b, ids in ((5, (1, 2, 3)), (6, (1, 2, 3)), (7, (1, 2, 4))) for i in ids],
                                    "bucket long, id long, size long")
    labels = spark.createDataFrame([(1, 1), (2, 1)], "node long, component long")
    members = spark.range(1, 5).selectExpr("id", "50L as n_shingles")
    found = near_duplicates.unsettled(buckets, labels, members).collect()
    assert {(r.bucket, r.id, r.component) for r in found} == {(5, 1, 1), (5, 2, 1), (5, 3, 3), (7, 1, 1), (7, 2, 1), (7, 4, 4)}
