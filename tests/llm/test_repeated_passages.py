import re

import numpy as np
import pytest

from stockroom.llm import repeated_passages


def plain_cut(rows):
    """What each (key, text) row keeps, the number of runs removed from it, by looking at every 50-byte string."""
    last = 1 << 63
    texts = [(last if key is None else key, (text or "").encode()) for key, text in rows]
    least = {}
    for key, text in texts:
        for i in range(len(text) - 49):
            least[text[i:i + 50]] = min(key, least.get(text[i:i + 50], key))
    result = []
    for key, text in texts:
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - 49):
            if least[text[i:i + 50]] < key:
                gone[i:i + 50] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        result.append((None if key == last else key, len(text), int(gone.sum()), int((np.diff(gone.astype(int)) == -1).sum()), kept))
    return sorted(result, key=repr)


def made_up_rows():
    """Texts of shared and own passages, with runs of one letter, repeated rows and missing values."""
    rng = np.random.default_rng(3)
    words = ["ba", "né", "to", "mi", "sula", "ko", "渡る"]

    def words_of(count):
        return " ".join(rng.choice(words, count))

    shared = [words_of(n) for n in (15, 18, 25, 60)] + ["a" * 130, "ab" * 40]
    rows = [(int(rng.integers(0, 60)), " ".join([words_of(rng.integers(0, 12)), *rng.choice(shared, rng.integers(0, 4)),
                                               words_of(rng.integers(0, 9))])) for _ in range(90)]
    long = "".join(rng.choice(shared, 200))
    return rows + rows[:5] + [(None, shared[3]), (None, shared[3] + "x"), (61, None), (62, ""), (3, "a" * 49), (1, long),
                              (70, long[7:] + "b" * 60), (-5, shared[2])]


def crowd_early(monkeypatch, crowd):
    """Count an anchor as crowded from ``crowd`` differing pieces on."""
    settle = repeated_passages.settle_pieces
    monkeypatch.setattr(repeated_passages, "CROWD", crowd)
    # A function that its module no longer holds is sent to tasks whole, with the limit as it is here.
    monkeypatch.setattr(repeated_passages, "settle_pieces", lambda rows: settle(rows))


@pytest.mark.parametrize("crowd", [repeated_passages.CROWD, 3])
def test_cuts_equal_a_plain_version(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeated_passages, "COMPARED", 50)
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", 5000)
    crowd_early(monkeypatch, crowd)
    rows = made_up_rows()
    docs = spark.createDataFrame([(key, text, "x", 0) for key, text in rows],
                                 "doc_id long, text string, mark string, begin int").repartition(3)
    found = [tuple(r[:4]) + (bytes(r.kept),) for r in repeated_passages.cut_repeated_passages(docs).collect()]
    assert sorted(found, key=repr) == plain_cut(rows)
    assert repeated_passages.cut_repeated_passages(docs.limit(0)).count() == 0


def test_texts_are_shuffled_once_though_anchors_are_crowded(spark, monkeypatch, tmp_path):
    crowd_early(monkeypatch, 1)
    spark.createDataFrame(made_up_rows(), "doc_id long, text string").write.parquet(str(tmp_path / "docs"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        cut = repeated_passages.cut_repeated_passages(spark.read.parquet(str(tmp_path / "docs")))
        cut.collect()
        plan = cut._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(re.findall(r"ReusedExchange \[key#\d+L?, mark#\d+, text#\d+\]", plan)) >= 2, plan


def test_nearest_lesser_entries():
    values = np.random.default_rng(5).integers(0, 9, 300)
    want = [max((j for j in range(i) if values[j] < values[i]), default=-1) for i in range(300)]
    assert repeated_passages.previous_lesser(values).tolist() == want
