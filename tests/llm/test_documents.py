"""Document operators on small made-up tables, against plain versions or the library they stand for."""

import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from stockroom.llm import (ann, encoding, near_duplicates, packing, quality, records, sharding, token_counts, tokens,
                           toxicity)

PROSE = "The quick brown fox jumps over the lazy dog, and then it rests under a tree by the quiet river."
# Made-up texts: missing, empty, blank, repeated, long without spaces, mixed scripts, special strings.
TEXTS = [None, "", " \n\t", PROSE, PROSE, "a" * 5000, "it's  <|endoftext|> x", "Ünï 中文 😀 é b 12",
         "### ***\n" * 4, PROSE + " Then night fell.", "one two", "one two"]


@pytest.fixture(scope="module")
def docs(spark):
    # The other columns have names that the operators use themselves.
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, key string, n_tokens int").repartition(3)


def path(name):
    return tokens.tokenizer_path(name)


def library_ids(name):
    encoder = tokens.chunk_encoder(path(name)).tokenizer
    return [e.ids for e in encoder.encode_batch([t or "" for t in TEXTS], add_special_tokens=False)]


def test_packed_pieces_hold_each_id_once(docs):
    pieces = packing.pack_documents(docs, path("word_bpe_49k.json"), length=16)
    joined = {}
    for row in pieces.orderBy("doc_id", "start").collect():
        assert row.start == len(joined.get(row.doc_id, b"")) // 4
        joined[row.doc_id] = joined.get(row.doc_id, b"") + row.ids
    assert [np.frombuffer(joined[i], "<u4").tolist() for i in range(len(TEXTS))] == [
        ids + [1] for ids in library_ids("word_bpe_49k.json")]
    lengths = [len(r.ids) // 4 for r in packing.join_pieces(pieces).orderBy("sequence_id").collect()]
    assert set(lengths[:-1]) == {16} and 0 < lengths[-1] <= 16
    assert packing.pack_documents(docs.limit(0), path("word_bpe_49k.json")).count() == 0


def test_records_read_back_in_key_order(spark, docs, tmp_path):
    records.write_records(docs, str(tmp_path / "files"), path("byte_bpe_50k.json"))
    index = records.write_index(spark, str(tmp_path / "files"), str(tmp_path / "index"))
    want = [ids + [2] for ids in library_ids("byte_bpe_50k.json")]
    for row in index.collect():  # a shuffled reader seeks like this
        with open(row.file.removeprefix("file:"), "rb") as file:
            key, ids = records.read_record(file, row.offset, row.length)
        assert (key, ids.tolist()) == (row.key, want[key])
    damaged = bytearray(records.frame(1, np.arange(3, dtype="<u2")))
    damaged[-6] ^= 1
    with pytest.raises(ValueError):
        records.record_at(bytes(damaged), 0)


def test_ids_stay_the_same_when_the_memory_is_full(monkeypatch):
    texts = pa.array([t or "" for t in TEXTS])
    encoder = tokens.LibraryEncoder(path("byte_bpe_50k.json"))
    first, counts = encoder.encode(texts)
    again, _ = encoder.encode(texts)
    monkeypatch.setattr(tokens, "REMEMBERED", 3)
    anew, _ = encoder.encode(texts)
    assert first.tolist() == again.tolist() == anew.tolist() == sum(library_ids("byte_bpe_50k.json"), [])
    # Chunks with one hash are told apart by their bytes.
    monkeypatch.setattr(tokens, "chunk_hashes", lambda chunks: np.zeros(len(chunks), np.uint64))
    assert encoder.encode(texts)[0].tolist() == first.tolist() and counts.sum() == len(first)


def test_long_words_do_not_fill_the_memory(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 50_000)
    encoder = tokens.LibraryEncoder(path("byte_bpe_50k.json"))
    for i in range(30):  # made-up words of 10,000 letters
        encoder.encode(pa.array([f"{i:04}".translate(str.maketrans("0123456789", "abcdefghij")) * 2500]))
        assert encoder.memory.chunks.nbytes < 70_000


def test_records_without_a_key_come_first_and_starts_cross_files(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(records, "RECORDS_PER_FILE", 2)
    rows = [(5, "five words are in here"), (None, "no key"), (2, None), (9, "two words"), (2, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    records.write_records(docs, str(tmp_path / "files"), path("byte_bpe_50k.json"))
    starts = records.file_starts(records.write_index(spark, str(tmp_path / "files"), str(tmp_path / "index")))
    read = records.read_records(spark, str(tmp_path / "files")).join(starts, "file").collect()
    assert starts.count() >= 3
    before = 0
    for row, key in zip(sorted(read, key=lambda r: r.first + r.before), [None, 2, 2, 5, 9], strict=True):
        assert (row.first + row.before, row.key) == (before, key)
        before += row.n_tokens


def test_matrix_encoding_equals_the_library_and_decodes(docs):
    ranks = path("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=encoding.PATTERN, special_tokens={},
                                mergeable_ranks=encoding.matrix_encoder(ranks).ranks)
    for row in encoding.decode_texts(encoding.encode_texts(docs, ranks), ranks).collect():
        text = TEXTS[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert row.decoded.decode() == text


def test_counted_tokens_equal_the_library(docs):
    counted = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, path("word_bpe_49k.json")).collect()}
    assert [counted[i] for i in range(len(TEXTS))] == [len(ids) for ids in library_ids("word_bpe_49k.json")]


def test_quality_counts_and_cleaning(docs):
    rows = {r.doc_id: r for r in quality.score_lines(docs).collect()}
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
        assert (rows[i].n_words, rows[i].word_chars, rows[i].n_repeat_words) == (
            len(words), sum(map(len, words)), len(repeated))
    assert rows[8].n_dup_lines == 3 and rows[3].kept and not rows[0].kept
    cleaned = quality.clean_documents(docs)
    assert cleaned.columns == docs.columns and {r.doc_id for r in cleaned.collect()} == {3, 4, 9}


def test_near_duplicates_equal_a_plain_version(docs):
    sets = {}
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    for row in near_duplicates.near_duplicate_groups(docs).collect():
        alike = [j for j, s in sets.items() if s and len(s & sets[row.doc_id]) >= 0.75 * len(s | sets[row.doc_id])]
        assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), min(alike, default=row.doc_id))


def test_links_across_components_suffice_to_join_them():
    words = [f"w{i}" for i in range(100)]
    texts = [" ".join(words[i:i + 60]) for i in (0, 4, 8, 12, 40)]  # all but the last overlap enough with the next
    links = near_duplicates.joining_links(pa.array(texts), np.arange(5))
    assert len(links) == 3
    reached = {0}
    for _ in links:
        reached |= {i for link in links if reached & set(link) for i in link}
    assert reached == {0, 1, 2, 3}


def test_shards_have_near_equal_bytes_and_gapless_slots(spark, docs, tmp_path):
    placed = sharding.assign_shards(docs, 3, str(tmp_path / "map")).collect()
    assert len(placed) == len(TEXTS)
    for shard in {r.shard for r in placed}:
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(r.text_crc32 == zlib.crc32((TEXTS[r.doc_id] or "").encode()) for r in placed)
    sizes = {slot: 10 + slot % 7 for slot in range(400)}
    before = sharding.place_slots(sizes, 4)
    after = sharding.place_slots(sizes, 5, before)
    moved = [s for s in sizes if before[s] != after[s]]
    held = np.bincount([after[s] for s in sizes], [sizes[s] for s in sizes])
    assert len(moved) < 120 and held.max() < 1.05 * held.mean()


def test_toxicity_separates_texts_kept_from_training(spark):
    rng = np.random.default_rng(0)
    plain = ["river", "stone", "garden", "window", "music", "paper", "summer", "bridge", "letter", "market"]
    marked = ["zorgblat", "quixfemp", "vlimdork"]  # made-up words in place of insults

    def text(toxic):
        words = [*rng.choice(plain, 40), *(rng.choice(marked, 3) if toxic else ())]
        return " ".join(rng.permutation(words))

    rows = spark.createDataFrame([(i, text(i % 3 == 0), int(i % 3 == 0)) for i in range(400)],
                                 "doc_id long, text string, toxic int")
    model = toxicity.train(rows.where("doc_id < 300"))
    scored = toxicity.score_toxicity(rows.where("doc_id >= 300"), model).collect()
    assert np.mean([r.predicted == (r.doc_id % 3 == 0) for r in scored]) > 0.95
    nothing = toxicity.train(rows.limit(0))
    odd = spark.createDataFrame([(1, None), (1, ""), (2, "zorgblat")], "doc_id long, text string")
    assert [r.predicted for r in toxicity.score_toxicity(odd, nothing).collect()] == [0, 0, 0]


def test_toxic_words_of_a_rare_language_are_learned():
    rng = np.random.default_rng(2)
    # Made-up words in place of two languages and their insults.
    plain = [[b"river", b"stone", b"garden", b"window"], [b"fluvo", b"petrak", b"hortil", b"fenestu"]]
    marked = [[b"zorgblat", b"quixfemp"], [b"vlimdork", b"wubjask"]]

    def text(language, toxic):
        return [*rng.choice(plain[language], 30), *(rng.choice(marked[language], 3) if toxic else ())]

    # One in 25 toxic texts is in the second language.
    model = toxicity.fit([text(i % 25 == 0, True) for i in range(500)], [text(i % 5 == 0, False) for i in range(1500)])
    texts = pa.array([b" ".join(text(1, i < 20)).decode() for i in range(40)])
    assert ((toxicity.scores(texts, model)[0] >= 0.5) == (np.arange(40) < 20)).all()


def test_nearest_neighbours_of_odd_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(300, 8)))]
    rows += [(i, [1.0] * 8) for i in range(300, 360)]  # one vector many times
    rows += [(400, None), (401, [0.0] * 8), (402, [float("nan")] * 8), (403, [None] + [1.0] * 7), (None, [2.0] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = ann.nearest_neighbours(table, table.where("vec_id % 20 = 0")).collect()
    exact = ann.nearest_neighbours(table, table.where("vec_id % 20 = 0"), exact=True).collect()
    good = {i: np.array(v) for i, v in rows[:360]}
    hits = 0
    for query in range(0, 360, 20):
        best = sorted((i for i in good if i != query), key=lambda i: (-round(float(good[i] @ good[query]), 9), i))[:20]
        mine = [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query]
        assert len(mine) == 20
        assert [r.vec_id for r in sorted(exact, key=lambda r: r["rank"]) if r.query_id == query] == best
        hits += len(set(best) & set(mine))
    assert hits >= 0.9 * 20 * 18
    assert ann.nearest_neighbours(table.limit(0), table).count() == 0


def test_pipeline_keeps_columns_and_packs_what_is_left(spark, docs, monkeypatch):
    import corpus_pipeline

    kept = docs
    labels = spark.createDataFrame([(3, 0), (9, 0)], "doc_id long, toxic int")
    monkeypatch.setattr(type(spark.read), "parquet", lambda *_: labels)
    for _, stage in corpus_pipeline.STAGES[:2]:
        kept = stage(spark, kept, "")
    monkeypatch.undo()
    kept = near_duplicates.drop_near_duplicates(kept)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {3}
