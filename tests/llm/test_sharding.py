import zlib

from stockroom.llm import sharding


def test_a_stored_map_is_edited_and_not_drawn_up_anew(spark, tmp_path):
    texts = {i: "é" * (i * 37 % 90) for i in range(3000)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    folder = str(tmp_path / "map")
    first = {r.doc_id: r for r in sharding.assign_shards(docs, 4, folder).collect()}
    for i, row in first.items():
        assert (row["size"], row.text_crc32) == (len(texts[i].encode()) + 8, zlib.crc32(texts[i].encode()))
    again = {r.doc_id: r for r in sharding.assign_shards(docs, 4, folder).collect()}
    assert again == first and sharding.latest_map(spark, folder)[0] == 1
    grown = {r.doc_id: r for r in sharding.assign_shards(docs, 5, folder).collect()}
    assert sharding.latest_map(spark, folder)[0] == 2
    held = [sum(r["size"] for r in grown.values() if r.shard == shard) for shard in range(5)]
    assert max(held) < 1.05 * sum(held) / 5
    # A fifth of the bytes has to move to the new shard.
    assert sum(r["size"] for i, r in grown.items() if r.shard != first[i].shard) < 0.25 * sum(held)
