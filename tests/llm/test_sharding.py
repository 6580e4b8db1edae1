"""Shards: equal bytes, slots without gaps, copies together."""

from __future__ import annotations

import zlib
from collections import defaultdict

from riverbed.llm.sharding import document_shards, shard_by_bytes
from tests.llm.rows import documents, prose


def shards_of(spark, texts, n):
    shards = defaultdict(list)
    for r in shard_by_bytes(documents(spark, texts), n).collect():
        assert r.size == len((r.text or "").encode()) + 1
        shards[r.shard].append(r)
    for rows in shards.values():
        assert sorted(r.slot for r in rows) == list(range(len(rows)))
    assert sum(map(len, shards.values())) == len(texts)
    return shards


def test_equal_bytes_with_a_third_of_the_rows_alike(spark):
    texts = [prose(i, 5 + i % 40) for i in range(2000)] + [prose(7, 30)] * 1000 + [None] * 50 + [""]
    shards = shards_of(spark, texts, 8)
    sizes = [sum(r.size for r in rows) for rows in shards.values()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 0.01 * sum(sizes)


def test_small_groups_of_copies_share_a_shard(spark):
    shards = shards_of(spark, [prose(i % 3000, 20) for i in range(9000)], 4)
    where = defaultdict(set)
    for s, rows in shards.items():
        for r in rows:
            where[r.text].add(s)
    assert all(len(s) == 1 for s in where.values())


def test_documents_in_shards(spark, scratch):
    texts = [None, "", "É" * 50, "a b", "a b"] + [prose(i, 20) for i in range(400)]
    documents(spark, texts).write.parquet(scratch + "/documents.parquet")
    placed = document_shards(spark, scratch)
    got = {r.doc_id: r for r in placed.collect()}
    for i, text in enumerate(texts):
        body = (text or "").encode()
        assert (got[i]["size"], got[i].text_crc32, got[i].law, got[i].grown_shard) == (len(body) + 1, zlib.crc32(body), "bytes", None)
    sizes, slots = defaultdict(int), defaultdict(list)
    for r in got.values():
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert sorted(sizes) == list(range(16)) and max(sizes.values()) - min(sizes.values()) <= 300
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert got[3].shard == got[4].shard
    # texts are read, but not exchanged
    exchange = placed._jdf.queryExecution().optimizedPlan().toString().split("Window", 1)[1].splitlines()[1]
    assert "text#" not in exchange


def test_few_rows_and_none(spark):
    shards_of(spark, ["a", None], 8)
    assert shard_by_bytes(documents(spark, []), 4).count() == 0
