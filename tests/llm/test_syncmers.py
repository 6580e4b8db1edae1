"""Closed syncmers: the definition, independence of context, and likeness of edited texts."""

from __future__ import annotations

import numpy as np

from riverbed.llm import syncmers
from tests.llm.rows import documents, prose


def found(text: str) -> dict:
    at, hashes = syncmers.closed_syncmers(np.frombuffer(text.encode(), np.uint8))
    return dict(zip(at.tolist(), hashes.tolist()))


def test_anchors_follow_the_definition():
    text = prose(1, 80)
    piece = {}
    for i in range(len(text) - 5):
        word = int.from_bytes(text[i:i + 6].encode(), "big")
        piece[i] = int(syncmers._mix(np.array([word], np.uint64))[0])
    want = [i for i in range(len(text) - 15) if min(piece[j] for j in range(i, i + 11)) in (piece[i], piece[i + 10])]
    assert sorted(found(text)) == want


def test_anchors_of_a_passage_do_not_depend_on_what_is_around():
    passage, before = prose(2, 50), prose(3, 20)
    own, moved = found(passage), found(before + passage + prose(4, 9))
    assert own and all(moved[i + len(before)] == h for i, h in own.items())


def test_fingerprints_do_not_depend_on_batches(monkeypatch):
    texts = [prose(i, 60).encode() for i in range(9)] + [b"", b"short", b"x" * 500]
    whole = syncmers.fingerprints(texts)
    monkeypatch.setattr(syncmers, "CHUNK", 100)
    assert syncmers.fingerprints(texts) == whole == [syncmers.fingerprints([t])[0] for t in texts]


def test_likeness_follows_shared_text(spark):
    a, b = prose(5, 900), prose(6, 900)
    texts = [a, a[:len(a) // 2] + b[:len(a) // 2], b, a, None, "", "tiny", "tinx"]
    prints = syncmers.fingerprints([(t or "").encode() for t in texts])
    table = spark.createDataFrame([(prints[0], p) for p in prints] + [(prints[4], prints[5]), (prints[6], prints[7])], "a string, b string")
    near = [r.n for r in table.select(syncmers.likeness(table.a, table.b).alias("n")).collect()]
    assert near[0] == near[3] == near[8] == 1 and 0.35 < near[1] < 0.65 and near[2] < 0.1 and near[4] == near[9] == 0


def test_columns(spark):
    docs = documents(spark, [prose(7, 30), None])
    row, none = docs.orderBy("doc_id").select(syncmers.fingerprint(docs.text).alias("f"), syncmers.anchors(docs.text).alias("a")).collect()
    assert {x.position: x.hash % 2**64 for x in row.a} == found(prose(7, 30)) and len(row.f) == 256
    assert none.a == [] and set(none.f) == {"0"}
