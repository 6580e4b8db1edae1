"""Packing: exact round trips, room and cost of the sequences."""

from __future__ import annotations

import random

from riverbed.llm import packing
from tests.llm.rows import documents, prose


def test_every_text_comes_back_whole(spark, monkeypatch):
    monkeypatch.setattr(packing, "WINDOW_BYTES", 4000)
    r = random.Random(3)
    texts = [None, "", "  \n", "one", " É deux\n trois ", *[prose(i, r.randint(1, 90)) for i in range(60)],
             prose(99, 1000) + "\n", "same", "same"]
    rows = packing.pack_sequences(documents(spark, texts).repartition(3), capacities=(16, 32, 64)).collect()
    found = {}
    for row in rows:
        assert row.capacity in (16, 32, 64) and row.n_tokens == sum(row.piece_tokens) <= row.capacity
        assert row.capacity == 16 or row.n_tokens > row.capacity // 2
        for doc, n, piece in zip(row.doc_ids, row.piece_tokens, row.pieces):
            assert n == len(piece.split()) + 1
            found.setdefault(doc, []).append(piece)
    assert len({row.sequence_id for row in rows}) == len(rows)
    for i, t in enumerate(texts):
        assert sorted(map(len, found[i])) == sorted(map(len, map(bytes.decode, [p for _, p in packing.pieces((t or "").encode(), 63)])))
        assert "".join(found[i]) == (t or "") if len(found[i]) == 1 else set(found[i]) <= {p.decode() for _, p in packing.pieces(t.encode(), 63)}


def test_pieces_join_to_the_text():
    text = (" a bb  a\n" * 50).encode()
    cut = list(packing.pieces(text, 7))
    assert b"".join(p for _, p in cut) == text and all(n == len(p.split()) <= 7 for n, p in cut)


def test_several_lengths_cost_no_more_than_one():
    r = random.Random(1)
    lengths = sorted((min(8192, int(r.lognormvariate(5, 1.5)) + 1) for _ in range(3000)), reverse=True)
    total = lambda plan: sum(packing.sequence_cost(c) for c, _ in plan)
    plan = packing.cheapest_packing(lengths)
    assert sorted(i for _, items in plan for i in items) == list(range(3000))
    assert total(plan) <= total(packing.cheapest_packing(lengths, (8192,)))
    assert sum(lengths) > 0.95 * sum(c for c, _ in plan)


def test_empty_table(spark):
    assert packing.pack_sequences(documents(spark, [])).count() == 0


def test_ids_beside_a_null_stay_exact(spark):
    rows = packing.pack_sequences(documents(spark, [(2**53 + 1, "a b"), (None, "c"), (-1, "d")]).coalesce(1)).collect()
    assert sorted((i for r in rows for i in r.doc_ids), key=str) == [-1, 2**53 + 1, None]
