"""SimHash groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from riverbed.llm import components, simhash
from riverbed.llm.components import connected_components
from tests.llm.rows import documents, prose


def plain_fingerprint(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def brute_groups(prints):
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, p in prints.items():
            for j, q in prints.items():
                if (p ^ q).bit_count() <= 3 and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    return group


def test_groups_equal_brute_force(spark):
    base = [prose(i, 150) for i in range(12)]
    r = random.Random(5)
    texts = [None, "", " \t ", "One", "one", "ÀÉ ß word joined x y", "A b", *base, *base[:3]]
    for t in base[:8]:
        words = t.split()
        for _ in range(4):
            words[r.randrange(len(words))] = "other"
            texts.append(" ".join(words).upper())
    rows = {i: t for i, t in enumerate(texts)}
    got = {r.id: r for r in simhash.near_duplicate_groups(documents(spark, texts)).collect()}
    prints = {i: plain_fingerprint(t) for i, t in rows.items()}
    assert {i: r.fingerprint % 2**64 for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == brute_groups(prints)


def test_close_fingerprints_in_parts_keep_every_group(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PART_ROWS", 16)
    r = random.Random(1)
    centre = r.getrandbits(64)
    prints = {centre ^ (1 << a) ^ (1 << b) for a in range(0, 64, 5) for b in range(a + 1, 64, 7)}
    prints |= {r.getrandbits(64) for _ in range(60)}
    prints = dict(enumerate(sorted(prints)))
    table = spark.createDataFrame([(p - 2**64 if p >> 63 else p, i) for i, p in prints.items()],
                                  "fingerprint long, id long")
    groups = {x.node: x.component for x in connected_components(simhash.close_fingerprints(table)).collect()}
    assert {i: groups.get(i, i) for i in prints} == brute_groups(prints)


@pytest.mark.parametrize("radius", [0, 1, 3, 6])
def test_bit_planes_find_exactly_the_pairs_within_the_radius(radius):
    rng = np.random.default_rng(radius)
    x = rng.integers(0, 2**63, 128).astype(np.uint64)
    x[1:60] = x[0] ^ (np.uint64(1) << rng.integers(0, 64, 59).astype(np.uint64)) ^ (
        np.uint64(7) << rng.integers(0, 60, 59).astype(np.uint64))
    planes = np.stack([np.packbits((x >> np.uint64(b) & np.uint64(1)).astype(np.uint8), bitorder="little")
                       .view(np.uint64) for b in range(64)])
    hit, masks = simhash.within_radius(planes, np.repeat(x, 2), np.tile([0, 1], 128), radius)
    got = {(int(h) // 2, int(h) % 2 * 64 + b) for h, m in zip(hit, masks) for b in range(64) if int(m) >> b & 1}
    assert got == {(i, j) for i in range(128) for j in range(128) if (int(x[i]) ^ int(x[j])).bit_count() <= radius}


def test_odd_rows_and_hash_equals_sparks(spark):
    empty = simhash.near_duplicate_groups(documents(spark, []))
    assert empty.columns == ["id", "fingerprint", "component_id"] and empty.count() == 0
    repeated = documents(spark, [(7, "x y z"), (7, "x y z"), (None, "x y z"), (None, "alone here now")]).withColumns(
        {"id": F.lit("clash"), "fingerprint": F.lit(1), "component_id": F.lit(2)})
    rows = simhash.near_duplicate_groups(repeated).collect()
    assert sorted((r.id is None, r.component_id or 0) for r in rows) == [(False, 7), (False, 7), (True, 0), (True, 7)]
    same = spark.range(1).select(simhash.simhash(F.lit("x y")).alias("p"), F.xxhash64(F.lit("x y")).alias("h")).first()
    assert same.p == same.h


def test_only_near_duplicates_are_removed(spark):
    text, other = prose(1, 40), prose(2, 40)
    rows = [(1, text), (5, text), (5, other), (7, prose(3, 40)), (7, prose(3, 40)), (None, other), (None, prose(4, 40)), (None, prose(4, 40))]
    docs = documents(spark, rows).withColumns({"row": F.lit("clash"), "doc": F.lit(1), "fingerprint": F.lit(2)})
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted(
        [(1, text), (5, other), (7, prose(3, 40)), (0, prose(4, 40))])


def test_rows_without_an_id_link_others(spark, monkeypatch):
    centre = 0x0F0F_1234_5678_9ABC
    prints = {"a": centre ^ 0b111, "b": centre, "c": centre ^ 0b111_000}  # a and c are 6 bits apart
    table = spark.createDataFrame([("a", 1), ("b", None), ("c", 2)], "text string, doc_id long")
    monkeypatch.setattr(simhash, "simhash", lambda text, _: F.element_at(F.create_map(
        *[F.lit(x) for pair in prints.items() for x in pair]), text))
    assert {r.component_id for r in simhash.near_duplicate_groups(table).collect()} == {1}


@pytest.mark.parametrize("edges_per_task", [components.LOCAL_EDGES, 40])
def test_components_of_a_long_chain_and_a_hub(spark, monkeypatch, edges_per_task):
    monkeypatch.setattr(components, "LOCAL_EDGES", edges_per_task)
    edges = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(200, 300)] + [(5, 5), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(51)}, 100: 100, **{i: 100 for i in range(200, 300)}}
