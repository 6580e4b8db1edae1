"""MinHash groups against a comparison of all pairs of full sets."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from riverbed.llm import minhash
from tests.llm.rows import documents, prose


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return set(zip(words, words[1:])) if len(words) > 1 else {tuple(words)} - {()}


def brute_groups(sets):
    """Smallest position reachable over pairs with 80% in common."""
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and group[i] != group[j] and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def edited(text, r, edits):
    words = text.split()
    for _ in range(edits):
        words[r.randrange(len(words))] = f"w{r.randrange(10**6)}"
    return " ".join(words)


def test_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(minhash, "PART_ROWS", 8)
    monkeypatch.setattr(minhash, "PART_TEXTS", 5)
    monkeypatch.setattr(minhash, "SHINGLE_CHUNK", 300)
    r = random.Random(3)
    texts = [None, "", " \t ", "One", "one", "ÀÉ x", "a b", "A B", "a b a b"]
    for i in range(10):
        base = prose(i, 150)
        # from well within the limit to beyond it, and chains of edits
        texts += [base, base.upper()] + [edited(base, r, k) for k in (1, 4, 6, 8, 9, 10, 12)]
        for _ in range(4):
            base = edited(base, r, 7)
            texts.append(base)
    crowd = prose(99, 200)
    texts += [edited(crowd, r, r.choice([4, 8, 11])) for _ in range(60)]
    r.shuffle(texts)
    sets = [shingles(t) for t in texts]
    got = {x.id: x for x in minhash.similar_groups(documents(spark, texts)).collect()}
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [got[i].component_id for i in range(len(texts))] == brute_groups(sets)


def test_odd_rows(spark):
    a, b = prose(1, 100), prose(2, 100)
    near = edited(a, random.Random(0), 5)
    rows = [(7, a), (7, a), (None, near), (7, b), (5, near), (None, prose(3, 50)), (None, None), (9, "")]
    docs = documents(spark, rows).withColumns({"id": F.lit("clash"), "node": F.lit(1), "digest": F.lit(2)})
    got = sorted((x.id or 0, x.n_shingles > 50, x.component_id or 0) for x in minhash.similar_groups(docs).collect())
    assert got == sorted([(7, True, 5), (7, True, 5), (0, True, 5), (7, True, 7), (5, True, 5), (0, False, 0), (0, False, 0),
                          (9, False, 9)])
    assert minhash.similar_groups(documents(spark, [])).count() == 0


def test_similar_pairs_are_not_ruled_out():
    r = np.random.default_rng(4)
    a = r.integers(0, 256, (20_000, minhash.VALUES)).astype(np.uint8)
    every = np.arange(len(a))
    for share, least, most in ((0.8, 20_000, 20_000), (0.3, 0, 20)):
        b = np.where(r.random(a.shape) < share, a, r.integers(0, 256, a.shape)).astype(np.uint8)
        assert least <= len(minhash.may_be_similar(a, b, every, every, 80, minhash.MISS)) <= most
