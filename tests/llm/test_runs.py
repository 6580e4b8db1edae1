"""Periodic runs against a search over every start and period."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from riverbed.llm import runs
from tests.llm.rows import documents


def plain_runs(words):
    best = {}
    for period in range(1, len(words)):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period) and (start == 0 or words[start - 1] != words[start - 1 + period]):
                best.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1) if end - start > period else start + 1
    return sorted((s, n, p) for (s, n), p in best.items())


def made_up_texts(seed, count):
    """Random words with repeated passages, some of them nested or touching."""
    r = random.Random(seed)
    out = []
    for _ in range(count):
        words = []
        while len(words) < r.choice([3, 30, 200]):
            part = [r.choice("abcdefgh") for _ in range(r.randint(1, 9))]
            if r.random() < 0.3:
                part = part * r.randint(2, 6) + [r.choice("xyz")]
            whole = part * r.choice([1, 1, 1, 2, 5, 9])
            words += whole[:r.randint(1, len(whole))]
        out.append(words)
    return out


@pytest.mark.parametrize("seed", range(6))
def test_runs_equal_a_search_of_all_periods(seed):
    texts = [[w.encode() for w in t] for t in made_up_texts(seed, 60)] + [[], [b"a"] * 5, [b"a"] * 6, [b"a", b"b"] * 300]
    got = runs._text_runs(texts)
    for words, found in zip(texts, got):
        assert sorted(found) == plain_runs(words)


def test_long_periodic_texts_stay_cheap():
    line = [b"line", b"of", b"ten", b"words", b"with", b"no", b"word", b"in", b"it", b"twice"]
    texts = [[b"w"] * 50_000, line * 5_000, [x for i in range(3_000) for x in [*line, b"%d" % i]]]
    assert runs._text_runs(texts) == [[(0, 50_000, 1)], [(0, 50_000, 10)], []]


def test_text_columns(spark):
    texts = [None, "", " \t", "a " * 7 + "b", "É\x0bé " * 8, "x a b a b a b a b a y", "one two three", "a " * 7 + "b"]
    docs = documents(spark, texts).select("doc_id", runs.periodic_runs(F.col("text")).alias("r"))
    got = docs.select("doc_id", "r.*").orderBy("doc_id").collect()
    assert [[tuple(x) for x in r.runs] for r in got] == [
        [], [], [], [(0, 7, 1)], [(0, 16, 2)], [(1, 9, 2)], [], [(0, 7, 1)]]
    assert [r.collapsed for r in got] == ["", "", "", "a b", "É é", "x a b y", "one two three", "a b"]
    assert documents(spark, []).select(runs.periodic_runs(F.col("text"))).count() == 0
