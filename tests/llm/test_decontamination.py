"""Benchmark matches against a brute-force search for every window."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from riverbed.llm import decontamination
from tests.llm.rows import documents, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items):
    words, hit, found, longest = plain_words(text), set(), set(), 0
    for item, t in items:
        ws = plain_words(t)
        for i in range(max(1, len(ws) - 9) if ws else 0):
            window = ws[i:i + 10]
            for p in range(len(words) - len(window) + 1):
                if words[p:p + len(window)] == window:
                    hit |= set(range(p, p + len(window)))
                    found.add(str(item))
                    n = len(window)
                    while p + n < len(words) and ws[i + n:i + n + 1] == [words[p + n]]:
                        n += 1
                    longest = max(longest, n)
    return len(words), len(hit), longest, sorted(found)


def test_matches_equal_brute_force_for_any_number_of_blocks(spark, monkeypatch):
    items = [(i, prose(i, 8 + i * 3, "abÉ9")) for i in range(10)] + [(20, "Short item"), (21, ""), (22, None), (3, prose(3, 17, "abÉ9"))]
    bench = spark.createDataFrame(items + [(None, prose(1, 11))], "item_id long, text string")
    cut = items[7][1].split()
    texts = [None, "", "...", prose(50, 40), "x, " + items[5][1].upper().replace(" ", " - ") + " y",
             prose(51, 30) + " " + " ".join(cut[3:14]) + " z", " ".join(cut[3:12]), items[0][1], "a SHORT; item. short item",
             " ".join(t or "" for _, t in items), (items[4][1] + " ") * 3,
             " ".join(cut[:10] + items[6][1].split()[5:15]), "ab " * 30]
    items.append((30, "ab " * 14))
    bench = bench.unionByName(spark.createDataFrame(items[-1:], bench.schema))
    want = [brute(t, items) for t in texts]
    for size in (1 << 20, 150):
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", size)
        rows = decontamination.benchmark_matches(documents(spark, texts), bench).orderBy("doc_id").collect()
        assert [(r.matches.n_words, r.matches.n_hit, r.matches.longest, r.matches["items"]) for r in rows] == want


def test_search_in_many_small_shards(monkeypatch):
    import pandas as pd
    monkeypatch.setattr(decontamination, "SHARD_WORDS", 3)
    index = decontamination.BenchmarkSuffixes([("a", b"p q r"), ("b", b"q r s t")], 3)
    none = pd.Series([None] * 4, dtype=object)
    got = decontamination._search(index, pd.Series([b"x p q r s", b"q r", None, b"q r s t t"]), none, none, none)
    assert list(got.n_hit) == [4, 0, 0, 4] and list(got["items"]) == [["a", "b"], [], [], ["b"]]


def test_removal_keeps_columns_and_clean_rows(spark):
    passage = prose(1, 12)
    docs = documents(spark, [passage, "clean text", None, "see " + passage, "clean text"]).withColumn("matches", F.lit(1))
    bench = spark.createDataFrame([(1, passage)], "item_id long, text string")
    kept = decontamination.without_benchmark_text(docs, bench)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 4]
    assert decontamination.without_benchmark_text(docs, bench.limit(0)).count() == 5
    assert decontamination.without_benchmark_text(docs.limit(0), bench).count() == 0
