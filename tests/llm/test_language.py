"""Language identification on small invented languages, and Viterbi against all paths."""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import functions as F

from riverbed.llm import language
from tests.llm.rows import documents, prose

ALPHABETS = {"aa": "abcde", "bb": "cdefg", "el": "αβγδε", "ru": "абвгд"}


def model_of(spark):
    rows = [(i * 4 + k, prose(i * 4 + k, 40, letters), name) for i in range(30) for k, (name, letters) in enumerate(ALPHABETS.items())]
    return language.fit_languages(spark.createDataFrame(rows + [(999, None, "aa"), (998, "x", None)], "doc_id long, text string, lang string"))


def test_unseen_mixed_and_odd_texts(spark):
    texts = [prose(900 + i, 25, letters) for i, letters in enumerate(ALPHABETS.values())]
    mixed = prose(950, 30, ALPHABETS["aa"]) + ". " + prose(951, 20, ALPHABETS["bb"]) + " 12 " + prose(952, 10, ALPHABETS["el"])
    docs = documents(spark, [*texts, mixed, None, "", "12 + 3", "漢字"]).withColumn("language", F.lit(0))
    out = language.with_language(docs, model_of(spark))
    assert out.columns == docs.columns
    rows = [r.language for r in out.orderBy("doc_id").collect()]
    assert [r.main for r in rows[:4]] == list(ALPHABETS) and all(r.share == 1 for r in rows[:4])
    assert [s.language for s in rows[4].spans] == ["aa", "bb", "el"]
    assert all(abs(s.words - n) <= 1 for s, n in zip(rows[4].spans, (30, 20, 10)))
    assert [(r.main, r.share, r.spans) for r in rows[5:8]] == [("und", 0.0, [])] * 3 and rows[8].main in ALPHABETS


def test_nothing_learned(spark):
    docs = documents(spark, ["text"])
    model = language.fit_languages(docs.limit(0))
    assert language.with_language(docs, model).first().language.main == "und"


def test_paths_are_the_best_of_all():
    rng = np.random.default_rng(4)
    scores = rng.normal(0, 2, (9, 3)).astype(np.float32)
    lengths = np.array([3, 0, 5, 1, 4])
    words = rng.integers(0, 9, lengths.sum())
    got = np.split(language.best_paths(scores, words, lengths, 1.5), np.cumsum(lengths)[:-1])
    value = lambda own, path: sum(scores[w, k] for w, k in zip(own, path)) - 1.5 * sum(a != b for a, b in zip(path, path[1:]))
    for own, path in zip(np.split(words, np.cumsum(lengths)[:-1]), got):
        assert np.isclose(value(own, path), max(value(own, p) for p in product(range(3), repeat=len(own))), atol=1e-4)
