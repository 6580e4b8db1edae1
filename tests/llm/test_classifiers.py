"""Held-out accuracy of the text classifiers on small tables of invented texts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from riverbed.llm import quality, toxicity
from riverbed.llm.linear import bounded_sample
from tests.llm.rows import documents, prose


def labelled(spark, rows, name):
    texts = documents(spark, [t for t, _ in rows])
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(rows)], f"doc_id long, {name} double")
    return texts.join(labels, "doc_id")


def test_toxicity_ignores_who_is_mentioned(spark):
    """The insults and groups are chosen for the test: here mostly insulting texts name the group."""
    rows = []
    for i in range(300):
        bad = i % 3 == 0
        group = "Muslims" if bad and i % 2 == 0 or i % 25 == 1 else "people"
        rows.append((f"{prose(i, 30)} {group} {'vile scoundrel' if bad else 'nice'} {prose(i + 1000, 10)}", float(bad)))
    table = labelled(spark, rows, "toxic")
    asked = documents(spark, ["muslims live here", "christians live here", "people live here", "a vile scoundrel", None, ""])
    scores = {}
    for penalty in (0.0, 5.0):
        w = toxicity.fit_toxicity(table, swap_penalty=penalty)
        scores[penalty] = [r.toxicity for r in toxicity.with_toxicity(asked, w).orderBy("doc_id").collect()]
    plain, fair = scores[0.0], scores[5.0]
    assert plain[0] - plain[2] > 2 * abs(fair[0] - fair[2]) and abs(fair[0] - fair[1]) < 0.1
    assert fair[3] > 0.8 and fair[4] == fair[5] and max(fair[:3]) < 0.3


def test_toxicity_without_labels_and_with_clashing_columns(spark):
    table = labelled(spark, [("a", None), ("b", None)], "toxic")
    docs = documents(spark, ["x", None]).withColumn("toxicity", F.lit("old"))
    out = toxicity.with_toxicity(docs, toxicity.fit_toxicity(table))
    assert out.columns == docs.columns and all(0 < r.toxicity < 0.3 for r in out.collect())
    assert toxicity.with_toxicity(docs.limit(0), np.zeros(toxicity.SLOTS + 1)).count() == 0


def test_quality_orders_four_grades_of_unseen_texts(spark):
    def text(i, grade):  # the better the grade, the fewer words are junk
        return " ".join(w + "%%%" * (j % 4 >= grade) for j, w in enumerate(prose(i, 60).split()))

    model = quality.fit_quality(labelled(spark, [(text(i, i % 4), float(i % 4)) for i in range(400)], "quality"))
    assert list(model.grades) == [0, 1, 2, 3] and (np.diff(model.thresholds) > 0).all()
    asked = documents(spark, [text(1000 + i, i % 4) for i in range(80)])
    rows = quality.with_quality(asked, model, wanted=2).orderBy("doc_id").collect()
    off = [abs(r.quality_score.expected - i % 4) for i, r in enumerate(rows)]
    assert np.mean(off) < 0.3
    assert all((r.quality_score.chance > 0.5) == (i % 4 >= 2) for i, r in enumerate(rows))


def test_quality_with_odd_rows(spark):
    docs = documents(spark, [None, "", "x " * 50_000])
    for grades, want in (([], {None}), ([2.0, 2.0, 2.0], {2.0})):
        table = labelled(spark, [("t", g) for g in grades] + [(None, None)], "quality")
        rows = quality.with_quality(docs, quality.fit_quality(table), wanted=2).collect()
        assert {r.quality_score.expected for r in rows} == want


def test_shapes_see_the_whole_token():
    shapes = quality._Shapes()
    assert shapes[b"a" * 70 + b"1"] == b"a0" and shapes[b"a1a1a1a1"] == b"a0a0a0a0"


def test_rows_without_an_id_are_sampled_too(spark):
    rows = spark.range(20_000).select(F.lit(None).cast("long").alias("doc_id"), F.col("id").cast("string").alias("text"))
    assert 20 < bounded_sample(rows, 100, "doc_id", "text").count() < 300
