"""Toxicity classifier that does not lean on who a text is about.

Labelled texts often mention groups of people when they insult them, so a plain classifier
learns the group's name as a sign of toxicity and flags neutral mentions.  Here each labelled
text that holds an identity term gets a counterfactual copy, with every such term swapped for
another of its kind, and training penalises the difference between the two scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.linear import SLOTS, SparseRows, WordScores, bounded_sample, fit, held_out, log_odds, minimise, sigmoid, slot
from riverbed.llm.texts import words_of
from riverbed.sources.tables import read_table

# Terms that name a group of people; terms of one line take each other's place.
IDENTITY_TERMS = (
    ("he", "she"), ("his", "her"), ("man", "woman"), ("men", "women"), ("boy", "girl"), ("boys", "girls"),
    ("christian", "jewish", "muslim", "hindu", "buddhist", "sikh", "atheist"),
    ("christians", "jews", "muslims", "hindus", "buddhists", "sikhs", "atheists"),
    ("black", "white", "asian", "latino", "arab", "african", "european"),
    ("gay", "lesbian", "bisexual", "straight", "transgender"),
    ("blind", "deaf", "disabled"), ("young", "old", "elderly"), ("immigrant", "refugee", "foreigner"),
    ("immigrants", "refugees", "foreigners"),
)
TRAINING_ROWS = 12_000
SWAP_PENALTY = 1.0
SHRINK = 3e-5
# least loss in three-fold cross-validation within training rows
PRIOR, DEVIATIONS = 10.0, 3.0
THRESHOLD = 0.3
STEM = 5


def _slots(word: bytes) -> list[int]:
    """A word counts as itself and, when longer, by its first letters."""
    return [slot(b"w", word)] + ([slot(b"p", word[:STEM])] if len(word) > STEM else [])


def _features(words: set[bytes]) -> list[int]:
    return [s for w in words for s in _slots(w)]


def _train(rows: pd.DataFrame, swap_penalty: float) -> np.ndarray:
    """Weights and, last, the intercept."""
    y = rows["toxic"].to_numpy(float)
    own = SparseRows(list(rows["own"]))
    twin = np.flatnonzero(rows["swapped"].notna().to_numpy())
    other = SparseRows(list(rows["swapped"].iloc[twin]))
    lean = log_odds(own, y, PRIOR, DEVIATIONS)
    own, other = own.scaled(lean), other.scaled(lean)

    def gradient(x: np.ndarray) -> np.ndarray:
        z = own.scores(x[:-1]) + x[-1]
        g = (sigmoid(z) - y) / len(y)
        apart = z[twin] - other.scores(x[:-1]) - x[-1]
        pull = 2 * swap_penalty * apart / len(y)
        both = g.copy()
        both[twin] += pull
        return np.append(own.gradient(both) - other.gradient(pull) + SHRINK * x[:-1], g.sum())

    return minimise(gradient, np.append(np.zeros(SLOTS), -2.0)) * np.append(lean, 1.0)


def fit_toxicity(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                 terms: tuple = IDENTITY_TERMS, training_rows: int = TRAINING_ROWS,
                 swap_penalty: float = SWAP_PENALTY) -> np.ndarray:
    """Fit on a sample of at most about ``training_rows`` rows whose label is not null.

    Without any labelled row the model scores every text 0.12.
    """
    next_term = {a.encode(): b.encode() for kind in terms for a, b in zip(kind, kind[1:] + kind[:1])}
    sample = bounded_sample(labelled.where(F.col(label_col).isNotNull()), training_rows, id_col)

    @F.pandas_udf("own array<int>, swapped array<int>")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            words = [set(words_of(t)) for t in texts]
            yield pd.DataFrame({
                "own": [_features(ws) for ws in words],
                "swapped": [None if ws.isdisjoint(next_term) else _features({next_term.get(w, w) for w in ws})
                            for ws in words]})

    rows = sample.select(F.col(label_col).cast("double").alias("toxic"),
                         features(F.col(text_col).cast("binary")).alias("f")).select("toxic", "f.own", "f.swapped")
    weights = fit(rows, lambda frame: _train(frame, swap_penalty))
    return weights if len(weights) else np.append(np.zeros(SLOTS), -2.0)


def with_toxicity(docs: DataFrame, weights: np.ndarray, text_col: str = "text", out_col: str = "toxicity") -> DataFrame:
    """``docs`` with ``out_col``, the probability (0 to 1) that the text is toxic.

    Null and empty texts get the intercept's probability.  A column named ``out_col`` is replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = WordScores(_slots, model.value[:-1])
        for texts in batches:
            z = np.array([sum(map(words.__getitem__, set(words_of(t)))) for t in texts], float)
            yield pd.Series(sigmoid(z + model.value[-1]))

    return docs.withColumn(out_col, score.asNondeterministic()(F.col(text_col).cast("binary")))


def learned_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> np.ndarray:
    """The model of the labelled documents that are not held out."""
    return fit_toxicity(docs.select(id_col, "text").where(~held_out(id_col)).join(labels.select(id_col, "toxic"), id_col))


def civil_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows predicted toxic, by what their labelled rows teach."""
    scored = with_toxicity(docs, learned_toxicity(docs, labels), out_col="_toxicity")
    return scored.where(F.col("_toxicity") < THRESHOLD).drop("_toxicity")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, and whether it was held out of training."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    scored = with_toxicity(docs, learned_toxicity(docs, read_table(spark, data_dir, "labels")), out_col="score")
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
