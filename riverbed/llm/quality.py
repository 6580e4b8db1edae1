"""Quality classifier for graded ratings: ordinal regression with cumulative links.

One score per text is compared with ordered thresholds, one between each pair of neighbouring
grades.  All grades share the weights of the hashed text features, so few ratings per grade are
enough, and the model gives both the expected grade and the chance of reaching a wanted one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.linear import (REMEMBERED, SLOTS, SparseRows, WordScores, bounded_sample, fit, held_out, log_odds,
                                 minimise, sigmoid, slot)
from riverbed.llm.texts import words_of
from riverbed.sources.tables import read_table

TRAINING_ROWS = 12_000
SHRINK = 3e-5
WANTED_GRADE = 1.0
LEAST_CHANCE = 0.5

# one letter per kind of byte: A, a (with all non-ASCII), 0; white space and marks stay
_KINDS = bytes(0x61 if b >= 0x80 or chr(b).islower() else 0x41 if chr(b).isupper() else 0x30 if chr(b).isdigit() else b
               for b in range(256))


class _Shapes(dict):
    """Shape of a token: its kinds of characters with runs drawn together, such as ``Aa,``."""

    def __missing__(self, token: bytes) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        kinds = token.translate(_KINDS)
        shape = self[token] = bytes(b for b, before in zip(kinds, b"\0" + kinds) if b != before)
        return shape


def _share(part: int, whole: int) -> bytes:
    """A share in steps of a factor of two: 0 for over a half, 1 for over a quarter and so on."""
    return b"%d" % min(8, (whole // max(1, part)).bit_length() - 1)


def _form_slots(text: bytes | None, shapes: _Shapes) -> list[int]:
    """How the text is written: the shares of its tokens' shapes, of repeats and of distinct tokens."""
    tokens = (text or b"").split()
    if not tokens:
        return []
    n = len(tokens)
    found = [slot(b"shape", s + b" " + _share(c, n)) for s, c in Counter(map(shapes.__getitem__, tokens)).items()]
    repeats = sum(a == b for a, b in zip(tokens, tokens[1:]))
    size = b"%d " % min(12, n.bit_length())
    return found + [slot(b"repeats", _share(repeats, n) if repeats else b"none"),
                    slot(b"distinct", size + b"%d" % (8 * len(set(tokens)) // n))]


def _word_slots(word: bytes) -> list[int]:
    return [slot(b"w", word)]


@dataclass
class QualityModel:
    """``grades`` in order; ``thresholds[k]`` lies between grades ``k`` and ``k + 1``."""

    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def at_least(self, scores: np.ndarray) -> np.ndarray:
        """For each score, the chance of every grade but the lowest or a higher one."""
        return sigmoid(scores[:, None] - self.thresholds[None, :])


def _train(rows: pd.DataFrame) -> np.ndarray:
    """Weights, thresholds, grades and, last, the number of grades."""
    grades, rank = np.unique(rows["grade"].to_numpy(float), return_inverse=True)
    k = len(grades)
    if k < 2:
        return np.concatenate([np.zeros(SLOTS), grades, [k]])
    texts = SparseRows(list(rows["slots"]))
    lean = log_odds(texts, rank / (k - 1))
    texts = texts.scaled(lean)
    edge = lambda x: np.concatenate([x[:1], x[0] + np.cumsum(np.exp(x[1:]))])

    def gradient(x: np.ndarray) -> np.ndarray:
        z, cuts = texts.scores(x[:SLOTS]), edge(x[SLOTS:])
        upper = np.where(rank < k - 1, sigmoid(cuts[np.minimum(rank, k - 2)] - z), 1.0)
        lower = np.where(rank > 0, sigmoid(cuts[np.maximum(rank, 1) - 1] - z), 0.0)
        chance = np.maximum(upper - lower, 1e-9)
        by_cut = (np.bincount(rank, -upper * (1 - upper) / chance, k)[:-1]
                  + np.bincount(rank, lower * (1 - lower) / chance, k)[1:]) / len(z)
        after = np.cumsum(by_cut[::-1])[::-1]  # a gap moves its own threshold and all above it
        return np.concatenate([texts.gradient((1 - upper - lower) / len(z)) + SHRINK * x[:SLOTS],
                               after[:1], after[1:] * np.exp(x[SLOTS + 1:])])

    x = minimise(gradient, np.zeros(SLOTS + k - 1))
    return np.concatenate([x[:SLOTS] * lean, edge(x[SLOTS:]), grades, [k]])


def fit_quality(rated: DataFrame, id_col: str = "doc_id", text_col: str = "text", grade_col: str = "quality",
                training_rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit on a sample of at most about ``training_rows`` rows whose grade is not null.

    Any number of numeric grades may occur.  With one grade only the model gives that grade to
    every text; without any rating it has no grades.
    """
    sample = bounded_sample(rated.where(F.col(grade_col).isNotNull()), training_rows, id_col)

    @F.pandas_udf("array<int>")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        shapes = _Shapes()
        for texts in batches:
            yield pd.Series([_form_slots(t, shapes) + [s for w in set(words_of(t)) for s in _word_slots(w)]
                             for t in texts])

    x = fit(sample.select(F.col(grade_col).cast("double").alias("grade"),
                          features(F.col(text_col).cast("binary")).alias("slots")), _train)
    k = int(x[-1]) if len(x) else 0
    return QualityModel(x[:SLOTS] if k else np.zeros(SLOTS), x[SLOTS:len(x) - k - 1], x[len(x) - k - 1:-1])


def with_quality(docs: DataFrame, model: QualityModel, wanted: float = WANTED_GRADE, text_col: str = "text",
                 out_col: str = "quality_score") -> DataFrame:
    """``docs`` with struct ``out_col``: ``expected`` grade and ``chance`` of grade ``wanted`` or better.

    Null and empty texts get what the thresholds alone say.  Without any grades both fields are
    null.  A column named ``out_col`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("expected double, chance double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        m = shared.value
        words, shapes, weights = WordScores(_word_slots, m.weights), _Shapes(), m.weights.tolist()
        reached = int(np.searchsorted(m.grades, wanted))
        for texts in batches:
            z = np.array([sum(weights[s] for s in _form_slots(t, shapes))
                          + sum(map(words.__getitem__, set(words_of(t)))) for t in texts], float)
            if not len(m.grades):
                yield pd.DataFrame({"expected": [None] * len(z), "chance": [None] * len(z)}, dtype=float)
                continue
            tail = np.hstack([np.ones((len(z), 1)), m.at_least(z), np.zeros((len(z), 1))])
            yield pd.DataFrame({"expected": m.grades[0] + tail[:, 1:-1] @ np.diff(m.grades), "chance": tail[:, reached]})

    return docs.withColumn(out_col, score.asNondeterministic()(F.col(text_col).cast("binary")))


def learned_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> QualityModel:
    """The model of the rated documents that are not held out."""
    return fit_quality(docs.select(id_col, "text").where(~held_out(id_col)).join(labels.select(id_col, "quality"), id_col))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that are unlikely to be good, by what their rated rows teach."""
    scored = with_quality(docs, learned_quality(docs, labels), out_col="_quality")
    return scored.where(F.coalesce(F.col("_quality.chance") >= LEAST_CHANCE, F.lit(True))).drop("_quality")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document, its chance of being good, and whether that is enough to keep it."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    q = F.col("quality_score")
    return with_quality(docs, learned_quality(docs, read_table(spark, data_dir, "labels"))).select(
        "doc_id", held_out("doc_id").alias("held_out"), q.expected.alias("expected_grade"),
        q.chance.alias("good_chance"), F.coalesce(q.chance >= LEAST_CHANCE, F.lit(True)).alias("keep"))
