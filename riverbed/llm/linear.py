"""Linear text models over hashed features: bounded training samples, fitting and scoring."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# slots of hashed features
SLOTS = 1 << 18
# word scores a task remembers before it starts afresh
REMEMBERED = 400_000
STEPS = 200


def held_out(doc_id: str) -> Column:
    """True for the quarter of the ids that no model learns from (CRC-32 of the id's text mod 4 is 2)."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def bounded_sample(df: DataFrame, rows: int, key: str, text: str | None = None) -> DataFrame:
    """About ``rows`` rows of ``df``, or all when it has fewer; the same ones every time, by a hash of ``key``.

    Rows without a key go by their ``text``.
    """
    share = min(1.0, rows / max(1, df.count()))
    chosen_by = [F.col(key)] + ([F.when(F.col(key).isNull(), F.col(text))] if text else [])
    return df.where(F.pmod(F.xxhash64(*chosen_by), F.lit(1 << 30)) < int(share * (1 << 30)))


def slot(kind: bytes, value: bytes) -> int:
    return crc32(value, crc32(kind)) % SLOTS


class SparseRows:
    """Feature slots and values of many rows, multiplied with dense vectors."""

    def __init__(self, slots: list, values: list | None = None):
        lengths = np.array([len(x) for x in slots], np.int64)
        self.count = len(slots)
        self.row = np.repeat(np.arange(self.count), lengths)
        self.slot = np.concatenate([*slots, []]).astype(np.int64)
        self.value = np.ones(len(self.slot)) if values is None else np.concatenate([*values, []]).astype(float)

    def scaled(self, by_slot: np.ndarray) -> SparseRows:
        """The same rows with every slot's values multiplied; slots scaled to nothing are left out."""
        out, keep = SparseRows([]), by_slot[self.slot] != 0
        out.count, out.row, out.slot = self.count, self.row[keep], self.slot[keep]
        out.value = self.value[keep] * by_slot[out.slot]
        return out

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.slot], self.count)

    def gradient(self, by_row: np.ndarray) -> np.ndarray:
        return np.bincount(self.slot, self.value * by_row[self.row], SLOTS)


def log_odds(rows: SparseRows, label: np.ndarray, prior: float = 5.0, deviations: float = 4.0) -> np.ndarray:
    """How each slot leans to label 1, as log odds against the average.

    ``prior`` is how many average rows each slot is taken to have been seen in besides its own.
    Slots whose count of ones is within ``deviations`` standard deviations of chance get 0, so a
    model scaled by this doesn't learn rows by heart through their rare words.
    """
    share = np.clip(label.mean(), 1e-6, 1 - 1e-6)
    ones, seen = rows.gradient(label), rows.gradient(np.ones(len(label)))
    lean = np.log((ones + prior * share) / (seen - ones + prior * (1 - share))) - np.log(share / (1 - share))
    chance = np.sqrt(np.maximum(seen * share * (1 - share), 1e-9))
    return np.where(np.abs(ones - seen * share) < deviations * chance, 0.0, lean)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def minimise(gradient: Callable[[np.ndarray], np.ndarray], start: np.ndarray, steps: int = STEPS,
             rate: float = 0.1) -> np.ndarray:
    """Adam with a decaying rate from ``start`` along ``gradient``."""
    x, m, v = start.astype(float), 0.0, 0.0
    for t in range(1, steps + 1):
        g = gradient(x)
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        x = x - rate * (1 - (t - 1) / steps) * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.99 ** t)) + 1e-8)
    return x


def fit(features: DataFrame, train: Callable[[pd.DataFrame], np.ndarray]) -> np.ndarray:
    """Run ``train`` on a bounded table of features in one task and return its weights."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = list(batches)
        if frames:
            yield pd.DataFrame({"weights": [train(pd.concat(frames, ignore_index=True)).astype(np.float32).tobytes()]})

    rows = features.repartition(1).mapInPandas(run, "weights binary").collect()
    return np.frombuffer(bytes(rows[0].weights), np.float32).astype(float) if rows else np.zeros(0)


class WordScores(dict):
    """Score of each word under ``weights``, worked out when first asked for."""

    def __init__(self, slots_of: Callable[[bytes], list[int]], weights: np.ndarray):
        super().__init__()
        self.slots_of, self.weights = slots_of, weights.tolist()

    def __missing__(self, word: bytes) -> float:
        if len(self) >= REMEMBERED:
            self.clear()
        w = self.weights
        score = self[word] = sum(w[i] for i in self.slots_of(word))
        return score
