"""Document fingerprints from closed syncmers.

Every run of ``K`` bytes of a text is looked at by itself: it is an anchor when the smallest of the
hashes of its ``S``-byte pieces is that of its first or last piece.  Whether a run is an anchor
depends on its own bytes only, so a passage keeps its anchors wherever it is pasted, which makes
them fit for matching positions between texts.  A fingerprint keeps the smallest anchor hash in
each of many bins; the share of equal bins estimates how much two texts have in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

K = 16
S = 6
BINS = 128
# bytes of text hashed at once
CHUNK = 1 << 20

_MIX_A, _MIX_B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX_A
    return (x ^ (x >> np.uint64(29))) * _MIX_B


def closed_syncmers(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``positions, hashes`` of the anchors in an array of bytes."""
    n = len(data) - K + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    two = data[:-1].astype(np.uint64) << np.uint64(8) | data[1:]
    four = two[:-2] << np.uint64(16) | two[2:]
    pieces = _mix(four[:-2] << np.uint64(16) | two[4:])
    width = K - S + 1
    low, span = pieces, 1
    while span < width:  # smallest of ever more neighbouring pieces
        step = min(span, width - span)
        low, span = np.minimum(low[:-step], low[step:]), span + step
    at = np.flatnonzero((pieces[:n] == low) | (pieces[width - 1:] == low))
    eight = four[:-4] << np.uint64(32) | four[4:]
    return at, _mix(_mix(eight[at]) + eight[at + K - 8])


def _chunks(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``bytes, starts, owners``: texts or overlapping parts of long ones, some at a time."""
    parts, owners, size = [], [], 0
    for i, text in enumerate(texts):
        for lo in range(0, max(1, len(text) - K + 1), CHUNK):
            parts.append(text[lo:lo + CHUNK + K - 1])
            owners.append(i)
            size += len(parts[-1])
            if size >= CHUNK:
                yield np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0] + [len(p) for p in parts]), np.array(owners)
                parts, owners, size = [], [], 0
    if parts:
        yield np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0] + [len(p) for p in parts]), np.array(owners)


def fingerprints(texts: list[bytes]) -> list[str]:
    """Two hex digits per bin; ``00`` marks a bin without anchors."""
    none = np.uint64(2**64 - 1)
    lowest = np.full(len(texts) * BINS, none)
    for data, starts, owners in _chunks(texts):
        at, hashes = closed_syncmers(data)
        part = np.searchsorted(starts, at, "right") - 1
        inside = at + K <= starts[part + 1]  # runs across two texts are no runs
        np.minimum.at(lowest, owners[part[inside]] * BINS + (hashes[inside] % np.uint64(BINS)).astype(np.int64),
                      hashes[inside] // np.uint64(BINS))
    bins = lowest.reshape(len(texts), BINS)
    for i in np.flatnonzero((bins == none).all(1)):
        if texts[i]:  # too short for an anchor: the whole text is one
            h = xxhash.xxh64_intdigest(texts[i])
            bins[i, h % BINS] = h // BINS
    codes = np.where(bins == none, 0, bins % np.uint64(255) + np.uint64(1)).astype(np.uint8)
    return [row.tobytes().hex() for row in codes]


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text column: :data:`BINS` times two hex digits, all 0 for null and empty texts."""

    @F.pandas_udf("string")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(fingerprints([t or b"" for t in texts]), dtype=object)

    return run.asNondeterministic()(text.cast("binary"))


def anchors(text: Column) -> Column:
    """The anchors of a text column in order, as ``position`` (in bytes) and ``hash``."""

    @F.pandas_udf("array<struct<position:long,hash:long>>")
    def run(texts: pd.Series) -> pd.Series:
        found = (closed_syncmers(np.frombuffer(t or b"", np.uint8)) for t in texts)
        return pd.Series([[{"position": int(p), "hash": int(h)} for p, h in zip(at, hashes.view(np.int64))]
                          for at, hashes in found], dtype=object)

    return run.asNondeterministic()(text.cast("binary"))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share (0 to 1) of text that two fingerprints have in common; 1 for equal ones."""

    @F.pandas_udf("double")
    def run(left: pd.Series, right: pd.Series) -> pd.Series:
        x, y = (np.frombuffer(bytes.fromhex("".join(s)), np.uint8).reshape(-1, BINS) for s in (left, right))
        filled = ((x > 0) | (y > 0)).sum(1)
        same = np.where(filled, ((x == y) & (x > 0)).sum(1) / np.maximum(filled, 1), 1.0)
        overlap = np.clip((same - 1 / 255) / (1 - 1 / 255), 0, 1)  # bins also agree by chance
        return pd.Series(2 * overlap / (1 + overlap))

    return run(a, b)
