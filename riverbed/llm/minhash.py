"""MinHash near-duplicates with sequential Bayesian verification.

Texts are sets of word shingles, linked when their sets have enough in common; links are followed to
whole groups.  A signature keeps the smallest value of many hash functions over the set, and two
signatures agree in about the share that the sets have in common.  Texts that agree in a whole band
of the signature are candidates.  Their signatures are compared some values at a time, and a pair is
given up once the chance that it is similar enough falls below a miss probability.  What is left is
verified on the full sets.

Pairs are never written out for a whole bucket.  Every text is first verified against two leaders from
its buckets.
Only texts of different groups that still share a bucket are compared pair by pair, in parts of bounded
size, and a part returns no more links than join its groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.components import connected_components, merge_groups
from riverbed.sources.sinks import stored
from riverbed.sources.tables import read_table

# a pair with 80% in common shares none of 40 bands of 5 values with a chance of 1 in 8 million
BANDS, BAND_VALUES = 40, 5
VALUES = BANDS * BAND_VALUES
LEAST_PERCENT = 80
MISS = 1e-7
# signature values compared before a pair is judged again
STEP = 40
# signatures, and full texts, compared with as many others in one piece of work
PART_ROWS = 4096
PART_TEXTS = 512
# distinct shingles counted at once
SHINGLE_CHUNK = 1 << 13
# words whose hashes a task remembers before it starts afresh
REMEMBERED = 400_000

_RANDOM = np.random.default_rng(20).integers(0, 2**64, (3, VALUES), np.uint64)
_FACTOR, _SHIFT, _MIX = _RANDOM | np.uint64(1)
# added to the keys of each band, so that bands don't share buckets
_BAND = _RANDOM[1, :BANDS]


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def shingle_hashes(words: list[bytes], known: dict[bytes, int]) -> np.ndarray:
    """Distinct 64-bit hashes of pairs of neighbouring words; a single word is a shingle by itself."""
    h = np.array([known[w] for w in words], np.uint64)
    if len(h) > 1:
        h = (h[:-1] * _FACTOR[0] + _SHIFT[0]) ^ (h[1:] * _FACTOR[1])
        h = (h ^ h >> np.uint64(29)) * _FACTOR[2]
    return np.unique(h)


def smallest_values(hashes: np.ndarray) -> np.ndarray:
    low = np.full(VALUES, 2**64 - 1, np.uint64)
    for i in range(0, len(hashes), 1024):
        np.minimum(low, (hashes[i:i + 1024] * _FACTOR[:, None] + _SHIFT[:, None]).min(1), out=low)
    return low


@lru_cache(32)
def _shingles(text: bytes) -> frozenset:
    words = text.lower().split()
    return frozenset(zip(words, words[1:])) if len(words) > 1 else frozenset(words)


def similar_sets(a: bytes, b: bytes, percent: int) -> bool:
    """At least ``percent`` of the shingles of either text are in both."""
    common = len(_shingles(a) & _shingles(b))
    return 100 * common >= percent * (len(_shingles(a)) + len(_shingles(b)) - common) > 0


@lru_cache
def fewest_matches(percent: int, miss: float) -> list[int]:
    """After each step of comparing: the agreeing values below which a pair is similar with a chance under ``miss``.

    All similarities are taken as equally likely beforehand.  One byte of a value is compared, so
    values that differ still agree once in 256 times.
    """
    similarity = (np.arange(2000) + 0.5) / 2000
    agree = similarity + (1 - similarity) / 256
    out = []
    for n in range(STEP, VALUES + 1, STEP):
        m = np.arange(n + 1)[:, None]
        likely = m * np.log(agree) + (n - m) * np.log1p(-agree)
        likely = np.exp(likely - likely.max(1, keepdims=True))
        chance = likely[:, similarity >= percent / 100].sum(1) / likely.sum(1)
        out.append(int(np.argmax(chance >= miss)))
    return out


def may_be_similar(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray, percent: int, miss: float) -> np.ndarray:
    """Numbers of the pairs ``a[i], b[j]`` of signatures that can't be ruled out."""
    left, matches = np.arange(len(i)), np.zeros(len(i), np.int64)
    for step, fewest in enumerate(fewest_matches(percent, miss)):
        part = slice(step * STEP, (step + 1) * STEP)
        matches = matches + (a[i[left], part] == b[j[left], part]).sum(1)
        keep = matches >= fewest
        left, matches = left[keep], matches[keep]
    return left


def _bytes(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint8).reshape(len(column), VALUES)


def verified(pairs: DataFrame, sets: DataFrame, percent: int, miss: float) -> DataFrame:
    """The ``pairs`` of ``a, b`` that are similar, by signature first and then on the full sets.

    ``b`` is looked up first: where many pairs share ``a``, their partition is then large enough to be split.
    """
    @F.pandas_udf("boolean")
    def similar(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for sign_a, sign_b, text_a, text_b in batches:
            out, every = np.zeros(len(sign_a), bool), np.arange(len(sign_a))
            for k in may_be_similar(_bytes(sign_a), _bytes(sign_b), every, every, percent, miss):
                out[k] = similar_sets(text_a.iloc[k], text_b.iloc[k], percent)
            yield pd.Series(out)

    for end in ("b", "a"):
        found = sets.select(F.col("node").alias(end), F.col("signature").alias(f"sign_{end}"), F.col("text").alias(f"text_{end}"))
        pairs = pairs.join(found, end)
    return pairs.where(similar.asNondeterministic()("sign_a", "sign_b", "text_a", "text_b")).select("a", "b")


def _mixed(members: DataFrame, key: str) -> DataFrame:
    """Buckets with several groups: the largest group, its first member, and the members in and outside it."""
    by_group = members.groupBy(key, "group").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("one"))
    return by_group.groupBy(key).agg(
        F.max(F.struct("n", (-F.col("one")).alias("one"), "group")).alias("most"), F.sum("n").alias("n")).where(
        "n > most.n").select(key, F.col("most.group").alias("largest"), (-F.col("most.one")).alias("leader"),
                             F.col("most.n").alias("inside"), (F.col("n") - F.col("most.n")).alias("outside"))


def _links_across_groups(members: DataFrame, key: str, facts: DataFrame, part_rows: int,
                         similar: Callable[..., Iterator[tuple[np.ndarray, np.ndarray]]]) -> DataFrame:
    """Links ``a, b`` that join groups of one bucket wherever ``similar`` finds a pair of theirs.

    Members outside a bucket's largest group meet everyone; those inside meet only the others.  Both are
    cut into parts, and every two parts that have to meet are compared on their own.  ``facts`` has the
    ``fact`` of each ``node`` that ``similar(facts, groups, first, second)`` judges by.
    """
    mixed = members.join(_mixed(members, key), key)
    others, own_group = (F.ceil(F.col(n) / part_rows).cast("int") for n in ("outside", "inside"))
    is_other, spread = F.col("group") != F.col("largest"), F.xxhash64("node")
    placed = mixed.select(
        key, "node", "group",
        F.when(is_other, F.pmod(spread, others)).otherwise(others + F.pmod(spread, own_group)).cast("int").alias("own"),
        F.explode(F.sequence(F.lit(0), F.when(is_other, others + own_group).otherwise(others) - 1)).alias("other"))
    pieces = placed.join(facts, "node").groupBy(
        key, F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q")).agg(
        F.collect_list(F.struct("node", "group", "own", "fact")).alias("members")).select("p", "q", "members")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p, q, held in zip(*batch.columns):
                node, group, own = (held.values.field(k).to_numpy(zero_copy_only=False) for k in range(3))
                root = np.arange(len(node))
                first, second = np.flatnonzero(own == p.as_py()), np.flatnonzero(own == q.as_py())
                for i, j in similar(held.values.field(3).to_pylist(), group, first, second):
                    merge_groups(root, i, j)
                moved = np.flatnonzero(root != np.arange(len(root)))
                yield pa.RecordBatch.from_arrays([pa.array(node[root[moved]]), pa.array(node[moved])], names=["a", "b"])

    return pieces.mapInArrow(compare, "a long, b long").distinct()


def by_signature(percent: int, miss: float) -> Callable:
    """Finds pairs of different groups that their signatures can't rule out."""
    def similar(signatures, group, first, second):
        signs = np.frombuffer(b"".join(signatures), np.uint8).reshape(-1, VALUES)
        for k in range(0, len(first), 64):
            i, j = (x.ravel() for x in np.meshgrid(first[k:k + 64], second, indexing="ij"))
            apart = group[i] != group[j]
            i, j = i[apart], j[apart]
            left = may_be_similar(signs, signs, i, j, percent, miss)
            yield i[left], j[left]
    return similar


def by_shingles(percent: int) -> Callable:
    """Finds pairs of different groups whose full sets are similar."""
    def similar(texts, group, first, second):
        number: dict[bytes, int] = {}
        sets = []
        for text in texts:
            words = np.array([number.setdefault(w, len(number)) for w in text.lower().split()], np.int64)
            sets.append(np.unique(words[:-1] << 32 | words[1:] if len(words) > 1 else ~words))
        size = np.array([len(s) for s in sets])
        different, shingle = np.unique(np.concatenate(sets), return_inverse=True)
        row = np.repeat(np.arange(len(sets)), size)
        common = np.zeros((len(first), len(second)), np.float32)
        order = np.argsort(shingle, kind="stable")
        row, shingle = row[order], shingle[order]
        for low in range(0, len(different), SHINGLE_CHUNK):
            part = slice(*np.searchsorted(shingle, [low, low + SHINGLE_CHUNK]))
            held = np.zeros((len(sets), SHINGLE_CHUNK), np.float32)
            held[row[part], shingle[part] - low] = 1
            common += held[first] @ held[second].T
        either = size[first][:, None] + size[second] - common
        i, j = np.nonzero((100 * common >= percent * either) & (group[first][:, None] != group[second]))
        yield first[i], second[j]
    return similar


def _regrouped(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` with the component of ``links`` that each belongs to as its group."""
    found = members.drop("group").join(connected_components(links), "node", "left")
    return stored(found.withColumn("group", F.coalesce("component", "node")).drop("component"), "bucket_members")


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = LEAST_PERCENT,
                   miss: float = MISS) -> DataFrame:
    """``id, n_shingles, component_id`` per row of ``docs``: the smallest id reachable over links.

    A text's set holds its pairs of neighbouring words, cut at ASCII white space, with A-Z lower-cased;
    a single word is a shingle by itself.  Texts are linked when at least ``percent`` of their shingles
    are common.  Null and wordless texts have empty sets and are linked with nothing.  Rows with a null
    id link others like any row, and get a null component only when no row of theirs has an id.  Rows
    that share an id are judged each by its text.  Repeated rows are returned as often as they come.
    """
    @F.pandas_udf("n_shingles long, digest binary, signature binary, bands array<long>")
    def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = _WordHashes()
        for batch in batches:
            out = []
            for text in batch:
                words = (text or b"").lower().split()
                hashes = shingle_hashes(words, known)
                low = smallest_values(hashes)
                keys = (low * _MIX).reshape(BANDS, BAND_VALUES)
                keys = (np.bitwise_xor.reduce(keys ^ keys >> np.uint64(31), axis=1) + _BAND).view(np.int64)
                out.append((len(hashes), blake2b(hashes.tobytes(), digest_size=16).digest(),
                            (low >> np.uint64(24)).astype(np.uint8).tobytes(), keys if words else keys[:0]))
            yield pd.DataFrame(out, columns=["n_shingles", "digest", "signature", "bands"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).withColumn(
        "text_hash", F.xxhash64("text"))
    rows = stored(texts.withColumn("sketch", sketch.asNondeterministic()("text")).select(
        F.monotonically_increasing_id().alias("row"), "id", "text_hash", "sketch.*"), "text_sketches")
    # texts with equal sets are one node
    distinct = stored(rows.where("n_shingles > 0").groupBy("digest").agg(F.min("row").alias("node"), F.min("id").alias("first")),
                      "distinct_sets")
    nodes = stored(rows.join(distinct.select("node"), rows["row"] == F.col("node")).select(
        "node", "id", "text_hash", "signature", "bands"), "set_sketches")
    # most texts share no bucket, and are left out from here on
    every = nodes.select("node", F.explode("bands").alias("key"))
    shared = every.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    members = stored(every.join(shared, "key").withColumn("group", F.col("node")), "bucket_members")
    close = nodes.join(members.select("node").distinct(), "node")
    found = close.join(texts, close["id"].eqNullSafe(texts["id"]) & (close["text_hash"] == texts["text_hash"]))
    sets = stored(found.groupBy("node").agg(F.first("text").alias("text"), F.first("signature").alias("signature")), "close_sets")

    led = members.join(_mixed(members, "key"), "key").where("node != leader").groupBy(F.col("node").alias("b")).agg(
        F.array_distinct(F.array(F.min("leader"), F.max("leader"))).alias("leaders"))
    links = stored(verified(led.select("b", F.explode("leaders").alias("a")), sets, percent, miss), "links")
    members = _regrouped(members, links)
    possible = _links_across_groups(members, "key", sets.select("node", F.col("signature").alias("fact")), PART_ROWS,
                                    by_signature(percent, miss))
    crowds = connected_components(possible).withColumnRenamed("component", "crowd")
    crowds = stored(crowds.join(members.select("node", "group").distinct(), "node"), "crowds")
    links = links.unionByName(_links_across_groups(crowds, "crowd", sets.select("node", F.col("text").alias("fact")), PART_TEXTS,
                                                   by_shingles(percent)))
    components = connected_components(links)

    grouped = distinct.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = stored(grouped.join(smallest, "component").select("digest", "component_id"), "set_groups")
    return rows.select("id", "n_shingles", "digest").join(labels, "digest", "left").select(
        "id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("id")).otherwise(F.col("component_id")).alias("component_id"))


def document_similar_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it is the one to keep."""
    groups = similar_groups(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id",
                         F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
