"""SimHash near-duplicates, compared as bit planes.

A document's fingerprint has 64 bits; each is the majority of that bit over the hashes of its
word shingles.  Documents whose fingerprints differ in a few bits are linked, and links are
followed to whole groups.

Fingerprints that could be close are brought together by key: the 64 bits are cut into
``max_bits + 2`` blocks, and two fingerprints within ``max_bits`` agree in at least two blocks,
so every pair of blocks gives one key and no close pair is missed.  Inside a key's bucket the
fingerprints are stored vertically, one 64-bit word per bit position and 64 fingerprints.  One
exclusive-or then compares a fingerprint with 64 others in that position; carry-save counters,
also stored as bit planes, add up the 64 distances, and words whose 64 distances all exceed the
radius are given up early.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.components import connected_components, merge_groups
from riverbed.sources.sinks import stored
from riverbed.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
# shingles hashed at once, and comparisons of one fingerprint with 64 others done at once
HASH_CHUNK = 1 << 16
COMPARE_CHUNK = 1 << 15
# a bucket with more fingerprints is compared in parts, each pair of parts on its own
PART_ROWS = 2048


def text_fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of UTF-8 ``text``: ASCII letters lower-cased, words cut at ASCII white space."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0] + ends
    n = max(1, len(words) - shingle_words + 1)
    ends = ends[shingle_words - 1:] or ends[-1:]
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for i in range(0, n, HASH_CHUNK):
        h = np.array([digest(joined[s:e - 1], HASH_SEED) for s, e in zip(starts[i:min(n, i + HASH_CHUNK)], ends[i:])],
                     np.uint64)
        counts += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view(np.int64)[0])


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of a text column as a signed 64-bit integer; null and wordless texts give 0."""

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return fingerprints.asNondeterministic()(text.cast("binary"))


def _exceeds(counters: list[np.ndarray], over: np.ndarray, radius: int) -> np.ndarray:
    """Lanes whose bit-sliced counter is above ``radius`` (or has overflowed)."""
    above, equal = over.copy(), ~over
    for k in reversed(range(len(counters))):
        if radius >> k & 1:
            equal &= counters[k]
        else:
            above |= equal & counters[k]
            equal &= ~counters[k]
    return above


def within_radius(planes: np.ndarray, queries: np.ndarray, words: np.ndarray, radius: int) -> tuple:
    """Compare ``queries[i]`` with the 64 fingerprints of vertical word ``words[i]``.

    ``planes[b]`` holds bit ``b`` of all fingerprints, 64 to a word.  Returns the positions ``i``
    that have any lane within ``radius``, and the lanes as 64-bit masks.
    """
    live = np.arange(len(queries))
    counters = [np.zeros(len(live), np.uint64) for _ in range(max(1, radius.bit_length()))]
    over = np.zeros(len(live), np.uint64)
    for b in range(64):
        flip = np.uint64(0) - (queries >> np.uint64(b) & np.uint64(1))
        carry = planes[b][words] ^ flip
        for k, c in enumerate(counters):
            counters[k], carry = c ^ carry, c & carry
        over |= carry
        if b % 8 == 7 and b >= radius:
            keep = np.flatnonzero(~_exceeds(counters, over, radius))
            if len(keep) < len(live):
                live, queries, words, over = live[keep], queries[keep], words[keep], over[keep]
                counters = [c[keep] for c in counters]
            if not len(live):
                break
    return live, ~_exceeds(counters, over, radius)


def group_roots(prints: np.ndarray, offsets: np.ndarray, radius: int) -> np.ndarray:
    """For buckets ``prints[offsets[g]:offsets[g+1]]``: each member's smallest linked member of its bucket."""
    sizes = np.diff(offsets)
    n_words = -(-sizes // 64)
    first_word = np.concatenate([[0], np.cumsum(n_words)])
    bucket = np.repeat(np.arange(len(sizes)), sizes)
    lane = first_word[bucket] * 64 + np.arange(len(prints)) - offsets[bucket]
    vertical, member = np.zeros(first_word[-1] * 64, np.uint64), np.full(first_word[-1] * 64, -1)
    vertical[lane], member[lane] = prints, np.arange(len(prints))
    planes = np.stack([np.packbits((vertical >> np.uint64(b) & np.uint64(1)).astype(np.uint8), bitorder="little")
                       .view(np.uint64) for b in range(64)])
    root = np.arange(len(prints))
    upto = np.concatenate([[0], np.cumsum(n_words[bucket])])  # comparisons of the members so far
    for lo in range(0, int(upto[-1]), COMPARE_CHUNK):
        pair = np.arange(lo, min(lo + COMPARE_CHUNK, int(upto[-1])))
        query = np.searchsorted(upto, pair, "right") - 1
        word = first_word[bucket[query]] + pair - upto[query]
        hit, masks = within_radius(planes, prints[query], word, radius)
        if len(hit):
            at, bit = np.nonzero(np.unpackbits(masks.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            other = member[word[hit[at]] * 64 + bit]
            real = other >= 0
            merge_groups(root, query[hit[at]][real], other[real])
    return root


def _bucket_masks(max_bits: int) -> list[int]:
    edges = [round(i * 64 / (max_bits + 2)) for i in range(max_bits + 3)]
    blocks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:])]
    signed = [x - (1 << 64) if x >> 63 else x for x in (p | q for p, q in combinations(blocks, 2))]
    return signed


def close_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` between the ids of distinct fingerprints (``fingerprint, id``) that keep every
    group within ``max_bits`` together: a spanning set, not all close pairs."""
    keys = prints.select("fingerprint", "id", F.explode(F.array(*[
        F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
        for i, m in enumerate(_bucket_masks(max_bits))])).alias("key"))
    keys = keys.select("fingerprint", "id", "key.choice", "key.bits")
    shared = keys.groupBy("choice", "bits").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / PART_ROWS).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    spread = (keys.join(shared, ["choice", "bits"]).select("*", parts.alias("parts"), own.alias("own"))
              .select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
              .where("parts = 1 or own != other")  # rows of one part meet wherever the part is compared
              .withColumns({"p": F.least("own", "other"), "q": F.greatest("own", "other")}))
    buckets = spread.groupBy("choice", "bits", "p", "q").agg(
        F.collect_list(F.struct("fingerprint", "id")).alias("members")).select("members")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            flat = lists.flatten()
            ids = flat.field(1).to_numpy(zero_copy_only=False)
            offsets = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))])
            root = group_roots(flat.field(0).to_numpy(zero_copy_only=False).view(np.uint64), offsets, max_bits)
            moved = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[root[moved]])], names=["a", "b"])

    return buckets.mapInArrow(link, "a long, b long").distinct()


def _fingerprint_groups(prints: DataFrame, max_bits: int) -> DataFrame:
    """``fingerprint, component, component_id``: the smallest fingerprint reachable over links, and the smallest id."""
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first")).checkpoint()
    links = close_fingerprints(distinct.select("fingerprint", F.col("fingerprint").alias("id")), max_bits)
    groups = distinct.join(connected_components(links), distinct["fingerprint"] == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    smallest = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    return groups.join(smallest, "component").select("fingerprint", "component", "component_id").checkpoint()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``id, fingerprint, component_id`` per row of ``docs``: the smallest id reachable over links.

    Two rows are linked when their fingerprints differ in at most ``max_bits`` bits.  Null, empty
    and wordless texts have fingerprint 0 and are linked like any other.  Rows with a null id keep
    it and link others like any row; their component is null only when none of its rows has an id.
    Repeated rows are returned as often as they come.  Other columns are not read.
    """
    prints = docs.select(F.col(id_col).cast("long").alias("id"),
                         simhash(F.col(text_col), shingle_words).alias("fingerprint")).checkpoint()
    return prints.join(_fingerprint_groups(prints, max_bits), "fingerprint").select("id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with exactly one row of each group of near-duplicates, that with the smallest id.

    Rows are judged one by one: of exact copies one stays, and rows that share an id but not a group
    stay each for its own group.  A row without an id stays only when its group has none with one.
    The columns stay as they are, whatever their names.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"),
                              simhash(F.col(text_col), shingle_words).alias("fingerprint"), F.struct("*").alias("doc")),
                  "fingerprinted")
    groups = _fingerprint_groups(rows, max_bits)
    first = rows.select("row", "id", "fingerprint").join(groups, "fingerprint").groupBy("component").agg(
        F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")).alias("first"))
    return rows.join(first.select(F.col("first.row").alias("row")), "row", "left_semi").select("doc.*")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: fingerprint as 16 hex digits and smallest linked id."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return groups.select(F.col("id").alias("doc_id"),
                         F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
