"""Shards of equal size by histogram sort.

Rows are ordered by a key, and the boundaries between shards are keys.  To find them, every task
counts the exact bytes below some candidate keys; the counts are added up, and each boundary is
sought again between the two candidates around it until it is close enough.  Only counts travel
until then; the rows themselves are exchanged once, each to its final place.

The key is a hash of the text followed by a few bits of a hash of the id.  A boundary that falls among
equal texts moves to the nearest gap between texts, so copies share a shard.  Only where the copies of
one text hold more than a tenth of a shard's bytes may a boundary pass between them.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.sources.tables import read_table

SHARDS = 16
# how far a boundary may lie from its ideal place, as a share of a range between boundaries
TOLERANCE = 0.002
# largest group of equal texts that is never split, as a share of a shard's bytes
TOGETHER = 0.1
KEY_BITS = 63
ID_BITS = 23
# candidate keys counted in one round
PROBES = 1 << 14


def _range_of(key: Column, bounds: list[int]) -> Column:
    """Number of ``bounds`` at or below ``key``."""
    sorted_bounds = np.array(bounds, np.int64)

    @F.pandas_udf("int")
    def place(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(sorted_bounds, keys.to_numpy(), "right").astype(np.int32))

    return place.asNondeterministic()(key)


def find_splitters(keys: DataFrame, ranges: int, tolerance: float = TOLERANCE, together: float = 0) -> list[int]:
    """``ranges - 1`` keys that cut ``keys`` (``key`` of 63 bits, ``size``) into ranges of near equal size.

    Keys that are equal but for their last :data:`ID_BITS` bits are a group; a group of no more than the
    share ``together`` of all bytes is not cut.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    slack = tolerance * total / ranges
    step = 1 << max(1, (PROBES // ranges).bit_length() - 1)
    found: dict[int, int] = {}
    open_at = {i: 0 for i in range(1, ranges)}  # splitter number: low end of where it lies
    width, group = 1 << KEY_BITS, 1 << ID_BITS
    while open_at:
        finer = max(group if width > group else 1, width // step)
        probes = sorted({lo + k * finer for lo in open_at.values() for k in range(width // finer + 1)} - {1 << KEY_BITS})
        counts = dict(keys.groupBy(_range_of(F.col("key"), probes).alias("at")).agg(F.sum("size")).collect())
        below = np.cumsum([counts.get(i, 0) for i in range(len(probes))]).tolist()  # bytes below each probe
        for i, lo in list(open_at.items()):
            goal = total * i / ranges
            at = min(max(bisect_left(below, goal), 1), len(probes) - 1)
            near = min((at - 1, at), key=lambda k: abs(below[k] - goal))
            whole = finer == group and below[at] - below[at - 1] <= together * total
            if abs(below[near] - goal) <= slack or whole or finer == 1:
                found[i] = probes[near]
                del open_at[i]
            else:
                open_at[i] = probes[at - 1] if below[at] >= goal else probes[at]
        width = finer
    return [found[i] for i in sorted(found)]


def shard_by_bytes(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text",
                   tolerance: float = TOLERANCE) -> DataFrame:
    """``docs`` with ``size``, ``shard`` (0 to ``shards - 1``) and ``slot`` (from 0 without gaps in each shard).

    ``size`` is the text's UTF-8 bytes plus one, for null texts one.  Shards differ in size by little
    more than the tolerance or the copies of one text, whichever is larger.  Equal texts share a shard
    unless they hold more than :data:`TOGETHER` of its bytes; rows that are equal in id and text always
    do.  Existing columns of these names are replaced.
    """
    spark = docs.sparkSession
    ids = (1 << ID_BITS) - 1
    key = F.shiftrightunsigned(F.xxhash64(F.col(text_col)), 1).bitwiseAND(F.lit(((1 << KEY_BITS) - 1) ^ ids)).bitwiseOR(
        F.xxhash64(F.col(id_col)).bitwiseAND(F.lit(ids)))
    sized = docs.withColumns({"size": F.coalesce(F.octet_length(F.col(text_col)), F.lit(0)).cast("long") + 1, "_key": key})
    keys = sized.select(F.col("_key").alias("key"), "size").checkpoint()
    parts = -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // shards)
    bounds = find_splitters(keys, shards * parts, tolerance, TOGETHER / shards)
    rows = dict(keys.groupBy(_range_of(F.col("key"), bounds).alias("range")).count().collect())
    before = [sum(rows.get(r, 0) for r in range(i - i % parts, i)) for i in range(shards * parts)]
    ordered = Window.partitionBy("_range").orderBy("_key", F.col(id_col))
    placed = sized.withColumn("_range", _range_of(F.col("_key"), bounds))
    return placed.withColumns({
        "shard": F.floor(F.col("_range") / parts).cast("int"),
        "slot": F.element_at(F.lit(before), F.col("_range") + 1).cast("long") + F.row_number().over(ordered) - 1,
    }).drop("_key", "_range")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 16 shards of near equal bytes.

    The checksum is taken where the text is read, so texts are not exchanged.
    """
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"]).withColumn(
        "text_crc32", F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")))
    return shard_by_bytes(docs).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                       F.lit(None).cast("int").alias("grown_shard"))
