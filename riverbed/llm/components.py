"""Connected components: of a distributed edge table, and of members that one task holds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _state(edges: DataFrame) -> tuple:
    """Number of edges and a checksum: equal before and after a round means nothing moved."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


# edges that a task joins to groups at once, and that make a further task worth while
LOCAL_EDGES = 1 << 18


def _joined_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges with the same components: every node of some neighbouring edges, with the smallest it is joined to."""
    held, size = [], 0

    def groups() -> pa.RecordBatch:
        a, b = (np.concatenate([x.column(k).to_numpy(zero_copy_only=False) for x in held]) for k in range(2))
        nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
        root = np.arange(len(nodes))
        merge_groups(root, place[:len(a)], place[len(a):])
        moved = root != np.arange(len(nodes))
        return pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(nodes[root[moved]])], names=["a", "b"])

    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= LOCAL_EDGES:
            yield groups()
            held, size = [], 0
    if held:
        yield groups()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node of ``edges`` (long): the smallest node id it can reach.

    First every task joins the edges it holds, a bounded number at a time, which leaves short paths, or
    none where one task is enough for all edges.  Otherwise it then
    alternates two kinds of rounds until the edges stop changing: first every node points its
    larger neighbours at its smallest neighbour, then every node points itself and its smaller
    neighbours there.  Both keep the components and shorten the paths, so the number of rounds
    grows with the logarithm of a component's size.  Minima are pre-aggregated in every task and
    joined back from a checkpoint, so a node with very many edges is spread over tasks.  The number of
    tasks, and so of files, follows the number of edges.
    Edges with a null end and edges from a node to itself are ignored.
    """
    e = (edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b")
         .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    e = e.distinct().checkpoint()
    before = _state(e)
    tasks = -(-before[0] // LOCAL_EDGES)
    if tasks:
        e = e.coalesce(tasks).mapInArrow(_joined_locally, "a long, b long").distinct().coalesce(tasks).checkpoint()
    while tasks > 1:
        both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")).coalesce(tasks).checkpoint()
        e = (both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
             .where("a != b").distinct().coalesce(tasks).checkpoint())
        low = e.groupBy("a").agg(F.min("b").alias("m")).coalesce(tasks).checkpoint()
        joined = e.join(low, "a")
        e = (joined.select("a", F.col("m").alias("b"))
             .unionByName(joined.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")))
             .distinct().coalesce(tasks).checkpoint())
        after = _state(e)
        if after == before:
            break
        before = after
    return (e.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(e.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct())


def merge_groups(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of ``a[i]`` and ``b[i]``; ``root`` maps every member to its group's smallest."""
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while not np.array_equal(root, up := root[root]):
            root[:] = up
