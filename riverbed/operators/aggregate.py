"""Grouping and reducing: the general forms behind the aggregate jobs.

All of them use Spark's partial aggregation, so each task combines its rows before the
shuffle and a hot key costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def group_values(df: DataFrame, key: str, value: str, out: str = "values") -> DataFrame:
    """All values of each key in one array, sorted ascending, nulls kept (last)."""
    vals = F.transform(F.collect_list(F.struct(F.col(value).alias("v"))), lambda s: s["v"])
    return df.groupBy(key).agg(F.array_sort(vals).alias(out))


def sum_per_key(df: DataFrame, keys: list[str], value: str, out: str = "total") -> DataFrame:
    """64-bit sum of the non-null values per key; 0 when a key has only nulls."""
    return df.groupBy(*keys).agg(
        F.coalesce(F.sum(F.col(value).cast("long")), F.lit(0).cast("long")).alias(out))


def count_per_element(df: DataFrame, out: str = "n") -> DataFrame:
    """How often each distinct row occurs."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(out))


def count_per_key(df: DataFrame, key: str, out: str = "n") -> DataFrame:
    """Rows per key, whatever their other columns."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(out))


def sum_globally(df: DataFrame, value: str, out: str = "total") -> DataFrame:
    """One row: the 64-bit sum of ``value``; 0 (never null, never missing) for empty input."""
    return df.agg(F.coalesce(F.sum(F.col(value).cast("long")), F.lit(0).cast("long")).alias(out))


def batch_elements(df: DataFrame, group: list[str], order: list[str | Column], size: int,
                   values: list[str], batch_col: str = "batch_no") -> DataFrame:
    """Pack each group's rows, in ``order``, into numbered batches of at most ``size``.

    One row per group and batch with one array per ``values`` column, in order.  The
    numbering window is partitioned by the group (bounded groups, such as a sensor's
    window); the batch aggregate reuses that partitioning.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    k = df.withColumn("_k", F.row_number().over(w) - 1).withColumn(batch_col, F.floor(F.col("_k") / size).cast("int"))
    packed = k.groupBy(*group, batch_col).agg(F.array_sort(F.collect_list(F.struct("_k", *values))).alias("_b"))
    return packed.select(*group, batch_col, *[F.transform("_b", _field(c)).alias(c) for c in values])


def _field(name: str):
    """One-argument lambda reading struct field ``name`` (for ``F.transform``)."""
    return lambda s: s[name]


def top_by_count(counts: DataFrame, count_col: str, tiebreak: str, k: int, rank_col: str = "rank") -> DataFrame:
    """The ``k`` rows with the largest counts (ties by ``tiebreak`` ascending), ranked 1..k.

    ``orderBy().limit()`` is a distributed top-k; only k rows reach the ranking window.
    """
    top = counts.orderBy(F.desc(count_col), F.asc(tiebreak)).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc(count_col), F.asc(tiebreak))).cast("int")
    return top.select(rank.alias(rank_col), *counts.columns)


def bag_differences(df: DataFrame, columns: list[str], is_left: Column) -> DataFrame:
    """Intersection and both differences of two bags that come as one table: ``shared, only_left, only_right``.

    One row per distinct row of ``columns``; nulls are equal.  Copies are counted on both sides in one
    aggregate, so the bags aren't joined and a row with very many copies costs no more than another.
    """
    left, right = F.count_if(is_left), F.count_if(~is_left)
    counts = df.groupBy(*columns).agg(left.alias("_left"), right.alias("_right"))
    shared = F.least("_left", "_right")
    return counts.select(*columns, shared.alias("shared"), (F.col("_left") - shared).alias("only_left"),
                         (F.col("_right") - shared).alias("only_right"))
