"""Running counts and sums per key in a total order, safe for hot keys.

A plain ``row_number() OVER (PARTITION BY key ORDER BY ...)`` sends every row of a key
to one task, so a key holding a third of the data would stall the job.  Here the order
is cut into *blocks* (contiguous ranges of the order, e.g. hours of event time):

1. number and sum rows inside each (key, block) - bounded partitions;
2. total each (key, block) with a partial aggregate and turn the totals into
   per-block offsets with a window over the key's blocks (one row per block);
3. add each row's block offset.

The result equals the plain window exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _before(df: DataFrame, keys: list[str], order: list[str], totals: dict[str, str]) -> DataFrame:
    """Add the sum of earlier rows of the same keys for each column of ``totals``, 0 for the first row."""
    before = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumns({out: F.coalesce(F.sum(c).over(before), F.lit(0).cast("long")) for out, c in totals.items()})


def running_totals(df: DataFrame, keys: list[str], order: list[str | Column], block: dict[str, Column],
                   count_col: str = "seen", sums: dict[str, str] | None = None, group: Column | None = None,
                   tasks: int | None = None) -> DataFrame:
    """Add ``count_col`` (1, 2, 3, ... per key in ``order``) and running ``sums``.

    ``block`` maps block column names to expressions that never decrease along ``order``
    within a key (a coarsening of the order); ``sums`` maps output column to the summed
    column (nulls count as 0, results are 64-bit).  ``group`` is a coarsening of the block columns
    for keys with very many blocks: offsets are then worked out inside each group of blocks, and
    between the groups' totals, so no task receives all blocks of a key.  ``tasks`` fixes the number of tasks
    that sort the rows and the blocks' totals, for rows that take far more memory than shuffled bytes.
    Keys and blocks must not be null (filter null keys first); the offsets are joined on exactly the partitioning columns,
    so the rows are not shuffled a second time.
    """
    def dealt(rows: DataFrame, *by: str) -> DataFrame:
        return rows.repartition(tasks, *by) if tasks else rows

    sums = sums or {}
    bcols = list(block)
    kb = keys + bcols
    # explicit not-null filters: the join would infer them on one branch only, and equal
    # branches let Spark reuse the single shuffle of the rows for both uses
    d = dealt(df.withColumns(block).where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in kb])), *kb)
    w_local = Window.partitionBy(*kb).orderBy(*order)
    upto = w_local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = d.withColumn("_n_local", F.row_number().over(w_local))
    for out, c in sums.items():
        local = local.withColumn(f"_s_local_{out}",
                                 F.coalesce(F.sum(F.col(c).cast("long")).over(upto), F.lit(0).cast("long")))
    # block totals are read off each block's last numbered row: the numbered rows are
    # already partitioned by (key, block), so the input is shuffled once for both uses
    per_block = local.groupBy(*kb).agg(
        F.max("_n_local").alias("_n_block"),
        *[F.max_by(f"_s_local_{out}", "_n_local").alias(f"_s_block_{out}") for out in sums])
    totals = {"_off_n": "_n_block", **{f"_off_{out}": f"_s_block_{out}" for out in sums}}
    if group is None:
        offsets = _before(dealt(per_block, *keys), keys, bcols, totals)
    else:
        per_block = dealt(per_block.withColumn("_group", group), *keys, "_group")
        inner = _before(per_block, keys + ["_group"], bcols, totals)
        per_group = per_block.groupBy(*keys, "_group").agg(*[F.sum(c).alias(c) for c in totals.values()])
        outer = _before(per_group, keys, ["_group"], {f"{off}_group": c for off, c in totals.items()})
        offsets = inner.join(outer.drop(*totals.values()), keys + ["_group"]).withColumns(
            {off: F.col(off) + F.col(f"{off}_group") for off in totals})
    offsets = offsets.select(*[F.col(c).alias(f"_o_{c}") for c in kb], *totals)
    on = reduce(lambda a, b: a & b, [local[c] == offsets[f"_o_{c}"] for c in kb])
    j = local.join(offsets, on, "inner")
    out_cols = [c for c in df.columns]
    return j.select(*out_cols,
                    (F.col("_n_local") + F.col("_off_n")).alias(count_col),
                    *[(F.col(f"_s_local_{out}") + F.col(f"_off_{out}")).alias(out) for out in sums])


def latest_value(df: DataFrame, keys: list[str], order: list[str | Column], block: dict[str, Column], value: Column,
                 out_col: str, include_current: bool = True) -> DataFrame:
    """Add ``out_col``: the last non-null ``value`` of the same keys, in ``order``, up to each row.

    Without ``include_current`` only earlier rows count, so a value that is never null gives the row
    before.  The first rows of a key, which have nothing to look back to, get null.  ``block`` is as in
    :func:`running_totals`: rows look back inside their block, and beyond it to one row per block.
    Rows with a null key or block are dropped.
    """
    kb = keys + list(block)
    d = df.withColumns({**block, "_value": value}).where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in kb]))
    back = Window.partitionBy(*kb).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    local = d.withColumn("_local", F.last("_value", ignorenulls=True).over(back))
    per_block = local.groupBy(*kb).agg(
        F.max_by("_value", F.when(F.col("_value").isNotNull(), F.struct(*order))).alias("_last"))
    before = Window.partitionBy(*keys).orderBy(*block).rowsBetween(Window.unboundedPreceding, -1)
    earlier = per_block.select(*[F.col(c).alias(f"_o_{c}") for c in kb],
                               F.last("_last", ignorenulls=True).over(before).alias("_earlier"))
    on = reduce(lambda a, b: a & b, [local[c] == earlier[f"_o_{c}"] for c in kb])
    return local.join(earlier, on).select(*df.columns, F.coalesce("_local", "_earlier").alias(out_col))


def time_block(ts: str, seconds: int) -> Column:
    """Block number of an event time: ``floor(epoch microseconds / block length)``."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(seconds * 1_000_000)).cast("long")
