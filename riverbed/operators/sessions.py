"""Gap-based sessions per key, safe for hot keys.

A session is a maximal run of a key's events, ordered by time, in which each event
follows the previous one by at most ``gap`` (an equal gap joins, anything longer
splits).  Every event gets ``session_start``, the time of its session's first event.

Instead of one window over all of a key's events (one task per key), events are cut
into time blocks per key:

1. inside each (key, block), an event starts a session when its gap to the previous
   event of the block exceeds ``gap``; a running max gives the latest such start;
2. one summary row per (key, block) - first and last time, latest local start - and a
   window over the key's blocks decides whether the block's first event starts a
   session and which session an open block continues;
3. the block summary is joined back and each event resolves its session start.

The result equals sessionizing each key in one pass.  :func:`assign_sessions` gives every
row its session start; :func:`session_aggregates` returns per-session aggregates directly
from mergeable per-block partials, reading its input once and needing no join - prefer it
when only session-level results are wanted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverbed.operators.running import time_block


def assign_sessions(df: DataFrame, key: str, ts: str, gap_seconds: int, tiebreak: str | None = None,
                    block_seconds: int = 3600, out_col: str = "session_start") -> DataFrame:
    """Add ``out_col`` = the start time of each event's session.

    Rows with a null ``key`` or ``ts`` are dropped.  The block summary is joined back on
    exactly the columns the events are partitioned by, so the events are not shuffled
    again whether the summary is broadcast or shuffled.
    """
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(gap_seconds))
    order = [F.col(ts)] + ([F.col(tiebreak)] if tiebreak else [])
    d = df.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).withColumn("_blk", time_block(ts, block_seconds))
    w_local = Window.partitionBy(key, "_blk").orderBy(*order)
    prev = F.lag(ts).over(w_local)
    local = (d.withColumn("_local_start", F.when(prev.isNotNull() & (F.col(ts) > prev + gap), F.col(ts)))
              .withColumn("_latest_local_start",
                          F.max("_local_start").over(w_local.rowsBetween(Window.unboundedPreceding,
                                                                         Window.currentRow))))
    blocks = local.groupBy(key, "_blk").agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"),
                                            F.max("_local_start").alias("_last_local_start"))
    wb = Window.partitionBy(key).orderBy("_blk")
    prev_last = F.lag("_last").over(wb)
    blocks = (blocks.withColumn("_first_starts", prev_last.isNull() | (F.col("_first") > prev_last + gap))
                    .withColumn("_x", F.coalesce("_last_local_start", F.when(F.col("_first_starts"), F.col("_first"))))
                    .withColumn("_carry", F.max("_x").over(wb.rowsBetween(Window.unboundedPreceding, -1)))
                    .select(F.col(key).alias("_bk"), F.col("_blk").alias("_bb"),
                            F.when(F.col("_first_starts"), F.col("_first")).otherwise(F.col("_carry"))
                            .alias("_fallback")))
    on = (local[key] == blocks["_bk"]) & (local["_blk"] == blocks["_bb"])
    j = local.join(blocks, on, "inner")
    return j.select(*df.columns, F.coalesce("_latest_local_start", "_fallback").alias(out_col))


_PARTIAL = {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max}
_MERGE = {"sum": F.sum, "count": F.sum, "min": F.min, "max": F.max}


def session_aggregates(df: DataFrame, key: str, ts: str, gap_seconds: int, measures: dict[str, tuple[str, str]],
                       tiebreak: str | None = None, block_seconds: int = 3600, start_col: str = "session_start",
                       last_col: str = "session_last", rows_col: str = "rows") -> DataFrame:
    """One row per key and session: ``start_col`` (first time), ``last_col`` (last time),
    ``rows_col`` and each measure ``name: (kind, column)`` with kind sum, count, min or max.

    Same sessions as :func:`assign_sessions`, computed as mergeable partials: sessions that
    start inside a block are aggregated there; each block's rows before its first local
    start continue an earlier session (or start one) and are aggregated with the block
    summary.  Both branches aggregate the same numbered rows, so the input is shuffled
    once, and no key is gathered in one task.  Rows with a null key or time are dropped.
    """
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(gap_seconds))
    order = [F.col(ts)] + ([F.col(tiebreak)] if tiebreak else [])
    d = df.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).withColumn("_blk", time_block(ts, block_seconds))
    w_local = Window.partitionBy(key, "_blk").orderBy(*order)
    prev = F.lag(ts).over(w_local)
    local = (d.withColumn("_local_start", F.when(prev.isNotNull() & (F.col(ts) > prev + gap), F.col(ts)))
              .withColumn("_lls", F.max("_local_start").over(w_local.rowsBetween(Window.unboundedPreceding,
                                                                                 Window.currentRow))))

    def partials(cond):
        return [F.max(F.when(cond, F.col(ts))).alias(last_col), F.count(F.when(cond, F.lit(1))).alias(rows_col),
                *[_PARTIAL[kind](F.when(cond, F.col(c))).alias(name) for name, (kind, c) in measures.items()]]

    started = local.groupBy(key, "_blk", F.col("_lls").alias(start_col)).agg(*partials(F.lit(True))).where(
        F.col(start_col).isNotNull())
    cont = F.col("_lls").isNull()
    blocks = local.groupBy(key, "_blk").agg(F.min(ts).alias("_first"), F.max(ts).alias("_block_last"),
                                            F.max("_local_start").alias("_last_local_start"), *partials(cont))
    wb = Window.partitionBy(key).orderBy("_blk")
    prev_last = F.lag("_block_last").over(wb)
    blocks = (blocks.withColumn("_first_starts", prev_last.isNull() | (F.col("_first") > prev_last + gap))
                    .withColumn("_x", F.coalesce("_last_local_start", F.when(F.col("_first_starts"), F.col("_first"))))
                    .withColumn("_carry", F.max("_x").over(wb.rowsBetween(Window.unboundedPreceding, -1))))
    continued = blocks.where(F.col(rows_col) > 0).select(
        key, "_blk", F.when(F.col("_first_starts"), F.col("_first")).otherwise(F.col("_carry")).alias(start_col),
        last_col, rows_col, *measures)
    parts = started.unionByName(continued)
    return parts.groupBy(key, start_col).agg(
        F.max(last_col).alias(last_col), F.sum(rows_col).alias(rows_col),
        *[_MERGE[kind](name).alias(name) for name, (kind, _) in measures.items()])
