"""Sliding windows made of panes that neighbouring windows share."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sliding_activity(panes: DataFrame, key: str, pane: str, width: int, sums: list[str], keys_col: str = "keys") -> DataFrame:
    """Distinct keys and totals of the last ``width`` panes, at the end of every pane: ``pane, keys_col, *sums``.

    ``panes`` has one row per ``key`` and ``pane`` (a whole number) with its partial ``sums``.  A window
    named ``p`` covers panes ``p - width`` to ``p - 1``; windows without any row are left out.

    No row is copied into the windows that it belongs to.  A pane adds its sums to the first of them and
    takes them back after the last; a key is added where it appears and taken back once it has been away
    for ``width`` panes.  The running total of these changes, one row per pane, gives every window.
    """
    none = F.lit(0).cast("long")
    seen = F.lag(pane).over(Window.partitionBy(key).orderBy(pane))
    first, after = F.col(pane) + 1, F.col(pane) + width + 1

    def change(at, keys, sign):
        return F.struct(at.alias("at"), F.lit(keys).cast("long").alias(keys_col),
                        *[(F.col(c) * sign if sign else none).cast("long").alias(c) for c in sums])

    changes = panes.withColumn("_seen", seen).select(F.explode(F.array(
        change(first, 0, 1), change(F.greatest(first, F.col("_seen") + width + 1), 1, 0), change(after, -1, -1))).alias("c"))
    changes = changes.groupBy("c.at").agg(*[F.sum(f"c.{c}").alias(c) for c in (keys_col, *sums)])
    by_pane = Window.orderBy("at")
    totals = changes.select("at", (F.lead("at").over(by_pane) - 1).alias("_until"),
                            *[F.sum(c).over(by_pane).alias(c) for c in (keys_col, *sums)])
    # nothing changes between two rows: their windows are alike
    return totals.where(F.col(keys_col) > 0).select(F.explode(F.sequence("at", "_until")).alias(pane), keys_col, *sums)
