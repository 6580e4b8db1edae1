"""Places of rows in one order over a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverbed.sources.sinks import stored


def global_positions(df: DataFrame, order: list[str | Column], out_col: str = "position") -> DataFrame:
    """Add ``out_col``: 1, 2, 3, ... over all rows in ``order``, which has to tell any two rows apart.

    Rows are dealt into ranges of the order by measured boundaries and kept there.  Each range numbers
    its own rows and adds the number of rows in the ranges before it, so no task sees them all.
    """
    ranged = stored(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    before = sizes.select("_range", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    own = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranged.withColumn("_own", own).join(before, "_range").select(
        *df.columns, (F.col("_own") + F.col("_before")).alias(out_col))
