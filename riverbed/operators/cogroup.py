"""Co-grouping several tagged inputs by key.

Inputs are unioned with a tag and grouped once (one shuffle for all of them), instead of
joining them pairwise, which would multiply rows.  Two forms:

* :func:`cogroup_lists` keeps every value: one array per input and key.  Values are
  wrapped in a struct before collecting so that null values survive; a key missing from
  an input gets an empty array.  A key's arrays are built by partial aggregation, but
  the final arrays of a hot key still live in one row - use the reducing form when only
  a summary is needed.
* :func:`cogroup_reduce` aggregates directly per input and key, with partial
  aggregation before the shuffle, so hot keys cost nothing extra.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_keys(df: DataFrame, key: Column, name: str = "key") -> DataFrame:
    """Attach a constant or derived key column."""
    return df.withColumn(name, key)


def tag_union(inputs: dict[str, DataFrame], key: str, value: str, tag_col: str = "_tag") -> DataFrame:
    """Union of ``key, value`` from every input with the input's tag."""
    parts = [df.select(F.col(key).alias("key"), F.col(value).alias("value"), F.lit(t).alias(tag_col))
             for t, df in inputs.items()]
    return reduce(DataFrame.unionByName, parts)


def cogroup_lists(tagged: DataFrame, tags: list[str], key: str = "key", value: str = "value",
                  tag_col: str = "_tag", sort: bool = True) -> DataFrame:
    """One row per key (null included) with one value array per tag (nulls kept, sorted nulls last)."""
    aggs = []
    for t in tags:
        collected = F.collect_list(F.when(F.col(tag_col) == t, F.struct(F.col(value).alias("v"))))
        vals = F.transform(collected, lambda s: s["v"])
        aggs.append((F.array_sort(vals) if sort else vals).alias(t))
    return tagged.groupBy(key).agg(*aggs)


def cogroup_reduce(tagged: DataFrame, key: str, measures: dict[str, Column]) -> DataFrame:
    """One row per key with aggregate ``measures`` (expressions may filter on the tag column)."""
    return tagged.groupBy(key).agg(*[e.alias(n) for n, e in measures.items()])
