"""Mergeable user aggregates (create, add, merge, extract) run as a two-phase aggregate.

Spark's grouped pandas aggregates see a whole group at once and have no partial phase,
so a hot key would be gathered into one task.  Here a :class:`Combiner` describes an
accumulator as a few columns and four vectorized steps over pandas frames:

1. ``mapInPandas`` adds each task's rows into one accumulator row per key;
2. accumulators are hash-partitioned by key - a key receives at most one row per input
   task - merged per key and turned into results by ``extract``, again one pandas call
   per task rather than one per key.

A global aggregate is the same with a constant key; it also merges the initial
accumulator, so empty input still gives one row.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class Combiner:
    """Base class: accumulator and result columns plus the four steps, all on pandas frames."""

    #: accumulator columns and their Spark types
    accumulator: dict[str, T.DataType] = {}
    #: result columns and their Spark types
    result: dict[str, T.DataType] = {}

    def create(self) -> dict:
        """The initial (empty) accumulator."""
        raise NotImplementedError

    def add(self, frame: pd.DataFrame, keys: list[str], value: str) -> pd.DataFrame:
        """One accumulator row per key of ``frame`` (key columns plus accumulator columns)."""
        raise NotImplementedError

    def merge(self, accs: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
        """Merge accumulator rows with equal keys into one."""
        raise NotImplementedError

    def extract(self, accs: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
        """Result columns (with the key columns) from merged accumulators."""
        raise NotImplementedError


class MeanCombiner(Combiner):
    """Arithmetic mean of non-null values; the accumulator is (count, sum)."""

    accumulator = {"n": T.LongType(), "total": T.DoubleType()}
    result = {"n": T.LongType(), "mean": T.DoubleType()}

    def create(self) -> dict:
        return {"n": 0, "total": 0.0}

    def add(self, frame: pd.DataFrame, keys: list[str], value: str) -> pd.DataFrame:
        g = frame.assign(_v=frame[value].astype("float64")).groupby(keys, dropna=False, sort=False)["_v"]
        return g.agg(n="count", total="sum").reset_index()

    def merge(self, accs: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
        return accs.groupby(keys, dropna=False, sort=False)[["n", "total"]].sum().reset_index()

    def extract(self, accs: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
        n = accs["n"].astype("int64")
        mean = (accs["total"] / n.where(n > 0)).astype("float64")
        return accs[keys].assign(n=n, mean=mean)


def _schema(fields, cols: dict[str, T.DataType]) -> T.StructType:
    return T.StructType(list(fields) + [T.StructField(c, t) for c, t in cols.items()])


def combine_per_key(df: DataFrame, keys: list[str], value: str, combiner: Combiner) -> DataFrame:
    """Apply ``combiner`` to ``value`` per key: one row per key with the result columns."""
    kfields = [df.schema[k] for k in keys]
    acc_schema = _schema(kfields, combiner.accumulator)
    out_schema = _schema(kfields, combiner.result)
    acc_cols = keys + list(combiner.accumulator)

    def partial(batches):
        parts = [combiner.add(pdf, keys, value) for pdf in batches if len(pdf)]
        if parts:
            yield combiner.merge(pd.concat(parts, ignore_index=True), keys)[acc_cols]

    def final(batches):
        parts = [pdf for pdf in batches if len(pdf)]
        if parts:
            merged = combiner.merge(pd.concat(parts, ignore_index=True), keys)
            yield combiner.extract(merged, keys)[keys + list(combiner.result)]

    accs = df.select(*keys, value).mapInPandas(partial, acc_schema)
    return accs.repartition(*keys).mapInPandas(final, out_schema)


def combine_globally(df: DataFrame, value: str, combiner: Combiner) -> DataFrame:
    """Apply ``combiner`` to all rows: exactly one row, also for empty input."""
    spark = df.sparkSession
    g = T.StructField("_g", T.IntegerType(), False)
    acc_schema = _schema([g], combiner.accumulator)
    init = spark.createDataFrame([{"_g": 0, **combiner.create()}], acc_schema)
    accs = combine_per_key(df.select(F.lit(0).alias("_g"), value), ["_g"], value, _Partial(combiner))
    out_schema = _schema([], combiner.result)

    def final(batches):
        parts = [pdf for pdf in batches if len(pdf)]
        merged = combiner.merge(pd.concat(parts, ignore_index=True), ["_g"])
        yield combiner.extract(merged, ["_g"])[list(combiner.result)]

    return accs.unionByName(init).coalesce(1).mapInPandas(final, out_schema)


class _Partial(Combiner):
    """A combiner whose result is its merged accumulator (for a further merge)."""

    def __init__(self, inner: Combiner):
        self.inner = inner
        self.accumulator = inner.accumulator
        self.result = inner.accumulator

    def add(self, frame, keys, value):
        return self.inner.add(frame, keys, value)

    def merge(self, accs, keys):
        return self.inner.merge(accs, keys)

    def extract(self, accs, keys):
        return accs
