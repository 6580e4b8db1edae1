"""Routing rows to several outputs: index partitions, named tags, random parts, valid/invalid.

Each router adds a routing column in one pass.  ``outputs`` then gives one lazily
filtered DataFrame per output, and :func:`write_outputs` delivers every output as its
own folder in a single write (the input is computed once, not once per output).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def with_partition_index(df: DataFrame, n: int, index: Column, col: str = "partition") -> DataFrame:
    """Route each row to exactly one of ``n`` outputs by ``index``; an index outside 0..n-1 fails the job."""
    idx = index.cast("int")
    guarded = F.when(idx.isNull() | (idx < 0) | (idx >= n),
                     F.raise_error(F.concat(F.lit(f"partition index outside 0..{n - 1}: "),
                                            F.coalesce(idx.cast("string"), F.lit("null"))))).otherwise(idx)
    return df.withColumn(col, guarded.cast("int"))


def with_tags(df: DataFrame, rules: dict[str, Column], default: str = "main", col: str = "tag") -> DataFrame:
    """One row per matching tag (null rule results do not match); ``default`` when none match."""
    hits = F.filter(F.array(*[F.when(F.coalesce(rule, F.lit(False)), F.lit(tag)) for tag, rule in rules.items()]),
                    lambda t: t.isNotNull())
    return df.withColumn(col, F.explode(F.when(F.size(hits) > 0, hits).otherwise(F.array(F.lit(default)))))


def random_part(key: Column, parts: int, seed: int) -> Column:
    """Reproducible pseudo-random part 0..parts-1 that depends only on ``key`` and ``seed``."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(parts)).cast("int")


def split_valid(df: DataFrame, rule: Column) -> tuple[DataFrame, DataFrame]:
    """(valid, invalid) where a null rule counts as invalid."""
    ok = F.coalesce(rule, F.lit(False))
    return df.where(ok), df.where(~ok)


def outputs(df: DataFrame, col: str, values: list) -> dict:
    """One DataFrame per routing value (filters over the same parent)."""
    return {v: df.where(F.col(col) == F.lit(v)) for v in values}


def write_outputs(df: DataFrame, col: str, path: str, fmt: str = "parquet") -> str:
    """Write each routing value to its own ``col=value`` folder under ``path`` in one pass."""
    df.write.partitionBy(col).format(fmt).save(path)
    return path


def fan_out(df: DataFrame, transforms: dict) -> dict:
    """Feed one input to several independent transforms; each output is its own DataFrame.

    Outputs may overlap.  Each action recomputes the shared input, so persist or
    checkpoint ``df`` first when several outputs are written.
    """
    return {name: fn(df) for name, fn in transforms.items()}


def flatten(dfs: list[DataFrame]) -> DataFrame:
    """Bag union of same-typed inputs (duplicates kept), matched by column name."""
    return reduce(DataFrame.unionByName, dfs)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Map ``df`` onto the declared fields of ``schema``: by name, cast to the declared types.

    Fails before any data is read when a declared field is missing; extra columns are
    dropped.  Values that do not convert become null (``try_cast``), so callers can route
    them with :func:`split_valid`.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns {missing} of the declared schema are missing from {df.columns}")
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])
