"""Jobs over ``keyed_values`` (pair_id, source, key, value): grouping, co-grouping and reducing.

Repeated deliveries are exact copies sharing a pair_id and are dropped first with a
whole-row ``distinct`` (evenly spread, since the id is part of every row).  Keys compare exactly; null keys form one group.  Every reducing job
aggregates with partial aggregation, so the hot key ``default`` is combined per task
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.operators.aggregate import bag_differences, count_per_key, group_values, sum_per_key
from riverbed.operators.cogroup import cogroup_lists as _cogroup_lists
from riverbed.operators.cogroup import cogroup_reduce
from riverbed.operators.combine import MeanCombiner, combine_globally, combine_per_key
from riverbed.sources.tables import distinct_by, read_table

SOURCES = ["alpha", "beta", "gamma"]

DISTINCT_PAIRS_SQL = "(SELECT DISTINCT * FROM keyed_values)"


def pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_by(read_table(spark, data_dir, "keyed_values", ["pair_id", "source", "key", "value"]), "pair_id")


COGROUP_LISTS_SQL = f"""
SELECT key,
  coalesce(list_sort(list(value ORDER BY value) FILTER (WHERE source = 'alpha'), 'ASC', 'NULLS LAST'), []) AS alpha,
  coalesce(list_sort(list(value ORDER BY value) FILTER (WHERE source = 'beta'), 'ASC', 'NULLS LAST'), []) AS beta,
  coalesce(list_sort(list(value ORDER BY value) FILTER (WHERE source = 'gamma'), 'ASC', 'NULLS LAST'), []) AS gamma
FROM {DISTINCT_PAIRS_SQL} GROUP BY key
"""


def cogroup_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per key with the sorted values each source holds for it (empty list when none)."""
    return _cogroup_lists(pairs(spark, data_dir), SOURCES, key="key", value="value", tag_col="source")


COGROUP_SUM_SQL = f"""
SELECT key,
  CAST(coalesce(sum(value), 0) AS BIGINT) AS total,
  CAST(coalesce(sum(value) FILTER (WHERE source = 'alpha'), 0) AS BIGINT) AS alpha,
  CAST(coalesce(sum(value) FILTER (WHERE source = 'beta'), 0) AS BIGINT) AS beta,
  CAST(coalesce(sum(value) FILTER (WHERE source = 'gamma'), 0) AS BIGINT) AS gamma
FROM {DISTINCT_PAIRS_SQL} GROUP BY key
"""


def _sum_where(cond) -> F.Column:
    return F.coalesce(F.sum(F.when(cond, F.col("value").cast("long"))), F.lit(0).cast("long"))


def cogroup_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key: each source's sum of values (0 when none) and their total, without building lists."""
    src = F.col("source")
    out = cogroup_reduce(pairs(spark, data_dir), "key", {s: _sum_where(src == s) for s in SOURCES})
    return out.select("key", (F.col("alpha") + F.col("beta") + F.col("gamma")).alias("total"), *SOURCES)


BRANCH_COGROUP_SQL = f"""
WITH p AS (SELECT * FROM {DISTINCT_PAIRS_SQL} WHERE key IS NOT NULL AND value IS NOT NULL),
b1 AS (SELECT key, value FROM p WHERE source = 'alpha' AND value % 2 = 0),
b2 AS (SELECT key, CAST(value AS BIGINT) * 2 AS value FROM p WHERE source = 'beta'),
u AS (SELECT key, 1 AS br, value FROM b1 UNION ALL SELECT key, 2, value FROM b2)
SELECT key, count(*) FILTER (WHERE br = 1) AS even_alpha,
       CAST(coalesce(sum(value) FILTER (WHERE br = 2), 0) AS BIGINT) AS doubled_beta,
       count(*) FILTER (WHERE br = 2) AS beta_pairs
FROM u GROUP BY key
"""


def branch_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter alpha to even values, map beta to value*2, co-group both branches by key and summarise."""
    p = pairs(spark, data_dir).where(F.col("key").isNotNull() & F.col("value").isNotNull())
    even_alpha = p.where((F.col("source") == "alpha") & (F.pmod("value", F.lit(2)) == 0)).select(
        "key", F.lit(1).alias("br"), F.col("value").cast("long").alias("value"))
    doubled_beta = p.where(F.col("source") == "beta").select(
        "key", F.lit(2).alias("br"), (F.col("value").cast("long") * 2).alias("value"))
    br = F.col("br")
    return cogroup_reduce(even_alpha.unionByName(doubled_beta), "key", {
        "even_alpha": F.count_if(br == 1),
        "doubled_beta": _sum_where(br == 2),
        "beta_pairs": F.count_if(br == 2),
    })


VALUES_PER_KEY_SQL = f"""
SELECT key, list_sort(list(value), 'ASC', 'NULLS LAST') AS vals FROM {DISTINCT_PAIRS_SQL} GROUP BY key
"""


def values_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """All values of each key in one sorted list (nulls kept, last)."""
    return group_values(pairs(spark, data_dir), "key", "value", "vals")


SUM_PER_SOURCE_KEY_SQL = f"""
SELECT source, key, CAST(coalesce(sum(value), 0) AS BIGINT) AS total FROM {DISTINCT_PAIRS_SQL} GROUP BY source, key
"""


def sum_per_source_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of the non-null values of each source and key as a 64-bit integer."""
    return sum_per_key(pairs(spark, data_dir), ["source", "key"], "value", "total")


PAIRS_PER_KEY_SQL = f"SELECT key, count(*) AS n FROM {DISTINCT_PAIRS_SQL} GROUP BY key"


def pairs_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct pairs of each key, whatever their source or value."""
    return count_per_key(pairs(spark, data_dir), "key", "n")


MEAN_PER_KEY_COMBINE_SQL = f"""
SELECT 'key' AS scope, key, count(value) AS n, avg(value) AS mean FROM {DISTINCT_PAIRS_SQL} GROUP BY key
UNION ALL
SELECT 'all', NULL, count(value), avg(value) FROM {DISTINCT_PAIRS_SQL}
"""


def mean_per_key_combine(spark: SparkSession, data_dir: str) -> DataFrame:
    """A mergeable user mean per key, plus the same aggregate over all pairs (one row even when empty)."""
    p = pairs(spark, data_dir).select("key", "value")
    per_key = combine_per_key(p, ["key"], "value", MeanCombiner()).select(
        F.lit("key").alias("scope"), "key", "n", "mean")
    overall = combine_globally(p, "value", MeanCombiner()).select(
        F.lit("all").alias("scope"), F.lit(None).cast("string").alias("key"), "n", "mean")
    return per_key.unionByName(overall)


SOURCE_KEY_OVERLAP_SQL = f"""
WITH k AS (SELECT key, array_to_string(list_sort(list(DISTINCT source)), '+') AS sources, count(*) AS pairs
           FROM {DISTINCT_PAIRS_SQL} GROUP BY key)
SELECT sources, count(*) AS keys, CAST(sum(pairs) AS BIGINT) AS pairs FROM k GROUP BY sources
"""


def source_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each combination of sources (e.g. ``alpha+beta``): how many keys occur in exactly those, and their pairs.

    A co-group summary: one partially aggregated pass per key, then a tiny second aggregate.
    """
    per_key = pairs(spark, data_dir).groupBy("key").agg(
        F.concat_ws("+", F.array_sort(F.collect_set("source"))).alias("sources"), F.count(F.lit(1)).alias("pairs"))
    return per_key.groupBy("sources").agg(F.count(F.lit(1)).alias("keys"), F.sum("pairs").cast("long").alias("pairs"))


SOURCE_DIFFERENCES_SQL = f"""
WITH n AS (SELECT key, value, count(*) FILTER (WHERE source = 'alpha') AS a, count(*) FILTER (WHERE source = 'beta') AS b
           FROM {DISTINCT_PAIRS_SQL} WHERE source IN ('alpha', 'beta') GROUP BY key, value)
SELECT key, value, least(a, b) AS shared, a - least(a, b) AS only_alpha, b - least(a, b) AS only_beta FROM n
"""


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the sources alpha and beta share, pair by pair, and where they differ; copies count."""
    both = pairs(spark, data_dir).where(F.col("source").isin("alpha", "beta"))
    return bag_differences(both, ["key", "value"], F.col("source") == "alpha").select(
        "key", "value", "shared", F.col("only_left").alias("only_alpha"), F.col("only_right").alias("only_beta"))
