"""Joins with hot keys: adaptive execution splits them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riverbed.plans import clicks, words
from tests.conftest import data_dir

# no broadcasts, and partitions of a few KB count as skewed
SMALL = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
         "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k", "spark.sql.shuffle.partitions": "8",
         "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
         "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"}


@pytest.mark.parametrize("job", [words.frequent_word_occurrences, words.word_tfidf, clicks.clicks_of_account_users])
def test_hot_keys_are_split(spark, scratch, job):
    for name in ("corpus_lines", "user_clicks", "account_feed"):
        table = spark.read.parquet(f"{data_dir('sf0.1')}/{name}.parquet")
        if name == "user_clicks":  # half of the clicks are given to one user for the test
            table = table.withColumn("user_name", F.when(F.col("click_id") % 2 == 0, "guest").otherwise(F.col("user_name")))
        table.repartition(12).write.parquet(f"{scratch}/{name}.parquet")
    before = {k: spark.conf.get(k, None) for k in SMALL}
    try:
        for k, v in SMALL.items():
            spark.conf.set(k, v)
        df = job(spark, scratch)
        df.collect()
        assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
