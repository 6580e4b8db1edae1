"""Physical plans: shuffles, scan pruning, pushed filters and no Python in native jobs."""

from __future__ import annotations

import contextlib
import io
import re

from riverbed.plans import clicks, keyed, numbers, sensors, words
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def shuffles(p: str) -> int:
    """Hash exchanges in a formatted plan (their details read ``Arguments: hashpartitioning(...)``)."""
    return len(re.findall(r"^Arguments: hashpartitioning\(", p, re.M))


def test_word_count_counts_with_one_shuffle_and_prunes_the_scan(spark):
    p = plan(words.count_words(words.corpus(spark, data_dir("sf0.001"))))
    assert shuffles(p) == 1
    assert "ReadSchema: struct<line:string>" in p
    assert not any(n in p for n in PYTHON_NODES)
    assert "partial_count" in p


def test_cogroup_sum_groups_once_after_dedup(spark):
    p = plan(keyed.cogroup_sum(spark, data_dir("sf0.001")))
    assert shuffles(p) == 2  # pair_id de-dup, then key
    assert not any(n in p for n in PYTHON_NODES)


def test_filters_reach_the_scan(spark):
    p = plan(clicks.clicks_per_user_minute(spark, data_dir("sf0.001")))
    assert re.search(r"PushedFilters: \[[^]]*IsNotNull\(user_name\)", p)
    assert "ReadSchema: struct<click_id:bigint,user_name:string,ts:timestamp,clicks:int>" in p


def test_side_sum_is_a_scalar_subquery_not_a_join(spark):
    p = plan(numbers.side_iterable_sum(spark, data_dir("sf0.001")))
    assert "Subquery" in p and "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


def test_catalogue_join_is_broadcast(spark):
    p = plan(sensors.readings_with_sensor(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p


def test_hot_key_orderings_are_partitioned_by_key_and_block(spark):
    p = plan(clicks.running_click_count(spark, data_dir("sf0.001")))
    assert re.search(r"hashpartitioning\(user_name#\d+, _block#\d+L", p)
    assert "SinglePartition" not in p
