"""Operators against brute-force versions on small rows built here, at several partition counts."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from riverbed.operators.cogroup import cogroup_lists, cogroup_reduce, tag_union
from riverbed.operators.combine import MeanCombiner, combine_globally, combine_per_key
from riverbed.operators.routing import (conform, flatten, outputs, random_part, split_valid, with_partition_index,
                                       with_tags)
from riverbed.operators.running import running_totals, time_block
from riverbed.operators.sessions import assign_sessions
from riverbed.operators.side_inputs import side_list, side_value
from tests.helpers import assert_same_bag

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)


def _events(n=400, seed=7):
    rnd = random.Random(seed)
    rows, t = [], {}
    for i in range(n):
        user = rnd.choice(["guest"] * 6 + ["ana", "bo", "Bo ", None])
        t[user] = t.get(user, 0) + rnd.choice([0, 1, 60, 299, 300, 301, 900, 4000])
        rows.append((i, user, T0 + timedelta(seconds=t[user], microseconds=rnd.choice([0, 0, 1])),
                     rnd.choice([1, 2, None, 0, -1])))
    return rows


SCHEMA = "id long, user string, ts timestamp, clicks int"


@pytest.mark.parametrize("parts", [1, 3])
def test_running_totals_equal_plain_window(spark, parts):
    df = spark.createDataFrame(_events(), SCHEMA).where("user is not null").repartition(parts)
    got = running_totals(df, ["user"], ["ts", "id"], {"_b": time_block("ts", 600)}, "seen", {"total": "clicks"})
    w = Window.partitionBy("user").orderBy("ts", "id").rowsBetween(Window.unboundedPreceding, 0)
    exp = df.select("*", F.row_number().over(Window.partitionBy("user").orderBy("ts", "id")).cast("long").alias("seen"),
                    F.coalesce(F.sum(F.col("clicks").cast("long")).over(w), F.lit(0).cast("long")).alias("total"))
    assert_same_bag(got.collect(), exp.select(*got.columns).collect())


def _brute_sessions(rows, gap):
    by = {}
    for r in rows:
        if r[1] is not None:
            by.setdefault(r[1], []).append(r)
    out = {}
    for user, evs in by.items():
        evs.sort(key=lambda r: (r[2], r[0]))
        start, prev = None, None
        for r in evs:
            if prev is None or (r[2] - prev) > timedelta(seconds=gap):
                start = r[2]
            out[r[0]] = start
            prev = r[2]
    return out


@pytest.mark.parametrize("block", [60, 3600])
def test_sessions_equal_brute_force(spark, block):
    rows = _events(600, seed=3)
    df = spark.createDataFrame(rows, SCHEMA).where("user is not null").repartition(3)
    got = {r.id: r.session_start for r in assign_sessions(df, "user", "ts", 300, "id", block).collect()}
    exp = _brute_sessions(rows, 300)
    assert {k: v.replace(tzinfo=None) for k, v in exp.items()} == {k: v.replace(tzinfo=None) for k, v in got.items()}


def test_session_gap_boundaries(spark):
    rows = [(1, "u", T0, 1), (2, "u", T0 + timedelta(seconds=300), 1),
            (3, "u", T0 + timedelta(seconds=601), 1), (4, "u", T0 + timedelta(seconds=601), 1)]
    got = {r.id: r.session_start for r in assign_sessions(spark.createDataFrame(rows, SCHEMA), "user", "ts", 300,
                                                          "id").collect()}
    assert got[1] == got[2] and got[3] == got[4] and got[3] != got[1]


def test_cogroup_keeps_nulls_and_missing_sides(spark):
    a = spark.createDataFrame([("tag1", 1), ("tag1", 2), ("tag1", 3), (None, None)], "key string, value int")
    b = spark.createDataFrame([("tag2", 2), ("tag2", 3), ("tag2", 4)], "key string, value int")
    tagged = tag_union({"a": a, "b": b}, "key", "value")
    got = {r.key: (r.a, r.b) for r in cogroup_lists(tagged, ["a", "b"]).collect()}
    assert got == {"tag1": ([1, 2, 3], []), "tag2": ([], [2, 3, 4]), None: ([None], [])}
    sums = {r.key: r.s for r in cogroup_reduce(tagged, "key", {"s": F.sum("value")}).collect()}
    assert sums["tag1"] == 6 and sums["tag2"] == 9


def test_partition_by_index_and_guard(spark):
    df = spark.createDataFrame([(i,) for i in range(-3, 7)], "value int")
    routed = with_partition_index(df, 2, F.pmod("value", F.lit(2)))
    outs = outputs(routed, "partition", [0, 1])
    assert sorted(r.value for r in outs[0].collect()) == [-2, 0, 2, 4, 6]
    assert sorted(r.value for r in outs[1].collect()) == [-3, -1, 1, 3, 5]
    with pytest.raises(Exception):
        with_partition_index(df, 2, F.col("value")).collect()


def test_tags_and_valid_split(spark):
    df = spark.createDataFrame([(-3,), (0,), (1,), (2,), (None,)], "value int")
    tagged = with_tags(df, {"even": F.pmod("value", F.lit(2)) == 0, "odd": F.pmod("value", F.lit(2)) == 1},
                       default="none")
    got = sorted((r.value, r.tag) for r in tagged.collect() if r.value is not None)
    assert got == [(-3, "odd"), (0, "even"), (1, "odd"), (2, "even")]
    assert [r.tag for r in tagged.collect() if r.value is None] == ["none"]
    ok, bad = split_valid(df, F.col("value") > 0)
    assert sorted(r.value for r in ok.collect()) == [1, 2] and bad.count() == 3


def test_random_part_is_reproducible_and_even(spark):
    df = spark.range(200_000).withColumn("p", random_part(F.col("id"), 10, 42))
    shares = [r["count"] / 200_000 for r in df.groupBy("p").count().collect()]
    assert len(shares) == 10 and all(0.09 <= s <= 0.11 for s in shares)
    again = df.select("id", random_part(F.col("id"), 10, 42).alias("q")).where("p != q")
    assert again.count() == 0 and df.where(F.col("p") != random_part(F.col("id"), 10, 7)).count() > 0


def test_side_inputs(spark):
    main = spark.createDataFrame([(1,), (2,), (3,), (4,), (5,)], "value int")
    side = spark.createDataFrame([(7,)] * 5, "v int")
    s = side_value(side, F.sum("v"))
    assert sorted(r[0] for r in main.select(F.col("value") + s).collect()) == [36, 37, 38, 39, 40]
    empty = spark.createDataFrame([], "v int")
    assert main.select(side_value(empty, F.coalesce(F.sum("v"), F.lit(0)))).first()[0] == 0
    names = spark.createDataFrame([("Atos",), ("Romanos",), ("Corinthios",), ("Galatas",)], "label string")
    lst = side_list(names, F.col("label"), sort=True)
    tagged = spark.createDataFrame([("Lucas",)], "n string").select(F.concat_ws("-", F.array_prepend(lst, F.col("n"))))
    assert tagged.first()[0] == "Lucas-Atos-Corinthios-Galatas-Romanos"
    kv = spark.createDataFrame([(2, "x"), (2, "y"), (3, "z")], "value int, label string")
    joined = spark.createDataFrame([(1,), (2,)], "value int").join(kv, "value")
    assert sorted(r.label for r in joined.collect()) == ["x", "y"]
    semi = spark.createDataFrame([(1,), (2,), (2,), (3,)], "value int").join(
        spark.createDataFrame([(2,), (2,), (4,)], "value int"), "value", "left_semi")
    assert sorted(r.value for r in semi.collect()) == [2, 2]


@pytest.mark.parametrize("parts", [1, 4])
def test_mean_combiner_equals_native_mean(spark, parts):
    rnd = random.Random(1)
    rows = [(rnd.choice(["a", "b", "default", None]), rnd.choice([1, 5, None, -3, 2147483647])) for _ in range(500)]
    df = spark.createDataFrame(rows, "key string, value int").repartition(parts)
    got = combine_per_key(df, ["key"], "value", MeanCombiner())
    exp = df.groupBy("key").agg(F.count("value").alias("n"), F.avg("value").alias("mean"))
    assert_same_bag(got.collect(), exp.collect())
    g = combine_globally(df, "value", MeanCombiner()).collect()
    assert len(g) == 1 and g[0].n == df.where("value is not null").count()
    e = combine_globally(df.where("false"), "value", MeanCombiner()).collect()
    assert [(r.n, r.mean) for r in e] == [(0, None)]


def test_flatten_keeps_duplicates_and_conform_casts(spark):
    a = spark.createDataFrame([(1, "x")], "v int, s string")
    b = spark.createDataFrame([("y", 1), ("z", 2)], "s string, v int")
    assert sorted(tuple(r) for r in flatten([a, b, a]).collect()) == [(1, "x"), (1, "x"), (1, "y"), (2, "z")]
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("age", T.IntegerType())])
    raw = spark.createDataFrame([("Ana", "30", "extra"), ("Bo", "x", None)], "name string, age string, more string")
    assert [tuple(r) for r in conform(raw, schema).collect()] == [("Ana", 30), ("Bo", None)]
    with pytest.raises(ValueError):
        conform(raw.drop("age"), schema)


def test_utf8_encode_round_trip(spark):
    from riverbed.plans.encoded import decode_utf8, encode_utf8
    df = spark.createDataFrame([(1, "ficção 😀"), (2, "")], "line_id long, text string")
    back = decode_utf8(encode_utf8(df).select("line_id", "payload")).orderBy("line_id").collect()
    assert [(r.status, r.text) for r in back] == [("valid", "ficção 😀"), ("valid", "")]


def test_general_aggregates(spark):
    from riverbed.operators.aggregate import (batch_elements, count_per_element, count_per_key, group_values,
                                              sum_globally, sum_per_key, top_by_count)
    kv = spark.createDataFrame([("apple", 1), ("banana", 2), ("apple", 3), ("cherry", 4), ("banana", 5),
                                ("apple", None)], "key string, value int")
    assert {r.key: r["values"] for r in group_values(kv, "key", "value").collect()} == {
        "apple": [1, 3, None], "banana": [2, 5], "cherry": [4]}
    assert {r.key: r.total for r in sum_per_key(kv, ["key"], "value").collect()} == {"apple": 4, "banana": 7,
                                                                                     "cherry": 4}
    assert {r.key: r.n for r in count_per_key(kv, "key").collect()} == {"apple": 3, "banana": 2, "cherry": 1}
    words = spark.createDataFrame([(w,) for w in "the cat in the hat".split()], "w string")
    assert {r.w: r.n for r in count_per_element(words).collect()} == {"the": 2, "cat": 1, "in": 1, "hat": 1}
    assert sum_globally(kv.where("false"), "value").collect()[0].total == 0
    nums = spark.createDataFrame([(1, i) for i in range(1, 11)], "g int, v int")
    got = sorted((r.batch_no, r.v) for r in batch_elements(nums, ["g"], ["v"], 3, ["v"]).collect())
    assert got == [(0, [1, 2, 3]), (1, [4, 5, 6]), (2, [7, 8, 9]), (3, [10])]
    top = top_by_count(count_per_element(words), "n", "w", 2).collect()
    assert [(r.rank, r.w, r.n) for r in top] == [(1, "the", 2), (2, "cat", 1)]


def test_singleton_fan_out_and_keys(spark):
    from riverbed.operators.cogroup import with_keys
    from riverbed.operators.routing import fan_out
    from riverbed.operators.side_inputs import side_singleton
    main = spark.createDataFrame([(1,), (2,)], "value int")
    one = spark.createDataFrame([(10,)], "f int")
    assert sorted(r[0] for r in main.select(F.col("value") * side_singleton(one, F.col("f"))).collect()) == [10, 20]
    assert main.select(side_singleton(one.where("false"), F.col("f"))).first()[0] is None
    with pytest.raises(Exception):
        main.select(side_singleton(one.unionByName(one), F.col("f"))).collect()
    outs = fan_out(main, {"times30": lambda d: d.select(F.col("value") * 30), "plus12": lambda d: d.select(
        F.col("value") + 12)})
    assert sorted(r[0] for r in outs["times30"].collect()) == [30, 60]
    assert sorted(r[0] for r in outs["plus12"].collect()) == [13, 14]
    assert {r.key for r in with_keys(main, F.lit("tag1")).collect()} == {"tag1"}


@pytest.mark.parametrize("block", [60, 3600])
def test_session_aggregates_equal_brute_force(spark, block):
    from riverbed.operators.sessions import session_aggregates
    rows = _events(700, seed=11)
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = session_aggregates(df, "user", "ts", 300, {"clicks": ("sum", "clicks"), "most": ("max", "clicks")},
                             tiebreak="id", block_seconds=block).collect()
    starts = _brute_sessions(rows, 300)
    exp = {}
    for r in rows:
        if r[1] is None:
            continue
        k = (r[1], starts[r[0]].replace(tzinfo=None))
        last, n, total, most = exp.get(k, (None, 0, None, None))
        c = r[3]
        exp[k] = (max(last, r[2]) if last else r[2], n + 1,
                  (total or 0) + c if c is not None else total, max(most, c) if c is not None and most is not None
                  else (c if most is None else most))
    got_map = {(r.user, r.session_start.replace(tzinfo=None)): (r.session_last, r.rows, r.clicks, r.most) for r in got}
    assert set(got_map) == set(exp)
    for k, v in exp.items():
        g = got_map[k]
        assert g[0].replace(tzinfo=None) == v[0].replace(tzinfo=None) and g[1:] == v[1:]
