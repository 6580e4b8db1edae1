"""Property tests: Spark results against brute-force Python versions on generated rows."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riverbed.functions.numbers import parse_int32
from riverbed.functions.text import ALPHA_SEPARATORS, UNICODE_SEPARATORS, WORD_SEPARATORS, split_tokens
from riverbed.operators.running import latest_value

ALPHABET = list("abcXYZ09_'- .,!\t\r") + ["ç", "ã", "ß", "É", "😀", " ", "́", "ж", "中"]


def python_tokens(line: str, letter) -> list[str]:
    """The splitting rule written directly: runs of token characters, Java-split style."""
    if line == "":
        return [""]
    end = len(line)
    while end > 0 and not letter(line[end - 1]):
        end -= 1
    if end == 0:
        return []
    out, cur, i = [], "", 0
    body = line[:end]
    while i < len(body):
        if letter(body[i]):
            cur += body[i]
            i += 1
        else:
            out.append(cur)
            cur = ""
            while i < len(body) and not letter(body[i]):
                i += 1
    out.append(cur)
    return out


def is_word(c: str) -> bool:
    return c.isascii() and (c.isalnum() or c == "_")


def is_alpha(c: str) -> bool:
    return c.isascii() and (c.isalpha() or c == "'")


def is_letter(c: str) -> bool:
    import unicodedata
    return unicodedata.category(c).startswith("L")


lines = st.lists(st.text(alphabet=st.sampled_from(ALPHABET), max_size=24), min_size=1, max_size=60)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines)
def test_tokenizers_match_python(spark, batch):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(batch)], "i int, line string")
    got = df.select("i", split_tokens("line", WORD_SEPARATORS).alias("w"), split_tokens("line", ALPHA_SEPARATORS).alias(
        "a"), split_tokens("line", UNICODE_SEPARATORS).alias("u")).orderBy("i").collect()
    for r, s in zip(got, batch):
        assert r.w == python_tokens(s, is_word), s
        assert r.a == python_tokens(s, is_alpha), s
        assert r.u == python_tokens(s, is_letter), s


numbers = st.lists(st.one_of(st.integers(-2**40, 2**40).map(str),
                             st.text(alphabet=st.sampled_from(list("0123456789+- .eEx１")), max_size=12)),
                   min_size=1, max_size=60)


def python_int32(text: str):
    t = text.strip(" ")
    if re.fullmatch(r"[+-]?[0-9]+", t, re.ASCII) and -2**31 <= int(t) < 2**31:
        return int(t)
    return None


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(numbers)
def test_parse_int32_matches_python(spark, batch):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(batch)], "i int, v string")
    got = [r.x for r in df.select("i", parse_int32("v").alias("x")).orderBy("i").collect()]
    assert got == [python_int32(s) for s in batch]


def test_results_do_not_depend_on_partitioning(spark):
    from riverbed.operators.cogroup import cogroup_lists, tag_union
    rows = [(f"k{i % 7}" if i % 11 else None, i % 5 if i % 13 else None) for i in range(300)]
    a = spark.createDataFrame(rows, "key string, value int")
    b = spark.createDataFrame(rows[::3], "key string, value int")
    one = cogroup_lists(tag_union({"a": a.coalesce(1), "b": b.coalesce(1)}, "key", "value"), ["a", "b"]).collect()
    many = cogroup_lists(tag_union({"a": a.repartition(9), "b": b.repartition(4)}, "key", "value"), ["a", "b"]).collect()
    assert sorted(map(repr, one)) == sorted(map(repr, many))
    total = sum(len(r.a) + len(r.b) for r in one)
    assert total == len(rows) + len(rows[::3])
    assert spark.createDataFrame(rows, "key string, value int").agg(F.count("*")).first()[0] == len(rows)


# key, place in the order, value: few distinct ones, so that keys, blocks and gaps collide
looked_back = st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 40), st.sampled_from([None, 1, 2, 3])),
                       min_size=1, max_size=60)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(looked_back)
def test_latest_value_looks_back_over_blocks(spark, batch):
    rows = [(i, k, at, v) for i, (k, at, v) in enumerate(batch)]
    df = spark.createDataFrame(rows, "i int, k string, at int, v int")
    for current in (True, False):
        got = latest_value(df, ["k"], ["at", "i"], {"_b": F.floor(F.col("at") / 5)}, F.col("v"), "last", current)
        want = {}
        for i, k, at, _ in rows:
            if k is not None:
                seen = sorted((a, j, v) for j, x, a, v in rows
                              if x == k and v is not None and ((a, j) < (at, i) or current and j == i))
                want[i] = seen[-1][2] if seen else None
        assert {r.i: r["last"] for r in got.collect()} == want
