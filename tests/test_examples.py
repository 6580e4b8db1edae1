"""Jobs run on tiny tables built here, reproducing small worked examples and odd rows."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riverbed.plans import clicks, keyed, numbers, sensors, words

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)
TS = pa.timestamp("us", tz="UTC")


@pytest.fixture
def tables(tmp_path):
    """Write small tables into a fresh data folder and return its path."""
    count = iter(range(1000))

    def make(**tabs):
        folder = tmp_path / f"data{next(count)}"
        folder.mkdir()
        for name, t in tabs.items():
            pq.write_table(t, folder / f"{name}.parquet")
        return str(folder)
    return make


def numbers_table(values):
    n = len(values)
    return pa.table({"msg_id": pa.array(range(1, n + 1), pa.int64()), "ts": pa.array([T0] * n, TS),
                     "value": pa.array(values, pa.string()), "arrival_ts": pa.array([T0] * n, TS)})


def clicks_table(rows):
    ids, users, secs, cl = zip(*rows)
    ts = [T0 + timedelta(seconds=s) for s in secs]
    return pa.table({"click_id": pa.array(ids, pa.int64()), "user_name": pa.array(users, pa.string()),
                     "ts": pa.array(ts, TS), "clicks": pa.array(cl, pa.int32()),
                     "page": pa.array(["/"] * len(ids), pa.string()), "arrival_ts": pa.array(ts, TS)})


def test_labels_and_parsing(spark, tables):
    d = tables(number_feed=numbers_table(["10", "11", " +12", "-0", "007", "1.5", None, "x", "99999999999"]))
    got = sorted((r.value, r.label) for r in numbers.label_above_ten(spark, d).collect())
    assert got == [(0, "0 is less than or equal to 10"), (7, "7 is less than or equal to 10"),
                   (10, "10 is less than or equal to 10"), (11, "11 is greater than 10"),
                   (12, "12 is greater than 10")]


def test_scale_and_total_and_squares(spark, tables):
    d = tables(number_feed=numbers_table(["1", "2", "3", "4", "5", "2147483647", "bad"]))
    got = sorted((r.kind, r.value) for r in numbers.scale_and_total(spark, d).collect())
    assert ("total", 6.0 * (15 + 2147483647)) in got and ("scaled", 6.0) in got and len(got) == 7
    sq = sorted(r.square for r in numbers.squares(spark, d).collect())
    assert sq[:5] == [1, 4, 9, 16, 25] and sq[-1] == 2147483647 ** 2


def test_empty_feed_still_totals(spark, tables):
    d = tables(number_feed=numbers_table(["x"]))
    assert [(r.kind, r.value) for r in numbers.scale_and_total(spark, d).collect()] == [("total", 0.0)]


def test_side_sum_and_products(spark, tables):
    side = pa.table({"side_id": pa.array([1, 2], pa.int32()), "label": ["b", "a"], "factor": pa.array([10, -1],
                                                                                                     pa.int32())})
    d = tables(number_feed=numbers_table(["1", "2"]), lookup_values=side)
    assert sorted(r.result for r in numbers.side_iterable_sum(spark, d).collect()) == [10, 11]
    assert sorted(r.product for r in numbers.numbers_times_factors(spark, d).collect()) == [-2, -1, 10, 20]


def test_map_lookup_keeps_words_seen_more_than_ten(spark, tables):
    lines = ["a"] * 11 + ["b"] * 10
    t = pa.table({"file_name": ["f"] * 21, "line_no": pa.array(range(1, 22), pa.int32()), "line": lines})
    d = tables(corpus_lines=t)
    got = words.frequent_word_occurrences(spark, d).collect()
    assert len(got) == 11 and {r.word for r in got} == {"a"} and {r.n for r in got} == {11}
    seen = {(r.line_no, r.seen) for r in words.running_word_count(spark, d, lines_per_block=4).collect()}
    assert (21, 10) in seen and (11, 11) in seen


def test_running_word_count_takes_more_tasks_for_more_text(spark, tables):
    words_of = [f"w{i % 40} w{i % 7}" for i in range(400)]
    t = pa.table({"file_name": [f"f{i // 100}" for i in range(400)], "line_no": pa.array([i % 100 for i in range(400)], pa.int32()),
                  "line": words_of})
    df = words.running_word_count(spark, tables(corpus_lines=t), lines_per_block=16, bytes_per_task=100)
    assert df.rdd.getNumPartitions() == sum(map(len, words_of)) // 100
    last = {}
    for r in df.collect():
        last[r.word] = max(last.get(r.word, 0), r.seen)
    assert last == Counter(w for line in words_of for w in line.split())


def test_batches_of_three(spark, tables):
    n = 10
    t = pa.table({"reading_id": pa.array(range(1, n + 1), pa.int64()), "sensor_id": ["s"] * n,
                  "ts": pa.array([T0 + timedelta(milliseconds=100 * i) for i in range(n)], TS),
                  "value": pa.array([float(i) for i in range(1, n + 1)]), "arrival_ts": pa.array([T0] * n, TS)})
    d = tables(sensor_readings=t)
    got = sorted((r.batch_no, r.reading_ids) for r in sensors.batch_readings(spark, d).collect())
    assert got == [(0, [1, 2, 3]), (1, [4, 5, 6]), (2, [7, 8, 9]), (3, [10])]


def test_minute_windows_and_sessions(spark, tables):
    d = tables(user_clicks=clicks_table([(1, "u", 0, 1), (2, "u", 59, 1), (3, "u", 60, 1), (3, "u", 60, 1),
                                         (4, None, 5, 3), (5, "v", 0, None)]))
    got = sorted((r.user_name, r.window_start.second + 60 * r.window_start.minute, r.clicks, r.events)
                 for r in clicks.clicks_per_user_minute(spark, d).collect())
    assert got == [("u", 0, 2, 2), ("u", 60, 1, 1), ("v", 0, 0, 1)]
    d2 = tables(user_clicks=clicks_table([(1, "u", 0, 1), (2, "u", 300, 1), (3, "u", 601, 1)]))
    s = sorted((r.events, (r.session_end - r.session_start).seconds)
               for r in clicks.clicks_per_user_session(spark, d2).collect())
    assert s == [(1, 300), (2, 600)]
    summary = clicks.session_summary(spark, d2).first()
    assert (summary.sessions, summary.clicks, summary.longest, summary.mean_events) == (2, 3, 300.0, 1.5)
    running = sorted((r.click_id, r.seen, r.clicks_so_far) for r in clicks.running_click_count(spark, d2).collect())
    assert running == [(1, 1, 1), (2, 2, 2), (3, 3, 3)]
    assert [tuple(r) for r in clicks.total_clicks(spark, d).collect()] == [(6, 5)]


def test_sensor_window_mean(spark, tables):
    t = pa.table({"reading_id": pa.array([1, 2, 3, 3], pa.int64()), "sensor_id": ["s"] * 4,
                  "ts": pa.array([T0, T0 + timedelta(seconds=9), T0 + timedelta(seconds=10),
                                  T0 + timedelta(seconds=10)], TS),
                  "value": pa.array([1.0, 3.0, 5.0, 5.0]), "arrival_ts": pa.array([T0] * 4, TS)})
    d = tables(sensor_readings=t)
    got = sorted((r.window_start.second, r.mean_value, r.readings) for r in sensors.sensor_window_mean(spark, d).collect())
    assert got == [(0, 2.0, 2), (10, 5.0, 1)]


def test_cogroup_sums_with_disjoint_keys(spark, tables):
    t = pa.table({"pair_id": pa.array(range(1, 8), pa.int64()),
                  "source": ["alpha"] * 3 + ["beta"] * 3 + ["gamma"],
                  "key": ["tag1"] * 3 + ["tag2"] * 3 + [None], "value": pa.array([1, 2, 3, 2, 3, 4, None], pa.int32())})
    d = tables(keyed_values=t)
    got = {r.key: (r.total, r.alpha, r.beta, r.gamma) for r in keyed.cogroup_sum(spark, d).collect()}
    assert got == {"tag1": (6, 6, 0, 0), "tag2": (9, 0, 9, 0), None: (0, 0, 0, 0)}
    lists = {r.key: (r.alpha, r.beta, r.gamma) for r in keyed.cogroup_lists(spark, d).collect()}
    assert lists[None] == ([], [], [None]) and lists["tag1"] == ([1, 2, 3], [], [])


def test_city_folders_keep_empty_and_odd_city_names(spark, tables, tmp_path):
    from riverbed.plans import people
    lines = ["Ana,30,Rio", "Bo,4,,x", "Cy,5,São Paulo", "Di,6, rio ", "Ed,7,a/b=c", "Ed,7,a/b=c"]
    t = pa.table({"line_id": pa.array([1, 2, 3, 4, 5, 5], pa.int64()), "file_name": ["f"] * 6, "line": lines})
    d = tables(person_lines=t)
    out = str(tmp_path / "cities")
    got = sorted((r.line_id, r.city) for r in people.people_by_city_folders(spark, d, out).collect())
    assert got == [(1, "Rio"), (2, ""), (3, "São Paulo"), (4, " rio "), (5, "a/b=c")]
    assert [r.line_id for r in people.read_city(spark, out, "").collect()] == [2]
