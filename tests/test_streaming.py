"""Streams over files arriving one micro-batch at a time: restarts, drains, late rows and state."""

from __future__ import annotations

import os
import time
import uuid
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from riverbed.streaming import jobs as J
from riverbed.streaming.sources import CLICK_SCHEMA, drain, run_to_end
from tests.conftest import data_dir, duck
from tests.helpers import assert_same_bag

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)


class Inbox:
    """A folder that receives Parquet files one by one, with increasing modification times."""

    def __init__(self, root):
        self.path = os.path.join(str(root), f"inbox-{uuid.uuid4().hex[:6]}")
        os.makedirs(self.path)
        self.n = 0

    def put(self, table: pa.Table) -> None:
        name = os.path.join(self.path, f"part-{self.n:04d}.parquet")
        pq.write_table(table, name)
        t = time.time() - 1000 + self.n
        os.utime(name, (t, t))
        self.n += 1


def chunks(table_name: str, order: str | None, n: int) -> list[pa.Table]:
    t = pq.read_table(os.path.join(data_dir("odd"), f"{table_name}.parquet"))
    if order:
        t = t.sort_by([(order, "ascending")])
    size = -(-t.num_rows // n)
    return [t.slice(i * size, size) for i in range(n)]


def clicks_table(rows):
    cols = list(zip(*rows))
    return pa.table({"click_id": pa.array(cols[0], pa.int64()), "user_name": pa.array(cols[1], pa.string()),
                     "ts": pa.array(cols[2], pa.timestamp("us", tz="UTC")), "clicks": pa.array(cols[3], pa.int32()),
                     "page": pa.array(cols[4], pa.string()),
                     "arrival_ts": pa.array(cols[5], pa.timestamp("us", tz="UTC"))})


def click(i, user, sec, clicks=1):
    ts = T0 + timedelta(seconds=sec)
    return (i, user, ts, clicks, "/p", ts)


def test_upper_case_survives_stop_and_restart(spark, scratch, tmp_path):
    inbox, parts = Inbox(tmp_path), chunks("corpus_lines", None, 4)
    for p in parts[:2]:
        inbox.put(p)
    run_to_end(J.start_upper_case(spark, inbox.path, scratch))
    for p in parts[2:]:
        inbox.put(p)
    run_to_end(J.start_upper_case(spark, inbox.path, scratch))
    run_to_end(J.start_upper_case(spark, inbox.path, scratch))
    got = spark.read.parquet(scratch + "/out").collect()
    assert_same_bag(got, duck("odd").execute(J.STREAM_UPPER_CASE_SQL).fetchall())


def test_minute_windows_emitted_once_and_drained(spark, scratch, tmp_path):
    inbox, parts = Inbox(tmp_path), chunks("user_clicks", "arrival_ts", 4)
    for p in parts[:3]:
        inbox.put(p)
    run_to_end(J.start_clicks_per_minute(spark, inbox.path, scratch))
    inbox.put(parts[3])
    run_to_end(J.start_clicks_per_minute(spark, inbox.path, scratch))
    drain(spark, scratch, CLICK_SCHEMA)
    run_to_end(J.start_clicks_per_minute(spark, inbox.path, scratch))
    got = J.batch_rows(spark, scratch + "/out", J.MINUTE_SCHEMA).drop("batch_id")
    assert got.count() == got.select("user_name", "window_start").distinct().count()
    assert_same_bag(got.collect(), duck("odd").execute(J.STREAM_CLICKS_PER_MINUTE_SQL).fetchall())


def test_windows_stay_open_until_event_time_passes(spark, scratch, tmp_path):
    inbox = Inbox(tmp_path)
    inbox.put(clicks_table([click(1, "u", 10), click(2, "u", 20)]))
    run_to_end(J.start_clicks_per_minute(spark, inbox.path, scratch))
    assert J.batch_rows(spark, scratch + "/out", J.MINUTE_SCHEMA).count() == 0
    drain(spark, scratch, CLICK_SCHEMA)
    run_to_end(J.start_clicks_per_minute(spark, inbox.path, scratch))
    rows = J.batch_rows(spark, scratch + "/out", J.MINUTE_SCHEMA).collect()
    assert [(r.user_name, r.clicks, r.events) for r in rows] == [("u", 2, 2)]


def test_count_trigger_emits_every_three_and_the_rest(spark, scratch, tmp_path):
    inbox = Inbox(tmp_path)
    run_outputs = []
    for rows in ([click(1, "u", 1), click(2, "u", 2)], [click(3, "u", 3), click(4, "u", 4)],
                 [click(5, "u", 5), click(6, "u", 6), click(7, "u", 7)]):
        inbox.put(clicks_table(rows))
        run_to_end(J.start_count_trigger(spark, inbox.path, scratch))
        run_outputs.append(sorted(r.seen for r in spark.read.parquet(scratch + "/out").collect()))
    drain(spark, scratch, CLICK_SCHEMA)
    run_to_end(J.start_count_trigger(spark, inbox.path, scratch))
    final = sorted(r.seen for r in spark.read.parquet(scratch + "/out").collect())
    assert run_outputs == [[], [3], [3, 6]] and final == [3, 6, 7]


def test_count_trigger_keeps_users_apart_that_share_their_state(spark, scratch, tmp_path):
    """Forty users take at most one state row per group; rows without a user are left out and repeated rows count."""
    inbox = Inbox(tmp_path)
    users = ["", *(f"u{i}" for i in range(39))]
    first = [click(i, u, 60 * (i % 3)) for i, u in enumerate(users)]
    inbox.put(clicks_table([*first, *first, click(99, None, 5)]))
    q = J.start_count_trigger(spark, inbox.path, scratch)
    run_to_end(q)
    assert 0 < q.lastProgress["stateOperators"][0]["numRowsTotal"] <= 16
    inbox.put(clicks_table([click(100 + i, u, 60 * (i % 3) + 30) for i, u in enumerate(users)] + [click(200, "u0", 5 * 3600)]))
    run_to_end(J.start_count_trigger(spark, inbox.path, scratch))
    assert {(r.user_name, r.seen) for r in spark.read.parquet(scratch + "/out").collect()} == {(u, 3) for u in users}
    drain(spark, scratch, CLICK_SCHEMA)
    run_to_end(J.start_count_trigger(spark, inbox.path, scratch))
    got = sorted((r.user_name, r.seen) for r in spark.read.parquet(scratch + "/out").collect())
    assert got == sorted([*((u, 3) for u in users), ("u0", 1)])


def test_running_count_carries_state_across_restarts(spark, scratch, tmp_path):
    inbox = Inbox(tmp_path)
    for p in chunks("user_clicks", "arrival_ts", 3):
        inbox.put(p)
        run_to_end(J.start_running_count(spark, inbox.path, scratch))
    got = spark.read.parquet(scratch + "/out").collect()
    assert_same_bag(got, duck("odd").execute(J.STREAM_RUNNING_COUNT_SQL).fetchall())


def test_running_count_orders_clicks_across_the_files_of_a_table(spark, scratch, tmp_path):
    """Files that are there together are numbered together, whichever of them was written first."""
    folder = tmp_path / "user_clicks.parquet"
    folder.mkdir()
    for i, part in enumerate(chunks("user_clicks", "arrival_ts", 3)):
        pq.write_table(part, folder / f"part-{i}.parquet")
        os.utime(folder / f"part-{i}.parquet", (1e9 - i, 1e9 - i))
    got = J.stream_running_count(spark, str(tmp_path), scratch).collect()
    assert len(os.listdir(f"{scratch}/totals")) == 1
    assert_same_bag(got, duck("odd").execute(J.STREAM_RUNNING_COUNT_SQL).fetchall())


def test_a_replayed_batch_counts_no_click_twice(spark, scratch, tmp_path):
    inbox = Inbox(tmp_path)
    for p in chunks("user_clicks", "arrival_ts", 2):
        inbox.put(p)
        run_to_end(J.start_running_count(spark, inbox.path, scratch))
    for mark in ("1", ".1.crc"):  # as if the job had stopped before the last batch was marked as done
        os.rename(f"{scratch}/checkpoint/commits/{mark}", f"{tmp_path}/{mark}")
    run_to_end(J.start_running_count(spark, inbox.path, scratch))
    assert os.path.exists(f"{scratch}/checkpoint/commits/1")
    assert_same_bag(spark.read.parquet(scratch + "/out").collect(), duck("odd").execute(J.STREAM_RUNNING_COUNT_SQL).fetchall())


def test_alerts_do_not_depend_on_the_batches(spark, scratch, tmp_path):
    inbox, catalogue = Inbox(tmp_path), spark.read.parquet(data_dir("odd") + "/sensors.parquet")
    for p in chunks("sensor_readings", "arrival_ts", 4):
        inbox.put(p)
        run_to_end(J.start_sensor_alerts(spark, inbox.path, catalogue, scratch))
    got = J.batch_rows(spark, scratch + "/out", J.ALERT_SCHEMA)
    assert got.select("batch_id").distinct().count() == 4
    assert_same_bag(got.drop("batch_id").collect(), duck("odd").execute(J.STREAM_SENSOR_ALERTS_SQL).fetchall())


def test_a_replayed_batch_repeats_no_alert(spark, scratch, tmp_path):
    inbox, catalogue = Inbox(tmp_path), spark.read.parquet(data_dir("odd") + "/sensors.parquet")
    for p in chunks("sensor_readings", "arrival_ts", 2):
        inbox.put(p)
        run_to_end(J.start_sensor_alerts(spark, inbox.path, catalogue, scratch))
    for mark in ("1", ".1.crc"):  # as if the job had stopped before the last batch was marked as done
        os.rename(f"{scratch}/checkpoint/commits/{mark}", f"{tmp_path}/{mark}")
    run_to_end(J.start_sensor_alerts(spark, inbox.path, catalogue, scratch))
    assert os.path.exists(f"{scratch}/checkpoint/commits/1")
    got = J.batch_rows(spark, scratch + "/out", J.ALERT_SCHEMA).drop("batch_id").collect()
    assert_same_bag(got, duck("odd").execute(J.STREAM_SENSOR_ALERTS_SQL).fetchall())


def test_user_activity_is_the_same_however_the_streams_interleave(spark, scratch, tmp_path):
    clicks, feed = Inbox(tmp_path), Inbox(tmp_path)
    a, b = chunks("user_clicks", "arrival_ts", 3), chunks("account_feed", "received_at", 3)
    for inbox, parts in ((clicks, a[:2]), (feed, b[:1]), (clicks, a[2:]), (feed, b[1:])):
        for p in parts:
            inbox.put(p)
        if feed.n:
            run_to_end(J.start_user_activity(spark, clicks.path, feed.path, scratch, files_per_batch=1))
    drain(spark, scratch, J.ACTIVITY_SCHEMA)
    run_to_end(J.start_user_activity(spark, clicks.path, feed.path, scratch))
    got = spark.read.parquet(scratch + "/out").drop("batch_id").collect()
    assert_same_bag(got, duck("odd").execute(J.STREAM_USER_ACTIVITY_SQL).fetchall())


def test_dedupe_across_batches(spark, scratch, tmp_path):
    inbox = Inbox(tmp_path)
    inbox.put(clicks_table([click(1, "u", 10), click(2, "v", 20), click(1, "u", 10)]))
    run_to_end(J.start_dedupe_clicks(spark, inbox.path, scratch))
    inbox.put(clicks_table([click(1, "u", 10), click(3, "w", 30)]))
    run_to_end(J.start_dedupe_clicks(spark, inbox.path, scratch))
    assert sorted(r.click_id for r in spark.read.parquet(scratch + "/out").collect()) == [1, 2, 3]


def test_people_ingest_appends_each_line_once(spark, scratch, tmp_path):
    inbox = Inbox(tmp_path)
    table = f"people_{uuid.uuid4().hex[:6]}"
    t = pq.read_table(os.path.join(data_dir("odd"), "person_lines.parquet"))
    half = t.num_rows // 2
    inbox.put(t.slice(0, half))
    run_to_end(J.start_people_ingest(spark, inbox.path, scratch, table))
    inbox.put(t.slice(half - 50))  # overlaps the first file: those line_ids must not be appended again
    run_to_end(J.start_people_ingest(spark, inbox.path, scratch, table))
    got = spark.table(table).collect()
    assert len(got) == len({r.line_id for r in got})
    assert_same_bag(got, duck("odd").execute(J.STREAM_PEOPLE_INGEST_SQL).fetchall())


def test_early_results_revise_a_window(spark, scratch, tmp_path):
    inbox = Inbox(tmp_path)
    inbox.put(clicks_table([click(1, "u", 10, 2)]))
    inbox.put(clicks_table([click(2, "u", 20, 3)]))
    run_to_end(J.start_early_results(spark, inbox.path, scratch))
    rows = sorted((r.batch_id, r.clicks) for r in J.batch_rows(spark, scratch + "/out", J.MINUTE_SCHEMA).collect())
    assert [c for _, c in rows] == [2, 5]


def test_sessions_merge_late_rows_and_drain(spark, scratch, tmp_path):
    inbox = Inbox(tmp_path)
    inbox.put(clicks_table([click(1, "u", 0), click(2, "u", 600)]))
    run_to_end(J.start_sessions(spark, inbox.path, scratch))
    inbox.put(clicks_table([click(3, "u", 300), click(4, "v", 50)]))  # joins both sessions of u into one
    run_to_end(J.start_sessions(spark, inbox.path, scratch))
    drain(spark, scratch, CLICK_SCHEMA)
    run_to_end(J.start_sessions(spark, inbox.path, scratch))
    rows = J.batch_rows(spark, scratch + "/out", "user_name string, session_start timestamp, session_end timestamp, "
                                                 "clicks bigint, events bigint").collect()
    got = sorted((r.user_name, r.events, (r.session_end - r.session_start).seconds) for r in rows)
    assert got == [("u", 3, 900), ("v", 1, 300)]


def test_sensor_means_stream_equal_batch(spark, scratch, tmp_path):
    inbox = Inbox(tmp_path)
    for p in chunks("sensor_readings", "arrival_ts", 3):
        inbox.put(p)
    run_to_end(J.start_sensor_mean(spark, inbox.path, scratch))
    from riverbed.streaming.sources import READING_SCHEMA
    drain(spark, scratch, READING_SCHEMA)
    run_to_end(J.start_sensor_mean(spark, inbox.path, scratch))
    got = J.batch_rows(spark, scratch + "/out", "sensor_id string, window_start timestamp, mean_value double, "
                                                 "readings bigint").drop("batch_id").collect()
    assert_same_bag(got, duck("odd").execute(J.STREAM_SENSOR_MEAN_SQL).fetchall())


def test_even_numbers_restart_neither_loses_nor_repeats(spark, scratch, tmp_path):
    inbox, parts = Inbox(tmp_path), chunks("number_feed", "arrival_ts", 3)
    inbox.put(parts[0])
    run_to_end(J.start_even_numbers(spark, inbox.path, scratch))
    inbox.put(parts[1])
    inbox.put(parts[2])
    run_to_end(J.start_even_numbers(spark, inbox.path, scratch))
    run_to_end(J.start_even_numbers(spark, inbox.path, scratch))
    assert_same_bag(spark.read.parquet(scratch + "/out").collect(),
                    duck("odd").execute(J.STREAM_EVEN_NUMBERS_SQL).fetchall())


def test_processing_time_trigger_emits_stamped_batches(spark, scratch):
    got = J.stream_processing_time_trigger(spark, data_dir("odd"), out_dir=scratch, every="1 second")
    rows = got.collect()
    assert rows and all(r.batch_id is not None for r in rows)
    latest = {}
    for r in rows:
        k = (r.user_name, r.window_start)
        if k not in latest or r.batch_id > latest[k][0]:
            latest[k] = (r.batch_id, r.clicks, r.events)
    final = [(k[0], k[1], v[1], v[2]) for k, v in latest.items()]
    exp = duck("odd").execute("SELECT user_name, window_start, clicks, events FROM (" + J.STREAM_CLICKS_PER_MINUTE_SQL
                              + ")").fetchall()
    assert_same_bag(final, exp)


STREAMS = ["upper_case", "even_numbers", "dedupe_clicks", "word_count", "account_upsert", "people_ingest",
           "clicks_per_minute", "sensor_mean", "sessions", "late_clicks", "early_results", "processing_time_trigger",
           "count_trigger", "running_count", "user_activity"]


@pytest.mark.parametrize("name", STREAMS)
def test_tables_of_several_files_are_read_whole(spark, scratch, tmp_path, name):
    """The same result from a table in one file and from its rows in a folder of three."""
    job = getattr(J, f"stream_{name}")
    for table in ("user_clicks", "sensor_readings", "corpus_lines", "number_feed", "person_lines", "account_feed"):
        t = pq.read_table(os.path.join(data_dir("odd"), f"{table}.parquet"))
        if table == "user_clicks":
            t = t.sort_by([("arrival_ts", "ascending"), ("click_id", "ascending")])
        t = t.slice(0, 900)
        size = 300
        for kind in ("one", "many"):
            (tmp_path / kind).mkdir(exist_ok=True)
        pq.write_table(t, tmp_path / "one" / f"{table}.parquet")
        (tmp_path / "many" / f"{table}.parquet").mkdir()
        for i in range(3):
            part = tmp_path / "many" / f"{table}.parquet" / f"part-{i}.parquet"
            pq.write_table(t.slice(i * size, size), part)
            os.utime(part, (1e9 + i, 1e9 + i))
    one, many = (job(spark, str(tmp_path / kind), scratch + kind) for kind in ("one", "many"))
    if "batch_id" in one.columns:  # emissions: the last one of each window counts
        one, many = (d.groupBy("user_name", "window_start").agg(F.max_by("events", "batch_id")) for d in (one, many))
    if name == "late_clicks":  # what is too late depends on the batches
        assert 0 < many.count() <= one.count()
    else:
        assert one.count() > 0
        assert_same_bag(many.collect(), one.collect())
