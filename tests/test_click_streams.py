"""Click streams with timers, two inputs and withdrawn results, over several batches and restarts."""

from __future__ import annotations

from datetime import timedelta

import pytest

from riverbed.streaming import clicks as C
from riverbed.streaming.sources import CLICK_SCHEMA, drain, run_to_end
from tests.conftest import duck
from tests.helpers import assert_same_bag
from tests.test_streaming import T0, Inbox, chunks, clicks_table


def arrival(i, user, sec, at, clicks=1):
    return (i, user, T0 + timedelta(seconds=sec), clicks, "/p", T0 + timedelta(seconds=at))


def test_delayed_results_survive_restarts(spark, scratch, tmp_path):
    inbox = Inbox(tmp_path)
    for part in chunks("user_clicks", "arrival_ts", 4):
        inbox.put(part)
        run_to_end(C.start_delayed_results(spark, inbox.path, scratch))
    drain(spark, scratch, CLICK_SCHEMA, ts="arrival_ts")
    run_to_end(C.start_delayed_results(spark, inbox.path, scratch))
    assert_same_bag(C.delayed_results(spark, scratch).collect(), duck("odd").execute(C.STREAM_DELAYED_RESULTS_SQL).fetchall())


def test_a_window_reports_without_new_rows_of_its_user(spark, scratch, tmp_path):
    inbox = Inbox(tmp_path)
    seen = []
    # the click at 601 s arrives when the first report is due, so it belongs to the next one
    for rows in ([arrival(1, "u", 1, 1), arrival(2, "u", 2, 300)], [arrival(3, "v", 500, 500)],
                 [arrival(4, "u", 3, 601)], [arrival(5, "v", 5000, 5000)]):
        inbox.put(clicks_table(rows))
        run_to_end(C.start_delayed_results(spark, inbox.path, scratch))
        seen.append(sorted((r.user_name, (r.reported_at.replace(tzinfo=None) - T0.replace(tzinfo=None)).seconds, r.events)
                           for r in C.delayed_results(spark, scratch).collect()))
    assert seen == [[], [], [("u", 601, 2)], [("u", 601, 2), ("u", 1201, 3), ("v", 1100, 1)]]


def test_users_of_an_hour_share_their_state(spark, scratch, tmp_path):
    inbox = Inbox(tmp_path)
    inbox.put(clicks_table([arrival(i, f"u{i % 300}", i % 120, i % 120, i) for i in range(900)]))
    query = C.start_delayed_results(spark, inbox.path, scratch)
    run_to_end(query)
    assert 1 < max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]) <= C.USER_GROUPS
    inbox.put(clicks_table([arrival(900, "v", 5000, 5000)]))
    run_to_end(C.start_delayed_results(spark, inbox.path, scratch))
    want = {}
    for i in range(900):
        n, clicks = want.get((f"u{i % 300}", i % 120 // 60), (0, 0))
        want[f"u{i % 300}", i % 120 // 60] = n + 1, clicks + i
    got = {(r.user_name, r.window_start.minute - T0.minute): (r.events, r.clicks) for r in C.delayed_results(spark, scratch).collect()}
    assert got == want


def test_clicks_match_updates_however_the_streams_come(spark, scratch, tmp_path):
    (tmp_path / "accounts").mkdir()
    inbox, feed = Inbox(tmp_path), Inbox(tmp_path / "accounts")
    clicks, updates = chunks("user_clicks", "arrival_ts", 3), chunks("account_feed", "received_at", 3)
    early = 0
    for part, other in zip(clicks, [updates[0], None, updates[1]]):
        inbox.put(part)
        if other is not None:
            feed.put(other)
        run_to_end(C.start_clicks_after_update(spark, inbox.path, feed.path, scratch))
    feed.put(updates[2])
    run_to_end(C.start_clicks_after_update(spark, inbox.path, feed.path, scratch))
    early = C.batch_rows(spark, scratch + "/out", C.MATCHES).where("record_id is null").count()
    drain(spark, scratch, C.KEYED_SCHEMA)
    run_to_end(C.start_clicks_after_update(spark, inbox.path, feed.path, scratch))
    assert early > 0  # unmatched clicks come out while the streams run
    assert_same_bag(C.batch_rows(spark, scratch + "/out", C.MATCHES).drop("batch_id").collect(),
                    duck("odd").execute(C.STREAM_CLICKS_AFTER_UPDATE_SQL).fetchall())


@pytest.mark.parametrize("days", [1, 5])
def test_withdrawn_and_added_users_over_batches(spark, scratch, tmp_path, days):
    inbox = Inbox(tmp_path)
    (table,) = chunks("user_clicks", "arrival_ts", 1)
    day = [(t - T0.replace(tzinfo=t.tzinfo)).days // days for t in table["arrival_ts"].to_pylist()]
    for d in sorted(set(day))[:6 if days == 1 else None]:
        inbox.put(table.filter([x == d for x in day]))
        run_to_end(C.start_users_per_click_count(spark, inbox.path, scratch))
    got = C.batch_rows(spark, scratch + "/out", "day date").drop("batch_id")
    want = duck("odd").execute(C.STREAM_USERS_PER_CLICK_COUNT_SQL).fetchall()
    last = max(r.day for r in got.collect())
    assert_same_bag(got.select("day", "events", "withdrawn", "added").collect(), [r for r in want if r[0] <= last])
