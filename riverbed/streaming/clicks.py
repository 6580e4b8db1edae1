"""Click streams that keep more than a window: results held back, matches with account updates, withdrawn results.

Each job has a ``start_*`` function that resumes from its work folder, and a function of
``(spark, data_dir)`` that streams the tables of ``data_dir`` to the end (see :mod:`riverbed.streaming.jobs`).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from riverbed.functions.records import with_account_fields
from riverbed.operators.running import time_block
from riverbed.session import work_path
from riverbed.sources.paths import path_exists
from riverbed.sources.tables import distinct_by
from riverbed.streaming.jobs import batch_rows, write_batches
from riverbed.streaming.sources import (ACCOUNT_FEED_SCHEMA, CLICK_SCHEMA, CONTROL, drain, run_to_end, sink_rows, start,
                                        stream_files, table_files, with_control)

# -- results held back by timers ------------------------------------------------------

HOLD_SECONDS = 600
USER_GROUPS = 16
REPORT_SCHEMA = T.StructType([T.StructField("user_name", T.StringType()), *[
    T.StructField(c, T.LongType()) for c in ("window", "reported", "clicks", "events")]])
HELD_SCHEMA = T.StructType([T.StructField("users", T.ArrayType(T.StringType())), *[
    T.StructField(c, T.ArrayType(T.LongType())) for c in ("user", "window", "due", "clicks", "events")]])


def _hold_back(hold: int):
    """State per hour and group of users: the totals of their minute windows, and when each is due (0: no timer runs).

    Rows are taken in order of arrival.  A window is reported once the clock, which is the watermark of
    the arrival times, has reached its due time; the timeout wakes the state up when no rows come.  Times
    are in microseconds.  A window names its user by the place in ``users``.
    """
    def report(key, batches, state):
        if key[0]:
            return
        held = {}
        if state.exists:
            users, *windows = state.get
            held = {(users[u], w): [due, clicks, events] for u, w, due, clicks, events in zip(*windows)}
        out = []
        if not state.hasTimedOut:
            rows = pd.concat(list(batches)).sort_values("arrived", kind="stable")
            for *window, arrived, clicks in zip(*(rows[c].tolist() for c in ("user_name", "window", "arrived", "clicks"))):
                totals = held.setdefault(tuple(window), [0, 0, 0])
                if totals[0] and arrived >= totals[0]:
                    out.append((*window, *totals))
                    totals[0] = 0
                totals[0] = totals[0] or arrived + hold
                totals[1] += clicks
                totals[2] += 1
        clock = state.getCurrentWatermarkMs() * 1000
        for window, totals in held.items():
            if totals[0] and totals[0] <= clock:
                out.append((*window, *totals))
                totals[0] = 0
        places = {user: i for i, user in enumerate(dict.fromkeys(user for user, _ in held))}
        state.update((list(places), *map(list, zip(*[(places[user], w, *totals) for (user, w), totals in held.items()]))))
        waiting = [due for due, _, _ in held.values() if due]
        if waiting:
            state.setTimeoutTimestamp(-(-min(waiting) // 1000))
        if out:
            yield pd.DataFrame(out, columns=REPORT_SCHEMA.names)
    return report


def start_delayed_results(spark: SparkSession, source: str, work: str, files_per_batch: int | None = None,
                          hold_seconds: int = HOLD_SECONDS):
    """Files have to arrive in the order of ``arrival_ts``; rows up to a minute out of order are in time.

    The totals of a window are kept after its report, since clicks may still come for it.  Users share
    their state in ``USER_GROUPS`` groups an hour, as a call for each user would cost more than its few rows.
    """
    s = with_control(spark, stream_files(spark, source, CLICK_SCHEMA, files_per_batch), work)
    s = s.where(F.col("user_name").isNotNull() | F.col(CONTROL)).withWatermark("arrival_ts", "1 minute")
    rows = s.select(CONTROL, "user_name", "arrival_ts", time_block("ts", 3600).alias("hour"),
                    F.pmod(F.xxhash64("user_name"), F.lit(USER_GROUPS)).alias("group"),
                    (time_block("ts", 60) * 60_000_000).alias("window"), F.unix_micros("arrival_ts").alias("arrived"),
                    F.coalesce(F.col("clicks").cast("long"), F.lit(0)).alias("clicks"))
    return start(rows.groupBy(CONTROL, "hour", "group").applyInPandasWithState(
        _hold_back(hold_seconds * 1_000_000), REPORT_SCHEMA, HELD_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout), work)


def delayed_results(spark: SparkSession, work: str) -> DataFrame:
    """The reports written so far."""
    return sink_rows(spark, work).select("user_name", F.timestamp_micros("window").alias("window_start"),
                                         F.timestamp_micros("reported").alias("reported_at"), "clicks", "events")


STREAM_DELAYED_RESULTS_SQL = """
WITH RECURSIVE c AS (SELECT user_name, time_bucket(INTERVAL 1 MINUTE, ts) AS window_start, arrival_ts, clicks
                     FROM user_clicks WHERE user_name IS NOT NULL),
r AS (SELECT user_name, window_start, min(arrival_ts) + INTERVAL 10 MINUTE AS reported_at FROM c GROUP BY ALL
      UNION ALL
      SELECT r.user_name, r.window_start, min(c.arrival_ts) + INTERVAL 10 MINUTE FROM r JOIN c
      ON r.user_name = c.user_name AND r.window_start = c.window_start AND c.arrival_ts >= r.reported_at
      GROUP BY r.user_name, r.window_start)
SELECT r.user_name, r.window_start, r.reported_at, CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks, count(*) AS events
FROM r JOIN c ON r.user_name = c.user_name AND r.window_start = c.window_start AND c.arrival_ts < r.reported_at GROUP BY ALL
"""


def stream_delayed_results(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each user's minute sums ten minutes after the window's first click arrived, and again for later clicks."""
    work = out_dir or work_path(spark, "stream_delayed_results")
    run_to_end(start_delayed_results(spark, table_files(data_dir, "user_clicks"), work))
    drain(spark, work, CLICK_SCHEMA, ts="arrival_ts")
    run_to_end(start_delayed_results(spark, table_files(data_dir, "user_clicks"), work))
    return delayed_results(spark, work)


# -- two streams joined ---------------------------------------------------------------

MATCH_SECONDS = 600
# rows arrive at most three days after their time
LATENESS = "73 hours"
KEYED_SCHEMA = T.StructType([T.StructField("user_name", T.StringType()), T.StructField("ts", T.TimestampType()),
                             T.StructField("id", T.LongType())])
MATCHES = "click_id bigint, record_id bigint, user_name string, ts timestamp, updated_at timestamp"


def start_clicks_after_update(spark: SparkSession, clicks: str, accounts_feed: str, work: str,
                              files_per_batch: int | None = None, within_seconds: int = MATCH_SECONDS):
    """Each side waits in state until the other's watermark has passed its time limit.

    An update is looked up under its own time block and the next one, so a busy user's rows are spread
    over as many state partitions as there are blocks, and a click, which has one block, meets it once.
    """
    c = stream_files(spark, clicks, CLICK_SCHEMA, files_per_batch).select("user_name", "ts", F.col("click_id").alias("id"))
    u = with_account_fields(stream_files(spark, accounts_feed, ACCOUNT_FEED_SCHEMA, files_per_batch)).select(
        F.col("user").alias("user_name"), F.col("updated_at").alias("ts"), F.col("record_id").alias("id"))
    c, u = (with_control(spark, s, work).where((F.col("user_name").isNotNull() & F.col("ts").isNotNull()) | F.col(CONTROL))
            .withColumn("user_name", F.coalesce("user_name", F.lit(""))).withWatermark("ts", LATENESS)
            .dropDuplicatesWithinWatermark([CONTROL, "id"]) for s in (c, u))
    block = time_block("ts", within_seconds)
    c = c.select(CONTROL, "user_name", "ts", F.col("id").alias("click_id"), block.alias("block"))
    u = u.select(F.col(CONTROL).alias("u_control"), F.col("user_name").alias("u_name"), F.col("ts").alias("updated_at"),
                 F.col("id").alias("record_id"), F.explode(F.array(block, block + 1)).alias("u_block"))
    limit = F.make_dt_interval(secs=F.lit(within_seconds))
    matches = c.join(u, (c[CONTROL] == F.col("u_control")) & (c["user_name"] == F.col("u_name")) & (F.col("block") == F.col("u_block"))
                     & (F.col("ts") >= F.col("updated_at")) & (F.col("ts") <= F.col("updated_at") + limit), "left_outer")
    return start(matches.select(CONTROL, "click_id", "record_id", "user_name", "ts", "updated_at"), work,
                 foreach=write_batches(f"{work}/out"))


STREAM_CLICKS_AFTER_UPDATE_SQL = """
WITH f AS (SELECT DISTINCT record_id, payload::JSON AS p FROM account_feed WHERE json_valid(payload)),
t AS (SELECT record_id, json_extract_string(p, '$.user') AS user_name, json_extract_string(p, '$.updated_at') AS v FROM f
      WHERE json_type(p) = 'OBJECT' AND json_type(p, '$.user') = 'VARCHAR' AND json_type(p, '$.updated_at') = 'VARCHAR'),
u AS (SELECT record_id, user_name, CASE
        WHEN regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN TRY_CAST(v AS TIMESTAMPTZ)
        WHEN regexp_full_match(v, '[0-9]+') THEN to_timestamp(CAST(v AS BIGINT)) END AS updated_at FROM t),
c AS (SELECT DISTINCT click_id, user_name, ts FROM user_clicks WHERE user_name IS NOT NULL)
SELECT c.click_id, u.record_id, c.user_name, c.ts, u.updated_at FROM c LEFT JOIN u
ON c.user_name = u.user_name AND c.ts >= u.updated_at AND c.ts <= u.updated_at + INTERVAL 10 MINUTE
"""


def stream_clicks_after_update(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clicks with the account updates of up to ten minutes before them; clicks without any come once, alone."""
    work = out_dir or work_path(spark, "stream_clicks_after_update")
    sources = table_files(data_dir, "user_clicks"), table_files(data_dir, "account_feed")
    run_to_end(start_clicks_after_update(spark, *sources, work))
    drain(spark, work, KEYED_SCHEMA)
    run_to_end(start_clicks_after_update(spark, *sources, work))
    return batch_rows(spark, f"{work}/out", MATCHES).drop("batch_id")


# -- results that are withdrawn -------------------------------------------------------

def start_users_per_click_count(spark: SparkSession, source: str, work: str, files_per_batch: int | None = None):
    """Log, per day of arrival, how many users left and reached each number of clicks.

    All rows of a day have to come in one micro-batch, which may hold several days.  Each batch writes
    every user's total under its batch id and starts from the totals of the batch before, so a replayed
    batch gives the same changes.
    """
    def change(df: DataFrame, batch_id: int) -> None:
        sp = df.sparkSession
        new = distinct_by(df.where(F.col("user_name").isNotNull()).select("click_id", "user_name", "arrival_ts"), "click_id")
        days = new.groupBy("user_name", time_block("arrival_ts", 86_400).cast("int").alias("day")).agg(F.count(F.lit(1)).alias("n"))
        before = f"{work}/totals/batch_id={batch_id - 1}"
        if path_exists(sp, before):
            days = days.unionByName(sp.read.parquet(before).withColumn("day", F.lit(None).cast("int")))
        # a user's total of earlier batches comes first, as its day is null
        upto = F.sum("n").over(Window.partitionBy("user_name").orderBy(F.asc_nulls_first("day")))
        counts = days.withColumn("events", upto).checkpoint()
        counts.groupBy("user_name").agg(F.sum("n").alias("n")).write.mode("overwrite").parquet(f"{work}/totals/batch_id={batch_id}")
        moved = counts.where("day is not null").select("day", F.explode(F.array(
            F.struct("events", F.lit(0).alias("withdrawn"), F.lit(1).alias("added")),
            F.struct((F.col("events") - F.col("n")).alias("events"), F.lit(1).alias("withdrawn"), F.lit(0).alias("added")))).alias("c"))
        changes = moved.select("day", "c.*").where("events > 0").groupBy("day", "events").agg(
            F.sum("withdrawn").alias("withdrawn"), F.sum("added").alias("added"))
        write_batches(f"{work}/out")(changes.withColumn("day", F.date_from_unix_date("day")), batch_id)

    return start(stream_files(spark, source, CLICK_SCHEMA, files_per_batch), work, foreach=change)


STREAM_USERS_PER_CLICK_COUNT_SQL = """
WITH c AS (SELECT user_name, CAST(arrival_ts AS DATE) AS day, count(DISTINCT click_id) AS n
           FROM user_clicks WHERE user_name IS NOT NULL GROUP BY ALL),
t AS (SELECT *, sum(n) OVER (PARTITION BY user_name ORDER BY day) AS events FROM c),
m AS (SELECT day, events, 0 AS withdrawn, 1 AS added FROM t UNION ALL SELECT day, events - n, 1, 0 FROM t WHERE events > n)
SELECT day, CAST(events AS BIGINT) AS events, CAST(sum(withdrawn) AS BIGINT) AS withdrawn, CAST(sum(added) AS BIGINT) AS added
FROM m GROUP BY ALL
"""


def stream_users_per_click_count(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Changes of the number of users per number of clicks, day by day; adding them up gives the numbers."""
    work = out_dir or work_path(spark, "stream_users_per_click_count")
    run_to_end(start_users_per_click_count(spark, table_files(data_dir, "user_clicks"), work))
    return batch_rows(spark, f"{work}/out", "day date, events bigint, withdrawn bigint, added bigint").drop("batch_id")
