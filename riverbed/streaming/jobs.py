"""Streaming jobs over arriving files.

Every job has a ``start_*`` function (source folder, work folder, optional file-name
files_per_batch) returning the running query, and a ``stream_*`` function of ``(spark, data_dir)``
that streams the table file of ``data_dir`` to the end, drains it where windows are
involved, and returns the final result as a batch DataFrame.  Work folders hold the
checkpoint, the sink and the control folder; restarting a ``start_*`` function on the
same work folder resumes exactly where the last committed batch ended.
"""

from __future__ import annotations

import uuid
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from riverbed.functions.numbers import parse_int32
from riverbed.functions.records import with_account_identity
from riverbed.functions.text import split_tokens
from riverbed.operators.running import latest_value, running_totals, time_block
from riverbed.operators.upsert import latest_per_key, merge_latest, read_upserted
from riverbed.plans import accounts, people, sensors, words
from riverbed.plans.accounts import ACCOUNT_COLUMNS, typed
from riverbed.plans.people import PEOPLE_COLUMNS, parsed_people
from riverbed.session import work_path
from riverbed.sources.paths import path_exists
from riverbed.sources.sinks import append_table
from riverbed.sources.tables import distinct_by, read_table
from riverbed.streaming.sources import (ACCOUNT_FEED_SCHEMA, CLICK_SCHEMA, CONTROL, LINE_SCHEMA, NUMBER_SCHEMA,
                                        PERSON_SCHEMA, READING_SCHEMA, drain, run_to_end, sink_rows, start,
                                        stream_files, table_files, with_control)

ALLOWANCE = "3 days"


def _clicks_sum() -> F.Column:
    return F.coalesce(F.sum(F.col("clicks").cast("long")), F.lit(0).cast("long"))


def write_batches(out: str):
    """``foreachBatch`` writer: each batch's non-control rows to ``out/batch_id=N``.

    Overwriting the batch's own folder makes a replayed batch harmless (exactly-once output).
    """
    def write(df: DataFrame, batch_id: int) -> None:
        if CONTROL in df.columns:
            df = df.where(~F.col(CONTROL)).drop(CONTROL)
        df.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
    return write


def batch_rows(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """Rows written by :func:`write_batches` (``batch_id`` included)."""
    if path_exists(spark, out):
        return spark.read.parquet(out)
    return spark.createDataFrame([], schema + ", batch_id int")


# -- element-wise streams -------------------------------------------------------------

def start_upper_case(spark: SparkSession, source: str, work: str, files_per_batch: int | None = None):
    s = stream_files(spark, source, LINE_SCHEMA, files_per_batch)
    return start(s.select("file_name", "line_no", F.upper("line").alias("upper")), work)


def stream_upper_case(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines streamed in and written upper-cased to an exactly-once file sink."""
    work = out_dir or work_path(spark, "stream_upper_case")
    run_to_end(start_upper_case(spark, table_files(data_dir, "corpus_lines"), work))
    return sink_rows(spark, work).select("file_name", "line_no", "upper")


def start_even_numbers(spark: SparkSession, source: str, work: str, files_per_batch: int | None = None):
    s = stream_files(spark, source, NUMBER_SCHEMA, files_per_batch).select("msg_id", parse_int32("value").alias("value"))
    return start(s.where(F.col("value").isNotNull() & (F.pmod("value", F.lit(2)) == 0)), work)


def stream_even_numbers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Numeric text messages parsed to integers, even ones kept (copies kept as they come)."""
    work = out_dir or work_path(spark, "stream_even_numbers")
    run_to_end(start_even_numbers(spark, table_files(data_dir, "number_feed"), work))
    return sink_rows(spark, work).select("msg_id", "value")


def start_dedupe_clicks(spark: SparkSession, source: str, work: str, files_per_batch: int | None = None):
    s = stream_files(spark, source, CLICK_SCHEMA, files_per_batch)
    return start(s.withWatermark("ts", ALLOWANCE).dropDuplicatesWithinWatermark(["click_id"]), work)


def stream_dedupe_clicks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each click event written once, however often it is delivered (state kept for the allowance)."""
    work = out_dir or work_path(spark, "stream_dedupe_clicks")
    run_to_end(start_dedupe_clicks(spark, table_files(data_dir, "user_clicks"), work))
    return sink_rows(spark, work).select(*[f.name for f in CLICK_SCHEMA.fields])


# -- upserting streams ----------------------------------------------------------------

def start_word_count(spark: SparkSession, source: str, work: str, files_per_batch: int | None = None):
    s = stream_files(spark, source, LINE_SCHEMA, files_per_batch)
    counts = s.select(F.explode(split_tokens("line")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n"))
    target = f"{work}/counts"

    def merge(df: DataFrame, batch_id: int) -> None:
        merge_latest(df.sparkSession, df, target, "word", ["n"])

    return start(counts, work, mode="update", foreach=merge)


def stream_word_count(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Word counts kept up to date as files stream in (each batch's changed counts are merged)."""
    work = out_dir or work_path(spark, "stream_word_count")
    run_to_end(start_word_count(spark, table_files(data_dir, "corpus_lines"), work))
    return read_upserted(spark, f"{work}/counts", "word", ["n"]).select("word", "n")


def _append_new(spark: SparkSession, df: DataFrame, path: str, key: str) -> None:
    """Append rows whose ``key`` is not in the Parquet folder ``path`` yet (idempotent on replay)."""
    if path_exists(spark, path):
        df = df.join(spark.read.parquet(path).select(key), key, "left_anti")
    df.write.mode("append").parquet(path)


def start_account_upsert(spark: SparkSession, source: str, work: str, files_per_batch: int | None = None):
    s = stream_files(spark, source, ACCOUNT_FEED_SCHEMA, files_per_batch)

    def merge(df: DataFrame, batch_id: int) -> None:
        sp = df.sparkSession
        recs = typed(distinct_by(df, "record_id")).checkpoint(eager=True)
        _append_new(sp, recs.where(~F.col("ok")).select("record_id", "payload"), f"{work}/quarantine", "record_id")
        good = recs.where("ok").select(*ACCOUNT_COLUMNS)
        merge_latest(sp, good, f"{work}/accounts", "account_id", ["updated_at", "record_id"])

    return start(s, work, foreach=merge)


def stream_account_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The account feed applied as a stream of upserts; returns the accounts table."""
    work = out_dir or work_path(spark, "stream_account_upsert")
    run_to_end(start_account_upsert(spark, table_files(data_dir, "account_feed"), work))
    return read_upserted(spark, f"{work}/accounts", "account_id", ["updated_at", "record_id"]).select(*ACCOUNT_COLUMNS)


def start_people_ingest(spark: SparkSession, source: str, work: str, table: str, files_per_batch: int | None = None):
    s = stream_files(spark, source, PERSON_SCHEMA, files_per_batch)
    location = f"{work}/people"

    def ingest(df: DataFrame, batch_id: int) -> None:
        sp = df.sparkSession
        parsed = parsed_people(distinct_by(df, "line_id")).checkpoint(eager=True)
        valid = parsed.where("ok").select(*PEOPLE_COLUMNS)
        if sp.catalog.tableExists(table):
            valid = valid.join(sp.table(table).select("line_id"), "line_id", "left_anti")
        append_table(sp, valid, table, location)
        _append_new(sp, parsed.where(~F.col("ok")).select("line_id", "file_name", "line"),
                    f"{work}/quarantine", "line_id")

    return start(s, work, foreach=ingest)


def stream_people_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         table: str | None = None) -> DataFrame:
    """People upload lines streamed into the typed people table (each line_id appended once)."""
    work = out_dir or work_path(spark, "stream_people_ingest")
    table = table or f"people_{uuid.uuid4().hex[:8]}"
    run_to_end(start_people_ingest(spark, table_files(data_dir, "person_lines"), work, table))
    return spark.table(table).select(*PEOPLE_COLUMNS)


# -- event-time windows ---------------------------------------------------------------

MINUTE_SCHEMA = "user_name string, window_start timestamp, window_end timestamp, clicks bigint, events bigint"


def _user_clicks(spark: SparkSession, source: str, work: str, files_per_batch: int | None) -> DataFrame:
    s = with_control(spark, stream_files(spark, source, CLICK_SCHEMA, files_per_batch), work)
    return s.where(F.col("user_name").isNotNull() | F.col(CONTROL))


def start_clicks_per_minute(spark: SparkSession, source: str, work: str, files_per_batch: int | None = None):
    s = _user_clicks(spark, source, work, files_per_batch).withWatermark("ts", ALLOWANCE)
    agg = s.groupBy(CONTROL, "user_name", F.window("ts", "1 minute").alias("w")).agg(
        _clicks_sum().alias("clicks"), F.count(F.lit(1)).alias("events")).select(
        CONTROL, "user_name", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "clicks", "events")
    return start(agg, work, foreach=write_batches(f"{work}/out"))


def stream_clicks_per_minute(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-user one-minute click sums, each window emitted once when closed; all drained at the end."""
    work = out_dir or work_path(spark, "stream_clicks_per_minute")
    run_to_end(start_clicks_per_minute(spark, table_files(data_dir, "user_clicks"), work))
    drain(spark, work, CLICK_SCHEMA)
    run_to_end(start_clicks_per_minute(spark, table_files(data_dir, "user_clicks"), work))
    return batch_rows(spark, f"{work}/out", MINUTE_SCHEMA).drop("batch_id")


def start_sensor_mean(spark: SparkSession, source: str, work: str, files_per_batch: int | None = None):
    s = with_control(spark, stream_files(spark, source, READING_SCHEMA, files_per_batch), work).withWatermark("ts", ALLOWANCE)
    agg = s.groupBy(CONTROL, "sensor_id", F.window("ts", "10 seconds").alias("w")).agg(
        F.avg("value").alias("mean_value"), F.count(F.lit(1)).alias("readings")).select(
        CONTROL, "sensor_id", F.col("w.start").alias("window_start"), "mean_value", "readings")
    return start(agg, work, foreach=write_batches(f"{work}/out"))


def stream_sensor_mean(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-sensor ten-second means, each window emitted once; all drained at the end."""
    work = out_dir or work_path(spark, "stream_sensor_mean")
    run_to_end(start_sensor_mean(spark, table_files(data_dir, "sensor_readings"), work))
    drain(spark, work, READING_SCHEMA)
    run_to_end(start_sensor_mean(spark, table_files(data_dir, "sensor_readings"), work))
    return batch_rows(spark, f"{work}/out", "sensor_id string, window_start timestamp, mean_value double, "
                                            "readings bigint").drop("batch_id")


def start_sessions(spark: SparkSession, source: str, work: str, files_per_batch: int | None = None):
    s = _user_clicks(spark, source, work, files_per_batch).withWatermark("ts", ALLOWANCE)
    agg = s.groupBy(CONTROL, "user_name", F.session_window("ts", "5 minutes").alias("s")).agg(
        _clicks_sum().alias("clicks"), F.count(F.lit(1)).alias("events")).select(
        CONTROL, "user_name", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"),
        "clicks", "events")
    return start(agg, work, foreach=write_batches(f"{work}/out"))


def stream_sessions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-user sessions (five-minute gap), each emitted once when closed; open ones drained at the end."""
    work = out_dir or work_path(spark, "stream_sessions")
    run_to_end(start_sessions(spark, table_files(data_dir, "user_clicks"), work))
    drain(spark, work, CLICK_SCHEMA)
    run_to_end(start_sessions(spark, table_files(data_dir, "user_clicks"), work))
    return batch_rows(spark, f"{work}/out", "user_name string, session_start timestamp, session_end timestamp, "
                                            "clicks bigint, events bigint").drop("batch_id")


def _minute_updates(spark: SparkSession, source: str, files_per_batch: int | None, lateness: str) -> DataFrame:
    s = stream_files(spark, source, CLICK_SCHEMA, files_per_batch).where(F.col("user_name").isNotNull())
    return s.withWatermark("ts", lateness).groupBy("user_name", F.window("ts", "1 minute").alias("w")).agg(
        _clicks_sum().alias("clicks"), F.count(F.lit(1)).alias("events")).select(
        "user_name", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "clicks", "events")


def start_late_clicks(spark: SparkSession, source: str, work: str, files_per_batch: int | None = 1,
                      tolerance: str = "10 minutes"):
    updates = _minute_updates(spark, source, files_per_batch, tolerance)
    target = f"{work}/windows"

    def merge(df: DataFrame, batch_id: int) -> None:
        merge_latest(df.sparkSession, df.withColumn("batch_id", F.lit(batch_id)), target,
                     ["user_name", "window_start"], ["batch_id"])

    return start(updates, work, mode="update", foreach=merge)


def stream_late_clicks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-user minute sums where late rows revise a window within the tolerance and later ones are dropped.

    Each micro-batch's revised windows replace their earlier versions in the result table.
    """
    work = out_dir or work_path(spark, "stream_late_clicks")
    run_to_end(start_late_clicks(spark, table_files(data_dir, "user_clicks"), work))
    return read_upserted(spark, f"{work}/windows", ["user_name", "window_start"], ["batch_id"]).drop("batch_id")


def start_early_results(spark: SparkSession, source: str, work: str, files_per_batch: int | None = 1,
                        trigger: dict | None = None):
    updates = _minute_updates(spark, source, files_per_batch, ALLOWANCE)
    return start(updates, work, mode="update", foreach=write_batches(f"{work}/out"), trigger=trigger)


def stream_early_results(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every emission of per-user minute sums, stamped with its micro-batch: partial results before a
    window closes, then revisions as rows arrive (the highest batch_id of a window is its latest value)."""
    work = out_dir or work_path(spark, "stream_early_results")
    run_to_end(start_early_results(spark, table_files(data_dir, "user_clicks"), work))
    return batch_rows(spark, f"{work}/out", MINUTE_SCHEMA)


def stream_processing_time_trigger(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                   every: str = "2 seconds") -> DataFrame:
    """Per-user minute sums emitted on a fixed processing-time cadence (one emission per trigger)."""
    work = out_dir or work_path(spark, "stream_processing_time_trigger")
    q = start_early_results(spark, table_files(data_dir, "user_clicks"), work, trigger={"processingTime": every})
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    return batch_rows(spark, f"{work}/out", MINUTE_SCHEMA)


# -- custom state ---------------------------------------------------------------------

COUNT_EVERY = 3
WINDOW_MS = 60_000
COUNT_OUTPUT = T.StructType([T.StructField("user_name", T.StringType()), T.StructField("window_ms", T.LongType()),
                             T.StructField("seen", T.LongType())])
COUNT_STATE = T.StructType([T.StructField("users", T.ArrayType(T.StringType())),
                            T.StructField("windows", T.ArrayType(T.LongType())),
                            T.StructField("counts", T.ArrayType(T.LongType()))])
COUNT_BLOCK_SECONDS = 4 * 3600


def _count_emitter(every: int):
    """State per time block and group of users: the users' open minute windows and their counts.

    Each call adds the batch's rows per user and window, emits every multiple of ``every`` a window
    crosses, and flushes (emits the count when it is not a multiple) and forgets windows
    whose end is behind the watermark (which trails event time by the allowance).  The event-time timeout wakes
    the state up when its oldest open window is due, so windows close without new rows.
    """
    def emit(key, batches, state):
        if pd.isna(key[0]):  # the control row
            return
        open_ = {(user, w): c for user, w, c in zip(*state.get)} if state.exists else {}
        marks = []
        if not state.hasTimedOut:
            for frame in batches:
                for (user, w), n in Counter(zip(frame["user_name"].tolist(), frame["window_ms"].tolist())).items():
                    c = open_.get((user, w), 0)
                    marks.extend((user, w, m) for m in range((c // every + 1) * every, c + n + 1, every))
                    open_[user, w] = c + n
        watermark = state.getCurrentWatermarkMs()
        for user, w in [k for k in open_ if k[1] + WINDOW_MS <= watermark]:
            c = open_.pop((user, w))
            if c % every:
                marks.append((user, w, c))
        if open_:
            users, windows = zip(*open_)
            state.update((list(users), list(windows), list(open_.values())))
            state.setTimeoutTimestamp(min(windows) + WINDOW_MS)
        else:
            state.remove()
        if marks:
            yield pd.DataFrame(marks, columns=COUNT_OUTPUT.names)
    return emit


def start_count_trigger(spark: SparkSession, source: str, work: str, files_per_batch: int | None = None,
                        every: int = COUNT_EVERY, user_groups: int = 16):
    """Users share their state in ``user_groups`` groups per time block, as a call for each user costs far more than
    its few rows; a busy user's windows are spread over the blocks.  More groups keep each one small where very many
    users are active; their number stays the same for a work folder.
    """
    s = _user_clicks(spark, source, work, files_per_batch).withWatermark("ts", ALLOWANCE)
    group = time_block("ts", COUNT_BLOCK_SECONDS) * user_groups + F.pmod(F.xxhash64("user_name"), F.lit(user_groups))
    keyed = s.select(F.when(~F.col(CONTROL), group).alias("group"), "user_name", "ts",
                     F.unix_millis(F.window("ts", "1 minute").start).alias("window_ms"))
    out = keyed.groupBy("group").applyInPandasWithState(
        _count_emitter(every), COUNT_OUTPUT, COUNT_STATE, "append", GroupStateTimeout.EventTimeTimeout)
    return start(out, work)


def stream_count_trigger(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """A user's minute-window count emitted each time it gathers three more events; the rest when it closes."""
    work = out_dir or work_path(spark, "stream_count_trigger")
    run_to_end(start_count_trigger(spark, table_files(data_dir, "user_clicks"), work))
    drain(spark, work, CLICK_SCHEMA)
    run_to_end(start_count_trigger(spark, table_files(data_dir, "user_clicks"), work))
    return sink_rows(spark, work).select("user_name", F.timestamp_millis("window_ms").alias("window_start"), "seen")


def start_running_count(spark: SparkSession, source: str, work: str, files_per_batch: int | None = None):
    """Number each user's clicks in order of arrival, going on from the user's total of earlier batches.

    Each batch writes every user's total under its batch id and starts from the totals of the batch before.
    Those count as one row before all new ones, so a busy user's rows are numbered per minute of arrival
    (see :func:`running_totals`).  Clicks that arrive in a later batch have to be later in ``arrival_ts``.
    """
    def number(df: DataFrame, batch_id: int) -> None:
        sp = df.sparkSession
        rows = df.where(F.col("user_name").isNotNull()).select(
            "click_id", "user_name", "arrival_ts", F.lit(1).cast("long").alias("n"), F.lit(True).alias("new"))
        before, totals = (f"{work}/totals/batch_id={b}" for b in (batch_id - 1, batch_id))
        if path_exists(sp, before):
            rows = rows.unionByName(sp.read.parquet(before), allowMissingColumns=True)
        replayed = path_exists(sp, totals)
        rows.groupBy("user_name").agg(F.sum("n").alias("n")).write.mode("overwrite").parquet(totals)
        # the totals are the first block, clicks without a time the last
        block = F.when(F.col("new"), F.coalesce(time_block("arrival_ts", 60), F.lit(2**63 - 1))).otherwise(F.lit(-2**63))
        seen = running_totals(rows, ["user_name"], ["arrival_ts", "click_id"], {"_block": block}, "_rows", {"seen": "n"})
        seen = seen.where("new").select("click_id", "user_name", "seen")
        out = f"{work}/out"
        if replayed and path_exists(sp, out):  # the batch may have been written before it was marked as done
            seen = seen.join(sp.read.schema(seen.schema).parquet(out), ["user_name", "seen"], "left_anti").select(*seen.columns)
        seen.write.mode("append").parquet(out)

    return start(stream_files(spark, source, CLICK_SCHEMA, files_per_batch), work, foreach=number)


def stream_running_count(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every click tagged with its user's number of events so far in arrival order, across batches and restarts."""
    work = out_dir or work_path(spark, "stream_running_count")
    run_to_end(start_running_count(spark, table_files(data_dir, "user_clicks"), work))
    return sink_rows(spark, work).select("click_id", "user_name", "seen")


# -- two streams in one job -------------------------------------------------------------

ACTIVITY_SCHEMA = T.StructType([
    T.StructField("user_name", T.StringType()), T.StructField("ts", T.TimestampType()),
    T.StructField("clicks", T.IntegerType()), T.StructField("update", T.BooleanType())])


def start_user_activity(spark: SparkSession, clicks: str, accounts_feed: str, work: str, files_per_batch: int | None = None):
    """Each stream has its own watermark and windows close by the slower one, so neither has to wait for the other."""
    c = stream_files(spark, clicks, CLICK_SCHEMA, files_per_batch).select(
        "user_name", "ts", "clicks", F.lit(False).alias("update"))
    u = with_account_identity(stream_files(spark, accounts_feed, ACCOUNT_FEED_SCHEMA, files_per_batch)).select(
        F.col("user").alias("user_name"), F.col("received_at").alias("ts"), F.lit(None).cast("int").alias("clicks"),
        F.lit(True).alias("update"))
    c, u = (with_control(spark, s, work).withWatermark("ts", ALLOWANCE) for s in (c, u))
    both = c.unionByName(u).where(F.col("user_name").isNotNull() | F.col(CONTROL))
    agg = both.groupBy(CONTROL, "user_name", F.window("ts", "1 hour").alias("w")).agg(
        F.count_if(~F.col("update")).alias("events"), _clicks_sum().alias("clicks"), F.count_if("update").alias("updates"))
    return start(agg.select(CONTROL, "user_name", F.col("w.start").alias("window_start"), "events", "clicks", "updates"),
                 work, foreach=write_batches(f"{work}/out"))


def stream_user_activity(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clicks and account updates per user and hour, from two streams; each window emitted once when closed."""
    work = out_dir or work_path(spark, "stream_user_activity")
    sources = table_files(data_dir, "user_clicks"), table_files(data_dir, "account_feed")
    run_to_end(start_user_activity(spark, *sources, work))
    drain(spark, work, ACTIVITY_SCHEMA)
    run_to_end(start_user_activity(spark, *sources, work))
    return batch_rows(spark, f"{work}/out", "user_name string, window_start timestamp, events bigint, clicks bigint, "
                                            "updates bigint").drop("batch_id")


# -- changes of state -------------------------------------------------------------------

ALERT_SCHEMA = "sensor_id string, reading_id bigint, arrival_ts timestamp, state string"


def start_sensor_alerts(spark: SparkSession, source: str, catalogue: DataFrame, work: str, files_per_batch: int | None = None):
    """Report every change between good and bad of the sensors in ``catalogue``.

    Each micro-batch writes its changes and every sensor's latest reading under its batch id, and starts
    from the latest readings of the batch before, so a replayed batch gives the same output.  Files have to
    arrive in the order of ``arrival_ts``; repeated readings then follow each other and change nothing.
    """
    bounds = catalogue.select("sensor_id", "min_valid", "max_valid")

    def report(df: DataFrame, batch_id: int) -> None:
        sp = df.sparkSession
        new = df.join(bounds, "sensor_id").select("sensor_id", "arrival_ts", "reading_id", sensors.is_bad().alias("bad"))
        rows = new.withColumn("_new", F.lit(True))
        before = f"{work}/latest/batch_id={batch_id - 1}"
        if path_exists(sp, before):
            rows = rows.unionByName(sp.read.parquet(before).withColumn("_new", F.lit(False)))
        rows = rows.checkpoint()
        latest_per_key(rows.drop("_new"), "sensor_id", ["arrival_ts", "reading_id"]).write.mode("overwrite").parquet(
            f"{work}/latest/batch_id={batch_id}")
        steps = latest_value(rows, ["sensor_id"], ["arrival_ts", "reading_id", "_new"], {"_block": time_block("arrival_ts", 60)},
                             F.col("bad"), "_was_bad", include_current=False)
        changes = steps.where(F.col("_new") & (F.col("bad") != F.coalesce("_was_bad", F.lit(False))))
        write_batches(f"{work}/out")(changes.select(
            "sensor_id", "reading_id", "arrival_ts", F.when(F.col("bad"), "bad").otherwise("good").alias("state")), batch_id)

    return start(stream_files(spark, source, READING_SCHEMA, files_per_batch), work, foreach=report)


def stream_sensor_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each moment a sensor turns bad (missing, error code or out of range) or good again, in arrival order."""
    work = out_dir or work_path(spark, "stream_sensor_alerts")
    run_to_end(start_sensor_alerts(spark, table_files(data_dir, "sensor_readings"), read_table(spark, data_dir, "sensors"), work))
    return batch_rows(spark, f"{work}/out", ALERT_SCHEMA).drop("batch_id")


# -- reference SQL (DuckDB) of the final results ---------------------------------------

STREAM_UPPER_CASE_SQL = "SELECT file_name, line_no, replace(upper(line), 'ß', 'SS') AS upper FROM corpus_lines"

STREAM_EVEN_NUMBERS_SQL = """
SELECT msg_id, x AS value FROM (
  SELECT msg_id, CASE WHEN regexp_full_match(trim(value, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(value, ' ') AS INTEGER) END AS x
  FROM number_feed) WHERE x % 2 = 0
"""

STREAM_DEDUPE_CLICKS_SQL = "SELECT DISTINCT * FROM user_clicks"

STREAM_CLICKS_PER_MINUTE_SQL = """
SELECT user_name, time_bucket(INTERVAL 1 MINUTE, ts) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, ts) + INTERVAL 1 MINUTE AS window_end,
       CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks, count(*) AS events
FROM user_clicks WHERE user_name IS NOT NULL GROUP BY ALL
"""

STREAM_SENSOR_MEAN_SQL = """
SELECT sensor_id, time_bucket(INTERVAL 10 SECOND, ts) AS window_start, avg(value) AS mean_value, count(*) AS readings
FROM sensor_readings GROUP BY ALL
"""

STREAM_SESSIONS_SQL = """
WITH g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts > lag(ts) OVER w + INTERVAL 5 MINUTE THEN 1 ELSE 0 END AS st
           FROM user_clicks WHERE user_name IS NOT NULL WINDOW w AS (PARTITION BY user_name ORDER BY ts, click_id)),
s AS (SELECT *, sum(st) OVER (PARTITION BY user_name ORDER BY ts, click_id ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT user_name, min(ts) AS session_start, max(ts) + INTERVAL 5 MINUTE AS session_end,
       CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks, count(*) AS events
FROM s GROUP BY user_name, sid
"""

STREAM_COUNT_TRIGGER_SQL = """
WITH c AS (SELECT user_name, time_bucket(INTERVAL 1 MINUTE, ts) AS window_start, count(*) AS c
           FROM user_clicks WHERE user_name IS NOT NULL GROUP BY ALL)
SELECT user_name, window_start, CAST(m * 3 AS BIGINT) AS seen FROM c, range(1, c // 3 + 1) r(m)
UNION ALL SELECT user_name, window_start, c FROM c WHERE c % 3 <> 0
"""

STREAM_RUNNING_COUNT_SQL = """
SELECT click_id, user_name, row_number() OVER (PARTITION BY user_name ORDER BY arrival_ts, click_id) AS seen
FROM user_clicks WHERE user_name IS NOT NULL
"""

STREAM_USER_ACTIVITY_SQL = """
WITH c AS (SELECT user_name, ts, 1 AS event, clicks, 0 AS upd FROM user_clicks WHERE user_name IS NOT NULL),
u AS (SELECT json_extract_string(payload::JSON, '$.user') AS user_name, received_at AS ts, 0 AS event, NULL AS clicks, 1 AS upd
      FROM account_feed WHERE json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'
        AND json_type(payload::JSON, '$.user') = 'VARCHAR')
SELECT user_name, time_bucket(INTERVAL 1 HOUR, ts) AS window_start, CAST(sum(event) AS BIGINT) AS events,
       CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks, CAST(sum(upd) AS BIGINT) AS updates
FROM (FROM c UNION ALL FROM u) GROUP BY ALL
"""

STREAM_SENSOR_ALERTS_SQL = f"""
WITH s AS (SELECT *, lag(bad, 1, false) OVER (PARTITION BY sensor_id ORDER BY arrival_ts, reading_id) AS was_bad
           FROM ({sensors.JUDGED_READINGS_SQL}))
SELECT sensor_id, reading_id, arrival_ts, CASE WHEN bad THEN 'bad' ELSE 'good' END AS state FROM s WHERE bad <> was_bad
"""


# the streamed upserts and counts end equal to their batch jobs
STREAM_WORD_COUNT_SQL = words.WORD_COUNT_SQL
STREAM_ACCOUNT_UPSERT_SQL = accounts.ACCOUNT_UPSERT_SQL
STREAM_PEOPLE_INGEST_SQL = people.PEOPLE_INGEST_SQL
