"""Jobs over ``user_clicks`` (click_id, user_name, ts, clicks, page, arrival_ts).

Repeated deliveries are exact copies sharing a click_id; a whole-row ``distinct`` over the
selected columns drops them (:func:`riverbed.sources.tables.distinct_by`).  The
anonymous user ``guest`` holds a large share of the rows, so per-user orderings
(running counts, sessions) are computed per user and minute and stitched together
(:mod:`riverbed.operators.running`, :mod:`riverbed.operators.sessions`); per-user
totals use partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.functions.records import with_account_identity
from riverbed.operators.routing import flatten, random_part, write_outputs
from riverbed.operators.running import latest_value, running_totals, time_block
from riverbed.operators.sessions import assign_sessions, session_aggregates
from riverbed.operators.sliding import sliding_activity
from riverbed.plans.accounts import CONFORMED_SQL, conformed_records
from riverbed.session import work_path
from riverbed.sources.sinks import stored
from riverbed.sources.tables import distinct_by, read_table

CLICK_COLUMNS = ["click_id", "user_name", "ts", "clicks", "page", "arrival_ts"]
SESSION_GAP_SECONDS = 300
HOUR = 3600
# seconds of a user's clicks that one task orders
BLOCK = 60


def clicks(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Distinct click events (only ``columns``, which must include click_id)."""
    return distinct_by(read_table(spark, data_dir, "user_clicks", columns or CLICK_COLUMNS), "click_id")


def user_clicks(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Distinct click events of known users."""
    return clicks(spark, data_dir, columns).where(F.col("user_name").isNotNull())


def _sum_clicks() -> F.Column:
    return F.coalesce(F.sum(F.col("clicks").cast("long")), F.lit(0).cast("long"))


TOTAL_CLICKS_SQL = """
SELECT CAST(coalesce(sum(clicks), 0) AS BIGINT) AS total, count(*) AS events FROM (SELECT DISTINCT * FROM user_clicks)
"""


def total_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the total of all clicks (0 when none) and the number of distinct events."""
    return clicks(spark, data_dir, ["click_id", "clicks"]).agg(_sum_clicks().alias("total"),
                                                                F.count(F.lit(1)).alias("events"))


RUNNING_CLICK_COUNT_SQL = """
SELECT click_id, user_name, ts,
       row_number() OVER w AS seen, CAST(coalesce(sum(clicks) OVER w, 0) AS BIGINT) AS clicks_so_far
FROM (SELECT DISTINCT * FROM user_clicks WHERE user_name IS NOT NULL)
WINDOW w AS (PARTITION BY user_name ORDER BY ts, click_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def running_click_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every click with its user's event count and click total so far, in (ts, click_id) order."""
    d = user_clicks(spark, data_dir, ["click_id", "user_name", "ts", "clicks"])
    out = running_totals(d, ["user_name"], ["ts", "click_id"], {"_block": time_block("ts", BLOCK)},
                         "seen", {"clicks_so_far": "clicks"})
    return out.select("click_id", "user_name", "ts", F.col("seen").cast("long"), "clicks_so_far")


USER_SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM user_clicks WHERE user_name IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts > lag(ts) OVER w + INTERVAL 5 MINUTE THEN 1 ELSE 0 END AS st
      FROM d WINDOW w AS (PARTITION BY user_name ORDER BY ts, click_id)),
s AS (SELECT *, sum(st) OVER (PARTITION BY user_name ORDER BY ts, click_id ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT user_name, min(ts) AS session_start, max(ts) AS last_ts, CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks,
       count(*) AS events
FROM s GROUP BY user_name, sid
"""


def sessions(d: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per user and session: ``user_name, session_start, last_ts, clicks, events``."""
    s = session_aggregates(d, "user_name", "ts", gap_seconds, {"clicks": ("sum", "clicks")}, tiebreak="click_id",
                           block_seconds=BLOCK, last_col="last_ts", rows_col="events")
    return s.select("user_name", "session_start", "last_ts",
                    F.coalesce(F.col("clicks").cast("long"), F.lit(0).cast("long")).alias("clicks"), "events")


CLICKS_PER_USER_SESSION_SQL = f"""
SELECT user_name, session_start, last_ts + INTERVAL 5 MINUTE AS session_end, clicks, events FROM ({USER_SESSIONS_SQL})
"""


def clicks_per_user_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per user over sessions of clicks at most five minutes apart."""
    s = sessions(user_clicks(spark, data_dir, ["click_id", "user_name", "ts", "clicks"]))
    end = F.col("last_ts") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(SESSION_GAP_SECONDS))
    return s.select("user_name", "session_start", end.alias("session_end"), "clicks", "events")


SESSION_SUMMARY_SQL = f"""
SELECT user_name, count(*) AS sessions, CAST(sum(clicks) AS BIGINT) AS clicks,
       max(epoch_us(last_ts) - epoch_us(session_start)) / 1e6 AS longest, sum(events) / count(*) AS mean_events
FROM ({USER_SESSIONS_SQL}) GROUP BY user_name
"""


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: number of sessions, clicks, longest session (seconds) and mean events per session."""
    s = sessions(user_clicks(spark, data_dir, ["click_id", "user_name", "ts", "clicks"]))
    span = (F.unix_micros("last_ts") - F.unix_micros("session_start")) / F.lit(1e6)
    return s.groupBy("user_name").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("clicks").cast("long").alias("clicks"),
        F.max(span).cast("double").alias("longest"),
        (F.sum("events") / F.count(F.lit(1))).cast("double").alias("mean_events"))


CLICKS_PER_USER_MINUTE_SQL = """
SELECT user_name, time_bucket(INTERVAL 1 MINUTE, ts) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, ts) + INTERVAL 1 MINUTE AS window_end,
       CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks, count(*) AS events
FROM (SELECT DISTINCT * FROM user_clicks WHERE user_name IS NOT NULL) GROUP BY ALL
"""


def minute_sums(d: DataFrame) -> DataFrame:
    """Per user and one-minute tumbling window: clicks and events."""
    return d.groupBy("user_name", F.window("ts", "1 minute").alias("w")).agg(
        _sum_clicks().alias("clicks"), F.count(F.lit(1)).alias("events")).select(
        "user_name", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "clicks", "events")


def clicks_per_user_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's clicks in one-minute tumbling event-time windows."""
    return minute_sums(user_clicks(spark, data_dir, ["click_id", "user_name", "ts", "clicks"]))


PAGE_CLICKS_PER_HOUR_SQL = """
SELECT page, time_bucket(INTERVAL 1 HOUR, ts) AS window_start, count(*) AS events,
       count(DISTINCT user_name) AS users, CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks
FROM (SELECT DISTINCT * FROM user_clicks) GROUP BY ALL
"""


def page_clicks_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page and hour: events, distinct users and clicks."""
    d = clicks(spark, data_dir, ["click_id", "user_name", "ts", "clicks", "page"])
    return d.groupBy("page", F.window("ts", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_name").alias("users"),
        _sum_clicks().alias("clicks")).select("page", F.col("w.start").alias("window_start"),
                                              "events", "users", "clicks")


APPROX_USERS_PER_HOUR_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, ts) AS window_start, count(DISTINCT user_name) AS users
FROM user_clicks WHERE user_name IS NOT NULL GROUP BY ALL
"""


def approx_users_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per hour, with a Theta sketch of 2^14 entries (exact below that).

    Repeated rows add nothing to a distinct count, so no de-duplication shuffle is needed.  The sketch
    skips empty text, so every name gets a letter in front.
    """
    d = read_table(spark, data_dir, "user_clicks", ["user_name", "ts"]).where(F.col("user_name").isNotNull())
    est = d.groupBy(time_block("ts", HOUR).alias("hour")).agg(
        F.theta_sketch_estimate(F.theta_sketch_agg(F.concat(F.lit("u"), "user_name"), 14)).alias("users"))
    return est.select(F.timestamp_micros(F.col("hour") * F.lit(HOUR * 1_000_000)).alias("window_start"), "users")


def random_split_clicks(spark: SparkSession, data_dir: str, parts: int = 10, seed: int = 42,
                        out_dir: str | None = None) -> DataFrame:
    """Distinct clicks split into ``parts`` reproducible pseudo-random parts, each written to its own folder."""
    out = out_dir or work_path(spark, "random_split_clicks")
    d = clicks(spark, data_dir, ["click_id"]).withColumn("part", random_part(F.col("click_id"), parts, seed))
    write_outputs(d, "part", out)
    return spark.read.schema("click_id bigint, part int").parquet(out).select("click_id", "part")


ACCOUNT_USERS_SQL = """
SELECT DISTINCT json_extract_string(payload::JSON, '$.user') AS u
FROM account_feed WHERE json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'
  AND json_type(payload::JSON, '$.user') = 'VARCHAR'
"""

CLICKS_OF_ACCOUNT_USERS_SQL = f"""
SELECT click_id, user_name, ts, clicks FROM (SELECT DISTINCT * FROM user_clicks)
WHERE user_name IN ({ACCOUNT_USERS_SQL})
"""


def account_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ``user`` strings of account payloads."""
    feed = with_account_identity(read_table(spark, data_dir, "account_feed", ["payload"]))
    return feed.select(F.col("user").alias("user_name")).where(F.col("user_name").isNotNull()).distinct()


def clicks_of_account_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks of users who have an account.

    The users are distinct, so an inner join keeps each click once.  A semi join would be moved
    below the removal of repeated clicks, where its hot partitions can't be split.

    The user set grows with the data, so it is not forced into a broadcast.  It is stored first,
    so that adaptive execution can split the partitions of busy users.
    """
    d = clicks(spark, data_dir, ["click_id", "user_name", "ts", "clicks"])
    return d.join(stored(account_users(spark, data_dir), "account_users"), "user_name").select(
        "click_id", "user_name", "ts", "clicks")


USER_ACCOUNTS_CLICKS_SQL = """
WITH c AS (SELECT user_name, count(*) AS events, CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks
           FROM (SELECT DISTINCT * FROM user_clicks WHERE user_name IS NOT NULL) GROUP BY user_name),
a AS (SELECT json_extract_string(payload::JSON, '$.user') AS user_name,
             list_sort(list(DISTINCT CAST(json_extract(payload::JSON, '$.account_id') AS BIGINT))) AS account_ids
      FROM (SELECT DISTINCT * FROM account_feed)
      WHERE json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' AND json_type(payload::JSON, '$.user') = 'VARCHAR'
        AND json_type(payload::JSON, '$.account_id') IN ('UBIGINT', 'BIGINT')
        AND TRY_CAST(json_extract(payload::JSON, '$.account_id')::VARCHAR AS BIGINT) IS NOT NULL
      GROUP BY 1)
SELECT coalesce(c.user_name, a.user_name) AS user_name, coalesce(events, 0) AS events, coalesce(clicks, 0) AS clicks,
       coalesce(account_ids, []) AS account_ids
FROM c FULL OUTER JOIN a ON c.user_name = a.user_name
"""


def user_accounts_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-group users' clicks with their account records: one row per user of either input.

    Both inputs are tagged, unioned and grouped once by user; click counts are partially
    aggregated, so the hot users cost nothing extra.
    """
    c = user_clicks(spark, data_dir, ["click_id", "user_name", "clicks"]).select(
        "user_name", F.lit(1).alias("_click"), F.col("clicks").cast("long").alias("clicks"),
        F.lit(None).cast("long").alias("account_id"))
    feed = distinct_by(read_table(spark, data_dir, "account_feed", ["record_id", "payload"]), "record_id")
    a = (with_account_identity(feed).select(F.col("user").alias("user_name"), "account_id")
         .where(F.col("user_name").isNotNull() & F.col("account_id").isNotNull())
         .select("user_name", F.lit(0).alias("_click"), F.lit(None).cast("long").alias("clicks"), "account_id"))
    return c.unionByName(a).groupBy("user_name").agg(
        F.count_if(F.col("_click") == 1).alias("events"), _sum_clicks().alias("clicks"),
        F.array_sort(F.collect_set("account_id")).alias("account_ids"))


CLICK_LATENESS_PROFILE_SQL = """
WITH d AS (SELECT DISTINCT click_id, ts, arrival_ts FROM user_clicks),
l AS (SELECT time_bucket(INTERVAL 1 HOUR, ts) AS window_start, (epoch_us(arrival_ts) - epoch_us(ts)) / 1e6 AS delay FROM d)
SELECT window_start, count(*) AS events,
       count(*) FILTER (WHERE delay <= 60) AS on_time,
       count(*) FILTER (WHERE delay > 60 AND delay <= 3600) AS within_hour,
       count(*) FILTER (WHERE delay > 3600 AND delay <= 172800) AS within_two_days,
       count(*) FILTER (WHERE delay > 172800) AS later,
       max(delay) AS max_delay_seconds
FROM l GROUP BY window_start
"""


def click_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event-time hour: how late distinct clicks arrive (up to a minute, an hour, two days, later).

    This is the measurement behind a stream's lateness tolerance: the share of rows a
    watermark delay would keep.
    """
    d = clicks(spark, data_dir, ["click_id", "ts", "arrival_ts"])
    delay = (F.unix_micros("arrival_ts") - F.unix_micros("ts")) / F.lit(1e6)
    return d.withColumn("_d", delay).groupBy(F.window("ts", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("_d") <= 60).alias("on_time"),
        F.count_if((F.col("_d") > 60) & (F.col("_d") <= 3600)).alias("within_hour"),
        F.count_if((F.col("_d") > 3600) & (F.col("_d") <= 172800)).alias("within_two_days"),
        F.count_if(F.col("_d") > 172800).alias("later"),
        F.max("_d").cast("double").alias("max_delay_seconds")).select(
        F.col("w.start").alias("window_start"), "events", "on_time", "within_hour", "within_two_days", "later",
        "max_delay_seconds")


CLICK_REPEATED_DELIVERIES_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, arrival_ts) AS arrival_hour, count(*) AS rows,
       count(DISTINCT click_id) AS distinct_clicks, count(*) - count(DISTINCT click_id) AS repeated
FROM user_clicks GROUP BY ALL
"""


def click_repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival hour: delivered rows, distinct click ids and repeated copies - what de-duplication removes.

    Copies of a click share every column, arrival time included, so they fall in the same
    hour; distinct ids are counted with a distinct aggregate (partially pre-aggregated).
    """
    d = read_table(spark, data_dir, "user_clicks", ["click_id", "arrival_ts"])
    return d.groupBy(F.window("arrival_ts", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("click_id").alias("distinct_clicks")).select(
        F.col("w.start").alias("arrival_hour"), "rows", "distinct_clicks",
        (F.col("rows") - F.col("distinct_clicks")).alias("repeated"))


PAGE_TRANSITIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM user_clicks WHERE user_name IS NOT NULL AND page IS NOT NULL),
n AS (SELECT user_name, ts, page, lag(page) OVER w AS from_page, lag(ts) OVER w AS from_ts
      FROM d WINDOW w AS (PARTITION BY user_name ORDER BY ts, click_id))
SELECT from_page, page AS to_page, count(*) AS transitions, count(DISTINCT user_name) AS users
FROM n WHERE ts <= from_ts + INTERVAL 5 MINUTE GROUP BY ALL
"""


def page_transitions(spark: SparkSession, data_dir: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """How often visitors go from one page to the next within a session, and how many visitors do.

    Clicks without a page are left out before neighbours are looked at.
    """
    d = user_clicks(spark, data_dir, ["click_id", "user_name", "ts", "page"]).where(F.col("page").isNotNull())
    steps = latest_value(d, ["user_name"], ["ts", "click_id"], {"_block": time_block("ts", BLOCK)}, F.struct("page", "ts"),
                         "_from", include_current=False)
    apart = F.unix_micros("ts") - F.unix_micros("_from.ts")
    return steps.where(apart <= gap_seconds * 1_000_000).groupBy(
        F.col("_from.page").alias("from_page"), F.col("page").alias("to_page")).agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("user_name").alias("users"))


CLICKS_BY_ACCOUNT_CITY_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM user_clicks WHERE user_name IS NOT NULL),
r AS (SELECT * FROM ({CONFORMED_SQL}) WHERE "user" IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY "user", updated_at ORDER BY record_id DESC) = 1)
SELECT r.city, CAST(c.ts AS DATE) AS day, count(*) AS events, count(DISTINCT c.user_name) AS users,
       CAST(coalesce(sum(c.clicks), 0) AS BIGINT) AS clicks
FROM c ASOF LEFT JOIN r ON c.user_name = r."user" AND c.ts >= r.updated_at GROUP BY ALL
"""


def clicks_by_account_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per day and city, the city being that of the user's account at the moment of the click.

    An as-of join: records and clicks are put in one order of time per user, and every click takes the
    city of the latest record before it.  A record at the very time of a click comes first.
    """
    c = user_clicks(spark, data_dir, ["click_id", "user_name", "ts", "clicks"]).select(
        "user_name", "ts", F.lit(True).alias("_click"), F.lit(None).cast("long").alias("record_id"), "clicks",
        F.lit(None).cast("string").alias("city"))
    r = conformed_records(spark, data_dir).where(F.col("user").isNotNull()).select(
        F.col("user").alias("user_name"), F.col("updated_at").alias("ts"), F.lit(False).alias("_click"), "record_id",
        F.lit(None).cast("int").alias("clicks"), "city")
    placed = latest_value(c.unionByName(r), ["user_name"], ["ts", "_click", "record_id"],
                          {"_block": time_block("ts", BLOCK)}, F.when(~F.col("_click"), F.struct("city")), "_account")
    day = F.date_from_unix_date(time_block("ts", 24 * HOUR).cast("int"))
    return placed.where("_click").groupBy(F.col("_account.city").alias("city"), day.alias("day")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_name").alias("users"), _sum_clicks().alias("clicks"))


ACTIVE_USERS_LAST_DAY_SQL = """
WITH c AS (SELECT DISTINCT click_id, user_name, clicks, time_bucket(INTERVAL 1 HOUR, ts) AS hour
           FROM user_clicks WHERE user_name IS NOT NULL),
w AS (SELECT *, unnest(range(hour + INTERVAL 1 HOUR, hour + INTERVAL 25 HOUR, INTERVAL 1 HOUR)) AS as_of FROM c)
SELECT as_of, count(DISTINCT user_name) AS users, count(*) AS events, CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks
FROM w GROUP BY as_of
"""


def active_users_last_day(spark: SparkSession, data_dir: str, hours: int = 24) -> DataFrame:
    """At every whole hour: distinct users, click events and clicks of the last ``hours`` hours."""
    d = user_clicks(spark, data_dir, ["click_id", "user_name", "ts", "clicks"])
    panes = d.groupBy("user_name", time_block("ts", HOUR).alias("hour")).agg(
        F.count(F.lit(1)).alias("events"), _sum_clicks().alias("clicks"))
    counts = sliding_activity(panes, "user_name", "hour", hours, ["events", "clicks"], keys_col="users")
    return counts.select(F.timestamp_seconds(F.col("hour") * HOUR).alias("as_of"), "users", "events", "clicks")


VISITOR_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT user_name, CAST(ts AS DATE) AS day FROM user_clicks WHERE user_name IS NOT NULL),
f AS (SELECT *, min(day) OVER (PARTITION BY user_name) AS first_day FROM d),
g AS (SELECT first_day, CAST(day - first_day AS INTEGER) AS day_no, count(*) AS users FROM f GROUP BY ALL)
SELECT *, users / first(users) OVER (PARTITION BY first_day ORDER BY day_no) AS share FROM g
"""


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the visitors first seen on a day: how many, and what share, are back on each later day.

    A user's days are brought together as one small set, so the clicks are shuffled once, after each
    task has reduced them to days.
    """
    d = read_table(spark, data_dir, "user_clicks", ["user_name", "ts"]).where(F.col("user_name").isNotNull())
    days = d.groupBy("user_name").agg(F.array_sort(F.collect_set(time_block("ts", 24 * HOUR).cast("int"))).alias("days"))
    seen = days.select(F.col("days")[0].alias("first"), F.explode("days").alias("day"))
    counts = seen.groupBy("first", (F.col("day") - F.col("first")).alias("day_no")).agg(F.count(F.lit(1)).alias("users"))
    size = F.first("users").over(Window.partitionBy("first").orderBy("day_no"))
    return counts.select(F.date_from_unix_date("first").alias("first_day"), "day_no", "users",
                         (F.col("users") / size).alias("share"))


CHECKOUT_FUNNEL_SQL = """
WITH d AS (SELECT DISTINCT click_id, user_name, ts, page FROM user_clicks WHERE user_name IS NOT NULL),
g AS (SELECT *, coalesce(ts > lag(ts) OVER w + INTERVAL 5 MINUTE, true)::INT AS starts FROM d
      WINDOW w AS (PARTITION BY user_name ORDER BY ts, click_id)),
v AS (SELECT *, sum(starts) OVER (PARTITION BY user_name ORDER BY ts, click_id ROWS UNBOUNDED PRECEDING) AS visit FROM g),
s AS (SELECT min(ts) AS first, string_agg(CASE WHEN starts_with(page, '/p/') THEN 'p' WHEN page = '/cart' THEN 'c'
             WHEN page = '/checkout' THEN 'o' ELSE '' END, '' ORDER BY ts, click_id) AS path FROM v GROUP BY user_name, visit)
SELECT CAST(first AS DATE) AS day, count(*) AS visits, count(*) FILTER (WHERE contains(path, 'p')) AS product,
       count(*) FILTER (WHERE regexp_matches(path, 'p.*c')) AS cart, count(*) FILTER (WHERE regexp_matches(path, 'p.*c.*o')) AS checkout
FROM s GROUP BY ALL
"""


def checkout_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: visits, and how many of them see a product, then open the cart, then reach the checkout.

    Each stage looks for its first click after that of the stage before.  That is an aggregate of the few
    clicks of its pages, so no visit, however long, has to be put in order in one task.
    """
    page = F.col("page")
    stage = F.when(page.startswith("/p/"), "product").when(page == "/cart", "cart").when(page == "/checkout", "checkout")
    d = user_clicks(spark, data_dir, ["click_id", "user_name", "ts", "page"]).withColumn("stage", stage)
    visit, order = ["user_name", "session_start"], F.struct("ts", "click_id")
    clicks = stored(assign_sessions(d, "user_name", "ts", SESSION_GAP_SECONDS, "click_id", BLOCK).select(
        *visit, "stage", order.alias("at")), "visit_clicks")
    reached = clicks.select(*visit).distinct()
    stages = [reached.withColumn("stage", F.lit("visits"))]
    for name in ("product", "cart", "checkout"):
        found = clicks.where(F.col("stage") == name).join(reached, visit)
        if "since" in reached.columns:
            found = found.where(F.col("at") > F.col("since"))
        reached = found.groupBy(*visit).agg(F.min("at").alias("since"))
        stages.append(reached.select(*visit, F.lit(name).alias("stage")))
    day = F.date_from_unix_date(time_block("session_start", 24 * HOUR).cast("int"))
    return flatten(stages).groupBy(day.alias("day")).agg(
        *[F.count_if(F.col("stage") == name).alias(name) for name in ("visits", "product", "cart", "checkout")])
