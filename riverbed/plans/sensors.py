"""Jobs over ``sensor_readings`` (reading_id, sensor_id, ts, value, arrival_ts) and the ``sensors`` catalogue.

The catalogue is joined to the readings; Spark broadcasts it when it is small.  Readings are
de-duplicated by reading_id.  Classification: ``missing`` (null value), ``error_code`` (-9999.0),
``out_of_range`` (outside [min_valid, max_valid] when both bounds are known).
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed.operators.aggregate import batch_elements
from riverbed.operators.routing import with_tags, write_outputs
from riverbed.operators.running import latest_value, running_totals, time_block
from riverbed.operators.sessions import session_aggregates
from riverbed.operators.side_inputs import side_list, side_value
from riverbed.session import work_path
from riverbed.sources.tables import distinct_by, read_table

ERROR_CODE = -9999.0
DISTINCT_READINGS_SQL = "(SELECT DISTINCT * FROM sensor_readings)"


def readings(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    cols = columns or ["reading_id", "sensor_id", "ts", "value"]
    return distinct_by(read_table(spark, data_dir, "sensor_readings", cols), "reading_id")


def catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensors", ["sensor_id", "site", "kind", "unit", "min_valid", "max_valid"])


def _out_of_range() -> F.Column:
    v = F.col("value")
    return (v.isNotNull() & (v != ERROR_CODE) & F.col("min_valid").isNotNull() & F.col("max_valid").isNotNull()
            & ((v < F.col("min_valid")) | (v > F.col("max_valid"))))


def is_bad() -> F.Column:
    """The value is missing, not a number, an error code or out of the sensor's range."""
    return F.col("value").isNull() | F.isnan("value") | (F.col("value") == ERROR_CODE) | _out_of_range()


SENSOR_WINDOW_MEAN_SQL = f"""
SELECT sensor_id, time_bucket(INTERVAL 10 SECOND, ts) AS window_start, avg(value) AS mean_value, count(*) AS readings
FROM {DISTINCT_READINGS_SQL} GROUP BY ALL
"""


def window_means(d: DataFrame) -> DataFrame:
    return d.groupBy("sensor_id", F.window("ts", "10 seconds").alias("w")).agg(
        F.avg("value").alias("mean_value"), F.count(F.lit(1)).alias("readings")).select(
        "sensor_id", F.col("w.start").alias("window_start"), "mean_value", "readings")


def sensor_window_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean value and reading count per sensor and ten-second window."""
    return window_means(readings(spark, data_dir))


BATCH_READINGS_SQL = f"""
WITH r AS (SELECT *, time_bucket(INTERVAL 10 SECOND, ts) AS window_start,
                  row_number() OVER (PARTITION BY sensor_id, time_bucket(INTERVAL 10 SECOND, ts) ORDER BY ts, reading_id) - 1 AS k
           FROM {DISTINCT_READINGS_SQL})
SELECT sensor_id, window_start, CAST(k // 3 AS INTEGER) AS batch_no,
       list(reading_id ORDER BY k) AS reading_ids, list(value ORDER BY k) AS "values"
FROM r GROUP BY sensor_id, window_start, k // 3
"""


def batch_readings(spark: SparkSession, data_dir: str, size: int = 3) -> DataFrame:
    """Each sensor's readings of every ten-second window packed into numbered batches of at most ``size``.

    Numbering is a window function partitioned by (sensor, window) - bounded groups - and
    the batch aggregate reuses that partitioning (no second shuffle).
    """
    d = readings(spark, data_dir).withColumn("window_start", F.window("ts", "10 seconds").start)
    return batch_elements(d, ["sensor_id", "window_start"], ["ts", "reading_id"], size, ["reading_id", "value"]).select(
        "sensor_id", "window_start", "batch_no", F.col("reading_id").alias("reading_ids"), F.col("value").alias("values"))


def approx_sensor_median(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate hourly median per sensor (Greenwald-Khanna summaries, merged partially)."""
    d = readings(spark, data_dir).where(F.col("value").isNotNull())
    return d.groupBy("sensor_id", F.window("ts", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("value", 0.5, accuracy).alias("median")).select(
        "sensor_id", F.col("w.start").alias("window_start"), "n", "median")


def _tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    d = readings(spark, data_dir)
    cat = catalogue(spark, data_dir).select("sensor_id", "min_valid", "max_valid", F.lit(True).alias("_known"))
    j = d.join(cat, "sensor_id", "left")
    v = F.col("value")
    return with_tags(j, {
        "missing": v.isNull(),
        "error_code": v == ERROR_CODE,
        "unknown_sensor": F.col("_known").isNull(),
        "out_of_range": _out_of_range(),
    }).select("reading_id", "sensor_id", "ts", "value", "tag")


TAGGED_READINGS_SQL = f"""
WITH j AS (SELECT r.*, s.sensor_id AS known, s.min_valid, s.max_valid FROM {DISTINCT_READINGS_SQL} r
           LEFT JOIN sensors s ON r.sensor_id = s.sensor_id),
t AS (SELECT reading_id, sensor_id, ts, value, list_filter([
        CASE WHEN value IS NULL THEN 'missing' END,
        CASE WHEN value = -9999.0 THEN 'error_code' END,
        CASE WHEN known IS NULL THEN 'unknown_sensor' END,
        CASE WHEN value IS NOT NULL AND value <> -9999.0 AND min_valid IS NOT NULL AND max_valid IS NOT NULL
              AND (value < min_valid OR value > max_valid) THEN 'out_of_range' END], lambda x: x IS NOT NULL) AS tags FROM j)
SELECT reading_id, sensor_id, ts, value, unnest(CASE WHEN len(tags) = 0 THEN ['main'] ELSE tags END) AS tag FROM t
"""

READING_TAGS = ["main", "missing", "error_code", "unknown_sensor", "out_of_range"]


def tagged_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Readings routed to ``main`` and side outputs per quality tag, each tag written to its own folder."""
    out = out_dir or work_path(spark, "tagged_readings")
    write_outputs(_tagged(spark, data_dir), "tag", out)
    back = spark.read.schema("reading_id bigint, sensor_id string, ts timestamp, value double, tag string").parquet(out)
    return back.select("reading_id", "sensor_id", "ts", "value", "tag")


READINGS_VS_GLOBAL_MEAN_SQL = f"""
SELECT reading_id, sensor_id, value, (SELECT avg(value) FROM {DISTINCT_READINGS_SQL}) AS global_mean,
       value - (SELECT avg(value) FROM {DISTINCT_READINGS_SQL}) AS deviation
FROM {DISTINCT_READINGS_SQL}
"""


def readings_vs_global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with the global mean (a one-value side input) and its deviation from it."""
    d = readings(spark, data_dir, ["reading_id", "sensor_id", "value"])
    m = side_value(d, F.avg("value"))
    return d.select("reading_id", "sensor_id", "value", m.alias("global_mean"), (F.col("value") - m).alias("deviation"))


READINGS_WITH_SENSOR_SQL = f"""
SELECT r.reading_id, r.sensor_id, r.ts, r.value, s.site, s.kind, s.unit, s.min_valid, s.max_valid
FROM {DISTINCT_READINGS_SQL} r JOIN sensors s ON r.sensor_id = s.sensor_id
"""


def readings_with_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings joined with their sensor's catalogue entry (unknown sensors dropped)."""
    j = readings(spark, data_dir).join(catalogue(spark, data_dir), "sensor_id")
    return j.select("reading_id", "sensor_id", "ts", "value", "site", "kind", "unit", "min_valid", "max_valid")


SENSOR_QUALITY_REPORT_SQL = f"""
WITH j AS (SELECT r.value, s.site, s.kind, s.min_valid, s.max_valid FROM {DISTINCT_READINGS_SQL} r JOIN sensors s USING (sensor_id)),
c AS (SELECT site, kind,
        CASE WHEN value IS NULL THEN 'missing' WHEN value = -9999.0 THEN 'error_code'
             WHEN min_valid IS NOT NULL AND max_valid IS NOT NULL AND (value < min_valid OR value > max_valid)
             THEN 'out_of_range' ELSE 'fine' END AS q FROM j)
SELECT site, kind, count(*) AS readings, count(*) FILTER (WHERE q = 'fine') AS fine,
       count(*) FILTER (WHERE q = 'missing') AS missing, count(*) FILTER (WHERE q = 'error_code') AS error_code,
       count(*) FILTER (WHERE q = 'out_of_range') AS out_of_range,
       (count(*) FILTER (WHERE q = 'fine')) / count(*) AS fine_share
FROM c GROUP BY site, kind
"""


def sensor_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and kind: readings, fine, missing, error codes, out of range and the fine share."""
    j = readings(spark, data_dir, ["reading_id", "sensor_id", "value"]).join(catalogue(spark, data_dir), "sensor_id")
    v = F.col("value")
    q = (F.when(v.isNull(), "missing").when(v == ERROR_CODE, "error_code")
         .when(_out_of_range(), "out_of_range").otherwise("fine"))
    c = j.withColumn("q", q)
    return c.groupBy("site", "kind").agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(F.col("q") == "fine").alias("fine"),
        F.count_if(F.col("q") == "missing").alias("missing"), F.count_if(F.col("q") == "error_code").alias("error_code"),
        F.count_if(F.col("q") == "out_of_range").alias("out_of_range")).withColumn(
        "fine_share", (F.col("fine") / F.col("readings")).cast("double"))


VALIDATED_SENSOR_MEAN_SQL = f"""
WITH j AS (SELECT r.*, s.sensor_id AS known, s.min_valid, s.max_valid FROM {DISTINCT_READINGS_SQL} r
           LEFT JOIN sensors s ON r.sensor_id = s.sensor_id),
v AS (SELECT sensor_id, time_bucket(INTERVAL 10 SECOND, ts) AS window_start, value,
        known IS NOT NULL AND value IS NOT NULL AND value <> -9999.0
        AND NOT (min_valid IS NOT NULL AND max_valid IS NOT NULL AND (value < min_valid OR value > max_valid)) AS ok FROM j)
SELECT sensor_id, window_start, avg(value) FILTER (WHERE ok) AS mean_value, count(*) FILTER (WHERE ok) AS valid,
       count(*) FILTER (WHERE NOT ok) AS dropped
FROM v GROUP BY ALL HAVING count(*) FILTER (WHERE ok) > 0
"""


def validated_sensor_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the valid readings of each known sensor per ten-second window, with the dropped count."""
    cat = catalogue(spark, data_dir).select("sensor_id", "min_valid", "max_valid", F.lit(True).alias("_known"))
    j = readings(spark, data_dir).join(cat, "sensor_id", "left")
    v = F.col("value")
    ok = F.col("_known").isNotNull() & v.isNotNull() & (v != ERROR_CODE) & ~_out_of_range()
    agg = j.withColumn("_ok", F.coalesce(ok, F.lit(False))).groupBy(
        "sensor_id", F.window("ts", "10 seconds").alias("w")).agg(
        F.avg(F.when(F.col("_ok"), v)).alias("mean_value"), F.count_if("_ok").alias("valid"),
        F.count_if(~F.col("_ok")).alias("dropped"))
    return agg.where(F.col("valid") > 0).select("sensor_id", F.col("w.start").alias("window_start"),
                                                "mean_value", "valid", "dropped")


SIDE_LIST_CONCAT_SQL = """
SELECT sensor_id, concat_ws('-', sensor_id, (SELECT string_agg(label, '-' ORDER BY label) FROM lookup_values)) AS tagged
FROM sensors
"""


def side_list_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor id followed by every side-table label in sorted order, joined by dashes."""
    labels = side_list(read_table(spark, data_dir, "lookup_values", ["label"]), F.col("label"), sort=True)
    return read_table(spark, data_dir, "sensors", ["sensor_id"]).select(
        "sensor_id", F.concat_ws("-", F.array_prepend(labels, F.col("sensor_id"))).alias("tagged"))


SENSOR_RANGE_CHECK_SQL = f"""
SELECT r.reading_id, r.sensor_id, r.value,
       CASE WHEN r.value IS NULL OR s.min_valid IS NULL OR s.max_valid IS NULL THEN NULL
            ELSE r.value >= s.min_valid AND r.value <= s.max_valid END AS in_range
FROM {DISTINCT_READINGS_SQL} r LEFT JOIN sensors s ON r.sensor_id = s.sensor_id
"""

RANGE_SCHEMA = T.StructType([T.StructField("reading_id", T.LongType()), T.StructField("sensor_id", T.StringType()),
                             T.StructField("value", T.DoubleType()), T.StructField("in_range", T.BooleanType())])


def range_flags(readings: pa.RecordBatch) -> pa.RecordBatch:
    """User code: flag readings against their sensor's ``min_valid`` and ``max_valid``.

    Arrow tells a missing value from one that is not a number: the first gives no flag, the second false.
    """
    value = readings["value"]
    inside = pc.and_(pc.greater_equal(value, readings["min_valid"]), pc.less_equal(value, readings["max_valid"]))
    return pa.RecordBatch.from_arrays([readings["reading_id"], readings["sensor_id"], value, inside], names=RANGE_SCHEMA.names)


def sensor_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-range flag per reading, computed by user code that sees the reading's catalogue entry.

    The catalogue's bounds are joined on first, so the user code needs no copy of the catalogue.
    """
    d = readings(spark, data_dir, ["reading_id", "sensor_id", "value"])
    bounds = catalogue(spark, data_dir).select("sensor_id", "min_valid", "max_valid")
    return d.join(bounds, "sensor_id", "left").mapInArrow(lambda batches: map(range_flags, batches), RANGE_SCHEMA)


SENSOR_BURSTS_SQL = f"""
WITH g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts > lag(ts) OVER w + INTERVAL 10 SECOND THEN 1 ELSE 0 END AS st
           FROM {DISTINCT_READINGS_SQL} WINDOW w AS (PARTITION BY sensor_id ORDER BY ts, reading_id)),
s AS (SELECT *, sum(st) OVER (PARTITION BY sensor_id ORDER BY ts, reading_id ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT sensor_id, min(ts) AS burst_start, max(ts) AS burst_end, count(*) AS readings, avg(value) AS mean_value
FROM s GROUP BY sensor_id, sid
"""


def sensor_bursts(spark: SparkSession, data_dir: str, gap_seconds: int = 10) -> DataFrame:
    """Bursts of each sensor's readings (readings at most ``gap_seconds`` apart): span, readings, mean value.

    Gap sessions per sensor, cut into time blocks so the sensor sending most readings is
    spread over many tasks (:func:`riverbed.operators.sessions.session_aggregates`).
    """
    d = readings(spark, data_dir)
    s = session_aggregates(d, "sensor_id", "ts", gap_seconds, {"_sum": ("sum", "value"), "_n": ("count", "value")},
                           tiebreak="reading_id", block_seconds=60, start_col="burst_start", last_col="burst_end",
                           rows_col="readings")
    return s.select("sensor_id", "burst_start", "burst_end", "readings",
                    (F.col("_sum") / F.col("_n")).alias("mean_value"))


# Readings of known sensors with ``bad`` as in :func:`is_bad`
JUDGED_READINGS_SQL = f"""
SELECT r.*, value IS NULL OR isnan(value) OR value = -9999.0
         OR (min_valid IS NOT NULL AND max_valid IS NOT NULL AND (value < min_valid OR value > max_valid)) AS bad
FROM {DISTINCT_READINGS_SQL} r JOIN sensors s ON r.sensor_id = s.sensor_id
"""

SENSOR_HOURLY_SERIES_SQL = f"""
WITH h AS (SELECT sensor_id, time_bucket(INTERVAL 1 HOUR, ts) AS hour, count(*) AS readings, avg(value) AS mean_value
           FROM ({JUDGED_READINGS_SQL}) WHERE NOT bad GROUP BY ALL),
n AS (SELECT *, coalesce(lead(hour) OVER (PARTITION BY sensor_id ORDER BY hour), hour + INTERVAL 1 HOUR) AS until FROM h),
s AS (SELECT *, unnest(range(hour, until, INTERVAL 1 HOUR)) AS hour_start FROM n)
SELECT sensor_id, hour_start, CASE WHEN hour_start = hour THEN readings ELSE 0 END AS readings, mean_value FROM s
"""


def sensor_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings and their mean for every hour of a sensor, from its first to its last with valid readings.

    Hours without valid readings carry the last mean forward.  Readings are averaged per hour first, so
    the gaps are looked for among one row per sensor and hour.
    """
    valid = readings(spark, data_dir).join(catalogue(spark, data_dir), "sensor_id").where(~is_bad())
    hours = valid.groupBy("sensor_id", time_block("ts", 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("value").alias("mean_value"))
    following = F.lead("hour").over(Window.partitionBy("sensor_id").orderBy("hour"))
    filled = hours.withColumn("_until", F.coalesce(following - 1, F.col("hour"))).select(
        "sensor_id", "readings", "mean_value", F.posexplode(F.sequence("hour", "_until")).alias("gap", "hour"))
    return filled.select("sensor_id", F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"),
                         F.when(F.col("gap") == 0, F.col("readings")).otherwise(F.lit(0).cast("long")).alias("readings"),
                         "mean_value")


# A value counts for means unless it is missing, not finite or an error code
COUNTING_SQL = "value IS NOT NULL AND isfinite(value) AND value <> -9999.0"


def _counting() -> F.Column:
    v = F.col("value")
    return F.coalesce(~F.isnan(v) & (F.abs(v) != float("inf")) & (v != ERROR_CODE), F.lit(False))


SENSOR_SUBTOTALS_SQL = f"""
WITH j AS (SELECT s.site, s.kind, time_bucket(INTERVAL 1 HOUR, r.ts) AS hour_start, r.sensor_id,
                  CASE WHEN {COUNTING_SQL} THEN value END AS value
           FROM {DISTINCT_READINGS_SQL} r JOIN sensors s ON r.sensor_id = s.sensor_id)
SELECT CASE grouping(site, kind, hour_start) WHEN 0 THEN 'hour' WHEN 1 THEN 'kind' WHEN 3 THEN 'site' ELSE 'all' END AS level,
       site, kind, hour_start, count(*) AS readings, count(DISTINCT sensor_id) AS sensors, avg(value) AS mean_value
FROM j GROUP BY GROUPING SETS ((site, kind, hour_start), (site, kind), (site), ()) HAVING count(*) > 0
"""


def sensor_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings, sensors and mean value by site, kind and hour, with subtotals by kind, by site and of all.

    ``level`` names the grouping, which tells a sensor without a site from a subtotal.  Readings are
    totalled per sensor and hour first, so only those rows are repeated for the four groupings.
    """
    sites = catalogue(spark, data_dir).select("sensor_id", "site", "kind")
    hours = readings(spark, data_dir).groupBy("sensor_id", F.window("ts", "1 hour").start.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(_counting()).alias("counting"), F.sum(F.when(_counting(), F.col("value"))).alias("total"))
    grouped = hours.join(sites, "sensor_id").groupingSets(
        [["site", "kind", "hour_start"], ["site", "kind"], ["site"], []], "site", "kind", "hour_start")
    totals = grouped.agg(F.grouping_id().alias("id"), F.sum("n").alias("readings"), F.count_distinct("sensor_id").alias("sensors"),
                         (F.sum("total") / F.sum("counting")).alias("mean_value"))
    level = F.when(F.col("id") == 0, "hour").when(F.col("id") == 1, "kind").when(F.col("id") == 3, "site").otherwise("all")
    return totals.where("readings > 0").select(level.alias("level"), "site", "kind", "hour_start", "readings", "sensors", "mean_value")


SITE_ACTIVITY_OVERLAPS_SQL = f"""
WITH r AS (SELECT DISTINCT s.site, r.sensor_id, r.ts FROM sensor_readings r JOIN sensors s ON r.sensor_id = s.sensor_id
           WHERE s.site IS NOT NULL),
g AS (SELECT *, coalesce(ts > lag(ts) OVER w + INTERVAL 1 HOUR, true) AS starts FROM r WINDOW w AS (PARTITION BY sensor_id ORDER BY ts)),
n AS (SELECT *, sum(starts::INT) OVER (PARTITION BY sensor_id ORDER BY ts) AS run FROM g),
p AS (SELECT site, sensor_id, min(ts) AS lo, max(ts) + INTERVAL 1 HOUR AS hi FROM n GROUP BY site, sensor_id, run),
o AS (SELECT a.site, epoch_us(least(a.hi, b.hi)) - epoch_us(greatest(a.lo, b.lo)) AS shared
      FROM p a JOIN p b ON a.site = b.site AND a.sensor_id < b.sensor_id AND a.lo < b.hi AND b.lo < a.hi)
SELECT site, (SELECT count(*) FROM p WHERE p.site = s.site) AS periods, (SELECT count(*) FROM o WHERE o.site = s.site) AS overlaps,
       coalesce((SELECT sum(shared) FROM o WHERE o.site = s.site), 0) / 1e6 AS shared_seconds
FROM (SELECT DISTINCT site FROM p) s
"""


def site_activity_overlaps(spark: SparkSession, data_dir: str, gap_seconds: int = 3600) -> DataFrame:
    """Per site: active periods of its sensors, pairs of periods that overlap, and the time the pairs share.

    Pairs are counted, not built.  Starts and ends of periods are put in order of time with a running
    number of active sensors: a start overlaps every period that is active then.  The time shared adds up
    when each end of a period is weighed with the pairs it ends, less each start with those it begins.
    Ends come before starts of the same moment, so periods that only touch don't overlap.
    """
    sites = catalogue(spark, data_dir).where(F.col("site").isNotNull()).select("sensor_id", "site")
    d = read_table(spark, data_dir, "sensor_readings", ["sensor_id", "ts"]).join(sites, "sensor_id")
    periods = session_aggregates(d, "sensor_id", "ts", gap_seconds, {"site": ("min", "site")}, start_col="first", last_col="last")
    turns = periods.select("site", "sensor_id", F.explode(F.array(
        F.struct(F.unix_micros("first").alias("at"), F.lit(1).alias("step")),
        F.struct((F.unix_micros("last") + gap_seconds * 1_000_000).alias("at"), F.lit(-1).alias("step")))).alias("turn"))
    active = running_totals(turns.select("site", "sensor_id", "turn.*"), ["site"], ["at", "step", "sensor_id"],
                            {"_day": F.floor(F.col("at") / 86_400_000_000)}, sums={"active": "step"})
    starts = F.col("step") == 1
    others = F.when(starts, F.col("active") - 1).otherwise(F.col("active"))
    shared = F.sum(-F.col("step") * others * F.col("at").cast("decimal(38,0)"))
    return active.groupBy("site").agg(
        F.count_if(starts).alias("periods"), F.coalesce(F.sum(F.when(starts, others)), F.lit(0)).alias("overlaps"),
        (shared.cast("double") / 1e6).alias("shared_seconds"))


SENSOR_TRAILING_MEAN_SQL = f"""
WITH r AS (SELECT *, CASE WHEN {COUNTING_SQL} THEN value END AS v FROM {DISTINCT_READINGS_SQL}),
c AS (SELECT reading_id, avg(v) OVER (PARTITION BY sensor_id ORDER BY ts, reading_id ROWS 9 PRECEDING) AS ten FROM r WHERE v IS NOT NULL)
SELECT r.reading_id, sensor_id, ts, value,
       count(v) OVER (PARTITION BY sensor_id ORDER BY ts RANGE BETWEEN INTERVAL 3599999999 MICROSECOND PRECEDING AND CURRENT ROW) AS readings,
       avg(v) OVER (PARTITION BY sensor_id ORDER BY ts RANGE BETWEEN INTERVAL 3599999999 MICROSECOND PRECEDING AND CURRENT ROW) AS mean_hour,
       last_value(ten IGNORE NULLS) OVER (PARTITION BY sensor_id ORDER BY ts, r.reading_id ROWS UNBOUNDED PRECEDING) AS mean_ten
FROM r LEFT JOIN c ON r.reading_id = c.reading_id
"""
# counting values that one task averages ten by ten
TEN_BLOCK = 4096


def sensor_trailing_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with the mean of its sensor's last hour and of its last ten values that count.

    A frame that reaches back needs the rows just before a block, not the whole sensor: readings are cut
    into hours and lent to the next hour as well; counting values are numbered and cut into blocks, each
    with the last nine of the one before.
    """
    d = readings(spark, data_dir).withColumn("_v", F.when(_counting(), F.col("value")))
    hour = time_block("ts", 3600)
    lent = d.withColumn("_own", hour).withColumn(
        "_hour", F.explode(F.array_compact(F.array(hour, F.when(F.col("_v").isNotNull(), hour + 1)))))
    last_hour = Window.partitionBy("sensor_id", "_hour").orderBy(F.unix_micros("ts")).rangeBetween(-3_599_999_999, 0)
    hours = lent.withColumns({"readings": F.count("_v").over(last_hour), "mean_hour": F.avg("_v").over(last_hour)}).where("_hour = _own")

    order, minute = ["ts", "reading_id"], {"_minute": time_block("ts", 60)}
    numbered = running_totals(d.where("_v is not null"), ["sensor_id"], order, minute, count_col="_c")
    block = F.floor((F.col("_c") - 1) / TEN_BLOCK)
    lent = numbered.withColumn("_own", block).withColumn(
        "_block", F.explode(F.array_compact(F.array(block, F.when((F.col("_c") - 1) % TEN_BLOCK >= TEN_BLOCK - 9, block + 1)))))
    last_ten = F.avg("_v").over(Window.partitionBy("sensor_id", "_block").orderBy("_c").rowsBetween(-9, 0))
    tens = lent.withColumn("_ten", last_ten).where("_block = _own").select("reading_id", "_ten")
    # readings that don't count take the mean of the last one that did
    found = latest_value(hours.join(tens, "reading_id", "left"), ["sensor_id"], order, minute, F.col("_ten"), "mean_ten")
    return found.select("reading_id", "sensor_id", "ts", "value", "readings", "mean_hour", "mean_ten")


# values a sketch keeps at its finest level; ranks are then off by well under one percent
SKETCH_SIZE = 1000


def write_hourly_quantiles(spark: SparkSession, data_dir: str, table: str) -> None:
    """One mergeable summary of the values of every sensor and hour, written to the folder ``table``."""
    d = readings(spark, data_dir).where(F.col("value").isNotNull() & ~F.isnan("value") & (F.abs("value") != float("inf")))
    d.groupBy("sensor_id", F.window("ts", "1 hour").start.alias("hour_start")).agg(
        F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("summary")).write.parquet(table)


def daily_quantiles(hourly: DataFrame) -> DataFrame:
    """Daily low, median and high of each sensor from its stored hourly summaries."""
    days = hourly.groupBy("sensor_id", F.date_from_unix_date(time_block("hour_start", 86_400).cast("int")).alias("day")).agg(
        F.kll_merge_agg_double("summary", SKETCH_SIZE).alias("summary"))
    quantile = {name: F.kll_sketch_get_quantile_double("summary", F.lit(p)) for name, p in
                (("low", 0.05), ("median", 0.5), ("high", 0.95))}
    return days.select("sensor_id", "day", F.kll_sketch_get_n_double("summary").alias("n"),
                       *[q.alias(name) for name, q in quantile.items()])


def sensor_daily_quantiles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each sensor's daily median and usual range, merged from hourly summaries that are kept in a table."""
    table = (out_dir or work_path(spark, "sensor_daily_quantiles")) + "/hourly"
    write_hourly_quantiles(spark, data_dir, table)
    return daily_quantiles(spark.read.parquet(table))
