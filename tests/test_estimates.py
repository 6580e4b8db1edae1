"""Sketch-based estimates, random splits and routed outputs against exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from riverbed.plans import clicks, numbers, sensors, words
from tests.conftest import data_dir, duck


def test_users_per_hour_and_words_per_file_within_bounds(spark):
    for folder in ("sf0.001", "odd"):
        for job, sql in ((clicks.approx_users_per_hour, clicks.APPROX_USERS_PER_HOUR_SQL),
                         (words.approx_distinct_words_per_file, words.APPROX_DISTINCT_WORDS_PER_FILE_SQL)):
            got = {r[0].replace(tzinfo=None) if hasattr(r[0], "tzinfo") else r[0]: r[1]
                   for r in job(spark, data_dir(folder)).collect()}
            exp = {r[0].replace(tzinfo=None) if hasattr(r[0], "tzinfo") else r[0]: r[1]
                   for r in duck(folder).execute(sql).fetchall()}
            assert got.keys() == exp.keys()
            assert "Python" not in job(spark, data_dir(folder))._jdf.queryExecution().executedPlan().toString()
            for k, n in exp.items():
                assert got[k] == n if n < 16384 else abs(got[k] - n) <= 0.05 * n


def test_sensor_median_rank_bounds(spark):
    folder = data_dir("odd")
    got = sensors.approx_sensor_median(spark, folder).collect()
    vals = {}
    for r in sensors.readings(spark, folder).where("value is not null").select(
            "sensor_id", F.window("ts", "1 hour").start.alias("w"), "value").collect():
        vals.setdefault((r.sensor_id, r.w), []).append(r.value)
    assert len(got) == len(vals)
    for r in got:
        v = vals[(r.sensor_id, r.window_start)]
        assert r.n == len(v) and r.median in v
        assert sum(x < r.median for x in v) <= 0.51 * r.n and sum(x > r.median for x in v) <= 0.51 * r.n


def test_random_split_clicks(spark, scratch):
    got = clicks.random_split_clicks(spark, data_dir("odd"), out_dir=scratch + "/a")
    n = got.count()
    assert n == got.select("click_id").distinct().count() == duck("odd").execute(
        "SELECT count(DISTINCT click_id) FROM user_clicks").fetchone()[0]
    shares = [r["count"] / n for r in got.groupBy("part").count().collect()]
    assert len(shares) == 10 and all(0.08 <= s <= 0.12 for s in shares)
    other = clicks.random_split_clicks(spark, data_dir("odd"), seed=7, out_dir=scratch + "/b")
    assert got.join(other, ["click_id", "part"]).count() < n
    folders = spark.read.parquet(scratch + "/a").where("part = 3").count()
    assert folders == got.where("part = 3").count()


def test_partition_even_odd_outputs_are_disjoint(spark, scratch):
    got = numbers.partition_even_odd(spark, data_dir("odd"), out_dir=scratch)
    assert got.where("(value % 2 = 0) != (partition = 0)").count() == 0
    assert got.count() == got.select("msg_id").distinct().count()


def test_tagged_readings_main_only_without_other_tags(spark):
    got = sensors.tagged_readings(spark, data_dir("odd"))
    per = got.groupBy("reading_id").agg(F.collect_set("tag").alias("tags"))
    assert per.where(F.array_contains("tags", "main") & (F.size("tags") > 1)).count() == 0
    assert per.count() == sensors.readings(spark, data_dir("odd")).count()


def test_daily_quantiles_come_from_the_stored_summaries(spark, scratch):
    folder = data_dir("odd")
    got = sensors.sensor_daily_quantiles(spark, folder, out_dir=scratch).collect()
    vals = {}
    for r in sensors.readings(spark, folder).where("value is not null and not isnan(value)").select(
            "sensor_id", F.to_date("ts").alias("day"), "value").collect():
        vals.setdefault((r.sensor_id, r.day), []).append(r.value)
    assert len(got) == len(vals)
    for r in got:
        v = vals[r.sensor_id, r.day]
        assert r.n == len(v) and {r.low, r.median, r.high} <= set(v) and r.low <= r.median <= r.high
        for p, q in ((0.05, r.low), (0.5, r.median), (0.95, r.high)):
            assert sum(x < q for x in v) <= (p + 0.02) * r.n and sum(x > q for x in v) <= (1.02 - p) * r.n


def test_merged_summaries_stay_within_their_error(spark):
    """A day of 200,000 made-up values spread over 24 hours, each with its own range."""
    values = spark.range(200_000).select(F.timestamp_seconds(F.col("id") % 24 * 3600).alias("hour_start"), F.lit("s").alias("sensor_id"),
                                         (F.col("id") % 24 * 1000 + F.rand(1)).alias("value"))
    hourly = values.groupBy("sensor_id", "hour_start").agg(F.kll_sketch_agg_double("value", sensors.SKETCH_SIZE).alias("summary"))
    day = sensors.daily_quantiles(hourly).first()
    assert day.n == 200_000
    for p, q in ((0.05, day.low), (0.5, day.median), (0.95, day.high)):
        assert abs(values.where(F.col("value") < q).count() / day.n - p) < 0.02


def test_empty_user_names_count(spark, scratch):
    rows = spark.createDataFrame([("", 1), ("a", 2), ("", 3), (None, 4)], "user_name string, s int")
    rows.select("user_name", F.timestamp_seconds("s").alias("ts")).write.parquet(scratch + "/user_clicks.parquet")
    assert [r.users for r in clicks.approx_users_per_hour(spark, scratch).collect()] == [2]


def test_readings_that_are_no_numbers_are_out_of_range(spark, scratch):
    spark.createDataFrame([(1, "s", float("nan")), (2, "s", None), (3, "s", 1.0), (4, "t", 1.0)],
                          "reading_id long, sensor_id string, value double").write.parquet(scratch + "/sensor_readings.parquet")
    spark.createDataFrame([("s", "x", "k", "u", 0.0, 2.0)], "sensor_id string, site string, kind string, unit string, "
                          "min_valid double, max_valid double").write.parquet(scratch + "/sensors.parquet")
    got = {r.reading_id: r for r in sensors.sensor_range_check(spark, scratch).collect()}
    assert [got[i].in_range for i in (1, 2, 3, 4)] == [False, None, True, None]
    assert got[1].value != got[1].value and got[2].value is None
