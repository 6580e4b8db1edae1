"""Archive: records come back exactly, payloads are kept once, damage is noticed."""

from __future__ import annotations

import hashlib
import uuid
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from riverbed.llm import archive

PAGES = "page_id long, url string, html string"


@pytest.mark.parametrize("bucket_copies", [archive.BUCKET_COPIES, 1])
def test_round_trip(spark, scratch, monkeypatch, bucket_copies):
    monkeypatch.setattr(archive, "BUCKET_COPIES", bucket_copies)
    long, short = "É<p>" * 400, "<p>"
    rows = [(1, "http://a/", long), (9, "http://a/2", long), (4, "u\r\nWARC-Type: x", long), (None, None, long),
            (5, "s", short), (6, "s", short), (7, "n", None), (8, "e", ""), (2, "o", "x" * 1000), (2, "o", "x" * 1000)]
    spark.createDataFrame(rows, PAGES).write.parquet(scratch + "/pages.parquet")
    got = archive.archived_pages(spark, scratch, scratch + "/out").collect()
    want = []
    for i, _, html in rows:
        body = (html or "").encode()
        revisit = html == long and i != 9
        want.append((i or -1, len(body), hashlib.sha1(body).hexdigest(), "revisit" if revisit else "response", 9 if revisit else None))
    key = lambda r: (r[0], r[1])
    assert sorted([(r.page_id or -1, *r[1:5]) for r in got], key=key) == sorted(want, key=key)
    assert {r.page_id: r.target_uri for r in got}[4] == "u%0D%0AWARC-Type:%20x"
    assert spark.read.parquet(scratch + "/out/payloads").count() == 4
    dates = spark.read.parquet(scratch + "/out/headers").select(archive.header_field("WARC-Date").alias("date")).collect()
    for r in dates:
        age = datetime.now(timezone.utc) - datetime.strptime(r.date, "%Y-%m-%dT%H:%M:%S%z")
        assert timedelta(0) <= age < timedelta(minutes=10)


def test_damaged_payload_is_an_error(spark, scratch):
    name = f"t{uuid.uuid4().hex[:8]}"
    pages = spark.createDataFrame([(1, "u", "text")], PAGES)
    archive.write_archive(pages, name, scratch)
    assert [bytes(r.payload) for r in archive.read_archive(spark, name).collect()] == [b"text"]
    plan = archive.read_archive(spark, name)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hash" not in plan
    other = f"t{uuid.uuid4().hex[:8]}"  # a payload changed on purpose
    spark.table(f"{name}_headers").write.option("path", scratch + "/h").saveAsTable(f"{other}_headers")
    spark.table(f"{name}_payloads").withColumn("payload", F.lit("texts").cast("binary")).write.option(
        "path", scratch + "/p").saveAsTable(f"{other}_payloads")
    with pytest.raises(Exception, match="damaged"):
        archive.read_archive(spark, other).collect()


def test_no_pages(spark, scratch):
    spark.createDataFrame([], PAGES).write.parquet(scratch + "/pages.parquet")
    assert archive.archived_pages(spark, scratch, scratch + "/out").count() == 0
