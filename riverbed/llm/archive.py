"""Content-addressed web archive.

WARC records with the same payload are common: pages are fetched again and again.  The archive
keeps two tables.  ``payloads`` holds every distinct payload once, under its SHA-256 digest;
``headers`` holds each record's exact header block with the digest of its payload.  Reading joins
the two and gives the original records back, revisits with their full payload included.

Both tables are bucketed by digest, so the join reads matching buckets side by side and moves no
payload over the network.  Headers of a payload that very many records share are spread over several
buckets, and reading sends that payload to each of them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.session import work_path
from riverbed.sources.tables import read_table

# shorter payloads are not worth a revisit record
REVISIT_BYTES = 1000
# records with the same payload that one bucket holds, or about as many
BUCKET_COPIES = 5000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def page_records(pages: DataFrame, revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """``digest, place, header``: a WARC record for every row of ``pages`` (``page_id, url, html``).

    The payload is the page's HTML in UTF-8, for null HTML empty.  Of the records with equal payloads
    of at least ``revisit_bytes``, that with the largest page id is a response and the others, those
    without an id too, are revisits of it.  Null ids and URLs leave their header fields empty, and
    spaces and control characters in URLs are percent-encoded.  The date is the time of writing.
    ``place`` is the digest, followed by the number of a part where over ``BUCKET_COPIES`` records share it.
    """
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    facts = pages.select("page_id", "url", F.sha2(html, 256).alias("digest"), F.sha1(html).alias("sha1"),
                         F.octet_length(html).alias("bytes"))
    large = F.col("bytes") >= revisit_bytes
    holders = facts.groupBy("digest").agg(F.max(F.when(large, F.col("page_id"))).alias("holder"),
                                          F.count(F.lit(1)).alias("n")).where("n > 1")
    facts = facts.join(holders, "digest", "left")
    # repeated rows of the holder's own id are responses too
    revisit = F.coalesce(~F.col("page_id").eqNullSafe(F.col("holder")), F.lit(False)) & F.col("holder").isNotNull()
    url, unsafe = F.coalesce(F.col("url"), F.lit("")), r"[\x00-\x20\x7F]"
    encoded = F.transform(F.split(url, ""), lambda c: F.when(
        c.rlike(unsafe), F.concat(F.lit("%"), F.lpad(F.hex(F.ascii(c)), 2, "0"))).otherwise(c))
    uri = F.when(url.rlike(unsafe), F.array_join(encoded, "")).otherwise(url)
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    lines = [F.lit("WARC/1.1"),
             F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
             F.concat(F.lit("WARC-Record-ID: "), urn("page_id")),
             F.concat(F.lit("WARC-Date: "), now),
             F.concat(F.lit("WARC-Target-URI: "), uri),
             F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
             F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), urn("holder"))),
             F.when(revisit, F.lit(f"WARC-Profile: {PROFILE}")),
             F.lit("Content-Type: text/html; charset=utf-8"),
             F.concat(F.lit("Content-Length: "), F.when(revisit, F.lit(0)).otherwise(F.col("bytes")).cast("string"))]
    part = F.pmod(F.xxhash64("page_id", "url"), F.ceil(F.col("n") / BUCKET_COPIES))
    place = F.when(F.col("n") > BUCKET_COPIES, F.concat_ws("/", "digest", part)).otherwise(F.col("digest"))
    return facts.select("digest", place.alias("place"), F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n")).alias("header"))


def write_archive(pages: DataFrame, name: str, folder: str) -> None:
    """Write the records of ``pages`` as tables ``<name>_headers`` and ``<name>_payloads`` under ``folder``.

    There is a bucket for each shuffle partition, so payloads are shuffled once, to gather equal ones,
    and written from where they are.
    """
    buckets = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    payloads = pages.select(F.sha2(html, 256).alias("digest"), html.alias("payload")).groupBy("digest").agg(
        F.first("payload").alias("payload"))
    for part, key, table in (("headers", "place", page_records(pages).repartition(buckets, "place")),
                             ("payloads", "digest", payloads)):
        (table.write.bucketBy(buckets, key).sortBy(key).option("path", f"{folder}/{part}").format("parquet")
         .saveAsTable(f"{name}_{part}"))


def read_archive(spark: SparkSession, name: str) -> DataFrame:
    """``header, payload`` of every record; fails on a payload that no longer has its digest."""
    headers = spark.table(f"{name}_headers")
    payloads = spark.table(f"{name}_payloads").withColumnRenamed("digest", "held")
    spread = headers.where("place != digest")
    found = headers.where("place = digest").join(payloads.hint("merge"), F.col("place") == F.col("held"), "left")
    if not spread.isEmpty():
        copies = payloads.join(spread.select("digest", F.col("place").alias("copy")).distinct(), F.col("held") == F.col("digest"))
        found = found.unionByName(spread.join(copies.select("copy", "held", "payload").hint("merge"),
                                              F.col("place") == F.col("copy"), "left").drop("copy"))
    intact = F.sha2("payload", 256).eqNullSafe(F.col("digest"))
    return found.select("header", F.when(intact, F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged or missing payload "), F.col("digest"))).cast("binary")).alias("payload"))


def header_field(name: str) -> F.Column:
    """Value of a field of ``header``, null when it is missing or empty."""
    return F.nullif(F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)", 1), F.lit(""))


def archived_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive all pages, read the archive back and describe every record found in it."""
    name = f"web_archive_{uuid.uuid4().hex[:12]}"
    write_archive(read_table(spark, data_dir, "pages", ["page_id", "url", "html"]), name,
                  out_dir or work_path(spark, "web_archive"))
    number = lambda field: F.regexp_extract(header_field(field), r"<urn:page:(-?\d+)>", 1).try_cast("long")
    return read_archive(spark, name).select(
        number("WARC-Record-ID").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"), header_field("WARC-Type").alias("record_type"),
        number("WARC-Refers-To").alias("refers_to"), header_field("WARC-Target-URI").alias("target_uri"))
