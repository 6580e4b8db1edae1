"""Jobs over ``account_feed`` (record_id, received_at, payload JSON): conform, quarantine, upsert.

Payloads are typed by :func:`riverbed.functions.records.with_account_fields` against the
declared :data:`~riverbed.functions.records.ACCOUNT_SCHEMA`; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed.functions.records import ACCOUNT_SCHEMA, with_account_fields
from riverbed.operators.running import latest_value, running_totals, time_block
from riverbed.operators.upsert import latest_per_key, merge_latest, read_upserted
from riverbed.session import work_path
from riverbed.sources.sinks import read_csv_records, read_json_records, stored, write_csv_records, write_json_records
from riverbed.sources.tables import distinct_by, read_table

CONFORMED_COLUMNS = ["record_id", "received_at", "account_id", "user", "name", "age", "email", "city", "updated_at"]
ACCOUNT_COLUMNS = ["account_id", "user", "name", "age", "email", "city", "updated_at", "record_id"]

# Reference SQL (DuckDB) for conforming records, written with DuckDB's JSON type checks.
CONFORMED_SQL = """
WITH d AS (SELECT DISTINCT * FROM account_feed),
j AS (SELECT record_id, received_at, payload, CASE WHEN json_valid(payload) THEN payload::JSON END AS p FROM d),
t AS (SELECT *, json_type(p) AS tp,
        json_type(p, '$.account_id') AS t_acc, json_extract(p, '$.account_id')::VARCHAR AS v_acc,
        json_type(p, '$.age') AS t_age, json_extract(p, '$.age')::VARCHAR AS v_age,
        json_type(p, '$.updated_at') AS t_upd, json_extract_string(p, '$.updated_at') AS v_upd,
        json_type(p, '$.user') AS t_user, json_type(p, '$.name') AS t_name,
        json_type(p, '$.email') AS t_email, json_type(p, '$.city') AS t_city FROM j),
c AS (SELECT *,
        CASE WHEN t_age IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(v_age AS INTEGER)
             WHEN t_age = 'VARCHAR' AND regexp_full_match(json_extract_string(p, '$.age'), '[0-9]+')
               THEN TRY_CAST(json_extract_string(p, '$.age') AS INTEGER) END AS age,
        CASE WHEN t_upd = 'VARCHAR' AND regexp_full_match(v_upd, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
               THEN TRY_CAST(TRY_STRPTIME(v_upd, '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMP) AT TIME ZONE 'UTC'
             WHEN t_upd = 'VARCHAR' AND regexp_full_match(v_upd, '[0-9]+') AND TRY_CAST(v_upd AS BIGINT) <= 9223372036853
               THEN to_timestamp(CAST(v_upd AS BIGINT)) END AS updated_at
      FROM t WHERE tp = 'OBJECT'),
ok AS (SELECT * FROM c WHERE t_acc IN ('UBIGINT', 'BIGINT') AND TRY_CAST(v_acc AS BIGINT) IS NOT NULL
        AND (t_age IS NULL OR t_age = 'NULL' OR age IS NOT NULL) AND updated_at IS NOT NULL
        AND coalesce(t_user, 'NULL') IN ('NULL', 'VARCHAR') AND coalesce(t_name, 'NULL') IN ('NULL', 'VARCHAR')
        AND coalesce(t_email, 'NULL') IN ('NULL', 'VARCHAR') AND coalesce(t_city, 'NULL') IN ('NULL', 'VARCHAR'))
SELECT record_id, received_at, CAST(v_acc AS BIGINT) AS account_id,
       json_extract_string(p, '$.user') AS "user", json_extract_string(p, '$.name') AS name, age,
       json_extract_string(p, '$.email') AS email, json_extract_string(p, '$.city') AS city, updated_at
FROM ok
"""


def typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct record with its typed fields and ``ok`` (conforms)."""
    feed = distinct_by(read_table(spark, data_dir, "account_feed", ["record_id", "received_at", "payload"]),
                       "record_id")
    return typed(feed)


def typed(feed: DataFrame) -> DataFrame:
    return with_account_fields(feed.select("record_id", "received_at", "payload"), "payload")


def conformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_records(spark, data_dir).where("ok").select(*CONFORMED_COLUMNS)


ACCOUNT_CONFORM_SQL = CONFORMED_SQL


def account_conform(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Conforming records under the declared schema; non-conforming ones written to a quarantine folder."""
    out = out_dir or work_path(spark, "account_conform")
    recs = typed_records(spark, data_dir).checkpoint(eager=True)
    recs.where(~F.col("ok")).select("record_id", "payload").write.parquet(f"{out}/quarantine")
    return recs.where("ok").select(*CONFORMED_COLUMNS)


ACCOUNT_UPSERT_SQL = f"""
SELECT account_id, "user", name, age, email, city, updated_at, record_id FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC, record_id DESC) AS rn
  FROM ({CONFORMED_SQL})) WHERE rn = 1
"""


def upsert_accounts(spark: SparkSession, records: DataFrame, target: str) -> None:
    """Merge typed, conforming records into the accounts table at ``target`` (latest updated_at wins)."""
    merge_latest(spark, records.select(*ACCOUNT_COLUMNS), target, "account_id", ["updated_at", "record_id"])


def account_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The accounts table after merging every conforming record; the rest is quarantined."""
    out = out_dir or work_path(spark, "account_upsert")
    recs = typed_records(spark, data_dir).checkpoint(eager=True)
    recs.where(~F.col("ok")).select("record_id", "payload").write.parquet(f"{out}/quarantine")
    upsert_accounts(spark, recs.where("ok"), f"{out}/accounts")
    return read_upserted(spark, f"{out}/accounts", "account_id", ["updated_at", "record_id"]).select(*ACCOUNT_COLUMNS)


RECORD_SCHEMA = T.StructType([T.StructField("record_id", T.LongType())] +
                             [f for f in ACCOUNT_SCHEMA.fields])

RECORDS_ROUNDTRIP_SQL = f"""
SELECT 'csv' AS format, record_id, account_id, "user", name, age, email, city, updated_at FROM ({CONFORMED_SQL})
UNION ALL
SELECT 'json', record_id, account_id, "user", name, age, email, city, updated_at FROM ({CONFORMED_SQL})
"""


def records_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write conforming records as CSV (with header) and JSON lines, and read both back under the schema."""
    out = out_dir or work_path(spark, "records_roundtrip")
    cols = [f.name for f in RECORD_SCHEMA.fields]
    recs = conformed_records(spark, data_dir).select(*cols).checkpoint(eager=True)
    write_csv_records(recs, f"{out}/csv")
    write_json_records(recs, f"{out}/json")
    csv = read_csv_records(spark, f"{out}/csv", RECORD_SCHEMA).select(F.lit("csv").alias("format"), *cols)
    js = read_json_records(spark, f"{out}/json", RECORD_SCHEMA).select(F.lit("json").alias("format"), *cols)
    return csv.unionByName(js)


VERSIONED_FIELDS = ["user", "name", "age", "email", "city"]
DAY = 86400

ACCOUNT_HISTORY_SQL = f"""
WITH r AS (SELECT * FROM ({CONFORMED_SQL})
           QUALIFY row_number() OVER (PARTITION BY account_id, updated_at ORDER BY record_id DESC) = 1),
p AS (SELECT *, row("user", name, age, email, city) AS fields,
             lag(row("user", name, age, email, city)) OVER (PARTITION BY account_id ORDER BY updated_at) AS before FROM r),
v AS (SELECT * FROM p WHERE before IS NULL OR fields IS DISTINCT FROM before)
SELECT account_id, CAST(row_number() OVER w AS INTEGER) AS version, "user", name, age, email, city,
       updated_at AS valid_from, lead(updated_at) OVER w AS valid_to
FROM v WINDOW w AS (PARTITION BY account_id ORDER BY updated_at)
"""


def account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each account and the time it was valid, from the conforming records.

    A record that changes none of :data:`VERSIONED_FIELDS` starts no version, and of records with equal
    ``updated_at`` the one with the greatest record_id counts.  The latest version has no ``valid_to``.
    """
    recs = latest_per_key(conformed_records(spark, data_dir), ["account_id", "updated_at"], ["record_id"])
    fields = F.struct(*VERSIONED_FIELDS)
    day = {"_day": time_block("updated_at", DAY)}
    known = latest_value(recs.select("account_id", "updated_at", *VERSIONED_FIELDS), ["account_id"], ["updated_at"], day,
                         fields, "_before", include_current=False)
    starts = stored(known.where(~fields.eqNullSafe(F.col("_before"))).drop("_before"), "account_versions")
    versions = running_totals(starts, ["account_id"], ["updated_at"], day, "version")
    # versions have no gaps, so the next one is found by its number
    following = versions.select("account_id", (F.col("version") - 1).alias("version"), F.col("updated_at").alias("valid_to"))
    return versions.join(following, ["account_id", "version"], "left").select(
        "account_id", F.col("version").cast("int"), *VERSIONED_FIELDS, F.col("updated_at").alias("valid_from"), "valid_to")
