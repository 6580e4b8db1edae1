"""Record parsing, table appends and exact CSV / JSON round trips."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from riverbed.functions.numbers import parse_int32
from riverbed.functions.records import ACCOUNT_SCHEMA, with_account_fields, with_person_fields
from riverbed.plans import accounts, encoded, people
from riverbed.sources.sinks import (append_table, read_csv_records, read_json_records, write_csv_records,
                                    write_json_records)
from tests.conftest import data_dir
from tests.helpers import assert_same_bag


def test_parse_int32(spark):
    vals = ["1", " 42 ", "+7", "-0", "007", "2147483647", "-2147483648", "2147483648", "1.5", "1e3", "0x1F",
            "seven", "", "１２", "1 2", "12\n", None]
    got = [r.x for r in spark.createDataFrame([(v,) for v in vals], "v string").select(
        parse_int32("v").alias("x")).collect()]
    assert got == [1, 42, 7, 0, 7, 2147483647, -2147483648, None, None, None, None, None, None, None, None, None,
                   None]


def test_person_lines(spark):
    lines = ["Ana,30,Rio", "Bo,4,Oslo,x", "Cy,z,Rome", "Di,5,", "", "name,age,city", " Ed , -3 ,São Paulo,,",
             "Fa;1;X", '"Gi,Jo",3,K', "Hu,1.5,Y"]
    got = [tuple(r) for r in with_person_fields(spark.createDataFrame([(v,) for v in lines], "line string")).select(
        "ok", "name", "age", "city").collect()]
    assert got[0] == (True, "Ana", 30, "Rio") and got[1] == (True, "Bo", 4, "Oslo")
    assert got[6] == (True, " Ed ", -3, "São Paulo")
    assert [g[0] for g in got] == [True, True, False, False, False, False, True, False, False, False]


def test_account_payloads(spark):
    # made-up account payloads for the test
    payloads = [
        '{"account_id": 5, "user": "ana", "age": "12", "updated_at": "2026-03-05T10:00:00Z", "name": "J\\u00e2"}',
        '{"account_id": 6, "age": null, "updated_at": "1772700000", "email": " A@B.example "}',
        '{"account_id": "7", "updated_at": "2026-03-05T10:00:00Z"}',
        '{"account_id": 8.0, "updated_at": "2026-03-05T10:00:00Z"}',
        '{"account_id": 9, "age": 2147483648, "updated_at": "2026-03-05T10:00:00Z"}',
        '{"account_id": 10, "age": "thirty", "updated_at": "2026-03-05T10:00:00Z"}',
        '{"account_id": 11, "updated_at": "2026-02-30T10:00:00Z"}',
        '{"account_id": 12, "user": 3, "updated_at": "2026-03-05T10:00:00Z"}',
        '{"account_id": 13, "updated_at": "2026-03-05T10:00:00',
        '',
        '[1, 2]',
    ]
    rows = with_account_fields(spark.createDataFrame([(p,) for p in payloads], "p string"), "p").collect()
    assert [r.ok for r in rows] == [True, True] + [False] * 9
    assert rows[0].name == "Jâ" and rows[0].age == 12
    assert rows[0].updated_at.replace(tzinfo=None) == dt.datetime(2026, 3, 5, 10, 0, 0)
    assert rows[1].email == " A@B.example " and rows[1].age is None


def test_append_twice_doubles_rows(spark, scratch):
    df = spark.createDataFrame([("Ana", 30, "a@x.example"), ("Bo", 4, None)], "name string, age int, email string")
    table = f"t_{uuid.uuid4().hex[:8]}"
    append_table(spark, df, table, scratch + "/t")
    append_table(spark, df, table, scratch + "/t")
    assert spark.table(table).count() == 4


def test_csv_and_json_round_trip_exactly(spark, scratch):
    # made-up records with the strings a CSV writer most often damages
    rows = [(1, 10, ' lead and trail ', 'comma, inside', 30, 'quote " and \\ backslash', "", None),
            (2, None, None, "ünïcødé ção", None, "multi\nline", "x", dt.datetime(2026, 3, 5, 10, 0, 1))]
    df = spark.createDataFrame(rows, "record_id long, account_id long, user string, name string, age int, "
                                     "email string, city string, updated_at timestamp")
    schema = df.schema
    write_csv_records(df, scratch + "/csv")
    write_json_records(df, scratch + "/json")
    for back in (read_csv_records(spark, scratch + "/csv", schema), read_json_records(spark, scratch + "/json", schema)):
        assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    assert [f.name for f in ACCOUNT_SCHEMA.fields][:2] == ["account_id", "user"]


def test_utf8_decode_matches_strict_decoder(spark):
    # made-up byte strings: valid text, a byte order mark, overlong, surrogate, truncated, random bytes
    payloads = [b"ok", b"\xef\xbb\xbfbom", b"\xc0\xaf", b"\xed\xa0\x80", b"\xe2\x82", b"\xff\xfe", b"", None,
                "ção😀".encode()]
    df = spark.createDataFrame([(i, "f", p) for i, p in enumerate(payloads)], "line_id long, file_name string, "
                                                                               "payload binary")
    got = [(r.status, r.text, r.bytes) for r in encoded.decode_utf8(df).orderBy("line_id").collect()]
    exp = []
    for p in payloads:
        if p is None:
            exp.append(("null", None, None))
            continue
        try:
            exp.append(("valid", p.decode("utf-8"), len(p)))
        except UnicodeDecodeError:
            exp.append(("invalid", None, len(p)))
    assert got == exp


def test_people_city_folders_read_back_one_city(spark, scratch):
    from tests.conftest import data_dir
    out = scratch + "/cities"
    rows = people.people_by_city_folders(spark, data_dir("odd"), out)
    city = rows.select("city").where(F.col("city").isNotNull()).first().city
    one = people.read_city(spark, out, city)
    assert one.count() == rows.where(F.col("city") == city).count() > 0


def test_text_files_to_table(spark, scratch, tmp_path):
    folder = tmp_path / "uploads"
    folder.mkdir()
    # made-up uploads: a header, good rows, a short row, a bad age and a semicolon line
    (folder / "a.csv").write_text("name,age,city\nAna,30,Rio\nBo,4,Oslo,x\nDi,5,\n", encoding="utf-8")
    (folder / "b.csv").write_text("Cy,z,Rome\nÉlise, 41 ,Lyon\nFa;1;X\n", encoding="utf-8")
    table = f"people_{uuid.uuid4().hex[:6]}"
    got = people.text_to_table(spark, str(folder), table, scratch + "/t", scratch + "/q")
    assert sorted(tuple(r) for r in got.collect()) == [("Ana", 30, "Rio"), ("Bo", 4, "Oslo"), ("Élise", 41, "Lyon")]
    assert spark.read.parquet(scratch + "/q").count() == 4


def test_whole_json_text_and_epochs_of_any_length(spark):
    """Payloads made up for the test."""
    base = '{"account_id": 1, "updated_at": "%s"}'
    cases = {base % "0001772700000": True, base % "1772700000": True, base % "99999999999999999999": False,
             base % "1" + " xyz": False, base % "1" + '{"b": 2}': False, base % "1" + ',{"b": 2}': False,
             " " + base % "1" + " \n": True, base % "1" + ',0],[1': False, "": False, "[]": False,
             '{"account_id": 1, "updated_at": "1", "x": 1, "x": 2}': False}
    df = spark.createDataFrame(list(enumerate(cases)), "i int, payload string")
    typed = with_account_fields(df)
    assert [r.ok for r in typed.orderBy("i").collect()] == list(cases.values())
    plan = typed.where("ok").select("i")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") + plan.count("parse_json") <= 1


def test_one_citys_rows_come_from_its_folder(spark, scratch):
    people.people_by_city_folders(spark, data_dir("odd"), scratch)
    city = people.read_city(spark, scratch, "Lyon")
    assert "PartitionFilters: [isnotnull(city" in city._jdf.queryExecution().executedPlan().toString()


def test_quarantine_holds_the_rows_that_do_not_conform(spark, scratch):
    folder = data_dir("odd")
    got = encoded.encoded_lines_decode(spark, folder, scratch + "/e")
    bad = spark.read.parquet(scratch + "/e/quarantine")
    assert_same_bag(bad.select("line_id").collect(), got.where("status = 'invalid'").select("line_id").collect())
    raw = {r.line_id: r.payload for r in spark.read.parquet(folder + "/encoded_lines.parquet").collect()}
    for r in got.collect():
        try:
            want = ("null", None) if raw[r.line_id] is None else ("valid", bytes(raw[r.line_id]).decode())
        except UnicodeDecodeError:
            want = ("invalid", None)
        assert (r.status, r.text) == want
    kept = accounts.account_conform(spark, folder, scratch + "/a").select("record_id")
    bad = spark.read.parquet(scratch + "/a/quarantine").select("record_id")
    feed = spark.read.parquet(folder + "/account_feed.parquet").select("record_id").distinct()
    assert bad.count() > 0
    assert_same_bag(kept.unionByName(bad).collect(), feed.collect())
