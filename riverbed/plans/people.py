"""Jobs over ``person_lines`` (line_id, file_name, line): ingest ``name,age,city`` uploads.

Valid lines (see :func:`riverbed.functions.records.with_person_fields`) become typed people
rows; the others go to a quarantine output.  Repeated deliveries share a line_id and
count once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.records import with_person_fields
from riverbed.functions.text import code_points
from riverbed.operators.routing import split_valid
from riverbed.session import work_path
from riverbed.sources.sinks import append_table
from riverbed.sources.tables import distinct_by, read_table

PEOPLE_COLUMNS = ["line_id", "name", "age", "city"]

# Reference SQL (DuckDB) for the valid people rows.
VALID_PEOPLE_SQL = """
WITH d AS (SELECT DISTINCT * FROM person_lines),
f AS (SELECT line_id, string_split(regexp_replace(line, ',+$', ''), ',') AS t FROM d),
p AS (SELECT line_id, t[1] AS name,
             CASE WHEN len(t) >= 3 AND regexp_full_match(trim(t[2], ' '), '[+-]?[0-9]+')
                  THEN TRY_CAST(trim(t[2], ' ') AS INTEGER) END AS age, t[3] AS city FROM f)
SELECT line_id, name, age, city FROM p WHERE age IS NOT NULL
"""


def parsed_people(lines: DataFrame) -> DataFrame:
    """``line_id, file_name, line, ok, name, age, city`` for every line."""
    return with_person_fields(lines.select("line_id", "file_name", "line"), "line").select(
        "line_id", "file_name", "line", "ok", "name", "age", "city")


def valid_people(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = distinct_by(read_table(spark, data_dir, "person_lines", ["line_id", "file_name", "line"]), "line_id")
    return parsed_people(lines).where("ok").select(*PEOPLE_COLUMNS)


def ingest_people(spark: SparkSession, lines: DataFrame, table: str, location: str, quarantine: str) -> DataFrame:
    """Append the valid rows of ``lines`` to ``table`` (created when missing); quarantine the rest.

    The parsed batch is checkpointed once, so both outputs come from one pass over the input.
    """
    parsed = parsed_people(distinct_by(lines, "line_id")).checkpoint(eager=True)
    valid, invalid = split_valid(parsed, F.col("ok"))
    append_table(spark, valid.select(*PEOPLE_COLUMNS), table, location)
    invalid.select("line_id", "file_name", "line").write.mode("append").parquet(quarantine)
    return spark.table(table)


PEOPLE_INGEST_SQL = VALID_PEOPLE_SQL


def people_ingest(spark: SparkSession, data_dir: str, table: str | None = None,
                  out_dir: str | None = None) -> DataFrame:
    """Load the people lines of ``data_dir`` into ``table``; returns the table's rows."""
    out = out_dir or work_path(spark, "people_ingest")
    table = table or f"people_{uuid.uuid4().hex[:8]}"
    lines = read_table(spark, data_dir, "person_lines", ["line_id", "file_name", "line"])
    return ingest_people(spark, lines, table, f"{out}/table", f"{out}/quarantine")


PEOPLE_APPEND_TWICE_SQL = f"SELECT * FROM ({VALID_PEOPLE_SQL}) UNION ALL SELECT * FROM ({VALID_PEOPLE_SQL})"


def people_append_twice(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Create a new people table and append the same valid rows twice: every row appears twice."""
    out = out_dir or work_path(spark, "people_append_twice")
    table = f"people_{uuid.uuid4().hex[:8]}"
    rows = valid_people(spark, data_dir).checkpoint(eager=True)
    append_table(spark, rows, table, f"{out}/table")
    append_table(spark, rows, table, f"{out}/table")
    return spark.table(table)


PEOPLE_BY_CITY_FOLDERS_SQL = VALID_PEOPLE_SQL


def people_by_city_folders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write valid people into one folder per city value and read them back.

    The city also stays inside the files, because a partition folder cannot tell an
    empty city from a null one.
    """
    out = out_dir or work_path(spark, "people_by_city_folders")
    rows = valid_people(spark, data_dir)
    # rebalance: rows of a city meet in few tasks (few files per folder), over as many
    # tasks as the cluster runs at once; adaptive execution splits a hot city.
    tasks = spark.sparkContext.defaultParallelism
    (rows.withColumn("city_value", F.col("city")).hint("rebalance", tasks, "city")
     .write.partitionBy("city").parquet(out))
    back = spark.read.schema("line_id bigint, name string, age int, city_value string, city string").parquet(out)
    return back.select("line_id", "name", "age", F.col("city_value").alias("city"))


def read_city(spark: SparkSession, folder: str, city: str) -> DataFrame:
    """The rows of one city from a folder written by :func:`people_by_city_folders`."""
    back = spark.read.schema("line_id bigint, name string, age int, city_value string, city string").parquet(folder)
    # an empty city lies in the folder of the nulls
    folder_of = F.col("city") == city if city else F.col("city").isNull()
    return back.where(folder_of & (F.col("city_value") == city)).select("line_id", "name", "age", F.col("city_value").alias("city"))


PEOPLE_PER_CITY_SQL = f"""
SELECT city, count(*) AS people, min(age) AS min_age, max(age) AS max_age, avg(age) AS mean_age
FROM ({VALID_PEOPLE_SQL}) GROUP BY city
"""


def people_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: people, age range and mean age."""
    return valid_people(spark, data_dir).groupBy("city").agg(
        F.count(F.lit(1)).alias("people"), F.min("age").alias("min_age"), F.max("age").alias("max_age"),
        F.avg("age").alias("mean_age"))


def measure_names(df: DataFrame) -> DataFrame:
    """Add ``length``: code points of ``name``."""
    return df.withColumn("length", code_points("name"))


def keep_even_lengths(df: DataFrame) -> DataFrame:
    return df.where(F.pmod(F.col("length"), F.lit(2)) == 0)


def even_name_lengths(df: DataFrame) -> DataFrame:
    """Reusable composite transform: measure names, keep even lengths."""
    return df.transform(measure_names).transform(keep_even_lengths).select("line_id", "name", "length")


NAME_LENGTHS_EVEN_SQL = f"""
SELECT line_id, name, CAST(length(name) AS INTEGER) AS length FROM ({VALID_PEOPLE_SQL}) WHERE length(name) % 2 = 0
"""


def name_lengths_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid people whose name has an even number of code points."""
    return valid_people(spark, data_dir).transform(even_name_lengths)


def text_to_table(spark: SparkSession, path: str, table: str, location: str, quarantine: str) -> DataFrame:
    """Load ``name,age,city`` text files (a folder or glob) into ``table``; bad lines go to ``quarantine``.

    Lines that are not well-formed UTF-8 are bad too.  Columns that sub-folders name, such as
    ``file_id=7``, are kept.  The table is created when missing and appended to.
    """
    lines = spark.read.text(path)
    keys = [c for c in lines.columns if c != "value"]
    lines = lines.select(*keys, F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))
    parsed = with_person_fields(lines, "line").checkpoint(eager=True)
    valid, invalid = split_valid(parsed, F.col("ok") & F.is_valid_utf8("line"))
    append_table(spark, valid.select(*keys, "name", "age", "city"), table, location)
    invalid.select(*keys, "file_name", F.col("line").cast("binary")).write.mode("append").parquet(quarantine)
    return spark.table(table)
