"""Sinks: catalog tables with create-if-missing and append, and exact CSV / JSON-lines records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from riverbed.session import work_path

# CSV options that round-trip every string exactly: no trimming, RFC 4180 quote doubling
# (so backslashes are plain characters), microsecond timestamps with offset.  A null is
# written as an empty unquoted field and an empty string as a quoted "" (Spark's default).
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "multiLine": "true",
    "mode": "FAILFAST",
}
CSV_WRITE_OPTIONS = {**CSV_OPTIONS, "nullValue": ""}
# On read, the parser already turns an unquoted empty field into null; ``nullValue`` is set
# to a lone NUL character so that a quoted "" stays the empty string instead of null.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000"}

JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "mode": "FAILFAST"}


def append_table(spark: SparkSession, df: DataFrame, table: str, location: str) -> None:
    """Create ``table`` (Parquet at ``location``) when missing, then append ``df`` to it."""
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(table, path=location, source="parquet", schema=df.schema)
    cols = spark.table(table).columns
    df.select(*cols).write.insertInto(table)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh shared folder and read again.

    A join with it shuffles both sides anew, which adaptive execution can split where a key is hot;
    it cannot when an aggregate has already placed the rows.
    """
    path = work_path(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv_records(df: DataFrame, path: str) -> None:
    df.write.options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def write_json_records(df: DataFrame, path: str) -> None:
    df.write.options(**JSON_OPTIONS).json(path)


def read_json_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**JSON_OPTIONS).json(path)


def write_lines(df: DataFrame, col: str, path: str) -> None:
    """Write one text line per row from string column ``col``."""
    df.select(col).write.text(path)


def write_headerless_csv(df: DataFrame, path: str) -> None:
    """``a,b`` lines without header; an empty string is written as an empty field."""
    df.write.csv(path, header=False, emptyValue="")
