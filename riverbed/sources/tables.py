"""Reading the input tables of a data folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` of ``data_dir``; naming ``columns`` prunes the Parquet scan to them."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def literal_table(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """A small literal table built in the job (lookup lists, constants); never for bulk data."""
    return spark.createDataFrame(rows, schema)


def distinct_by(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` for tables whose rows equal in ``key`` are exact copies.

    Because copies are equal in every column, whole-row ``distinct`` gives the same rows as
    de-duplicating on ``key``; it runs as a hash aggregate with map-side de-duplication
    (``dropDuplicates`` on a key keeps other string columns with ``first`` and falls back
    to a sort-based aggregate).  The shuffle is spread by the whole row, ``key`` included,
    so it stays even however skewed the other columns are.
    """
    if key not in df.columns:
        raise ValueError(f"{key} is not a column of {df.columns}")
    return df.distinct()


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every file under ``path`` (a folder or glob) as lines: ``file_name, line``.

    Lines are cut at ``\\n``, ``\\r\\n`` and ``\\r`` like a line reader; the file name
    comes from the scan's metadata column, so no extra pass is needed.
    """
    return (spark.read.text(path)
            .select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line")))
