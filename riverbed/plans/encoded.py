"""Decoding raw line bytes (``encoded_lines``: line_id, file_name, payload binary) as UTF-8.

Validation is Spark's own strict UTF-8 check (overlong forms, surrogates, truncated
sequences and bytes beyond U+10FFFF are malformed); a byte order mark is kept as U+FEFF.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.session import work_path
from riverbed.sources.tables import read_table


def decode_utf8(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``status`` (valid / invalid / null), ``text`` (valid rows only) and ``bytes``."""
    p = F.col(payload)
    text = F.try_validate_utf8(p.cast("string"))
    status = F.when(p.isNull(), "null").when(text.isNull(), "invalid").otherwise("valid")
    return df.withColumns({"status": status, "text": text, "bytes": F.octet_length(p).cast("int")})


def encode_utf8(df: DataFrame, text: str = "text", out: str = "payload") -> DataFrame:
    """Add the UTF-8 bytes of string column ``text`` (the inverse of :func:`decode_utf8` for valid rows)."""
    return df.withColumn(out, F.encode(F.col(text), "UTF-8"))


def encoded_lines_decode(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decoded lines with their status; invalid rows are also written, raw bytes included, to quarantine."""
    out = out_dir or work_path(spark, "encoded_lines_decode")
    d = decode_utf8(read_table(spark, data_dir, "encoded_lines", ["line_id", "file_name", "payload"]))
    d = d.checkpoint(eager=True)
    d.where(F.col("status") == "invalid").select("line_id", "file_name", "payload").write.parquet(f"{out}/quarantine")
    return d.select("line_id", "file_name", "status", "text", "bytes")
