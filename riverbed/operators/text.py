"""Tokenizing lines into one row per token occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.functions.text import WORD_SEPARATORS, split_tokens


def tokenize(lines: DataFrame, line_col: str = "line", separators: str = WORD_SEPARATORS,
             token_col: str = "token", keep: list[str] | None = None) -> DataFrame:
    """One row per token: the ``keep`` columns, ``position`` (0-based within the line) and the token.

    A generator in the scan's stage: no shuffle, no Python.
    """
    keep = keep if keep is not None else [c for c in lines.columns if c != line_col]
    return lines.select(*keep, F.posexplode(split_tokens(line_col, separators)).alias("position", token_col))


def words(lines: DataFrame, line_col: str = "line", separators: str = WORD_SEPARATORS) -> DataFrame:
    """Just the token column ``word`` (no position), for counting jobs."""
    return lines.select(F.explode(split_tokens(line_col, separators)).alias("word"))
