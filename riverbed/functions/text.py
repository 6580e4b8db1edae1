"""Tokenizers, string measures and report formatting as Column expressions.

Tokenizing splits lines at every separator run, as Java's ``String.split`` does:

* an empty line gives one empty token;
* otherwise the trailing run of separators is dropped; if nothing remains the line
  gives no token;
* else the rest is split at every separator run, so a leading run yields one empty
  token first.

The character classes differ per tokenizer and are fixed below.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator classes (Java regex syntax) of the three tokenizers:
# word    - anything but ASCII letters, ASCII digits and underscore (``\W`` in ASCII mode)
# alpha   - anything but ASCII letters and the apostrophe
# unicode - anything but Unicode letters (general category L) of any script
WORD_SEPARATORS = r"[^A-Za-z0-9_]+"
ALPHA_SEPARATORS = r"[^A-Za-z']+"
UNICODE_SEPARATORS = r"[^\p{L}]+"

TOKENIZERS = {"word": WORD_SEPARATORS, "alpha": ALPHA_SEPARATORS, "unicode": UNICODE_SEPARATORS}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tokens(line: Column | str, separators: str = WORD_SEPARATORS) -> Column:
    """Array of the tokens of ``line`` under the splitting rule in the module docstring."""
    line = _col(line)
    return (F.when(line == "", F.array(F.lit("")))
            .when(line.rlike("^(?:" + separators + r")\z"), F.array().cast("array<string>"))
            .otherwise(F.split(F.regexp_replace(line, separators + r"\z", ""), separators, -1)))


def java_utf16_length(s: Column | str) -> Column:
    """Length in UTF-16 code units, as Java's ``String.length()`` counts."""
    return (F.octet_length(F.encode(_col(s), "UTF-16BE")) / 2).cast("int")


def utf8_bytes(s: Column | str) -> Column:
    """Length of the UTF-8 encoding in bytes."""
    return F.octet_length(_col(s)).cast("int")


def code_points(s: Column | str) -> Column:
    """Number of Unicode code points."""
    return F.char_length(_col(s)).cast("int")


def report_line(word: Column | str, n: Column | str, sep: str = ": ") -> Column:
    """``word: n`` report line (``n`` in plain decimal)."""
    return F.concat(_col(word), F.lit(sep), _col(n).cast("string"))
