"""Small tables of invented texts for the corpus operators' tests."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, schema: str = DOCUMENTS):
    """One row per text, ids from 0; an element may also be a pair of id and text."""
    pairs = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    rows = [(i, t, "en", "made-up", None if t is None else len(t)) for i, t in pairs]
    return spark.createDataFrame(rows, schema)


def prose(seed: int, n: int, letters: str = "abcdefgh") -> str:
    """``n`` invented words."""
    r = random.Random(seed)
    return " ".join("".join(r.choice(letters) for _ in range(r.randint(2, 6))) for _ in range(n))
