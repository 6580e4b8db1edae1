"""Licence scan by sentences.

Licence texts are made of sentences that hardly vary but for case, line breaks and marks.  Every
known sentence has an identifier; a text becomes the ordered list of the identifiers found in it,
and rules say which lists stand for which licence.  So the grant of one licence followed by the
conditions of another is told from either alone.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.texts import words_of
from riverbed.sources.tables import read_table

# Sentences of well-known licences and of the usual references to them.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "mit-warranty": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED",
    "mit-name": "the MIT License",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "isc-warranty": "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-endorse": "may be used to endorse or promote products derived from this software without specific prior written permission.",
    "apache-name": "Licensed under the Apache License, Version 2.0",
    "apache-compliance": "you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at",
    "gpl-program": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "gpl-library": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    "version-2": "either version 2 of the License, or (at your option) any later version.",
    "version-2.1": "either version 2.1 of the License, or (at your option) any later version.",
    "version-3": "either version 3 of the License, or (at your option) any later version.",
    "gpl-2-name": "GNU General Public License, version 2",
    "gpl-3-name": "GNU General Public License, version 3",
    "mpl-name": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "unlicense-grant": "This is free and unencumbered software released into the public domain.",
    "cc0-name": "CC0 1.0 Universal",
    "cc-by-name": "CC BY 4.0",
    "cc-by-sa-name": "CC BY-SA 4.0",
    "cc-by-nc-name": "CC BY-NC 4.0",
    "cc-by-nd-name": "CC BY-ND 4.0",
    "cc-by-nc-sa-name": "CC BY-NC-SA 4.0",
    "cc-by-nc-nd-name": "CC BY-NC-ND 4.0",
}

# Licence, and the sentences that stand for it when they follow each other in this order.
RULES = (
    ("MIT", ("mit-grant", "mit-notice", "mit-warranty")), ("MIT", ("mit-grant", "mit-notice")), ("MIT", ("mit-name",)),
    ("ISC", ("isc-grant", "isc-warranty")), ("ISC", ("isc-grant",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")), ("BSD-1-Clause", ("bsd-grant", "bsd-source")),
    ("Apache-2.0", ("apache-name", "apache-compliance", "apache-copy")), ("Apache-2.0", ("apache-name",)),
    ("GPL-2.0-or-later", ("gpl-program", "version-2")), ("GPL-3.0-or-later", ("gpl-program", "version-3")),
    ("LGPL-2.1-or-later", ("gpl-library", "version-2.1")), ("LGPL-3.0-or-later", ("gpl-library", "version-3")),
    ("GPL-2.0", ("gpl-2-name",)), ("GPL-3.0", ("gpl-3-name",)), ("MPL-2.0", ("mpl-name",)),
    ("Unlicense", ("unlicense-grant",)), ("CC0-1.0", ("cc0-name",)), ("CC-BY-4.0", ("cc-by-name",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-name",)), ("CC-BY-NC-4.0", ("cc-by-nc-name",)), ("CC-BY-ND-4.0", ("cc-by-nd-name",)),
    ("CC-BY-NC-SA-4.0", ("cc-by-nc-sa-name",)), ("CC-BY-NC-ND-4.0", ("cc-by-nc-nd-name",)),
)


def _normal(text: bytes | None) -> str:
    """Words between single spaces, one character per byte."""
    return b" ".join([b"", *words_of(text), b""]).decode("latin-1")


class LicenceScanner:
    """Finds known sentences in texts and licences in their order."""

    def __init__(self, sentences: dict[str, str], rules: tuple):
        self.known = ahocorasick.Automaton()
        for name, sentence in sentences.items():
            normal = _normal(sentence.encode())
            self.known.add_word(normal, (name, len(normal)))
        self.known.make_automaton()
        self.rules = sorted(rules, key=lambda rule: -len(rule[1]))  # longer lists first

    def sentences(self, text: bytes | None) -> list[tuple[str, int, int]]:
        """``identifier, first word, end word`` of the sentences in order, the longest where they overlap."""
        normal = _normal(text)
        found = sorted((end - size + 1, -size, name) for end, (name, size) in self.known.iter(normal))
        if not found:
            return []
        word_ends = list(accumulate((len(w) + 1 for w in normal.split(" ")[1:-1]), initial=0))
        kept, free = [], 0
        for start, size, name in found:
            if start >= free:
                free = start - size - 1  # neighbours share a space
                kept.append((name, bisect_right(word_ends, start) - 1, bisect_right(word_ends, free) - 1))
        return kept

    def licences(self, text: bytes | None) -> list[tuple[str, int, int]]:
        """``licence, first word, end word`` in order; sentences that complete no rule are passed over."""
        found, out, at = self.sentences(text), [], 0
        names = tuple(name for name, _, _ in found)
        while at < len(names):
            rule = next((r for r in self.rules if names[at:at + len(r[1])] == tuple(r[1])), None)
            if rule:
                out.append((rule[0], found[at][1], found[at + len(rule[1]) - 1][2]))
            at += len(rule[1]) if rule else 1
        return out


def with_licences(docs: DataFrame, text_col: str = "text", out_col: str = "licences", sentences: dict = SENTENCES,
                  rules: tuple = RULES) -> DataFrame:
    """``docs`` with array ``out_col`` of the licences named or granted: ``licence, first_word, end_word``.

    Words are runs of letters and digits, counted from 0; ``end_word`` is not part of the licence.
    Null texts and texts without licences get an empty array.  A column named ``out_col`` is replaced.
    """

    @F.pandas_udf("array<struct<licence:string,first_word:int,end_word:int>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scanner = LicenceScanner(sentences, rules)
        for texts in batches:
            yield pd.Series([[{"licence": name, "first_word": a, "end_word": b} for name, a, b in scanner.licences(t)]
                             for t in texts], dtype=object)

    return docs.withColumn(out_col, scan.asNondeterministic()(F.col(text_col).cast("binary")))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences of every document and where they stand."""
    found = with_licences(read_table(spark, data_dir, "documents", ["doc_id", "text"]), out_col="found")
    return found.select("doc_id", F.array_sort(F.array_distinct("found.licence")).alias("licences"),
                        F.size("found").alias("n_found"), "found")
