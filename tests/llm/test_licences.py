"""Licence scan: wording, order and overlap of sentences."""

from __future__ import annotations

from pyspark.sql import functions as F

from riverbed.llm.licences import SENTENCES as S
from riverbed.llm.licences import with_licences
from tests.llm.rows import documents


def wrapped(*names: str) -> str:
    """The sentences in other case, with other breaks between words."""
    return ".\n\n * ".join(S[n].upper().replace(" ", "\n// ", 9) for n in names)


def test_rules_and_places(spark):
    bsd = ("bsd-grant", "bsd-source", "bsd-binary")
    cases = {
        "Éa b.\nLicensed under the Apache License, Version 2.0.": [("Apache-2.0", 2, 10)],
        "Released under the MIT License. Licensed under CC BY-NC 4.0.": [("MIT", 2, 5), ("CC-BY-NC-4.0", 7, 12)],
        wrapped(*bsd): ["BSD-2-Clause"],
        wrapped(*bsd, "bsd-endorse"): ["BSD-3-Clause"],
        wrapped("bsd-binary", "bsd-grant"): [],
        wrapped("mit-grant", "mit-notice", "mit-warranty", "isc-grant", "isc-warranty"): ["MIT", "ISC"],
        wrapped("gpl-program", "version-3") + wrapped("gpl-program", "version-2"): ["GPL-3.0-or-later", "GPL-2.0-or-later"],
        wrapped("gpl-program"): [],
        "the MIT Licenses and the GNU General Public License, version 30": [],
        "CC BY 4.0 CC BY 4.0": [("CC-BY-4.0", 0, 4), ("CC-BY-4.0", 4, 8)],
        "": [],
    }
    docs = documents(spark, [*cases, None]).withColumn("licences", F.lit("clash"))
    out = with_licences(docs)
    assert out.columns == docs.columns
    rows = [[tuple(x) for x in r.licences] for r in out.orderBy("doc_id").collect()]
    for got, want in zip(rows, [*cases.values(), []]):
        assert got == want if not want or isinstance(want[0], tuple) else [g[0] for g in got] == want
    assert with_licences(docs.limit(0)).count() == 0
