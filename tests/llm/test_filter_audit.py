"""Every order of the filters, applied one after the other by hand."""

from __future__ import annotations

import re
from itertools import permutations

from pyspark.sql import functions as F

from riverbed.llm.filter_audit import audit_text_filters
from tests.llm.rows import documents, prose


def failing(rows):
    """The filters that each row fails."""
    out = []
    for i, t in rows:
        t = t or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        copy = any(u == t and j is not None and (i is None or j < i) for j, u in ((j, u or "") for j, u in rows))
        out.append({name for name, fails in {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", t)) > 5 * len(t), "D": re.search(r"[#$%&*|]", t), "E": copy}.items() if fails})
    return out


def test_every_order_and_step(spark):
    long = [prose(i, 60) for i in range(8)]
    texts = [None, "", " \t ", "A b", *long, *long[:3], long[0] + " #", long[1].upper(), "x y\v" * 40, "É " * 70, long[4] + "|"]
    rows = list(enumerate(texts)) + [(3, long[7]), (3, "A b"), (None, long[2]), (None, "unique & alone")]
    parts = [None, "", "web", "books"]
    docs = documents(spark, rows).withColumn(
        "source", F.element_at(F.array(*map(F.lit, parts)), F.coalesce(F.col("doc_id") % 4, F.lit(0)).cast("int") + 1)
    ).withColumns({"row": F.lit("clash"), "part": F.lit(1)})
    labels = spark.createDataFrame([(i, i % 2 if i % 5 else None, int(i % 3 == 0)) for i in range(0, 20, 2)] + [(4, 1, 0)],
                                   "doc_id long, quality int, toxic int")
    good, toxic = {4} | {i for i in range(0, 20, 2) if i % 2 and i % 5}, {i for i in range(0, 20, 2) if i % 3 == 0}
    got = {(r.part, r.filter_order, r.step): r for r in audit_text_filters(docs, labels).collect()}
    fails = failing(rows)
    total = {}
    for part in {"", "web", "books"}:
        mine = [k for k, (i, _) in enumerate(rows) if (parts[(i or 0) % 4] or "") == part]
        for order in permutations("ABCDE"):
            left = set(mine)
            for step, name in enumerate(order, 1):
                gone = {k for k in left if name in fails[k]}
                left -= gone
                r = got[part, "".join(order), step]
                assert (r.kept, r.removed) == (len(left), len(gone))
                assert r.redundant == sum(name in fails[k] for k in mine) - len(gone)
                assert r.unique_fails == sum(fails[k] == {name} for k in mine)
                assert r.good_lost == sum(rows[k][0] in good for k in gone)
                assert r.toxic_lost == sum(rows[k][0] in toxic for k in gone)
                total[part, name] = total.get((part, name), 0) + len(gone)
    assert len(got) == 3 * 120 * 5
    assert all(r.shapley == total[part, order[step - 1]] for (part, order, step), r in got.items())


def test_empty_table(spark):
    assert audit_text_filters(documents(spark, []), spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
