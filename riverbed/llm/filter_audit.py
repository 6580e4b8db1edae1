"""How the filters of a chain act together: what each removes in every order of the chain.

Every filter has a table of the rows that fail it.  A prefix of the chain leaves the rows found in
none of its filters' tables (anti joins); the next filter removes those of them found in its own
table (semi joins).  What a prefix leaves doesn't depend on the order of its filters, so a chain of
five needs 32 prefixes, not 120 orders.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import permutations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.sources.sinks import stored
from riverbed.sources.tables import read_table


def word_counts(text: Column) -> Column:
    """``words`` of a text, cut at ASCII white space, and ``different`` ones."""

    @F.pandas_udf("words int, different int")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            words = [text.split() for text in batch]
            yield pd.DataFrame({"words": [len(w) for w in words], "different": [len(set(w)) for w in words]})

    return count.asNondeterministic()(text.cast("binary"))


def survivors(rows: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """``rows`` (``row, filter, ...``) once for every ``prefix`` of filters that they pass.

    ``failing`` holds one table of ``row`` per filter, named by a single letter.  A prefix is written
    as its letters in order; those that hold the row's own ``filter`` are left out.
    """
    rows = rows.withColumn("prefix", F.lit(""))
    for name, ids in sorted(failing.items()):
        both = F.array(F.col("prefix"), F.when(~F.col("filter").eqNullSafe(name), F.concat("prefix", F.lit(name))))
        rows = rows.withColumn("prefix", F.explode(F.array_compact(both)))
        ids = ids.select(F.col("row").alias("_failing"))
        rows = rows.join(ids, (rows["row"] == ids["_failing"]) & rows["prefix"].endswith(name), "left_anti")
    return rows


def audit_filters(rows: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """One row per ``part``, ``filter_order`` (every order of the filters) and ``step`` (from 1).

    ``rows`` has ``row`` (unique), ``part``, ``good`` and ``toxic``; ``failing`` is as in
    :func:`survivors`.  Within the part: ``kept`` after the step, ``removed`` by it, ``redundant``
    (fail its filter, but were removed earlier), ``unique_fails`` (fail no other filter), removed rows
    that are ``good`` (``good_lost``) or ``toxic`` (``toxic_lost``), and ``shapley``: what the filter
    removes, summed over all orders.  Parts without rows don't exist; an empty table gives no rows.
    """
    names = "".join(sorted(failing))
    failed = [rows.join(ids, "row", "left_semi").withColumn("filter", F.lit(name)) for name, ids in failing.items()]
    everything = reduce(DataFrame.unionByName, failed, rows.withColumn("filter", F.lit(None).cast("string")))
    key = F.concat_ws(":", F.coalesce("filter", F.lit("")), "prefix")
    counts = survivors(everything, failing).groupBy("part", key.alias("key")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    # at most one entry for each prefix with and without a filter after it
    by_part = counts.groupBy("part").agg(F.map_from_entries(F.collect_list(
        F.struct("key", F.struct("n", "good", "toxic")))).alias("counts"))

    def count(name: Column, prefix: Column, what: str = "n") -> Column:
        found = F.try_element_at("counts", F.concat_ws(":", name, prefix))
        return F.coalesce(found[what], F.lit(0).cast("long"))

    def first(n: Column) -> Column:
        """The first ``n`` filters of the order, as a prefix."""
        return F.array_join(F.array_sort(F.slice("letters", F.lit(1), n)), "")

    orders = F.explode(F.lit(["".join(p) for p in permutations(names)]))
    steps = by_part.select("part", "counts", orders.alias("filter_order")).withColumn("letters", F.split("filter_order", ""))
    steps = steps.select("*", F.posexplode("letters").alias("earlier", "name"))
    before, none = first(F.col("earlier")), F.lit("")
    removed = count(F.col("name"), before)
    return steps.select(
        "part", "filter_order", (F.col("earlier") + 1).alias("step"), "name",
        count(none, first(F.col("earlier") + 1)).alias("kept"), removed.alias("removed"),
        (count(F.col("name"), none) - removed).alias("redundant"),
        count(F.col("name"), F.replace(F.lit(names), F.col("name"), none)).alias("unique_fails"),
        count(F.col("name"), before, "good").alias("good_lost"), count(F.col("name"), before, "toxic").alias("toxic_lost"),
    ).withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "name"))).drop("name")


def text_filters(text: Column, counts: Column) -> dict[str, Column]:
    """When a text fails: A few words, B repetitive words, C many capitals, D symbols of markup or code."""
    return {"A": counts["words"] < 50, "B": counts["different"] * 100 < counts["words"] * 65,
            "C": F.length(F.regexp_replace(text, "[^A-Z]+", "")) * 100 > F.length(text) * 5,
            "D": text.rlike("[#$%&*|]")}


def audit_text_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       part_col: str = "source") -> DataFrame:
    """:func:`audit_filters` for the filters of :func:`text_filters` and E, copies of a text with a smaller id.

    Null texts count as empty and null parts as the empty one.  Rows decide for themselves, also when
    they share an id; a row without an id is a copy when any row with one has its text.  ``labels``
    (``doc_id, quality, toxic``) mark good and toxic documents; rows without a label are neither.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.withColumn("counts", word_counts(F.col("text")))
    checked = stored(texts.select(
        F.monotonically_increasing_id().alias("row"), "id", "part", F.sha2("text", 256).alias("digest"),
        *[fails.alias(name) for name, fails in text_filters(F.col("text"), F.col("counts")).items()]), "checked_documents")
    first = checked.groupBy("digest").agg(F.min("id").alias("id"))
    copies = checked.join(first, (checked["digest"] == first["digest"]) & checked["id"].eqNullSafe(first["id"]), "left_anti")
    failing = {name: checked.where(name) for name in "ABCD"} | {"E": copies}
    failing = {name: stored(ids.select("row"), f"failing_{name}") for name, ids in failing.items()}
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = stored(checked.select("row", "id", "part").join(marks, "id", "left").select("row", "part", "good", "toxic"),
                  "audited_rows")
    return audit_filters(rows, failing)


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How five text filters act together on the documents of every source, in every order."""
    return audit_text_filters(read_table(spark, data_dir, "documents", ["doc_id", "text", "source"]),
                              read_table(spark, data_dir, "labels", ["doc_id", "quality", "toxic"]))
