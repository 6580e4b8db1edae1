"""Tokenizers, word counts over text files, string measures and report sinks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riverbed.functions.text import (ALPHA_SEPARATORS, UNICODE_SEPARATORS, WORD_SEPARATORS, java_utf16_length,
                                     split_tokens)
from riverbed.plans import words

CASES = [
    ("", [""], [""], [""]),
    ("a b.", ["a", "b"], ["a", "b"], ["a", "b"]),
    (" a", ["", "a"], ["", "a"], ["", "a"]),
    ("...", [], [], []),
    ("ficção", ["fic", "o"], ["fic", "o"], ["ficção"]),
    ("it's a_b 42", ["it", "s", "a_b", "42"], ["it's", "a", "b"], ["it", "s", "a", "b"]),
    ("end\r", ["end"], ["end"], ["end"]),
    ("-- dash", ["", "dash"], ["", "dash"], ["", "dash"]),
    ("ok nbsp 😀", ["ok", "nbsp"], ["ok", "nbsp"], ["ok", "nbsp"]),
]


@pytest.mark.parametrize("line,word,alpha,uni", CASES)
def test_tokenizers(spark, line, word, alpha, uni):
    df = spark.createDataFrame([(line,)], "line string")
    got = df.select(split_tokens("line", WORD_SEPARATORS).alias("w"), split_tokens("line", ALPHA_SEPARATORS).alias("a"),
                    split_tokens("line", UNICODE_SEPARATORS).alias("u")).first()
    assert (got.w, got.a, got.u) == (word, alpha, uni)


def test_word_count_of_text_files(spark, scratch, tmp_path):
    folder = tmp_path / "texts"
    folder.mkdir()
    # a short made-up text with accents, blank lines, digits, mixed case and punctuation
    (folder / "one.txt").write_text("the cat in the hat\n\nÁgua fria, 42 gatos!\n", encoding="utf-8")
    (folder / "two.txt").write_text("apple banana cherry\nbanana cherry\napple\n- The end.", encoding="utf-8")
    counts = {r.word: r.n for r in words.word_count_files(spark, str(folder), scratch).collect()}
    assert counts["the"] == 2 and counts["The"] == 1 and counts["apple"] == 2 and counts["banana"] == 2
    assert counts[""] == 3  # the blank line, the leading "Á" and the leading dash
    assert counts["gua"] == 1 and counts["42"] == 1
    csv_lines = sorted(r.value for r in spark.read.text(f"{scratch}/csv").collect())
    assert ",3" in csv_lines and "the,2" in csv_lines
    report = {r.value for r in spark.read.text(f"{scratch}/report").collect()}
    assert "the: 2" in report and ": 3" in report


def test_stage_counts_do_not_depend_on_partitioning(spark, scratch):
    lines = spark.createDataFrame([("a b",), ("",), ("...",), (" c",), ("a",)] * 7, "line string")
    _, one = words.run_word_count(spark, lines.coalesce(1), scratch + "/one")
    _, many = words.run_word_count(spark, lines.repartition(5), scratch + "/many")
    assert one == many == {"lines": 35, "empty_lines": 7, "tokens": 42, "empty_tokens": 14, "words": 4}


def test_utf16_length_counts_surrogate_pairs(spark):
    df = spark.createDataFrame([("a😀",), ("",), ("ção",)], "s string")
    assert [r.n for r in df.select(java_utf16_length("s").alias("n")).collect()] == [3, 0, 3]


def test_upper_case_is_idempotent_and_full(spark):
    df = spark.createDataFrame([("straße ção",)], "line string")
    up = df.select(F.upper("line").alias("u")).first().u
    assert up == "STRASSE ÇÃO"
    assert spark.createDataFrame([(up,)], "s string").select(F.upper("s")).first()[0] == up


def test_top_words_ties_broken_by_word(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq
    d = tmp_path / "data"
    d.mkdir()
    pq.write_table(pa.table({"file_name": ["f"] * 3, "line_no": pa.array([1, 2, 3], pa.int32()),
                             "line": ["b a", "a b c", "c"]}), d / "corpus_lines.parquet")
    rows = words.top_words(spark, str(d), k=2).collect()
    assert [(r.rank, r.word, r.n) for r in rows] == [(1, "a", 2), (2, "b", 2)]


def test_lifecycle_runs_setup_and_teardown_once_per_task(spark, tmp_path):
    from riverbed.operators.lifecycle import apply_task_function
    marks = tmp_path / "marks"
    marks.mkdir()

    class Recording(words.LineTokenizer):
        def setup(self):
            super().setup()
            import uuid
            self.id = uuid.uuid4().hex
            (marks / f"setup-{self.id}").write_text("")

        def teardown(self):
            (marks / f"teardown-{self.id}").write_text("")
            super().teardown()

    lines = spark.createDataFrame([("f", i, f"w{i} x") for i in range(40)], "file_name string, line_no int, line string")
    out = apply_task_function(lines.repartition(4), Recording, words.TOKEN_SCHEMA).collect()
    assert len(out) == 80
    names = [p.name for p in marks.iterdir()]
    setups = {n[6:] for n in names if n.startswith("setup-")}
    teardowns = {n[9:] for n in names if n.startswith("teardown-")}
    assert setups == teardowns and 1 <= len(setups) <= 4


def test_lifecycle_tears_down_after_failure(spark, tmp_path):
    from riverbed.operators.lifecycle import apply_task_function
    marks = tmp_path / "marks"
    marks.mkdir()

    class Failing(words.LineTokenizer):
        def process(self, batch):
            raise RuntimeError("made-up failure for the test")

        def teardown(self):
            (marks / "teardown").write_text("")

    lines = spark.createDataFrame([("f", 1, "a")], "file_name string, line_no int, line string")
    with pytest.raises(Exception):
        apply_task_function(lines, Failing, words.TOKEN_SCHEMA).collect()
    assert (marks / "teardown").exists()
