"""Text jobs over ``corpus_lines`` (file_name, line_no, line): tokens, word counts and reports.

Every job tokenizes lines with :func:`riverbed.functions.text.split_tokens` inside the
scan stage and aggregates with Spark's partial (map-side) aggregation, so frequent words
such as the empty word are combined before the shuffle.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed.functions.text import (ALPHA_SEPARATORS, UNICODE_SEPARATORS, WORD_SEPARATORS, code_points,
                                     java_utf16_length, report_line, split_tokens, utf8_bytes)
from riverbed.operators.aggregate import count_per_element, top_by_count
from riverbed.operators.lifecycle import TaskFunction, apply_task_function
from riverbed.operators.ranking import global_positions
from riverbed.operators.running import running_totals
from riverbed.operators.side_inputs import side_value
from riverbed.operators.text import tokenize, words
from riverbed.session import work_path
from riverbed.sources.sinks import stored, write_headerless_csv, write_lines
from riverbed.sources.tables import read_table, read_text_lines

CORPUS = "corpus_lines"


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CORPUS, ["file_name", "line_no", "line"])


# Reference SQL (DuckDB) for the tokenizers: the same splitting rule written with
# list functions; {sep} is the separator class.
TOKENS_SQL = """
WITH cut AS (
  SELECT file_name, line_no, line, regexp_replace(line, '{sep}$', '') AS body FROM corpus_lines),
arr AS (
  SELECT file_name, line_no,
         CASE WHEN line = '' THEN ['']
              WHEN body = '' THEN []::VARCHAR[]
              ELSE regexp_split_to_array(body, '{sep}') END AS t
  FROM cut)
SELECT file_name, line_no, CAST(i - 1 AS INTEGER) AS position, t[i] AS token
FROM arr, range(1, len(t) + 1) r(i)
"""

TOKENIZE_WORD_SQL = TOKENS_SQL.format(sep="[^A-Za-z0-9_]+")
TOKENIZE_ALPHA_SQL = TOKENS_SQL.format(sep="[^A-Za-z'']+")
TOKENIZE_UNICODE_SQL = TOKENS_SQL.format(sep="[^\\p{L}]+")

WORD_COUNT_SQL = f"""
SELECT token AS word, count(*) AS n FROM ({TOKENIZE_WORD_SQL}) GROUP BY token
"""


def tokenize_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of ASCII letters, digits and underscores; one row per token occurrence."""
    return tokenize(corpus(spark, data_dir), separators=WORD_SEPARATORS)


def tokenize_alpha(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of ASCII letters and apostrophes; one row per token occurrence."""
    return tokenize(corpus(spark, data_dir), separators=ALPHA_SEPARATORS)


def tokenize_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of Unicode letters of any script; one row per token occurrence."""
    return tokenize(corpus(spark, data_dir), separators=UNICODE_SEPARATORS)


def count_words(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``word, n`` over all lines (case-sensitive, the empty word included)."""
    return words(lines, line_col).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def _marked_tokens(lines: DataFrame) -> DataFrame:
    """Tokens plus one marker row per line, so line statistics ride along the word aggregate."""
    toks = F.transform(split_tokens("line"),
                       lambda t: F.struct(t.alias("word"), F.lit(False).alias("mark"), F.lit(False).alias("blank")))
    mark = F.array(F.struct(F.lit(None).cast("string").alias("word"), F.lit(True).alias("mark"),
                            (F.col("line") == "").alias("blank")))
    return lines.select(F.explode(F.concat(toks, mark)).alias("e")).select("e.*")


def run_word_count(spark: SparkSession, lines: DataFrame, out_dir: str) -> tuple[DataFrame, dict[str, int]]:
    """Count words once and write them three ways; return the counts and stage row counts.

    One aggregation pass produces the counts table (Parquet), from which the headerless
    ``word,n`` CSV and the ``word: n`` report lines are written.  Stage counts are
    observed on the final aggregate, in the result stage, so retried map tasks cannot
    inflate them.
    """
    agg = (_marked_tokens(lines).groupBy("word", "mark")
           .agg(F.count(F.lit(1)).alias("n"), F.count_if("blank").alias("blank_lines")))
    obs = Observation("word_count_stages")
    m, n = F.col("mark"), F.col("n")
    observed = agg.observe(
        obs,
        F.coalesce(F.sum(F.when(m, n)), F.lit(0)).alias("lines"),
        F.coalesce(F.sum(F.when(m, F.col("blank_lines"))), F.lit(0)).alias("empty_lines"),
        F.coalesce(F.sum(F.when(~m, n)), F.lit(0)).alias("tokens"),
        F.coalesce(F.sum(F.when(~m & (F.col("word") == ""), n)), F.lit(0)).alias("empty_tokens"),
        F.count_if(~m).alias("words"))
    counts_path = f"{out_dir}/counts"
    observed.where(~m).select("word", "n").write.mode("errorifexists").parquet(counts_path)
    stages = {k: int(v) for k, v in obs.get.items()}
    counts = spark.read.parquet(counts_path)
    write_headerless_csv(counts, f"{out_dir}/csv")
    write_lines(counts.select(report_line("word", "n").alias("line")), "line", f"{out_dir}/report")
    return counts, stages


def word_count(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Case-sensitive word counts over all lines; also written as ``word,n`` CSV and ``word: n`` text."""
    counts, _ = run_word_count(spark, corpus(spark, data_dir), out_dir or work_path(spark, "word_count"))
    return counts


def word_count_files(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Word count over plain text files (a folder or glob), read line by line."""
    counts, _ = run_word_count(spark, read_text_lines(spark, path), out_dir)
    return counts


STAGE_ROW_COUNTS_SQL = f"""
SELECT * FROM (VALUES
  ('lines', (SELECT count(*) FROM corpus_lines)),
  ('empty_lines', (SELECT count(*) FROM corpus_lines WHERE line = '')),
  ('tokens', (SELECT count(*) FROM ({TOKENIZE_WORD_SQL}))),
  ('empty_tokens', (SELECT count(*) FROM ({TOKENIZE_WORD_SQL}) WHERE token = '')),
  ('words', (SELECT count(DISTINCT token) FROM ({TOKENIZE_WORD_SQL})))) v(stage, rows)
"""


def stage_row_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows passing each stage of the word count job, collected while it runs."""
    _, stages = run_word_count(spark, corpus(spark, data_dir), out_dir or work_path(spark, "stage_row_counts"))
    order = ["lines", "empty_lines", "tokens", "empty_tokens", "words"]
    return spark.createDataFrame([(s, stages[s]) for s in order], "stage string, rows bigint")


WORD_REPORT_LINES_SQL = f"""
SELECT word || ': ' || CAST(n AS VARCHAR) AS line FROM ({WORD_COUNT_SQL})
"""


def word_report_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """``word: n`` report lines, written as text files and read back."""
    out = out_dir or work_path(spark, "word_report_lines")
    write_lines(count_words(corpus(spark, data_dir)).select(report_line("word", "n").alias("line")), "line", out)
    return spark.read.text(out).withColumnRenamed("value", "line")


CSV_LINE_FORMAT_SQL = f"""
SELECT word, word || ',' || CAST(n AS VARCHAR) AS line FROM ({WORD_COUNT_SQL})
"""


@F.pandas_udf(T.StringType())
def format_csv_line(word: pd.Series, n: pd.Series) -> pd.Series:
    """Typed one-to-one user function: ``word,n`` without quoting."""
    return word + "," + n.astype("int64").astype(str)


def csv_line_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each word count formatted by a vectorized user function as an unquoted CSV line."""
    return count_words(corpus(spark, data_dir)).select("word", format_csv_line("word", "n").alias("line"))


UPPER_CASE_LINES_SQL = """
SELECT file_name, line_no, replace(upper(line), 'ß', 'SS') AS upper FROM corpus_lines
"""


def upper_case_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line upper-cased with the full, locale-independent Unicode mapping (ß -> SS)."""
    return corpus(spark, data_dir).select("file_name", "line_no", F.upper("line").alias("upper"))


STRING_LENGTHS_SQL = """
SELECT file_name, line_no, CAST(length(line) AS INTEGER) AS chars,
       CAST(length(line) + length(regexp_replace(line, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')) AS INTEGER) AS utf16_units,
       CAST(octet_length(encode(line)) AS INTEGER) AS bytes
FROM corpus_lines
"""


def string_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line measured in code points, UTF-16 units (as Java counts) and UTF-8 bytes."""
    return corpus(spark, data_dir).select("file_name", "line_no", code_points("line").alias("chars"),
                                          java_utf16_length("line").alias("utf16_units"),
                                          utf8_bytes("line").alias("bytes"))


LINE_FREQUENCIES_SQL = "SELECT line, count(*) AS n FROM corpus_lines GROUP BY line"


def line_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each exact line text occurs across all files."""
    return count_per_element(corpus(spark, data_dir).select("line"))


TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM ({WORD_COUNT_SQL}) ORDER BY n DESC, word LIMIT 100
"""


def top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words, by count then word, ranked 1..k (a distributed top-k)."""
    return top_by_count(count_words(corpus(spark, data_dir)), "n", "word", k)


FREQUENT_WORD_OCCURRENCES_SQL = f"""
WITH t AS ({TOKENIZE_WORD_SQL}), c AS (SELECT token, count(*) AS n FROM t GROUP BY token)
SELECT t.file_name, t.line_no, t.position, t.token AS word, c.n FROM t JOIN c USING (token) WHERE c.n > 10
"""


def frequent_word_occurrences(spark: SparkSession, data_dir: str, more_than: int = 10) -> DataFrame:
    """Every occurrence of words seen more than ``more_than`` times, looked up from the word counts.

    The counts grow with the vocabulary, so they are joined, not forced into a broadcast.  They are
    stored first, so that adaptive execution can split the partitions of frequent words.
    """
    lines = corpus(spark, data_dir)
    counts = stored(count_words(lines).where(F.col("n") > more_than), "word_counts")
    occ = tokenize(lines, separators=WORD_SEPARATORS, token_col="word")
    return occ.join(counts, "word", "inner").select("file_name", "line_no", "position", "word", "n")


WORD_COUNT_PER_FILE_SQL = f"""
SELECT file_name, token AS word, count(*) AS n FROM ({TOKENIZE_WORD_SQL}) GROUP BY file_name, token
"""


def word_count_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts within each file."""
    toks = corpus(spark, data_dir).select("file_name", F.explode(split_tokens("line")).alias("word"))
    return toks.groupBy("file_name", "word").agg(F.count(F.lit(1)).alias("n"))


INVERTED_INDEX_SQL = f"""
SELECT token AS word, list_sort(list(DISTINCT file_name)) AS files, CAST(count(DISTINCT file_name) AS INTEGER) AS n_files
FROM ({TOKENIZE_WORD_SQL}) WHERE token <> '' GROUP BY token
"""


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each non-empty word, the sorted distinct files containing it.

    ``collect_set`` is partially aggregated, so each task sends at most one entry per
    (word, file) and the whole job takes one shuffle; a list holds at most one entry per file.
    """
    toks = (corpus(spark, data_dir).select("file_name", F.explode(split_tokens("line")).alias("word"))
            .where(F.col("word") != ""))
    return (toks.groupBy("word").agg(F.array_sort(F.collect_set("file_name")).alias("files"))
            .select("word", "files", F.size("files").cast("int").alias("n_files")))


RUNNING_WORD_COUNT_SQL = f"""
SELECT file_name, line_no, position, token AS word,
       row_number() OVER (PARTITION BY token ORDER BY file_name, line_no, position) AS seen
FROM ({TOKENIZE_WORD_SQL})
"""


def file_ranges(lines: DataFrame, ranges: int = 256) -> list[str]:
    """About ``ranges`` file names, in order, that cut the corpus into ranges of files."""
    files = lines.select("file_name").distinct()
    every = max(1, files.count() // ranges)
    return sorted(r[0] for r in files.where(F.pmod(F.xxhash64("file_name"), F.lit(every)) == 0).collect())


def running_word_count(spark: SparkSession, data_dir: str, lines_per_block: int = 1024, bytes_per_task: int = 2**21) -> DataFrame:
    """Each word occurrence with how often the word has been seen so far in corpus order.

    Corpus order is file, line, position.  Hot words are counted per block of
    ``lines_per_block`` lines, blocks are totalled per range of files, and both are offset by what
    came before (see :mod:`riverbed.operators.running`).  Occurrences take many times the memory of
    their text once sorted, so each task gets those of about ``bytes_per_task`` bytes of lines.
    """
    lines = corpus(spark, data_dir)
    size = lines.agg(F.sum(F.octet_length("line").cast("long"))).first()[0] or 0
    occ = tokenize(lines, separators=WORD_SEPARATORS, token_col="word")
    block = {"file_name": F.col("file_name"), "_bl": F.floor(F.col("line_no") / lines_per_block).cast("long")}
    cuts = F.lit(file_ranges(lines) or [""])
    return running_totals(occ, ["word"], ["file_name", "line_no", "position"], block, "seen",
                          group=F.size(F.filter(cuts, lambda name: name <= F.col("file_name"))),
                          tasks=max(spark.sparkContext.defaultParallelism, size // bytes_per_task)).select(
        "file_name", "line_no", "position", "word", F.col("seen").cast("long"))


APPROX_HEAVY_WORDS_SQL = f"""
WITH c AS ({WORD_COUNT_SQL})
SELECT word, n FROM c WHERE n >= 0.01 * (SELECT sum(n) FROM c)
"""


def approx_heavy_words(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Words making up at least ``share`` of all tokens, with their counts.

    Counts come from the partially aggregated word count (exact, hence inside any error
    bound); the token total is a one-row scalar subquery, not a join.
    """
    counts = count_words(corpus(spark, data_dir))
    total = counts.agg(F.sum("n")).scalar()
    return counts.where(F.col("n") >= F.lit(share) * total).select("word", "n")


APPROX_DISTINCT_WORDS_PER_FILE_SQL = f"""
SELECT file_name, count(DISTINCT token) AS words FROM ({TOKENIZE_WORD_SQL}) WHERE token <> '' GROUP BY file_name
"""


def approx_distinct_words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated vocabulary size of every file, with a Theta sketch of 2^14 entries (exact below that)."""
    toks = (corpus(spark, data_dir).select("file_name", F.explode(split_tokens("line")).alias("word"))
            .where(F.col("word") != ""))
    return toks.groupBy("file_name").agg(F.theta_sketch_estimate(F.theta_sketch_agg("word", 14)).alias("words"))


LIFECYCLE_TOKENIZE_SQL = TOKENIZE_WORD_SQL

TOKEN_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType()),
                             T.StructField("position", T.IntegerType()), T.StructField("token", T.StringType())])


class LineTokenizer(TaskFunction):
    """Per-row tokenizing user function (the same splitting rule as :func:`split_tokens`)."""

    def __init__(self, separators: str = "[^A-Za-z0-9_]+"):
        self.separators = separators

    def setup(self) -> None:
        import re
        self.sep = re.compile(self.separators, re.ASCII)
        self.trailing = re.compile("(?:" + self.separators + r")\Z", re.ASCII)

    def start(self) -> None:
        self.rows = 0

    def tokens(self, line: str) -> list[str]:
        if line == "":
            return [""]
        body = self.trailing.sub("", line)
        return self.sep.split(body) if body else []

    def process(self, batch: pd.DataFrame) -> pd.DataFrame:
        out = {"file_name": [], "line_no": [], "position": [], "token": []}
        for f, n, line in zip(batch["file_name"], batch["line_no"], batch["line"]):
            for i, t in enumerate(self.tokens(line)):
                out["file_name"].append(f)
                out["line_no"].append(n)
                out["position"].append(i)
                out["token"].append(t)
        self.rows += len(batch)
        return pd.DataFrame(out)

    def teardown(self) -> None:
        self.sep = self.trailing = None


def lifecycle_tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens cut by a user function with per-task setup, start, finish and teardown."""
    return apply_task_function(corpus(spark, data_dir), LineTokenizer, TOKEN_SCHEMA)


WORD_TFIDF_SQL = """
WITH w AS (SELECT file_name, unnest(regexp_extract_all(line, '\\p{L}+')) AS word FROM corpus_lines),
c AS (SELECT file_name, word, count(*) AS n FROM w GROUP BY ALL)
SELECT file_name, word, n, count(*) OVER (PARTITION BY word) AS files,
       n / sum(n) OVER (PARTITION BY file_name) * ln((SELECT count(DISTINCT file_name) FROM corpus_lines) / count(*) OVER (PARTITION BY word)) AS score
FROM c
"""


def word_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """How characteristic each word is of each file: its share of the file's words times the log of its rarity.

    Words are runs of letters.  The counts are stored before they are joined, so that adaptive
    execution can split the partitions of words found in nearly every file and of very large files.
    """
    lines = corpus(spark, data_dir)
    found = lines.select("file_name", F.explode(split_tokens("line", UNICODE_SEPARATORS)).alias("word")).where("word != ''")
    counts = stored(found.groupBy("file_name", "word").agg(F.count(F.lit(1)).alias("n")), "file_word_counts")
    files = stored(counts.groupBy("word").agg(F.count(F.lit(1)).alias("files")), "word_files")
    totals = stored(counts.groupBy("file_name").agg(F.sum("n").alias("_total")), "file_totals")
    all_files = lines.agg(F.count_distinct("file_name")).scalar()
    return counts.join(files, "word").join(totals, "file_name").select(
        "file_name", "word", "n", "files", (F.col("n") / F.col("_total") * F.ln(all_files / F.col("files"))).alias("score"))


WORD_FREQUENCY_ORDER_SQL = f"""
SELECT row_number() OVER (ORDER BY n DESC, word) AS position, rank() OVER (ORDER BY n DESC) AS rank, word, n
FROM ({WORD_COUNT_SQL})
"""


def word_frequency_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """All words in order of their counts, most frequent first; words with equal counts share their rank."""
    placed = stored(global_positions(count_words(corpus(spark, data_dir)), [F.desc("n"), F.col("word")]), "word_order")
    ranks = placed.groupBy("n").agg(F.min("position").alias("rank"))
    return placed.join(ranks, "n").select("position", "rank", "word", "n")


WORD_PAIRS_SQL = r"""
WITH t AS (SELECT regexp_extract_all(line, '\p{L}+') AS w FROM corpus_lines),
p AS (SELECT unnest(w[:-2]) AS word, unnest(w[2:]) AS next_word FROM t WHERE len(w) > 1),
n AS (SELECT word, next_word, count(*) AS n FROM p GROUP BY ALL)
SELECT word, next_word, n, ln(n * (sum(n) OVER ()) / ((sum(n) OVER (PARTITION BY word)) * (sum(n) OVER (PARTITION BY next_word))))
       AS score FROM n
"""


def word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbouring words of a line with their count and how much more often they meet than by chance.

    The score is the logarithm of the count over the one expected from how often either word stands on
    its side of a pair.  Those totals are taken from the counted pairs, not from the text again.
    """
    lines = corpus(spark, data_dir).select(F.array_remove(F.split("line", r"\P{L}+"), "").alias("w")).where(F.size("w") > 1)
    begin, end = F.slice("w", F.lit(1), F.size("w") - 1), F.slice("w", F.lit(2), F.size("w") - 1)
    met = lines.select(F.explode(F.arrays_zip(begin, end)).alias("p")).select("p.*").toDF("word", "next_word")
    pairs = stored(met.groupBy("word", "next_word").agg(F.count(F.lit(1)).alias("n")), "word_pairs")
    begins = pairs.groupBy("word").agg(F.sum("n").alias("_begins"))
    ends = pairs.groupBy("next_word").agg(F.sum("n").alias("_ends"))
    expected = F.col("_begins").cast("double") * F.col("_ends") / side_value(pairs, F.sum("n"))
    return pairs.join(begins, "word").join(ends, "next_word").select(
        "word", "next_word", "n", F.log(F.col("n") / expected).alias("score"))
