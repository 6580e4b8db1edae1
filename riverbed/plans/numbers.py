"""Jobs over ``number_feed`` (msg_id, ts, value text, arrival_ts) and the ``lookup_values`` side table.

Numbers are parsed strictly by :func:`riverbed.functions.numbers.parse_int32`; all
arithmetic is widened to 64 bits (no wrap-around) and parity uses ``pmod`` so that
negative odd numbers are odd.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.numbers import parse_int32
from riverbed.operators.routing import flatten, with_partition_index, write_outputs
from riverbed.operators.side_inputs import side_value
from riverbed.session import work_path
from riverbed.sources.tables import distinct_by, literal_table, read_table

# Reference SQL (DuckDB) for the parsed messages shared by the number jobs.
PARSED_SQL = """
SELECT msg_id, value,
       CASE WHEN regexp_full_match(trim(value, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(value, ' ') AS INTEGER) END AS x
FROM (SELECT DISTINCT * FROM number_feed)
"""


def parsed_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct msg_id whose value parses: ``msg_id, x``."""
    feed = distinct_by(read_table(spark, data_dir, "number_feed", ["msg_id", "value"]), "msg_id")
    return feed.select("msg_id", parse_int32("value").alias("x")).where(F.col("x").isNotNull())


LABEL_ABOVE_TEN_SQL = f"""
SELECT msg_id, x AS value,
       CAST(x AS VARCHAR) || CASE WHEN x > 10 THEN ' is greater than 10' ELSE ' is less than or equal to 10' END AS label
FROM ({PARSED_SQL}) WHERE x IS NOT NULL
"""


def label_above_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each number as greater than 10 or not."""
    x = F.col("x")
    label = F.concat(x.cast("string"),
                     F.when(x > 10, F.lit(" is greater than 10")).otherwise(F.lit(" is less than or equal to 10")))
    return parsed_numbers(spark, data_dir).select("msg_id", x.alias("value"), label.alias("label"))


def branch(df: DataFrame, keep: list[str], branches: dict[str, Column], name_col: str = "branch",
           value_col: str = "value") -> DataFrame:
    """Feed every row to independent branches in one pass: one output row per row and branch."""
    arr = F.array(*[F.struct(F.lit(n).alias(name_col), e.alias(value_col)) for n, e in branches.items()])
    return df.select(*keep, F.inline(arr))


NUMBER_BRANCHES_SQL = f"""
WITH p AS (SELECT msg_id, CAST(x AS DOUBLE) * 30 AS t FROM ({PARSED_SQL}) WHERE x IS NOT NULL)
SELECT msg_id, 'times30' AS branch, t AS value FROM p
UNION ALL SELECT msg_id, 'scaled', t / 5.0::DOUBLE FROM p
UNION ALL SELECT msg_id, 'plus12', t + 12.0::DOUBLE FROM p
"""


def number_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """times30, scaled (x*30/5.0) and plus12 (x*30+12.0) branches of every number."""
    t30 = F.col("x").cast("double") * 30.0
    return branch(parsed_numbers(spark, data_dir), ["msg_id"],
                  {"times30": t30, "scaled": t30 / 5.0, "plus12": t30 + 12.0})


NUMBER_ARITHMETIC_SQL = f"""
SELECT msg_id, x, CAST(x AS BIGINT) * x AS square, CAST(x AS BIGINT) * 30 AS times30,
       x / 5.0::DOUBLE AS div5, x + 12.0::DOUBLE AS plus12, CAST(((x % 2) + 2) % 2 AS INTEGER) AS parity
FROM ({PARSED_SQL}) WHERE x IS NOT NULL
"""


def number_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Square, times 30, quotient by 5.0, sum with 12.0 and non-negative parity of every number."""
    x = F.col("x")
    xl = x.cast("long")
    return parsed_numbers(spark, data_dir).select(
        "msg_id", x, (xl * xl).alias("square"), (xl * 30).alias("times30"),
        (x.cast("double") / 5.0).alias("div5"), (x.cast("double") + 12.0).alias("plus12"),
        F.pmod(x, F.lit(2)).cast("int").alias("parity"))


CAST_NUMERIC_SQL = f"""
SELECT msg_id, value, x AS as_int, CAST(x AS DOUBLE) AS as_double FROM ({PARSED_SQL})
"""


def cast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text numbers converted to integers and then doubles; null when not an integer."""
    feed = distinct_by(read_table(spark, data_dir, "number_feed", ["msg_id", "value"]), "msg_id")
    as_int = parse_int32("value")
    return feed.select("msg_id", "value", as_int.alias("as_int"), as_int.cast("double").alias("as_double"))


SCALE_AND_TOTAL_SQL = f"""
SELECT 'scaled' AS kind, CAST(x AS DOUBLE) * 30 / 5.0::DOUBLE AS value FROM ({PARSED_SQL}) WHERE x IS NOT NULL
UNION ALL
SELECT 'total', CAST(coalesce(sum(CAST(x AS HUGEINT)), 0) * 6 AS DOUBLE) FROM ({PARSED_SQL}) WHERE x IS NOT NULL
"""


def scale_and_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every number times 30 divided by 5.0, plus one row with their total.

    The total is summed exactly in decimal and scaled once, so it does not depend on
    the order in which partial sums meet.
    """
    p = parsed_numbers(spark, data_dir)
    scaled = p.select(F.lit("scaled").alias("kind"), (F.col("x").cast("double") * 30.0 / 5.0).alias("value"))
    total = p.agg(F.coalesce(F.sum(F.col("x").cast("decimal(38,0)")), F.lit(0)).alias("s")).select(
        F.lit("total").alias("kind"), (F.col("s") * 6).cast("double").alias("value"))
    return flatten([scaled, total])


PARTITION_EVEN_ODD_SQL = f"""
SELECT msg_id, x AS value, CAST(((x % 2) + 2) % 2 AS INTEGER) AS partition FROM ({PARSED_SQL}) WHERE x IS NOT NULL
"""


def partition_even_odd(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Even numbers to output 0 and odd ones to output 1, each written as its own folder."""
    out = out_dir or work_path(spark, "partition_even_odd")
    routed = with_partition_index(parsed_numbers(spark, data_dir), 2, F.pmod(F.col("x"), F.lit(2)))
    write_outputs(routed.select("msg_id", F.col("x").alias("value"), "partition"), "partition", out)
    back = spark.read.schema("msg_id bigint, value int, partition int").parquet(out)
    return back.select("msg_id", "value", "partition")


def _lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lookup_values", ["side_id", "label", "factor"])


SIDE_ITERABLE_SUM_SQL = f"""
SELECT msg_id, x AS value, CAST(x AS BIGINT) + (SELECT coalesce(sum(factor), 0) FROM lookup_values) AS result
FROM ({PARSED_SQL}) WHERE x IS NOT NULL
"""


def side_iterable_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every number plus the total of all side-table factors (0 for an empty side)."""
    s = side_value(_lookup(spark, data_dir), F.coalesce(F.sum(F.col("factor").cast("long")), F.lit(0).cast("long")))
    return parsed_numbers(spark, data_dir).select("msg_id", F.col("x").alias("value"),
                                                  (F.col("x").cast("long") + s).alias("result"))


LITERAL_SIDE_SUM_SQL = f"""
SELECT msg_id, x AS value, CAST(x AS BIGINT) + 35 AS result FROM ({PARSED_SQL}) WHERE x IS NOT NULL
"""

# The literal side list built inside the job: the integer 7, five times.
LITERAL_SIDE = [7, 7, 7, 7, 7]


def literal_side_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every number plus the total of a literal side list created in the job."""
    side = literal_table(spark, [(v,) for v in LITERAL_SIDE], "v int")
    s = side_value(side, F.coalesce(F.sum(F.col("v").cast("long")), F.lit(0).cast("long")))
    return parsed_numbers(spark, data_dir).select("msg_id", F.col("x").alias("value"),
                                                  (F.col("x").cast("long") + s).alias("result"))


NUMBERS_TIMES_FACTORS_SQL = f"""
SELECT p.msg_id, l.side_id, CAST(p.x AS BIGINT) * l.factor AS product
FROM ({PARSED_SQL}) p, lookup_values l WHERE p.x IS NOT NULL
"""


def numbers_times_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every number times every side factor: a plain product of both tables."""
    return (parsed_numbers(spark, data_dir).select("msg_id", "x").crossJoin(_lookup(spark, data_dir))
            .select("msg_id", "side_id", (F.col("x").cast("long") * F.col("factor")).alias("product")))


SQUARES_SQL = """
SELECT msg_id, x AS value, CAST(x AS BIGINT) * x AS square FROM (
  SELECT msg_id, CASE WHEN regexp_full_match(trim(value, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(value, ' ') AS INTEGER) END AS x
  FROM number_feed) WHERE x IS NOT NULL
"""


@F.arrow_udtf(returnType="msg_id bigint, value int, square bigint")
class SquareOfParsed:
    """User table function: the square of each parsable value, no row otherwise.

    ``eval`` receives whole Arrow record batches and answers with vectorized compute.
    """

    def eval(self, batch: pa.RecordBatch):
        text = pc.utf8_trim(batch.column("value"), characters=" ")
        ok = pc.fill_null(pc.match_substring_regex(text, r"^[+-]?[0-9]+$"), False)
        ids = pc.filter(batch.column("msg_id"), ok)
        digits = pc.filter(text, ok)
        # strip the sign and leading zeros so that over-long numbers can be rejected by length
        neg = pc.starts_with(digits, "-")
        body = pc.utf8_ltrim(pc.utf8_ltrim(digits, characters="+-"), characters="0")
        short = pc.less_equal(pc.utf8_length(body), 10)
        ids, neg, body = pc.filter(ids, short), pc.filter(neg, short), pc.filter(body, short)
        mag = pc.cast(pc.if_else(pc.equal(body, ""), "0", body), pa.int64())
        val = pc.if_else(neg, pc.negate(mag), mag)
        fits = pc.and_(pc.greater_equal(val, -2147483648), pc.less_equal(val, 2147483647))
        ids, val = pc.filter(ids, fits), pc.filter(val, fits)
        yield pa.table({"msg_id": ids, "value": pc.cast(val, pa.int32()), "square": pc.multiply(val, val)})


def squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user table function emitting the square of every parsable value (every row, copies included)."""
    feed = read_table(spark, data_dir, "number_feed", ["msg_id", "value"])
    return SquareOfParsed(feed.asTable())


NUMBER_PARSE_REPORT_SQL = """
WITH d AS (SELECT DISTINCT msg_id, value FROM number_feed),
r AS (SELECT CASE
        WHEN value IS NULL THEN 'null'
        WHEN trim(value, ' ') = '' THEN 'empty'
        WHEN regexp_full_match(trim(value, ' '), '[+-]?[0-9]+')
          THEN CASE WHEN TRY_CAST(trim(value, ' ') AS INTEGER) IS NULL THEN 'out_of_range' ELSE 'parsed' END
        WHEN regexp_full_match(trim(value, ' '), '[+-]?([0-9]+[.][0-9]*|[.][0-9]+|[0-9]+([.][0-9]*)?[eE][+-]?[0-9]+)')
          THEN 'decimal_or_exponent'
        ELSE 'other' END AS reason FROM d)
SELECT reason, count(*) AS messages FROM r GROUP BY reason
"""


def number_parse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct messages per parse outcome: parsed, null, empty, out_of_range, decimal_or_exponent, other.

    The quality report behind the valid / invalid split of the number jobs.
    """
    feed = distinct_by(read_table(spark, data_dir, "number_feed", ["msg_id", "value"]), "msg_id")
    t = F.trim(F.col("value"))
    decimal = r"^[+-]?([0-9]+[.][0-9]*|[.][0-9]+|[0-9]+([.][0-9]*)?[eE][+-]?[0-9]+)\z"
    reason = (F.when(F.col("value").isNull(), "null").when(t == "", "empty")
              .when(t.rlike(r"^[+-]?[0-9]+\z"), F.when(parse_int32("value").isNull(), "out_of_range")
                    .otherwise("parsed"))
              .when(t.rlike(decimal), "decimal_or_exponent").otherwise("other"))
    return feed.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("messages"))
