"""Record parsing: JSON account payloads and comma-separated people lines.

JSON is parsed once per row into Spark's VARIANT type, whose per-field types tell a
JSON integer from a decimal or a quoted number - something a string-typed JSON schema
cannot do.  All checks and casts stay in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed.functions.numbers import parse_int32

INT32_MIN, INT32_MAX = -2147483648, 2147483647
# the last second whose microseconds fit 64 bits
MAX_SECONDS = 9223372036853

# Declared schema of a conforming account record.
ACCOUNT_SCHEMA = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("user", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("email", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

ISO_UTC_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
DIGITS_TEXT = r"^[0-9]+\z"


STRING_FIELDS = ("user", "name", "email", "city")


def _kind(v: Column) -> Column:
    """JSON type of a variant: OBJECT..., BIGINT, DECIMAL(..), DOUBLE, STRING, BOOLEAN, VOID (JSON null), ARRAY..."""
    return F.schema_of_variant(v)


def _parse(df: DataFrame, payload: str, fields: tuple[str, ...]) -> DataFrame:
    """Parse the JSON once, then extract the fields, then their types.

    The parser stops after the first value, so the payload is parsed as the first element of an
    array that a hash of the payload closes; text after the object then breaks the array or moves
    the hash.  An object that repeats a name is malformed, whatever the name.  The always true
    comparison with the partition number keeps Spark from repeating the parse in every check and filter
    that reads it.
    """
    seal = F.xxhash64(F.col(payload))
    sealed = F.concat(F.lit("["), F.col(payload), F.lit(","), seal.cast("string"), F.lit("]"))
    text = F.when(F.spark_partition_id() >= 0, sealed)
    v = df.withColumns({"_v": F.try_parse_json(text), "_v_seal": seal})
    whole = F.try_variant_get("_v", "$[1]", "bigint").eqNullSafe(F.col("_v_seal")) & F.variant_get(
        F.col("_v"), "$[2]", "variant").isNull()
    f = v.withColumns({"_kind": F.when(whole, _kind(F.variant_get(F.col("_v"), "$[0]", "variant"))),
                       **{f"_f_{n}": F.variant_get(F.col("_v"), f"$[0].{n}", "variant") for n in fields}})
    return f.withColumns({f"_k_{n}": _kind(F.col(f"_f_{n}")) for n in fields})


def _drop_temp(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_v") or c.startswith("_f_") or c.startswith("_k_")
                     or c == "_kind"])


def with_account_fields(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add the typed account fields of ``payload`` and ``ok`` (the payload conforms).

    Conforming: a JSON object whose ``account_id`` is a JSON integer that fits 64 bits;
    ``age`` missing, null, a JSON integer or ASCII-digit text, within 32 bits;
    ``updated_at`` text ``YYYY-MM-DDTHH:MM:SSZ`` (UTC) or epoch-second digits;
    ``user``, ``name``, ``email`` and ``city`` missing, null or JSON strings.
    """
    d = _parse(df, payload, ("account_id", "age", "updated_at") + STRING_FIELDS)

    def k(n: str) -> Column:
        return F.col(f"_k_{n}")

    def fv(n: str) -> Column:
        return F.col(f"_f_{n}")

    is_obj = F.coalesce(F.col("_kind").startswith("OBJECT"), F.lit(False))
    acc_ok = F.coalesce(k("account_id") == "BIGINT", F.lit(False))

    age_num = F.try_variant_get(fv("age"), "$", "bigint")
    age_txt = F.try_variant_get(fv("age"), "$", "string")
    age_val = (F.when(k("age") == "BIGINT", F.when(age_num.between(INT32_MIN, INT32_MAX), age_num.cast("int")))
               .when(k("age") == "STRING", F.when(age_txt.rlike(DIGITS_TEXT), age_txt.try_cast("int"))))
    d = d.withColumns({
        "_v_upd": F.when(is_obj & (k("updated_at") == "STRING"), F.try_variant_get(fv("updated_at"), "$", "string")),
        "age": age_val,
    })
    upd = F.col("_v_upd")
    d = d.withColumn("updated_at", F.when(upd.rlike(ISO_UTC_TEXT),
                                          F.try_to_timestamp(upd, F.lit("yyyy-MM-dd'T'HH:mm:ssX")))
                     .when(upd.rlike(DIGITS_TEXT) & (upd.try_cast("long") <= MAX_SECONDS),
                           F.timestamp_seconds(upd.try_cast("long"))))
    age_ok = fv("age").isNull() | (k("age") == "VOID") | F.col("age").isNotNull()
    str_ok = F.lit(True)
    for n in STRING_FIELDS:
        str_ok = str_ok & (fv(n).isNull() | (k(n) == "VOID") | (k(n) == "STRING"))
    ok = is_obj & acc_ok & F.coalesce(age_ok & F.col("updated_at").isNotNull() & str_ok, F.lit(False))
    d = d.withColumns({
        "ok": ok,
        "account_id": F.try_variant_get(fv("account_id"), "$", "bigint"),
        **{n: F.when(k(n) == "STRING", F.try_variant_get(fv(n), "$", "string")) for n in STRING_FIELDS},
    })
    return _drop_temp(d)


def with_account_identity(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``user`` (when a JSON string) and ``account_id`` (when a JSON integer) of object payloads."""
    d = _parse(df, payload, ("user", "account_id"))
    is_obj = F.coalesce(F.col("_kind").startswith("OBJECT"), F.lit(False))
    d = d.withColumns({
        "user": F.when(is_obj & (F.col("_k_user") == "STRING"), F.try_variant_get(F.col("_f_user"), "$", "string")),
        "account_id": F.when(is_obj & (F.col("_k_account_id") == "BIGINT"),
                             F.try_variant_get(F.col("_f_account_id"), "$", "bigint")),
    })
    return _drop_temp(d)


def with_person_fields(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``ok, name, age, city`` of a ``name,age,city`` line.

    The line is split at every comma (quotes mean nothing) after dropping trailing
    empty fields; it conforms when at least three fields remain and the second is an
    integer (:func:`parse_int32`).  Fields after the third are ignored; name and city
    are kept exactly as written.
    """
    d = df.withColumn("_f_fields", F.split(F.regexp_replace(F.col(line), r",+\z", ""), ",", -1))
    fields = F.col("_f_fields")
    d = d.withColumn("age", F.when(F.size(fields) >= 3, parse_int32(F.get(fields, 1))))
    d = d.withColumns({"ok": F.col("age").isNotNull(), "name": F.get(fields, 0), "city": F.get(fields, 2)})
    return _drop_temp(d)
