"""Parsing of topic messages and delimited lines into typed rows.

A message value is one line holding a JSON array of objects (a bare object
counts as a one-element array). Each object's values are read as text, then
typed. Everything is a built-in expression: parsing, validation and typing are
map-side and need no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.schemas import CASE_COLUMNS, CASE_TOPIC, SURVEY_TOPIC

# Keys every case object must carry (case-sensitive), in message order.
CASE_KEYS = [
    "case_no", "created_employee_key", "call_center_id", "status", "category", "sub_category",
    "communication_mode", "country_cd", "product_code", "last_modified_timestamp",
    "create_timestamp",
]

# Keys every survey object must carry (case-sensitive; answers are upper case).
SURVEY_KEYS = ["survey_id", "case_no", "survey_timestamp", "Q1", "Q2", "Q3", "Q4", "Q5"]

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
_TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# The next bare number of a JSON text, after everything else and whole strings before it.
_BARE_NUMBER = (r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
                r'(-?[0-9]++(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)')
_INTEGER_SHAPE = r"^[+-]?[0-9]+$"
# Place of an object in its message's array; parsed rows carry it on request.
OBJECT_NO = "object_no"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_computed(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with a column that is worked out once per row, however often it is used.

    Spark repeats the expression of a plain column in every later filter and column that
    uses it; it never does so for what a generator gives, here one row from each.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def to_long(text: Column | str) -> Column:
    """Whole decimal integer (surrounding spaces allowed) as bigint; else NULL."""
    t = F.trim(_c(text))
    return F.when(t.rlike(_INTEGER_SHAPE), t.try_cast("long"))


def to_timestamp_utc(text: Column | str) -> Column:
    """A 'yyyy-MM-dd HH:mm:ss' UTC time; NULL for any other text or an invalid date."""
    t = _c(text)
    return F.when(t.rlike(_TIMESTAMP_SHAPE), F.try_to_timestamp(t, F.lit(TIMESTAMP_FORMAT)))


def _string_struct(keys: list[str]) -> str:
    return "struct<" + ",".join(f"`{k}`: string" for k in keys) + ">"


def json_array(value: Column | str) -> Column:
    """The value's elements as JSON texts, bare numbers as text with their literal.

    A bare object becomes a one-element array, any other single JSON value an empty
    one. NULL when the value is not exactly one valid JSON value.
    """
    v = _c(value)
    alone = F.from_json(F.concat(F.lit('{"v":'), v, F.lit("}")), "struct<v: string>", _STRICT)["v"].isNotNull()
    single = F.size(F.from_json(F.concat(F.lit("["), v, F.lit("]")), "array<string>", _STRICT)) == 1
    quoted = F.regexp_replace(v, _BARE_NUMBER, '$1"$2"')
    elements = (F.when(v.rlike(r"^\s*\{"), F.from_json(F.concat(F.lit("["), quoted, F.lit("]")), "array<string>", _STRICT))
                .when(v.rlike(r"^\s*\["), F.from_json(quoted, "array<string>", _STRICT))
                .otherwise(F.array().cast("array<string>")))
    return F.when(v.rlike(r"^\s*null\s*$"), F.array().cast("array<string>")).when(alone & single, elements)


def _missing_keys(obj: Column, keys: list[str]) -> Column:
    present = F.json_object_keys(obj)
    absent = F.size(F.array_except(F.array(*[F.lit(k) for k in keys]), present))
    return F.coalesce(absent > 0, F.lit(True))


def case_object_rejected(obj: Column) -> Column:
    """A case object is rejected when a key is missing or its key fields don't type."""
    fields = F.from_json(obj, _string_struct(CASE_KEYS))
    return (_missing_keys(obj, CASE_KEYS)
            | to_long(fields["case_no"]).isNull()
            | to_timestamp_utc(fields["last_modified_timestamp"]).isNull())


def survey_object_rejected(obj: Column) -> Column:
    """A survey object is rejected when a key is missing, or survey_id or case_no is NULL."""
    fields = F.from_json(obj, _string_struct(SURVEY_KEYS))
    return (_missing_keys(obj, SURVEY_KEYS)
            | fields["survey_id"].isNull()
            | to_long(fields["case_no"]).isNull())


def _objects(messages: DataFrame, topic: str, carry: list[str]) -> DataFrame:
    return (messages.where((F.col("topic") == topic) & F.col("value").isNotNull())
            .select("topic", "partition_no", "offset_no", *[c for c in carry if c != OBJECT_NO],
                    F.posexplode(json_array("value")).alias(OBJECT_NO, "obj"))
            .where(F.col("obj").isNotNull()))


def parse_case_messages(messages: DataFrame, topic: str = CASE_TOPIC, carry: list[str] | None = None) -> DataFrame:
    """Typed case rows, one per accepted object, with the message coordinates
    (and any ``carry`` columns of the message, or ``OBJECT_NO``)."""
    carry = carry or []
    objs = with_computed(_objects(messages, topic, carry), "_fields", F.from_json("obj", _string_struct(CASE_KEYS)))
    f = F.col("_fields")
    typed = objs.select(
        "topic", "partition_no", "offset_no", *carry,
        to_long(f["case_no"]).alias("case_no"),
        to_timestamp_utc(f["create_timestamp"]).alias("create_timestamp"),
        to_timestamp_utc(f["last_modified_timestamp"]).alias("last_modified_timestamp"),
        to_long(f["created_employee_key"]).alias("created_employee_key"),
        f["call_center_id"].alias("call_center_id"),
        f["status"].alias("status"),
        f["category"].alias("category"),
        f["sub_category"].alias("sub_category"),
        f["communication_mode"].alias("communication_mode"),
        f["country_cd"].alias("country_cd"),
        to_long(f["product_code"]).alias("product_code"),
        _missing_keys(F.col("obj"), CASE_KEYS).alias("_missing"),
    )
    return (typed.where(~F.col("_missing") & F.col("case_no").isNotNull()
                        & F.col("last_modified_timestamp").isNotNull())
            .select("topic", "partition_no", "offset_no", *carry, *CASE_COLUMNS))


def parse_survey_messages(messages: DataFrame, topic: str = SURVEY_TOPIC,
                          carry: list[str] | None = None) -> DataFrame:
    """Survey rows with answers as text, one per accepted object."""
    carry = carry or []
    objs = with_computed(_objects(messages, topic, carry), "_fields", F.from_json("obj", _string_struct(SURVEY_KEYS)))
    f = F.col("_fields")
    typed = objs.select(
        "topic", "partition_no", "offset_no", *carry,
        f["survey_id"].alias("survey_id"),
        to_long(f["case_no"]).alias("case_no"),
        to_timestamp_utc(f["survey_timestamp"]).alias("survey_timestamp"),
        f["Q1"].alias("q1"), f["Q2"].alias("q2"), f["Q3"].alias("q3"),
        f["Q4"].alias("q4"), f["Q5"].alias("q5"),
        _missing_keys(F.col("obj"), SURVEY_KEYS).alias("_missing"),
    )
    return (typed.where(~F.col("_missing") & F.col("survey_id").isNotNull()
                        & F.col("case_no").isNotNull())
            .drop("_missing"))


def message_rejects(messages: DataFrame) -> DataFrame:
    """Messages that are not valid JSON or hold at least one rejected object.

    Per message, with no shuffle: the rejected objects are counted inside the
    array with a higher-order function.
    """
    arr = F.col("_objects")
    rejected_in = (F.when(F.col("topic") == CASE_TOPIC,
                          F.size(F.filter(arr, lambda o: o.isNotNull() & case_object_rejected(o))))
                   .when(F.col("topic") == SURVEY_TOPIC,
                         F.size(F.filter(arr, lambda o: o.isNotNull() & survey_object_rejected(o))))
                   .otherwise(F.lit(0)))
    known = messages.where(F.col("value").isNotNull() & F.col("topic").isin(CASE_TOPIC, SURVEY_TOPIC))
    scored = (with_computed(known, "_objects", json_array("value"))
              .select("topic", "partition_no", "offset_no", "value",
                      arr.isNull().alias("_invalid"),
                      F.when(arr.isNull(), F.lit(0)).otherwise(rejected_in)
                      .cast("long").alias("rejected_objects")))
    return (scored.where(F.col("_invalid") | (F.col("rejected_objects") > 0))
            .select("topic", "partition_no", "offset_no", "value", "rejected_objects"))
