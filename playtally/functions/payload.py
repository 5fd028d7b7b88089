"""Typed reads of the JSON event payload.

The payload is parsed once with ``from_json`` against a declared schema.  Spark
keeps per-field partial results, so a key of the wrong JSON type is NULL while
its siblings still parse; string fields keep JSON numbers and booleans as
text.  Catalyst prunes the schema down to the fields a job actually uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("platform", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField(
            "get_request", T.StructType([T.StructField("utm_campaign", T.StringType())])
        ),
        T.StructField("ab_tests", T.StructType([T.StructField("no_jokers", T.StringType())])),
        T.StructField("amount", T.StringType()),
        T.StructField("step", T.StringType()),
        T.StructField("result", T.StringType()),
        T.StructField("round_results", T.ArrayType(T.BooleanType())),
        T.StructField("heroines", T.ArrayType(T.StringType())),
        T.StructField("final_level", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("order_id", T.StringType()),
    ]
)

# Amounts are money with four decimals; wider or non-numeric values are unreadable.
AMOUNT_TYPE = T.DecimalType(9, 4)
REVENUE_TYPE = T.DecimalType(19, 4)

# Tutorial steps look like 'tut_003_team_select'; the step number is the last
# '_digits_' group, leading zeros dropped.
STEP_PATTERN = r".*_0*([0-9]+)_.*"


def parsed_payload(col: str = "parameters") -> Column:
    return F.from_json(F.col(col), PAYLOAD_SCHEMA)


def payload_is_object(col: str = "parameters") -> Column:
    """True when the text is a JSON object; NULL, empty, 'null' and truncated text are not."""
    # The JSON reader stops after the object. Only a text that is one value and nothing else
    # still reads well both as an array's element and as an object's member.
    element = F.json_array_length(F.concat(F.lit("["), col, F.lit("]"))).isNotNull()
    member = F.json_object_keys(F.concat(F.lit('{"":'), col, F.lit("}"))).isNotNull()
    return F.coalesce(F.json_object_keys(F.col(col)).isNotNull() & element & member, F.lit(False))


def amount_value(text: Column) -> Column:
    """Payload amount as decimal(9,4), truncated toward zero, NULL when unreadable."""
    # Decimals past the fourth are cut from the text: casting would round them first.
    cut = F.regexp_replace(text, r"^(\s*[+-]?[0-9]*\.[0-9]{4})[0-9]+\s*$", "$1")
    wide = cut.try_cast(T.DecimalType(38, 10))
    truncated = F.when(wide >= 0, F.floor(wide, F.lit(4))).otherwise(F.ceil(wide, F.lit(4)))
    return truncated.try_cast(AMOUNT_TYPE)


def whole_number(text: Column) -> Column:
    """An int from JSON text ('7' or 7); NULL for anything else ('max')."""
    return text.try_cast(T.IntegerType())


def step_number(step_text: Column) -> Column:
    """Tutorial step number from its name; NULL without a '_digits_' group."""
    return F.regexp_extract(step_text, STEP_PATTERN, 1).try_cast(T.IntegerType())


TYPED_COLUMNS = [
    "platform",
    "country",
    "utm_campaign",
    "no_jokers",
    "amount",
    "step",
    "result",
    "round_results",
    "heroines",
    "final_level",
    "heroine",
    "order_id",
]


def row_hash() -> Column:
    """64-bit hash of the row beyond its time, id and player; orders ties."""
    return F.xxhash64("received_time", "event_name", "app_version", "parameters")


def with_payload(raw: DataFrame) -> DataFrame:
    """Raw event rows plus typed payload columns and ``row_hash``.

    Keeps the seven raw columns and adds ``TYPED_COLUMNS``; unused fields are
    removed by the optimizer, so narrow jobs parse only what they read.
    """
    p = parsed_payload()
    return raw.select(
        *raw.columns,
        row_hash().alias("row_hash"),
        p["platform"].alias("platform"),
        p["country"].alias("country"),
        p["get_request"]["utm_campaign"].alias("utm_campaign"),
        p["ab_tests"]["no_jokers"].alias("no_jokers"),
        amount_value(p["amount"]).alias("amount"),
        p["step"].alias("step"),
        p["result"].alias("result"),
        p["round_results"].alias("round_results"),
        p["heroines"].alias("heroines"),
        whole_number(p["final_level"]).alias("final_level"),
        p["id"].alias("heroine"),
        p["order_id"].alias("order_id"),
    )


def paid_amount() -> Column:
    """Amount of a 'payment_completed' row, NULL for other rows."""
    return F.when(F.col("event_name") == "payment_completed", F.col("amount"))


def revenue_sum(amount: Column) -> Column:
    """Sum of readable amounts as decimal(19,4), 0 when nothing is summed."""
    return F.coalesce(F.sum(amount), F.lit(0).cast(REVENUE_TYPE)).cast(REVENUE_TYPE)
