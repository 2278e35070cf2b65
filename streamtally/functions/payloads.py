"""Validation and typing of JSON payloads: ad events and device readings.

Each payload is parsed once into a Spark VARIANT; field types are then read from
the variant, so a field that holds ``true`` or an object is told apart from one
that holds text, and no payload is parsed twice. Everything stays in JVM
expressions, inside whole-stage code generation where Spark supports it.

A payload is "one JSON object" when, ignoring surrounding JSON white space, it is
exactly one object: empty text, ``null``, arrays, bare values, truncated text and
text followed by more text are not. The text is wrapped in ``[...]`` before it is
parsed, with a marker after it: the array has exactly the object and the marker
only if nothing follows the object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.functions.text import utf8_text

# The seven fields every ad event must carry, in their usual order.
AD_FIELDS = (
    "user_id",
    "page_id",
    "ad_id",
    "ad_type",
    "event_type",
    "event_time",
    "ip_address",
)

# Reasons an ad message is quarantined, checked in this order.
REASON_NOT_OBJECT = "not_object"
REASON_MISSING_FIELD = "missing_field"
REASON_BAD_EVENT_TIME = "bad_event_time"

_JSON_SPACE = "[ \\t\\n\\r]*"
_NUMBER_TYPES = "^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_MARKER = "end of the payload"


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add ``columns``, each evaluated exactly once per row.

    The expressions are computed inside a generator (``inline`` of a one-element
    array). The optimizer may copy a projected expression into every filter or
    projection that uses it; it does not copy a generator's output, so costly
    expressions (JSON parsing, sub-document extraction) are never repeated.
    """
    packed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(packed)))


def with_json_object(df: DataFrame, text: Column, out_col: str = "_obj") -> DataFrame:
    """Add ``out_col``: the variant of ``text`` when it is exactly one JSON object, else null.

    The text is parsed once; the shape test makes the first element of the
    wrapped text start with '{', so a parsed text whose array has one element
    before the marker is exactly one object. A repeated key keeps its last value.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    staged = with_columns_once(
        df,
        {
            "_wrapped": F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_MARKER}"]'))),
            "_shaped": text.rlike("^" + _JSON_SPACE + "\\{")
            & text.rlike("\\}" + _JSON_SPACE + "$"),
        },
    )
    first = F.variant_get("_wrapped", "$[0]", "variant")
    marked = F.coalesce(F.try_variant_get("_wrapped", "$[1]", "string") == _MARKER, F.lit(False))
    single = F.col("_shaped") & first.isNotNull() & marked
    return with_columns_once(staged, {out_col: F.when(single, first)}).drop("_wrapped", "_shaped")


def field_type(obj: Column, name: str) -> Column:
    """Spark type name of field ``name`` of a variant object (``VOID`` for JSON null)."""
    return F.schema_of_variant(F.variant_get(obj, f"$.{name}", "variant"))


def scalar_text(obj: Column, name: str, text: Column) -> Column:
    """Field ``name`` as text when it is a JSON string or number, else null.

    A number gives its JSON text (``1.50`` gives ``"1.50"``). The parsed object only
    has the value of a fraction, so its digits are looked up in ``text``.
    """
    kind = field_type(obj, name)
    value = F.try_variant_get(obj, f"$.{name}", "string")
    written = F.filter(
        F.regexp_extract_all(text, F.lit(f'"{name}"{_JSON_SPACE}:{_JSON_SPACE}(-?[0-9][0-9.eE+-]*)'), F.lit(1)),
        lambda n: n.try_cast("double") == value.try_cast("double"),
    )
    return F.when((kind == "STRING") | kind.isin(*_INTEGER_TYPES), value).when(
        kind.rlike(_NUMBER_TYPES), F.coalesce(F.get(F.reverse(written), F.lit(0)), value)
    )


def integer_field(obj: Column, name: str) -> Column:
    """Field ``name`` as a bigint when it is a JSON integer; quoted, fractional,
    absent or null values give null."""
    kind = field_type(obj, name)
    return F.when(kind.isin(*_INTEGER_TYPES), F.try_variant_get(obj, f"$.{name}", "bigint"))


def parse_ad_messages(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Validate and type every ad message.

    Adds ``reason`` (null for a valid message, else ``not_object``,
    ``missing_field`` or ``bad_event_time``) and the seven event fields, text kept
    exactly as given, with ``event_time`` as a bigint. A valid message has all
    seven fields as non-null JSON strings or numbers and an ``event_time`` that is
    an optional minus sign followed by digits.
    """
    parsed = with_json_object(messages, utf8_text(value_col))
    parsed = with_columns_once(
        parsed, {f"_f_{name}": scalar_text(F.col("_obj"), name, utf8_text(value_col)) for name in AD_FIELDS}
    )
    any_missing = None
    for name in AD_FIELDS:
        missing = F.col(f"_f_{name}").isNull()
        any_missing = missing if any_missing is None else (any_missing | missing)
    raw_time = F.col("_f_event_time")
    event_time = F.when(raw_time.rlike("^-?[0-9]+\\z"), raw_time.try_cast("bigint"))
    reason = (
        F.when(F.col("_obj").isNull(), F.lit(REASON_NOT_OBJECT))
        .when(any_missing, F.lit(REASON_MISSING_FIELD))
        .when(event_time.isNull(), F.lit(REASON_BAD_EVENT_TIME))
    )
    out = parsed.select(
        *[c for c in messages.columns],
        reason.alias("reason"),
        *[F.col(f"_f_{name}").alias(name) for name in AD_FIELDS if name != "event_time"],
        event_time.alias("event_time"),
    )
    return out


# Layout of a device reading's ``createdAt``: date, a space or 'T', time, and an
# optional fraction of a second.
CREATED_AT_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?$"


def utc_timestamp_text(text: Column) -> Column:
    """Read ``yyyy-MM-dd HH:mm:ss[.fff]`` (space or 'T') as a UTC timestamp.

    Other layouts and impossible dates give null; the session time zone plays no
    part because the text is read with an explicit ``Z``.
    """
    return F.when(
        text.rlike(CREATED_AT_PATTERN),
        F.concat(text, F.lit("Z")).try_cast("timestamp"),
    )


def parse_device_lines(lines: DataFrame, body_col: str = "body") -> DataFrame:
    """Type every landed device line.

    Adds ``usable`` (the body is one JSON object), ``eventTime`` (``createdAt``
    read as UTC when it is a string in the expected layout), and ``deviceId`` and
    ``signal`` (JSON integers, else null).
    """
    staged = with_json_object(lines, F.col(body_col))
    obj = F.col("_obj")
    created = F.when(
        field_type(obj, "createdAt") == "STRING", F.try_variant_get(obj, "$.createdAt", "string")
    )
    typed = with_columns_once(
        staged,
        {
            "usable": obj.isNotNull(),
            "eventTime": utc_timestamp_text(created),
            "deviceId": integer_field(obj, "deviceId"),
            "signal": integer_field(obj, "signal"),
        },
    )
    return typed.select(*lines.columns, "usable", "eventTime", "deviceId", "signal")
