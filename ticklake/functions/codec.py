"""Decoding and encoding of the tick wire format (one JSON object per record).

Decoding reads a fixed set of fields -- ``event_id``, ``ticker``, ``price`` and
``event_time`` -- from each payload and checks each field's JSON type, so a record is
accepted only when every field converts cleanly:

* the payload must be a JSON object; field names match exactly, in any order, and unknown
  fields are ignored; a missing field or JSON ``null`` gives NULL;
* ``event_id`` and ``ticker`` must be JSON strings, kept exactly as sent;
* ``price`` must be a JSON number, or a string holding a decimal number, read as double;
* ``event_time`` must be a string ``yyyy-MM-ddTHH:mm:ss`` with an optional 1-6 digit
  fraction and no zone; it is read as UTC and keeps its microseconds.

Payloads are read with ``from_json`` against a fixed schema whose four fields are VARIANT
values, so unknown fields are skipped without being materialised and each field keeps its
JSON type; ``schema_of_variant`` then tells a JSON string ``"12"`` from the number ``12``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, VariantType

from ticklake.functions.time import iso_millis_text

# The wire fields in the order a rejected record's reason is decided.
WIRE_FIELDS = ("event_id", "ticker", "price", "event_time")

# Reasons given to rejected records.
NOT_OBJECT = "not_object"
REASONS = {name: f"bad_{name}" for name in WIRE_FIELDS}

_OBJECT_START = r"^[ \t\n\r]*\{"
_NUMBER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
_DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
_EVENT_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?\z"


# Fixed read schema of a payload: the four wire fields, each kept as a VARIANT so its
# JSON type can be checked, plus the column Spark fills when the text is not valid JSON.
_CORRUPT = "_corrupt_payload"
_READ_SCHEMA = StructType([*(StructField(name, VariantType()) for name in WIRE_FIELDS), StructField(_CORRUPT, StringType())])
_READ_OPTIONS = {
    "mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
}


def is_json_object(text: Column) -> Column:
    """True for text that is exactly one JSON object.

    JSON readers ignore what follows a value, so the text is counted as the elements of an array.
    """
    one = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce(text.rlike(_OBJECT_START) & one, F.lit(False))


def decode_payload(df: DataFrame, payload: str = "payload", prefix: str = "") -> DataFrame:
    """Add the decoded wire fields and ``reject_reason`` to ``df``.

    Adds ``event_id``, ``ticker``, ``price``, ``event_time`` (NULL for rejected records)
    and ``reject_reason`` (NULL exactly for accepted records). ``prefix`` is put in front
    of the added column names.
    """
    text = F.col(payload)
    j = F.from_json(text, _READ_SCHEMA, _READ_OPTIONS)
    step1 = df.select(
        "*",
        (is_json_object(text) & j.isNotNull() & j[_CORRUPT].isNull()).alias("_tick_obj"),
        *[j[name].alias(f"_tick_f_{name}") for name in WIRE_FIELDS],
    )
    step2 = step1.select(
        *df.columns,
        "_tick_obj",
        *[F.col(f"_tick_f_{name}") for name in WIRE_FIELDS],
        *[F.schema_of_variant(F.col(f"_tick_f_{name}")).alias(f"_tick_k_{name}") for name in WIRE_FIELDS],
    )

    def kind(name: str) -> Column:
        return F.col(f"_tick_k_{name}")

    def absent(name: str) -> Column:
        return kind(name).isNull() | (kind(name) == "VOID")

    def as_string(name: str) -> Column:
        return F.variant_get(F.col(f"_tick_f_{name}"), "$", "string")

    price_text = F.when(kind("price") == "STRING", as_string("price"))
    time_text = F.when(kind("event_time") == "STRING", as_string("event_time"))
    step3 = step2.select(
        *df.columns,
        "_tick_obj",
        *[F.col(f"_tick_k_{name}") for name in WIRE_FIELDS],
        F.when(kind("event_id") == "STRING", as_string("event_id")).alias("_tick_event_id"),
        F.when(kind("ticker") == "STRING", as_string("ticker")).alias("_tick_ticker"),
        F.when(kind("price").rlike(_NUMBER_TYPE), F.variant_get(F.col("_tick_f_price"), "$", "double"))
        .when(price_text.rlike(_DECIMAL_TEXT), price_text.try_cast("double"))
        .alias("_tick_price"),
        F.when(time_text.rlike(_EVENT_TIME_TEXT), F.concat(time_text, F.lit("Z")).try_cast("timestamp"))
        .alias("_tick_event_time"),
    )
    id_ok = absent("event_id") | F.col("_tick_event_id").isNotNull()
    ticker_ok = absent("ticker") | F.col("_tick_ticker").isNotNull()
    price_ok = absent("price") | F.col("_tick_price").isNotNull()
    time_ok = absent("event_time") | F.col("_tick_event_time").isNotNull()
    reason = (
        F.when(~F.col("_tick_obj"), F.lit(NOT_OBJECT))
        .when(~id_ok, F.lit(REASONS["event_id"]))
        .when(~ticker_ok, F.lit(REASONS["ticker"]))
        .when(~price_ok, F.lit(REASONS["price"]))
        .when(~time_ok, F.lit(REASONS["event_time"]))
    )
    step4 = step3.select(
        *df.columns,
        *[F.col(f"_tick_{name}") for name in WIRE_FIELDS],
        reason.alias("_tick_reason"),
    )
    ok = F.col("_tick_reason").isNull()
    outcome = F.struct(
        *[F.when(ok, F.col(f"_tick_{name}")).alias(f"{prefix}{name}") for name in WIRE_FIELDS],
        F.col("_tick_reason").alias(f"{prefix}reject_reason"),
    )
    # The outcome leaves through a one-element ``inline``: a filter on it (say, accepted
    # records only) then stays above the decoding instead of being pushed below it with a
    # copy of the whole decoding expression, which would decode every record twice.
    return step4.select(*df.columns, F.inline(F.array(outcome)))


def encode_payload(
    event_id: Column, event_time_ms: Column, ticker: Column, price: Column
) -> Column:
    """Wire JSON of a tick with keys event_id, event_time, ticker, price in that order.

    ``event_time`` is rendered from epoch milliseconds as ISO text with six fraction digits
    (left out when zero) and no zone; NULL values are written as JSON ``null``.
    """
    return F.to_json(
        F.struct(
            event_id.alias("event_id"),
            iso_millis_text(event_time_ms).alias("event_time"),
            ticker.alias("ticker"),
            price.alias("price"),
        ),
        {"ignoreNullFields": "false"},
    )


def _json_value(c: Column) -> Column:
    """A single value as JSON text (quoted and escaped for strings, ``null`` for NULL)."""
    wrapped = F.to_json(F.array(c))
    return F.substring(wrapped, F.lit(2), F.length(wrapped) - 2)


def wire_payload(
    event_id: Column, event_time_text: Column, ticker: Column, price: Column
) -> Column:
    """Wire JSON in the producer's layout: ``{"event_id": ..., "event_time": ..., ...}``.

    Keys are separated by ``", "`` and values by ``": "`` as the producer writes them;
    ``event_time_text`` is already ISO text.
    """
    def item(name: str, value: Column) -> Column:
        return F.concat(F.lit(f'"{name}": '), F.coalesce(_json_value(value), F.lit("null")))

    return F.concat(
        F.lit("{"),
        F.concat_ws(
            ", ",
            item("event_id", event_id),
            item("event_time", event_time_text),
            item("ticker", ticker),
            item("price", price),
        ),
        F.lit("}"),
    )
