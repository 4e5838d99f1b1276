"""Serialize records to message bytes and back. Both directions support batch and streaming."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions import clock, jsontext
from isotherm.functions.evaluation import evaluate_once
from isotherm.schemas import READING_FIELDS, WIRE_FIELDS

NUMBER_FIELDS = ("latitude", "longitude", "temperature")

_TYPED_MESSAGE_SCHEMA = (
    "station_id: STRING, name: STRING, latitude: DOUBLE, longitude: DOUBLE, "
    "temperature: DOUBLE, timestamp: STRING"
)
_UNTYPED_MESSAGE_SCHEMA = (
    "station_id: STRING, name: STRING, latitude: VARIANT, longitude: VARIANT, "
    "temperature: VARIANT, timestamp: VARIANT"
)
_WIRE_FORMAT_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": clock.LOCAL_OFFSET_TEXT,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def encode(records: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Return `keep_cols` and `value`, each record as a UTF-8 JSON object with explicit nulls.

    String timestamps are written unchanged; typed timestamps are formatted in local time.
    """
    return records.select(*keep_cols, encoded(F.struct(*WIRE_FIELDS)).alias("value"))


def encoded(record: Column) -> Column:
    """Serialize a struct of the `WIRE_FIELDS` to JSON bytes."""
    return F.to_json(record, _WIRE_FORMAT_OPTIONS).cast("binary")


def decode(messages: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Return `keep_cols` and the six typed fields parsed from `value`. No message is dropped.

    A missing or mistyped field becomes null without affecting the others. Anything but one complete
    JSON object gives six nulls; keep `is_object` to distinguish that from an empty object. Only
    messages that fail the fast-path checks are parsed a second time.
    """
    parsed = messages.withColumn(
        "quick", jsontext.parse_flat(message_text(), _TYPED_MESSAGE_SCHEMA)
    )
    # Unpack with a generator so that downstream filters do not re-parse the message per field.
    unpacked = parsed.withColumn("fields", _decode_message()).select(
        "*", F.inline(F.array("fields"))
    )
    return unpacked.select(*keep_cols, *READING_FIELDS)


def message_text() -> Column:
    """Return `value` as a UTF-8 string."""
    return F.col("value").cast("string")


def null_fields() -> Column:
    """Return the comma-separated names of a decoded message's null fields."""
    return F.concat_ws(",", *(F.when(F.isnull(name), name) for name in READING_FIELDS))


@cache
def _decode_message() -> Column:
    text, typed = message_text(), F.col("quick")
    numbers = [typed[name] for name in NUMBER_FIELDS]
    timestamp = typed["timestamp"]
    use_fast_path = (
        jsontext.is_valid_flat_parse(text, typed)
        & jsontext.is_finite(sum(numbers))
        & jsontext.is_iso_timestamp_with_offset(timestamp)
    )
    untyped = F.when(
        jsontext.is_object(text), jsontext.parse_object(text, _UNTYPED_MESSAGE_SCHEMA)
    )
    return F.when(
        use_fast_path,
        _build_message_struct(typed, numbers, timestamp.try_cast("timestamp_ltz")),
    ).otherwise(evaluate_once(untyped, _decode_untyped_fields))


def _decode_untyped_fields(message: Column) -> Column:
    numbers = [
        jsontext.parse_number(message[name], jsontext.NON_FINITE_LITERALS)
        for name in NUMBER_FIELDS
    ]
    return _build_message_struct(
        message, numbers, jsontext.parse_timestamp(message["timestamp"])
    )


def _build_message_struct(
    message: Column, numbers: list[Column], timestamp: Column
) -> Column:
    values = (message["station_id"], message["name"], *numbers, timestamp)
    fields = (value.alias(name) for name, value in zip(READING_FIELDS, values))
    return F.struct(message.isNotNull().alias("is_object"), *fields)
