"""Tests for message encoding and decoding, using synthetic or deliberately corrupted payloads."""

import json
import math
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from isotherm import schemas
from isotherm.audits.topic import schema_drift
from isotherm.functions import clock
from isotherm.operators.messages import decode, encode
from isotherm.schemas import READING_FIELDS, WIRE_FIELDS
from tests.building import (
    MIDNIGHT,
    MIDNIGHT_TEXT,
    TICK,
    create_df,
    message,
    create_messages_df,
    record,
)
from tests.comparing import assert_rows, collect_rows

VALID_RECORD = record("A", MIDNIGHT, 27.5)
VALID_RECORD_JSON = json.dumps({**VALID_RECORD, "timestamp": MIDNIGHT_TEXT})
ALL_NULL = dict.fromkeys(READING_FIELDS)


def with_raw_field(key: str, literal: str) -> str:
    """Return the valid payload with one field set to raw JSON text."""
    return json.dumps({**json.loads(VALID_RECORD_JSON), key: "?"}).replace(
        '"?"', literal
    )


# Case name -> (payload, decoded fields expected to differ from VALID_RECORD).
CASES = {
    "as sent": (VALID_RECORD_JSON, {}),
    "other order and spacing": (
        json.dumps(json.loads(VALID_RECORD_JSON), indent=1, sort_keys=True),
        {},
    ),
    "line break at the end": (VALID_RECORD_JSON + "\n", {}),
    "escaped key": (VALID_RECORD_JSON.replace('"name"', '"n\\u0061me"'), {}),
    "unknown key": (with_raw_field("unit", '{"of": ["C"]}'), {}),
    "unknown key named defect": (with_raw_field("defect", '"none"'), {}),
    "key in the wrong case": (
        VALID_RECORD_JSON.replace("name", "Name"),
        {"name": None},
    ),
    "repeated key": (
        with_raw_field("temperature", '1, "temperature": 2'),
        {"temperature": 2.0},
    ),
    "ill-typed repeat": (
        with_raw_field("latitude", '1, "latitude": "x"'),
        {"latitude": None},
    ),
    "brace in a name": (with_raw_field("name", '"a}b"'), {"name": "a}b"}),
    "empty name": (with_raw_field("name", '""'), {"name": ""}),
    "bad byte": (
        VALID_RECORD_JSON.encode().replace(b"Site A", b"a\xffb"),
        {"name": "a�b"},
    ),
    "numeric id": (with_raw_field("station_id", "17"), {"station_id": "17"}),
    "array as name": (with_raw_field("name", "[1,true]"), {"name": "[1,true]"}),
    "integer": (with_raw_field("temperature", "30"), {"temperature": 30.0}),
    "exponent": (with_raw_field("temperature", "2.75e1"), {}),
    "null number": (with_raw_field("temperature", "null"), {"temperature": None}),
    "word": (with_raw_field("temperature", '"hot"'), {"temperature": None}),
    "quoted number": (with_raw_field("temperature", '"27.5"'), {"temperature": None}),
    "boolean": (with_raw_field("temperature", "true"), {"temperature": None}),
    "object as number": (with_raw_field("latitude", '{"deg": 1}'), {"latitude": None}),
    "bare NaN": (with_raw_field("temperature", "NaN"), {"temperature": math.nan}),
    "quoted NaN": (with_raw_field("temperature", '"NaN"'), {"temperature": math.nan}),
    "bare infinity": (
        with_raw_field("temperature", "-Infinity"),
        {"temperature": -math.inf},
    ),
    "quoted infinity": (
        with_raw_field("temperature", '"Infinity"'),
        {"temperature": math.inf},
    ),
    "other spelling of infinity": (
        with_raw_field("temperature", '"+INF"'),
        {"temperature": None},
    ),
    "time in UTC": (with_raw_field("timestamp", '"2025-03-18T16:00:00Z"'), {}),
    "time without offset": (with_raw_field("timestamp", '"2025-03-18T16:00:00"'), {}),
    "time without seconds": (
        with_raw_field("timestamp", '"2025-03-19T00:00+08:00"'),
        {},
    ),
    "microseconds": (
        with_raw_field("timestamp", '"2025-03-18T16:00:00.000001Z"'),
        {"timestamp": MIDNIGHT + TICK},
    ),
    "time without separators": (with_raw_field("timestamp", '"20250318T160000Z"'), {}),
    "short time without separators": (
        with_raw_field("timestamp", '"20250319T0000+0800"'),
        {},
    ),
    "decimal comma": (
        with_raw_field("timestamp", '"2025-03-19T00:00:00,5+08:00"'),
        {"timestamp": MIDNIGHT + 500_000 * TICK},
    ),
    "epoch seconds": (with_raw_field("timestamp", "1742313600"), {}),
    "quoted epoch seconds": (
        with_raw_field("timestamp", '"1742313600"'),
        {"timestamp": None},
    ),
    "endless epoch seconds": (
        with_raw_field("timestamp", "9" * 18),
        {"timestamp": None},
    ),
    "date alone": (with_raw_field("timestamp", '"2025-03-19"'), {"timestamp": None}),
    "no such day": (
        with_raw_field("timestamp", '"2025-02-30T00:00:00Z"'),
        {"timestamp": None},
    ),
    "unreadable time": (with_raw_field("timestamp", '"now"'), {"timestamp": None}),
    "no value": (None, ALL_NULL),
    "no bytes": ("", ALL_NULL),
    "plain text": ("hello}", ALL_NULL),
    "JSON null": ("null", ALL_NULL),
    "empty object": ("{}", ALL_NULL),
    "cut off": (VALID_RECORD_JSON[:-1], ALL_NULL),
    "cut off after a nested object": (
        VALID_RECORD_JSON[:-1] + ', "extra": {}',
        ALL_NULL,
    ),
    "inside an array": (f"[{VALID_RECORD_JSON}]", ALL_NULL),
    "forged end marker": (
        VALID_RECORD_JSON + ',{"end_of_document":"x"}]} junk',
        ALL_NULL,
    ),
    "bare +INF": (with_raw_field("temperature", "+INF"), ALL_NULL),
    "bare +Infinity in an unknown key": (with_raw_field("unit", "+Infinity"), ALL_NULL),
    "two objects": (VALID_RECORD_JSON * 2, ALL_NULL),
    "text after the object": (VALID_RECORD_JSON + "x", ALL_NULL),
    "syntax error inside a value": (with_raw_field("timestamp", "[nul]"), ALL_NULL),
    "single quotes": (VALID_RECORD_JSON.replace('"', "'"), ALL_NULL),
}


@pytest.fixture(scope="module")
def decoded(spark):
    messages = [
        message(offset, value) for offset, (value, _) in enumerate(CASES.values())
    ]
    rows = sorted(
        collect_rows(decode(create_messages_df(spark, messages), "msg_offset"))
    )
    return dict(zip(CASES, (row[1:] for row in rows), strict=True))


@pytest.mark.parametrize("case", CASES)
def test_decoded_fields(decoded, case):
    expected = {**VALID_RECORD, **CASES[case][1]}
    assert repr(decoded[case]) == repr(tuple(expected[name] for name in READING_FIELDS))


def test_extreme_epoch_seconds_decode_and_subtract_without_overflow(spark):
    seconds = [5 * 10**12, -9 * 10**12]
    messages = [
        message(n, with_raw_field("timestamp", str(value)))
        for n, value in enumerate(seconds)
    ]
    far_future = F.timestamp_seconds(F.lit(5 * 10**12))
    actual_df = decode(create_messages_df(spark, messages)).select(
        F.unix_seconds("timestamp").alias("seconds"),
        clock.micros_between("timestamp", far_future),
    )
    assert_rows(actual_df, list(zip(seconds, [0, 2**63 - 1])))


def test_encode_writes_all_keys_in_wire_order_with_local_timestamp(spark):
    readings_df = create_df(
        spark, [{**VALID_RECORD, "name": None}], schemas.READING_SCHEMA
    )
    ((value,),) = collect_rows(encode(readings_df))
    payload = json.loads(value)
    assert tuple(payload) == WIRE_FIELDS
    assert payload == {
        **VALID_RECORD,
        "name": None,
        "timestamp": "2025-03-19T00:00:00.000000+08:00",
    }


TEXTS = st.none() | st.text()
NUMBERS = st.none() | st.floats()
INSTANTS = st.datetimes(
    datetime(1900, 1, 1), datetime(9000, 1, 1), timezones=st.just(UTC)
)
READINGS = st.tuples(TEXTS, TEXTS, NUMBERS, NUMBERS, NUMBERS, st.none() | INSTANTS)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(READINGS, min_size=20, max_size=40))
def test_encode_decode_round_trip(spark, rows):
    readings_df = create_df(
        spark, [dict(zip(READING_FIELDS, row)) for row in rows], schemas.READING_SCHEMA
    )
    assert_rows(decode(encode(readings_df)), rows, tolerance=0)


def test_schema_drift_distinguishes_json_types(spark):
    valid_json = json.dumps(
        {key: json.loads(VALID_RECORD_JSON)[key] for key in WIRE_FIELDS}
    )
    drifted_json = '{"name": 1, "name": "2", "a\\"b": NaN, "c": {"d": "e"}, "": [], "f": null, "g": false}'
    values = [valid_json, valid_json[:-1], drifted_json, "{}", "[1]", None]
    drift_df = schema_drift(
        create_messages_df(spark, [message(*entry) for entry in enumerate(values)])
    )
    number_fields = [
        (key, "number", 1, True) for key in ("latitude", "longitude", "temperature")
    ]
    string_fields = [(key, "string", 1, True) for key in ("station_id", "timestamp")]
    undeclared_types = {
        'a"b': "number",
        "c": "object",
        "": "array",
        "f": "null",
        "g": "boolean",
    }
    undeclared_fields = [
        (key, json_type, 1, False) for key, json_type in undeclared_types.items()
    ]
    expected = [
        *number_fields,
        *string_fields,
        ("name", "string", 2, True),
        *undeclared_fields,
    ]
    assert_rows(drift_df.drop("sent_day"), expected)
