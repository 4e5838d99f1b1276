"""Parse raw response bodies into typed snapshots.

Most bodies have no missing keys or nulls, so a single typed parse is enough. The rest fall back to
a slower parse, because a missing key invalidates a snapshot whereas a null value does not.
"""

import re
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from isotherm.functions.evaluation import evaluate_once
from isotherm.functions.jsontext import (
    parse_number,
    is_finite,
    is_object,
    parse_object,
    parse_typed,
)
from isotherm.schemas import SNAPSHOT_SCHEMA

_UNTYPED_SNAPSHOT_SCHEMA = re.sub("STRING|DOUBLE", "VARIANT", SNAPSHOT_SCHEMA)

# VARIANT normalizes numbers (100.0 becomes 100), so text fields are always parsed as STRING to
# match the typed parse.
_STATION_TEXTS = "id: STRING, name: STRING"
_READING_TEXTS = "station_id: STRING"
_ITEM_SCHEMA_TEMPLATE = "timestamp: STRING, readings: ARRAY<{}>"
_SNAPSHOT_SCHEMA_TEMPLATE = "metadata: STRUCT<stations: ARRAY<{}>>, items: ARRAY<{}>"


@cache
def read_snapshot(column: str) -> Column:
    """Parse a JSON column into a struct of `stations`, `items` and `absent`.

    The result is null unless the text is a single JSON object. Numeric fields that are not JSON
    numbers become null. `absent` is null when the fast path succeeds. Otherwise it flags whether
    the `first_item` is missing a key, and whether each station is missing its `id` or part of its
    `description`.
    """

    def try_fast_path(typed: Column) -> Column:
        stations = typed["metadata"]["stations"]
        items = typed["items"]
        is_complete = F.forall(stations, _is_station_complete) & F.forall(
            items, _is_item_complete
        )
        return F.when(
            is_complete & (F.size(items) > 0), _snapshot(stations, items, F.lit(None))
        )

    body = F.col(column)
    views = F.struct(
        _parse_untyped(body).alias("untyped"), _parse_text_fields(body).alias("texts")
    )
    slow_path = F.when(is_object(body), evaluate_once(views, _build_typed_snapshot))
    return F.coalesce(
        evaluate_once(parse_typed(body, SNAPSHOT_SCHEMA), try_fast_path), slow_path
    )


def _snapshot(stations: Column, items: Column, absent: Column) -> Column:
    return F.struct(
        stations.alias("stations"), items.alias("items"), absent.alias("absent")
    )


def _is_station_complete(station: Column) -> Column:
    location = station["location"]
    has_id_and_name = station["id"].isNotNull() & station["name"].isNotNull()
    return has_id_and_name & is_finite(location["latitude"] + location["longitude"])


def _is_item_complete(item: Column) -> Column:
    return item["timestamp"].isNotNull() & F.forall(
        item["readings"],
        lambda reading: reading["station_id"].isNotNull() & is_finite(reading["value"]),
    )


def _parse_untyped(body: Column) -> Column:
    """Parse the snapshot with VARIANT leaf fields.

    Parsing with a nested schema discards an array at its first non-object element, so a body that
    appears to be missing an array is reparsed without assuming any nested structure.
    """
    schemaless = parse_object(body, "metadata: VARIANT, items: VARIANT")
    fallback = schemaless.try_cast(f"STRUCT<{_UNTYPED_SNAPSHOT_SCHEMA}>")
    return _parsed_or_fallback(parse_object(body, _UNTYPED_SNAPSHOT_SCHEMA), fallback)


def _parse_text_fields(body: Column) -> Column:
    """Parse the text fields, element by element if a type mismatch invalidates an array."""

    def parse_elements(elements: Column, schema: str) -> Column:
        return F.transform(elements, lambda element: parse_object(element, schema))

    def parse_readings(item: Column) -> Column:
        return item.withField(
            "readings", parse_elements(item["readings"], _READING_TEXTS)
        )

    def parse_nested_arrays(outer: Column) -> Column:
        stations = parse_elements(outer["metadata"]["stations"], _STATION_TEXTS)
        items = F.transform(
            parse_elements(outer["items"], _ITEM_SCHEMA_TEMPLATE.format("STRING")),
            parse_readings,
        )
        return outer.withField("metadata.stations", stations).withField("items", items)

    item_schema = _ITEM_SCHEMA_TEMPLATE.format(f"STRUCT<{_READING_TEXTS}>")
    parsed = parse_object(
        body,
        _SNAPSHOT_SCHEMA_TEMPLATE.format(
            f"STRUCT<{_STATION_TEXTS}>", f"STRUCT<{item_schema}>"
        ),
    )
    outer = parse_object(body, _SNAPSHOT_SCHEMA_TEMPLATE.format("STRING", "STRING"))
    return _parsed_or_fallback(parsed, evaluate_once(outer, parse_nested_arrays))


def _parsed_or_fallback(parsed: Column, fallback: Column) -> Column:
    def choose_result(snapshot: Column) -> Column:
        has_all_arrays = snapshot["metadata"]["stations"].isNotNull() & F.forall(
            snapshot["items"], lambda item: item["readings"].isNotNull()
        )
        return F.when(has_all_arrays, snapshot).otherwise(
            F.coalesce(fallback, snapshot)
        )

    return evaluate_once(parsed, choose_result)


def _build_typed_snapshot(views: Column) -> Column:
    untyped, texts = views["untyped"], views["texts"]
    stations = untyped["metadata"]["stations"]
    items = untyped["items"]
    absent = F.struct(
        _item_lacks_key(F.get(items, 0)).alias("first_item"),
        F.transform(stations, lambda station: station["id"].isNull()).alias("id"),
        F.transform(stations, _station_lacks_identity).alias("description"),
    )
    typed_stations = F.zip_with(stations, texts["metadata"]["stations"], _typed_station)
    return _snapshot(
        typed_stations, F.zip_with(items, texts["items"], _typed_item), absent
    )


def _item_lacks_key(item: Column) -> Column:
    readings = item["readings"]
    has_incomplete_reading = F.exists(
        readings,
        lambda reading: reading["station_id"].isNull() | reading["value"].isNull(),
    )
    return item["timestamp"].isNull() | readings.isNull() | has_incomplete_reading


def _station_lacks_identity(station: Column) -> Column:
    location = station["location"]
    return (
        station["name"].isNull()
        | location["latitude"].isNull()
        | location["longitude"].isNull()
    )


def _text_leaf(untyped: Column, texts: Column, key: str) -> Column:
    return F.when(untyped[key].isNotNull(), texts[key]).alias(key)


def _typed_station(station: Column, texts: Column) -> Column:
    coordinates = (
        parse_number(station["location"][axis]).alias(axis)
        for axis in ("latitude", "longitude")
    )
    text_fields = (_text_leaf(station, texts, key) for key in ("id", "name"))
    return F.struct(*text_fields, F.struct(*coordinates).alias("location"))


def _typed_reading(reading: Column, texts: Column) -> Column:
    value = parse_number(reading["value"]).alias("value")
    return F.struct(_text_leaf(reading, texts, "station_id"), value)


def _typed_item(item: Column, texts: Column) -> Column:
    readings = F.zip_with(item["readings"], texts["readings"], _typed_reading)
    return F.struct(_text_leaf(item, texts, "timestamp"), readings.alias("readings"))
