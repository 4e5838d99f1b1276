"""Parse, validate and flatten polled responses into records.

Each snapshot includes its own station catalogue, so validation and lookups run within the poll's
row. Nothing here shuffles, so a hot feed or station cannot cause skew, and streaming is supported.
"""

from functools import cache
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions.evaluation import with_pushdown_barrier
from isotherm.functions.jsontext import parse_iso_timestamp
from isotherm.functions.search import NOT_FOUND, forward_fill, find_first_indices
from isotherm.operators.bodies import read_snapshot

POLL_FIELDS = ("poll_id", "feed_id", "polled_at")
HTTP_OK = 200


def filter_successful_polls(responses: DataFrame) -> DataFrame:
    """Keep polls with status 200. The filter is pushed down, so other bodies are not parsed."""
    return responses.filter(F.col("status_code") == HTTP_OK)


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace `body` with `readable` (true for one JSON object) and the `read_snapshot` fields."""
    snapshot = F.when(F.col("status_code") == HTTP_OK, read_snapshot("body"))
    return (
        with_pushdown_barrier(responses, "snapshot", snapshot)
        .select("*", F.col("snapshot").isNotNull().alias("readable"), "snapshot.*")
        .drop("body", "snapshot")
    )


def first_item(snapshots: DataFrame) -> DataFrame:
    """Add the `timestamp` string and the `readings` of the first item (the current minute)."""
    item = F.get("items", 0)
    return snapshots.withColumns(
        {"timestamp": item["timestamp"], "readings": item["readings"]}
    )


def classify_polls(responses: DataFrame) -> DataFrame:
    """Parse every poll and add its `verdict`; a single defect rejects the whole snapshot.

    The verdict is the first that applies of 'network' (no status), 'http' (not 200), 'unreadable'
    (not one JSON object), 'broken' (a required key is missing) and 'accepted'. A null leaf value
    counts as present. A station requires an id if any reading's lookup scans it, and a name and
    coordinates if it is matched. `matches` holds each reading's station index or `NOT_FOUND`.
    """
    polls = with_pushdown_barrier(
        first_item(parse_responses(responses)), "matches", _match_station_indices()
    )
    verdict = (
        F.when(F.col("status_code").isNull(), "network")
        .when(F.col("status_code") != HTTP_OK, "http")
        .when(~F.col("readable"), "unreadable")
        .when(F.col("absent").isNotNull() & _lacks_required_key(), "broken")
        .otherwise("accepted")
    )
    return polls.withColumn("verdict", verdict).drop("absent")


def accepted(responses: DataFrame) -> DataFrame:
    """Return the polls that `classify_polls` accepts."""
    return classify_polls(filter_successful_polls(responses)).filter(
        F.col("verdict") == "accepted"
    )


def is_first_reading_matched() -> Column:
    """Check whether a classified poll's first reading matches a station; null without readings."""
    return F.get("matches", 0) != NOT_FOUND


def with_parsed_timestamps(polls: DataFrame) -> DataFrame:
    """Parse the `timestamp` string the same way a consumer would."""
    return polls.withColumn("timestamp", parse_iso_timestamp(F.col("timestamp")))


def extract_records(
    polls: DataFrame, on_missing: Literal["null", "carry"] = "null"
) -> DataFrame:
    """Return one row per reading in the first item of accepted polls, keeping duplicates.

    Name and coordinates come from the first station with the reading's id in the same snapshot.
    If there is none, 'null' leaves them null. 'carry', the mode used for the topic, forward-fills
    them from the last matched reading and drops any poll whose first reading is unmatched.
    """
    if on_missing == "null":
        exploded = _explode_readings(polls, F.col("matches"))
    elif on_missing == "carry":
        exploded = _explode_readings(
            polls.filter(is_first_reading_matched()), _forward_fill_matches()
        )
    else:
        raise ValueError(f"on_missing must be 'null' or 'carry', not {on_missing!r}")
    fields = _record_fields(F.col("reading"), F.col("station"))
    return exploded.select(*POLL_FIELDS, "pos", *fields, "timestamp", "matched")


def published_records(responses: DataFrame) -> DataFrame:
    """Return the records that the producer sends for these responses; `timestamp` is unparsed."""
    return extract_records(accepted(responses), on_missing="carry")


def records_to_publish() -> Column:
    """Return a classified poll's `published_records` as an array, or null if there are none."""

    def build_record(reading: Column, station: Column) -> Column:
        return F.struct(*_record_fields(reading, station), "timestamp")

    should_publish = (F.col("verdict") == "accepted") & is_first_reading_matched()
    return F.when(
        should_publish,
        F.zip_with("readings", _stations_at(_forward_fill_matches()), build_record),
    )


def published_readings(responses: DataFrame) -> DataFrame:
    """Return `published_records` as a consumer would decode them, without encoding them first."""
    return extract_records(
        with_parsed_timestamps(accepted(responses)), on_missing="carry"
    )


def find_unmatched_readings(polls: DataFrame) -> DataFrame:
    """Return each unmatched reading with its forward-filled station, or flag its poll as lost."""
    affected = polls.filter(F.array_contains("matches", NOT_FOUND))
    fill_station = F.when(F.col("published"), F.col("station"))
    return (
        _explode_readings(
            affected.withColumn("published", is_first_reading_matched()),
            _forward_fill_matches(),
        )
        .filter(~F.col("matched"))
        .select(
            "poll_id",
            "pos",
            "reading.station_id",
            F.when(F.col("published"), "borrowed")
            .otherwise("poll_lost")
            .alias("outcome"),
            fill_station["id"].alias("donor_id"),
            *_identity_fields(fill_station),
        )
    )


def extract_all_readings(polls: DataFrame) -> DataFrame:
    """Return one row per reading across all items, with parsed timestamps.

    Stations are matched as in `extract_records` with 'null'. `pos` continues across items.
    """

    def repeat_timestamp(item: Column) -> Column:
        return F.array_repeat(
            parse_iso_timestamp(item["timestamp"]), F.size(item["readings"])
        )

    items = F.filter("items", lambda item: item["readings"].isNotNull())
    flattened = polls.withColumns(
        {
            "readings": F.flatten(items["readings"]),
            "stamps": F.flatten(F.transform(items, repeat_timestamp)),
        }
    )
    entries = F.arrays_zip(
        F.col("readings").alias("reading"),
        _stations_at(_match_station_indices()).alias("station"),
        F.col("stamps").alias("timestamp"),
    )
    fields = _record_fields(F.col("reading"), F.col("station"))
    return (
        flattened.select(*POLL_FIELDS, F.posexplode(entries).alias("pos", "entry"))
        .select(*POLL_FIELDS, "pos", "entry.*")
        .select(*POLL_FIELDS, "pos", *fields, "timestamp")
    )


def extract_catalogues(responses: DataFrame) -> DataFrame:
    """Return the successful polls that have a `stations` array, regardless of their items."""
    catalogues = parse_responses(filter_successful_polls(responses)).filter(
        F.col("stations").isNotNull()
    )
    return catalogues.drop("readable", "items", "absent")


def explode_catalogue_entries(
    polls: DataFrame, *keep_cols: str, first_only: bool = False
) -> DataFrame:
    """Explode `stations` into one row per entry, with its zero-based position and `keep_cols`.

    Malformed entries are kept. `first_only` deduplicates by id within a poll, keeping the first.
    """
    stations = F.col("stations")
    if first_only:
        first_indices = find_first_indices(stations["id"], stations["id"])
        exploded = F.posexplode(
            F.arrays_zip(stations.alias("station"), first_indices.alias("first"))
        )
        entries = polls.select("*", exploded.alias("pos", "entry"))
        entries = entries.filter(F.col("entry.first") == F.col("pos")).select(
            "*", "entry.station"
        )
    else:
        entries = polls.select("*", F.posexplode(stations).alias("pos", "station"))
    return entries.select(
        "poll_id",
        "pos",
        "feed_id",
        "polled_at",
        F.col("station.id").alias("station_id"),
        *_identity_fields(F.col("station")),
        *keep_cols,
    )


@cache
def _match_station_indices() -> Column:
    return find_first_indices(F.col("stations.id"), F.col("readings.station_id"))


@cache
def _forward_fill_matches() -> Column:
    return forward_fill(F.col("matches"))


def _lacks_required_key() -> Column:
    absent = F.col("absent")
    matches = F.col("matches")
    # Lookups scan the stations up to the last match, or all of them if any reading is unmatched.
    num_scanned = F.when(
        F.array_contains(matches, NOT_FOUND), F.size("stations")
    ).otherwise(F.coalesce(F.array_max(matches) + 1, F.lit(0)))
    return (
        F.col("stations").isNull()
        | absent["first_item"]
        | F.array_contains(F.slice(absent["id"], 1, num_scanned), True)
        | F.exists(matches, lambda index: F.get(absent["description"], index))
    )


def _stations_at(indices: Column) -> Column:
    return F.transform(indices, lambda index: F.get("stations", index))


def _explode_readings(polls: DataFrame, station_indices: Column) -> DataFrame:
    """Pair each reading with its station before exploding, so no row needs a whole catalogue."""
    entries = F.arrays_zip(
        F.col("readings").alias("reading"),
        _stations_at(station_indices).alias("station"),
        F.col("matches").alias("match"),
    )
    return polls.select("*", F.posexplode(entries).alias("pos", "entry")).select(
        "*",
        "entry.reading",
        "entry.station",
        (F.col("entry.match") != NOT_FOUND).alias("matched"),
    )


def _record_fields(reading: Column, station: Column) -> list[Column]:
    return [
        reading["station_id"].alias("station_id"),
        reading["value"].alias("temperature"),
        *_identity_fields(station),
    ]


def _identity_fields(station: Column) -> list[Column]:
    return [
        station["name"].alias("name"),
        station["location"]["latitude"].alias("latitude"),
        station["location"]["longitude"].alias("longitude"),
    ]
