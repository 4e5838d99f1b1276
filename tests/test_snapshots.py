"""Tests for validating and flattening response bodies, all synthetic or deliberately malformed."""

import json

import pytest

from isotherm.functions.search import MAX_LINEAR_SCAN_LENGTH
from isotherm.operators import snapshots
from tests.building import (
    MIDNIGHT,
    at,
    poll,
    reading,
    create_responses_df,
    snapshot,
    station,
)
from tests.comparing import assert_rows, collect_rows

A = station("A", "North Pier", 1.5, 103.5)
B = station("B", "East Field", 1.25, 104.0)
BOTH_READINGS = [reading("A", 27.5), reading("B", 29)]
VALID_SNAPSHOT = snapshot([A, B], BOTH_READINGS)
VALID_SNAPSHOT_JSON = json.dumps(VALID_SNAPSHOT)
NO_ID = {"name": "Nameless"}
NO_PLACE = {"id": "B", "name": "East Field"}

# Each case holds the body, expected verdict and expected published (station_id, temperature, name) rows.
A_SENT = ("A", 27.5, "North Pier")
B_SENT = ("B", 29.0, "East Field")
CASES = {
    "complete": (VALID_SNAPSHOT, "accepted", [A_SENT, B_SENT]),
    "padded with white space": (
        f"\n {VALID_SNAPSHOT_JSON}\r\n",
        "accepted",
        [A_SENT, B_SENT],
    ),
    "no body": (None, "unreadable", []),
    "empty body": ("", "unreadable", []),
    "web page": ("<html>Busy</html>", "unreadable", []),
    "cut off": (VALID_SNAPSHOT_JSON[:-1], "unreadable", []),
    "text after the object": (VALID_SNAPSHOT_JSON + " ok", "unreadable", []),
    "two objects": (f"{VALID_SNAPSHOT_JSON},{VALID_SNAPSHOT_JSON}", "unreadable", []),
    "inside an array": ([VALID_SNAPSHOT], "unreadable", []),
    "single quotes": (VALID_SNAPSHOT_JSON.replace('"', "'"), "unreadable", []),
    "stray brace": (VALID_SNAPSHOT_JSON.replace("29}", "29}}"), "unreadable", []),
    "empty object": ({}, "broken", []),
    "key in the wrong case": (
        VALID_SNAPSHOT_JSON.replace("metadata", "Metadata"),
        "broken",
        [],
    ),
    "no items": ({**VALID_SNAPSHOT, "items": []}, "broken", []),
    "null first item": (
        {**VALID_SNAPSHOT, "items": [None, *VALID_SNAPSHOT["items"]]},
        "broken",
        [],
    ),
    "no timestamp": (
        {**VALID_SNAPSHOT, "items": [{"readings": BOTH_READINGS}]},
        "broken",
        [],
    ),
    "null timestamp": (
        snapshot([A, B], BOTH_READINGS, None),
        "accepted",
        [A_SENT, B_SENT],
    ),
    "null stations": (snapshot(None, []), "broken", []),
    "stations as text": (snapshot("none", BOTH_READINGS), "broken", []),
    "null readings": (snapshot([A], None), "broken", []),
    "no readings": (snapshot([NO_ID], []), "accepted", []),
    "odd later items": (
        snapshot([A], BOTH_READINGS[:1], later_items=[7, {}]),
        "accepted",
        [A_SENT],
    ),
    "repeated reading": (
        snapshot([A], BOTH_READINGS[:1] * 2),
        "accepted",
        [A_SENT, A_SENT],
    ),
    "reading without value": (
        snapshot([A, B], [BOTH_READINGS[0], {"station_id": "B"}]),
        "broken",
        [],
    ),
    "reading that is a number": (snapshot([A], [BOTH_READINGS[0], 5]), "broken", []),
    "null value": (
        snapshot([A], [reading("A", None)]),
        "accepted",
        [("A", None, "North Pier")],
    ),
    "quoted value": (
        snapshot([A], [reading("A", "2")]),
        "accepted",
        [("A", None, "North Pier")],
    ),
    "quoted NaN": (
        snapshot([A], [reading("A", "NaN")]),
        "accepted",
        [("A", None, "North Pier")],
    ),
    "repeated key": (
        VALID_SNAPSHOT_JSON.replace('"value": 29', '"value": 29, "value": "n/a"'),
        "accepted",
        [A_SENT, ("B", None, "East Field")],
    ),
    "station listed twice": (
        snapshot([A, station("A", "Other")], BOTH_READINGS[:1]),
        "accepted",
        [A_SENT],
    ),
    "match without a place": (snapshot([A, NO_PLACE], BOTH_READINGS), "broken", []),
    "match with a null place": (
        snapshot([A, {**B, "location": None}], BOTH_READINGS),
        "broken",
        [],
    ),
    "unused station without a place": (
        snapshot([NO_PLACE, A], BOTH_READINGS[:1]),
        "accepted",
        [A_SENT],
    ),
    "no id before the match": (snapshot([A, NO_ID, B], BOTH_READINGS), "broken", []),
    "no id after all matches": (
        snapshot([A, B, NO_ID, 3], BOTH_READINGS),
        "accepted",
        [A_SENT, B_SENT],
    ),
    "no id and a miss": (snapshot([A, NO_ID], BOTH_READINGS), "broken", []),
    "no id is not a null id": (
        snapshot([A, NO_ID], [BOTH_READINGS[0], reading(None)]),
        "broken",
        [],
    ),
    "null ids match": (
        snapshot([A, station(None, "Blank")], [reading(None, 20)]),
        "accepted",
        [(None, 20.0, "Blank")],
    ),
    "ids compare as text": (
        snapshot([station(7, "Seven")], [reading("7", 20)]),
        "accepted",
        [("7", 20.0, "Seven")],
    ),
    "miss in the middle": (
        snapshot(
            [A, B],
            [BOTH_READINGS[1], reading("a", 20), reading("X", 21), BOTH_READINGS[0]],
        ),
        "accepted",
        [B_SENT, ("a", 20.0, "East Field"), ("X", 21.0, "East Field"), A_SENT],
    ),
    "miss at the start": (
        snapshot([A], [reading("X"), BOTH_READINGS[0]]),
        "accepted",
        [],
    ),
}


@pytest.fixture(scope="module")
def outcomes(spark):
    """Process all cases in one batch and return the verdict and published records for each."""
    bodies = (body for body, _, _ in CASES.values())
    responses_df = create_responses_df(
        spark, [poll(poll_id, body) for poll_id, body in enumerate(bodies)]
    )
    verdicts = dict(
        collect_rows(
            snapshots.classify_polls(responses_df).select("poll_id", "verdict")
        )
    )
    columns = ("poll_id", "station_id", "temperature", "name")
    published_rows = collect_rows(
        snapshots.published_records(responses_df).orderBy("pos").select(*columns)
    )
    return {
        case: (
            verdicts[poll_id],
            [row[1:] for row in published_rows if row[0] == poll_id],
        )
        for poll_id, case in enumerate(CASES)
    }


@pytest.mark.parametrize("case", CASES)
def test_verdict_and_published_records(outcomes, case):
    assert outcomes[case] == CASES[case][1:]


def test_valid_body_is_accepted_only_with_status_200(spark):
    polls = [
        poll(poll_id, VALID_SNAPSHOT, status)
        for poll_id, status in enumerate([200, 201, 503, None])
    ]
    assert_rows(
        snapshots.classify_polls(create_responses_df(spark, polls)).select(
            "poll_id", "verdict"
        ),
        [(0, "accepted"), (1, "http"), (2, "http"), (3, "network")],
    )


def test_station_metadata_does_not_leak_between_polls(spark):
    renamed_body = snapshot([station("A", "New Pier")], [reading("B"), reading("A")])
    polls_df = snapshots.accepted(
        create_responses_df(spark, [poll(1, VALID_SNAPSHOT), poll(2, renamed_body)])
    )
    assert_rows(
        snapshots.extract_records(polls_df).select(
            "poll_id", "station_id", "name", "matched"
        ),
        [
            (1, "A", "North Pier", True),
            (1, "B", "East Field", True),
            (2, "B", None, False),
            (2, "A", "New Pier", True),
        ],
    )


def test_unmatched_readings_report_fill_source_or_dropped_poll(spark):
    unnamed_station = {**B, "name": None}
    filled_body = snapshot([A, unnamed_station], [*BOTH_READINGS, reading("X")])
    dropped_body = snapshot([A], [reading("X"), BOTH_READINGS[0], reading("Y")])
    polls_df = snapshots.accepted(
        create_responses_df(spark, [poll(1, filled_body), poll(2, dropped_body)])
    )
    assert_rows(
        snapshots.find_unmatched_readings(polls_df),
        [
            (1, 2, "X", "borrowed", "B", None, 1.25, 104.0),
            (2, 0, "X", "poll_lost", None, None, None, None),
            (2, 2, "Y", "poll_lost", None, None, None, None),
        ],
    )


def test_readings_use_first_match_in_large_station_list(spark):
    ids = [f"S{index}" for index in range(3 * MAX_LINEAR_SCAN_LENGTH)]
    stations = [station(sid, "First") for sid in ids] + [
        station(sid, "Second") for sid in ids
    ]
    body = snapshot(stations, [reading(sid) for sid in [*reversed(ids), "unlisted"]])
    records_df = snapshots.extract_records(
        snapshots.accepted(create_responses_df(spark, [poll(1, body)]))
    )
    expected = [(sid, "First") for sid in ids] + [("unlisted", None)]
    assert_rows(records_df.select("station_id", "name"), expected)


def test_subsequent_items_keep_their_own_timestamps(spark):
    earlier_item = {
        "timestamp": "2025-03-18T15:59:00",
        "readings": [reading("B", 1), reading("X", 2)],
    }
    body = snapshot(
        [A, B], BOTH_READINGS[:1], later_items=[{"timestamp": "none"}, earlier_item]
    )
    polls_df = snapshots.accepted(create_responses_df(spark, [poll(1, body)]))
    assert_rows(
        snapshots.extract_all_readings(polls_df).select(
            "pos", "station_id", "name", "timestamp"
        ),
        [
            (0, "A", "North Pier", MIDNIGHT),
            (1, "B", "East Field", at(minutes=-1)),
            (2, "X", None, at(minutes=-1)),
        ],
    )


def test_rejects_unknown_on_missing_policy(spark):
    with pytest.raises(ValueError, match="on_missing"):
        snapshots.extract_records(create_responses_df(spark, []), on_missing="drop")
