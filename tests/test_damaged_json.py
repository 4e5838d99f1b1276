"""Test JSON parsing against Python's parser, corrupting synthetic documents at each position."""

import json

from hypothesis import example, given, settings
from hypothesis import strategies as st

from isotherm.operators import snapshots
from isotherm.operators.messages import decode
from tests.building import (
    MIDNIGHT_TEXT,
    message,
    create_messages_df,
    poll,
    reading,
    record,
    create_responses_df,
    snapshot,
    station,
)
from tests.comparing import collect_rows


def generate_corrupted_variants(document: dict) -> list[str]:
    """Return the JSON truncated, or with one character deleted or inserted, at every position."""
    text = json.dumps(document, separators=(",", ":"))
    variants = []
    for pos in range(len(text) + 1):
        variants += [text[:pos], text[:pos] + text[pos + 1 :]]
        variants += [text[:pos] + char + text[pos:] for char in '{}[],:"\\\n0']
    return variants


def is_object(text: str) -> bool:
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def find_misclassified(texts: list[str], results: list[tuple[int, bool]]) -> list[str]:
    assert len(results) == len(texts)
    return [
        texts[index]
        for index, is_valid in results
        if is_valid != is_object(texts[index])
    ]


def test_body_is_readable_iff_well_formed(spark):
    later_item = {"timestamp": None, "readings": [reading("A", "n/a"), 7]}
    texts = generate_corrupted_variants(snapshot([station("A")], [reading("A")]))
    texts += generate_corrupted_variants(
        snapshot([station("A")], [reading("A")], later_items=[later_item])
    )
    texts += [
        texts[-12] + ',{"end_of_document":"x"}]} junk',
        texts[-12].replace("25.0", "+INF"),
    ]
    responses_df = create_responses_df(
        spark, [poll(index, text) for index, text in enumerate(texts)]
    )
    assert not find_misclassified(
        texts,
        collect_rows(
            snapshots.parse_responses(responses_df).select("poll_id", "readable")
        ),
    )


def test_message_is_object_iff_well_formed(spark):
    texts = generate_corrupted_variants(record("A", MIDNIGHT_TEXT))
    texts += generate_corrupted_variants(
        record("A", [None], latitude=[1], sensor={"checked": True})
    )
    messages_df = create_messages_df(
        spark, [message(index, text) for index, text in enumerate(texts)]
    )
    decoded_df = decode(messages_df, "msg_offset", "is_object").select(
        "msg_offset", "is_object"
    )
    assert not find_misclassified(texts, collect_rows(decoded_df))


def parse_with_each_strategy(
    spark, id_pairs: list[tuple[str, str]]
) -> list[list[tuple]]:
    """Return the fast, strict and schemaless parse results for raw (station, reading) ID pairs."""
    bodies = []
    for later_items in ([], [{"timestamp": None, "readings": []}], [7]):
        body = json.dumps(
            snapshot([station("?", "?")], [reading("!")], "?", later_items)
        )
        template = body.replace('"?"', "%(listed)s").replace('"!"', "%(read)s")
        bodies += [
            template % {"listed": station_id, "read": reading_id}
            for station_id, reading_id in id_pairs
        ]
    responses_df = create_responses_df(
        spark, [poll(index, body) for index, body in enumerate(bodies)]
    )
    records_df = snapshots.extract_records(snapshots.accepted(responses_df))
    rows = sorted(
        collect_rows(
            records_df.select("poll_id", "station_id", "name", "timestamp", "matched")
        )
    )
    return [
        [row[1:] for row in rows if row[0] // len(id_pairs) == strategy]
        for strategy in range(3)
    ]


def test_numeric_id_parses_to_same_string_with_every_strategy(spark):
    results = parse_with_each_strategy(spark, [("100.0", '"100.0"'), ("100.0", "100")])
    assert (
        results
        == [[("100.0", "100.0", "100.0", True), ("100", None, "100.0", False)]] * 3
    )


SCALARS = (
    st.booleans() | st.integers() | st.floats(allow_nan=False) | st.text(max_size=4)
)
LEAVES = st.one_of(
    st.one_of(SCALARS, st.lists(SCALARS), st.dictionaries(st.text("ba"), SCALARS)).map(
        json.dumps
    ),
    st.from_regex(r"-?[1-9]\.[0-9]0{0,2}(e[0-9])?", fullmatch=True),
)


@settings(max_examples=3, deadline=None)
@given(st.lists(LEAVES, min_size=30, max_size=30))
@example(["1e2", "1.50", "-0", '{"b": 1.0, "a": [2.0]}', '"{\\"id\\": 1}"'])
def test_fast_and_strict_parsing_agree(spark, raw_ids):
    fast_rows, strict_rows, _ = parse_with_each_strategy(
        spark, [(raw_id, raw_id) for raw_id in raw_ids]
    )
    assert fast_rows == strict_rows and len(fast_rows) == len(raw_ids)
