"""Tests for maintenance job output, including idempotency and recovery from partial failure."""

import json
import math
import random
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from isotherm.maintenance import backfill, identities, layout, merge, retention, salvage
from isotherm.maintenance.coordinates import repair_coordinates
from isotherm.operators import joins
from isotherm.schemas import READING_FIELDS
from isotherm.sources.dataset import Dataset
from isotherm.sources.table import ReadingsTable
from isotherm.sources.versioned import updating
from tests.building import (
    MIDNIGHT,
    MIDNIGHT_TEXT,
    TICK,
    at,
    message,
    create_messages_df,
    poll,
    reading,
    record,
    create_responses_df,
    snapshot,
    station,
    row_id,
    create_stored_df,
    with_ids,
    write_dataset,
)
from tests.comparing import assert_matches_sql, assert_rows, collect_rows


def test_compaction_deduplicates_and_partitions_by_day(spark, tmp_path):
    rows = [
        record("A", MIDNIGHT - TICK),
        *[record("A", MIDNIGHT)] * 3,
        record("A", None),
    ]
    compacted_df = layout.compact(create_stored_df(spark, rows), str(tmp_path)).read()
    day_df = compacted_df.filter(F.col("local_day") == date(2025, 3, 19))
    assert_rows(day_df.select("id", "copies"), [(row_id(1), 3)])
    assert len(list(tmp_path.glob("data/*/local_day=*"))) == compacted_df.count() == 3


def test_merge_is_idempotent(spark, tmp_path):
    stored_df = create_stored_df(
        spark, [record("A", MIDNIGHT, 20.0), record("B", MIDNIGHT)]
    )
    incoming = [
        record("A", MIDNIGHT, 30.0),
        record("A", MIDNIGHT, 19.0),
        record("C", at(30)),
    ]
    messages_df = create_messages_df(
        spark, [message(n, row) for n, row in enumerate(incoming)]
    )
    table = merge.keyed_table(spark, str(tmp_path))
    runs = []
    for actions in (["updated", "kept", "inserted"], ["kept"] * 3):
        merge.seed(table, stored_df)
        outcome_df = merge.get_merge_outcome(
            table, merge.merge_messages(table, messages_df)
        )
        assert_rows(
            outcome_df.select("temperature", "action"),
            list(zip([19.0, 25.0, 25.0], actions)),
        )
        runs.append(sorted(collect_rows(table.read())))
    assert runs[0] == runs[1]


def test_backfill_preserves_existing_rows_and_is_idempotent(spark, tmp_path):
    table = ReadingsTable(spark, "backfilling.readings", str(tmp_path))
    stored_df = create_stored_df(spark, [record("A", MIDNIGHT, None)])
    table.provision()
    table.load(stored_df)
    body = snapshot([station("A")], [reading("A"), reading("B", 26.0)])
    responses_df = create_responses_df(spark, [poll(1, body), poll(2, body)])
    assert [backfill.backfill(responses_df, table).count() for _ in range(2)] == [1, 0]
    inserted_df = table.read().exceptAll(stored_df).filter(F.length("id") == 36)
    assert_rows(inserted_df.drop("id"), [("B", None, None, None, 26.0, MIDNIGHT)])
    assert table.read().count() == 2


def test_retry_after_failed_purge_does_not_duplicate_archive_rows(spark, tmp_path):
    expired = [
        record("A", at(-0.5), 20.0),
        record("A", MIDNIGHT - TICK, 22.0),
        record(None, at(-30)),
    ]
    stored_df = create_stored_df(
        spark, [*expired, record("A", MIDNIGHT), record("A", None)]
    )
    raw_table = layout.create_working_copy(stored_df, str(tmp_path / "raw"))
    archive_table = retention.hourly_archive(spark, str(tmp_path / "hourly"))
    expected_hourly = [("A", at(-1), 2, 20.0, 21.0, 22.0, 1)]

    with patch.object(raw_table, "delete", side_effect=OSError), pytest.raises(OSError):
        retention.archive_and_purge(raw_table, archive_table, MIDNIGHT)
    assert_rows(archive_table.read(), expected_hourly)
    assert raw_table.read().count() == 5
    for _ in range(2):
        retention.archive_and_purge(raw_table, archive_table, MIDNIGHT)
        assert_rows(archive_table.read(), expected_hourly)
        assert_rows(raw_table.read().select("timestamp"), [(MIDNIGHT,), (None,)])


def test_identity_repair_updates_only_metadata_of_mislabelled_rows(spark, tmp_path):
    rows = [record("A", at(hours)) for hours in (-30, 0, 1, 2)] + [record("B", at(-2))]
    mislabelled = record("B", MIDNIGHT, 31.0, name="Site A")
    table = layout.create_working_copy(
        create_stored_df(spark, [*rows, mislabelled]), str(tmp_path)
    )
    assert [identities.repair_identities(table).count() for _ in range(2)] == [1, 0]
    expected_df = create_stored_df(spark, [*rows, {**mislabelled, "name": "Site B"}])
    assert_rows(table.read().drop("local_day"), collect_rows(expected_df))


def test_identity_repair_prunes_join_and_merge_inputs(spark, tmp_path):
    rows = [record(name, at(hours)) for name in "AB" for hours in range(48)]
    rows += [record("B", at(hours), name="Site A") for hours in (10, 40)]
    table = layout.create_working_copy(create_stored_df(spark, rows), str(tmp_path))
    target_counts = []

    def updating_spy(*args):
        def count_and_merge(target_df, changes_df):
            target_counts.append(target_df.count())
            return updating(*args)(target_df, changes_df)

        return count_and_merge

    with (
        patch.object(identities, "updating", updating_spy),
        patch.object(identities, "join_as_of", wraps=joins.join_as_of) as join_spy,
    ):
        assert_rows(
            identities.repair_identities(table).select("name"), [("Site B",)] * 2
        )
    history_df = join_spy.call_args.args[1]
    assert (history_df.count(), target_counts, table.read().count()) == (
        2,
        [2],
        len(rows),
    )


@pytest.mark.parametrize("large", [False, True])
def test_identity_repair_handles_timestamp_ties_and_long_gaps(
    spark, tmp_path, monkeypatch, large
):
    if large:
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(joins, "MARK_WORDS", 4)
    rng = random.Random(5)
    latitudes = {"A": [1.0], "B": [0.0, -0.0], "C": [math.nan]}
    rows = []
    for hours in rng.choices([step**2 / 4 for step in range(40)], k=300):
        station_id = rng.choice("ABC")
        owner_id = rng.choice([station_id, station_id, *latitudes])
        name = rng.choice([owner_id, owner_id, owner_id * 2, None])
        latitude = rng.choice(latitudes[owner_id])
        rows.append(record(station_id, at(hours), name=name, latitude=latitude))
    stored_df = Dataset(
        spark, write_dataset(tmp_path, stored_readings=with_ids(rows))
    ).stored()
    table = layout.create_working_copy(stored_df, str(tmp_path / "copy"))
    repairs_df = identities.repair_identities(table)
    assert assert_matches_sql(repairs_df, "borrowed_identity_repair", tmp_path) > 20
    changes = {row.id: row.asDict() for row in repairs_df.drop("owner_id").collect()}
    expected = [row | changes.get(row["id"], {}) for row in with_ids(rows)]
    assert_rows(
        table.read().drop("local_day"), collect_rows(create_stored_df(spark, expected))
    )


def test_coordinate_repair_uses_same_day_values_and_preserves_relocations(
    spark, tmp_path
):
    defects = {
        "swapped": (101.0, 2.0),
        "zero": (0.0, -0.0),
        "missing": (2.0, None),
        "impossible": (math.nan, 101.0),
    }
    relocated = record("A", at(1), latitude=2.0, longitude=101.0)
    unchanged = [
        *[record("A", at(-1))] * 9,
        record("A", MIDNIGHT),
        relocated,
        relocated,
    ]
    unchanged += [
        record("adrift", at(1), latitude=95.0),
        record("A", None, latitude=None),
    ]
    invalid = [
        {**relocated, "latitude": lat, "longitude": lon}
        for lat, lon in defects.values()
    ]
    table = layout.create_working_copy(
        create_stored_df(spark, unchanged + invalid * 3), str(tmp_path)
    )
    repairs_df = repair_coordinates(table)
    assert_rows(repairs_df.select("defect"), [(defect,) for defect in defects] * 3)
    assert_rows(
        table.read().drop("local_day"),
        collect_rows(create_stored_df(spark, unchanged + [relocated] * 12)),
    )
    assert repair_coordinates(table).isEmpty()


def test_salvage_repairs_only_key_formatting_and_quoted_numbers(spark):
    # The messages are corrupted on purpose.
    valid_record = record("A", MIDNIGHT, 27.5)
    payload = json.dumps({**valid_record, "timestamp": MIDNIGHT_TEXT})
    repairable = {
        payload.replace("27.5", '"27.5"'): "temperature",
        payload.replace(
            "27.5", '"n/a", "TEMPERATURE": 2.75e1, "Temperature": null'
        ): "temperature",
        payload.replace('"name"', '" Name"').replace(
            "timestamp", "timeStamp"
        ): "name,timestamp",
        payload.replace("1.0", '"1", "Temperature": 5'): "latitude",
    }
    skipped = [
        payload,
        payload[:-1],
        None,
        "{}",
        *(payload.replace("27.5", v) for v in ('"27d"', "true")),
    ]
    messages = [message(n, value) for n, value in enumerate([*repairable, *skipped])]
    fields = [valid_record[name] for name in READING_FIELDS]
    expected = [
        (0, n, *fields, repaired) for n, repaired in enumerate(repairable.values())
    ]
    assert_rows(
        salvage.salvaged_readings(create_messages_df(spark, messages)), expected
    )
