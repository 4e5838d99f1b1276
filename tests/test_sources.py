"""Tests for tables, topics and scratch storage, including write visibility and cleanup rules."""

import uuid
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from isotherm import schemas
from isotherm.sources import workspace
from isotherm.sources.parts import PartFolder, empty_dataframe
from isotherm.sources.responses import archive_responses, read_responses
from isotherm.sources.table import ReadingsTable, cassandra_table, trial_table
from isotherm.sources.topic import KafkaTopic, from_kafka
from isotherm.sources.versioned import VersionedTable, replace_by_key
from tests.building import (
    MIDNIGHT,
    TICK,
    at,
    poll,
    record,
    create_responses_df,
    create_stored_df,
    table,
)
from tests.comparing import assert_rows, collect_rows

SCHEMA = "key STRING, value INT, day DATE"
MONDAY = date(2025, 3, 17)
TUESDAY = date(2025, 3, 18)
ROWS = [("a", 1, MONDAY), ("b", 2, TUESDAY), ("c", 3, None)]


def inject_failure(df):
    return df.withColumn("value", F.raise_error(F.lit("planned failure")).cast("int"))


@pytest.fixture
def versioned(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path), SCHEMA, "day")
    versioned_table.replace(table(spark, ROWS, SCHEMA))
    return versioned_table


def test_part_append_is_idempotent_and_atomic(spark, tmp_path):
    parts = PartFolder(spark, str(tmp_path), SCHEMA)
    df = table(spark, ROWS, SCHEMA)
    with pytest.raises(Exception, match="planned failure"):
        parts.append(inject_failure(df), "first")
    parts.stage(df)
    assert parts.read().isEmpty()
    assert parts.append(df, "first")
    assert not parts.append(df, "first")
    assert_rows(parts.read(), ROWS)


def test_parts_from_previous_run_are_never_removed(spark, tmp_path):
    PartFolder(spark, str(tmp_path), SCHEMA).append(table(spark, ROWS, SCHEMA), "old")
    parts = PartFolder(spark, str(tmp_path), SCHEMA)
    parts.append(table(spark, ROWS, SCHEMA), "new")
    parts.retire("old")
    parts.retire("new")
    assert parts.names() == ["old"]


def test_upsert_rewrites_only_affected_partitions(spark, versioned):
    previous_version = versioned.current()
    updates = [("c", 30, None), ("d", 40, TUESDAY)]
    versioned.upsert(table(spark, updates, SCHEMA), replace_by_key("key"))
    assert_rows(versioned.read(), ROWS[:2] + updates)
    assert_rows(versioned.read(previous_version), ROWS)
    unchanged_partitions = (
        previous_version.writes.items() & versioned.current().writes.items()
    )
    assert [name for name, _ in unchanged_partitions] == ["day=2025-03-17"]


def test_failed_write_leaves_table_unchanged(spark, versioned):
    with pytest.raises(Exception, match="planned failure"):
        versioned.replace(inject_failure(table(spark, ROWS, SCHEMA)))
    assert_rows(versioned.read(), ROWS)


def test_delete_can_empty_partition_and_keeps_rows_with_null_predicate(versioned):
    versioned.delete(F.col("day") < TUESDAY, {"sweeps": 1})
    assert_rows(versioned.read(), ROWS[1:])
    assert versioned.current().notes == {"sweeps": 1}


def test_prune_preserves_files_from_previous_run(spark, versioned):
    initial_version = versioned.current()
    reopened_table = VersionedTable(spark, versioned.path, SCHEMA, "day")
    for _ in range(4):
        reopened_table.upsert(table(spark, ROWS[:1], SCHEMA), replace_by_key("key"))
    superseded_count = len(reopened_table.superseded())
    reopened_table.prune()
    assert 0 < len(reopened_table.superseded()) < superseded_count
    assert_rows(reopened_table.read(initial_version), ROWS)
    assert_rows(reopened_table.read(), ROWS)


def test_provision_is_idempotent_and_append_generates_new_ids(spark, tmp_path):
    readings = ReadingsTable(
        spark, "provisioning.readings", str(tmp_path / "it's here")
    )
    df = create_stored_df(spark, [record("A", MIDNIGHT)])
    for _ in range(2):
        readings.provision()
        readings.append(df.select(sorted(df.columns)))
    assert readings.read().columns == list(schemas.STORED_FIELDS)
    assert_rows(readings.read().drop("id"), collect_rows(df.drop("id")) * 2)
    assert readings.read().select("id").distinct().count() == 2


@pytest.mark.parametrize("layout", ["parquet", "parquet PARTITIONED BY (name)", "orc"])
def test_append_uses_existing_table_layout(spark, layout):
    name = f"default.readings_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE TABLE {name} ({schemas.READING_SCHEMA}, id STRING) USING {layout}"
    )
    readings = ReadingsTable(spark, name)
    df = create_stored_df(spark, [record("A", MIDNIGHT)])
    readings.provision()
    readings.load(df)
    assert_rows(readings.read().select(df.columns), collect_rows(df))


def test_trial_table_preserves_production_table_with_default_name(spark, tmp_path):
    previous_trial = trial_table(spark, str(tmp_path / "earlier"))
    previous_trial.provision()
    name = previous_trial.name
    production_table = ReadingsTable(spark, name, str(tmp_path / "real"))
    production_table.provision()
    try:
        production_table.load(create_stored_df(spark, [record("A", MIDNIGHT)]))
        assert trial_table(spark, str(tmp_path / "trial")).name != name
        assert (
            production_table.read().count()
            == spark.read.parquet(production_table.location).count()
            == 1
        )
    finally:
        spark.sql(f"DROP TABLE {name}")


def test_cassandra_table_has_uuid_primary_key(spark):
    keyspace_ddl, table_ddl = cassandra_table(
        spark.newSession(), "db.example", "a.b", 3
    ).statements()
    assert (
        keyspace_ddl.startswith("CREATE KEYSPACE IF NOT EXISTS a ")
        and "_factor': 3" in keyspace_ddl
    )
    assert table_ddl.startswith(
        "CREATE TABLE IF NOT EXISTS a.b (id uuid PRIMARY KEY, station_id text"
    )


def test_kafka_topic_starts_at_earliest_offset_and_limits_send_blocking(spark):
    topic = KafkaTopic(spark, "broker.example:9092")
    assert (
        topic.read_options["subscribe"]
        == topic.write_options["topic"]
        == "air_temperature"
    )
    assert topic.read_options["startingOffsets"] == "earliest"
    assert topic.write_options["kafka.max.block.ms"] == "5000"


def test_from_kafka_matches_message_schema(spark):
    kafka_df = empty_dataframe(
        spark,
        "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
        "timestamp TIMESTAMP, timestampType INT",
    )
    assert (
        from_kafka(kafka_df).dtypes
        == empty_dataframe(spark, schemas.MESSAGE_SCHEMA).dtypes
    )


def test_archived_responses_round_trip(spark, tmp_path):
    polls = [
        poll(1, 'a\n"é\U0001f321', polled_at=at(30) + TICK),
        poll(2, None, None),
        poll(3, ""),
    ]
    responses_df = create_responses_df(spark, polls)
    archive_responses(responses_df, str(tmp_path))
    assert_rows(
        read_responses(spark, str(tmp_path), "json"), collect_rows(responses_df)
    )
    partitions = sorted(folder.name for folder in tmp_path.glob("polled_day=*"))
    assert partitions == ["polled_day=2025-03-18", "polled_day=2025-03-19"]


def test_materialize_writes_under_checkpoint_directory(spark):
    materialized_df = workspace.materialize(table(spark, ROWS, SCHEMA))
    root_uri = (
        Path(workspace.get_shared_root(spark).removeprefix("file:")).resolve().as_uri()
    )
    assert all(file.startswith(root_uri) for file in materialized_df.inputFiles())
    assert_rows(materialized_df, ROWS)


def test_cluster_never_falls_back_to_local_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    conf = {"spark.checkpoint.dir": "hdfs:///shared/"}
    cluster_session = SimpleNamespace(sparkContext=context, conf=conf)
    assert workspace.get_shared_root(cluster_session) == "hdfs:///shared"
    conf.clear()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(cluster_session)


def test_rejects_mount_not_visible_to_executors(spark, tmp_path):
    (tmp_path / "with space").mkdir()
    workspace.require_shared_storage(spark, str(tmp_path / "with space"))
    with pytest.raises(RuntimeError, match="not on a mount"):
        workspace.require_shared_storage(spark, str(tmp_path / "absent"))
