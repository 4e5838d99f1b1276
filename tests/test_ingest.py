"""Test the producer and consumer jobs: startup, shutdown, crash recovery and stored output."""

import json
import time
import uuid
from datetime import date

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException

from isotherm import schemas
from isotherm.ingest import consumer, flow, producer
from isotherm.ingest.consumer import BatchReport
from isotherm.operators.messages import encode
from isotherm.operators.snapshots import published_records
from isotherm.plans import publishing, storing
from isotherm.schemas import READING_FIELDS, WIRE_FIELDS
from isotherm.sources.parts import PartFolder
from isotherm.sources.table import ReadingsTable
from isotherm.sources.topic import FolderTopic
from isotherm.streaming.runner import DRAIN, TriggerPolicy
from tests.building import (
    MIDNIGHT,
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
)
from tests.comparing import (
    assert_matches_sql,
    assert_rows,
    assert_same_rows,
    collect_rows,
    run_reference_sql,
)

BODY = snapshot([station("A"), station("B")], [reading("A"), reading("B")])


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topics"))


@pytest.fixture
def landing(spark, tmp_path):
    return PartFolder(spark, str(tmp_path / "landing"), schemas.RESPONSE_SCHEMA)


@pytest.fixture
def readings(spark, tmp_path):
    return ReadingsTable(
        spark, f"ingest.readings_{uuid.uuid4().hex}", str(tmp_path / "table")
    )


@pytest.fixture
def progress(tmp_path):
    return str(tmp_path / "progress")


def assert_fresh_ids(stored_df):
    ids = [row_id for (row_id,) in collect_rows(stored_df.select("id"))]
    assert len(set(ids)) == len(ids) > 0
    assert all(str(uuid.UUID(row_id, version=4)) == row_id for row_id in ids)


def test_ingest_keeps_duplicates_skips_invalid_polls_and_resumes(
    spark, landing, topic, readings, progress
):
    landing.append(
        create_responses_df(spark, [poll(1, BODY), poll(2, {}), poll(3, BODY)])
    )
    first_run_rows = collect_rows(
        flow.run_ingest(landing.stream(), topic, readings, progress)
    )
    assert len(first_run_rows) == 4

    landing.append(create_responses_df(spark, [poll(4, BODY)]))
    stored_df = flow.run_ingest(landing.stream(), topic, readings, progress)
    assert stored_df.count() == 6 and set(first_run_rows) < set(collect_rows(stored_df))
    assert_fresh_ids(stored_df)


def test_producer_stops_at_time_limit(spark, landing, topic, progress):
    landing.append(create_responses_df(spark, [poll(1, BODY)]))
    start_time = time.monotonic()
    producer.run_producer(
        landing.stream(), topic, progress, TriggerPolicy(0.2, limit_seconds=2)
    )
    assert time.monotonic() - start_time >= 2 and not spark.streams.active
    producer.run_producer(landing.stream(), topic, progress, DRAIN)
    assert topic.read().count() == 2


def test_daily_run_publishes_only_requested_day_and_is_idempotent(
    spark, topic, progress
):
    utc_midnight = at(8)
    poll_times = [utc_midnight - TICK, utc_midnight, at(32) - TICK, at(32)]
    responses_df = create_responses_df(
        spark, [poll(n, BODY, polled_at=t) for n, t in enumerate(poll_times)]
    )
    for _ in range(2):
        report_df = producer.publish_days(
            responses_df, topic, [date(2025, 3, 19)], progress
        )
        assert_rows(report_df, [(date(2025, 3, 19), 1, 2, 0, 0, 4)])
        assert topic.read().count() == 4


def test_daily_rerun_publishes_only_new_polls(spark, topic, progress):
    day = date(2025, 3, 18)
    for poll_count in (1, 3, 3):
        responses_df = create_responses_df(
            spark, [poll(n, BODY) for n in range(poll_count)]
        )
        report_df = producer.publish_days(responses_df, topic, [day], progress)
        assert_rows(report_df, [(day, 1, poll_count, 0, 0, 2 * poll_count)])
        assert topic.read().count() == 2 * poll_count
    assert_rows(
        topic.read().select("value"),
        collect_rows(encode(published_records(responses_df))),
    )


def test_run_that_fails_after_publishing_recovers_without_duplicates(
    spark, topic, progress
):
    class FailAfterPublishTopic:
        def publish(self, messages, name):
            topic.publish(messages, name)
            raise ConnectionError

    responses_df = create_responses_df(spark, [poll(1, BODY)])
    day = date(2025, 3, 18)
    with pytest.raises(ConnectionError):
        producer.publish_days(responses_df, FailAfterPublishTopic(), [day], progress)
    assert_rows(
        producer.publish_days(responses_df, topic, [day], progress),
        [(day, 1, 1, 0, 0, 2)],
    )
    assert topic.read().count() == 2


def test_failed_publish_raises(spark, tmp_path):
    (tmp_path / "taken").write_text("a file where the topic's folder should be")
    topic = FolderTopic(spark, str(tmp_path / "taken"))
    with pytest.raises(Exception, match="(?i)not a directory|mkdirs"):
        producer.publish(create_responses_df(spark, [poll(1, BODY)]), topic)


def test_empty_batch_is_reported_but_not_written(spark, topic, readings, progress):
    reports = []
    topic.folder.append(create_messages_df(spark, []))
    consumer.run_consumer(topic.subscribe(), readings, progress, DRAIN, reports.append)
    assert not readings.read().inputFiles()

    late_message = message(1, record("A", at(-30)), sent_at=MIDNIGHT)
    topic.folder.append(create_messages_df(spark, [message(0, "junk"), late_message]))
    consumer.run_consumer(topic.subscribe(), readings, progress, DRAIN, reports.append)
    assert reports == [
        BatchReport(0, 0, written=False),
        BatchReport(1, 2, written=True),
    ]
    assert_rows(readings.read().select("station_id"), [(None,), ("A",)])


def test_crash_before_commit_writes_batch_twice(spark, topic, readings, progress):
    def crash(report):
        raise RuntimeError("planned crash")

    topic.folder.append(create_messages_df(spark, [message(0, record("A", MIDNIGHT))]))
    with pytest.raises(StreamingQueryException, match="planned crash"):
        consumer.run_consumer(topic.subscribe(), readings, progress, DRAIN, crash)
    consumer.run_consumer(topic.subscribe(), readings, progress, DRAIN)
    assert readings.read().count() == 2
    assert_fresh_ids(readings.read())


def test_task_retry_does_not_duplicate_or_double_count_rows(
    spark, topic, readings, progress, tmp_path
):
    def fail_first_attempt(batches):
        for index, batch in enumerate(batches):
            if index == 2 and TaskContext.get().attemptNumber() == 0:
                (tmp_path / "lost").touch()
                raise RuntimeError("planned loss")
            yield batch

    messages = [
        message(offset, record(f"S{offset}", MIDNIGHT)) for offset in range(30_000)
    ]
    topic.folder.append(create_messages_df(spark, messages).coalesce(1))
    flaky_df = topic.subscribe().mapInArrow(fail_first_attempt, schemas.MESSAGE_SCHEMA)
    reports = []
    consumer.run_consumer(flaky_df, readings, progress, DRAIN, reports.append)
    assert (tmp_path / "lost").exists() and reports == [
        BatchReport(0, len(messages), written=True)
    ]
    stored_df = readings.read()
    assert (
        stored_df.count()
        == stored_df.select("station_id").distinct().count()
        == len(messages)
    )
    assert_fresh_ids(stored_df)


@pytest.mark.parametrize("plan", [storing.store_topic_stream, storing.row_id])
def test_each_message_produces_one_row_with_unique_id(spark, awkward_dir, plan):
    stored_df = plan(spark, str(awkward_dir))
    assert_fresh_ids(stored_df)
    assert_matches_sql(stored_df.drop("id"), "struct_expand", awkward_dir)


@pytest.mark.parametrize("plan", [publishing.json_encode, publishing.topic_sink])
def test_published_messages_parse_with_stdlib_json(spark, awkward_dir, plan):
    message_rows = collect_rows(plan(spark, str(awkward_dir)).select("message"))
    payloads = [json.loads(text, parse_int=float) for (text,) in message_rows]
    assert {tuple(payload) for payload in payloads} == {WIRE_FIELDS}
    _, expected = run_reference_sql("publish_readings", awkward_dir)
    assert_same_rows([tuple(payload.values()) for payload in payloads], expected)


def test_republished_table_decodes_to_original_rows(spark, awkward_dir, awkward_tables):
    rows = awkward_tables["stored_readings"]
    expected = [
        (",".join(WIRE_FIELDS), *(row[name] for name in READING_FIELDS)) for row in rows
    ]
    assert_rows(
        publishing.table_republish(spark, str(awkward_dir)).drop("message"), expected
    )
