"""Tests for streaming jobs under restarts, crashes and different batching of their input."""

from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from isotherm.functions import clock
from isotherm.plans import staging
from isotherm.session import ROCKSDB_SETTINGS, settings_applied
from isotherm.sources.dataset import Dataset
from isotherm.sources.replay import TimeSpans
from isotherm.sources.workspace import new_temp_folder
from isotherm.streaming.alerts import TemperatureAnomalies, HeatAlerts
from isotherm.streaming.delivery import DeliveryReconciliation
from isotherm.streaming.repeats import ChangedSnapshots, DeduplicateReadings
from isotherm.streaming.routing import LateRouting, Quarantine
from isotherm.streaming.runner import TriggerPolicy
from isotherm.streaming.serving import CurrentConditions, DailySummary
from isotherm.streaming.traffic import HeavyHitterStations, DeliveryLag
from isotherm.streaming.windows import ReportingSessions, SlidingStats
from tests.building import (
    MIDNIGHT,
    at,
    message,
    create_messages_df,
    poll,
    reading,
    record,
    create_responses_df,
    snapshot,
    station,
    create_stored_df,
)
from tests.by_hand import group_by_key, start_of_hour, within_rank_error
from tests.comparing import (
    assert_matches_sql,
    assert_rows,
    collect_records,
    collect_rows,
    run_reference_sql,
)

DELIVERIES = 4


@pytest.fixture
def data(spark, awkward_dir):
    return Dataset(spark, str(awkward_dir))


@contextmanager
def crash_before_commit():
    """Make the next query fail after writing its first micro-batch but before committing it."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, batch_handler):
        def process_then_fail(batch_df, batch_id):
            batch_handler(batch_df, batch_id)
            raise RuntimeError("planned crash")

        return original_foreach_batch(writer, process_then_fail)

    with patch.object(DataStreamWriter, "foreachBatch", failing_foreach_batch):
        with pytest.raises(StreamingQueryException, match="planned crash"):
            yield


def run_with_restarts_and_crash(job_type, folder, replay):
    """Restart the job for each delivery, injecting a crash during the second one."""
    for delivery_id in range(DELIVERIES):
        job = job_type(replay.folder.spark, str(folder))
        replay.deliver(delivery_id)
        if delivery_id == 1:
            with crash_before_commit():
                job.run(replay.stream())
        else:
            job.run(replay.stream())
    return job


def assign_delivery_by_time(df, time_col):
    return TimeSpans.over([df.select(time_col)], DELIVERIES).number(time_col)


def build_ordered_replay(messages_df):
    return staging.message_replay(
        messages_df, assign_delivery_by_time(messages_df, "sent_at")
    )


def build_shuffled_replay(messages_df):
    return staging.message_replay(
        messages_df, F.pmod(F.hash("msg_offset"), F.lit(DELIVERIES))
    )


def count_state_rows(job):
    return job.spark.read.format("statestore").load(job.progress).count()


@pytest.mark.parametrize(
    "job_type, statement",
    [
        (DeduplicateReadings, "stream_drop_repeats"),
        (SlidingStats, "stream_sliding_stats"),
        (ReportingSessions, "stream_reporting_sessions"),
    ],
)
def test_windowed_jobs_recover_from_crash_and_evict_state(
    data, tmp_path, job_type, statement
):
    job = run_with_restarts_and_crash(
        job_type, tmp_path, build_ordered_replay(data.messages())
    )
    row_count = assert_matches_sql(job.result(), statement, data.folder)
    assert count_state_rows(job) < row_count / 3 < job.table.read().count()


def test_heat_alerts_recover_from_crash_and_are_written_on_close(data, tmp_path):
    job = run_with_restarts_and_crash(
        HeatAlerts, tmp_path, build_ordered_replay(data.messages())
    )
    alert_count = assert_matches_sql(job.result(), "stream_heat_alerts", data.folder)
    assert job.closed.read().count() > alert_count / 2


def test_changed_snapshots_recover_from_crash_and_preserve_response_bodies(
    data, tmp_path
):
    responses_df = data.responses()
    delivery_col = assign_delivery_by_time(responses_df, "polled_at")
    job = run_with_restarts_and_crash(
        ChangedSnapshots, tmp_path, staging.response_replay(responses_df, delivery_col)
    )
    assert_matches_sql(job.result(), "stream_changed_snapshots", data.folder)
    assert set(collect_rows(job.forwarded.read().select(responses_df.columns))) < set(
        collect_rows(responses_df)
    )


@pytest.mark.parametrize(
    "job_type, statement",
    [
        (CurrentConditions, "stream_current_conditions"),
        (LateRouting, "stream_late_routing"),
    ],
)
def test_order_independent_jobs_recover_from_crash(data, tmp_path, job_type, statement):
    job = run_with_restarts_and_crash(
        job_type, tmp_path, build_shuffled_replay(data.messages())
    )
    assert_matches_sql(job.result(), statement, data.folder)


@pytest.mark.parametrize(
    "job_type, statement",
    [
        (DailySummary, "daily_summary_refresh"),
        (TemperatureAnomalies, "stream_departure_from_normal"),
    ],
)
def test_seeded_jobs_recover_from_crash_and_seed_only_once(
    data, tmp_path, job_type, statement
):
    for stored_df in (
        data.stored(),
        data.stored().withColumn("temperature", F.lit(59.0)),
    ):
        job_type(data.spark, str(tmp_path)).seed(stored_df)
    job = run_with_restarts_and_crash(
        job_type, tmp_path, build_shuffled_replay(data.messages())
    )
    assert_matches_sql(job.result(), statement, data.folder)


def test_each_message_is_stored_or_quarantined_with_raw_payload(data, tmp_path):
    messages_df = data.messages()
    job = run_with_restarts_and_crash(
        Quarantine, tmp_path, build_shuffled_replay(messages_df)
    )
    quarantined_count = assert_matches_sql(
        job.result(), "message_quarantine", data.folder
    )
    assert (
        job.table.read().select("id").distinct().count()
        == messages_df.count() - quarantined_count
    )
    quarantined_df = job.set_aside.read().select("partition_id", "msg_offset", "value")
    assert set(collect_rows(quarantined_df)) < set(
        collect_rows(messages_df.select(quarantined_df.columns))
    )


@pytest.mark.parametrize("leader", [0, 1], ids=["polls first", "messages first"])
def test_reconciliation_is_independent_of_stream_arrival_order(data, tmp_path, leader):
    job = DeliveryReconciliation(data.spark, str(tmp_path))
    replays = [
        staging.response_replay(data.responses(), F.lit(0)),
        staging.message_replay(data.messages(), F.lit(0)),
    ]
    for next_replay in (replays[leader], replays[1 - leader]):
        next_replay.deliver(0)
        job.run(*(replay.stream() for replay in replays))
    row_count = assert_matches_sql(job.result(), "stream_delivery_match", data.folder)
    assert job.table.read().count() > 0.9 * row_count


def test_rocksdb_state_store_produces_same_windows(data, tmp_path):
    job = SlidingStats(data.spark, str(tmp_path))
    with settings_applied(data.spark, ROCKSDB_SETTINGS):
        staging.run_with_backlog(job, data)
    assert list(tmp_path.glob("progress/state/0/0/*.changelog"))
    assert_matches_sql(job.result(), "stream_sliding_stats", data.folder)


def test_lag_percentiles_are_within_rank_error(data, tmp_path):
    columns, rows = run_reference_sql("decoded", data.folder)
    time_pairs = [
        (row[columns.index("sent_at")], row[columns.index("timestamp")]) for row in rows
    ]
    lags_by_hour = group_by_key(
        (start_of_hour(sent_at), (sent_at - event_time).total_seconds())
        for sent_at, event_time in time_pairs
        if event_time
    )
    hourly_stats = collect_records(
        run_with_restarts_and_crash(
            DeliveryLag, tmp_path, build_shuffled_replay(data.messages())
        ).result()
    )
    assert sorted(stats.sent_hour for stats in hourly_stats) == sorted(lags_by_hour)
    for stats in hourly_stats:
        lags = lags_by_hour[stats.sent_hour]
        assert (stats.n, stats.max_lag) == (len(lags), max(lags))
        for estimate, quantile in [
            (stats.p50, 0.5),
            (stats.p90, 0.9),
            (stats.p99, 0.99),
        ]:
            assert within_rank_error(estimate, lags, quantile)


def test_finds_heavy_hitters_with_more_stations_than_counters(spark, tmp_path):
    sent_counts = {"busy": 2000, "": 61, "on the line": 60, "quiet": 29}
    sent_counts |= {f"S{i}": 1 for i in range(6000 - sum(sent_counts.values()))}
    station_ids = [
        station_id for station_id, count in sent_counts.items() for _ in range(count)
    ] + [None] * 500
    messages = [
        message(offset, record(station_id, MIDNIGHT))
        for offset, station_id in enumerate(station_ids)
    ]
    job = run_with_restarts_and_crash(
        HeavyHitterStations,
        tmp_path,
        build_shuffled_replay(create_messages_df(spark, messages)),
    )
    heavy_hitters = collect_records(job.result())
    assert {row.station_id for row in heavy_hitters} == {"busy", "", "on the line"}
    for row in heavy_hitters:
        assert (
            row.total == 6000 and 0 <= sent_counts[row.station_id] - row.messages <= 15
        )
    assert job.summary.after(job.last_commit().number).count() <= job.counters + 1


@pytest.mark.parametrize("hours, stored, set_aside", [(0, "A", "B"), (9, "AB", "")])
def test_rows_beyond_allowed_lateness_go_to_late_table(
    spark, tmp_path, hours, stored, set_aside
):
    messages = [
        message(0, record("A", at(9))),
        message(1, record("B", at(-2)), sent_at=MIDNIGHT),
    ]
    replay = staging.message_replay(
        create_messages_df(spark, messages), F.col("msg_offset")
    )
    job = DeduplicateReadings(spark, str(tmp_path))
    job.disorder = hours * clock.MICROS_PER_HOUR
    for offset in range(2):
        replay.deliver(offset)
        job.run(replay.stream())
    assert_rows(job.result().select("station_id"), list(zip(stored)))
    assert_rows(job.too_late.read().select("station_id"), list(zip(set_aside)))


def test_poll_lateness_is_evaluated_per_feed(spark, tmp_path):
    polls = [*map(poll, range(900, 904), "abad"), poll(1, "c", feed_id=2)]
    replay = staging.response_replay(
        create_responses_df(spark, polls), F.col("poll_id") % 2
    )
    job = ChangedSnapshots(spark, str(tmp_path))
    for parity in range(2):
        replay.deliver(parity)
        job.run(replay.stream())
    assert_rows(
        job.result().select("poll_id", "skipped_before"), [(900, 0), (1, 0), (903, 1)]
    )
    assert_rows(job.too_late.read().select("poll_id", "body"), [(901, "b")])


def test_running_job_ingests_new_input_and_deletes_processed_files(spark, tmp_path):
    messages = [message(hour, record("A", at(hour))) for hour in range(2)]
    replay = staging.message_replay(
        create_messages_df(spark, messages), F.col("msg_offset")
    )

    class AutoReplayJob(DeduplicateReadings):
        def _cut(self):
            if self.result().count() == len(messages):
                raise KeyboardInterrupt
            super()._cut()
            for delivery_id in replay.waiting()[:1]:
                replay.deliver(delivery_id)

    with pytest.raises(KeyboardInterrupt):
        AutoReplayJob(spark, str(tmp_path)).run(
            replay.stream(), pace=TriggerPolicy(limit_seconds=300)
        )
    assert not spark.streams.active and not list(tmp_path.glob("intake/**/*.parquet"))


@contextmanager
def rows_read_below(folder):
    """Record the row count of each file under `folder` read through `DataFrameReader.parquet`."""
    original_parquet = DataFrameReader.parquet
    row_counts = []

    def parquet_spy(reader, *paths, **options):
        matching_paths = (Path(path) for path in paths if path.startswith(str(folder)))
        files = (file for path in matching_paths for file in path.rglob("*.parquet"))
        row_counts.extend(pq.read_metadata(file).num_rows for file in files)
        return original_parquet(reader, *paths, **options)

    with patch.object(DataFrameReader, "parquet", parquet_spy):
        yield row_counts


@pytest.mark.parametrize(
    "job_type, table, rows_a_batch",
    [
        (DailySummary, "ledger", 3),
        (TemperatureAnomalies, "normals", 1),
        (DeliveryReconciliation, "progress/waiting", 0),
    ],
)
def test_rows_read_per_batch_do_not_grow_with_history(
    spark, tmp_path, job_type, table, rows_a_batch
):
    hours = range(6)
    job = job_type(spark, str(tmp_path))
    messages = [
        message(hour, record(station_id, at(hour)))
        for hour in hours
        for station_id in "ABC"
    ]
    replay = staging.message_replay(
        create_messages_df(spark, messages), F.col("msg_offset")
    )
    sources = [replay]
    if job_type is DeliveryReconciliation:
        only_poll = poll(
            0, snapshot([station("A")], [reading("A")]), polled_at=MIDNIGHT
        )
        sources.insert(
            0,
            staging.response_replay(create_responses_df(spark, [only_poll]), F.lit(0)),
        )
        sources[0].deliver(0)
    else:
        job.seed(
            create_stored_df(spark, [record("A", at(-hour)) for hour in range(1, 121)])
        )

    # Other applications may be using the shared temp root too.
    temp_dir = Path(new_temp_folder(spark, "unused").removeprefix("file:")).parent
    batch_metrics = []
    for hour in hours:
        replay.deliver(hour)
        with rows_read_below(tmp_path / table) as row_counts:
            job.run(*(source.stream() for source in sources))
        batch_metrics.append((sum(row_counts), len(list(temp_dir.iterdir()))))
    assert batch_metrics[1:] == [(rows_a_batch, batch_metrics[0][1])] * 5


def test_result_is_empty_before_first_run(spark, tmp_path):
    assert HeatAlerts(spark, str(tmp_path)).result().isEmpty()


def test_temperature_anomalies_require_seeded_normals(data, tmp_path):
    with pytest.raises(RuntimeError, match="seed"):
        TemperatureAnomalies(data.spark, str(tmp_path)).run(
            data.messages(streaming=True)
        )
