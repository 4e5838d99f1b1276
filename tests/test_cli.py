"""Test the CLI end to end, invoking commands as a scheduler would."""

import json
import subprocess
import sys
import uuid
from datetime import date
from functools import partial
from inspect import signature
from pathlib import Path

import pytest

from isotherm import cli, schemas
from isotherm.ingest import poller
from isotherm.maintenance.retention import hourly_archive
from isotherm.sources import parts, responses
from isotherm.sources.dataset import Dataset
from isotherm.streaming.windows import ReportingSessions
from tests.building import (
    MIDNIGHT,
    at,
    poll,
    reading,
    create_responses_df,
    snapshot,
    station,
    create_stored_df,
    table,
)
from tests.comparing import assert_matches_sql, assert_rows
from tests.weather import SITES, add_temperature_offset, generate_weather_rows

BODY = snapshot([station("A"), station("B")], [reading("A", 33.0), reading("B")])
PUBLISH_DAY_COMMAND = (
    "publish-days 2025-03-18 --responses ~/landing --topics ~/topics --progress ~/runs"
)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a CLI runner that expands `~` to `tmp_path` and optionally returns the result."""
    table_args = f"--table cli.readings_{uuid.uuid4().hex} --location ~/table"

    def run_command(command, result=False):
        output_dir = f"{tmp_path}/{uuid.uuid4().hex}"
        args = [
            arg.replace("~", str(tmp_path))
            for arg in command.replace("TABLE", table_args).split()
        ]
        cli.main(args + ["--output", output_dir] * result, spark)
        return spark.read.parquet(output_dir) if result else None

    polls = [poll(1, BODY), poll(2, BODY), poll(3, BODY, status_code=503)]
    create_responses_df(spark, polls).write.parquet(str(tmp_path / "landing"))
    return run_command


def test_producer_and_consumer_resume_and_table_is_queryable(run, capsys):
    for _ in range(2):
        run(
            "produce --responses ~/landing --topics ~/topics --progress ~/producer --drain"
        )
        run("consume --topics ~/topics TABLE --progress ~/consumer --drain")
    assert_rows(
        run("read TABLE", result=True).select("station_id"), [("A",), ("B",)] * 2
    )
    hottest_df = run("report hottest-stations TABLE", result=True)
    assert_rows(hottest_df.select("place", "station_id"), [(1, "A"), (2, "B")])
    run("provision TABLE")
    assert "|temperature|double" in capsys.readouterr().out


def test_maintenance_commands_run_on_same_table(run, spark, tmp_path):
    report_df = run(PUBLISH_DAY_COMMAND, result=True)
    assert_rows(report_df.select("polls", "failed", "messages"), [(3, 1, 4)])
    lost_messages_df = run(
        "report lost-messages --responses ~/landing --topics ~/topics", result=True
    )
    assert_rows(
        lost_messages_df.select("station_id", "delivered", "missing"),
        [("A", 2, 0), ("B", 2, 0)],
    )
    run("catch-up --topics ~/topics TABLE")
    assert run("backfill --responses ~/landing TABLE", result=True).isEmpty()
    assert_rows(
        run("merge TABLE --topics ~/topics --target ~/keyed", result=True),
        [("kept", 2)],
    )
    run("copy TABLE --target ~/daily")
    run("retain --daily ~/daily --archive ~/hourly --before 2025-03-19T01:00")
    hourly_df = hourly_archive(spark, str(tmp_path / "hourly")).read()
    assert_rows(
        hourly_df.select("station_id", "hour_start"), [("A", MIDNIGHT), ("B", MIDNIGHT)]
    )


def test_published_offsets_are_contiguous_and_unique(run):
    run("publish --responses ~/landing --topics ~/topics")
    run(PUBLISH_DAY_COMMAND)
    run("produce --responses ~/landing --topics ~/topics --progress ~/producer --drain")
    partitions = run("report offsets --topics ~/topics", result=True).collect()
    assert sum(partition.messages for partition in partitions) == 3 * 4
    for partition in partitions:
        assert (partition.first_offset, partition.gaps) == (0, 0)
        assert partition.last_offset == partition.messages - 1


def test_runs_streaming_job_and_reads_result(run):
    run("publish --responses ~/landing --topics ~/topics")
    run("stream current-conditions --folder ~/job --topics ~/topics --drain")
    conditions_df = run("result current-conditions --folder ~/job", result=True)
    assert_rows(
        conditions_df.select("station_id", "temperature"), [("A", 33.0), ("B", 25.0)]
    )


def test_polled_feeds_are_ingested_and_appear_in_as_of_reports(
    run, tmp_path, monkeypatch
):
    stub_responses = {"https://feed.example/now": (200, json.dumps(BODY))}
    monkeypatch.setattr(
        poller, "run_poller", partial(poller.run_poller, client=stub_responses.get)
    )
    (tmp_path / "feeds.csv").write_text("feed_id,url\n7,https://feed.example/now\n")
    run("poll --feeds ~/feeds.csv --responses ~/polled --progress ~/poller --drain")
    run("ingest --responses ~/polled --topics ~/topics TABLE --progress ~/progress")
    latest_df = run("report latest TABLE --at 2025-03-19T03:00", result=True)
    assert_rows(latest_df.select("temperature", "stale"), [(33.0, True), (25.0, True)])
    assert (
        run("report day-ahead TABLE --at 2025-03-19T16:00Z", result=True).count()
        == 2 * 24
    )
    claims_df = run(
        "report station-claims --responses ~/polled --topics ~/topics", result=True
    )
    assert_rows(
        claims_df.select("station_id", "status"), [("A", "same"), ("B", "same")]
    )
    with pytest.raises(SystemExit, match="--at"):
        run("report latest TABLE")


def test_saved_fault_model_detects_fault_on_unlabelled_day(run, spark, tmp_path):
    rows = add_temperature_offset(generate_weather_rows(), 4, at(30), at(42), "S9")
    faulty_stations = ("S2", "S7", "S12")
    for station_id in faulty_stations:
        rows = add_temperature_offset(rows, 4, at(6), at(18), station_id)
    labels = [
        (n, station_id, date(2025, 3, 19), station_id in faulty_stations)
        for n, station_id in enumerate(SITES)
    ]
    create_stored_df(spark, rows).write.parquet(str(tmp_path / "table"))
    table(spark, labels, schemas.FAULT_LABEL_SCHEMA).write.parquet(
        str(tmp_path / "labels")
    )
    run("train-faults TABLE --labels ~/labels --model ~/model")
    flagged_df = run("score-faults TABLE --model ~/model", result=True).filter(
        "score > 0.5"
    )
    expected = [
        ("S9", date(2025, 3, 20)),
        *((station_id, date(2025, 3, 19)) for station_id in faulty_stations),
    ]
    assert_rows(flagged_df.select("station_id", "local_day"), expected)


def test_runs_plan_by_name(run, awkward_dir):
    health_df = run(f"plan table_health {awkward_dir}", result=True)
    assert_matches_sql(health_df, "table_health", awkward_dir)


def test_missing_topic_option_exits_with_error(run):
    with pytest.raises(SystemExit, match="--brokers or --topics"):
        run("publish --responses ~/landing")


@pytest.mark.parametrize(
    "line",
    ["report health TABLE", "repair --daily ~/typo", "result sessions --folder ~/typo"],
)
def test_nonexistent_directory_exits_with_error(run, line):
    with pytest.raises(SystemExit, match="no table|no job"):
        run(line)


@pytest.mark.parametrize("name", cli.REPORTS)
def test_report_requires_only_registered_inputs(name):
    parameters = signature(cli.REPORTS[name]).parameters.values()
    required = {
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    }
    assert required <= cli.REPORT_INPUTS.keys()


def test_job_state_is_readable_from_another_process(spark, awkward_dir, tmp_path):
    job_dir = str(tmp_path / "job")
    output_dir = str(tmp_path / "result")
    ReportingSessions(spark, job_dir).run(
        Dataset(spark, awkward_dir).messages(streaming=True)
    )
    command = [
        "-m",
        "isotherm",
        "result",
        "sessions",
        "--folder",
        job_dir,
        "--output",
        output_dir,
    ]
    repo_root = Path(__file__).parents[1]
    subprocess.run([sys.executable, *command], cwd=repo_root, check=True, timeout=300)
    assert_matches_sql(
        spark.read.parquet(output_dir), "stream_reporting_sessions", awkward_dir
    )


@pytest.mark.parametrize(
    "job, statement",
    [
        ("drop-repeats", "stream_drop_repeats"),
        ("sliding-stats", "stream_sliding_stats"),
        ("sessions", "stream_reporting_sessions"),
        ("heat-alerts", "stream_heat_alerts"),
        ("changed-snapshots", "stream_changed_snapshots"),
        ("delivery-match", "stream_delivery_match"),
    ],
)
def test_small_batches_lose_no_events_when_backlog_files_overlap_in_time(
    run, spark, tmp_path, awkward_dir, monkeypatch, job, statement
):
    dataset = Dataset(spark, awkward_dir)
    original_stream_files = parts.stream_files
    dataset.responses().repartition(3).write.parquet(str(tmp_path / "backlog"))
    dataset.messages().repartition(3).write.parquet(
        str(tmp_path / "topics" / "air_temperature")
    )

    def stream_one_file_per_batch(spark, path, schema, batch_bytes=1, **options):
        return original_stream_files(spark, path, schema, batch_bytes and 1, **options)

    for module in (parts, responses):
        monkeypatch.setattr(module, "stream_files", stream_one_file_per_batch)
    stream_job = cli.STREAM_JOBS[job](spark, str(tmp_path / "job"))
    event_count = stream_job.events(
        *(getattr(dataset, name)() for name in stream_job.inputs)
    ).count()
    input_args = "--responses ~/backlog --topics ~/topics"
    run(
        f"stream {job} {input_args} --folder ~/job --drain --batch-rows {event_count // 4 + 1}"
    )
    assert (tmp_path / "job/intake/progress/commits/2").exists()
    assert stream_job.last_commit().number >= 3
    assert_matches_sql(
        run(f"result {job} --folder ~/job", result=True), statement, awkward_dir
    )
    assert run(f"result {job} --folder ~/job --too-late", result=True).isEmpty()
