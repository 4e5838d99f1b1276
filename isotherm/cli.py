"""Command-line interface with one subcommand per job, for use with a scheduler or spark-submit.

A failed job raises an exception, so the process exits with a non-zero status.
"""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from inspect import signature

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession

from isotherm import schemas
from isotherm.analytics import maps, neighbours, sketches, summaries, timeseries
from isotherm.audits import feeds, reconciliation
from isotherm.audits.table import id_variants, table_health
from isotherm.audits.topic import (
    clock_errors,
    offset_audit,
    schema_drift,
    station_claims,
)
from isotherm.functions.clock import LOCAL_ZONE, MICROS_PER_SECOND
from isotherm.ingest import consumer, flow, poller, producer
from isotherm.maintenance import (
    backfill,
    identities,
    layout,
    merge,
    retention,
    stations,
)
from isotherm.maintenance.coordinates import repair_coordinates
from isotherm.maintenance.curation import curate
from isotherm.maintenance.export import export
from isotherm.maintenance.salvage import salvaged_readings
from isotherm.models import (
    clusters,
    cycles,
    faults,
    forecasts,
    gaps,
    homogenisation,
    imputation,
    kriging,
    patterns,
    trends,
)
from isotherm.plans import all_plans
from isotherm.session import build_session
from isotherm.sources.parts import PartFolder
from isotherm.sources.responses import read_responses, stream_responses
from isotherm.sources.table import NAMESPACE, TABLE_NAME, ReadingsTable, cassandra_table
from isotherm.sources.topic import TOPIC_NAME, FolderTopic, KafkaTopic, Topic
from isotherm.sources.versioned import VersionedTable
from isotherm.streaming import (
    alerts,
    delivery,
    repeats,
    routing,
    serving,
    traffic,
    windows,
)
from isotherm.streaming.ordering import MAX_OUT_OF_ORDERNESS, OrderedJob
from isotherm.streaming.runner import UNTIL_STOPPED, TriggerPolicy

STREAM_JOBS = {
    "exactly-once": routing.ExactlyOnceStore,
    "quarantine": routing.Quarantine,
    "late-routing": routing.LateRouting,
    "drop-repeats": repeats.DeduplicateReadings,
    "changed-snapshots": repeats.ChangedSnapshots,
    "sliding-stats": windows.SlidingStats,
    "sessions": windows.ReportingSessions,
    "heat-alerts": alerts.HeatAlerts,
    "departures": alerts.TemperatureAnomalies,
    "current-conditions": serving.CurrentConditions,
    "daily-summary": serving.DailySummary,
    "delivery-match": delivery.DeliveryReconciliation,
    "delivery-lag": traffic.DeliveryLag,
    "chatty-stations": traffic.HeavyHitterStations,
}

# Each report's inputs are resolved from `REPORT_INPUTS` by parameter name.
REPORTS = {
    "deliveries": producer.delivery_report,
    "outages": feeds.feed_outages,
    "stale-snapshots": feeds.stale_snapshots,
    "availability": feeds.station_availability,
    "revisions": feeds.reading_revisions,
    "catalogue-changes": feeds.catalogue_changes,
    "lineage": feeds.station_lineage,
    "offsets": offset_audit,
    "schema-drift": schema_drift,
    "clock-errors": clock_errors,
    "station-claims": station_claims,
    "salvage": salvaged_readings,
    "lost-messages": reconciliation.responses_against_topic,
    "lost-rows": reconciliation.topic_against_table,
    "health": table_health,
    "id-variants": id_variants,
    "latest": summaries.latest_conditions,
    "hourly-stats": summaries.hourly_station_stats,
    "daily-extremes": summaries.daily_station_extremes,
    "normals": summaries.diurnal_normals,
    "hottest-stations": summaries.hottest_stations,
    "heat-waves": summaries.heat_waves,
    "quantiles": sketches.temperature_quantiles,
    "time-weighted": timeseries.time_weighted_daily,
    "rolling-day": timeseries.rolling_day_stats,
    "gaps": timeseries.reporting_gaps,
    "resample": timeseries.regular_resample,
    "quality-flags": timeseries.reading_quality_flags,
    "smoothing": timeseries.exponential_smoothing,
    "nearest-stations": neighbours.nearest_stations,
    "neighbour-check": neighbours.neighbour_check,
    "neighbour-correlation": neighbours.neighbour_correlation,
    "map": maps.temperature_map,
    "kriged-map": kriging.kriged_map,
    "variogram": kriging.variogram_report,
    "map-validation": kriging.cross_validation,
    "areas": maps.area_rollup,
    "heat-regions": maps.heat_regions,
    "levels": cycles.station_levels,
    "daily-cycles": cycles.diurnal_fit,
    "trends": trends.station_trends,
    "patterns": patterns.weather_patterns,
    "microclimates": clusters.climate_clusters,
    "level-shifts": homogenisation.level_shifts,
    "homogenised": homogenisation.homogenise,
    "next-hour": forecasts.forecast_next_hour,
    "day-ahead": forecasts.forecast_day_ahead,
    "imputation": imputation.impute_from_neighbours,
    "gap-filled": gaps.gap_filled_hours,
    "fault-backtest": faults.score_labels,
}

OptionAdder = Callable[[ArgumentParser], object]
Handler = Callable[[SparkSession, Namespace], DataFrame | None]
_COMMANDS: dict[str, tuple[Handler, Sequence[OptionAdder]]] = {}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one subcommand, and show or save its result if it has one."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("isotherm").setLevel(logging.INFO)
    result_df = args.handler(spark or build_session(), args)
    if result_df is None:
        return
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=False)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="isotherm", description="Weather-station jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for add_option in options:
            add_option(subparser)
    return parser


def _register_command(name: str, *options: OptionAdder) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


def _option(*flags: str, **kwargs) -> OptionAdder:
    return lambda parser: parser.add_argument(*flags, **kwargs)


def _folder_option(flag: str, help_text: str, required: bool = True) -> OptionAdder:
    return _option(flag, required=required, metavar="FOLDER", help=help_text)


def _add_topic_options(parser: ArgumentParser) -> None:
    backend_group = parser.add_mutually_exclusive_group()
    backend_group.add_argument("--brokers", help="Kafka bootstrap servers")
    backend_group.add_argument(
        "--topics", metavar="FOLDER", help="a folder that stands in for the broker"
    )
    parser.add_argument("--topic", default=TOPIC_NAME, help="default: %(default)s")


def _add_table_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--table", default=f"{NAMESPACE}.{TABLE_NAME}", help="default: %(default)s"
    )
    backend_group = parser.add_mutually_exclusive_group()
    backend_group.add_argument(
        "--location", metavar="FOLDER", help="where the table's Parquet files are"
    )
    backend_group.add_argument(
        "--cassandra", metavar="HOST", help="keep the table in Cassandra instead"
    )


def _trigger_options(default: TriggerPolicy) -> OptionAdder:
    def add_options(parser: ArgumentParser) -> None:
        add_seconds_option = partial(parser.add_argument, type=float, metavar="SECONDS")
        add_seconds_option(
            "--pause", default=default.pause_seconds, help="between looks for new input"
        )
        add_seconds_option(
            "--limit", default=default.limit_seconds, help="after which the run ends"
        )
        parser.add_argument(
            "--drain", action="store_true", help="take what is there, then stop"
        )

    return add_options


def _add_output_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", metavar="FOLDER", help="write the whole result to a new folder"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="else print this many"
    )


_FORMAT_OPTION = _option(
    "--format", default="parquet", choices=("parquet", "json"), help="of responses"
)
_RESPONSE_OPTIONS = (
    _folder_option("--responses", "where polled responses land"),
    _FORMAT_OPTION,
)
_INPUT_OPTIONS = (
    _folder_option("--responses", "where polled responses land", required=False),
    _FORMAT_OPTION,
    _add_topic_options,
    _add_table_options,
)
_CHECKPOINT_OPTION = _folder_option(
    "--progress", "where progress is recorded for a restart"
)
_TARGET_OPTION = _folder_option("--target", "the table to write")
_DAILY_TABLE_OPTION = _folder_option("--daily", "a table made by copy")


def _get_topic(spark: SparkSession, args: Namespace) -> Topic:
    if args.brokers:
        return KafkaTopic(spark, args.brokers, args.topic)
    if not args.topics:
        raise SystemExit("this job needs --brokers or --topics")
    return FolderTopic(spark, args.topics, args.topic)


def _messages(spark: SparkSession, args: Namespace) -> DataFrame:
    return _get_topic(spark, args).read()


def _get_readings_table(spark: SparkSession, args: Namespace) -> ReadingsTable:
    if args.cassandra:
        return cassandra_table(spark, args.cassandra, args.table)
    return ReadingsTable(spark, args.table, args.location)


def _stored(spark: SparkSession, args: Namespace) -> DataFrame:
    table = _get_readings_table(spark, args)
    if not table.exists():
        raise SystemExit(f"there is no table at {table.location or table.name}")
    # Without a metastore, every new session has to register the table again.
    table.provision()
    return table.read()


def _get_daily_table(spark: SparkSession, args: Namespace) -> VersionedTable:
    table = layout.daily_table(spark, args.daily)
    if not table.current().number:
        raise SystemExit(f"there is no table at {args.daily}")
    return table


def _read_responses(
    spark: SparkSession, args: Namespace, read=read_responses
) -> DataFrame:
    if not args.responses:
        raise SystemExit("this job needs --responses")
    return read(spark, args.responses, args.format)


def _get_trigger_config(args: Namespace) -> TriggerPolicy:
    return TriggerPolicy(args.pause, args.limit, args.drain)


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=LOCAL_ZONE)


def _get_reference_time(spark: SparkSession, args: Namespace) -> datetime:
    if not args.at:
        raise SystemExit("this job needs --at")
    return args.at


def _labels(spark: SparkSession, args: Namespace) -> DataFrame:
    if not args.labels:
        raise SystemExit("this job needs --labels")
    return spark.read.schema(schemas.FAULT_LABEL_SCHEMA).parquet(args.labels)


REPORT_INPUTS = {
    "responses": _read_responses,
    "messages": _messages,
    "stored": _stored,
    "labels": _labels,
    "versions": lambda spark, args: stations.build_station_versions(
        _read_responses(spark, args)
    ),
    "moment": _get_reference_time,
    "cutoff": _get_reference_time,
    "first_day": lambda spark, args: _get_reference_time(spark, args)
    .astimezone(LOCAL_ZONE)
    .date(),
}


@_register_command(
    "poll",
    _option(
        "--feeds", required=True, metavar="CSV", help="with the header feed_id,url"
    ),
    _folder_option("--responses", "where polled responses land"),
    _CHECKPOINT_OPTION,
    _trigger_options(producer.DEFAULT_PRODUCER_TRIGGER),
)
def _run_poll(spark: SparkSession, args: Namespace) -> None:
    """Poll every feed repeatedly and write the responses to the landing folder."""
    feeds_df = spark.read.csv(
        args.feeds, schemas.FEED_SCHEMA, header=True, enforceSchema=False
    )
    landing_folder = PartFolder(spark, args.responses, schemas.RESPONSE_SCHEMA)
    poller.run_poller(
        feeds_df, landing_folder, args.progress, _get_trigger_config(args)
    )


@_register_command("publish", *_RESPONSE_OPTIONS, _add_topic_options)
def _run_publish(spark: SparkSession, args: Namespace) -> None:
    """Publish all landed responses in one batch."""
    producer.publish(_read_responses(spark, args), _get_topic(spark, args))


@_register_command(
    "publish-days",
    _option("days", nargs="+", type=date.fromisoformat, metavar="YYYY-MM-DD"),
    *_RESPONSE_OPTIONS,
    _add_topic_options,
    _CHECKPOINT_OPTION,
    _add_output_options,
)
def _run_publish_days(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the unsent responses for the given UTC days and report deliveries per feed."""
    responses_df = _read_responses(spark, args)
    topic = _get_topic(spark, args)
    return producer.publish_days(responses_df, topic, args.days, args.progress)


@_register_command(
    "produce",
    *_RESPONSE_OPTIONS,
    _add_topic_options,
    _CHECKPOINT_OPTION,
    _trigger_options(producer.DEFAULT_PRODUCER_TRIGGER),
)
def _run_produce(spark: SparkSession, args: Namespace) -> None:
    """Publish responses as their files land."""
    responses_df = _read_responses(spark, args, stream_responses)
    producer.run_producer(
        responses_df, _get_topic(spark, args), args.progress, _get_trigger_config(args)
    )


@_register_command(
    "consume",
    _add_topic_options,
    _add_table_options,
    _CHECKPOINT_OPTION,
    _trigger_options(UNTIL_STOPPED),
)
def _run_consume(spark: SparkSession, args: Namespace) -> None:
    """Stream messages from the topic into the table."""
    messages_df = _get_topic(spark, args).subscribe()
    consumer.run_consumer(
        messages_df,
        _get_readings_table(spark, args),
        args.progress,
        _get_trigger_config(args),
    )


@_register_command(
    "ingest",
    *_RESPONSE_OPTIONS,
    _add_topic_options,
    _add_table_options,
    _CHECKPOINT_OPTION,
    _add_output_options,
)
def _run_ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest new responses into the table via the topic, then read the table."""
    responses_df = _read_responses(spark, args, stream_responses)
    return flow.run_ingest(
        responses_df,
        _get_topic(spark, args),
        _get_readings_table(spark, args),
        args.progress,
    )


@_register_command("provision", _add_table_options, _add_output_options)
def _run_provision(spark: SparkSession, args: Namespace) -> DataFrame:
    """Create the namespace and table if they do not exist, then describe the table."""
    table = _get_readings_table(spark, args)
    table.provision()
    return table.describe()


@_register_command("read", _add_table_options, _add_output_options)
def _read(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read every row and column of the table."""
    return _stored(spark, args)


@_register_command(
    "report",
    _option("name", choices=REPORTS, metavar="NAME", help="one of: %(choices)s"),
    *_INPUT_OPTIONS,
    _folder_option("--labels", "verdicts on station days, as Parquet", required=False),
    _option(
        "--at",
        type=_instant,
        help="the moment of a report, or from which a model predicts",
    ),
    _add_output_options,
)
def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute a report from the landed responses, the topic or the table."""
    report = REPORTS[args.name]
    input_names = [
        name for name in signature(report).parameters if name in REPORT_INPUTS
    ]
    return report(**{name: REPORT_INPUTS[name](spark, args) for name in input_names})


@_register_command(
    "train-faults",
    _add_table_options,
    _folder_option("--labels", "verdicts on station days, as Parquet"),
    _folder_option("--model", "a new folder for the model"),
)
def _run_train_faults(spark: SparkSession, args: Namespace) -> None:
    """Train a sensor fault classifier on labelled station days and save the model."""
    model = faults.train(_stored(spark, args), _labels(spark, args))
    if model is None:
        raise SystemExit("the labels must hold both faulty and sound days")
    model.save(args.model)


@_register_command(
    "score-faults",
    _add_table_options,
    _folder_option("--model", "made by train-faults"),
    _add_output_options,
)
def _run_score_faults(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute the fault score and main symptom for each station day."""
    return faults.build_watchlist(
        _stored(spark, args), LogisticRegressionModel.load(args.model)
    )


@_register_command("catch-up", _add_topic_options, _add_table_options)
def _run_catch_up(spark: SparkSession, args: Namespace) -> None:
    """Append all messages on the topic to the table in one batch."""
    consumer.store_backlog(_messages(spark, args), _get_readings_table(spark, args))


@_register_command("load-files", *_RESPONSE_OPTIONS, _add_table_options)
def _run_load_files(spark: SparkSession, args: Namespace) -> None:
    """Load archived responses directly into the table."""
    flow.load_archive(args.responses, _get_readings_table(spark, args), args.format)


@_register_command("republish", _add_table_options, _add_topic_options)
def _run_republish(spark: SparkSession, args: Namespace) -> None:
    """Republish the entire table to a topic."""
    producer.republish(_stored(spark, args), _get_topic(spark, args))


@_register_command(
    "backfill", *_RESPONSE_OPTIONS, _add_table_options, _add_output_options
)
def _run_backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill polled readings that are missing from the table."""
    return backfill.backfill(
        _read_responses(spark, args), _get_readings_table(spark, args)
    )


@_register_command("compact", _add_table_options, _TARGET_OPTION)
def _run_compact(spark: SparkSession, args: Namespace) -> None:
    """Write the table partitioned by day, dropping duplicate and invalid rows."""
    layout.compact(_stored(spark, args), args.target)


@_register_command(
    "merge", _add_table_options, _add_topic_options, _TARGET_OPTION, _add_output_options
)
def _merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert the topic into a table keyed by station and time, seeding it on first use."""
    target = merge.keyed_table(spark, args.target)
    merge.seed(target, _stored(spark, args))
    version = merge.merge_messages(target, _messages(spark, args))
    return merge.get_merge_outcome(target, version).groupBy("action").count()


@_register_command(
    "curate",
    _add_table_options,
    _add_topic_options,
    _TARGET_OPTION,
    _add_output_options,
)
def _run_curate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean and combine the table and topic into a validated table, quarantining rejected rows."""
    return curate(_stored(spark, args), _messages(spark, args), args.target).read()


@_register_command(
    "export",
    _add_table_options,
    _folder_option("--target", "a new folder for script and files"),
)
def _run_export(spark: SparkSession, args: Namespace) -> None:
    """Export the table as a CQL schema script and CSV files for bulk loading into a database."""
    export(_stored(spark, args), args.target)


@_register_command("copy", _add_table_options, _TARGET_OPTION)
def _run_copy(spark: SparkSession, args: Namespace) -> None:
    """Create a working copy of the table, partitioned by day, for the repair and retain commands."""
    layout.create_working_copy(_stored(spark, args), args.target)


@_register_command("repair", _DAILY_TABLE_OPTION, _add_output_options)
def _run_repair(spark: SparkSession, args: Namespace) -> DataFrame:
    """Correct rows that have another station's name and location."""
    return identities.repair_identities(_get_daily_table(spark, args))


@_register_command("repair-coordinates", _DAILY_TABLE_OPTION, _add_output_options)
def _run_repair_coordinates(spark: SparkSession, args: Namespace) -> DataFrame:
    """Correct missing, swapped, zero and out-of-range coordinates."""
    return repair_coordinates(_get_daily_table(spark, args))


@_register_command(
    "retain",
    _DAILY_TABLE_OPTION,
    _folder_option("--archive", "the hourly archive"),
    _option(
        "--before",
        required=True,
        type=_instant,
        help="ISO 8601; local time without offset",
    ),
)
def _run_retain(spark: SparkSession, args: Namespace) -> None:
    """Move old rows into an hourly archive and print the folders that can now be deleted."""
    raw_table = _get_daily_table(spark, args)
    retention.archive_and_purge(
        raw_table, retention.hourly_archive(spark, args.archive), args.before
    )
    print(*raw_table.superseded(), sep="\n")


@_register_command("stations", *_RESPONSE_OPTIONS, _TARGET_OPTION, _add_output_options)
def _run_stations(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the versioned station dimension."""
    return stations.rebuild_station_dimension(
        _read_responses(spark, args), args.target
    ).read()


_STREAM_JOB_OPTIONS = (
    _option("job", choices=STREAM_JOBS),
    _folder_option("--folder", "the job's state and output"),
)


@_register_command(
    "stream",
    *_STREAM_JOB_OPTIONS,
    *_INPUT_OPTIONS,
    _trigger_options(UNTIL_STOPPED),
    _option(
        "--disorder",
        type=int,
        default=MAX_OUT_OF_ORDERNESS // MICROS_PER_SECOND,
        metavar="SECONDS",
        help="how far behind processed input new rows may be; default: %(default)s",
    ),
    _option(
        "--batch-rows",
        type=int,
        metavar="ROWS",
        help="of a backlog that is cut by time",
    ),
)
def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job. Jobs that need historical data are seeded from the table."""
    job = STREAM_JOBS[args.job](spark, args.folder)
    if isinstance(job, OrderedJob):
        job.disorder, job.batch_rows = (
            args.disorder * MICROS_PER_SECOND,
            args.batch_rows or job.batch_rows,
        )
    if isinstance(job, alerts.TemperatureAnomalies | serving.DailySummary):
        job.seed(_stored(spark, args))
    stream_factories = {
        "responses": lambda: _read_responses(spark, args, stream_responses),
        "messages": lambda: _get_topic(spark, args).subscribe(),
    }
    job.run(
        *(stream_factories[name]() for name in job.inputs),
        pace=_get_trigger_config(args),
    )


@_register_command(
    "result",
    *_STREAM_JOB_OPTIONS,
    _option(
        "--too-late", action="store_true", help="read the rows that it had to set aside"
    ),
    _add_output_options,
)
def _run_result(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the current output of a streaming job."""
    job = STREAM_JOBS[args.job](spark, args.folder)
    if job.last_commit().number < 0:
        raise SystemExit(f"no job has finished a batch in {args.folder}")
    if args.too_late and not isinstance(job, OrderedJob):
        raise SystemExit(f"no row is ever too late for {args.job}")
    return job.too_late.read() if args.too_late else job.result()


@_register_command(
    "plan",
    _option("name", choices=all_plans(), metavar="NAME", help="one of: %(choices)s"),
    _option("dataset", metavar="FOLDER"),
    _add_output_options,
)
def _plan(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a report, a model or a job simulation against a dataset folder."""
    return all_plans()[args.name](spark, args.dataset)
