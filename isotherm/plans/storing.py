"""Runs of the consumer and of the whole flow. Each returns what it then finds in the table."""

from datetime import UTC, datetime

import pyarrow as pa
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm import schemas
from isotherm.functions import clock
from isotherm.ingest import consumer, flow
from isotherm.operators.joins import join_lookup
from isotherm.operators.messages import decode
from isotherm.plans import staging
from isotherm.schemas import POSITION_FIELDS, READING_FIELDS
from isotherm.sources.dataset import Dataset
from isotherm.sources.replay import TimeSpans
from isotherm.sources.responses import archive_responses
from isotherm.sources.table import with_random_ids
from isotherm.sources.workspace import materialize, new_temp_folder
from isotherm.streaming.routing import ExactlyOnceStore, Quarantine
from isotherm.streaming.runner import DRAIN, Batch

# At the consumer's first start, the topic holds the messages sent before this instant.
CONSUMER_STOP_TIME = datetime(2025, 3, 22, tzinfo=UTC)


class PlannedCrash(RuntimeError):
    """Raised on purpose, to rehearse a recovery."""


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message's position and six typed fields, null where unusable."""
    return decode(Dataset(spark, data_dir).messages(), *POSITION_FIELDS)


def struct_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message as six columns, with its envelope dropped."""
    return decode(Dataset(spark, data_dir).messages())


def row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decoded message under a fresh version-4 UUID, as the consumer would store it."""
    return with_random_ids(struct_expand(spark, data_dir)).select(
        *schemas.STORED_FIELDS
    )


def topic_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe to a topic that is already filled; per partition, which offsets were received."""
    job = ExactlyOnceStore(spark, new_temp_folder(spark, "subscriber"))
    job.run(staging.create_loaded_topic(Dataset(spark, data_dir)).subscribe())
    return (
        job.result()
        .groupBy("partition_id")
        .agg(
            F.count("*").alias("messages"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
    )


def table_provision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provision and fill the table, provision it again, and describe its columns."""
    table = staging.create_loaded_table(Dataset(spark, data_dir))
    table.provision()
    return table.describe()


def table_read_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the table and read every row and column back by the table's name."""
    return staging.create_loaded_table(Dataset(spark, data_dir)).read()


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the topic's backlog to the filled table; only earlier rows have an `old_id`."""
    data = Dataset(spark, data_dir)
    table = staging.create_loaded_table(data)
    file = F.col("_metadata.file_name").alias("file")
    # An append only adds files, so their names tell old rows from new without shuffling the table.
    earlier = materialize(
        table.read().select(file, F.lit(True).alias("old")).distinct()
    )
    consumer.store_backlog(data.messages(), table)
    rows = join_lookup(table.read().select("*", file), earlier, ["file"], "left")
    return rows.select(
        F.when(F.col("old"), F.col("id")).alias("old_id"), *READING_FIELDS
    )


def store_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the whole topic into an empty table."""
    messages = Dataset(spark, data_dir).messages(streaming=True)
    table = staging.new_table(spark)
    consumer.run_consumer(messages, table, new_temp_folder(spark, "progress"), DRAIN)
    return table.read()


def store_topic_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start the consumer on part of the topic, on all of it, and once more with nothing new.

    Each start stamps its number on the rows that it stores.
    """
    arrives_for_run = F.when(F.col("sent_at") < CONSUMER_STOP_TIME, 1).otherwise(2)
    topic = staging.message_replay(Dataset(spark, data_dir).messages(), arrives_for_run)
    table = staging.new_table(spark, f"{schemas.STORED_SCHEMA}, stored_in_run INT")
    progress = new_temp_folder(spark, "progress")
    for run in (1, 2, 3):
        if str(run) in topic.waiting():
            topic.deliver(run)
        stamped = topic.folder.stream().withColumn("stored_in_run", F.lit(run))
        consumer.run_consumer(stamped, table, progress, DRAIN, keep=("stored_in_run",))
    return table.read().drop("id")


def batch_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give a running consumer one day of messages at a time, then none, and record each batch."""
    topic = staging.message_replay(
        Dataset(spark, data_dir).messages(), clock.utc_day("sent_at")
    )
    table = staging.new_table(spark)
    days = [*topic.waiting(), None]
    ledger = []

    def record(report: consumer.BatchReport) -> None:
        ledger.append(
            {
                "batch_no": report.batch_id,
                "sent_day": days[report.batch_id],
                "row_count": report.row_count,
                "written": report.written,
                "table_rows": table.read().count(),
            }
        )

    progress = new_temp_folder(spark, "progress")
    query = consumer.start_consumer(topic.stream(), table, progress, on_batch=record)
    try:
        for number, day in enumerate(days):
            topic.deliver(day)
            # The first wait may end on a listing that began just before the delivery.
            while len(ledger) <= number:
                query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    schema = "batch_no INT, sent_day DATE, row_count BIGINT, written BOOLEAN, table_rows BIGINT"
    return spark.createDataFrame(pa.Table.from_pylist(ledger), schema)


def batch_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The row count that the consumer reports for each batch of `batch_ledger`."""
    return batch_ledger(spark, data_dir).select("batch_no", "row_count")


def empty_batch_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many batches of `batch_ledger` were written and skipped, and the rows in them."""
    batches = batch_ledger(spark, data_dir).groupBy("written")
    return batches.agg(
        F.count("*").alias("batches"), F.sum("row_count").alias("row_count")
    )


def store_topic_exactly_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic in batches, crash between the second one's write and commit, and go on."""
    messages = Dataset(spark, data_dir).messages()
    spans = TimeSpans.over([messages.select("sent_at")], at_least=3)
    topic = staging.message_replay(messages, spans.number("sent_at"))
    folder = new_temp_folder(spark, "exactly-once")

    def crash(batch: Batch) -> None:
        raise PlannedCrash(f"after writing batch {batch.number}")

    topic.deliver(0)
    ExactlyOnceStore(spark, folder).run(topic.folder.stream())
    topic.deliver(1)
    try:
        ExactlyOnceStore(spark, folder, after_write=crash).run(topic.folder.stream())
    except StreamingQueryException as failure:
        if PlannedCrash.__name__ not in str(failure):
            raise
    for rest in range(2, spans.count):
        topic.deliver(rest)
    restarted = ExactlyOnceStore(spark, folder)
    restarted.run(topic.folder.stream())
    return restarted.result().drop("id")


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the complete messages of the topic, and return those that were quarantined."""
    job = Quarantine(spark, new_temp_folder(spark, "quarantine"))
    job.run(Dataset(spark, data_dir).messages(streaming=True))
    return job.result()


def ingest_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed responses through the topic into an empty table."""
    responses = Dataset(spark, data_dir).responses(streaming=True)
    topic = staging.new_topic(spark)
    table = staging.new_table(spark)
    return flow.run_ingest(
        responses, topic, table, new_temp_folder(spark, "progress")
    ).drop("id")


def load_response_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the responses as JSON text files, and load those straight into an empty table."""
    archive = new_temp_folder(spark, "archive")
    table = staging.new_table(spark)
    archive_responses(Dataset(spark, data_dir).responses(), archive)
    flow.load_archive(archive, table)
    return table.read().drop("id")
