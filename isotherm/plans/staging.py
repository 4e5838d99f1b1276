"""Helpers that stage a dataset in temporary tables, topics and landing folders for one plan."""

from pyspark.sql import Column, DataFrame, SparkSession

from isotherm import schemas
from isotherm.sources.dataset import Dataset
from isotherm.sources.parts import PartFolder
from isotherm.sources.replay import Replay, TimeSpans
from isotherm.sources.table import ReadingsTable, trial_table
from isotherm.sources.topic import FolderTopic
from isotherm.sources.workspace import new_temp_folder
from isotherm.streaming.job import StreamJob
from isotherm.streaming.ordering import OrderedJob
from isotherm.streaming.runner import TriggerPolicy


def new_table(
    spark: SparkSession, schema: str = schemas.STORED_SCHEMA
) -> ReadingsTable:
    """Return a temporary readings table that has not been provisioned yet."""
    return trial_table(spark, new_temp_folder(spark, "table"), schema)


def create_loaded_table(dataset: Dataset) -> ReadingsTable:
    """Create a readings table loaded with the dataset's stored readings."""
    table = new_table(dataset.spark)
    table.provision()
    table.load(dataset.stored())
    return table


def new_topic(spark: SparkSession) -> FolderTopic:
    """Create an empty temporary topic."""
    return FolderTopic(spark, new_temp_folder(spark, "topics"))


def create_loaded_topic(dataset: Dataset) -> FolderTopic:
    """Create a topic loaded with the dataset's messages, preserving partitions and offsets."""
    topic = new_topic(dataset.spark)
    topic.folder.append(dataset.messages())
    return topic


def message_replay(messages: DataFrame, delivery_key: Column) -> Replay:
    """Create a replay that delivers messages to a new topic, batched by `delivery_key`."""
    return Replay(messages, new_topic(messages.sparkSession).folder, delivery_key)


def response_replay(responses: DataFrame, delivery_key: Column) -> Replay:
    """Create a replay that delivers responses to a new folder, batched by `delivery_key`."""
    spark = responses.sparkSession
    landing = PartFolder(
        spark, new_temp_folder(spark, "landing"), schemas.RESPONSE_SCHEMA
    )
    return Replay(responses, landing, delivery_key)


def run_with_replay(
    job: StreamJob, dataset: Dataset, min_deliveries: int = 2
) -> DataFrame:
    """Replay messages through a job by time span, restarting it once, and return its result."""
    messages = dataset.messages()
    spans = TimeSpans.over([messages.select("sent_at")], min_deliveries)
    replay = message_replay(messages, spans.number("sent_at"))
    for delivery_ids in (range(1), range(1, spans.count)):
        for delivery_id in delivery_ids:
            replay.deliver(delivery_id)
        job.run(replay.folder.stream())
    return job.result()


def run_with_backlog(job: OrderedJob, dataset: Dataset) -> DataFrame:
    """Run a job on a dataset as its backlog, restart after one delivery and return the result."""
    readers = [
        {"responses": dataset.responses, "messages": dataset.messages}[name]
        for name in job.inputs
    ]
    job.batch_rows = min(
        job.batch_rows, sum(read().count() for read in readers) // 2 + 1
    )
    for limit_seconds in (0, None):
        streams = (read(streaming=True) for read in readers)
        job.run(*streams, pace=TriggerPolicy(limit_seconds=limit_seconds, drain=True))
    return job.result()
