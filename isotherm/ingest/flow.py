"""Pipelines that load landed responses into the readings table, directly or through a topic."""

from pyspark.sql import DataFrame

from isotherm.ingest.consumer import run_consumer
from isotherm.ingest.producer import run_producer
from isotherm.operators import snapshots
from isotherm.sources.responses import read_responses
from isotherm.sources.table import ReadingsTable
from isotherm.sources.topic import Topic
from isotherm.streaming.runner import DRAIN


def run_ingest(
    responses: DataFrame, topic: Topic, table: ReadingsTable, checkpoint_dir: str
) -> DataFrame:
    """Stream all available responses through the topic into the table, and return its contents.

    The producer and consumer each keep a checkpoint, so later calls process only new data.
    """
    run_producer(responses, topic, f"{checkpoint_dir}/producer", DRAIN)
    run_consumer(topic.subscribe(), table, f"{checkpoint_dir}/consumer", DRAIN)
    return table.read()


def load_archive(
    archive_dir: str, table: ReadingsTable, file_format: str = "json"
) -> None:
    """Append the readings from archived responses. Unlisted stations get no name or location."""
    responses = read_responses(table.spark, archive_dir, file_format)
    table.provision()
    table.append(
        snapshots.extract_records(
            snapshots.with_parsed_timestamps(snapshots.accepted(responses))
        )
    )
