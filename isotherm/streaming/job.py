"""Shared base classes and helpers for streaming job checkpoints, state and output."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from isotherm.functions import clock
from isotherm.session import settings_applied, state_settings
from isotherm.sources.files import FileSystem
from isotherm.sources.parts import PartFolder, empty_dataframe
from isotherm.streaming import runner
from isotherm.streaming.runner import DRAIN, UNTIL_STOPPED, Batch, TriggerPolicy

# A message is timely if it is sent at most this long after the timestamp of its reading.
MAX_TIMELY_LAG = 2 * clock.MICROS_PER_HOUR

# Retention period for superseded table files, so that in-flight reads can finish.
READER_GRACE_SECONDS = 600


class StreamJob(ABC):
    """A restartable streaming job that stores its checkpoint, state and output under `folder`."""

    # The input streams of `run`, in argument order, and the Spark SQL settings the job requires.
    inputs: ClassVar[tuple[str, ...]] = ("messages",)
    settings: ClassVar[dict[str, str]] = {}

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.progress = f"{folder}/progress"

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the stream writer that defines the job's transformation and sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's result for all input processed so far from storage."""

    def start(
        self, *streams: DataFrame, pace: TriggerPolicy = UNTIL_STOPPED
    ) -> StreamingQuery:
        """Start the query in the background. The state partition count is fixed on first start."""
        with settings_applied(self.spark, state_settings(self.spark) | self.settings):
            return runner.start(self.spark, self.writer(*streams), self.progress, pace)

    def run(self, *streams: DataFrame, pace: TriggerPolicy = DRAIN) -> None:
        """Start the query and block until it terminates according to `pace`."""
        runner.await_query(self.start(*streams, pace=pace), pace)

    def output(self, name: str, schema: str) -> PartFolder:
        """Return an append-only table under the job's folder."""
        return PartFolder(self.spark, f"{self.folder}/{name}", schema)

    def last_commit(self) -> "Commit":
        """Return the latest micro-batch commit recorded in the checkpoint."""
        file_names = FileSystem(self.spark, self.progress).names(
            f"{self.progress}/commits"
        )
        return Commit(
            self, max((int(name) for name in file_names if name.isdigit()), default=-1)
        )


class Commit:
    """A snapshot of a job's output and state as of one batch, consistent while the job runs."""

    def __init__(self, job: StreamJob, number: int):
        self.job, self.number = job, number

    def written(self, table: PartFolder) -> DataFrame:
        """Read the rows appended to `table` up to and including this batch."""
        return table.read(
            [name for name in table.names() if Batch.number_in(name) <= self.number]
        )

    def open_groups(self, schema: str, *fields: str, operator: int = 0) -> DataFrame:
        """Read the aggregation groups that are not yet finalized from the state store.

        `fields` selects from the state's `key` and `value`, in the order of `schema`. Operators are
        numbered from the sink towards the source.
        """
        empty_df = empty_dataframe(self.job.spark, schema)
        if self.number < 0:
            return empty_df
        # Reading state needs the state store coordinator, which StreamingQueryManager starts.
        _ = self.job.spark.streams
        reader = self.job.spark.read.format("statestore")
        state_df = reader.options(batchId=self.number, operatorId=operator).load(
            self.job.progress
        )
        return state_df.select(*(fields or ("key.*", "value.*"))).toDF(
            *empty_df.columns
        )


class BatchStateTable:
    """A table that persists state between micro-batches.

    Use it where keyed state would send all new rows of a hot key to a single task. Each batch
    reads the state saved by the previous batch, so replays are deterministic.
    """

    def __init__(self, parts: PartFolder):
        self._parts = parts

    def after(self, number: int) -> DataFrame:
        """Read the state saved by batch `number`. The state is empty before the first batch."""
        return self._parts.read([f"after-{number}"] if number >= 0 else [])

    def before(self, batch: Batch) -> DataFrame:
        return self.after(batch.number - 1)

    def save(self, batch: Batch, rows: DataFrame) -> None:
        self._parts.append(rows, f"after-{batch.number}")
        self._parts.retire(f"after-{batch.number - 3}")


def create_append_writer(table: PartFolder, stream_df: DataFrame) -> DataStreamWriter:
    """Create a writer that appends each micro-batch to `table` exactly once."""
    return runner.for_each_batch(
        stream_df, lambda rows, batch: table.append(rows, batch.name)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch across several actions so its source and state are read only once."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
