"""Helpers for starting, triggering and stopping streaming queries."""

import math
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from isotherm.session import settings_applied
from isotherm.sources.files import FileSystem

# How often to check whether a query that has reached its time limit has finished its last batch.
_POLL_INTERVAL_SECONDS = 0.02

# On a mounted disk, renames are atomic and Hadoop keeps its own checksums. Spark's defaults would
# spawn dozens of shell commands there for every checkpoint or state file.
_MOUNTED_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@dataclass(frozen=True)
class TriggerPolicy:
    """A job's trigger interval and stop condition.

    With `drain`, the job processes all available input and stops. Otherwise it triggers every
    `pause_seconds`. In both modes, it finishes the current batch and stops after `limit_seconds`.
    """

    pause_seconds: float = 0
    limit_seconds: float | None = None
    drain: bool = False

    def deadline(self) -> float:
        """Return the `time.monotonic` deadline for a run that starts now."""
        return time.monotonic() + (
            math.inf if self.limit_seconds is None else self.limit_seconds
        )


DRAIN = TriggerPolicy(drain=True)
UNTIL_STOPPED = TriggerPolicy()


@dataclass(frozen=True)
class Batch:
    """Identifies a micro-batch. Both fields stay the same when it is replayed after a restart."""

    query_id: str
    number: int

    @property
    def name(self) -> str:
        return f"batch-{self.query_id}-{self.number:010d}"

    @staticmethod
    def number_in(name: str) -> int:
        """Parse the batch number from a batch name."""
        return int(name.rpartition("-")[2])


def for_each_batch(
    stream_df: DataFrame, handler: Callable[[DataFrame, Batch], object]
) -> DataStreamWriter:
    """Create a writer that calls `handler` with each micro-batch and its identity."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        # Stateful queries disable adaptive query execution, but `handler` runs plain batch queries.
        with settings_applied(spark, {"spark.sql.adaptive.enabled": "true"}):
            handler(batch_df, Batch(query_id, batch_id))

    return stream_df.writeStream.foreachBatch(process_batch)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    pace: TriggerPolicy,
) -> StreamingQuery:
    """Start a query that checkpoints to, and resumes from, `checkpoint_dir`."""
    if pace.drain:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{int(pace.pause_seconds * 1000)} milliseconds"
        )
    is_mounted_disk = (
        FileSystem(spark, checkpoint_dir).qualified(checkpoint_dir).startswith("file:")
    )
    with settings_applied(spark, _MOUNTED_DISK_SETTINGS if is_mounted_disk else {}):
        return writer.option("checkpointLocation", checkpoint_dir).start()


def await_query(query: StreamingQuery, pace: TriggerPolicy) -> None:
    """Block until the query drains or reaches its time limit. Query failures are propagated."""
    try:
        if pace.limit_seconds is None:
            query.awaitTermination()
        elif not query.awaitTermination(
            max(pace.limit_seconds, _POLL_INTERVAL_SECONDS)
        ):
            _await_end_of_batch(query)
    finally:
        query.stop()


def catch_up(query: StreamingQuery) -> None:
    """Block until all available input is processed. Raise if the watermark dropped any rows."""
    # The first call may return after a source poll that started before the input arrived.
    query.processAllAvailable()
    query.processAllAvailable()
    state_operators = (
        op for progress in query.recentProgress for op in progress.stateOperators
    )
    if dropped_count := sum(op.numRowsDroppedByWatermark for op in state_operators):
        raise RuntimeError(
            f"the watermark dropped {dropped_count} rows that were out of time order"
        )


def _await_end_of_batch(query: StreamingQuery) -> None:
    """Wait for the current batch, so an at-least-once sink does not duplicate rows on restart."""

    def get_last_progress_timestamp() -> str | None:
        progress = query.lastProgress
        return progress.timestamp if progress else None

    initial_timestamp = get_last_progress_timestamp()
    while (
        query.status["isTriggerActive"]
        and get_last_progress_timestamp() == initial_timestamp
    ):
        if query.awaitTermination(_POLL_INTERVAL_SECONDS):
            return
