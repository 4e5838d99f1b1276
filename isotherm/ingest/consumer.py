"""Consumer that stores every topic message as one row, including malformed and late messages."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from isotherm.operators.messages import decode
from isotherm.sources.table import ReadingsTable
from isotherm.streaming import runner
from isotherm.streaming.runner import UNTIL_STOPPED, Batch, TriggerPolicy

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BatchReport:
    """Outcome of processing one micro-batch."""

    batch_id: int
    row_count: int
    written: bool


def log_report(report: BatchReport) -> None:
    outcome = "stored" if report.written else "skipped"
    log.info("batch %d: %d rows, %s", report.batch_id, report.row_count, outcome)


def store_batch(
    readings: DataFrame, batch_id: int, table: ReadingsTable
) -> BatchReport:
    """Append a batch unless it is empty. Rows are counted during the write to avoid a second pass."""
    if readings.isEmpty():
        return BatchReport(batch_id, 0, written=False)
    observation = Observation()
    table.append(readings.observe(observation, F.count("*").alias("rows")))
    return BatchReport(batch_id, observation.get["rows"], written=True)


def start_consumer(
    messages: DataFrame,
    table: ReadingsTable,
    checkpoint_dir: str,
    trigger: TriggerPolicy = UNTIL_STOPPED,
    on_batch: Callable[[BatchReport], None] = log_report,
    keep: tuple[str, ...] = (),
) -> StreamingQuery:
    """Provision the table and start streaming messages into it, resuming from `checkpoint_dir`.

    `keep` lists columns of `messages` that the table has in addition to the standard seven.
    Delivery is at-least-once: a crash between a write and its commit stores that batch again with
    new ids. Use `streaming.routing.ExactlyOnceStore` for exactly-once delivery.
    """
    table.provision()

    def process_batch(readings: DataFrame, batch: Batch) -> None:
        on_batch(store_batch(readings, batch.number, table))

    writer = runner.for_each_batch(decode(messages, *keep), process_batch)
    return runner.start(messages.sparkSession, writer, checkpoint_dir, trigger)


def run_consumer(
    messages: DataFrame,
    table: ReadingsTable,
    checkpoint_dir: str,
    trigger: TriggerPolicy = UNTIL_STOPPED,
    on_batch: Callable[[BatchReport], None] = log_report,
    keep: tuple[str, ...] = (),
) -> None:
    """Call `start_consumer` and block until `trigger` ends the run."""
    runner.await_query(
        start_consumer(messages, table, checkpoint_dir, trigger, on_batch, keep),
        trigger,
    )


def store_backlog(messages: DataFrame, table: ReadingsTable) -> None:
    """Backfill the table from a bounded set of messages in a single batch job."""
    table.provision()
    table.append(decode(messages))
