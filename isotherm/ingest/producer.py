"""Producer that publishes one JSON message per reading in each accepted poll.

Failed polls and invalid snapshots are dropped entirely and do not block the stream. Repeated
snapshots are not deduplicated.
"""

import uuid
from collections.abc import Iterable
from datetime import UTC, date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from isotherm.functions import clock
from isotherm.operators import snapshots
from isotherm.operators.messages import encode, encoded
from isotherm.sources.parts import PartFolder
from isotherm.sources.topic import Topic
from isotherm.streaming import runner
from isotherm.streaming.runner import TriggerPolicy

# By default, check for new responses every five seconds and stop after an hour.
DEFAULT_PRODUCER_TRIGGER = TriggerPolicy(pause_seconds=5, limit_seconds=3600)

_LEDGER = "poll_id BIGINT, run_day DATE, feed_id BIGINT, verdict STRING, messages INT"


def publish(responses: DataFrame, topic: Topic) -> None:
    """Publish a batch of responses."""
    topic.publish(encode(snapshots.published_records(responses)))


def start_producer(
    responses: DataFrame,
    topic: Topic,
    checkpoint_dir: str,
    trigger: TriggerPolicy = DEFAULT_PRODUCER_TRIGGER,
) -> StreamingQuery:
    """Start publishing a stream of responses, resuming from `checkpoint_dir`."""
    messages = encode(snapshots.published_records(responses))
    return runner.start(
        responses.sparkSession, topic.writer(messages), checkpoint_dir, trigger
    )


def run_producer(
    responses: DataFrame,
    topic: Topic,
    checkpoint_dir: str,
    trigger: TriggerPolicy = DEFAULT_PRODUCER_TRIGGER,
) -> None:
    """Publish a stream of responses until `trigger` ends the run."""
    runner.await_query(
        start_producer(responses, topic, checkpoint_dir, trigger), trigger
    )


def publish_days(
    responses: DataFrame, topic: Topic, days: Iterable[date], checkpoint_dir: str
) -> DataFrame:
    """Publish the unpublished polls for the given UTC days and return a report for those days.

    Each run parses its polls once into an outbox under `checkpoint_dir`, publishes the outbox, and
    then records the polls in a ledger. Pending outbox parts from earlier runs are flushed first.
    The report has the same columns as `delivery_report` and is aggregated from the ledger, so it
    covers all runs for those days.
    """
    spark, days = responses.sparkSession, sorted(set(days))
    outbox = PartFolder(
        spark, f"{checkpoint_dir}/outbox", f"{_LEDGER}, payloads ARRAY<BINARY>"
    )
    ledger = PartFolder(spark, f"{checkpoint_dir}/ledger", _LEDGER)
    day_labels = set(map(str, days))

    def flush_and_read_ledger() -> DataFrame:
        for name in set(outbox.names()) - set(ledger.names()):
            pending = outbox.read([name])
            topic.publish(pending.select(F.explode("payloads").alias("value")), name)
            ledger.append(pending.drop("payloads"), name, outbox.note(name))
            outbox.retire(name)
        run_names = [
            name
            for name in ledger.names()
            if day_labels & set(ledger.note(name)["days"])
        ]
        return ledger.read(run_names).filter(F.col("run_day").isin(days))

    polls = responses.filter(clock.utc_day("polled_at").isin(days))
    if days:
        # Logically redundant, but a plain range predicate lets the scan skip files from other days.
        start = datetime.combine(days[0], time(), UTC)
        end = datetime.combine(days[-1], time.max, UTC)
        polls = polls.filter(F.col("polled_at").between(start, end))
    new_polls = snapshots.classify_polls(
        polls.join(flush_and_read_ledger(), "poll_id", "left_anti")
    )
    payloads = F.transform(snapshots.records_to_publish(), encoded).alias("payloads")
    metadata = {"days": sorted(day_labels)}
    outbox.append(
        new_polls.select(*_delivery_log_columns(), payloads),
        f"run-{uuid.uuid4().hex}",
        metadata,
    )
    return _aggregate_delivery_counts(flush_and_read_ledger())


def delivery_report(responses: DataFrame) -> DataFrame:
    """Count total, failed and rejected polls and the resulting messages per UTC day and feed."""
    return _aggregate_delivery_counts(
        snapshots.classify_polls(responses).select(_delivery_log_columns())
    )


def _delivery_log_columns() -> list[Column | str]:
    is_publishable = (
        F.col("verdict") == "accepted"
    ) & snapshots.is_first_reading_matched()
    message_count = (
        F.when(is_publishable, F.size("matches")).otherwise(0).alias("messages")
    )
    return [
        "poll_id",
        clock.utc_day("polled_at").alias("run_day"),
        "feed_id",
        "verdict",
        message_count,
    ]


def _aggregate_delivery_counts(delivery_log: DataFrame) -> DataFrame:
    verdict = F.col("verdict")
    return delivery_log.groupBy("run_day", "feed_id").agg(
        F.count("*").alias("polls"),
        F.count_if(verdict.isin("network", "http")).alias("failed"),
        F.count_if(verdict.isin("unreadable", "broken")).alias("rejected"),
        F.sum("messages").alias("messages"),
    )


def republish(readings: DataFrame, topic: Topic) -> None:
    """Publish stored rows as messages, without their ids. Decoding restores the same fields."""
    topic.publish(encode(readings))
