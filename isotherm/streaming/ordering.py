"""Base classes for jobs that must process an unordered backlog in event-time order.

Sources split a backlog by bytes or offsets, regardless of event time, so these jobs run in cycles.
Each cycle stages all available input, splits it by event time into bounded chunks (*deliveries*),
and feeds them to the running query, oldest first. Results do not depend on cycle or chunk size.
"""

import logging
import math
import time
from abc import abstractmethod
from typing import ClassVar

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from isotherm.functions import clock
from isotherm.session import task_count
from isotherm.sources.replay import ROWS_PER_TASK
from isotherm.streaming import runner
from isotherm.streaming.job import MAX_TIMELY_LAG, StreamJob, create_append_writer
from isotherm.streaming.runner import DRAIN, UNTIL_STOPPED, Batch, TriggerPolicy

log = logging.getLogger(__name__)

# Default limit on how far out of event-time order a row may arrive.
MAX_OUT_OF_ORDERNESS = 5 * clock.MICROS_PER_MINUTE

_LATE = "late"
_IDLE_SECONDS = 1.0


class OrderedJob(StreamJob):
    """A job whose `run` orders the input `events` by event time before passing them to `start`.

    Each chunk has about `batch_rows` events. Results are delayed by `disorder` so that rows in the
    next cycle may be that far out of order. An event that arrives any later would change output
    that is already written, so it is routed to the `too_late` table instead.
    """

    event_schema: ClassVar[str]
    event_time: ClassVar[str]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.disorder = MAX_OUT_OF_ORDERNESS
        self.batch_rows = ROWS_PER_TASK * task_count(spark)
        self.too_late = self.output("too_late", self.event_schema)
        self._arrived = self.output("intake/arrived", self.event_schema)
        self._cuts = self.output("intake/cuts", self.event_schema)
        self._deliveries = self.output("intake/deliveries", self.event_schema)

    @abstractmethod
    def events(self, *streams: DataFrame) -> DataFrame:
        """Extract events with the columns of `event_schema` from the input streams."""

    def lateness(self) -> float:
        """Return how many microseconds an event may lag the latest event of an earlier cycle."""
        return self.disorder

    def origin(self) -> Column:
        """Return a string column identifying the input, for inputs that advance independently."""
        return F.lit("")

    def with_watermark(self, events_df: DataFrame) -> DataFrame:
        """Set a watermark delay just above `lateness`, as Spark also drops rows on the boundary."""
        delay_seconds = self.lateness() // clock.MICROS_PER_SECOND + 1
        return events_df.withWatermark(self.event_time, f"{delay_seconds} seconds")

    def run(self, *streams: DataFrame, pace: TriggerPolicy = DRAIN) -> None:
        """Process input in cycles until `pace` ends the run, stopping only between chunks."""
        events_df = self.events(*streams).select(self.too_late.columns)
        deadline = pace.deadline()
        ordered_df = self._deliveries.stream(batch_bytes=None, retiring=True)
        query = self.start(ordered_df, pace=UNTIL_STOPPED)
        try:
            runner.catch_up(query)
            while self._deliver(query, deadline):
                cycle_start, staging_writer = time.monotonic(), create_append_writer(
                    self._arrived, events_df
                )
                checkpoint_dir = f"{self.folder}/intake/progress"
                runner.await_query(
                    runner.start(self.spark, staging_writer, checkpoint_dir, DRAIN),
                    DRAIN,
                )
                self._cut()
                if (
                    not self._deliver(query, deadline)
                    or pace.drain
                    or time.monotonic() >= deadline
                ):
                    break
                resume_at = min(
                    cycle_start + max(pace.pause_seconds, _IDLE_SECONDS), deadline
                )
                query.awaitTermination(max(resume_at - time.monotonic(), 0.01))
        finally:
            query.stop()

    def _cut(self) -> None:
        """Atomically split all events staged since the last split into event-time chunks."""
        split_names = self._cuts.names()
        last_batch_id = int(split_names[-1]) if split_names else -1
        new_parts = [
            name
            for name in self._arrived.names()
            if Batch.number_in(name) > last_batch_id
        ]
        if not new_parts:
            return
        events_df = self._arrived.read(new_parts)
        event_micros = F.unix_micros(self.event_time)
        # Per-origin watermarks: results before these times are final.
        watermarks = self._cuts.note(split_names[-1]) if split_names else {}
        is_late = F.lit(False)
        for origin, watermark in watermarks.items():
            is_late |= (self.origin() == origin) & (event_micros < watermark)

        origin_stats = (
            events_df.groupBy(self.origin())
            .agg(F.count("*"), F.max(event_micros))
            .collect()
        )
        if math.isfinite(self.lateness()):
            for origin, _, max_micros in origin_stats:
                watermarks[origin] = max(
                    watermarks.get(origin, -(2**63)), max_micros - self.lateness()
                )
        chunked_df = self._numbered(
            events_df, math.ceil(sum(row[1] for row in origin_stats) / self.batch_rows)
        )
        label = F.when(is_late, _LATE).otherwise(F.format_string("%010.0f", "delivery"))
        labelled_df = chunked_df.select(*events_df.columns, label.alias("label"))
        self._cuts.append_by(
            labelled_df,
            F.col("label"),
            f"{Batch.number_in(new_parts[-1]):010d}",
            watermarks,
        )
        for name in new_parts:
            self._arrived.retire(name)
        for name in split_names:
            self._cuts.retire(name)

    def _numbered(self, events_df: DataFrame, num_chunks: int) -> DataFrame:
        """Add the chunk index `delivery` by event-time quantile. Equal timestamps share a chunk."""
        if num_chunks < 2:
            return events_df.withColumn("delivery", F.lit(0.0))
        micros_df = events_df.withColumn(
            "micros", F.unix_micros(self.event_time).cast("double")
        )
        bounds = micros_df.approxQuantile(
            "micros", [n / num_chunks for n in range(1, num_chunks)], 0.1 / num_chunks
        )
        splits = [-math.inf, *sorted(set(bounds)), math.inf]
        return Bucketizer(
            splits=splits, inputCol="micros", outputCol="delivery"
        ).transform(micros_df)

    def _deliver(self, query: StreamingQuery, deadline: float) -> bool:
        """Feed the latest split's pending chunks to the query. Return False on timeout."""
        for split_name in self._cuts.names()[-1:]:
            for label, chunk_path in self._cuts.pieces(split_name).items():
                if label == _LATE:
                    self.too_late.commit(f"{self._cuts.path}/{chunk_path}", split_name)
                    log.warning(
                        "rows came too late and are kept in %s/%s",
                        self.too_late.path,
                        split_name,
                    )
                    continue
                self._deliveries.commit(
                    f"{self._cuts.path}/{chunk_path}", f"{split_name}-{label}"
                )
                runner.catch_up(query)
                if self._cuts.wrote(split_name):
                    self._deliveries.retire(f"{split_name}-{label}")
                if time.monotonic() >= deadline:
                    return False
        return True


class TimelyJob(OrderedJob):
    """A job that processes readings from timely messages only.

    Other messages are filtered out first, so a future-dated reading cannot advance the watermark.
    """

    event_schema = "station_id STRING, timestamp TIMESTAMP, temperature DOUBLE"
    event_time = "timestamp"

    def lateness(self) -> float:
        return MAX_TIMELY_LAG + self.disorder

    @staticmethod
    def timely(decoded_df: DataFrame) -> DataFrame:
        """Filter to messages sent between zero and `MAX_TIMELY_LAG` after their timestamp."""
        return decoded_df.filter(
            clock.micros_between("timestamp", "sent_at").between(0, MAX_TIMELY_LAG)
        )
