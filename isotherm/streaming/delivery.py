"""Reconcile polls with topic messages to check which published records arrived on time."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from isotherm.functions import clock
from isotherm.operators import snapshots
from isotherm.operators.joins import lane
from isotherm.operators.messages import decode
from isotherm.operators.readings import READING_KEY, keyed
from isotherm.session import task_count
from isotherm.streaming.ordering import OrderedJob
from isotherm.streaming.runner import Batch, for_each_batch

# An event is a polled record or a message (null `poll_id`). `at` is the poll or send time.
_EVENT_SCHEMA = (
    "station_id STRING, timestamp TIMESTAMP, at TIMESTAMP, poll_id BIGINT, pos INT"
)

# Bucket each reading's events by time so that no single task receives all of its duplicates.
_TIME_BUCKET_SIZE = 5 * clock.MICROS_PER_MINUTE

# Sentinel minimum and maximum event times, in microseconds.
_DAWN, _DUSK = -(2**62), 2**62


class DeliveryReconciliation(OrderedJob):
    """Counts each record's matching messages sent within `reach` microseconds after its poll.

    Either stream may run ahead. Each batch buffers its events in `waiting` as one part, with its
    time range as metadata. Once both streams have advanced past an interval, its records are
    finalized by reading only the overlapping parts. Nothing is re-read while a stream is stalled.

    A stream-stream join would be many-to-many for each reading, and a station reported by every
    feed has many records and messages. Running sums give the same counts without that fan-out.
    """

    inputs = ("responses", "messages")
    event_schema = _EVENT_SCHEMA
    event_time = "at"

    def __init__(
        self, spark: SparkSession, folder: str, max_delay: int = clock.MICROS_PER_MINUTE
    ):
        super().__init__(spark, folder)
        self.reach = max_delay
        self.waiting = self.output("progress/waiting", _EVENT_SCHEMA)
        self.table = self.output(
            "outcomes",
            "poll_id BIGINT, pos INT, station_id STRING, timestamp TIMESTAMP, "
            "matches BIGINT, first_sent TIMESTAMP",
        )

    def events(self, responses: DataFrame, messages: DataFrame) -> DataFrame:
        poll_events = snapshots.published_readings(responses).select(
            *READING_KEY, F.col("polled_at").alias("at"), "poll_id", "pos"
        )
        message_events = decode(messages, F.col("sent_at").alias("at")).select(
            *READING_KEY, "at"
        )
        return poll_events.unionByName(message_events, allowMissingColumns=True).filter(
            keyed()
        )

    def origin(self) -> Column:
        return F.when(_is_message(), "messages").otherwise("responses")

    def writer(self, events: DataFrame) -> DataStreamWriter:
        return for_each_batch(events, self._settle)

    def result(self) -> DataFrame:
        """Return finalized outcomes, plus provisional ones based on the messages seen so far."""
        commit = self.last_commit()
        provisional = self._between(
            self._note(commit.number)["settled"], _DUSK, commit.number
        )
        return commit.written(self.table).unionByName(provisional)

    def _note(self, batch_id: int) -> dict[str, int]:
        """Return each stream's maximum event time and the `settled` watermark after a batch."""
        if batch_id < 0:
            return dict.fromkeys([*self.inputs, "settled"], _DAWN)
        return self.waiting.note(f"{batch_id:010d}")

    def _settle(self, batch_df: DataFrame, batch: Batch) -> None:
        prev_state = self._note(batch.number - 1)
        event_micros = F.unix_micros("at")
        state = prev_state | {"first": _DUSK, "last": _DAWN}
        time_ranges = batch_df.groupBy(self.origin()).agg(
            F.min(event_micros), F.max(event_micros)
        )
        for source, min_ts, max_ts in time_ranges.collect():
            state[source] = max(state[source], max_ts)
            state["first"], state["last"] = min(state["first"], min_ts), max(
                state["last"], max_ts
            )
        cutoff = (
            min(state[source] for source in self.inputs) - self.disorder - self.reach
        )
        state["settled"] = max(prev_state["settled"], cutoff)
        self.waiting.append(batch_df, f"{batch.number:010d}", state)

        # Re-read the watermark so that a replayed batch uses the one its first attempt committed.
        watermark = self._note(batch.number)["settled"]
        if watermark > prev_state["settled"]:
            self.table.append(
                self._between(prev_state["settled"], watermark, batch.number),
                batch.name,
            )
            for name in self.waiting.names()[:-2]:
                if self.waiting.note(name)["last"] < prev_state["settled"]:
                    self.waiting.retire(name)

    def _between(self, start: int, end: int, last_batch: int) -> DataFrame:
        """Return the outcomes of records polled in the interval [`start`, `end`)."""
        states = {
            n: self.waiting.note(n)
            for n in self.waiting.names()
            if int(n) <= last_batch
        }
        overlapping = [
            name
            for name, state in states.items()
            if state["last"] >= start and state["first"] < end + self.reach
        ]
        event_micros = F.unix_micros("at")
        events = self.waiting.read(overlapping).filter(
            event_micros.between(start, end + self.reach)
        )
        return self._outcomes(events, event_micros < end)

    def _outcomes(self, events: DataFrame, record_filter: Column) -> DataFrame:
        """Return the match count and first send time of each record passing `record_filter`."""
        micros = F.unix_micros("at")
        sent_count = F.col("sent")
        group_keys = ["slot", *READING_KEY]
        salt = lane(["poll_id", "pos"], task_count(self.spark))
        events = events.withColumn("lane", F.when(~_is_message(), salt))
        bucket = clock.floor_div(micros, _TIME_BUCKET_SIZE)
        # Replicate each message to the earlier time buckets whose records it may match.
        min_bucket = F.when(
            _is_message(), clock.floor_div(micros - self.reach, _TIME_BUCKET_SIZE)
        )
        counts_df = (
            events.withColumn(
                "slot", F.explode(F.sequence(F.nvl(min_bucket, bucket), bucket))
            )
            .groupBy(*group_keys, "at", "lane")
            .agg(F.count_if(_is_message()).alias("sent"))
        )
        # In descending time order both frames only expand, and all three aggregates share one sort.
        desc_window = Window.partitionBy(group_keys).orderBy("countdown")
        from_current, past_deadline = (
            desc_window.rangeBetween(Window.unboundedPreceding, end)
            for end in (0, -self.reach - 1)
        )
        match_count = F.sum(sent_count).over(from_current) - F.zeroifnull(
            F.sum(sent_count).over(past_deadline)
        )
        next_sent = F.min(F.when(sent_count > 0, F.col("at"))).over(from_current)
        matches_df = counts_df.withColumn("countdown", -micros).withColumns(
            {"matches": match_count, "next_sent": next_sent}
        )
        first_sent = F.when(F.col("matches") > 0, F.col("next_sent")).alias(
            "first_sent"
        )
        return (
            events.filter(~_is_message() & record_filter)
            .join(matches_df.hint("merge"), [*READING_KEY, "at", "lane"])
            .select("poll_id", "pos", *READING_KEY, "matches", first_sent)
        )


def _is_message() -> Column:
    return F.col("poll_id").isNull()
