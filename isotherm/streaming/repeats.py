"""Streaming jobs that deduplicate readings and feed snapshots."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from isotherm import schemas
from isotherm.operators import snapshots
from isotherm.operators.joins import join_salted
from isotherm.operators.messages import decode
from isotherm.operators.readings import all_not_null
from isotherm.operators.series import poll_series
from isotherm.operators.snapshots import POLL_FIELDS
from isotherm.streaming.job import BatchStateTable, create_append_writer, cached
from isotherm.streaming.ordering import OrderedJob, TimelyJob
from isotherm.streaming.runner import Batch, for_each_batch


class DeduplicateReadings(TimelyJob):
    """Appends each timely (station, timestamp, temperature) once, as soon as it is first seen.

    A reading is evicted from state once no timely message can duplicate it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = self.output("readings", self.event_schema)

    def events(self, messages_df: DataFrame) -> DataFrame:
        return self.timely(
            decode(messages_df, "sent_at").filter(all_not_null(*self.table.columns))
        )

    def writer(self, events_df: DataFrame) -> DataStreamWriter:
        dedup_key = events_df.columns
        # dropDuplicates would shuffle every duplicate of a reading to one task, whereas an
        # aggregation combines them map-side. In update mode it emits a reading in every batch that
        # contains it, so the reading is new only if it has been seen at a single batch time.
        flagged_df = (
            self.with_watermark(events_df)
            .withColumn("batch_time", F.current_timestamp())
            .groupBy(dedup_key)
            .agg((F.min("batch_time") == F.max("batch_time")).alias("new"))
        )
        return create_append_writer(
            self.table, flagged_df.filter("new").select(dedup_key)
        ).outputMode("update")

    def result(self) -> DataFrame:
        return self.table.read()


class ChangedSnapshots(OrderedJob):
    """Forwards a successful poll only if its body differs from that of the feed's previous poll.

    The forwarded folder holds full responses, so a producer can read it in place of the landed
    ones. Per-feed state stores a digest and poll count for the last body, not the body itself.
    Lateness is tracked per feed: a poll is `too_late` only if its own feed has advanced past it.
    """

    inputs = ("responses",)
    event_schema = schemas.RESPONSE_SCHEMA
    event_time = "polled_at"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.forwarded = self.output(
            "forwarded", f"{schemas.RESPONSE_SCHEMA}, skipped_before BIGINT"
        )
        self._last_forwarded = BatchStateTable(
            self.output(
                "progress/last_forwarded",
                "poll_id BIGINT, feed_id BIGINT, polled_at TIMESTAMP, digest BINARY, "
                "polls BIGINT, newest STRUCT<polled_at: TIMESTAMP, poll_id: BIGINT>",
            )
        )

    def events(self, responses_df: DataFrame) -> DataFrame:
        return snapshots.filter_successful_polls(responses_df).filter(
            F.col("body").isNotNull()
        )

    def lateness(self) -> float:
        return math.inf

    def writer(self, events_df: DataFrame) -> DataStreamWriter:
        return for_each_batch(events_df, self._sort_out)

    def result(self) -> DataFrame:
        """Return each forwarded poll with the number of polls skipped since the previous one."""
        return self.forwarded.read().select(*POLL_FIELDS, "skipped_before")

    def _sort_out(self, polls_df: DataFrame, batch: Batch) -> None:
        state_df = self._last_forwarded.before(batch)
        with cached(polls_df):
            poll_keys_df = polls_df.select(*POLL_FIELDS)
            late_df = join_salted(
                poll_keys_df, state_df["feed_id", "newest"], ["feed_id"]
            )
            late_df = late_df.filter(_poll_order_key() < F.col("newest")).select(
                "poll_id"
            )
            if late_df.isEmpty():
                self._forward(polls_df, state_df, batch)
            else:
                self.too_late.append(
                    polls_df.join(late_df, "poll_id", "left_semi"), batch.name
                )
                self._forward(
                    polls_df.join(late_df, "poll_id", "left_anti"), state_df, batch
                )

    def _forward(self, polls_df: DataFrame, state_df: DataFrame, batch: Batch) -> None:
        series = poll_series("feed_id", polls_df)
        digests_df = polls_df.select(
            *POLL_FIELDS,
            F.unhex(F.sha2("body", 256)).alias("digest"),
            F.lit(1).alias("polls"),
        ).unionByName(state_df.drop("newest"))
        with cached(
            series.run_starts(digests_df, "digest", weight=F.col("polls"))
        ) as changes_df:
            skipped_count = F.zeroifnull(F.col("offset") - F.col("before.offset") - 1)
            skip_counts_df = series.annotate(
                changes_df, before=series.previous("offset")
            ).select("poll_id", skipped_count.alias("skipped_before"))
            self.forwarded.append(polls_df.join(skip_counts_df, "poll_id"), batch.name)

            polls_since_change = (F.col("total") - F.col("offset")).alias("polls")
            last_change = F.max_by(
                F.struct(*POLL_FIELDS, "digest", polls_since_change), "offset"
            ).alias("last")
            order_keys_df = polls_df.select("feed_id", _poll_order_key()).union(
                state_df["feed_id", "newest"]
            )
            latest_poll_df = order_keys_df.groupBy("feed_id").agg(
                F.max("turn").alias("newest")
            )
            last_change_df = (
                changes_df.groupBy("feed_id").agg(last_change).select("last.*")
            )
            self._last_forwarded.save(
                batch, last_change_df.join(latest_poll_df, "feed_id")
            )


def _poll_order_key() -> Column:
    return F.struct("polled_at", "poll_id").alias("turn")
