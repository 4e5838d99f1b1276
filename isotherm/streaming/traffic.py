"""Sketch-based traffic metrics for the topic. Messages may arrive in any order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from isotherm.analytics.sketches import estimate_percentiles
from isotherm.functions import clock
from isotherm.operators.messages import decode
from isotherm.sources.versioned import VersionedTable, replace_by_key
from isotherm.streaming.job import (
    READER_GRACE_SECONDS,
    BatchStateTable,
    StreamJob,
    cached,
)
from isotherm.streaming.runner import Batch, for_each_batch


class DeliveryLag(StreamJob):
    """Estimates percentiles of the lag from reading time to send time, in seconds, per send hour.

    State is one sketch of a few kilobytes per hour and is never evicted, so no message is too late.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "sent_hour TIMESTAMP, n BIGINT, max_lag DOUBLE, p50 DOUBLE, p90 DOUBLE, p99 DOUBLE"
        self.table = VersionedTable(spark, f"{folder}/lag", schema)

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        hourly_df = (
            decode(messages_df, "sent_at")
            .withColumn(
                "lag",
                clock.micros_between("timestamp", "sent_at") / clock.MICROS_PER_SECOND,
            )
            .filter(F.col("lag").isNotNull())
            .groupBy(
                clock.period_start("sent_at", clock.MICROS_PER_HOUR).alias("sent_hour")
            )
            .agg(
                F.count("*").alias("n"),
                F.max("lag").alias("max_lag"),
                *estimate_percentiles("lag", p50=0.5, p90=0.9, p99=0.99),
            )
        )
        return for_each_batch(hourly_df, self._upsert).outputMode("update")

    def result(self) -> DataFrame:
        return self.table.read()

    def _upsert(self, hourly_df: DataFrame, batch: Batch) -> None:
        self.table.prune(READER_GRACE_SECONDS)
        with cached(hourly_df):
            self.table.upsert(hourly_df, replace_by_key("sent_hour"))


class HeavyHitterStations(StreamJob):
    """Finds stations sending at least `share` of all messages, using a fixed number of counters.

    This is the mergeable Misra-Gries summary of Agarwal et al., "Mergeable Summaries" (PODS 2012).
    With `4 / share` counters, each count is underestimated by at most `share / 4` of the total.
    """

    def __init__(self, spark: SparkSession, folder: str, share: float = 0.01):
        super().__init__(spark, folder)
        self.share = share
        self.counters = round(4 / share)
        # The row with a null station_id counts the messages that no counter accounts for.
        self.summary = BatchStateTable(
            self.output("progress/counters", "station_id STRING, messages BIGINT")
        )

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        decoded_df = decode(messages_df).filter(F.col("station_id").isNotNull())
        return for_each_batch(
            decoded_df.select("station_id", F.lit(1).alias("messages")), self._merge
        )

    def result(self) -> DataFrame:
        """Return every station that may reach `share`, with a lower bound on its message count."""
        summary_df = self.summary.after(self.last_commit().number)
        has_station = F.col("station_id").isNotNull()
        total, untracked_count = summary_df.agg(
            F.zeroifnull(F.sum("messages")),
            F.zeroifnull(F.sum(F.when(~has_station, F.col("messages")))),
        ).first()
        upper_bound = F.col("messages") + untracked_count // (self.counters + 1)
        return summary_df.withColumn("total", F.lit(total).cast("long")).filter(
            has_station & (upper_bound / F.col("total") >= self.share)
        )

    def _merge(self, batch_df: DataFrame, batch: Batch) -> None:
        message_count = F.col("messages")
        has_station = F.col("station_id").isNotNull()
        combined_df = batch_df.unionByName(self.summary.before(batch))
        with cached(
            combined_df.groupBy("station_id").agg(
                F.sum(message_count).alias("messages")
            )
        ) as counts_df:
            # Subtract the (k + 1)-th largest count from every count so at most k counters remain.
            ranked_df = counts_df.filter(has_station).orderBy(message_count.desc())
            first_evicted = ranked_df.offset(self.counters).first()
            decrement = first_evicted["messages"] if first_evicted else 0
            reduced_count = F.when(
                has_station, F.greatest(message_count - decrement, F.lit(0))
            ).otherwise(0)
            counters_df = counts_df.filter(reduced_count > 0).select(
                "station_id", reduced_count.alias("messages")
            )
            untracked_df = counts_df.agg(
                F.sum(message_count - reduced_count).alias("messages")
            )
            self.summary.save(
                batch, counters_df.unionByName(untracked_df, allowMissingColumns=True)
            )
