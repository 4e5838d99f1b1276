"""Serving tables kept up to date by upserts from the topic.

Both merges take a maximum, so they are independent of message order and idempotent on replay.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from isotherm import schemas
from isotherm.functions import clock
from isotherm.maintenance.layout import daily_table
from isotherm.operators.messages import decode
from isotherm.operators.readings import (
    readings,
    temperature_stats,
    filter_valid_readings,
)
from isotherm.schemas import POSITION_FIELDS, READING_FIELDS
from isotherm.sources.versioned import VersionedTable, replace_by_key
from isotherm.streaming.job import READER_GRACE_SECONDS, StreamJob, cached
from isotherm.streaming.runner import Batch, for_each_batch

_STATION_DAY = ["station_id", "local_day"]


class CurrentConditions(StreamJob):
    """Keeps each station's latest reading, ignoring stale, replayed and future-dated messages."""

    def __init__(self, spark: SparkSession, folder: str, num_buckets: int = 8):
        super().__init__(spark, folder)
        self.buckets = num_buckets
        schema = f"{schemas.READING_SCHEMA}, sent_at TIMESTAMP, {schemas.POSITION_SCHEMA}, bucket INT"
        self.table = VersionedTable(spark, f"{folder}/conditions", schema, "bucket")

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        decoded_df = filter_valid_readings(
            decode(messages_df, "sent_at", *POSITION_FIELDS)
        )
        valid_df = decoded_df.filter(F.col("timestamp") <= F.col("sent_at"))
        bucket = F.pmod(F.hash("station_id"), F.lit(self.buckets))
        return for_each_batch(valid_df.withColumn("bucket", bucket), self._upsert)

    def result(self) -> DataFrame:
        return self.table.read().select(*READING_FIELDS, "sent_at")

    def _upsert(self, batch_df: DataFrame, batch: Batch) -> None:
        self.table.prune(READER_GRACE_SECONDS)
        with cached(_latest_per_station(batch_df)) as updates_df:
            self.table.upsert(
                updates_df,
                lambda existing, new: _latest_per_station(new.unionByName(existing)),
            )


def _latest_per_station(df: DataFrame) -> DataFrame:
    latest_record = F.max_by(
        F.struct(*df.columns), F.struct("timestamp", "sent_at", *POSITION_FIELDS)
    )
    return (
        df.groupBy("station_id").agg(latest_record.alias("winner")).select("winner.*")
    )


class DailySummary(StreamJob):
    """Summarizes each station and local day, including arbitrarily late readings and revisions.

    A mean of deduplicated readings cannot be updated from its previous value, so the job keeps a
    narrow `ledger` of the topic's readings partitioned by hour, plus hourly aggregates per station.
    Each batch recomputes the affected hours, then rolls up at most 24 of them per station and day.
    The cost of a batch does not grow with the number of earlier batches.
    """

    _LEDGER = "station_id STRING, timestamp TIMESTAMP, temperature DOUBLE, hour BIGINT"
    _SUMMARY = (
        "station_id STRING, local_day DATE, readings BIGINT, new_readings BIGINT, "
        "min_temperature DOUBLE, mean_temperature DOUBLE, max_temperature DOUBLE"
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = daily_table(spark, f"{folder}/summary", self._SUMMARY)
        self.ledger = VersionedTable(spark, f"{folder}/ledger", self._LEDGER, "hour")
        self._hours = daily_table(
            spark, f"{folder}/hours", f"{self._SUMMARY}, hour BIGINT"
        )
        self._seeded = VersionedTable(
            spark,
            f"{folder}/seeded",
            f"{self._LEDGER}, day INT",
            "day",
            sort_by=("hour",),
        )

    def seed(self, stored_df: DataFrame) -> None:
        """Initialize the summary from the stored rows, unless an earlier run already did."""
        if not self.table.current().number:
            self._seeded.replace(
                _readings_with_hour(stored_df).withColumn(
                    "day", clock.day_number("hour")
                )
            )
            self._hours.replace(
                _aggregate_hourly(self._seeded.read().withColumn("seeded", F.lit(True)))
            )
            self.table.replace(_aggregate_daily(self._hours.read()))

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        return for_each_batch(filter_valid_readings(decode(messages_df)), self._refresh)

    def result(self) -> DataFrame:
        """Return the summary. `new_readings` counts readings that were not in the seed data."""
        return self.table.read()

    def _refresh(self, batch_df: DataFrame, batch: Batch) -> None:
        self.table.prune(READER_GRACE_SECONDS)
        self.ledger.prune()
        self._hours.prune()
        with cached(_readings_with_hour(batch_df)) as incoming_df:
            partition_keys = (
                incoming_df.select("hour", clock.day_number("hour"), _local_day())
                .distinct()
                .collect()
            )
            if not partition_keys:
                return
            hours, day_numbers, local_days = map(set, zip(*partition_keys))
            self.ledger.upsert(
                incoming_df,
                lambda existing, new: _readings_with_hour(new.unionByName(existing)),
            )
            seed_df = self._seeded.read_partitions(day_numbers).filter(
                F.col("hour").isin(hours)
            )
            readings_df = self.ledger.read_partitions(hours).withColumn(
                "seeded", F.lit(False)
            )
            readings_df = readings_df.unionByName(
                seed_df.drop("day").withColumn("seeded", F.lit(True))
            )
            with cached(_aggregate_hourly(readings_df)) as updates_df:
                self._hours.upsert(updates_df, replace_by_key("station_id", "hour"))
            daily_df = _aggregate_daily(self._hours.read_partitions(local_days))
            station_days_df = incoming_df.select("station_id", _local_day()).distinct()
            with cached(daily_df.join(station_days_df, _STATION_DAY)) as updates_df:
                self.table.upsert(updates_df, replace_by_key(*_STATION_DAY))


def _readings_with_hour(df: DataFrame) -> DataFrame:
    return readings(df).withColumn("hour", clock.hour_number("timestamp"))


def _local_day() -> Column:
    return clock.local_day(clock.start_of_hour("hour")).alias("local_day")


def _aggregate_hourly(readings_df: DataFrame) -> DataFrame:
    deduplicated_df = readings_df.groupBy("station_id", "hour", "timestamp").agg(
        F.max("temperature").alias("temperature"), F.max("seeded").alias("seeded")
    )
    return deduplicated_df.groupBy("station_id", _local_day(), "hour").agg(
        *temperature_stats(), F.count_if(~F.col("seeded")).alias("new_readings")
    )


def _aggregate_daily(hourly_df: DataFrame) -> DataFrame:
    temperature_sum = F.sum(F.col("mean_temperature") * F.col("readings"))
    return hourly_df.groupBy(_STATION_DAY).agg(
        F.sum("readings").alias("readings"),
        F.sum("new_readings").alias("new_readings"),
        F.min("min_temperature").alias("min_temperature"),
        (temperature_sum / F.sum("readings")).alias("mean_temperature"),
        F.max("max_temperature").alias("max_temperature"),
    )
