"""Streaming jobs for heat alerts and temperature anomaly detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from isotherm import schemas
from isotherm.functions import clock
from isotherm.operators.joins import join_salted
from isotherm.operators.messages import decode
from isotherm.operators.readings import readings, filter_valid_readings
from isotherm.operators.series import reading_series
from isotherm.streaming.job import BatchStateTable, StreamJob, cached
from isotherm.streaming.ordering import TimelyJob
from isotherm.streaming.runner import Batch, for_each_batch
from isotherm.streaming.windows import OPEN_READING_SCHEMA


class HeatAlerts(TimelyJob):
    """Opens an alert at `open_at` degrees and closes it only at `close_at`, to prevent flapping.

    The `closed` table is append-only, and `active` holds the alerts still open after each batch.
    """

    _ALERT = (
        "station_id STRING, opened_at TIMESTAMP, closed_at TIMESTAMP, readings BIGINT, "
        "peak_temperature DOUBLE"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        open_at: float = 32.0,
        close_at: float = 30.0,
    ):
        if close_at >= open_at:
            raise ValueError(
                "an alert must close at a lower temperature than it opens at"
            )
        super().__init__(spark, folder)
        self.open_at, self.close_at = open_at, close_at
        self.closed = self.output("alerts", self._ALERT)
        self.active = BatchStateTable(
            self.output("progress/active_alerts", self._ALERT)
        )

    def events(self, messages: DataFrame) -> DataFrame:
        return self.timely(filter_valid_readings(decode(messages, "sent_at")))

    def writer(self, events: DataFrame) -> DataStreamWriter:
        return for_each_batch(readings(self.with_watermark(events)), self._advance)

    def result(self) -> DataFrame:
        """Return all alerts, including provisional ones from readings that are not yet final."""
        commit = self.last_commit()
        provisional = self._alerts(
            commit.open_groups(OPEN_READING_SCHEMA), self.active.after(commit.number)
        )
        return commit.written(self.closed).unionByName(provisional)

    def _advance(self, batch_df: DataFrame, batch: Batch) -> None:
        is_open = F.col("closed_at").isNull()
        with cached(batch_df), cached(
            self._alerts(batch_df, self.active.before(batch))
        ) as alerts:
            self.closed.append(alerts.filter(~is_open), batch.name)
            self.active.save(batch, alerts.filter(is_open))

    def _alerts(self, new_readings: DataFrame, active_alerts: DataFrame) -> DataFrame:
        """Compute alerts from `new_readings`, resuming from the state in `active_alerts`."""
        # Represent each open alert as one synthetic hot reading carrying its aggregates so far.
        state_readings = active_alerts.select(
            "station_id",
            F.col("opened_at").alias("timestamp"),
            F.col("peak_temperature").alias("temperature"),
            "readings",
        )
        timestamp = F.col("timestamp")
        temperature = F.col("temperature")
        is_hot = temperature >= self.open_at
        is_cool = temperature <= self.close_at
        series = reading_series()
        annotated_df = series.annotate(
            new_readings.withColumn("readings", F.lit(1)).unionByName(state_readings),
            last_hot=series.earlier_max(F.when(is_hot, timestamp)),
            last_cool=series.earlier_max(F.when(is_cool, timestamp)),
        )
        was_open = F.col("last_hot") == F.greatest("last_hot", "last_cool")
        return (
            annotated_df.filter(is_hot | was_open)
            .groupBy("station_id", "last_cool")
            .agg(
                F.min(timestamp).alias("opened_at"),
                F.max(F.when(is_cool, timestamp)).alias("closed_at"),
                F.sum(F.when(~is_cool, F.col("readings"))).alias("readings"),
                F.max(temperature).alias("peak_temperature"),
            )
            .drop("last_cool")
        )


class TemperatureAnomalies(StreamJob):
    """Reports messages more than `limit` standard deviations from their station's hourly baseline.

    Baselines are partitioned by hour of day, and each batch reads only the hours it contains.
    """

    _NORMAL = "station_id STRING, local_hour INT, normal DOUBLE, spread DOUBLE"

    def __init__(self, spark: SparkSession, folder: str, limit: float = 3.0):
        super().__init__(spark, folder)
        self.limit = limit
        self.normals = self.output("normals", self._NORMAL)
        self.table = self.output(
            "unusual",
            f"{schemas.POSITION_SCHEMA}, {OPEN_READING_SCHEMA}, normal DOUBLE, spread DOUBLE",
        )

    def seed(
        self, history_df: DataFrame, min_readings: int = 5, min_stddev: float = 0.5
    ) -> None:
        """Compute and store baselines from historical readings, unless they already exist."""
        if self.normals.names():
            return
        stats_df = (
            _with_local_hour(readings(history_df))
            .groupBy("station_id", "local_hour")
            .agg(
                F.count("*").alias("readings"),
                F.avg("temperature").alias("normal"),
                F.greatest(F.stddev_samp("temperature"), F.lit(min_stddev)).alias(
                    "spread"
                ),
            )
        )
        baselines = stats_df.filter(F.col("readings") >= min_readings).hint(
            "rebalance", "local_hour"
        )
        self.normals.append_by(baselines, F.col("local_hour"), "history")

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        if not self.normals.names():
            raise RuntimeError("seed the normals before the first start")
        decoded_df = filter_valid_readings(
            decode(messages, *schemas.POSITION_FIELDS)
        ).drop(*schemas.IDENTITY_FIELDS)
        return for_each_batch(_with_local_hour(decoded_df), self._report)

    def result(self) -> DataFrame:
        return self.table.read()

    def _report(self, batch_df: DataFrame, batch: Batch) -> None:
        abs_z_score = F.abs(F.col("temperature") - F.col("normal")) / F.col("spread")
        with cached(batch_df):
            hours = {
                str(hour)
                for (hour,) in batch_df.select("local_hour").distinct().collect()
            }
            partitions = self.normals.pieces("history")
            baselines = self.normals.read(
                [partitions[hour] for hour in hours & partitions.keys()]
            )
            joined_df = join_salted(batch_df, baselines, ["station_id", "local_hour"])
            anomalies = joined_df.filter(F.round(abs_z_score, 6) > self.limit)
            self.table.append(anomalies.select(self.table.columns), batch.name)


def _with_local_hour(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "local_hour", clock.hour_of_day(clock.hour_number("timestamp"))
    )
