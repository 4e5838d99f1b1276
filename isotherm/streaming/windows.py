"""Event-time windows per station.

A window is written and evicted from state once it is final. `result` also includes the windows
that are still open, so it is complete without stopping the stream.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from isotherm.functions import clock
from isotherm.operators.messages import decode
from isotherm.operators.readings import all_not_null, readings, filter_valid_readings
from isotherm.streaming.job import create_append_writer
from isotherm.streaming.ordering import OrderedJob, TimelyJob

# On a stream, `readings` emits a reading once no timely message can revise it, so later batches
# contain only later readings. Until then, it stays in the state store with this schema.
OPEN_READING_SCHEMA = TimelyJob.event_schema


class SlidingStats(TimelyJob):
    """Aggregates each station's timely readings over one-hour windows sliding every 15 minutes."""

    _TOTALS = "readings BIGINT, min_temperature DOUBLE, degrees DOUBLE, max_temperature DOUBLE"
    _WINDOW = f"station_id STRING, window_start TIMESTAMP, {_TOTALS}"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: str = "1 hour",
        slide: str = "15 minutes",
    ):
        super().__init__(spark, folder)
        self.length, self.step = length, slide
        self.table = self.output("windows", f"{self._WINDOW}, mean_temperature DOUBLE")

    def events(self, messages_df: DataFrame) -> DataFrame:
        return self.timely(filter_valid_readings(decode(messages_df, "sent_at")))

    def writer(self, events_df: DataFrame) -> DataStreamWriter:
        readings_df = readings(self.with_watermark(events_df))
        return create_append_writer(self.table, _with_mean(self._windows(readings_df)))

    def result(self) -> DataFrame:
        commit = self.last_commit()
        window_state_df = commit.open_groups(
            self._WINDOW, "key.station_id", "key.window.start", "value.*"
        )
        pending_stats_df = self._windows(
            commit.open_groups(OPEN_READING_SCHEMA, operator=1)
        )
        open_windows_df = (
            window_state_df.unionByName(pending_stats_df)
            .groupBy("station_id", "window_start")
            .agg(
                *_window_aggregates(
                    F.sum("readings"), "min_temperature", "degrees", "max_temperature"
                )
            )
        )
        return (
            commit.written(self.table)
            .unionByName(_with_mean(open_windows_df))
            .select(
                "station_id",
                "window_start",
                "readings",
                "min_temperature",
                "mean_temperature",
                "max_temperature",
            )
        )

    def _windows(self, readings_df: DataFrame) -> DataFrame:
        return (
            readings_df.groupBy(
                "station_id", F.window("timestamp", self.length, self.step)
            )
            .agg(
                *_window_aggregates(
                    F.count("*"), "temperature", "temperature", "temperature"
                )
            )
            .withColumn("window_start", F.col("window.start"))
            .drop("window")
        )


def _window_aggregates(
    count_expr: Column, min_col: str, sum_col: str, max_col: str
) -> list[Column]:
    return [
        count_expr.alias("readings"),
        F.min(min_col).alias("min_temperature"),
        F.sum(sum_col).alias("degrees"),
        F.max(max_col).alias("max_temperature"),
    ]


def _with_mean(windows_df: DataFrame) -> DataFrame:
    return windows_df.withColumn(
        "mean_temperature", F.col("degrees") / F.col("readings")
    )


class ReportingSessions(OrderedJob):
    """Sessionizes messages per station. Traffic from other stations closes idle sessions."""

    # Sessions are shuffled by station alone, so merge locally first to limit skew from hot keys.
    settings = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }
    event_schema = "station_id STRING, sent_at TIMESTAMP"
    event_time = "sent_at"

    _SESSION = (
        "station_id STRING, first_sent TIMESTAMP, last_sent TIMESTAMP, messages BIGINT"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_micros: int = 90 * clock.MICROS_PER_MINUTE,
    ):
        super().__init__(spark, folder)
        self.longest_pause = gap_micros
        self.table = self.output("sessions", self._SESSION)

    def events(self, messages_df: DataFrame) -> DataFrame:
        return decode(messages_df, "sent_at").filter(
            all_not_null("station_id", "sent_at")
        )

    def writer(self, events_df: DataFrame) -> DataStreamWriter:
        session_window = F.session_window(
            "sent_at", f"{self.longest_pause} microseconds"
        )
        sessions_df = (
            self.with_watermark(events_df)
            .groupBy("station_id", session_window)
            .agg(
                F.min("sent_at").alias("first_sent"),
                F.max("sent_at").alias("last_sent"),
                F.count("*").alias("messages"),
            )
        )
        return create_append_writer(self.table, sessions_df.select(self.table.columns))

    def result(self) -> DataFrame:
        """Return all sessions, flagged `ended` if the latest message overall is past their gap."""
        commit = self.last_commit()
        open_sessions_df = commit.open_groups(
            self._SESSION, "key.station_id", "value.min", "value.max", "value.count"
        )
        latest_sent_at = open_sessions_df.agg(F.max("last_sent")).scalar()
        has_ended = (
            clock.micros_between("last_sent", latest_sent_at) > self.longest_pause
        )
        return (
            commit.written(self.table)
            .unionByName(open_sessions_df)
            .withColumn("ended", has_ended)
        )
