"""Hourly and daily statistics per station.

Window functions run on data already aggregated to one row per station and day, so partition sizes
do not depend on how often a station reports.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions import clock
from isotherm.operators.readings import (
    daily_highs,
    hourly_means,
    readings,
    temperature_stats,
    filter_valid_readings,
)
from isotherm.schemas import READING_FIELDS

HOT_THRESHOLD_DEGREES = 32.0


def latest_conditions(
    stored: DataFrame, moment: datetime, stale_after: timedelta = timedelta(hours=2)
) -> DataFrame:
    """Return each station's latest valid row as of `moment`, flagged if older than `stale_after`.

    Ties are broken by highest temperature, then smallest id.
    """
    sort_key = F.struct(-F.unix_micros("timestamp"), -F.col("temperature"), "id")
    return (
        filter_valid_readings(stored)
        .filter(F.col("timestamp") <= moment)
        .groupBy("station_id")
        .agg(F.min_by(F.struct(*READING_FIELDS), sort_key).alias("latest"))
        .select("latest.*")
        .withColumn("stale", F.col("timestamp") < moment - stale_after)
    )


def hourly_station_stats(stored: DataFrame) -> DataFrame:
    """Compute the count, min, mean, max, first and last reading per station and clock hour."""
    hour_start = clock.period_start("timestamp", clock.MICROS_PER_HOUR).alias(
        "hour_start"
    )
    return (
        readings(stored)
        .groupBy("station_id", hour_start)
        .agg(
            *temperature_stats(),
            F.min_by("temperature", "timestamp").alias("first_temperature"),
            F.max_by("temperature", "timestamp").alias("last_temperature"),
        )
    )


def daily_station_extremes(stored: DataFrame) -> DataFrame:
    """Return each station's daily min and max, their first timestamps and the prior record high."""
    hour_bit = clock.hour_of_day_bit(clock.hour_number("timestamp"))
    first_occurrences = _get_first_occurrences(
        readings(stored), F.bit_or(hour_bit).alias("hours")
    )
    daily_extremes = first_occurrences.groupBy("station_id", "local_day").agg(
        F.min("temperature").alias("min_temperature"),
        F.min_by("first_at", "temperature").alias("min_at"),
        F.max("temperature").alias("max_temperature"),
        F.max_by("first_at", "temperature").alias("max_at"),
        F.bit_count(F.bit_or("hours")).alias("hours_covered"),
    )
    window = Window.partitionBy("station_id").orderBy("local_day")
    previous_record = F.max("max_temperature").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_record = F.col("max_temperature") > F.col("previous_record")
    return daily_extremes.withColumn("previous_record", previous_record).withColumn(
        "new_record", is_new_record.eqNullSafe(True)
    )


def hottest_stations(stored: DataFrame, count: int = 10) -> DataFrame:
    """Return the `count` hottest stations per day, breaking ties by earliest peak, then id."""
    highs = (
        _get_first_occurrences(filter_valid_readings(stored))
        .groupBy("station_id", "local_day")
        .agg(
            F.max("temperature").alias("max_temperature"),
            F.max_by("first_at", "temperature").alias("max_at"),
        )
    )
    # Spark applies the top-N limit within each task before shuffling by day.
    rank_window = Window.partitionBy("local_day").orderBy(
        F.desc("max_temperature"), "max_at", "station_id"
    )
    return (
        highs.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= count)
        .select("local_day", "place", "station_id", "max_temperature", "max_at")
    )


def heat_waves(
    stored: DataFrame, degrees: float = HOT_THRESHOLD_DEGREES, min_days: int = 3
) -> DataFrame:
    """Find each station's runs of consecutive days that reach `degrees`, with each run's peak."""
    hot_days = daily_highs(stored.filter(F.col("temperature") >= degrees))
    # Gaps and islands: date minus row number is constant across consecutive days.
    row_number = F.row_number().over(
        Window.partitionBy("station_id").orderBy("local_day")
    )
    return (
        hot_days.withColumn("spell", F.unix_date("local_day") - row_number)
        .groupBy("station_id", "spell")
        .agg(
            F.min("local_day").alias("first_day"),
            F.max("local_day").alias("last_day"),
            F.count("*").cast("int").alias("days"),
            F.max("high").alias("peak_temperature"),
            F.min_by("local_day", F.struct(-F.col("high"), "local_day")).alias(
                "peak_day"
            ),
        )
        .filter(F.col("days") >= min_days)
        .drop("spell")
    )


def diurnal_normals(stored: DataFrame) -> DataFrame:
    """Compute the mean and exact percentiles of hourly means per station and local hour of day."""
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    percentiles = F.percentile("mean", list(quantiles.values()))
    return (
        hourly_means(stored)
        .groupBy("station_id", clock.hour_of_day("hour").alias("local_hour"))
        .agg(
            F.count("*").alias("days"),
            F.avg("mean").alias("mean_temperature"),
            *(percentiles[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )


def _get_first_occurrences(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the earliest timestamp of each temperature per station and local day.

    Breaking ties here keeps this aggregation and the next on fixed-width values, so Spark can use
    hash aggregation. Ordering by a struct would force a sort of the whole table.
    """
    day = clock.local_day("timestamp").alias("local_day")
    grouped = df.groupBy("station_id", day, "temperature")
    return grouped.agg(F.min("timestamp").alias("first_at"), *extra_aggs)
