"""Validate and deduplicate stored rows into the readings that all analysis starts from.

Every step uses partial aggregation before the shuffle, so neither a skewed station nor a heavily
duplicated row can overload a single task.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions import clock, geo
from isotherm.functions.numeric import collect_by_index

# Degrees Celsius. Values outside this range, including NaN, are treated as error codes.
MIN_PLAUSIBLE_TEMPERATURE = -50.0
MAX_PLAUSIBLE_TEMPERATURE = 60.0

READING_KEY = ["station_id", "timestamp"]

# Grouping key for aggregating strings or structs, where Spark uses sort-based aggregation. Sorting
# is fastest when the leading column varies, and a skewed station's id does not.
SORT_KEY = ["timestamp", "station_id"]


def is_plausible() -> Column:
    """Check whether `temperature` is in the plausible range; null if it is null."""
    return F.col("temperature").between(
        MIN_PLAUSIBLE_TEMPERATURE, MAX_PLAUSIBLE_TEMPERATURE
    )


def is_error_code() -> Column:
    """Check whether `temperature` is NaN or outside the plausible range."""
    # Parquet statistics exclude NaN, so a pushed-down range filter alone could skip those rows.
    return F.isnan("temperature") | ~is_plausible()


def all_not_null(*columns: str) -> Column:
    """Check whether all columns are non-null. Unlike `dropna`, NaN is not treated as missing."""
    return reduce(and_, (F.col(name).isNotNull() for name in columns))


def keyed() -> Column:
    """Check whether a row has both a station id and a timestamp."""
    return all_not_null(*READING_KEY)


def filter_valid_readings(df: DataFrame) -> DataFrame:
    """Keep the rows with a station id, a timestamp and a plausible temperature."""
    return df.filter(keyed() & is_plausible())


def readings(df: DataFrame) -> DataFrame:
    """Deduplicate by station and timestamp, keeping the highest plausible `temperature`."""
    return (
        filter_valid_readings(df)
        .groupBy(READING_KEY)
        .agg(F.max("temperature").alias("temperature"))
    )


def temperature_stats() -> list[Column]:
    """Return aggregates for the reading count and the min, mean and max temperature."""
    return [
        F.count("*").alias("readings"),
        F.min("temperature").alias("min_temperature"),
        F.avg("temperature").alias("mean_temperature"),
        F.max("temperature").alias("max_temperature"),
    ]


def hourly_means(stored: DataFrame) -> DataFrame:
    """Compute the `mean` of each station's readings per `hour` number."""
    hour = clock.hour_number("timestamp").alias("hour")
    return (
        readings(stored)
        .groupBy("station_id", hour)
        .agg(F.avg("temperature").alias("mean"))
    )


def with_anomaly(hourly: DataFrame) -> DataFrame:
    """Add `anomaly`: the mean minus the station's median for that hour of the day."""
    hour_window = Window.partitionBy("station_id", clock.hour_of_day("hour"))
    return hourly.withColumn(
        "anomaly", F.col("mean") - F.median("mean").over(hour_window)
    )


def day_profiles(hourly: DataFrame) -> DataFrame:
    """Collect an array of 24 hourly `means` per station and local `day`, null for missing hours."""
    means = collect_by_index(clock.hour_of_day("hour"), "mean", 24).alias("means")
    return hourly.groupBy("station_id", clock.day_number("hour").alias("day")).agg(
        means
    )


def daily_highs(stored: DataFrame) -> DataFrame:
    """Return each station's highest reading per `local_day`. A maximum needs no deduplication."""
    day = clock.local_day("timestamp").alias("local_day")
    return (
        filter_valid_readings(stored)
        .groupBy("station_id", day)
        .agg(F.max("temperature").alias("high"))
    )


def station_positions(stored: DataFrame) -> DataFrame:
    """Return each station's `site`: its most frequent valid coordinates, the lowest on ties."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    coordinate_counts = (
        stored.filter(
            F.col("station_id").isNotNull()
            & geo.is_valid_coordinate(latitude, longitude)
        )
        .groupBy("station_id", "latitude", "longitude")
        .count()
    )
    rank_key = F.struct(-F.col("count"), geo.site(latitude, longitude).alias("site"))
    return coordinate_counts.groupBy("station_id").agg(
        F.min(rank_key)["site"].alias("site")
    )
