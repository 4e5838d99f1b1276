"""Estimate each station's long-term level and diurnal cycle."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions import clock
from isotherm.operators.medians import large_group_medians
from isotherm.operators.readings import hourly_means
from isotherm.sources.workspace import materialize

RADIANS_PER_HOUR = 2 * math.pi / 24

# Below this amplitude, the peak hour is undefined.
_MIN_AMPLITUDE_DEGREES = 1e-6


def hour_to_angle(hour_of_day: Column) -> Column:
    """Convert the midpoint of a local hour to a phase angle in the diurnal cycle."""
    return (hour_of_day + 0.5) * RADIANS_PER_HOUR


def diurnal_fit(stored: DataFrame, min_hours_of_day: int = 12) -> DataFrame:
    """Fit a 24-hour cosine to each station's hourly means by least squares.

    The fit needs only means and covariances, so it is a single mergeable aggregation.
    """
    angle = hour_to_angle(clock.hour_of_day("hour"))
    terms = {"c": F.cos(angle), "s": F.sin(angle), "y": F.col("mean")}
    covariance_pairs = ("cc", "cs", "ss", "cy", "sy", "yy")
    moments_df = (
        hourly_means(stored)
        .groupBy("station_id")
        .agg(
            F.count("*").alias("hours"),
            F.bit_count(F.bit_or(clock.hour_of_day_bit("hour"))).alias("hours_of_day"),
            *(F.avg(term).alias(name) for name, term in terms.items()),
            *(
                F.covar_pop(terms[pair[0]], terms[pair[1]]).alias(pair)
                for pair in covariance_pairs
            ),
        )
    )
    cc, cs, ss, cy, sy, yy = map(F.col, covariance_pairs)
    determinant = cc * ss - cs * cs
    cos_coef = (cy * ss - sy * cs) / determinant
    sin_coef = (sy * cc - cy * cs) / determinant
    peak_hour = F.pmod(F.atan2(sin_coef, cos_coef) / RADIANS_PER_HOUR, F.lit(24.0))
    return moments_df.filter(F.col("hours_of_day") >= min_hours_of_day).select(
        "station_id",
        "hours",
        (F.col("y") - cos_coef * F.col("c") - sin_coef * F.col("s")).alias(
            "base_level"
        ),
        F.hypot(cos_coef, sin_coef).alias("amplitude"),
        F.when(F.hypot(cos_coef, sin_coef) >= _MIN_AMPLITUDE_DEGREES, peak_hour).alias(
            "peak_hour"
        ),
        F.sqrt(F.greatest(yy - cos_coef * cy - sin_coef * sy, F.lit(0.0))).alias(
            "rmse"
        ),
    )


def station_levels(
    stored: DataFrame, sweeps: int = 5, task_stations: int = 500_000
) -> DataFrame:
    """Separate each station's level from the shared hourly weather effect using median polish.

    A station has one row per hour, which always fits in a single task. An hour has one row per
    station: its median is computed in a single task for up to `task_stations` stations, and by
    distributed selection above that.
    """
    hourly_df = materialize(hourly_means(stored))
    has_large_groups = (
        not hourly_df.groupBy("hour")
        .count()
        .filter(F.col("count") > task_stations)
        .isEmpty()
    )
    station_level = F.median(F.col("mean") - F.col("effect"))
    hourly_df = hourly_df.withColumn("effect", F.lit(0.0))
    for _ in range(sweeps - 1):
        residual = F.col("mean") - station_level.over(Window.partitionBy("station_id"))
        hourly_df = hourly_df.withColumn("residual", residual).drop("effect")
        if has_large_groups:
            hourly_df = materialize(hourly_df)
            hour_effects_df = materialize(
                large_group_medians(hourly_df, "hour", "residual", bin_width=0.01)
            )
            hourly_df = hourly_df.join(
                hour_effects_df.withColumnRenamed("median", "effect"), "hour"
            )
        else:
            hour_effect = F.median("residual").over(Window.partitionBy("hour"))
            hourly_df = hourly_df.withColumn("effect", hour_effect)
    return hourly_df.groupBy("station_id").agg(
        F.count("*").alias("hours"), station_level.alias("station_level")
    )
