"""Impute a failed station's temperatures from its neighbours' readings."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.analytics.neighbours import NEIGHBOUR_RADIUS_KM, snap_positions_to_patches
from isotherm.functions import clock
from isotherm.functions.numeric import clip
from isotherm.operators import proximity
from isotherm.operators.medians import neighbour_medians
from isotherm.operators.readings import hourly_means
from isotherm.sources.workspace import materialize

# Shrinks a station's regression slope towards 1 until the sum of squared anomalies outweighs it.
_PRIOR_WEIGHT = 20.0

# A station that differs from its neighbours by more than this many degrees is probably faulty.
_OUTLIER_THRESHOLD = 1.5


def impute_from_neighbours(
    stored: DataFrame, cutoff: datetime, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Estimate every hourly mean from `cutoff` onwards as if the station had stopped reporting.

    The `baseline` is the station's pre-cutoff average for that hour of day. The estimate adds the
    median anomaly of the other stations within `radius_km`, scaled by a regression slope fitted
    before the cutoff, plus that regression's median residual for the hour of day.
    """

    def mask_after_cutoff(value: Column) -> Column:
        return F.when(clock.start_of_hour(F.col("hour") + 1) <= cutoff, value)

    station_window = Window.partitionBy("station_id")
    hour_of_day_window = Window.partitionBy("station_id", clock.hour_of_day("hour"))
    hourly_df = materialize(
        hourly_means(stored)
        .withColumn(
            "baseline", F.avg(mask_after_cutoff(F.col("mean"))).over(hour_of_day_window)
        )
        .filter(F.col("baseline").isNotNull())
        .withColumn("anomaly", F.col("mean") - F.col("baseline"))
    )
    stations_df = snap_positions_to_patches(stored.filter(F.col("timestamp") < cutoff))
    neighbour_medians_df = neighbour_medians(
        hourly_df.join(stations_df, "station_id"),
        proximity.build_site_links(stations_df, radius_km),
        "hour",
        "anomaly",
    )

    neighbour_anomaly = F.col("neighbour_median")
    predicted_anomaly = F.col("followed")
    sum_of_products = F.sum(
        mask_after_cutoff(
            neighbour_anomaly
            * clip(F.col("anomaly") - neighbour_anomaly, _OUTLIER_THRESHOLD)
        )
    ).over(station_window)
    regularised_sum_of_squares = (
        F.sum(mask_after_cutoff(neighbour_anomaly * neighbour_anomaly)).over(
            station_window
        )
        + _PRIOR_WEIGHT
    )
    # The median also corrects any bias that faulty hours introduced into the baseline.
    offset = F.median(mask_after_cutoff(F.col("anomaly") - predicted_anomaly)).over(
        hour_of_day_window
    )
    corrections_df = neighbour_medians_df.withColumn(
        "followed",
        (1 + F.zeroifnull(sum_of_products / regularised_sum_of_squares))
        * F.zeroifnull(neighbour_anomaly),
    ).select("station_id", "hour", (predicted_anomaly + offset).alias("correction"))
    return (
        hourly_df.filter(clock.start_of_hour("hour") >= cutoff)
        .join(corrections_df, ["station_id", "hour"], "left")
        .select(
            "station_id",
            clock.start_of_hour("hour").alias("hour_start"),
            F.col("mean").alias("actual"),
            "baseline",
            (F.col("baseline") + F.zeroifnull("correction")).alias("estimate"),
        )
    )
