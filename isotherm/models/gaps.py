"""Fill gaps in hourly series for consumers that cannot handle missing hours."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.analytics.neighbours import NEIGHBOUR_RADIUS_KM, snap_positions_to_patches
from isotherm.functions import clock
from isotherm.functions.numeric import array_median, collect_by_index
from isotherm.operators import proximity
from isotherm.operators.readings import hourly_means
from isotherm.session import task_count
from isotherm.sources.workspace import materialize

# Time constant with which a station's residual at a gap boundary decays into the gap.
_DECAY_HOURS = 6.0

# A mean with no other within this many hours may have a bad timestamp, so it cannot anchor a gap.
_CONTEXT_HOURS = 2

# The network counts as online when the number of reporting stations reaches this fraction of its
# median over a given station's observed hours.
_QUORUM = 0.25

# Target number of (patch day, neighbouring patch) pairs per task when computing medians.
_PAIRS_PER_TASK = 200_000


def gap_filled_hours(
    stored: DataFrame,
    longest_gap_hours: int = 72,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
) -> DataFrame:
    """Return all hourly means, plus an estimate for each hour in gaps of up to `longest_gap_hours`.

    Only hours in which the network was online are filled, and only between non-isolated means, so
    a reading with a bad timestamp does not extend a series.

    The baseline (`guide`) for an hour is the station's median for that hour of day plus the median
    anomaly of the patches within `radius_km`. The estimate is the baseline, adjusted to match the
    observed means at both ends of the gap. `source` records how each temperature was derived:
    'observed', 'neighbours', 'daily_cycle' (the station's cycle only), or 'line' (linear
    interpolation, for an hour of day at which the station has never reported).
    """
    hourly_df = materialize(hourly_means(stored))
    station_window = Window.partitionBy("station_id")
    hour = F.col("hour")
    mean = F.col("mean")
    baseline = F.col("guide")
    prev_hour, next_hour = (
        offset_fn(hour).over(station_window.orderBy(hour))
        for offset_fn in (F.lag, F.lead)
    )
    is_gap_boundary = (F.greatest(hour - prev_hour, next_hour - hour) > 1).alias(
        "at_gap"
    )
    station_counts_df = materialize(
        hourly_df.groupBy("hour").agg(F.count("*").alias("reporting"))
    )
    has_quorum = F.col("reporting") >= F.col("quorum")
    anchor_hour = F.when(
        (F.least(hour - prev_hour, next_hour - hour) <= _CONTEXT_HOURS) & has_quorum,
        hour,
    )
    is_between_anchors = hour.between(
        F.min("anchor").over(station_window), F.max("anchor").over(station_window) - 1
    )
    is_fillable = is_between_anchors & (next_hour - hour - 1 <= longest_gap_hours)
    fill_end_hour = F.when(is_fillable, next_hour - 1).otherwise(hour)
    hour_of_day_window = Window.partitionBy("station_id", clock.hour_of_day(hour))
    spine_df = materialize(
        hourly_df.join(station_counts_df, "hour")
        .withColumn("quorum", _QUORUM * F.median("reporting").over(station_window))
        .withColumn("anchor", anchor_hour)
        .select(
            "station_id",
            "mean",
            "quorum",
            is_gap_boundary,
            F.sequence(hour, fill_end_hour).alias("hours"),
        )
        .select("*", F.posexplode("hours").alias("into_gap", "hour"))
        .withColumn("mean", F.when(F.col("into_gap") == 0, mean))
        .drop("hours")
        .join(station_counts_df, "hour")
        .filter(mean.isNotNull() | has_quorum)
        .withColumn("normal", F.median(mean).over(hour_of_day_window))
        .join(snap_positions_to_patches(stored), "station_id", "left")
    )
    baseline_df = spine_df.join(
        _compute_nearby_anomalies(spine_df, radius_km), ["site", "hour"], "left"
    ).withColumn("guide", F.col("normal") + F.zeroifnull("around"))

    def get_last_observation(sort_order: Column) -> Column:
        observation = F.when(
            mean.isNotNull(), F.struct(hour, mean, (mean - baseline).alias("misfit"))
        )
        expanding_window = station_window.orderBy(sort_order).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.last(observation, ignorenulls=True).over(expanding_window)

    prev_obs = F.col("before")
    next_obs = F.col("after")
    gap_fraction = F.try_divide(
        hour - prev_obs["hour"], next_obs["hour"] - prev_obs["hour"]
    )
    prev_residual, next_residual = (
        obs["misfit"] * F.exp(-F.abs(hour - obs["hour"]) / _DECAY_HOURS)
        for obs in (prev_obs, next_obs)
    )
    adjusted_baseline = (
        baseline + prev_residual + gap_fraction * (next_residual - prev_residual)
    )
    linear_estimate = prev_obs["mean"] + gap_fraction * (
        next_obs["mean"] - prev_obs["mean"]
    )
    source = (
        F.when(mean.isNotNull(), "observed")
        .when(baseline.isNull(), "line")
        .when(F.col("around").isNull(), "daily_cycle")
        .otherwise("neighbours")
    )
    boundary_cols = {
        "before": get_last_observation(hour.asc()),
        "after": get_last_observation(hour.desc()),
    }
    return baseline_df.withColumns(boundary_cols).select(
        "station_id",
        clock.start_of_hour(hour).alias("hour_start"),
        F.coalesce(mean, adjusted_baseline, linear_estimate).alias("temperature"),
        source.alias("source"),
    )


def _compute_nearby_anomalies(hours: DataFrame, radius_km: float) -> DataFrame:
    """Compute the median anomaly of nearby patches for each patch and hour in or next to a gap.

    The number of patches within the radius is bounded regardless of station density. The joins run
    on one row per day, and hours are exploded only after the last shuffle.
    """
    observed_df = hours.filter(F.col("site").isNotNull() & F.col("mean").isNotNull())
    anomaly = F.avg(F.col("mean") - F.col("normal")).alias("anomaly")
    day = clock.day_number("hour").alias("day")
    hour_of_day = clock.hour_of_day("hour")
    gap_hours = F.sort_array(F.collect_set(hour_of_day)).alias("slots")
    gap_days_df = materialize(
        hours.filter("at_gap").groupBy("site", day).agg(gap_hours)
    )
    links_df = proximity.build_site_links(observed_df, radius_km)
    neighbour_counts_df = gap_days_df.join(
        links_df.groupBy("site").count().hint("merge"), "site"
    )
    (num_pairs,) = neighbour_counts_df.agg(F.zeroifnull(F.sum("count"))).first()
    num_partitions = max(
        task_count(hours.sparkSession), math.ceil(num_pairs / _PAIRS_PER_TASK)
    )
    patch_anomalies_df = (
        proximity.as_neighbours(observed_df.groupBy("site", "hour").agg(anomaly))
        .select("*", day)
        .repartition(num_partitions, "neighbour_site", "day")
        .groupBy("neighbour_site", "day")
        .agg(collect_by_index(hour_of_day, "anomaly", 24).alias("anomalies"))
    )

    def compute_hourly_median(hour_of_day: Column, index: Column) -> Column:
        median_anomaly = array_median(
            F.transform("pool", lambda anomalies: anomalies[index])
        )
        return F.struct(
            (clock.first_hour_of_day("day") + hour_of_day).alias("hour"),
            median_anomaly.alias("around"),
        )

    # Force sort-merge joins: links and anomalies compress so well that Spark would otherwise
    # broadcast them based on their on-disk size.
    return (
        gap_days_df.join(links_df.hint("merge"), "site")
        .join(patch_anomalies_df.hint("merge"), ["neighbour_site", "day"])
        .withColumn(
            "anomalies",
            F.transform("slots", lambda hour_of_day: F.col("anomalies")[hour_of_day]),
        )
        .repartition(num_partitions, "site", "day")
        .groupBy("site", "day", "slots")
        .agg(F.collect_list("anomalies").alias("pool"))
        .select("site", F.inline(F.transform("slots", compute_hourly_median)))
    )
