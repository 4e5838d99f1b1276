"""Detect and correct persistent level shifts, such as those from sensor moves or recalibration.

The method is relative homogenisation. Weather affects a station and its neighbours alike, so a step
change in their difference is attributed to a sensor. Each iteration

1. computes each station's daily anomaly minus the median of its neighbours' anomalies;
2. finds the highest-scoring changepoint in that difference series;
3. accepts a candidate only if no neighbour has a higher-scoring one at about the same time, since a
   shifted station also biases its neighbours' medians;
4. adjusts the shifted station's earlier days to its later level.

Iterations repeat until no shift is found, each recomputing only the sites within the radius of a
station that was just adjusted. Each shift is then located to the hour.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.analytics.neighbours import NEIGHBOUR_RADIUS_KM, snap_positions_to_patches
from isotherm.functions import clock
from isotherm.functions.numeric import array_median, array_sum, clip
from isotherm.operators import proximity
from isotherm.operators.medians import neighbour_medians
from isotherm.operators.readings import hourly_means, with_anomaly
from isotherm.sources.workspace import materialize, release

_MIN_HOURS_PER_DAY = 6

# Daily medians can misplace a shift by a day, so search this far either side of the day's start.
_CHANGEPOINT_SEARCH_HOURS = 48

# Lower bound, in degrees, on the day-to-day noise between a station and its neighbours.
_NOISE_FLOOR = 0.1


@dataclass(frozen=True)
class ShiftCriteria:
    """Shift detection thresholds: magnitude, duration and significance (in standard errors)."""

    min_degrees: float = 0.8
    min_days: int = 3
    max_days: int = 10
    min_score: float = 6.0
    min_neighbours: int = 2
    radius_km: float = NEIGHBOUR_RADIUS_KM


def homogenise(stored: DataFrame, rule: ShiftCriteria = ShiftCriteria()) -> DataFrame:
    """Return each hourly mean with the `adjustment` that aligns it with its station's latest level.

    `segment` numbers each station's periods between shifts, starting at 1.
    """
    hourly_df = materialize(with_anomaly(hourly_means(stored)))
    shifts_df = _find_shifts(hourly_df, snap_positions_to_patches(stored), rule)
    station_window = Window.partitionBy("station_id").orderBy("hour")
    adjustment = _sum_later_shifts("hour")
    return hourly_df.join(shifts_df, ["station_id", "hour"], "left").select(
        "station_id",
        clock.start_of_hour("hour").alias("hour_start"),
        F.col("mean").alias("mean_temperature"),
        adjustment.alias("adjustment"),
        (F.col("mean") + adjustment).alias("adjusted_temperature"),
        (F.count("shift").over(station_window) + 1).cast("int").alias("segment"),
    )


def level_shifts(stored: DataFrame, rule: ShiftCriteria = ShiftCriteria()) -> DataFrame:
    """Return one row per shift: the first hour at the new level, its size and its significance."""
    hourly_df = materialize(with_anomaly(hourly_means(stored)))
    return _find_shifts(hourly_df, snap_positions_to_patches(stored), rule).select(
        "station_id", clock.start_of_hour("hour").alias("shifted_at"), "shift", "score"
    )


def _find_shifts(
    hourly_df: DataFrame, stations_df: DataFrame, rule: ShiftCriteria
) -> DataFrame:
    links_df = proximity.build_site_links(stations_df, rule.radius_km)
    hourly_df = hourly_df.withColumn("day", clock.day_number("hour"))
    daily_df = materialize(
        hourly_df.groupBy("station_id", "day")
        .agg(F.median("anomaly").alias("adjusted"), F.count("*").alias("hours"))
        .filter(F.col("hours") >= _MIN_HOURS_PER_DAY)
        .join(stations_df, "station_id")
    )
    unadjusted_df = daily_df.withColumn("shift", F.lit(None).cast("double"))
    candidates_df = materialize(_find_best_candidates(unadjusted_df, links_df, rule))
    shifts_df = materialize(candidates_df.limit(0))
    # The loop terminates because each station day can start at most one shift.
    while not candidates_df.isEmpty():
        accepted_df = materialize(_suppress_weaker_candidates(candidates_df, links_df))
        dfs_to_release = [accepted_df, shifts_df, candidates_df]
        shifts_df = materialize(shifts_df.unionByName(accepted_df))
        affected_sites_df = links_df.join(
            proximity.as_neighbours(accepted_df), "neighbour_site", "left_semi"
        )
        affected_links_df = materialize(
            links_df.join(affected_sites_df, "site", "left_semi")
        )
        required_sites_df = affected_links_df.select(
            F.col("neighbour_site").alias("site")
        )
        adjusted_df = materialize(
            _adjust_for_shifts(
                daily_df.join(required_sites_df, "site", "left_semi"), shifts_df
            )
        )
        recomputed_df = _find_best_candidates(adjusted_df, affected_links_df, rule)
        candidates_df = materialize(
            recomputed_df.unionByName(
                candidates_df.join(affected_links_df, "site", "left_anti")
            )
        )
        release(*dfs_to_release, affected_links_df, adjusted_df)
    return _locate_shift_hours(
        shifts_df, hourly_df.join(stations_df, "station_id"), links_df
    )


def _adjust_for_shifts(daily_df: DataFrame, shifts_df: DataFrame) -> DataFrame:
    """Adjust each day to its station's latest level and attach any `shift` starting that day."""
    joined_df = daily_df.join(
        shifts_df.select("station_id", "day", "shift"), ["station_id", "day"], "left"
    )
    return joined_df.withColumn(
        "adjusted", F.col("adjusted") + _sum_later_shifts("day")
    )


def _find_best_candidates(
    daily_df: DataFrame, links_df: DataFrame, rule: ShiftCriteria
) -> DataFrame:
    """Return each station's highest-scoring new changepoint that satisfies `rule`."""
    residual = F.col("adjusted") - F.col("neighbour_median")
    station_window = Window.partitionBy("station_id").orderBy("day")
    before, after = F.col("before"), F.col("after")
    old_level = F.col("old_level")
    new_level = F.col("new_level")
    shift = F.col("shift")

    def sum_abs_deviations(residuals: Column, level: Column) -> Column:
        # Cap each deviation so that a single faulty day cannot mask a shift.
        return array_sum(
            F.transform(residuals, lambda r: F.least(F.abs(r - level), F.abs(shift)))
        )

    noise = (
        sum_abs_deviations(before, old_level) + sum_abs_deviations(after, new_level)
    ) / (F.size(before) + F.size(after) - 2)
    standard_error = F.hypot(noise, F.lit(_NOISE_FLOOR)) * F.sqrt(
        1 / F.size(before) + 1 / F.size(after)
    )
    candidates_df = (
        neighbour_medians(daily_df, links_df, "day", "adjusted")
        .filter(F.col("neighbours") >= rule.min_neighbours)
        .withColumns(
            {
                "before": F.collect_list(residual).over(
                    station_window.rowsBetween(-rule.max_days, -1)
                ),
                "after": F.collect_list(residual).over(
                    station_window.rowsBetween(0, rule.max_days - 1)
                ),
            }
        )
        .filter(F.least(F.size(before), F.size(after)) >= rule.min_days)
        .withColumns(
            {"old_level": array_median(before), "new_level": array_median(after)}
        )
        .withColumn("shift", new_level - old_level)
        .filter(F.abs(shift) >= rule.min_degrees)
        .join(daily_df.filter(shift.isNotNull()), ["station_id", "day"], "left_anti")
        .select(
            "station_id",
            "site",
            "day",
            "shift",
            (F.abs(shift) / standard_error).alias("score"),
        )
    )
    best_candidate = F.max_by(
        F.struct(*candidates_df.columns), F.struct("score", "day")
    ).alias("best")
    best_candidates_df = (
        candidates_df.groupBy("station_id").agg(best_candidate).select("best.*")
    )
    return best_candidates_df.filter(F.col("score") >= rule.min_score)


def _suppress_weaker_candidates(
    candidates_df: DataFrame, links_df: DataFrame
) -> DataFrame:
    """Keep only the candidates that rank highest among neighbouring stations within one day."""
    rank_key = F.struct("score", "station_id")
    neighbour_candidates_df = proximity.as_neighbours(
        candidates_df.groupBy("site", "day").agg(F.max(rank_key).alias("top"))
    )
    local_maxima_df = (
        links_df.join(neighbour_candidates_df, "neighbour_site")
        .withColumn("day", F.explode(F.sequence(F.col("day") - 1, F.col("day") + 1)))
        .groupBy("site", "day")
        .agg(F.max("top").alias("top"))
    )
    return (
        candidates_df.join(local_maxima_df, ["site", "day"])
        .filter(rank_key == F.col("top"))
        .drop("top")
    )


def _locate_shift_hours(
    shifts_df: DataFrame, hourly_df: DataFrame, links_df: DataFrame
) -> DataFrame:
    """Find the hour near each shift's day that best separates the old level from the new."""
    neighbour_medians_df = neighbour_medians(
        hourly_df, links_df.join(shifts_df, "site", "left_semi"), "hour", "anomaly"
    )
    day_start = clock.first_hour_of_day("day")
    shift = F.col("shift")
    residual = F.col("residual")
    search_hours_df = _hourly_residuals(neighbour_medians_df).join(
        shifts_df, "station_id"
    )
    search_hours_df = search_hours_df.filter(
        F.abs(F.col("hour") - day_start) <= _CHANGEPOINT_SEARCH_HOURS
    )
    unshifted_residual = residual - F.when(F.col("hour") >= day_start, shift).otherwise(
        0.0
    )
    search_hours_df = search_hours_df.withColumn(
        "old_level",
        F.median(unshifted_residual).over(Window.partitionBy("station_id", "day")),
    )
    # Ranges from 0.5 at the old level to -0.5 at the new level.
    old_level_score = F.zeroifnull(
        clip(0.5 - (residual - F.col("old_level")) / shift, 0.5)
    )
    shift_window = Window.partitionBy("station_id", "day").orderBy("hour")
    return (
        search_hours_df.withColumn(
            "fit", F.sum(old_level_score).over(shift_window) - old_level_score
        )
        .groupBy("station_id", "day", "shift", "score")
        .agg(F.max_by("hour", F.struct("fit", "hour")).alias("hour"))
        .groupBy("station_id", "hour")
        .agg(F.sum("shift").alias("shift"), F.max("score").alias("score"))
    )


def _hourly_residuals(neighbour_medians_df: DataFrame) -> DataFrame:
    """Return each station's anomaly minus its neighbours' median, with any diurnal pattern removed.

    A shift introduces such a pattern, because it pulls the station's median for each hour of day
    towards either the old or the new level. Deviations from each day's own median are unaffected
    by the shift, so they are used to estimate the pattern.
    """
    residual = F.col("anomaly") - F.col("neighbour_median")
    station_day_window = Window.partitionBy("station_id", clock.day_number("hour"))
    hour_of_day_window = Window.partitionBy("station_id", clock.hour_of_day("hour"))
    return neighbour_medians_df.withColumn(
        "swing", residual - F.median(residual).over(station_day_window)
    ).select(
        "station_id",
        "hour",
        (residual - F.median("swing").over(hour_of_day_window)).alias("residual"),
    )


def _sum_later_shifts(time_col: str) -> Column:
    descending_window = Window.partitionBy("station_id").orderBy(F.desc(time_col))
    return F.zeroifnull(
        F.sum("shift").over(
            descending_window.rowsBetween(Window.unboundedPreceding, -1)
        )
    )
