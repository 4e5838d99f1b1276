"""Forecast hourly means, alongside a naive baseline for backtesting.

Both models start from a diurnal cycle that combines a profile shared by all stations with one
station-specific harmonic. A regression pooled over all stations estimates how much of the recent
deviation from that cycle persists. Stations without history fall back to the shared profile.
"""

from datetime import date, datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions import clock
from isotherm.functions.numeric import array_count, array_median, array_sum, clip
from isotherm.models import regression
from isotherm.models.cycles import hour_to_angle
from isotherm.operators.readings import day_profiles, hourly_means
from isotherm.sources.workspace import materialize

# Minimum number of hourly means for a day to contribute to the diurnal profile.
_MIN_COVERAGE_HOURS = 12

# Deviations beyond this many degrees are mostly sensor faults, so they are clipped for training.
_OUTLIER_THRESHOLD = 2.0

# Higher harmonics in the shared profile are noise, especially when the history is short.
_SHAPE_HARMONICS = 4

_FOURIER_BASIS = {"cos": F.cos, "sin": F.sin}

# Without training data: follow the cycle, partly reverse jumps, and revert towards the 24-hour mean.
_NEXT_HOUR_PRIOR = {
    "shared_step": 1.0,
    "own_step": 1.0,
    "last_move": 0.0,
    "last_jump": 0.4,
    "to_6h_level": 0.0,
    "to_6h_level_clipped": 0.0,
    "to_24h_level": 0.1,
}

# Without training data: half of the evening deviation persists all day, and more of it overnight.
_DAY_AHEAD_PRIOR = {
    "day_departure": 0.0,
    "evening_departure": 0.5,
    "fading_departure": 0.3,
}
_EVENING_HOURS = 5
_DECAY_HOURS = 8
_BASELINE_DAYS = 28


def forecast_next_hour(stored: DataFrame, cutoff: datetime) -> DataFrame:
    """Forecast every hour from `cutoff` onwards that follows an hour with an observed mean.

    Training uses only hours that end by the cutoff, and each forecast uses only earlier hours.
    """
    hourly_df = materialize(hourly_means(stored))
    is_training_hour = clock.start_of_hour(F.col("hour") + 1) <= cutoff
    examples_df = materialize(
        _build_next_hour_examples(hourly_df, hourly_df.filter(is_training_hour))
    )
    training_df = examples_df.filter(is_training_hour & F.col("actual").isNotNull())
    coefficients = regression.fit_huber(
        training_df.withColumn("change", F.col("actual") - F.col("previous")),
        "change",
        _NEXT_HOUR_PRIOR,
        knee=0.3,
    )
    return examples_df.select(
        "station_id",
        clock.start_of_hour("hour").alias("hour_start"),
        "previous",
        "actual",
        (F.col("previous") + regression.predict(coefficients)).alias("forecast"),
    ).filter(F.col("hour_start") >= cutoff)


def _build_next_hour_examples(hourly_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Build one row for the hour after each mean, with the features available when it starts."""
    current_hour = clock.hour_of_day("hour")
    next_hour = clock.hour_of_day(F.col("hour") + 1)
    station_day_window = Window.partitionBy("station_id", clock.day_number("hour"))
    deviations_df = history_df.select(
        "station_id",
        "hour",
        (F.col("mean") - F.avg("mean").over(station_day_window)).alias("swing"),
        F.count("*").over(station_day_window).alias("hours"),
    ).filter(F.col("hours") >= _MIN_COVERAGE_HOURS)
    deviations_df = materialize(deviations_df)
    deviation_by_hour = dict(
        deviations_df.groupBy(current_hour).agg(F.avg("swing")).collect()
    )
    spectrum = np.fft.rfft([deviation_by_hour.get(hour, 0.0) for hour in range(24)])
    shared_profile = F.lit(np.fft.irfft(spectrum[: _SHAPE_HARMONICS + 1], 24).tolist())
    residual = clip(F.col("swing") - shared_profile[current_hour], _OUTLIER_THRESHOLD)
    harmonics_df = deviations_df.groupBy("station_id").agg(
        *(
            _harmonic_coefficient(
                F.sum(residual * basis_fn(hour_to_angle(current_hour))), F.count("*")
            ).alias(name)
            for name, basis_fn in _FOURIER_BASIS.items()
        )
    )

    station_window = Window.partitionBy("station_id").orderBy("hour")
    deviation = F.col("departure")

    def delta_to_rolling_mean(start: int, end: int) -> Column:
        return F.zeroifnull(
            F.avg(deviation).over(station_window.rangeBetween(start, end)) - deviation
        )

    delta_to_previous = delta_to_rolling_mean(-1, -1)
    return (
        hourly_df.join(harmonics_df, "station_id", "left")
        .withColumn(
            "departure",
            F.col("mean")
            - shared_profile[current_hour]
            - _station_harmonic(current_hour),
        )
        .select(
            "station_id",
            (F.col("hour") + 1).alias("hour"),
            F.col("mean").alias("previous"),
            F.max("mean").over(station_window.rangeBetween(1, 1)).alias("actual"),
            (shared_profile[next_hour] - shared_profile[current_hour]).alias(
                "shared_step"
            ),
            (_station_harmonic(next_hour) - _station_harmonic(current_hour)).alias(
                "own_step"
            ),
            delta_to_previous.alias("last_move"),
            F.when(F.abs(delta_to_previous) > _OUTLIER_THRESHOLD, delta_to_previous)
            .otherwise(0.0)
            .alias("last_jump"),
            delta_to_rolling_mean(-5, 0).alias("to_6h_level"),
            clip(delta_to_rolling_mean(-5, 0), 0.7).alias("to_6h_level_clipped"),
            delta_to_rolling_mean(-23, 0).alias("to_24h_level"),
        )
    )


def forecast_day_ahead(stored: DataFrame, first_day: date) -> DataFrame:
    """Forecast all 24 hours of every day from `first_day` on that follows a day with a reading.

    The model is refitted at each midnight on all earlier data. This takes a single pass, because
    the regression's sufficient statistics are aggregated per day and then accumulated.
    """
    examples_df = materialize(
        _build_day_ahead_examples(materialize(day_profiles(hourly_means(stored))))
    )
    feature_cols = list(_DAY_AHEAD_PRIOR)
    daily_moments_df = (
        examples_df.withColumn(
            "miss", clip(F.col("actual") - F.col("usual"), 1.5 * _OUTLIER_THRESHOLD)
        )
        .groupBy("day")
        .agg(regression.moment_sums(feature_cols, "miss"))
    )
    cumulative_moments = np.zeros(len(feature_cols) * (len(feature_cols) + 1))
    models = []
    for day, moments in sorted(daily_moments_df.collect()):
        models.append(
            {
                "day": day,
                "model": regression.solve(cumulative_moments, _DAY_AHEAD_PRIOR),
            }
        )
        cumulative_moments += moments
    model_type = pa.struct(dict.fromkeys(feature_cols, pa.float64()))
    schema = pa.schema({"day": pa.int32(), "model": model_type})
    daily_models_df = stored.sparkSession.createDataFrame(
        pa.Table.from_pylist(models, schema)
    )
    predicted_deviation = regression.predict(
        {name: F.col("model")[name] for name in feature_cols}
    )
    return (
        examples_df.filter(F.date_from_unix_date("day") >= first_day)
        .join(daily_models_df, "day")
        .select(
            "station_id",
            clock.start_of_hour(
                clock.first_hour_of_day("day") + F.col("hour_of_day")
            ).alias("hour_start"),
            "yesterday",
            "actual",
            (F.col("usual") + predicted_deviation).alias("forecast"),
        )
    )


def _build_day_ahead_examples(profiles_df: DataFrame) -> DataFrame:
    """Build 24 rows for the day after each profile, with the features available when it starts."""
    residuals = F.col("rest")
    level = F.col("level")
    hour = F.col("hour_of_day")

    def project_residuals(basis_fn) -> Column:
        terms = F.transform(
            residuals,
            lambda r, i: clip(r - level, _OUTLIER_THRESHOLD)
            * basis_fn(hour_to_angle(i)),
        )
        return array_sum(terms)

    station_window = Window.partitionBy("station_id").orderBy("day")
    baseline_window = station_window.rangeBetween(1 - _BASELINE_DAYS, 0)
    num_hours = F.sum(array_count(residuals)).over(baseline_window)
    has_next_day = F.lead("day").over(station_window) == F.col("day") + 1
    daily_df = (
        profiles_df.join(_expanding_diurnal_profile(profiles_df), "day")
        .withColumn(
            "rest",
            F.zip_with(
                "means", "shape", lambda mean, shared_deviation: mean - shared_deviation
            ),
        )
        .withColumn("level", array_median(residuals))
        .withColumns(
            {
                "usual_level": F.sum(level * array_count(residuals)).over(
                    baseline_window
                )
                / num_hours,
                "next_means": F.when(
                    has_next_day, F.lead("means").over(station_window)
                ),
            }
            | {
                name: _harmonic_coefficient(
                    F.sum(project_residuals(basis_fn)).over(baseline_window), num_hours
                )
                for name, basis_fn in _FOURIER_BASIS.items()
            }
        )
    )
    deseasonalised = F.transform(residuals, lambda r, i: r - _station_harmonic(i))
    evening_level = F.coalesce(
        array_median(F.slice(deseasonalised, -_EVENING_HOURS, _EVENING_HOURS)), level
    )
    return (
        daily_df.withColumn("evening_departure", evening_level - F.col("usual_level"))
        .select("*", F.posexplode("means").alias("hour_of_day", "yesterday"))
        .select(
            "station_id",
            (F.col("day") + 1).alias("day"),
            "hour_of_day",
            "yesterday",
            F.get("next_means", hour).alias("actual"),
            (
                F.col("usual_level") + F.get("shape", hour) + _station_harmonic(hour)
            ).alias("usual"),
            (level - F.col("usual_level")).alias("day_departure"),
            "evening_departure",
            (F.col("evening_departure") * F.exp(-hour / _DECAY_HOURS)).alias(
                "fading_departure"
            ),
        )
    )


def _expanding_diurnal_profile(profiles_df: DataFrame) -> DataFrame:
    """For each day, average each hour's deviation from the daily mean over all stations to date."""
    means = F.col("means")
    daily_mean = F.when(
        array_count(means) >= _MIN_COVERAGE_HOURS, array_sum(means) / array_count(means)
    )
    deviation = F.col("mean") - F.col("centre")
    expanding_window = Window.partitionBy("hour_of_day").orderBy("day")
    shared_deviation = F.zeroifnull(
        F.try_divide(
            F.sum("sum").over(expanding_window), F.sum("count").over(expanding_window)
        )
    )
    return (
        profiles_df.withColumn("centre", daily_mean)
        .select("day", "centre", F.posexplode(means).alias("hour_of_day", "mean"))
        .groupBy("day", "hour_of_day")
        .agg(F.sum(deviation).alias("sum"), F.count(deviation).alias("count"))
        .select(
            "day",
            F.struct("hour_of_day", shared_deviation.alias("swing")).alias("entry"),
        )
        .groupBy("day")
        .agg(F.sort_array(F.collect_list("entry"))["swing"].alias("shape"))
    )


def _harmonic_coefficient(projection: Column, num_hours: Column) -> Column:
    """Return a Fourier coefficient, shrunk towards zero by one day of pseudo-observations."""
    return 2 * projection / (num_hours + 24)


def _station_harmonic(hour_of_day: Column) -> Column:
    """Evaluate the station's harmonic from the coefficient columns named in `_FOURIER_BASIS`."""
    return sum(
        F.zeroifnull(name) * basis_fn(hour_to_angle(hour_of_day))
        for name, basis_fn in _FOURIER_BASIS.items()
    )
