"""Plans that fit models to a dataset. Backtests evaluate on data from `HOLDOUT_START` onwards."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from isotherm.functions.clock import LOCAL_ZONE
from isotherm.models import (
    clusters,
    cycles,
    faults,
    forecasts,
    gaps,
    homogenisation,
    imputation,
    kriging,
    patterns,
    trends,
)
from isotherm.sources.dataset import Dataset

HOLDOUT_START = datetime(2025, 3, 19, tzinfo=LOCAL_ZONE)


def station_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's baseline temperature, controlling for network-wide weather."""
    return cycles.station_levels(Dataset(spark, data_dir).stored())


def diurnal_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the level, amplitude and peak hour of each station's diurnal cycle."""
    return cycles.diurnal_fit(Dataset(spark, data_dir).stored())


def forecast_next_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hour-ahead forecasts with the previous-hour baseline and actual values."""
    return forecasts.forecast_next_hour(
        Dataset(spark, data_dir).stored(), HOLDOUT_START
    )


def forecast_day_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return midnight day-ahead forecasts with the previous-day baseline and actual values."""
    return forecasts.forecast_day_ahead(
        Dataset(spark, data_dir).stored(), HOLDOUT_START.date()
    )


def impute_from_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly means imputed from other stations, with the baseline and actual values."""
    return imputation.impute_from_neighbours(
        Dataset(spark, data_dir).stored(), HOLDOUT_START
    )


def gap_filled_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly means per station, filling gaps of up to three days from surrounding data."""
    return gaps.gap_filled_hours(Dataset(spark, data_dir).stored())


def station_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stations into four microclimates."""
    return clusters.climate_clusters(Dataset(spark, data_dir).stored())


def series_homogenisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all hourly means, adjusted for persistent level shifts."""
    return homogenisation.homogenise(Dataset(spark, data_dir).stored())


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the level shifts corrected by `series_homogenisation` to flag sensors for inspection."""
    return homogenisation.level_shifts(Dataset(spark, data_dir).stored())


def kriged_temperature_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly kriged temperature maps with an uncertainty estimate per grid point."""
    return kriging.kriged_map(Dataset(spark, data_dir).stored())


def temperature_variogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the empirical temperature variogram with the model used for kriging."""
    return kriging.variogram_report(Dataset(spark, data_dir).stored())


def kriging_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily error and calibration of the kriged map at held-out locations."""
    return kriging.cross_validation(Dataset(spark, data_dir).stored())


def sensor_fault_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the fault classifier on labels before the holdout and score each held-out label."""
    dataset = Dataset(spark, data_dir)
    return faults.score_labels(
        dataset.stored(), dataset.fault_labels(), HOLDOUT_START.date()
    )


def sensor_fault_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all labels and return a fault score and main symptom per station and day."""
    dataset = Dataset(spark, data_dir)
    return faults.train_and_build_watchlist(dataset.stored(), dataset.fault_labels())


def station_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the slope and consistency of each station's temperature trend."""
    return trends.station_trends(Dataset(spark, data_dir).stored())


def weather_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's loadings on the three leading temperature anomaly patterns."""
    return patterns.weather_patterns(Dataset(spark, data_dir).stored())
