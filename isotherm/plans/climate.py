"""Climate statistics computed from a dataset's stored readings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from isotherm.analytics import maps, neighbours, sketches, summaries, timeseries
from isotherm.functions.clock import LOCAL_ZONE
from isotherm.sources.dataset import Dataset
from isotherm.sources.versioned import VersionedTable
from isotherm.sources.workspace import new_temp_folder

REPORT_TIME = datetime(2025, 3, 22, tzinfo=LOCAL_ZONE)


def latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's latest temperature as of `REPORT_TIME`."""
    return summaries.latest_conditions(Dataset(spark, data_dir).stored(), REPORT_TIME)


def hourly_station_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly statistics per station, ignoring duplicates from repeated polls."""
    return summaries.hourly_station_stats(Dataset(spark, data_dir).stored())


def daily_station_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's daily minimum and maximum temperature and flag record highs."""
    return summaries.daily_station_extremes(Dataset(spark, data_dir).stored())


def diurnal_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature normals per station and hour of day."""
    return summaries.diurnal_normals(Dataset(spark, data_dir).stored())


def hottest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten hottest stations for each day."""
    return summaries.hottest_stations(Dataset(spark, data_dir).stored())


def heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of at least three consecutive hot days per station."""
    return summaries.heat_waves(Dataset(spark, data_dir).stored())


def time_weighted_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-weighted daily mean and cooling degree hours per station."""
    return timeseries.time_weighted_daily(Dataset(spark, data_dir).stored())


def rolling_day_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its station's statistics over a trailing 24-hour window."""
    return timeseries.rolling_day_stats(Dataset(spark, data_dir).stored())


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than two hours in each station's time series."""
    return timeseries.reporting_gaps(Dataset(spark, data_dir).stored())


def regular_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each station's readings to 15-minute intervals."""
    return timeseries.regular_resample(Dataset(spark, data_dir).stored())


def reading_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run range, spike and stuck-value checks on every reading."""
    return timeseries.reading_quality_flags(Dataset(spark, data_dir).stored())


def exponential_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply exponential smoothing with a one-hour half-life to each station's time series."""
    return timeseries.exponential_smoothing(Dataset(spark, data_dir).stored())


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's five nearest neighbours within 25 km."""
    return neighbours.nearest_stations(Dataset(spark, data_dir).stored())


def neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's hourly temperature with the median of stations within 15 km."""
    return neighbours.neighbour_check(Dataset(spark, data_dir).stored())


def neighbour_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between stations within 15 km of each other."""
    return neighbours.neighbour_correlation(Dataset(spark, data_dir).stored())


def temperature_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate hourly temperatures onto a 0.05-degree grid by inverse distance weighting."""
    return maps.temperature_map(Dataset(spark, data_dir).stored())


def area_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily temperatures by grid cell at three zoom levels."""
    return maps.area_rollup(Dataset(spark, data_dir).stored())


def heat_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected regions of hot stations for each day."""
    return maps.heat_regions(Dataset(spark, data_dir).stored())


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each station's stored temperatures."""
    return sketches.temperature_quantiles(Dataset(spark, data_dir).stored())


def approx_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write compact daily sketches and estimate distinct station and reading counts from them."""
    table = VersionedTable(
        spark, new_temp_folder(spark, "sketches"), sketches.DAILY_SKETCH_SCHEMA
    )
    table.replace(sketches.build_daily_sketches(Dataset(spark, data_dir).stored()))
    return sketches.estimate_distinct_counts(table.read())
