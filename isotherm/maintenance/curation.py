"""End-to-end cleaning job that builds a validated table for analysts from the raw table and topic."""

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm import schemas
from isotherm.analytics.timeseries import reading_quality_flags
from isotherm.functions import clock, geo
from isotherm.maintenance.coordinates import STATION_DAY_KEY, most_frequent_valid_sites
from isotherm.maintenance.layout import daily_table, with_local_day
from isotherm.maintenance.salvage import decode_or_salvage
from isotherm.operators.joins import join_lookup
from isotherm.operators.readings import READING_KEY, is_error_code
from isotherm.sources.versioned import VersionedTable
from isotherm.sources.workspace import materialize, release

CURATED_SCHEMA = (
    "station_id STRING, timestamp TIMESTAMP, local_day DATE, temperature DOUBLE, "
    "latitude DOUBLE, longitude DOUBLE, source_rows BIGINT"
)
REJECTED_SCHEMA = (
    f"id STRING, {schemas.POSITION_SCHEMA}, {schemas.READING_SCHEMA}, reason STRING"
)


def curated_table(spark: SparkSession, base_path: str) -> VersionedTable:
    """Return the curated table: one row per station and timestamp, partitioned by local day."""
    return daily_table(spark, f"{base_path}/readings", CURATED_SCHEMA)


def quarantine(spark: SparkSession, base_path: str) -> VersionedTable:
    """Return the table of rejected rows, keyed by id or topic position and partitioned by `reason`."""
    return VersionedTable(spark, f"{base_path}/quarantine", REJECTED_SCHEMA, "reason")


def curate(stored: DataFrame, messages: DataFrame, base_path: str) -> VersionedTable:
    """Rebuild the `curated_table` and its `quarantine` after reconciling row counts with the input.

    Station ids are trimmed and uppercased, and timestamps are truncated to milliseconds. Rows
    without a station, a timestamp or a plausible temperature are rejected, as are all rows of a
    reading flagged as a spike or stuck. Each reading takes the maximum temperature of its
    `source_rows` and its station's most frequent valid coordinates for that day.
    """
    spark = stored.sparkSession
    is_accepted = F.col("reason").isNull()
    combined = stored.unionByName(decode_or_salvage(messages), allowMissingColumns=True)
    cleaned = materialize(_clean_rows(combined))
    flagged = reading_quality_flags(cleaned.filter(is_accepted)).filter(
        F.col("flag") != "ok"
    )
    flagged = materialize(flagged.select(*READING_KEY, F.col("flag").alias("reason")))
    classified = join_lookup(
        cleaned.filter(is_accepted).drop("reason"), flagged, READING_KEY, "left"
    )

    curated = materialize(
        _merge_readings(with_local_day(classified.filter(is_accepted)))
    )
    rejected = materialize(cleaned.unionByName(classified).filter(~is_accepted))
    (accepted_count,) = curated.agg(F.zeroifnull(F.sum("source_rows"))).first()
    if (
        missing_count := stored.count()
        + messages.count()
        - accepted_count
        - rejected.count()
    ):
        raise RuntimeError(f"{missing_count} input rows are neither kept nor rejected")

    table = curated_table(spark, base_path)
    quarantine(spark, base_path).replace(rejected)
    table.replace(curated)
    release(cleaned, flagged, curated, rejected)
    return table


def _clean_rows(df: DataFrame) -> DataFrame:
    station_id = F.translate(
        F.trim("station_id"), string.ascii_lowercase, string.ascii_uppercase
    )
    timestamp = clock.period_start("timestamp", clock.MICROS_PER_MILLISECOND)
    reason = (
        F.when(F.coalesce(station_id, F.lit("")) == "", "no_station")
        .when(F.isnull("timestamp"), "no_timestamp")
        .when(F.isnull("temperature"), "no_temperature")
        .when(is_error_code(), "range")
    )
    return df.withColumns(
        {"station_id": station_id, "timestamp": timestamp, "reason": reason}
    )


def _merge_readings(df: DataFrame) -> DataFrame:
    reported_site = geo.site(F.col("latitude"), F.col("longitude")).alias("shown")
    sites = materialize(
        most_frequent_valid_sites(df.groupBy(*STATION_DAY_KEY, reported_site).count())
    )
    readings = df.groupBy(*STATION_DAY_KEY, "timestamp").agg(
        F.max("temperature").alias("temperature"), F.count("*").alias("source_rows")
    )
    return join_lookup(readings, sites, STATION_DAY_KEY, "left").select(
        *readings.columns, "usual.*"
    )
