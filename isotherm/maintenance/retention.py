"""Limit the raw table's growth by rolling up expired rows into an hourly archive."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.functions import clock
from isotherm.operators.readings import readings, temperature_stats
from isotherm.sources.versioned import VersionedTable
from isotherm.sources.workspace import materialize

# `sweep` identifies one archive-and-purge run. Late-arriving data for an already archived hour
# gets a separate row in a later sweep.
HOURLY_ARCHIVE_SCHEMA = (
    "station_id STRING, hour_start TIMESTAMP, readings BIGINT, min_temperature DOUBLE, "
    "mean_temperature DOUBLE, max_temperature DOUBLE, sweep INT"
)

_COMPLETED_SWEEPS_KEY = "sweeps_done"


def hourly_archive(spark: SparkSession, path: str) -> VersionedTable:
    """Return the hourly archive at `path`. It must not be shared between raw tables."""
    return VersionedTable(
        spark, path, HOURLY_ARCHIVE_SCHEMA, "sweep", sort_by=("hour_start",)
    )


def archive_and_purge(
    raw_table: VersionedTable, archive_table: VersionedTable, cutoff: datetime
) -> None:
    """Archive the readings older than `cutoff`, then delete all raw rows older than it.

    The delete also marks the sweep as complete. If a run fails between the two steps, the next run
    overwrites the same sweep partition, so no reading is archived twice.
    """
    sweep_id = raw_table.current().notes.get(_COMPLETED_SWEEPS_KEY, 0) + 1
    cutoff_day = cutoff.astimezone(clock.LOCAL_ZONE).date()
    is_expired = (F.col("local_day") <= cutoff_day) & (F.col("timestamp") < cutoff)
    hourly_stats = (
        readings(raw_table.read().filter(is_expired))
        .groupBy(
            "station_id",
            clock.period_start("timestamp", clock.MICROS_PER_HOUR).alias("hour_start"),
        )
        .agg(*temperature_stats(), F.lit(sweep_id).alias("sweep"))
    )
    archive_table.upsert(materialize(hourly_stats), lambda target, changes: changes)
    raw_table.delete(is_expired, {_COMPLETED_SWEEPS_KEY: sweep_id})
    raw_table.prune()


def retention_report(
    original: DataFrame, retained: DataFrame, archive: DataFrame
) -> DataFrame:
    """Return deleted and retained row counts and archive totals per station id, including null."""
    marker = F.lit(1)
    temperature_sum = (F.col("mean_temperature") * F.col("readings")).alias("degrees")
    combined = (
        original.select("station_id", marker.alias("before"))
        .unionByName(
            retained.select("station_id", marker.alias("kept")),
            allowMissingColumns=True,
        )
        .unionByName(
            archive.select("station_id", "readings", temperature_sum),
            allowMissingColumns=True,
        )
    )
    return combined.groupBy("station_id").agg(
        (F.count("before") - F.count("kept")).alias("deleted_rows"),
        F.count("kept").alias("kept_rows"),
        F.count("readings").alias("archive_hours"),
        F.zeroifnull(F.sum("readings")).alias("archive_readings"),
        (F.sum("degrees") / F.sum("readings")).alias("archive_mean"),
    )
