"""Build the SCD Type 2 station dimension from the catalogue included in every snapshot."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.operators import snapshots
from isotherm.operators.readings import all_not_null
from isotherm.operators.series import poll_series
from isotherm.schemas import IDENTITY_FIELDS
from isotherm.sources.versioned import VersionedTable
from isotherm.sources.workspace import materialize

STATION_VERSION_SCHEMA = (
    "station_id STRING, version INT, name STRING, latitude DOUBLE, longitude DOUBLE, "
    "valid_from TIMESTAMP, valid_to TIMESTAMP, polls BIGINT"
)


def build_station_versions(responses_df: DataFrame) -> DataFrame:
    """Return one row per station and period of unchanged name and location, across all feeds.

    Only a station's first entry in each poll is used, and only if it is complete. Reverting to
    earlier values creates a new version; absence from a catalogue does not close a version.
    """
    entries_df = (
        snapshots.explode_catalogue_entries(
            snapshots.extract_catalogues(responses_df), first_only=True
        )
        .filter(all_not_null("station_id", *IDENTITY_FIELDS))
        .select(
            "station_id",
            "polled_at",
            "poll_id",
            F.struct(*IDENTITY_FIELDS).alias("identity"),
        )
    )
    series = poll_series("station_id", responses_df)
    run_starts_df = materialize(
        series.run_starts(entries_df, "identity", weight=F.lit(1))
    )
    versions_df = series.annotate(
        run_starts_df,
        earlier=series.earlier_sum(F.lit(1)),
        after=series.following("polled_at", "offset"),
    )
    return versions_df.select(
        "station_id",
        (F.col("earlier") + 1).cast("int").alias("version"),
        "identity.*",
        F.col("polled_at").alias("valid_from"),
        F.col("after.polled_at").alias("valid_to"),
        (F.coalesce("after.offset", "total") - F.col("offset")).alias("polls"),
    )


def rebuild_station_dimension(responses_df: DataFrame, path: str) -> VersionedTable:
    """Overwrite the table at `path` with the output of `build_station_versions`."""
    table = VersionedTable(responses_df.sparkSession, path, STATION_VERSION_SCHEMA)
    table.replace(build_station_versions(responses_df))
    return table
