"""Partition readings by local day so that jobs read and rewrite only the partitions they need."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm import schemas
from isotherm.functions import clock
from isotherm.operators.readings import SORT_KEY
from isotherm.sources.versioned import VersionedTable

COMPACTED_SCHEMA = f"{schemas.STORED_SCHEMA}, local_day DATE, copies BIGINT"


def with_local_day(df: DataFrame) -> DataFrame:
    """Add a `local_day` column derived from `timestamp`. It is null if the timestamp is null."""
    return df.withColumn("local_day", clock.local_day("timestamp"))


def daily_table(
    spark: SparkSession,
    path: str,
    schema: str = f"{schemas.STORED_SCHEMA}, local_day DATE",
) -> VersionedTable:
    """Return the table at `path`, partitioned by `local_day` and sorted by station within files."""
    return VersionedTable(spark, path, schema, "local_day", sort_by=("station_id",))


def create_working_copy(stored: DataFrame, path: str) -> VersionedTable:
    """Copy the stored rows, unchanged, into a daily table for repair and retention jobs."""
    table = daily_table(stored.sparkSession, path)
    table.replace(with_local_day(stored))
    return table


def compact(stored: DataFrame, path: str) -> VersionedTable:
    """Write one row per group of exact duplicates, keeping the smallest id, and drop all-null rows.

    The source is not modified, and any previous result at `path` stays readable until the commit.
    """
    dedup_cols = [*SORT_KEY, "temperature", *schemas.IDENTITY_FIELDS]
    has_data = F.greatest(*(F.col(name).isNotNull() for name in dedup_cols))
    grouped = stored.filter(has_data).groupBy(*dedup_cols)
    table = daily_table(stored.sparkSession, path, COMPACTED_SCHEMA)
    table.replace(
        with_local_day(
            grouped.agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        )
    )
    return table
