"""Plans that run the maintenance jobs, each on its own copy of the stored readings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from isotherm.functions.clock import LOCAL_ZONE
from isotherm.maintenance import (
    backfill,
    identities,
    layout,
    merge,
    retention,
    salvage,
    stations,
)
from isotherm.maintenance.coordinates import repair_coordinates
from isotherm.maintenance.curation import curate
from isotherm.maintenance.export import export, read_export
from isotherm.plans import staging
from isotherm.sources.dataset import Dataset
from isotherm.sources.workspace import new_temp_folder

RETENTION_CUTOFF = datetime(2025, 3, 19, tzinfo=LOCAL_ZONE)


def table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop duplicate and invalid rows, write a table partitioned by day and read it back."""
    return layout.compact(
        Dataset(spark, data_dir).stored(), new_temp_folder(spark, "compacted")
    ).read()


def merge_topic_into_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic into a table keyed by station and time, and return each row's outcome."""
    dataset = Dataset(spark, data_dir)
    table = merge.keyed_table(spark, new_temp_folder(spark, "keyed"))
    merge.seed(table, dataset.stored())
    return merge.get_merge_outcome(
        table, merge.merge_messages(table, dataset.messages())
    )


def backfill_from_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill polled readings missing from the preloaded table and return them."""
    dataset = Dataset(spark, data_dir)
    return backfill.backfill(dataset.responses(), staging.create_loaded_table(dataset))


def retention_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up rows before the cutoff into an hourly archive, purge them and report per station."""
    readings = Dataset(spark, data_dir).stored()
    raw_table = layout.create_working_copy(readings, new_temp_folder(spark, "raw"))
    archive_table = retention.hourly_archive(spark, new_temp_folder(spark, "hourly"))
    retention.archive_and_purge(raw_table, archive_table, RETENTION_CUTOFF)
    return retention.retention_report(readings, raw_table.read(), archive_table.read())


def borrowed_identity_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct rows that have another station's name and coordinates, and return the repairs."""
    table = layout.create_working_copy(
        Dataset(spark, data_dir).stored(), new_temp_folder(spark, "raw")
    )
    return identities.repair_identities(table)


def coordinate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct missing, swapped, zero and out-of-range coordinates, and return the repairs."""
    table = layout.create_working_copy(
        Dataset(spark, data_dir).stored(), new_temp_folder(spark, "raw")
    )
    return repair_coordinates(table)


def station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the versioned station dimension and read it back."""
    responses = Dataset(spark, data_dir).responses()
    return stations.rebuild_station_dimension(
        responses, new_temp_folder(spark, "stations")
    ).read()


def message_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover readings from incomplete messages using lenient parsing."""
    return salvage.salvaged_readings(Dataset(spark, data_dir).messages())


def curated_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cleaned, validated table from the stored readings and the topic, and read it back."""
    dataset = Dataset(spark, data_dir)
    return curate(
        dataset.stored(), dataset.messages(), new_temp_folder(spark, "curated")
    ).read()


def database_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored readings for bulk loading, and read the files back."""
    export_dir = new_temp_folder(spark, "export")
    export(Dataset(spark, data_dir).stored(), export_dir)
    return read_export(spark, export_dir)
