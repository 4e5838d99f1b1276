"""Plans that produce audit reports for a dataset."""

from pyspark.sql import DataFrame, SparkSession

from isotherm.audits import feeds, reconciliation, table, topic
from isotherm.plans.upkeep import station_history
from isotherm.sources.dataset import Dataset


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a feed returned no usable snapshot."""
    return feeds.feed_outages(Dataset(spark, data_dir).responses())


def stale_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshots that a feed still served when they were over ten minutes old."""
    return feeds.stale_snapshots(Dataset(spark, data_dir).responses())


def station_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count per feed and day how often each station reported, had no reading or was not listed."""
    return feeds.station_availability(Dataset(spark, data_dir).responses())


def reading_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings whose value a feed changed after first serving them."""
    return feeds.reading_revisions(Dataset(spark, data_dir).responses())


def catalogue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change log of the stations that each feed added, removed, renamed or moved."""
    return feeds.catalogue_changes(Dataset(spark, data_dir).responses())


def station_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ids under which each physical station has been listed."""
    return feeds.station_lineage(Dataset(spark, data_dir).responses())


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing offsets and out-of-order messages per topic partition."""
    return topic.offset_audit(Dataset(spark, data_dir).messages())


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON keys and types seen on the topic per day."""
    return topic.schema_drift(Dataset(spark, data_dir).messages())


def message_clock_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages with an impossible timestamp and suggest the likely correct value."""
    return topic.clock_errors(Dataset(spark, data_dir).messages())


def message_station_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each message's station name and location with the catalogue as of its send time."""
    versions = station_history(spark, data_dir)
    return topic.station_claims(Dataset(spark, data_dir).messages(), versions)


def reconcile_responses_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings lost or duplicated between the polls and the topic."""
    dataset = Dataset(spark, data_dir)
    return reconciliation.responses_against_topic(
        dataset.responses(), dataset.messages()
    )


def reconcile_topic_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose counts differ between the topic and the table."""
    dataset = Dataset(spark, data_dir)
    return reconciliation.topic_against_table(dataset.messages(), dataset.stored())


def table_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily data quality report for the stored rows."""
    return table.table_health(Dataset(spark, data_dir).stored())


def station_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored ids that differ from another id only in case or padding."""
    return table.id_variants(Dataset(spark, data_dir).stored())
