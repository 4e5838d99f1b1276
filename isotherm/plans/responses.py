"""Plans that expose each step of flattening API responses into records as a DataFrame."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.operators import snapshots
from isotherm.operators.snapshots import POLL_FIELDS
from isotherm.schemas import WIRE_FIELDS
from isotherm.sources.dataset import Dataset


def _load_accepted_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.accepted(Dataset(spark, data_dir).responses())


def _load_readable_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    responses = Dataset(spark, data_dir).responses()
    return snapshots.parse_responses(
        snapshots.filter_successful_polls(responses)
    ).filter("readable")


def response_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polls with HTTP status 200 whose body is a single complete JSON object."""
    return _load_readable_polls(spark, data_dir).select(*POLL_FIELDS)


def snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stations, items and current readings in each parsed body (null if absent)."""
    parsed = snapshots.first_item(_load_readable_polls(spark, data_dir))
    size_cols = (
        F.array_size(name).alias(name) for name in ("stations", "items", "readings")
    )
    return parsed.select("poll_id", *size_cols)


def snapshot_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each parsed body has all the keys that the producer requires."""
    polls = snapshots.classify_polls(
        snapshots.filter_successful_polls(Dataset(spark, data_dir).responses())
    )
    is_valid = F.col("verdict") == "accepted"
    return polls.filter("readable").select("poll_id", is_valid.alias("valid"))


def response_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll's validation status, with station and reading counts if accepted."""
    is_accepted = F.col("verdict") == "accepted"
    size_cols = (
        F.when(is_accepted, F.size(name)).alias(name)
        for name in ("stations", "readings")
    )
    polls = snapshots.classify_polls(Dataset(spark, data_dir).responses())
    return polls.select("poll_id", "verdict", *size_cols)


def first_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted poll's first-item timestamp, reading count and ignored item count."""
    return _load_accepted_polls(spark, data_dir).select(
        "poll_id",
        "timestamp",
        F.size("readings").alias("readings"),
        (F.size("items") - 1).alias("ignored_items"),
    )


def catalogue_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each snapshot's station catalogue into one row per entry."""
    return snapshots.explode_catalogue_entries(
        snapshots.extract_catalogues(Dataset(spark, data_dir).responses())
    )


def readings_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode accepted polls into one row per reading with its position, keeping duplicates."""
    records = snapshots.extract_records(_load_accepted_polls(spark, data_dir))
    return records.select("poll_id", "pos", "station_id", "temperature")


def station_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each reading with its station's name and coordinates, or nulls if unmatched."""
    records = snapshots.extract_records(_load_accepted_polls(spark, data_dir))
    return records.select("poll_id", "pos", *WIRE_FIELDS, "matched")


def station_carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmatched readings and the carried-forward identity they are published under."""
    return snapshots.find_unmatched_readings(_load_accepted_polls(spark, data_dir))


def record_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six-field records that the producer sends, before encoding."""
    return snapshots.published_records(Dataset(spark, data_dir).responses()).select(
        *WIRE_FIELDS
    )
