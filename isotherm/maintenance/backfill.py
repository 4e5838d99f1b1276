"""Backfill readings that are in the landed responses but missing from the table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.operators import snapshots
from isotherm.operators.readings import SORT_KEY, all_not_null
from isotherm.schemas import IDENTITY_FIELDS, READING_FIELDS
from isotherm.sources.table import ReadingsTable
from isotherm.sources.workspace import materialize


def find_missing_readings(responses: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the earliest polled reading for each station and timestamp missing from `stored`.

    Considers all items of accepted polls, including earlier minutes the producer does not send.
    """
    polled_readings = snapshots.extract_all_readings(snapshots.accepted(responses))
    poll_order = F.struct("polled_at", "poll_id", "pos")
    first_reading = F.min_by(
        F.struct(*IDENTITY_FIELDS, "temperature", "poll_id"), poll_order
    )
    candidates = (
        polled_readings.filter(all_not_null(*SORT_KEY, "temperature"))
        .groupBy(SORT_KEY)
        .agg(first_reading.alias("first"))
    )
    # Deduplicate before the join with a count, since the optimizer would remove a distinct().
    existing_keys = stored.groupBy(SORT_KEY).count()
    return (
        candidates.join(existing_keys, SORT_KEY, "left")
        .filter(F.col("count").isNull())
        .select(*SORT_KEY, "first.*")
        .select(*READING_FIELDS, "poll_id")
    )


def backfill(responses: DataFrame, table: ReadingsTable) -> DataFrame:
    """Append the missing readings with new ids and return them. Reruns are idempotent."""
    table.provision()
    missing_readings = materialize(find_missing_readings(responses, table.read()))
    table.append(missing_readings)
    return missing_readings
