"""Upsert readings into a table deduplicated by station and timestamp, keeping the latest revision."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm import schemas
from isotherm.maintenance.layout import daily_table, with_local_day
from isotherm.operators.messages import decode
from isotherm.operators.readings import READING_KEY, SORT_KEY, filter_valid_readings
from isotherm.sources.table import with_random_ids
from isotherm.sources.versioned import VersionedTable
from isotherm.sources.workspace import materialize

# created_in and changed_in are the table versions that inserted the row and last updated it.
KEYED_SCHEMA = (
    f"{schemas.STORED_SCHEMA}, created_in INT, changed_in INT, local_day DATE"
)

_VALUE_FIELDS = (*schemas.IDENTITY_FIELDS, "temperature")


def keyed_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the keyed table at `path`."""
    return daily_table(spark, path, KEYED_SCHEMA)


def seed(table: VersionedTable, stored: DataFrame) -> None:
    """Seed a new table with the highest-temperature valid row per key. No-op if already written."""
    if table.current().number:
        return
    hottest_row = F.min_by(
        F.struct("id", *_VALUE_FIELDS), F.struct(-F.col("temperature"), "id")
    )
    seed_rows = _deduplicate_by_key(stored, hottest_row).withColumns(
        {"created_in": F.lit(1), "changed_in": F.lit(1)}
    )
    table.replace(seed_rows)


def merge_messages(table: VersionedTable, messages: DataFrame) -> int:
    """Upsert the latest valid message per key and return the version recorded on changed rows.

    Updates preserve the row's id. The commit is atomic, so an interrupted job can be rerun, and
    the merge is idempotent: replaying the same messages changes no values.
    """
    version = table.current().number + 1
    order_cols = ("sent_at", *schemas.POSITION_FIELDS)
    latest_values = F.max_by(F.struct(*_VALUE_FIELDS), F.struct(*order_cols))
    latest_readings = materialize(
        with_random_ids(
            _deduplicate_by_key(decode(messages, *order_cols), latest_values)
        )
    )
    existing_days = [name.partition("=")[2] for name in table.current().writes]
    in_existing_partition = F.col("local_day").cast("string").isin(existing_days)

    def merge_changes(target: DataFrame, changes: DataFrame) -> DataFrame:
        # Most backlog rows belong to new partitions, so they can skip the join.
        version_cols = dict.fromkeys(("created_in", "changed_in"), F.lit(version))
        new_partition_rows = changes.filter(~in_existing_partition).withColumns(
            version_cols
        )
        return merge_existing_partitions(
            target, changes.filter(in_existing_partition)
        ).unionByName(new_partition_rows)

    def merge_existing_partitions(target: DataFrame, changes: DataFrame) -> DataFrame:
        join_keys = [*READING_KEY, "local_day"]
        incoming_values = F.col("sent")
        row_values = F.struct(*_VALUE_FIELDS)
        changes = changes.select(
            *join_keys, F.col("id").alias("fresh_id"), row_values.alias("sent")
        )
        is_changed = incoming_values.isNotNull() & (
            F.col("id").isNull() | (incoming_values != row_values)
        )
        return target.join(changes, join_keys, "full").select(
            *join_keys,
            F.coalesce("id", "fresh_id").alias("id"),
            *(
                F.coalesce(incoming_values, row_values)[name].alias(name)
                for name in _VALUE_FIELDS
            ),
            F.coalesce("created_in", F.lit(version)).alias("created_in"),
            F.when(is_changed, version)
            .otherwise(F.col("changed_in"))
            .alias("changed_in"),
        )

    table.upsert(latest_readings, merge_changes)
    return version


def get_merge_outcome(table: VersionedTable, version: int) -> DataFrame:
    """Return every row with its merge action in `version` and its id before that merge."""
    is_inserted = F.col("created_in") == version
    action = F.when(is_inserted, "inserted").when(
        F.col("changed_in") == version, "updated"
    )
    return table.read().select(
        *schemas.READING_FIELDS,
        action.otherwise("kept").alias("action"),
        F.when(~is_inserted, F.col("id")).alias("old_id"),
    )


def _deduplicate_by_key(df: DataFrame, agg_expr: Column) -> DataFrame:
    deduplicated = (
        filter_valid_readings(df).groupBy(SORT_KEY).agg(agg_expr.alias("chosen"))
    )
    return with_local_day(deduplicated.select(*READING_KEY, "chosen.*"))
