"""Detect and repair rows published with another station's name and location.

The producer gives an unlisted station the identity of the preceding reading. A row is misattributed
if its identity appears most often on another station (the owner), and that station reported the
same identity at the same timestamp.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.maintenance.layout import with_local_day
from isotherm.operators.joins import join_as_of, join_selective, join_lookup
from isotherm.operators.readings import READING_KEY, SORT_KEY, all_not_null
from isotherm.operators.series import reading_series
from isotherm.schemas import IDENTITY_FIELDS
from isotherm.sources.versioned import VersionedTable, updating
from isotherm.sources.workspace import materialize

_IDENTITY_COLUMNS = list(IDENTITY_FIELDS)

# Columns that are identical across all duplicates of a row.
_OBSERVATION_KEY = [*READING_KEY, *_IDENTITY_COLUMNS]


def find_misattributed_rows(stored: DataFrame) -> DataFrame:
    """Return the misattributed rows with their `owner_id` and corrected name and location.

    The correction is the identity from the station's latest strictly earlier row that is correctly
    attributed, or all nulls if there is none.
    """
    complete = stored.filter(all_not_null(*_OBSERVATION_KEY)).select(
        "id", *_OBSERVATION_KEY
    )
    misattributed = materialize(_join_identity_owners(complete))
    valid_identities = materialize(
        join_selective(
            complete,
            materialize(_find_repair_timestamps(complete, misattributed)),
            READING_KEY,
        )
        .join(misattributed, "id", "left_anti")
        .groupBy(SORT_KEY)
        .agg(F.min_by(F.struct(*_IDENTITY_COLUMNS), "id").alias("repair"))
    )
    repairs = join_as_of(
        misattributed,
        valid_identities,
        "station_id",
        "timestamp",
        "repair",
        strict=True,
    )
    return repairs.select("id", *READING_KEY, "owner_id", "repair.*")


def _find_repair_timestamps(complete: DataFrame, misattributed: DataFrame) -> DataFrame:
    """Find the station's latest timestamp with a valid row before each misattributed row.

    Row counts identify the timestamps with a valid row, to avoid shuffling ids, names or locations.
    """
    affected_stations = misattributed.select("station_id").distinct()
    row_counts = (
        join_lookup(complete, affected_stations, ["station_id"])
        .select(*READING_KEY, F.lit(False).alias("borrowed"))
        .unionByName(misattributed.select(*READING_KEY, F.lit(True).alias("borrowed")))
        .groupBy(READING_KEY)
        .agg(
            F.count_if(~F.col("borrowed")).alias("rows"),
            F.count_if("borrowed").alias("borrowed"),
        )
    )
    series = reading_series()
    valid_timestamp = F.when(F.col("rows") > F.col("borrowed"), F.col("timestamp"))
    return (
        series.annotate(row_counts, source=series.earlier_max(valid_timestamp))
        .filter((F.col("borrowed") > 0) & F.col("source").isNotNull())
        .select("station_id", F.col("source").alias("timestamp"))
        .distinct()
    )


def _join_identity_owners(complete: DataFrame) -> DataFrame:
    """Filter to the misattributed rows and add `owner_id`, using lookups that are usually small."""
    counts = complete.groupBy("station_id", *_IDENTITY_COLUMNS).count()
    owner = F.min_by("station_id", F.struct(-F.col("count"), "station_id")).alias(
        "owner_id"
    )
    non_owners = counts.join(
        counts.groupBy(_IDENTITY_COLUMNS).agg(owner), _IDENTITY_COLUMNS
    ).filter(F.col("station_id") != F.col("owner_id"))
    candidates = materialize(
        join_selective(
            complete, materialize(non_owners), ["station_id", *_IDENTITY_COLUMNS]
        )
    )

    join_keys = ["owner_id", "timestamp", *_IDENTITY_COLUMNS]
    owner_rows = complete.withColumnRenamed("station_id", "owner_id")
    owner_matches = join_selective(
        owner_rows, materialize(candidates.select(join_keys).distinct()), join_keys
    )
    confirmed = join_lookup(
        candidates, materialize(owner_matches.select(join_keys).distinct()), join_keys
    )
    return confirmed.select("id", *READING_KEY, "owner_id")


def repair_identities(table: VersionedTable) -> DataFrame:
    """Upsert the repairs from `find_misattributed_rows` into a daily table by id and return them."""
    repairs = materialize(with_local_day(find_misattributed_rows(table.read())))
    table.upsert(repairs, updating("id", IDENTITY_FIELDS), key="id")
    return repairs.drop("timestamp", "local_day")
