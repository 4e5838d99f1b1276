"""Data quality reports for the stored table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.functions import clock
from isotherm.operators.readings import (
    READING_KEY,
    is_error_code,
    keyed,
    is_plausible,
    station_positions,
)
from isotherm.schemas import READING_FIELDS


def table_health(stored: DataFrame) -> DataFrame:
    """Count all-null, incomplete, implausible and duplicate rows and key conflicts per local day.

    Rows without a timestamp are grouped into one report row with a null day.
    """
    null_count = sum(F.col(name).isNull().cast("int") for name in READING_FIELDS)
    plausible_temperature = F.when(is_plausible(), F.col("temperature"))
    counts = {
        "stored_rows": F.count("*"),
        "junk_rows": F.count_if(null_count == len(READING_FIELDS)),
        "incomplete_rows": F.count_if(null_count.between(1, len(READING_FIELDS) - 1)),
        "implausible_rows": F.count_if(is_error_code()),
    }
    per_key = stored.groupBy(READING_KEY).agg(
        *(count.alias(name) for name, count in counts.items()),
        (F.min(plausible_temperature) < F.max(plausible_temperature)).alias(
            "conflicting"
        ),
    )
    return per_key.groupBy(clock.local_day("timestamp").alias("local_day")).agg(
        *(F.sum(name).alias(name) for name in counts),
        F.count_if(keyed()).alias("distinct_keys"),
        F.sum(F.when(keyed(), F.col("stored_rows") - 1).otherwise(0)).alias(
            "repeated_rows"
        ),
        F.count_if(keyed() & F.col("conflicting")).alias("conflicting_keys"),
    )


def id_variants(stored: DataFrame) -> DataFrame:
    """Find ids that differ from a more frequent id (`usual_id`) only in case or surrounding spaces.

    All jobs match ids exactly, so they treat each variant as a separate station. `same_site`
    indicates whether both ids have the same position, and is null if either position is missing.
    """
    normalized_id = F.lower(F.trim("station_id")).alias("folded")
    variants = (
        stored.filter(F.col("station_id").isNotNull())
        .groupBy("station_id")
        .agg(F.count("*").alias("stored_rows"))
        .join(station_positions(stored), "station_id", "left")
        .select("*", normalized_id)
    )
    sort_key = F.struct(-F.col("stored_rows"), "station_id")
    canonical_ids = variants.groupBy("folded").agg(
        F.min_by("station_id", sort_key).alias("usual_id"),
        F.min_by("site", sort_key).alias("usual_site"),
    )
    same_site = (F.col("site") == F.col("usual_site")).alias("same_site")
    return (
        variants.join(canonical_ids, "folded")
        .filter(F.col("station_id") != F.col("usual_id"))
        .select("station_id", "usual_id", "stored_rows", same_site)
    )
