"""Reconciliation between pipeline stages to detect missing or duplicated readings.

Both sides are unioned and counted in one aggregation instead of being joined. This lets null and
NaN keys match, and partial aggregation collapses heavily duplicated rows before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.functions import clock
from isotherm.operators import snapshots
from isotherm.operators.messages import decode
from isotherm.operators.readings import READING_KEY, keyed
from isotherm.schemas import READING_FIELDS


def responses_against_topic(responses: DataFrame, messages: DataFrame) -> DataFrame:
    """Count expected (from polls), delivered, missing and surplus messages per station and hour."""
    counts = _count_rows_by_key(
        READING_KEY,
        expected=snapshots.published_readings(responses),
        delivered=decode(messages),
    )
    shortfall = F.col("expected") - F.col("delivered")
    return (
        counts.filter(keyed())
        .groupBy(
            "station_id",
            clock.period_start("timestamp", clock.MICROS_PER_HOUR).alias("hour_start"),
        )
        .agg(
            F.sum("expected").alias("expected"),
            F.sum("delivered").alias("delivered"),
            F.sum(F.greatest(shortfall, F.lit(0))).alias("missing"),
            F.sum(F.greatest(-shortfall, F.lit(0))).alias("surplus"),
        )
    )


def topic_against_table(messages: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare sent and stored counts per distinct topic payload, at millisecond precision."""
    truncated_timestamp = clock.period_start("timestamp", clock.MICROS_PER_MILLISECOND)
    counts = _count_rows_by_key(
        READING_FIELDS,
        messages=decode(messages).withColumn("timestamp", truncated_timestamp),
        stored_rows=stored.withColumn("timestamp", truncated_timestamp),
    )
    n_sent = F.col("messages")
    n_stored = F.col("stored_rows")
    status = (
        F.when(n_stored == 0, "unstored")
        .when(n_stored < n_sent, "short")
        .when(n_stored == n_sent, "equal")
    )
    return counts.filter(n_sent > 0).withColumn("status", status.otherwise("replayed"))


def _count_rows_by_key(key_columns: Sequence[str], **sides: DataFrame) -> DataFrame:
    """Count rows per key, with one count column for each of the two named DataFrames."""
    left, right = (
        df.select(*key_columns, F.lit(name).alias("side")) for name, df in sides.items()
    )
    counts = (F.count_if(F.col("side") == name).alias(name) for name in sides)
    return left.union(right).groupBy(*key_columns).agg(*counts)
