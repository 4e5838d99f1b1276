"""Approximate statistics from mergeable sketches whose size does not grow with the table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions import clock
from isotherm.operators.readings import keyed, is_plausible

DAILY_SKETCH_SCHEMA = (
    "local_day DATE, stored_rows BIGINT, station_sketch BINARY, reading_sketch BINARY"
)

# 2**14 HyperLogLog registers: 16 KB per sketch and a standard error of 0.8%.
HLL_PRECISION_BITS = 14

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def build_daily_sketches(stored: DataFrame) -> DataFrame:
    """Compute the row count and HLL sketches of distinct stations and readings per local day."""
    # Hash the ids before sketching so that empty ids are counted too.
    station_hash = F.xxhash64("station_id")
    reading_hash = F.xxhash64("station_id", "timestamp")
    return (
        stored.filter(keyed())
        .groupBy(clock.local_day("timestamp").alias("local_day"))
        .agg(
            F.count("*").alias("stored_rows"),
            F.hll_sketch_agg(station_hash, HLL_PRECISION_BITS).alias("station_sketch"),
            F.hll_sketch_agg(reading_hash, HLL_PRECISION_BITS).alias("reading_sketch"),
        )
    )


def estimate_distinct_counts(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate daily distinct counts, merging sketches for the stations in the trailing `days`."""
    window_end_day = F.date_add("local_day", F.col("age")).alias("local_day")
    trailing_sketches = (
        sketches.withColumn("age", F.explode(F.lit(list(range(days)))))
        .groupBy(window_end_day)
        .agg(F.hll_union_agg("station_sketch").alias("trailing_sketch"))
    )
    return sketches.join(trailing_sketches, "local_day").select(
        "local_day",
        "stored_rows",
        F.hll_sketch_estimate("station_sketch").alias("stations"),
        F.hll_sketch_estimate("reading_sketch").alias("readings"),
        F.hll_sketch_estimate("trailing_sketch").alias(f"stations_{days}d"),
    )


def estimate_percentiles(column: str, **quantiles: float) -> list[Column]:
    """Return one aggregate column per named quantile, all computed from a single sketch."""
    estimates = F.percentile_approx(
        column, list(quantiles.values()), PERCENTILE_ACCURACY
    )
    return [estimates[i].alias(name) for i, name in enumerate(quantiles)]


def temperature_quantiles(stored: DataFrame) -> DataFrame:
    """Estimate percentiles of each station's plausible temperatures, without deduplicating rows."""
    return (
        stored.filter(F.col("station_id").isNotNull() & is_plausible())
        .groupBy("station_id")
        .agg(
            F.count("*").alias("n"),
            *estimate_percentiles("temperature", p05=0.05, p50=0.5, p95=0.95, p99=0.99),
        )
    )
