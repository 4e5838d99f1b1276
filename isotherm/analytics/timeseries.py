"""Time series statistics over each station's irregularly spaced readings.

No window spans all of a station's readings. Windows are partitioned into blocks of a few hours, and
state is passed between blocks through one summary row per block.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from isotherm.functions import clock
from isotherm.operators.readings import (
    READING_KEY,
    keyed,
    is_plausible,
    readings,
    filter_valid_readings,
)
from isotherm.operators.series import (
    BLOCK_COLUMN,
    READING_SPAN,
    WindowLookup,
    reading_series,
)

# After this many half-lives a weight is negligible at double precision.
_DECAY_CUTOFF_HALF_LIVES = 80


def time_weighted_daily(
    stored: DataFrame,
    longest_hold: int = clock.MICROS_PER_HOUR,
    base_degrees: float = 24.0,
) -> DataFrame:
    """Compute the time-weighted daily mean and degree hours above `base_degrees`.

    Each reading is carried forward until the next one, for at most `longest_hold` microseconds.
    Intervals are split at local midnight.
    """
    offset = clock.LOCAL_OFFSET_HOURS * clock.MICROS_PER_HOUR
    start = F.unix_micros("timestamp") + offset
    end = F.least(F.unix_micros("after.timestamp") + offset, start + longest_hold)
    days = F.sequence(
        clock.floor_div(start, clock.MICROS_PER_DAY),
        clock.floor_div(end - 1, clock.MICROS_PER_DAY),
    )
    midnight = F.col("day") * clock.MICROS_PER_DAY
    duration = F.least(end, midnight + clock.MICROS_PER_DAY) - F.greatest(
        start, midnight
    )
    excess = F.greatest(F.col("temperature") - base_degrees, F.lit(0.0))
    return (
        _with_next_reading(stored)
        .withColumn("day", F.explode(days))
        .groupBy(
            "station_id",
            F.date_from_unix_date(F.col("day").cast("int")).alias("local_day"),
        )
        .agg(
            (F.sum(duration) / clock.MICROS_PER_SECOND).alias("covered_seconds"),
            (F.sum(duration * F.col("temperature")) / F.sum(duration)).alias(
                "mean_temperature"
            ),
            (F.sum(duration * excess) / clock.MICROS_PER_HOUR).alias("degree_hours"),
        )
    )


def regular_resample(
    stored: DataFrame,
    step: int = 15 * clock.MICROS_PER_MINUTE,
    longest_gap: int = 3 * clock.MICROS_PER_HOUR,
) -> DataFrame:
    """Resample each series every `step` microseconds, interpolating gaps up to `longest_gap`."""
    start = F.unix_micros("timestamp")
    gap = clock.micros_between("timestamp", "after.timestamp")
    # Each reading generates the grid times in [its timestamp, next timestamp).
    first = clock.floor_to(start + (step - 1), step)
    last = F.when(gap <= longest_gap, start + gap - 1).otherwise(start)
    grid_time = F.col("grid")
    is_observed = F.col("grid") == start
    delta = F.col("after.temperature") - F.col("temperature")
    interpolated_delta = F.when(is_observed, 0.0).otherwise(
        delta * (grid_time - start) / gap
    )
    return (
        _with_next_reading(stored)
        .withColumn(
            "grid",
            F.explode(F.when(first <= last, F.sequence(first, last, F.lit(step)))),
        )
        .select(
            "station_id",
            F.timestamp_micros(grid_time).alias("grid_time"),
            (F.col("temperature") + interpolated_delta).alias("temperature"),
            is_observed.alias("observed"),
        )
    )


def rolling_day_stats(stored: DataFrame) -> DataFrame:
    """Add the station's trailing 24-hour count, min, mean and max to each reading.

    A sliding frame would re-aggregate a whole day for every reading. Instead, the window is split
    into a prefix of the current block, several full blocks, and a suffix of the block a day earlier.
    The latter two are replicated into the current block and covered by two running aggregates.
    """
    blocks_per_day = clock.MICROS_PER_DAY // READING_SPAN
    value = F.col("temperature")
    points = readings(stored).select(
        *READING_KEY,
        clock.period_number("timestamp", READING_SPAN).alias("block"),
        F.pmod(F.unix_micros("timestamp"), F.lit(READING_SPAN)).alias("offset"),
        F.lit(1).cast("long").alias("count"),
        value.alias("low"),
        value.alias("sum"),
        value.alias("high"),
    )
    agg_funcs = {"count": F.sum, "low": F.min, "sum": F.sum, "high": F.max}
    block_summaries = (
        points.groupBy("station_id", "block")
        .agg(*(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()))
        .withColumn("offset", F.lit(-1))
        .withColumn("shift", F.explode(F.lit(list(range(1, blocks_per_day)))))
    )
    replicated = (
        points.withColumn("shift", F.explode(F.lit([0, blocks_per_day])))
        .unionByName(block_summaries, allowMissingColumns=True)
        .withColumn("block", F.col("block") + F.col("shift"))
    )

    block_window = Window.partitionBy("station_id", "block")
    running_frame = (Window.unboundedPreceding, Window.currentRow)
    prefix_window = block_window.orderBy("offset").rowsBetween(*running_frame)
    # Break ties by shift so that a reading exactly 24 hours older is excluded from the frame.
    suffix_window = block_window.orderBy(F.desc("offset"), "shift").rowsBetween(
        *running_frame
    )
    is_previous_day = F.col("shift") == blocks_per_day

    def build_partial_aggs(name: str) -> tuple[Column, Column]:
        return (
            agg_funcs[name](F.when(~is_previous_day, F.col(name))).over(prefix_window),
            agg_funcs[name](F.when(is_previous_day, F.col(name))).over(suffix_window),
        )

    count, total = (
        prefix + F.zeroifnull(suffix)
        for prefix, suffix in map(build_partial_aggs, ("count", "sum"))
    )
    return (
        replicated.select(
            *READING_KEY,
            F.col("sum").alias("temperature"),
            count.alias("readings_24h"),
            F.least(*build_partial_aggs("low")).alias("min_24h"),
            (total / F.nullifzero(count)).alias("mean_24h"),
            F.greatest(*build_partial_aggs("high")).alias("max_24h"),
            "shift",
        )
        .filter(F.col("shift") == 0)
        .drop("shift")
    )


def exponential_smoothing(
    stored: DataFrame, half_life: int = clock.MICROS_PER_HOUR
) -> DataFrame:
    """Add `smoothed`, an exponential moving average with a half-life of `half_life` microseconds.

    The recurrence has a closed form: smoothed minus temperature is the sum of all deltas (previous
    minus current reading) so far, each decayed from the earlier reading's timestamp. This is a
    running sum within a block, plus the decayed totals of earlier blocks.
    """
    if half_life < clock.MICROS_PER_MINUTE:
        raise ValueError(
            "a half-life below a minute would overflow the weights within a block"
        )
    series = reading_series()
    block_decay = 0.5 ** (READING_SPAN / half_life)
    lookback_blocks = _DECAY_CUTOFF_HALF_LIVES * half_life // READING_SPAN + 1

    def compute_weight(time_column: str) -> Column:
        since_block_start = (
            F.unix_micros(time_column) - F.col(BLOCK_COLUMN) * READING_SPAN
        )
        return F.pow(F.lit(2.0), since_block_start / half_life)

    def sum_decayed_totals(total: Column, window: WindowSpec) -> Column:
        entry = F.struct(F.col(BLOCK_COLUMN).alias("block"), total.alias("total"))
        previous_blocks = F.collect_list(entry).over(
            window.rangeBetween(-lookback_blocks, -1)
        )
        return F.aggregate(
            previous_blocks,
            F.lit(0.0),
            lambda acc, e: acc
            + e["total"] * F.pow(F.lit(block_decay), F.col(BLOCK_COLUMN) - e["block"]),
        )

    weighted_delta = (
        F.col("before.temperature") - F.col("temperature")
    ) * compute_weight("before.timestamp")
    decayed_delta_sum = WindowLookup(
        inside=lambda window: F.sum(F.zeroifnull(weighted_delta)).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
        summary=F.sum(F.zeroifnull(weighted_delta)),
        across=sum_decayed_totals,
        combine=lambda inside, across: (inside + across) / compute_weight("timestamp"),
    )
    with_previous = series.annotate(
        readings(stored), before=series.previous("timestamp", "temperature")
    )
    return series.annotate(with_previous, lag=decayed_delta_sum).select(
        *READING_KEY,
        "temperature",
        (F.col("temperature") + F.col("lag")).alias("smoothed"),
    )


def reporting_gaps(
    stored: DataFrame, longer_than: int = 2 * clock.MICROS_PER_HOUR
) -> DataFrame:
    """Find gaps between consecutive valid readings and count the invalid rows in each.

    A gap cannot fit inside a block of `longer_than` microseconds, so only the first and last
    reading of each block are needed.
    """
    block = clock.period_number("timestamp", longer_than).alias("block")
    time = F.col("timestamp")
    first = F.col("first")
    last = F.col("last")
    block_bounds = filter_valid_readings(stored).groupBy("station_id", block)
    block_bounds = block_bounds.agg(
        F.min(time).alias("first"), F.max(time).alias("last")
    )
    invalid_rows = stored.filter(keyed() & ~is_plausible().eqNullSafe(True))
    invalid_rows = invalid_rows.groupBy("station_id", block, "timestamp").count()
    blocks = (
        block_bounds.join(invalid_rows, ["station_id", "block"], "full")
        .groupBy("station_id", "block", "first", "last")
        .agg(
            _count_where(first.isNull() | (time < first)).alias("leading"),
            _count_where(time > last).alias("trailing"),
        )
    )

    window = Window.partitionBy("station_id").orderBy("block")
    running_invalid_count = F.sum(F.col("leading") + F.col("trailing")).over(window)
    gap_micros = clock.micros_between("gap_start", "gap_end")
    return (
        blocks.withColumn("junk_before", running_invalid_count - F.col("trailing"))
        .filter(first.isNotNull())
        .select(
            "station_id",
            F.lag(last).over(window).alias("gap_start"),
            first.alias("gap_end"),
            (F.col("junk_before") - F.lag("junk_before").over(window)).alias(
                "unusable_rows"
            ),
        )
        .filter(gap_micros > longer_than)
        .withColumn("gap_seconds", clock.floor_div(gap_micros, clock.MICROS_PER_SECOND))
        .select("station_id", "gap_start", "gap_end", "gap_seconds", "unusable_rows")
    )


def reading_quality_flags(
    stored: DataFrame,
    spike_degrees: float = 5.0,
    spike_reach: int = 2 * clock.MICROS_PER_HOUR,
    stuck_readings: int = 4,
    stuck_for: int = 4 * clock.MICROS_PER_HOUR,
) -> DataFrame:
    """Flag the max numeric value per station and timestamp as 'range', 'spike', 'stuck' or 'ok'.

    Implausible values are flagged 'range' and excluded from the other checks. A spike is more than
    `spike_degrees` above or below both adjacent readings, if both are within `spike_reach`. A stuck
    run has at least `stuck_readings` equal values and lasts at least `stuck_for`.
    """
    value = F.col("temperature")
    numeric_readings = (
        stored.filter(keyed() & value.isNotNull() & ~F.isnan(value))
        .groupBy(READING_KEY)
        .agg(F.max(value).alias("temperature"))
        .withColumn("in_range", is_plausible().eqNullSafe(True))
    )
    series = reading_series("in_range")
    with_adjacent = series.annotate(
        numeric_readings,
        before=series.previous("timestamp", "temperature"),
        after=series.following("timestamp", "temperature"),
        place=series.earlier_sum(F.lit(1)),
    )

    def get_boundary_value(side: str, column: str) -> Column:
        return F.when(~value.eqNullSafe(F.col(f"{side}.temperature")), F.col(column))

    def get_run_start(column: str) -> Column:
        return F.coalesce(
            get_boundary_value("before", column), F.col(f"first_{column}")
        )

    def get_run_end(column: str) -> Column:
        return F.coalesce(get_boundary_value("after", column), F.col(f"last_{column}"))

    runs = series.annotate(
        with_adjacent,
        first_place=series.earlier_max(get_boundary_value("before", "place")),
        first_timestamp=series.earlier_max(get_boundary_value("before", "timestamp")),
        last_place=series.later_min(get_boundary_value("after", "place")),
        last_timestamp=series.later_min(get_boundary_value("after", "timestamp")),
    )
    is_stuck = (get_run_end("place") - get_run_start("place") + 1 >= stuck_readings) & (
        clock.micros_between(get_run_start("timestamp"), get_run_end("timestamp"))
        >= stuck_for
    )
    deltas = [
        F.round(value - F.col(f"{side}.temperature"), 6) for side in ("before", "after")
    ]
    is_spike = (
        (clock.micros_between("before.timestamp", "timestamp") <= spike_reach)
        & (clock.micros_between("timestamp", "after.timestamp") <= spike_reach)
        & ((F.least(*deltas) > spike_degrees) | (F.greatest(*deltas) < -spike_degrees))
    )
    flag = (
        F.when(~F.col("in_range"), "range")
        .when(is_spike, "spike")
        .when(is_stuck, "stuck")
    )
    return runs.select(*READING_KEY, "temperature", flag.otherwise("ok").alias("flag"))


def _with_next_reading(stored: DataFrame) -> DataFrame:
    series = reading_series()
    return series.annotate(
        readings(stored), after=series.following("timestamp", "temperature")
    )


def _count_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("count")).otherwise(0))
