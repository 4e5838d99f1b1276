"""Exact medians of groups that may be too large for one task's memory."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions import clock
from isotherm.functions.evaluation import evaluate_once
from isotherm.functions.numeric import collect_by_index
from isotherm.operators.crowds import build_cell_coverings
from isotherm.operators.joins import join_lookup
from isotherm.operators.proximity import as_neighbours
from isotherm.session import task_count
from isotherm.sources.workspace import materialize

# Maximum number of stations whose values are collected into one row; keeps the row under 1 MB.
LARGEST_PACKED_POOL = 2000

# Number of consecutive time slots per station that are packed into one row.
_SLOTS_PER_ROW = 24

# Each pass of `dense_neighbour_medians` narrows the search to one of this many bins.
_NUM_BINS = 16


def large_group_medians(
    df: DataFrame, group_col: str, value: str, bin_width: float
) -> DataFrame:
    """Compute the exact `median` of `value` per group, averaging the middle two if needed.

    Spark's built-in `median` holds all values of a group in one buffer. Here a first pass builds a
    histogram to locate the median bins, and a second sorts only the distinct values in those bins.
    `df` is read twice and must be deterministic.
    """
    binned = df.select(group_col, value, F.floor(F.col(value) / bin_width).alias("bin"))
    count = F.col("count")
    below = F.col("below")
    size = F.col("size")
    contains_lower, contains_upper = (
        F.floor(rank).between(below, below + count - 1)
        for rank in ((size - 1) / 2, size / 2)
    )

    window = Window.partitionBy(group_col)
    bins = binned.groupBy(group_col, "bin").count()
    median_bins = bins.withColumns(
        {
            "below": F.sum(count).over(window.orderBy("bin")) - count,
            "size": F.sum(count).over(window),
        }
    ).filter(contains_lower | contains_upper)

    values = binned.join(median_bins.drop("count"), [group_col, "bin"])
    values = values.groupBy(group_col, "bin", "below", "size", value).count()
    bin_window = Window.partitionBy(group_col, "bin").orderBy(value)
    values = values.withColumn("below", below + F.sum(count).over(bin_window) - count)
    return (
        values.filter(contains_lower | contains_upper)
        .groupBy(group_col)
        .agg(F.avg(value).alias("median"))
    )


def neighbour_medians(
    df: DataFrame, links: DataFrame, time: str, value: str
) -> DataFrame:
    """Compute the exact median `value` of each station's neighbours at each time.

    `df` has `station_id`, `site`, an integer `time` and a non-null `value`; `links` comes from
    `proximity.build_site_links`. Returns those columns with `neighbours` and `neighbour_median`,
    which is null for a station without neighbours.

    All stations of a site share one sorted pool of values. Excluding a station shifts the median
    by at most one position, so three values per pool suffice and no station pairs are generated.
    """
    (max_pool_size,) = links.agg(F.zeroifnull(F.max("pool"))).first()
    # Each value fans out to many pools, so set the partition count instead of relying on AQE.
    df = df.repartition(task_count(df.sparkSession), "station_id")
    is_large_pool = F.col("pool") > LARGEST_PACKED_POOL
    pooled = _pool_with_arrays(df, links.filter(~is_large_pool), time, value)
    if max_pool_size > LARGEST_PACKED_POOL:
        pooled = pooled.unionByName(
            _pool_with_sort(df, links.filter(is_large_pool), time, value)
        )

    def get_excluding_self(index: Column) -> Column:
        is_below_own = F.get("middle", index) < F.col(value)
        return F.get("middle", F.when(is_below_own, index).otherwise(index + 1))

    upper_index = (F.col("neighbours") % 2 == 0).cast("int")
    median = (get_excluding_self(F.lit(0)) + get_excluding_self(upper_index)) / 2
    return pooled.withColumn("neighbour_median", median).drop("middle")


def dense_neighbour_medians(
    df: DataFrame, radius_km: float, time: str, value: str
) -> DataFrame:
    """Compute `neighbour_medians` without site links, which grow quadratically with density.

    The distinct values at each time are ranked. Every cell holds a histogram of those ranks, and
    each site sums the histograms of its cells from `build_cell_coverings`. Each station is
    subtracted from that sum to locate its median bin. The next pass subdivides only that bin.
    """
    df = materialize(df)
    coverings, cell_members = build_cell_coverings(
        materialize(df.select("site").distinct()), radius_km
    )
    rank = F.row_number().over(Window.partitionBy(time).orderBy(value)).cast("long") - 1
    value_ranks = materialize(
        df.select(time, value).distinct().withColumn("number", rank)
    )
    ranked = materialize(join_lookup(df, value_ranks, [time, value]))
    (max_rank,) = value_ranks.agg(F.zeroifnull(F.max("number"))).first()
    bin_widths = [
        _NUM_BINS**power
        for power in range(16)
        if not power or _NUM_BINS**power <= max_rank
    ]

    # Search separately for the lower and upper median. `skip` is its rank within the `found` bin.
    searches = ranked.select(
        "*",
        F.explode(F.lit([0, 1])).alias("upper"),
        F.lit(0).cast("long").alias("found"),
        *(F.lit(None).cast("long").alias(name) for name in ("neighbours", "skip")),
    )
    cell_ranks = join_lookup(ranked, cell_members, ["site"])
    for bin_width in reversed(bin_widths):
        searches = materialize(
            _narrow_search_bins(searches, cell_ranks, coverings, time, bin_width)
        )
    value_lookup = value_ranks.select(
        time, F.col("number").alias("found"), F.col(value).alias("middle")
    )
    return (
        join_lookup(searches, value_lookup, [time, "found"], "left")
        .groupBy("station_id", "site", time, value, "neighbours")
        .agg(
            F.avg(F.when(F.col("neighbours") > 0, F.col("middle"))).alias(
                "neighbour_median"
            )
        )
    )


def _narrow_search_bins(
    searches: DataFrame,
    cell_ranks: DataFrame,
    coverings: DataFrame,
    time: str,
    bin_width: int,
) -> DataFrame:
    """Narrow each search from its current `found` bin to a sub-bin of `bin_width` ranks."""
    parent_bin = clock.floor_div(F.col("number"), bin_width * _NUM_BINS)
    sub_bin = clock.floor_div(F.col("number"), bin_width) % _NUM_BINS
    bins = range(_NUM_BINS)
    histograms = cell_ranks.groupBy("cell", time, parent_bin.alias("found")).agg(
        *(F.count_if(sub_bin <= n).alias(f"up_to_{n}") for n in bins)
    )
    search_keys = ["site", time, "found"]
    queries = searches.select(search_keys).distinct()
    queries = queries.repartition(task_count(searches.sparkSession), "site").join(
        coverings, "site"
    )
    sums = join_lookup(
        queries, materialize(histograms), ["cell", time, "found"]
    ).groupBy(search_keys)
    sums = materialize(
        sums.agg(*(F.sum(f"up_to_{n}").alias(f"up_to_{n}") for n in bins))
    )

    own_counts = (
        ((parent_bin == F.col("found")) & (sub_bin <= n)).cast("long") for n in bins
    )
    neighbour_counts = F.array(
        *(F.col(f"up_to_{n}") - own_count for n, own_count in enumerate(own_counts))
    )
    median_rank = F.shiftright(F.col("neighbours") - 1 + F.col("upper"), 1)
    return (
        join_lookup(searches, sums, search_keys, "left")
        .withColumn("others", neighbour_counts)
        .withColumn(
            "neighbours", F.coalesce("neighbours", F.get("others", _NUM_BINS - 1))
        )
        .withColumn("skip", F.coalesce("skip", median_rank))
        .withColumn("passed", F.filter("others", lambda count: count <= F.col("skip")))
        .withColumn("found", F.col("found") * _NUM_BINS + F.size("passed"))
        .withColumn("skip", F.col("skip") - F.zeroifnull(F.array_max("passed")))
        .select(searches.columns)
    )


def _middle_start(neighbours: Column) -> Column:
    """Return the zero-based start index of the three `middle` values in a sorted pool."""
    return F.greatest(F.shiftright(neighbours - 1, 1), F.lit(0))


def _pool_with_arrays(
    df: DataFrame, links: DataFrame, time: str, value: str
) -> DataFrame:
    """Add `neighbours` and `middle` for small pools, packing multiple time slots into each row."""
    first_slot = clock.floor_to(F.col(time), _SLOTS_PER_ROW)
    packed = df.groupBy("station_id", "site", first_slot.alias("first")).agg(
        collect_by_index(
            F.pmod(time, F.lit(_SLOTS_PER_ROW)), value, _SLOTS_PER_ROW
        ).alias("values")
    )
    member = F.struct(
        F.col("neighbour_id").alias("station_id"),
        F.col("neighbour_site").alias("site"),
        F.col("values").alias(value),
    )
    pools = (
        links.join(as_neighbours(packed), "neighbour_site")
        .repartition(task_count(df.sparkSession), "site", "first")
        .groupBy("site", "first")
        .agg(
            F.collect_list("values").alias("pool"),
            F.collect_list(F.when(F.col("own"), member)).alias("own"),
        )
    )

    def summarize_pool(sorted_values: Column) -> Column:
        neighbours = F.size(sorted_values) - 1
        middle = F.slice(sorted_values, _middle_start(neighbours) + 1, 3)
        return F.struct(
            neighbours.cast("long").alias("neighbours"), middle.alias("middle")
        )

    def summarize_slot(slot: Column) -> Column:
        non_null_values = F.array_compact(
            F.transform("pool", lambda series: series[slot])
        )
        return evaluate_once(F.sort_array(non_null_values), summarize_pool)

    summaries = F.transform(
        F.sequence(F.lit(0), F.lit(_SLOTS_PER_ROW - 1)), summarize_slot
    )
    return (
        pools.withColumn("summary", summaries)
        .select("first", "summary", F.inline("own"))
        .select(
            "*", F.posexplode(F.arrays_zip(value, "summary")).alias("slot", "entry")
        )
        .withColumn(time, F.col("first") + F.col("slot"))
        .select("station_id", "site", time, f"entry.{value}", "entry.summary.*")
        .filter(F.col(value).isNotNull())
    )


def _pool_with_sort(
    df: DataFrame, links: DataFrame, time: str, value: str
) -> DataFrame:
    """Add `neighbours` and `middle` for pools of any size, using a sort that can spill to disk."""
    pool = links.join(as_neighbours(df), "neighbour_site")
    window = Window.partitionBy(time, "site").orderBy(value)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    middle_index = F.col("rank") - _middle_start(F.col("neighbours"))
    middle = (
        F.max(F.when(middle_index == i, F.col(value))).over(full_window)
        for i in range(3)
    )
    return (
        pool.withColumns(
            {
                "rank": F.row_number().over(window) - 1,
                "neighbours": F.count("*").over(full_window) - 1,
            }
        )
        .filter(F.col("own") | middle_index.between(0, 2))
        .withColumn("middle", F.array(*middle))
        .filter("own")
        .select("neighbour_id", "neighbour_site", time, value, "neighbours", "middle")
        .withColumnsRenamed({"neighbour_id": "station_id", "neighbour_site": "site"})
    )
