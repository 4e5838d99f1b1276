"""Hierarchical best-fit bin packing of document pieces into training sequences.

Pieces are hash-partitioned into groups, and each group is packed with best-fit decreasing. Nearly
full bins are final. The rest become the items of the next level, which has fewer groups. Packing
stops once a single group has processed all remaining items or no more items can be combined.
"""

import math
from bisect import bisect_left, insort
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.operators.joins import lane
from isotherm.sources.workspace import materialize

# A bin's id is the id of its first item. `fill` is set only on that item's row.
_PLACEMENT_SCHEMA = "item LONG, bin LONG, offset LONG, fill LONG"


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    group_items: int = 50_000,
    fan_in: int = 16,
    fill_threshold: float = 0.99,
) -> DataFrame:
    """Add `sequence_id` and `offset` to every row, so that no sequence exceeds `capacity`.

    Pieces in a sequence are contiguous from offset 0. Only `length` is used: duplicate rows are
    packed separately, and a null length counts as 0. Raises `ValueError` if a length is negative
    or above `capacity`. Each task packs about `group_items` items at a time, and each level
    reduces the number of groups by a factor of up to `fan_in`.
    """
    # Materialize so that the generated row ids stay stable across later reads and retries.
    numbered = materialize(
        pieces.select(
            F.struct("*").alias("row"),
            F.monotonically_increasing_id().alias("item"),
            F.zeroifnull("length").cast("long").alias("size"),
        )
    )
    items = numbered.select("item", "size")
    levels = []
    n_groups = 1
    for depth in count():
        n_items, min_size, max_size = items.agg(
            F.count("*"), F.min("size"), F.max("size")
        ).first()
        if n_items and not 0 <= min_size <= max_size <= capacity:
            raise ValueError(f"lengths must lie between 0 and {capacity}")
        if depth and (n_items < 2 or 2 * min_size > capacity):
            break
        min_groups = math.ceil(n_items / group_items)
        n_groups = max(min_groups, math.ceil(n_groups / fan_in))
        placements = materialize(_pack_groups(items, capacity, n_groups, depth))
        levels.append(placements)
        if n_groups == 1 or (
            n_groups == min_groups and placements.filter("item != bin").isEmpty()
        ):
            break
        underfull = placements.filter(F.col("fill") < fill_threshold * capacity)
        items = underfull.select("item", F.col("fill").alias("size"))

    row = (
        F.col("row")
        .withField("sequence_id", F.col("bin"))
        .withField("offset", F.col("offset"))
    )
    return (
        numbered.join(_resolve_placements(levels), "item")
        .select(row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the `ids` of packed pieces into one row per sequence.

    Returns `sequence_id`, `ids`, and the pieces' `doc_ids` and `lengths` in order, which a trainer
    uses to build attention masks. The capacity bounds the pieces collected per sequence.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "ids"
            ),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def pack_best_fit(sizes: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin with enough free space.

    Returns each item's bin (the index of the bin's first item) and its offset within that bin.
    """
    free_spaces: list[int] = []
    bins_by_free_space: dict[int, list[int]] = {}
    bins, offsets = [], []
    for item, size in enumerate(sizes):
        idx = bisect_left(free_spaces, size)
        if idx == len(free_spaces):
            bin_id, free_space = item, capacity
        else:
            free_space = free_spaces[idx]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[idx], bins_by_free_space[free_space]
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        if free_space - size not in bins_by_free_space:
            insort(free_spaces, free_space - size)
        bins_by_free_space.setdefault(free_space - size, []).append(bin_id)
    return bins, offsets


def _pack_groups(
    items: DataFrame, capacity: int, n_groups: int, depth: int
) -> DataFrame:
    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("size", "descending"), ("item", "ascending")])
        item_ids = group["item"].to_numpy()
        sizes = group["size"].to_numpy()
        bins, offsets = map(np.array, pack_best_fit(sizes.tolist(), capacity))
        fill = np.bincount(bins, sizes, len(item_ids)).astype(np.int64)
        fill = pa.array(fill, mask=item_ids != item_ids[bins])
        return pa.table(
            {"item": item_ids, "bin": item_ids[bins], "offset": offsets, "fill": fill}
        )

    keyed = items.withColumn("depth", F.lit(depth))
    keyed = keyed.select(
        "item", "size", lane(["item", "depth"], n_groups).alias("group")
    )
    return keyed.groupBy("group").applyInArrow(pack_group, _PLACEMENT_SCHEMA)


def _resolve_placements(levels: list[DataFrame]) -> DataFrame:
    """Resolve each first-level item's final `bin` and `offset` by following its parent bins."""
    resolved = levels[-1].drop("fill")
    for level in reversed(levels[:-1]):
        parent_bins = resolved.toDF("bin", "outer_bin", "outer_offset")
        resolved = level.join(parent_bins, "bin", "left").select(
            "item",
            F.coalesce("outer_bin", "bin").alias("bin"),
            (F.col("offset") + F.zeroifnull("outer_offset")).alias("offset"),
        )
    return resolved
