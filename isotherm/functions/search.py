"""Search functions for array columns, with O(n log n) worst-case time in the array length."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from isotherm.functions.evaluation import evaluate_once

# Sentinel index for a missing element. `F.get` returns null for it.
NOT_FOUND = -1

# Longer arrays are sorted and binary searched instead of being scanned for every key.
MAX_LINEAR_SCAN_LENGTH = 512


def find_first_indices(array: Column, search_keys: Column) -> Column:
    """Return the index of each search key's first occurrence in `array`, using null-safe equality."""

    def search(keys: Column) -> Column:
        use_linear_scan = F.size(keys) <= MAX_LINEAR_SCAN_LENGTH
        return F.when(use_linear_scan, _scan(keys, search_keys)).otherwise(
            _binary_search(keys, search_keys)
        )

    return evaluate_once(array, search)


def forward_fill(indices: Column) -> Column:
    """Replace each `NOT_FOUND` with the last valid index before it, or null if there is none."""
    entries = F.transform(
        indices,
        lambda index, position: F.struct(position.alias("at"), index.alias("index")),
    )
    valid_entries = F.filter(entries, lambda entry: entry["index"] != NOT_FOUND)
    missing_entries = F.filter(entries, lambda entry: entry["index"] == NOT_FOUND)

    def fill_and_merge(valid: Column) -> Column:
        def fill_entry(missing_entry: Column, num_missing_before: Column) -> Column:
            num_valid_before = missing_entry["at"] - num_missing_before
            return missing_entry.withField(
                "index", F.get(valid, num_valid_before - 1)["index"]
            )

        return F.sort_array(F.concat(valid, F.transform(missing_entries, fill_entry)))[
            "index"
        ]

    return F.when(
        F.array_contains(indices, NOT_FOUND),
        evaluate_once(valid_entries, fill_and_merge),
    ).otherwise(indices)


def _scan(array: Column, search_keys: Column) -> Column:
    first_null_position = F.array_position(
        F.transform(array, lambda key: key.isNull()), True
    )
    return F.transform(
        search_keys,
        lambda key: F.coalesce(F.array_position(array, key), first_null_position).cast(
            "int"
        )
        - 1,
    )


def _binary_search(array: Column, search_keys: Column) -> Column:
    def make_entry(key: Column, position: Column) -> Column:
        return F.struct(key.alias("key"), position.alias("at"))

    def search(sorted_entries: Column, strides: Column, key: Column) -> Column:
        def advance(lower_bound: Column, stride: Column) -> Column:
            is_before_key = F.get(
                sorted_entries, lower_bound + (stride - 1)
            ) < make_entry(key, F.lit(0))
            return F.when(is_before_key, lower_bound + stride).otherwise(lower_bound)

        def resolve_index(lower_bound: Column) -> Column:
            candidate = F.get(sorted_entries, lower_bound)
            is_match = candidate.isNotNull() & candidate["key"].eqNullSafe(key)
            return F.when(is_match, candidate["at"]).otherwise(NOT_FOUND)

        return F.aggregate(strides, F.lit(0), advance, resolve_index)

    bits = F.sequence(F.ceil(F.log2(F.size(array))).cast("int"), F.lit(0))
    search_inputs = F.struct(
        F.sort_array(F.transform(array, make_entry)).alias("ordered"),
        F.transform(
            bits, lambda bit: F.call_function("shiftleft", F.lit(1), bit)
        ).alias("strides"),
    )
    return evaluate_once(
        search_inputs,
        lambda inputs: F.transform(
            search_keys, lambda key: search(inputs["ordered"], inputs["strides"], key)
        ),
    )
