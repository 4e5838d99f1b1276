"""Near-duplicate document detection using SimHash and pivot-based similarity search.

A pivot distance table stores each fingerprint's Hamming distance to a set of reference fingerprints
(pivots). By the triangle inequality, the largest coordinate difference between two rows is a lower
bound on their Hamming distance, so candidate pairs can be pruned before the exact comparison.

Pivot distances also determine partitioning. The bits are split into `max_distance + 1` blocks, each
with a family of pivots that differ only within that block. Matching fingerprints must agree on at
least one block, so their distances to that family are equal up to a constant offset, which places
them in the same *cell*. Oversized cells are subdivided using new families over the remaining bits.
This preserves every match while bounding the number of fingerprints per cell.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.llm.arrays import label_connected_components, mix64
from isotherm.llm.documents import DOC_KEY, key_columns, utf8_bytes, join_annotations
from isotherm.operators.components import with_connected_components
from isotherm.operators.joins import join_lookup
from isotherm.sources.workspace import materialize

SEED = 42
PIVOTS_PER_FAMILY = 8

# `free` is a mask of the bits not yet used by any pivot family to partition this cell.
_CELL_ASSIGNMENT_SCHEMA = "node LONG, bits LONG, cell LONG, free LONG"
_SHINGLE_BATCH_SIZE = 2**16 - 1


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the unsigned SimHash of a text by strict bitwise majority of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace and only A-Z are lowercased. A text with fewer than
    `shingle_words` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[shift:] for shift in range(width))))
    hashes = map(xxhash.xxh64_digest, shingles, repeat(SEED))
    bit_counts = np.zeros(64, np.int64)
    while chunk := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(chunk, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - width + 1).tobytes()
    )


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    cell_rows: int = 1024,
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `fingerprint` (16 hex digits) and `component_id` for each row.

    Fingerprints are linked if their Hamming distance is at most `max_distance`. `component_id` is
    the smallest `doc_id` in the connected component. Null and empty texts are matched like any
    other. Rows with a null id get a null component; texts sharing an id have their components merged.
    """
    if not 0 <= max_distance < 16:
        raise ValueError("max_distance must lie between 0 and 15")
    bits = F.arrow_udf(
        lambda texts: _compute_fingerprints(shingle_words, texts), "LONG"
    )(utf8_bytes())
    fingerprints = materialize(docs.select(*key_columns(), bits.alias("bits")))
    with_id = fingerprints.filter(F.col("doc_id").isNotNull())
    nodes = materialize(with_id.groupBy("bits").agg(F.min("doc_id").alias("node")))
    doc_nodes = materialize(join_lookup(fingerprints, nodes, ["bits"], "left"))

    edges = _find_links(nodes, max_distance, cell_rows).unionByName(
        _link_by_doc_id(doc_nodes)
    )
    return with_connected_components(doc_nodes, "node", edges).select(
        *DOC_KEY,
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component")).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one unmodified row for each component's smallest `doc_id`, plus all rows with a null id."""
    components = near_duplicates(docs, shingle_words, max_distance)
    roots = components.filter(F.col("doc_id") == F.col("component_id")).groupBy(
        "doc_id"
    )
    roots = materialize(
        roots.agg(F.min("text_hash").alias("text_hash"), F.count("*").alias("n"))
    )
    annotated = join_annotations(docs, roots)
    deduped = annotated.filter((F.col("n") == 1) | F.col("doc_id").isNull()).select(
        "doc"
    )
    if not roots.filter(F.col("n") > 1).isEmpty():
        min_doc = F.min_by("doc", F.to_json("doc")).alias("doc")
        deduped = deduped.union(
            annotated.filter(F.col("n") > 1)
            .groupBy("doc_id")
            .agg(min_doc)
            .select("doc")
        )
    return deduped.select("doc.*")


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    fingerprints = (fingerprint(text.as_py(), shingle_words) for text in texts)
    return pa.array(np.fromiter(fingerprints, np.uint64, len(texts)).view(np.int64))


def _link_by_doc_id(doc_nodes: DataFrame) -> DataFrame:
    """Return edges between distinct fingerprints that share a `doc_id`."""
    bounds = doc_nodes.groupBy("doc_id").agg(
        F.min("node").alias("a"), F.max("node").alias("last")
    )
    multi_node_docs = materialize(
        bounds.filter(F.col("a") < F.col("last")).drop("last")
    )
    return join_lookup(doc_nodes, multi_node_docs, ["doc_id"]).select(
        "a", F.col("node").alias("b")
    )


def _find_links(nodes: DataFrame, max_distance: int, cell_rows: int) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as the full similarity graph."""
    pending = nodes.selectExpr("node", "bits", "0L AS cell", "-1L AS free")
    subdivide = partial(_assign_subcells, max_distance)
    finalized = []
    while True:
        assigned = materialize(pending.mapInArrow(subdivide, _CELL_ASSIGNMENT_SCHEMA))
        splittable = assigned.filter(F.bit_count("free") > max_distance)
        oversized = materialize(
            splittable.groupBy("cell").count().filter(F.col("count") > cell_rows)
        )
        if oversized.isEmpty():
            break
        flagged = join_lookup(assigned, oversized, ["cell"], "left")
        finalized.append(flagged.filter(F.col("count").isNull()).drop("count"))
        pending = flagged.filter(F.col("count").isNotNull()).drop("count")
    cells = reduce(DataFrame.unionByName, finalized, assigned).drop("free")
    cells = cells.repartition("cell").sortWithinPartitions("cell")
    return cells.mapInArrow(partial(_search_cells, max_distance), "a LONG, b LONG")


def _iter_pivot_families(
    free_mask: int, max_distance: int
) -> Iterator[tuple[np.uint64, np.ndarray]]:
    """Split the unused bits into blocks and yield each block's mask and pivot family."""
    rng = np.random.default_rng([SEED, free_mask])
    bit_masks = [1 << position for position in range(64) if free_mask >> position & 1]
    for block_index in range(max_distance + 1):
        block_mask = np.uint64(sum(bit_masks[block_index :: max_distance + 1]))
        random_bits = rng.integers(2**64, size=PIVOTS_PER_FAMILY + 1, dtype=np.uint64)
        yield block_mask, random_bits[0] ^ (random_bits[1:] & block_mask)


def _pivot_distances(bits: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Hamming distance matrix, with one row per pivot and one column per fingerprint."""
    return np.bitwise_count(pivots[:, None] ^ bits).astype(np.int8)


def _assign_subcells(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replicate each row into one subcell of its current cell per pivot family."""
    names = ["node", "bits", "cell", "free"]
    for batch in batches:
        node, bits, cell, free = (
            batch[name].to_numpy().view(np.uint64) for name in names
        )
        for free_mask in np.unique(free):
            rows = np.flatnonzero(free == free_mask)
            for block_mask, pivots in _iter_pivot_families(
                int(free_mask), max_distance
            ):
                pivot_dists = _pivot_distances(bits[rows], pivots)
                subcell = mix64(cell[rows] ^ block_mask)
                for difference in pivot_dists[1:] - pivot_dists[0]:
                    subcell = mix64(subcell + difference.astype(np.uint64))
                columns = node[rows], bits[rows], subcell, free[rows] & ~block_mask
                yield pa.record_batch(
                    [column.view(np.int64) for column in columns], names=names
                )


def _search_cells(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pivots = np.concatenate(
        [family for _, family in _iter_pivot_families(2**64 - 1, max_distance)]
    )
    carryover = None
    for batch in batches:
        if carryover is not None:
            batch = pa.concat_batches([carryover, batch])
        cells = batch["cell"].to_numpy()
        last_cell_start = np.searchsorted(cells, cells[-1])
        yield _find_spanning_links(batch[:last_cell_start], pivots, max_distance)
        carryover = batch[last_cell_start:]
    if carryover is not None:
        yield _find_spanning_links(carryover, pivots, max_distance)


def _find_spanning_links(
    batch: pa.RecordBatch, pivots: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Scan complete cells by first-pivot distance and link each node to its component's smallest node."""
    bits = batch["bits"].to_numpy().view(np.uint64)
    cell = batch["cell"].to_numpy()
    nodes, node_idx = np.unique(batch["node"].to_numpy(), return_inverse=True)
    pivot_dists = _pivot_distances(bits, pivots).T
    order = np.lexsort((pivot_dists[:, 0], cell))
    bits = bits[order]
    cell = cell[order]
    node_idx = node_idx[order]
    pivot_dists = pivot_dists[order]

    labels = np.arange(len(nodes))
    left = np.arange(len(bits))
    for step in count(1):
        left = left[left + step < len(bits)]
        in_range = pivot_dists[left + step, 0] - pivot_dists[left, 0] <= max_distance
        left = left[in_range & (cell[left + step] == cell[left])]
        if not len(left):
            break
        candidates = left[
            np.abs(pivot_dists[left] - pivot_dists[left + step]).max(axis=1)
            <= max_distance
        ]
        distances = np.bitwise_count(bits[candidates] ^ bits[candidates + step])
        matches = candidates[distances <= max_distance]
        a = labels[node_idx[matches]]
        b = labels[node_idx[matches + step]]
        if (a != b).any():
            labels = label_connected_components(len(nodes), a, b)[labels]
    return pa.record_batch({"a": nodes, "b": nodes[labels]}).filter(
        nodes != nodes[labels]
    )
