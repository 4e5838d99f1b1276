"""Low-dimensional Gaussian random projections, sharded by the top levels of a kd-tree.

Each leaf of those levels is a *cell* with a bounding box around its points. A cell too large for
one task, such as one with many duplicates, is hash-partitioned into several shards.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.llm.arrays import to_list_array, lengths_to_offsets
from isotherm.llm.documents import deterministic_uniform
from isotherm.llm.kdtree import KdPartitioner, squared_box_distances
from isotherm.llm.vectors import as_matrix, normalize_rows, with_computed_column
from isotherm.operators.joins import lane
from isotherm.sources.workspace import materialize

# The top levels, at most MAX_DEPTH, are fitted on about SAMPLES_PER_CELL points per cell.
MAX_DEPTH = 12
SAMPLES_PER_CELL = 256


@dataclass(frozen=True)
class Projection:
    """Lifts vectors with norm at most `longest` onto the unit sphere, then projects them.

    On that sphere, a vector's squared distance from a query is `2 - 2 * score / scale`.
    """

    dimensions: int
    longest: float

    def of_corpus(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.longest
        return self._project(
            scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))
        )

    def of_queries(self, queries: np.ndarray) -> np.ndarray:
        return self._project(normalize_rows(queries), np.zeros(len(queries)))

    def scales(self, queries: np.ndarray) -> np.ndarray:
        return self.longest * np.einsum("nd,nd->n", queries, normalize_rows(queries))

    def _project(self, vectors: np.ndarray, extra_coords: np.ndarray) -> np.ndarray:
        random_matrix = np.random.default_rng(0).standard_normal(
            (vectors.shape[1] + 1, self.dimensions)
        )
        # All queries share one random matrix, so normalize it to avoid stretching an axis by chance.
        directions = normalize_rows(random_matrix) * math.sqrt(self.dimensions)
        return (np.column_stack([vectors, extra_coords]) @ directions).astype(
            np.float32
        )


@dataclass(frozen=True)
class CellIndex:
    """The bounding box (NaN if empty) and shard range of each cell."""

    projection: Projection
    lows: np.ndarray
    highs: np.ndarray
    first_shards: np.ndarray

    def distances(self, queries: np.ndarray) -> np.ndarray:
        """Return a lower bound on the squared projected distance from each query to each cell's points."""
        points = self.projection.of_queries(queries)
        return np.array(
            [squared_box_distances(self.lows, self.highs, point) for point in points]
        )

    def all_shards(self) -> Column:
        """Return all shard ids for a row's `cell`."""
        start, end = self._bounds()
        return F.sequence(start, end - 1)

    def own_shard(self) -> Column:
        """Return the shard within a row's `cell` that its `vec_id` hashes to."""
        start, end = self._bounds()
        return start + lane(["vec_id"], end - start)

    def _bounds(self) -> tuple[Column, Column]:
        offsets = F.lit(self.first_shards)
        return offsets[F.col("cell")], offsets[F.col("cell") + 1]


def build_index(
    vectors: DataFrame, dimensions: int, shard_rows: int
) -> tuple[DataFrame, CellIndex]:
    """Return the vectors with a `shard` column, and their cell index. Expects only valid vectors."""
    norm = F.aggregate("embedding", F.lit(0.0), lambda acc, x: F.hypot(acc, x))
    n_vectors, max_norm = vectors.agg(F.count("*"), F.max(norm)).first()
    projection = Projection(dimensions, max_norm)

    def project(batch: pa.RecordBatch, matrix: np.ndarray) -> pa.Array:
        return to_list_array(
            projection.of_corpus(matrix).ravel(), np.full(len(batch), dimensions)
        )

    depth = min(MAX_DEPTH, ((n_vectors - 1) // shard_rows).bit_length())
    sample = vectors.filter(
        deterministic_uniform("vec_id", seed=2) * n_vectors < SAMPLES_PER_CELL << depth
    )
    sample = (
        with_computed_column(sample, "point", "ARRAY<FLOAT>", project)
        .select("point")
        .toArrow()
    )
    partitioner = KdPartitioner(as_matrix(sample["point"]), depth)
    cell = F.arrow_udf(
        lambda points: pa.array(partitioner.leaves(as_matrix(points))), "LONG"
    )("point")
    assigned = with_computed_column(
        vectors, "point", "ARRAY<FLOAT>", project
    ).withColumn("cell", cell)
    assigned = materialize(assigned)

    axes = [F.col("point")[axis] for axis in range(dimensions)]
    bounds = (F.array(*map(agg_fn, axes)) for agg_fn in (F.min, F.max))
    (lows, highs), shard_counts = np.full(
        (2, 2**depth, dimensions), np.nan
    ), np.zeros(2**depth, int)
    for cell_id, n_rows, low, high in (
        assigned.groupBy("cell").agg(F.count("*"), *bounds).collect()
    ):
        lows[cell_id], highs[cell_id], shard_counts[cell_id] = (
            low,
            high,
            math.ceil(n_rows / shard_rows),
        )
    cells = CellIndex(projection, lows, highs, lengths_to_offsets(shard_counts))
    return assigned.select(*vectors.columns, cells.own_shard().alias("shard")), cells
