"""Shared helpers for embedding operators: vector validation and small dense matrix operations."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BATCH_ROWS = 1024


def filter_valid_vectors(embeddings: DataFrame, *extra_cols: str) -> DataFrame:
    """Return `vec_id`, `embedding` and `extra_cols` for valid vectors, deduplicated by id.

    Drops rows without an id, and vectors that are null, empty, all zero, or have a null or
    non-finite component. If valid rows share an id, the greatest by struct ordering is kept.
    """
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    by_id = embeddings.filter(is_valid).groupBy(
        F.col("vec_id").cast("long").alias("vec_id")
    )
    return by_id.agg(F.max(F.struct("embedding", *extra_cols)).alias("row")).select(
        "vec_id", "row.*"
    )


def with_computed_column(
    vectors: DataFrame,
    name: str,
    data_type: str,
    compute: Callable[[pa.RecordBatch, np.ndarray], pa.Array],
) -> DataFrame:
    """Add a column by calling `compute` on small batches of rows and their `embedding` matrix."""

    def add_column(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = pc.list_value_length(batch["embedding"]).to_numpy()
            for same_dim_batch in (
                batch.filter(dims == dim) for dim in np.unique(dims)
            ):
                for start in range(0, len(same_dim_batch), _BATCH_ROWS):
                    rows = same_dim_batch[start : start + _BATCH_ROWS]
                    yield rows.append_column(
                        name, compute(rows, as_matrix(rows["embedding"]))
                    )

    return vectors.mapInArrow(
        add_column, vectors.withColumn(name, F.lit(None).cast(data_type)).schema
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length lists to a float64 matrix with one row per list."""
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, avoiding overflow and underflow. Zero rows stay zero."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True)
    scaled = np.ldexp(matrix, -np.frexp(max_abs)[1])
    return scaled / np.where(
        max_abs > 0, np.linalg.norm(scaled, axis=1, keepdims=True), 1
    )


def spherical_kmeans(points: np.ndarray, k: int, tolerance: float = 1e-4) -> np.ndarray:
    """Run spherical k-means to convergence and return up to `k` unit-length centroids.

    `points` must be unit vectors in random order.
    """
    centroids, objective = points[:k], -np.inf
    while True:
        similarities = points @ centroids.T
        prev_objective = objective
        objective = similarities.max(axis=1).mean()
        if objective - prev_objective < tolerance:
            return centroids
        assignments = similarities.argmax(axis=1)
        centroids = normalize_rows(
            (np.unique(assignments)[:, None] == assignments).astype(points.dtype)
            @ points
        )
