"""Overlapping, size-bounded clusters that co-locate very close vectors with high probability.

An oversized shard is clustered, and its vectors are reassigned to their nearest few centroids. This
repeats level by level, with each vector keeping only its best few shards. Nearly identical
centroids are merged so that a dense cluster of near-duplicates stays in one shard. Such a shard is
split into *parts* instead, which the caller must compare pairwise.

The *core* of a dense cluster skips most of those comparisons. It lies within half the threshold
angle of the cluster's centre, so by the triangle inequality any two of its vectors are close.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotherm.llm.arrays import mix64
from isotherm.llm.documents import deterministic_uniform
from isotherm.llm.vectors import as_matrix, spherical_kmeans, normalize_rows
from isotherm.operators.joins import join_lookup, lane
from isotherm.sources.workspace import materialize

# Each shard gets up to MAX_CENTRES centroids, fitted on a sample of about SAMPLE_ROWS vectors.
MAX_CENTRES = 256
SAMPLE_ROWS = 8_192

# A shard retaining more than this fraction of its parent is a dense cluster and is not reclustered.
_SPLIT_STALL_RATIO = 0.9


def assign_overlapping_shards(
    nodes: DataFrame, shard_rows: int, overlap: int, radius: float
) -> DataFrame:
    """Refine the `shard` column, assigning each vector (`node`, `embedding`) up to `overlap` shards.

    Unit vectors within `radius` of each other should be compared. Adds the vector's `core`, if any,
    and the row's `part` of about `shard_rows` rows, which must be compared with the first `parts`
    parts of its shard. Vectors with the same core are within `radius`, even if never compared.
    """
    members = nodes.withColumns(
        {"likeness": F.lit(1.0), "parent_size": F.lit(math.inf)}
    )
    while True:
        sizes = members.groupBy("shard", "parent_size").agg(F.count("*").alias("size"))
        oversized = materialize(sizes.filter(F.col("size") > shard_rows))
        splittable = oversized.filter(
            F.col("size") <= _SPLIT_STALL_RATIO * F.col("parent_size")
        )["shard", "size"]
        if splittable.isEmpty():
            break
        joined = join_lookup(members, splittable, ["shard"], "left")
        to_split = joined.filter(F.col("size").isNotNull())
        reassigned = _split(to_split, members, shard_rows, overlap, radius)
        rank = F.row_number().over(
            Window.partitionBy("node").orderBy(F.desc("likeness"), "shard")
        )
        members = reassigned.unionByName(
            joined.filter(F.col("size").isNull()).drop("size")
        )
        members = (
            members.withColumn("rank", rank)
            .filter(F.col("rank") <= overlap)
            .drop("rank")
        )
        members = materialize(members)

    members = members.select(nodes.columns)
    if oversized.isEmpty():
        return members.selectExpr(
            "*", "CAST(NULL AS LONG) AS core", "1L AS parts", "0L AS part"
        )
    with_sizes = join_lookup(members, oversized.drop("parent_size"), ["shard"], "left")
    cores = materialize(
        _find_cores(with_sizes.filter(F.col("size").isNotNull()), radius)
    )
    return _split_into_parts(with_sizes.join(cores, "node", "left"), shard_rows).drop(
        "size"
    )


def _find_cores(members: DataFrame, radius: float) -> DataFrame:
    """Return `node` and `core` for vectors in a core, using the largest shard's if several match."""
    # Cosine of half the threshold angle, plus a margin well above float64 rounding error.
    min_cosine = math.sqrt(1 - radius**2 / 4) + 1e-9

    def fit(points: np.ndarray, shard_size: int) -> np.ndarray:
        return normalize_rows(np.median(points, axis=0, keepdims=True))

    def filter_core_rows(
        rows: pa.Table, points: np.ndarray, centroids: np.ndarray
    ) -> pa.Table:
        return rows.filter(points @ centroids[0] >= min_cosine)

    core_members = _fit_and_apply_centres(
        members, fit, filter_core_rows, members["node", "shard", "size"]
    )
    largest_shard = F.max_by("shard", F.struct("size", "shard"))
    return core_members.groupBy("node").agg(F.xxhash64(largest_shard).alias("core"))


def _split_into_parts(members: DataFrame, shard_rows: int) -> DataFrame:
    """Add `parts` and `part`. A shard's largest core fills the last parts, compared only to the rest."""
    core_sizes = (
        members.dropna(subset=["size", "core"]).groupBy("shard", "core").count()
    )
    main_cores = core_sizes.groupBy("shard").agg(
        F.max(F.struct("count", "core")).alias("main")
    )
    in_main_core = F.col("core") == F.col("main.core")
    n_core_rows = F.zeroifnull("main.count")
    n_core_parts = F.ceil(n_core_rows / shard_rows)
    n_other_parts = F.coalesce(
        F.ceil((F.col("size") - n_core_rows) / shard_rows), F.lit(1)
    )
    parts = F.when(in_main_core, n_other_parts).otherwise(n_other_parts + n_core_parts)
    part = F.when(in_main_core, n_other_parts + lane(["node"], n_core_parts)).otherwise(
        lane(["node"], n_other_parts)
    )
    joined = join_lookup(members, materialize(main_cores), ["shard"], "left")
    return joined.select(*members.columns, parts.alias("parts"), part.alias("part"))


def _split(
    members: DataFrame,
    template_df: DataFrame,
    shard_rows: int,
    overlap: int,
    radius: float,
) -> DataFrame:
    """Cluster oversized shards and reassign their rows to new shards."""

    def fit(points: np.ndarray, shard_size: int) -> np.ndarray:
        n_clusters = math.ceil(2 * overlap * shard_size / shard_rows)
        centroids = spherical_kmeans(points, min(n_clusters, MAX_CENTRES))
        return centroids[
            ~np.tril(_pairwise_distances(centroids) <= 2 * radius, -1).any(axis=1)
        ]

    def reassign_rows(
        rows: pa.Table, points: np.ndarray, centroids: np.ndarray
    ) -> pa.Table:
        row_idx, centroid_idx, similarity = _find_nearest_centres(
            points, centroids, overlap, radius
        )
        rows = rows.take(row_idx)
        shard = mix64(mix64(rows["shard"].to_numpy()) + centroid_idx.astype(np.uint64))
        updates = {"shard": shard.view(np.int64), "likeness": similarity}
        updates["parent_size"] = rows["size"].cast(pa.float64())
        return pa.table(
            {name: updates.get(name, rows[name]) for name in rows.column_names}
        )

    return _fit_and_apply_centres(members, fit, reassign_rows, template_df)


def _fit_and_apply_centres(
    members: DataFrame,
    fit: Callable[[np.ndarray, int], np.ndarray],
    apply: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table],
    template_df: DataFrame,
) -> DataFrame:
    """Fit centroids per shard and apply them to its rows. The result has `template_df`'s schema.

    Each task processes only a sample or one hash bucket (`lane`) of a shard at a time.
    """
    output_columns = template_df.columns

    def fit_sample(sample: pa.Table) -> pa.Table:
        points = normalize_rows(as_matrix(sample.sort_by("lot")["embedding"]))
        centroids = fit(points, sample["size"][0].as_py())
        return sample.select(["shard", "size"])[:1].append_column(
            "centres", [[centroids.tobytes()]]
        )

    def apply_to_bucket(rows: pa.Table, fitted: pa.Table) -> pa.Table:
        if not len(rows):
            return rows.select(output_columns)
        points = normalize_rows(as_matrix(rows["embedding"]))
        centroids = np.frombuffer(fitted["centres"][0].as_py()).reshape(
            -1, points.shape[1]
        )
        return apply(rows, points, centroids).select(output_columns)

    n_buckets = F.ceil(F.col("size") / SAMPLE_ROWS)
    sample = members.withColumn("lot", deterministic_uniform("node", "shard", seed=1))
    sample = sample.filter(F.col("lot") * F.col("size") < SAMPLE_ROWS).groupBy("shard")
    fitted = sample.applyInArrow(fit_sample, "shard LONG, size LONG, centres BINARY")
    fitted = fitted.withColumn("lane", F.explode(F.sequence(F.lit(0), n_buckets - 1)))
    bucketed = members.withColumn("lane", lane(["node"], n_buckets)).groupBy(
        "shard", "lane"
    )
    return bucketed.cogroup(fitted.groupBy("shard", "lane")).applyInArrow(
        apply_to_bucket, template_df.schema
    )


def _find_nearest_centres(
    points: np.ndarray, centroids: np.ndarray, overlap: int, radius: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return point index, centroid index and cosine for each point's nearest clusters.

    Clusters other than the closest are included only if their boundary is within `radius`.
    """
    similarity = points @ centroids.T
    nearest = (-similarity).argsort(axis=1, kind="stable")[:, :overlap]
    similarity = np.take_along_axis(similarity, nearest, axis=1)
    in_radius = (
        similarity[:, :1] - similarity
        <= radius * _pairwise_distances(centroids)[nearest[:, :1], nearest]
    )
    return in_radius.nonzero()[0], nearest[in_radius], similarity[in_radius]


def _pairwise_distances(unit_vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * unit_vectors @ unit_vectors.T))
