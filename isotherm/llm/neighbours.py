"""Approximate maximum inner product search using a few Gaussian random projections.

Based on Sun et al., "SRS: Solving c-Approximate Nearest Neighbor Queries in High Dimensional
Euclidean Space with a Tiny Index" (VLDB 2014). With `m` projections, the ratio of projected to true
squared distance is chi-square distributed with `m` degrees of freedom. Candidates are read from a
kd-tree in order of projected distance and scored exactly, until the remaining points are unlikely
to beat the k-th best. An extra coordinate first reduces inner product search to distance search.

The top levels of the tree partition the corpus into shards. Each query searches its nearest shard
first. The k-th score found there bounds the search radius, and the query is then routed only to
shards within that radius. Each task processes one shard and one block of queries, and emits at most
`k` rows per query.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.llm.arrays import to_list_array
from isotherm.llm.kdtree import KdTree
from isotherm.llm.projections import CellIndex, Projection, build_index
from isotherm.llm.vectors import (
    as_matrix,
    normalize_rows,
    filter_valid_vectors,
    with_computed_column,
)
from isotherm.operators.joins import join_lookup, lane
from isotherm.session import task_count
from isotherm.sources.parts import empty_dataframe
from isotherm.sources.workspace import materialize, release

SHARD_ROWS = 32_768
QUERIES_PER_BLOCK = 8_192
_TILE_KEY = ("shard", "block", "width")
_RESULT_SCHEMA = "query_id LONG, vec_id LONG, score DOUBLE"

# Takes a shard's ids and vectors, and a query block and its vectors; yields row indices per query.
SearchFunction = Callable[
    [np.ndarray, np.ndarray, pa.Table, np.ndarray], Iterator[np.ndarray]
]


def search_top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    projections: int = 8,
    confidence: float = 0.95,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and exact `score` for each query's top `k` matches.

    Both inputs need `vec_id` and `embedding`, and are filtered by `filter_valid_vectors`. A query
    never matches its own id or a vector of a different dimension. Ties go to the smaller id. Each
    true neighbour is found with a probability of at least `confidence`.
    """
    corpus = materialize(filter_valid_vectors(corpus))
    if corpus.isEmpty():
        return _rank_top_k(empty_dataframe(corpus.sparkSession, _RESULT_SCHEMA), k)
    shards, cells = build_index(corpus, projections, shard_rows)
    release(corpus)
    quantile = chi_square_quantile(confidence, projections)
    finder = partial(_search_by_projection, k, cells.projection, quantile)

    def find_nearest_cell(_: pa.RecordBatch, matrix: np.ndarray) -> pa.Array:
        return pa.array(np.nanargmin(cells.distances(matrix), axis=1))

    assigned = with_computed_column(
        filter_valid_vectors(queries), "cell", "LONG", find_nearest_cell
    )
    assigned = materialize(
        assigned.select("vec_id", "embedding", cells.own_shard().alias("shard"))
    )
    initial_matches = materialize(
        _visit(shards, assigned.withColumn("bar", F.lit(-math.inf)), finder)
    )
    threshold = F.when(F.count("*") == k, F.min("score")).alias("bar")
    thresholds = initial_matches.groupBy(F.col("query_id").alias("vec_id")).agg(
        threshold
    )
    with_thresholds = assigned.join(thresholds, "vec_id", "left").fillna(
        -math.inf, "bar"
    )
    other_matches = _visit(
        shards, _route_to_other_shards(with_thresholds, cells, quantile), finder
    )
    return _rank_top_k(initial_matches.union(other_matches), k)


def audit_recall(
    results: DataFrame,
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    sample_size: int = 1_000,
) -> float:
    """Compute recall@k of `results` against a brute-force search for `sample_size` queries."""
    sample = materialize(
        filter_valid_vectors(queries).orderBy(F.xxhash64("vec_id")).limit(sample_size)
    )
    n_shards = corpus.count() // SHARD_ROWS + 1
    shards = filter_valid_vectors(corpus).withColumn(
        "shard", lane(["vec_id"], n_shards)
    )
    all_shards = F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1).cast("long")))
    ground_truth = _rank_top_k(
        _visit(
            shards,
            sample.withColumn("shard", all_shards),
            partial(_search_brute_force, k),
        ),
        k,
    )
    joined = ground_truth.select("query_id", "vec_id").join(
        results, ["query_id", "vec_id"], "left"
    )
    n_hits, n_expected = joined.agg(F.count("rank"), F.count("*")).first()
    return n_hits / n_expected if n_expected else 1.0


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Approximate a chi-square quantile with the Wilson-Hilferty transformation."""
    variance = 2 / (9 * degrees)
    return (
        degrees
        * NormalDist(1 - variance, math.sqrt(variance)).inv_cdf(probability) ** 3
    )


def _route_to_other_shards(
    queries: DataFrame, cells: CellIndex, quantile: float
) -> DataFrame:
    """Replicate each query to every other `shard` likely to meet its score threshold, `bar`."""

    def find_cells_in_radius(batch: pa.RecordBatch, matrix: np.ndarray) -> pa.Array:
        radii = _squared_search_radius(
            quantile, batch["bar"].to_numpy(), cells.projection.scales(matrix)
        )
        in_radius = cells.distances(matrix) <= radii[:, None]
        return to_list_array(
            in_radius.nonzero()[1].astype(np.int32), in_radius.sum(axis=1)
        )

    routed = materialize(
        with_computed_column(queries, "cells", "ARRAY<INT>", find_cells_in_radius)
    )
    return (
        routed.withColumnRenamed("shard", "home")
        .withColumn("cell", F.explode("cells"))
        .withColumn("shard", F.explode(cells.all_shards()))
        .filter(F.col("shard") != F.col("home"))
        .select(queries.columns)
    )


def _visit(shards: DataFrame, visitors: DataFrame, finder: SearchFunction) -> DataFrame:
    """Run each query in `visitors` against its `shard`, replicating the shard per query block."""
    spark, shard_load = shards.sparkSession, materialize(
        visitors.groupBy("shard").count()
    )
    (n_searches,) = shard_load.agg(F.zeroifnull(F.sum("count"))).first()
    block_size = min(
        QUERIES_PER_BLOCK, n_searches // spark.sparkContext.defaultParallelism + 1
    )
    shard_load = shard_load.select(
        "shard", F.ceil(F.col("count") / block_size).alias("blocks")
    )

    def group_by_tile(vectors: DataFrame, block: Column):
        tile_columns = block.alias("block"), F.size("embedding").alias("width")
        keyed = join_lookup(vectors, shard_load, ["shard"]).select(
            *vectors.columns, *tile_columns
        )
        # This stage is CPU-heavy for its input size, so set the task count instead of relying on AQE.
        return keyed.repartition(task_count(spark), *_TILE_KEY).groupBy(*_TILE_KEY)

    all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    query_block = lane(["vec_id", "shard"], F.col("blocks"))
    tiles = group_by_tile(shards, all_blocks).cogroup(
        group_by_tile(visitors, query_block)
    )
    return tiles.applyInArrow(
        lambda shard, block: _search_tile(shard, block, finder), _RESULT_SCHEMA
    )


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _search_tile(shard: pa.Table, block: pa.Table, finder: SearchFunction) -> pa.Table:
    matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(shard) and len(block):
        shard = shard.sort_by("vec_id")
        ids = shard["vec_id"].to_numpy()
        vectors = as_matrix(shard["embedding"])
        query_ids = block["vec_id"].to_numpy()
        queries = as_matrix(block["embedding"])
        for i, rows in enumerate(finder(ids, vectors, block, queries)):
            # Sum strictly from left to right so that scores are identical on every machine.
            scores = np.cumsum(vectors[rows] * queries[i], axis=1)[:, -1].copy()
            matches.append((np.full(len(rows), query_ids[i]), ids[rows], scores))
    return pa.table(
        list(map(np.concatenate, zip(*matches))), names=["query_id", "vec_id", "score"]
    )


def _squared_search_radius(
    quantile: float, score: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    """Return the squared projected distance beyond which a vector is unlikely to reach `score`."""
    # The epsilon stops rounding errors from ending the search among tied duplicates of the query.
    return quantile * (2.000001 - 2 * score / scale)


def _search_by_projection(
    k: int,
    projection: Projection,
    quantile: float,
    ids: np.ndarray,
    vectors: np.ndarray,
    block: pa.Table,
    queries: np.ndarray,
) -> Iterator[np.ndarray]:
    tree = KdTree(projection.of_corpus(vectors))
    points = projection.of_queries(queries)
    # A float32 prefilter prunes most candidates; its rounding error is far below this margin.
    vectors_f32 = (vectors / projection.longest).astype(np.float32)
    margin = 2e-6 * vectors.shape[1]
    unit_queries = normalize_rows(queries).astype(np.float32)
    scales = projection.scales(queries)

    for i, (query_id, threshold) in enumerate(
        zip(block["vec_id"].to_numpy(), block["bar"].to_numpy())
    ):
        rows, scores = np.empty(0, int), np.empty(0)
        for candidates, searched_sq_radius in tree.nearest_first(points[i]):
            candidates = candidates[
                vectors_f32.take(candidates, axis=0) @ unit_queries[i]
                >= threshold / scales[i] - margin
            ]
            candidates = candidates[ids[candidates] != query_id]
            exact_scores = np.einsum(
                "nd,d->n", vectors.take(candidates, axis=0), queries[i]
            )
            rows, scores = _select_top_k(
                np.append(rows, candidates), np.append(scores, exact_scores), k
            )
            threshold = max(threshold, scores[-1]) if len(rows) == k else threshold
            if searched_sq_radius > _squared_search_radius(
                quantile, threshold, scales[i]
            ):
                break
        yield rows


def _search_brute_force(
    k: int, ids: np.ndarray, vectors: np.ndarray, block: pa.Table, queries: np.ndarray
) -> Iterator[np.ndarray]:
    for query_id, query in zip(block["vec_id"].to_numpy(), queries):
        rows = np.flatnonzero(ids != query_id)
        yield _select_top_k(rows, np.einsum("nd,d->n", vectors, query)[rows], k)[0]


def _select_top_k(
    rows: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `k` rows and scores by descending score, breaking ties by lower row index."""
    if len(rows) > k:
        is_candidate = scores >= np.partition(scores, -k)[-k]
        rows = rows[is_candidate]
        scores = scores[is_candidate]
    order = np.lexsort((rows, -scores))[:k]
    return rows[order], scores[order]
