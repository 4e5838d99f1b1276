"""Test embedding deduplication and nearest-neighbour search against brute-force results."""

import math

import numpy as np
import pytest

from isotherm.llm import embeddings, graph, neighbours, plans
from isotherm.llm.kdtree import KdTree
from isotherm.llm.shards import assign_overlapping_shards
from isotherm.llm.vectors import normalize_rows
from tests.building import table
from tests.by_hand import group_by_key
from tests.comparing import assert_rows, collect_records
from tests.llm.corpus import (
    EMBEDDING_SCHEMA,
    dataset,
    reference_connected_components,
    with_conflicting_columns,
)

EMBEDDING_DIM = 24
INVALID_VECTORS = [None, [], [0.0] * EMBEDDING_DIM]
INVALID_VECTORS += [
    [invalid] + [1.0] * (EMBEDDING_DIM - 1) for invalid in (None, math.nan, -math.inf)
]


def create_embeddings_df(spark, vectors: np.ndarray, labels, extra_rows=()):
    rows = [
        (n, vector, label)
        for n, (vector, label) in enumerate(zip(vectors.tolist(), labels))
    ]
    rows += [(-20 * n, vector, 0) for n, vector in enumerate(INVALID_VECTORS * 2, 1)]
    return with_conflicting_columns(
        table(spark, [*rows, *extra_rows], EMBEDDING_SCHEMA)
    )


def test_links_and_components_match_brute_force_across_shards_and_dense_clusters(spark):
    rng = np.random.default_rng(1)
    base = normalize_rows(rng.normal(size=(500, EMBEDDING_DIM)))
    borderline = base[:120] + rng.normal(size=(120, EMBEDDING_DIM)) * 0.04
    cluster = base[200] + rng.normal(size=(330, EMBEDDING_DIM)) * 0.02
    chain = [
        math.cos(0.15 * n) * base[300] + math.sin(0.15 * n) * base[302]
        for n in range(1, 9)
    ]
    vectors = np.vstack(
        [base, 5 * borderline, cluster, chain, [base[400]] * 300]
    ).astype(np.float32)
    labels = [None if n % 50 == 7 else int(n % 9 == 1) for n in range(len(vectors))]

    normalized = normalize_rows(vectors.astype(float))
    label_array = np.array(labels, float)
    adjacency = (
        (normalized @ normalized.T >= 0.98)
        & (label_array[:, None] == label_array)
        & ~np.eye(len(normalized), dtype=bool)
    )
    components = reference_connected_components(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, int(adjacency[n].sum()), components[n], components[n] == n)
        for n in [*components, 0]
    ]
    expected += [(n, 0, n, True) for n in [*range(-20, -241, -20), None, 9_000]]
    extra_rows = [
        (0, vectors[0].tolist(), 0),
        (None, vectors[0].tolist(), 0),
        (9_000, [1.0, 2.0], 0),
    ]
    result_df = embeddings.find_near_duplicates(
        create_embeddings_df(spark, vectors, labels, extra_rows), shard_rows=250
    )
    assert_rows(result_df, [(*row, 1.0) for row in expected])


def test_counts_links_in_cluster_core_without_comparing_its_partitions(spark):
    rng = np.random.default_rng(6)
    base = normalize_rows(rng.normal(size=(300, EMBEDDING_DIM)))
    core = base[0] + rng.normal(size=(3_000, EMBEDDING_DIM)) * 0.008
    border = base[0] + rng.normal(size=(40, EMBEDDING_DIM)) * 0.04
    vectors = np.vstack([base, core, border, core[:5]]).astype(np.float32)
    embeddings_df = table(
        spark,
        [(n, vector, 0) for n, vector in enumerate(vectors.tolist())],
        EMBEDDING_SCHEMA,
    )

    nodes_df = embeddings_df.selectExpr("vec_id AS node", "embedding", "0L AS shard")
    assignments = collect_records(
        assign_overlapping_shards(nodes_df, 100, 3, 0.2).drop("embedding")
    )
    # An all-pairs comparison of 30 partitions would require 90,000 rows.
    assert sum(row.parts for row in assignments) < 5 * len(vectors)
    assert (
        max(
            map(
                len,
                group_by_key(((r.shard, r.part), r.node) for r in assignments).values(),
            )
        )
        < 150
    )

    normalized = normalize_rows(vectors.astype(float))
    adjacency = normalized @ normalized.T >= 0.98
    result_rows = sorted(
        embeddings.find_near_duplicates(embeddings_df, shard_rows=100).collect()
    )
    assert [row.n_links for row in result_rows] == (adjacency.sum(axis=1) - 1).tolist()
    components = np.array([row.component_id for row in result_rows])
    assert (components[300:3_300] == 0).all() and (
        components[1:300] == np.arange(1, 300)
    ).all()
    assert (components[:, None] == components)[adjacency].all()


def test_recall_audit_detects_missed_rare_link(spark, monkeypatch):
    base = np.random.default_rng(7).normal(size=(150, EMBEDDING_DIM))
    embeddings_df = create_embeddings_df(
        spark, np.vstack([base, base[0] + 0.01]), [0] * 151
    )
    empty_df = table(spark, [], "node LONG, links LONG, least LONG")
    monkeypatch.setattr(embeddings, "_search", lambda *_: empty_df)
    assert (
        embeddings.find_near_duplicates(embeddings_df, audit_probes=8)
        .first()
        .audited_recall
        == 0
    )


def test_recall_is_null_without_links(spark):
    embeddings_df = create_embeddings_df(
        spark, np.eye(EMBEDDING_DIM), [0] * EMBEDDING_DIM
    )
    result_df = embeddings.find_near_duplicates(embeddings_df)
    assert dict(result_df.dtypes)["audited_recall"] == "double"
    assert {
        (row.n_links, row.audited_recall) for row in collect_records(result_df)
    } == {(0, None)}


def test_robust_prune_keeps_nearest_point_in_each_direction():
    angles = np.array([0, 0.1, 0.2, 0.3, -0.25, -0.5])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    edges = graph.robust_prune(
        points, np.tile(np.arange(6), (6, 1)), degree=4, alpha=1.2
    )
    assert edges[0].tolist() == [1, 4, 0, 0]


def test_range_search_from_medoids_finds_nearby_points():
    rng = np.random.default_rng(2)
    points = normalize_rows(rng.normal(size=(1_000, EMBEDDING_DIM))).astype(np.float32)
    queries = normalize_rows(points + rng.normal(size=points.shape) * 0.02).astype(
        np.float32
    )
    entry_points = np.tile(graph.find_medoids(points), (len(queries), 1))
    matches = graph.range_search(
        points, graph.build_graph(points, 16, 16), queries, entry_points, 16, 0.95
    )
    assert (
        matches.diagonal().mean() > 0.95 and matches.sum() == matches.diagonal().sum()
    )


def test_kdtree_yields_all_points_in_distance_order():
    points = np.random.default_rng(3).integers(0, 9, size=(3_000, 3)).astype(float)
    distances = ((points - 2.2) ** 2).sum(axis=1)
    batches = list(KdTree(points).nearest_first(np.full(3, 2.2)))
    all_indices = np.concatenate([indices for indices, _ in batches])
    assert (
        sorted(all_indices) == list(range(3_000))
        and (np.diff(distances[all_indices]) > -1e-9).all()
    )
    assert all(
        max_distance == pytest.approx(distances[indices].max())
        for indices, max_distance in batches
    )


def test_chi_square_quantile_matches_tabulated_value():
    assert neighbours.chi_square_quantile(0.95, 8) == pytest.approx(15.507, abs=0.03)


def test_neighbours_have_exact_scores_and_high_recall(spark, tmp_path):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(2_000, EMBEDDING_DIM)) * rng.uniform(
        0.5, 1, size=(2_000, 1)
    )
    vectors[1_400:] = 2 * vectors[0]
    vectors = vectors.astype(np.float32).astype(float)
    extra_rows = [(5, vectors[5].tolist(), 1), (None, [1.0], 1)]
    corpus_df = create_embeddings_df(spark, vectors, [None] * 2_000, extra_rows)
    result_df = plans.nearest_neighbours(spark, dataset(tmp_path, embeddings=corpus_df))
    results_by_query = group_by_key(
        (row.query_id, (row.rank, row.vec_id, row.score))
        for row in collect_records(result_df)
    )
    assert sorted(results_by_query) == list(range(0, 2_000, 20))

    hits = 0
    for query_id, rows in results_by_query.items():
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        ranked_ids = [n for n in np.argsort(-scores, kind="stable") if n != query_id]
        returned_ids = {vec_id for _, vec_id, _ in rows}
        expected_order = (n for n in ranked_ids if n in returned_ids)
        assert sorted(rows) == [
            (rank, n, scores[n]) for rank, n in enumerate(expected_order, 1)
        ]
        assert len(rows) == 20
        hits += len(returned_ids.intersection(ranked_ids[:20]))
    assert hits / 2_000 >= 0.95
    assert [vec_id for _, vec_id, _ in sorted(results_by_query[1_980])] == list(
        range(1_400, 1_420)
    )


def test_small_shards_return_all_candidates_when_fewer_than_k(spark):
    corpus_df = create_embeddings_df(
        spark, np.random.default_rng(5).normal(size=(9, EMBEDDING_DIM)), [0] * 9
    )
    result_df = neighbours.search_top_k(corpus_df, corpus_df, k=20, shard_rows=4)
    assert result_df.count() == 9 * 8
    assert (
        neighbours.audit_recall(
            result_df.filter("rank <= 2"), corpus_df, corpus_df, k=20
        )
        == 0.25
    )


def test_queries_skip_shards_beyond_stopping_radius(spark, monkeypatch):
    rng = np.random.default_rng(7)
    centres = normalize_rows(rng.normal(size=(80, EMBEDDING_DIM)))
    vectors = normalize_rows(
        centres.repeat(80, axis=0) + rng.normal(size=(6_400, EMBEDDING_DIM)) * 0.03
    )
    corpus_df = create_embeddings_df(spark, vectors, [0] * len(vectors))
    queries_df = corpus_df.filter("vec_id % 20 = 0")
    visit_counts = []
    original_visit = neighbours._visit

    def visit_spy(shards, routed_queries_df, searcher):
        visit_counts.append(routed_queries_df.count())
        return original_visit(shards, routed_queries_df, searcher)

    monkeypatch.setattr(neighbours, "_visit", visit_spy)
    result_df = neighbours.search_top_k(queries_df, corpus_df, k=5, shard_rows=256)
    # An exhaustive search would send all 320 queries to all 32 cells.
    assert sum(visit_counts) < 320 * 32 / 3
    assert neighbours.audit_recall(result_df, queries_df, corpus_df, k=5) >= 0.95


def test_search_breaks_ties_by_id_across_shards_and_matches_only_same_dimension(spark):
    vectors = normalize_rows(np.random.default_rng(8).normal(size=(600, EMBEDDING_DIM)))
    vectors[300:] = vectors[300]
    corpus_df = create_embeddings_df(
        spark, vectors, [0] * 600, [(700, [1.0, 2.0], 0), (701, [-3.0, 0.5], 0)]
    )
    queries_df = corpus_df.filter("vec_id IN (301, 599, 700)")
    result_df = neighbours.search_top_k(queries_df, corpus_df, k=2, shard_rows=50)
    expected = [
        (301, 1, 300),
        (301, 2, 302),
        (599, 1, 300),
        (599, 2, 301),
        (700, 1, 701),
    ]
    assert_rows(result_df.drop("score"), expected)
    assert neighbours.search_top_k(
        queries_df, corpus_df.filter("vec_id < 0"), k=2
    ).isEmpty()
