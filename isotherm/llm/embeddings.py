"""Near-duplicate detection for embeddings, using range search on a proximity graph.

Exact duplicates are first collapsed into one node. A pruned graph is built on each overlapping
shard (see `shards`), and each node's adjacency lists are merged across shards. Each node is then
used as a query in its shards, and every candidate match is verified in double precision. Tasks emit
link counts and a spanning forest rather than all pairs. Nodes in the core of a dense cluster are
guaranteed to be linked, so those links are counted by aggregation and only links leaving the core
need a search. Recall is audited against brute force to decide whether to retry with more effort.
"""

import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.llm import graph
from isotherm.llm.arrays import to_list_array, label_connected_components, mix64
from isotherm.llm.shards import assign_overlapping_shards
from isotherm.llm.vectors import as_matrix, normalize_rows, filter_valid_vectors
from isotherm.operators.components import with_connected_components
from isotherm.operators.joins import join_lookup
from isotherm.sources.workspace import materialize

log = logging.getLogger(__name__)

# (shards per vector, graph degree, beam width), tried in order until the recall target is met.
SEARCH_EFFORT_LEVELS = ((3, 16, 16), (5, 32, 48), (8, 48, 128))

# If no links are missed for this many linked probes, recall is above 0.97 with 95% confidence.
MIN_LINKED_PROBES = 100

_PROBES_PER_PASS = 16_384
_PROBE_BATCH_SIZE = 1_024


def find_near_duplicates(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    shard_rows: int = 1_024,
    min_recall: float = 0.97,
    audit_probes: int = 1_024,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id`, `kept` and `audited_recall` for each row.

    Two vectors are linked if they have the same dimension, the same non-null `label` and a cosine
    similarity of at least `min_cosine`. Vectors dropped by `filter_valid_vectors` have no links.
    `component_id` is the smallest id in the connected component, and only that id is `kept`. Rows
    that share an id are treated as one vector and get the same result. A row with a null id has no
    component and is kept.

    `audited_recall` is the mean fraction of links found, over the probes that have links. The audit
    starts with `audit_probes` vectors and samples more until `MIN_LINKED_PROBES` have links or none
    remain. Recall is below `min_recall` only if all `SEARCH_EFFORT_LEVELS` fall short, and is null
    if no two distinct vectors are linked, since there is nothing to measure.
    """
    if not 0 < min_cosine < 1:
        raise ValueError("min_cosine must lie between 0 and 1")
    if audit_probes < 1:
        raise ValueError("audit_probes must be at least 1")
    vectors = filter_valid_vectors(
        embeddings.filter(F.col("label").isNotNull()), "label"
    )
    content_hash = F.unhex(
        F.sha2(F.to_json(F.struct("label", "embedding")), 256)
    ).alias("content")
    shard = F.xxhash64("label", F.size("embedding")).alias("shard")
    vectors = materialize(vectors.select("vec_id", "embedding", content_hash, shard))
    deduplicated = vectors.groupBy("content", "shard", "embedding")
    deduplicated = deduplicated.agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")
    )
    deduplicated = materialize(deduplicated)
    nodes = deduplicated.drop("content")

    exact_counts = _sample_exact_link_counts(nodes, min_cosine, audit_probes)
    for overlap, degree, beam_width in SEARCH_EFFORT_LEVELS:
        assignments = assign_overlapping_shards(
            nodes, shard_rows, overlap, math.sqrt(2 - 2 * min_cosine)
        )
        search_results = _search(
            _build_merged_graph(assignments, degree, beam_width), min_cosine, beam_width
        )
        matches = materialize(
            search_results.unionByName(_count_core_links(assignments))
        )
        link_counts = materialize(
            matches.groupBy("node").agg(F.sum("links").alias("links"))
        )
        if (
            recall := _compute_recall(link_counts, exact_counts)
        ) is None or recall >= min_recall:
            break
        log.warning(
            "recall is %.3f with %d shards a vector and beam %d",
            recall,
            overlap,
            beam_width,
        )

    annotations = join_lookup(
        vectors["vec_id", "content"],
        deduplicated["content", "node", "copies"],
        ["content"],
    )
    annotations = join_lookup(
        materialize(annotations.drop("content")), link_counts, ["node"], "left"
    )
    annotations = with_connected_components(
        annotations, "node", matches.selectExpr("node AS a", "least AS b")
    )
    result = embeddings.select(F.col("vec_id").cast("long")).join(
        annotations, "vec_id", "left"
    )
    component_id = F.coalesce("component", "vec_id")
    return result.select(
        "vec_id",
        (F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        F.lit(recall).cast("double").alias("audited_recall"),
    )


def _count_core_links(assignments: DataFrame) -> DataFrame:
    """Return each core node's link count within its core (`links`) and its smallest node (`least`)."""
    core_nodes = (
        assignments.filter(F.col("core").isNotNull())
        .select("node", "copies", "core")
        .distinct()
    )
    core_totals = core_nodes.groupBy("core").agg(
        F.sum("copies").alias("total"), F.min("node").alias("least")
    )
    joined = join_lookup(core_nodes, core_totals, ["core"])
    return joined.select(
        "node", (F.col("total") - F.col("copies")).alias("links"), "least"
    )


def _build_merged_graph(
    assignments: DataFrame, degree: int, beam_width: int
) -> DataFrame:
    """Return one row per node with its shard assignments (`places`) and merged `neighbours`."""

    def build_shard_graph(table: pa.Table) -> pa.Table:
        table = _shuffle_deterministically(table)
        points = normalize_rows(as_matrix(table["embedding"])).astype(np.float32)
        adjacency = graph.build_graph(points, degree, beam_width)
        is_edge = adjacency != np.arange(len(table))[:, None]
        neighbours = to_list_array(
            table["node"].to_numpy()[adjacency[is_edge]], is_edge.sum(axis=1)
        )
        return table.append_column("neighbours", neighbours)

    schema = assignments.withColumn(
        "neighbours", F.lit(None).cast("ARRAY<LONG>")
    ).schema
    shard_graphs = assignments.groupBy("shard", "part").applyInArrow(
        build_shard_graph, schema
    )
    return shard_graphs.groupBy("node", "copies", "core").agg(
        F.any_value("embedding").alias("embedding"),
        F.collect_list(F.struct("shard", "part", "parts")).alias("places"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("neighbours")))).alias(
            "neighbours"
        ),
    )


def _search(merged_graph: DataFrame, min_cosine: float, beam_width: int) -> DataFrame:
    """Run a range search on each tile (one or two parts of a shard).

    Returns the link count (`links`) and smallest connected node (`least`) per tile and linked node.
    """
    exploded = merged_graph.select("*", F.inline("places")).filter(F.col("parts") > 0)
    exploded = exploded.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    earlier_shards = F.filter("places.shard", lambda shard: shard < F.col("shard"))
    tiles = exploded.withColumns(
        {
            "counted_in": F.array_compact(
                F.array_append(earlier_shards, F.col("core"))
            ),
            "low": F.least("part", "other"),
            "high": F.greatest("part", "other"),
        }
    )
    tiles = tiles.drop("places", "core", "parts", "other").groupBy(
        "shard", "low", "high"
    )
    return tiles.applyInArrow(
        lambda tile: _search_tile(
            _shuffle_deterministically(tile), min_cosine, beam_width
        ),
        "node LONG, links LONG, least LONG",
    )


def _search_tile(tile: pa.Table, min_cosine: float, beam_width: int) -> pa.Table:
    points_f64 = normalize_rows(as_matrix(tile["embedding"]))
    part_ids = tile["part"].to_numpy()
    points = points_f64.astype(np.float32)
    is_candidate = np.zeros((len(tile), len(tile)), bool)
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    # Search within twice the link angle so the traversal can route around gaps in a dense cluster.
    search_cosine = 2 * min_cosine**2 - 1 - 1e-5
    for base_part, query_part in {(low, high), (high, low)}:
        base_idx = np.flatnonzero(part_ids == base_part)
        query_idx = np.flatnonzero(part_ids == query_part)
        if len(base_idx) and len(query_idx):
            entry_points = np.tile(
                graph.find_medoids(points[base_idx]), (len(query_idx), 1)
            )
            if base_part == query_part:
                entry_points = np.column_stack([entry_points, np.arange(len(base_idx))])
            is_candidate[np.ix_(query_idx, base_idx)] = graph.range_search(
                points[base_idx],
                _build_local_subgraph(tile.take(base_idx)),
                points[query_idx],
                entry_points,
                beam_width,
                search_cosine,
            )

    src, dst = np.triu(is_candidate | is_candidate.T, 1).nonzero()
    is_match = graph.paired_cosines(points_f64, src, points_f64, dst) >= min_cosine
    src, dst = src[is_match], dst[is_match]
    node_ids, node_idx = np.unique(tile["node"].to_numpy(), return_inverse=True)
    component_ids = node_ids[
        label_connected_components(len(tile), node_idx[src], node_idx[dst])[node_idx]
    ]

    # Count each pair once: in its shared core if it has one, otherwise in its first shared shard.
    should_count = ~_already_counted_mask(tile)[src, dst]
    copies = tile["copies"].to_numpy()
    endpoints = np.append(src[should_count], dst[should_count])
    neighbours = np.append(dst[should_count], src[should_count])
    link_counts = np.bincount(endpoints, copies[neighbours], len(tile)).astype(np.int64)
    result = pa.table(
        {"node": tile["node"], "links": link_counts, "least": component_ids}
    )
    return result.filter((link_counts > 0) | (component_ids != node_ids[node_idx]))


def _shuffle_deterministically(table: pa.Table) -> pa.Table:
    """Sort rows by node hash, giving a pseudorandom order that is stable across task retries."""
    return table.take(mix64(table["node"].to_numpy()).argsort()).combine_chunks()


def _build_local_subgraph(table: pa.Table) -> np.ndarray:
    sources = pc.list_parent_indices(table["neighbours"]).to_numpy()
    targets = pc.index_in(
        pc.list_flatten(table["neighbours"]), table["node"].combine_chunks()
    )
    targets = targets.fill_null(-1).to_numpy()
    return graph.from_edges(len(table), sources[targets >= 0], targets[targets >= 0])


def _already_counted_mask(tile: pa.Table) -> np.ndarray:
    """Return a pairwise mask of rows that share a core or shard in `counted_in`."""
    row_idx = pc.list_parent_indices(tile["counted_in"]).to_numpy()
    group_ids = pc.list_flatten(tile["counted_in"]).to_numpy()
    mask = np.zeros((len(tile), len(tile)), bool)
    for group_id in np.unique(group_ids):
        mask[np.ix_(row_idx[group_ids == group_id], row_idx[group_ids == group_id])] = (
            True
        )
    return mask


def _sample_exact_link_counts(
    nodes: DataFrame, min_cosine: float, num_probes: int
) -> dict[int, int]:
    """Return exact link counts for linked probes, drawing larger samples until there are enough."""
    exact_counts = {}
    hashed_nodes = nodes.withColumn("lot", F.xxhash64("node"))
    is_unsampled = F.lit(True)
    while True:
        sample = (
            hashed_nodes.filter(is_unsampled).orderBy("lot").limit(num_probes).toArrow()
        )
        exact_counts |= _count_links(nodes, sample, min_cosine)
        if len(exact_counts) >= MIN_LINKED_PROBES or len(sample) < num_probes:
            return exact_counts
        is_unsampled = F.col("lot") > pc.max(sample["lot"]).as_py()
        num_probes = min(2 * num_probes, _PROBES_PER_PASS)


def _count_links(
    nodes: DataFrame, sample: pa.Table, min_cosine: float
) -> dict[int, int]:
    """Count each sampled node's links to other nodes by brute force, omitting nodes with none."""
    probes_by_shard = {}
    for shard in pc.unique(sample["shard"]).to_pylist():
        shard_sample = sample.filter(pc.field("shard") == shard)
        probes_by_shard[shard] = shard_sample["node"].to_numpy(), normalize_rows(
            as_matrix(shard_sample["embedding"])
        )

    def count_batch_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards = batch["shard"].to_numpy()
            for shard in probes_by_shard.keys() & set(shards.tolist()):
                (probe_ids, probe_vectors), rows = probes_by_shard[shard], batch.filter(
                    shards == shard
                )
                base_vectors = normalize_rows(as_matrix(rows["embedding"]))
                copies = rows["copies"].to_numpy()
                for start in range(0, len(probe_ids), _PROBE_BATCH_SIZE):
                    chunk = slice(start, start + _PROBE_BATCH_SIZE)
                    is_linked = probe_vectors[chunk] @ base_vectors.T >= min_cosine
                    is_linked &= probe_ids[chunk, None] != rows["node"].to_numpy()
                    yield pa.record_batch(
                        {"node": probe_ids[chunk], "links": is_linked @ copies}
                    )

    link_counts = nodes.mapInArrow(count_batch_links, "node LONG, links LONG").filter(
        "links > 0"
    )
    return dict(link_counts.groupBy("node").sum("links").collect())


def _compute_recall(
    link_counts: DataFrame, exact_counts: dict[int, int]
) -> float | None:
    if not exact_counts:
        return None
    found_counts = dict(
        link_counts.filter(F.col("node").isin(list(exact_counts))).collect()
    )
    return sum(
        min(1, found_counts.get(node, 0) / expected)
        for node, expected in exact_counts.items()
    ) / len(exact_counts)
