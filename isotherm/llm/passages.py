"""Text partitioning that routes equal substrings across the corpus to the same suffix array.

A *window* is a substring of the target length. Its *anchor* (minimizer) is the minimum hash of the
shorter substrings inside it, so equal windows have equal anchors. A window whose anchor occurs in
no other document cannot be a cross-document duplicate and is not shuffled. Every other anchor is
assigned an *owner* from the text blocks that contain it. Anchors along a duplicated span resolve to
the same owner, so the span is shuffled as one *passage* rather than as individual windows. Hash
collisions only cause extra shuffling; they never change results.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    byte_lengths,
    run_start_mask,
    gaps,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    mix64,
)
from isotherm.llm.documents import DOC_KEY, key_columns, utf8_bytes
from isotherm.operators.joins import lane
from isotherm.session import task_count

# Number of windows per block, the unit of anchor ownership. Also caps the length of a passage.
BLOCK_SIZE = 8192

_ANCHOR_CLAIMS_SCHEMA = "bucket LONG, group LONG, anchors ARRAY<INT>, owners ARRAY<INT>"
_ANCHOR_OWNERS_SCHEMA = "group LONG, anchors ARRAY<LONG>, owners ARRAY<INT>"
_PASSAGE_SCHEMA = "doc_id LONG, text_hash LONG, owner INT, start LONG, bytes BINARY"
_WINDOW_BATCH_SIZE = 2**15


def find_shared_passages(docs: DataFrame, window: int, group_bytes: int) -> DataFrame:
    """Find passages that cover, exactly once, each occurrence of a window shared by two documents.

    Returns the document key, `owner`, `start` and `bytes`; equal windows have equal owners.
    Texts are processed in groups of about `group_bytes`. Anchors are deduplicated within a group,
    so even a line that appears in every document yields at most one claim per anchor and group.
    """
    texts = docs.select(*key_columns(), utf8_bytes().alias("text"))
    texts = texts.filter(F.col("doc_id").isNotNull() & (F.length("text") >= window))
    sizes = texts.groupBy(DOC_KEY).agg(
        F.max(F.length("text")).alias("size"), F.count("*").alias("n")
    )
    max_duplicate_expr = F.max((F.col("n") - 1) * F.col("size"))
    total_bytes, max_duplicate_bytes = sizes.agg(
        F.zeroifnull(F.sum("size")), F.zeroifnull(max_duplicate_expr)
    ).first()
    if max_duplicate_bytes > group_bytes:
        # Duplicate rows hash to the same group and cause skew. Deduplicating shuffles the texts.
        texts = texts.dropDuplicates(DOC_KEY)
    n_groups = max(task_count(docs.sparkSession), math.ceil(total_bytes / group_bytes))
    grouped = texts.withColumn("group", lane(DOC_KEY, n_groups)).groupBy("group")

    claims = grouped.applyInArrow(
        lambda rows: _AnchorRuns(rows, window, n_groups).claims(), _ANCHOR_CLAIMS_SCHEMA
    )
    anchor_owners = claims.groupBy("bucket").applyInArrow(
        _resolve_anchor_owners, _ANCHOR_OWNERS_SCHEMA
    )
    return grouped.cogroup(anchor_owners.groupBy("group")).applyInArrow(
        lambda rows, owners: _AnchorRuns(rows, window, n_groups).passages(owners),
        _PASSAGE_SCHEMA,
    )


def compute_window_anchors(text: np.ndarray, window: int) -> np.ndarray:
    """Compute the anchor of each sliding window over a byte array."""
    # Longer n-grams produce fewer chance matches; shorter ones change the anchor less often.
    ngram_size = max(8, window * 9 // 16)
    words = np.ndarray(len(text) - 7, "<u8", text, strides=(1,)).copy()
    n_hashes = len(text) - ngram_size + 1
    hashes = np.zeros(n_hashes, np.uint64)
    for offset in (*range(0, ngram_size - 8, 8), ngram_size - 8):
        hashes ^= hashes >> np.uint64(32)
        hashes += words[offset : offset + n_hashes]
        hashes *= GOLDEN_RATIO_64
    span, target_span = 1, window - ngram_size + 1
    while span < target_span:
        step = min(span, target_span - span)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span = span + step
    return hashes


class _AnchorRuns:
    """A group's texts, split into runs of consecutive windows with the same block and anchor."""

    def __init__(self, docs: pa.Table, window: int, n_buckets: int):
        self.docs, self.window = docs, window
        self.text = b"".join(docs["text"].to_pylist())
        self.offsets = lengths_to_offsets(byte_lengths(docs["text"]))
        start, anchor = self._scan()
        count = gaps(start, len(self.text) - window + 1)
        row = np.repeat(
            np.arange(len(docs)), np.diff(np.searchsorted(start, self.offsets))
        )
        within_doc = start + window <= self.offsets[row + 1]
        self.start = start[within_doc]
        self.count = count[within_doc]
        self.row = row[within_doc]

        self.doc_id = docs["doc_id"].to_numpy()[self.row]
        self.block = (self.start - self.offsets[self.row]) // BLOCK_SIZE
        owner = mix64(mix64(self.doc_id) + self.block.astype(np.uint64)).astype(
            np.int32
        )
        # An anchor's upper 32 bits identify its bucket, so a claim only stores the lower 32 bits.
        anchor = (mix64(anchor[within_doc]) % np.uint64(n_buckets << 32)).view(np.int64)
        self.by_anchor = anchor.argsort()
        self.firsts, self.holders = find_runs(anchor[self.by_anchor])
        self.anchors = anchor[self.by_anchor[self.firsts]]
        self.owners = np.minimum.reduceat(owner[self.by_anchor], self.firsts)

    def _scan(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and anchor of every run, including runs that cross document boundaries."""
        text = np.frombuffer(self.text, np.uint8)
        n_windows = np.diff(self.offsets) - self.window + 1
        is_boundary = np.zeros(len(text), bool)
        n_blocks = (n_windows - 1) // BLOCK_SIZE + 1
        is_boundary[
            self.offsets[:-1].repeat(n_blocks)
            + BLOCK_SIZE * concat_ranges(np.zeros_like(n_blocks), n_blocks)
        ] = True
        is_boundary[self.offsets[:-1] + n_windows] = True
        starts, anchors = [], []
        for offset in range(0, len(text) - self.window + 1, _WINDOW_BATCH_SIZE):
            batch_anchors = compute_window_anchors(
                text[offset:][: _WINDOW_BATCH_SIZE + self.window - 1], self.window
            )
            run_starts = np.flatnonzero(
                run_start_mask(batch_anchors)
                | is_boundary[offset : offset + len(batch_anchors)]
            )
            starts.append(offset + run_starts)
            anchors.append(batch_anchors[run_starts])
        return np.concatenate(starts), np.concatenate(anchors)

    def claims(self) -> pa.Table:
        """Return one row per bucket with this group's anchors and the minimum local owner of each."""
        bucket_starts, sizes = find_runs(self.anchors >> 32)
        return pa.table(
            {
                "bucket": self.anchors[bucket_starts] >> 32,
                "group": pa.repeat(self.docs["group"][0], len(bucket_starts)),
                "anchors": to_list_array(self.anchors.astype(np.int32), sizes),
                "owners": to_list_array(self.owners, sizes),
            }
        )

    def passages(self, anchor_owners: pa.Table) -> pa.Table:
        """Extract runs whose anchor also occurs in another group or another document in this group."""
        doc_id = self.doc_id[self.by_anchor]
        is_shared = np.minimum.reduceat(doc_id, self.firsts) < np.maximum.reduceat(
            doc_id, self.firsts
        )
        resolved_idx = np.searchsorted(
            self.anchors, _flatten_to_numpy(anchor_owners["anchors"])
        )
        owners = self.owners.copy()
        is_shared[resolved_idx], owners[resolved_idx] = True, _flatten_to_numpy(
            anchor_owners["owners"]
        )

        anchor_idx = np.empty_like(self.by_anchor)
        anchor_idx[self.by_anchor] = np.repeat(
            np.arange(len(self.anchors)), self.holders
        )
        shared_runs = np.flatnonzero(is_shared[anchor_idx])
        owner = owners[anchor_idx[shared_runs]]
        segment_id = shared_runs - np.arange(len(shared_runs))
        passage_starts, sizes = find_runs(
            owner, segment_id, self.row[shared_runs], self.block[shared_runs]
        )
        first_run = shared_runs[passage_starts]
        last_run = shared_runs[passage_starts + sizes - 1]
        start = self.start[first_run]
        end = self.start[last_run] + self.count[last_run] + self.window - 1
        passage_bytes = pa.array(
            [self.text[a:b] for a, b in zip(start, end)], pa.binary()
        )
        keys = self.docs.select(DOC_KEY).take(self.row[first_run]).columns
        columns = [
            *keys,
            owner[passage_starts],
            start - self.offsets[self.row[first_run]],
            passage_bytes,
        ]
        return pa.table(columns, names=[*DOC_KEY, "owner", "start", "bytes"])


def _resolve_anchor_owners(claims: pa.Table) -> pa.Table:
    """Return, for each group, the minimum owner of every anchor it shares with another group."""
    anchor = _flatten_to_numpy(claims["anchors"]).view(np.uint32)
    owner = _flatten_to_numpy(claims["owners"])
    order = anchor.argsort()
    run_starts, claim_counts = find_runs(anchor[order])
    is_shared = np.empty(len(anchor), bool)
    min_owner = np.empty_like(owner)
    is_shared[order] = np.repeat(claim_counts > 1, claim_counts)
    min_owner[order] = np.repeat(
        np.minimum.reduceat(owner[order], run_starts), claim_counts
    )
    offsets = lengths_to_offsets(pc.list_value_length(claims["anchors"]).to_numpy())
    sizes = np.diff(lengths_to_offsets(is_shared)[offsets])
    full_anchors = claims["bucket"][0].as_py() << 32 | anchor[is_shared].astype(
        np.int64
    )
    columns = [
        claims["group"],
        to_list_array(full_anchors, sizes),
        to_list_array(min_owner[is_shared], sizes),
    ]
    return pa.table(columns, names=["group", "anchors", "owners"]).filter(sizes > 0)


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()
