"""Exact substring deduplication across documents using suffix arrays.

Candidate duplicate text from `passages` is co-located in shards of bounded size. Identical windows
of `min_bytes` are adjacent in a shard's suffix array, and only those in the earliest document are
kept. Skewed `owner` keys are salted across several shards. Their locally earliest windows are then
compared in one additional shuffle, so the result stays exact.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions.evaluation import evaluate_once
from isotherm.llm.arrays import (
    byte_lengths,
    gaps,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from isotherm.llm.documents import DOC_KEY, utf8_bytes, join_annotations
from isotherm.llm.passages import find_shared_passages
from isotherm.llm.suffixes import shares_prefix_with_previous, build_suffix_array
from isotherm.operators.joins import join_lookup, lane
from isotherm.session import settings_applied, task_count
from isotherm.sources.workspace import materialize, release

_SPAN_RESULT_SCHEMA = (
    "doc_id LONG, text_hash LONG, start LONG, end LONG, undecided BINARY"
)

# Routing passages shuffles roughly the whole corpus, so delete shuffle files without waiting for GC.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def find_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 50,
    shard_bytes: int = 2**20,
    group_bytes: int = 2**23,
) -> DataFrame:
    """Return `doc_id`, `text_hash` and `spans` for each document with duplicate substrings.

    Spans (`start`, exclusive `end`, in UTF-8 bytes) are the maximal ranges covered by substrings of
    `min_bytes` that also occur in a document with a smaller `doc_id`. All matching uses the original
    input. Repeats within one `doc_id` and rows with a null id are ignored.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    with settings_applied(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        passages = materialize(find_shared_passages(docs, min_bytes, group_bytes))
    shards = _assign_shards(passages, shard_bytes).groupBy("shard")
    spans = materialize(
        shards.applyInArrow(
            lambda shard: _search(shard, min_bytes), _SPAN_RESULT_SCHEMA
        )
    )
    release(passages)

    # Each shard reports a given undecided window for only one document.
    min_doc_id = F.min("doc_id").over(Window.partitionBy("undecided"))
    cross_shard_spans = spans.filter(F.col("undecided").isNotNull()).withColumn(
        "earliest", min_doc_id
    )
    cross_shard_spans = cross_shard_spans.filter(
        F.col("doc_id") > F.col("earliest")
    ).drop("earliest")
    return _merge_spans(
        spans.filter(F.col("undecided").isNull()).unionByName(cross_shard_spans)
    )


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add `kept` (the text with its spans removed) and `n_spans` to every row.

    `kept` is binary because a span boundary may split a multibyte character. It is empty for null text.
    """
    stripped_text = evaluate_once(utf8_bytes("doc.text"), _strip_spans)
    n_spans = F.zeroifnull(F.array_size("spans")).cast("long")
    doc = F.col("doc").withField("kept", stripped_text).withField("n_spans", n_spans)
    return join_annotations(docs, spans).select(doc.alias("doc")).select("doc.*")


def _assign_shards(passages: DataFrame, shard_bytes: int) -> DataFrame:
    """Assign each passage a `shard` and a `split` flag marking owners that are salted across shards."""
    sizes = materialize(
        passages.groupBy("owner").agg(F.sum(F.length("bytes")).alias("size"))
    )
    (total_bytes,) = sizes.agg(F.zeroifnull(F.sum("size"))).first()
    n_shards = max(
        task_count(passages.sparkSession), math.ceil(total_bytes / shard_bytes)
    )
    # Several salt buckets may hash to the same shard, so size each as a fraction of a shard.
    salt_counts = sizes.select(
        "owner", F.ceil(4 * F.col("size") / shard_bytes).alias("lanes")
    )
    salted = join_lookup(
        passages, salt_counts.filter(F.col("lanes") > 1), ["owner"], "left"
    )
    salted = salted.withColumn("lane", lane([*DOC_KEY, "start"], F.col("lanes")))
    shard = lane(["owner", "lane"], n_shards)
    is_split = F.col("lanes").isNotNull()
    return salted.select(
        *DOC_KEY, "start", "bytes", shard.alias("shard"), is_split.alias("split")
    )


def _search(shard: pa.Table, min_bytes: int) -> pa.Table:
    """Return a shard's spans that occur in earlier documents, plus windows to check across shards."""
    doc_id = shard["doc_id"].to_numpy()
    start = shard["start"].to_numpy()
    # Deduplicate passages so each is indexed only once in the suffix array.
    encoded = shard["bytes"].combine_chunks().dictionary_encode()
    passage_ids = encoded.indices.to_numpy()
    lengths = byte_lengths(encoded.dictionary)
    text = b"".join(encoded.dictionary.to_pylist())
    passage_min_doc = np.full(len(lengths), np.iinfo(np.int64).max)
    np.minimum.at(passage_min_doc, passage_ids, doc_id)
    window_min_doc = _min_doc_per_window(
        np.frombuffer(text, np.uint8), lengths, passage_min_doc, min_bytes
    )

    window_counts = lengths[passage_ids] - min_bytes + 1
    offsets = lengths_to_offsets(lengths)[passage_ids]
    rows = np.repeat(np.arange(len(shard)), window_counts)
    positions = concat_ranges(offsets, window_counts)
    is_duplicate = window_min_doc[positions] < doc_id[rows]
    duplicates = np.flatnonzero(is_duplicate)
    run_starts, run_lengths = find_runs(
        rows[duplicates], duplicates - np.arange(len(duplicates))
    )
    undecided = np.flatnonzero(~is_duplicate & shard["split"].to_numpy()[rows])

    indices = np.concatenate([duplicates[run_starts], undecided])
    begin = positions[indices] + (start - offsets)[rows[indices]]
    end = begin + min_bytes + np.pad(run_lengths - 1, (0, len(undecided)))
    windows = [None] * len(run_starts) + [
        text[p : p + min_bytes] for p in positions[undecided].tolist()
    ]
    columns = [
        *shard.select(DOC_KEY).take(rows[indices]).columns,
        begin,
        end,
        pa.array(windows, pa.binary()),
    ]
    return pa.table(columns, names=[*DOC_KEY, "start", "end", "undecided"])


def _min_doc_per_window(
    text: np.ndarray, lengths: np.ndarray, doc_ids: np.ndarray, min_bytes: int
) -> np.ndarray:
    """Return the smallest `doc_id` containing each within-passage window, indexed by start offset."""
    in_bounds = np.ones(len(text), bool)
    in_bounds[
        concat_ranges(
            np.cumsum(lengths) - min_bytes + 1, np.full_like(lengths, min_bytes - 1)
        )
    ] = False
    suffixes = build_suffix_array(text)
    suffixes = suffixes[in_bounds[suffixes]].astype(np.intp)
    group_starts = np.flatnonzero(
        ~shares_prefix_with_previous(text, suffixes, min_bytes)
    )
    window_min_doc = np.repeat(doc_ids, lengths)
    group_min_doc = np.minimum.reduceat(window_min_doc[suffixes], group_starts)
    window_min_doc[suffixes] = group_min_doc.repeat(gaps(group_starts, len(suffixes)))
    return window_min_doc


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted `spans` array per document."""
    doc_window = Window.partitionBy(DOC_KEY).orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("opens").over(doc_window))
        .groupBy(*DOC_KEY, "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(DOC_KEY)
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def _strip_spans(text: Column) -> Column:
    starts = F.array_prepend("spans.end", 0)
    ends = F.array_append("spans.start", F.length(text))
    # `array_join` only accepts strings. The casts neither validate nor modify the bytes.
    parts = F.zip_with(
        starts, ends, lambda a, b: F.substring(text, a + 1, b - a).cast("string")
    )
    return F.coalesce(F.array_join(parts, "").cast("binary"), text)
