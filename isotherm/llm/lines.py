"""Line-level deduplication of boilerplate shared by many documents, such as menus and licences.

Only hashes are shuffled. They are range-partitioned and sorted by hash, document and position, so
the first document of each run keeps the line, and a very frequent line spans multiple partitions
instead of causing skew. The result is one run-length encoded bitmap per document, which can be
stored and applied to the text later.

Texts are split on line feeds; a null or empty text is one empty line. Two lines are duplicates if
they are equal after stripping ASCII whitespace and lowercasing A to Z.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotherm.llm.arrays import byte_lengths, run_start_mask, slice_by_size
from isotherm.llm.documents import DOC_KEY, key_columns, utf8_bytes, join_annotations
from isotherm.sources.workspace import materialize, release

# The two halves of a 128-bit hash. A 64-bit hash would start colliding at a few billion lines.
_HASH_COLUMNS = ["high", "low"]
_OCCURRENCE_SCHEMA = "high LONG, low LONG, doc_id LONG, text_hash LONG, position INT"


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = 20, min_documents: int = 3
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `n_dropped` and `keep` for each document with lines to drop.

    A line of at least `min_chars` code points that occurs in at least `min_documents` documents is
    kept only in the one with the largest `doc_id`, which retains all its occurrences. See
    `decode_bitmap` for the format of `keep`. Rows with a null id are ignored, and rows with the
    same id count as one document.
    """
    hashed = docs.select(*key_columns(), utf8_bytes().alias("text")).filter(
        F.col("doc_id").isNotNull()
    )
    # Materialize so that the range partitioner's sampling pass does not read the texts again.
    hashed = materialize(
        hashed.mapInArrow(partial(_hash_lines, min_chars), _OCCURRENCE_SCHEMA)
    )
    sort_keys = [*_HASH_COLUMNS, F.desc("doc_id"), "position"]
    partitioned = hashed.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    scan_partition = partial(_scan_duplicate_lines, max(min_documents, 2))
    candidates = materialize(
        partitioned.mapInArrow(scan_partition, f"{_OCCURRENCE_SCHEMA}, certain BOOLEAN")
    )
    release(hashed)

    # A line has at most `min_documents` unresolved documents per partition that it spans.
    line_window = Window.partitionBy(_HASH_COLUMNS)
    boundary_duplicates = (
        candidates.filter(~F.col("certain"))
        .withColumn("rank", F.dense_rank().over(line_window.orderBy(F.desc("doc_id"))))
        .withColumn("holders", F.max("rank").over(line_window))
        .filter((F.col("rank") > 1) & (F.col("holders") >= min_documents))
    )
    dropped = candidates.filter("certain").unionByName(
        boundary_duplicates.select(candidates.columns)
    )
    dropped = dropped.groupBy(DOC_KEY).agg(
        F.sort_array(F.collect_set("position")).alias("at")
    )
    bitmap = F.arrow_udf(_encode_bitmaps, "BINARY")("at")
    return dropped.select(
        *DOC_KEY, F.size("at").cast("long").alias("n_dropped"), bitmap.alias("keep")
    )


def apply_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, with_counts: bool = False
) -> DataFrame:
    """Return all rows with the dropped lines removed from `text`. A null text stays null.

    `with_counts` adds `n_lines`, the original line count, and `n_dropped`.
    """
    decoded = bitmaps.withColumn(
        "keep", F.arrow_udf(_decode_bitmaps, "ARRAY<BOOLEAN>")("keep")
    )
    lines = F.split(F.coalesce("doc.text", F.lit("")), "\n")
    kept_lines = F.filter(
        lines, lambda _, position: F.coalesce(F.get("keep", position), F.lit(True))
    )
    text = F.when(F.isnull("keep"), F.col("doc.text")).otherwise(
        F.array_join(kept_lines, "\n")
    )
    doc = F.col("doc").withField("text", text)
    if with_counts:
        n_lines = F.size(lines).cast("long")
        doc = doc.withField("n_lines", n_lines).withField(
            "n_dropped", F.zeroifnull("n_dropped")
        )
    return join_annotations(docs, decoded).select(doc.alias("doc")).select("doc.*")


def encode_bitmap(dropped: list[int]) -> bytes:
    """Encode the ascending positions of dropped lines as a run-length bitmap."""
    run_lengths, run_end = [], 0
    for position in dropped:
        if position > run_end or not run_lengths:
            run_lengths += [position - run_end, 0]
        run_lengths[-1] += 1
        run_end = position + 1
    encoded = bytearray()
    for length in run_lengths:
        while length >= 0x80:
            encoded.append(length & 0x7F | 0x80)
            length >>= 7
        encoded.append(length)
    return bytes(encoded)


def decode_bitmap(bitmap: bytes) -> list[bool]:
    """Decode a bitmap into one keep flag per line, up to the last dropped line.

    A bitmap stores the lengths of alternating runs of kept and dropped lines as LEB128 integers,
    starting with a kept run. Lines after the last run are kept.
    """
    flags, keep, length, shift = [], True, 0, 0
    for byte in bitmap:
        length = length | (byte & 0x7F) << shift
        shift = shift + 7
        if byte < 0x80:
            flags += [keep] * length
            keep, length, shift = not keep, 0, 0
    return flags


def _hash_lines(
    min_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_size(byte_lengths(batch["text"]), 2**22):
            digests, rows, positions = [], [], []
            for row, text in enumerate(batch["text"][chunk].to_pylist(), chunk.start):
                for position, line in enumerate(
                    map(bytes.strip, text.lower().split(b"\n"))
                ):
                    if (
                        len(line) >= 4 * min_chars
                        or len(line.decode(errors="replace")) >= min_chars
                    ):
                        digests.append(xxhash.xxh3_128_digest(line))
                        rows.append(row)
                        positions.append(position)
            halves = np.frombuffer(b"".join(digests), np.int64)
            doc_keys = batch.select(DOC_KEY).take(pa.array(rows, pa.int64()))
            columns = [
                halves[::2],
                halves[1::2],
                *doc_keys.columns,
                pa.array(positions, pa.int32()),
            ]
            yield pa.record_batch(columns, names=[*_HASH_COLUMNS, *DOC_KEY, "position"])


def _scan_duplicate_lines(
    needed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the confirmed duplicates (`certain`) and unresolved occurrences of a sorted partition.

    The first and last line may continue in adjacent partitions, so their first `needed` documents
    stay unresolved. Only the current line's first `needed` documents are buffered between batches.
    """
    buffered, first_hash = None, None
    for batch in batches:
        if buffered is not None:
            batch = pa.concat_batches([buffered, batch])
        high, low, doc_id = (
            batch[name].to_numpy() for name in (*_HASH_COLUMNS, "doc_id")
        )
        first_hash = first_hash or (high[0], low[0])
        is_new_line = run_start_mask(high, low)
        line_ids = np.cumsum(is_new_line) - 1
        cumulative_docs = np.cumsum(is_new_line | run_start_mask(doc_id))
        rank = cumulative_docs - cumulative_docs[is_new_line][line_ids] + 1
        doc_counts = np.maximum.reduceat(rank, np.flatnonzero(is_new_line))[line_ids]
        is_pending = (rank <= needed) & (line_ids == line_ids[-1])
        is_unresolved = (
            (rank <= needed) & (high == first_hash[0]) & (low == first_hash[1])
        )
        is_duplicate = (rank > 1) & (doc_counts >= needed)
        flagged = batch.append_column("certain", pa.array(~is_unresolved))
        yield flagged.filter((is_duplicate | is_unresolved) & ~is_pending)
        buffered = batch.filter(is_pending)
    if buffered is not None:
        yield buffered.append_column("certain", pa.repeat(False, len(buffered)))


def _encode_bitmaps(dropped: pa.Array) -> pa.Array:
    return pa.array(map(encode_bitmap, dropped.to_pylist()), pa.binary())


def _decode_bitmaps(bitmaps: pa.Array) -> pa.Array:
    return pa.array(map(decode_bitmap, bitmaps.to_pylist()), pa.list_(pa.bool_()))
