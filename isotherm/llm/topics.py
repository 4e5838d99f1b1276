"""Coarse topic clustering of an unlabelled corpus, for use as a data mixing dimension.

Each text is represented as a hashed bag of words. Spherical k-means runs on each bag's residuals
from its language mean, because clustering the raw bags would only separate the languages.
The bags are materialized once; the means and each k-means iteration aggregate over all of them.
"""

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.llm.arrays import byte_lengths, lengths_to_offsets
from isotherm.llm.documents import utf8_bytes
from isotherm.llm.vectors import spherical_kmeans, normalize_rows
from isotherm.sources.workspace import materialize, release

NUM_BUCKETS = 1024

# Bags are stored sparsely, with entries only for non-empty buckets.
_BAG_ENTRY_DTYPE = np.dtype([("bucket", "<u2"), ("count", "<u4")])
_ROW_BATCH_SIZE = 128

LanguageMeans = dict[str | None, np.ndarray]


@dataclass(frozen=True)
class TopicModel:
    """Topic centres and per-language mean word frequencies, with the global mean keyed by None."""

    means: LanguageMeans
    centres: np.ndarray


def fit(
    docs: DataFrame,
    n_topics: int = 8,
    sample_texts: int = 2_000,
    tolerance: float = 1e-4,
) -> TopicModel:
    """Fit up to `n_topics` topics on all texts that contain words, deduplicated within each language.

    A hash-based sample of `sample_texts` texts is used only to initialize the centres. They are
    then refined on all texts until the mean cosine similarity improves by less than `tolerance`.
    """
    bag = F.arrow_udf(_build_bags_of_words, "BINARY")(utf8_bytes()).alias("bag")
    all_bags = materialize(
        docs.select("lang", F.xxhash64("text").alias("lot"), bag).distinct()
    )
    bags = all_bags.filter(F.length("bag") > 0)
    means = _compute_mean_bags(bags)
    centres = _init_centres(bags, means, n_topics, sample_texts)
    similarity = -np.inf
    while len(sums := _sum_by_centre(bags, means, centres)):
        prev_similarity = similarity
        similarity = sums[:, -2].sum() / sums[:, -1].sum()
        centres = normalize_rows(sums[:, :NUM_BUCKETS])
        if similarity - prev_similarity < tolerance:
            break
    release(all_bags)
    return TopicModel(means, centres)


def with_topics(docs: DataFrame, model: TopicModel) -> DataFrame:
    """Add `topic` (0-based; null for texts with no words) and `n_words`. Ties go to the lowest topic."""
    assign = F.arrow_udf(
        lambda text, lang: _assign_topics(model, text, lang), "topic INT, n_words LONG"
    )
    prediction = assign(utf8_bytes(), "lang")
    return docs.withColumns(
        {"topic": prediction["topic"], "n_words": prediction["n_words"]}
    )


def _count_words_by_bucket(text: bytes) -> np.ndarray:
    """Count a text's words per hash bucket."""
    words = text.lower().split()
    buckets = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % NUM_BUCKETS
    return np.bincount(buckets, minlength=NUM_BUCKETS)


def _pearson_residuals(bag: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """Compute smoothed Pearson residuals, so that neither common nor unseen words dominate."""
    return (bag - mean) / np.sqrt(mean + 1 / NUM_BUCKETS)


def _build_bags_of_words(texts: pa.Array) -> pa.Array:
    bags = []
    for text in texts:
        counts = _count_words_by_bucket(text.as_py())
        (buckets,) = counts.nonzero()
        entries = np.empty(len(buckets), _BAG_ENTRY_DTYPE)
        entries["bucket"], entries["count"] = buckets, counts[buckets]
        bags.append(entries.tobytes())
    return pa.array(bags, pa.binary())


def _iter_language_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield sparse single-language blocks of bags as (language, rows, buckets, relative frequencies)."""
    for batch in batches:
        langs = batch["lang"].dictionary_encode(null_encoding="encode")
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            lang_bags = batch["bag"].filter(langs.indices.to_numpy() == code)
            for start in range(0, len(lang_bags), _ROW_BATCH_SIZE):
                bags = lang_bags[start : start + _ROW_BATCH_SIZE]
                entries = np.frombuffer(
                    b"".join(bags.to_numpy(zero_copy_only=False)), _BAG_ENTRY_DTYPE
                )
                sizes = byte_lengths(bags) // _BAG_ENTRY_DTYPE.itemsize
                counts = entries["count"].astype(float)
                frequencies = counts / np.add.reduceat(
                    counts, lengths_to_offsets(sizes)[:-1]
                ).repeat(sizes)
                rows = np.arange(len(bags)).repeat(sizes)
                yield lang, rows, entries["bucket"].astype(np.int64), frequencies


def _iter_residuals(
    batches: Iterable[pa.RecordBatch], means: LanguageMeans
) -> Iterator[np.ndarray]:
    for lang, rows, buckets, frequencies in _iter_language_blocks(batches):
        residuals = np.tile(
            _pearson_residuals(np.zeros(NUM_BUCKETS), means[lang]), rows[-1] + 1
        )
        residuals[rows * NUM_BUCKETS + buckets] = _pearson_residuals(
            frequencies, means[lang].take(buckets)
        )
        yield residuals.reshape(-1, NUM_BUCKETS)


def _merge_partial_sums(partial_sums: DataFrame) -> dict:
    """Sum the per-task `sums` arrays element-wise by `key` and collect the totals to the driver."""
    elements = partial_sums.select("key", F.posexplode("sums")).groupBy("key", "pos")
    elements = elements.agg(F.sum("col").alias("total")).toArrow().sort_by("pos")
    totals = elements.group_by("key", use_threads=False).aggregate([("total", "list")])
    return dict(zip(totals["key"].to_pylist(), totals["total_list"].to_numpy()))


def _compute_mean_bags(bags: DataFrame) -> LanguageMeans:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(lambda: np.zeros(NUM_BUCKETS + 1))
        for lang, rows, buckets, frequencies in _iter_language_blocks(batches):
            sums[lang] += np.append(
                np.bincount(buckets, frequencies, NUM_BUCKETS), rows[-1] + 1
            )
        if sums:
            yield pa.record_batch(
                {"key": pa.array([*sums], pa.string()), "sums": [*sums.values()]}
            )

    sums = _merge_partial_sums(
        bags["lang", "bag"].mapInArrow(sum_partition, "key STRING, sums ARRAY<DOUBLE>")
    )
    sums[None] = sum(sums.values(), np.zeros(NUM_BUCKETS + 1))
    return {
        lang: total[:NUM_BUCKETS] / max(total[-1], 1) for lang, total in sums.items()
    }


def _init_centres(
    bags: DataFrame, means: LanguageMeans, k: int, sample_size: int
) -> np.ndarray:
    sample_hashes = bags.select("lot").distinct().orderBy("lot").limit(sample_size)
    sample = bags.filter(
        F.col("lot") <= sample_hashes.agg(F.max("lot")).first()[0]
    ).toArrow()
    if not len(sample):
        return np.zeros((1, NUM_BUCKETS))
    # Single-row batches preserve hash order, which keeps the languages interleaved.
    rows = sample.sort_by([("lot", "ascending"), ("lang", "ascending")]).to_batches(1)
    return spherical_kmeans(
        normalize_rows(np.vstack([*_iter_residuals(rows, means)])), k
    )


def _sum_by_centre(
    bags: DataFrame, means: LanguageMeans, centres: np.ndarray
) -> np.ndarray:
    """Return one row per non-empty cluster: summed unit vectors, summed similarity and bag count."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cluster_ids = np.arange(len(centres))
        sums = np.zeros((len(centres), NUM_BUCKETS + 2))
        for residuals in _iter_residuals(batches, means):
            norms = np.sqrt(np.vecdot(residuals, residuals))
            scores = residuals @ centres.T
            membership = cluster_ids[:, None] == scores.argmax(axis=1)
            weights = membership / np.where(norms > 0, norms, 1)
            sums[:, :NUM_BUCKETS] += weights @ residuals
            sums[:, -2] += weights @ scores.max(axis=1)
            sums[:, -1] += membership.sum(axis=1)
        yield pa.record_batch({"key": cluster_ids, "sums": [*sums]}).filter(
            sums[:, -1] > 0
        )

    sums = _merge_partial_sums(
        bags["lang", "bag"].mapInArrow(sum_partition, "key LONG, sums ARRAY<DOUBLE>")
    )
    return np.array([sums[cluster_id] for cluster_id in sorted(sums)])


def _assign_topics(model: TopicModel, texts: pa.Array, langs: pa.Array) -> pa.Array:
    predictions = []
    for text, lang in zip(texts, langs.to_pylist()):
        counts = _count_words_by_bucket(text.as_py())
        n_words = int(counts.sum())
        bag = counts / max(n_words, 1)
        scores = model.centres @ _pearson_residuals(
            bag, model.means.get(lang, model.means[None])
        )
        predictions.append((scores.argmax() if n_words else None, n_words))
    return pa.array(
        predictions, pa.struct([("topic", pa.int32()), ("n_words", pa.int64())])
    )
