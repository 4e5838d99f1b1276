"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. All filters use the same size and hash
functions, so they are stored transposed: a slot holds one bit per language, and the AND of an
n-gram's slots is the set of languages that contain it. A text's hits are counted per language and
corrected for the filter's false positive rate, and the language with the most hits is predicted.
Languages share alphabets, so only the longer n-grams confirm that a text is in that language.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotherm.llm.arrays import GOLDEN_RATIO_64, byte_lengths, mix64, slice_by_size
from isotherm.llm.documents import deterministic_uniform, utf8_bytes
from isotherm.session import task_count
from isotherm.sources.workspace import materialize, release

UNDETERMINED = "und"
NGRAM_ORDERS = (1, 3, 5)
LONG_NGRAM_ORDERS = NGRAM_ORDERS[1:]

# Required fraction of a language's median coverage; allows for names, code and quotations.
_MEDIAN_COVERAGE_FACTOR = 0.5

# The model uses NUM_SLOTS / 8 bytes per language, so at most 64 MiB in total.
SLOT_BITS = 20
NUM_SLOTS = 2**SLOT_BITS
NUM_HASHES = 3
MAX_LANGUAGES = 512

_WINDOW_CHARS = 2**16
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters: bit `i % 8` of `planes[i // 8, slot]` belongs to `languages[i]`.

    `bars` maps each language to its coverage threshold, the fraction of a text's long n-grams that
    its filter must contain.
    """

    languages: tuple[str, ...]
    planes: np.ndarray
    false_positive_rates: np.ndarray
    bars: dict[str, float] = field(default_factory=dict)

    def shares(
        self,
        texts: list[str],
        orders: tuple[int, ...] = NGRAM_ORDERS,
        strict: bool = False,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram coverage per text and language, and the n-gram count per text."""
        histograms = np.zeros((len(self.planes), len(texts) * 256), np.int64)
        for text_ids, ngrams in _iter_ngram_hashes(texts, orders, strict):
            slots = _get_bloom_slots(ngrams)
            for plane, histogram in zip(self.planes, histograms):
                masks = np.bitwise_and.reduce([plane.take(probe) for probe in slots])
                histogram += np.bincount(
                    text_ids * 256 + masks, minlength=len(histogram)
                )
        histograms = histograms.reshape(len(self.planes), len(texts), 256)
        hits = np.hstack(histograms @ _BITS_OF_BYTE.astype(float))[
            :, : len(self.languages)
        ]
        totals = histograms[0].sum(axis=1)
        fp_rates = self.false_positive_rates
        return (hits / np.maximum(totals, 1)[:, None] - fp_rates) / (
            1 - fp_rates
        ), totals


def train_language_filters(
    labelled: DataFrame,
    texts_per_language: int = 2_000,
    ngrams_per_language: int = 100_000,
    min_relative_frequency: float = 0.2,
) -> LanguageFilters:
    """Train a Bloom filter per language on the rows that have both `text` and `lang`.

    Each language is trained on at most `texts_per_language` distinct, untruncated texts, sampled by
    hash. An n-gram qualifies if its frequency is at least `min_relative_frequency` times its
    highest frequency in any language, so quotations and mislabelled rows do not pollute the filter.
    Of those, the `ngrams_per_language` most frequent are stored.

    To set the coverage thresholds (`bars`), every fifth text of a language is held out and scored
    by filters trained on the rest. A language with too few texts falls back to the lowest
    threshold of the other languages, or 0 if there is none.
    """
    sample = materialize(_sample_texts(labelled, texts_per_language))
    is_holdout = F.col("rank") % 5 == 2
    params = (ngrams_per_language, min_relative_frequency)
    filters = _fit_filters(sample, *params)
    thresholds = _compute_thresholds(
        sample.filter(is_holdout), _fit_filters(sample.filter(~is_holdout), *params)
    )
    release(sample)
    min_threshold = min(thresholds.values(), default=0.0)
    return replace(
        filters, bars=dict.fromkeys(filters.languages, min_threshold) | thresholds
    )


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add `lang_pred` and `score`, the fraction of all the text's n-grams in that language's filter.

    Null texts and texts without letters get `und` with score 0, as do all texts if no language was
    trained. Ties go to the language that sorts first. Requires no shuffle.
    """
    prediction = _make_classify_udf(filters)(utf8_bytes())
    return docs.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def filter_known_languages(
    docs: DataFrame, filters: LanguageFilters, min_score: float = 0.3
) -> DataFrame:
    """Return the rows whose text is in one of the trained languages, unchanged.

    The coverage of the text's 3- and 5-grams must reach the predicted language's threshold, minus
    one standard error to avoid penalizing short texts. The score must also be at least `min_score`,
    which rejects unknown scripts even when the threshold is low.
    """
    prediction = _make_coverage_udf(filters)(utf8_bytes())
    is_identified = (prediction["lang"] != UNDETERMINED) & (
        prediction["score"] >= min_score
    )
    return docs.filter(is_identified & (prediction["known"] >= prediction["needed"]))


def _fit_filters(
    sample: DataFrame, ngrams_per_language: int, min_relative_frequency: float
) -> LanguageFilters:
    counts = sample.mapInArrow(_count_ngrams, "lang STRING, gram LONG, n LONG")
    counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    # Window partitions are bounded: by sample size for `lang`, and by language count for `gram`.
    lang_window = Window.partitionBy("lang")
    typical_ngrams = (
        counts.withColumn("rate", F.col("n") / F.sum("n").over(lang_window))
        .withColumn("top_rate", F.max("rate").over(Window.partitionBy("gram")))
        .filter(F.col("rate") >= min_relative_frequency * F.col("top_rate"))
        .select("lang", "gram", "n")
    )

    def build_filter(ngrams: pa.Table) -> pa.Table:
        top_ngrams = ngrams.sort_by([("n", "descending"), ("gram", "ascending")])[
            :ngrams_per_language
        ]
        bits = np.zeros(NUM_SLOTS, bool)
        bits[np.concatenate(_get_bloom_slots(top_ngrams["gram"].to_numpy()))] = True
        return pa.table(
            {"lang": ngrams["lang"][:1], "bits": [np.packbits(bits).tobytes()]}
        )

    filters = typical_ngrams.groupBy("lang").applyInArrow(
        build_filter, "lang STRING, bits BINARY"
    )
    return _build_bit_sliced_filters(dict(sorted(filters.collect())))


def _compute_thresholds(
    holdout: DataFrame, filters: LanguageFilters
) -> dict[str, float]:
    """Return each language's median coverage, scaled by `_MEDIAN_COVERAGE_FACTOR`.

    Only correctly classified texts count. The median is used because it is robust to noisy texts.
    """
    scored = holdout.select(
        "lang", _make_coverage_udf(filters)("text").alias("verdict")
    )
    coverage = F.when(F.col("verdict.lang") == F.col("lang"), F.col("verdict.known"))
    thresholds = scored.groupBy("lang").agg(
        (_MEDIAN_COVERAGE_FACTOR * F.median(coverage)).alias("bar")
    )
    return dict(thresholds.dropna().collect())


def _sample_texts(labelled: DataFrame, size: int) -> DataFrame:
    texts = labelled.select("lang", utf8_bytes().alias("text")).filter(
        F.col("lang").isNotNull() & (F.length("text") > 0)
    )
    texts = texts.withColumn("lot", deterministic_uniform("text", seed=0))
    lang_counts = texts.groupBy("lang").agg(F.approx_count_distinct("lot"))
    lang_counts = lang_counts.limit(MAX_LANGUAGES + 1).collect()
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"cannot learn more than {MAX_LANGUAGES} languages")
    # Downsample first to avoid ranking all texts of a large language in a single task.
    rates = F.create_map(
        *(F.lit(x) for lang, n in lang_counts for x in (lang, 1.25 * size / n))
    )
    downsampled = texts.filter(
        F.col("lot") < rates.cast("MAP<STRING, DOUBLE>")[F.col("lang")]
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("lot"))
    sample = (
        downsampled.distinct().withColumn("rank", rank).filter(F.col("rank") <= size)
    )
    return sample.repartition(task_count(labelled.sparkSession), "lot").drop("lot")


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.sort_by("lang")
        for chunk in slice_by_size(byte_lengths(batch["text"]), 2**20):
            texts_by_lang: dict[str, list[str]] = {}
            for lang, text in zip(
                batch["lang"][chunk].to_pylist(), _decode_texts(batch["text"][chunk])
            ):
                texts_by_lang.setdefault(lang, []).append(text)
            for lang, texts in texts_by_lang.items():
                all_ngrams = np.concatenate(
                    [ngrams for _, ngrams in _iter_ngram_hashes(texts)]
                )
                ngrams, counts = np.unique(all_ngrams, return_counts=True)
                columns = {
                    "lang": pa.repeat(lang, len(ngrams)),
                    "gram": ngrams,
                    "n": counts,
                }
                yield pa.record_batch(columns)


def _build_bit_sliced_filters(filters: dict[str, bytes]) -> LanguageFilters:
    planes = np.zeros(((len(filters) + 7) // 8, NUM_SLOTS), np.uint8)
    fp_rates = np.zeros(len(filters))
    for i, packed in enumerate(filters.values()):
        bits = np.unpackbits(np.frombuffer(packed, np.uint8))
        planes[i // 8] |= bits << (i % 8)
        fp_rates[i] = bits.mean() ** NUM_HASHES
    return LanguageFilters(tuple(filters), planes, fp_rates)


def _make_classify_udf(filters: LanguageFilters):
    return F.arrow_udf(
        lambda texts: _classify(filters, texts), "lang STRING, score DOUBLE"
    )


def _classify(filters: LanguageFilters, texts: pa.Array) -> pa.Array:
    lang_ids = np.full(len(texts), len(filters.languages))
    scores = np.zeros(len(texts))
    if filters.languages:
        # Each text also needs a 256-bin histogram, regardless of its length.
        for chunk in slice_by_size(byte_lengths(texts) + 256, _WINDOW_CHARS // 2):
            coverage, totals = filters.shares(_decode_texts(texts[chunk]))
            lang_ids[chunk] = np.where(
                totals > 0, coverage.argmax(axis=1), lang_ids[chunk]
            )
            scores[chunk] = coverage.max(axis=1).clip(0, 1)
    labels = pa.array([*filters.languages, UNDETERMINED]).take(lang_ids)
    return pa.StructArray.from_arrays([labels, pa.array(scores)], ["lang", "score"])


def _make_coverage_udf(filters: LanguageFilters):
    schema = "lang STRING, score DOUBLE, known DOUBLE, needed DOUBLE"
    return F.arrow_udf(lambda texts: _classify_with_coverage(filters, texts), schema)


def _classify_with_coverage(filters: LanguageFilters, texts: pa.Array) -> pa.Array:
    """Classify like `_classify`, adding actual (`known`) and required (`needed`) long n-gram coverage."""
    lang_ids = np.full(len(texts), len(filters.languages))
    scores, coverage, min_coverage = np.zeros((3, len(texts)))
    thresholds = np.array([filters.bars.get(lang, 0.0) for lang in filters.languages])
    if filters.languages:
        for chunk in slice_by_size(byte_lengths(texts) + 256, _WINDOW_CHARS // 2):
            decoded = _decode_texts(texts[chunk])
            unigram_coverage, n_unigrams = filters.shares(decoded, NGRAM_ORDERS[:1])
            long_coverage, n_long = filters.shares(
                decoded, LONG_NGRAM_ORDERS, strict=True
            )
            hits = (
                unigram_coverage * n_unigrams[:, None] + long_coverage * n_long[:, None]
            )
            best = hits.argmax(axis=1)
            lang_ids[chunk] = np.where(n_unigrams > 0, best, lang_ids[chunk])
            scores[chunk] = (
                hits.max(axis=1) / np.maximum(n_unigrams + n_long, 1)
            ).clip(0, 1)
            coverage[chunk] = long_coverage[np.arange(len(best)), best].clip(0, 1)
            threshold = thresholds[best]
            min_coverage[chunk] = threshold - np.sqrt(
                threshold * (1 - threshold) / np.maximum(n_long, 1)
            )
    labels = pa.array([*filters.languages, UNDETERMINED]).take(lang_ids)
    columns = [labels, *map(pa.array, (scores, coverage, min_coverage))]
    return pa.StructArray.from_arrays(columns, ["lang", "score", "known", "needed"])


def _decode_texts(texts: pa.Array) -> list[str]:
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def _iter_ngram_hashes(
    texts: list[str], orders: tuple[int, ...] = NGRAM_ORDERS, strict: bool = False
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text index and hash of every n-gram, in batches of bounded size.

    N-grams lie within one lowercased word and may include the word boundary at either end.
    If `strict`, digits are distinct from boundaries, so the `a` in `3a` does not match the word `a`.
    """
    overlap = max(NGRAM_ORDERS) - 1
    padded = [f" {text.lower()} " for text in texts]
    ends = np.cumsum([len(text) for text in padded])
    joined = "".join(padded) + " " * overlap
    for start in range(0, len(joined) - overlap, _WINDOW_CHARS):
        window = joined[start : start + _WINDOW_CHARS + overlap].encode("utf-32-le")
        is_letter = np.strings.isalpha(np.frombuffer(window, "<U1"))
        code_points = np.frombuffer(window, "<u4")
        is_word_char = (
            is_letter | (code_points >= ord("0")) & (code_points <= ord("9"))
            if strict
            else is_letter
        )
        codes = (code_points * is_word_char).astype(np.uint64) + np.uint64(1)
        size = len(codes) - overlap
        text_ids = np.repeat(
            np.arange(len(texts)), np.diff((ends - start).clip(0, size), prepend=0)
        )
        rolling_hash = np.zeros(size, np.uint64)
        within_word = np.ones(size, bool)
        for order in range(1, max(orders) + 1):
            rolling_hash += codes[order - 1 :][:size]
            rolling_hash *= GOLDEN_RATIO_64
            if order > 2:
                within_word &= is_letter[order - 2 :][:size]
            if order in orders:
                positions = np.flatnonzero(
                    within_word if order > 2 else is_letter[:size]
                )
                yield text_ids.take(positions), mix64(
                    rolling_hash.take(positions)
                ).view(np.int64)


def _get_bloom_slots(hashes: np.ndarray) -> list[np.ndarray]:
    return [
        (hashes >> (probe * SLOT_BITS)) & (NUM_SLOTS - 1) for probe in range(NUM_HASHES)
    ]
