"""Context-aware toxicity scoring using a learned lexicon with fuzzy matching.

Every word is looked up in a `Lexicon`. The probability that a hit is abusive depends on the term,
the edit distance and the surrounding words: quoted or reported terms are down-weighted, and terms
aimed at the reader count twice. Logistic calibration maps the summed evidence of a text's hits to
its score. Terms, probabilities and the calibration are learned from labelled documents.
"""

import math
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.llm.arrays import (
    byte_lengths,
    concat_lists_by_index,
    dictionary_encode_lists,
    find_runs,
    slice_by_size,
)
from isotherm.llm.lexicon import MAX_TERM_CHARS, Lexicon
from isotherm.sources.workspace import materialize

PLAIN, ADDRESSED, REPORTED, QUOTED = range(4)

# Number of context tokens (words and quotation marks) on each side of a hit.
CONTEXT_WINDOW_SIZE = 8

# Priors for a hit's weight by context type and by edit distance, and for the calibration curve,
# which crosses 0.5 where the combined probability of abuse is about 50%.
CONTEXT_PRIOR = (1.0, 1.0, 0.4, 0.15)
SPELLING_PRIOR = (0.9, 0.45, 0.3)
CALIBRATION_PRIOR = (1.1, 3.0)

# Tolerated fraction of false positives among the learned terms, assuming independent documents.
_FALSE_DISCOVERY_RATE = 0.05

# Cue words for reported speech and second-person address in English, German, French and Spanish.
REPORTED_SPEECH_WORDS = frozenset(
    "said says wrote writes called quoted quote word words term slur insult "
    "sagte schrieb nannte zitierte wort begriff dit écrit traité cité mot terme "
    "dijo escribió llamó citó palabra término".split()
)
SECOND_PERSON_WORDS = frozenset(
    "you your yourself dich dir dein deine tu toi vous tú eres usted".split()
)

# Quotation marks are replaced with sentinel tokens that cannot collide with real words.
_OPENS, _CLOSES = "\x02", "\x03"
_QUOTE_PATTERN = "[\"'“”„‘’«»]"
_SEPARATOR_PATTERN = r"[^\pL\pM\pN@$*\x02\x03]+"
_BATCH_BYTES = 2**23
_HIT_SCHEMA = "word STRING, term STRING, edits LONG, context LONG, before LONG, after LONG, toxic BOOLEAN"


@dataclass(frozen=True)
class ToxicityModel:
    """Learned parameters for toxicity scoring.

    `spelling[term, edits] * context[context_type]` is the probability that a hit is abusive.
    `lookalikes` are benign words that happen to fuzzy-match a term. `curve` holds the intercept
    and slope of the score's log-odds as a function of the log evidence.
    """

    lexicon: Lexicon
    spelling: np.ndarray
    context: np.ndarray
    lookalikes: tuple[str, ...]
    curve: tuple[float, float] = CALIBRATION_PRIOR


def train(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Sequence[str] = (),
    max_labels: int = 50_000,
    max_terms: int = 5_000,
    max_lookalikes: int = 50_000,
) -> ToxicityModel:
    """Train a model on the full text of up to `max_labels` documents, sampled by id hash.

    `labels` has `doc_id` and `toxic` (0 or 1). Null labels are ignored, and a document with several
    labels is toxic if any is positive. A word becomes a term if it is significantly overrepresented
    in toxic documents. Occurrences are deduplicated by their neighbouring words, so duplicates of
    a toxic text add no evidence. `known_terms` are always included in the lexicon.
    """
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = doc_labels.agg((F.max("toxic") > 0).alias("toxic"))
    sampled_labels = F.broadcast(
        doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_labels)
    )
    sample = materialize(
        docs.select("doc_id", _sanitized_text())
        .join(sampled_labels, "doc_id")
        .drop("doc_id")
    )
    n_toxic, n_total = sample.agg(F.count_if("toxic"), F.count("*")).first()
    base_rate = (n_toxic + 0.5) / (n_total + 1)

    terms = [*map(str.lower, known_terms), *_learn_terms(sample, base_rate, max_terms)]
    lexicon = Lexicon(list(dict.fromkeys(terms)))
    model = _fit_weights(
        lexicon,
        _find_hits(sample, lexicon.terms, lexicon.match),
        base_rate,
        max_lookalikes,
    )
    return replace(model, curve=_fit_calibration(model, sample))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` from 0 to 1 for each full text. Null texts and texts without hits score 0."""
    score_udf = F.arrow_udf(lambda texts: pa.array(score_texts(model, texts)), "DOUBLE")
    return docs.withColumn("score", score_udf(_sanitized_text()))


def score_texts(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    """Return the toxicity score of each text. Texts must not be null."""
    intercept, slope = model.curve
    odds = math.exp(intercept) * _compute_abuse_evidence(model, texts) ** slope
    return 1 - 1 / (1 + odds)


def classify_context(before: list[str], after: list[str]) -> int:
    """Return a hit's context type, based on the words and quotation marks in its window."""
    quote_marks = [word for word in before if word in (_OPENS, _CLOSES)]
    is_reported = not REPORTED_SPEECH_WORDS.isdisjoint(before)
    if quote_marks[-1:] == [_OPENS] and (_CLOSES in after or is_reported):
        return QUOTED
    if not SECOND_PERSON_WORDS.isdisjoint(
        before[-CONTEXT_WINDOW_SIZE // 2 :] + after[:1]
    ):
        return ADDRESSED
    return REPORTED if is_reported else PLAIN


def _sanitized_text() -> Column:
    return F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")


def _learn_terms(sample: DataFrame, base_rate: float, max_terms: int) -> list[str]:
    """Return words that predict toxicity, best first, given the `base_rate` of toxic documents."""
    counts = sample.mapInArrow(
        _count_words, "term STRING, toxic LONG, total LONG"
    ).groupBy("term")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("total").alias("total"))
    counts = materialize(
        counts.filter((F.col("toxic") > 1) & (F.length("term") <= MAX_TERM_CHARS))
    )
    top_terms = counts.select("term", _log_likelihood_ratio(base_rate).alias("support"))
    top_terms = top_terms.orderBy(F.desc("support"), "term").limit(max_terms).collect()
    threshold = _benjamini_hochberg_threshold(
        [row.support for row in top_terms], counts.count()
    )
    candidates = [row.term for row in top_terms if row.support >= threshold]

    def match_exact(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        term_ids = pc.index_in(words, pa.array(candidates, pa.string())).fill_null(-1)
        return term_ids.to_numpy(), np.zeros(len(words), int)

    hits = _find_hits(sample, candidates, match_exact)
    left, right = (
        _count_hits(hits.withColumn(ignored_side, F.lit(0)), "term").filter(
            _log_likelihood_ratio(base_rate) >= threshold
        )
        for ignored_side in ("after", "before")
    )
    confirmed = {row.term for row in left.join(right, "term", "left_semi").collect()}
    return [term for term in candidates if term in confirmed]


def _log_likelihood_ratio(base_rate: float) -> Column:
    """Return the log-likelihood ratio of a word's toxic rate against `base_rate`.

    The result is 0 unless the word's rate is at least halfway from `base_rate` to 1.
    """
    toxic, total = F.col("toxic"), F.col("total")
    non_toxic = total - toxic
    ratio = toxic * F.log(toxic / total / base_rate) + F.zeroifnull(
        non_toxic * F.log(non_toxic / total / (1 - base_rate))
    )
    return F.when(toxic / total >= (1 + base_rate) / 2, ratio).otherwise(0.0)


def _benjamini_hochberg_threshold(scores_desc: list[float], n_tests: int) -> float:
    """Return the Benjamini-Hochberg threshold. More tests raise it; more discoveries lower it."""
    cutoffs = [
        math.log(n_tests / rank / _FALSE_DISCOVERY_RATE)
        for rank in range(1, len(scores_desc) + 1)
    ]
    return min(
        (cutoff for cutoff, support in zip(cutoffs, scores_desc) if support >= cutoff),
        default=math.inf,
    )


def _count_hits(hits: DataFrame, *keys: str) -> DataFrame:
    """Count toxic and total hits per key, deduplicated by neighbouring words and label."""
    grouped = hits.select(*keys, "before", "after", "toxic").distinct().groupBy(*keys)
    return grouped.agg(F.count_if("toxic").alias("toxic"), F.count("*").alias("total"))


def _fit_weights(
    lexicon: Lexicon, hits: DataFrame, base_rate: float, max_lookalikes: int
) -> ToxicityModel:
    def estimate_probability(counts, prior: float, prior_hits: float) -> float:
        """Return the smoothed rate of toxic hits above the base rate, minus one standard error."""
        excess = (
            counts.toxic
            - base_rate * counts.total
            - math.sqrt(counts.total * base_rate * (1 - base_rate))
        )
        return max(
            0.0,
            (excess + prior * prior_hits)
            / ((1 - base_rate) * counts.total + prior_hits),
        )

    benign_words = _count_hits(hits.filter("edits > 0"), "word").filter(
        "total - 2 * toxic >= 3"
    )
    benign_words = (
        benign_words.orderBy(F.desc("total"), "word")
        .limit(max_lookalikes)
        .select("word")
    )
    lookalikes = tuple(row.word for row in benign_words.collect())
    filtered_hits = hits.join(F.broadcast(benign_words), "word", "left_anti")

    term_to_id = {term: i for i, term in enumerate(lexicon.terms)}
    spelling = np.tile(SPELLING_PRIOR, (len(term_to_id), 1))
    context = np.array(CONTEXT_PRIOR)
    for counts in _count_hits(filtered_hits, "term", "edits").collect():
        spelling[term_to_id[counts.term], counts.edits] = estimate_probability(
            counts, SPELLING_PRIOR[counts.edits], 1
        )
    for counts in _count_hits(hits.filter("edits = 0"), "context").collect():
        context[counts.context] = estimate_probability(
            counts, CONTEXT_PRIOR[counts.context], 20
        )
    return ToxicityModel(lexicon, spelling, context, lookalikes)


def _fit_calibration(model: ToxicityModel, sample: DataFrame) -> tuple[float, float]:
    """Fit a logistic regression on texts with hits, regularized towards `CALIBRATION_PRIOR`."""
    evidence = F.arrow_udf(
        lambda texts: pa.array(_compute_abuse_evidence(model, texts)), "DOUBLE"
    )("text")
    bins = sample.select(F.round(F.log(evidence), 1).alias("level"), "toxic").groupBy(
        "level"
    )
    rows = bins.agg(F.count_if("toxic"), F.count("*")).collect()
    log_evidence, toxic, total = np.reshape(
        sorted(r for r in rows if r.level is not None), (-1, 3)
    ).T
    design = np.column_stack([np.ones_like(log_evidence), log_evidence])
    coefs = np.array(CALIBRATION_PRIOR)
    # This upper bound on the Hessian prevents overshooting, even with perfectly separable labels.
    inv_hessian = np.linalg.inv(design.T * total @ design / 4 + np.eye(2))
    while True:
        residuals = toxic - total * (1 + np.tanh(design @ coefs / 2)) / 2
        coefs += (
            step := inv_hessian @ (design.T @ residuals - (coefs - CALIBRATION_PRIOR))
        )
        if np.abs(step).max() < 1e-6:
            return float(coefs[0]), max(float(coefs[1]), 0.1)


def _compute_abuse_evidence(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    """Return each text's evidence: the negative log probability that all its hits are benign."""
    evidence = np.zeros(len(texts))
    lookalikes = pa.array(model.lookalikes, pa.string())
    for chunk in slice_by_size(byte_lengths(texts), _BATCH_BYTES):
        vocab, token_ids = _tokenize(texts[chunk])
        term_ids, edits = model.lexicon.match(vocab)
        is_hit = (term_ids >= 0) & ~np.asarray(pc.is_in(vocab, lookalikes))
        weights = np.zeros(len(vocab))
        weights[is_hit] = model.spelling[term_ids[is_hit], edits[is_hit]]
        for row, token_id, before, after in _iter_occurrences(
            vocab, token_ids, weights > 0
        ):
            context_type = classify_context(before, after)
            probability = weights[token_id] * model.context[context_type]
            evidence[chunk.start + row] -= math.log1p(-probability) * (
                2 if context_type == ADDRESSED else 1
            )
    return evidence


def _tokenize(texts: pa.Array) -> tuple[pa.Array, pa.ListArray]:
    """Return the vocabulary of lowercased words and quotation marks, and each text's token ids."""
    raw_tokens, raw_ids_by_text = dictionary_encode_lists(
        pc.utf8_split_whitespace(texts)
    )
    raw_tokens = pc.utf8_lower(raw_tokens)
    has_non_alpha = pc.invert(pc.utf8_is_alpha(raw_tokens))
    normalized = pc.replace_substring_regex(
        raw_tokens.filter(has_non_alpha), f"[{_OPENS}{_CLOSES}]", " "
    )
    normalized = pc.replace_substring_regex(
        normalized, rf"^«$|^[(\[]?{_QUOTE_PATTERN}(.)", rf"{_OPENS} \1"
    )
    normalized = pc.replace_substring_regex(
        normalized, rf"{_QUOTE_PATTERN}\pP*$", f" {_CLOSES}"
    )
    normalized = pc.ascii_trim_whitespace(
        pc.replace_substring_regex(normalized, _SEPARATOR_PATTERN, " ")
    )
    subtokens = pc.ascii_split_whitespace(
        pc.replace_with_mask(raw_tokens, has_non_alpha, normalized)
    )
    vocab, ids_by_raw_token = dictionary_encode_lists(subtokens)
    return vocab, concat_lists_by_index(ids_by_raw_token, raw_ids_by_text)


def _iter_occurrences(
    vocab: pa.Array, token_ids: pa.ListArray, vocab_mask: np.ndarray
) -> Iterator[tuple[int, int, list[str], list[str]]]:
    """Yield (text index, token id, left context, right context) for each `vocab_mask` match."""
    flat_ids = token_ids.values.to_numpy()
    offsets = token_ids.offsets.to_numpy()
    positions = np.flatnonzero(vocab_mask[flat_ids])
    for start in range(0, len(positions), 4096):
        batch_positions = positions[start : start + 4096]
        rows = np.searchsorted(offsets, batch_positions, side="right") - 1
        window_indices = batch_positions[:, None] + np.arange(
            -CONTEXT_WINDOW_SIZE, CONTEXT_WINDOW_SIZE + 1
        )
        out_of_bounds = (window_indices < offsets[rows, None]) | (
            window_indices >= offsets[rows + 1, None]
        )
        window_token_ids = pa.array(
            flat_ids.take(window_indices, mode="clip").ravel(),
            mask=out_of_bounds.ravel(),
        )
        windows = (
            np.asarray(vocab.take(window_token_ids).fill_null(""))
            .reshape(len(batch_positions), -1)
            .tolist()
        )
        for row, token_id, window in zip(
            rows.tolist(), flat_ids[batch_positions].tolist(), windows
        ):
            yield row, token_id, window[:CONTEXT_WINDOW_SIZE], window[
                CONTEXT_WINDOW_SIZE + 1 :
            ]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies per word, for toxic documents and for all documents."""
    for batch in batches:
        for chunk in slice_by_size(byte_lengths(batch["text"]), _BATCH_BYTES):
            vocab, token_ids = _tokenize(batch["text"][chunk])
            rows = pc.list_parent_indices(token_ids).to_numpy()
            pairs = np.sort(rows << 32 | token_ids.values.to_numpy())
            pairs = pairs[find_runs(pairs)[0]]
            word_ids, is_toxic = (
                pairs & 0xFFFFFFFF,
                np.asarray(batch["toxic"][chunk])[pairs >> 32],
            )
            counts = [
                np.bincount(ids, minlength=len(vocab))
                for ids in (word_ids[is_toxic], word_ids)
            ]
            doc_freqs = pa.record_batch(
                [vocab, *counts], names=["term", "toxic", "total"]
            )
            yield doc_freqs.filter(pc.match_substring_regex(vocab, r"\pL"))


def _find_hits(
    sample: DataFrame, terms: Sequence[str], match_fn: Callable
) -> DataFrame:
    """Return one row per word occurrence matched by `match_fn`, which works like `Lexicon.match`."""
    column_names = ["word", "term", "edits", "context", "before", "after", "toxic"]

    def iter_hits(batch: pa.RecordBatch) -> Iterator[tuple]:
        vocab, token_ids = _tokenize(batch["text"])
        (term_ids, edits), is_toxic = match_fn(vocab), batch["toxic"].to_pylist()
        for row, idx, before, after in _iter_occurrences(
            vocab, token_ids, term_ids >= 0
        ):
            word = vocab[idx].as_py()
            bigram_hashes = (
                zlib.crc32(f"{word} {neighbour}".encode())
                for neighbour in (before[-1], after[0])
            )
            yield word, terms[term_ids[idx]], edits[idx], classify_context(
                before, after
            ), *bigram_hashes, is_toxic[row]

    def iter_hit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_size(byte_lengths(batch["text"]), _BATCH_BYTES):
                if columns := list(map(list, zip(*iter_hits(batch[chunk])))):
                    yield pa.record_batch(columns, names=column_names)

    return materialize(sample.mapInArrow(iter_hit_batches, _HIT_SCHEMA))
