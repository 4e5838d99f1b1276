"""Tests for mean term frequencies and topic centroids against NumPy, on synthetic languages."""

import random
import zlib

import numpy as np
import pytest

from isotherm.llm import topics
from isotherm.llm.vectors import normalize_rows
from tests.llm.corpus import documents, generate_text


def hashed_term_frequencies(text: str) -> np.ndarray:
    buckets = [zlib.crc32(word) % topics.NUM_BUCKETS for word in text.encode().split()]
    return np.bincount(buckets, minlength=topics.NUM_BUCKETS) / len(buckets)


def test_means_and_centroids_use_all_texts_regardless_of_sample_size(spark):
    rng = random.Random(3)
    subjects = ["rain wind cloud " * 15, "goal match team " * 15]
    langs = ["aa"] * 300 + ["bb"] * 20 + ["cc"] * 4 + [None] * 2
    rows = [
        (n, subjects[n % 2] + generate_text(rng, 90, lang or "aa"), lang)
        for n, lang in enumerate(langs)
    ]
    docs_df = documents(spark, [*rows, *rows[:1] * 100, (400, " ", "cc")]).repartition(
        3
    )
    model = topics.fit(docs_df, n_topics=2, sample_texts=10)

    term_freqs = np.stack([hashed_term_frequencies(text) for _, text, _ in rows])
    means = {
        lang: term_freqs[np.array(langs) == lang].mean(axis=0)
        for lang in ("aa", "bb", "cc")
    }
    means[None] = term_freqs.mean(axis=0)
    assert model.means.keys() == means.keys()
    assert all(model.means[lang] == pytest.approx(mean) for lang, mean in means.items())

    lang_means = np.stack([means[lang] for lang in langs])
    features = normalize_rows(
        (term_freqs - lang_means) / np.sqrt(lang_means + 1 / topics.NUM_BUCKETS)
    )
    labels = (features @ model.centres.T).argmax(axis=1)
    assert {*labels[::2]} ^ {*labels[1::2]} == {0, 1}
    centroids = normalize_rows(
        np.stack([features[labels == topic].sum(axis=0) for topic in (0, 1)])
    )
    assert model.centres == pytest.approx(centroids)
