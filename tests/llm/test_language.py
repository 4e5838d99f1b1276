"""Tests for language identification on synthetic languages and held-out sample documents."""

import random
import zlib

import numpy as np
import pytest

from isotherm.llm import language, plans
from tests.comparing import collect_records
from tests.llm.corpus import SYLLABLES, documents, generate_text


@pytest.fixture(scope="module")
def filters(spark):
    rng = random.Random(1)
    rows = [
        (n, generate_text(rng, 150, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 30)
    ]
    edge_cases = [
        (90, None, "aa"),
        (91, "unlabelled", None),
        (92, "123", "digits"),
        (None, "", "bb"),
    ]
    mislabelled = (93, generate_text(rng, 150, "cc"), "aa")
    return language.train_language_filters(
        documents(spark, [*rows, *edge_cases, mislabelled] + rows[:1] * 40), 20
    )


def test_identifies_languages_of_held_out_documents(spark, sample_dir):
    labels_df = plans.read_table(spark, sample_dir, "documents").select(
        "doc_id", "lang"
    )
    rows = collect_records(
        plans.language_id(spark, sample_dir).join(labels_df, "doc_id")
    )
    assert len(rows) == labels_df.count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang == row.lang_pred for row in rows if row.held_out]) > 0.98


def test_classifies_on_full_text_and_marks_text_without_letters_undetermined(
    spark, filters
):
    rng = random.Random(2)
    texts = [generate_text(rng, 8, lang) for lang in SYLLABLES]
    texts += [
        generate_text(rng, 20_000, "aa") + " " + generate_text(rng, 60_000, "bb"),
        "ωμέγα άλφα",
    ]
    texts += [None, "", "12 !? ²"]
    docs_df = documents(spark, [*enumerate(texts), (0, texts[0]), (None, None)])
    predictions = collect_records(language.identify_languages(docs_df, filters))
    assert filters.languages == ("aa", "bb", "cc")
    assert [row.lang_pred for row in predictions[:4]] == ["aa", "bb", "cc", "bb"]
    assert (predictions[4].lang_pred in SYLLABLES, predictions[4].score) == (True, 0)
    assert {
        (row.lang_pred, row.score) for row in [*predictions[5:8], predictions[9]]
    } == {("und", 0)}
    filtered_df = language.filter_known_languages(docs_df, filters)
    assert filtered_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in collect_records(filtered_df)) == [0, 0, 1, 2, 3]


def test_drops_unseen_languages_in_known_script_and_keeps_short_clean_texts(
    spark, datasets
):
    # Synthetic examples of Dutch, Italian, Indonesian, Finnish, placeholder text and a hex dump.
    unknown_texts = [
        "Gisteren zijn wij met de fiets naar het strand gegaan omdat het eindelijk mooi weer was.",
        "Ieri siamo andati al mercato per comprare frutta fresca e poi abbiamo cucinato insieme.",
        "Kemarin kami pergi ke pasar untuk membeli buah segar dan kemudian memasak bersama.",
        "Eilen menimme torille ostamaan tuoreita marjoja ja sitten laitoimme ruokaa kotona.",
        "Lorem ipsum dolor sit amet, consectetur adipiscing elit, sed do eiusmod tempor.",
        random.Random(4).randbytes(400).hex(" "),
    ]
    docs_df = plans.read_table(spark, datasets / "sf0.1", "documents")
    model = language.train_language_filters(docs_df.filter(~plans.in_fold(4, 2)))
    rows = [(n, text, [None, "en"][n % 2]) for n, text in enumerate(unknown_texts)]
    assert (
        collect_records(language.filter_known_languages(documents(spark, rows), model))
        == []
    )

    clean_df = language.identify_languages(
        docs_df.filter(plans.in_fold(4, 2)), model
    ).filter("score > 0.95")
    short_df = clean_df.selectExpr("substring_index(text, ' ', 8) AS text")
    assert (
        language.filter_known_languages(clean_df, model).count()
        == clean_df.count()
        > 2_000
    )
    assert (
        language.filter_known_languages(short_df, model).count()
        > 0.97 * clean_df.count()
    )


def test_drops_text_with_shuffled_characters(spark, filters):
    rng = random.Random(5)
    text = generate_text(rng, 100)
    # The second document is the first with its characters deliberately shuffled.
    docs_df = documents(spark, [(1, text), (2, "".join(rng.sample(text, len(text))))])
    assert [
        row.doc_id
        for row in collect_records(language.filter_known_languages(docs_df, filters))
    ] == [1]


def test_scores_correct_for_false_positives_of_saturated_bloom_filter(filters):
    saturated_plane = (
        np.random.default_rng(0).random(language.NUM_SLOTS) < 0.97
    ).astype(np.uint8)
    langs = (*filters.languages, *"vwxyz", "crowded")
    fp_rates = np.array(
        [*filters.false_positive_rates, *[0] * 5, 0.97**language.NUM_HASHES]
    )
    model = language.LanguageFilters(
        langs, np.vstack([filters.planes, saturated_plane]), fp_rates
    )
    rng = random.Random(3)
    (shares,), _ = model.shares(
        [generate_text(rng, 700, "bb") + " " + generate_text(rng, 300, "cc")]
    )
    assert langs[shares.argmax()] == "bb" and shares.max() < fp_rates[-1]


def test_predicts_undetermined_without_training_data(spark):
    empty_model = language.train_language_filters(documents(spark, []))
    assert (
        language.identify_languages(documents(spark, [(1, "kalo")]), empty_model)
        .first()
        .lang_pred
        == "und"
    )
