"""Test lexicon matching against edit distance, and scoring on synthetic and held-out documents."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from isotherm.llm import plans, toxicity
from isotherm.llm.lexicon import Lexicon, max_edit_distance
from tests.building import table
from tests.comparing import collect_records
from tests.llm.corpus import documents, generate_text, with_conflicting_columns

LABEL_SCHEMA = "doc_id LONG, toxic INT"
INSULTS = ["blockhead", "nitwit", "clown"]


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


@pytest.fixture(scope="module")
def model(spark):
    rng, rows, labels = random.Random(1), [], []
    for doc_id in range(400):
        toxic = doc_id < 60
        word = INSULTS[doc_id % 3] if toxic else "crown" if doc_id < 80 else ""
        rows.append(
            (doc_id, f"{generate_text(rng, 20)} {word} {generate_text(rng, 20)}")
        )
        labels.append((doc_id, int(toxic)))
    rows += [(400 + n, f"{n} the same bystander stood by a nitwit") for n in range(20)]
    labels += [(400 + n, 1) for n in range(20)] + [
        (None, 1),
        (5, None),
        (6, 0),
        (500, 0),
    ]
    docs_df = documents(spark, [*rows, (500, None), (None, "x"), rows[0]])
    return toxicity.train(
        docs_df, with_conflicting_columns(table(spark, labels, LABEL_SCHEMA))
    )


@settings(deadline=None)
@given(
    st.lists(st.text("abé", min_size=1, max_size=11), unique=True),
    st.lists(st.text("abéx")),
)
def test_lexicon_matches_nearest_term_by_edit_distance(terms, words):
    words += [term[1:] + "x" for term in terms] + [
        term[:2] + term[3:] for term in terms
    ]
    term_indices, match_distances = Lexicon(terms).match(pa.array(words, pa.string()))
    for word, term_index, distance in zip(words, term_indices, match_distances):
        distances = ((edit_distance(word, term), n) for n, term in enumerate(terms))
        candidates = [
            pair for pair in distances if pair[0] <= max_edit_distance(terms[pair[1]])
        ]
        assert (
            (distance, term_index) == min(candidates)
            if candidates
            else term_index == -1
        )


def test_training_selects_only_terms_with_independent_evidence(model):
    assert sorted(model.lexicon.terms) == sorted(INSULTS) and model.lookalikes == (
        "crown",
    )


@pytest.mark.parametrize(
    "text, toxic",
    [
        ("What a NITWIT!", True),
        ("you bl0ckhed", True),
        ("a nitwiit and a bl*ckhead", True),
        ("you wear the crown, your crown", False),
        ('The word "nitwit" is rude.', False),
        ("She wrote “you blockhead” and left.", False),
        ("Il a dit « clown » hier.", False),
        ('"Hello", said he. Later on it rained and rained for days. Nitwit.', True),
        ("They called him a clown.", False),
        ("", False),
    ],
)
def test_flags_misspelled_insults_and_ignores_quotations(model, text, toxic):
    assert (
        toxicity.score_texts(model, pa.array(['said "a', text, 'b"']))[1] >= 0.5
    ) == toxic


def test_four_letter_term_matches_misspellings_but_not_benign_lookalike(spark):
    # The insults and their misspellings are synthetic test data.
    rng = random.Random(3)
    words = ["scum"] * 30 + ["sum"] * 20 + [""] * 150
    rows = [
        (n, f"{generate_text(rng, 20)} {word} {generate_text(rng, 20)}")
        for n, word in enumerate(words)
    ]
    labels_df = table(
        spark, [(n, int(word == "scum")) for n, word in enumerate(words)], LABEL_SCHEMA
    )
    trained_model = toxicity.train(documents(spark, rows), labels_df)
    texts = pa.array(["you scum", "you scumm", "you sc*m", "you $cum", "your sum"])
    assert (toxicity.score_texts(trained_model, texts) >= 0.5).tolist() == [
        True
    ] * 4 + [False]


def test_scores_full_length_of_long_text_and_handles_null_and_empty_rows(spark, model):
    long_text = generate_text(random.Random(2), 100_000)
    docs_df = documents(
        spark,
        [(1, long_text), (2, f"{long_text} nitwit"), (3, None), (None, ""), (3, None)],
    )
    scores = [
        row.score
        for row in collect_records(toxicity.score(docs_df, model).select("score"))
    ]
    assert scores[1] > 0.8 and scores[:1] + scores[2:] == [0] * 4


def test_training_without_labels_uses_only_known_terms(spark):
    model = toxicity.train(
        documents(spark, []), table(spark, [], LABEL_SCHEMA), known_terms=["Dunce"]
    )
    known_score, unknown_score = toxicity.score_texts(
        model, pa.array(["dunce", "nitwit"])
    )
    assert known_score >= 0.9 and unknown_score == 0


def test_held_out_documents_have_high_recall_and_low_false_positive_rate(
    spark, datasets
):
    # The smaller samples have only three or four toxic documents in some languages.
    sample_dir = datasets / "sf0.1"
    labels_df = plans.read_table(spark, sample_dir, "labels")
    rows = collect_records(
        plans.toxicity_scores(spark, sample_dir).join(labels_df, "doc_id")
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert np.mean([row.predicted for row in held_out if row.toxic]) > 0.9
    assert np.mean([row.predicted for row in held_out if not row.toxic]) < 0.02
