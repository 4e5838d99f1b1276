"""Tests that raking and sampling match their target distributions."""

import random
from collections import Counter

import pytest

from isotherm.llm import mixing, topics
from tests.building import table
from tests.comparing import collect_records
from tests.llm.corpus import documents, generate_text, with_conflicting_columns

PROFILE_SCHEMA = "doc_id LONG, source STRING, lang STRING, topic INT, tokens LONG"


@pytest.fixture(scope="module")
def profile(spark):
    rng, rows = random.Random(1), []
    for doc_id in range(20_000):
        source = rng.choices(["web", "books", "news", "spam", None], [12, 3, 3, 1, 1])[
            0
        ]
        lang = rng.choices(["aa", "bb"], [1, 1] if source == "books" else [4, 1])[0]
        rows.append((doc_id, source, lang, rng.randrange(3), rng.randint(50, 150)))
    edge_cases = [(None, None, None, None, None), (-1, "web", "aa", 0, -5), rows[0]]
    return with_conflicting_columns(table(spark, rows + edge_cases, PROFILE_SCHEMA))


def count_tokens_by(
    rows: list, group_col: str, weight_col: str | None = None
) -> Counter:
    totals = Counter()
    for row in map(vars, rows):
        totals[row[group_col]] += max(row["tokens"] or 0, 0) * row.get(weight_col, 1)
    return totals


def test_calibration_matches_all_target_marginals(profile):
    targets = {
        "source": {"web": 0.4, "books": 0.3, "news": 0.25, "spam": 0, None: 0.05},
        "lang": {"aa": 0.6, "bb": 0.4},
        "topic": {0: 0.5, 1: 0.3, 2: 0.2},
    }
    calibration = mixing.calibrate(profile, targets, "tokens", fraction=0.3)
    rows = collect_records(mixing.with_selection(profile, calibration))
    token_budget = 0.3 * count_tokens_by(rows, "lang").total()
    assert calibration.error < 1e-5 and max(row.probability for row in rows) == 1
    for column, shares in targets.items():
        expected, sampled = (
            count_tokens_by(rows, column, weight)
            for weight in ("probability", "selected")
        )
        for level, share in shares.items():
            assert expected[level] / token_budget == pytest.approx(share, abs=1e-5)
            assert sampled[level] / token_budget == pytest.approx(
                share, abs=0.02 * bool(share)
            )
    rerun_rows = collect_records(
        mixing.with_selection(profile.repartition(5), calibration).filter("selected")
    )
    assert {row.doc_id for row in rerun_rows} == {
        row.doc_id for row in rows if row.selected
    }


def test_fully_samples_undersupplied_level_and_excludes_levels_without_target(profile):
    calibration = mixing.calibrate(
        profile, {"source": {"web": 1, "news": 1}}, "tokens", 0.5
    )
    rows = collect_records(mixing.with_selection(profile, calibration))
    available = count_tokens_by(rows, "source")
    expected = count_tokens_by(rows, "source", "probability")
    assert expected["news"] == pytest.approx(available["news"])
    assert expected["web"] == pytest.approx(available.total() / 2 - available["news"])
    assert expected["books"] == expected[None] == 0


def test_contradictory_targets_are_reported(spark, caplog):
    correlated_df = table(
        spark, [(1, "web", "aa", 0, 100), (2, "books", "bb", 0, 100)], PROFILE_SCHEMA
    )
    targets = {"source": {"web": 0.8, "books": 0.2}, "lang": {"aa": 0.3, "bb": 0.7}}
    assert mixing.calibrate(
        correlated_df, targets, "tokens", 0.2
    ).error == pytest.approx(0.5)
    assert "contradict" in caplog.text


def test_tempering_flattens_shares_and_includes_every_level(spark):
    sizes = {"web": 900, "books": 400, "news": 36, "blank": 0, None: 16}
    df = table(
        spark,
        [(0, source, "aa", 0, size) for source, size in sizes.items()],
        PROFILE_SCHEMA,
    )
    shares = dict(mixing.compute_tempered_shares(df, "source", "tokens", 0.5).collect())
    assert shares == pytest.approx(
        {source: size**0.5 / 60 for source, size in sizes.items()}
    )


def test_many_equal_sized_sources_get_equal_sampling_probability(spark):
    df = table(
        spark, [(n, f"site-{n}", "aa", 0, 100) for n in range(1_000)], PROFILE_SCHEMA
    )
    targets = {"source": mixing.compute_tempered_shares(df, "source", "tokens", 0.5)}
    mixed_df = mixing.with_selection(df, mixing.calibrate(df, targets, "tokens", 0.5))
    assert [row.probability for row in collect_records(mixed_df)] == pytest.approx(
        [0.5] * 1_000
    )


def test_distributed_raking_matches_in_memory_raking(profile, monkeypatch):
    targets = {
        "source": mixing.compute_tempered_shares(profile, "source", "tokens", 0.5),
        "topic": {0: 0.6, 1: 0, None: 0.4},
    }
    in_memory = mixing.calibrate(profile, targets, "tokens", 0.1)
    monkeypatch.setattr(mixing, "CELLS_IN_MEMORY", 0)
    distributed = mixing.calibrate(profile, targets, "tokens", 0.1)
    assert (
        distributed.error == pytest.approx(in_memory.error, abs=1e-12)
        and distributed.error < 1e-6
    )
    for column in targets:
        expected = dict(in_memory.factors[column].collect())
        assert dict(distributed.factors[column].collect()) == pytest.approx(expected)


def test_topics_cluster_by_subject_across_languages(spark):
    rng = random.Random(2)
    subjects = ["rain wind cloud " * 15, "goal match team " * 15]
    langs = enumerate(["aa", "bb", "cc"] * 20)
    rows = [
        (n, subjects[n % 2] + generate_text(rng, 150, lang), lang) for n, lang in langs
    ]
    docs_df = documents(spark, [*rows, (60, None, None)])
    actual = collect_records(
        topics.with_topics(docs_df, topics.fit(docs_df, n_topics=2))
    )
    assert len({(row.doc_id % 2, row.topic) for row in actual[:60]}) == 2
    assert actual[0].topic != actual[1].topic and (
        actual[60].topic,
        actual[60].n_words,
    ) == (None, 0)
