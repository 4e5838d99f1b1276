"""End-to-end tests of the pipeline stages on synthetic cases, and of every plan on empty tables."""

import random

import pytest

import corpus_pipeline
from isotherm.llm import plans
from isotherm.sources.workspace import materialize
from tests.building import table
from tests.comparing import collect_records
from tests.llm.corpus import (
    EMBEDDING_SCHEMA,
    SYLLABLES,
    dataset,
    documents,
    generate_text,
)


def test_each_stage_processes_previous_stage_output(spark):
    rng, langs = random.Random(1), [*SYLLABLES] * 60
    footer = generate_text(rng, 8)
    bodies = [generate_text(rng, 120, lang) for lang in langs]
    rows = [
        (n, f"{body}\n{footer}", lang, "small" if n % 10 == 0 else "hot")
        for n, (body, lang) in enumerate(zip(bodies, langs))
    ]
    rows += [
        (200, None, None, None),
        (201, "", "aa", "hot"),
        (202, "404 404", "aa", "hot"),
    ]
    rows += [
        (203, bodies[0].upper(), "aa", "hot"),
        rows[1],
        (None, generate_text(rng, 50), None, None),
    ]
    docs_df, outputs = documents(spark, rows), {}
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, "unused"))
        outputs[name] = collect_records(docs_df)
    ids = {name: [row.doc_id for row in records] for name, records in outputs.items()}

    assert set(ids["language_id"]) == set(ids["line_dedup"]) == {*range(180), 203, None}
    assert [row.doc_id for row in outputs["line_dedup"] if footer in row.text] == [179]
    assert all(row.n_chars == len(row.text) for row in outputs["line_dedup"])
    assert len(ids["simhash_dedup"]) == 181 and set(ids["simhash_dedup"]) == {
        *range(180),
        None,
    }
    mixed_rows = outputs["source_mixing"]
    assert (
        70 < len(mixed_rows) < 110
        and sum(row.source == "small" for row in mixed_rows) >= 16
    )
    assert (
        set(ids["sequence_packing"])
        == set(ids["source_mixing"])
        < set(ids["simhash_dedup"])
    )


@pytest.mark.parametrize(
    "plan",
    [
        corpus_pipeline.run,
        plans.substring_dedup,
        plans.embedding_dedup,
        plans.nearest_neighbours,
    ],
)
def test_empty_input_produces_empty_output(spark, tmp_path, plan):
    embeddings_df = table(spark, [], EMBEDDING_SCHEMA)
    data_dir = dataset(
        tmp_path, documents=documents(spark, []), embeddings=embeddings_df
    )
    assert plan(spark, data_dir).collect() == []
