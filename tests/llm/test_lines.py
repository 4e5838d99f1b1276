"""Tests for line deduplication against the reference SQL and hand-computed results."""

import random

import duckdb
import pytest
from hypothesis import given
from hypothesis import strategies as st

from isotherm.llm import lines, plans
from isotherm.session import settings_applied
from tests.comparing import assert_rows
from tests.llm.corpus import dataset, documents, generate_text

FOOTER = "All rights reserved by nobody"

# Split runs of identical lines across range partitions and across Arrow batches within a partition.
SMALL_BATCH_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


def assert_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as conn:
        conn.register(
            "documents", plans.read_table(spark, data_dir, "documents").toArrow()
        )
        assert_rows(
            plans.line_dedup(spark, data_dir), conn.sql(plans.LINE_DEDUP_SQL).fetchall()
        )


def test_matches_reference_sql_on_sample_data(spark, sample_dir):
    assert_matches_reference_sql(spark, sample_dir)


def test_matches_reference_sql_when_duplicates_span_partitions_and_batches(
    spark, tmp_path
):
    rng = random.Random(1)
    line_pool = [generate_text(rng, 6) for _ in range(150)] + [FOOTER] * 100
    rows = [(n, "\n".join(rng.choices(line_pool, k=8))) for n in range(90)]
    rows += [(n, "a line that only two documents hold\n" * 300) for n in (90, 91)]
    rows += [(n, "a line that just three documents hold\n" * 200) for n in (92, 93, 94)]
    rows += [rows[3], (4, rows[5][1]), (None, FOOTER), (95, None), (96, "")]
    with settings_applied(spark, SMALL_BATCH_CONF):
        assert_matches_reference_sql(
            spark, dataset(tmp_path, documents=documents(spark, rows))
        )


def test_dedup_keys_ignore_only_ascii_case_and_surrounding_whitespace(spark):
    short_line = "é" * 19
    prefix = "a long line that has an "
    docs_df = documents(
        spark,
        [
            (1, f"\t{FOOTER.upper()} \r\n{short_line}\n{prefix}É\n{FOOTER}"),
            (2, f"{FOOTER}\n{short_line}\n{prefix}é\n"),
            (3, f"{FOOTER}\n{short_line}\n{prefix}é\n{FOOTER}"),
            (0, FOOTER),
            (4, None),
        ],
    )
    deduped_df = lines.apply_bitmaps(docs_df, lines.build_keep_bitmaps(docs_df))
    assert deduped_df.columns == docs_df.columns
    assert_rows(
        deduped_df.select("doc_id", "text", "keep"),
        [
            (1, f"{short_line}\n{prefix}É", "mine"),
            (2, f"{short_line}\n{prefix}é\n", "mine"),
            (3, f"{FOOTER}\n{short_line}\n{prefix}é\n{FOOTER}", "mine"),
            (0, "", "mine"),
            (4, None, "mine"),
        ],
    )


@given(st.sets(st.integers(0, 399)))
def test_bitmap_encoding_round_trips(dropped):
    keep_flags = lines.decode_bitmap(lines.encode_bitmap(sorted(dropped)))
    assert keep_flags == [
        position not in dropped for position in range(max(dropped, default=-1) + 1)
    ]


@pytest.mark.parametrize("dropped, size", [([0], 2), (range(50_000, 90_000), 6)])
def test_bitmap_size_scales_with_run_count_not_line_count(dropped, size):
    assert len(lines.encode_bitmap(list(dropped))) == size
