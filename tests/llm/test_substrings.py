"""Tests for suffix arrays and substring deduplication against brute-force implementations."""

import hashlib
import random
import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from isotherm.llm import plans, substrings
from isotherm.llm.passages import find_shared_passages
from isotherm.llm.suffixes import build_suffix_array
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpus import documents, generate_text


def brute_force_dedup_stats(rows: list[tuple], window_size: int):
    """Yield (doc_id, original bytes, retained bytes, removed span count) for each row."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_ids = {}
    for doc_id, text in sorted(pair for pair in texts if pair[0] is not None):
        for start in range(len(text) - window_size + 1):
            min_doc_ids.setdefault(text[start : start + window_size], doc_id)
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - window_size + 1 if doc_id is not None else 0):
            if min_doc_ids[text[start : start + window_size]] < doc_id:
                removal_mask[start : start + window_size] = b"x" * window_size
        retained = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield doc_id, text, retained, len(re.findall(b"x+", removal_mask))


@given(
    st.lists(st.sampled_from([0, 1, 2, 255]), max_size=150),
    st.integers(1, 6),
    st.binary(),
)
def test_suffix_array_matches_naive_sort(pattern, repeats, tail):
    text = bytes(pattern) * repeats + tail
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert build_suffix_array(np.frombuffer(text, np.uint8)).tolist() == expected


def test_dedup_matches_brute_force_on_sample_data(spark, datasets):
    rows = collect_rows(
        plans.read_table(spark, datasets / "sf0.001", "documents")["doc_id", "text"]
    )
    expected = [
        (
            doc_id,
            len(text),
            len(text) - len(retained),
            n_spans,
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, text, retained, n_spans in brute_force_dedup_stats(rows, 50)
    ]
    assert_rows(plans.substring_dedup(spark, datasets / "sf0.001"), expected)


def test_dedup_handles_frequent_passages_and_edge_cases_with_small_shards(spark):
    rng = random.Random(1)
    shared_text = generate_text(rng, 25, "cc")
    long_text = generate_text(rng, 12_000)
    window = "0123456789" * 4 + "abcdefghij"
    texts = [
        f"{generate_text(rng, 9)} {shared_text} {generate_text(rng, 9)}"
        for _ in range(80)
    ]
    texts += [
        long_text,
        long_text[:30_000] + "#" + long_text[30_000:],
        "z" * 9_000,
        "z" * 70,
        "ab" * 400,
    ]
    texts += [
        window,
        window,
        f"<{window[:49]}>",
        window[:25],
        window[25:],
        window * 2,
        None,
        "",
    ]
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    rows += [
        rows[0],
        (rows[1][0], texts[2]),
        (None, shared_text),
        (600, generate_text(rng, 20, "bb") * 2),
    ]
    rows += [rows[3]] * 60
    docs_df = documents(spark, rows)
    spans_df = substrings.find_repeated_spans(
        docs_df, shard_bytes=12_000, group_bytes=20_000
    )
    assert_rows(
        substrings.remove_spans(docs_df, spans_df).select("doc_id", "kept", "n_spans"),
        [
            (doc_id, retained, n_spans)
            for doc_id, _, retained, n_spans in brute_force_dedup_stats(rows, 50)
        ],
    )


def test_shared_passages_keep_duplicates_intact_and_exclude_unique_text(spark):
    rng = random.Random(2)
    duplicate = rng.randbytes(900).hex()
    unique = rng.randbytes(900).hex()
    passages_df = find_shared_passages(
        documents(spark, enumerate([duplicate, unique, duplicate])), 50, 2**20
    )
    assert_rows(
        passages_df.select("doc_id", "bytes"),
        [(0, duplicate.encode()), (2, duplicate.encode())],
    )
