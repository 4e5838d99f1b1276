"""Tests for SimHash clustering against reference fingerprints and brute-force Hamming distances."""

import random
import re
from itertools import combinations

import xxhash
from hypothesis import given
from hypothesis import strategies as st

from isotherm.llm import simhash
from tests.building import table
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpus import documents, reference_connected_components, generate_text


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


@given(st.text("aAbÉé \n\x0b\x1c\xa0", max_size=40))
def test_fingerprint_matches_reference_simhash(text):
    assert simhash.fingerprint(text.encode()) == reference_simhash(text)


def test_components_match_all_pairs_comparison(spark):
    rng = random.Random(1)
    words = generate_text(rng, 400).split()
    variants = [
        " ".join(word for word in words if rng.random() > 0.005) for _ in range(60)
    ]
    rows = list(
        enumerate(
            [
                *variants,
                *(generate_text(rng, 30) for _ in range(40)),
                generate_text(rng, 70_000),
            ]
        )
    )
    rows += [
        (200, None),
        (201, ""),
        (202, " \n"),
        (203, "one"),
        (204, "ONE "),
        rows[70],
    ]
    rows += [(205, rows[80][1]), (205, rows[81][1]), (None, "one")]
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    nodes = [pair for pair in fingerprints if pair[0] is not None]
    edges = [
        (a, b) for (a, x), (b, y) in combinations(nodes, 2) if (x ^ y).bit_count() <= 3
    ]
    component_ids = reference_connected_components(dict(nodes), edges)
    assert_rows(
        simhash.near_duplicates(documents(spark, rows)).drop("text_hash"),
        [
            (doc_id, f"{bits:016x}", component_ids.get(doc_id))
            for doc_id, bits in fingerprints
        ],
    )


def test_splitting_oversized_buckets_preserves_components(spark):
    rng = random.Random(2)
    base_hash = rng.getrandbits(64)
    bit_flips = (rng.sample(range(64), rng.randint(2, 7)) for _ in range(900))
    nodes = list(
        enumerate({base_hash ^ sum(1 << bit for bit in bits) for bits in bit_flips})
    )
    edges = [
        (a, b) for (a, x), (b, y) in combinations(nodes, 2) if (x ^ y).bit_count() <= 3
    ]
    signed_df = table(
        spark, [(n, bits - 2**63) for n, bits in nodes], "node LONG, bits LONG"
    )
    actual_edges = collect_rows(
        simhash._find_links(signed_df, max_distance=3, cell_rows=150)
    )
    expected = reference_connected_components(dict(nodes), edges)
    assert reference_connected_components(dict(nodes), actual_edges) == expected
    assert 100 < len(set(expected.values())) < 800


def test_keeps_one_row_per_duplicate_cluster(spark):
    rows = [
        (5, "a b c"),
        (2, "A b c"),
        (2, "A b c"),
        (7, "other"),
        (None, "a b c"),
        (8, None),
    ]
    docs_df = documents(spark, [*rows, (9, "")])
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows(deduped_df.select("doc_id", "text"), rows[2:])
