"""Tests for tokenization against the reference tokenizer, and packing invariants and efficiency."""

import math
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from isotherm.llm import packing, plans, tokens
from tests.building import table
from tests.by_hand import group_by_key
from tests.comparing import assert_same_rows, collect_records
from tests.llm.corpus import dataset, documents, generate_text, with_conflicting_columns

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ,
    reason="set TOKENIZER_DIR to the folder of vocabularies",
)

EDGE_CASE_FRAGMENTS = [
    *"aZ.,'sİẞΣ7 \n\x0b\x1c\x85\xa0́̌Jक़中😀",
    "<|endoftext|>",
    "Rain",
    "'ll",
    "é.",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokens.resolve_tokenizer_path(plans.TOKENIZER_FILENAME))


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return tokens.TextEncoder(tokenizer.to_str())


def validate_and_count_sequences(pieces: list, capacity: int) -> int:
    """Assert that every sequence is contiguous and within capacity; return the sequence count."""
    sequences = group_by_key(
        (piece.sequence_id, (piece.offset, piece.length or 0)) for piece in pieces
    )
    for spans in sequences.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(tokenizer, encoder, texts):
    assert encoder.wordwise
    actual = [
        ids for batch in encoder.encode(pa.array(texts)) for ids in batch.to_pylist()
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_packs_every_token_exactly_once(spark, tmp_path, tokenizer):
    rng = random.Random(1)
    texts = [
        generate_text(rng, rng.randint(1, 900), lang).title()
        for lang in ("aa", "bb", "cc") * 15
    ]
    texts += [None, "", "a " * 4095, "a " * 4096, generate_text(rng, 20_000)]
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), 4096)):
            chunk = ids[start : start + 4096]
            expected.append((doc_id, piece_index, start, len(chunk), zlib.crc32(chunk)))
    data_dir = dataset(tmp_path, documents=documents(spark, rows))
    pieces = collect_records(plans.sequence_packing(spark, data_dir))
    assert_same_rows(
        [(p.doc_id, p.piece, p.start, p.length, p.ids_crc32) for p in pieces], expected
    )
    assert (
        validate_and_count_sequences(pieces, 4096)
        <= math.ceil(sum(p.length for p in pieces) / 4096) + 1
    )


def test_merges_underfilled_bins_hierarchically_across_groups(spark):
    rng = random.Random(2)
    lengths = (
        [rng.randint(1, 30) for _ in range(2_000)] + [7] * 1_000 + [1_000, 0, None]
    )
    pieces_df = with_conflicting_columns(
        table(spark, [(length,) for length in lengths], "length LONG")
    )
    packed = collect_records(
        packing.pack_pieces(pieces_df, 1_000, group_items=20, fan_in=8)
    )
    assert_same_rows(
        [(piece.length, piece.bin) for piece in packed], [(n, "mine") for n in lengths]
    )
    # Without merging, the first level would leave one bin for each of its 151 groups.
    assert (
        validate_and_count_sequences(packed, 1_000)
        <= 1.15 * sum(filter(None, lengths)) / 1_000
    )


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    assert packing.pack_best_fit([5, 7, 3, 5, 1], 10) == (
        [0, 1, 1, 0, 4],
        [0, 0, 7, 5, 0],
    )


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="between 0 and 8"):
        packing.pack_pieces(table(spark, [(9,)], "length LONG"), 8)


def test_packed_sequences_round_trip_with_byte_level_bpe(spark):
    path = tokens.resolve_tokenizer_path("byte_bpe_50k.json")
    texts = ["Two  words\n", "Ünï 😀", "x"]
    pieces_df = tokens.tokenize_into_pieces(
        documents(spark, enumerate(texts)), path, 64, 50256
    )
    (sequence,) = packing.assemble_sequences(
        packing.pack_pieces(pieces_df, 64)
    ).collect()
    decoded = Tokenizer.from_file(path).decode(
        np.frombuffer(sequence.ids, "<u4").tolist(), False
    )
    assert decoded == "".join(f"{texts[n]}<|endoftext|>" for n in sequence.doc_ids)
