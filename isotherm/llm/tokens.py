"""Documents as token ids, cut into pieces that fit a training sequence."""

import os
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from isotherm.llm.arrays import (
    to_list_array,
    byte_lengths,
    concat_lists_by_index,
    dictionary_encode_lists,
    lengths_to_offsets,
    concat_ranges,
    slice_by_size,
)

_PIECE_SCHEMA = "doc_id LONG, piece INT, start LONG, length LONG, ids BINARY"
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())

# Bytes of text whose words are looked up together, and bytes whose ids are held at once.
_VOCABULARY_BYTES = 2**25
_OUTPUT_BYTES = 2**21

_WORDS_PER_CALL = 200
_LOWERCASE_LATIN = "a-zß-öø-ÿ"
_PLAIN_WORD_PATTERN = rf"^\pL*[{_LOWERCASE_LATIN}][.,]?$"
_NORMALIZED_TEXT_PATTERN = re.compile(f"[{_LOWERCASE_LATIN} ]+")
_PROBE_TEXT = "It's  Raining, isn't it.\nÜber 20 °C; café... <|endoftext|>\tEnd."


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in `folder`, by default the one that `TOKENIZER_DIR` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, max_length: int, end_id: int
) -> DataFrame:
    """Encode every whole text, append `end_id`, and cut the ids into pieces of `max_length`.

    Returns `doc_id`, `piece` (from 0), `start` (the document's ids before the piece), `length` and
    `ids` (little-endian, unsigned, 32 bits each). A null or empty text is the end id alone. Rows
    with a null or repeated id are encoded like any other. The file, in the format of the
    `tokenizers` package, is read here and travels with the tasks.
    """
    definition = Tokenizer.from_file(tokenizer_path).to_str()
    text = F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")
    texts = docs.select(F.col("doc_id").cast("long"), text)
    return texts.mapInArrow(
        partial(_tokenize_batches, definition, max_length, end_id), _PIECE_SCHEMA
    )


class TextEncoder:
    """Encodes texts as `Tokenizer.encode` would, without adding special tokens.

    A lower-casing vocabulary that marks word ends treats a word alike wherever it stands. With
    such a one, each different word of a batch is encoded only once.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.wordwise = False
        if suffix := getattr(self.tokenizer.model, "end_of_word_suffix", None):
            vocabulary = self.tokenizer.get_vocab()
            self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self.ends_word[
                [i for token, i in vocabulary.items() if token.endswith(suffix)]
            ] = True
            # Small Latin letters are in normal form already, which spares half of the work.
            self.bare = Tokenizer(self.tokenizer.model)
            self.bare.pre_tokenizer = WhitespaceSplit()
            letters = filter(
                _NORMALIZED_TEXT_PATTERN.match, map(chr, range(ord("a"), 256))
            )
            spell = self.tokenizer.pre_tokenizer.pre_tokenize_str
            self.spellings = {ord(letter): spell(letter)[0][0] for letter in letters}
            probe = pa.array([_PROBE_TEXT])
            self.wordwise = next(self._word_by_word(probe)).equals(
                self._one_by_one(probe)
            )

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """The ids of each text, in order, a few texts at a time."""
        sizes = byte_lengths(texts)
        if self.wordwise:
            for part in slice_by_size(sizes, _VOCABULARY_BYTES):
                yield from self._word_by_word(texts[part])
        else:
            yield from (
                self._one_by_one(texts[part])
                for part in slice_by_size(sizes, _OUTPUT_BYTES // 8)
            )

    def _one_by_one(self, texts: pa.Array) -> pa.ListArray:
        encoded = self.tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encoded], _TOKEN_IDS_TYPE)

    def _word_by_word(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        forms, forms_of_text = dictionary_encode_lists(pc.ascii_split_whitespace(texts))
        # "Rain", "rain," and "rain." are one word, followed by a mark that is encoded apart.
        detached = pc.replace_substring(pc.ascii_lower(forms), ".", " .")
        detached = pc.replace_substring(detached, ",", " ,")
        plain = pc.match_substring_regex(forms, _PLAIN_WORD_PATTERN)
        parts = pc.ascii_split_whitespace(pc.if_else(plain, detached, forms))
        words, words_of_form = dictionary_encode_lists(parts)
        form_ids = concat_lists_by_index(self._encode_words(words), words_of_form)
        for part in slice_by_size(byte_lengths(texts), _OUTPUT_BYTES):
            yield concat_lists_by_index(form_ids, forms_of_text[part])

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        normal = pc.match_substring_regex(words, f"^[{_LOWERCASE_LATIN}]+$")
        kinds = np.asarray(normal).astype(int) + np.asarray(pc.utf8_is_alpha(words))
        encoded = [
            self._in_one_call(alike[start : start + _WORDS_PER_CALL])
            for alike in (words.filter(kinds == kind) for kind in range(3))
            for start in range(0, len(alike), _WORDS_PER_CALL)
        ]
        return pa.concat_arrays(encoded).take(kinds.argsort(kind="stable").argsort())

    def _in_one_call(self, words: pa.Array) -> pa.ListArray:
        """Encode words as one text if each has one word end, which then tells them apart."""
        if pc.all(pc.utf8_is_alpha(words)).as_py():
            tokenizer = self.tokenizer
            text = " ".join(words.to_numpy(zero_copy_only=False))
            if _NORMALIZED_TEXT_PATTERN.fullmatch(text):
                tokenizer = self.bare
                text = text.translate(self.spellings)
            (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
            ids = np.array(encoding.ids, np.uint32)
            if len(ends := np.flatnonzero(self.ends_word[ids])) == len(words):
                return to_list_array(ids, np.diff(ends, prepend=-1))
        return self._one_by_one(words)


def _tokenize_batches(
    definition: str, max_length: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # A task has one core, so the tokenizer must not start a thread for each core of the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = None
    for batch in batches:
        encoder = encoder or TextEncoder(definition)
        done = 0
        for encoded in encoder.encode(batch["text"]):
            yield _cut(
                batch["doc_id"][done : done + len(encoded)], encoded, max_length, end_id
            )
            done += len(encoded)


def _cut(
    doc_ids: pa.Array, encoded: pa.ListArray, max_length: int, end_id: int
) -> pa.RecordBatch:
    sizes = encoded.value_lengths().to_numpy().astype(np.int64)
    ids = np.insert(encoded.flatten().to_numpy(), np.cumsum(sizes), end_id).astype(
        "<u4"
    )
    counts = sizes // max_length + 1
    rows = np.repeat(np.arange(len(sizes)), counts)
    piece = concat_ranges(np.zeros_like(counts), counts)
    length = np.minimum(max_length, sizes[rows] + 1 - piece * max_length)
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(4 * length).astype(np.int32)),
        pa.py_buffer(ids),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(rows),
            "piece": piece.astype(np.int32),
            "start": piece * max_length,
            "length": length,
            "ids": pa.Array.from_buffers(pa.binary(), len(rows), buffers),
        }
    )
