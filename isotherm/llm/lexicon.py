"""Fuzzy word lookup using Levenshtein automata over a trie of terms.

Each word's automaton is bit-parallel, following Wu and Manber (CACM 1992): bit `i` of state `e` is
set if the word's first `i` characters are within `e` edits of the current trie prefix. A branch is
pruned as soon as no state is active. The traversal is vectorized across words.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from isotherm.llm.arrays import lengths_to_offsets, concat_ranges

MAX_EDITS = 2

# Ensures that the longest matching word, plus the empty prefix, fits in a 32-bit state.
MAX_TERM_CHARS = 31 - MAX_EDITS


def max_edit_distance(term: str) -> int:
    """Return the allowed edit distance: 0 below four characters, 1 below nine, otherwise 2.

    Short terms must match exactly because most edits turn them into a different word.
    """
    return 0 if len(term) < 4 else 1 if len(term) < 9 else MAX_EDITS


class Lexicon:
    """A trie of terms. Nodes are numbered breadth-first, so a node's children are contiguous."""

    def __init__(self, terms: Sequence[str]):
        if not all(0 < len(term) <= MAX_TERM_CHARS for term in terms):
            raise ValueError(f"terms must have 1 to {MAX_TERM_CHARS} characters")
        self.terms = tuple(terms)
        prefixes = {term[:n] for term in terms for n in range(len(term) + 1)} | {""}
        prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        node_by_prefix = {prefix: node_id for node_id, prefix in enumerate(prefixes)}
        parents = np.array(
            [node_by_prefix[prefix[:-1]] for prefix in prefixes[1:]], int
        )
        self.n_children = np.bincount(parents, minlength=len(prefixes))
        self.first_child = lengths_to_offsets(self.n_children)[:-1] + 1
        last_chars = [ord(prefix[-1]) if prefix else 0 for prefix in prefixes]
        self.alphabet, self.symbol = np.unique(last_chars, return_inverse=True)
        self.widest = max(
            len(self.alphabet), np.bincount(list(map(len, prefixes))).max()
        )

        self.allowed = np.array([max_edit_distance(term) for term in terms], int)
        self.term_at = np.full(len(prefixes), -1)
        self.slack = np.zeros(len(prefixes), int)
        for term_id, term in enumerate(terms):
            self.term_at[node_by_prefix[term]] = term_id
            path = [node_by_prefix[term[:n]] for n in range(len(term) + 1)]
            self.slack[path] = np.maximum(self.slack[path], self.allowed[term_id])

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and edit distance of the closest matching term for each word.

        The index is -1 if no term is within its allowed edit distance. Ties go to the first term.
        """
        no_match = (MAX_EDITS + 1) << 32
        best = np.full(len(words), no_match)
        lengths = pc.utf8_length(words).to_numpy()
        valid_lengths = {
            len(term) + delta
            for term, edits in zip(self.terms, self.allowed)
            for delta in range(-edits, edits + 1)
        }
        candidates = np.flatnonzero(np.isin(lengths, list(valid_lengths)))
        batch_size = 2**18 // self.widest + 1
        for start in range(0, len(candidates), batch_size):
            batch = candidates[start : start + batch_size]
            for word_ids, term_ids, edits in self._descend(
                words.take(batch).to_pylist(), lengths[batch]
            ):
                np.minimum.at(best, batch[word_ids], edits << 32 | term_ids)
        return np.where(best < no_match, best & 0xFFFFFFFF, -1), best >> 32

    def _descend(self, words: list[str], lengths: np.ndarray):
        """Traverse the trie, yielding the word indices, term indices and edit distances of matches."""
        masks = self._character_masks(words, lengths)
        accept_bits = (1 << lengths).astype(np.uint32)
        valid_bits = accept_bits | (accept_bits - 1)
        word_ids = np.arange(len(words))
        nodes = np.zeros(len(words), int)
        initial_states = (2 << np.arange(MAX_EDITS + 1, dtype=np.uint32)) - 1
        states = np.repeat(initial_states[:, None], len(words), axis=1)
        while len(word_ids):
            fan_out = self.n_children[nodes]
            word_ids = word_ids.repeat(fan_out)
            nodes = concat_ranges(self.first_child[nodes], fan_out)
            prev_states = states.repeat(fan_out, axis=1)
            states = (prev_states << 1) & masks[word_ids, self.symbol[nodes]]
            for e in range(1, MAX_EDITS + 1):
                states[e] |= (
                    prev_states[e - 1] | (prev_states[e - 1] | states[e - 1]) << 1
                )
            active = np.flatnonzero(
                states[self.slack[nodes], np.arange(len(nodes))] & valid_bits[word_ids]
            )
            word_ids = word_ids[active]
            nodes = nodes[active]
            states = states.take(active, axis=1)

            terminals = np.flatnonzero(self.term_at[nodes] >= 0)
            term_ids = self.term_at[nodes[terminals]]
            edits = (states[:, terminals] & accept_bits[word_ids[terminals]] == 0).sum(
                axis=0
            )
            is_match = edits <= self.allowed[term_ids]
            yield word_ids[terminals[is_match]], term_ids[is_match], edits[is_match]

    def _character_masks(self, words: list[str], lengths: np.ndarray) -> np.ndarray:
        """Return, per word and symbol, a bitmask of the word's prefixes that end in that symbol."""
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        symbols = np.searchsorted(self.alphabet, code_points) % len(self.alphabet)
        bits = (2 << concat_ranges(np.zeros_like(lengths), lengths)) * (
            self.alphabet[symbols] == code_points
        )
        flat_indices = (
            np.arange(len(words)).repeat(lengths) * len(self.alphabet) + symbols
        )
        masks = np.bincount(flat_indices, bits, len(words) * len(self.alphabet))
        return masks.astype(np.uint32).reshape(len(words), -1)
