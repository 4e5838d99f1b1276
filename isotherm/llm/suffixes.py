"""Non-recursive suffix array construction using Lyndon grouping.

Based on Baier, "Linear-time Suffix Sorting: A New Approach for Suffix Array Construction" (CPM 2016).
Phase 1 groups suffixes by their longest Lyndon prefix. It initially groups by first byte, then
processes the groups in descending order. Each member points to its previous smaller suffix and
extends that suffix's prefix, moving it to a new group directly above its old one.
Phase 2 processes the groups in ascending order and sorts each by the suffixes following its prefix,
which belong to lower groups and are therefore already sorted.

Consecutive groups whose members are not adjacent in the text are independent, so they are processed
in one vectorized step, using an integer sort in place of the paper's bucket counting.
"""

from dataclasses import dataclass

import numpy as np

from isotherm.llm.arrays import gaps, find_runs

_MIN_LOOKAHEAD = 256
_PREFIX_BATCH_SIZE = 4096


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic order."""
    grouper = _SuffixGrouper(text)
    steps = []
    while grouper.top > 1:
        steps.append(grouper.take_highest_groups())

    order = np.empty(len(text) + 1, np.int32)
    rank = np.zeros(len(text) + 2, np.int32)
    start = 1
    for step in reversed(steps):
        members = step.members
        end = start + len(step.members)
        if step.ties is not None:
            members = members[((step.ties << 32) | rank[step.followers]).argsort()]
        order[start:end] = members
        rank[members] = np.arange(start, end)
        start = end
    return order[1:] - 1


def shares_prefix_with_previous(
    text: np.ndarray, suffixes: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the suffixes whose first `length` bytes match those of the previous suffix."""
    prefixes = np.ndarray(len(text) - length + 1, f"S{length}", text, strides=(1,))
    matches = np.zeros(len(suffixes), bool)
    for start in range(1, len(suffixes), _PREFIX_BATCH_SIZE):
        batch = prefixes[suffixes[start - 1 : start + _PREFIX_BATCH_SIZE]]
        matches[start : start + _PREFIX_BATCH_SIZE] = batch[1:] == batch[:-1]
    return matches


@dataclass(frozen=True, slots=True)
class _GroupingStep:
    """Members of the groups finalized in one step, with `ties` as their primary sort key.

    Tied members start with the same repetitions of a Lyndon word and are ordered by `followers`,
    the suffixes that come after those repetitions.
    """

    members: np.ndarray
    ties: np.ndarray | None
    followers: np.ndarray | None


class _SuffixGrouper:
    """Phase 1 state. Positions are 1-based, between two sentinels that sort before every byte.

    `order` lists positions by group, and a group's id is the index of its first slot. Slots from
    `top` onward are finalized. `before` and `after` form a doubly linked list of the remaining
    positions in text order, so finding the previous smaller suffix never visits finalized ones.
    """

    def __init__(self, text: np.ndarray):
        self.top = len(text) + 1
        counts = np.bincount(text, minlength=256)
        group_starts = (np.cumsum(counts) - counts + 1).astype(np.int32)
        self.order = np.pad(text.argsort(kind="stable").astype(np.int32) + 1, (1, 0))
        self.group = np.pad(group_starts[text], (1, 0))
        self.slot = np.empty(self.top, np.int32)
        self.slot[self.order] = np.arange(self.top)
        self.size = np.ones(self.top, np.int32)
        self.size[group_starts[counts > 0]] = counts[counts > 0]
        self.before = np.arange(-1, self.top, dtype=np.int32)
        self.after = self.before + 2

    def take_highest_groups(self) -> _GroupingStep:
        """Finalize the highest groups and extend the prefixes of their previous smaller suffixes."""
        members = self._independent_members()
        self.top -= len(members)
        group = self.group[members]
        previous = self.before[members]

        # Adjacent members repeat the same Lyndon word and share the pointer of the first in the run.
        run_starts = (self.group.take(previous) != group).nonzero()[0]
        run_lengths = gaps(run_starts, len(members))
        previous = previous[run_starts]
        following = self.after[members[run_starts + run_lengths - 1]]
        self.after.put(previous, following)
        self.before.put(following, previous)

        remaining = (run_starts + run_lengths).repeat(run_lengths) - np.arange(
            len(members)
        )
        # No run is longer than its group, so this sorts by group, then by repetition count.
        sort_keys = group + remaining
        self._promote(previous, sort_keys[run_starts])
        if len(members) == 1:
            return _GroupingStep(members, None, None)
        return _GroupingStep(
            members.astype(np.int32), sort_keys, following.repeat(run_lengths)
        )

    def _independent_members(self) -> np.ndarray:
        """Return the members of as many mutually non-adjacent top groups as possible, in text order."""
        highest_group = self.group[self.order[self.top - 1]]
        scan_start = max(1, min(highest_group, self.top - _MIN_LOOKAHEAD))
        max_dependent, scan_end = 0, self.top
        while True:
            positions = self.order[scan_start:scan_end]
            group = self.group.take(positions)
            neighbour = self.group.take(self.before.take(positions))
            max_dependent = max(
                max_dependent,
                (np.minimum(group, neighbour) * (group != neighbour)).max(),
            )
            first_slot = max_dependent + self.size[max_dependent]
            if first_slot >= scan_start:
                return np.sort(self.order[first_slot : self.top]).astype(np.intp)
            scan_start, scan_end = (
                max(first_slot, 2 * scan_start - self.top),
                scan_start,
            )

    def _promote(self, suffixes: np.ndarray, extensions: np.ndarray) -> None:
        """Move suffixes to the top of their groups, creating one new group per prefix extension."""
        keys = (self.group.take(suffixes).astype(np.int64) << 32) | extensions
        sort_order = keys.argsort()
        suffixes = suffixes[sort_order].astype(np.intp)
        keys = keys[sort_order]
        old_groups = keys >> 32
        run_starts, counts = find_runs(old_groups)
        groups = old_groups[run_starts]
        self.size[groups] -= counts
        boundary = groups + self.size[groups]
        new_slots = (boundary - run_starts).repeat(counts) + np.arange(len(keys))

        old_slots = self.slot[suffixes]
        self.order.put(old_slots, -1)
        displaced = self.order[new_slots]
        displaced = displaced[displaced >= 0]
        vacated = old_slots[old_slots < boundary.repeat(counts)]
        self.order.put(vacated, displaced)
        self.slot.put(displaced, vacated)
        self.order[new_slots], self.slot[suffixes] = suffixes, new_slots

        run_starts, counts = find_runs(keys)
        self.group[suffixes] = new_slots[run_starts].repeat(counts)
        self.size[new_slots[run_starts]] = counts
