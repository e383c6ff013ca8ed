"""Build the posting lists of one index segment and intersect them within a task."""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from tabwright.llm.batches import (
    Words,
    binary_array,
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
    runs,
)

# A list id and a position are packed into one sort key, with room for a past-the-end sentinel.
_POSITION_BITS = 40
_SENTINEL_POSITION = 1 << 36

_CANDIDATE_BATCH_SIZE = 1 << 20


def build_postings(tokens: Words) -> pa.Array:
    """Return each term's positions in ascending order, delta-encoded as 32-bit integers."""
    keys = np.sort(
        (tokens.ids.astype(np.int64) << _POSITION_BITS) + np.arange(len(tokens.ids))
    )
    positions = keys & (_SENTINEL_POSITION - 1)
    offsets = sizes_to_offsets(np.bincount(tokens.ids, minlength=len(tokens.terms)))
    deltas = np.diff(positions, prepend=0)
    deltas[offsets[:-1]] = positions[offsets[:-1]]
    return binary_array(deltas.astype("<u4"), 4 * offsets)


class PostingLists(NamedTuple):
    """Posting lists packed into one sorted array, so a batch of lookups is one vectorized search."""

    keys: np.ndarray
    sizes: np.ndarray

    @classmethod
    def read(cls, deltas: pa.Array) -> Self:
        """Decode the posting lists produced by ``build_postings``."""
        data, offsets = flatten_bytes(deltas)
        prefix_sums = sizes_to_offsets(data.view("<u4"))
        sizes = np.diff(offsets) // 4
        bases = (np.arange(len(sizes)) << _POSITION_BITS) - prefix_sums[
            offsets[:-1] // 4
        ]
        keys = prefix_sums[1:] + np.repeat(bases, sizes)
        return cls(np.append(keys, len(sizes) << _POSITION_BITS), sizes)

    def at_or_after(self, list_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each list's first position at or after the given one, or the sentinel if none."""
        bases = list_ids << _POSITION_BITS
        return np.minimum(
            self.keys[self.keys.searchsorted(bases + positions)] - bases,
            _SENTINEL_POSITION,
        )

    def occurrences(self, phrases: np.ndarray, slop: int) -> Iterator[np.ndarray]:
        """Find equal-length phrases, given as rows of posting list ids, in bounded batches.

        Yields the arrays (phrase index, first position, last position).
        """
        for batch in runs(self.sizes[phrases].min(axis=1), _CANDIDATE_BATCH_SIZE):
            phrase_ids, first, last = self._intersect(phrases[batch], slop)
            yield np.array([phrase_ids + batch.start, first, last])

    def _intersect(self, phrases: np.ndarray, slop: int) -> tuple[np.ndarray, ...]:
        """Intersect each phrase's posting lists, rarest term first, pruning candidates at each step."""
        phrase_length = phrases.shape[1]
        anchor_offsets, *remaining_offsets = np.argsort(
            self.sizes[phrases], axis=1, kind="stable"
        ).T
        rarest = phrases[np.arange(len(phrases)), anchor_offsets]
        phrase_ids = np.repeat(np.arange(len(phrases)), self.sizes[rarest])
        anchor_positions = (
            self.keys[
                concat_ranges(sizes_to_offsets(self.sizes)[rarest], self.sizes[rarest])
            ]
            % _SENTINEL_POSITION
        )
        starts = anchor_positions - anchor_offsets[phrase_ids]
        for offsets in remaining_offsets:
            offset = offsets[phrase_ids]
            implied_starts = (
                self.at_or_after(phrases[phrase_ids, offset], starts + offset - slop)
                - offset
            )
            phrase_ids = phrase_ids[implied_starts <= starts + slop]
            starts = starts[implied_starts <= starts + slop]

        # Verify term order for the remaining candidates, from every start position within the slop.
        shifts = np.arange(slop + 1)
        phrase_ids = np.repeat(phrase_ids, len(shifts))
        starts = (starts[:, None] - shifts).ravel()
        first = last = self.at_or_after(phrases[phrase_ids, 0], starts)
        for offset in range(1, phrase_length):
            last = self.at_or_after(phrases[phrase_ids, offset], last + 1)
        is_match = (first == starts) & (last - first < phrase_length + slop)
        return phrase_ids[is_match], first[is_match], last[is_match]


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping spans per group, given the arrays (group id, first position, last position)."""
    group_ids, first, last = spans[:, np.lexsort(spans[1::-1])]
    running_end = np.maximum.accumulate((group_ids << _POSITION_BITS) + last)
    is_new_span = (group_ids << _POSITION_BITS) + first > np.append(-1, running_end)[
        :-1
    ]
    return np.array(
        [
            group_ids[is_new_span],
            first[is_new_span],
            running_end[np.roll(is_new_span, -1)] % _SENTINEL_POSITION,
        ]
    )
