"""Parity sketches of shingle sets.

Each shingle flips the sketch bit indexed by its 64-bit hash. Shingles common to two sets cancel
out, so the Hamming distance between two sketches is a lower bound on the size of the sets'
symmetric difference. Sketches are used in two compact forms:

- Partitioned into blocks, each keyed by the XOR of its hashes. If two sketches differ in fewer bits
  than there are blocks, at least one block must match, so an equi-join finds the pair.
- XOR-folded to a few bits per shingle, which never increases the Hamming distance.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from tabwright.llm.batches import (
    WHITE_SPACE,
    to_python_list,
    hash_bytes,
    splitmix64,
    sorted_distinct,
    split_words,
    window_hashes,
)

CANDIDATE_PAIRS_SCHEMA = "a long, b long, has_more boolean"

_BITS_PER_SHINGLE = 8
# Without a few extra blocks, small sets would often match on empty blocks.
_EXTRA_BLOCKS = 8


class JaccardThreshold(NamedTuple):
    """A minimum Jaccard similarity, stored as the fraction ``shared / of`` for exact comparisons."""

    shared: int
    of: int

    @classmethod
    def at(cls, similarity: float) -> Self:
        """Create a threshold from a similarity in (0, 1]."""
        fraction = Fraction(similarity).limit_denominator(10**6)
        return cls(fraction.numerator, fraction.denominator)

    def largest_partner(self, size):
        """Return the maximum size of a set that can match a set of the given size."""
        return size * self.of // self.shared

    def max_difference(self, size, other_size):
        """Return the maximum symmetric difference between matching sets of the given sizes."""
        return (size + other_size) * (self.of - self.shared) // (self.of + self.shared)

    def bands(self, size: int) -> Iterator[tuple[int, int]]:
        """Yield (band, maximum symmetric difference) for each size band a set can match in.

        Band ``b`` covers sizes with bit length ``b``. A pair is compared in its smaller set's band.
        """
        min_match_size = -(-size * self.shared // self.of)
        for band in range(min_match_size.bit_length(), size.bit_length()):
            yield band, self.max_difference(size, 2**band - 1)
        yield size.bit_length(), self.max_difference(size, self.largest_partner(size))

    def n_blocks(self, band: int, blocks_per_difference: float) -> int:
        """Return a band's block count, which exceeds the number a matching pair can differ in."""
        max_diff = self.max_difference(2**band, self.largest_partner(2**band))
        return math.ceil(blocks_per_difference * max_diff) + _EXTRA_BLOCKS


def shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct word shingle hashes of each text.

    A text with fewer than ``shingle_size`` words produces a single shingle.
    """
    words = split_words(texts, WHITE_SPACE)
    hashes = hash_bytes(to_python_list(words.terms))[words.ids]
    for doc_hashes in np.split(hashes, words.bounds[1:-1]):
        yield sorted_distinct(
            splitmix64(window_hashes(doc_hashes, min(shingle_size, len(doc_hashes))))
        )


def block_keys(shingles: np.ndarray, band: int, n_blocks: int) -> np.ndarray:
    """Return a join key for each sketch block, specific to the band and block position."""
    starts = np.arange(n_blocks, dtype=np.uint64) * np.uint64(2**64 // n_blocks)
    prefix_xor = np.zeros(len(shingles) + 1, np.uint64)
    np.bitwise_xor.accumulate(shingles, out=prefix_xor[1:])
    boundary_xor = prefix_xor[
        np.append(np.searchsorted(shingles, starts), len(shingles))
    ]
    position_hashes = splitmix64(starts + np.uint64(band))
    return (boundary_xor[1:] ^ boundary_xor[:-1] ^ position_hashes).view(np.int64)


def folded_sketch(shingles: np.ndarray) -> bytes:
    """Return a set's parity sketch, folded to a power-of-two number of bits."""
    n_bits = max(64, 1 << (_BITS_PER_SHINGLE * len(shingles) - 1).bit_length())
    flips = np.bincount(
        (shingles & np.uint64(n_bits - 1)).view(np.int64), minlength=n_bits
    )
    return np.packbits(flips.astype(np.uint8) & 1).tobytes()


def find_candidate_pairs(
    tile: pa.Table, threshold: JaccardThreshold, top_k: int | None
) -> pa.Table:
    """Find candidate pairs in a bounded tile of sets, pruning by folded-sketch Hamming distance.

    Each set is compared with equal or larger sets that pass the size filter and differ in both
    ``side`` and ``component``. Their sketches are folded to the width of its sketch, and only the
    ``top_k`` nearest candidates are kept.
    """
    tile = tile.sort_by([("size", "ascending"), ("id", "ascending")])
    ids, sizes, sides, components = (
        tile[name].to_numpy().astype(np.int64)
        for name in ("id", "size", "side", "component")
    )
    sketches = [
        np.frombuffer(sketch, np.uint64) for sketch in tile["sketch"].to_pylist()
    ]
    window_ends = np.searchsorted(sizes, threshold.largest_partner(sizes), "right")
    pairs, width = [], 0
    for i in range(len(ids) - 1):
        if len(sketches[i]) != width:
            width, offset = len(sketches[i]), i
            folded = np.stack(
                [np.bitwise_xor.reduce(s.reshape(-1, width)) for s in sketches[i:]]
            )
        others = np.arange(i + 1, window_ends[i])
        others = others[
            (sides[others] != sides[i]) & (components[others] != components[i])
        ]
        distances = np.bitwise_count(folded[others - offset] ^ sketches[i]).sum(
            1, np.int64
        )
        is_candidate = distances <= threshold.max_difference(sizes[i], sizes[others])
        ranked_ids = ids[others[is_candidate]][
            np.argsort(distances[is_candidate], kind="stable")
        ]
        top_ids = ranked_ids[:top_k].tolist()
        pairs += [
            (ids[i], other_id, len(top_ids) < len(ranked_ids)) for other_id in top_ids
        ]
    pair_type = pa.struct(
        [("a", pa.int64()), ("b", pa.int64()), ("has_more", pa.bool_())]
    )
    return pa.Table.from_struct_array(pa.array(pairs, pair_type))
