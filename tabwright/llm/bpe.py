"""Byte-level BPE encoding and decoding with a given table of merge ranks.

Texts are split into pre-tokens, which are deduplicated within each batch. The fast path uses a
minimal perfect hash to find pre-tokens that are already in the vocabulary. The rest fall back to
byte-pair merging, lowest rank first with ties broken leftmost, using a heap over a linked list.
Merging is O(n log n), so pre-token length is not limited. Token ids match those of tiktoken.

There are no special tokens. Null text is encoded as an empty string, and a null id array decodes to
empty bytes. Invalid UTF-8 is encoded as the replacement character.
"""

import base64
import hashlib
import itertools
from array import array
from collections.abc import Callable, Iterator, Mapping
from functools import lru_cache, partial
from heapq import heappop, heappush
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from tabwright.llm.batches import (
    SLICE_BYTES,
    to_python_list,
    binary_array,
    flatten_bytes,
    sizes_to_offsets,
    limit_arrow_batch_size,
    runs,
    slice_by_bytes,
)
from tabwright.llm.perfect_hash import PerfectHash
from tabwright.sources import files

# GPT-2 pre-tokenization: contractions, and runs of letters, digits, other symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Limits for the per-task merge cache: number of entries and size of a cached pre-token.
_MAX_CACHE_ENTRIES = 1 << 18
_MAX_CACHED_PIECE_BYTES = 32


class BytePairTokenizer(NamedTuple):
    """A BPE vocabulary with column functions to encode and decode batch or streaming data."""

    tokens: pa.Array
    lookup: PerfectHash
    rank_in_slot: np.ndarray
    pattern: str

    @classmethod
    def of(cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN) -> Self:
        """Build a tokenizer from ranks, which must be unique and cover all 256 single bytes."""
        token_by_rank = {rank: token for token, rank in ranks.items()}
        if len(token_by_rank) < len(ranks) or any(
            bytes([code]) not in ranks for code in range(256)
        ):
            raise ValueError(
                "ranks must be distinct, and every single byte must have one"
            )
        lookup = PerfectHash.of(list(ranks))
        rank_in_slot = np.empty(len(ranks), np.int32)
        rank_in_slot[lookup.slots(list(ranks))] = list(ranks.values())
        tokens = pa.array(
            map(token_by_rank.get, range(max(token_by_rank) + 1)), pa.binary()
        )
        return cls(tokens, lookup, rank_in_slot, pattern)

    @classmethod
    def load(cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN) -> Self:
        """Load a ``.tiktoken`` file with one Base64-encoded token and its rank per line."""
        lines = (
            line.split() for line in files.read_text(spark, path).splitlines() if line
        )
        return cls.of(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, text: Column | str) -> Column:
        """Encode each text as an array of integer token ids."""
        return self._encoding(text, lambda ids: ids, "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode each array of token ids to bytes, or to null if any id is null or unknown."""

        @arrow_udf("binary")
        def decode(id_lists: pa.Array) -> pa.Array:
            sizes = id_lists.value_lengths().fill_null(0).to_numpy()
            return pa.concat_arrays(
                [self._decode(id_lists[span]) for span in runs(sizes, SLICE_BYTES)]
            )

        return decode(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode each text, returning a struct of ``ids`` and ``decoded`` bytes.

        This uses one Python worker per task, whereas chaining ``encode`` and ``decode`` uses two.
        """

        def with_decoded(ids: pa.Array) -> pa.Array:
            return pa.StructArray.from_arrays(
                [ids, self._decode(ids)], ["ids", "decoded"]
            )

        return self._encoding(text, with_decoded, "ids array<int>, decoded binary")

    def _encoding(
        self,
        text: Column | str,
        postprocess: Callable[[pa.Array], pa.Array],
        return_type: str,
    ) -> Column:
        @arrow_udf(return_type)
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            merge = self._merger()
            for texts in batches:
                yield from (
                    postprocess(self._encode(texts[span], merge))
                    for span in slice_by_bytes(texts)
                )

        limit_arrow_batch_size(SparkSession.active())
        return encode(make_valid_utf8(text))

    def _merger(self) -> Callable[[bytes], bytes]:
        """Build the per-task cached merge function, which maps a pre-token to its packed ids."""
        ranks = {
            token: rank
            for rank, token in enumerate(to_python_list(self.tokens))
            if token
        }

        def merge(piece: bytes) -> bytes:
            return array("i", merge_bytes(ranks, piece)).tobytes()

        cached_merge = lru_cache(_MAX_CACHE_ENTRIES)(merge)
        return lambda piece: (
            cached_merge(piece)
            if len(piece) <= _MAX_CACHED_PIECE_BYTES
            else merge(piece)
        )

    def _encode(self, texts: pa.Array, merge: Callable[[bytes], bytes]) -> pa.Array:
        # concurrent=False avoids releasing and reacquiring the GIL for every match.
        find_all = partial(regex.compile(self.pattern).findall, concurrent=False)
        pieces_per_text = [find_all(text or "") for text in to_python_list(texts)]
        pieces = pa.array(
            [*itertools.chain.from_iterable(pieces_per_text)], pa.binary()
        ).dictionary_encode()
        distinct_pieces = pieces.dictionary

        candidate_ids = self.rank_in_slot[
            self.lookup.slots(to_python_list(distinct_pieces))
        ]
        is_miss = pc.not_equal(self.tokens.take(candidate_ids), distinct_pieces)
        merged_ids = pa.array(
            [*map(merge, to_python_list(distinct_pieces.filter(is_miss)))], pa.binary()
        )
        packed_candidates = binary_array(
            candidate_ids, candidate_ids.itemsize * np.arange(len(candidate_ids) + 1)
        )
        packed_ids = pc.replace_with_mask(packed_candidates, is_miss, merged_ids).take(
            pieces.indices
        )

        data, byte_offsets = flatten_bytes(packed_ids)
        list_offsets = (
            byte_offsets[sizes_to_offsets([len(row) for row in pieces_per_text])]
            // candidate_ids.itemsize
        )
        return pa.ListArray.from_arrays(list_offsets, data.view(np.int32))

    def _decode(self, id_lists: pa.Array) -> pa.Array:
        flat_ids, list_offsets = _flatten_ids(id_lists)
        is_unknown = (flat_ids < 0) | (flat_ids >= len(self.tokens))
        pieces = self.tokens.take(pa.array(flat_ids, mask=is_unknown))
        data, byte_offsets = flatten_bytes(pieces)
        n_unknown = np.diff(
            sizes_to_offsets(pieces.is_null().to_numpy(zero_copy_only=False))[
                list_offsets
            ]
        )
        return pc.if_else(
            n_unknown == 0, binary_array(data, byte_offsets[list_offsets]), None
        )


def merge_bytes(ranks: Mapping[bytes, int], piece: bytes) -> list[int]:
    """Encode one pre-token by merging adjacent parts until no pair is in the vocabulary.

    Parts form a doubly linked list indexed by start offset. ``pair_ranks`` holds the rank of
    merging each part with the next. A heap entry packs rank and start offset into one integer, and
    is skipped as stale if its rank no longer matches ``pair_ranks``.
    """
    size, get_rank = len(piece), ranks.get
    next_start = list(range(1, size + 1))
    prev_start = list(range(-1, size))
    pair_ranks = [get_rank(piece[i : i + 2]) for i in range(size - 1)] + [None]
    heap = sorted(
        [rank * size + i for i, rank in enumerate(pair_ranks) if rank is not None]
    )
    while heap:
        rank, start = divmod(heappop(heap), size)
        if pair_ranks[start] != rank:
            continue
        middle = next_start[start]
        end = next_start[start] = next_start[middle]
        next_start[middle], pair_ranks[middle], prev_start[end] = 0, None, start
        rank = pair_ranks[start] = (
            get_rank(piece[start : next_start[end]]) if end < size else None
        )
        if rank is not None:
            heappush(heap, rank * size + start)
        if start:
            left_start = prev_start[start]
            rank = pair_ranks[left_start] = get_rank(piece[left_start:end])
            if rank is not None:
                heappush(heap, rank * size + left_start)
    return [ranks[piece[start:end]] for start, end in enumerate(next_start) if end]


def ids_digest(ids: Column | str) -> Column:
    """Return the SHA-256 hex digest of each id array, serialized as little-endian int32."""

    @arrow_udf("string")
    def digest(id_lists: pa.Array) -> pa.Array:
        flat_ids, list_offsets = _flatten_ids(id_lists)
        rows = np.split(flat_ids.astype("<i4", copy=False), list_offsets[1:-1])
        return pa.array([hashlib.sha256(row).hexdigest() for row in rows], pa.string())

    return digest(ids)


def _flatten_ids(id_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened ids, with null ids replaced by -1, and the list offsets."""
    sizes = id_lists.value_lengths().fill_null(0).to_numpy()
    return id_lists.flatten().fill_null(-1).to_numpy(), sizes_to_offsets(sizes)
