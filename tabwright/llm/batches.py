"""Work on Arrow batches of text inside a task, a bounded number of bytes at a time."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

import tabwright

# The functions that run in tasks travel with them, so executors need no copy of the library.
cloudpickle.register_pickle_by_value(tabwright)

BATCH_BYTES = 4 << 20
SLICE_BYTES = 1 << 20

_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


class Words(NamedTuple):
    """The words of several texts. Text ``i`` reads ``terms[ids[bounds[i]:bounds[i + 1]]]``."""

    terms: pa.Array
    ids: np.ndarray
    bounds: np.ndarray


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches, unless it has a limit of its own.

    Spark's default holds 64 MB of text several times over, outside the heap and in every worker.
    """
    if spark.conf.get(_BATCH_LIMIT, None) is None:
        spark.conf.set(_BATCH_LIMIT, BATCH_BYTES)


def runs(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Cut items into consecutive runs that fit a budget. An item beyond it forms a run alone."""
    borders = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(borders, borders[start] + budget, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_by_bytes(texts: pa.Array, budget: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut texts into runs of about ``budget`` bytes. No text is ever cut."""
    return runs(pc.binary_length(texts).fill_null(0).to_numpy(), budget)


def make_text_udf(
    compute: Callable[[pa.Array], pa.Array], returns: str, budget: int = SLICE_BYTES
) -> Callable[[Column | str], Column]:
    """Make a column function of one that maps an array of texts to an array of results."""

    def by_run(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(texts[run]) for run in slice_by_bytes(texts, budget)]
        )

    limit_arrow_batch_size(SparkSession.active())
    by_run.__name__ = compute.__name__
    return arrow_udf(by_run, returns)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where items of these sizes start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after the other."""
    borders = sizes_to_offsets(sizes)
    return np.repeat(starts - borders[:-1], sizes) + np.arange(borders[-1])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values end to end, and the offsets of the values. Null counts as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    borders = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[borders[0] : borders[-1]],
        borders - borders[0],
    )


def binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``flat_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Lower-case A to Z and split at the given ASCII characters. A null text has no words."""
    folding = bytes.maketrans(separators, b" " * len(separators)).lower()
    data, offsets = flatten_bytes(texts)
    pieces = pc.split_pattern(
        binary_array(data.tobytes().translate(folding), offsets), " "
    )
    is_word = pc.binary_length(pieces.values).to_numpy() > 0
    words = pieces.values.filter(is_word).dictionary_encode()
    bounds = sizes_to_offsets(is_word)[pieces.offsets.to_numpy()]
    return Words(words.dictionary, words.indices.to_numpy(), bounds)


def to_python_list(values: pa.Array) -> list:
    """The values of an array, many times faster than ``to_pylist`` gives them."""
    return values.to_numpy(zero_copy_only=False).tolist()


def hash_bytes(values: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each value that is the same in every process."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finalizer: a one-to-one mixing of unsigned 64-bit numbers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def extend_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The hashes of sequences after one more well-mixed value is added to each."""
    return hashes * np.uint64(0x9E3779B97F4A7C15) + values


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A hash for every run of ``width`` consecutive well-mixed values."""
    count = max(len(values) - width + 1, 0)
    hashes = values[:count]
    for shift in range(1, width):
        hashes = extend_hashes(hashes, values[shift : shift + count])
    return hashes


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Like ``np.unique``, whose hash table is several times slower than a sort on numbers."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
