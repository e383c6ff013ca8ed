"""Interpolated Kneser-Ney character n-gram models, counted in Spark and stored in sorted arrays.

Text is normalized to lowercase letters and combining marks. Each run of other characters collapses
to a single space.
"""

import unicodedata
import warnings
from collections.abc import Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    desc,
    expr,
    lit,
    right,
    sort_array,
    struct,
)

from tabwright.llm.batches import (
    extend_hashes,
    sizes_to_offsets,
    slice_by_bytes,
    window_hashes,
)
from tabwright.llm.tables import materialize, join_aggregates

# Unigrams back off to a uniform distribution over roughly all Unicode letters.
UNIFORM_BITS = 17.0

_SPACE, _START = ord(" "), ord("^")


class NGrams(NamedTuple):
    """N-grams for a batch of texts. Text ``i`` has ``distinct[ids[bounds[i]:bounds[i + 1]]]``."""

    distinct: np.ndarray
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> Self:
        """Extract one n-gram, as a row of code points, per letter and per word ending."""
        padded = [f"{' ' * order}{text or ''} " for text in texts.to_pylist()]
        offsets = sizes_to_offsets([len(text) for text in padded])
        codes = _normalize_code_points(
            np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        )
        keep_mask = (codes != _SPACE) | (np.roll(codes, 1) != _SPACE)
        padding = offsets[:-1, None] + np.arange(order)
        codes[padding], keep_mask[padding] = _START, True
        codes = codes[keep_mask]

        starts = np.flatnonzero(codes != _START) - (order - 1)
        hashes = pa.array(
            window_hashes(codes.astype(np.uint64), order)[starts]
        ).dictionary_encode()
        ids = hashes.indices.to_numpy()
        start_by_id = np.empty(len(hashes.dictionary), np.int64)
        start_by_id[ids] = starts
        sizes = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64) - order
        return cls(
            codes[start_by_id[:, None] + np.arange(order)], ids, sizes_to_offsets(sizes)
        )


class HashArray(NamedTuple):
    """A lookup table keyed by sorted n-gram hashes and queried by binary search."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def summing(cls, grams: np.ndarray, values: np.ndarray) -> Self:
        """Build the table by summing ``values`` per distinct n-gram (row of code points)."""
        hashes, indices = np.unique(_hash_ngrams(grams), return_inverse=True)
        return cls(hashes, np.bincount(indices, values))

    def get(self, grams: np.ndarray) -> np.ndarray:
        """Look up the value for each row of code points, defaulting to 0."""
        keys = _hash_ngrams(grams)
        indices = np.minimum(self.hashes.searchsorted(keys), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == keys, self.values[indices], 0)


class CharacterModel(NamedTuple):
    """Discounted n-gram probabilities and their total mass per context."""

    discounted: HashArray
    spent: HashArray

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Return the surprisal, in bits, of each n-gram's last character.

        The probability mass left after discounting weights the lower-order estimate.
        """
        probs = np.full(len(grams), 2**-UNIFORM_BITS)
        for length in range(1, grams.shape[1] + 1):
            gram = grams[:, -length:]
            probs = (
                self.discounted.get(gram) + (1 - self.spent.get(gram[:, :-1])) * probs
            )
        return -np.log2(probs)


def count_ngrams(texts: DataFrame, by: Sequence[str], order: int) -> DataFrame:
    """Count all n-grams in ``text`` as ``(*by, gram, count)``. ``by`` columns must be non-null."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for indices in (
                batch.select(by).to_pandas().groupby(list(by)).indices.values()
            ):
                group = batch.take(indices)
                counts = _count_batch_ngrams(group["text"], order)
                keys = {name: pa.repeat(group[name][0], len(counts)) for name in by}
                yield from pa.table(
                    {**keys, "gram": counts[0], "n": counts[1]}
                ).to_batches()

    schema = f"{texts.select(*by).schema.toDDL()}, gram string, n long"
    partial_counts = texts.select(*by, "text").mapInArrow(count_partition, schema)
    return partial_counts.groupBy(*by, "gram").agg(F.sum("n").alias("count"))


def estimate(
    counts: DataFrame, by: Sequence[str], max_grams: int
) -> dict[tuple, CharacterModel]:
    """Fit one in-memory model per group, keeping at most ``max_grams`` n-grams in total."""
    return collect_models(probabilities(counts, by), by, max_grams)


def probabilities(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute discounted probabilities for n-grams of all orders as ``(*by, gram, count, p)``."""
    grams = materialize(
        _with_continuation_counts(counts, by).withColumn("length", F.length("gram"))
    )
    keys = [*by, "length"]
    tier = expr("least(count, 3)").alias("tier")
    count_of_counts = grams.groupBy(*keys, tier).count().toArrow().to_pandas()
    if count_of_counts.empty:
        return grams.selectExpr(*by, "gram", "count", "0D AS p")
    grouped = count_of_counts.set_index("tier").groupby(keys)["count"]
    discounts = grouped.apply(_estimate_discount).rename("discount").reset_index()

    context_window = Window.partitionBy(*by, expr("left(gram, length - 1)"))
    with_totals = grams.select("*", F.sum("count").over(context_window).alias("total"))
    joined = with_totals.join(
        counts.sparkSession.createDataFrame(pa.table(discounts)), keys
    )
    return materialize(
        joined.selectExpr(*by, "gram", "count", "(count - discount) / total AS p")
    )


def collect_models(
    probs: DataFrame, by: Sequence[str], max_grams: int
) -> dict[tuple, CharacterModel]:
    """Collect the output of ``probabilities`` into one in-memory model per group.

    Above ``max_grams`` rows, warn and prune the rarest n-grams, moving their mass to the lower
    order. ``cross_entropies_by_join`` handles tables of any size without pruning.
    """
    if (n_grams := probs.count()) > max_grams:
        warnings.warn(
            f"only {max_grams} of {n_grams} n-grams are kept in memory", stacklevel=2
        )
        probs = probs.orderBy(desc("count"), F.length("gram"), "gram", *by).limit(
            max_grams
        )
    probs_pdf = probs.select(*by, "gram", "p").toArrow().to_pandas()
    return {key: _build_model(rows) for key, rows in probs_pdf.groupby(list(by))}


def cross_entropies_by_join(
    texts: DataFrame, probs: DataFrame, by: str, order: int
) -> DataFrame:
    """Return ``(text_id, entropies)``, in bits per character, for each text that has n-grams.

    ``entropies`` has one value per model in ``probs`` (the output of ``probabilities``), sorted
    by ``by``. Scoring uses only joins, so no task has to hold a model in memory.
    """
    text_grams = materialize(count_ngrams(texts, ["text_id"], order))
    scored = (
        text_grams.select("gram")
        .distinct()
        .crossJoin(broadcast(probs.select(by).distinct()))
    )
    scored = scored.withColumn("chance", lit(2**-UNIFORM_BITS))
    discounted = probs.selectExpr(by, "gram AS tail", "p").hint("merge")
    context = expr("left(tail, length(tail) - 1)")
    context_mass = materialize(
        discounted.groupBy(by, context.alias("context")).agg(F.sum("p").alias("spent"))
    )
    for length in range(1, order + 1):
        suffixes = scored.withColumn("tail", right("gram", lit(length)))
        joined = suffixes.withColumn("context", context).join(
            discounted, [by, "tail"], "left"
        )
        joined = joined.join(context_mass.hint("merge"), [by, "context"], "left")
        scored = joined.selectExpr(
            by, "gram", "nvl(p, 0) + (1 - nvl(spent, 0)) * chance AS chance"
        )

    bits = expr("-sum(count * log2(chance)) / sum(count) AS bits")
    entropies = (
        join_aggregates(text_grams, scored, "gram").groupBy("text_id", by).agg(bits)
    )
    ordered_entropies = sort_array(collect_list(struct(by, "bits")))["bits"]
    return entropies.groupBy("text_id").agg(ordered_entropies.alias("entropies"))


def _normalize_code_points(codes: np.ndarray) -> np.ndarray:
    """Lowercase letters, keep combining marks, and replace all other code points with spaces."""
    unique_codes = np.flatnonzero(np.bincount(codes))
    lookup = np.full(unique_codes[-1] + 1, _SPACE, np.uint32)
    for code in unique_codes.tolist():
        if unicodedata.category(chr(code))[0] in "LM":
            lookup[code] = ord(chr(code).lower()[0])
    return lookup[codes]


def _hash_ngrams(grams: np.ndarray) -> np.ndarray:
    """Hash each row of code points. Left-padding with zeros does not change the hash."""
    hashes = np.zeros(len(grams), np.uint64)
    for codes in grams.T:
        hashes = extend_hashes(hashes, codes)
    return hashes


def _count_batch_ngrams(texts: pa.Array, order: int) -> pa.Table:
    parts = []
    for chunk in slice_by_bytes(texts):
        grams = NGrams.of(texts[chunk], order)
        gram_strings = pa.array(grams.distinct.view(f"<U{order}").ravel(), pa.string())
        parts.append(pa.table({"gram": gram_strings, "n": np.bincount(grams.ids)}))
    totals = (
        pa.concat_tables(parts)
        .group_by("gram", use_threads=False)
        .aggregate([("n", "sum")])
    )
    return totals.select(["gram", "n_sum"])


def _with_continuation_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Append lower-order n-grams with their continuation counts (distinct preceding characters)."""
    suffix = expr("explode(transform(sequence(1, length(gram)), n -> right(gram, n)))")
    suffixes = (
        counts.select(*by, suffix.alias("longer"))
        .where("length(longer) > 1")
        .distinct()
    )
    return counts.union(
        suffixes.groupBy(*by, expr("substr(longer, 2) AS gram")).count()
    )


def _estimate_discount(grams_by_tier: pd.Series) -> float:
    """Estimate the absolute discount for one model and n-gram order from its count-of-counts."""
    n1 = grams_by_tier.get(1, 0)
    n2 = grams_by_tier.get(2, 0)
    return (n1 + 1) / (n1 + 2 * n2 + 2)


def _build_model(rows: pd.DataFrame) -> CharacterModel:
    rows = rows.sort_values("gram")
    width = int(rows["gram"].str.len().max())
    padded = pc.utf8_lpad(pa.array(rows["gram"]), width, "\0").to_pylist()
    grams = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).reshape(
        -1, width
    )
    probs = rows["p"].to_numpy()
    return CharacterModel(
        *(HashArray.summing(keys, probs) for keys in (grams, grams[:, :-1]))
    )
