"""A text quality classifier: calibrated kernel ridge regression on document statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel over the standardized
statistics. Each task accumulates per-fold normal equations for its labelled rows, so a single scan
yields both the final and the out-of-fold weights. Isotonic calibration is fitted on the out-of-fold
scores, which are as uncertain as scores for unseen documents. The model has no intercept, so a text
unlike any training example gets a low score.

Scores depend only on the text, which is never truncated. Null text is treated as empty.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, stddev_pop, struct

from tabwright.functions.blocks import reduce_blocks
from tabwright.functions.frames import column
from tabwright.llm.batches import (
    WHITE_SPACE,
    Words,
    flatten_bytes,
    splitmix64,
    sorted_distinct,
    split_words,
    make_text_udf,
    window_hashes,
)
from tabwright.llm.calibration import IsotonicCurve
from tabwright.llm.tables import (
    hash_bucket,
    semi_join_ids,
    select_id_and_text,
    materialize,
)

# ASCII character classes to count. Two more are implicit: other ASCII symbols, then bytes >= 128.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,;:",
    "!?",
)

STATISTICS = (
    *(
        "upper_case",
        "digits",
        "white_space",
        "pauses",
        "exclamations",
        "symbols",
        "letters",
    ),
    *("log_words", "log_word_length", "short_words", "distinct_words", "top_word"),
    *("stutters", "distinct_trigrams", "log_words_per_line", "distinct_lines"),
)

MIN_QUALITY_SCORE = 0.3

_N_FOLDS = 5
_ROW_BATCH_SIZE = 2048


@dataclass(frozen=True)
class KernelSettings:
    """Kernel ridge hyperparameters. ``bandwidth`` is in standard deviations of the statistics."""

    n_features: int = 256
    bandwidth: float = 8.0
    penalty: float = 0.1
    seed: int = 0


class FourierFeatures(NamedTuple):
    """Random Fourier features whose inner products approximate a Gaussian kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, stddevs: np.ndarray, settings: KernelSettings) -> Self:
        """Sample frequencies and phases for statistics with the given standard deviations."""
        rng = np.random.default_rng(settings.seed)
        scales = settings.bandwidth * np.where(stddevs > 1e-9, stddevs, 1)
        frequencies = (
            rng.standard_normal((len(scales), settings.n_features)) / scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, settings.n_features))

    def of(self, statistics: np.ndarray) -> np.ndarray:
        """Transform each row of statistics into Fourier features."""
        return np.cos(statistics @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )


class _NormalEquations(NamedTuple):
    gram: np.ndarray
    moments: np.ndarray

    def merge(self, other: Self) -> Self:
        return type(self)(self.gram + other.gram, self.moments + other.moments)


class QualityClassifier(NamedTuple):
    """Predicts the probability that a text would be labelled as high quality."""

    features: FourierFeatures
    weights: np.ndarray
    calibration: IsotonicCurve

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: KernelSettings = KernelSettings(),
        key: str = "doc_id",
        text: str = "text",
        label: str = "quality",
    ) -> Self:
        """Fit the classifier on all documents labelled 0 or 1 in ``labels``.

        Null keys and other label values are ignored, and rows are not deduplicated. Identical
        texts are assigned to the same fold. If only one class is present, it is predicted for
        every text. If there are no labelled documents, every score is 0.5.
        """
        targets = labels.select(
            column(key).alias("doc_id"), column(label).cast("double").alias("y")
        )
        targets = targets.filter("y IN (0, 1)")
        texts = semi_join_ids(
            select_id_and_text(docs, key, text), "doc_id", targets.select("doc_id")
        )
        stats_df = texts.select("doc_id", text_statistics("text").alias("x")).join(
            targets, "doc_id"
        )
        train_df = materialize(
            stats_df.select("x.*", "y", hash_bucket(_N_FOLDS, "x").alias("fold"))
        )

        stddevs = train_df.agg(*(coalesce(stddev_pop(x), lit(0.0)) for x in STATISTICS))
        features = FourierFeatures.draw(np.array(stddevs.first()), settings)
        *fold_weights, weights = _fit_ridge_weights(
            train_df, features, settings.penalty
        )
        weight_matrix = np.array(fold_weights)

        @arrow_udf("double")
        def predict_out_of_fold(fold: pa.Array, x: pa.Array) -> pa.Array:
            design = features.of(np.column_stack(x.flatten()))
            return pa.array(
                (design @ weight_matrix.T)[np.arange(len(design)), fold.to_numpy()]
            )

        scored = train_df.select(
            "y", predict_out_of_fold("fold", struct(*STATISTICS)).alias("raw")
        )
        return cls(
            features, weights, IsotonicCurve.fit(scored, col("raw"), col("y"), -1, 2)
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability, from 0 to 1, that each text is high quality."""
        features, weights, calibration = self

        def predict_quality(texts: pa.Array) -> pa.Array:
            return pa.array(
                calibration.chance(features.of(_compute_statistics(texts)) @ weights)
            )

        return make_text_udf(predict_quality, "double")(text)

    def keep_good(
        self, docs: DataFrame, min_score: float = MIN_QUALITY_SCORE, text: str = "text"
    ) -> DataFrame:
        """Filter to rows that score at least ``min_score``, preserving all columns."""
        return docs.filter(self.score(column(text)) >= min_score)


def text_statistics(text: Column | str) -> Column:
    """Return a struct column of the language-independent ``STATISTICS`` for each text."""

    def compute_struct(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            list(_compute_statistics(texts).T), STATISTICS
        )

    return make_text_udf(
        compute_struct, ", ".join(f"{name} double" for name in STATISTICS)
    )(text)


def _fit_ridge_weights(
    df: DataFrame, features: FourierFeatures, penalty: float
) -> list[np.ndarray]:
    """Return the weights fitted with each fold held out, followed by those fitted on all folds."""

    def compute_equations(block: np.ndarray) -> Iterator[tuple[int, _NormalEquations]]:
        for fold in np.unique(block[:, -1]):
            fold_rows = block[block[:, -1] == fold]
            for start in range(0, len(fold_rows), _ROW_BATCH_SIZE):
                batch = fold_rows[start : start + _ROW_BATCH_SIZE]
                design = features.of(batch[:, :-2])
                yield int(fold), _NormalEquations(
                    design.T @ design, design.T @ batch[:, -2]
                )

    fold_sums = reduce_blocks(
        df, [*STATISTICS, "y", "fold"], _NormalEquations, compute_equations
    )
    n_features = len(features.phases)
    prior = _NormalEquations(penalty * np.eye(n_features), np.zeros(n_features))

    def solve_excluding(held_out: int | None) -> np.ndarray:
        train_sums = (
            sums for fold, sums in sorted(fold_sums.items()) if fold != held_out
        )
        return np.linalg.solve(*reduce(_NormalEquations.merge, train_sums, prior))

    return [solve_excluding(fold) for fold in (*range(_N_FOLDS), None)]


def _compute_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of statistics per text. Square roots spread out typically small ratios."""
    words = split_words(texts, WHITE_SPACE)
    n_words = np.diff(words.bounds)
    doc_indices = np.repeat(np.arange(len(texts)), n_words)

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices, values, len(texts)) / np.maximum(n_words, 1)

    lower, upper, digits, spaces, punct, exclamations, symbols, non_ascii = (
        _character_ratios(texts)
    )
    lengths = np.diff(flatten_bytes(words.terms)[1])[words.ids]
    is_repeat = (np.diff(words.ids, prepend=-1) == 0) & (
        np.diff(doc_indices, prepend=-1) == 0
    )
    n_distinct, top_word_count, n_trigrams = _repetition_counts(words).T
    n_lines, n_distinct_lines = _line_counts(texts).T
    return np.column_stack(
        [
            *np.sqrt([upper, digits, spaces, punct, exclamations, symbols]),
            lower + upper + non_ascii,
            np.log1p(n_words),
            np.log1p(mean_over_words(lengths)),
            mean_over_words(lengths <= 3),
            (n_distinct + 1) / (n_words + 1),
            np.maximum(top_word_count - 1, 0) / np.maximum(n_words, 1),
            mean_over_words(is_repeat),
            (n_trigrams + 1) / np.maximum(n_words - 1, 1),
            np.log1p(n_words / np.maximum(n_lines, 1)),
            (n_distinct_lines + 1) / (n_lines + 1),
        ]
    )


def _character_ratios(texts: pa.Array) -> np.ndarray:
    """Return the fraction of each text's bytes in each character class, one row per class."""
    n_classes = len(_CHARACTER_CLASSES) + 2
    byte_to_class = np.repeat([n_classes - 2, n_classes - 1], 128)
    for class_id, characters in enumerate(_CHARACTER_CLASSES):
        byte_to_class[list(characters.encode())] = class_id
    data, offsets = flatten_bytes(texts)
    indices = (
        np.repeat(np.arange(len(texts)) * n_classes, np.diff(offsets))
        + byte_to_class[data]
    )
    counts = np.bincount(indices, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )
    return counts.T / np.maximum(np.diff(offsets), 1)


def _repetition_counts(words: Words) -> np.ndarray:
    """Return each text's distinct word count, top word frequency and distinct trigram count."""
    counts = []
    for hashes in np.split(splitmix64(words.ids.astype(np.uint64)), words.bounds[1:-1]):
        freqs = np.unique(hashes, return_counts=True)[1]
        counts.append(
            (
                len(freqs),
                freqs.max(initial=0),
                len(sorted_distinct(window_hashes(hashes, 3))),
            )
        )
    return np.array(counts)


def _line_counts(texts: pa.Array) -> np.ndarray:
    """Return the total and distinct counts of non-empty lines in each text."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    lines_per_text = ([*filter(None, text.splitlines())] for text in encoded)
    return np.array([(len(lines), len(set(lines))) for lines in lines_per_text])
