"""Test the quality classifier on held-out data and its components against their definitions."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col

from tabwright.llm import jobs
from tabwright.llm.calibration import IsotonicCurve
from tabwright.llm.quality import (
    FourierFeatures,
    KernelSettings,
    QualityClassifier,
    text_statistics,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    numbered,
    random_words,
    with_conflicting_columns,
)
from tests.support import read_pandas, to_pandas, values

LABEL_SCHEMA = "doc_id long, quality int"


def test_held_out_predictions_are_accurate_and_calibrated(spark, larger_tables):
    scores = to_pandas(jobs.quality_scores(spark, larger_tables), "doc_id")
    assert len(scores) == len(read_pandas(larger_tables, "documents"))
    assert list(scores["held_out"]) == [
        zlib.crc32(b"%d" % i) % 5 == 0 for i in scores.index
    ]
    assert scores["score"].between(0, 1).all()
    assert (scores["predicted"] == (scores["score"] >= 0.3)).all()

    held_out = (
        read_pandas(larger_tables, "labels").join(scores, "doc_id").query("held_out")
    )
    assert (held_out["predicted"] == held_out["quality"]).mean() >= 0.93
    assert ((held_out["score"] - held_out["quality"]) ** 2).mean() < held_out[
        "quality"
    ].var() / 2


def test_fourier_features_approximate_a_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3)) * [1, 10, 100]
    settings = KernelSettings(n_features=20_000, bandwidth=2)
    features = FourierFeatures.draw(np.array([1, 10, 100]), settings).of(points)
    scaled_diffs = (points[:, None] - points) / [1, 10, 100]
    assert features @ features.T == pytest.approx(
        np.exp(-(scaled_diffs**2).sum(axis=2) / 8), abs=0.03
    )


def test_isotonic_calibration_pools_adjacent_violators(spark):
    df = spark.createDataFrame(
        [(0.1, 0), (0.2, 1), (0.3, 0), (0.4, 0), (0.9, 1), (7.0, 1)]
    )
    curve = IsotonicCurve.fit(df, col("_1"), col("_2"), 0, 1)
    assert curve.chance(np.array([-5, 0.2, 0.4, 0.65, 5])) * 3 == pytest.approx(
        [0, 1, 1, 2, 3]
    )


def test_text_statistics_are_computed_independently_per_row(spark):
    docs = numbered(spark, ["go go GO!\ngo go GO!", "go!", None, ""]).coalesce(1)
    first, second, null_stats, empty_stats = values(
        docs.withColumn("x", text_statistics("text")), "x", "doc_id"
    )
    assert (first.stutters, first.top_word, first.distinct_lines) == (
        2 / 6,
        3 / 6,
        2 / 3,
    )
    assert first.upper_case == pytest.approx((4 / 19) ** 0.5)
    assert (
        second.stutters == 0
        and null_stats == empty_stats
        and np.isfinite(empty_stats).all()
    )


def test_fits_on_edge_case_rows_and_scores_full_text(spark):
    rng = random.Random(0)
    good_texts = [
        " ".join(random_words(rng, rng.randint(5, 3000))) + "." for _ in range(40)
    ]
    spam_texts = ["spam " * rng.randint(20, 30_000) for _ in range(40)]
    rows = [
        *enumerate(good_texts + spam_texts),
        (0, good_texts[0]),
        (80, None),
        (81, ""),
        (None, "no id"),
    ]
    label_rows = [(i, int(i < 40)) for i in range(82)] + [
        (0, 1),
        (1, None),
        (None, 0),
        (2, 7),
        (99, 1),
    ]
    docs = documents(spark, rows)
    labels = spark.createDataFrame(label_rows, LABEL_SCHEMA)
    model = QualityClassifier.fit(
        with_conflicting_columns(docs), with_conflicting_columns(labels)
    )

    unseen_text = " ".join(random_words(rng, 300)) + "."
    test_df = numbered(
        spark, [unseen_text, unseen_text, unseen_text + " spam" * 20_000, None]
    )
    filtered_df = model.keep_good(with_conflicting_columns(test_df))
    assert filtered_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert values(filtered_df, "doc_id", "doc_id") == [0, 1]


@pytest.mark.parametrize(
    ("marks", "expected"), [([], 0.5), ([(0, 1), (1, 1)], 1), ([(0, 0)], 0)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, marks, expected):
    docs = numbered(spark, ["some text", "other text", None])
    model = QualityClassifier.fit(docs, spark.createDataFrame(marks, LABEL_SCHEMA))
    assert docs.select(model.score("text")).collect() == [(expected,)] * 3
    assert model.keep_good(documents(spark, [])).count() == 0
