"""Test the permutation index against a brute-force nearest-neighbour search in NumPy."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tabwright.llm import jobs
from tabwright.llm.neighbours import IndexSettings, PermutationIndex, compute_recall
from tests.llm.corpus import (
    collect_sorted_rows,
    read_sample_rows,
    with_conflicting_columns,
)

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_cosine_similarities(rows: list[tuple]) -> dict[int, dict[int, float]]:
    """Map each ID divisible by 50 to its cosine similarity to all other vectors, highest first."""
    ids, vectors = map(np.array, zip(*sorted(rows)))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    result = {}
    for query_idx in np.flatnonzero(ids % 50 == 0):
        scores = (unit_vectors * unit_vectors[query_idx]).sum(axis=1)
        order = np.argsort(-scores, kind="stable")
        result[ids[query_idx]] = {
            ids[idx]: scores[idx] for idx in order if idx != query_idx
        }
    return result


def validate_and_compute_recall(results: list[tuple], ground_truth: dict) -> float:
    assert [row[:2] for row in results] == [
        (query, rank) for query in ground_truth for rank in range(1, 6)
    ]
    assert (
        max(
            abs(score - ground_truth[query][vec_id])
            for query, _, vec_id, score in results
        )
        < 1e-12
    )
    true_neighbours = {
        query: list(scores)[:5] for query, scores in ground_truth.items()
    }
    return np.mean(
        [vec_id in true_neighbours[query] for query, _, vec_id, _ in results]
    )


def test_job_recall_is_at_least_90_percent(spark, larger_tables):
    ground_truth = brute_force_cosine_similarities(
        read_sample_rows(larger_tables, "embeddings", "vec_id", "embedding")
    )
    assert (
        validate_and_compute_recall(
            collect_sorted_rows(jobs.nearest_vectors(spark, larger_tables)),
            ground_truth,
        )
        >= 0.9
    )


def test_maintains_recall_across_shards_and_blocks_with_skewed_data(spark):
    vectors = np.random.default_rng(0).normal(size=(6000, 32))
    vectors[::3] = vectors[0] + vectors[::3] / 100
    df = spark.createDataFrame(
        pa.table({"vec_id": range(6000), "embedding": list(vectors)})
    )
    settings = IndexSettings(n_pivots=512, prefix=32, shard_size=2000, block_size=50)
    index = PermutationIndex.build(df, settings)
    queries = df.filter("vec_id % 50 = 0")
    approx_df = index.search(queries, n_probes=40)
    exact_df = index.search_exactly(queries)
    ground_truth = brute_force_cosine_similarities(list(enumerate(vectors.tolist())))
    assert validate_and_compute_recall(collect_sorted_rows(exact_df), ground_truth) == 1
    assert (
        validate_and_compute_recall(collect_sorted_rows(approx_df), ground_truth)
        == compute_recall(approx_df, exact_df)
        >= 0.9
    )


def test_queries_scan_few_regions_for_clustered_vectors(spark, monkeypatch):
    rng = np.random.default_rng(0)
    vectors = (
        rng.choice(rng.normal(size=(60, 32)), 6000) + rng.normal(size=(6000, 32)) / 5
    )
    df = spark.createDataFrame(
        pa.table({"vec_id": range(6000), "embedding": list(vectors)})
    )
    index = PermutationIndex.build(
        df, IndexSettings(n_pivots=256, prefix=16, shard_size=100)
    )
    original_visits = PermutationIndex._visits
    candidate_counts = []

    def spy_on_visits(*args):
        visits = original_visits(*args)
        candidate_counts.append(
            sum(index.region_sizes[row.region] for row in visits.collect())
        )
        return visits

    monkeypatch.setattr(PermutationIndex, "_visits", spy_on_visits)
    results = collect_sorted_rows(
        index.search(df.filter("vec_id % 50 = 0"), n_probes=40)
    )
    assert (
        validate_and_compute_recall(
            results, brute_force_cosine_similarities(list(enumerate(vectors.tolist())))
        )
        >= 0.9
    )
    n_probe_candidates, n_query_candidates = candidate_counts
    assert n_probe_candidates == 40 * 6000 and n_query_candidates < 0.1 * 120 * 6000


def test_query_in_sparse_region_returns_all_neighbours(spark):
    rows = [
        (50 * i, vector)
        for i, vector in enumerate(np.random.default_rng(0).normal(size=(12, 8)))
    ]
    df = spark.createDataFrame(
        [(i, vector.tolist()) for i, vector in rows], VECTOR_SCHEMA
    )
    results = PermutationIndex.build(df, IndexSettings(shard_size=1)).search(
        df, recall=0
    )
    assert (
        validate_and_compute_recall(
            collect_sorted_rows(results), brute_force_cosine_similarities(rows)
        )
        == 1
    )


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark, tmp_path):
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [1e300, 0.0]),
        (2, [2.0]),
        (2, [2.0]),
        (1, [0.0, 0.0, -1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])]
    df = with_conflicting_columns(spark.createDataFrame(rows, VECTOR_SCHEMA))
    PermutationIndex.build(df).save(str(tmp_path))
    queries = df.filter("vec_id = 0 OR vec_id >= 10")
    results = PermutationIndex.open(spark, str(tmp_path)).search(queries)
    assert collect_sorted_rows(results) == [
        (0, 1, 2, 1.0),
        (0, 2, 3, 1.0),
        (0, 3, 1, 0.0),
    ]


@pytest.mark.parametrize(("n_indexed", "n_asked"), [(0, 1), (1, 0), (1, 1)])
def test_returns_no_rows_without_candidates_or_queries(spark, n_indexed, n_asked):
    df = spark.createDataFrame([(0, [1.0])], VECTOR_SCHEMA)
    assert (
        PermutationIndex.build(df.limit(n_indexed)).search(df.limit(n_asked)).collect()
        == []
    )
