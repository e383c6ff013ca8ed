"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

import itertools
import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tabwright.llm import jobs, sketches
from tabwright.llm.batches import splitmix64
from tabwright.llm.components import connected_components
from tabwright.llm.jaccard import JaccardJoin
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    sort_rows,
    random_words,
    collect_sorted_rows,
    read_sample_rows,
    with_conflicting_columns,
)


def shingles(text: str | None, shingle_size: int) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
    return frozenset(tuple(words[start : start + shingle_size]) for start in starts)


def brute_force_similar_pairs(
    shingle_sets: list[tuple], similarity: float
) -> list[tuple]:
    threshold = Fraction(str(similarity))
    return [
        (min(i, j), max(i, j), len(a & b), len(a | b))
        for (i, a), (j, b) in itertools.combinations(shingle_sets, 2)
        if None not in (i, j)
        and not a.isdisjoint(b)
        and len(a & b) >= threshold * len(a | b)
    ]


def find_component_roots(edges: list[tuple]) -> dict[int, int]:
    roots = {node: node for edge in edges for node in edge[:2]}
    while unmerged_edges := [(a, b) for a, b, *_ in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def expected_components(
    rows: list[tuple], shingle_size: int, similarity: float
) -> list[tuple]:
    shingle_sets = [(doc_id, shingles(text, shingle_size)) for doc_id, text in rows]
    roots = find_component_roots(brute_force_similar_pairs(shingle_sets, similarity))
    return sort_rows(
        (doc_id, len(shingle_set), roots.get(doc_id, doc_id))
        for doc_id, shingle_set in shingle_sets
    )


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = random_words(
            rng, rng.randrange(1, 3)
        )
    return words


@pytest.fixture(scope="module")
def hard_rows() -> list[tuple]:
    """Build near-threshold clusters, an edit chain, shared passages and prefixes across size bands."""
    rng = random.Random(1)
    texts = []
    for length, n_copies, max_edits in (
        (12, 20, 1),
        (60, 70, 3),
        (130, 90, 5),
        (520, 12, 20),
    ):
        original = random_words(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randint(1, max_edits))
            for _ in range(n_copies)
        ]
    texts += itertools.accumulate(
        [1] * 25, lambda w, n: apply_random_edits(rng, w, n), initial=texts[100]
    )
    shared_passage = random_words(rng, 80)
    texts += [shared_passage + random_words(rng, rng.randint(3, 30)) for _ in range(60)]
    prefix_source = random_words(rng, 80)
    texts += [
        prefix_source[:length]
        for length in (*range(12), 18, 20, 31, 34, 36, 62, 68, 79)
    ]
    ids = rng.sample(range(-100, 10_000), len(texts))
    return [(doc_id, " ".join(words)) for doc_id, words in zip(ids, texts)]


@given(
    st.sets(st.integers(1, 300), min_size=1), st.sets(st.integers(1, 300), min_size=1)
)
def test_sketch_distance_is_bounded_by_symmetric_difference(left, right):
    a, b = (
        np.sort(splitmix64(np.array(list(values), np.uint64)))
        for values in (left, right)
    )
    assert sum(sketches.block_keys(a, 3, 20) != sketches.block_keys(b, 3, 20)) <= len(
        left ^ right
    )
    shorter_sketch, longer_sketch = sorted(
        (sketches.folded_sketch(a), sketches.folded_sketch(b)), key=len
    )
    stacked = np.frombuffer(shorter_sketch + longer_sketch, np.uint8).reshape(
        -1, len(shorter_sketch)
    )
    assert np.bitwise_count(np.bitwise_xor.reduce(stacked)).sum() <= len(left ^ right)


@pytest.mark.parametrize("similarity", [0.3, 0.8, 0.9, 1])
def test_compatible_set_sizes_share_a_band_that_allows_their_difference(similarity):
    threshold = sketches.JaccardThreshold.at(similarity)
    for size in range(1, 140):
        for larger_size in range(size, threshold.largest_partner(size) + 1):
            allowed_differences = [
                dict(threshold.bands(set_size))[size.bit_length()]
                for set_size in (size, larger_size)
            ]
            assert threshold.max_difference(size, larger_size) <= min(
                allowed_differences
            )
            assert max(allowed_differences) < threshold.n_blocks(size.bit_length(), 1)


def test_components_match_brute_force_on_adversarial_and_edge_case_rows(
    spark, hard_rows
):
    long_text = " ".join(random_words(random.Random(2), 60_000))
    edge_case_rows = [
        *enumerate(
            [None, "", " \n", " \n", "Ab", "aB", "É", "é", "a\vb", "a b", "a\xa0b"],
            20_000,
        ),
        *[(None, "ab"), (30_000, "twice the same"), (30_000, "twice the same")],
        *[
            (40_001, "one text"),
            (40_002, "one text"),
            (40_002, "another"),
            (40_000, "another"),
        ],
        *[(50_000, long_text), (50_001, f"{long_text} and more")],
    ]
    docs = with_conflicting_columns(documents(spark, hard_rows + edge_case_rows))
    actual = JaccardJoin(3, 0.9, slice_size=16).components(docs)
    assert collect_sorted_rows(actual) == expected_components(
        hard_rows + edge_case_rows, 3, 0.9
    )


def test_pairs_include_every_edge_between_distinct_shingle_sets(spark, hard_rows):
    ids_by_shingle_set = {}
    for doc_id, text in sorted(hard_rows + [(20_000, hard_rows[0][1].upper())]):
        ids_by_shingle_set.setdefault(shingles(text, 5), []).append(doc_id)
    docs = documents(spark, hard_rows + [(20_000, hard_rows[0][1].upper())])
    edges, members = JaccardJoin(slice_size=32).pairs(docs)
    assert collect_sorted_rows(edges) == sort_rows(
        brute_force_similar_pairs(
            [(ids[0], s) for s, ids in ids_by_shingle_set.items()], 0.8
        )
    )
    assert collect_sorted_rows(members) == sort_rows(
        (i, ids[0]) for ids in ids_by_shingle_set.values() for i in ids[1:]
    )


def test_drop_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    rng = random.Random(3)
    original = random_words(rng, 200)
    near_duplicates = [
        (doc_id, " ".join(apply_random_edits(rng, original, 1)))
        for doc_id in range(10, 1510)
    ]
    other_rows = [(1, "alone"), (1, "alone"), (2, None), (3, ""), (None, "alone")]
    deduplicated_df = JaccardJoin().drop_duplicates(
        with_conflicting_columns(documents(spark, near_duplicates + other_rows))
    )
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert [row[:2] for row in collect_sorted_rows(deduplicated_df)] == sort_rows(
        [near_duplicates[0], *other_rows[1:]]
    )


def test_empty_table_has_no_components(spark):
    assert JaccardJoin().components(documents(spark, [])).count() == 0


@pytest.mark.parametrize("edges_per_task", [20, 1000])
def test_connected_components_handles_long_paths_and_large_star_graphs(
    spark, edges_per_task
):
    nodes = random.Random(4).sample(range(1000), 60)
    edges = [
        *itertools.pairwise(nodes),
        *((5000, leaf) for leaf in range(2000, 2500)),
        (7, 7),
    ]
    roots = connected_components(
        spark.createDataFrame(edges + edges[:5]), edges_per_task
    )
    expected = find_component_roots(edges).items()
    assert collect_sorted_rows(roots) == sorted(
        (node, root) for node, root in expected if node != root
    )


def test_job_matches_brute_force_on_sample(spark, tables):
    expected = expected_components(
        read_sample_rows(tables, "documents", "doc_id", "text"), 3, 0.9
    )
    assert any(doc_id != root for doc_id, _, root in expected)
    assert collect_sorted_rows(jobs.near_duplicate_groups(spark, tables)) == expected
