"""Test the positional index against a brute-force search of every window at every word position."""

import hashlib
import random

import pytest

from tabwright.llm import jobs
from tabwright.llm.decontamination import (
    PositionalIndex,
    SearchSettings,
    drop_contaminated,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    alphanumeric_words,
    documents,
    sort_rows,
    numbered,
    collect_sorted_rows,
    read_sample_rows,
    with_conflicting_columns,
)


def benchmark(spark, rows: list[tuple]):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def find_shortest_span(
    words: list[str], start: int, window: list[str], slop: int
) -> range:
    """Return the shortest span from ``start`` containing ``window`` in order, or an empty range."""
    unmatched = list(window)
    for position, word in enumerate(words[start : start + len(window) + slop], start):
        unmatched = unmatched[word == unmatched[0] :]
        if not unmatched:
            return range(start, position + 1)
    return range(0)


def expected_hits(
    docs: list[tuple], items: list[tuple], window_size: int, slop: int
) -> list[tuple]:
    windows_by_first_word = {}
    for item_id, text in items:
        words = alphanumeric_words(text)
        for start in range(max(len(words) - window_size + 1, 1) if words else 0):
            windows_by_first_word.setdefault(words[start], []).append(
                (item_id, words[start : start + window_size])
            )
    rows = []
    for doc_id, text in docs:
        words = alphanumeric_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for start, word in enumerate(words):
            for item_id, window in windows_by_first_word.get(word, ()):
                if span := find_shortest_span(words, start, window, slop):
                    matched_positions.update(span)
                    matched_item_ids.add(item_id)
        rows.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(matched_item_ids - {None}),
            )
        )
    return sort_rows(rows)


@pytest.mark.parametrize("slop", [0, 2])
def test_hits_match_brute_force_on_small_vocabulary_and_edge_cases(spark, slop):
    rng = random.Random(slop)

    def generate_text(max_words: int) -> str:
        words = rng.choices([*"aBbÉé7", "rare"], [9, 3, 3, 4, 4, 2, 1], k=max_words)
        return "".join(
            word + rng.choice(" ,\n_") for word in words[: rng.randint(0, max_words)]
        )

    docs = [(i, generate_text(40)) for i in range(150)]
    docs += [
        docs[0],
        (1, "a b"),
        (None, "a b a"),
        (200, None),
        (201, "?!"),
        (202, "a " * 3000),
    ]
    items = [(i, generate_text(9) + " rare") for i in range(25)]
    items += [
        items[0],
        (1, "a " * 50),
        (None, "é 7 é"),
        (30, None),
        (31, "..."),
        (32, "absent a"),
    ]
    index = PositionalIndex.build(
        with_conflicting_columns(documents(spark, docs)), segment_bytes=400
    )
    settings = SearchSettings(window=5, slop=slop, block_bytes=200)
    actual = index.contamination(
        with_conflicting_columns(benchmark(spark, items)), settings
    )
    assert collect_sorted_rows(actual) == expected_hits(docs, items, 5, slop)


def test_persisted_index_merges_spans_within_document_boundaries(spark, tmp_path):
    docs = numbered(spark, ["x a b c d x a b c", "x a", "b c x", "a x b c"]).coalesce(1)
    PositionalIndex.build(docs, str(tmp_path / "index"))
    index = PositionalIndex.open(spark, str(tmp_path / "index"))
    items = [(9, "A b c d")]
    exact_matches = [(0, 9, 1, 4), (0, 9, 6, 8)]
    assert (
        collect_sorted_rows(index.matches(benchmark(spark, items), SearchSettings(3)))
        == exact_matches
    )
    assert collect_sorted_rows(
        index.matches(benchmark(spark, items), SearchSettings(3, 1))
    ) == [*exact_matches, (3, 9, 0, 3)]


def test_drops_only_contaminated_rows_including_match_at_end_of_long_text(spark):
    rows = [
        (1, "filler " * 800_000 + "The Answer!"),
        (None, "the answer"),
        (1, "the"),
        (2, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    clean_df = drop_contaminated(docs, benchmark(spark, [(0, "the answer")]))
    assert clean_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert collect_sorted_rows(clean_df.select("doc_id", "text")) == rows[2:]


def test_empty_tables_produce_no_hits(spark):
    rows, empty_rows = [(0, "one two")], []
    actual = PositionalIndex.build(documents(spark, rows)).contamination(
        benchmark(spark, empty_rows)
    )
    assert collect_sorted_rows(actual) == [(0, 2, 0, [])]
    assert (
        drop_contaminated(documents(spark, empty_rows), benchmark(spark, rows)).count()
        == 0
    )


def test_job_matches_brute_force_on_sample(spark, tables):
    docs = read_sample_rows(tables, "documents", "doc_id", "text")
    hits = expected_hits(
        docs, read_sample_rows(tables, "benchmark", "item_id", "text"), 10, 0
    )
    expected = []
    for *doc_stats, item_ids in hits:
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append((*doc_stats, len(item_ids), digest, bool(item_ids)))
    assert any(row[-1] for row in expected)
    assert collect_sorted_rows(jobs.benchmark_overlap(spark, tables)) == expected
