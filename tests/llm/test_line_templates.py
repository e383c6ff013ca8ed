"""Test boilerplate removal by injecting recurring lines among unique synthetic lines."""

import itertools
import random
from collections import Counter

import pytest

from tabwright.llm import jobs
from tabwright.llm.families import _shingles
from tabwright.llm.line_templates import LineTemplateMiner
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    sort_rows,
    numbered,
    random_words,
    collect_sorted_rows,
    has_python_stage,
    read_sample_rows,
    with_conflicting_columns,
)

NAMES = ("ann", "bob", "cem", "dee")


@pytest.fixture
def line():
    rng = random.Random(0)
    return lambda length=20: " ".join(random_words(rng, length))


def cleaned(spark, texts: list[str], **options) -> dict[int, str]:
    return dict(
        LineTemplateMiner(**options).drop_recurring(numbered(spark, texts)).collect()
    )


def test_masks_variable_fields_and_drops_template_lines(spark, line):
    bodies = [[line(), "", f"Posted by {line(4)}"] for _ in NAMES]
    texts = [
        "\n".join(
            [
                f"Page {i} of 9",
                *body,
                f"Posted by {name} in the forum",
                f" Mail {name}@x\r",
            ]
        )
        for i, (name, body) in enumerate(zip(NAMES, bodies))
    ]
    assert cleaned(spark, texts) == dict(enumerate(map("\n".join, bodies)))
    assert collect_sorted_rows(
        LineTemplateMiner().templates(numbered(spark, texts))
    ) == [
        ("Mail <*>", 4),
        ("Page <*> of <*>", 4),
        ("Posted by <*> in the forum", 4),
    ]


def make_variants(line, base_lines: list[str]) -> list[str]:
    """Return five texts with one line replaced each, and one with words inserted in five lines."""
    variants = [
        "\n".join([*base_lines[:i], line(), *base_lines[i + 1 :]]) for i in range(5)
    ]
    extended_lines = [
        f"{text[:80]}{line(1)} {line(1)} {text[80:]}" for text in base_lines[:5]
    ]
    return [*variants, "\n".join([*extended_lines, *base_lines[5:]])]


def test_removes_only_shared_boilerplate_from_duplicates(spark, line):
    banner = line()
    duplicate = f"{line()}\n{line()}"
    base_lines = [line() for _ in range(24)]
    bodies = (
        [duplicate] * 5
        + make_variants(line, base_lines)
        + [line(40) for _ in range(30)]
    )
    assert cleaned(spark, [f"{banner}\n{body}" for body in bodies]) == dict(
        enumerate(bodies)
    )


def test_removes_shared_lines_below_near_duplicate_threshold(spark, line):
    passage = line(100)
    bodies = [line() for _ in range(6)]
    base_lines = [line() for _ in range(8)]
    variants = make_variants(line, base_lines)
    cleaned_variants = [
        "\n".join(part for part in text.split("\n") if part not in base_lines)
        for text in variants
    ]
    texts = [*(f"{passage}\n{body}" for body in bodies), *variants]
    assert cleaned(spark, texts) == dict(enumerate(bodies + cleaned_variants))


def test_transitive_near_duplicates_count_as_one_document(spark, line):
    two_cluster_line = line()
    three_cluster_line = line()
    notice = line(40)
    chain_lines = [line(10) for _ in range(31)]
    unique_lines = [line(60) for _ in range(3)]
    chain = ["\n".join([two_cluster_line, *chain_lines[i : i + 20]]) for i in range(12)]
    bodies = [*chain, f"{two_cluster_line}\n{unique_lines[0]}", unique_lines[1]]
    texts = [f"{three_cluster_line}\n{body}" for body in bodies] + [unique_lines[2]]
    texts[-3:] = [*(f"{text}\n{notice}" for text in texts[-3:]), notice]
    assert cleaned(spark, texts) == dict(enumerate([*bodies, unique_lines[2]]))


def test_min_document_frequency_is_higher_for_short_lines(spark, line):
    rare_line, passage = line(), line(60)
    texts = [f"{line(90)}\nYes.\n{i} {i}" for i in range(3)] + [
        line() for _ in range(20)
    ]
    texts += [
        f"{rare_line}\n{rare_line}\n{rare_line}\n{line()}",
        f"{rare_line}\n{line()}",
    ]
    input_texts = [f"{passage}\n{text}" for text in texts[:3]] + texts[3:]
    assert cleaned(spark, input_texts) == dict(enumerate(texts))


def test_short_line_threshold_is_fixed_and_uses_character_length(spark, line):
    # A synthetic notice in a script that does not separate words with spaces.
    cjk_notice = "本网站的所有内容均受版权保护未经书面许可不得转载或复制"
    bodies = [line() for _ in range(13)] + [f"{line()}\nYes." for _ in range(9)]
    bodies += [line(5) for _ in range(11_000)]
    notices = ["Share this article"] * 10 + [cjk_notice] * 3
    texts = [f"{body}\n{notice}" for body, notice in zip(bodies, notices)] + bodies[13:]
    assert cleaned(spark, texts) == dict(enumerate(bodies))


def test_token_similarity_is_independent_of_variable_positions(spark, line):
    def make_template_lines(length: int, variable_positions) -> list[str]:
        words = list(enumerate(line(length).split()))
        return [
            " ".join(
                line(1) if pos in variable_positions else word for pos, word in words
            )
            for _ in NAMES
        ]

    similar = make_template_lines(60, (5, 20, 35, 50)) + make_template_lines(
        18, (3, 7, 11, 15)
    )
    similar += make_template_lines(20, (2, 4, 6, 8, 11, 13, 15, 17))
    dissimilar = make_template_lines(20, range(2, 20, 2))
    bodies = [line(40) for _ in similar]
    texts = [f"{body}\n{template_line}" for body, template_line in zip(bodies, similar)]
    assert cleaned(spark, texts + dissimilar) == dict(enumerate(bodies + dissimilar))


def test_mines_template_when_more_frequent_lines_share_its_tokens(spark, line):
    # Synthetic bylines. Each distractor contains one constant token of the template.
    distractors = ["admin in General News", "staff at the desk", "users of our forum"]
    unchanged_texts = [
        f"{line()}\nPosted by {byline}" for byline in distractors for _ in range(2)
    ]
    bodies = [line() for _ in NAMES]
    texts = [
        f"{body}\nPosted by {name} in the forum" for body, name in zip(bodies, NAMES)
    ]
    assert cleaned(spark, texts + unchanged_texts) == dict(
        enumerate(bodies + unchanged_texts)
    )


def test_handles_edge_case_rows_and_preserves_columns(spark, line):
    banner = "Accept all cookies now"
    bodies = [line() for _ in range(3)]
    long_doc_lines = [line(3) for _ in range(30_000)]
    unchanged = [(1, None), (2, ""), (3, "\n \n"), (4, "\n \n\n"), (5, " \n\n")]
    changed = [(None, bodies[0]), (6, bodies[1]), (6, bodies[1]), (6, bodies[2])]
    rows = [
        *unchanged,
        *((i, f"{text}\n{banner}") for i, text in changed),
        (7, f"{banner}\n"),
    ]
    rows.append((8, f"\n{banner}\n".join(long_doc_lines)))
    result = LineTemplateMiner().drop_recurring(
        with_conflicting_columns(documents(spark, rows))
    )
    assert result.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
    ] and not has_python_stage(result)
    expected = sort_rows([*unchanged, *changed, (8, "\n".join(long_doc_lines))])
    assert collect_sorted_rows(result.select("doc_id", "text")) == expected


def test_cleaning_expression_appears_once_in_optimized_plan(spark, monkeypatch):
    docs = spark.range(1).selectExpr(
        "id doc_id", "concat(id, '\\nkept') text", "6 n_chars"
    )
    first_lines = docs.selectExpr("doc_id", "xxhash64(text) text_id", "0 line_no")
    monkeypatch.setattr(LineTemplateMiner, "_recurring", lambda *_: first_lines)
    result = LineTemplateMiner().drop_recurring(docs, "n_chars")
    assert result.collect() == [(0, "kept", 4)]
    assert (
        result._jdf.queryExecution().optimizedPlan().toString().count("zip_with(") == 1
    )


def test_hashed_shingle_overlap_matches_word_shingle_overlap(spark):
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices("aAb", k=n)) for n in (1, 2, 3, 4, 4, 5, 5, 6, 9, 40, 80)
    ]
    hashes = dict(numbered(spark, texts).select("doc_id", _shingles("text")).collect())
    tokenized = [text.lower().split() for text in texts]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in tokenized
    ]
    for a, b in itertools.product(range(len(texts)), repeat=2):
        assert len(set(hashes[a]) & set(hashes[b])) == len(shingles[a] & shingles[b])


def test_empty_input_returns_no_rows(spark):
    assert cleaned(spark, []) == {}


def test_job_drops_most_frequent_line_and_preserves_unique_lines(spark, larger_tables):
    texts = {text for (text,) in read_sample_rows(larger_tables, "documents", "text")}
    counts_before = Counter(
        itertools.chain.from_iterable(set(text.split("\n")) for text in texts)
    )
    result = jobs.without_boilerplate(spark, larger_tables).collect()
    counts_after = Counter(
        line_text for row in result for line_text in row.text.split("\n")
    )
    (most_frequent, count), *_ = counts_before.most_common()
    unique_lines = [
        line_text for line_text, n_texts in counts_before.items() if n_texts == 1
    ]
    assert counts_after[most_frequent] <= count / 20
    assert sum(line_text in counts_after for line_text in unique_lines) >= 0.99 * len(
        unique_lines
    )
    assert all(row.n_chars == len(row.text) for row in result)
