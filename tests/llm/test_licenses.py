"""Test license detection on synthetic notices and plain-name matching against brute force."""

import re

import pytest

from tabwright.llm import jobs
from tabwright.llm.license_rules import PLAIN_NAME_RULES, RULES, Rule
from tabwright.llm.licenses import LicenseScanner
from tests.llm.corpus import (
    alphanumeric_words,
    documents,
    numbered,
    collect_sorted_rows,
    has_python_stage,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import values

NOTICES = {
    None: [],
    "": [],
    "Wir fahren mit dem Zug; the general public may apply.": [],
    "summit licenses": [],
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl-3.0"
    ],
    "GNU Lesser General Public Licence v2.1": ["lgpl-2.1"],
    "the GNU Affero General Public License": ["agpl"],
    """# under the terms of the GNU General Public License as published by
       # the Free Software Foundation; either version 2 of the License, or
       # (at your option) any later version.""": [
        "gpl-2.0-or-later"
    ],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "Creative Commons Attribution-NonCommercial-ShareAlike 4.0": ["cc-by-nc-sa"],
    "// SPDX-License-Identifier: MIT OR Apache-2.0": ["mit", "apache-2.0"],
    "This is not licensed under the MIT License. All rights reserved.": [
        "all-rights-reserved"
    ],
    "This is free and unencumbered software released into the public domain.": [
        "unlicense"
    ],
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this": [
        "mit"
    ],
    "TOUS DROITS RÉSERVÉS": ["all-rights-reserved"],
}


def build_minimal_match(pattern: str) -> str:
    """Build text matching a rule by omitting optional parts and taking each first alternative."""

    def replace_group(match: re.Match) -> str:
        return "" if match[2] else match[1].split("|")[0]

    while "(" in pattern:
        pattern = re.sub(r"\(([^()]*)\)(\?|\{0,\d+\})?", replace_group, pattern)
    return re.sub(r"@|.\?", "", re.sub(r"\[(.)[^]]*\]", r"\1", pattern))


def find_spans(spark, text: str, *rules: Rule) -> list[tuple]:
    (detections,) = values(
        LicenseScanner(rules).scan(numbered(spark, [text])), "detections", "doc_id"
    )
    return [(row.label, row.first_word, row.last_word) for row in detections]


def test_assigns_most_specific_label_to_notices(spark):
    scanned_df = LicenseScanner().scan(
        with_conflicting_columns(numbered(spark, list(NOTICES)))
    )
    labels = values(scanned_df.select("doc_id", "detections.label"), "label", "doc_id")
    assert dict(zip(NOTICES, labels)) == NOTICES
    assert not has_python_stage(scanned_df)


def test_no_rule_is_shadowed(spark):
    texts = [build_minimal_match(rule.pattern) for rule in RULES]
    scanned_df = (
        LicenseScanner()
        .scan(numbered(spark, texts))
        .select("doc_id", "detections.label")
    )
    expected = [[rule.label] if rule.label else [] for rule in RULES]
    assert dict(zip(texts, values(scanned_df, "label", "doc_id"))) == dict(
        zip(texts, expected)
    )


def test_ambiguous_keywords_alone_do_not_match(spark):
    keywords = sorted({rule.keyword for rule in RULES})
    scanned_df = LicenseScanner().scan(
        numbered(spark, [f"a {word} z" for word in keywords])
    )
    matched = {keywords[row.doc_id] for row in scanned_df.collect() if row.detections}
    assert len(set(RULES)) == len(RULES) > 200
    assert "gplv3" in matched and matched.isdisjoint(
        {"mit", "apache", "general", "software", "cc"}
    )


def test_overlaps_are_resolved_by_order_priority_and_containment(spark):
    outer = Rule("outer", "@a b c")
    inner = Rule("inner", "@b")
    assert find_spans(spark, "x a b c b", outer, inner) == [
        ("outer", 1, 3),
        ("inner", 4, 4),
    ]
    assert find_spans(spark, "a b c", outer, Rule("strong", "@b", priority=1)) == [
        ("strong", 1, 1)
    ]
    assert find_spans(spark, "a b c d", outer, Rule("next", "c @d")) == [
        ("outer", 0, 2),
        ("next", 2, 3),
    ]
    assert find_spans(spark, "a b c", Rule("first", "a b @c"), outer) == [
        ("first", 0, 2)
    ]
    assert find_spans(spark, "a b c", Rule("first", "@a"), outer) == [("first", 0, 0)]


@pytest.mark.parametrize("pattern", ["no keyword", "@two @keywords", "@licen[sc]e"])
def test_rule_requires_exactly_one_literal_keyword(pattern):
    with pytest.raises(ValueError, match="exactly one"):
        Rule("label", pattern)


def test_reports_all_pinned_matches_in_edge_case_rows(spark):
    negated_row = (1, "not licensed under the MIT\n* license")
    rows = [
        negated_row,
        negated_row,
        (None, "mit licenseé MİT license"),
        (2, "é mit_license " * 20_000),
    ]
    scanned_df = LicenseScanner(pinned=PLAIN_NAME_RULES).scan(documents(spark, rows))
    result = scanned_df.selectExpr(
        "doc_id", "n_words", "size(detections)", "pinned.first_word"
    )
    expected_long_doc = (2, 60_000, 20_000, list(range(1, 60_000, 3)))
    assert collect_sorted_rows(result) == [
        (1, 6, 0, [4]),
        (1, 6, 0, [4]),
        expected_long_doc,
        (None, 4, 0, []),
    ]
    assert LicenseScanner().scan(documents(spark, [])).collect() == []


def test_job_detects_all_plain_license_names_in_sample(spark, larger_tables):
    label_by_name = {
        "mit license": "mit",
        "apache license": "apache",
        "general public license": "gpl",
    }
    result = collect_sorted_rows(jobs.license_findings(spark, larger_tables))
    docs = sorted(read_sample_rows(larger_tables, "documents", "doc_id", "text"))
    for (doc_id, text), (*actual, labels, score) in zip(docs, result, strict=True):
        words = alphanumeric_words(text)
        phrases = (
            (pos, " ".join(words[pos : pos + n]))
            for pos in range(len(words))
            for n in (2, 3)
        )
        label_by_pos = {
            pos: label_by_name[phrase]
            for pos, phrase in phrases
            if phrase in label_by_name
        }
        pos_bounds = min(label_by_pos, default=None), max(label_by_pos, default=None)
        plain_labels = sorted(set(label_by_pos.values()))
        assert actual == [
            doc_id,
            len(words),
            len(label_by_pos),
            *pos_bounds,
            ",".join(plain_labels),
        ]
        assert set(plain_labels) <= set(labels.split(",")) and (0 < score <= 1) == bool(
            labels
        )
    assert {"apache,apache-2.0", "cc-by-nc"} <= {row[-2] for row in result}
