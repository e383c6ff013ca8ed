"""Detect licence statements in text with ordered signature rules, using only DataFrame functions.

1. Text is tokenized into words: runs of ASCII letters, digits and non-ASCII characters, with A to Z
   lower-cased. Comment markers, punctuation and line breaks therefore never prevent a match.
2. Each rule has a keyword and is evaluated only at positions where that keyword occurs.
3. At each position, the keyword's rules are evaluated in order and the first match wins.
4. A detection is suppressed if its span is contained in one of equal or higher priority, or if it
   overlaps one of higher priority. For equal spans and priorities, the earlier rule wins.

A scan is a single projection with no shuffle, and its cost is linear in the text length. Null and
empty texts have no words and no detections. Each row is scanned independently.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    expr,
    lit,
    lower,
    regexp_extract_all,
    transform,
    when,
)

from tabwright.llm.license_rules import RULES, Rule
from tabwright.llm.tables import select_id_and_text

# Maximum number of words a rule can match on either side of its keyword.
CONTEXT_WORDS = 24

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_DETECTION_SCHEMA = """struct<
    label: string, rule: int, priority: int, confidence: double, first_word: int, last_word: int
>"""


@dataclass(frozen=True)
class LicenseScanner:
    """Scans text with ``rules``. Matches of ``pinned`` rules are reported regardless of overlap."""

    rules: Sequence[Rule] = RULES
    pinned: Sequence[Rule] = ()
    key: str = "doc_id"
    text: str = "text"

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, n_words, detections, pinned)`` for every row.

        Both arrays contain ``(label, rule, priority, confidence, first_word, last_word)`` structs
        in text order. Word positions are zero-based.
        """
        keywords = sorted({rule.keyword for rule in (*self.rules, *self.pinned)})
        tokenized = select_id_and_text(docs, self.key, self.text).select(
            "doc_id",
            regexp_extract_all(expr("nvl(text, '')"), lit(_WORD_PATTERN), 0).alias(
                "words"
            ),
        )
        positions = transform(
            "words", lambda word, pos: when(lower(word).isin(keywords), pos)
        )
        with_positions = tokenized.withColumn("places", array_compact(positions))
        with_anchors = with_positions.withColumn("anchors", expr(_ANCHORS_SQL))

        pinned_rules = list(enumerate(self.pinned))
        pinned_sql = ", ".join(
            _build_detections_sql([rule]) for rule in pinned_rules
        ) or _build_detections_sql([])
        matches = with_anchors.selectExpr(
            "doc_id",
            "bigint(size(words)) AS n_words",
            f"{_build_detections_sql(list(enumerate(self.rules)))} AS found",
            f"array_sort(concat({pinned_sql}), (a, b) -> a.first_word - b.first_word) AS pinned",
        )
        return matches.selectExpr(
            "doc_id", "n_words", f"{_UNSUPPRESSED_SQL} AS detections", "pinned"
        )


# Each keyword occurrence with its context window. The keyword is prefixed with '@', as in the rules.
_ANCHORS_SQL = f"""transform(places, at -> named_struct(
    'at', at,
    'keyword', lower(words[at]),
    'context', concat_ws(
        ' ', '', slice(words, greatest(at - {CONTEXT_WORDS}, 0) + 1, least(at, {CONTEXT_WORDS})),
        concat('@', words[at]), slice(words, at + 2, {CONTEXT_WORDS}), ''
    )
))"""

# There is at most one detection per word, so only nearby array elements need an overlap check.
_UNSUPPRESSED_SQL = f"""filter(found, (own, place) -> own.label IS NOT NULL AND NOT exists(
    slice(found, greatest(place - {2 * CONTEXT_WORDS}, 0) + 1, {4 * CONTEXT_WORDS + 1}),
    other -> IF(
        other.priority = own.priority,
        other.first_word <= own.first_word AND other.last_word >= own.last_word
            AND (other.last_word - other.first_word, own.rule)
                > (own.last_word - own.first_word, other.rule),
        other.priority > own.priority
            AND other.first_word <= own.last_word AND other.last_word >= own.first_word
    )
))"""


def _build_detections_sql(rules: Sequence[tuple[int, Rule]]) -> str:
    """Build SQL that finds the first matching rule at each anchor, given (index, rule) pairs."""
    clauses_by_keyword = defaultdict(list)
    for rule_index, rule in rules:
        clauses_by_keyword[rule.keyword].append(_build_when_clause(rule_index, rule))
    cases = " ".join(
        f"WHEN {_sql_literal(keyword)} THEN CASE {' '.join(clauses)} END"
        for keyword, clauses in clauses_by_keyword.items()
    )
    if not cases:
        return f"CAST(array() AS array<{_DETECTION_SCHEMA}>)"
    return f"""transform(
        array_compact(transform(anchors, anchor -> CASE anchor.keyword {cases} END)),
        hit -> struct(
            hit.label AS label, hit.rule AS rule, hit.priority AS priority,
            hit.confidence AS confidence,
            hit.at - regexp_count(substring_index(hit.text, '@', 1), ' ') + 1 AS first_word,
            hit.at + regexp_count(substring_index(hit.text, '@', -1), ' ') - 1 AS last_word
        )
    )"""


def _build_when_clause(rule_index: int, rule: Rule) -> str:
    pattern = _sql_literal(f"(?i) (?:{rule.pattern}) ")
    return f"""WHEN anchor.context RLIKE {pattern} THEN named_struct(
        'label', string({_sql_literal(rule.label)}), 'rule', {rule_index}, 'priority', {rule.priority},
        'confidence', double({rule.confidence}), 'at', anchor.at,
        'text', regexp_extract(anchor.context, {pattern}, 0)
    )"""


def _sql_literal(text: str | None) -> str:
    return "NULL" if text is None else "'" + re.sub(r"(['\\])", r"\\\1", text) + "'"
