"""Test Kneser-Ney models against the reference formula and language ID on held-out data."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tabwright.llm import jobs
from tabwright.llm.kneser_ney import UNIFORM_BITS, count_ngrams, estimate
from tabwright.llm.language import LanguageIdentifier, LanguageSettings, with_languages
from tests.llm.corpus import numbered, with_conflicting_columns
from tests.support import read_pandas, to_pandas, values

TEXTS = ["A banana, a bandana!", "Ban  42 naan", "", None, "ab"]
NORMALIZED_TEXTS = ["^^a banana a bandana ", "^^ban naan ", "^^ab "]
LABELLED_SCHEMA = "text string, lang string"


def fit_language_model(spark, max_grams: int):
    counts = count_ngrams(
        numbered(spark, TEXTS).withColumn("lang", lit("x")), ["lang"], 3
    )
    return estimate(counts, ["lang"], max_grams)["x",]


def chances(model, ngrams: list[str]) -> np.ndarray:
    return 2 ** -model.bits(
        np.array([list(map(ord, gram)) for gram in ngrams], np.uint32)
    )


def textbook_chance(gram: str) -> float:
    counts_by_order = [
        Counter(
            text[i : i + 3] for text in NORMALIZED_TEXTS for i in range(len(text) - 2)
        )
    ]
    for _ in range(2):
        counts_by_order.append(Counter(ngram[1:] for ngram in counts_by_order[-1]))
    probability = 2**-UNIFORM_BITS
    for order, counts in enumerate(reversed(counts_by_order), 1):
        n1, n2 = (list(counts.values()).count(n) for n in (1, 2))
        discount = (n1 + 1) / (n1 + 2 * n2 + 2)
        if successor_counts := [
            n for ngram, n in counts.items() if ngram[:-1] == gram[-order:-1]
        ]:
            discounted_count = max(counts[gram[-order:]] - discount, 0)
            probability = (
                discounted_count + discount * len(successor_counts) * probability
            ) / sum(successor_counts)
    return probability


def predict_languages(spark, identifier: LanguageIdentifier, texts: list) -> list:
    docs = with_conflicting_columns(numbered(spark, texts))
    return values(
        docs.withColumn("text", identifier.identify("text")), "text", "doc_id"
    )


def test_probabilities_match_reference_formula(spark):
    ngrams = [a + b + c for a in "^ abz" for b in "^ anz" for c in " abdnz"]
    assert chances(fit_language_model(spark, 1000), ngrams) == pytest.approx(
        [*map(textbook_chance, ngrams)]
    )


@pytest.mark.parametrize("max_grams", [12, 1000])
def test_probabilities_sum_to_one_with_and_without_pruning(spark, max_grams):
    model = fit_language_model(spark, max_grams)
    assert len(model.discounted.hashes) <= max_grams
    for context in ("an", "^^", "zz"):
        *seen_probs, unseen_prob = chances(model, [context + char for char in " abdnz"])
        assert sum(seen_probs) + unseen_prob * (2**UNIFORM_BITS - 5) == pytest.approx(1)


def test_does_not_prune_when_ngram_count_is_within_limit(spark):
    full_model = fit_language_model(spark, 1000)
    np.testing.assert_equal(
        fit_language_model(spark, len(full_model.discounted.hashes)), full_model
    )


def test_join_based_predictions_match_in_memory_predictions(spark):
    rng = random.Random(0)
    # Two synthetic languages, each defined by its alphabet.
    rows = [
        ("".join(rng.choices(f"{alphabet} ", k=40)), alphabet)
        for alphabet in ("kati", "kamü") * 40
    ]
    labelled_df = spark.createDataFrame(rows, LABELLED_SCHEMA)
    docs = with_conflicting_columns(
        numbered(spark, ["Tika ka", "mü", "mü", "язык", "12", "", None])
    )
    in_memory, joined = (
        values(
            with_languages(docs, labelled_df, LanguageSettings(max_grams=n)),
            "found",
            "doc_id",
        )
        for n in (100_000, 10)
    )
    assert len(in_memory) == 7
    for actual, expected in zip(joined, in_memory, strict=True):
        assert actual.asDict() == pytest.approx(expected.asDict())


def test_handles_edge_case_texts_and_rejects_unknown_languages(spark):
    rng = random.Random(0)

    # Two synthetic languages, each defined by its syllables.
    def generate_text(syllables: str, length: int) -> str:
        return "".join(rng.choices([*syllables.split(), " "], k=length))

    ka, lo = "ka ki ta ti", "lo lu mo mü"
    rows = [
        (generate_text(syllables, 60), syllables[:2])
        for syllables in (ka, lo)
        for _ in range(60)
    ]
    rows += [rows[0], (None, "ka"), ("123", "digits"), ("", "lo"), ("unlabelled", None)]
    labelled_df = with_conflicting_columns(spark.createDataFrame(rows, LABELLED_SCHEMA))
    identifier = LanguageIdentifier.fit(labelled_df)
    assert list(identifier.models) == ["ka", "lo"]

    mixed_text = generate_text(ka, 50) + generate_text(lo, 700_000)
    predictions = predict_languages(
        spark,
        identifier,
        [generate_text(ka, 40).upper(), mixed_text, "совсем другой язык"],
    )
    assert [(row.lang, row.rejected) for row in predictions[:2]] == [
        ("ka", False),
        ("lo", False),
    ]
    assert predictions[2].rejected and predictions[2].lang in identifier.models
    blank_predictions = predict_languages(
        spark, identifier, [None, "", "12 ?! ½", "\N{COMBINING ACUTE ACCENT}"]
    )
    assert {row[:3] for row in blank_predictions} == {("und", 0, True)}
    assert predict_languages(spark, identifier, []) == []


def test_language_is_undetermined_without_training_data(spark):
    identifier = LanguageIdentifier.fit(spark.createDataFrame([], LABELLED_SCHEMA))
    assert [row[:3] for row in predict_languages(spark, identifier, ["text"])] == [
        ("und", 0, True)
    ]


def test_job_identifies_languages_of_held_out_documents(spark, larger_tables):
    predictions = to_pandas(jobs.document_languages(spark, larger_tables), "doc_id")
    held_out = (
        read_pandas(larger_tables, "documents")
        .join(predictions, "doc_id")
        .query("held_out")
    )
    assert (held_out["lang_pred"] == held_out["lang"]).mean() >= 0.95
    assert (
        predictions["score"].between(0, 1).all() and held_out["rejected"].mean() < 0.1
    )
