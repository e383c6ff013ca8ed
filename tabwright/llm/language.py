"""Language identification with character n-gram models.

One interpolated Kneser-Ney model is trained per language on all of its labelled texts. The
prediction is the language with the lowest cross-entropy per character, with ties broken by name.

Rejection is calibrated on a 10% holdout of the labelled texts, scored by models trained on the
rest. The margin over the runner-up is mapped to the probability of a correct prediction, with a
50% prior at zero margin. A prediction is rejected if that probability is low, or if the text's
cross-entropy is unusually high for the predicted language, as happens with unseen languages.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    percentile_approx,
    struct,
    xxhash64,
)

from tabwright.functions.frames import column, create_small_table
from tabwright.llm.batches import make_text_udf, slice_by_bytes
from tabwright.llm.calibration import IsotonicCurve
from tabwright.llm.kneser_ney import (
    UNIFORM_BITS,
    CharacterModel,
    NGrams,
    count_ngrams,
    collect_models,
    cross_entropies_by_join,
    probabilities,
)
from tabwright.llm.tables import hash_bucket, materialize, join_aggregates

UNDETERMINED = "und"

_PREDICTION_SCHEMA = (
    "lang string, confidence double, rejected boolean, bits double, lead double"
)
_OUTCOME_SCHEMA = "lead double, is_right boolean"
_CALIBRATION_FOLDS = 10
_MAX_MARGIN = 8.0


@dataclass(frozen=True)
class LanguageSettings:
    """Model and rejection settings for language identification.

    ``max_grams`` limits the total number of n-grams across the models a task holds in memory.
    A prediction is rejected if its confidence is below ``least_confidence``, or if its bits per
    character exceed the predicted language's 99th percentile by more than ``spare_bits``.
    """

    order: int = 4
    max_grams: int = 2_000_000
    least_confidence: float = 0.6
    spare_bits: float = 1.0


class LanguageIdentifier(NamedTuple):
    """A language classifier with per-language character models and calibrated confidence."""

    models: dict[str, CharacterModel]
    calibration: IsotonicCurve
    usual_bits: dict[str, float]
    settings: LanguageSettings

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        settings: LanguageSettings = LanguageSettings(),
        text: str = "text",
        lang: str = "lang",
    ) -> Self:
        """Train on all rows with a language label and at least one letter, including duplicates.

        The models are held in memory, so above ``max_grams`` this warns and prunes the rarest
        n-grams. ``with_languages`` handles models of any size without pruning.
        """
        identifier, probs = cls._calibrated(docs, settings, text, lang)
        return identifier._holding(probs)

    @classmethod
    def _calibrated(
        cls, docs: DataFrame, settings: LanguageSettings, text: str, lang: str
    ) -> tuple[Self, DataFrame]:
        """Return a calibrated identifier with no models loaded, and their probability table."""
        valid_text = make_valid_utf8(column(text))
        labelled = docs.select(column(lang).cast("string"), valid_text).toDF(
            "lang", "text"
        )
        labelled = labelled.dropna().withColumn(
            "set_aside", hash_bucket(_CALIBRATION_FOLDS, "text") == 0
        )
        counts = materialize(
            count_ngrams(labelled, ["set_aside", "lang"], settings.order)
        )
        trial_flags = expr("explode(IF(set_aside, array(false), array(false, true)))")
        pooled = counts.withColumn("is_trial", trial_flags).groupBy(
            "is_trial", "lang", "gram"
        )
        pooled = pooled.agg(F.sum("count").alias("count"))
        probs = probabilities(pooled, ["is_trial", "lang"])
        final_probs = probs.filter("NOT is_trial")
        trial_probs = probs.filter("is_trial")

        uncalibrated = cls({}, IsotonicCurve(np.zeros(1), np.ones(1)), {}, settings)
        holdout = uncalibrated._with_guesses(
            labelled.filter("set_aside"), trial_probs, "text", "found"
        )
        holdout = holdout.select("found.*", expr("lang = found.lang AS is_right"))
        holdout = materialize(holdout).filter("bits IS NOT NULL")
        prior = create_small_table(
            docs.sparkSession, [(0, True), (0, False)], _OUTCOME_SCHEMA
        )
        outcomes = holdout.select("lead", "is_right").union(prior)
        calibration = IsotonicCurve.fit(
            outcomes, col("lead"), col("is_right"), 0, _MAX_MARGIN
        )
        p99_bits = (
            holdout.filter("is_right")
            .groupBy("lang")
            .agg(percentile_approx("bits", 0.99))
        )
        return cls({}, calibration, dict(p99_bits.collect()), settings), final_probs

    def _holding(self, probs: DataFrame) -> Self:
        models = collect_models(probs, ["lang"], self.settings.max_grams)
        return self._replace(
            models={lang: model for (lang,), model in sorted(models.items())}
        )

    def _with_guesses(
        self, docs: DataFrame, probs: DataFrame, text: str, name: str
    ) -> DataFrame:
        """Add predictions using all of ``probs``: in memory if it fits, otherwise via joins."""
        if probs.count() <= self.settings.max_grams:
            return docs.withColumn(name, self._holding(probs).identify(column(text)))
        langs = sorted(lang for (lang,) in probs.select("lang").distinct().collect())

        def predict_batch(texts: pa.Array, entropies: pa.Array) -> pa.Array:
            bits = np.array(
                [row or [0.0] * len(langs) for row in entropies.to_pylist()]
            )
            parts = []
            for chunk in slice_by_bytes(texts):
                sizes = np.diff(NGrams.of(texts[chunk], self.settings.order).bounds)
                parts.append(
                    self._judged(texts[chunk], sizes, dict(zip(langs, bits[chunk].T)))
                )
            return pa.concat_arrays(parts)

        valid_text = coalesce(make_valid_utf8(column(text)), lit(""))
        texts = materialize(
            docs.select(xxhash64(valid_text), valid_text)
            .toDF("text_id", "text")
            .distinct()
        )
        entropies = cross_entropies_by_join(texts, probs, "lang", self.settings.order)
        prediction = arrow_udf(predict_batch, _PREDICTION_SCHEMA)(
            "text", "entropies"
        ).alias("guess")
        predictions = materialize(
            join_aggregates(texts, entropies, "text_id", "left").select(
                "text_id", prediction
            )
        )
        keyed_docs = docs.select(
            xxhash64(valid_text).alias("text_id"), struct("*").alias("row")
        )
        joined = keyed_docs.join(predictions.hint("merge"), "text_id")
        columns = {field: col("row")[field] for field in docs.columns} | {
            name: col("guess")
        }
        return joined.select(*(value.alias(field) for field, value in columns.items()))

    def identify(self, text: Column | str) -> Column:
        """Return a struct of ``lang``, ``confidence``, ``rejected``, ``bits`` and ``lead``.

        Null texts and texts without letters are rejected as ``und`` with confidence 0, as are all
        texts if no language was trained. Other texts keep their predicted language if rejected.
        """

        def identify_language(texts: pa.Array) -> pa.Array:
            return self._guesses(texts)

        return make_text_udf(identify_language, _PREDICTION_SCHEMA)(
            make_valid_utf8(text)
        )

    def _guesses(self, texts: pa.Array) -> pa.Array:
        grams = NGrams.of(texts, self.settings.order)
        sizes = np.diff(grams.bounds)
        bits_by_lang = {}
        for lang, model in self.models.items():
            surprisals = np.append(model.bits(grams.distinct)[grams.ids], 0)
            bits_by_lang[lang] = np.add.reduceat(
                surprisals, grams.bounds[:-1]
            ) / np.maximum(sizes, 1)
        return self._judged(texts, sizes, bits_by_lang)

    def _judged(
        self, texts: pa.Array, sizes: np.ndarray, bits_by_lang: dict
    ) -> pa.Array:
        """Build predictions from each text's n-gram count and per-language cross-entropies."""
        entropies = np.vstack(
            [*bits_by_lang.values(), np.full((2, len(texts)), np.inf)]
        )
        bits, runner_up = np.sort(entropies, axis=0)[:2]
        margin = np.log1p(
            np.maximum(np.minimum(runner_up, UNIFORM_BITS) - bits, 0) * np.sqrt(sizes)
        )

        langs = [*bits_by_lang, UNDETERMINED]
        has_letter = [any(map(str.isalpha, text or "")) for text in texts.to_pylist()]
        best_idx = np.where(has_letter, entropies.argmin(axis=0), len(bits_by_lang))
        is_unknown = best_idx == len(bits_by_lang)
        confidence = np.where(is_unknown, 0, self.calibration.chance(margin))
        p99_bits = np.array([self.usual_bits.get(lang, np.inf) for lang in langs])[
            best_idx
        ]
        is_low_confidence = confidence < self.settings.least_confidence
        predictions = {
            "lang": pa.array(langs).take(best_idx),
            "confidence": confidence,
            "rejected": is_unknown
            | is_low_confidence
            | (bits > p99_bits + self.settings.spare_bits),
            "bits": pa.array(bits, mask=is_unknown),
            "lead": pa.array(margin, mask=is_unknown),
        }
        return pa.record_batch(predictions).to_struct_array()


def with_languages(
    docs: DataFrame,
    labelled: DataFrame,
    settings: LanguageSettings = LanguageSettings(),
    text: str = "text",
    lang: str = "lang",
    name: str = "found",
) -> DataFrame:
    """Train on ``labelled`` and add the ``identify`` struct to ``docs`` as column ``name``.

    No n-grams are pruned, so ``max_grams`` does not affect the results: models over the limit are
    scored via joins instead of in memory.
    """
    identifier, probs = LanguageIdentifier._calibrated(labelled, settings, text, lang)
    return identifier._with_guesses(docs, probs, text, name)
