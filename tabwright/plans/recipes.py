"""Feature recipes for season records. A recipe is a list of stages for ``Chain.fit``."""

from typing import Self

from pyspark.sql import DataFrame

from tabwright.operators.binning import QuantileBinner, bin_edge_fractions
from tabwright.operators.missing import MeanImputer
from tabwright.operators.outliers import NON_NEGATIVE_QUARTILE_RULE, OutlierLimits
from tabwright.operators.projection import ProductFeature, RatioFeature
from tabwright.operators.quantiles import summarize
from tabwright.operators.scaling import Standardizer
from tabwright.operators.steps import Chain, Step, StepEstimator
from tabwright.sources.tables import COUNT_COLUMNS, COUNT_AND_SALARY_COLUMNS

NUMERIC_FEATURES = (*COUNT_COLUMNS, "hm_run_ratio", "stat_product")
MODEL_FEATURES = (*NUMERIC_FEATURES, "tier")

# Turkish labels for the five performance tiers, from poor to excellent.
TIER_LABELS = (
    "kötü_oyuncu",
    "vasat_oyuncu",
    "ortalama_oyuncu",
    "iyi_oyuncu",
    "mükemmel_oyuncu",
)

Recipe = list[Step | StepEstimator]


def build_derived_feature_chain() -> Chain:
    """Build a chain that adds home runs per at-bat and an interaction term for versatility.

    The chain requires no fitting.
    """
    ratio = RatioFeature("hm_run", "at_bat", output="hm_run_ratio")
    product = ProductFeature(
        ["hm_run", "walks", "c_hm_run", "put_outs"], output="stat_product"
    )
    return Chain([ratio, product])


def build_tier_estimator(**options) -> StepEstimator:
    """Build an estimator for ``tier``, the quintile of ``stat_product``.

    ``options`` are passed to ``QuantileBinner.fit``.
    """
    return QuantileBinner.estimator(
        column="stat_product", output="tier", n_bins=5, **options
    )


class TierBinnerAndScaler(Chain):
    """Step chain that adds the ``tier`` column and standardizes ``NUMERIC_FEATURES``."""

    @classmethod
    def fit(cls, df: DataFrame, skip_categories: bool = False) -> Self:
        """Fit the binner and scaler from shared summary statistics to avoid extra scans."""
        probabilities = bin_edge_fractions(len(TIER_LABELS))
        summaries = summarize(
            df, NUMERIC_FEATURES, probabilities, quantiles_of=["stat_product"]
        )
        binner = build_tier_estimator(
            quantiles=summaries["stat_product"].quantiles
        ).fit(df)
        return cls(
            [binner, Standardizer.fit(df, NUMERIC_FEATURES, skip_categories, summaries)]
        )


def build_cleaning_recipe(require_values: bool = False) -> Recipe:
    """Build a recipe that clips salaries before imputing, so outliers don't skew the mean."""
    return [
        OutlierLimits.estimator(columns=["salary"], rule=NON_NEGATIVE_QUARTILE_RULE),
        MeanImputer.estimator(
            columns=COUNT_AND_SALARY_COLUMNS, require_values=require_values
        ),
    ]


def build_feature_recipe() -> Recipe:
    """Build the feature recipe for analysis.

    Undefined ratios stay null, and low-cardinality columns are not scaled.
    """
    return [
        *build_cleaning_recipe(),
        build_derived_feature_chain(),
        TierBinnerAndScaler.estimator(skip_categories=True),
    ]


def build_model_input_recipe() -> Recipe:
    """Build a recipe for non-null ``MODEL_FEATURES``; fitting fails if any cannot be imputed."""
    return [*_build_imputation_recipe(), build_tier_estimator()]


def build_scaled_model_input_recipe() -> Recipe:
    """Build the model input recipe with standardized numeric features.

    Scaling does not affect predictions, but makes coefficients comparable.
    """
    return [*_build_imputation_recipe(), TierBinnerAndScaler.estimator()]


def _build_imputation_recipe() -> Recipe:
    ratio_imputer = MeanImputer.estimator(columns=["hm_run_ratio"], require_values=True)
    return [
        *build_cleaning_recipe(require_values=True),
        build_derived_feature_chain(),
        ratio_imputer,
    ]
