"""Automatic feature preprocessing based only on inferred column roles."""

from pyspark.sql import DataFrame

from tabwright.operators.correlation import CorrelatedColumnDropper
from tabwright.operators.encoding import OneHotEncoder
from tabwright.operators.missing import MeanImputer
from tabwright.operators.outliers import OutlierLimits
from tabwright.operators.projection import ColumnDropper
from tabwright.operators.roles import (
    CATEGORY_ROLES,
    ColumnRole,
    get_columns_by_role,
    infer_roles,
)
from tabwright.operators.scaling import Standardizer
from tabwright.operators.steps import Chain


def fit_by_roles(predictors: DataFrame) -> Chain:
    """Fit a preprocessing pipeline that outputs only numeric columns with no missing values.

    Numeric columns are capped, imputed, filtered by correlation and standardized. Categorical
    columns are one-hot encoded. High-cardinality strings, dates and nested columns are dropped.
    """
    roles = infer_roles(predictors)
    numeric_cols = get_columns_by_role(roles, ColumnRole.NUMERIC)
    steps = (OutlierLimits, MeanImputer, CorrelatedColumnDropper)
    cleaner = Chain.fit(
        predictors, [step.estimator(columns=numeric_cols) for step in steps]
    )
    clean_df = cleaner.transform(predictors)
    return Chain(
        [
            ColumnDropper(
                get_columns_by_role(
                    roles, ColumnRole.HIGH_CARDINALITY, ColumnRole.OTHER
                )
            ),
            cleaner,
            Standardizer.fit(
                clean_df, [name for name in numeric_cols if name in clean_df.columns]
            ),
            OneHotEncoder.fit(predictors, get_columns_by_role(roles, *CATEGORY_ROLES)),
        ]
    )
