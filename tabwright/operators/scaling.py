"""Standardize columns by replacing their values with z-scores."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from tabwright.functions import sql
from tabwright.functions.frames import with_expressions
from tabwright.operators.quantiles import ColumnSummaries, summarize
from tabwright.operators.roles import find_numeric_role_columns
from tabwright.operators.steps import Step


@dataclass
class Standardizer(Step):
    """Scales each column to ``(x - mean) / std``, using the population standard deviation.

    A column that was constant during fitting is only centred, so that value maps to 0. Missing
    values are left unchanged.
    """

    means: dict[str, float | None]
    deviations: dict[str, float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        skip_categories: bool = False,
        summaries: ColumnSummaries | None = None,
    ) -> Self:
        """Fit means and standard deviations. ``skip_categories`` excludes low-cardinality columns.

        Precomputed ``summaries`` avoid the statistics scan, and also the role inference scan when
        they are sufficient to determine the roles.
        """
        summaries = summaries or summarize(df, columns)
        if skip_categories:
            columns = find_numeric_role_columns(
                df, {name: summaries[name] for name in columns}
            )
        return cls(
            {name: summaries[name].mean for name in columns},
            {name: summaries[name].population_std or 1.0 for name in columns},
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        def build_zscore_sql(name: str) -> str:
            centred = f"{sql.as_double(name)} - {sql.number(self.means[name])}"
            return f"({centred}) * {sql.number(1 / self.deviations[name])}"

        return with_expressions(
            df, {name: build_zscore_sql(name) for name in self.means}
        )
