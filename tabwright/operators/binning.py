"""Equal-frequency (quantile) binning."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import Self

from pyspark.sql import DataFrame

from tabwright.errors import UnfitData
from tabwright.functions import sql
from tabwright.functions.frames import text_at, with_expressions
from tabwright.operators.quantiles import Quantiles, compute_quantiles
from tabwright.operators.steps import Step


def bin_edge_fractions(n_bins: int) -> list[Fraction]:
    """Return the quantile probability of each bin edge, from 0 to 1."""
    return [Fraction(i, n_bins) for i in range(n_bins + 1)]


@dataclass
class QuantileBinner(Step):
    """Adds a zero-based bin index and, if labels are given, ``<output>_label``.

    Bins are right-closed, unlike MLlib's: a value's index is the number of inner ``edges`` strictly
    below it. Equal values share a bin, and values outside the fitted range go to the outer bins.
    """

    column: str
    output: str
    edges: list[float | None]
    labels: list[str] | None = None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        column: str,
        output: str,
        n_bins: int = 5,
        labels: Sequence[str] | None = None,
        rank_error: float = 0.0,
        allow_empty_bins: bool = False,
        quantiles: Quantiles | None = None,
    ) -> Self:
        """Compute the bin edges, which are exact unless ``rank_error`` is nonzero.

        Duplicate edges, including the minimum and maximum, mean that one value is too frequent
        for equal-sized bins. This raises ``UnfitData`` unless ``allow_empty_bins`` is set.
        Pass ``quantiles`` precomputed at ``bin_edge_fractions`` to avoid scanning the data.
        """
        if labels is not None and len(labels) != n_bins:
            raise ValueError(f"{n_bins} bins need {n_bins} labels, not {len(labels)}")
        fractions = bin_edge_fractions(n_bins)
        quantiles = (
            quantiles or compute_quantiles(df, [column], fractions, rank_error)[column]
        )
        edges = [quantiles[fraction] for fraction in fractions]
        if None not in edges and len(set(edges)) < len(edges) and not allow_empty_bins:
            raise UnfitData(f"the bin edges of {column} repeat: {edges}")
        return cls(column, output, edges[1:-1], labels and list(labels))

    def _transform(self, df: DataFrame) -> DataFrame:
        value = sql.finite(self.column)
        bin_index = sql.count_true(
            f"{value} > {sql.number(edge)}" for edge in self.edges
        )
        binned_df = with_expressions(
            df, {self.output: f"IF({value} IS NULL, NULL, {bin_index})"}
        )
        if not self.labels:
            return binned_df
        label = text_at(self.labels, sql.quote(self.output))
        return binned_df.withColumn(f"{self.output}_label", label)
