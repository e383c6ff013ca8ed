"""Exact-size holdout splits and folds that are independent of partitioning and row order.

Both compute boundary keys and compare each row against them, which avoids shuffling the rows. Keys
are cached during the boundary search because the input is often filtered on many columns.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when, xxhash64
from pyspark.sql.types import IntegralType

from tabwright.functions import sql
from tabwright.functions.frames import column
from tabwright.operators.ordering import RangeSlices
from tabwright.operators.ranks import RankedColumns
from tabwright.operators.steps import Step
from tabwright.session import cached

FOLD = "fold"

# Above this many classes, sorting the rows is cheaper than finding per-class fold boundaries.
_MAX_CLASSES_FOR_CUTS = 16


@dataclass
class Holdout(Step):
    """Adds ``is_test``, which is true for the ``n_test`` rows with the smallest seeded key hashes.

    The key must be unique. Distinct integer keys never have hash collisions.
    """

    key: str
    seed: int
    last_test_hash: int
    n_train: int
    n_test: int

    @classmethod
    def fit(
        cls, df: DataFrame, key: str, test_fraction: float = 0.2, seed: int = 17
    ) -> Self:
        """Hold out ``test_fraction`` of the rows, rounded up."""
        if not 0 < test_fraction < 1:
            raise ValueError(
                f"test_share must lie between 0 and 1, not {test_fraction}"
            )
        with cached(df.select(_seeded_hash(key, seed).alias("draw"))) as hashes:
            ranked = RankedColumns(hashes, ["draw"], value_type="bigint")
            n_rows = ranked.count("draw")
            if not n_rows:
                return cls(key, seed, 0, 0, 0)
            n_test = math.ceil(Fraction(str(test_fraction)) * n_rows)
            (last_test_hash,) = ranked.values_at({"draw": [n_test - 1]}).values()
        return cls(key, seed, last_test_hash, n_rows - n_test, n_test)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the training and test sets."""
        return df.filter(~self._is_test()), df.filter(self._is_test())

    def _is_test(self) -> Column:
        return _seeded_hash(self.key, self.seed) <= self.last_test_hash

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn("is_test", self._is_test())


def _seeded_hash(key: str, seed: int) -> Column:
    return xxhash64(lit(seed), column(key))


def with_folds(
    df: DataFrame,
    key: str,
    n_folds: int = 10,
    stratify_by: str | None = None,
    output: str = FOLD,
) -> DataFrame:
    """Assign rows to contiguous, zero-based folds, ordered by the unique ``key``.

    Fold sizes differ by at most one, with larger folds first. With ``stratify_by``, each class is
    split separately and rows with a missing class get a null fold. A large number of classes or a
    non-integer key requires one balanced shuffle.
    """
    if n_folds < 2:
        raise ValueError(f"at least 2 folds are needed, not {n_folds}")
    class_expr = "0" if stratify_by is None else sql.present(df.schema[stratify_by])
    labeled_df = df.withColumn("_class", expr(class_expr))

    if isinstance(df.schema[key].dataType, IntegralType):
        with cached(labeled_df.select("_class", column(key))) as keys:
            classes = [0]
            if stratify_by is not None:
                rows = (
                    keys.select("_class")
                    .dropna()
                    .distinct()
                    .take(_MAX_CLASSES_FOR_CUTS + 1)
                )
                classes = [value for (value,) in rows]
            if len(classes) <= _MAX_CLASSES_FOR_CUTS:
                fold = _fold_by_cuts(keys, key, classes, n_folds)
                return labeled_df.withColumn(output, fold).drop("_class")

    ranked_df = RangeSlices(labeled_df, [column(key)], ["_class"]).running_totals(
        weight=lit(1)
    )
    folds_df = ranked_df.withColumn(output, _fold_by_position(n_folds))
    return folds_df.drop("_class", "_slice", "_before", "_total")


def _fold_by_cuts(keys: DataFrame, key: str, classes: Sequence, n_folds: int) -> Column:
    """Compute each row's fold by counting its class's fold boundaries at or below its key."""
    filters = {f"class_{i}": col("_class") == value for i, value in enumerate(classes)}
    by_class = keys.select(
        *(when(cond, column(key)).alias(n) for n, cond in filters.items())
    )
    ranked = RankedColumns(by_class, list(filters), value_type="bigint")

    def get_boundary_ranks(n_rows: int) -> list[int]:
        size, n_larger = divmod(n_rows, n_folds)
        return [
            fold * size + min(fold, n_larger) for fold in range(1, min(n_folds, n_rows))
        ]

    ranks = {name: get_boundary_ranks(ranked.count(name)) for name in filters}
    boundary_keys = ranked.values_at(ranks)
    fold = lit(None).cast("int")
    for name, in_class in filters.items():
        conditions = (
            f"{sql.quote(key)} >= {boundary_keys[name, rank]}L" for rank in ranks[name]
        )
        fold = when(in_class, expr(sql.count_true(conditions))).otherwise(fold)
    return fold


def _fold_by_position(n_folds: int) -> Column:
    size = f"(_total DIV {n_folds})"
    n_larger = f"(_total % {n_folds})"
    return expr(f"""CASE
            WHEN _class IS NULL THEN NULL
            WHEN _before < {n_larger} * ({size} + 1) THEN int(_before DIV ({size} + 1))
            ELSE int((_before - {n_larger}) DIV {size})
        END""")
