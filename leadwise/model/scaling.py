"""Standardization of numeric columns to zero mean and unit population standard deviation.

MLlib's scaler uses the sample standard deviation and requires vectors; this one uses plain columns.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

_SIGNIFICANT_DIGITS = 10


def round_scaling_stats(mean: float, stddev: float) -> tuple[float, float]:
    """Round off the trailing digits, which depend on the order in which partial sums are merged.

    This ensures that two fits on the same data produce identical features and identical trees.
    """
    decimals = _SIGNIFICANT_DIGITS - 1 - math.floor(math.log10(stddev))
    return round(mean, decimals), round(stddev, decimals)


@dataclass(frozen=True)
class Scaler:
    """Standard scaler holding the mean and standard deviation of each input column."""

    means: Mapping[str, float]
    deviations: Mapping[str, float]

    @classmethod
    def fit(cls, df: DataFrame, input_cols: Sequence[str]) -> "Scaler":
        """Compute all statistics in one pass. Constant columns get stddev 1, so they scale to 0."""
        agg_exprs = [
            f"struct(avg({name}), stddev_pop({name}), min({name}), max({name}))"
            for name in input_cols
        ]
        stats = df.selectExpr(*agg_exprs).first() if input_cols else ()
        means, deviations = {}, {}
        for name, (mean, stddev, min_value, max_value) in zip(
            input_cols, stats, strict=True
        ):
            if min_value == max_value or not stddev:
                means[name], deviations[name] = float(min_value or 0), 1.0
            else:
                means[name], deviations[name] = round_scaling_stats(mean, stddev)
        return cls(means, deviations)

    def scale(self, name: str) -> Column:
        return expr(f"({name} - ({self.means[name]!r}D)) / {self.deviations[name]!r}D")
