"""The Yeo-Johnson power transform (Biometrika 87, 2000), which reduces a variable's skewness."""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.polynomial import Chebyshev
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expm1,
    from_json,
    inline,
    lit,
    log,
    log1p,
    signum,
    sqrt,
    when,
)

from leadwise.model.scaling import round_scaling_stats
from leadwise.session import create_local_df
from leadwise.sources.scratch import materialize

# Initial search grid: dense where the optimum lies for real data, increasingly sparse in the tails.
_TAIL_POWERS = 3 * 1.5 ** np.arange(1, 9)
_INITIAL_POWER_GRID = np.concatenate(
    [-_TAIL_POWERS[::-1], np.linspace(-3, 3, 49), _TAIL_POWERS]
).tolist()
_POWERS_PER_PASS = 17
# Over a range this narrow, a polynomial approximates the likelihood to within rounding error.
_SMOOTH_RANGE = 0.26
_POWER_DECIMALS = 7


def _box_cox_from_log(log_value: Column, power: Column) -> Column:
    return when(power == 0, log_value).otherwise(expm1(power * log_value) / power)


def _inverse_box_cox1p(value: Column, power: float) -> Column:
    if power == 0:
        return expm1(value)
    # With a negative power the transform is bounded, and values past the bound have no inverse.
    return when(power * value <= -1, math.inf).otherwise(
        expm1(log1p(power * value) / power)
    )


def yeo_johnson(value: Column, power: Column) -> Column:
    """Apply the Yeo-Johnson transform without standardisation."""
    log_abs = log1p(F.abs(value))
    return when(value >= 0, _box_cox_from_log(log_abs, power)).otherwise(
        -_box_cox_from_log(log_abs, 2 - power)
    )


@dataclass(frozen=True)
class PowerTransform:
    """A fitted transform, standardised to zero mean and unit variance. Defaults to the identity."""

    row_count: int = 0
    power: float = 1.0
    center: float = 0.0
    spread: float = 1.0

    def apply(self, value: Column) -> Column:
        return (yeo_johnson(value, lit(self.power)) - self.center) / self.spread

    def invert(self, transformed: Column) -> Column:
        """Invert `apply`. Values outside the transform's range map to plus or minus infinity."""
        unscaled = transformed * self.spread + self.center
        return when(unscaled >= 0, _inverse_box_cox1p(unscaled, self.power)).otherwise(
            -_inverse_box_cox1p(-unscaled, 2 - self.power)
        )


def _mean(term: Column) -> Column:
    return F.sum(col("frequency") * term) / F.sum("frequency")


def _evaluate_powers(
    counts_df: DataFrame,
    powers: Mapping[str, Sequence[float]],
    mean_logs: Mapping[str, float],
) -> dict[str, list[Row]]:
    """Compute each variable's center, spread and log-likelihood per candidate power in one job.

    Values are shifted by the transform of a typical value to keep the variance numerically stable.
    Powers that overflow, or make the values numerically indistinguishable, are dropped.
    """
    candidates = {
        name: [{"power": power, "mean_log": mean_logs[name]} for power in grid]
        for name, grid in powers.items()
    }
    candidates_col = from_json(
        lit(json.dumps(candidates)),
        "map<string, array<struct<power: double, mean_log: double>>>",
    )
    power = col("power")
    mean_log = col("mean_log")
    offset = col("offset")
    shift = yeo_johnson(signum(mean_log) * expm1(F.abs(mean_log)), power)
    trials_df = (
        counts_df.select("*", inline(candidates_col[col("variable")]))
        .withColumn("offset", yeo_johnson(col("value"), power) - shift)
        .groupBy("variable", "power", "mean_log")
        .agg(
            (shift + _mean(offset)).alias("center"),
            sqrt(_mean(offset**2) - _mean(offset) ** 2).alias("spread"),
        )
        .filter("spread > 1e-9 * abs(center) AND spread < double('inf')")
        .withColumn("likelihood", (power - 1) * mean_log - log("spread"))
    )
    sorted_trials = sorted(trials_df.collect(), key=lambda trial: trial.power)
    return {
        name: [trial for trial in sorted_trials if trial.variable == name]
        for name in powers
    }


def _refine_power_grid(trials: Sequence[Row]) -> list[float]:
    """Return a finer grid between the best trial's neighbours, where the concave likelihood peaks."""
    best_idx = int(np.argmax([trial.likelihood for trial in trials]))
    low = trials[max(best_idx - 1, 0)].power
    high = trials[min(best_idx + 1, len(trials) - 1)].power
    nodes = np.polynomial.chebyshev.chebpts2(_POWERS_PER_PASS)
    return (low + (nodes + 1) / 2 * (high - low)).tolist()


def _peak(trials: Sequence[Row], row_count: int) -> PowerTransform:
    """Return the maximum-likelihood transform by interpolating closely spaced trials."""
    powers = [trial.power for trial in trials]

    def fit_polynomial(field: str) -> Chebyshev:
        return Chebyshev.fit(
            powers, [trial[field] for trial in trials], min(len(trials) - 1, 12)
        )

    likelihood = fit_polynomial("likelihood")
    critical_points = np.clip(likelihood.deriv().roots().real, powers[0], powers[-1])
    power = round(
        float(max([powers[0], powers[-1], *critical_points], key=likelihood)),
        _POWER_DECIMALS,
    )
    center, spread = round_scaling_stats(
        float(fit_polynomial("center")(power)), float(fit_polynomial("spread")(power))
    )
    return PowerTransform(row_count, power, center, spread)


def fit_power_transforms(
    df: DataFrame, variables: Mapping[str, Column]
) -> dict[str, PowerTransform]:
    """Fit each variable's power by maximum likelihood over `df`, ignoring nulls.

    The input is scanned once to build a table of value counts. Each later pass evaluates a grid of
    powers on that table for all variables together, and two such passes usually suffice.
    """
    counts_df = materialize(
        df.select(
            [value.cast("double").alias(name) for name, value in variables.items()]
        )
        .unpivot([], list(variables), "variable", "value")
        .filter("value IS NOT NULL")
        .groupBy("variable", "value")
        .agg(count("*").alias("frequency")),
        "value-counts",
    )
    value = col("value")
    stats_df = counts_df.groupBy("variable").agg(
        F.sum("frequency").alias("row_count"),
        F.min(value).alias("least"),
        F.max(value).alias("greatest"),
        _mean(signum(value) * log1p(F.abs(value))).alias("mean_log"),
    )
    stats = {row.variable: row for row in stats_df.collect()}
    mean_logs = {name: row.mean_log for name, row in stats.items()}

    fitted = dict.fromkeys(variables, PowerTransform())
    fitted |= {
        name: PowerTransform(row.row_count, center=row.least)
        for name, row in stats.items()
    }
    powers = {
        name: _INITIAL_POWER_GRID
        for name, row in stats.items()
        if row.least < row.greatest
    }
    while powers:
        trials_by_variable = _evaluate_powers(counts_df, powers, mean_logs)
        powers = {}
        for name, trials in trials_by_variable.items():
            if len(trials) < 2:
                continue
            if trials[-1].power - trials[0].power <= _SMOOTH_RANGE:
                fitted[name] = _peak(trials, stats[name].row_count)
            else:
                powers[name] = _refine_power_grid(trials)
    return fitted


def describe_transforms(
    spark: SparkSession, transforms: Mapping[str, PowerTransform]
) -> DataFrame:
    """Return the fitted parameters as a DataFrame, with nulls for variables that had no rows."""
    rows = []
    for name, transform in transforms.items():
        params = (
            (transform.power, transform.center, transform.spread)
            if transform.row_count
            else (None, None, None)
        )
        rows.append((name, transform.row_count, *params))
    return create_local_df(
        spark,
        rows,
        "variable_name string, row_count bigint, fitted_power double, center double, spread double",
    )
