"""Estimates of missing numbers from the known ones of the same row.

Rows count as draws from one multivariate normal distribution. Which columns a row
knows is its *pattern*; for the distribution's likelihood, all rows of a pattern are
summed up by their number, sums and products. So the table is read twice, and
expectation-maximisation then runs on one small set of sums per pattern, however many
rows there are. The sums grow with 2 to the number of columns: meant for some ten columns.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The fit ends when means and covariances are this close to their limits, in standard deviations.
PRECISION = 1e-9
MAX_STEPS = 20_000
# Directions with less than this share of the largest variance count as dependent.
DEPENDENT = 1e-11


@dataclass
class PatternSums:
    """Rows of each pattern, with sums of their scaled known numbers and of products; 0 if unknown."""

    patterns: np.ndarray
    known: np.ndarray
    n: np.ndarray
    sums: np.ndarray
    products: np.ndarray


@dataclass
class Scale:
    """Mean and standard deviation (1 if there is no variation) of each column's known numbers."""

    columns: list[str]
    seen: list[bool]
    mean: np.ndarray
    spread: np.ndarray

    def scaled(self) -> list[str]:
        """SQL for each column's scaled number, 0 where it is unknown."""
        return [
            f"coalesce((`{c}` - {m!r}D) / {s!r}D, 0D)"
            for c, m, s in zip(self.columns, self.mean.tolist(), self.spread.tolist())
        ]


def pattern_sql(columns: list[str]) -> str:
    """SQL for a row's pattern: bit ``i`` is set if the row knows column ``i``."""
    return " + ".join(f"if(`{c}` is null, 0, {1 << i})" for i, c in enumerate(columns))


def column_scales(table: DataFrame, columns: list[str]) -> Scale:
    """Mean and spread of every column in one scan."""
    found = table.agg(
        *[F.avg(c).alias(f"mean_{i}") for i, c in enumerate(columns)],
        *[F.stddev_pop(c).alias(f"spread_{i}") for i, c in enumerate(columns)],
    ).first()
    means = [found[f"mean_{i}"] for i in range(len(columns))]
    spreads = [found[f"spread_{i}"] for i in range(len(columns))]
    return Scale(
        columns,
        [m is not None for m in means],
        np.array([m or 0.0 for m in means]),
        np.array([s or 1.0 for s in spreads]),
    )


def pattern_sums(table: DataFrame, scale: Scale) -> PatternSums:
    """The sums of every pattern in one scan; at most 2 to the number of columns rows come back."""
    p = len(scale.columns)
    upper = [(i, j) for i in range(p) for j in range(i, p)]
    numbers = [f"{sql} AS z{i}" for i, sql in enumerate(scale.scaled())]
    found = (
        table.selectExpr(f"{pattern_sql(scale.columns)} AS pattern", *numbers)
        .groupBy("pattern")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.array(*[F.sum(f"z{i}") for i in range(p)]).alias("sums"),
            F.array(*[F.sum(F.col(f"z{i}") * F.col(f"z{j}")) for i, j in upper]).alias("products"),
        )
        .collect()
    )
    patterns = np.array([r.pattern for r in found], dtype=np.int64)
    products = np.zeros((len(found), p, p))
    for at, row in enumerate(found):
        for (i, j), value in zip(upper, row.products):
            products[at, i, j] = products[at, j, i] = value
    return PatternSums(
        patterns,
        (patterns[:, None] >> np.arange(p) & 1).astype(float),
        np.array([r.n for r in found], dtype=float),
        np.array([r.sums for r in found], dtype=float).reshape(-1, p),
        products,
    )


def expectations(known: np.ndarray, mean: np.ndarray, covariance: np.ndarray):
    """How each pattern's unknown numbers follow from its known ones.

    Returns ``slopes, start, left``: expected numbers are ``start + slopes @ numbers`` (known
    numbers stay as they are), and ``left`` is the covariance that remains.
    """
    p = len(mean)
    both = known[:, :, None] * known[:, None, :]
    inverse = np.linalg.pinv(covariance * both, rcond=DEPENDENT, hermitian=True)
    unknown = 1 - known
    slopes = unknown[:, :, None] * (covariance @ inverse) * known[:, None, :]
    left = (covariance - slopes @ covariance) * unknown[:, :, None] * unknown[:, None, :]
    slopes = slopes + np.eye(p) * known[:, :, None]
    return slopes, mean - slopes @ mean, left


def fit_normal(sums: PatternSums) -> tuple[np.ndarray, np.ndarray]:
    """Means and covariances under which the known numbers are likeliest.

    Where more than one distribution fits best, or the covariances are singular, the
    result is one such distribution; it is always finite.
    """
    p = sums.known.shape[1]
    mean, covariance = np.zeros(p), np.eye(p)
    total = sums.n.sum()
    earlier = np.inf
    for _ in range(MAX_STEPS if total else 0):
        slopes, start, left = expectations(sums.known, mean, covariance)
        first = np.einsum("kij,kj->ki", slopes, sums.sums)
        mixed = first[:, :, None] * start[:, None, :]
        filled = (
            slopes @ sums.products @ slopes.transpose(0, 2, 1)
            + mixed
            + mixed.transpose(0, 2, 1)
            + sums.n[:, None, None] * (start[:, :, None] * start[:, None, :] + left)
        )
        new_mean = (first + sums.n[:, None] * start).sum(axis=0) / total
        new_covariance = filled.sum(axis=0) / total - np.outer(new_mean, new_mean)
        step = max(np.abs(new_mean - mean).max(), np.abs(new_covariance - covariance).max())
        mean, covariance = new_mean, new_covariance
        # Steps shrink by a constant factor in the end, so this is what all later ones add up to.
        factor = min(step / earlier, 1 - 1e-9) if earlier else 0
        if step * max(1, factor / (1 - factor)) < PRECISION:
            break
        earlier = step
    return mean, covariance


def estimate_missing(table: DataFrame, key: str, columns: list[str], predictors: list[str]) -> DataFrame:
    """``<key>, measurement, value, estimated``: one row for each row and column of ``columns``.

    A known number stays as it is. An unknown one becomes its expected value, given what
    the row knows of ``columns`` and ``predictors``; it stays null if no row knows the column.
    ``table`` is scanned three times, so pass a stored one. Numbers must be finite.
    """
    spark = table.sparkSession
    scale = column_scales(table, [*columns, *predictors])
    sums = pattern_sums(table, scale)
    slopes, starts, _ = expectations(sums.known, *fit_normal(sums))
    rules = []
    for pattern, slope, start in zip(sums.patterns.tolist(), slopes, starts):
        rule = [
            [*(slope[i] * scale.spread[i]).tolist(), float(scale.mean[i] + scale.spread[i] * start[i])]
            if scale.seen[i]
            else None
            for i in range(len(columns))
        ]
        rules.append((pattern, rule))
    by_pattern = spark.createDataFrame(rules, "pattern int, rule array<array<double>>")
    entries = ", ".join(
        f"struct('{c}' AS measurement, cast(`{c}` as double) AS known, rule[{i}] AS weights)"
        for i, c in enumerate(columns)
    )
    numbers = ", ".join([*scale.scaled(), "1D"])
    # One rule for each pattern that occurs: small by the number of columns, so it is broadcast.
    return (
        table.withColumn("pattern", F.expr(pattern_sql(scale.columns)))
        .join(F.broadcast(by_pattern), "pattern")
        .selectExpr(f"`{key}`", f"array({numbers}) AS numbers", f"inline(array({entries}))")
        .selectExpr(
            f"`{key}`",
            "measurement",
            "coalesce(known, aggregate(zip_with(numbers, weights, (x, w) -> x * w), 0D, (a, x) -> a + x)) AS value",
            "known IS NULL AS estimated",
        )
    )
