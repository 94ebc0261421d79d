"""Penalised least squares over many sparse predictors, such as word shares.

Each row lists only the predictors that it uses. Models are solved by conjugate
gradients: in every step, tasks multiply their rows with one direction per model
and send back the sum of the products. So the matrix of all pairs of predictors is
never built, and a step costs one scan for many models at once. What the driver holds, and
what it broadcasts, is one number for each predictor and model of a group; groups
are cut so that this stays below ``GROUP_NUMBERS``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Numbers that the models of one group may have together.
GROUP_NUMBERS = 8 << 20
# Used predictors that a task multiplies at a time, and predictors in one row of a partial sum.
SLICE_ENTRIES = 1 << 16
BLOCK = 4096
# Residual, as a share of the right side, at which a model is solved.
PRECISION = 1e-10
# Share of its sample's residual at which a model with a larger penalty is solved.
SOLVED_FACTOR = 1e-30
# A predictor whose variance is below this share of its mean square is constant.
CONSTANT = 1e-12

ROW_SCHEMA = "fold int, targets array<double>, places array<int>, shares array<double>"


@dataclass(frozen=True)
class Sample:
    """The rows a model is fitted on: those with its target and outside of ``without`` (a fold)."""

    target: int
    without: int | None = None


@dataclass
class RidgeFit:
    """A model over rows of ``sample``: fitted value = intercept + sum(coefficient * share)."""

    sample: Sample
    penalty: float
    n: int
    intercept: float
    coefficients: np.ndarray


@dataclass
class _Rows:
    """Some rows of the table as flat arrays; ``starts`` says where each row's entries begin."""

    folds: np.ndarray
    targets: np.ndarray
    starts: np.ndarray
    places: np.ndarray
    shares: np.ndarray

    def used(self, samples: list[Sample]) -> np.ndarray:
        """1 where a row belongs to a sample, else 0."""
        return np.column_stack(
            [~np.isnan(self.targets[:, s.target]) & (self.folds != s.without) for s in samples]
        ).astype(float)

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Weighted sum of each row's shares, for every column of ``weights``."""
        total = np.zeros((len(self.folds), weights.shape[1]))
        filled = np.flatnonzero(np.diff(self.starts))
        if len(filled):
            products = weights[self.places] * self.shares[:, None]
            total[filled] = np.add.reduceat(products, self.starts[filled])
        return total

    def spread(self, values: np.ndarray, size: int, power: int = 1) -> np.ndarray:
        """Sum over rows of value times share to ``power``, for every predictor; last, of the values."""
        total = np.zeros((size + 1, values.shape[1]))
        total[-1] = values.sum(axis=0)
        order = np.argsort(self.places, kind="stable")
        if len(order):
            rows = np.repeat(np.arange(len(self.folds)), np.diff(self.starts))[order]
            products = values[rows] * (self.shares[order] ** power)[:, None]
            places, first = np.unique(self.places[order], return_index=True)
            total[places] = np.add.reduceat(products, first)
        return total


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[_Rows]:
    for batch in batches:
        fold, targets, places, shares = batch.columns
        ends = np.append(0, np.cumsum(places.value_lengths().to_numpy()))
        folds = fold.to_numpy(zero_copy_only=False)
        targets = targets.flatten().to_numpy(zero_copy_only=False).reshape(len(folds), -1)
        places = places.flatten().to_numpy()
        shares = shares.flatten().to_numpy()
        first = 0
        while first < len(folds):
            last = np.searchsorted(ends, ends[first] + SLICE_ENTRIES, side="right") - 1
            last = min(max(int(last), first + 1), first + SLICE_ENTRIES, len(folds))
            entries = slice(ends[first], ends[last])
            yield _Rows(
                folds[first:last],
                targets[first:last].astype(float),
                ends[first : last + 1] - ends[first],
                places[entries],
                shares[entries],
            )
            first = last


def _total(table: DataFrame, compute: Callable[[_Rows], np.ndarray], width: int) -> np.ndarray:
    """The sum of what ``compute`` gives for all rows, a matrix with ``width`` columns."""

    def part_rows(matrix: np.ndarray) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(matrix), BLOCK):
            numbers = pa.array([matrix[at : at + BLOCK].ravel()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([pa.array([at]), numbers], names=["at", "numbers"])

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for rows in _rows(batches):
            total = compute(rows) if total is None else total + compute(rows)
        if total is not None:
            yield from part_rows(total)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, numbers in zip(batch.column(0).to_pylist(), batch.column(1)):
                blocks[at] = blocks.get(at, 0) + numbers.values.to_numpy()
        for at, numbers in blocks.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([at]), pa.array([numbers], pa.list_(pa.float64()))], names=["at", "numbers"]
            )

    types = "at long, numbers array<double>"
    # One partial sum for each core, however many parts the table has.
    cores = table.sparkSession.sparkContext.defaultParallelism
    parts = table.coalesce(cores).mapInArrow(partial, types).repartition("at")
    found = sorted(parts.mapInArrow(add_up, types).collect())
    if not found:
        return np.zeros((0, width))
    return np.concatenate([np.reshape(part.numbers, (-1, width)) for part in found])


@dataclass
class _Scales:
    """Number of rows, means and spreads over each sample; spread 0 marks constant predictors."""

    n: np.ndarray
    means: np.ndarray
    inverse: np.ndarray
    target_means: np.ndarray
    right_side: np.ndarray


def _scales(table: DataFrame, size: int, samples: list[Sample]) -> _Scales:
    """Statistics of each sample's predictors, and their products with its target."""
    targets, count = [s.target for s in samples], len(samples)

    def sums(rows: _Rows) -> np.ndarray:
        used = rows.used(samples)
        values = np.nan_to_num(rows.targets[:, targets]) * used
        squares = rows.spread(used, size, power=2)
        return np.hstack([rows.spread(used, size), squares, rows.spread(values, size)])

    found = _total(table, sums, 3 * count)
    if not len(found):
        found = np.zeros((size + 1, 3 * count))
    plain, squares, products = np.split(found, 3, axis=1)
    n, target_sums = plain[-1], products[-1]
    rows = np.maximum(n, 1)
    means, mean_squares = plain[:-1] / rows, squares[:-1] / rows
    variances = mean_squares - means**2
    varying = variances > CONSTANT * mean_squares
    inverse = np.where(varying, 1 / np.sqrt(np.where(varying, variances, 1)), 0)
    target_means = target_sums / rows
    right_side = (products[:-1] / rows - means * target_means) * inverse
    return _Scales(n, means, inverse, target_means, right_side)


def _solve(
    table: DataFrame, size: int, models: list[tuple[Sample, float]]
) -> Iterator[RidgeFit]:
    """Fit the models of one group together by conjugate gradients.

    Models of one sample that differ only in their penalty share all products: the steps of
    the least penalty also give those of the others (shifted conjugate gradients).
    """
    samples = list(dict.fromkeys(sample for sample, _ in models))
    own = np.array([samples.index(sample) for sample, _ in models])
    penalties = np.array([penalty for _, penalty in models])
    least = np.array([penalties[own == at].min() for at in range(len(samples))])
    extra = penalties - least[own]
    scales = _scales(table, size, samples)
    rows = np.maximum(scales.n, 1)

    def multiplied(directions: np.ndarray) -> np.ndarray:
        weights = directions * scales.inverse
        shift = (scales.means * weights).sum(axis=0)

        def products(some: _Rows) -> np.ndarray:
            return some.spread((some.times(weights) - shift) * some.used(samples), size)

        found = _total(table, products, len(samples)) / rows
        return (found[:-1] - scales.means * found[-1]) * scales.inverse + least * directions

    residual = scales.right_side.copy()
    direction = residual.copy()
    squares = (residual**2).sum(axis=0)
    enough = squares * PRECISION**2
    last_step, last_turn = np.ones(len(samples)), np.zeros(len(samples))
    # A model's residual is that of its sample's least penalty times a factor.
    solution, directions = np.zeros((size, len(models))), residual[:, own]
    factor, last_factor = np.ones(len(models)), np.ones(len(models))
    for _ in range(2 * size + 10):
        unsolved = squares > enough
        if not unsolved.any():
            break
        product = multiplied(direction)
        step = np.where(unsolved, squares / np.maximum((direction * product).sum(axis=0), 1e-300), 0)
        residual -= step * product
        following = np.where(unsolved, (residual**2).sum(axis=0), squares)
        turn = np.where(unsolved, following / np.maximum(squares, 1e-300), 0)

        live = unsolved[own] & (factor > SOLVED_FACTOR)
        before = last_factor * last_step[own]
        bend = step[own] * last_turn[own] * (last_factor - factor)
        shrink = np.where(live, before / np.where(live, bend + before * (1 + extra * step[own]), 1), 0)
        solution += step[own] * shrink * directions
        last_factor, factor = np.where(live, factor, last_factor), np.where(live, factor * shrink, factor)
        directions = factor * residual[:, own] + turn[own] * shrink**2 * directions

        direction = residual + turn * direction
        last_step, last_turn = np.where(unsolved, step, last_step), turn
        squares = following
    coefficients = solution * scales.inverse[:, own]
    intercepts = scales.target_means[own] - (scales.means[:, own] * coefficients).sum(axis=0)
    for at, (sample, penalty) in enumerate(models):
        yield RidgeFit(
            sample, penalty, int(scales.n[own[at]]), float(intercepts[at]), coefficients[:, at].copy()
        )


def _groups(models: list, size: int) -> Iterator[list]:
    together = max(1, GROUP_NUMBERS // max(size, 1))
    for at in range(0, len(models), together):
        yield models[at : at + together]


def fit_ridge(table: DataFrame, size: int, models: list[tuple[Sample, float]]) -> Iterator[RidgeFit]:
    """Fit a model for each (sample, penalty), group by group.

    ``table`` has the columns of ``ROW_SCHEMA``: the numbers (``places``, from 0 to below
    ``size``) and ``shares`` of the predictors that a row uses, and its targets, null
    where unknown. It is scanned in every step, so pass a stored table.

    Predictors are scaled to mean 0 and standard deviation 1 over the model's rows;
    those without variation get no coefficient. A model minimises the sum of squared
    errors plus penalty * rows * (sum of squared scaled coefficients), and its
    intercept is free. A model without rows has ``n`` 0 and predicts 0.
    """
    for group in _groups(models, size):
        yield from _solve(table, size, group)


def held_out_errors(table: DataFrame, fits: list[RidgeFit]) -> list[tuple[int, float]]:
    """Rows and sum of squared errors of each fit in the fold that it was fitted without."""
    targets = [fit.sample.target for fit in fits]
    folds = np.array([fit.sample.without for fit in fits])
    weights = np.column_stack([fit.coefficients for fit in fits])
    intercepts = np.array([fit.intercept for fit in fits])

    def errors(rows: _Rows) -> np.ndarray:
        off = rows.targets[:, targets] - rows.times(weights) - intercepts
        off[rows.folds[:, None] != folds] = np.nan
        return np.array([(~np.isnan(off)).sum(axis=0), np.nansum(off**2, axis=0)])

    found = _total(table, errors, len(fits))
    return [(int(n), float(squares)) for n, squares in found.T] if len(found) else [(0, 0.0)] * len(fits)


def choose_penalties(
    table: DataFrame, size: int, targets: int, folds: int, penalties: list[float]
) -> list[tuple[float, float | None]]:
    """For each target, the penalty whose models predict the folds best, and its mean squared error.

    Every fold is predicted by a model over the others. Errors that agree in nine
    digits are ties, which the larger penalty wins. The error is null, and the
    penalty the largest one, if no row can be predicted.
    """
    models = [
        (Sample(target, fold), penalty)
        for target in range(targets)
        for fold in range(folds)
        for penalty in penalties
    ]
    totals = {(t, penalty): np.zeros(2) for t in range(targets) for penalty in penalties}
    for group in _groups(models, size):
        fits = [fit for fit in _solve(table, size, group) if fit.n]
        if fits:
            for fit, found in zip(fits, held_out_errors(table, fits)):
                totals[fit.sample.target, fit.penalty] += found
    chosen = []
    for target in range(targets):
        best = min(penalties, key=lambda x: (float(f"{totals[target, x][1]:.8e}"), -x))
        n, squares = totals[target, best]
        chosen.append((best, squares / n if n else None))
    return chosen
