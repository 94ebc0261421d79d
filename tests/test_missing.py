"""Estimated measurements against a plain row-by-row fit."""

from __future__ import annotations

import numpy as np
import pytest

from traitlens.operators.missing import estimate_missing
from traitlens.plans import missing_jobs
from traitlens.plans.corpus import entities
from traitlens.sources.tables import MEASUREMENTS, Tables


def likeliest_values(rows: np.ndarray, steps: int = 3000) -> np.ndarray:
    """Expectation-maximisation on single rows: each unknown number becomes its expected value."""
    center, spread = np.nanmean(rows, axis=0), np.nanstd(rows, axis=0)
    z = (rows - center) / spread
    n, p = z.shape
    mean, cov = np.zeros(p), np.eye(p)
    for _ in range(steps):
        filled, rest = z.copy(), np.zeros((p, p))
        for row in filled:
            gone = np.isnan(row)
            here = ~gone
            slope = np.linalg.solve(cov[np.ix_(here, here)], cov[np.ix_(here, gone)]).T
            row[gone] = mean[gone] + slope @ (row[here] - mean[here])
            rest[np.ix_(gone, gone)] += cov[np.ix_(gone, gone)] - slope @ cov[np.ix_(here, gone)]
        before = mean, cov
        mean = filled.mean(axis=0)
        cov = (filled - mean).T @ (filled - mean) / n + rest / n
        if max(np.abs(mean - before[0]).max(), np.abs(cov - before[1]).max()) < 1e-12:
            break
    return filled * spread + center


def by_column(found, columns):
    values = {(r.vlog_id, r.measurement): (r.value, r.estimated) for r in found.collect()}
    return values


def test_estimates_equal_a_fit_on_single_rows(spark):
    random = np.random.default_rng(5)
    full = random.normal(size=(120, 4)) @ random.normal(size=(4, 4)) * [1, 50, 0.01, 3] + [0, 900, 5, -2]
    rows = np.where(random.random(full.shape) < 0.3, np.nan, full)
    rows[0] = np.nan  # nothing known: the means
    data = [(str(i), *[None if np.isnan(x) else float(x) for x in row]) for i, row in enumerate(rows)]
    table = spark.createDataFrame(data, "vlog_id string, a double, b double, c double, g double")
    found = by_column(estimate_missing(table, "vlog_id", ["a", "b", "c"], ["g"]), "abc")
    expected = likeliest_values(rows)
    assert len(found) == 360
    for i, row in enumerate(rows):
        for j, name in enumerate("abc"):
            value, estimated = found[str(i), name]
            assert estimated == np.isnan(row[j])
            if estimated:
                assert abs(value - expected[i, j]) < 1e-6 * np.nanstd(rows[:, j])
            else:
                assert value == row[j]


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [("x", None, None, None)],
        [("x", 1.0, None, None), ("y", None, 2.0, None)],
        [("x", 1.0, 2.0, None), ("y", 2.0, 4.0, None), ("z", 3.0, None, None), ("w", None, 7.0, None)],
        [("x", 5.0, 1.0, None), ("y", 5.0, 2.0, None), ("z", None, 3.0, None), ("w", 5.0, None, None)],
    ],
    ids=["empty", "nothing known", "never together", "dependent", "constant"],
)
def test_estimates_are_finite_where_the_fit_is_open(spark, rows):
    table = spark.createDataFrame(rows, "vlog_id string, a double, b double, c double")
    found = by_column(estimate_missing(table, "vlog_id", ["a", "b", "c"], []), "abc")
    assert len(found) == 3 * len(rows)
    for j, name in enumerate("abc", start=1):
        seen = any(r[j] is not None for r in rows)
        for row in rows:
            value, estimated = found[row[0], name]
            assert estimated == (row[j] is None)
            assert np.isfinite(value) if seen else value is None


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_every_listed_vlog_gets_all_measurements(spark, folder, request):
    tables = Tables(spark, request.getfixturevalue(folder))
    estimates, errors = missing_jobs.write_measurement_estimates(
        tables, missing_jobs.work_dir(spark, "test-estimates")
    )
    listed = entities(tables).toPandas()
    rows = listed[["gender", *MEASUREMENTS]].to_numpy(dtype=float)
    # Rows without any known number take the means, which the plain fit gives as well.
    expected = likeliest_values(rows)
    found = by_column(estimates, MEASUREMENTS)
    assert len(found) == len(listed) * len(MEASUREMENTS)
    for i, vlog in enumerate(listed.vlog_id):
        for j, name in enumerate(MEASUREMENTS, start=1):
            assert abs(found[vlog, name][0] - expected[i, j]) <= 1e-6 * np.nanstd(rows[:, j])
    measured = {r.measurement: r for r in errors.collect()}
    assert set(measured) == set(MEASUREMENTS)
    # One live stream of many hours outweighs all other speaking times.
    del measured["time_speaking"]
    assert all(0 < r.rmse_estimated < r.rmse_zero for r in measured.values())
