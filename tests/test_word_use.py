"""Predictions from word shares against a closed-form fit in numpy."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from conftest import duck, to_pandas

from traitlens.operators import ridge
from traitlens.plans import reference_sql, word_use_jobs
from traitlens.sources.tables import TRAITS


def closed_form(x: np.ndarray, y: np.ndarray, penalty: float) -> tuple[float, np.ndarray]:
    """Intercept and coefficients of the penalised model with scaled predictors."""
    spread = x.std(axis=0)
    varies = spread > 1e-9 * np.abs(x).max(axis=0, initial=1e-300)
    z = (x[:, varies] - x[:, varies].mean(axis=0)) / spread[varies]
    square = z.T @ z + penalty * len(x) * np.eye(z.shape[1])
    coefficients = np.zeros(x.shape[1])
    coefficients[varies] = np.linalg.solve(square, z.T @ (y - y.mean())) / spread[varies]
    return y.mean() - x.mean(axis=0) @ coefficients, coefficients


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_predictions_equal_the_closed_form(spark, folder, request):
    source = request.getfixturevalue({"sf0.01": "sf001", "odd": "odd"}[folder])
    con = duck(source)
    words = [r[0] for r in con.execute(f"SELECT word FROM ({reference_sql.FREQUENT_WORDS_SQL})").fetchall()]
    shares = con.execute(reference_sql.TERM_PROPORTIONS_SQL).df()
    scores = con.execute(f"SELECT DISTINCT vlog_id, {', '.join(TRAITS)} FROM impression_scores").df()
    listed = con.execute("SELECT DISTINCT vlog_id FROM vlog_gender").df().vlog_id
    x = shares.pivot(index="vlog_id", columns="word", values="prop_word_vlog").fillna(0)
    x = x.reindex(index=[v for v in listed if v in x.index], columns=words, fill_value=0.0).fillna(0)
    y = scores.set_index("vlog_id").reindex(listed)
    expected = {}
    fold = np.array([zlib.crc32(v.encode()) % 5 for v in x.index])
    for trait in TRAITS:
        actual = np.where(y.Extr.reindex(x.index).notna(), y[trait].reindex(x.index), np.nan)
        rows, errors = ~np.isnan(actual), {}
        for penalty in (0.1, 1.0, 10.0):
            errors[penalty] = 0.0
            for k in range(5):
                seen, held = rows & (fold != k), rows & (fold == k)
                intercept, weights = closed_form(x.values[seen], actual[seen], penalty)
                errors[penalty] += ((actual[held] - intercept - x.values[held] @ weights) ** 2).sum()
        best = min(errors, key=lambda p: (errors[p], -p))
        intercept, weights = closed_form(x.values[rows], actual[rows], best)
        expected[trait] = dict(zip(x.index, intercept + x.values @ weights))

    found = to_pandas(word_use_jobs.predict_from_word_use(spark, source)).set_index("vlog_id")
    assert sorted(found.index) == sorted(y.index[y.Extr.isna()])
    for trait in TRAITS:
        for vlog, value in found[trait].items():
            if vlog in expected[trait]:
                assert value == pytest.approx(expected[trait][vlog], abs=1e-8)
            else:
                assert np.isnan(value)


def test_groups_and_odd_rows_change_nothing(spark, monkeypatch):
    random = np.random.default_rng(6)
    rows = []
    for at in range(80):
        places = sorted(random.choice(9, random.integers(0, 6), replace=False).tolist())
        targets = [float(random.normal()), float(random.normal()) if at % 3 else None, None]
        rows.append((at % 4, targets, places, random.random(len(places)).tolist()))
    table = spark.createDataFrame(rows, ridge.ROW_SCHEMA)
    models = [(ridge.Sample(t, f), 0.1) for t in range(3) for f in (None, 2)]
    whole = list(ridge.fit_ridge(table, 10, models))
    monkeypatch.setattr(ridge, "GROUP_NUMBERS", 20)
    monkeypatch.setattr(ridge, "SLICE_ENTRIES", 7)
    monkeypatch.setattr(ridge, "BLOCK", 3)
    for one, other in zip(whole, ridge.fit_ridge(table, 10, models)):
        np.testing.assert_allclose(one.coefficients, other.coefficients, atol=1e-10)
        x = np.zeros((80, 10))
        for at, row in enumerate(rows):
            x[at, row[2]] = row[3]
        y = np.array([row[1][one.sample.target] for row in rows], float)
        used = ~np.isnan(y) & np.array([row[0] != one.sample.without for row in rows])
        assert one.n == used.sum()
        if one.n:
            intercept, weights = closed_form(x[used], y[used], 0.1)
            np.testing.assert_allclose(one.coefficients, weights, atol=1e-9)
            assert one.intercept == pytest.approx(intercept, abs=1e-9)
    assert ridge.choose_penalties(table, 10, 3, 4, [1.0, 10.0])[2] == (10.0, None)


def test_penalties_share_their_products(spark, monkeypatch):
    random = np.random.default_rng(7)
    x, y = random.random((60, 8)), random.normal(size=60)
    rows = [(at % 5, [float(y[at])], list(range(8)), x[at].tolist()) for at in range(60)]
    table = spark.createDataFrame(rows, ridge.ROW_SCHEMA)
    widths, total = [], ridge._total
    monkeypatch.setattr(ridge, "_total", lambda *args: widths.append(args[2]) or total(*args))
    penalties = [10.0, 0.1, 1.0]
    for fit, penalty in zip(ridge.fit_ridge(table, 8, [(ridge.Sample(0), p) for p in penalties]), penalties):
        intercept, weights = closed_form(x, y, penalty)
        np.testing.assert_allclose(fit.coefficients, weights, atol=1e-9)
        assert fit.intercept == pytest.approx(intercept, abs=1e-9)
    assert set(widths[1:]) == {1}
