"""Predictions of unlabelled vlogs against a brute-force numpy version of the whole model chain."""

from __future__ import annotations

import numpy as np
import pytest

from conftest import duck, to_pandas
from test_models import _brute_prune
from traitlens.operators.features import FEATURES
from traitlens.plans import model_jobs
from traitlens.plans import reference_sql as sql
from traitlens.sources.tables import TRAITS


def _corr(a: np.ndarray, b: np.ndarray):
    if a.std() == 0 or b.std() == 0:
        return None
    return float(np.corrcoef(a, b)[0, 1])


def _numpy_fits(ft):
    """Per trait: (vlog ids, design matrix, target values, coefficients) of the brute-force chain."""
    filled = ft[FEATURES].astype(float).fillna(0.0)
    train = ft["Extr"].notna().to_numpy()
    x_train = filled[train]
    r = {(a, b): (_corr(x_train[a].to_numpy(), x_train[b].to_numpy()) or 0.0)
         for a in FEATURES for b in FEATURES if a != b}
    pruned = set(_brute_prune(r, FEATURES, 0.75))
    kept = [f for f in FEATURES if f not in pruned]
    fits = {}
    for t in TRAITS:
        rows = train & ft[t].notna().to_numpy()
        x, y = filled[rows], ft[t][rows].to_numpy(dtype=float)
        cands = [f for f in kept if (c := _corr(x[f].to_numpy(), y)) is not None and round(abs(c), 9) >= 0.1]
        retained = []
        for f in cands:
            v = x[f].to_numpy()
            tss = ((v - v.mean()) ** 2).sum()
            design = np.column_stack([np.ones(len(v))] + [x[k].to_numpy() for k in retained])
            resid = v - design @ np.linalg.lstsq(design, v, rcond=None)[0]
            if tss > 0 and (resid @ resid) > 1e-10 * tss:
                retained.append(f)
        design = np.column_stack([np.ones(len(y))] + [x[k].to_numpy() for k in retained])
        beta = np.linalg.lstsq(design, y, rcond=None)[0]
        fits[t] = (ft["vlog_id"][rows].tolist(), design, y, beta)
    return fits


def test_model_summary_and_residuals_match_numpy(spark, sf001):
    ft = duck(sf001).sql(sql.FEATURE_TABLE_SQL).df()
    fits = _numpy_fits(ft)
    summary = to_pandas(model_jobs.trait_model_summary(spark, sf001)).set_index("target")
    resid = to_pandas(model_jobs.model_residuals(spark, sf001)).set_index(["vlog_id", "target"])
    for t, (ids, design, y, beta) in fits.items():
        e = y - design @ beta
        n, p = design.shape[0], design.shape[1] - 1
        sse, sst = e @ e, ((y - y.mean()) ** 2).sum()
        r2 = 1 - sse / sst
        row = summary.loc[t]
        assert (row["n"], row["p"]) == (n, p)
        assert np.isclose(row["r2"], r2, rtol=1e-9)
        assert np.isclose(row["adj_r2"], 1 - (1 - r2) * (n - 1) / (n - p - 1), rtol=1e-9)
        assert np.isclose(row["sigma"], np.sqrt(sse / (n - p - 1)), rtol=1e-9)
        if p > 0:
            assert np.isclose(row["f_stat"], (r2 / p) / ((1 - r2) / (n - p - 1)), rtol=1e-8)
        qs = np.quantile(e, [0, 0.25, 0.5, 0.75, 1])
        got_q = [row[c] for c in ["resid_min", "resid_q1", "resid_median", "resid_q3", "resid_max"]]
        assert np.allclose(got_q, qs, rtol=1e-8, atol=1e-10)
        for vlog, value in zip(ids, e):
            assert abs(resid.loc[(vlog, t), "residual"] - value) <= 1e-8


def _numpy_predictions(ft):
    filled = ft[FEATURES].astype(float).fillna(0.0)
    train = ft["Extr"].notna().to_numpy()
    x_train = filled[train]
    r = {(a, b): (_corr(x_train[a].to_numpy(), x_train[b].to_numpy()) or 0.0)
         for a in FEATURES for b in FEATURES if a != b}
    pruned = set(_brute_prune(r, FEATURES, 0.75))
    kept = [f for f in FEATURES if f not in pruned]
    preds = {}
    score_rows = filled[~train]
    for t in TRAITS:
        rows = train & ft[t].notna().to_numpy()
        x, y = filled[rows], ft[t][rows].to_numpy(dtype=float)
        cands = [f for f in kept if (c := _corr(x[f].to_numpy(), y)) is not None and round(abs(c), 9) >= 0.1]
        retained = []
        for f in cands:
            v = x[f].to_numpy()
            tss = ((v - v.mean()) ** 2).sum()
            design = np.column_stack([np.ones(len(v))] + [x[k].to_numpy() for k in retained])
            resid = v - design @ np.linalg.lstsq(design, v, rcond=None)[0]
            if tss > 0 and (resid @ resid) > 1e-10 * tss:
                retained.append(f)
        design = np.column_stack([np.ones(len(y))] + [x[k].to_numpy() for k in retained])
        beta = np.linalg.lstsq(design, y, rcond=None)[0]
        sd = np.column_stack([np.ones(len(score_rows))] + [score_rows[k].to_numpy() for k in retained])
        preds[t] = dict(zip(ft["vlog_id"][~train], sd @ beta))
    return preds


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_scores_match_numpy_pipeline(spark, request, folder):
    source = request.getfixturevalue(folder)
    ft = duck(source).sql(sql.FEATURE_TABLE_SQL).df()
    expected = _numpy_predictions(ft)
    got = to_pandas(model_jobs.score_unlabelled_vlogs(spark, source)).set_index("vlog_id")
    assert set(got.index) == set(ft["vlog_id"][ft["Extr"].isna()])
    for t in TRAITS:
        for vlog, value in expected[t].items():
            assert abs(got.loc[vlog, t] - value) <= 1e-8 * max(1.0, abs(value)), (t, vlog)


def test_trend_band_matches_numpy(spark, odd):
    from traitlens.functions.distributions import t_quantile

    ft = duck(odd).sql(sql.FEATURE_TABLE_SQL).df()
    got = to_pandas(model_jobs.grouped_trend_band(spark, odd))
    checked = 0
    for (x, y, g), part in got.groupby(["x", "y", "gender"], dropna=False):
        rows = ft[ft["Extr"].notna() & ft[x].notna() & ft[y].notna()]
        rows = rows[rows["gender"].isna()] if g is None or g != g else rows[rows["gender"] == g]
        xv, yv = rows[x].to_numpy(float), rows[y].to_numpy(float)
        n = len(xv)
        slope, intercept = np.polyfit(xv, yv, 1)
        s = np.sqrt(((yv - (intercept + slope * xv)) ** 2).sum() / (n - 2))
        sxx = ((xv - xv.mean()) ** 2).sum()
        tq = t_quantile(0.975, n - 2)
        part = part.sort_values("k")
        assert list(part["k"]) == list(range(1, 81))
        grid = xv.min() + (np.arange(80)) * (xv.max() - xv.min()) / 79
        fit = intercept + slope * grid
        half = tq * s * np.sqrt(1 / n + (grid - xv.mean()) ** 2 / sxx)
        assert np.allclose(part["xv"], grid, rtol=1e-9, atol=1e-12)
        assert np.allclose(part["fit"], fit, rtol=1e-8, atol=1e-10)
        assert np.allclose(part["upper"] - part["fit"], half, rtol=1e-7, atol=1e-10)
        assert np.allclose(part["fit"] - part["lower"], half, rtol=1e-7, atol=1e-10)
        checked += 1
    assert checked > 0


def test_shared_feature_set_matches_numpy(spark, sf001):
    ft = duck(sf001).sql(sql.FEATURE_TABLE_SQL).df()
    filled = ft[FEATURES].astype(float).fillna(0.0)
    train = ft["Extr"].notna().to_numpy()
    x_train = filled[train]
    r = {(a, b): (_corr(x_train[a].to_numpy(), x_train[b].to_numpy()) or 0.0)
         for a in FEATURES for b in FEATURES if a != b}
    pruned = set(_brute_prune(r, FEATURES, 0.75))
    kept = [f for f in FEATURES if f not in pruned]
    rows = train & ft[TRAITS].notna().all(axis=1).to_numpy()
    x = filled[rows]
    retained = []
    for f in kept:
        v = x[f].to_numpy()
        tss = ((v - v.mean()) ** 2).sum()
        design = np.column_stack([np.ones(len(v))] + [x[k].to_numpy() for k in retained])
        res = v - design @ np.linalg.lstsq(design, v, rcond=None)[0]
        if tss > 0 and (res @ res) > 1e-10 * tss:
            retained.append(f)
    design = np.column_stack([np.ones(rows.sum())] + [x[k].to_numpy() for k in retained])
    inv = np.linalg.inv(design.T @ design)
    got = to_pandas(model_jobs.fit_shared_feature_set(spark, sf001)).set_index(["target", "term"])
    for t in TRAITS:
        y = ft[t][rows].to_numpy(float)
        beta = np.linalg.lstsq(design, y, rcond=None)[0]
        e = y - design @ beta
        se = np.sqrt(np.diag(inv) * (e @ e) / (len(y) - design.shape[1]))
        for name, b, s in zip(["(Intercept)", *retained], beta, se):
            assert np.isclose(got.loc[(t, name), "estimate"], b, rtol=1e-7, atol=1e-9)
            assert np.isclose(got.loc[(t, name), "std_error"], s, rtol=1e-7, atol=1e-9)
        for name in kept:
            assert bool(got.loc[(t, name), "dropped"]) == (name not in retained)
