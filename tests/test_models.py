"""Moments, pruning, OLS and quantiles compared with brute-force numpy on small built tables."""

from __future__ import annotations

import math

import numpy as np
import pytest

from traitlens.functions.distributions import f_upper_tail, t_quantile, t_two_sided_p
from traitlens.operators import models
from traitlens.operators.moments import Moments, masked_moments
from traitlens.operators.quantiles import exact_quantiles


def _table(spark, seed=7, n=60):
    rng = np.random.default_rng(seed)
    a = rng.normal(10, 2, n)
    b = 0.9 * a + rng.normal(0, 0.5, n)  # strongly correlated with a
    c = rng.normal(-3, 1, n)
    const = np.full(n, 4.0)  # constant column
    dup = 2.0 * c + 1.0  # exact linear copy of c
    y = 1.5 + 0.4 * a - 0.7 * c + rng.normal(0, 0.3, n)
    label = [None if i % 7 == 0 else float(v) for i, v in enumerate(y)]  # some rows unlabelled
    rows = [
        (f"v{i}", float(a[i]), float(b[i]), float(c[i]), float(const[i]), float(dup[i]), label[i])
        for i in range(n)
    ]
    df = spark.createDataFrame(rows, "vlog_id string, a double, b double, c double, k double, d double, y double")
    return df, np.column_stack([a, b, c, const, dup]), np.array([np.nan if v is None else v for v in label])


def test_moments_match_numpy(spark):
    df, x, y = _table(spark)
    cols = ["a", "b", "c", "k", "d", "y"]
    mom = masked_moments(df, cols, {"all": "true", "labelled": "y IS NOT NULL"})
    lab = ~np.isnan(y)
    full = np.column_stack([x, y])[lab]
    m = mom["labelled"]
    assert m.n == lab.sum()
    centered = full - full.mean(axis=0)
    assert np.allclose(m.comoment, centered.T @ centered, rtol=1e-10, atol=1e-9)
    assert mom["all"].n == len(y)
    assert m.is_constant("k") and m.correlation("a", "k") is None
    r = np.corrcoef(full[:, 0], full[:, 2])[0, 1]
    assert math.isclose(m.correlation("a", "c"), r, rel_tol=1e-12)


def test_fit_drops_constant_and_dependent_and_matches_lstsq(spark):
    df, x, y = _table(spark)
    mom = masked_moments(df, ["a", "b", "c", "k", "d", "y"], {"lab": "y IS NOT NULL"})["lab"]
    fit = models.fit_ols(mom, "y", ["a", "k", "c", "d"])
    assert fit.retained == ["a", "c"]
    lab = ~np.isnan(y)
    design = np.column_stack([np.ones(lab.sum()), x[lab][:, 0], x[lab][:, 2]])
    beta, *_ = np.linalg.lstsq(design, y[lab], rcond=None)
    assert np.allclose([fit.intercept, fit.coefficients["a"], fit.coefficients["c"]], beta, atol=1e-10)
    resid = y[lab] - design @ beta
    dfr = lab.sum() - 3
    sigma2 = resid @ resid / dfr
    se = np.sqrt(np.diag(sigma2 * np.linalg.inv(design.T @ design)))
    rows = {r[1]: r for r in fit.coefficient_rows()}
    assert math.isclose(rows["(Intercept)"][3], se[0], rel_tol=1e-8)
    assert math.isclose(rows["a"][3], se[1], rel_tol=1e-8)
    assert rows["k"][6] and rows["d"][6] and rows["k"][2] is None
    s = fit.summary()
    sst = ((y[lab] - y[lab].mean()) ** 2).sum()
    assert math.isclose(s["r2"], 1 - (resid @ resid) / sst, rel_tol=1e-10)


def test_intercept_only_model(spark):
    df, _, y = _table(spark)
    mom = masked_moments(df, ["a", "y"], {"lab": "y IS NOT NULL"})["lab"]
    fit = models.fit_ols(mom, "y", [])
    assert fit.retained == [] and math.isclose(fit.intercept, np.nanmean(y), rel_tol=1e-12)
    assert fit.summary()["f_stat"] is None


def _brute_prune(r: dict, features: list[str], cutoff: float):
    remaining, out = list(features), []
    while True:
        pairs = [
            (round(abs(r[(a, b)]), 9), a, b)
            for i, a in enumerate(remaining)
            for b in remaining[i + 1 :]
        ]
        pairs = [p for p in pairs if p[0] > cutoff]
        if not pairs:
            return out
        v, a, b = sorted(pairs, key=lambda p: (-p[0], min(p[1], p[2]), max(p[1], p[2])))[0]
        a, b = sorted([a, b])
        mean = {f: round(np.mean([round(abs(r[(f, g)]), 9) for g in remaining if g != f]), 9) for f in (a, b)}
        drop = a if mean[a] > mean[b] else b if mean[b] > mean[a] else b
        out.append(drop)
        remaining.remove(drop)


def test_prune_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    n = 80
    base = rng.normal(size=(n, 3))
    cols = {
        "f1": base[:, 0],
        "f2": base[:, 0] + 0.1 * rng.normal(size=n),
        "f3": base[:, 1],
        "f4": base[:, 1] * 0.8 + 0.3 * rng.normal(size=n),
        "f5": base[:, 2],
        "f6": base[:, 0] + base[:, 1] + 0.2 * rng.normal(size=n),
    }
    names = list(cols)
    rows = [tuple(float(cols[c][i]) for c in names) for i in range(n)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in names))
    mom = masked_moments(df, names, {"all": "true"})["all"]
    r = {(a, b): mom.correlation(a, b) or 0.0 for a in names for b in names if a != b}
    steps = models.prune_correlated(mom, names, 0.75)
    assert [s.feature for s in steps] == _brute_prune(r, names, 0.75)
    assert models.prune_correlated(mom, names, 0.999) == []


def test_distributions_known_values():
    assert math.isclose(t_quantile(0.975, 10), 2.228138851986, rel_tol=1e-9)
    assert math.isclose(t_quantile(0.975, 1), 12.70620473617, rel_tol=1e-8)
    assert math.isclose(t_two_sided_p(2.228138851986, 10), 0.05, rel_tol=1e-8)
    assert math.isclose(f_upper_tail(4.5, 1, 3), 0.12402706, rel_tol=1e-6)


@pytest.mark.parametrize("max_collect", [100_000, 3])
def test_exact_quantiles_match_numpy(spark, max_collect):
    rng = np.random.default_rng(11)
    vals = {"g1": rng.normal(size=101), "g2": np.repeat([1.0, 2.0, 2.0, 5.0], 9)}
    rows = [(g, float(v)) for g, vs in vals.items() for v in vs] + [("g1", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    qs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = exact_quantiles(df, "g", "v", qs, bins=4, max_collect=max_collect)
    for g, vs in vals.items():
        for q in qs:
            assert math.isclose(got[g][q], float(np.quantile(vs, q)), rel_tol=1e-12, abs_tol=1e-12)


def test_average_order_filter_leaves_no_pair_above_cutoff(spark):
    rng = np.random.default_rng(4)
    n = 70
    base = rng.normal(size=(n, 2))
    names = ["g1", "g2", "g3", "g4", "g5"]
    data = np.column_stack(
        [base[:, 0], base[:, 0] + 0.05 * rng.normal(size=n), base[:, 1], base[:, 1] * 0.9 + 0.1 * rng.normal(size=n), rng.normal(size=n)]
    )
    rows = [tuple(float(v) for v in row) for row in data]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in names))
    mom = masked_moments(df, names, {"all": "true"})["all"]
    steps = models.prune_in_average_order(mom, names, 0.75)
    kept = [c for c in names if c not in {s.feature for s in steps}]
    for i, a in enumerate(kept):
        for b in kept[i + 1 :]:
            assert abs(mom.correlation(a, b)) <= 0.75
    assert len(steps) == 2 and "g5" in kept
    assert all(isinstance(s.r, float) and isinstance(s.mean_abs, float) for s in steps)


def test_average_order_filter_compares_a_feature_with_the_whole_matrix():
    r = np.array([[1, 0.5, 0.9, 0.2], [0.5, 1, 0.8, 0.6], [0.9, 0.8, 1, 0], [0.2, 0.6, 0, 1]])
    mom = models.Moments(list("abcd"), 10, np.zeros(4), -np.ones(4), np.ones(4), r)
    steps = models.prune_in_average_order(mom, list("abcd"), 0.75)
    # Order b, c, a, d. First b (mean 0.63) against 0.48 for the matrix without c: b goes.
    # Then c (mean 0.45) against 0.28 for the rest without a: c goes, though a's own mean is 0.55.
    assert [(s.feature, s.partner) for s in steps] == [("b", "c"), ("c", "a")]
    assert np.allclose([s.mean_abs for s in steps], [1.9 / 3, 0.45])


def test_all_correlations_at_once_equal_single_ones():
    random = np.random.default_rng(3)
    x = random.normal(size=(50, 5))
    x[:, 2] = 4.0
    names, away = list("abcde"), x - x.mean(axis=0)
    mom = Moments(names, 50, x.mean(axis=0), x.min(axis=0), x.max(axis=0), away.T @ away)
    single = [[mom.correlation(a, b) or 0.0 for b in names] for a in names]
    assert np.array_equal(mom.correlations(names), single)
