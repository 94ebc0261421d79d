"""Held-out accuracy and drift against plain numpy and pandas versions."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pytest
from conftest import to_pandas

from traitlens.operators import features as feat
from traitlens.operators.models import fit_ols, kept_features, screen_features, screened_fit
from traitlens.operators.moments import Moments
from traitlens.operators.resampling import ALL_ROWS, resampled_moments
from traitlens.plans import holdout_jobs
from traitlens.plans.influence_jobs import influence
from traitlens.plans.model_jobs import TraitModelling
from traitlens.plans.stability_jobs import selection_stability
from traitlens.sources.tables import TRAITS


def _moments(columns: dict[str, np.ndarray]) -> Moments:
    x = np.stack(list(columns.values()), axis=1).astype(float)
    mean = x.mean(axis=0)
    return Moments(list(columns), len(x), mean, x.min(0), x.max(0), (x - mean).T @ (x - mean))


def _table(spark, n: int = 200):
    """Made-up feature rows: Extr follows prop_i, all other features are noise or constant."""
    random = np.random.default_rng(5)
    rows = []
    for k in range(n):
        row = {name: float(random.normal()) for name in feat.FEATURES}
        row |= {"vlog_id": f"VLOG{k}", "anger": 0.1}
        row |= {t: float(random.normal()) for t in TRAITS}
        row["Extr"] = 3 * row["prop_i"] + float(random.normal()) if k % 10 else None
        rows.append(row)
    schema = "vlog_id string, " + ", ".join(f"`{c}` double" for c in [*TRAITS, *feat.FEATURES])
    names = [part.split()[0].strip("`") for part in schema.split(", ")]
    return spark.createDataFrame([[row[c] for c in names] for row in rows], schema), rows


def test_holdout_errors_match_numpy(spark):
    table, rows = _table(spark)
    got = to_pandas(holdout_jobs.holdout_errors(table, {"one": ["prop_i"], "none": ["anger"]}))
    rows = [r for r in rows if r["Extr"] is not None]
    fold = np.array([zlib.crc32(r["vlog_id"].encode()) % 5 for r in rows])
    x = np.array([r["prop_i"] for r in rows])
    y = np.array([r["Extr"] for r in rows])
    fitted, mean_only = np.zeros(len(y)), np.zeros(len(y))
    for k in range(5):
        slope, intercept = np.polyfit(x[fold != k], y[fold != k], 1)
        fitted[fold == k] = intercept + slope * x[fold == k]
        mean_only[fold == k] = y[fold != k].mean()
    for name, guess in (("one", fitted), ("none", mean_only)):
        for k in [None, *range(5)]:
            own = fold == k if k is not None else np.full(len(y), True)
            line = got[(got.name == name) & (got.target == "Extr")]
            line = line[line.fold.isna() if k is None else line.fold == k].iloc[0]
            error = (y - guess)[own]
            assert line.n == own.sum()
            assert line.rmse == pytest.approx(np.sqrt((error**2).mean()))
            spread = ((y[own] - y[own].mean()) ** 2).sum()
            assert line.r2 == pytest.approx(1 - (error**2).sum() / spread)


def test_tuning_errors_match_row_by_row_errors(spark):
    table, _ = _table(spark)
    tuned = {row[:3]: row[3:] for row in holdout_jobs.tuning_errors(table)}
    assert len(tuned) == 80
    plain = to_pandas(holdout_jobs.holdout_errors(table, {"all": feat.FEATURES}))
    for line in plain[plain.fold.isna()].itertuples():
        assert tuned[line.target, 0.75, 0.1] == (line.n, pytest.approx(line.rmse))


def test_influence_matches_models_fitted_anew(spark):
    """Each vlog is left out by hand; one has a giant value and one feature varies in one row."""
    _, rows = _table(spark, 40)
    rows[7]["sum_i"] = 1e9
    rows[9]["anger"] = 5.0
    rows[11]["Agr"] = None
    names = ["vlog_id", *TRAITS, *feat.FEATURES]
    schema = ", ".join(f"`{c}` {'string' if c == 'vlog_id' else 'double'}" for c in names)
    table = spark.createDataFrame([[row[c] for c in names] for row in rows], schema)
    found = influence(TraitModelling(table)).collect()
    got = {(r.vlog_id, r.target): r for r in found}
    rows = [r for r in rows if r["Extr"] is not None]

    def fitted(rows, target):
        seen = [r for r in rows if r[target] is not None]
        every = _moments({c: np.array([r[c] for r in rows]) for c in feat.FEATURES})
        own = _moments({c: np.array([r[c] for r in seen]) for c in [*feat.FEATURES, target]})
        return screened_fit(own, target, kept_features(every, feat.FEATURES, 0.75), 0.1)

    def predict(fit, row):
        return fit.intercept + sum(b * row[f] for f, b in fit.coefficients.items())

    assert len(got) == len(found) == len(rows) * len(TRAITS) - 1
    for t in TRAITS:
        full = fitted(rows, t)
        for row in rows:
            if row[t] is None:
                continue
            others = [r for r in rows if r is not row]
            new, line = fitted(others, t), got[row["vlog_id"], t]
            moved = [predict(new, r) - predict(full, r) for r in others if r[t] is not None]
            assert line["shift"] == pytest.approx(np.sqrt(np.mean(np.square(moved))), rel=1e-5, abs=1e-6)
            assert line.error == pytest.approx(row[t] - predict(new, row), rel=1e-5, abs=1e-6)
            assert line.gained == len(set(new.retained) - set(full.retained))
            assert line.lost == len(set(full.retained) - set(new.retained))


def test_constant_and_dependent_features_are_dropped():
    random = np.random.default_rng(1)
    a, b = random.normal(size=60), random.normal(size=60)
    huge = np.where(np.arange(60) == 7, 1e10, a)
    columns = {"c": np.full(60, 0.1), "huge": huge, "a": a, "b": b, "ab": a + b, "y": a - b}
    fit = fit_ols(_moments(columns), "y", ["c", "huge", "a", "b", "ab"])
    assert fit.retained == ["huge", "a", "b"]
    design = np.stack([np.ones(60), huge / 1e10, a, b], axis=1)
    expected = np.linalg.lstsq(design, columns["y"], rcond=None)[0]
    assert fit.coefficients["a"] == pytest.approx(expected[2], abs=1e-6)
    assert fit.coefficients["b"] == pytest.approx(expected[3], abs=1e-6)


def test_screening_does_not_round():
    moments = Moments(["x", "y"], 9, np.zeros(2), -np.ones(2), np.ones(2), np.array([[1, 0.1 - 1e-10], [0.1 - 1e-10, 1]]))
    assert screen_features(moments, "y", ["x"]) == []


def test_scoring_drift_matches_pandas(spark, sf001):
    got = to_pandas(holdout_jobs.scoring_drift(spark, sf001)).set_index("feature")
    table = to_pandas(holdout_jobs._features(spark, sf001))
    train = table.Extr.notna()
    assert set(got.index) == set(feat.FEATURES)
    for name in feat.FEATURES:
        values = table[name].astype(float).round(9)
        a, b = np.sort(values[train].dropna()), np.sort(values[~train].dropna())
        every = np.concatenate((a, b))
        ks = np.abs(
            np.searchsorted(a, every, "right") / len(a) - np.searchsorted(b, every, "right") / len(b)
        ).max()
        line = got.loc[name]
        assert (line.n_train, line.n_score) == (len(a), len(b))
        assert (line.null_train, line.null_score) == (values[train].isna().sum(), values[~train].isna().sum())
        assert line.ks == pytest.approx(ks)
        assert line.outside_share == pytest.approx(((b < a[0]) | (b > a[-1])).mean())


def test_selection_stability_matches_single_resamples(spark):
    table, rows = _table(spark)
    rows = [r for r in rows if r["Extr"] is not None]
    found = {(r[0], r[1]): r[2:] for r in selection_stability(table, 12)}
    estimates = {t: [] for t in TRAITS}
    for b in range(12):
        half = [r for r in rows if hashlib.md5(f"{b}:{r['vlog_id']}".encode()).hexdigest()[0] < "8"]
        mom = _moments({c: np.array([r[c] for r in half]) for c in [*feat.FEATURES, *TRAITS]})
        kept = kept_features(mom, feat.FEATURES, 0.75)
        for t in TRAITS:
            estimates[t].append(screened_fit(mom, t, kept, 0.1).coefficients)
    for t in TRAITS:
        for f in feat.FEATURES:
            values = [e[f] for e in estimates[t] if f in e]
            n_models, share, positive, *spread = found[t, f]
            assert (n_models, share) == (12, pytest.approx(len(values) / 12))
            if values:
                assert positive == pytest.approx(np.mean(np.array(values) > 0))
                assert spread == pytest.approx(np.percentile(values, [5, 50, 95]).tolist())
            else:
                assert [positive, *spread] == [None] * 4


def test_resampled_moments_with_null_targets(spark):
    # Made-up rows: a target that is often null, a constant column, and a resample without rows.
    random = np.random.default_rng(11)
    x = random.normal(size=(300, 3)) * [1, 1e-3, 1] + [0, 5e3, 0]
    rows = [(k, *map(float, row[:2]), 1.5, float(row[2]) if k % 3 else None) for k, row in enumerate(x)]
    table = spark.createDataFrame(rows, "k int, a double, b double, c double, t double").repartition(6)
    found = resampled_moments(table, ["a", "b", "c", "t"], ["t"], "array(k % 2 = 0, k < 0, true)", 3)
    assert found[1][ALL_ROWS].n == 0 and found[1]["t"].n == 0
    for resample, chosen in ((0, lambda k: k % 2 == 0), (2, lambda k: True)):
        for name, used in ((ALL_ROWS, chosen), ("t", lambda k: chosen(k) and k % 3)):
            own = np.array([r[1:4] for r in rows if used(r[0])])
            mom = found[resample][name]
            assert mom.n == len(own) and mom.is_constant("c") and not mom.is_constant("b")
            np.testing.assert_allclose(mom.comoment[:3, :3], np.cov(own.T, bias=True) * len(own), atol=1e-9)
            np.testing.assert_allclose(mom.maximum[:3], own.max(axis=0))
