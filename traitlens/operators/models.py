"""Feature selection and least-squares models from co-moment matrices.

The data-dependent work (scanning rows) happens in
:func:`traitlens.operators.moments.masked_moments`; the functions here work on
the resulting ``p x p`` matrices, the same split Spark MLlib's normal-equation
solver uses: executors aggregate, the driver solves a small system.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np

from traitlens.functions.distributions import f_upper_tail, t_two_sided_p
from traitlens.operators.moments import Moments

INTERCEPT = "(Intercept)"


def correlation_pairs(mom: Moments, features: list[str]) -> list[tuple[str, str, float | None, int]]:
    """``(x, y, r, n)`` for every ordered pair of distinct features."""
    return [
        (x, y, mom.correlation(x, y), mom.n) for x in features for y in features if x != y
    ]


@dataclass
class PruneStep:
    step: int
    feature: str
    partner: str
    r: float
    mean_abs: float


def prune_correlated(
    mom: Moments, features: list[str], cutoff: float = 0.75, digits: int = 9
) -> list[PruneStep]:
    """Drop features one at a time until no remaining pair has ``|r| > cutoff``.

    Each step takes the pair with the largest rounded ``|r|`` (ties by the two
    names), computes each member's mean ``|r|`` over all other remaining
    features and drops the member with the larger mean (the later name when
    equal). A null correlation (constant column) counts as 0.
    """
    signed = mom.correlations(features)
    absr = np.array([[round(r, digits) for r in row] for row in np.abs(signed).tolist()])
    place = {f: i for i, f in enumerate(features)}
    high = np.argwhere(np.triu(absr > cutoff, 1)).tolist()
    pairs = sorted((-absr[i, j], *sorted((features[i], features[j]))) for i, j in high)
    remaining = list(features)
    steps: list[PruneStep] = []

    def mean_abs(f: str) -> float:
        others = absr[place[f], [place[g] for g in remaining if g != f]]
        return round(float(np.mean(others)), digits)

    for _, x, y in pairs:
        if x not in remaining or y not in remaining:
            continue
        mx, my = mean_abs(x), mean_abs(y)
        if mx > my:
            drop, keep, m = x, y, mx
        elif my > mx:
            drop, keep, m = y, x, my
        else:
            drop, keep, m = (y, x, my) if y > x else (x, y, mx)
        steps.append(PruneStep(len(steps) + 1, drop, keep, float(signed[place[x], place[y]]), m))
        remaining.remove(drop)
    return steps


def screen_features(
    mom: Moments, target: str, features: list[str], min_abs: float = 0.1
) -> list[tuple[str, float]]:
    """``(feature, r)`` for features whose ``|r|`` with ``target`` is at least ``min_abs``."""
    kept = []
    for f in features:
        r = mom.correlation(f, target)
        if r is not None and abs(r) >= min_abs:
            kept.append((f, r))
    return kept


def kept_features(mom: Moments, features: list[str], cutoff: float) -> list[str]:
    """``features`` without those that :func:`prune_correlated` drops."""
    dropped = {step.feature for step in prune_correlated(mom, features, cutoff)}
    return [f for f in features if f not in dropped]


def retained_terms(mom: Moments, candidates: list[str], tol: float = 1e-10) -> list[str]:
    """Candidates that are neither constant nor linearly dependent on earlier retained ones.

    Walking ``candidates`` in order, a feature is dropped when its residual sum of
    squares after regression on an intercept and the retained features is at most
    ``tol`` times its total sum of squares. Features are compared on a common
    scale, so that one with very large values does not hide a dependence.
    """
    varying = [f for f in candidates if not mom.is_constant(f)]
    if _clearly_independent(mom, varying):
        return varying
    kept: list[str] = []
    for f in varying:
        if kept:
            scaled, _ = _unit_scale(mom, [*kept, f])
            with_kept = scaled[:-1, -1]
            coef = np.linalg.lstsq(scaled[:-1, :-1], with_kept, rcond=None)[0]
            if 1.0 - with_kept @ coef <= tol:
                continue
        kept.append(f)
    return kept


def _clearly_independent(mom: Moments, columns: list[str], least: float = 1e-6) -> bool:
    """Whether the columns before it leave each column at least this share of its spread.

    One factorisation tells for all of them; closer cases need a look at each column.
    """
    at = [mom.index(c) for c in columns]
    if len(set(at)) < len(at) or not (np.diag(mom.comoment)[at] > 0).all():
        return False
    try:
        left = np.diag(np.linalg.cholesky(_unit_scale(mom, columns)[0])) ** 2
    except np.linalg.LinAlgError:
        return False
    return bool((left > least).all())


def _unit_scale(mom: Moments, columns: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Co-moments of ``columns`` divided to a diagonal of ones, and the divisors."""
    at = [mom.index(c) for c in columns]
    scale = np.sqrt(np.diag(mom.comoment)[at])
    return mom.comoment[np.ix_(at, at)] / np.outer(scale, scale), scale


@dataclass
class OlsFit:
    """An ordinary least-squares fit with an intercept, summarised from moments."""

    target: str
    n: int
    candidates: list[str]
    retained: list[str]
    intercept: float
    coefficients: dict[str, float]
    std_errors: dict[str, float | None] = field(default_factory=dict)
    sse: float = float("nan")
    sst: float = float("nan")

    @property
    def p(self) -> int:
        return len(self.retained)

    @property
    def df_resid(self) -> int:
        return self.n - self.p - 1

    def squared_error(self, mom: Moments) -> float:
        """Sum of squared errors of the predictions for the rows that ``mom`` describes."""
        at = [mom.index(c) for c in [self.target, *self.coefficients]]
        weights = np.array([1.0, *(-b for b in self.coefficients.values())])
        offset = float(weights @ mom.mean[at]) - self.intercept
        spread = float(weights @ mom.comoment[np.ix_(at, at)] @ weights)
        return mom.n * offset**2 + max(spread, 0.0)

    def coefficient_rows(self) -> list[tuple]:
        """``(target, term, estimate, std_error, t_value, p_value, dropped)`` rows."""
        rows = []
        for term in [INTERCEPT, *self.candidates]:
            if term != INTERCEPT and term not in self.retained:
                rows.append((self.target, term, None, None, None, None, True))
                continue
            est = self.intercept if term == INTERCEPT else self.coefficients[term]
            se = self.std_errors.get(term)
            if se is None or not se > 0 or self.df_resid <= 0:
                rows.append((self.target, term, est, se, None, None, False))
                continue
            t = est / se
            rows.append((self.target, term, est, se, t, t_two_sided_p(t, self.df_resid), False))
        return rows

    def summary(self) -> dict:
        """R², adjusted R², residual error and F test, null where undefined."""
        r2 = 1.0 - self.sse / self.sst if self.sst > 0 else None
        dfr = self.df_resid
        out = {
            "target": self.target,
            "n": self.n,
            "p": self.p,
            "df_resid": dfr,
            "r2": r2,
            "adj_r2": None,
            "sigma": None,
            "f_stat": None,
            "f_p_value": None,
        }
        if dfr > 0:
            out["sigma"] = math.sqrt(max(self.sse, 0.0) / dfr)
            if r2 is not None:
                out["adj_r2"] = 1.0 - (1.0 - r2) * (self.n - 1) / dfr
                if self.p > 0 and r2 < 1.0:
                    f = (r2 / self.p) / ((1.0 - r2) / dfr)
                    out["f_stat"] = f
                    out["f_p_value"] = f_upper_tail(f, self.p, dfr)
        return out


def fit_ols(mom: Moments, target: str, candidates: list[str], tol: float = 1e-10) -> OlsFit:
    """Least squares of ``target`` on an intercept and the retained ``candidates``."""
    retained = retained_terms(mom, candidates, tol)
    t = mom.index(target)
    sst = float(mom.comoment[t, t])
    if mom.n == 0:
        return OlsFit(target, 0, candidates, retained, float("nan"), {}, {}, float("nan"), sst)
    if retained:
        s = [mom.index(f) for f in retained]
        scaled, scale = _unit_scale(mom, retained)
        cst = mom.comoment[s, t]
        inv = np.linalg.inv(scaled) / np.outer(scale, scale)
        beta = inv @ cst
        intercept = float(mom.mean[t] - mom.mean[s] @ beta)
        sse = float(sst - cst @ beta)
    else:
        inv = np.zeros((0, 0))
        beta = np.zeros(0)
        intercept = float(mom.mean[t])
        sse = sst
    sse = max(sse, 0.0)
    dfr = mom.n - len(retained) - 1
    coefs = {f: float(b) for f, b in zip(retained, beta)}
    errors: dict[str, float | None] = {}
    if dfr > 0:
        sigma2 = sse / dfr
        for k, f in enumerate(retained):
            errors[f] = math.sqrt(max(sigma2 * inv[k, k], 0.0))
        m = mom.mean[[mom.index(f) for f in retained]] if retained else np.zeros(0)
        errors[INTERCEPT] = math.sqrt(max(sigma2 * (1.0 / mom.n + m @ inv @ m), 0.0))
    return OlsFit(target, mom.n, candidates, retained, intercept, coefs, errors, sse, sst)


def screened_fit(mom: Moments, target: str, features: list[str], min_abs: float) -> OlsFit:
    """Least squares of ``target`` on those ``features`` that pass the screening."""
    return fit_ols(mom, target, [f for f, _ in screen_features(mom, target, features, min_abs)])


def simple_regression(mom: Moments, x: str, y: str) -> tuple[float | None, float | None, float | None]:
    """``(slope, intercept, r2)`` of ``y`` on ``x``; all None if x is constant or n < 2."""
    if mom.n < 2 or mom.is_constant(x):
        return None, None, None
    i, j = mom.index(x), mom.index(y)
    sxx, sxy, syy = mom.comoment[i, i], mom.comoment[i, j], mom.comoment[j, j]
    slope = sxy / sxx
    intercept = mom.mean[j] - slope * mom.mean[i]
    r2 = (sxy * sxy) / (sxx * syy) if syy > 0 else None
    return float(slope), float(intercept), (float(r2) if r2 is not None else None)


def prune_in_average_order(
    mom: Moments, features: list[str], cutoff: float = 0.75
) -> list[PruneStep]:
    """Correlation filter that scans pairs in order of mean absolute correlation.

    This is the exact-search variant of the filter in common modelling
    toolkits (Kuhn 2008): features are ordered by their mean ``|r|`` with all
    others, highest first (stable for ties); pairs ``(i, j)`` with ``i`` before
    ``j`` are visited in that order. When neither member is dropped yet and
    ``|r| > cutoff``, ``i`` is dropped if its own mean ``|r|`` is larger than the mean
    of the whole matrix without the row of ``j``, otherwise ``j``. Both means
    leave out dropped features. Null correlations count as 0.
    """
    p = len(features)
    absr = np.zeros((p, p))
    signed = np.zeros((p, p))
    for a, fa in enumerate(features):
        for b, fb in enumerate(features):
            if a != b:
                r = mom.correlation(fa, fb)
                signed[a, b] = r if r is not None else 0.0
                absr[a, b] = abs(r) if r is not None else 0.0
    avg = absr.sum(axis=1) / max(p - 1, 1)
    order = sorted(range(p), key=lambda k: -avg[k])
    dropped: list[int] = []
    steps: list[PruneStep] = []

    def mean_kept(rows: list[int]) -> float:
        kept = [m for m in range(p) if m not in dropped]
        return float(np.mean([absr[k, m] for k in rows for m in kept if m != k]))

    for a_pos in range(p - 1):
        i = order[a_pos]
        for b_pos in range(a_pos + 1, p):
            j = order[b_pos]
            if i in dropped or j in dropped or not absr[i, j] > cutoff:
                continue
            others = [k for k in range(p) if k != j and k not in dropped]
            drop, keep = (i, j) if mean_kept([i]) > mean_kept(others) else (j, i)
            m = mean_kept([drop])
            dropped.append(drop)
            steps.append(
                PruneStep(len(steps) + 1, features[drop], features[keep], float(signed[i, j]), m)
            )
    return steps
