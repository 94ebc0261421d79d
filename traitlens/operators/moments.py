"""Distributed co-moment matrices: the sufficient statistics of correlation and OLS.

For each named row mask, two passes over the table produce the row count,
per-column mean, minimum and maximum, and the matrix of centered cross-product
sums ``C[i, j] = sum((x_i - mean_i) * (x_j - mean_j))``. Everything the model
jobs report — Pearson correlations, least-squares fits, standard errors — is a
function of these ``p x p`` matrices, so the data is scanned twice whatever the
number of features, targets or models.

Each pass runs numpy inside tasks (``mapInPandas``) on Arrow batches, emits one
small partial result per task and mask, and sums the partials with a grouped
aggregate; only the final ``p x p`` numbers reach the driver. Centering on the
first pass's means keeps the sums numerically stable where raw sums of squares
would cancel.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class Moments:
    """Count, means, ranges and centered cross-product sums of ``names`` over one mask."""

    names: list[str]
    n: int
    mean: np.ndarray
    minimum: np.ndarray
    maximum: np.ndarray
    comoment: np.ndarray

    def index(self, name: str) -> int:
        return self.names.index(name)

    def is_constant(self, name: str) -> bool:
        i = self.index(name)
        return not (self.n > 0 and self.maximum[i] > self.minimum[i])

    def without(self, row: np.ndarray) -> "Moments":
        """The moments without one of their rows.

        Ranges stay as they are. Where the row makes up nearly all of a column's
        spread, the rest is lost in rounding: compute such moments from the rows.
        """
        away = row - self.mean
        left = self.n - 1
        comoment = self.comoment - np.outer(away, away) * (self.n / left)
        return Moments(
            self.names, left, self.mean - away / left, self.minimum, self.maximum, comoment
        )

    def correlations(self, names: list[str]) -> np.ndarray:
        """:meth:`correlation` of all pairs of ``names``, with 0 where there is none."""
        at = [self.index(name) for name in names]
        spread = np.diag(self.comoment)[at]
        varying = (self.maximum[at] > self.minimum[at]) & (self.n > 1)
        den = np.sqrt(np.outer(spread, spread))
        usable = np.outer(varying, varying) & (den > 0)
        found = self.comoment[np.ix_(at, at)] / np.where(usable, den, 1)
        return np.where(usable, np.clip(found, -1.0, 1.0), 0.0)

    def correlation(self, a: str, b: str) -> float | None:
        """Pearson correlation, None when either column is constant or n < 2."""
        if self.n < 2 or self.is_constant(a) or self.is_constant(b):
            return None
        i, j = self.index(a), self.index(b)
        den = np.sqrt(self.comoment[i, i] * self.comoment[j, j])
        if not den > 0:
            return None
        return float(np.clip(self.comoment[i, j] / den, -1.0, 1.0))


def _first_pass(columns: list[str], masks: list[str]):
    p = len(columns)

    def run(batches):
        counts = np.zeros(len(masks), dtype=np.int64)
        sums = np.zeros((len(masks), p))
        mins = np.full((len(masks), p), np.inf)
        maxs = np.full((len(masks), p), -np.inf)
        for pdf in batches:
            x = pdf[columns].to_numpy(dtype=float, na_value=np.nan)
            for k, m in enumerate(masks):
                rows = x[pdf[m].to_numpy(dtype=bool)]
                if len(rows) == 0:
                    continue
                counts[k] += len(rows)
                sums[k] += rows.sum(axis=0)
                mins[k] = np.fmin(mins[k], rows.min(axis=0))
                maxs[k] = np.fmax(maxs[k], rows.max(axis=0))
        out = []
        for k, m in enumerate(masks):
            if counts[k]:
                out.append(
                    pd.DataFrame(
                        {
                            "mask": m,
                            "i": np.arange(p, dtype=np.int32),
                            "cnt": counts[k],
                            "s": sums[k],
                            "mn": mins[k],
                            "mx": maxs[k],
                        }
                    )
                )
        if out:
            yield pd.concat(out, ignore_index=True)

    return run


def _second_pass(columns: list[str], masks: list[str], means: dict[str, np.ndarray]):
    p = len(columns)
    iu, ju = np.triu_indices(p)

    def run(batches):
        acc = {m: np.zeros((p, p)) for m in masks}
        seen = {m: False for m in masks}
        for pdf in batches:
            x = pdf[columns].to_numpy(dtype=float, na_value=np.nan)
            for m in masks:
                if m not in means:
                    continue
                rows = x[pdf[m].to_numpy(dtype=bool)] - means[m]
                if len(rows):
                    acc[m] += rows.T @ rows
                    seen[m] = True
        out = [
            pd.DataFrame({"mask": m, "i": iu.astype(np.int32), "j": ju.astype(np.int32), "c": acc[m][iu, ju]})
            for m in masks
            if seen[m]
        ]
        if out:
            yield pd.concat(out, ignore_index=True)

    return run


def masked_moments(
    df: DataFrame, columns: list[str], masks: dict[str, str]
) -> dict[str, Moments]:
    """Moments of ``columns`` over the rows selected by each mask (a SQL condition).

    ``columns`` should be non-null within each mask for the entries that will
    be used; a null becomes NaN and only poisons entries that involve it.
    ``df`` is scanned twice, so pass a stored or persisted table.
    """
    names = list(masks)
    mask_cols = [f"mask_{k}" for k in range(len(names))]
    select = [f"CAST(`{c}` AS DOUBLE) AS `{c}`" for c in columns]
    select += [f"coalesce({masks[m]}, false) AS {mc}" for m, mc in zip(names, mask_cols)]
    data = df.sparkSession.sql(f"SELECT {', '.join(select)} FROM {{df}}", df=df)
    first = (
        data.mapInPandas(
            _first_pass(columns, mask_cols),
            "mask string, i int, cnt long, s double, mn double, mx double",
        )
        .groupBy("mask", "i")
        .agg(F.sum("cnt").alias("cnt"), F.sum("s").alias("s"), F.min("mn").alias("mn"), F.max("mx").alias("mx"))
        .collect()
    )
    p = len(columns)
    stats: dict[str, dict[str, np.ndarray]] = {}
    for r in first:
        st = stats.setdefault(
            r["mask"],
            {"n": 0, "s": np.zeros(p), "mn": np.zeros(p), "mx": np.zeros(p)},
        )
        st["n"] = int(r["cnt"])
        st["s"][r["i"]] = r["s"]
        st["mn"][r["i"]] = r["mn"]
        st["mx"][r["i"]] = r["mx"]
    means = {m: st["s"] / st["n"] for m, st in stats.items() if st["n"] > 0}
    second = (
        data.mapInPandas(_second_pass(columns, mask_cols, means), "mask string, i int, j int, c double")
        .groupBy("mask", "i", "j")
        .agg(F.sum("c").alias("c"))
        .collect()
    )
    comoments = {m: np.zeros((p, p)) for m in mask_cols}
    for r in second:
        c = comoments[r["mask"]]
        c[r["i"], r["j"]] = r["c"]
        c[r["j"], r["i"]] = r["c"]
    result = {}
    for name, mc in zip(names, mask_cols):
        st = stats.get(mc)
        if st is None:
            result[name] = Moments(list(columns), 0, np.full(p, np.nan), np.full(p, np.nan), np.full(p, np.nan), np.zeros((p, p)))
        else:
            result[name] = Moments(list(columns), st["n"], means[mc], st["mn"], st["mx"], comoments[mc])
    return result
