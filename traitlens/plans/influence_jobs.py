"""How much single vlogs, such as one very long live stream, sway the trait models.

Every training vlog is left out once, and feature selection and fitting start anew
without it. The moments of the other rows follow from those of all rows by taking
one row out, so each task refits models for its vlogs without reading other rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traitlens.functions.columns import double_literal
from traitlens.operators import models
from traitlens.operators.moments import Moments, masked_moments
from traitlens.plans.model_jobs import (
    FEATURES,
    PRUNE_CUTOFF,
    SCREEN_MIN_ABS,
    TraitModelling,
    modelling,
)
from traitlens.sources.tables import TRAITS

COLUMNS = [*FEATURES, *TRAITS]
# Vlogs that one task leaves out in turn; each takes some hundredths of a second.
VLOGS_PER_TASK = 500
# Share of a column's spread from which one row is too heavy to be taken out of a sum.
HEAVY_SHARE = 0.9

RESULT = "vlog_id string, target string, shift double, gained int, lost int, error double"


def _heavy_vlogs(run: TraitModelling) -> list[str]:
    """Vlogs that make up most of the spread of some column.

    There is at most one for each column and trait (two, if there are only two
    rows), whatever the number of vlogs.
    """
    tests = []
    for mask in ["train", *TRAITS]:
        mom = run.moments[mask]
        own = [] if mask == "train" else [mask]
        for c in [*FEATURES, *own]:
            i = mom.index(c)
            if mom.n > 1 and mom.comoment[i, i] > 0:
                limit = HEAVY_SHARE * float(mom.comoment[i, i]) * (mom.n - 1) / mom.n
                present = f"`{own[0]}` IS NOT NULL AND " if own else ""
                away = f"`{c}` - {double_literal(mom.mean[i])}"
                tests.append(f"({present}pow({away}, 2) > {double_literal(limit)})")
    if not tests:
        return []
    return [row.vlog_id for row in run.train.filter(" OR ".join(tests)).select("vlog_id").collect()]


def _moments_without(run: TraitModelling, vlogs: list[str]) -> dict[str, dict[str, Moments]]:
    """Moments of all rows but one, computed from the rows, for each of ``vlogs``."""
    if not vlogs:
        return {}
    places = F.array_position(F.array(*map(F.lit, vlogs)), F.col("vlog_id"))
    masks = {}
    for k in range(len(vlogs)):
        masks[f"{k} train"] = f"place <> {k + 1}"
        masks |= {f"{k} {t}": f"place <> {k + 1} AND `{t}` IS NOT NULL" for t in TRAITS}
    found = masked_moments(run.train.withColumn("place", places), COLUMNS, masks)
    return {
        vlog: {mask: found[f"{k} {mask}"] for mask in ["train", *TRAITS]} for k, vlog in enumerate(vlogs)
    }


def influence(run: TraitModelling) -> DataFrame:
    """``vlog_id, target, shift, gained, lost, error`` of each training vlog left out.

    ``shift`` is the root mean square change of the fitted values of the target's
    other rows, ``gained`` and ``lost`` count features that only the new or only the
    full model retains, and ``error`` is the vlog's value minus the new model's
    prediction. Targets with a single value have no rows.
    """
    everything = {mask: run.moments[mask] for mask in ["train", *TRAITS]}
    full = run.fits
    exact = _moments_without(run, _heavy_vlogs(run))

    def left_out(vlog: str, row: np.ndarray) -> Iterator[tuple]:
        def others(mask: str) -> Moments:
            return exact[vlog][mask] if vlog in exact else everything[mask].without(row)

        kept = None
        for t in TRAITS:
            value = row[COLUMNS.index(t)]
            if np.isnan(value) or everything[t].n < 2:
                continue
            kept = kept or models.kept_features(others("train"), FEATURES, PRUNE_CUTOFF)
            rest = others(t)
            new = models.screened_fit(rest, t, kept, SCREEN_MIN_ABS)
            change = np.zeros(len(COLUMNS))
            for fit, sign in ((new, 1.0), (full[t], -1.0)):
                for f, b in fit.coefficients.items():
                    change[COLUMNS.index(f)] += sign * b
            used = np.flatnonzero(change)
            change = change[used]
            mean = new.intercept - full[t].intercept + change @ rest.mean[used]
            spread = change @ rest.comoment[np.ix_(used, used)] @ change / rest.n
            fitted = new.intercept + sum(b * row[COLUMNS.index(f)] for f, b in new.coefficients.items())
            gained = len(set(new.retained) - set(full[t].retained))
            lost = len(set(full[t].retained) - set(new.retained))
            shift = float(np.sqrt(mean**2 + max(spread, 0.0)))
            yield vlog, t, shift, gained, lost, float(value - fitted)

    def refit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [part.split()[0] for part in RESULT.split(", ")]
        for batch in batches:
            values = batch[COLUMNS].to_numpy(dtype=float, na_value=np.nan)
            rows = [x for vlog, row in zip(batch["vlog_id"], values) for x in left_out(vlog, row)]
            yield pd.DataFrame(rows, columns=names)

    rows = run.train.select("vlog_id", *[F.col(c).cast("double").alias(c) for c in COLUMNS])
    tasks = everything["train"].n // VLOGS_PER_TASK + 1
    return rows.repartition(tasks, "vlog_id").mapInPandas(refit, RESULT)


def influential_vlogs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change of each trait model when a training vlog is left out."""
    return influence(modelling(spark, source_dir))
