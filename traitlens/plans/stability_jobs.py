"""How much the trait models depend on which vlogs happened to be in the training data."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from traitlens.operators import features as feat
from traitlens.operators import models
from traitlens.operators.resampling import ALL_ROWS, resampled_moments
from traitlens.plans.entity_jobs import write_feature_table
from traitlens.plans.model_jobs import PRUNE_CUTOFF, SCREEN_MIN_ABS
from traitlens.session import work_dir
from traitlens.sources.tables import TRAITS, Tables

RESAMPLES = 200


def selection_stability(features: DataFrame, resamples: int = RESAMPLES) -> list[tuple]:
    """``(target, feature, n_models, kept, positive, low, mid, high)`` over many half samples.

    Resample ``b`` holds the vlogs for which the MD5 of ``b:vlog_id`` begins with a
    digit from 0 to 7. Features are pruned, screened and fitted anew on each.
    """
    members = f"""transform(sequence(0, {resamples - 1}),
        b -> left(md5(concat(cast(b as string), ':', vlog_id)), 1) < '8')"""
    train = feat.training_rows(features)
    samples = resampled_moments(train, [*feat.FEATURES, *TRAITS], TRAITS, members, resamples)
    fitted = dict.fromkeys(TRAITS, 0)
    estimates: dict[tuple[str, str], list[float]] = {(t, f): [] for t in TRAITS for f in feat.FEATURES}
    for sample in samples:
        kept = models.kept_features(sample[ALL_ROWS], feat.FEATURES, PRUNE_CUTOFF)
        for target in TRAITS:
            if sample[target].n:
                fitted[target] += 1
                fit = models.screened_fit(sample[target], target, kept, SCREEN_MIN_ABS)
                for feature, estimate in fit.coefficients.items():
                    estimates[target, feature].append(estimate)
    rows = []
    for (target, feature), found in estimates.items():
        kept = len(found) / fitted[target] if fitted[target] else None
        spread = [None] * 4
        if found:
            positive = sum(x > 0 for x in found) / len(found)
            spread = [positive, *np.percentile(found, [5, 50, 95]).tolist()]
        rows.append((target, feature, fitted[target], kept, *spread))
    return rows


def feature_selection_stability(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each trait and feature, how often half the vlogs select it, and its range of estimates."""
    tables = Tables(spark, source_dir)
    features = write_feature_table(tables, work_dir(spark, "stability-features"))
    return spark.createDataFrame(
        selection_stability(features),
        "target string, feature string, n_models int, kept double, positive double, "
        "low double, mid double, high double",
    )
