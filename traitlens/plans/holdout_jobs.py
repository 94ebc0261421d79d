"""How well the trait models predict vlogs that they were not fitted on.

Vlogs are dealt to folds by a checksum of their id. Feature selection and fitting
are repeated for each fold on the other folds' rows. The moments of all those row
sets come from the same two scans of the feature table, so more folds or feature
sets add small solves, not scans.
"""

from __future__ import annotations

from itertools import product
from math import sqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traitlens.functions.columns import linear_sql
from traitlens.operators import features as feat
from traitlens.operators import models
from traitlens.operators.moments import masked_moments
from traitlens.plans.entity_jobs import write_feature_table
from traitlens.plans.model_jobs import (
    PRUNE_CUTOFF,
    SCREEN_MIN_ABS,
    TraitModelling,
    write_submission,
)
from traitlens.session import work_dir
from traitlens.sources.lexicons import EMOTIONS
from traitlens.sources.tables import MEASUREMENTS, TRAITS, Tables

FOLDS = 5

# Settings that tuning compares: pruning cutoffs (1 drops nothing) and screening thresholds.
CUTOFFS = [0.6, 0.75, 0.9, 1.0]
THRESHOLDS = [0.0, 0.05, 0.1, 0.2]

CUE_GROUPS = {
    "gender": ["gender"],
    "audiovisual": MEASUREMENTS,
    "lexical": feat.LEXICAL_COLUMNS,
    "sentiment": [*EMOTIONS, *feat.POLARITY_COLUMNS],
}


def _training_folds(features: DataFrame, folds: int) -> tuple[DataFrame, dict[str, str]]:
    """Training rows with their ``fold``, and masks for the rows outside of each fold."""
    train = feat.training_rows(features).withColumn(
        "fold", (F.crc32(F.col("vlog_id")) % folds).cast("int")
    )
    masks = {}
    for fold in range(folds):
        masks[f"{fold}"] = f"fold <> {fold}"
        masks |= {f"{fold} {t}": f"fold <> {fold} AND `{t}` IS NOT NULL" for t in TRAITS}
    return train, masks


def holdout_errors(
    features: DataFrame, feature_sets: dict[str, list[str]], folds: int = FOLDS
) -> DataFrame:
    """``name, target, fold, n, rmse, r2`` of each feature set on held-out training rows.

    A row with a null fold covers all folds of its target together. Each fold's
    models are pruned, screened and fitted on the other folds alone.
    """
    train, masks = _training_folds(features, folds)
    moments = masked_moments(train, [*feat.FEATURES, *TRAITS], masks)

    def predicted(target: str, chosen: list[str]) -> str:
        """SQL for the prediction of each row by the models that did not see its fold."""
        cases = []
        for fold in range(folds):
            seen = moments[f"{fold} {target}"]
            if not seen.n:
                continue
            kept = models.kept_features(moments[f"{fold}"], chosen, PRUNE_CUTOFF)
            fit = models.screened_fit(seen, target, kept, SCREEN_MIN_ABS)
            cases.append(f"WHEN {fold} THEN {linear_sql(fit.intercept, fit.coefficients)}")
        return f"CAST(CASE fold {' '.join(cases)} END AS DOUBLE)" if cases else "CAST(NULL AS DOUBLE)"

    entries = ", ".join(
        f"struct('{name}' AS name, '{t}' AS target, `{t}` AS actual, {predicted(t, chosen)} AS fitted)"
        for name, chosen in feature_sets.items()
        for t in TRAITS
    )
    return features.sparkSession.sql(
        f"""
WITH rows AS (SELECT fold, explode(array({entries})) AS r FROM {{train}}),
errors AS (
  SELECT r.name, r.target, fold, r.actual, r.actual - r.fitted AS error
  FROM rows WHERE r.actual IS NOT NULL AND r.fitted IS NOT NULL
)
SELECT name, target, fold, count(*) AS n, sqrt(avg(error * error)) AS rmse,
  CASE WHEN max(actual) > min(actual) THEN 1 - avg(error * error) / var_pop(actual) END AS r2
FROM errors GROUP BY name, target, fold GROUPING SETS ((name, target, fold), (name, target))""",
        train=train,
    )


def _features(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_feature_table(Tables(spark, source_dir), work_dir(spark, "holdout-features"))


def trait_model_holdout_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Error and R-squared of each trait model on held-out vlogs, per fold and over all."""
    return holdout_errors(_features(spark, source_dir), {"all": feat.FEATURES}).drop("name")


def compare_cue_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out accuracy with one group of cues alone, and with all others."""
    sets = {}
    for cues, columns in CUE_GROUPS.items():
        sets[f"{cues} only"] = columns
        sets[f"{cues} without"] = [f for f in feat.FEATURES if f not in columns]
    errors = holdout_errors(_features(spark, source_dir), sets).filter("fold IS NULL")
    return errors.select(
        "target",
        F.split_part("name", F.lit(" "), F.lit(1)).alias("cues"),
        F.split_part("name", F.lit(" "), F.lit(2)).alias("used"),
        "n",
        "rmse",
        "r2",
    )


def tuning_errors(features: DataFrame, folds: int = FOLDS) -> list[tuple[str, float, float, int, float]]:
    """``(target, cutoff, min_abs, n, rmse)`` on held-out rows, for every pair of settings.

    The errors follow from the moments of the held-out rows, so that more settings
    need no further scans.
    """
    train, masks = _training_folds(features, folds)
    for fold, t in product(range(folds), TRAITS):
        masks[f"in {fold} {t}"] = f"fold = {fold} AND `{t}` IS NOT NULL"
    moments = masked_moments(train, [*feat.FEATURES, *TRAITS], masks)
    rows = []
    for cutoff in CUTOFFS:
        kept = [models.kept_features(moments[f"{k}"], feat.FEATURES, cutoff) for k in range(folds)]
        for t, min_abs in product(TRAITS, THRESHOLDS):
            n, squares = 0, 0.0
            for fold in range(folds):
                seen, held_out = moments[f"{fold} {t}"], moments[f"in {fold} {t}"]
                if seen.n and held_out.n:
                    fit = models.screened_fit(seen, t, kept[fold], min_abs)
                    n, squares = n + held_out.n, squares + fit.squared_error(held_out)
            if n:
                rows.append((t, cutoff, min_abs, n, sqrt(squares / n)))
    return rows


def tune_feature_selection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out error of each trait under every pruning cutoff and screening threshold.

    The best setting of a trait has the lowest error, rounded to 6 places; among
    equals, the larger threshold and then the smaller cutoff. Models refitted with
    it predict the unlabelled vlogs, written as a CSV file.
    """
    features = _features(spark, source_dir)
    rows = tuning_errors(features)
    best: dict[str, tuple] = {}
    for t, cutoff, min_abs, _, rmse in rows:
        rank = (round(rmse, 6), -min_abs, cutoff)
        best[t] = min(best.get(t, rank), rank)
    run = TraitModelling(features)
    fits = dict(run.fits)
    for t, (_, negative, cutoff) in best.items():
        kept = models.kept_features(run.moments["train"], feat.FEATURES, cutoff)
        fits[t] = models.screened_fit(run.moments[t], t, kept, -negative)
    write_submission(run.predictions(fits), work_dir(spark, "tuned-predictions"))
    return spark.createDataFrame(
        [(*row, best[row[0]][1:] == (-row[2], row[1])) for row in rows],
        "target string, cutoff double, min_abs double, n bigint, rmse double, best boolean",
    )


def scoring_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each feature's values differ between training vlogs and vlogs to score.

    ``ks`` is the largest difference between the two distribution functions, and
    ``outside_share`` the share of values to score beyond the training range.
    Values are compared after rounding to 9 places.
    """
    entries = ", ".join(
        f"struct('{f}' AS feature, round(CAST(`{f}` AS DOUBLE), 9) AS v)" for f in feat.FEATURES
    )
    return spark.sql(
        f"""
WITH long AS (
  SELECT Extr IS NOT NULL AS train, explode(array({entries})) AS r FROM {{features}}
),
counts AS (
  SELECT r.feature, r.v, count_if(train) AS t, count_if(NOT train) AS s FROM long GROUP BY ALL
),
totals AS (
  SELECT feature,
    coalesce(sum(t) FILTER (WHERE v IS NOT NULL), 0) AS n_train,
    coalesce(sum(s) FILTER (WHERE v IS NOT NULL), 0) AS n_score,
    coalesce(sum(t) FILTER (WHERE v IS NULL), 0) AS null_train,
    coalesce(sum(s) FILTER (WHERE v IS NULL), 0) AS null_score,
    min(v) FILTER (WHERE t > 0) AS low, max(v) FILTER (WHERE t > 0) AS high
  FROM counts GROUP BY feature
),
up_to AS (
  SELECT feature, v, s, sum(t) OVER w AS t_to, sum(s) OVER w AS s_to
  FROM counts WHERE v IS NOT NULL WINDOW w AS (PARTITION BY feature ORDER BY v)
),
gaps AS (
  SELECT u.feature, max(abs(try_divide(t_to, n_train) - try_divide(s_to, n_score))) AS ks,
    sum(CASE WHEN v < low OR v > high THEN s ELSE 0 END) AS outside
  FROM up_to u JOIN totals x ON u.feature = x.feature GROUP BY u.feature
)
SELECT x.feature, n_train, n_score, null_train, null_score,
  CASE WHEN n_train > 0 AND n_score > 0 THEN ks END AS ks,
  CASE WHEN n_train > 0 AND n_score > 0 THEN outside / n_score END AS outside_share
FROM totals x LEFT JOIN gaps g ON x.feature = g.feature""",
        features=_features(spark, source_dir),
    )
