"""Model jobs: correlations, feature pruning and screening, per-trait OLS, scoring.

All jobs start from the stored feature table. Two passes over its training
rows (see :mod:`traitlens.operators.moments`) give every correlation and
least-squares fit; residuals, predictions and the submission are column
expressions over the table with the fitted coefficients as literals, so they
stay distributed whatever the number of vlogs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traitlens.functions.columns import linear_sql
from traitlens.functions.distributions import t_quantile
from traitlens.operators import features as feat
from traitlens.operators import models, words
from traitlens.operators.moments import Moments, masked_moments
from traitlens.operators.phrases import find_phrases
from traitlens.operators.quantiles import exact_quantiles
from traitlens.plans.corpus import TextSource, entities
from traitlens.plans.entity_jobs import write_feature_table
from traitlens.session import stored, work_dir
from traitlens.sources.tables import TRAITS, Tables

FEATURES = feat.FEATURES
PRUNE_CUTOFF = 0.75
SCREEN_MIN_ABS = 0.1
# Uses in the whole corpus from which a word or phrase counts as frequent.
FREQUENT_USES = 370
QUANTILES = [0.0, 0.25, 0.5, 0.75, 1.0]

# The four trend plots of the project: (x, y) pairs.
TREND_PAIRS = [
    ("prop_sw", "Extr"),
    ("anger", "Open"),
    ("time_speaking", "Cons"),
    ("nPos_to_nPsNg", "Agr"),
]


class TraitModelling:
    """One modelling run over a stored feature table (nulls kept in storage).

    Features are filled with 0 for every statistic. Training rows are those
    with an extraversion score; each trait uses the training rows where it is
    present.
    """

    def __init__(self, features: DataFrame, label: str = "Extr"):
        self.spark = features.sparkSession
        self.features = features
        self.label = label
        self.train = feat.training_rows(features, label)

    @cached_property
    def moments(self) -> dict[str, Moments]:
        masks = {"train": "true"}
        for t in TRAITS:
            masks[t] = f"`{t}` IS NOT NULL"
        masks["all_traits"] = " AND ".join(f"`{t}` IS NOT NULL" for t in TRAITS)
        return masked_moments(self.train, FEATURES + TRAITS, masks)

    @cached_property
    def pruned(self) -> list[models.PruneStep]:
        return models.prune_correlated(self.moments["train"], FEATURES, PRUNE_CUTOFF)

    @cached_property
    def kept(self) -> list[str]:
        return models.kept_features(self.moments["train"], FEATURES, PRUNE_CUTOFF)

    @cached_property
    def screened(self) -> dict[str, list[tuple[str, float]]]:
        return {
            t: models.screen_features(self.moments[t], t, self.kept, SCREEN_MIN_ABS) for t in TRAITS
        }

    @cached_property
    def fits(self) -> dict[str, models.OlsFit]:
        return {
            t: models.fit_ols(self.moments[t], t, [f for f, _ in self.screened[t]]) for t in TRAITS
        }

    # ------------------------------------------------------------ result tables

    def correlation_matrix(self) -> DataFrame:
        rows = models.correlation_pairs(self.moments["train"], FEATURES)
        return self.spark.createDataFrame(rows, "x string, y string, r double, n bigint")

    def prune_table(self) -> DataFrame:
        rows = [(s.step, s.feature, s.partner, s.r, s.mean_abs) for s in self.pruned]
        return self.spark.createDataFrame(
            rows, "step int, feature string, partner string, r double, mean_abs double"
        )

    def library_order_prune_table(self) -> DataFrame:
        """Drops chosen by scanning pairs in mean-correlation order (see ``prune_in_average_order``)."""
        steps = models.prune_in_average_order(self.moments["train"], FEATURES, PRUNE_CUTOFF)
        rows = [(s.step, s.feature, s.partner, s.r, s.mean_abs) for s in steps]
        return self.spark.createDataFrame(
            rows, "step int, feature string, partner string, r double, mean_abs double"
        )

    def screen_table(self) -> DataFrame:
        rows = [(t, f, r) for t in TRAITS for f, r in self.screened[t]]
        return self.spark.createDataFrame(rows, "target string, feature string, r double")

    def target_correlations(self) -> DataFrame:
        rows = [
            (t, f, self.moments[t].correlation(f, t), self.moments[t].n)
            for t in TRAITS
            for f in FEATURES
        ]
        return self.spark.createDataFrame(rows, "target string, feature string, r double, n bigint")

    def coefficient_table(self) -> DataFrame:
        rows = [row for t in TRAITS for row in self.fits[t].coefficient_rows()]
        return self.spark.createDataFrame(
            rows,
            "target string, term string, estimate double, std_error double, "
            "t_value double, p_value double, dropped boolean",
        )

    def residuals(self) -> DataFrame:
        """``vlog_id, target, actual, fitted, residual`` per trait and training row used."""
        parts = []
        for t in TRAITS:
            fit = self.fits[t]
            fitted = linear_sql(fit.intercept, {f: fit.coefficients[f] for f in fit.retained})
            parts.append(
                f"SELECT vlog_id, '{t}' AS target, `{t}` AS actual, {fitted} AS fitted "
                f"FROM {{train}} WHERE `{t}` IS NOT NULL"
            )
        sql = f"SELECT *, actual - fitted AS residual FROM ({' UNION ALL '.join(parts)})"
        return self.spark.sql(sql, train=self.train)

    def summary_table(self) -> DataFrame:
        qs = exact_quantiles(self.residuals(), "target", "residual", QUANTILES)
        rows = []
        for t in TRAITS:
            s = self.fits[t].summary()
            q = qs.get(t, {})
            rows.append(
                (
                    t,
                    s["n"],
                    s["p"],
                    s["df_resid"],
                    s["r2"],
                    s["adj_r2"],
                    s["sigma"],
                    s["f_stat"],
                    s["f_p_value"],
                    *[q.get(x) for x in QUANTILES],
                )
            )
        return self.spark.createDataFrame(
            rows,
            "target string, n bigint, p int, df_resid bigint, r2 double, adj_r2 double, "
            "sigma double, f_stat double, f_p_value double, resid_min double, resid_q1 double, "
            "resid_median double, resid_q3 double, resid_max double",
        )

    def shared_fit_table(self) -> DataFrame:
        mom = self.moments["all_traits"]
        rows = []
        for t in TRAITS:
            fit = models.fit_ols(mom, t, self.kept)
            for row in fit.coefficient_rows():
                rows.append((row[0], row[1], row[2], row[3], row[6]))
        return self.spark.createDataFrame(
            rows, "target string, term string, estimate double, std_error double, dropped boolean"
        )

    def single_feature_table(self) -> DataFrame:
        rows = []
        for t in TRAITS:
            mom = self.moments[t]
            for f in FEATURES:
                slope, intercept, r2 = models.simple_regression(mom, f, t)
                rows.append((t, f, mom.n, slope, intercept, r2))
        return self.spark.createDataFrame(
            rows,
            "target string, feature string, n bigint, slope double, intercept double, r2 double",
        )

    def predictions(self, fits: dict[str, models.OlsFit] | None = None) -> DataFrame:
        """``vlog_id`` and one predicted column per trait for vlogs without the label.

        ``fits`` may give other models than those of this run.
        """
        fits = fits or self.fits
        rows = feat.filled_features(self.features.filter(F.col(self.label).isNull()))
        preds = []
        for t in TRAITS:
            fit = fits[t]
            expr = linear_sql(fit.intercept, {f: fit.coefficients[f] for f in fit.retained})
            preds.append(f"CAST({expr} AS DOUBLE) AS `{t}`")
        return self.spark.sql(f"SELECT vlog_id, {', '.join(preds)} FROM {{rows}}", rows=rows)


def submission_table(predictions: DataFrame) -> DataFrame:
    """``Id, Expected``: one row per vlog and trait."""
    return _submission_rows(predictions.unpivot("vlog_id", TRAITS, "trait", "Expected"))


def _submission_rows(long: DataFrame) -> DataFrame:
    return long.select(
        F.concat_ws("_", "vlog_id", "trait").alias("Id"), F.col("Expected").cast("double")
    )


def write_submission(predictions: DataFrame, path: str) -> str:
    """Write ``predictions`` as one CSV file with header ``Id,Expected`` (nulls as NA).

    Rows are sorted by vlog id then trait (binary order), within the one
    partition that becomes the file.
    """
    from traitlens.sources.files import write_csv

    long = predictions.unpivot("vlog_id", TRAITS, "trait", "Expected")
    return write_csv(_submission_rows(long.repartition(1).sortWithinPartitions("vlog_id", "trait")), path)


def modelling(spark: SparkSession, source_dir: str, name: str = "model") -> TraitModelling:
    """Build and store the feature table of ``source_dir``, then start a modelling run."""
    features = write_feature_table(Tables(spark, source_dir), work_dir(spark, f"{name}-features"))
    return TraitModelling(features)


# ---------------------------------------------------------------- jobs


def correlation_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return modelling(spark, source_dir).correlation_matrix()


def prune_correlated(spark: SparkSession, source_dir: str) -> DataFrame:
    return modelling(spark, source_dir).prune_table()


def prune_correlated_library_parity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlated-feature drops in the modelling toolkit's scan order, for comparison."""
    return modelling(spark, source_dir).library_order_prune_table()


def screen_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return modelling(spark, source_dir).screen_table()


def feature_target_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    return modelling(spark, source_dir).target_correlations()


def fit_trait_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coefficient table of the per-trait models, written and read back."""
    out = work_dir(spark, "coefficients")
    modelling(spark, source_dir).coefficient_table().write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def trait_model_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return modelling(spark, source_dir).summary_table()


def model_residuals(spark: SparkSession, source_dir: str) -> DataFrame:
    return modelling(spark, source_dir).residuals()


def fit_shared_feature_set(spark: SparkSession, source_dir: str) -> DataFrame:
    return modelling(spark, source_dir).shared_fit_table()


def single_feature_regressions(spark: SparkSession, source_dir: str) -> DataFrame:
    return modelling(spark, source_dir).single_feature_table()


def score_unlabelled_vlogs(spark: SparkSession, source_dir: str) -> DataFrame:
    return modelling(spark, source_dir).predictions()


def prediction_submission(spark: SparkSession, source_dir: str) -> DataFrame:
    """Long-format predictions, also written as one CSV file."""
    predictions = modelling(spark, source_dir).predictions()
    write_submission(predictions, work_dir(spark, "predictions"))
    return submission_table(predictions)


# ---------------------------------------------------------------- descriptive models


def _feature_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feature table, written once since every trend pair reads it."""
    return write_feature_table(Tables(spark, source_dir), work_dir(spark, "trend-features"))


def _trend_stats(ft: DataFrame) -> DataFrame:
    """Per trend pair and gender: n, range and means of x, and regression sums."""
    parts = []
    for x, y in TREND_PAIRS:
        parts.append(
            f"""SELECT '{x}' AS x, '{y}' AS y, gender, count(*) AS n,
  min(`{x}`) AS xmin, max(`{x}`) AS xmax, avg(`{x}`) AS mx, avg(`{y}`) AS my,
  regr_sxx(`{y}`, `{x}`) AS sxx, regr_sxy(`{y}`, `{x}`) AS sxy, regr_syy(`{y}`, `{x}`) AS syy
FROM {{ft}} WHERE Extr IS NOT NULL AND `{x}` IS NOT NULL AND `{y}` IS NOT NULL
GROUP BY gender"""
        )
    return ft.sparkSession.sql(" UNION ALL ".join(parts), ft=ft)


def grouped_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares line per gender for each trend pair, over training rows (not filled)."""
    stats = _trend_stats(_feature_rows(spark, source_dir))
    ok = "n >= 2 AND sxx > 0"
    return spark.sql(
        f"""SELECT x, y, gender, CAST(n AS BIGINT) AS n,
  CASE WHEN {ok} THEN sxy / sxx END AS slope,
  CASE WHEN {ok} THEN my - (sxy / sxx) * mx END AS intercept,
  CASE WHEN {ok} THEN try_divide(sxy * sxy, sxx * syy) END AS r2
FROM {{stats}}""",
        stats=stats,
    )


def grouped_trend_band(spark: SparkSession, source_dir: str, points: int = 80) -> DataFrame:
    """Fitted line and 95% confidence band at ``points`` evenly spaced x per trend group.

    Group statistics come from one aggregate per pair; the t quantile for each
    group's degrees of freedom is computed on the driver for those few groups
    and joined back as a tiny table; the points come from ``sequence``/``explode``.
    """
    stats = _trend_stats(_feature_rows(spark, source_dir)).filter(
        "n >= 3 AND sxx > 0 AND xmax > xmin"
    )
    stats = stored(stats, "trend-stats")
    dfs = sorted({int(r["n"]) - 2 for r in stats.select("n").distinct().collect()})
    tq = spark.createDataFrame([(d + 2, t_quantile(0.975, d)) for d in dfs], "n bigint, tq double")
    return spark.sql(
        f"""
WITH g AS (
  SELECT s.*, tq.tq, sxy / sxx AS b, my - (sxy / sxx) * mx AS a,
         sqrt(greatest(syy - sxy * sxy / sxx, 0D) / (s.n - 2)) AS sd
  FROM {{stats}} s JOIN {{tq}} tq ON s.n = tq.n
),
p AS (
  SELECT g.*, k, xmin + (k - 1) * (xmax - xmin) / {points - 1} AS xv
  FROM g LATERAL VIEW explode(sequence(1, {points})) AS k
)
SELECT x, y, gender, CAST(k AS INT) AS k, xv, a + b * xv AS fit,
       a + b * xv - tq * sd * sqrt(1D / n + (xv - mx) * (xv - mx) / sxx) AS lower,
       a + b * xv + tq * sd * sqrt(1D / n + (xv - mx) * (xv - mx) / sxx) AS upper
FROM p""",
        stats=stats,
        # At most one row per degrees-of-freedom value of the <= 12 trend groups.
        tq=F.broadcast(tq),
    )


def trait_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson correlation of each ordered pair of traits over entity rows where both exist.

    One aggregate computes every pair's count, covariance and spreads;
    ``stack`` unpivots the pairs.
    """
    from traitlens.plans.corpus import entities

    e = entities(Tables(spark, source_dir))
    pairs = [(a, b) for a in TRAITS for b in TRAITS if a != b]
    aggs, stacked = [], []
    for k, (a, b) in enumerate(pairs):
        both = f"`{a}` IS NOT NULL AND `{b}` IS NOT NULL"
        xa, xb = f"CASE WHEN {both} THEN `{a}` END", f"CASE WHEN {both} THEN `{b}` END"
        aggs.append(
            f"count({xa}) AS n{k}, covar_samp({xa}, {xb}) AS c{k}, "
            f"stddev_samp({xa}) AS sa{k}, stddev_samp({xb}) AS sb{k}"
        )
        r = f"least(greatest(try_divide(c{k}, sa{k} * sb{k}), -1D), 1D)"
        stacked.append(f"'{a}', '{b}', CAST(n{k} AS BIGINT), CASE WHEN n{k} >= 2 THEN {r} END")
    sql = (
        f"SELECT stack({len(pairs)}, {', '.join(stacked)}) AS (a, b, n, r) "
        f"FROM (SELECT {', '.join(aggs)} FROM {{e}})"
    )
    return spark.sql(sql, e=e)


def share_trait_correlation(shares: DataFrame, terms: DataFrame, traits: DataFrame) -> DataFrame:
    """``word, target, n, r``: correlation of each term's share with each trait across vlogs.

    ``shares`` has ``vlog_id, word, share`` for the terms that a vlog uses, ``terms`` every
    ``word`` and ``traits`` the traits of all vlogs that count. A vlog that never uses
    a word has share 0, so only (vlog, word) pairs that occur are joined; the zeros
    enter through the per-trait totals. Trait values are centered per trait before the
    cross products, which keeps the sums stable.
    """
    per_target, centered = centered_traits(traits)
    return centered_correlation(shares.join(centered, "vlog_id"), terms, per_target)


def centered_traits(traits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Totals of each trait (``target``), and ``vlog_id, target, yc``: known values less their mean."""
    named = F.array(*[F.struct(F.lit(x).alias("target"), F.col(x).alias("y")) for x in TRAITS])
    known = (
        traits.select("vlog_id", F.explode(named).alias("s"))
        .select("vlog_id", "s.target", "s.y")
        .filter(F.col("y").isNotNull())
    )
    per_target = known.groupBy("target").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("y").alias("my"),
        F.var_samp("y").alias("vy"),
        (F.max("y") > F.min("y")).alias("y_varies"),
    )
    # per_target has one row per trait (five at most), so broadcasting it is bounded.
    centered = known.join(F.broadcast(per_target), "target").select(
        "vlog_id", "target", (F.col("y") - F.col("my")).alias("yc")
    )
    return per_target, centered


def centered_correlation(shares: DataFrame, terms: DataFrame, per_target: DataFrame) -> DataFrame:
    """:func:`share_trait_correlation` of ``word, share, target, yc`` rows."""
    sums = shares.groupBy("word", "target").agg(
        F.sum("share").alias("sx"),
        F.sum(F.col("share") * F.col("share")).alias("sxx"),
        F.sum(F.col("share") * F.col("yc")).alias("sxy"),
        F.count(F.lit(1)).alias("users"),
        (F.max("share") > F.min("share")).alias("users_vary"),
    )
    grid = terms.select("word", F.explode(F.array(*[F.lit(x) for x in TRAITS])).alias("target"))
    pairs = grid.join(F.broadcast(per_target), "target", "left").fillna(0, ["n"])
    full = pairs.join(sums, ["word", "target"], "left").fillna(0.0, ["sx", "sxx", "sxy"])
    n = F.col("n")
    vx = F.try_divide(F.col("sxx") - F.try_divide(F.col("sx") * F.col("sx"), n), n - 1)
    cov = F.try_divide(F.col("sxy"), n - 1)
    r = F.try_divide(cov, F.sqrt(vx * F.col("vy")))
    # Sums of squares leave a rounding rest for equal shares, so ranges decide:
    # shares vary among the vlogs that use the word, or some vlog does not use it.
    x_varies = F.col("users_vary") | (F.col("users") < n)
    ok = (n >= 2) & F.coalesce(x_varies, F.lit(False)) & F.col("y_varies")
    return full.select(
        "word", "target", n.cast("long").alias("n"), F.when(ok, F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0))).alias("r")
    )


def word_trait_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation of each frequent word's usage share with each trait across vlogs."""
    t = Tables(spark, source_dir)
    # The (vlog, word, n) counts feed both the frequent-word list and the usage
    # shares, so they are stored once instead of tokenising the transcripts twice.
    counts = stored(TextSource.listed(t).word_counts(), "word-counts")
    frequent = stored(
        words.frequent_words(counts, t.stop_words, FREQUENT_USES).select("word"), "frequent-words"
    )
    shares = words.term_proportions(counts).join(frequent, "word", "left_semi")
    shares = shares.withColumnRenamed("prop_word_vlog", "share")
    traits = entities(t).join(counts.select("vlog_id").distinct(), "vlog_id", "left_semi")
    return share_trait_correlation(shares, frequent, traits)


def telling_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation of each frequent phrase's usage share with each trait across vlogs."""
    t = Tables(spark, source_dir)
    found = find_phrases(TextSource.listed(t).word_pieces(), t.stop_words, FREQUENT_USES)
    totals = found.texts.groupBy("vlog_id").agg(
        F.sum("n_words").alias("tokens"), F.count("piece").alias("pieces")
    )
    vlogs = stored(entities(t).select("vlog_id", *TRAITS).join(totals, "vlog_id"), "vlog-totals")
    per_target, centered = centered_traits(vlogs)
    scores = F.collect_list(F.struct("target", "yc")).alias("scores")
    scored = centered.groupBy("vlog_id").agg(scores).join(vlogs, "vlog_id")
    scored = stored(scored.select("vlog_id", "tokens", "pieces", "scores"), "vlog-scores")
    # Most vlogs are one piece, whose counts are final. Only those of longer ones are added up.
    long = scored.filter("pieces > 1")
    whole = found.texts.join(long, "vlog_id", "left_anti").join(scored, "vlog_id")
    parts = found.uses(found.texts.join(long, "vlog_id", "left_semi"))
    added = parts.groupBy("vlog_id", "id").agg(F.sum("n").alias("n")).join(long, "vlog_id")
    columns = ["id", "n", "tokens", "scores"]
    uses = found.uses(whole.select("text", "n_words", "tokens", "scores")).select(columns)
    shares = uses.union(added.select(columns)).select(
        F.col("id").alias("word"), (F.col("n") / F.col("tokens")).alias("share"), F.inline("scores")
    )
    r = centered_correlation(shares, found.phrases.select(F.col("id").alias("word")), per_target)
    return r.withColumnRenamed("word", "id").join(found.phrases, "id").select(
        "phrase", "target", "uses", "n", "r"
    )


# ---------------------------------------------------------------- whole flow


def personality_prediction_end_to_end(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Raw transcript lines and side tables to the prediction file, keeping every table.

    Writes, under ``out_dir`` (a fresh folder of the checkpoint location when
    not given): ``corpus``, ``quarantine``, ``features`` (written once and
    reused by every model step), ``pruned_features``, ``coefficients``,
    ``fit_summaries`` and ``predictions_csv``. Returns the submission rows.
    """
    from traitlens.plans.text_jobs import write_corpus

    base = out_dir or work_dir(spark, "pipeline")
    tables = Tables(spark, source_dir)
    _, current = write_corpus(tables, f"{base}/corpus", f"{base}/quarantine")
    return write_models(write_feature_table(tables, f"{base}/features", current), base)


def write_models(features: DataFrame, base: str) -> DataFrame:
    """Fit the trait models and predict; every table goes under ``base``. Returns the submission."""
    run = TraitModelling(features)
    run.prune_table().write.mode("overwrite").parquet(f"{base}/pruned_features")
    run.coefficient_table().write.mode("overwrite").parquet(f"{base}/coefficients")
    run.summary_table().write.mode("overwrite").parquet(f"{base}/fit_summaries")
    predictions = run.predictions()
    write_submission(predictions, f"{base}/predictions_csv")
    return submission_table(predictions)
