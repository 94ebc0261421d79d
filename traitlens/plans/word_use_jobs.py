"""Trait predictions from the words that vlogs use, instead of summary features."""

from __future__ import annotations

from math import sqrt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traitlens.operators import ridge, words
from traitlens.operators.models import INTERCEPT
from traitlens.plans.corpus import TextSource, entities
from traitlens.plans.holdout_jobs import FOLDS
from traitlens.session import stored, work_dir
from traitlens.sources.tables import TRAITS, Tables

# Penalties that are compared for each trait.
PENALTIES = [0.1, 1.0, 10.0]


def word_use_rows(shares: DataFrame, vocabulary: DataFrame, listed: DataFrame) -> DataFrame:
    """One row for each listed vlog with tokens, in the layout that :mod:`ridge` takes.

    ``shares`` has ``vlog_id, word, prop_word_vlog``, ``vocabulary`` the ``word`` and
    ``place`` of every predictor, ``listed`` the traits of each vlog. Traits of
    vlogs without an extraversion score are null: those vlogs are to be predicted.
    """
    used = F.when(F.col("place").isNotNull(), F.struct("place", "prop_word_vlog"))
    uses = (
        shares.join(vocabulary, "word", "left")
        .groupBy("vlog_id")
        .agg(F.sort_array(F.collect_list(used)).alias("uses"))
    )
    known = [F.when(F.col("Extr").isNotNull(), F.col(t)) for t in TRAITS]
    return uses.join(listed, "vlog_id").select(
        "vlog_id",
        (F.crc32("vlog_id") % FOLDS).cast("int").alias("fold"),
        F.array(*known).alias("targets"),
        F.col("uses.place").alias("places"),
        F.col("uses.prop_word_vlog").alias("shares"),
    )


def write_word_use_models(tables: Tables, out: str) -> tuple[DataFrame, DataFrame]:
    """Fit one penalised model per trait over all frequent words.

    Returns the rows of :func:`word_use_rows` and the coefficients, written to
    ``<out>/coefficients``: ``target, term, place, estimate`` and, repeated for each
    trait, the chosen ``penalty`` and the ``heldout_rmse`` it reached.
    """
    spark = tables.spark
    counts = stored(TextSource.listed(tables).word_counts(), "word-counts")
    frequent = words.frequent_words(counts, tables.stop_words)
    vocabulary = stored(frequent.select("word", (F.col("rank") - 1).alias("place")), "vocabulary")
    rows = stored(word_use_rows(words.term_proportions(counts), vocabulary, entities(tables)), "word-use")
    size = vocabulary.count()
    numbers = rows.filter(f"targets[{TRAITS.index('Extr')}] is not null").drop("vlog_id")

    chosen = ridge.choose_penalties(numbers, size, len(TRAITS), FOLDS, PENALTIES)
    finals = [(ridge.Sample(at), penalty) for at, (penalty, _) in enumerate(chosen)]
    written = spark.createDataFrame(
        [],
        "target string, term string, place int, estimate double, penalty double, heldout_rmse double",
    )
    for fit in ridge.fit_ridge(numbers, size, finals):
        if not fit.n:
            continue
        error = chosen[fit.sample.target][1]
        # Place -1 is the intercept.
        estimates = pd.DataFrame({"estimate": [fit.intercept, *fit.coefficients]})
        estimates["place"] = range(-1, size)
        terms = spark.createDataFrame(estimates).join(vocabulary, "place", "left")
        written = written.unionByName(
            terms.select(
                F.lit(TRAITS[fit.sample.target]).alias("target"),
                F.coalesce("word", F.lit(INTERCEPT)).alias("term"),
                F.col("place").cast("int").alias("place"),
                "estimate",
                F.lit(fit.penalty).alias("penalty"),
                F.lit(None if error is None else sqrt(error)).cast("double").alias("heldout_rmse"),
            )
        )
    path = f"{out}/coefficients"
    written.write.mode("overwrite").parquet(path)
    return rows, spark.read.parquet(path)


def predict_from_word_use(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five traits of every vlog without an extraversion score, from its word shares.

    A vlog without tokens has no predictions; nor has a trait without training rows.
    """
    tables = Tables(spark, source_dir)
    rows, coefficients = write_word_use_models(tables, work_dir(spark, "word-use-models"))
    uses = (
        rows.select("vlog_id", F.arrays_zip("places", "shares").alias("uses"))
        # The intercept counts once for every vlog with tokens.
        .select(
            "vlog_id",
            F.explode(
                F.concat("uses", F.array(F.struct(F.lit(-1).alias("places"), F.lit(1.0).alias("shares"))))
            ).alias("use"),
        )
        .select("vlog_id", F.col("use.places").alias("place"), F.col("use.shares").alias("share"))
    )
    by_place = coefficients.groupBy("place").pivot("target", TRAITS).agg(F.first("estimate"))
    predicted = (
        uses.join(by_place, "place")
        .groupBy("vlog_id")
        .agg(*(F.sum(F.col("share") * F.col(t)).alias(t) for t in TRAITS))
    )
    unlabelled = entities(tables).filter("Extr is null").select("vlog_id")
    return unlabelled.join(predicted, "vlog_id", "left")
