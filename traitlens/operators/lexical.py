"""Word-usage features per vlog: pronoun use and the share of stop words.

All features come out of one grouped aggregate over ``word_counts`` joined to
the broadcast stop list, so a vlog is visited once however many features are
asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traitlens.functions.columns import safe_ratio, share_or_zero
from traitlens.sources.lexicons import stop_word_set

# Marker words whose use is counted: the first-person and second-person pronouns.
MARKERS = ("i", "you")


def _usage_aggregates(markers: tuple[str, ...]) -> list[F.Column]:
    aggs = [F.sum("n").alias("n_tokens")]
    for m in markers:
        aggs.append(F.sum(F.when(F.col("word") == m, F.col("n")).otherwise(0)).alias(f"sum_{m}"))
    return aggs


def with_stop_flag(counts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``counts`` plus ``stop_n``: the row's count when the word is a stop word, else null."""
    flags = stop_word_set(stop_words).withColumn("_stop", F.lit(True))
    return counts.join(flags, "word", "left").withColumn(
        "stop_n", F.when(F.col("_stop"), F.col("n"))
    )


def lexical_features(
    counts: DataFrame, stop_words: DataFrame, markers: tuple[str, str] = ("i", "you")
) -> DataFrame:
    """``vlog_id, n_tokens, sum_i, prop_i, sum_you, prop_you, prop_you_i, prop_sw``.

    One row per vlog with at least one token, all from a single aggregate.
    """
    first, second = markers
    agg = (
        with_stop_flag(counts, stop_words)
        .groupBy("vlog_id")
        .agg(*_usage_aggregates(markers), F.sum("stop_n").alias("n_stop"))
    )
    return agg.select(
        "vlog_id",
        F.col("n_tokens").cast("long").alias("n_tokens"),
        F.col(f"sum_{first}").cast("long").alias(f"sum_{first}"),
        safe_ratio(F.col(f"sum_{first}"), F.col("n_tokens")).alias(f"prop_{first}"),
        F.col(f"sum_{second}").cast("long").alias(f"sum_{second}"),
        safe_ratio(F.col(f"sum_{second}"), F.col("n_tokens")).alias(f"prop_{second}"),
        share_or_zero(F.col(f"sum_{first}"), F.col(f"sum_{second}")).alias("prop_you_i"),
        safe_ratio(F.col("n_stop"), F.col("n_tokens")).alias("prop_sw"),
    )
