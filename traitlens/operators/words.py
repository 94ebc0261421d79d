"""Word counts and the tables derived from them.

``word_counts`` (one row per vlog and word) is the hub of all text features:
it is produced by exploding line tokens and a grouped count whose map-side
partial aggregation collapses repeated words before the shuffle, so even a
vlog with a large share of all tokens sends only its distinct words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from traitlens.functions.columns import safe_ratio
from traitlens.sources.lexicons import flag_stop_words, without_stop_words


def word_counts(tokens: DataFrame) -> DataFrame:
    """``vlog_id, word, n``: occurrences of each word per vlog, stop words included."""
    return tokens.groupBy("vlog_id", "word").agg(F.count(F.lit(1)).alias("n"))


def corpus_counts(tokens: DataFrame) -> DataFrame:
    """``word, n``: occurrences of each word over all vlogs, stop words included."""
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def term_proportions(counts: DataFrame) -> DataFrame:
    """``vlog_id, word, n, prop_word_vlog``: each word's share of the vlog's tokens."""
    totals = counts.groupBy("vlog_id").agg(F.sum("n").alias("vlog_tokens"))
    return counts.join(totals, "vlog_id").select(
        "vlog_id", "word", "n", safe_ratio(F.col("n"), F.col("vlog_tokens")).alias("prop_word_vlog")
    )


def top_words(counts: DataFrame, k: int = 6) -> DataFrame:
    """``vlog_id, rank, word, n``: each vlog's ``k`` most used words, ties by word.

    The row-number filter lets Spark cut each partition to ``k`` rows per vlog
    before the window's shuffle (window group limit).
    """
    w = Window.partitionBy("vlog_id").orderBy(F.col("n").desc(), F.col("word").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("vlog_id", F.col("rank").cast("int"), "word", "n")
    )


def corpus_word_totals(counts: DataFrame) -> DataFrame:
    """``word, n, n_vlogs``: total count and number of vlogs using each word."""
    return counts.groupBy("word").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_vlogs")
    )


def frequent_words(
    counts: DataFrame,
    stop_words: DataFrame,
    min_count: int = 370,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """``word, n, rank``: corpus-wide non-stop words used at least ``min_count`` times.

    ``keep`` lists stop words that are counted anyway (for example the pronoun
    'i'). Ranks run from 1 by count descending, ties by word, without gaps:
    words are ranked among those with the same count, behind all words with
    larger counts, so no task ranks the whole vocabulary.
    """
    totals = (
        without_stop_words(counts, stop_words, keep)
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") >= min_count)
    )
    more_frequent = Window.orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, -1)
    ahead = (
        totals.groupBy("n")
        .agg(F.count(F.lit(1)).alias("words"))
        .select("n", F.coalesce(F.sum("words").over(more_frequent), F.lit(0)).alias("ahead"))
    )
    among_equal = Window.partitionBy("n").orderBy("word")
    return (
        totals.withColumn("place", F.row_number().over(among_equal))
        .join(ahead, "n")
        .select("word", "n", (F.col("ahead") + F.col("place")).cast("int").alias("rank"))
    )


def corpus_vocabulary(counts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``word, n, n_vlogs, is_stop`` for every distinct word of the corpus."""
    return flag_stop_words(corpus_word_totals(counts), stop_words).select(
        "word", "n", "n_vlogs", "is_stop"
    )


def top_corpus_words(
    counts: DataFrame, stop_words: DataFrame, k: int = 100
) -> DataFrame:
    """``word, n_est, rank``: the ``k`` most frequent non-stop words with their counts.

    Counts are exact: the grouped count's partial aggregation already bounds the
    shuffle by the vocabulary, and ``orderBy().limit()`` plans as a per-partition
    top-k merged once, so an approximate sketch would save nothing.
    """
    totals = without_stop_words(counts, stop_words).groupBy("word").agg(
        F.sum("n").cast("double").alias("n_est")
    )
    top = totals.orderBy(F.col("n_est").desc(), F.col("word").asc()).limit(k)
    w = Window.orderBy(F.col("n_est").desc(), F.col("word").asc())
    return top.select("word", "n_est", F.row_number().over(w).cast("int").alias("rank"))
