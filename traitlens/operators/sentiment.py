"""Lexicon reports per vlog and per word that count tokens, not merged-lexicon hits.

The hit-weighted emotion and polarity features live in
:mod:`traitlens.operators.usage`. Here each token counts once per polarity
(:func:`token_polarity_counts`), valence scores are summed
(:func:`vlog_valence`), and lexicon coverage is reported per vlog and per
word. Each is one grouped aggregate over ``word_counts`` joined to a broadcast
word table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traitlens.functions.columns import safe_ratio
from traitlens.session import stored
from traitlens.sources.lexicons import flag_stop_words, without_stop_words


def token_polarity_counts(
    counts: DataFrame, stop_words: DataFrame, polarity: DataFrame
) -> DataFrame:
    """``vlog_id, num_pos, num_neg, nPos_to_nPsNg`` counting each token once per polarity.

    A word listed with both polarities counts toward both. Vlogs without a polar
    token have no row.
    """
    flags = polarity.groupBy("word").agg(
        F.max(F.col("sentiment") == "positive").alias("is_pos"),
        F.max(F.col("sentiment") == "negative").alias("is_neg"),
    )
    hits = without_stop_words(counts, stop_words).join(stored(flags, "polarity-flags"), "word")
    agg = hits.groupBy("vlog_id").agg(
        F.sum(F.when(F.col("is_pos"), F.col("n")).otherwise(0)).cast("long").alias("num_pos"),
        F.sum(F.when(F.col("is_neg"), F.col("n")).otherwise(0)).cast("long").alias("num_neg"),
    )
    total = F.col("num_pos") + F.col("num_neg")
    return agg.filter(total > 0).select(
        "vlog_id", "num_pos", "num_neg", safe_ratio(F.col("num_pos"), total).alias("nPos_to_nPsNg")
    )


def vlog_valence(counts: DataFrame, stop_words: DataFrame, scores: DataFrame) -> DataFrame:
    """``vlog_id, n_scored, valence_sum, valence_mean`` for every vlog with a token.

    Only non-stop tokens whose word is in the score lexicon are scored;
    ``valence_mean`` is null when none is.
    """
    lex = scores.select("word", F.col("value").cast("long").alias("value"))
    scored = without_stop_words(counts, stop_words).join(lex, "word", "left")
    agg = counts.select("vlog_id").distinct().join(
        scored.groupBy("vlog_id").agg(
            F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).alias("n_scored"),
            F.sum(F.coalesce(F.col("value") * F.col("n"), F.lit(0))).alias("valence_sum"),
        ),
        "vlog_id",
        "left",
    )
    n_scored = F.coalesce(F.col("n_scored"), F.lit(0)).cast("long")
    valence_sum = F.coalesce(F.col("valence_sum"), F.lit(0)).cast("long")
    return agg.select(
        "vlog_id",
        n_scored.alias("n_scored"),
        valence_sum.alias("valence_sum"),
        safe_ratio(valence_sum, n_scored).alias("valence_mean"),
    )


def lexicon_coverage(
    counts: DataFrame, stop_words: DataFrame, emotion: DataFrame, polarity: DataFrame
) -> DataFrame:
    """``vlog_id, n_nonstop, n_emotion, n_polarity, n_any, share_any`` per vlog with a token.

    Each token counts once however many lexicon rows its word has.
    """
    known = (
        emotion.select("word", F.lit(True).alias("in_emotion"), F.lit(False).alias("in_polarity"))
        .unionByName(
            polarity.select(
                "word", F.lit(False).alias("in_emotion"), F.lit(True).alias("in_polarity")
            )
        )
        .groupBy("word")
        .agg(F.max("in_emotion").alias("in_emotion"), F.max("in_polarity").alias("in_polarity"))
    )
    flagged = flag_stop_words(counts, stop_words).join(
        stored(known, "lexicon-membership"), "word", "left"
    )
    content = F.when(~F.col("is_stop"), F.col("n")).otherwise(0)

    def hit(cond: F.Column) -> F.Column:
        return F.sum(F.when(~F.col("is_stop") & F.coalesce(cond, F.lit(False)), F.col("n")).otherwise(0))

    agg = flagged.groupBy("vlog_id").agg(
        F.sum(content).cast("long").alias("n_nonstop"),
        hit(F.col("in_emotion")).cast("long").alias("n_emotion"),
        hit(F.col("in_polarity")).cast("long").alias("n_polarity"),
        hit(F.col("in_emotion") | F.col("in_polarity")).cast("long").alias("n_any"),
    )
    return agg.withColumn("share_any", safe_ratio(F.col("n_any"), F.col("n_nonstop")))


def lexicon_word_usage(
    counts: DataFrame, stop_words: DataFrame, emotion: DataFrame, polarity: DataFrame
) -> DataFrame:
    """``word, is_stop, n, n_vlogs, n_emotion_rows, n_polarity_rows`` for every lexicon word.

    Words the corpus never uses appear with zero counts.
    """
    rows = (
        emotion.select("word", F.lit(1).alias("e"), F.lit(0).alias("p"))
        .unionByName(polarity.select("word", F.lit(0).alias("e"), F.lit(1).alias("p")))
        .groupBy("word")
        .agg(F.sum("e").cast("long").alias("n_emotion_rows"), F.sum("p").cast("long").alias("n_polarity_rows"))
    )
    lex = stored(rows, "lexicon-rows")
    usage = counts.join(lex.select("word"), "word", "left_semi").groupBy("word").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_vlogs")
    )
    out = flag_stop_words(rows.join(usage, "word", "left"), stop_words)
    return out.select(
        "word",
        "is_stop",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        F.coalesce(F.col("n_vlogs"), F.lit(0)).cast("long").alias("n_vlogs"),
        "n_emotion_rows",
        "n_polarity_rows",
    )
