"""Word lexicons: stop words, emotion categories, polarity and valence scores.

Lexicons are usually small word tables supplied by the caller. No join hints a
broadcast: Spark takes one if the table's size allows it, and a shuffle join for
a very large lexicon.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The ten emotion categories of the emotion lexicon, alphabetically.
EMOTIONS = [
    "anger",
    "anticipation",
    "disgust",
    "fear",
    "joy",
    "negative",
    "positive",
    "sadness",
    "surprise",
    "trust",
]

# Value standing in for the missing side when the two lexicons are merged.
NO_CATEGORY = "0"


def stop_word_set(stop_words: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Distinct stop words (a word in several lists once), minus the words in ``keep``."""
    words = stop_words.select("word").distinct()
    if keep:
        words = words.filter(~F.col("word").isin(list(keep)))
    return words


def without_stop_words(
    df: DataFrame, stop_words: DataFrame, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Rows of ``df`` whose ``word`` is not a stop word."""
    return df.join(stop_word_set(stop_words, keep), "word", "left_anti")


def flag_stop_words(df: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Add boolean ``is_stop`` to a table with a ``word`` column."""
    flags = stop_word_set(stop_words).withColumn("is_stop", F.lit(True))
    return df.join(flags, "word", "left").withColumn(
        "is_stop", F.coalesce(F.col("is_stop"), F.lit(False))
    )


def merge_lexicons(emotion: DataFrame, polarity: DataFrame) -> DataFrame:
    """``word, sentiment, polarity``: every pairing of a word's emotion and polarity rows.

    A word with ``e`` emotion rows and ``p`` polarity rows gives ``e * p`` rows; a
    word in only one lexicon keeps its rows with the other side set to '0'.
    Words match exactly as stored.
    """
    emo = emotion.select("word", F.col("sentiment"))
    pol = polarity.select("word", F.col("sentiment").alias("polarity"))
    return emo.join(pol, "word", "full").select(
        "word",
        F.coalesce("sentiment", F.lit(NO_CATEGORY)).alias("sentiment"),
        F.coalesce("polarity", F.lit(NO_CATEGORY)).alias("polarity"),
    )
