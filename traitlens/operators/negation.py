"""Polarity of words as they are meant: 'not good' counts as negative.

Whether a word is negated depends on the three words before it, which may stand on
earlier lines. Each line is written as a string of codes, one for each word and
sentence end, and passes only the last few codes on. So no text is assembled, and
a vlog with a large share of all lines still spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from traitlens.functions.columns import safe_ratio
from traitlens.functions.text import TOKEN_PATTERN
from traitlens.sources.lexicons import without_stop_words

# Words that turn the polarity of what follows, besides all that end in n't.
NEGATORS = ["no", "not", "never", "cannot"]
NEGATED_VERB = "n['’]t$"
# How many words back a negator reaches within its sentence.
REACH = 3

# Codes: a sentence end, a negator and any other word.
END, NEGATOR, WORD = ".", "n", "w"


def _codes(items: Column) -> Column:
    def code(item: Column) -> Column:
        return (
            F.when(item.isin(".", "?", "!"), END)
            .when(item.isin(NEGATORS) | item.rlike(NEGATED_VERB), NEGATOR)
            .otherwise(WORD)
        )

    return F.array_join(F.transform(items, code), "")


def _before(text: str, window: Window) -> Column:
    """The last ``REACH`` codes before a row; every row has at least one."""
    earlier = [F.lag(text, back).over(window) for back in range(REACH, 0, -1)]
    return F.concat_ws("", *earlier)


def polarity_in_context(lines: DataFrame, stop_words: DataFrame, polarity: DataFrame) -> DataFrame:
    """``vlog_id, num_pos, num_neg, n_negated, nPos_to_nPsNg`` for vlogs with a polar word.

    ``lines`` are distinct current lines partitioned by ``(vlog_id, _chunk)``, as from
    :func:`~traitlens.sources.transcripts.chunked_current_lines`. A polar word that is no stop
    word counts once per polarity, and with the opposite one if an odd number of
    the three words before it, in its own sentence, are negators. Sentences end at
    '.', '?' and '!', not at line ends.
    """
    items = F.regexp_extract_all(F.lower("line"), F.lit(f"{TOKEN_PATTERN}|[.?!]"), 0)
    coded = (
        lines.select("vlog_id", "_chunk", "line_no", items.alias("items"))
        .withColumn("codes", _codes(F.col("items")))
        .filter("codes <> ''")
        .withColumn("tail", F.expr(f"right(codes, {REACH})"))
        .withColumn("near", _before("tail", Window.partitionBy("vlog_id", "_chunk").orderBy("line_no")))
    )
    chunk_ends = coded.groupBy("vlog_id", "_chunk").agg(
        F.max_by(F.concat("near", "tail"), "line_no").alias("tail")
    )
    earlier = chunk_ends.select(
        "vlog_id",
        "_chunk",
        _before("tail", Window.partitionBy("vlog_id").orderBy("_chunk")).alias("earlier"),
    )
    flags = (
        without_stop_words(polarity, stop_words)
        .groupBy("word")
        .agg(
            F.max((F.col("sentiment") == "positive").cast("int")).alias("pos"),
            F.max((F.col("sentiment") == "negative").cast("int")).alias("neg"),
        )
    )
    # Codes of the words before each word; what follows the last sentence end counts.
    reach = F.expr(f"right(concat(before, left(codes, at)), {REACH})")
    negators = F.length(F.translate(F.substring_index(reach, END, -1), WORD, ""))
    words = (
        coded.join(earlier, ["vlog_id", "_chunk"])
        .withColumn("before", F.concat("earlier", "near"))
        .select("vlog_id", "before", "codes", F.posexplode("items").alias("at", "word"))
        .join(flags, "word")
        .select("vlog_id", "pos", "neg", (negators % 2).alias("turned"))
    )
    counts = words.groupBy("vlog_id").agg(
        F.sum(F.when(F.col("turned") == 1, F.col("neg")).otherwise(F.col("pos"))).alias("num_pos"),
        F.sum(F.when(F.col("turned") == 1, F.col("pos")).otherwise(F.col("neg"))).alias("num_neg"),
        F.sum("turned").alias("n_negated"),
    )
    total = F.col("num_pos") + F.col("num_neg")
    return counts.filter(total > 0).select(
        "vlog_id", "num_pos", "num_neg", "n_negated", safe_ratio(F.col("num_pos"), total).alias("nPos_to_nPsNg")
    )
