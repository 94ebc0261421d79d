"""A polarity lexicon that grows by the words that the corpus uses near known ones."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traitlens.operators.cooccurrence import REACH, links, pairs_within, spread_scores
from traitlens.operators.phrases import stored_pieces, with_following
from traitlens.plans.corpus import TextSource
from traitlens.plans.model_jobs import FREQUENT_USES
from traitlens.session import stored, work_dir
from traitlens.sources.lexicons import without_stop_words
from traitlens.sources.tables import Tables

# Parts of the lexicon, each hidden once to see how many of its words are found again.
PARTS = 5


def scored_vocabulary(tokens: DataFrame, tables: Tables, min_count: int) -> DataFrame:
    """``word, polarity``: frequent words and used lexicon words, none of them a stop word.

    ``polarity`` is 1, -1 or, for words with both, 0; null outside the lexicon.
    """

    def listed_as(sentiment: str):
        return F.max((F.col("sentiment") == sentiment).cast("int"))

    lexicon = tables.polarity_lexicon.groupBy("word").agg(
        (listed_as("positive") - listed_as("negative")).cast("double").alias("polarity")
    )
    used = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return (
        without_stop_words(used, tables.stop_words)
        .join(lexicon, "word", "left")
        .filter((F.col("n") >= min_count) | F.col("polarity").isNotNull())
        .select("word", "polarity")
    )


def write_grown_lexicon(
    tables: Tables, out: str, min_count: int = FREQUENT_USES
) -> tuple[DataFrame, DataFrame]:
    """Write the scores of new words to ``<out>/words`` and the test on hidden ones to ``<out>/hidden``.

    The test hides each fifth of the lexicon in turn: ``part, n_hidden, n_linked, n_regained``
    count its words with a polarity, those of them with links, and those whose score has the
    sign of their polarity. The driver holds the frequent words, but neither pairs nor links.
    """
    spark = tables.spark
    pieces = stored_pieces(TextSource.listed(tables).word_pieces())
    tokens = pieces.select(F.explode(F.split("words", " ")).alias("word"))
    part = F.when(F.col("polarity").isNotNull(), F.crc32("word") % PARTS)
    vocabulary = scored_vocabulary(tokens, tables, min_count).withColumn("part", part)
    nodes = vocabulary.orderBy("word").toPandas()
    near = pairs_within(with_following(pieces, REACH), REACH, nodes.word.to_numpy(dtype=object))
    linked = stored(links(stored(near, "near-pairs")), "links")
    ends = linked.select(F.explode(F.array("a", "b")).alias("place")).groupBy("place")
    counted = ends.agg(F.count(F.lit(1)).alias("links")).toPandas()
    nodes["links"] = counted.set_index("place").links.reindex(range(len(nodes)), fill_value=0)

    polarity = nodes.polarity.to_numpy(dtype=float)
    hidden = nodes.part.to_numpy(dtype=float)[:, None] == np.arange(PARTS)
    fixed = np.column_stack([polarity, np.where(hidden, np.nan, polarity[:, None])])
    scores = spread_scores(linked, fixed)

    new = np.isnan(polarity)
    found = pd.DataFrame(
        {"word": nodes.word[new].astype(object), "score": scores[new, 0], "links": nodes.links[new]}
    )
    spark.createDataFrame(found, "word string, score double, links long").write.mode(
        "overwrite"
    ).parquet(f"{out}/words")
    tested = hidden & (polarity != 0)[:, None]
    has_links = tested & (nodes.links.to_numpy() > 0)[:, None]
    regained = tested & (np.sign(scores[:, 1:]) == polarity[:, None])
    counts = zip(range(PARTS), *(x.sum(axis=0).tolist() for x in (tested, has_links, regained)))
    spark.createDataFrame(
        list(counts), "part int, n_hidden long, n_linked long, n_regained long"
    ).write.mode("overwrite").parquet(f"{out}/hidden")
    return spark.read.parquet(f"{out}/words"), spark.read.parquet(f"{out}/hidden")


def grow_polarity_lexicon(spark: SparkSession, source_dir: str) -> DataFrame:
    """``word, score, links``: a polarity for each frequent word outside the lexicon."""
    return write_grown_lexicon(Tables(spark, source_dir), work_dir(spark, "grown-lexicon"))[0]
