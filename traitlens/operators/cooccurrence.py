"""Words that are used near each other, and scores that spread along such links.

Two words are linked if they stand close together more often than chance would have it
(positive pointwise mutual information). A few words have fixed scores; every other word
takes a share of the mean score of its linked words. These equations are solved by
conjugate gradients: each step multiplies all links with one direction, inside tasks. The
links never leave Spark; the driver holds a few numbers for each linked word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traitlens.llm.arrow_batches import text_slices

# Farthest distance of two words in a pair.
REACH = 5
# Positions that one window covers; a long text spreads over many.
STRETCH = 1 << 14
# Bytes of text whose pairs a task counts at once.
PAIR_BYTES = 16 << 20
# Share of the mean score of its links that a word takes.
DAMPING = 0.9
# Largest error of a score.
PRECISION = 1e-9
# Words in one row of a partial sum.
BLOCK = 4096


def near_pairs(tokens: DataFrame, reach: int = REACH, stretch: int = STRETCH) -> DataFrame:
    """``a, b, n`` with ``a < b``: how often two words stand at most ``reach`` positions apart.

    ``tokens`` has ``vlog_id, pos, word``; positions may have gaps. The first positions of a
    stretch are repeated at the end of the one before, so that no pair across the border is lost.
    """
    own = F.floor(F.col("pos") / stretch)
    reached = F.floor((F.col("pos") - reach) / stretch)
    placed = tokens.select(
        "vlog_id", "pos", "word", own.alias("own"), F.explode(F.sequence(reached, own)).alias("piece")
    )
    gathered = placed.groupBy("vlog_id", "piece").agg(
        F.array_sort(F.collect_list(F.struct("pos", "word"))).alias("words"),
        F.max(F.when(F.col("own") == F.col("piece"), F.col("pos"))).alias("last"),
    )
    # A gap becomes empty words.
    gap = "int(x.pos - words[greatest(i - 1, 0)].pos - 1)"
    text = f"array_join(transform(words, (x, i) -> repeat(' ', {gap}) || x.word), ' ')"
    n_words = "coalesce(last - words[0].pos + 1, 0)"
    return pairs_within(gathered.selectExpr(f"{text} AS text", f"{n_words} AS n_words"), reach)


def pairs_within(texts: DataFrame, reach: int = REACH, vocabulary: np.ndarray | None = None) -> DataFrame:
    """``a, b, n`` as from :func:`near_pairs`, for pairs that begin in the first ``n_words`` of ``text``.

    With a ``vocabulary``, only its words count, and ``a`` and ``b`` are their places in it.
    """
    spark = texts.sparkSession
    known = None if vocabulary is None else spark.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = None if known is None else pd.Index(known.value)
        for part, _ in text_slices(batches, "text", PAIR_BYTES):
            lists = pc.split_pattern(part.column("text"), " ")
            sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
            coded = lists.flatten().dictionary_encode()
            names = coded.dictionary.to_numpy(zero_copy_only=False)
            codes = np.where(names == "", -1, np.arange(len(names))) if place is None else place.get_indexer(names)
            words = codes[coded.indices.to_numpy()].astype(np.int64)
            ends = np.repeat(np.cumsum(sizes), sizes)
            at = np.arange(len(words))
            begins = (at < ends - np.repeat(sizes - part.column("n_words").to_numpy(), sizes)) & (words >= 0)
            width, pairs = max(codes.max(initial=0) + 1, 1), []
            for apart in range(1, reach + 1):
                first = at[begins & (at + apart < ends)]
                one, other = words[first], words[first + apart]
                both = (other >= 0) & (one != other)
                one, other = one[both], other[both]
                pairs.append(np.minimum(one, other) * width + np.maximum(one, other))
            pairs, n = np.unique(np.concatenate(pairs), return_counts=True)
            a, b = (pa.array(x.astype(np.int32)) for x in np.divmod(pairs, width))
            if place is None:
                a, b = coded.dictionary.take(a), coded.dictionary.take(b)
            yield pa.RecordBatch.from_arrays([a, b, pa.array(n)], ["a", "b", "n"])

    kind = "string" if vocabulary is None else "int"
    found = texts.select("text", F.col("n_words").cast("long")).mapInArrow(count, f"a {kind}, b {kind}, n long")
    return found.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.sum("n").alias("n"))


def links(pairs: DataFrame) -> DataFrame:
    """``a, b, weight`` with ``a < b`` for pairs that are more frequent than chance.

    The weight is ln(n * total / (sum of a's pairs * sum of b's pairs)).
    """
    ends = pairs.select("n", F.explode(F.array("a", "b")).alias("word"))
    sums = ends.groupBy("word").agg(F.sum("n").alias("pairs"))
    total = sums.agg(F.sum("pairs").cast("double").alias("total"))
    chance = F.col("pairs_a").cast("double") * F.col("pairs_b")
    return (
        pairs.join(sums.toDF("a", "pairs_a"), "a")
        .join(sums.toDF("b", "pairs_b"), "b")
        .join(F.broadcast(total))  # one row
        .select("a", "b", F.log(F.col("n") * F.col("total") / chance).alias("weight"))
        .filter("weight > 0")
    )


def _multiplied(numbered: DataFrame, vectors: np.ndarray) -> np.ndarray:
    """The matrix of links (both directions) times the columns of ``vectors``."""
    size, width = vectors.shape
    shared = numbered.sparkSession.sparkContext.broadcast(vectors)
    types = "at long, numbers array<double>"

    def row(at: int, numbers: np.ndarray) -> pa.RecordBatch:
        values = pa.array([numbers.ravel()], pa.list_(pa.float64()))
        return pa.RecordBatch.from_arrays([pa.array([at]), values], names=["at", "numbers"])

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, width))
        for batch in batches:
            a, b, weight = (column.to_numpy() for column in batch.columns)
            for column in range(width):
                vector = shared.value[:, column]
                total[:, column] += np.bincount(a, weight * vector[b], size)
                total[:, column] += np.bincount(b, weight * vector[a], size)
        for at in range(0, size, BLOCK):
            if total[at : at + BLOCK].any():
                yield row(at, total[at : at + BLOCK])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, numbers in zip(batch.column(0).to_pylist(), batch.column(1)):
                blocks[at] = blocks.get(at, 0) + numbers.values.to_numpy()
        for at, numbers in blocks.items():
            yield row(at, numbers)

    cores = numbered.sparkSession.sparkContext.defaultParallelism
    parts = numbered.coalesce(cores).mapInArrow(partial, types).repartition("at")
    result = np.zeros((size, width))
    for part in parts.mapInArrow(add_up, types).collect():
        block = np.reshape(part.numbers, (-1, width))
        result[part.at : part.at + len(block)] = block
    shared.destroy()
    return result


def spread_scores(numbered: DataFrame, fixed: np.ndarray) -> np.ndarray:
    """Scores of all words, one column for each column of ``fixed``.

    ``numbered`` has the ends of each link as numbers ``a, b`` (int) and its ``weight``; it is
    scanned in every step, so pass a stored table. ``fixed`` has a row for each word: its
    score, or NaN where the score is to be found. Words without links get 0.
    """
    free = np.isnan(fixed)
    known = np.where(free, 0, fixed)
    first = _multiplied(numbered, np.column_stack([np.ones(len(fixed)), known]))
    weights = np.where(first[:, :1] > 0, first[:, :1], 1)
    # Times the root of its weight, each equation takes a symmetric form.
    root = np.sqrt(weights)
    residual = np.where(free, DAMPING * first[:, 1:] / root, 0)
    solution = np.zeros_like(residual)
    direction = residual.copy()
    squares = (residual**2).sum(axis=0)
    # An error in the equations grows at most by this factor in the scores.
    enough = PRECISION * (1 - DAMPING)
    while True:
        unsolved = np.abs(residual / root).max(axis=0, initial=0) > enough
        if not unsolved.any():
            return np.where(free, solution / root, fixed)
        spread = _multiplied(numbered, direction / root)
        product = np.where(free, direction - DAMPING * spread / root, 0)
        along = (direction * product).sum(axis=0)
        step = np.where(unsolved, squares / np.where(unsolved, along, 1), 0)
        solution += step * direction
        residual -= step * product
        following = (residual**2).sum(axis=0)
        turn = np.where(unsolved, following / np.where(unsolved, squares, 1), 0)
        direction = residual + turn * direction
        squares = following
