"""Frequent phrases of any length, counted where the texts lie.

Texts are read in pieces of consecutive words. Tasks turn every phrase into a 64-bit
fingerprint and count those, so that only counts are shuffled, never the places of phrases.
A phrase can only be frequent if all shorter phrases within it are. A bitmap of fixed size
tells the tasks which those are; the few others that it lets through are counted as well and
then dropped for their small counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from traitlens.llm.arrow_batches import text_slices
from traitlens.session import stored
from traitlens.sources.lexicons import stop_word_set

# Positions that one piece covers; a long text spreads over many.
PIECE = 1 << 14
# Bits of the map of frequent phrases, and those in one of its rows.
MAP_BITS = 1 << 27
ROW_BITS = 1 << 15
# Words that a piece repeats from the pieces after it, at first.
REACH = 16
# Odd, so that it has an inverse among 64-bit numbers.
BASE = 0x9E3779B97F4A7C15


def pieces_of(tokens: DataFrame) -> DataFrame:
    """``vlog_id, piece, words``: the words of ``vlog_id, pos, word`` in order, joined by spaces."""
    words = F.array_sort(F.collect_list(F.struct("pos", "word"))).getField("word")
    return tokens.groupBy("vlog_id", F.floor(F.col("pos") / PIECE).alias("piece")).agg(
        F.array_join(words, " ").alias("words")
    )


def stored_pieces(pieces: DataFrame) -> DataFrame:
    """Store the pieces that have words, with their number ``n_words``."""
    n_words = F.char_length("words") - F.char_length(F.replace("words", F.lit(" "), F.lit(""))) + 1
    return stored(pieces.filter("words <> ''").withColumn("n_words", n_words), "text-pieces")


def with_following(pieces: DataFrame, reach: int) -> DataFrame:
    """Add ``text``: a piece's ``words`` and the ``reach`` words after them in the same vlog."""
    in_order = Window.partitionBy("vlog_id").orderBy("piece")
    earlier = F.sum("n_words").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    # From a piece's first word on, all pieces that begin within ``reach`` words.
    near = Window.partitionBy("vlog_id").orderBy("at").rangeBetween(0, reach - 1)
    several = pieces.groupBy("vlog_id").agg(F.count("piece").alias("n")).filter("n > 1")
    after = (
        pieces.select("vlog_id", "piece", "n_words", F.substring_index("words", " ", reach).alias("start"))
        .join(several, "vlog_id", "left_semi")
        .withColumn("at", F.coalesce(earlier, F.lit(0)))
        .withColumn("before", F.lag("piece").over(in_order))
        .withColumn("after", F.array_join(F.collect_list("start").over(near), " "))
        .filter("before IS NOT NULL")
        .select("vlog_id", F.col("before").alias("piece"), F.substring_index("after", " ", reach).alias("after"))
    )
    after = stored(after, "following-words")
    return pieces.join(after, ["vlog_id", "piece"], "left").select(
        "vlog_id", "piece", "n_words", F.concat_ws(" ", "words", "after").alias("text")
    )


def _bitmap(ids: DataFrame) -> Broadcast:
    """A map of ``MAP_BITS`` bits, of which each ``id`` sets one."""
    bit = F.shiftrightunsigned("id", 64 - MAP_BITS.bit_length() + 1) + 1
    rows = ids.groupBy(F.bitmap_bucket_number(bit).alias("row")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")
    )
    whole = np.zeros((MAP_BITS // ROW_BITS, ROW_BITS // 8), np.uint8)
    for row in rows.toLocalIterator():
        whole[row.row - 1] = np.frombuffer(row.bits, np.uint8)
    return ids.sparkSession.sparkContext.broadcast(whole.ravel())


def _listed(bitmap: Broadcast, ids: np.ndarray) -> np.ndarray:
    bit = ids >> np.uint64(64 - MAP_BITS.bit_length() + 1)
    return (bitmap.value[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


class _Words:
    """The words of some texts, with fingerprints of all phrases in them."""

    def __init__(self, texts: pa.Array, own: np.ndarray):
        lists = pc.split_pattern(texts, " ")
        sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
        coded = lists.flatten().dictionary_encode()
        self.words, self.codes = coded.dictionary.to_numpy(zero_copy_only=False), coded.indices.to_numpy()
        self.row = np.repeat(np.arange(len(sizes)), sizes)
        ends = np.cumsum(sizes)
        place = np.arange(len(self.codes))
        # Words left in the text from each place on; phrases begin among a piece's own words.
        self.left = ends[self.row] - place
        self.begins = np.flatnonzero(place < (ends - sizes + own)[self.row])
        prints = pd.util.hash_array(self.words, categorize=False)[self.codes]
        powers = np.cumprod(np.full(len(prints) + 1, BASE, np.uint64))
        self.inverse = np.cumprod(np.full(len(prints) + 1, pow(BASE, -1, 1 << 64), np.uint64))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(prints * powers[:-1], dtype=np.uint64)])

    def ids(self, at: np.ndarray, length: int) -> np.ndarray:
        """Fingerprints of the phrases with ``length`` words at the places ``at``."""
        value = (self.sums[at + length] - self.sums[at]) * self.inverse[at]
        value = (value ^ (value >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return value ^ (value >> np.uint64(32))

    def phrase(self, at: int, length: int) -> str:
        return " ".join(self.words[self.codes[at : at + length]])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, _Words]]:
    for part, _ in text_slices(batches, "text"):
        yield part, _Words(part.column("text"), part.column("n_words").to_numpy())


def _count(texts: DataFrame, first: int, last: int, shorter: Broadcast | None) -> DataFrame:
    """``length, id, uses`` of phrases with ``first`` to ``last`` words.

    ``shorter`` lists the frequent phrases with one word less than ``first``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in _read(batches):
            at = words.begins
            if shorter is not None:
                good = np.zeros(len(words.left) + 1, bool)
                whole = np.flatnonzero(words.left >= first - 1)
                good[whole] = _listed(shorter, words.ids(whole, first - 1))
                at = at[good[at]]
            for length in range(first, last + 1):
                at = at[words.left[at] >= length]
                if shorter is not None:
                    at = at[good[at + length - first + 1]]
                if not len(at):
                    break
                ids, uses = np.unique(words.ids(at, length), return_counts=True)
                lengths = np.full(len(ids), length, np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(lengths), pa.array(ids.view(np.int64)), pa.array(uses)], ["length", "id", "uses"]
                )

    counts = texts.select("text", "n_words").mapInArrow(count, "length int, id long, uses long")
    return counts.groupBy("length", "id").agg(F.sum("uses").alias("uses"))


def _places(
    words: _Words, longest: int, frequent: Broadcast, wanted: Broadcast
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, places and ids of ``wanted`` phrases; all phrases within them are ``frequent``."""
    at = words.begins
    for length in range(2, longest + 1):
        at = at[words.left[at] >= length]
        ids = words.ids(at, length)
        listed = _listed(frequent, ids)
        at, ids = at[listed], ids[listed]
        if not len(at):
            return
        chosen = _listed(wanted, ids)
        yield length, at[chosen], ids[chosen]


def _described(
    texts: DataFrame, longest: int, frequent: Broadcast, wanted: Broadcast, spelt: bool
) -> DataFrame:
    """``id, begin, end, phrase``, about once a task: the ids of both phrases one word shorter.

    ``phrase`` is null unless ``spelt``.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.uint64)
        for _, words in _read(batches):
            found = [seen]
            for length, at, ids in _places(words, longest, frequent, wanted):
                ids, first = np.unique(ids, return_index=True)
                new = ~np.isin(ids, seen)
                ids, at = ids[new], at[first[new]]
                found.append(ids)
                begin, end = words.ids(at, length - 1), words.ids(at + 1, length - 1)
                phrases = [words.phrase(x, length) for x in at] if spelt else [None] * len(at)
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(x.view(np.int64)) for x in (ids, begin, end)), pa.array(phrases, pa.string())],
                    ["id", "begin", "end", "phrase"],
                )
            seen = np.concatenate(found)

    types = "id long, begin long, end long, phrase string"
    return texts.select("text", "n_words").mapInArrow(describe, types)


@dataclass
class FrequentPhrases:
    """``phrases`` has ``id, phrase, uses``; ``texts`` the pieces in which they were found."""

    phrases: DataFrame
    texts: DataFrame
    longest: int
    frequent: Broadcast
    wanted: Broadcast

    def uses(self, texts: DataFrame) -> DataFrame:
        """``id, n`` for each row of ``texts`` and phrase in it, with the row's other columns.

        ``texts`` has rows of ``self.texts``. A few ids are not in ``phrases``.
        """
        longest, frequent, wanted = self.longest, self.frequent, self.wanted
        kept = [c for c in texts.columns if c not in ("text", "n_words", "piece")]

        def use(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part, words in _read(batches):
                for _, at, ids in _places(words, longest, frequent, wanted):
                    row = words.row[at]
                    # One number for row and phrase is sorted much faster than two.
                    both = ids ^ (row.astype(np.uint64) * np.uint64(BASE))
                    _, first, n = np.unique(both, return_index=True, return_counts=True)
                    rows = part.select(kept).take(pa.array(row[first]))
                    yield pa.RecordBatch.from_arrays(
                        [*rows.columns, pa.array(ids[first].view(np.int64)), pa.array(n)], [*kept, "id", "n"]
                    )

        schema = texts.select(*kept, F.lit(0).cast("long").alias("id"), F.lit(0).cast("long").alias("n")).schema
        return texts.select(*kept, "text", "n_words").mapInArrow(use, schema)


def find_phrases(pieces: DataFrame, stop_words: DataFrame, min_uses: int) -> FrequentPhrases:
    """Phrases of two or more words that stand at ``min_uses`` places or more.

    ``pieces`` has ``vlog_id, piece, words``, as from :func:`pieces_of`; phrases may run on
    into the next pieces. Phrases made of stop words only are left out, and so are those that
    always stand within the same longer phrase.
    """
    pieces = stored_pieces(pieces)
    total = pieces.agg(F.sum("n_words")).first()[0] or 0
    reach, texts = REACH, with_following(pieces, REACH)
    counted, shorter, first, last = None, None, 1, 1
    while True:
        if last > reach:
            reach = 2 * last
            texts = with_following(pieces, reach)
        level = stored(_count(texts, first, last, shorter).filter(F.col("uses") >= min_uses), "phrase-counts")
        if first > 1:
            counted = level if counted is None else counted.unionByName(level)
        longest = level.filter(F.col("length") == last)
        places = longest.agg(F.sum("uses")).first()[0]
        if shorter is not None:
            shorter.destroy()
        if not places and first > 1:
            break
        shorter = _bitmap(longest)
        # Where few places are left, several lengths are counted at once.
        first, last = last + 1, last + 1 + min(last, total // (8 * places) if places else 0)
    frequent = _bitmap(counted)
    parts = _described(texts, last, frequent, frequent, False).select("id", "begin", "end").distinct()
    within = counted.join(parts, "id").select(F.explode(F.array("begin", "end")).alias("id"), "uses")
    closed = stored(counted.join(within, ["id", "uses"], "left_anti").select("id", "uses"), "closed-phrases")
    wanted = _bitmap(closed)
    spelt = _described(texts, last, frequent, wanted, True).select("id", "phrase").distinct()
    named = stored(closed.join(spelt, "id"), "named-phrases")
    wanted.destroy()
    telling = (
        named.select("id", F.explode(F.split("phrase", " ")).alias("word"))
        .join(stop_word_set(stop_words), "word", "left_anti")
        .select("id")
    )
    phrases = stored(named.join(telling, "id", "left_semi").select("id", "phrase", "uses"), "phrases")
    return FrequentPhrases(phrases, texts, last, frequent, _bitmap(phrases))


def frequent_phrases(
    tokens: DataFrame, stop_words: DataFrame, min_uses: int
) -> tuple[DataFrame, DataFrame]:
    """The phrases of :func:`find_phrases` in ``tokens``, which has ``vlog_id, pos, word``.

    Returns ``phrase, uses`` and ``vlog_id, phrase, n``, the uses per vlog.
    """
    found = find_phrases(pieces_of(tokens), stop_words, min_uses)
    uses = found.uses(found.texts).groupBy("vlog_id", "id").agg(F.sum("n").alias("n"))
    named = uses.join(found.phrases.select("id", "phrase"), "id").select("vlog_id", "phrase", "n")
    return found.phrases.select("phrase", "uses"), named
