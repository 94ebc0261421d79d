"""Shared building blocks of the jobs: from a folder of tables to text features.

Each function takes a :class:`~traitlens.sources.tables.Tables` accessor and
returns a lazy DataFrame. Work that several features share (choosing current
deliveries) is pinned once per call chain by the caller passing the result on.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from traitlens.operators import usage, words
from traitlens.sources import entities as ent
from traitlens.sources import transcripts as tr
from traitlens.sources.tables import Tables


@dataclass
class TextSource:
    """Current transcript lines of the listed vlogs, with their pinned deliveries."""

    tables: Tables
    current: DataFrame

    @classmethod
    def listed(cls, tables: Tables, current: DataFrame | None = None) -> "TextSource":
        """Current deliveries restricted to vlogs of the entity list, pinned.

        ``current`` may pass an already pinned table of all current deliveries
        (as written with the corpus), which is then restricted without
        recomputing it.
        """
        listed = ent.listed_vlogs(tables.vlog_gender)
        if current is not None:
            return cls(tables, current.join(listed, "vlog_id", "left_semi"))
        chosen = tr.current_deliveries(tables.transcript_lines).join(listed, "vlog_id", "left_semi")
        return cls(tables, tr.pinned(chosen))

    @classmethod
    def all_vlogs(cls, tables: Tables) -> "TextSource":
        """Current deliveries of every transcript vlog, listed or not, pinned."""
        return cls(tables, tr.pinned(tr.current_deliveries(tables.transcript_lines)))

    def lines(self) -> DataFrame:
        return tr.current_lines(self.tables.transcript_lines, self.current)

    def tokens(self) -> DataFrame:
        return tr.token_rows(self.lines())

    def chunked_lines(self) -> DataFrame:
        return tr.chunked_current_lines(self.tables.transcript_lines, self.current)

    def positioned_tokens(self) -> DataFrame:
        return tr.positioned_tokens(self.chunked_lines())

    def word_pieces(self) -> DataFrame:
        return tr.word_pieces(self.chunked_lines())

    def word_counts(self) -> DataFrame:
        return words.word_counts(self.tokens())

    def totals(self) -> DataFrame:
        """Per-vlog usage and sentiment totals (one aggregate over the tokens)."""
        t = self.tables
        weights = usage.word_weights(t.stop_words, t.emotion_lexicon, t.polarity_lexicon)
        return usage.usage_totals(self.tokens(), weights)


def lexical_features(src: TextSource) -> DataFrame:
    return usage.lexical_features(src.totals())


def entities(tables: Tables) -> DataFrame:
    return ent.vlog_entities(tables.vlog_gender, tables.impression_scores, tables.av_features)
