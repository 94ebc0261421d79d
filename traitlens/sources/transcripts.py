"""Transcript ingestion: from delivered text lines to one current transcript per vlog.

A *delivery* is one landing of a file, identified by ``(file_path, received_at)``.
The same delivery may land twice (repeated rows), a vlog may be re-delivered
later under the same or another folder, and files that are not transcripts
(editor backups, notes) arrive alongside. The *current* delivery of a vlog is
the one with the latest ``received_at``, the greatest ``file_path`` on ties.

Design for scale: the expensive input is the line table. Choosing the current
delivery needs only ``(file_path, received_at)``, so it is a column-pruned
aggregate with map-side partial aggregation; its result has one row per vlog and
is stored, so that Spark can broadcast it while it is small and selecting the
current lines is a narrow filter. De-duplicating lines then shuffles on
``(vlog_id, line_no)``, which spreads even a live-stream vlog holding a large
share of all rows. Word features are computed from lines, never from assembled
texts; only the corpus table itself joins a vlog's lines into one value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from traitlens.functions.text import (
    is_transcript_path,
    strip_trailing_cr,
    vlog_id_from_path,
    word_tokens,
)
from traitlens.session import stored

DELIVERY = ["file_path", "received_at"]

# Consecutive line numbers that are joined to one piece of a text at first.
ASSEMBLY_LINES = 4096


def with_vlog_id(lines: DataFrame) -> DataFrame:
    """Add ``vlog_id`` (null for files that are not transcripts)."""
    return lines.withColumn("vlog_id", vlog_id_from_path(F.col("file_path")))


def transcript_rows(lines: DataFrame) -> DataFrame:
    """Rows of transcript files only, with their ``vlog_id``."""
    return with_vlog_id(lines.filter(is_transcript_path(F.col("file_path"))))


def non_transcript_rows(lines: DataFrame) -> DataFrame:
    """Rows of delivered files that are not transcripts, unchanged."""
    return lines.filter(~is_transcript_path(F.col("file_path")))


def current_deliveries(lines: DataFrame) -> DataFrame:
    """``(vlog_id, file_path, received_at)`` of each transcript vlog's current delivery.

    Lines first collapse to distinct deliveries (a keys-only hash aggregate
    over two columns); only that small set is ranked per vlog.
    """
    latest = F.max(F.struct("received_at", "file_path")).alias("cur")
    return (
        transcript_rows(lines.select(*DELIVERY))
        .distinct()
        .groupBy("vlog_id")
        .agg(latest)
        .select("vlog_id", "cur.file_path", "cur.received_at")
    )


def pinned(df: DataFrame) -> DataFrame:
    """Store a per-vlog table, so that later joins read its rows and know its size.

    It is computed once and written under the session's checkpoint folder; a lost
    executor never recomputes the aggregate over the line table.
    """
    return stored(df, "per-vlog")


def current_lines(
    lines: DataFrame, current: DataFrame, keep_delivery: bool = False
) -> DataFrame:
    """Distinct lines of each vlog's current delivery: ``vlog_id, line_no, line``.

    ``current`` is a ``(vlog_id, file_path, received_at)`` table such as
    :func:`current_deliveries`, possibly restricted to some vlogs. One trailing
    carriage return is removed from each line; nothing else changes.
    """
    picked = transcript_rows(lines).join(current, ["vlog_id", *DELIVERY], "left_semi")
    cols = ["vlog_id", "line_no", "line"] + (DELIVERY if keep_delivery else [])
    # Copies are whole-row duplicates: a keys-only distinct is hash-based and
    # shuffles on all columns, which spreads a large vlog's lines evenly.
    return (
        picked.select(*cols)
        .distinct()
        .withColumn("line", strip_trailing_cr(F.col("line")))
    )


def chunked_current_lines(lines: DataFrame, current: DataFrame, chunk: int = 4096) -> DataFrame:
    """Current lines (as :func:`current_lines`) partitioned by ``(vlog_id, _chunk)``.

    ``_chunk`` groups ``chunk`` consecutive line numbers. One shuffle on
    ``(vlog_id, _chunk)`` then serves copy removal, per-chunk totals and the
    in-chunk windows of :func:`running_offset`; a vlog with many lines spreads
    over its chunks.
    """
    picked = transcript_rows(lines).join(current, ["vlog_id", *DELIVERY], "left_semi")
    return chunked_lines(picked, ["vlog_id"], chunk)


def chunked_lines(rows: DataFrame, key: list[str], chunk: int = 4096) -> DataFrame:
    """Distinct ``key..., line_no, line``, partitioned by ``key`` and ``_chunk``."""
    return (
        rows.select(*key, "line_no", "line")
        .withColumn("_chunk", F.coalesce(F.floor(F.col("line_no") / chunk), F.lit(0)))
        .repartition(*key, "_chunk")
        .distinct()
        .withColumn("line", strip_trailing_cr(F.col("line")))
    )


def assemble_texts(lines: DataFrame, key: list[str]) -> DataFrame:
    """Join each group's lines in ``line_no`` order with line feeds: ``key..., text, n_lines``.

    Lines are joined per stretch of ``ASSEMBLY_LINES`` line numbers first, so that
    a long text comes together from a few stretches instead of all its lines.
    """
    stretch = F.coalesce(F.floor(F.col("line_no") / ASSEMBLY_LINES), F.lit(0))
    parts = F.sort_array(F.collect_list(F.struct("line_no", "line")))
    stretches = lines.groupBy(*key, stretch.alias("_stretch")).agg(
        F.array_join(parts.getField("line"), "\n").alias("_text"),
        F.count("line_no").alias("_lines"),
    )
    joined = F.sort_array(F.collect_list(F.struct("_stretch", "_text")))
    return stretches.groupBy(*key).agg(
        F.array_join(joined.getField("_text"), "\n").alias("text"),
        F.sum("_lines").alias("n_lines"),
    )


def corpus_table(lines: DataFrame, current: DataFrame) -> DataFrame:
    """One row per vlog: ``vlog_id, text, file_path, received_at, n_lines``.

    ``text`` is the current delivery's distinct lines in ``line_no`` order, one
    line feed between lines and none at the end.
    """
    picked = current_lines(lines, current, keep_delivery=True)
    return assemble_texts(picked, ["vlog_id", *DELIVERY]).select(
        "vlog_id", "text", "file_path", "received_at", "n_lines"
    )


def delivery_stats(lines: DataFrame) -> DataFrame:
    """Per delivery: ``file_path, received_at, vlog_id, n_lines, n_rows, n_chars``.

    ``n_rows`` counts rows including repeats, ``n_lines`` distinct line numbers
    and ``n_chars`` the code points of the distinct lines. Repeats are folded by
    a first hash aggregate on whole rows, so a large file spreads over many
    tasks and nothing is sorted.
    """
    per_line = lines.groupBy(*DELIVERY, "line_no", "line").agg(F.count(F.lit(1)).alias("copies"))
    return with_vlog_id(
        per_line.groupBy(*DELIVERY).agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.sum("copies").alias("n_rows"),
            F.sum(F.char_length("line")).alias("n_chars"),
        )
    )


def first_lines(lines: DataFrame) -> DataFrame:
    """``file_path, received_at, first_line``: the line with the smallest line number."""
    first = lines.groupBy(*DELIVERY).agg(F.min("line_no").alias("line_no"))
    return (
        lines.join(first, [*DELIVERY, "line_no"], "left_semi")
        .select(*DELIVERY, F.col("line").alias("first_line"))
        .distinct()
    )


def running_offset(
    df: DataFrame, key: list[str], order: str, weight: str, chunk: int = 4096
) -> DataFrame:
    """Add ``offset``: the sum of ``weight`` over rows of the same ``key`` earlier in ``order``.

    ``order`` must be a non-negative integer column. The prefix sum has two
    levels: rows are grouped into chunks of ``chunk`` consecutive ``order``
    values, chunk totals are summed in order per key, and rows are summed
    within their chunk. No window holds more than one chunk of rows, so a key
    with a very large share of all rows still spreads over many tasks. A
    ``_chunk`` column already present (see :func:`chunked_current_lines`) is
    used as is, so an input partitioned by it needs no further shuffle.
    """
    before = Window.unboundedPreceding
    if "_chunk" in df.columns:
        chunked = df
    else:
        chunked = df.withColumn("_chunk", F.floor(F.col(order) / chunk))
    chunk_offsets = (
        chunked.groupBy(*key, "_chunk")
        .agg(F.sum(weight).alias("_chunk_total"))
        .withColumn(
            "_chunk_offset",
            F.coalesce(
                F.sum("_chunk_total").over(
                    Window.partitionBy(*key).orderBy("_chunk").rowsBetween(before, -1)
                ),
                F.lit(0),
            ),
        )
        .drop("_chunk_total")
    )
    in_chunk = Window.partitionBy(*key, "_chunk").orderBy(order).rowsBetween(before, -1)
    return (
        chunked.withColumn("_in_chunk", F.coalesce(F.sum(weight).over(in_chunk), F.lit(0)))
        .join(chunk_offsets, [*key, "_chunk"])
        .withColumn("offset", (F.col("_chunk_offset") + F.col("_in_chunk")).cast("long"))
        .drop("_chunk", "_chunk_offset", "_in_chunk")
    )


def text_fingerprints(lines: DataFrame, key: list[str]) -> DataFrame:
    """Per group: ``n_lines``, ``n_chars`` and two order-sensitive fingerprints of its text.

    ``lines`` holds distinct ``line_no``/``line`` rows per group (already
    stripped), best from :func:`chunked_lines`, so that their texts are read once. The text a group would assemble (lines in ``line_no`` order,
    joined by line feeds) is identified without assembling it: each line's
    rank comes from :func:`running_offset`, and the fingerprints are sums of
    two independent 64-bit hashes of ``(rank, line)``. Equal texts always get
    equal fingerprints; different texts collide with negligible probability.
    """
    ranked = running_offset(lines.withColumn("_one", F.lit(1)), key, "line_no", "_one")
    h1 = F.xxhash64(F.col("offset"), F.col("line")).cast("decimal(38,0)")
    h2 = F.xxhash64(F.col("line"), F.col("offset"), F.lit("second")).cast("decimal(38,0)")
    return ranked.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_lines"),
        (F.sum(F.char_length("line")) + F.count(F.lit(1)) - 1).cast("long").alias("n_chars"),
        F.sum(h1).alias("fp1"),
        F.sum(h2).alias("fp2"),
    )


def line_token_arrays(lines: DataFrame, tokenizer=word_tokens) -> DataFrame:
    """Add ``tokens``: the lower-case word tokens of each line."""
    return lines.withColumn("tokens", tokenizer(F.col("line")))


def token_rows(lines: DataFrame) -> DataFrame:
    """``vlog_id, word``: one row per token occurrence, positions not tracked."""
    return lines.select("vlog_id", F.explode(word_tokens(F.col("line"))).alias("word"))


def positioned_tokens(lines: DataFrame, chunk_lines: int = 4096, tokenizer=word_tokens) -> DataFrame:
    """``vlog_id, pos, word`` with ``pos`` the 1-based token position in the vlog's text.

    Tokens never span lines, so each line is tokenised on its own and its first
    position is the number of tokens on earlier lines, a bounded two-level
    prefix sum (:func:`running_offset`). ``tokenizer`` maps a line column to an
    array of tokens.
    """
    # Lines without tokens stay: Spark would tokenise every line once more to filter them out.
    toks = line_token_arrays(lines, tokenizer).withColumn("n_tok", F.array_size("tokens"))
    with_offsets = running_offset(toks, ["vlog_id"], "line_no", "n_tok", chunk_lines)
    return with_offsets.select(
        "vlog_id", "offset", F.posexplode("tokens").alias("idx", "word")
    ).select(
        "vlog_id",
        (F.col("offset") + F.col("idx") + 1).cast("long").alias("pos"),
        "word",
    )


def word_pieces(lines: DataFrame) -> DataFrame:
    """``vlog_id, piece, words``: the tokens of each chunk of lines in order, joined by spaces.

    ``lines`` come from :func:`chunked_current_lines`, whose shuffle serves this grouping, too.
    """
    joined = F.array_join(word_tokens(F.col("line")), " ")
    words = lines.select("vlog_id", "_chunk", "line_no", joined.alias("words"))
    in_order = F.array_sort(F.collect_list(F.struct("line_no", "words"))).getField("words")
    # Blank lines go here: a filter before the grouping would tokenise every line once more.
    return words.groupBy("vlog_id", F.col("_chunk").alias("piece")).agg(
        F.array_join(F.array_remove(in_order, ""), " ").alias("words")
    )
