"""Quality rules for documents: plain text counts and a hashed n-gram likelihood ratio.

The ratio compares two multinomials over hashed byte trigrams, one counted on
trusted documents and one on the whole raw corpus. A document's score is its
mean log ratio per trigram, so length does not matter. The threshold is the
score that all but a small share of the trusted documents reach; each document
is then kept or rejected by that one number, without any sampling.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traitlens.llm.arrow_batches import text_slices, with_arrays, with_fields
from traitlens.operators.quantiles import exact_quantiles
from traitlens.session import stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8
BUCKET_BITS = 15
# Trigrams of the raw corpus that count as seen in the trusted texts beforehand.
PRIOR_TRIGRAMS = 10_000
# Share of the trusted documents that may score below the threshold.
TRUSTED_LOSS = 0.002
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# One odd factor for each place in a window of words.
_PLACE_FACTORS = np.random.default_rng(8).integers(0, 1 << 63, WINDOW_WORDS, np.uint64) * 2 + 1


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of eight words found at least twice in the text."""
    windows = len(words) - WINDOW_WORDS + 1
    if windows < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    window = np.zeros(windows, np.uint64)
    for place, factor in enumerate(_PLACE_FACTORS):
        window += hashes[place : place + windows] * factor
    ordered = np.sort(window)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    # Equal hashes only point to windows; the words themselves decide.
    likely = np.flatnonzero(np.isin(window, again)).tolist()
    found = [tuple(words[start : start + WINDOW_WORDS]) for start in likely]
    times = Counter(found)
    starts = np.array([start for start, x in zip(likely, found) if times[x] > 1], np.int64)
    change = np.zeros(len(words) + 1, np.int64)
    change[starts] += 1
    change[starts + WINDOW_WORDS] -= 1
    return int(np.count_nonzero(np.cumsum(change[:-1])))


def text_counts(text: str) -> tuple[int, ...]:
    """The numbers named in ``COUNTS`` for one whole text."""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def hashed_trigrams(text: str) -> np.ndarray:
    """Bucket of every byte trigram of ``text`` between two line feeds."""
    data = np.frombuffer(f"\n{text}\n".encode(), np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.zeros(0, np.uint32)
    trigram = data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)
    return trigram * np.uint32(2654435761) >> np.uint32(32 - BUCKET_BITS)


def trigram_counts(docs: DataFrame, text: str) -> np.ndarray:
    """Occurrences of each bucket over all texts; only one number per bucket is gathered."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for _, texts in text_slices(batches, text):
            for value in texts:
                found = hashed_trigrams(value)
                if len(found) > 4096:
                    total += np.bincount(found, minlength=len(total))
                else:
                    np.add.at(total, found, 1)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen, pa.int64()), pa.array(total[seen])], names=["bucket", "n"]
        )

    # Every task sends most buckets, so their number follows the cores, not the files.
    cores = docs.sparkSession.sparkContext.defaultParallelism
    rows = (
        docs.select(text)
        .coalesce(cores)
        .mapInArrow(count, "bucket long, n long")
        .groupBy("bucket")
        .agg(F.sum("n").alias("n"))
        .collect()
    )
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    for row in rows:
        counts[row.bucket] = row.n
    return counts


def corpus_shares(corpus: np.ndarray) -> np.ndarray:
    """Probability of each bucket in the corpus, never 0."""
    return (corpus + 1) / (corpus.sum() + len(corpus))


def log_ratios(trusted: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Log of trusted over corpus probability for each bucket."""
    raw = corpus_shares(corpus)
    target = (trusted + PRIOR_TRIGRAMS * raw) / (trusted.sum() + PRIOR_TRIGRAMS)
    return np.log(target / raw).astype(np.float32)


def ratio_score(weights: np.ndarray, text: str) -> float:
    """Mean log ratio of the trigrams of ``text``; 0 for an empty one."""
    found = hashed_trigrams(text)
    return float(weights[found].mean()) if text and len(found) else 0.0


def score_without_own(trusted: np.ndarray, raw: np.ndarray, text: str) -> float:
    """Score of a trusted ``text`` by the ratio that all other trusted documents give.

    ``trusted`` are the counts with those of ``text``; ``raw`` is the share of each
    bucket in the corpus.
    """
    found = hashed_trigrams(text)
    if not text or not len(found):
        return 0.0
    # A text that is not among the trusted ones may have more trigrams than they do.
    others = np.maximum(trusted[found] - np.bincount(found)[found], 0)
    total = max(trusted.sum() - len(found), 0) + PRIOR_TRIGRAMS
    return float(np.log((others / raw[found] + PRIOR_TRIGRAMS) / total).mean())


@dataclass(frozen=True)
class QualityModel:
    """Log ratio of each trigram bucket, and the score from which documents are kept."""

    weights: np.ndarray
    threshold: float


def fit_quality_model(docs: DataFrame, trusted: DataFrame, text: str = "text") -> QualityModel:
    """Compare all trusted documents with the whole corpus.

    ``trusted`` holds the ``doc_id`` of documents known to be good. All of them count
    for the ratio and for the threshold. So that no document is judged by its own
    trigrams, the threshold takes the score that each of them gets from the ratio of
    all others. Without trusted documents every document passes.
    """
    known = stored(trusted.select("doc_id").filter("doc_id is not null").distinct(), "trusted-ids")
    texts = docs.select("doc_id", text)
    raw = trigram_counts(texts, text)
    # The list may be too long to be sent to every task, so the texts move, but only once.
    good = trigram_counts(texts.join(known.hint("shuffle_hash"), "doc_id", "left_semi"), text)
    shares = corpus_shares(raw)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, values in text_slices(batches, text):
            scores = [score_without_own(good, shares, x) for x in values]
            yield with_arrays(batch.select(["doc_id"]), score=pa.array(scores, pa.float64()))

    # All texts get a score, so that this join moves numbers instead of texts.
    scores = texts.mapInArrow(score, with_fields(docs.select("doc_id"), "score double"))
    scores = stored(scores.join(known, "doc_id", "left_semi").select("score"), "trusted-scores")
    found = exact_quantiles(scores.withColumn("all", F.lit(0)), "all", "score", [TRUSTED_LOSS])
    threshold = found[0][TRUSTED_LOSS] if found else float("-inf")
    return QualityModel(log_ratios(good, raw), threshold)


def apply_quality_rules(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add the counts, ``quality_score``, ``base_failed`` and ``kept`` to every document.

    Counts: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with
    a word that equal an earlier one) and ``n_repeat_words``. A null text has no
    words and fails, as any text under ``MIN_WORDS`` words does.
    """
    docs = docs.drop(*COUNTS, "quality_score", "base_failed", "kept")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, text):
            counts = np.array([text_counts(x) for x in texts], np.int64).reshape(-1, len(COUNTS))
            scores = pa.array([ratio_score(model.weights, x) for x in texts], pa.float64())
            columns = {name: pa.array(counts[:, at]) for at, name in enumerate(COUNTS)}
            yield with_arrays(batch, **columns, quality_score=scores)

    measured = docs.mapInArrow(
        measure, with_fields(docs, *(f"{name} long" for name in COUNTS), "quality_score double")
    )
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    return measured.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality_score") >= model.threshold)
    )
