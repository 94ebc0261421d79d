"""Places where texts still hold listed values, in whatever spelling.

Case, accents, spaces and punctuation don't count: a value is found where whole words,
written together, equal the value's words written together. Each text offers every run of
whole words that is as long as some value and shares its hash; an equality join then finds
the values.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = regex.compile(r"[\p{L}\p{Nd}\p{M}]+")
MARKS = regex.compile(r"\p{M}+")
# Words of a text whose runs are counted at a time.
SLICE_WORDS = 1 << 14

# Hashes of runs are sums of letters times powers of an odd factor, so that the hash of any run
# follows from two sums over its text.
FACTOR = 0x9E3779B97F4A7C15
UNFACTOR = pow(FACTOR, -1, 1 << 64)
# Bits of the table of known hashes: for each value, and at most (as powers of two).
BITS_PER_VALUE = 16
LEAST_BITS, MOST_BITS = 16, 30

# An @ between letters or digits, and stretches that may be phone numbers.
AT_SIGN = r"(?<=[\\p{L}\\p{Nd}])@(?=[\\p{L}\\p{Nd}])"
PHONE_STRETCH = r"[0-9 +.()-]++"
PHONE_DIGITS = 7


def plain_words(text: str | None) -> list[str]:
    """Lower-case words without accents."""
    words = WORD.findall(unicodedata.normalize("NFKD", text or "").lower())
    return [word for word in (MARKS.sub("", word) for word in words) if word]


def written_together(values: Column) -> Column:
    """The words of each value without anything between them; empty if it has none."""

    def join(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: "".join(plain_words(text)))

    return F.pandas_udf(join, "string")(values)


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


def _letter_sums(text: str) -> np.ndarray:
    """Sum of the letters before each place, each times the power of ``FACTOR`` for its place."""
    letters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    return np.append(np.uint64(0), np.cumsum(letters * _powers(FACTOR, len(letters)), dtype=np.uint64))


def _table_places(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two bits that stand for each hash in a table of two to the power of ``bits``."""
    mixed = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    return mixed >> np.uint64(64 - bits), mixed & np.uint64((1 << bits) - 1)


def _hash_table(values: DataFrame, bits: int) -> np.ndarray:
    """Bytes whose bits are set where a value's hash points to."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [_letter_sums(value)[-1] for value in batch.column(0).to_pylist()]
            both = np.concatenate(_table_places(np.array(sums, np.uint64), bits)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(both >> 3), pa.array(1 << (both & 7))], names=["at", "bit"]
            )

    filled = values.select("found").mapInArrow(places, "at long, bit long").groupBy("at")
    found = filled.agg(F.bit_or("bit").alias("byte")).toArrow()
    table = np.zeros(1 << bits - 3, np.uint8)
    table[found["at"].to_numpy()] = found["byte"].to_numpy()
    return table


def _word_runs(text: str, lengths: np.ndarray, table: np.ndarray) -> Iterator[Counter]:
    """Runs of whole words with one of ``lengths`` and a hash in ``table``, counted per stretch."""
    bits = len(table).bit_length() + 2
    words = plain_words(text)
    joined = "".join(words)
    ends = np.cumsum([len(word) for word in words], dtype=np.int64)
    starts = np.append(0, ends)[:-1]
    is_end = np.zeros(len(joined) + lengths.max(initial=0) + 1, dtype=bool)
    is_end[ends] = True
    for at in range(0, len(words), SLICE_WORDS):
        part = starts[at : at + SLICE_WORDS]
        first = part[0]
        sums = _letter_sums(joined[first : part[-1] + lengths.max(initial=0)])
        back = _powers(UNFACTOR, part[-1] - first + 1)
        found: Counter = Counter()
        for length in lengths.tolist():
            here = part[is_end[part + length]]
            places = here - first
            hashes = (sums[places + length] - sums[places]) * back[places]
            one, two = _table_places(hashes, bits)
            known = table[one >> np.uint64(3)] >> (one & np.uint64(7)).astype(np.uint8)
            known &= table[two >> np.uint64(3)] >> (two & np.uint64(7)).astype(np.uint8)
            found.update(joined[start : start + length] for start in here[known & 1 == 1].tolist())
        if found:
            yield found


def find_values(texts: DataFrame, values: DataFrame) -> DataFrame:
    """``vlog_id, found, n``: how often each text holds each value.

    ``texts`` has ``vlog_id, text``, ``values`` the distinct values in a column ``found``,
    made by :func:`written_together`. Repeated texts are counted again.
    """
    lengths = values.groupBy(F.char_length("found").alias("length")).count().collect()
    wanted = np.array(sorted(row[0] for row in lengths), dtype=np.int64)
    bits = (BITS_PER_VALUE * sum(row[1] for row in lengths)).bit_length()
    table = _hash_table(values, min(max(bits, LEAST_BITS), MOST_BITS))
    shared = values.sparkSession.sparkContext.broadcast(table)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for vlog_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                for counted in _word_runs(text, wanted, shared.value):
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([vlog_id] * len(counted), pa.string()),
                            pa.array(counted.keys(), pa.string()),
                            pa.array(counted.values(), pa.int64()),
                        ],
                        names=["vlog_id", "found", "n"],
                    )

    offered = texts.select("vlog_id", "text").mapInArrow(runs, "vlog_id string, found string, n long")
    return offered.join(values, "found", "left_semi").groupBy("vlog_id", "found").agg(F.sum("n").alias("n"))


def count_unlisted(texts: DataFrame) -> DataFrame:
    """``vlog_id, kind, n``: what looks like an e-mail address or a phone number, listed or not."""
    digits = "length(regexp_replace(x, '[^0-9]', ''))"
    stretches = f"regexp_extract_all(text, '{PHONE_STRETCH}', 0)"
    phones = f"size(filter({stretches}, x -> {digits} >= {PHONE_DIGITS}))"
    kinds = f"stack(2, 'any_email', regexp_count(text, '{AT_SIGN}'), 'any_phone', {phones}) AS (kind, n)"
    return texts.selectExpr("vlog_id", kinds).filter("n > 0")
