"""Alignment of two tokenizers over a corpus, with corpus-wide counts of every token pair.

The byte ranges of a byte-level BPE token and a sentencepiece token of one text
are linked where they overlap. How often two ids are linked in the whole corpus
is counted externally, so that no task holds the pairs of the corpus:

1. Tasks tokenise texts and gather pair-document records. Once enough are at
   hand, they are sorted by sentencepiece id, other id and document, split by a
   radix of the sentencepiece id and written as zstd-compressed runs.
2. Per radix, a heap merges the pairs of many runs and adds up their counts. Merging
   goes on in levels until one run is left. Since it lists all pairs of an id
   next to each other, it also yields the id's largest count.
3. The runs stream past the merged counts of their radix once more, and each
   record adds its share to its document.

A pair that stands in every document has one count for each run, not for each document.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from traitlens.llm.arrow_batches import text_slices
from traitlens.llm.tokens import ByteBpe
from traitlens.session import stored

# Links that a task gathers before it writes a run, and documents that a run covers at most.
RUN_LINKS = 6_000_000
RUN_DOCUMENTS = 1 << 20
# Parts into which runs are split by sentencepiece id.
RADIX = 16
# Runs that one task merges, or compares with the merged counts, at a time.
FAN_IN = 128

# Bits of a record: radix, sentencepiece id, byte-level id, document within the run.
ID_BITS, PLACE_BITS = 18, 22
PAIR_BITS = 2 * ID_BITS


def _packed(*columns: np.ndarray) -> bytes:
    """Whole numbers of equally long or different columns as one compressed block."""
    sizes = np.array([len(columns), *map(len, columns)], np.int64)
    whole = np.concatenate([sizes, *columns]).astype(np.int64)
    return zstandard.compress(whole.tobytes(), 1)


def _unpacked(block: bytes) -> list[np.ndarray]:
    whole = np.frombuffer(zstandard.decompress(block), np.int64)
    ends = 1 + whole[0] + np.cumsum(whole[1 : 1 + whole[0]])
    return np.split(whole, [1 + whole[0], *ends])[1:-1]


class TokenPair:
    """Two tokenizers, and how their tokens of the same texts overlap."""

    def __init__(self, vocabulary_json: str, piece_model: bytes):
        self._bpe = ByteBpe(vocabulary_json)
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self._bytes_a = self._bpe.plain_tokens()
        self._bytes_b = [self._piece_bytes(x) for x in range(self._pieces.get_piece_size())]
        if max(len(self._bytes_a), len(self._bytes_b)) > 1 << ID_BITS:
            raise ValueError(f"vocabularies may have {1 << ID_BITS} entries at most")
        self._sizes_a = np.array([len(x) for x in self._bytes_a])
        self._sizes_b = np.array([len(x) for x in self._bytes_b])
        # Every id as it is written inside a group and at the end of its side of the group.
        self._written = [b"%d%c" % (x, end) for x in range(len(self._bytes_a)) for end in b",|"]
        self._written += [b"%d%c" % (x, end) for x in range(len(self._bytes_b)) for end in b",;"]

    def _piece_bytes(self, piece: int) -> bytes:
        written = self._pieces.id_to_piece(piece)
        if self._pieces.is_byte(piece):
            return bytes([int(written[3:5], 16)])
        return written.replace("▁", " ").encode()

    def _tokens(self, texts: list[str]) -> Iterator[tuple[list[int], list[int], int]]:
        """Ids of both tokenizers and the number of bytes; none where the tokens differ from the text."""
        for text, b in zip(texts, self._pieces.encode(texts, num_threads=1)):
            whole = f" {text}".encode()
            a = self._bpe.encode_plain(f" {text}") if text else []
            alike = (
                text
                and b"".join(map(self._bytes_b.__getitem__, b)) == whole
                and b"".join(map(self._bytes_a.__getitem__, a)) == whole
            )
            yield (a, b, len(whole)) if alike else ([], [], 0)

    def align(self, texts: list[str]) -> tuple[dict[str, list], np.ndarray]:
        """Columns for every text, and one record (without its radix) for every link."""
        tokens = list(self._tokens(texts))
        n_a, n_b, n_bytes = (
            np.array(x, np.int64) for x in zip(*((len(a), len(b), size) for a, b, size in tokens))
        )
        a = np.fromiter((x for ids, _, _ in tokens for x in ids), np.int64, n_a.sum())
        b = np.fromiter((x for _, ids, _ in tokens for x in ids), np.int64, n_b.sum())
        del tokens
        # A link ends wherever a token of either side ends.
        a_ends, b_ends = np.zeros((2, n_bytes.sum()), bool)
        a_ends[np.cumsum(self._sizes_a[a]) - 1] = True
        b_ends[np.cumsum(self._sizes_b[b]) - 1] = True
        ends = np.flatnonzero(a_ends | b_ends)
        a_ends, b_ends = a_ends[ends], b_ends[ends]
        both_end = a_ends & b_ends
        text_ends = np.searchsorted(ends, np.cumsum(n_bytes))
        n_links = np.diff(text_ends, prepend=0)
        n_groups = np.diff(np.append(0, np.cumsum(both_end))[text_ends], prepend=0)
        linked_a = a[np.cumsum(a_ends) - a_ends]
        linked_b = b[np.cumsum(b_ends) - b_ends]
        texts_of_links = np.repeat(np.arange(len(texts)), n_links)
        records = (linked_b << ID_BITS | linked_a) << PLACE_BITS | texts_of_links

        # Groups one after the other, in each the ids of the first side, then those of the second.
        group = np.cumsum(both_end) - both_end
        last_a, last_b = both_end[a_ends], both_end[b_ends]
        a_through, b_through = (np.append(0, np.flatnonzero(x) + 1) for x in (last_a, last_b))
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + b_through[group[a_ends]]] = 2 * a + last_a
        order[np.arange(len(b)) + a_through[group[b_ends] + 1]] = (
            2 * (len(self._bytes_a) + b) + last_b
        )
        digests, start = [], 0
        for stop in np.cumsum(n_a + n_b).tolist():
            groups = b"".join(map(self._written.__getitem__, order[start:stop].tolist()))[:-1]
            digests.append(hashlib.sha256(groups).hexdigest() if groups else "")
            start = stop
        columns = {"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_links}
        return columns | {"groups_sha256": digests}, records


_LOADED: dict[tuple[str, bytes], TokenPair] = {}


def _loaded(*vocabularies) -> TokenPair:
    """One pair of tokenizers for each Python worker, which serves many tasks."""
    if vocabularies not in _LOADED:
        _LOADED.clear()
        _LOADED[vocabularies] = TokenPair(*vocabularies)
    return _LOADED[vocabularies]


def _run_pieces(links: list[np.ndarray]) -> Iterator[dict[str, object]]:
    """Split the links of a run by radix; each piece has its pairs, their counts and documents."""
    whole = np.concatenate(links)
    whole |= (whole >> PLACE_BITS + ID_BITS) % RADIX << PLACE_BITS + PAIR_BITS
    records, n_links = np.unique(whole, return_counts=True)
    radix = records >> PLACE_BITS + PAIR_BITS
    pairs = records >> PLACE_BITS & (1 << PAIR_BITS) - 1
    places = records & (1 << PLACE_BITS) - 1
    for part in np.unique(radix).tolist():
        at = slice(*np.searchsorted(radix, [part, part + 1]))
        distinct, first, n_texts = np.unique(pairs[at], return_index=True, return_counts=True)
        yield {
            "radix": part,
            "pairs": _packed(np.diff(distinct, prepend=0), np.add.reduceat(n_links[at], first)),
            "texts": _packed(n_texts, places[at], n_links[at]),
        }


def _merge(pieces: pa.Table) -> pa.Table:
    """Merge the sorted pairs of many runs by a heap and add up the counts of equal pairs."""

    def counted(block: bytes) -> Iterator[tuple[int, int]]:
        steps, counts = _unpacked(block)
        return zip(np.cumsum(steps).tolist(), counts.tolist())

    pairs: list[int] = []
    totals: list[int] = []
    latest = None
    for pair, count in heapq.merge(*map(counted, pieces.column("pairs").to_pylist())):
        if pair == latest:
            totals[-1] += count
        else:
            pairs.append(pair)
            totals.append(count)
            latest = pair
    return pa.table(
        {
            "radix": pieces.column("radix")[:1].combine_chunks(),
            "pairs": [_packed(np.diff(np.array(pairs), prepend=0), np.array(totals))],
        }
    )


def _count_pairs(pieces: DataFrame, runs: int) -> DataFrame:
    """``radix, pairs``: one run for each radix with the corpus-wide count of every pair."""
    level = pieces.select("radix", "pairs", F.col("run").alias("member"))
    while True:
        groups = -(-runs // FAN_IN)
        merged = level.groupBy("radix", F.expr(f"pmod(xxhash64(member), {groups})")).applyInArrow(
            _merge, "radix int, pairs binary"
        )
        if groups == 1:
            return merged
        level = stored(merged.withColumn("member", F.monotonically_increasing_id()), "merged-runs")
        runs = groups


def _shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What every run's links add to its documents; the counts of a radix come before its runs."""
    pairs = totals = best = None
    for batch in batches:
        for row in batch.to_pylist():
            steps, counts = _unpacked(row["pairs"])
            keys = np.cumsum(steps)
            if row["run"] is None:
                pairs, totals = keys, counts
                _, first, n = np.unique(keys >> ID_BITS, return_index=True, return_counts=True)
                best = totals == np.repeat(np.maximum.reduceat(totals, first), n)
                continue
            n_texts, places, n_links = _unpacked(row["texts"])
            at = np.repeat(np.searchsorted(pairs, keys), n_texts)
            found, place = np.unique(places, return_inverse=True)
            n_best, count_sum = np.zeros((2, len(found)), np.int64)
            np.add.at(n_best, place, n_links * best[at])
            np.add.at(count_sum, place, n_links * totals[at])
            yield pa.RecordBatch.from_pydict(
                {
                    "run": np.full(len(found), row["run"]),
                    "place": found,
                    "n_best": n_best,
                    "count_sum": count_sum,
                }
            )


def align_tokenizers(
    docs: DataFrame, vocabulary_path: str, piece_model_path: str, text: str = "text"
) -> DataFrame:
    """Align the tokens that two tokenizers make of every text.

    ``vocabulary_path`` names a byte-level BPE ``tokenizer.json`` (side A, which
    gets a space before the text), ``piece_model_path`` a sentencepiece model that
    adds this space itself (side B); the driver reads both. Special tokens are
    plain text. Returns one row for each row of ``docs``, repeated rows included,
    with all columns but ``text`` and:

    - ``n_a``, ``n_b``: tokens of each side,
    - ``n_groups``: stretches between places where tokens of both sides end,
    - ``n_links``: pairs of tokens that share bytes,
    - ``n_best``: links whose id pair is the most frequent one of its B id, ties included,
    - ``count_sum``: sum over the links of their pair's count in all ``docs``,
    - ``groups_sha256``: digest of all groups, written as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts that a tokenizer changes, have no tokens:
    all numbers are 0 and the digest is an empty string.
    """
    context = docs.sparkSession.sparkContext
    with open(vocabulary_path, encoding="utf-8") as file, open(piece_model_path, "rb") as model:
        vocabularies = context.broadcast((file.read(), model.read()))
    added = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"]
    kept = [F.col(f"`{name}`") for name in docs.columns if name not in (text, *added)]
    rows = docs.select(F.struct(*kept).alias("row"), F.col(text).alias("text"))
    fields = [*(f"{x} long" for x in ("run", "place", *added[:4])), "groups_sha256 string"]
    fields += ["radix int", "pairs binary", "texts binary"]
    # Rows of texts lack the columns of runs, and the other way round.
    row_field = StructField("row", rows.schema["row"].dataType)
    schema = StructType([row_field, *StructType.fromDDL(", ".join(fields)).fields])
    names = schema.names

    def write_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _loaded(*vocabularies.value)
        run, places, links = TaskContext.get().partitionId() << 32, 0, []
        row_type = None

        def batch_of(size: int, columns: dict) -> pa.RecordBatch:
            types = dict.fromkeys(names, pa.int64()) | {
                "row": row_type,
                "groups_sha256": pa.string(),
                "radix": pa.int32(),
                "pairs": pa.binary(),
                "texts": pa.binary(),
            }
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(columns[x], types[x]) if x in columns else pa.nulls(size, types[x])
                    for x in names
                ],
                names=names,
            )

        def run_rows() -> pa.RecordBatch:
            pieces = list(_run_pieces(links))
            columns = {x: [piece[x] for piece in pieces] for x in ("radix", "pairs", "texts")}
            return batch_of(len(pieces), columns | {"run": [run] * len(pieces)})

        for batch, texts in text_slices(batches, "text"):
            row_type = batch.column("row").type
            columns, records = tokenizers.align(texts)
            place = np.arange(places, places + len(texts))
            yield batch_of(
                len(texts),
                columns | {"row": batch.column("row"), "run": [run] * len(texts), "place": place},
            )
            links.append(records + places)
            places += len(texts)
            if places >= RUN_DOCUMENTS or sum(map(len, links)) >= RUN_LINKS:
                if any(map(len, links)):
                    yield run_rows()
                run, places, links = run + 1, 0, []
        if any(map(len, links)):
            yield run_rows()

    written = stored(rows.mapInArrow(write_runs, schema), "pair-runs")
    texts = written.filter("place is not null")
    pieces = written.filter("place is null").select("radix", "run", "pairs", "texts")
    runs = pieces.select("run").distinct().count()
    parts = max(1, -(-runs // FAN_IN))
    counts = _count_pairs(pieces, max(1, runs)).selectExpr(
        "radix",
        "cast(null as long) as run",
        "pairs",
        "cast(null as binary) as texts",
        f"explode(sequence(0, {parts - 1})) as part",
    )
    shares = (
        pieces.withColumn("part", F.expr(f"cast(pmod(xxhash64(run), {parts}) as int)"))
        .unionByName(counts)
        .repartition("radix", "part")
        .sortWithinPartitions("radix", "part", F.asc_nulls_first("run"))
        .select("run", "pairs", "texts")
        .mapInArrow(_shares, "run long, place long, n_best long, count_sum long")
        .groupBy("run", "place")
        .agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    )
    return texts.join(shares, ["run", "place"], "left").select(
        "row.*",
        *added[:5],
        *(F.coalesce(x, F.lit(0)).alias(x) for x in ("n_best", "count_sum")),
    )
