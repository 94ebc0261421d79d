"""SimHash near-duplicates by deletion-variant signatures.

Fingerprints of 64 bits are cut into so few segments that, of two fingerprints
within the allowed distance, one segment differs by one bit at most. Each
segment is indexed once for every bit with that bit left out, so the two meet in
an equality on one such variant. There, fingerprints are compared in full, and
only the links that hold a group together leave the task, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traitlens.llm.arrow_batches import text_slices, with_arrays, with_fields
from traitlens.llm.components import connected_components
from traitlens.session import stored

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint of a text's word shingles, A-Z taken as a-z; 0 without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    count = max(1, len(words) - shingle_words + 1)
    starts = np.concatenate(([0], ends[: count - 1] + 1)).tolist()
    stops = ends[-count:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        [digest(joined[a:b], HASH_SEED) for a, b in zip(starts, stops)], np.uint64, count
    )
    ones = np.zeros(64, np.int64)
    for at in range(0, count, 1 << 16):
        block = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def add_fingerprints(
    docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add ``simhash``, the fingerprint of each whole text as a signed long."""
    docs = docs.drop("simhash")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, text):
            values = np.array([simhash(x, shingle_words) for x in texts], np.uint64)
            yield with_arrays(batch, simhash=pa.array(values.view(np.int64)))

    return docs.mapInArrow(run, with_fields(docs, "simhash long"))


def segment_masks(max_distance: int) -> list[list[int]]:
    """For each segment, its bits but one, for each bit that can be left out."""
    segments = max_distance // 2 + 1
    edges = [64 * at // segments for at in range(segments + 1)]
    masks = []
    for low, high in zip(edges, edges[1:]):
        whole = (1 << high) - (1 << low)
        masks.append([whole & ~(1 << bit) for bit in range(low, high)])
    return masks


def _links(prints: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links that join the fingerprints of one bucket as all close pairs would.

    A fingerprint is compared only with those that no link has reached yet, so a
    dense group costs about one pass for each of its outliers.
    """
    links = []
    left = np.unique(prints.view(np.uint64))
    while len(left) > 1:
        root, left = left[0], left[1:]
        todo = [root]
        while todo and len(left):
            near = np.bitwise_count(left ^ todo.pop()) <= max_distance
            if near.any():
                reached = left[near].tolist()
                links += [(int(root), other) for other in reached]
                todo += [np.uint64(x) for x in reached]
                left = left[~near]
    return links


def close_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) between distinct ``simhash`` values that connect all close ones.

    Two values are connected by links exactly if a chain of values leads from one
    to the other with steps of at most ``max_distance`` bits.
    """
    masks = [mask for segment in segment_masks(max_distance) for mask in segment]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    variants = ", ".join(f"xxhash64({at}, simhash & {mask}L)" for at, mask in enumerate(signed))

    def bucket_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Buckets come one after another; one may go on in the next batch."""
        key = value = np.zeros(0, np.int64)
        for batch in batches:
            key = np.concatenate((key, batch.column("variant").to_numpy()))
            value = np.concatenate((value, batch.column("simhash").to_numpy()))
            done = int(np.searchsorted(key, key[-1])) if len(key) else 0
            yield linked(key[:done], value[:done])
            key, value = key[done:], value[done:]
        yield linked(key, value)

    def linked(key: np.ndarray, value: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1]))) if len(key) else key
        sizes = np.diff(np.append(starts, len(key)))
        two = starts[sizes == 2]
        near = np.bitwise_count((value[two] ^ value[two + 1]).view(np.uint64)) <= max_distance
        links = [np.stack((value[two][near], value[two + 1][near]), axis=1)]
        for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            found = _links(value[start : start + size], max_distance)
            if found:
                links.append(np.array(found, np.uint64).view(np.int64))
        pairs = np.concatenate(links) if len(key) else np.zeros((0, 2), np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"]
        )

    return (
        prints.select("simhash", F.expr(f"explode(array({variants}))").alias("variant"))
        .repartition("variant")
        .sortWithinPartitions("variant")
        .mapInArrow(bucket_links, "a long, b long")
        .distinct()
    )


def _with_roots(classes: DataFrame, max_distance: int) -> DataFrame:
    """Add ``root``, the same for all connected fingerprints, to one row per ``simhash``."""
    links = stored(close_fingerprints(classes, max_distance), "simhash-links")
    roots = connected_components(links)
    # Most fingerprints have no link and are components of their own.
    return classes.join(roots, classes.simhash == roots.node, "left").select(
        *classes.columns, F.coalesce("root", "simhash").alias("root")
    )


def near_duplicates(
    docs: DataFrame,
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """One row (doc_id, simhash, component_id) for each document.

    ``component_id`` is the smallest ``doc_id`` that a chain of close fingerprints
    reaches, the document's own included. Texts that are null, empty or without
    words have fingerprint 0 and are close to each other. Rows without a
    ``doc_id`` take part; a component of only such rows has a null id.
    """
    prints = stored(
        add_fingerprints(docs.select("doc_id", text), text, shingle_words).drop(text), "simhash"
    )
    classes = stored(prints.groupBy("simhash").agg(F.min("doc_id").alias("first")), "simhash-classes")
    rooted = _with_roots(classes, max_distance)
    smallest = stored(
        rooted.groupBy("root").agg(F.min("first").alias("component_id")), "simhash-components"
    )
    members = stored(rooted.join(smallest, "root").select("simhash", "component_id"), "simhash-members")
    return prints.join(members, "simhash").select("doc_id", "simhash", "component_id")


def one_of_each_group(
    docs: DataFrame,
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """The row with the smallest ``doc_id`` of each group of near-duplicates.

    Of rows that share this id, one stays. Rows without an id stay only if no row
    of their group has one, and then one of them.
    """
    # Numbers as names, so that the caller's columns may have any name.
    numbered = docs.toDF(*map(str, range(len(docs.columns)))).withColumn(
        "row", F.monotonically_increasing_id()
    )
    doc_id, text = (str(docs.columns.index(name)) for name in ("doc_id", text))
    rows = stored(add_fingerprints(numbered, text, shingle_words), "numbered-documents")
    # False comes before true, so a row with an id comes first.
    first = F.min(F.struct(F.col(doc_id).isNull(), doc_id, "row"))
    classes = stored(rows.groupBy("simhash").agg(first.alias("first")), "simhash-classes")
    kept = (
        _with_roots(classes, max_distance)
        .groupBy("root")
        .agg(F.min("first").alias("first"))
        .select(F.col("first.row").alias("row"))
    )
    return rows.join(kept, "row", "left_semi").drop("row", "simhash").toDF(*docs.columns)
