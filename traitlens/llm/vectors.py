"""Exact nearest neighbours by inner product with vector-approximation files.

Vectors are stored in blocks, each component also as a small cell number. A
query first scans the cells, which give an upper and a lower bound of its score
with every vector, and then reads exact vectors from the best upper bound on,
until no bound left can change the k best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from traitlens.session import stored

CELLS = 16
BLOCK_VECTORS = 4096
QUERY_BLOCK = 8192
# Blocks of vectors that one task scans after another for a block of queries.
GROUP_BLOCKS = 8
# Queries whose bounds are held at once, and exact vectors read at once.
QUERY_TILE, WAVE = 256, 64

_BLOCK = "ids binary, vectors binary, width int"


def _pack(ids: np.ndarray, vectors: np.ndarray) -> dict:
    return {"ids": ids.tobytes(), "vectors": vectors.tobytes(), "width": vectors.shape[1]}


def _unpack(row: dict) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(row["ids"], np.int64)
    return ids, np.frombuffer(row["vectors"], np.int64).reshape(len(ids), row["width"])


def vector_blocks(vectors: DataFrame, vec_id: str, embedding: str, scale: int, size: int) -> DataFrame:
    """Pack vectors, quantised to floor(scale * x), into rows of at most ``size``.

    Vectors of different lengths come in different blocks. Rows without an id
    or a vector, or with a null or non-finite component, are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[int, np.ndarray]]] = {}

        def block(rows: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
            ids = np.array([row[0] for row in rows], np.int64)
            return pa.RecordBatch.from_pylist(
                [_pack(ids, np.stack([row[1] for row in rows]))],
                pa.schema({"ids": pa.binary(), "vectors": pa.binary(), "width": pa.int32()}),
            )

        for batch in batches:
            for identity, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
                values = vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
                if not np.isfinite(values).all():
                    continue
                rows = waiting.setdefault(len(values), [])
                rows.append((identity, np.floor(scale * values).astype(np.int64)))
                if len(rows) == size:
                    yield block(waiting.pop(len(values)))
        for rows in waiting.values():
            yield block(rows)

    return (
        vectors.select(F.col(vec_id).cast("long"), embedding)
        .dropna()
        .mapInArrow(run, _BLOCK)
    )


class ApproximationFile:
    """One block of exact vectors with their cells."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.low = vectors.min(axis=0).astype(np.float64)
        self.step = np.ceil((vectors.max(axis=0) - self.low + 1) / CELLS)
        self.cells = ((vectors - self.low) // self.step).astype(np.uint8)

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bound of the inner product of each query with each vector."""
        exact = queries.astype(np.float64)
        at_low_edge = (exact * self.step) @ self.cells.T.astype(np.float64) + exact @ self.low[:, None]
        inside = self.step - 1  # how far a component may lie above its cell's lower edge
        slack = 1 + 1e-9 * np.abs(at_low_edge)
        return (
            at_low_edge + (np.minimum(exact, 0) @ inside)[:, None] - slack,
            at_low_edge + (np.maximum(exact, 0) @ inside)[:, None] + slack,
        )


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def search_block(
    file: ApproximationFile,
    query_ids: np.ndarray,
    queries: np.ndarray,
    found: list[tuple[np.ndarray, np.ndarray]],
    k: int,
) -> None:
    """Update ``found``, the k best (ids, scores) of each query, by one block of vectors."""
    for first in range(0, len(queries), QUERY_TILE):
        lower, upper = file.bounds(queries[first : first + QUERY_TILE])
        # A query's own id is no candidate, however many rows have it.
        lower[query_ids[first : first + QUERY_TILE, None] == file.ids] = -np.inf
        least = np.partition(lower, -k, axis=1)[:, -k] if len(file.ids) >= k else None
        for at, query in enumerate(range(first, min(first + QUERY_TILE, len(queries)))):
            ids, scores = found[query]
            floor = scores[-1] if len(ids) == k else -np.inf
            if least is not None:
                floor = max(floor, least[at])
            left = np.flatnonzero(upper[at] >= floor)
            left = left[np.argsort(-upper[at][left], kind="stable")]
            while len(left):
                wave, left = left[:WAVE], left[WAVE:]
                wave = wave[file.ids[wave] != query_ids[query]]
                exact = file.vectors[wave] @ queries[query]
                ids, scores = _best(
                    np.concatenate((ids, file.ids[wave])), np.concatenate((scores, exact)), k
                )
                if len(ids) == k and len(left) and upper[at][left[0]] < scores[-1]:
                    break
            found[query] = ids, scores


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    scale: int = 64,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, exactly.

    Returns (query_id, rank, vec_id, score) over components floor(scale * x).
    Ties go to the smaller id; a query's own id is no candidate. Only vectors as
    long as the query are compared. A query with fewer candidates has fewer rows.
    Repeated rows of a candidate are candidates each; scores must fit 64 bits.
    Rows that repeat a query's id ask once, with the smallest of their usable vectors.
    """
    queries = (
        queries.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).alias("embedding"))
        .filter("forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    files = stored(vector_blocks(vectors, vec_id, embedding, scale, BLOCK_VECTORS), "vector-blocks")
    asked = stored(
        vector_blocks(queries, "vec_id", "embedding", scale, QUERY_BLOCK)
        .withColumn("query_block", F.monotonically_increasing_id()),
        "query-blocks",
    )
    groups = max(1, -(-files.count() // GROUP_BLOCKS))
    scanned = files.withColumn("part", F.expr(f"pmod(xxhash64(ids), {groups})"))
    numbers = asked.select(F.col("query_block").alias("asked_by"), F.col("width").alias("_width"))
    # Every block of queries meets every block of vectors of its width once.
    scanned = scanned.join(numbers, scanned.width == numbers._width).drop("_width")
    asked = asked.withColumn("part", F.expr(f"explode(sequence(0L, {groups - 1}L))"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        results = []
        for block in left.to_pylist():
            query_ids, values = _unpack(block)
            found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(query_ids)
            for batch in right.to_batches(max_chunksize=1):
                file = ApproximationFile(*_unpack(batch.to_pylist()[0]))
                search_block(file, query_ids, values, found, k)
            counts = [len(ids) for ids, _ in found]
            results.append(
                pa.table(
                    {
                        "query_id": np.repeat(query_ids, counts),
                        "vec_id": np.concatenate([ids for ids, _ in found]),
                        "score": np.concatenate([scores for _, scores in found]),
                    }
                )
            )
        empty = pa.schema({"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()})
        return pa.concat_tables(results) if results else empty.empty_table()

    best = (
        asked.groupBy("query_block", "part")
        .cogroup(scanned.groupBy("asked_by", "part"))
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        best.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
