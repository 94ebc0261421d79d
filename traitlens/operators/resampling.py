"""Moments of many resamples of a table from two scans, whatever their number."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traitlens.operators.moments import Moments

ALL_ROWS = ""


def resampled_moments(
    df: DataFrame, columns: list[str], targets: list[str], members: str, resamples: int
) -> list[dict[str, Moments]]:
    """For each resample, the moments of ``columns`` over its rows.

    ``members`` is SQL for an array of ``resamples`` booleans, which say to which resamples
    a row belongs. Each result maps ``ALL_ROWS`` to the moments of all rows of the resample
    and every target to those of the rows where it is not null. ``targets`` are columns, too.

    Rows are centred on the means of the whole table and summed by which targets
    are null, so that each row is multiplied once for all its resamples. A task sends one
    partial result for each resample and pattern of nulls.
    """
    width = len(columns)
    means = df.agg(*(F.avg(f"`{c}`").alias(f"m{k}") for k, c in enumerate(columns))).first()
    centre = np.array([mean or 0.0 for mean in means])
    upper = np.triu_indices(width)
    at_targets = [columns.index(t) for t in targets]
    schema = "pattern long, resample long, sums array<double>, lowest array<double>"
    numbers = df.select(
        F.array(*(F.col(f"`{c}`").cast("double") for c in columns)).alias("x"),
        F.expr(members).alias("members"),
    )

    def result(found: dict[tuple[int, int], list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        if found:
            keys, parts = zip(*found.items())
            arrays = [pa.array([part[k] for part in parts], pa.list_(pa.float64())) for k in (0, 1)]
            numbers = [pa.array([key[k] for key in keys], pa.int64()) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays(
                [*numbers, *arrays], names=["pattern", "resample", "sums", "lowest"]
            )

    def merge(found: dict, key: tuple[int, int], sums: np.ndarray, lowest: np.ndarray) -> None:
        if key in found:
            found[key] = [found[key][0] + sums, np.minimum(found[key][1], lowest)]
        else:
            found[key] = [sums, lowest]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[int, int], list[np.ndarray]] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, width) - centre
            chosen = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(len(x), -1)
            known = ~np.isnan(x[:, at_targets])
            patterns = known @ (1 << np.arange(len(targets)))
            for pattern in np.unique(patterns).tolist():
                rows, weights = np.nan_to_num(x[patterns == pattern]), chosen[patterns == pattern]
                terms = np.hstack([np.ones((len(rows), 1)), rows, rows[:, upper[0]] * rows[:, upper[1]]])
                sums = weights.T.astype(float) @ terms
                for resample in np.flatnonzero(weights.any(axis=0)).tolist():
                    own = rows[weights[:, resample]]
                    lowest = np.append(own.min(axis=0), -own.max(axis=0))
                    merge(found, (pattern, resample), sums[resample], lowest)
        yield from result(found)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[int, int], list[np.ndarray]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                merge(found, (row["pattern"], row["resample"]), np.array(row["sums"]), np.array(row["lowest"]))
        yield from result(found)

    parts = numbers.mapInArrow(partial, schema).repartition("pattern", "resample")
    by_resample: dict[int, list] = defaultdict(list)
    for row in parts.mapInArrow(add_up, schema).collect():
        by_resample[row.resample].append(row)

    def moments(rows: list) -> Moments:
        if not rows:
            unknown = np.full(width, np.nan)
            return Moments(columns, 0, unknown, unknown, unknown, np.zeros((width, width)))
        rows = sorted(rows, key=lambda row: row.pattern)
        total = np.sum([row.sums for row in rows], axis=0)
        low, high = np.split(np.min([row.lowest for row in rows], axis=0), 2)
        n, mean = total[0], total[1 : width + 1] / total[0]
        products = np.zeros((width, width))
        products[upper] = total[width + 1 :]
        products = products + np.triu(products, 1).T - n * np.outer(mean, mean)
        return Moments(columns, int(n), mean + centre, low + centre, centre - high, products)

    return [
        {ALL_ROWS: moments(by_resample[b])}
        | {
            target: moments([row for row in by_resample[b] if row.pattern >> k & 1])
            for k, target in enumerate(targets)
        }
        for b in range(resamples)
    ]
