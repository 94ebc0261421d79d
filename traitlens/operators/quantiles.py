"""Exact quantiles per group without gathering a group into one task.

``percentile`` (exact) keeps every value of a group in one aggregation
buffer, which breaks when one group holds billions of rows. Here the order
statistics a quantile needs are located by histogram refinement: each round is
one grouped count over equal-width buckets of the current search interval,
after which the interval shrinks to the one bucket holding the wanted rank.
Once an interval holds at most ``max_collect`` values those few values are
fetched and the exact order statistic is read off. Quantiles use linear
interpolation between order statistics at position ``1 + q (n - 1)``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class _Request:
    group: object
    rank: int  # 1-based rank wanted within the group
    lo: float
    hi: float
    below: int  # values of the group strictly below ``lo``
    inside: int  # values of the group within [lo, hi]
    value: float | None = None


def _group_match(group_col: str, g) -> Column:
    return F.col(group_col).isNull() if g is None else F.col(group_col) == F.lit(g)


def exact_quantiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    probs: list[float],
    bins: int = 1024,
    max_collect: int = 1_000,
) -> dict[object, dict[float, float | None]]:
    """``{group: {q: quantile}}`` over the non-null values of each group."""
    data = df.select(group_col, F.col(value_col).cast("double").alias("v")).filter(
        F.col("v").isNotNull() & ~F.isnan("v")
    )
    stats = data.groupBy(group_col).agg(
        F.count(F.lit(1)).alias("n"), F.min("v").alias("mn"), F.max("v").alias("mx")
    ).collect()
    requests: dict[tuple, _Request] = {}
    result: dict[object, dict[float, float | None]] = {}
    plan: dict[object, list[tuple[float, int, int, float]]] = {}
    for r in stats:
        g, n = r[group_col], int(r["n"])
        result[g] = {}
        plan[g] = []
        for q in probs:
            h = 1.0 + q * (n - 1)
            lo_rank, hi_rank = int(math.floor(h)), int(math.ceil(h))
            plan[g].append((q, lo_rank, hi_rank, h - lo_rank))
            for k in (lo_rank, hi_rank):
                requests.setdefault((g, k), _Request(g, k, r["mn"], r["mx"], 0, n))
    pending = [q for q in requests.values() if q.value is None]
    while pending:
        small = [q for q in pending if q.inside <= max_collect or q.lo == q.hi]
        for q in small:
            if q.lo == q.hi:
                q.value = q.lo
        fetch = [q for q in small if q.value is None]
        if fetch:
            cond = F.lit(False)
            for q in fetch:
                cond = cond | (_group_match(group_col, q.group) & F.col("v").between(q.lo, q.hi))
            rows = data.filter(cond).collect()
            for q in fetch:
                vals = sorted(
                    x["v"]
                    for x in rows
                    if x[group_col] == q.group and q.lo <= x["v"] <= q.hi
                )
                q.value = vals[q.rank - q.below - 1]
        pending = [q for q in pending if q.value is None]
        if not pending:
            break
        ids = {id(q): k for k, q in enumerate(pending)}
        matches = []
        for q in pending:
            width = (q.hi - q.lo) / bins
            bucket = F.least(F.floor((F.col("v") - F.lit(q.lo)) / F.lit(width)), F.lit(bins - 1))
            cond = _group_match(group_col, q.group) & F.col("v").between(q.lo, q.hi)
            matches.append(F.when(cond, F.struct(F.lit(ids[id(q)]).alias("req"), bucket.alias("b"))))
        hist = (
            data.select(F.explode(F.array(*matches)).alias("m"), "v")
            .filter(F.col("m").isNotNull())
            .groupBy("m.req", "m.b")
            .agg(F.count(F.lit(1)).alias("c"), F.min("v").alias("mn"), F.max("v").alias("mx"))
            .collect()
        )
        buckets: dict[int, list] = {}
        for h in hist:
            buckets.setdefault(h["req"], []).append((h["b"], h["c"], h["mn"], h["mx"]))
        for q in pending:
            below = q.below
            for b, c, mn, mx in sorted(buckets[ids[id(q)]]):
                if below + c >= q.rank:
                    q.lo, q.hi, q.below, q.inside = mn, mx, below, c
                    break
                below += c
    for g, items in plan.items():
        for q, lo_rank, hi_rank, frac in items:
            a = requests[(g, lo_rank)].value
            b = requests[(g, hi_rank)].value
            result[g][q] = a + frac * (b - a)
    return result
