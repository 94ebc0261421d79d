"""Packing token sequences into as few fixed-size training sequences as possible.

Documents longer than the capacity are cut; what is left is bin packing. It is
solved by a grouping genetic algorithm: a solution is a set of bins, and
crossover carries whole well-filled bins from one parent into the other, drops
the bins that now hold an item twice and places the displaced items by best
fit. Blocks of items evolve apart from each other, each on several islands that
pass their best solution to a neighbour between epochs. The emptiest bins of each
block go on to a later level, where fewer blocks share them, so that no task ever
holds more than a block and little is lost at block borders.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from heapq import nsmallest
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traitlens.llm.arrow_batches import free_name
from traitlens.session import stored

CAPACITY = 1024
BLOCK_ITEMS = 8192
ISLANDS = 3
EPOCHS = 2
POPULATION = 6
GENERATIONS = 12
# One in so many bins of a block may go on to the next level.
LOOSE_SHARE = 8

# A bin is the sum of its items' sizes and the list of its items.
Bins = list[tuple[int, list[int]]]


def cut_into_pieces(docs: DataFrame, end_token: int, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of each document's ``token_ids`` and its end token.

    Adds ``piece`` (from 0), ``start`` and ``length`` in tokens and ``piece_ids``.
    Only documents over ``capacity`` are cut: all pieces but the first are full.
    Null ids give one row with a null ``piece``.
    """
    end = end_token.to_bytes(4, "little").hex()
    total = "(octet_length(token_ids) div 4)"
    first = f"(({total} - 1) % {capacity} + 1)"
    return (
        docs.withColumn("token_ids", F.expr(f"concat(token_ids, X'{end}')"))
        .withColumn("piece", F.expr(f"explode_outer(sequence(0, cast(({total} - 1) div {capacity} as int)))"))
        .withColumn(
            "start",
            F.expr(f"if(piece = 0, 0L, cast({first} + (piece - 1) * {capacity} as long))"),
        )
        .withColumn("length", F.expr(f"cast(if(piece = 0, {first}, {capacity}) as long)"))
        .withColumn(
            "piece_ids",
            F.expr("substring(token_ids, cast(start * 4 + 1 as int), cast(length * 4 as int))"),
        )
        .drop("token_ids")
    )


class _Packer:
    """Best-fit placement and the genetic operators over one block's item sizes."""

    def __init__(self, sizes: list[int], capacity: int, seed: int):
        self.sizes = sizes
        self.total = sum(sizes)
        self.capacity = capacity
        self.random = np.random.default_rng(seed)

    def place(self, items: Iterable[int], bins: Bins) -> Bins:
        """Put ``items``, largest first, each into the fullest bin that still takes it."""
        by_room: list[list[int]] = [[] for _ in range(self.capacity + 1)]
        rooms = 0  # bit r is set while some bin has room r left
        for at, (filled, _) in enumerate(bins):
            room = self.capacity - filled
            if room:
                by_room[room].append(at)
                rooms |= 1 << room
        for item in sorted(items, key=self.sizes.__getitem__, reverse=True):
            size = self.sizes[item]
            fitting = rooms >> size
            if fitting:
                room = size + (fitting & -fitting).bit_length() - 1
                at = by_room[room].pop()
                if not by_room[room]:
                    rooms &= ~(1 << room)
                filled, members = bins[at]
                members.append(item)
                bins[at] = filled + size, members
            else:
                room, at = self.capacity, len(bins)
                bins.append((size, [item]))
            if room > size:
                by_room[room - size].append(at)
                rooms |= 1 << (room - size)
        return bins

    def fitness(self, bins: Bins) -> tuple[int, int]:
        """Fewer bins first; among equals, room gathered in few bins."""
        return -len(bins), sum(filled * filled for filled, _ in bins)

    def cross(self, receiver: Bins, donor: Bins) -> Bins:
        """A child of ``receiver`` with about half of the donor's best-filled bins."""
        ranked = sorted(donor, key=itemgetter(0), reverse=True)[: max(1, len(donor) * 2 // 3)]
        chosen = self.random.random(len(ranked)) < 0.5
        injected = [(filled, members.copy()) for (filled, members), take in zip(ranked, chosen) if take]
        present = {i for _, members in injected for i in members}
        child, displaced = injected, []
        for filled, members in receiver:
            if present.isdisjoint(members):
                child.append((filled, members.copy()))
            else:
                displaced += [i for i in members if i not in present]
        return self.open_emptiest(child, displaced)

    def open_emptiest(self, bins: Bins, displaced: list[int]) -> Bins:
        """Empty the bins with most room, and a few others, and place their items anew."""
        order = nsmallest(4, range(len(bins)), key=lambda at: bins[at][0])
        emptied = {*order, *self.random.choice(len(bins), min(8, len(bins)), replace=False).tolist()}
        displaced = displaced + [i for at in emptied for i in bins[at][1]]
        return self.place(displaced, [x for at, x in enumerate(bins) if at not in emptied])

    def is_best(self, bins: Bins) -> bool:
        """True if no solution can have fewer bins."""
        return (len(bins) - 1) * self.capacity < self.total

    def evolve(self, elites: list[Bins], population: int, generations: int) -> Bins:
        """The best solution after some generations, begun from ``elites``.

        Full bins are what crossover would keep, so only the others evolve, with
        as many full ones to trade items with.
        """
        if len(elites) > 1:
            elites = [*elites, self.cross(*elites[:2])]
        best = max(elites, key=self.fitness) if elites else self.place(range(len(self.sizes)), [])
        if self.is_best(best):
            return best
        full = [one for one in best if one[0] == self.capacity]
        core = [one for one in best if one[0] < self.capacity]
        full = [full[at] for at in self.random.permutation(len(full))]
        core, full = core + full[: len(core)], full[len(core) :]
        items = [i for _, members in core for i in members]
        people = [core]
        while len(people) < population:
            first = set(self.random.permutation(items)[: len(items) // 4].tolist())
            rest = [i for i in items if i not in first]
            people.append(self.place(rest, self.place(first, [])))
        for _ in range(generations):
            people.sort(key=self.fitness, reverse=True)
            if self.is_best(full + people[0]):
                break
            pairs = self.random.integers(0, population // 2, (population // 2, 2))
            people[-len(pairs) :] = [self.cross(people[a], people[b]) for a, b in pairs]
        return full + max(people, key=self.fitness)


def _labels(bins: Bins, count: int) -> bytes:
    label = np.zeros(count, np.int32)
    for at, (_, members) in enumerate(bins):
        label[members] = at
    return label.tobytes()


def _bins(labels: bytes, sizes: list[int]) -> Bins:
    label = np.frombuffer(labels, np.int32)
    order = np.argsort(label, kind="stable")
    ends = np.flatnonzero(np.diff(label[order])) + 1
    members = [part.tolist() for part in np.split(order, ends)]
    return [(sum(map(sizes.__getitem__, part)), part) for part in members]


_STATE = "block long, island int, items binary, sizes binary, solution binary, bins int"
_STATE_ARROW = pa.schema(
    {
        "block": pa.int64(),
        "island": pa.int32(),
        "items": pa.binary(),
        "sizes": pa.binary(),
        "solution": pa.binary(),
        "bins": pa.int32(),
    }
)


def _pack_level(
    items: DataFrame,
    blocks: int,
    level: int,
    capacity: int,
    islands: int,
    epochs: int,
    population: int,
    generations: int,
) -> DataFrame:
    """Pack (item, size) rows in ``blocks`` groups.

    Adds bin, place and whether the bin is ``loose``, one of its block's emptiest.
    """

    def evolved(row: dict, elites: list[bytes], epoch: int) -> dict:
        sizes = np.frombuffer(row["sizes"], np.int32).tolist()
        seed = [level, row["block"], row["island"], epoch]
        packer = _Packer(sizes, capacity, seed)
        bins = packer.evolve([_bins(x, sizes) for x in elites], population, generations)
        return row | {"solution": _labels(bins, len(sizes)), "bins": len(bins)}

    def first_epoch(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.sort_by("item")  # every island of a block numbers its items alike
        row = {
            "block": key[0].as_py(),
            "island": key[1].as_py(),
            "items": group.column("item").to_numpy().astype(np.int64).tobytes(),
            "sizes": group.column("size").to_numpy().astype(np.int32).tobytes(),
        }
        return pa.Table.from_pylist([evolved(row, [], 0)], _STATE_ARROW)

    def next_epoch(epoch: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    elites = [row["solution"], row.pop("migrant")]
                    yield pa.RecordBatch.from_pylist([evolved(row, elites, epoch)], _STATE_ARROW)

        return run

    state = stored(
        items.withColumn("block", F.expr(f"pmod(xxhash64(item, {level}), {blocks}L)"))
        .withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))))
        .groupBy("block", "island")
        .applyInArrow(first_epoch, _STATE),
        "packing-state",
    )
    for epoch in range(1, epochs):
        migrants = state.select(
            "block",
            F.expr(f"(island + 1) % {islands}").alias("island"),
            F.col("solution").alias("migrant"),
        )
        state = stored(
            state.join(migrants, ["block", "island"]).mapInArrow(next_epoch(epoch), _STATE),
            "packing-state",
        )
    best = state.groupBy("block").agg(F.min(F.struct("bins", "island")).alias("best"))
    winners = state.join(
        best.select("block", F.col("best.island").alias("island")), ["block", "island"]
    )

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                item = np.frombuffer(row["items"], np.int64)
                size = np.frombuffer(row["sizes"], np.int32).astype(np.int64)
                label = np.frombuffer(row["solution"], np.int32).astype(np.int64)
                order = np.lexsort((item, label))
                item, size, label = item[order], size[order], label[order]
                before = np.cumsum(size) - size
                first = np.searchsorted(label, label)
                filled = np.bincount(label, size)
                emptiest = np.argsort(filled, kind="stable")[: max(1, len(filled) // LOOSE_SHARE)]
                loose = np.zeros(len(filled), bool)
                loose[emptiest] = filled[emptiest] < capacity
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(item),
                        pa.array(size),
                        pa.array((row["block"] << 32) + label),
                        pa.array(before - before[first]),
                        pa.array(loose[label]),
                    ],
                    names=["item", "size", "bin", "place", "loose"],
                )

    return stored(
        winners.mapInArrow(placed, "item long, size long, bin long, place long, loose boolean"),
        "packing-bins",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    block_items: int = BLOCK_ITEMS,
    islands: int = ISLANDS,
    epochs: int = EPOCHS,
    population: int = POPULATION,
    generations: int = GENERATIONS,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    The pieces of a sequence lie from offset 0 without gaps. Repeated rows are
    pieces of their own. An empty table gives an empty table.
    """
    pieces = pieces.drop("sequence_id", "offset")
    own = free_name(pieces, "_item")
    pieces = stored(pieces.withColumn(own, F.monotonically_increasing_id()), "pieces")
    open_items = pieces.filter(F.col("length") < capacity).select(
        F.col(own).alias("item"), F.col("length").cast("int").alias("size")
    )
    packed, level = [], 0
    count = open_items.count()
    while count:
        blocks = -(-count // block_items)
        bins = _pack_level(
            open_items, blocks, level, capacity, islands, epochs, population, generations
        )
        left = 0 if blocks == 1 else bins.filter("loose").count()
        if 2 * left > count:  # too few bins in a block to gain from sharing them
            left = 0
        packed.append(
            (bins.filter("not loose") if left else bins).select(
                F.col("item").alias(own),
                (F.col("bin") * 64 + level).alias("sequence_id"),
                F.col("place").alias("offset"),
            )
        )
        open_items = bins.filter("loose").select("item", F.col("size").cast("int").alias("size"))
        count, level = left, level + 1
    whole = pieces.filter(F.col("length") == capacity).withColumns(
        {"sequence_id": -1 - F.col(own), "offset": F.lit(0).cast("long")}
    )
    for placed in packed:
        whole = whole.unionByName(pieces.join(placed, own))
    return whole.drop(own)
