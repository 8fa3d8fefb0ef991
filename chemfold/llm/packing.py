"""Packing pieces of documents into sequences of fixed capacity, leaving little room unused.

Pieces above a third of the capacity fit at most twice into a sequence, so they are matched: each, from
the longest down, with the longest one left that fits beside it.  Shorter pieces then go, from the longest
down, where the least room is left that suffices, and into new sequences when nothing suffices.

Where a piece goes depends on its length only, so the plan is made from the number of pieces of each
length, of which there are no more than the capacity, and is as good for all documents at once as for a
few.  It maps the n-th piece of a length to a sequence and an offset.  The pieces are numbered within
each length by the tasks that read them; sums over the tasks' counts make the numbers global.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chemfold.llm.text import stored
from chemfold.session import new_run_dir


class Plan:
    """Where the pieces of each length go.

    A row of ``steps`` places a run of pieces of one length: ``length, first`` (number of the run's first
    piece within its length), ``each`` (pieces in one sequence, side by side), ``sequence`` and ``offset`` of the first.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity, self.steps, self.n_sequences = capacity, [], 0
        self.placed: dict[int, int] = defaultdict(int)
        self.rooms: dict[int, list[tuple[int, int]]] = {}  # room left: runs of sequences (first, how many)
        self.sizes: list[int] = []  # keys of rooms, in order
        left = {n: c for n, c in counts.items() if c}
        self._match({n: c for n, c in left.items() if 3 * n > capacity})
        for length in sorted((n for n in left if 0 < 3 * n <= capacity), reverse=True):
            self._fill(length, left[length])
        if left.get(0):  # without tokens, so anywhere will do
            self._place(0, left[0], left[0], 0, 0)
            self.n_sequences = max(self.n_sequences, 1)

    def _place(self, length: int, n: int, each: int, sequence: int, offset: int) -> None:
        self.steps.append((length, self.placed[length], each, sequence, offset))
        self.placed[length] += n

    def _leave(self, room: int, first: int, n: int) -> None:
        if room and n:
            if room not in self.rooms:
                self.rooms[room] = []
                insort(self.sizes, room)
            self.rooms[room].append((first, n))

    def _open(self, n: int) -> int:
        self.n_sequences += n
        return self.n_sequences - n

    def _match(self, left: dict[int, int]) -> None:
        lengths = sorted(left)
        while lengths:
            long = lengths[-1]
            at = bisect_left(lengths, self.capacity - long + 1) - 1
            partner = lengths[at] if at >= 0 else None
            if partner is None or partner == long and left[long] == 1:
                partner = lengths[at - 1] if partner == long and at > 0 else None
            n = left[long] if partner is None else left[long] // 2 if partner == long else min(left[long], left[partner])
            first = self._open(n)
            self._place(long, n, 1, first, 0)
            left[long] -= n
            if partner is not None:
                self._place(partner, n, 1, first, long)
                left[partner] -= n
            self._leave(self.capacity - long - (partner or 0), first, n)
            lengths = [x for x in lengths if left[x]]

    def _fill(self, length: int, n: int) -> None:
        while n:
            at = bisect_left(self.sizes, length)
            if at == len(self.sizes):
                self._leave(self.capacity, self._open(-(-n // (self.capacity // length))), -(-n // (self.capacity // length)))
                continue
            room = self.sizes[at]
            first, wide = self.rooms[room].pop()
            if not self.rooms[room]:
                del self.rooms[room], self.sizes[at]
            each = room // length
            full = min(wide, n // each)
            if full:
                self._place(length, full * each, each, first, self.capacity - room)
                self._leave(room - each * length, first, full)
                n -= full * each
            if full < wide and n:  # fewer than one sequence takes
                self._place(length, n, n, first + full, self.capacity - room)
                self._leave(room - n * length, first + full, 1)
                n, full = 0, full + 1
            self._leave(room, first + full, wide - full)


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the task's number, and each row's number among the task's rows of the same length."""
    task, seen = TaskContext.get().partitionId(), np.zeros(0, np.int64)
    for batch in batches:
        length = batch["length"].to_numpy()
        counts = np.bincount(length, minlength=len(seen))
        seen = np.pad(seen, (0, len(counts) - len(seen)))
        order = np.argsort(length, kind="stable")
        nth = np.empty(len(length), np.int64)
        nth[order] = np.arange(len(length)) - (np.cumsum(counts) - counts)[length[order]]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(length), task)), pa.array(nth + seen[length])],
                                         [*batch.schema.names, "_task", "_nth"])
        seen = seen + counts


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, so that few sequences of ``capacity`` are used.

    ``pieces`` has a ``length``, from 0 to ``capacity``; other columns are kept, but for any named like the new
    ones.  The pieces of a sequence follow one another from offset 0 without gaps.  Repeated rows are packed
    one by one; an empty table gives an empty one.  Fails if a length is null or out of range.
    """
    root = new_run_dir(pieces.sparkSession, "packing")
    pieces = pieces.drop("sequence_id", "offset", "_task", "_nth").withColumn("length", F.when(
        F.col("length").between(0, capacity), F.col("length").cast("long")).otherwise(F.raise_error(F.lit(f"lengths must lie from 0 to {capacity}")).cast("long")))
    long = F.lit(0).cast("long")
    numbered = stored(pieces.mapInArrow(_numbered, pieces.withColumns({"_task": long, "_nth": long}).schema), f"{root}/numbered")
    counts = numbered.groupBy("length", "_task").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("_task")) - F.col("n")
    totals = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # a row for each length
    plan = Plan(totals, capacity)
    steps = numbered.sparkSession.sparkContext.broadcast(np.array(sorted(plan.steps), np.int64).reshape(-1, 5))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, each, sequence, offset = steps.value.T
        width = np.int64(1) << np.int64(48)  # more pieces than any length has
        for batch in batches:
            own, nth = batch["length"].to_numpy(), batch["_nth"].to_numpy() + batch["_before"].to_numpy()
            at = np.searchsorted(length * width + first, own * width + nth, "right") - 1
            behind = nth - first[at]
            new = {"sequence_id": sequence[at] + behind // each[at], "offset": offset[at] + behind % each[at] * own}
            kept = [n for n in batch.schema.names if n not in ("_task", "_nth", "_before")]
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in kept), *map(pa.array, new.values())], [*kept, *new])

    ready = numbered.join(counts.select("length", "_task", before.alias("_before")), ["length", "_task"]).select(*numbered.columns, "_before")
    return ready.mapInArrow(place, pieces.withColumns({"sequence_id": long, "offset": long}).schema)


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, length, ids``: the token ids of each sequence, for pieces that still have their ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    joined = F.aggregate("parts", F.lit(b""), lambda a, x: F.concat(a, x["ids"]))
    return (packed.groupBy("sequence_id").agg(parts.alias("parts"), F.sum("length").alias("length"))
            .select("sequence_id", "length", joined.alias("ids")))
