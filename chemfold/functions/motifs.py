"""Counts of the elements, rings and neighbourhoods of many compounds at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def _numbers(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False).astype(np.int64)


def _later(first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every entry with each that follows ``first`` before ``end``: the entry's position, and the follower."""
    n = end - first - 1
    entry = np.repeat(np.arange(len(first)), n)
    return entry, first[entry] + 1 + np.arange(len(entry)) - np.repeat(np.cumsum(n) - n, n)


def _counts(el: pa.Array, near: pa.Array, rings: pa.Array, ring_aromatic: pa.Array) -> pa.Array:
    sizes, n_rings = _numbers(el.value_lengths()), _numbers(rings.value_lengths())
    first, row = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(el)), sizes)
    symbols = el.flatten().dictionary_encode()
    names = np.array(sorted(symbols.dictionary.to_pylist()), object)
    element = np.searchsorted(names, symbols.dictionary.to_numpy(zero_copy_only=False))[_numbers(symbols.indices)]
    degree = _numbers(near.flatten().value_lengths())
    atom = np.repeat(np.arange(len(row)), degree)
    neighbour = element[_numbers(near.flatten().flatten().field("v")) + first[row[atom]]]
    end = np.cumsum(degree)[atom]
    one, two = _later(np.arange(len(atom)), end)
    pair, three = _later(two, end[two])

    found, labels = [(row, element)], ["element:" + name for name in names]

    def add(rows: np.ndarray, codes: np.ndarray, label) -> None:
        distinct, number = np.unique(codes, return_inverse=True)
        found.append((rows, number + len(labels)))
        labels.extend(map(label, distinct.tolist()))

    for edges in ([one, two], [one[pair], two[pair], three]):
        around = np.sort(np.stack([neighbour[edge] for edge in edges]), 0)
        size = (max(len(names), 1),) * (len(edges) + 1)

        def label(code: int) -> str:
            centre, *others = (names[i] for i in np.unravel_index(code, size))
            return f"neighborhood:{centre}({','.join(others)})"
        add(row[atom[edges[0]]], np.ravel_multi_index((element[atom[edges[0]]], *around), size), label)
    ring_row, ring_size = np.repeat(np.arange(len(el)), n_rings), _numbers(rings.flatten().value_lengths())
    aromatic = ring_aromatic.flatten().to_numpy(zero_copy_only=False).astype(bool)
    add(ring_row, ring_size, "ring:{}".format)
    add(ring_row[aromatic], ring_size[aromatic], "ring:{}a".format)

    rows, number = map(np.concatenate, zip(*found))
    entries, n = np.unique(rows * max(len(labels), 1) + number, return_counts=True)
    of_row, number = np.divmod(entries, max(len(labels), 1))
    return pa.MapArray.from_arrays(pa.array(np.searchsorted(of_row, np.arange(len(el) + 1)), pa.int32()),
                                   pa.array(labels, pa.string()).take(pa.array(number)), pa.array(n, pa.float64()))


def motif_counts(g: Column) -> Column:
    """``map<'kind:pattern', count>`` of a column of prepared graphs, for the motifs of structural keys other than paths.

    These are atoms by element, hydrogens included; rings by size, and again with an ``a`` where aromatic; and
    ``X(Y,Z)`` and ``X(Y,Z,W)`` for every atom and set of 2 or 3 of its heavy neighbours.
    """
    # Otherwise Spark may copy the call into the expressions that read its result, where it can't run.
    counts = F.arrow_udf(_counts, "map<string,double>").asNondeterministic()
    return counts(g["el"], g["nbr"], g["rings"], g["ring_aromatic"])
