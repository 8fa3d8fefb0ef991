"""CATS2D and SHED of many compounds at once.

Distances are found from all atoms of a block of compounds together, one bond a step, in a table with a cell for
each two atoms of one compound.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 1 << 21  # pairs of atoms whose distances are found together


def _numbers(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False).astype(np.int64)


def _types(names: np.ndarray, charge, hydrogens, aromatic, one, other, order) -> dict[str, np.ndarray]:
    """Which atoms are of each type, as :func:`chemfold.functions.graph.atom_types` has them; bonds go from ``one`` to ``other``."""
    n = len(names)
    named = lambda *wanted: np.isin(names, wanted)
    having = lambda bonds: np.bincount(one[bonds], minlength=n) > 0
    oxygen, carbons = named("O")[other], ~having(~named("C")[other])
    acid = named("C", "S", "P") & having(oxygen & (order == 2)) & having(oxygen & (order == 1) & (hydrogens[other] > 0))
    types = {
        "A": named("O") | named("N") & (hydrogens == 0), "D": named("N", "O") & (hydrogens > 0),
        "L": named("Cl", "Br", "I") | named("C") & carbons | named("S") & carbons & (np.bincount(one, minlength=n) == 2),
        "N": (charge < 0) | acid, "P": (charge > 0) | named("N") & (hydrogens == 2), "R": aromatic,
    }
    return {name: of & ~named("H") for name, of in types.items()}


def atom_distances(sizes: np.ndarray, one: np.ndarray, other: np.ndarray, furthest: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All ordered pairs of different atoms that bonds connect, and their distance, up to ``furthest``."""
    n = int(sizes.sum())
    cell = np.repeat(np.cumsum(sizes ** 2) - sizes ** 2, sizes) + (np.arange(n) - np.repeat(np.cumsum(sizes) - sizes, sizes)) * np.repeat(sizes, sizes)
    cell -= np.repeat(np.cumsum(sizes) - sizes, sizes)  # so that cell[i] + j is the pair of i and j
    met = np.zeros(int((sizes ** 2).sum()), bool)
    met[cell + np.arange(n)] = True
    turn = np.zeros(len(met), np.int64)
    degree = np.bincount(one, minlength=n)
    edge = np.cumsum(degree) - degree
    start = end = np.arange(n)
    found, distance = [(start[:0], end[:0], start[:0])], 0
    while len(end) and (furthest is None or distance < furthest):
        distance += 1
        grown = degree[end]
        path = np.repeat(np.arange(len(end)), grown)
        start, end = start[path], other[np.arange(len(path)) + np.repeat(edge[end] - (np.cumsum(grown) - grown), grown)]
        new = ~met[cell[start] + end]
        start, end = start[new], end[new]
        pair = cell[start] + end
        turn[pair] = np.arange(len(pair))
        once = turn[pair] == np.arange(len(pair))  # two paths may reach an atom in the same step
        start, end = start[once], end[once]
        met[pair] = True
        found.append((start, end, np.full(len(end), distance)))
    return tuple(map(np.concatenate, zip(*found)))


def graph_blocks(columns: tuple[pa.Array, ...]) -> Iterator[tuple[pa.Array, ...]]:
    """The columns, of which the first has each compound's atoms, in blocks of about ``BLOCK`` pairs of atoms."""
    pairs = np.cumsum(_numbers(columns[0].value_lengths()) ** 2)
    cuts = [0, *(np.flatnonzero(np.diff(pairs // BLOCK)) + 1).tolist(), len(pairs)]
    for lo, hi in zip(cuts, cuts[1:]):
        yield tuple(column.slice(lo, hi - lo) for column in columns)


def _blocks(columns: tuple[pa.Array, ...], letters: str, furthest: int | None) -> Iterator[tuple[int, np.ndarray, dict, tuple]]:
    """For each block of compounds: their number, the compound and the types of each atom, and the distances."""
    for el, charge, near, hydrogens, aromatic in graph_blocks(columns):
        sizes = _numbers(el.value_lengths())
        row, first = np.repeat(np.arange(len(el)), sizes), np.cumsum(sizes) - sizes
        one = np.repeat(np.arange(len(row)), _numbers(near.flatten().value_lengths()))
        edges = near.flatten().flatten()
        other = _numbers(edges.field("v")) + first[row[one]]
        types = _types(el.flatten().to_numpy(zero_copy_only=False).astype(str), _numbers(charge.flatten()), _numbers(hydrogens.flatten()),
                       aromatic.flatten().to_numpy(zero_copy_only=False).astype(bool), one, other, _numbers(edges.field("o")))
        yield len(el), row, {name: types[name] for name in letters}, atom_distances(sizes, one, other, furthest)


def _pair_counts(n: int, row, types: dict, distances: tuple, last: int) -> Iterator[tuple[str, np.ndarray]]:
    """Per pair of types, a table of atom pairs by compound and distance; those beyond ``last`` count there, and an atom's own types at 0."""
    one, other, distance = distances
    at = row[one] * (last + 1) + np.minimum(distance, last)
    for a in types:
        from_a = types[a][one]
        for b in (b for b in types if b >= a):
            counts = np.bincount(at[from_a & types[b][other]], minlength=n * (last + 1)).reshape(n, last + 1) / (2 if a == b else 1)
            counts[:, 0] = np.bincount(row[types[a] & types[b]], minlength=n)
            yield f"{a}-{b}", counts


def _maps(keys: list[str], values: np.ndarray) -> pa.Array:
    """A map for each row of ``values`` of those that are not 0."""
    row, key = np.nonzero(values)
    return pa.MapArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(values) + 1)), pa.int32()), pa.array(keys).take(pa.array(key)), pa.array(values[row, key]))


def _whole(blocks: Iterator[pa.Array]) -> pa.Array:
    return pa.concat_arrays([pa.array([], pa.map_(pa.string(), pa.float64())), *blocks])


def _on_graphs(g: Column, fn: Callable[..., pa.Array]) -> Column:
    def mapped(el: pa.Array, charge: pa.Array, near: pa.Array, hydrogens: pa.Array, aromatic: pa.Array) -> pa.Array:
        return _whole(fn((el, charge, near, hydrogens, aromatic)))
    return F.arrow_udf(mapped, "map<string,double>")(g["el"], g["charge"], g["nbr"], g["hcount"], g["aromatic"])


def cats2d(g: Column, max_distance: int = 9) -> Column:
    """CATS2D of a column of prepared graphs, as :func:`chemfold.functions.graph.cats2d` has it."""
    def maps(columns: tuple[pa.Array, ...]) -> Iterator[pa.Array]:
        for block in _blocks(columns, "ADLNP", max_distance):
            pairs, counts = zip(*_pair_counts(*block, max_distance))
            yield _maps([f"{pair}:{d}" for pair in pairs for d in range(max_distance + 1)], np.concatenate(counts, 1))
    return _on_graphs(g, maps)


def shed(g: Column, max_distance: int = 20) -> Column:
    """SHED of a column of prepared graphs, as :func:`chemfold.functions.graph.shed` has it."""
    def maps(columns: tuple[pa.Array, ...]) -> Iterator[pa.Array]:
        for block in _blocks(columns, "ADLR", None):
            pairs, counts = zip(*_pair_counts(*block, max_distance))
            counts = np.stack(counts, 1)[:, :, 1:]
            total = counts.sum(2)
            share = counts / np.maximum(total, 1)[:, :, None]
            entropy = -(share * np.log(np.where(share > 0, share, 1))).sum(2)
            yield _maps(list(pairs), np.where(total > 0, np.exp(entropy), 0))
    return _on_graphs(g, maps)
