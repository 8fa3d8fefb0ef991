"""Prepared graphs of many compounds at once.

The graphs of a block of compounds are one large graph without links between compounds, so hydrogens, rings
and aromatic bonds are found for all of them by the same NumPy operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from chemfold.functions.graph import BOND_SYMBOLS, CHARGE_SHIFTED, DEFAULT_VALENCES, MAX_RING

BLOCK = 1 << 15  # atoms prepared together
BOND = pa.struct([("v", pa.int32()), ("o", pa.int32()), ("s", pa.string())])
SYMBOLS = pa.array(["~", *(BOND_SYMBOLS[order] for order in sorted(BOND_SYMBOLS))])
GRAPH_TYPE = ("struct<el:array<string>,charge:array<int>,heavy:array<int>,nbr:array<array<struct<v:int,o:int,s:string>>>,hcount:array<int>,"
              "in_ring:array<boolean>,aromatic:array<boolean>,rings:array<array<int>>,ring_aromatic:array<boolean>,n_bonds:int,n_aromatic:int>")


def _numbers(lists: pa.Array) -> np.ndarray:
    return lists.flatten().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)


def _sizes(lists: pa.Array) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(sizes))


def _lists(sizes: np.ndarray, values: pa.Array | np.ndarray, kind: pa.DataType | None = None) -> pa.Array:
    values = values if isinstance(values, pa.Array) else pa.array(values, kind)
    return pa.ListArray.from_arrays(pa.array(_offsets(sizes), pa.int32()), values)


def _hydrogens(names: list, element, charge, is_h, one, other, order) -> np.ndarray:
    """Explicit and implicit hydrogens of every atom, from the bonds as they are drawn (``one`` to ``other``, both ways)."""
    n = len(element)
    allowed = np.full((len(names), max(map(len, DEFAULT_VALENCES.values()))), np.inf)
    for i, name in enumerate(names):
        allowed[i, :len(DEFAULT_VALENCES.get(name, []))] = DEFAULT_VALENCES.get(name, [])
    named = lambda wanted: np.array([name in wanted for name in names], bool)[element]
    drawn = np.bincount(one, np.where(order == 4, 1.5, order), n)
    valences = allowed[element] + np.where(named(CHARGE_SHIFTED), charge, -np.abs(charge))[:, None]
    room = np.where(valences >= drawn[:, None], valences, np.inf).min(1) - drawn
    ringed = named(["O", "S"]) & (np.bincount(one, order == 4, n) > 0)
    implicit = np.where(np.isinf(room) | ringed, 0, np.floor(np.where(np.isinf(room), 0, room)))
    return np.where(is_h, 0, np.bincount(one, is_h[other], n) + implicit).astype(np.int32)


def _cycles(n: int, one: np.ndarray, other: np.ndarray) -> Iterator[np.ndarray]:
    """Simple cycles of 3 to ``MAX_RING`` atoms, a table for each size.

    A cycle is grown from its smallest atom, and of its two directions the one whose second atom is smaller is
    kept.  Atoms that lie on no cycle, such as those of side chains, are left out first.
    """
    on = np.bincount(one, minlength=n) >= 2
    while True:
        core = on[one] & on[other]
        left = on & (np.bincount(one[core], minlength=n) >= 2)
        if (left == on).all():
            break
        on = left
    degree, other = np.bincount(one[core], minlength=n), other[core]
    edge = np.cumsum(degree) - degree
    atoms = [np.flatnonzero(on)]
    for size in range(1, MAX_RING + 1):
        grown = degree[atoms[-1]]
        path = np.repeat(np.arange(len(grown)), grown)
        end = other[np.arange(len(path)) + np.repeat(edge[atoms[-1]] - (np.cumsum(grown) - grown), grown)]
        if size >= 3:
            closed = np.unique(path[end == atoms[0][path]])
            closed = closed[atoms[1][closed] < atoms[-1][closed]]
            yield np.stack([passed[closed] for passed in atoms], 1)
        new = end > atoms[0][path]
        for passed in atoms[1:]:
            new &= passed[path] != end
        atoms = [passed[path[new]] for passed in atoms] + [end[new]]


def _aromatic_ring(ring: np.ndarray, order: np.ndarray, carbon_or_nitrogen: np.ndarray, hetero: np.ndarray) -> np.ndarray:
    """Which rings of one size are aromatic by their double bonds; ``order`` has the bond after each atom."""
    double = order == 2
    beside = double | np.roll(double, 1, 1)
    if ring.shape[1] == 6:
        return carbon_or_nitrogen[ring].all(1) & beside.all(1)
    if ring.shape[1] == 5:
        return (double.sum(1) == 2) & ((~beside).sum(1) == 1) & (hetero[ring] & ~beside).any(1)
    return np.zeros(len(ring), bool)


def _prepared(el: pa.Array, charges: pa.Array, a: pa.Array, b: pa.Array, orders: pa.Array) -> pa.Array:
    sizes, n_bonds = _sizes(el), _sizes(a)
    first = np.cumsum(sizes) - sizes
    row, bond_row = np.repeat(np.arange(len(el)), sizes), np.repeat(np.arange(len(el)), n_bonds)
    symbols = el.flatten().fill_null("").dictionary_encode()
    element, names = symbols.indices.to_numpy(zero_copy_only=False).astype(np.int64), symbols.dictionary.to_pylist()
    charge, bond_order, n = _numbers(charges), _numbers(orders), len(element)
    named = lambda *wanted: np.array([name in wanted for name in names], bool)[element]
    is_h = named("H")
    a, b = _numbers(a) + first[bond_row], _numbers(b) + first[bond_row]
    linking = np.flatnonzero(a != b)
    one, other, bond = np.append(a[linking], b[linking]), np.append(b[linking], a[linking]), np.append(linking, linking)
    by_atom = np.lexsort((bond, one))
    one, other, bond = one[by_atom], other[by_atom], bond[by_atom]
    hydrogens = _hydrogens(names, element, charge, is_h, one, other, bond_order[bond])

    heavy_bond = (a != b) & ~is_h[a] & ~is_h[b]
    kept = heavy_bond[bond]
    one, other, bond = one[kept], other[kept], bond[kept]
    rings = list(_cycles(n, one, other))
    pair = one * n + other
    by_pair = np.argsort(pair, kind="stable")
    ring_bonds = [bond[by_pair][np.searchsorted(pair[by_pair], ring * n + np.roll(ring, -1, 1))] if len(ring) else ring for ring in rings]
    aromatic = bond_order == 4
    for ring, bonds in zip(rings, ring_bonds):
        aromatic[bonds[_aromatic_ring(ring, bond_order[bonds], named("C", "N"), named("N", "O", "S"))]] = True
    aromatic &= heavy_bond

    order = np.where(aromatic[bond], 4, bond_order[bond])
    near = pa.StructArray.from_arrays([pa.array(other - first[row[one]], pa.int32()), pa.array(order, pa.int32()),
                                       SYMBOLS.take(pa.array(np.where((order >= 1) & (order <= 4), order, 0)))], fields=list(BOND))
    in_ring = np.zeros(n, bool)
    for ring in rings:
        in_ring[ring] = True
    heavy = np.flatnonzero(~is_h)
    per_row = lambda rows: np.bincount(rows, minlength=len(el))
    ring_row = np.concatenate([row[ring[:, 0]] for ring in rings])
    by_row = np.argsort(ring_row, kind="stable")
    ring_atoms = _lists(np.concatenate([np.full(len(ring), ring.shape[1]) for ring in rings]),
                        np.concatenate([(ring - first[row[ring]]).ravel() for ring in rings]), pa.int32()).take(pa.array(by_row))
    fields = {
        "el": _lists(sizes, el.flatten()), "charge": _lists(sizes, charge, pa.int32()),
        "heavy": _lists(per_row(row[heavy]), heavy - first[row[heavy]], pa.int32()),
        "nbr": _lists(sizes, _lists(np.bincount(one, minlength=n), near)), "hcount": _lists(sizes, hydrogens),
        "in_ring": _lists(sizes, in_ring), "aromatic": _lists(sizes, np.bincount(one, order == 4, n) > 0),
        "rings": _lists(per_row(ring_row), ring_atoms),
        "ring_aromatic": _lists(per_row(ring_row), np.concatenate([aromatic[bonds].all(1) for bonds in ring_bonds])[by_row]),
        "n_bonds": pa.array(per_row(bond_row[heavy_bond]), pa.int32()), "n_aromatic": pa.array(per_row(bond_row[aromatic]), pa.int32()),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _graphs(el: pa.Array, charge: pa.Array, a: pa.Array, b: pa.Array, order: pa.Array) -> pa.Array:
    block = _offsets(_sizes(el))[:-1] // BLOCK
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(el)]
    return pa.concat_arrays([_prepared(*(column.slice(lo, hi - lo) for column in (el, charge, a, b, order))) for lo, hi in zip(cuts, cuts[1:])])


def prepare_graph(atoms: Column, bonds: Column) -> Column:
    """The prepared graph of every compound of a table.

    The same struct as :func:`chemfold.functions.graph.prepare_graph`; it takes Arrow batches and can't stand
    inside a lambda.
    """
    return F.arrow_udf(_graphs, GRAPH_TYPE)(atoms["element"], atoms["charge"], bonds["a"], bonds["b"], bonds["bond_order"])
