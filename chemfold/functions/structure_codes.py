"""Codes of the structures of many compounds at once."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from chemfold.functions.pharmacophores import atom_distances, graph_blocks


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit codes so that every output bit depends on every input bit."""
    x = x.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _summed(n: int, at: np.ndarray, codes: np.ndarray) -> np.ndarray:
    total = np.zeros(n, np.uint64)
    np.add.at(total, at, codes)
    return total


def _codes(columns: tuple[pa.Array, ...]) -> Iterator[np.ndarray]:
    for el, charge, near in graph_blocks(columns):
        sizes = el.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        row, first = np.repeat(np.arange(len(el)), sizes), np.cumsum(sizes) - sizes
        n, symbols = len(row), el.flatten().dictionary_encode()
        named = np.array([int.from_bytes(blake2b(name.encode(), digest_size=8).digest()) for name in symbols.dictionary.to_pylist()], np.uint64)
        heavy = np.array([name != "H" for name in symbols.dictionary.to_pylist()], bool)[symbols.indices.to_numpy(zero_copy_only=False)]
        one = np.repeat(np.arange(n), near.flatten().value_lengths().to_numpy(zero_copy_only=False))
        edges = near.flatten().flatten()
        other = edges.field("v").to_numpy(zero_copy_only=False) + first[row[one]]
        bond = _mix(edges.field("o").to_numpy(zero_copy_only=False))
        start, _, distance = atom_distances(sizes, one, other)
        colour = _mix(named[symbols.indices.to_numpy(zero_copy_only=False)] + _mix(charge.flatten().to_numpy(zero_copy_only=False)))
        colour = _mix(colour + _summed(n, start, _mix(distance)))

        def colours() -> np.ndarray:
            order = np.lexsort((colour, row))
            new = np.append(True, (np.diff(row[order]) != 0) | (colour[order][1:] != colour[order][:-1]))[:n]
            return np.bincount(row[order][new], minlength=len(el))

        known, growing = colours(), np.ones(len(el), bool)
        while growing.any():
            before, colour = colour, _mix(colour + _summed(n, one, _mix(colour[other] ^ bond)))
            found = colours()
            growing &= found > known
            colour = np.where(growing[row], colour, before)
            known = np.where(growing, found, known)
        ends = _mix((_mix(colour[one]) + _mix(colour[other])) ^ bond)
        yield _mix(_summed(len(el), row[heavy], _mix(colour[heavy])) + _summed(len(el), row[one], ends))


def structure_code(g: Column) -> Column:
    """A code of the heavy-atom graph with elements, charges and bond orders, for a column of prepared graphs.

    Each atom starts from its element, charge and distances to all others, and takes in its neighbours' codes
    for as long as that tells more atoms of the compound apart.  Equal structures share a code, however their atoms are
    numbered; a few different ones share one too.
    """
    def codes(el: pa.Array, charge: pa.Array, near: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0, np.uint64), *_codes((el, charge, near))]).view(np.int64))
    return F.arrow_udf(codes, "long")(g["el"], g["charge"], g["nbr"])
