"""Circular atom environments of many compounds at once.

An environment's id is a hash of text: of the atom at first, and later of its id before and its neighbours'
ids.  In a block of compounds most environments occur many times, so the text of each is hashed only once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from chemfold.functions.pharmacophores import graph_blocks

P1, P2, P3, P4, P5 = (np.uint64(p) for p in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))
SEED = np.uint64(42)
FIELDS = ["el", "charge", "heavy", "nbr", "hcount", "in_ring", "aromatic"]


def _turned(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def xxhash64(texts: pa.Array) -> np.ndarray:
    """The same hashes as Spark's ``xxhash64`` of a string column without nulls."""
    texts = pa.concat_arrays([texts.cast(pa.string())])
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.append(np.frombuffer(texts.buffers()[2] or b"", np.uint8), np.zeros(8, np.uint8))
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))  # the 8 bytes from each place on
    at, end = ends[:-1].copy(), ends[1:]
    size = end - at
    with np.errstate(over="ignore"):
        code = np.full(len(texts), SEED + P5)
        long = np.flatnonzero(size >= 32)
        lanes = np.tile(np.array([SEED + P1 + P2, SEED + P2, SEED, SEED - P1]), (len(long), 1))
        for begin in range(0, int(size.max(initial=0)) - 31, 32):
            on = np.flatnonzero(size[long] >= begin + 32)
            lanes[on] = _turned(lanes[on] + words[(at[long[on]] + begin)[:, None] + np.arange(0, 32, 8)] * P2, 31) * P1
        mixed = sum(_turned(lanes[:, i], bits) for i, bits in enumerate((1, 7, 12, 18)))
        for i in range(4):
            mixed = (mixed ^ (_turned(lanes[:, i] * P2, 31) * P1)) * P1 + P4
        code[long] = mixed
        code += size.astype(np.uint64)
        at += size // 32 * 32
        while len(on := np.flatnonzero(end - at >= 8)):
            code[on] = _turned(code[on] ^ (_turned(words[at[on]] * P2, 31) * P1), 27) * P1 + P4
            at[on] += 8
        on = np.flatnonzero(end - at >= 4)
        code[on] = _turned(code[on] ^ ((words[at[on]] & np.uint64(0xFFFFFFFF)) * P1), 23) * P2 + P3
        at[on] += 4
        while len(on := np.flatnonzero(end > at)):
            code[on] = _turned(code[on] ^ (data[at[on]].astype(np.uint64) * P5), 11) * P1
            at[on] += 1
        code = (code ^ (code >> np.uint64(33))) * P2
        code = (code ^ (code >> np.uint64(29))) * P3
        return (code ^ (code >> np.uint64(32))).view(np.int64)


def _hashed_once(texts: pa.Array) -> np.ndarray:
    found = texts.dictionary_encode()
    return xxhash64(found.dictionary)[found.indices.to_numpy(zero_copy_only=False)]


def _text(numbers: np.ndarray) -> pa.Array:
    """The numbers as text; each different one is written once."""
    found = pa.array(numbers).dictionary_encode()
    return found.dictionary.cast(pa.string()).take(found.indices)


def _environments(columns: tuple[pa.Array, ...], radius: int) -> Iterator[tuple[int, list[tuple[np.ndarray, np.ndarray]]]]:
    """For each block its number of compounds, and for radius 0 to ``radius`` the compound and id of every environment."""
    for el, charge, heavy, near, hcount, in_ring, aromatic in graph_blocks(columns):
        sizes, n_heavy = (x.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64) for x in (el, heavy))
        row, first = np.repeat(np.arange(len(el)), sizes), np.cumsum(sizes) - sizes
        degree = near.flatten().value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        edges = near.flatten().flatten()
        one = np.repeat(np.arange(len(row)), degree)
        other = edges.field("v").to_numpy(zero_copy_only=False) + first[row[one]]
        order = _text(edges.field("o").to_numpy(zero_copy_only=False))
        atoms = heavy.flatten().to_numpy(zero_copy_only=False) + np.repeat(first, n_heavy)
        flag = lambda values: values.flatten().cast(pa.int32()).cast(pa.string())
        ids = _hashed_once(pc.binary_join_element_wise(
            el.flatten(), pa.array(degree).cast(pa.string()), flag(hcount), flag(charge), flag(in_ring), flag(aromatic), "|", null_handling="skip"))
        found = [(row[atoms], ids[atoms])]
        linked = atoms[degree[atoms] > 0]
        starts = pa.array(np.append(0, np.cumsum(degree)), pa.int32())
        for _ in range(radius):
            ends = pc.binary_join_element_wise(order, _text(ids[other]), ":").dictionary_encode()
            rank = np.empty(len(ends.dictionary), np.int64)
            rank[pc.sort_indices(ends.dictionary).to_numpy()] = np.arange(len(rank))
            sorted_ends = ends.dictionary.take(ends.indices.take(pa.array(np.lexsort((rank[ends.indices.to_numpy(zero_copy_only=False)], one)))))
            ids = _hashed_once(pc.binary_join_element_wise(_text(ids), pc.binary_join(pa.ListArray.from_arrays(starts, sorted_ends), ","), "|"))
            found.append((row[linked], ids[linked]))
        yield len(el), found


def _counted(n: int, found: list[tuple[np.ndarray, np.ndarray]]) -> pa.Array:
    row, ids = map(np.concatenate, zip(*found))
    codes = pa.array(ids).dictionary_encode()
    texts = codes.dictionary.cast(pa.string())
    by_text = pc.sort_indices(texts)
    rank = np.empty(len(texts), np.int64)
    rank[by_text.to_numpy()] = np.arange(len(rank))
    keys, counts = np.unique(row * max(len(texts), 1) + rank[codes.indices.to_numpy(zero_copy_only=False)], return_counts=True)
    of_row, key = np.divmod(keys, max(len(texts), 1))
    return pa.MapArray.from_arrays(pa.array(np.searchsorted(of_row, np.arange(n + 1)), pa.int32()),
                                   texts.take(by_text).take(pa.array(key)), pa.array(counts, pa.float64()))


def circular_counts(g: Column, radii: dict[str, int]) -> Column:
    """A struct with a ``map<id as string, count>`` for each of ``radii``, for a column of prepared graphs.

    The same counts as :func:`chemfold.functions.graph.circular_counts`, for whole tables: it takes Arrow
    batches and can't stand inside a lambda.
    """
    kind = pa.map_(pa.string(), pa.float64())

    def counted(*columns: pa.Array) -> pa.Array:
        parts = [[_counted(n, found[:radius + 1]) for radius in radii.values()] for n, found in _environments(columns, max(radii.values()))]
        return pa.StructArray.from_arrays([pa.concat_arrays([pa.array([], kind), *maps]) for maps in zip(*parts)] or [pa.array([], kind)] * len(radii), list(radii))
    return F.arrow_udf(counted, f"struct<{','.join(f'{name}:map<string,double>' for name in radii)}>")(*(g[name] for name in FIELDS))


def circular_bits(g: Column, radius: int, n_bits: int) -> Column:
    """Sorted distinct bits ``pmod(id, n_bits)`` of the environments up to ``radius``, for a column of prepared graphs."""
    def bits(*columns: pa.Array) -> pa.Array:
        parts = [pa.array([], pa.list_(pa.int32()))]
        for n, found in _environments(columns, radius):
            row, ids = map(np.concatenate, zip(*found))
            of_row, bit = np.divmod(np.unique(row * n_bits + ids % n_bits), n_bits)
            parts.append(pa.ListArray.from_arrays(pa.array(np.searchsorted(of_row, np.arange(n + 1)), pa.int32()), pa.array(bit, pa.int32())))
        return pa.concat_arrays(parts)
    return F.arrow_udf(bits, "array<int>")(*(g[name] for name in FIELDS))
