"""Path counts of many compounds at once.

All paths of a block of compounds grow together, one bond a step, as NumPy arrays with an entry for each
path.  Labels are numbered anew at each step, so that text is only joined once for each distinct label.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 2048  # heavy atoms whose paths grow together


def _numbered(codes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers without gaps for codes below ``size``, and the code of each number."""
    if size > 1 << 22:
        found, number = np.unique(codes, return_inverse=True)
        return number, found
    seen = np.zeros(size, bool)
    seen[codes] = True
    return (np.cumsum(seen) - 1)[codes], np.flatnonzero(seen)


def _edges(near: pa.Array, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per atom its number of neighbours; per neighbour its atom and symbol; and the symbols."""
    by_atom = near.flatten()
    degree = by_atom.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    edges = by_atom.flatten()
    symbols = edges.field("s").dictionary_encode()
    return (degree, edges.field("v").to_numpy(zero_copy_only=False) + np.repeat(first, degree),
            symbols.indices.to_numpy(zero_copy_only=False), symbols.dictionary.to_numpy(zero_copy_only=False))


def _lengths(lists: pa.Array) -> np.ndarray:
    return lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)


def _counted(heavy: pa.Array, el: pa.Array, near: pa.Array, max_bonds: int) -> Iterator[pa.Array]:
    sizes, n_heavy = _lengths(el), _lengths(heavy)
    first = np.cumsum(sizes) - sizes
    elements = el.flatten().dictionary_encode()
    element, names = elements.indices.to_numpy(zero_copy_only=False).astype(np.int64), elements.dictionary.to_numpy(zero_copy_only=False)
    degree, other, symbol, symbols = _edges(near, np.repeat(first, sizes))
    edge = np.cumsum(degree) - degree
    row = np.repeat(np.arange(len(heavy)), n_heavy)
    starts = heavy.flatten().to_numpy(zero_copy_only=False) + first[row]
    ends = np.cumsum(n_heavy)
    lo = 0
    while lo < len(heavy):
        before = ends[lo] - n_heavy[lo]
        hi = max(lo + 1, int(np.searchsorted(ends, before + BLOCK, "right")))
        block = slice(before, ends[hi - 1])
        yield _block_counts(starts[block], row[block] - lo, hi - lo, max_bonds, element, names, degree, edge, other, symbol, symbols)
        lo = hi


def _block_counts(starts, row, n_rows, max_bonds, element, names, degree, edge, other, symbol, symbols) -> pa.Array:
    """The path counts of ``n_rows`` compounds, given their heavy atoms and the row of each."""
    atoms, forth = [starts], element[starts]
    back, texts_forth, texts_back = forth, names, names
    texts, keys = [names], [(row, forth, forth)]
    n_texts = len(names)
    for bonds in range(1, max_bonds + 1):
        grown = degree[atoms[-1]]
        path = np.repeat(np.arange(len(grown)), grown)
        at = np.arange(len(path)) + np.repeat(edge[atoms[-1]] - (np.cumsum(grown) - grown), grown)
        end = other[at]
        # A path of the full length doesn't grow any further, so only the direction that counts is built.
        new = end > atoms[0][path] if bonds == max_bonds else np.ones(len(path), bool)
        for passed in atoms:
            new &= passed[path] != end
        path, at, end = path[new], at[new], end[new]
        if not len(path):
            break
        atoms, row = [passed[path] for passed in atoms] + [end], row[path]
        step = symbol[at] * len(names) + element[end]
        forth, found = _numbered(forth[path] * len(symbols) * len(names) + step, len(texts_forth) * len(symbols) * len(names))
        before, step_found = np.divmod(found, len(symbols) * len(names))
        texts_forth = texts_forth[before] + symbols[step_found // len(names)] + names[step_found % len(names)]
        back, found = _numbered(step * len(texts_back) + back[path], len(texts_back) * len(symbols) * len(names))
        step_found, before = np.divmod(found, len(texts_back))
        texts_back = names[step_found % len(names)] + symbols[step_found // len(names)] + texts_back[before]
        counts = atoms[0] < end
        keys.append((row[counts], forth[counts] + n_texts, back[counts] + n_texts + len(texts_forth)))
        texts += [texts_forth, texts_back]
        n_texts += len(texts_forth) + len(texts_back)
    ordered, rank = np.unique(np.concatenate(texts), return_inverse=True)
    rows, forth, back = map(np.concatenate, zip(*keys))
    found, n = np.unique(rows * len(ordered) + np.minimum(rank[forth], rank[back]), return_counts=True) if len(rows) else (rows, rows)
    of_row, key = np.divmod(found, max(len(ordered), 1))
    return pa.MapArray.from_arrays(pa.array(np.searchsorted(of_row, np.arange(n_rows + 1)), pa.int32()),
                                   pa.array(ordered, pa.string()).take(pa.array(key)), pa.array(n, pa.float64()))


def path_counts(g: Column, max_bonds: int = 8) -> Column:
    """``map<key, count>`` of linear paths with 0..max_bonds bonds for a column of prepared graphs.

    The same counts as :func:`chemfold.functions.graph.path_counts`, for whole tables: it takes Arrow
    batches and can't stand inside a lambda.
    """
    @F.arrow_udf("map<string,double>")
    def counted(heavy: pa.Array, el: pa.Array, near: pa.Array) -> pa.Array:
        return pa.concat_arrays([pa.array([], pa.map_(pa.string(), pa.float64())), *_counted(heavy, el, near, max_bonds)])
    return counted(g["heavy"], g["el"], g["nbr"])
