"""Text helpers: column expressions for words and keys, stored intermediate tables, and
vectorised word hashing for functions that see Arrow batches.
"""

from __future__ import annotations

import functools
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; texts without other letters take the faster built-in."""
    return (F.when(F.octet_length(text) == F.length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def split_words(text: Column, separators: str, edges: str) -> Column:
    """Words between runs of ``separators`` (a pattern); ``edges`` lists the same characters."""
    body = F.btrim(F.coalesce(text, F.lit("")), F.lit(edges))
    return F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, separators))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores as keep it apart from the columns of ``df``."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write an intermediate table to shared storage and read it back, cutting the lineage."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Word hashing -------------------------------------------------------------------------------

_BLOCK = 1 << 21
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[ord(c) for c in SPACES]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@functools.lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit codes so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_codes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """64-bit codes of all white-space separated words of a batch, and where each text's begin.

    The second array has one entry more than there are texts.  Null texts have no words.  The
    bytes are taken in blocks cut between words, so that temporary arrays stay small.
    """
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    codes, starts, lo = [], [], 0
    while lo < len(data):
        hi = min(lo + _BLOCK, len(data))
        while hi < len(data) and not _IS_SPACE[data[hi]]:
            ahead = np.flatnonzero(_IS_SPACE[data[hi:hi + 4096]])
            hi = hi + int(ahead[0]) if len(ahead) else min(hi + 4096, len(data))
        block = data[lo:hi]
        cuts = offsets[np.searchsorted(offsets, lo):np.searchsorted(offsets, hi)] - lo
        inside = ~_IS_SPACE[block]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        begins[cuts[inside[cuts]]] = True
        first = np.flatnonzero(begins)
        if len(first):
            size = 1 << max(21, int(len(block)).bit_length())
            values = np.where(inside, (_LOWER[block] if lower else block).astype(np.uint64) + np.uint64(1), np.uint64(0))
            sums = np.add.reduceat(values * _powers(_BASE, size)[:len(block)], first)
            codes.append(mix(sums * _powers(_INVERSE, size)[first]))
            starts.append(first + lo)
        lo = hi
    if not codes:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    return np.concatenate(codes), np.searchsorted(np.concatenate(starts), offsets)


def run_codes(codes: np.ndarray, n: int) -> np.ndarray:
    """Codes of all runs of ``n`` consecutive words."""
    total = codes[:len(codes) - n + 1].copy()
    for i in range(1, n):
        total = total * np.uint64(0xA24BAED4963EE407) + codes[i:len(codes) - n + 1 + i]
    return mix(total)


def slices(batch: pa.RecordBatch, column: str, limit: int = 1 << 23):
    """Cut a batch into pieces whose texts in ``column`` hold about ``limit`` bytes each."""
    sizes = np.nan_to_num(np.asarray(pa.compute.binary_length(batch[column]).to_numpy(zero_copy_only=False), float))
    piece = (np.cumsum(sizes) // limit).astype(np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
    for lo, hi in zip(cuts, cuts[1:]):
        if hi > lo:
            yield batch.slice(lo, hi - lo)
