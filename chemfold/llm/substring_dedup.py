"""Removing passages that a document with a smaller id already has, by seed and extend.

Seeds are winnowed anchors: of the short word runs inside every window of ``LENGTH`` words, the one
with the smallest code.  Equal windows have equal anchors, so documents are joined on anchors.  An
anchor's seed carries the 64-bit code of each of its windows, that is of each way to extend the anchor
left and right to the full length; seeds match over the windows whose codes agree.  The anchor only
brings them together, so half of its code is enough for that.  Matching windows that
follow each other form a maximal repeat, and all words it covers are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chemfold.llm.text import mix, run_codes, slices, stored, word_codes
from chemfold.session import new_run_dir

LENGTH, ANCHOR = 13, 5  # words in the shortest repeat, and in an anchor
PLACE = np.uint64(1023)
COMMON = 0.01  # an anchor in more of the documents than this is common


def _seeds(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Anchors of a batch: code, text number, first window and windows of each, and all windows' codes."""
    codes, starts = word_codes(texts)
    nothing = np.zeros(0, np.int64)
    if len(codes) < LENGTH:
        return nothing.astype(np.uint64), nothing, nothing, nothing, nothing.astype(np.uint64)
    low = run_codes(codes, ANCHOR)
    low = (low & ~PLACE) | (np.arange(len(low), dtype=np.uint64) & PLACE)
    width, n = 1, LENGTH - ANCHOR + 1
    while width < n:  # smallest of n neighbours by doubling
        step = min(width, n - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    owner = np.repeat(np.arange(len(texts)), np.diff(starts))[:len(low)]
    window = np.flatnonzero(np.arange(len(low)) + LENGTH <= starts[owner + 1])
    low, owner = low[window], owner[window]
    new = np.ones(len(window), bool)
    new[1:] = (low[1:] != low[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    return (low[first] & ~PLACE, owner[first], window[first] - starts[owner[first]], np.diff(np.append(first, len(window))),
            run_codes(codes, LENGTH)[window])


def _common_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors found in many of a task's documents, and in how many."""
    for batch in (part for whole in batches for part in slices(whole, "text")):
        anchor, owner, *_ = _seeds(batch["text"])
        order = np.lexsort((owner, anchor))
        anchor, owner = anchor[order], owner[order]
        new = np.ones(len(anchor), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])
        found, times = np.unique(anchor[new], return_counts=True)
        often = times > COMMON / 2 * batch.num_rows + 1
        yield pa.RecordBatch.from_pydict({"anchor": found[often].view(np.int64), "n": times[often]})


def _first_holders(common):
    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Windows at common anchors: in how many documents of a batch, and the smallest id."""
        for batch in (part for whole in batches for part in slices(whole, "text")):
            anchor, owner, _, n, windows = _seeds(batch["text"])
            kept = np.isin(anchor, common.value)
            window = windows[np.repeat(kept, n)]
            doc = batch["doc_id"].to_numpy()[np.repeat(owner[kept], n[kept])]
            order = np.lexsort((doc, window))
            found, first, times = np.unique(window[order], return_index=True, return_counts=True)
            yield pa.RecordBatch.from_pydict({"window": found.view(np.int64), "first": doc[order][first], "n": times})
    return holders


def _spread_seeds(common, passages):
    """Seeds to match in the partition of their anchor.

    Seeds of common anchors are split into single windows.  A window that is common itself needs no
    match: its first holder is known, and its words are reported at once, as ``start`` with a length.
    """
    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, first = passages.value
        for batch in (part for whole in batches for part in slices(whole, "text")):
            anchor, owner, start, n, windows = _seeds(batch["text"])
            doc = batch["doc_id"].to_numpy()
            split = np.isin(anchor, common.value)
            each = np.repeat(np.flatnonzero(split), n[split])
            window = windows[np.repeat(split, n)]
            at = start[each] + np.arange(len(each)) - np.repeat(np.cumsum(n[split]) - n[split], n[split])
            place = np.minimum(np.searchsorted(known, window), max(len(known) - 1, 0))
            common_window = known[place] == window if len(known) else np.zeros(len(window), bool)
            alone = ~common_window
            yield _seed_rows(window[alone], doc[owner[each[alone]]], at[alone], np.ones(int(alone.sum()), np.int64), window[alone])
            yield _seed_rows(anchor[~split], doc[owner[~split]], start[~split], n[~split], windows[np.repeat(~split, n)])
            if common_window.any():
                owners, at, doc_of = owner[each[common_window]], at[common_window], doc[owner[each[common_window]]]
                later = doc_of > first[place[common_window]]
                owners, at, doc_of = owners[later], at[later], doc_of[later]
                new = np.ones(len(at), bool)
                new[1:] = (owners[1:] != owners[:-1]) | (at[1:] != at[:-1] + 1)
                begin = np.flatnonzero(new)
                size = np.diff(np.append(begin, len(at))) + LENGTH - 1
                yield _seed_rows(mix(doc_of[begin].view(np.uint64) + at[begin].astype(np.uint64)), doc_of[begin], (at[begin] << 32) | size,
                                 np.zeros(len(begin), np.int64), np.zeros(0, np.uint64))
    return seeds


def _seed_rows(anchor: np.ndarray, doc: np.ndarray, start: np.ndarray, n: np.ndarray, windows: np.ndarray) -> pa.RecordBatch:
    ends = np.concatenate([[0], np.cumsum(n) * 8]).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array((anchor >> np.uint64(32)).astype(np.uint32).view(np.int32)), pa.array(doc), pa.array(start.astype(np.int64)),
         pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(windows))])],
        ["anchor", "doc_id", "start", "windows"])


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats among the seeds of one partition: ``doc_id, start, n_words`` for all but the first holder."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    ready = pa.compute.equal(pa.compute.binary_length(table["windows"]), 0)
    yield from table.filter(ready).select(["doc_id", "start"]).rename_columns(["doc_id", "span"]).to_batches()
    table = table.filter(pa.compute.invert(ready))
    anchor, doc, start = (table[c].to_numpy() for c in ("anchor", "doc_id", "start"))
    order = np.argsort(anchor, kind="stable")
    equal = anchor[order][1:] == anchor[order][:-1]
    joined = np.zeros(len(anchor), bool)
    joined[order[1:][equal]] = joined[order[:-1][equal]] = True
    joined = np.flatnonzero(joined)
    if not len(joined):
        return
    windows = table["windows"].take(pa.array(joined))
    n = pa.compute.binary_length(windows).to_numpy() // 8
    window = np.frombuffer(b"".join(windows.to_pylist()), np.uint64)
    seed = np.repeat(joined, n)
    at = start[seed] + np.arange(len(seed)) - np.repeat(np.cumsum(n) - n, n)
    order = np.lexsort((doc[seed], window))
    sorted_window, sorted_doc = window[order], doc[seed][order]
    new = np.ones(len(order), bool)
    new[1:] = sorted_window[1:] != sorted_window[:-1]
    first = sorted_doc[np.flatnonzero(new)][np.cumsum(new) - 1]
    repeated = np.zeros(len(order), bool)
    repeated[order[sorted_doc > first]] = True
    seed, at = seed[repeated], at[repeated]
    if len(seed):
        new = np.ones(len(seed), bool)
        new[1:] = (seed[1:] != seed[:-1]) | (at[1:] != at[:-1] + 1)
        begin = np.flatnonzero(new)
        size = np.diff(np.append(begin, len(seed))) + LENGTH - 1
        for lo in range(0, len(begin), 100_000):
            part = begin[lo:lo + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(doc[seed[part]]), pa.array((at[part] << 32) | size[lo:lo + 100_000])], ["doc_id", "span"])


@F.pandas_udf(T.StructType().add("n_words", "long").add("n_removed", "long").add("text", "string"))
def _cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    def cut(text: str | None, found) -> tuple[int, int, str]:
        words = (text or "").encode().split()  # bytes split at ASCII white space only
        if found is None or not len(found):
            return len(words), 0, b" ".join(words).decode()
        found = np.asarray(found, np.int64)
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, found >> 32, 1)
        np.add.at(edges, (found >> 32) + (found & 0xFFFFFFFF), -1)
        kept = np.flatnonzero(np.cumsum(edges)[:-1] == 0)
        return len(words), len(words) - len(kept), b" ".join([words[i] for i in kept]).decode()
    return pd.DataFrame([cut(t, s) for t, s in zip(texts, spans)], columns=["n_words", "n_removed", "text"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, text`` for every document, its words joined by single spaces.

    A word goes if a run of ``LENGTH`` words covers it that also stands in a document with a smaller
    id; repeats inside one document stay.  Runs are judged on the input.  Null and empty texts have no
    words.  Repeated rows of one id are treated alike; other columns are ignored.

    Passages that more than about ``COMMON`` of all documents share are few; their first holders are
    found by an aggregation that combines before the shuffle, and are known to all tasks.  So no anchor
    gathers more than a small part of the rows.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    often = COMMON / 2 * docs.count() + 1
    anchors = (docs.mapInArrow(_common_anchors, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
               .where(F.col("n") > often).toPandas()["anchor"].to_numpy(np.int64))
    common = spark.sparkContext.broadcast(anchors.view(np.uint64))
    known = np.zeros((2, 0), np.int64)
    if len(anchors):
        known = (docs.mapInArrow(_first_holders(common), "window long, first long, n long").groupBy("window")
                 .agg(F.min("first").alias("first"), F.sum("n").alias("n")).where(F.col("n") > often)
                 .select("window", "first").toPandas().to_numpy(np.int64).reshape(-1, 2).T)
    order = np.argsort(known[0].view(np.uint64))
    passages = spark.sparkContext.broadcast((known[0].view(np.uint64)[order], known[1][order]))
    seeds = docs.mapInArrow(_spread_seeds(common, passages), "anchor int, doc_id long, start long, windows binary")
    spans = seeds.repartition("anchor").mapInArrow(_extend, "doc_id long, span long")
    spans = stored(spans, f"{new_run_dir(spark, 'repeats')}/spans").groupBy("doc_id").agg(F.collect_list("span").alias("spans"))
    return docs.join(spans, "doc_id", "left").select("doc_id", _cut("text", "spans").alias("cut")).select("doc_id", "cut.*")
