"""Fill-in-the-middle training texts: a text's middle is moved to its end, behind markers.

Two random cuts divide a text into prefix, middle and suffix.  A model that reads the parts as
prefix, suffix, middle (``psm``) or suffix, prefix, middle (``spm``) learns to fill gaps.

All texts of a batch are moved at once.  A difference array holds, where a part begins, by how much
further its bytes move than those before them; its cumulative sum is every byte's shift, and one
scatter writes the batch.  Restoring finds the markers, builds the shifts of the way back and gathers.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chemfold.llm.text import slices

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True


class Markers(NamedTuple):
    """Strings before a text's parts.  None may begin as another, or itself, ends."""
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def check(self) -> None:
        if any(not a or a[-k:] == b[:k] for a in self for b in self for k in range(1, min(len(a), len(b)) + (a is not b))):
            raise ValueError(f"markers {tuple(self)} overlap, so they could be found where they don't stand")


def _flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text begins; one more entry than texts."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def _strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))


def _moved(begins: np.ndarray, shifts: np.ndarray, size: int) -> np.ndarray:
    """Every position plus the shift of the part it lies in; parts are in order and may be empty."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, begins, np.diff(shifts, prepend=0))
    return np.cumsum(steps[:-1]) + np.arange(size)


def unit_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where units begin: runs of the letters A-Z and a-z, and all other characters one by one."""
    begins = (data & 0xC0) != 0x80
    letters = _LETTER[data]
    begins[1:] &= ~(letters[1:] & letters[:-1])
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(begins)


def _mover(markers: Markers):
    p, s, m = (np.frombuffer(x.encode(), np.uint8) for x in markers)

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            data, offsets = _flat(batch["text"])
            starts = unit_starts(data, offsets)
            first = np.searchsorted(starts, offsets)
            n = np.diff(first)
            picks = np.sort([batch[name].to_numpy() % (n + 1) for name in ("h1", "h2")], axis=0)
            edges = np.append(starts, len(data))
            begin, end = offsets[:-1], offsets[1:]
            form = batch["form"].to_numpy(zero_copy_only=False)
            plain, spm = form == "plain", form == "spm"
            cut, cut2 = (np.where(plain, end, edges[first[:-1] + pick]) for pick in picks)
            before, between, after = cut - begin, cut2 - cut, end - cut2

            sizes = end - begin + np.where(plain, 0, len(p) + len(s) + len(m))
            to = np.concatenate([[0], np.cumsum(sizes)])
            at = to[:-1]
            prefix_to = np.where(plain, at, at + len(p) + np.where(spm, len(s) + after, 0))
            suffix_to = at + len(s) + np.where(spm, 0, len(p) + before)
            middle_to = to[1:] - between
            targets = np.stack([prefix_to, middle_to, np.where(plain, to[1:], suffix_to)], 1)
            parts = np.stack([begin, cut, cut2], 1)
            out = np.empty(to[-1], np.uint8)
            out[_moved(parts.ravel(), (targets - parts).ravel(), len(data))] = data
            for marker, part in ((p, prefix_to), (s, suffix_to), (m, middle_to)):
                out[(part[~plain] - len(marker))[:, None] + np.arange(len(marker))] = marker

            characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int64)])
            count = lambda lo, hi: pa.array(characters[hi] - characters[lo], mask=plain)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n), batch["form"], count(begin, cut), count(cut, cut2), _strings(out, to)],
                                             ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])
    return move


def move_middles(docs: DataFrame, seed: str = "1", plain_percent: int = 10, spm_percent: int = 20,
                 markers: Markers = Markers()) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every row of ``docs``.

    ``n`` is the number of units; both cuts fall between units, at places that follow from ``seed`` and
    ``doc_id`` alone.  ``form`` is ``plain`` (the text stays as it is) for ``plain_percent`` of the texts, for
    empty and null ones, and for those that contain a marker.  Of the others, ``spm_percent`` are ``spm`` and
    the rest ``psm``.  Lengths are in characters, null if plain.  Repeated rows give repeated results, an
    empty table an empty one; other columns are ignored.  Texts of any length are moved whole.
    """
    markers.check()
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    h = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    text = F.coalesce("text", F.lit(""))
    marked = F.lit(False)
    for marker in markers:
        marked |= text.contains(marker)
    form = (F.when((text == "") | marked | (h[2] % 100 >= 100 - plain_percent), "plain")
            .when(h[3] % 100 < spm_percent, "spm").otherwise("psm"))
    cut = docs.select("doc_id", text.alias("text"), h[0].alias("h1"), h[1].alias("h2"), form.alias("form"))
    schema = cut.select("doc_id", F.lit(0).cast("long").alias("n"), "form", F.expr("cast(null as long) prefix_chars"),
                        F.expr("cast(null as long) middle_chars"), F.col("text").alias("output")).schema
    return cut.mapInArrow(_mover(markers), schema)


def _restorer(markers: Markers):
    p, s, m = (x.encode() for x in markers)

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "output")):
            data, offsets = _flat(batch["output"])
            joined, parts = data.tobytes(), []
            for form, begin, end in zip(batch["form"].to_pylist(), offsets.tolist(), offsets[1:].tolist()):
                if form == "plain":
                    parts += (begin, end), (end, end), (end, end)
                    continue
                second = joined.index(p if form == "spm" else s, begin, end)
                last = joined.index(m, second, end)
                one = begin + len(s if form == "spm" else p), second
                two = second + len(p if form == "spm" else s), last
                parts += (two, (last + len(m), end), one) if form == "spm" else (one, (last + len(m), end), two)
            lo, hi = np.array(parts, np.int64).reshape(-1, 2).T
            to = np.concatenate([[0], np.cumsum(hi - lo)])
            text = data[_moved(to[:-1], lo - to[:-1], to[-1])]
            yield pa.RecordBatch.from_arrays([*batch.columns, _strings(text, to[::3])], [*batch.schema.names, "restored"])
    return restore


def restore_texts(moved: DataFrame, markers: Markers = Markers()) -> DataFrame:
    """Add ``restored``, the text as it was, rebuilt from ``output`` and ``form`` alone."""
    markers.check()
    moved = moved.drop("restored")
    return moved.mapInArrow(_restorer(markers), moved.withColumn("restored", F.col("output")).schema)
