"""Near-duplicate documents by MinHash, odd sketches and confirmed links.

A document's set holds its distinct shingles.  MinHash values of the set give band keys; documents
that share a key are candidates.  One-permutation MinHash samples, the smallest shingle in each part
of the hash space, are folded into a bitmap in which each one flips a bit.  The bits in which two
such odd sketches differ tell how similar the sets are, most precisely at high similarity.
Candidates whose sketches agree are confirmed on the full sets.

Large groups are handled without listing their pairs.  Equal sets are one node.  In every shared
key all documents are first compared with one leader, the one that shares most keys with others.  Near
copies of one text are often less like one another than like that text, and it is the one they share
most keys with.  After that, only documents that are not yet in the leader's component are compared
with the others of that key, in blocks.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chemfold.llm.components import connected_components
from chemfold.llm.text import mix, run_codes, slices, stored, word_codes
from chemfold.session import new_run_dir

BANDS, ROWS = 32, 4  # two sets with similarity 0.8 share no key once in 20 million times
HASHES = BANDS * ROWS
PARTS = 8192  # of the hash space, one sample from each
SKETCH_WORDS = 32
SKETCH_BITS = 64 * SKETCH_WORDS
ERRORS = 6  # standard errors by which sketches may differ more than expected
BLOCK = 512  # documents of a key that are compared with another one in one place
_UPPER, _LOWER = string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
_TO_LOWER = bytes.maketrans(_UPPER, _LOWER)


def min_hashes(values: np.ndarray) -> np.ndarray:
    """The smallest value of a set under each of ``HASHES`` hash functions."""
    factors = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
    parts = [(values[lo:lo + 4096, None] * factors).min(0) for lo in range(0, len(values), 4096)]
    return np.min(parts, axis=0)


def odd_sketch(values: np.ndarray) -> tuple[int, np.ndarray]:
    """Samples of a sorted set, one from each part that has any: their number and odd sketch."""
    part = values >> np.uint64(64 - (PARTS - 1).bit_length())
    samples = values[np.diff(part, prepend=part[0] + np.uint64(1)) != 0]
    odd = np.bincount((mix(samples) % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return len(samples), np.packbits(odd.astype(np.uint8)).view(np.int64)


def _fingerprint(size: int):
    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            codes, starts = word_codes(batch["text"], lower=True)
            n, keys, bands, samples, sketches = [], [], [], [], []
            for lo, hi in zip(starts, starts[1:]):
                words = codes[lo:hi]
                shingles = np.unique(run_codes(words, min(size, len(words)))) if len(words) else words
                n.append(len(shingles))
                if not len(shingles):
                    for column, empty in ((keys, (None, None)), (bands, None), (samples, 0), (sketches, None)):
                        column.append(empty)
                    continue
                picked, sketch = odd_sketch(shingles)
                keys.append((int(shingles.sum().view(np.int64)), int(np.bitwise_xor.reduce(mix(shingles)).view(np.int64))))
                bands.append(mix(run_codes(min_hashes(shingles), ROWS)[::ROWS] + np.arange(BANDS, dtype=np.uint64)).view(np.int64))
                samples.append(picked)
                sketches.append(sketch)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n, pa.int64()), pa.array([k for k, _ in keys], pa.int64()),
                 pa.array([k for _, k in keys], pa.int64()), pa.array(bands, pa.list_(pa.int64())),
                 pa.array(samples, pa.int64()), pa.array(sketches, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "key", "check", "bands", "n_samples", "sketch"])
    return fingerprint


def similar_sketches(a: Column, b: Column, similarity: float) -> Column:
    """Whether two documents' odd sketches differ in no more bits than sets of ``similarity`` may.

    The sets' sizes give the size of their union at that similarity, and it the number of samples they
    share.  The limit lies ``ERRORS`` standard errors of sampling and folding above the expected bits.
    How many parts the union occupies varies too.  In small sets few samples are lost, in steps of whole
    bits, so the standard error counts as two bits at least.

    Whatever the chances, sketches differ in no more bits than samples, and the samples in no more than the
    sets do plus the shingles that aren't samples.  For small sets that limit is the lower one.
    """
    union = (a["n_shingles"] + b["n_shingles"]) / (1 + similarity)
    parts = PARTS * (1 - F.exp(-union / PARTS))
    apart = F.greatest(a["n_samples"] + b["n_samples"] - 2 * similarity * parts, F.lit(0.0))
    load = union / PARTS
    occupied = PARTS * (F.exp(-load) - (1 + load) * F.exp(-2 * load))
    sampling = (4 * parts * similarity * (1 - similarity) * F.greatest(1 - parts / union, F.lit(0.0))
                + 4 * similarity ** 2 * F.greatest(occupied, F.lit(0.0)))
    fill = apart / SKETCH_BITS
    left = F.exp(-4 * fill)
    folding = SKETCH_BITS * ((1 - left) / 4 - fill * left)
    likely = SKETCH_BITS / 2 * (1 - F.exp(-2 * fill)) + ERRORS * F.sqrt(F.greatest(folding + left * sampling, F.lit(4.0)))
    certain = union * (1 - similarity) + (a["n_shingles"] - a["n_samples"]) + (b["n_shingles"] - b["n_samples"]) + 1e-6
    limit = F.least(likely, certain)
    return sum((F.bit_count(a["sketch"][i].bitwiseXOR(b["sketch"][i])) for i in range(SKETCH_WORDS)), F.lit(0)) <= limit


def shingle_set(text: str, size: int) -> set:
    words = text.encode().translate(_TO_LOWER).split()
    return set(zip(*(words[i:] for i in range(size)))) if len(words) >= size else {tuple(words)} if words else set()


def _confirm(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are at least ``percent`` similar."""
    @F.pandas_udf("boolean")
    def linked(a: pd.Series, b: pd.Series) -> pd.Series:
        def test(x: str, y: str) -> bool:
            p, q = shingle_set(x, size), shingle_set(y, size)
            both = len(p & q)
            return 100 * both >= percent * (len(p) + len(q) - both)
        return pd.Series([test(x, y) for x, y in zip(a, b)], dtype=bool)

    of = lambda side: texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}"))
    return pairs.join(of("a"), "a").join(of("b"), "b").where(linked("text_a", "text_b")).select("a", "b")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    Documents are linked if their sets of ``size``-word shingles (case of A-Z ignored) have a Jaccard
    similarity of at least ``percent`` / 100.  A text of fewer words is one shingle; null and empty
    texts have none and are linked with nothing.  ``component_id`` is the smallest id reachable
    over links, and that document is ``kept``.  Repeated rows of one id count as one document.
    """
    root = new_run_dir(docs.sparkSession, "near")
    docs = docs.select("doc_id", "text")
    prints = stored(docs.mapInArrow(_fingerprint(size), "doc_id long, n_shingles long, key long, check long, "
                                    "bands array<long>, n_samples long, sketch array<long>"), f"{root}/prints")
    heads = prints.where("n_shingles > 0").groupBy("key", "check").agg(F.min("doc_id").alias("head"))
    members = stored(prints.select("doc_id", "n_shingles", "key", "check").distinct().join(heads, ["key", "check"], "left")
                     .select("doc_id", "n_shingles", F.coalesce("head", "doc_id").alias("head")), f"{root}/members")
    nodes = prints.join(members.where("doc_id = head and n_shingles > 0").select("doc_id").distinct(), "doc_id", "left_semi")
    keys = nodes.select("doc_id", F.posexplode("bands").alias("at", "band")).distinct()
    sizes = keys.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    weighed = stored(keys.join(sizes, "band").withColumn("weight", F.sum("n").over(Window.partitionBy("doc_id"))), f"{root}/weighed")
    leaders = weighed.groupBy("band").agg(F.max(F.struct("weight", "doc_id")).alias("first")).select("band", F.col("first.doc_id").alias("leader"))
    shared = stored(weighed.drop("weight").join(leaders, "band"), f"{root}/shared")
    candidates = shared.select("doc_id").distinct()
    texts = stored(docs.join(candidates, "doc_id", "left_semi").dropDuplicates(["doc_id"]), f"{root}/texts")
    about = F.struct("n_shingles", "n_samples", "sketch", "bands").alias("about")
    sketches = stored(nodes.join(candidates, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select("doc_id", about), f"{root}/sketches")
    of = lambda side: sketches.select(F.col("doc_id").alias(side), F.col("about").alias(f"about_{side}"))
    agree = similar_sketches(F.col("about_a"), F.col("about_b"), percent / 100)

    led = shared.where("doc_id <> leader").select(F.least("doc_id", "leader").alias("a"), F.greatest("doc_id", "leader").alias("b")).distinct()
    tested = stored(led.join(of("a"), "a").join(of("b"), "b").where(agree).select("a", "b"), f"{root}/led")
    links = stored(_confirm(tested, texts, size, percent), f"{root}/links-led")
    labels = connected_components(links, f"{root}/led-components")

    # What a key's leader isn't connected with is compared with all others there, inside the join.
    label_of = labels.withColumnRenamed("node", "doc_id")
    placed = (shared.join(label_of, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
              .join(label_of.select(F.col("doc_id").alias("leader"), F.col("component").alias("main")), "leader", "left")
              .withColumn("main", F.coalesce("main", "leader")))
    placed = stored(placed.select("band", "at", "n", "doc_id", "component", "main"), f"{root}/members-of-keys")
    apart = placed.where("component <> main")
    placed = placed.join(apart.select("band").distinct(), "band", "left_semi").join(sketches, "doc_id")
    placed = stored(placed.select("band", "at", "n", "doc_id", "component", "main", "about"), f"{root}/placed")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    one = placed.where("component <> main").select("band", "at", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), F.col("doc_id").alias("a"), F.col("component").alias("component_a"), F.col("about").alias("about_a"))
    other = placed.select("band", F.pmod(F.xxhash64("doc_id"), blocks).cast("int").alias("block"), F.col("doc_id").alias("b"), F.col("component").alias("component_b"), "main", F.col("about").alias("about_b"))
    first_key = reduce(Column.__and__, ((F.col("at") <= i) | (F.col("about_a.bands")[i] != F.col("about_b.bands")[i]) for i in range(BANDS)))
    rest = (one.join(other, (one["band"] == other["band"]) & (one["block"] == other["block"]) & (F.col("component_a") != F.col("component_b"))
                     & ((F.col("component_b") == F.col("main")) | (F.col("a") < F.col("b"))) & first_key & agree)
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().join(tested, ["a", "b"], "left_anti"))
    more = stored(_confirm(rest, texts, size, percent), f"{root}/links-rest")
    final = connected_components(labels.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more), f"{root}/components")
    return (members.join(final.withColumnRenamed("node", "head"), "head", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "head").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
