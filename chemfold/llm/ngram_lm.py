"""Scoring documents by cross-entropy difference between two n-gram models.

A target model and a background model share one vocabulary, all words of the corpus.  Both are word
bigram models smoothed with their unigrams, counted over all texts.  A document's score is the mean over
its words of the loss under the background model minus the loss under the target model: above zero, the
text is more like the target.

The tables of words and bigrams grow with the corpus, so they are never gathered.  Only the counts of the
most frequent words are known to all tasks.  Each document's bigrams are shuffled, counted and scored
where they meet, and summed by document: those that end in a rarer word by that word, so that it is
counted there too, and all others by bigram.  Only bigrams of two
of the ``FREQUENT`` commonest words, of which there is a fixed number, are counted apart and scored
without a shuffle.  Any other bigram has a word beyond these, so it makes up less than one in
``FREQUENT`` of all, and no task gets a hot key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chemfold.llm.text import mix, slices, stored, word_codes
from chemfold.session import new_run_dir

SIZE = 1 << 15  # tokens; 0 stands before a text's first word
RARE = SIZE - 1  # the token of words that aren't listed, which go by their codes
FREQUENT = 2048
MOST_TARGETS = 1_000_000  # ids sent to all tasks; of more, the marks are joined in a shuffle
STRENGTH = 5.0  # counts that the unigrams add to each bigram


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole, "text")):
        words, n = np.unique(word_codes(batch["text"], lower=True)[0].view(np.int64), return_counts=True)
        yield pa.RecordBatch.from_pydict({"word": words, "n": n})


class _Reader:
    """Turns texts into tokens; ``words`` lists the codes of those that have one, by rank."""

    def __init__(self, words: np.ndarray):
        self.order = np.argsort(words)
        self.known = words[self.order]

    def bigrams(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Row, preceding token, token and code of every word in a batch."""
        codes, starts = word_codes(batch["text"], lower=True)
        tokens = np.full(len(codes), RARE, np.int64)
        if len(self.known):
            at = np.minimum(np.searchsorted(self.known, codes.view(np.int64)), len(self.known) - 1)
            tokens = np.where(self.known[at] == codes.view(np.int64), self.order[at] + 1, RARE)
        rows = np.repeat(np.arange(batch.num_rows), np.diff(starts))
        before = np.concatenate([np.zeros(1, np.int64), tokens])[:-1]
        before[np.flatnonzero(np.diff(rows, prepend=-1))] = 0
        return rows, before, tokens, codes


def _bounded_counts(reader: _Reader):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Counts of frequent bigrams, then of words, then of preceding words, in one row of cells."""
        total = np.zeros((2, FREQUENT ** 2 + 2 * SIZE), np.int64)
        for batch in (part for whole in batches for part in slices(whole, "text")):
            rows, before, tokens, _ = reader.bigrams(batch)
            often = np.maximum(before, tokens) < FREQUENT
            marked = batch["target"].to_numpy(zero_copy_only=False)[rows].astype(bool)
            for row, chosen in enumerate((slice(None), marked)):
                a, b, c = before[chosen], tokens[chosen], often[chosen]
                cells = np.concatenate([a[c] * FREQUENT + b[c], FREQUENT ** 2 + b, FREQUENT ** 2 + SIZE + a])
                cells, n = np.unique(cells, return_counts=True)
                total[row, cells] += n
        seen = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_pydict({"cell": seen, "n": total[0, seen], "n_target": total[1, seen]})
    return count


def _rare_bigrams(reader: _Reader):
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Bigrams with a word beyond the frequent ones, by document.

        ``key`` and ``item`` tell them apart.  Where the last word is rare, it is the key and the word before it
        the item, and ``ahead`` counts how often yet another word follows; else the bigram is the key, with its
        last token in the lowest bits, and there is no item.  ``counts`` packs ``ahead``, ``target`` and ``n``: what differs little from row to row
        stands together, so that these many rows compress well.
        """
        for batch in (part for whole in batches for part in slices(whole, "text", 1 << 22)):
            row, before, tokens, words = reader.bigrams(batch)
            target = batch["target"].to_numpy(zero_copy_only=False).astype(np.int64)
            rare = tokens == RARE
            codes = np.where(rare, words, tokens.astype(np.uint64))
            last = np.concatenate([np.zeros(1, np.uint64), codes])[:-1]
            last[before == 0] = 0
            ahead = rare & np.append(row[1:] == row[:-1], [False] * min(len(row), 1))
            hashed = mix(~last)
            counted = np.maximum(before, tokens) >= FREQUENT
            token = np.uint64(SIZE - 1)
            key = np.where(rare, codes, mix(hashed + codes) & ~token | codes)[counted].view(np.int64)
            item = np.where(rare, (hashed >> np.uint64(24)) + np.uint64(1), np.uint64(0))[counted].view(np.int64)  # 40 bits tell a word's neighbours apart
            row, ahead = row[counted], ahead[counted]
            order = np.lexsort((item, key, row))
            row, key, item, ahead = row[order], key[order], item[order], np.concatenate([[0], np.cumsum(ahead[order])])
            new = np.ones(len(row), bool)
            new[1:] = (row[1:] != row[:-1]) | (key[1:] != key[:-1]) | (item[1:] != item[:-1])
            ends = np.append(np.flatnonzero(new), len(row))
            of = pa.array(row[ends[:-1]])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(of), pa.array((np.diff(ahead[ends]) << 32) + (target[row[ends[:-1]]] << 31) + np.diff(ends)),
                 pa.array(key[ends[:-1]]), pa.array(item[ends[:-1]])], ["doc_id", "counts", "key", "item"])
    return collect


def cross_entropy_difference(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, score`` for every document; higher is more like the target.

    ``targets`` has the ``doc_id`` of the target's documents; the background is all documents.  Null
    and empty texts have no words and score 0, and so does everything if the target has no words.  Rows
    with the same ``doc_id`` are scored as one document.
    """
    spark = docs.sparkSession
    root = new_run_dir(spark, "likeness")
    docs = docs.select("doc_id", "text")
    counted = stored(docs.select("text").mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), f"{root}/words")
    n_words = counted.count()
    ranked = counted.orderBy(F.desc("n"), "word").limit(RARE - 1).select("word").toPandas()["word"].to_numpy(np.int64)
    marks = targets.select("doc_id", F.lit(True).alias("target")).distinct()
    few = marks.count() <= MOST_TARGETS
    marked = docs.join(F.broadcast(marks) if few else marks, "doc_id", "left").withColumn("target", F.coalesce("target", F.lit(False)))
    if not few:
        marked = stored(marked, f"{root}/marked")
    reader = _Reader(ranked)

    cells = (marked.mapInArrow(_bounded_counts(reader), "cell long, n long, n_target long")
             .groupBy("cell").agg(F.sum("n").alias("n"), F.sum("n_target").alias("n_target")).toArrow())
    table = np.zeros((2, FREQUENT ** 2 + 2 * SIZE))
    table[:, cells["cell"].to_numpy()] = cells["n"].to_numpy(), cells["n_target"].to_numpy()
    frequent, words, before = np.split(table, [FREQUENT ** 2, FREQUENT ** 2 + SIZE], axis=1)
    total = words.sum(1, keepdims=True) + max(n_words, 1)
    prior = STRENGTH * (words + 1) / total
    context = np.log((before[0] + STRENGTH) / (before[1] + STRENGTH))
    context[RARE] = 0  # these are scored by word
    seen = frequent + np.tile(prior[:, :FREQUENT], FREQUENT)
    model = spark.sparkContext.broadcast((context, np.log(seen[1] / seen[0])))

    def score_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_context, of_pair = model.value
        for batch in (part for whole in batches for part in slices(whole, "text")):
            rows, a, b, _ = reader.bigrams(batch)
            often = np.maximum(a, b) < FREQUENT
            gain = of_context[a]
            gain[often] += of_pair[a[often] * FREQUENT + b[often]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.bincount(rows, minlength=batch.num_rows)),
                 pa.array(np.bincount(rows, gain, batch.num_rows).astype(float))], ["doc_id", "n_tokens", "gain"])

    columns = marked.select("doc_id", F.lit(0).cast("long").alias("n_tokens"), F.lit(0.0).alias("gain")).schema
    parts = marked.mapInArrow(score_frequent, columns)
    if words[1].any():
        whole = F.lit(0).cast("long")
        rare = marked.mapInArrow(_rare_bigrams(reader), marked.select("doc_id", *(whole.alias(name) for name in ("counts", "key", "item"))).schema)
        word, same = Window.partitionBy("key"), Window.partitionBy("key", "item")
        in_target = lambda name: F.when(F.col("target"), F.col(name)).otherwise(0)
        counts = F.col("counts")
        rare = (rare.repartition("key").sortWithinPartitions("key", "item")
                .select("doc_id", "key", "item", counts.bitwiseAND((1 << 31) - 1).alias("n"), F.shiftright(counts, 32).alias("ahead"),
                        (counts.bitwiseAND(1 << 31) != 0).alias("target"))
                .select("doc_id", F.when(F.col("item") == 0, F.col("key").bitwiseAND(SIZE - 1)).alias("token"), "n", "ahead", F.sum("n").over(word).alias("word_all"), F.sum(in_target("n")).over(word).alias("word_target"),
                        F.sum("ahead").over(word).alias("ahead_all"), F.sum(in_target("ahead")).over(word).alias("ahead_target"),
                        F.sum("n").over(same).alias("n_all"), F.sum(in_target("n")).over(same).alias("n_target")))
        priors = spark.createDataFrame(list(zip(range(RARE), *prior[:, :RARE].tolist())), "token long, of_all double, of_target double")
        of_all, of_target = (F.coalesce(listed, STRENGTH * (F.col(n) + 1) / float(size))
                             for listed, n, size in zip(("of_all", "of_target"), ("word_all", "word_target"), total[:, 0]))
        gain = (F.col("n") * F.log((F.col("n_target") + of_target) / (F.col("n_all") + of_all))
                + F.col("ahead") * F.log((F.col("ahead_all") + STRENGTH) / (F.col("ahead_target") + STRENGTH)))
        parts = parts.unionByName(rare.join(F.broadcast(priors), "token", "left")
                                  .select("doc_id", F.lit(0).cast("long").alias("n_tokens"), gain.alias("gain")))
    sums = parts.groupBy("doc_id").agg(F.sum("n_tokens").alias("n_tokens"), F.sum("gain").alias("gain"))
    scored = (F.col("n_tokens") > 0) & F.lit(bool(words[1].any()))
    return sums.select("doc_id", "n_tokens", F.when(scored, F.col("gain") / F.col("n_tokens")).otherwise(0.0).alias("score"))
