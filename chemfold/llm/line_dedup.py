"""Removing lines that an earlier document already has.

The keys of all lines seen so far, with the first document that holds each, lie in sorted runs
on shared storage.  A batch of documents joins the runs to find its repeated lines, and the keys
that no run has become a run of their own.  When a level holds ``fan_in`` runs, they are merged
into one run of the next level, so a new batch reads few runs however many batches came before.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chemfold.llm.text import SPACES, ascii_lower, stored
from chemfold.session import new_run_dir

KEY = ["key", "check"]


def line_key(line: Column) -> Column:
    """What makes two lines equal: white space at the ends and the case of A-Z don't count."""
    return ascii_lower(F.btrim(line, F.lit(SPACES)))


class LineRuns:
    """Levelled sorted runs of ``key, check, first_doc``; each key is in one run only."""

    def __init__(self, spark: SparkSession, root: str, fan_in: int = 4):
        self.spark, self.root, self.fan_in = spark, root, fan_in
        self.levels: list[list[DataFrame]] = [[]]
        self.written = 0

    def _write(self, run: DataFrame) -> DataFrame:
        self.written += 1
        return stored(run.sortWithinPartitions(*KEY), f"{self.root}/run-{self.written}")

    def all(self) -> DataFrame:
        runs = [run for level in self.levels for run in level]
        empty = self.spark.createDataFrame([], "key long, check long, first_doc long")
        return reduce(DataFrame.unionByName, runs) if runs else empty

    def add(self, lines: DataFrame) -> None:
        """Add the keys of a batch (``doc_id, key, check``) that no run has."""
        first = lines.groupBy(*KEY).agg(F.min("doc_id").alias("first_doc"))
        self.levels[0].append(self._write(first.join(self.all(), KEY, "left_anti")))
        for i, level in enumerate(self.levels):
            if len(level) >= self.fan_in:
                if i + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[i + 1].append(self._write(reduce(DataFrame.unionByName, level).repartition(*KEY)))
                level.clear()


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, batches: int = 3) -> DataFrame:
    """``doc_id, n_lines, n_dropped, text`` with repeated lines removed, for every document.

    A line is dropped if its key has at least ``min_chars`` characters and a document with a
    smaller id holds the same key; repeats inside the first document stay.  Documents are taken in
    ``batches`` of ascending ids.  A null or empty text is one empty line, which stays; a null text
    returns as an empty one.  ``doc_id`` must be unique; other columns are ignored.
    """
    spark = docs.sparkSession
    root = new_run_dir(spark, "lines")
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    key = line_key(F.col("line"))
    lines = stored(docs.select("doc_id", F.explode(F.split("text", "\n")).alias("line"))
                   .select("doc_id", key.alias("line")).where(F.length("line") >= min_chars)
                   .select("doc_id", F.xxhash64("line").alias("key"), F.xxhash64(F.lit(1), "line").alias("check"))
                   .distinct(), f"{root}/lines")
    cuts = lines.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)]))
    edges = sorted(set(cuts.first()[0] or []))
    runs, repeats = LineRuns(spark, f"{root}/runs"), []
    for low, high in zip([None, *edges], [*edges, None]):
        batch = lines
        if low is not None:
            batch = batch.where(F.col("doc_id") > low)
        if high is not None:
            batch = batch.where(F.col("doc_id") <= high)
        runs.add(batch)
        repeats.append(batch.join(runs.all(), KEY).where("first_doc < doc_id").select("doc_id", "key"))
    repeated = (reduce(DataFrame.unionByName, repeats).groupBy("doc_id")
                .agg(F.collect_list("key").alias("repeated")))
    whole = F.split("text", "\n")
    kept = F.filter(whole, lambda line: ~((F.length(line_key(line)) >= min_chars)
                                          & F.array_contains("repeated", F.xxhash64(line_key(line)))))
    cleaned = (docs.join(repeated, "doc_id", "left")
               .select("doc_id", "text", F.size(whole).cast("long").alias("n_lines"),
                       F.when(F.col("repeated").isNotNull(), kept).alias("kept")))
    return cleaned.select(
        "doc_id", "n_lines",
        F.when(F.col("kept").isNull(), 0).otherwise(F.col("n_lines") - F.size("kept")).cast("long").alias("n_dropped"),
        F.when(F.col("kept").isNull(), F.col("text")).otherwise(F.array_join("kept", "\n")).alias("text"))
