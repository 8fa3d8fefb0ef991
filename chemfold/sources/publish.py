"""Publishing a finished run's tables and record sets to a results location."""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chemfold.sources.sdf import shard_records
from chemfold.sources.stages import path_exists, write_whole
from chemfold.sources.tfrecord import tfrecord_stats, write_tfrecords

LISTING = "published"


@dataclass(frozen=True)
class Item:
    """Something to publish: how to write it to a path, and how to count what stands there."""
    write: Callable[[str], object]
    count: Callable[[str], int]


def table(df: DataFrame) -> Item:
    return Item(df.write.parquet, lambda path: df.sparkSession.read.parquet(path).count())


def record_set(rows: DataFrame) -> Item:
    """Rows published as TFRecord files by fold."""
    return Item(lambda path: write_tfrecords(rows, path, partition_by="fold"),
                lambda path: count_records(rows.sparkSession, path))


def sdf_shards(records: DataFrame, num_shards: int = 100) -> Item:
    """Structure records published as SDF shards.

    They are counted before writing: a damaged record may hold terminator lines of its own.
    """
    return Item(lambda path: shard_records(records, path, num_shards), lambda path: records.count())


def count_records(spark: SparkSession, path: str) -> int:
    """Records in the TFRecord files under ``path``; fails if any file is damaged."""
    stats = tfrecord_stats(spark, path)
    n, n_damaged, example = stats.agg(F.sum("n_records"), F.count_if(~F.col("checksums_ok")),
                                      F.min(F.when(~F.col("checksums_ok"), F.col("path")))).first()
    if n_damaged:
        raise ValueError(f"{n_damaged} damaged TFRecord files under {path}, such as {example}")
    return int(n or 0)


def published(spark: SparkSession, results_dir: str) -> DataFrame | None:
    """The listing of a completely published run, or None."""
    path = os.path.join(results_dir, LISTING)
    return spark.read.parquet(path) if path_exists(spark, path) else None


def publish_items(spark: SparkSession, items: dict[str, Item], results_dir: str) -> DataFrame:
    """Write each item to ``results_dir/<name>``; return ``name, n_rows`` as counted from the copies.

    The listing is written last and marks the run as published; a published run is never
    overwritten.  After a stop, items already there are whole and stay as they are.
    """
    if published(spark, results_dir) is not None:
        raise FileExistsError(f"{results_dir} is published already; a published run is never overwritten")
    counts = []
    for name, item in items.items():
        path = os.path.join(results_dir, name)
        if not path_exists(spark, path):
            write_whole(spark, path, item.write)
        counts.append((name, item.count(path)))
    listing = spark.createDataFrame(counts, "name string, n_rows bigint").coalesce(1)
    write_whole(spark, os.path.join(results_dir, LISTING), listing.write.parquet)
    return published(spark, results_dir)
