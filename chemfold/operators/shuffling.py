"""Training records in random order, over files of equal size that can be read straight through."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chemfold.operators.ranking import dense_index
from chemfold.sources.tfrecord import read_tfrecords, write_tfrecords


def write_shuffled(rows: DataFrame, path: str, seed: int = 0, n_files: int = 16) -> None:
    """Write records (``dataset, mol_id, fold`` and more) as ``n_files`` TFRecord files for each fold, in random order.

    A fold of fewer records gets a file for each.  The order follows from the ids and ``seed`` alone: a hash of both ranks the
    records of a fold, and they are dealt to its files in turn, so that sizes differ by one at most.
    """
    ids = ["dataset", "mol_id", "fold"]
    ranked = dense_index(rows.select(ids), [F.col("fold"), F.xxhash64(F.lit(seed), "dataset", "mol_id"), F.col("dataset"), F.col("mol_id")], "rank")
    folds = sorted(ranked.groupBy("fold").agg(F.min("rank").alias("first"), F.count(F.lit(1)).alias("n")).collect())  # a row for each fold
    places, total = F.lit(None).cast("struct<file: int, position: bigint>"), 0
    for fold, first, n in folds:
        files, at = min(n, n_files), F.col("rank") - first
        places = F.when(F.col("fold") == fold, F.struct((total + at % files).cast("int").alias("file"), F.floor(at / files).alias("position"))).otherwise(places)
        total += files
    placed = rows.join(ranked.select("dataset", "mol_id", places.alias("place")), ["dataset", "mol_id"])
    ordered = placed.repartitionById(max(total, 1), "place.file").sortWithinPartitions("place.position")
    write_tfrecords(ordered.select(rows.columns), path, partition_by="fold")


def stored_order(spark: SparkSession, path: str) -> DataFrame:
    """``mol_id, fold, file_no, position`` of every record under ``path``, as its files hold them."""
    row = F.monotonically_increasing_id()
    read = read_tfrecords(spark, path, "mol_id string, fold int").select("mol_id", "fold", F.spark_partition_id().alias("file"), row.alias("row"))
    files = read.groupBy("fold").agg(F.min("file").alias("first"))
    return read.join(F.broadcast(files), "fold").select(  # a row for each fold
        "mol_id", "fold", (F.col("file") - F.col("first")).alias("file_no"), F.col("row").bitwiseAND((1 << 33) - 1).alias("position"))
