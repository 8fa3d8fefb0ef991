"""Stage tables of a run: Parquet tables passed between the workflow's tasks.

A run is a directory ``<runs root>/<run id>``.  Each stage is written once with
``mode("overwrite")`` so a rerun replaces it, and a ``_SUCCESS`` marker tells a
resumed run that the stage is complete.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def stage_path(run_dir: str, name: str) -> str:
    return os.path.join(run_dir, name if "." in name else f"{name}.parquet")


def write_stage(df: DataFrame, run_dir: str, name: str, num_partitions: int | None = None,
                partition_cols: list[str] | None = None) -> str:
    """Write ``df`` as stage ``name``; a rerun replaces it rather than appending."""
    if num_partitions:
        df = df.repartition(num_partitions)
    writer = df.write.mode("overwrite")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    path = stage_path(run_dir, name)
    writer.parquet(path)
    return path


def read_stage(spark: SparkSession, run_dir: str, name: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(stage_path(run_dir, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, checked through the cluster's Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def stage_complete(spark: SparkSession, run_dir: str, name: str) -> bool:
    """True when the stage has been written completely (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, os.path.join(stage_path(run_dir, name), "_SUCCESS"))


def write_whole(spark: SparkSession, path: str, write: Callable[[str], object]) -> None:
    """Call ``write`` with a new folder beside ``path``, which takes that name once it is complete.

    So whatever stands at ``path`` is whole, and a stopped attempt can simply be made again.  What it
    had written stays in its own folder, whose name starts with ``_`` so that no reader picks it up.
    """
    parent, name = os.path.split(path.rstrip("/"))
    attempt = os.path.join(parent, f"_{name}-{uuid.uuid4().hex[:12]}")
    write(attempt)
    if path_exists(spark, path):
        raise FileExistsError(f"{path} already exists")
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.rename(hadoop_path(attempt), hadoop_path(path)):
        raise OSError(f"cannot rename {attempt} to {path}")
