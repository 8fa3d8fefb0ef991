"""Loading the release's source tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from chemfold.schemas import SOURCE_TABLES


def table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table as Parquet under its declared schema."""
    return spark.read.schema(SOURCE_TABLES[name]).parquet(table_path(source_dir, name))
