"""Stable 60-bit hashing shared by fold assignment and feature ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def h60(s: Column) -> Column:
    """First 15 hex digits of md5(s) as a BIGINT; identical in Spark and DuckDB."""
    return F.conv(F.substring(F.md5(s), 1, 15), 16, 10).cast("bigint")
