"""Dense 0-based ids in a global order, without funnelling rows into one task.

A window ``row_number()`` with no partition key moves every row to a single
task.  Instead the rows are range-partitioned and sorted by Spark, each row
takes its position within its partition, and a per-partition offset (one row
per partition, so tiny) turns positions into global ids.  The numbered table
is checkpointed first so that the positions cannot change between the two uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def dense_index(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add column ``name``: the 0-based rank of each row under ``order`` (ties must not occur)."""
    numbered = (df.orderBy(*order)
                .withColumn("_mid", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    part = F.shiftright(F.col("_mid"), _LOW_BITS)
    local = F.col("_mid") - F.shiftleft(part, _LOW_BITS)
    sizes = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    # One row per input partition: bounded by the partition count, not the data.
    return (numbered.join(F.broadcast(offsets), part == F.col("_part"))
            .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + local).cast("int"))
            .drop("_mid", "_part", "_offset"))
