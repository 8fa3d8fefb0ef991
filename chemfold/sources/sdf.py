"""SDF files: reading records in parallel and writing record shards.

An SDF file is a sequence of records, each terminated by a ``$$$$`` line.
Reading splits the text on that terminator with Spark's text source, so a
plain file is split across many tasks and every record stays whole; a gzip
file is read by one task per file and then spread out.  Each file is split
at the kind of terminator line, LF or CRLF, that it has more of; those
of the other kind are split within its rows.  All text is turned into LF text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TERMINATOR = "$$$$"


def files_by_line_ending(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The files under ``path`` by the ending, ``'\\n'`` or ``'\\r\\n'``, of most of their terminator lines."""
    text = spark.read.option("lineSep", "\n").text(path)
    crlf = (text.where(F.col("value").isin(TERMINATOR, TERMINATOR + "\r")).groupBy(F.input_file_name().alias("file"))
            .agg(F.sum(F.when(F.col("value") == TERMINATOR, -1).otherwise(1)).alias("balance")).where("balance > 0"))
    found = {row.file for row in crlf.collect()}  # a name for each file
    files = {"\n": [], "\r\n": []}
    for name in text.inputFiles():
        files["\r\n" if name in found else "\n"].append(name)
    return {ending: names for ending, names in files.items() if names}


def _numbered(records: DataFrame) -> DataFrame:
    """``record_no, record``: positions from 0 in the order of file names, then of the text.

    Every task numbers the records of its splits; how many each split has tells where it begins.
    """
    split = ["file", "start"]
    rows = records.withColumn("row", F.monotonically_increasing_id())
    splits = rows.groupBy(*split).agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    begins = splits.select(*split, "first", (F.sum("n").over(Window.orderBy(*split)) - F.col("n")).alias("begin"))
    return rows.join(begins, split).select((F.col("begin") + F.col("row") - F.col("first")).alias("record_no"), "record")


def read_sdf(spark: SparkSession, path: str, line_ending: str = "auto",
             num_partitions: int | None = None, numbered: bool = False) -> DataFrame:
    """One row per ``$$$$``-terminated record: ``record`` with LF line ends.

    ``line_ending`` is ``'\\n'``, ``'\\r\\n'`` or ``'auto'`` (what is more frequent in each
    file).  It only decides how the work is split: terminators of both kinds end a record.  Splitting
    happens only at terminator lines, so a text that contains one reads back as two records.
    ``num_partitions`` spreads the records of unsplittable (gzip) input over that many tasks.  With
    ``numbered``, ``record_no`` comes first, each record's position in the files together.
    """
    files = files_by_line_ending(spark, path) if line_ending == "auto" else {line_ending: [path]}
    if len(files) < 2:
        files = {ending: [path] for ending in files or ["\n"]}
    parts = [spark.read.option("lineSep", f"{sep}{TERMINATOR}{sep}").text(names).select(
        F.explode(F.split("value", r"\r?\n\$\$\$\$\r?\n", -1)).alias("value"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start")) for sep, names in files.items()]
    raw = reduce(DataFrame.unionByName, parts)
    # A file that starts with a terminator line, or ends without one, leaves
    # the terminator at the edge of a record: strip it there.
    text = F.regexp_replace(F.col("value"), r"^\$\$\$\$(\r?\n|$)", "")
    text = F.regexp_replace(text, r"(\r?\n)\$\$\$\$\r?\n?$", "$1")
    records = raw.select("file", "start", F.regexp_replace(text, "\r\n", "\n").alias("record")).where(
        F.length(F.trim(F.regexp_replace(F.col("record"), r"\s+", ""))) > 0)
    records = _numbered(records) if numbered else records.select("record")
    if num_partitions:
        records = records.repartition(num_partitions)
    return records


def shard_of(key: Column, num_shards: int) -> Column:
    """The shard a record goes to: a hash of its key, so repeated texts spread evenly."""
    return F.pmod(F.xxhash64(key), F.lit(num_shards)).cast("int")


def shard_records(records: DataFrame, path: str, num_shards: int = 100,
                  key: str = "record_no") -> DataFrame:
    """Write records as ``num_shards`` SDF shards under ``path/shard=<k>/``; return (key, shard).

    A record's shard is a hash of its key, so repeated texts spread evenly.
    Each task writes its own rows straight into per-shard files (no shuffle);
    a shard is the folder of its files.  Every record is written byte for
    byte and followed by a ``$$$$`` line.
    """
    sharded = records.withColumn("shard", shard_of(F.col(key), num_shards))
    (sharded.select("shard", F.concat(F.col("record"), F.lit("\n" + TERMINATOR)).alias("value"))
     .sortWithinPartitions("shard")
     .write.mode("errorifexists").partitionBy("shard").option("lineSep", "\n").text(path))
    return sharded.select(key, "shard")
