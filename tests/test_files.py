"""Reading raw files: record positions over many splits, databases in several files, and a whole run from them."""

import os
import sqlite3

import pytest
from pyspark.sql import functions as F
from chemfold.sources.sdf import files_by_line_ending, read_sdf
from chemfold.tables import read_table


def test_positions_follow_the_files(spark, scratch):
    """Made-up records in three files of both line ends, split into many parts."""
    want = []
    for name, ending, n in (("a.sdf", "\n", 700), ("b.sdf", "\r\n", 900), ("c.sdf", "\n", 1)):
        own = [f"{name} {i}\n prog\n{'x' * (i % 90)}\n  0  0\nM  END" for i in range(n)]
        want += own
        with open(f"{scratch}/{name}", "w", newline="") as f:
            f.write("".join(r.replace("\n", ending) + f"{ending}$$$${ending}" for r in own))
    assert {e: sorted(map(os.path.basename, files)) for e, files in files_by_line_ending(spark, scratch).items()} == {"\n": ["a.sdf", "c.sdf"], "\r\n": ["b.sdf"]}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        df = read_sdf(spark, scratch, numbered=True)
        got = df.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert [r.record.strip("\n") for r in sorted(got, key=lambda r: r.record_no)] == want
    assert sorted(r.record_no for r in got) == list(range(len(want)))
    assert len({r.task for r in got if r.record.startswith("a")}) > 3 < len({r.task for r in got if r.record.startswith("b")})


def database(spark, sf_dir, folder, n_files=2):
    """The measurement tables of ``sf_dir`` as SQLite files in ``folder``."""
    os.makedirs(folder)
    for name in ("activities", "assays", "molecules"):
        table = read_table(spark, sf_dir, name)
        rows = table.withColumns({c: F.unix_micros(c) for c, kind in table.dtypes if kind == "timestamp"}).collect()
        for i in range(n_files):
            with sqlite3.connect(f"{folder}/{name}-{i}.db") as con:
                con.execute(f"CREATE TABLE {name} ({', '.join(table.columns)})")
                con.executemany(f"INSERT INTO {name} VALUES ({', '.join('?' * len(table.columns))})", map(tuple, rows[i::n_files]))
            con.close()
    return folder
