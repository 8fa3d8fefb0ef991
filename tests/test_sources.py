"""SQLite reads, stage tables and publishing."""

import glob
import os
import sqlite3

import pytest
from chemfold.sources.publish import Item, publish_items, record_set, table
from chemfold.sources.sdf import read_sdf
from chemfold.sources.stages import read_stage, stage_complete, write_stage


def test_stage_round_trip_and_rerun_replaces(spark, scratch):
    df = spark.range(10)
    write_stage(df, scratch, "t", num_partitions=3)
    write_stage(df, scratch, "t", num_partitions=3)
    assert read_stage(spark, scratch, "t").count() == 10
    assert stage_complete(spark, scratch, "t")


def test_publish_refuses_overwrite(spark, scratch):
    out = os.path.join(scratch, "results")
    listing = publish_items(spark, {"a": table(spark.range(3))}, out).collect()
    assert [(r.name, r.n_rows) for r in listing] == [("a", 3)]
    with pytest.raises(FileExistsError):
        publish_items(spark, {"a": table(spark.range(3))}, out)


def test_stopped_publishing_is_completed(spark, scratch):
    def stop(path):
        spark.range(2).write.parquet(path)
        raise KeyboardInterrupt

    out = os.path.join(scratch, "results")
    items = {"a": table(spark.range(3)), "b": table(spark.range(5))}
    with pytest.raises(KeyboardInterrupt):
        publish_items(spark, items | {"b": Item(stop, items["b"].count)}, out)
    assert {r.name: r.n_rows for r in publish_items(spark, items, out).collect()} == {"a": 3, "b": 5}
    assert spark.read.parquet(f"{out}/b").count() == 5


def test_damaged_record_file_is_not_published(spark, scratch):
    out = os.path.join(scratch, "results")
    rows = record_set(spark.createDataFrame([(i, i % 2) for i in range(20)], "k int, fold int"))

    def damage(path):
        rows.write(path)
        victim = sorted(glob.glob(f"{path}/fold=1/*.tfrecord"))[0]
        with open(victim, "r+b") as f:
            f.seek(14)
            f.write(b"\xff\xff")

    with pytest.raises(ValueError, match="damaged"):
        publish_items(spark, {"records": Item(damage, rows.count)}, out)
    assert not os.path.exists(f"{out}/published")


def test_sdf_with_both_line_ends(spark, scratch):
    """Records made up for the test; the first has CRLF ends, most others don't."""
    records = [f"title {i}\n prog\n\n  0  0\nM  END" for i in range(10)]
    ends = ["\r\n", "\n", "\n", "\r\n", "\n", "\n", "\n", "\r\n", "\r\n", "\n"]
    for name, order in (("mixed", ends), ("mostly_crlf", ["\n", *["\r\n"] * 9])):
        path = f"{scratch}/{name}.sdf"
        with open(path, "w", newline="") as f:
            f.write("".join(r.replace("\n", e) + f"{e}$$$${e}" for r, e in zip(records, order)))
        assert sorted(r.record.strip("\n") for r in read_sdf(spark, path).collect()) == records
