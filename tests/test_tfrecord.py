"""TFRecord framing, Example encoding and the distributed sink."""

import glob
import os

import pytest

from chemfold.sources.tfrecord import (column_kinds, crc32c, crc32c_many, decode_example, encode_example,
                                       frame_records, read_records, read_tfrecords, tfrecord_stats,
                                       write_tfrecords)
from pyspark.sql import types as T


def test_crc32c_check_value():
    assert crc32c(b"123456789") == 0xE3069283


def test_crc32c_of_many_lengths():
    def by_byte(data):
        crc = 0xFFFFFFFF
        for byte in data:
            crc ^= byte
            for _ in range(8):
                crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
        return crc ^ 0xFFFFFFFF

    texts = [bytes((7 * i + n) % 256 for i in range(n)) for n in (0, 1, 3, 4, 5, 255, 256, 257, 700, 0, 2)]
    assert crc32c_many(texts).tolist() == [by_byte(t) for t in texts]


def test_failed_write_leaves_no_files(spark, scratch):
    def fail_late(batches):
        for batch in batches:
            yield batch
        raise RuntimeError("stopped")

    path = os.path.join(scratch, "records")
    df = spark.range(20).repartition(2)
    with pytest.raises(Exception):
        write_tfrecords(df.mapInArrow(fail_late, df.schema), path)
    assert not glob.glob(f"{path}/**/*.tfrecord", recursive=True)
    write_tfrecords(df, path)
    assert sorted(os.listdir(path))[0] == "_SUCCESS" and read_tfrecords(spark, path, df.schema).count() == 20


def test_golden_bytes():
    kinds = column_kinds(T.StructType([T.StructField("a", T.ArrayType(T.LongType()))]))
    payload = encode_example({"a": [1, 300]}, kinds)
    assert payload.hex() == "0a0e0a0c0a016112071a050a0301ac02"
    framed = frame_records([payload])
    assert framed.hex() == "1000000000000000" + "95fbfe18" + payload.hex() + "1db60f1b"
    assert read_records(framed) == [payload]


def test_corruption_is_detected():
    kinds = column_kinds(T.StructType([T.StructField("a", T.LongType())]))
    framed = bytearray(frame_records([encode_example({"a": 5}, kinds)]))
    framed[14] ^= 0xFF
    with pytest.raises(ValueError):
        read_records(bytes(framed))


def test_nested_types_are_rejected():
    with pytest.raises(TypeError):
        column_kinds(T.StructType([T.StructField("v", T.StructType([T.StructField("x", T.IntegerType())]))]))


def test_sink_round_trip_by_fold(spark, scratch):
    rows = [("ChEMBL", f"M{i}", i % 3 - 1, [i, i + 1], [1.5, -2.0], None if i == 4 else "x") for i in range(10)]
    df = spark.createDataFrame(rows, "dataset string, mol_id string, fold int, idx array<int>, "
                                     "vals array<double>, note string").repartition(3)
    path = os.path.join(scratch, "records")
    write_tfrecords(df, path, partition_by="fold")
    assert sorted(os.listdir(path)) == ["_SUCCESS", "fold=-1", "fold=0", "fold=1"]
    decoded = []
    for f in glob.glob(os.path.join(path, "fold=*", "*.tfrecord")):
        with open(f, "rb") as fh:
            decoded += [decode_example(p) for p in read_records(fh.read())]
    by_id = {d["mol_id"][0].decode(): d for d in decoded}
    assert len(decoded) == 10 and len(by_id) == 10
    assert by_id["M7"]["idx"] == [7, 8] and by_id["M7"]["fold"] == [0]
    assert by_id["M7"]["vals"] == [1.5, -2.0]
    assert "note" not in by_id["M4"] and by_id["M3"]["note"] == [b"x"]
    stats = tfrecord_stats(spark, path).collect()
    assert sum(s.n_records for s in stats) == 10 and all(s.checksums_ok for s in stats)
    with pytest.raises(Exception):
        write_tfrecords(df, path, partition_by="fold")


def test_reader_returns_exactly_what_was_written(spark, scratch):
    # Odd rows: NULL scalars and arrays, empty arrays, negative and 64-bit ints,
    # non-ASCII text, NULL elements inside a list (dropped, as Example lists hold no NULLs).
    schema = ("name string, n bigint, flag boolean, x double, ids array<int>, "
              "words array<string>, fold int")
    rows = [
        ("Ærø-1", -5, True, 0.5, [1, -2, 300], ["a", "β"], 0),
        (None, None, None, None, None, None, 1),
        ("", 2 ** 62, False, -1.25, [], [], 1),
        ("tab\tname", 0, None, 3.0, [7], [""], -1),
        ("dup", 1, True, 2.0, [1, None, 2], ["z", None], 0),
        ("dup", 1, True, 2.0, [1, None, 2], ["z", None], 0),
    ]
    df = spark.createDataFrame(rows, schema).repartition(4)
    path = os.path.join(scratch, "round-trip")
    write_tfrecords(df, path, partition_by="fold")
    back = read_tfrecords(spark, path, df.schema)
    assert back.schema == df.schema
    expected = [tuple([v for v in c if v is not None] if isinstance(c, list) else c for c in r) for r in rows]
    got = [tuple(r) for r in back.collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_reader_takes_folder_values_and_detects_corruption(spark, scratch):
    df = spark.createDataFrame([(i, i % 2) for i in range(20)], "k int, fold int")
    path = os.path.join(scratch, "by-folder")
    write_tfrecords(df, path, partition_by="fold")
    only_key = read_tfrecords(spark, path, "k int, fold int, missing string")
    assert sorted((r.k, r.fold, r.missing) for r in only_key.collect()) == [(i, i % 2, None) for i in range(20)]
    victim = sorted(glob.glob(os.path.join(path, "fold=1", "*.tfrecord")))[0]
    data = bytearray(open(victim, "rb").read())
    data[20] ^= 0xFF
    with open(victim, "wb") as fh:
        fh.write(bytes(data))
    with pytest.raises(Exception):
        read_tfrecords(spark, path, "k int, fold int").collect()


def test_reader_of_an_empty_record_set(spark, scratch):
    df = spark.createDataFrame([], "k int, fold int")
    path = os.path.join(scratch, "empty")
    write_tfrecords(df, path, partition_by="fold")
    assert read_tfrecords(spark, path, df.schema).count() == 0
