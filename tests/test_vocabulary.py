"""Vocabulary ids and sparse re-encoding."""

from chemfold.operators.ranking import dense_index
from chemfold.operators.vocabulary import build_vocabulary, clean_features

SCHEMA = "dataset string, mol_id string, X map<string,double>, Y map<string,double>"


def _table(spark):
    return spark.createDataFrame([
        ("s", "m1", {"a": 2.0, "b": 1.0, "c": 5.0}, {"p": 1.0}),
        ("s", "m2", {"a": 1.0, "b": 3.0}, {"p": 2.0, "q": 1.0}),
        ("s", "m3", {"a": 4.0, "z": 1.0}, {"q": 3.0}),
        ("s", "m4", {}, {}),
    ], SCHEMA)


def test_dense_ids_by_frequency_then_key(spark):
    vocab = {(r.feature, r.key): (r.doc_freq, r.id) for r in build_vocabulary(_table(spark), ["X", "Y"]).collect()}
    assert vocab == {("X", "a"): (3, 0), ("X", "b"): (2, 1), ("Y", "p"): (2, 0), ("Y", "q"): (2, 1)}


def test_clean_vectors(spark):
    out = {r.mol_id: r for r in clean_features(_table(spark), ["X", "Y"]).collect()}
    assert tuple(out["m1"].X_clean) == (2, [0, 1], [2.0, 1.0])
    assert tuple(out["m2"].X_clean) == (2, [0, 1], [1.0, 3.0])
    assert tuple(out["m3"].X_clean) == (2, [0], [4.0])
    assert tuple(out["m4"].X_clean) == (2, [], [])
    assert tuple(out["m2"].Y_clean) == (2, [0, 1], [2.0, 1.0])


def test_dense_index_is_gap_free_across_partitions(spark):
    from pyspark.sql import functions as F
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 7919 % 5000).alias("k"))
    ranked = dense_index(df, [F.col("k").desc()], "rank")
    got = sorted((r.k, r.rank) for r in ranked.collect())
    assert got == [(k, 4999 - k) for k in range(5000)]
