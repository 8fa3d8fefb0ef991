"""Similar structures across folds, shuffled records and extended vocabularies equal plain versions."""

import random
from collections import Counter, defaultdict

import pytest
from chemfold.operators.shuffling import stored_order, write_shuffled
from chemfold.operators.vocabulary import build_vocabulary, extend_vocabulary
from chemfold.sources.tfrecord import read_tfrecords


def nearest(rows, limit=0.5):
    out = {}
    for m, fold, keys in rows:
        found = [(-len(keys & k) / len(keys | k), n) for n, f, k in rows if f != fold and keys and k and len(keys & k) >= limit * len(keys | k)]
        if found:
            out[m] = (fold, min(found)[1], pytest.approx(-min(found)[0]))
    return out


def test_shuffled_records(spark, scratch):
    rows = [("X", f"M{i:04d}", f, [i]) for f, n in ((-1, 5), (0, 700), (1, 16), (2, 40)) for i in range(f * 1000 + 1000, f * 1000 + 1000 + n)]
    df = spark.createDataFrame(rows, "dataset string, mol_id string, fold int, label_indices array<int>")
    write_shuffled(df.repartition(5), f"{scratch}/a", seed=1)
    write_shuffled(df.orderBy("mol_id").coalesce(2), f"{scratch}/b", seed=1)
    write_shuffled(df, f"{scratch}/c", seed=2)
    a, b, c = ({r.mol_id: tuple(r)[1:] for r in stored_order(spark, f"{scratch}/{name}").collect()} for name in "abc")
    assert a == b != c and a.keys() == c.keys() == {r[1] for r in rows}
    assert sorted(map(tuple, read_tfrecords(spark, f"{scratch}/a", df.schema).collect())) == sorted(rows)
    write_shuffled(df.where("false"), f"{scratch}/none")
    assert stored_order(spark, f"{scratch}/none").count() == 0
    sizes = defaultdict(Counter)
    for fold, file_no, _ in a.values():
        sizes[fold][file_no] += 1
    assert {f: sorted(s) for f, s in sizes.items()} == {-1: list(range(5)), 0: list(range(16)), 1: list(range(16)), 2: list(range(16))}
    assert all(max(s.values()) - min(s.values()) <= 1 for s in sizes.values())
    order = sorted((m for m in a if a[m][0] == 0), key=lambda m: a[m][1:])
    ranks, n = [int(m[1:]) - 1000 for m in order], 700
    assert abs(sum((i - (n - 1) / 2) * (r - (n - 1) / 2) for i, r in enumerate(ranks)) / (n * (n * n - 1) / 12)) < 5 / n ** .5


def test_extended_vocabulary_keeps_ids(spark):
    schema = "mol_id string, X map<string, double>, Y map<string, double>"
    table = lambda *rows: spark.createDataFrame([(f"m{i}", dict.fromkeys(x, 1.0), dict.fromkeys(y, 1.0)) for i, (x, y) in enumerate(rows)], schema)
    old = build_vocabulary(table(("abc", ""), ("abd", ""), ("a", "")), ["X", "Y"])
    new = table(("bz", "q"), ("zy", "q"), ("zy", ""), ("w", ""))
    got = extend_vocabulary(old, new, ["X", "Y"])
    want = {("X", "a", 0, 0, False), ("X", "b", 1, 1, False), ("X", "z", 2, 3, True), ("X", "y", 3, 2, True), ("Y", "q", 0, 2, True)}
    assert {tuple(r) for r in got.collect()} == want
    assert {tuple(r)[:4] for r in extend_vocabulary(got, new, ["X", "Y"]).collect()} == {w[:4] for w in want}
