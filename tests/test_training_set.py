"""Merge, assay index, folds, structural keys and structure duplicates."""

import random

import pytest
from pyspark.sql import functions as F

from chemfold.functions.isomorphism import same_graph
from chemfold.operators import features as FT
from chemfold.operators.folds import assign_folds
from chemfold.operators.merge import index_assays, merge_assays, union_sources
from chemfold.operators.structures import identify_structures
from tests import brute

SCHEMA = ("mol_id string, atoms array<struct<idx:int,element:string,charge:int>>, "
          "bonds array<struct<a:int,b:int,bond_order:int>>")


def test_merge_keeps_labelled_compounds_only(spark):
    compounds = spark.createDataFrame([("ChEMBL", "M1", 1), ("ChEMBL", "M2", 2), ("ChEMBL", "M3", 3)],
                                      "dataset string, mol_id string, record_no long")
    labels = spark.createDataFrame([("M1", "B", 1), ("M1", "A", -1), ("M2", "A", 1), ("M9", "A", 1)],
                                   "mol_id string, assay_id string, label int")
    index = index_assays(labels)
    assert sorted((r.assay_id, r.assay_idx) for r in index.collect()) == [("A", 0), ("B", 1)]
    merged = {r.mol_id: [tuple(x) for x in r.labels] for r in merge_assays(compounds, labels, index).collect()}
    assert merged == {"M1": [(0, -1), (1, 1)], "M2": [(0, 1)]}


def test_sources_are_never_matched(spark):
    comp = spark.createDataFrame([("M1", 1)], "mol_id string, record_no long")
    lab = spark.createDataFrame([("M1", "A", 1)], "mol_id string, assay_id string, label int")
    c, l = union_sources({"X": (comp, lab), "Y": (comp, lab)})
    index = index_assays(l)
    merged = sorted((r.dataset, [tuple(x) for x in r.labels]) for r in merge_assays(c, l, index).collect())
    assert merged == [("X", [(0, 1)]), ("Y", [(1, 1)])]


def test_folds(spark):
    df = spark.createDataFrame([("M1",), ("M2",), ("M3",)], "mol_id string")
    with_fold = spark.createDataFrame([("M1", 7, 2), ("M2", 7, 2)], "mol_id string, cluster_id long, fold int")
    got = {r.mol_id: (r.cluster_id, r.fold) for r in assign_folds(df, with_fold).collect()}
    assert got == {"M1": (7, 2), "M2": (7, 2), "M3": (None, -1)}
    hashed = spark.createDataFrame([("M1", 7), ("M2", 7), ("M3", 8)], "mol_id string, cluster_id long")
    got = {r.mol_id: r.fold for r in assign_folds(df, hashed, n_folds=3).collect()}
    assert got["M1"] == got["M2"] and all(0 <= f < 3 for f in got.values())


def test_structural_keys(spark):
    atoms, bonds = brute.molecule("C C O O", [(0, 1, 1), (1, 2, 2), (1, 3, 1)])
    ring_atoms, ring_bonds = brute.molecule("C C C C C C", [(i, (i + 1) % 6, 4) for i in range(6)])
    df = spark.createDataFrame([("acid", atoms, bonds), ("benzene", ring_atoms, ring_bonds)], SCHEMA)
    catalog = spark.createDataFrame([
        ("k", 0, "element", "O", 2), ("k", 1, "element", "O", 3), ("k", 2, "path", "O-C=O", 1),
        ("k", 3, "neighborhood", "C(C,O,O)", 1), ("k", 4, "ring", "6a", 1), ("k", 5, "ring", "6", 2),
        ("k", 6, "neighborhood", "C(C,C)", 6), ("k", 6, "element", "N", 1), ("other", 7, "element", "C", 1),
    ], "key_set string, bit int, kind string, pattern string, min_count int")
    inline = {r.mol_id: r.fp for r in FT.structural_keys(df, catalog, "k", "fp").collect()}
    assert inline == {"acid": [0, 2, 3], "benzene": [4, 6]}
    assert {r.mol_id: r.fp for r in FT.structural_keys(FT.with_graph(df), catalog, "k", "fp").collect()} == inline
    # Two sources may use the same id for different compounds.
    sources = df.withColumn("dataset", F.col("mol_id")).withColumn("mol_id", F.lit("M1"))
    assert {r.dataset: r.fp for r in FT.structural_keys(sources, catalog, "k", "fp").collect()} == inline


MOLS = [
    ("a", "C C O N", [(0, 1, 1), (1, 2, 2), (1, 3, 1)]),
    ("b", "N C O C", [(3, 1, 1), (1, 2, 2), (1, 0, 1)]),
    ("c", "C C O N", [(0, 1, 1), (1, 2, 1), (1, 3, 2)]),
    ("ring6", "C C C C C C", [(i, (i + 1) % 6, 1) for i in range(6)]),
    ("two3", "C C C C C C", [(0, 1, 1), (1, 2, 1), (2, 0, 1), (3, 4, 1), (4, 5, 1), (5, 3, 1)]),
    ("kek", "C C C C C C", [(i, (i + 1) % 6, 2 if i % 2 else 1) for i in range(6)]),
    ("arom", "C C C C C C", [(i, (i + 1) % 6, 4) for i in range(6)]),
    ("h", "C O H", [(0, 1, 1), (0, 2, 1)]),
    ("noh", "O C", [(1, 0, 1)]),
]


# Two hydrocarbons of fused rings that differ in their ring sizes only.
FUSED = [("fused1", "C " * 10, [(a, b, 1) for a, b in ((0, 1), (0, 4), (1, 2), (1, 7), (2, 3), (3, 4), (4, 5), (5, 6), (5, 9), (6, 7), (7, 8), (8, 9))]),
         ("fused2", "C " * 10, [(a, b, 1) for a, b in ((0, 1), (0, 5), (1, 2), (1, 8), (2, 3), (3, 4), (4, 5), (4, 9), (5, 6), (6, 7), (7, 8), (8, 9))])]


def plain_graph(atoms, bonds):
    els, adj = brute.heavy_graph(atoms, bonds)
    for x, y in brute.aromatic_bonds(els, adj):
        adj[x][y] = adj[y][x] = 4
    return els, {i: 0 for i in els}, adj


def test_structures_match_exact_isomorphism(spark):
    drawn = [(k, *brute.molecule(a, b)) for k, a, b in MOLS + FUSED]
    rng = random.Random(5)
    for k, atoms, bonds in drawn[-2:]:
        for i in range(3):
            drawn.append((f"{k} again {i}", *brute.renumber(atoms, bonds, rng.sample(range(10), 10))))
    df = FT.with_graph(spark.createDataFrame(drawn, SCHEMA)).withColumn("record_no", F.monotonically_increasing_id())
    found = {r.mol_id: r.structure for r in identify_structures(df.checkpoint()).collect()}
    graphs = {k: plain_graph(*x) for k, *x in drawn}
    assert found.keys() == graphs.keys() and found["fused1"] != found["fused2"]
    for x in graphs:
        for y in graphs:
            assert (found[x] == found[y]) == brute.isomorphic(graphs[x], graphs[y]), (x, y)
    assert identify_structures(df.where("false")).count() == 0


def test_same_graph_agrees_with_backtracking_on_random_rings():
    rng = random.Random(1)
    graphs = []
    for _ in range(60):
        near = {i: {} for i in range(8)}
        for a, b in [(i, (i + 1) % 8) for i in range(8)] + [rng.sample(range(8), 2) for _ in range(2)]:
            near[a][b] = near[b][a] = 1
        order = rng.sample(range(8), 8)
        graphs.append({order[a]: {order[b]: o for b, o in x.items()} for a, x in near.items()})
    els, charges = dict.fromkeys(range(8), "C"), dict.fromkeys(range(8), 0)
    same = [(same_graph((els, a), (els, b)), brute.isomorphic((els, charges, a), (els, charges, b))) for a in graphs for b in graphs]
    assert all(x == y for x, y in same) and len(set(same)) == 2
