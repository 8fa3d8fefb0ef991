"""Graph preparation and molecular features against hand-worked values and brute force."""

import math
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chemfold.functions import graph as G
from chemfold.functions.circles import circular_bits, circular_counts, xxhash64
from chemfold.functions.exprs import let
from chemfold.functions.motifs import motif_counts
from chemfold.functions.preparation import prepare_graph
from chemfold.functions.structure_codes import structure_code
from chemfold.operators import features as FT
from chemfold.operators.compounds import sdf_to_compounds, valid_compounds
from chemfold.tables import read_table
from tests import brute

SCHEMA = ("mol_id string, atoms array<struct<idx:int,element:string,charge:int>>, "
          "bonds array<struct<a:int,b:int,bond_order:int>>")

MOLS = {
    "methane": brute.molecule("C", []),
    "ethanol": brute.molecule("C C O", [(0, 1, 1), (1, 2, 1)]),
    "acetic": brute.molecule("C C O O", [(0, 1, 1), (1, 2, 2), (1, 3, 1)]),
    "benzene": brute.molecule("C C C C C C", [(i, (i + 1) % 6, 4) for i in range(6)]),
    "kekule": brute.molecule("C C C C C C", [(i, (i + 1) % 6, 2 if i % 2 == 0 else 1) for i in range(6)]),
    "pyrrole": brute.molecule("N C C C C", [(0, 1, 1), (1, 2, 2), (2, 3, 1), (3, 4, 2), (4, 0, 1)]),
    "naphthalene": brute.molecule("C C C C C C C C C C", [
        (0, 1, 2), (1, 2, 1), (2, 3, 2), (3, 4, 1), (4, 5, 2), (5, 0, 1),
        (4, 6, 1), (6, 7, 2), (7, 8, 1), (8, 9, 2), (9, 5, 1)]),
    "salt": brute.molecule("C C N Cl", [(0, 1, 1), (1, 2, 1)]),
    "explicit_h": brute.molecule("C O H H", [(0, 1, 1), (0, 2, 1), (0, 3, 1)]),
}


@pytest.fixture(scope="module")
def features(spark):
    df = spark.createDataFrame([(k, a, b) for k, (a, b) in MOLS.items()], SCHEMA)
    out = FT.compute_features(df, "sparse")
    out = FT.cats2d(FT.shed(out))
    out = FT.with_graph(out)
    out = out.withColumn("profile", let(F.col("graph"), lambda g: G.distance_profile(g)))
    return {r.mol_id: r for r in out.collect()}


def test_dfs8_hand_worked(features):
    assert dict(features["methane"].DFS8) == {"C": 1}
    assert dict(features["ethanol"].DFS8) == {"C": 2, "O": 1, "C-C": 1, "C-O": 1, "C-C-O": 1}
    assert dict(features["acetic"].DFS8) == {"C": 2, "O": 2, "C-C": 1, "C=O": 1, "C-O": 1,
                                             "C-C=O": 1, "C-C-O": 1, "O-C=O": 1}
    assert dict(features["benzene"].DFS8) == {"C" + ":C" * k: 6 for k in range(6)}


def test_aromatic_drawings_agree(features):
    for name in ["DFS8", "ECFC4", "ECFC6", "CATS2D", "SHED"]:
        assert dict(features["benzene"][name]) == dict(features["kekule"][name]), name
    assert features["kekule"].graph.n_aromatic == 6
    assert features["pyrrole"].graph.n_aromatic == 5
    assert features["naphthalene"].graph.n_aromatic == 11


def test_circular_counts(features):
    assert len(features["benzene"].ECFC4) == 3 and set(features["benzene"].ECFC4.values()) == {6}
    assert len(features["benzene"].ECFC6) == 4
    for r in features.values():
        assert set(r.ECFC4) <= set(r.ECFC6)


def test_pharmacophores(features):
    assert dict(features["ethanol"].CATS2D) == {"A-A:0": 1, "A-D:0": 1, "D-D:0": 1, "L-L:0": 1,
                                                "A-L:2": 1, "D-L:2": 1}
    assert features["benzene"].SHED["R-R"] == pytest.approx(2.871746, abs=1e-6)


def test_hydrogens(features):
    g = features["ethanol"].graph
    assert [g.hcount[i] for i in g.heavy] == [3, 2, 1]
    g = features["explicit_h"].graph
    assert g.heavy == [0, 1] and [g.hcount[i] for i in g.heavy] == [3, 1]
    g = features["pyrrole"].graph
    assert g.hcount[0] == 1


def test_fragments_have_no_cross_pairs(features):
    assert dict(features["salt"].profile) == {"000001": 2, "000002": 1}


def test_renumbering_changes_nothing(spark):
    rows = []
    for name in ["acetic", "naphthalene", "pyrrole"]:
        atoms, bonds = MOLS[name]
        rows.append((name, atoms, bonds))
        for k, perm in enumerate(brute.permutations_of(len(atoms))):
            a2, b2 = brute.renumber(atoms, bonds, perm)
            rows.append((f"{name}#{k}", a2, b2))
    df = spark.createDataFrame(rows, SCHEMA)
    out = FT.compute_features(df, "sparse").collect()
    by_base = {}
    for r in out:
        base = r.mol_id.split("#")[0]
        by_base.setdefault(base, []).append((dict(r.DFS8), dict(r.ECFC4), dict(r.ECFC6)))
    for base, variants in by_base.items():
        assert all(v == variants[0] for v in variants), base


@pytest.fixture(scope="module")
def real(spark, sf001):
    valid = valid_compounds(sdf_to_compounds(read_table(spark, sf001, "sdf_records")))
    out = FT.dfs8(FT.with_graph(valid))
    out = out.withColumn("profile", let(F.col("graph"), lambda g: G.distance_profile(g)))
    return out.select("mol_id", "atoms", "bonds", "DFS8", "profile", "graph.rings", "graph.n_aromatic").collect()


def test_against_brute_force(real):
    for r in real:
        els, adj = brute.heavy_graph([tuple(a) for a in r.atoms], [tuple(b) for b in r.bonds])
        assert dict(r.DFS8) == dict(brute.dfs8(els, adj)), r.mol_id
        ring_sets, _ = brute.rings(adj)
        assert sorted(sorted(x) for x in r.rings) == sorted(ring_sets), r.mol_id
        assert r.n_aromatic == len(brute.aromatic_bonds(els, adj)), r.mol_id
        assert {int(k): v for k, v in r.profile.items()} == dict(brute.distances(adj)), r.mol_id


def test_dfs8_laws(real):
    for r in real:
        els, adj = brute.heavy_graph([tuple(a) for a in r.atoms], [tuple(b) for b in r.bonds])
        singles = sum(v for k, v in r.DFS8.items() if G.BOND_SYMBOLS and not any(c in k for c in "-=#:~"))
        assert singles == len(els)
        n_bonds = sum(len(v) for v in adj.values()) // 2
        assert sum(v for k, v in r.DFS8.items() if sum(k.count(c) for c in "-=#:~") == 1) == n_bonds


def ring_chain(n):
    """A made-up chain of ``n`` atoms with a ring at its start and an atom of its own at the end."""
    return brute.molecule(" ".join("CNOCS"[i % 5] for i in range(n)), [(i, i + 1, 1 + i % 2) for i in range(n - 2)] + [(0, 5, 1)])


def test_paths_of_many_compounds_at_once(spark):
    rows = [(f"{k}{i}", a, b) for i in range(40) for k, (a, b) in [*MOLS.items(), ("chain", ring_chain(90)), ("none", ([], []))]]
    df = FT.with_paths(spark.createDataFrame(rows, SCHEMA).coalesce(1))
    plain = let(F.col("graph"), lambda g: G.path_counts(g, 8))
    got = df.select(F.map_entries("DFS8").alias("paths"), F.map_entries(plain).alias("plain")).collect()
    assert len(got) == len(rows) and all(r.paths == r.plain for r in got)
    assert "ArrowEvalPython" in df._jdf.queryExecution().executedPlan().toString()


def test_path_bits_follow_from_stored_paths(spark):
    df = FT.with_paths(spark.createDataFrame([("x", *ring_chain(20))], SCHEMA))
    assert FT.path_fp(df).first().rdkit_fp == FT.path_fp(df.drop("DFS8")).first().rdkit_fp != []
    none = df.withColumn("DFS8", F.create_map().cast("map<string,double>"))
    assert FT.path_fp(none).first().rdkit_fp == []


def test_type_pairs_of_compounds_over_several_blocks(spark):
    drawn = {n: ring_chain(n) for n in (7, 64, 65, 150)}
    df = FT.with_graph(spark.createDataFrame([(str(n), *x) for n, x in drawn.items()], SCHEMA))
    types, levels = let(F.col("graph"), lambda g: G.atom_types(g)), let(F.col("graph"), lambda g: G.distance_levels(g))
    for r in FT.shed(FT.cats2d(df)).select("*", types.alias("types"), levels.alias("levels")).collect():
        _, adj = brute.heavy_graph(*drawn[int(r.mol_id)])
        near = {}
        for start in adj:
            seen = {start: 0}
            for a in (order := [start]):
                for b in adj[a]:
                    if b not in seen:
                        seen[b] = seen[a] + 1
                        order.append(b)
            near |= {(start, b): d for b, d in seen.items()}
        assert near == {(i, 64 * block + bit): d for block, level in enumerate(r.levels) for d, atoms in enumerate(level)
                        for i, bits in enumerate(atoms) for bit in range(64) if bits >> bit & 1}
        pairs = Counter((*sorted((x, y)), d) for (a, b), d in near.items() if a < b for x in r.types[a] for y in r.types[b])
        assert {k: n for k, n in r.CATS2D.items() if not k.endswith(":0")} == {
            f"{x}-{y}:{d}": n for (x, y, d), n in pairs.items() if d <= 9 and "R" not in (x, y)}
        spread = {}
        for (x, y, d), n in pairs.items():
            if x in "ADLR" and y in "ADLR":
                spread.setdefault(f"{x}-{y}", Counter())[min(d, 20)] += n
        assert r.SHED == pytest.approx({k: math.exp(-sum(n / c.total() * math.log(n / c.total()) for n in c.values())) for k, c in spread.items()})


def test_graphs_of_many_compounds_are_those_of_each(spark):
    """Made-up drawings, with bonds from an atom to itself, repeated bonds, hydrogens, charges and fused rings."""
    rng = random.Random(5)
    drawn = [("none", [], []), *((name, *mol) for name, mol in MOLS.items())]
    for i in range(200):
        n = rng.randrange(1, 24)
        atoms = [(k, rng.choice(["C", "C", "C", "N", "O", "S", "P", "H", "Cl", "Xx"]), rng.choice([None, 0, 0, 0, 1, -1])) for k in range(n)]
        drawn.append((str(i), atoms, [(rng.randrange(n), rng.randrange(n), rng.choice([1, 1, 2, 2, 3, 4, 5])) for _ in range(rng.randrange(n + 5))]))
    df = spark.createDataFrame(drawn, SCHEMA).repartition(3)
    both = df.select("mol_id", prepare_graph(F.col("atoms"), F.col("bonds")).alias("many"), G.prepare_graph(F.col("atoms"), F.col("bonds")).alias("each")).collect()
    assert len(both) == len(drawn) and any(len(r.each.rings) > 2 for r in both)
    for r in both:
        assert r.many == r.each, r.mol_id


def test_motifs_of_many_compounds_are_those_of_each(spark):
    odd = {"none": ([], []), "star": brute.molecule("C F Cl Br I H", [(0, k, 1) for k in range(1, 6)])}
    df = FT.with_graph(spark.createDataFrame([(name, *mol) for name, mol in (MOLS | odd).items()], SCHEMA).repartition(2))
    paths = F.create_map().cast("map<string,double>")
    both = df.select(motif_counts(F.col("graph")).alias("many"), let(F.col("graph"), lambda g: G.motif_counts(g, g["el"], paths)).alias("each")).collect()
    assert len(both) == len(MOLS) + 2 and any("neighborhood:C(Br,Cl,F)" in r.many for r in both)
    for r in both:
        assert r.many == r.each


def test_pharmacophores_of_many_compounds_are_those_of_each(spark):
    """Made-up drawings with chains longer than the last distance, fragments, charges, acids and atoms of several types."""
    rng = random.Random(8)
    drawn = [("none", [], []), ("long", *ring_chain(40)), *((name, *mol) for name, mol in MOLS.items())]
    for i in range(150):
        n = rng.randrange(1, 40)
        atoms = [(k, rng.choice(["C", "C", "C", "N", "O", "S", "P", "H", "Cl"]), rng.choice([0, 0, 0, 1, -1])) for k in range(n)]
        drawn.append((str(i), atoms, [(k, max(0, k - rng.choice([1, 1, 1, 2])), rng.choice([1, 1, 2])) for k in range(1, n) if rng.random() < 0.95]))
    df = FT.with_graph(spark.createDataFrame(drawn, SCHEMA).repartition(3))
    one = lambda fn: let(F.col("graph"), fn)
    for r in FT.shed(FT.cats2d(df)).select("mol_id", "CATS2D", "SHED", one(lambda g: G.cats2d(g)).alias("cats"), one(lambda g: G.shed(g)).alias("shed")).collect():
        assert r.CATS2D == r.cats, r.mol_id
        assert r.SHED == pytest.approx(r.shed), r.mol_id


def test_structure_codes_do_not_depend_on_the_drawing(spark):
    rng, drawn = random.Random(2), []
    for name, (atoms, bonds) in [*MOLS.items(), ("chain", ring_chain(40)), ("longer", ring_chain(41))]:
        for _ in range(4):
            at = rng.sample(range(len(atoms)), len(atoms))
            moved = [(at[k], *atom[1:]) for k, atom in enumerate(atoms)]
            drawn.append((name, sorted(moved), rng.sample([(at[b], at[a], o) for a, b, o in bonds], len(bonds))))
    df = FT.with_graph(spark.createDataFrame(drawn, SCHEMA).repartition(3))
    codes = {(r.mol_id, r.code) for r in df.select("mol_id", structure_code(F.col("graph")).alias("code")).collect()}
    assert len(codes) == len(MOLS) + 2 and len({code for _, code in codes}) == len(MOLS) + 1  # the two drawings of benzene are one structure


def test_circular_features_of_many_compounds(spark, sf001):
    """Environments found for many compounds at once are those of the plain expressions."""
    df = FT.with_graphs(valid_compounds(sdf_to_compounds(read_table(spark, sf001, "sdf_records"))))
    both = df.select(circular_counts(F.col("graph"), {"two": 2, "three": 3}).alias("many"), circular_bits(F.col("graph"), 2, 2048).alias("bits"),
                     let(F.col("graph"), lambda g: G.circular_counts(g, 2)).alias("two"), let(F.col("graph"), lambda g: G.circular_counts(g, 3)).alias("three")).collect()
    assert len(both) > 1000
    for r in both:
        assert list(r.many.two.items()) == list(r.two.items()) and list(r.many.three.items()) == list(r.three.items())
        assert r.bits == sorted({int(key) % 2048 for key in r.two})


def test_hashes_of_texts(spark):
    texts = ["", "é", *("0123456789|:,-" * 9)[:100].split("|"), *(("ab|1:-7," * 20)[:n] for n in range(130))]
    want = [r.h for r in spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i").select(F.xxhash64("t").alias("h")).collect()]
    assert xxhash64(pa.array(texts)).tolist() == want
    assert xxhash64(pa.array(texts).slice(5, 40)).tolist() == want[5:45]


def test_paths_are_counted_in_batches(spark):
    df = FT.dfs8(spark.createDataFrame([("m", *MOLS["ethanol"])], SCHEMA))
    assert df._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") >= 1
    assert dict(df.first().DFS8) == {"C": 2, "O": 1, "C-C": 1, "C-O": 1, "C-C-O": 1}
