"""Feature, graph and vocabulary jobs over the compounds of a release.

Structure-only jobs run over the valid compounds (parsed, with an id, first
record per id); training-set jobs run over the merged compounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chemfold.functions import graph as G
from chemfold.functions.exprs import let
from chemfold.operators import features as FT
from chemfold.operators.folds import assign_folds
from chemfold.plans.release import Release


def _valid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid compounds with their stored prepared graph and DFS8 path counts."""
    return Release.shared(spark, source_dir).valid_graphs().select("mol_id", "atoms", "bonds", "graph", "DFS8")


def _prepared(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid compounds with their stored prepared graph."""
    return Release.shared(spark, source_dir).valid_prepared().select("mol_id", "graph")


def _graph_col(df: DataFrame, name: str, fn) -> DataFrame:
    return FT.with_graph(df).select("mol_id", let(F.col(FT.GRAPH), fn).alias(name))


# -- structure jobs -------------------------------------------------------------

def perceive_rings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Simple cycles of 3 to 8 heavy atoms per compound, counted by size."""
    sizes = _graph_col(_prepared(spark, source_dir), "sizes", lambda g: G.run_length_counts(
        F.transform(g["rings"], lambda r: F.lpad(F.size(r).cast("string"), 2, "0"))))
    return sizes.select("mol_id", F.explode("sizes").alias("ring_size", "n_rings")).select(
        "mol_id", F.col("ring_size").cast("int"), F.col("n_rings").cast("bigint"))


def aromatic_bonds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Heavy-atom bonds and aromatic bonds per compound."""
    out = _graph_col(_prepared(spark, source_dir), "s", lambda g: F.struct(
        g["n_bonds"].cast("bigint").alias("n_bonds"), g["n_aromatic"].cast("bigint").alias("n_aromatic")))
    return out.select("mol_id", "s.n_bonds", "s.n_aromatic")


def atom_distances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Heavy-atom pairs per compound at each bond distance."""
    prof = _graph_col(_prepared(spark, source_dir), "p", lambda g: G.distance_profile(g))
    return prof.select("mol_id", F.explode("p").alias("distance", "n_pairs")).select(
        "mol_id", F.col("distance").cast("int"), F.col("n_pairs").cast("bigint"))


def prepare_graphs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The prepared graph of every valid compound, with a summary of what preparation found."""
    out = _graph_col(_prepared(spark, source_dir), "g", lambda g: g)
    return out.select(
        "mol_id",
        F.size("g.heavy").cast("int").alias("n_heavy"),
        F.aggregate(F.transform("g.heavy", lambda i: F.col("g.hcount")[i]), F.lit(0),
                    lambda a, x: a + x).alias("n_hydrogens"),
        F.size("g.rings").cast("int").alias("n_rings"),
        F.col("g.n_bonds").alias("n_bonds"), F.col("g.n_aromatic").alias("n_aromatic_bonds"),
        "g")


def dfs8(spark: SparkSession, source_dir: str) -> DataFrame:
    """DFS8 path counts of every valid compound, one row per (mol_id, key)."""
    return _valid(spark, source_dir).select("mol_id", F.explode("DFS8").alias("key", "n")).select(
        "mol_id", "key", F.col("n").cast("bigint"))


def _keys(spark: SparkSession, source_dir: str, key_set: str, name: str) -> DataFrame:
    release = Release.shared(spark, source_dir)
    compounds = _valid(spark, source_dir)
    return FT.structural_keys(compounds, release.table("key_catalog"), key_set, name).select("mol_id", name)


def pubchem_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """PubChem bits of every valid compound."""
    return _keys(spark, source_dir, "pubchem", "PubChem")


def maccs_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """maccs_fp bits of every valid compound."""
    return _keys(spark, source_dir, "maccs", "maccs_fp")


def tox_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """tox_fp toxicophore bits of every valid compound."""
    return _keys(spark, source_dir, "tox", "tox_fp")


def duplicate_structures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compounds under different ids that share one structure, grouped by structure.

    Groups are found by aggregating on the stored structure id and joined
    back, so a structure shared by a large share of compounds is combined
    map-side rather than sorted in one window partition.
    """
    hashed = Release.shared(spark, source_dir).structures()
    groups = (hashed.groupBy("structure")
              .agg(F.min("mol_id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
              .where(F.col("group_size") > 1))
    return hashed.join(groups, on="structure").select("mol_id", "group_id", "group_size")


def fold_leakage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merged compounds whose identical structure also sits in another fold."""
    release = Release.shared(spark, source_dir)
    merged = release.merged().select("record_no")
    hashed = assign_folds(release.structures().join(merged, on="record_no", how="left_semi"),
                          release.table("cluster_map"))
    folds = (hashed.select("structure", "fold").distinct()
             .groupBy("structure").agg(F.collect_set("fold").alias("folds"))
             .where(F.size("folds") > 1))
    return (hashed.join(folds, on="structure")
            .select("mol_id", "fold",
                    F.size(F.array_remove("folds", F.col("fold"))).cast("bigint").alias("n_other_folds"))
            .where(F.col("n_other_folds") > 0))


# -- merged-compound features ----------------------------------------------------

def _feature(spark: SparkSession, source_dir: str, fn, name: str) -> DataFrame:
    return fn(Release.shared(spark, source_dir).prepared().select("mol_id", FT.GRAPH)).select("mol_id", name)


def ecfc4(spark: SparkSession, source_dir: str) -> DataFrame:
    """ECFC4 count map of every merged compound."""
    return _feature(spark, source_dir, FT.ecfc4, "ECFC4")


def ecfc6(spark: SparkSession, source_dir: str) -> DataFrame:
    """ECFC6 count map of every merged compound."""
    return _feature(spark, source_dir, FT.ecfc6, "ECFC6")


def cats2d(spark: SparkSession, source_dir: str) -> DataFrame:
    """CATS2D pharmacophore pair counts of every merged compound."""
    return _feature(spark, source_dir, FT.cats2d, "CATS2D")


def shed(spark: SparkSession, source_dir: str) -> DataFrame:
    """SHED pharmacophore pair values of every merged compound."""
    return _feature(spark, source_dir, FT.shed, "SHED")


def path_fp(spark: SparkSession, source_dir: str) -> DataFrame:
    """rdkit_fp hashed path bits of every merged compound."""
    return FT.path_fp(Release.shared(spark, source_dir).graphs().select("mol_id", "DFS8")).select("mol_id", "rdkit_fp")


def morgan_fp(spark: SparkSession, source_dir: str) -> DataFrame:
    """morgan_fp folded circular bits of every merged compound."""
    return _feature(spark, source_dir, FT.morgan_fp, "morgan_fp")


def compute_semisparse_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merged compounds with the semisparse set, stored as ``features_semisparse``."""
    return Release.shared(spark, source_dir).features_semisparse().select(
        "mol_id", *FT.FEATURE_SETS["semisparse"])


def compute_sparse_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merged compounds with the sparse set, stored as ``features_sparse``."""
    return Release.shared(spark, source_dir).features_sparse().select("mol_id", *FT.FEATURE_SETS["sparse"])


def compute_tox_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merged compounds with tox_fp, stored as the partial table the Morgan step reads."""
    return Release.shared(spark, source_dir).features_tox_partial().select("mol_id", "tox_fp")


def compute_morgan_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The tox feature table with morgan_fp appended, stored as ``features_tox_morgan``."""
    return Release.shared(spark, source_dir).features_tox_morgan().select("mol_id", "tox_fp", "morgan_fp")


# -- vocabularies -----------------------------------------------------------------

def build_vocabulary_dfs8(spark: SparkSession, source_dir: str) -> DataFrame:
    """DFS8 keys found in at least two merged compounds, with dense ids by frequency."""
    from chemfold.operators.vocabulary import build_vocabulary
    table = Release.shared(spark, source_dir).graphs().select("dataset", "mol_id", "DFS8")
    return build_vocabulary(table, ["DFS8"])


def clean_features_dfs8(spark: SparkSession, source_dir: str) -> DataFrame:
    """DFS8 counts of every merged compound as a sparse vector over the DFS8 vocabulary."""
    from chemfold.operators.vocabulary import clean_features
    table = Release.shared(spark, source_dir).graphs().select("dataset", "mol_id", "DFS8")
    return clean_features(table, ["DFS8"]).select("mol_id", "DFS8_clean")


def clean_sparse_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """ECFC4, ECFC6 and DFS8 pruned to corpus vocabularies and re-encoded as sparse vectors."""
    return Release.shared(spark, source_dir).cleaned("sparse").select(
        "mol_id", "ECFC4_clean", "ECFC6_clean", "DFS8_clean")


def clean_semisparse_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """CATS2D and SHED pruned to corpus vocabularies and re-encoded as sparse vectors."""
    return Release.shared(spark, source_dir).cleaned("semisparse").select("mol_id", "CATS2D_clean", "SHED_clean")
