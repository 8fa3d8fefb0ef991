"""Molecular feature operators: each appends one named column to a compound table.

Inputs carry ``atoms`` and ``bonds``.  The prepared graph is computed once
per row in its own projection and every feature reads it, so a whole feature
set needs no shuffle but that of the structural keys.  :func:`with_graphs` and
:func:`with_paths`, which prepare tables for several sets, find graphs and paths
in Arrow batches, as that is several times faster.

Keyed features are ``map<string, double>`` (key to count or value); bit
features are sorted ``array<int>`` of set bits.  A compound without any match
gets an empty map or array, never NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chemfold.functions import graph as G
from chemfold.functions import pharmacophores
from chemfold.functions.circles import circular_bits, circular_counts
from chemfold.functions.exprs import let
from chemfold.functions.motifs import motif_counts
from chemfold.functions.paths import path_counts
from chemfold.functions.preparation import prepare_graph
from chemfold.sources.shipping import ship_package

GRAPH = "graph"

FEATURE_SETS = {
    "semisparse": ["CATS2D", "SHED", "PubChem", "maccs_fp", "rdkit_fp"],
    "sparse": ["ECFC4", "ECFC6", "DFS8"],
    "tox": ["tox_fp"],
    "morgan": ["morgan_fp"],
}

# Key sets of the structural-key catalog used by each bit feature.
KEY_SETS = {"PubChem": "pubchem", "maccs_fp": "maccs", "tox_fp": "tox"}

# Radius of the environments that each circular count feature takes in.
CIRCLES = {"ECFC4": 2, "ECFC6": 3}

# What identifies a compound's row, as far as the table has it.
ROW_KEY = ["dataset", "mol_id", "record_no"]


def with_graph(df: DataFrame) -> DataFrame:
    """Add the prepared graph (hydrogens, rings, aromaticity) as column ``graph``."""
    if GRAPH in df.columns:
        return df
    return df.withColumn(GRAPH, G.prepare_graph(F.col("atoms"), F.col("bonds")))


def with_graphs(df: DataFrame) -> DataFrame:
    """The same as :func:`with_graph`, by Arrow batches: for whole tables, whose graphs are stored."""
    if GRAPH in df.columns:
        return df
    ship_package(df.sparkSession)
    return df.withColumn(GRAPH, prepare_graph(F.col("atoms"), F.col("bonds")))


def _on_graph(fn) -> Column:
    return let(F.col(GRAPH), fn)


def _apply(df: DataFrame, name: str, expr_fn, at_once: bool = False) -> DataFrame:
    """Add ``expr_fn`` of the graph as column ``name``; ``at_once`` where it takes many graphs at once."""
    ship_package(df.sparkSession)
    had = GRAPH in df.columns
    out = with_graphs(df).withColumn(name, expr_fn(F.col(GRAPH))) if at_once else with_graph(df).withColumn(name, _on_graph(expr_fn))
    return out if had else out.drop(GRAPH)


def ecfc4(df: DataFrame) -> DataFrame:
    """ECFC4: counts of circular atom environments to radius 2."""
    return _apply(df, "ECFC4", lambda g: circular_counts(g, {"n": 2})["n"], at_once=True)


def ecfc6(df: DataFrame) -> DataFrame:
    """ECFC6: counts of circular atom environments to radius 3."""
    return _apply(df, "ECFC6", lambda g: circular_counts(g, {"n": 3})["n"], at_once=True)


def dfs8(df: DataFrame, depth: int = 8) -> DataFrame:
    """DFS8: counts of labelled linear paths of 0 to ``depth`` bonds."""
    return _apply(df, "DFS8", lambda g: path_counts(g, depth), at_once=True)


def path_fp(df: DataFrame, max_bonds: int = 7, n_bits: int = 2048) -> DataFrame:
    """rdkit_fp: linear paths of 1 to ``max_bonds`` bonds hashed into ``n_bits`` bits.

    Stored DFS8 path counts are used as far as they reach.
    """
    if "DFS8" in df.columns and max_bonds <= 8:
        return df.withColumn("rdkit_fp", let(F.col("DFS8"), lambda paths: G.hashed_path_bits(paths, 1, max_bonds, n_bits)))
    return _apply(df, "rdkit_fp", lambda g: G.hashed_bits(G.path_keys(g, max_bonds, 1), n_bits))


def morgan_fp(df: DataFrame, radius: int = 2, n_bits: int = 2048) -> DataFrame:
    """morgan_fp: circular environment ids to ``radius`` folded into ``n_bits`` bits."""
    return _apply(df, "morgan_fp", lambda g: circular_bits(g, radius, n_bits), at_once=True)


def cats2d(df: DataFrame, max_distance: int = 9) -> DataFrame:
    """CATS2D: counts of pharmacophore type pairs by bond distance 0..max_distance."""
    return _apply(df, "CATS2D", lambda g: pharmacophores.cats2d(g, max_distance), at_once=True)


def shed(df: DataFrame, max_distance: int = 20) -> DataFrame:
    """SHED: entropy-based value of each pharmacophore type pair's distance distribution."""
    return _apply(df, "SHED", lambda g: pharmacophores.shed(g, max_distance), at_once=True)


def _motifs(graph: Column, paths: Column) -> Column:
    """Entries of all motifs and their counts: path keys as they are, others as ``kind:pattern``."""
    return F.concat(F.map_entries(motif_counts(graph)), F.map_entries(paths))


def structural_keys(df: DataFrame, catalog: DataFrame, key_set: str, name: str) -> DataFrame:
    """Bits of ``key_set`` that each compound satisfies, as column ``name``.

    A catalog row holds when the compound's count of its motif (element,
    ring, path or neighbourhood) reaches ``min_count``; a bit is set when any
    of its rows holds.
    """
    ship_package(df.sparkSession)
    graphed = with_graphs(df)
    paths = F.col("DFS8") if "DFS8" in df.columns else path_counts(F.col(GRAPH))
    out = _join_key_bits(graphed.withColumn("_motifs", _motifs(F.col(GRAPH), paths)), catalog, {name: key_set})
    return out.drop("_motifs") if GRAPH in df.columns else out.drop("_motifs", GRAPH)


def _join_key_bits(df: DataFrame, catalog: DataFrame, key_sets: dict[str, str]) -> DataFrame:
    """Add a bit column for each of ``key_sets`` (column name to key set) by one join on ``_motifs``.

    Only the motifs that a catalog row asks for are grouped back by compound.
    """
    ids = [c for c in ROW_KEY if c in df.columns]
    no_path = F.col("pattern").rlike("^(element|ring|neighborhood):")
    rules = (catalog.where(F.col("key_set").isin(list(key_sets.values())) & ((F.col("kind") != "path") | ~no_path))
             .select("key_set", F.when(F.col("kind") == "path", F.col("pattern")).otherwise(F.concat("kind", F.lit(":"), "pattern")).alias("motif"),
                     "bit", "min_count"))
    bits = [F.sort_array(F.collect_set(F.when(F.col("key_set") == key_set, F.col("bit")))).alias(f"_{name}")
            for name, key_set in key_sets.items()]
    hits = (df.select(*ids, F.inline("_motifs").alias("motif", "n")).join(rules, "motif")
            .where("n >= min_count").groupBy(*ids).agg(*bits))
    out = df.drop(*key_sets)
    return out.join(hits, ids, "left").select(*out.columns, *[
        F.coalesce(f"_{name}", F.array().cast("array<int>")).alias(name) for name in key_sets])


def pubchem_keys(df: DataFrame, catalog: DataFrame) -> DataFrame:
    return structural_keys(df, catalog, "pubchem", "PubChem")


def maccs_keys(df: DataFrame, catalog: DataFrame) -> DataFrame:
    return structural_keys(df, catalog, "maccs", "maccs_fp")


def tox_alerts(df: DataFrame, catalog: DataFrame) -> DataFrame:
    return structural_keys(df, catalog, "tox", "tox_fp")


def _plain_circles(radius: int) -> Column:
    return _on_graph(lambda g: G.circular_counts(g, radius))


def _with_intermediates(df: DataFrame, names: list[str], at_once: bool) -> DataFrame:
    """Add what the features ``names`` share: ``_paths``, ``_circles`` and ``_motifs``, as far as they need it.

    Path counts and circular counts are found once per row in their
    own projection; each feature then reads them, however many use them.  Without ``at_once`` they are plain expressions.
    """
    wanted = set(names)
    counted = path_counts(F.col(GRAPH)) if at_once else _on_graph(lambda g: G.path_counts(g))
    radii = {name: radius for name, radius in CIRCLES.items() if name in wanted}
    if wanted & {"DFS8", "PubChem", "maccs_fp", "tox_fp", "rdkit_fp"}:
        df = df.withColumn("_paths", F.col("DFS8") if "DFS8" in df.columns else counted)
    if radii:
        df = df.withColumn("_circles", circular_counts(F.col(GRAPH), radii) if at_once else F.struct(
            *(_plain_circles(radius).alias(name) for name, radius in radii.items())))
    if wanted & set(KEY_SETS):
        df = df.withColumn("_motifs", _motifs(F.col(GRAPH), F.col("_paths")))
    return df


def _feature_expr(name: str) -> Column:
    if name == "DFS8":
        return F.col("_paths")
    if name in CIRCLES:
        return F.col("_circles")[name]
    if name == "morgan_fp":
        return circular_bits(F.col(GRAPH), 2, 2048)
    if name == "CATS2D":
        return pharmacophores.cats2d(F.col(GRAPH))
    if name == "SHED":
        return pharmacophores.shed(F.col(GRAPH))
    if name == "rdkit_fp":
        return let(F.col("_paths"), lambda paths: G.hashed_path_bits(paths, 1, 7, 2048))
    raise ValueError(f"unknown feature {name}")


def with_paths(df: DataFrame) -> DataFrame:
    """Add the prepared graph and the DFS8 path counts, which several feature sets share."""
    ship_package(df.sparkSession)
    return with_graphs(df).withColumn("DFS8", path_counts(F.col(GRAPH)))


def compute_features(df: DataFrame, feature_set: str, catalog: DataFrame | None = None,
                     keep_graph: bool = False) -> DataFrame:
    """Append every feature of ``feature_set`` (semisparse, sparse, tox or morgan).

    Calls can be chained.  The whole set is one projection over the prepared
    graph; a ``graph`` column or ``DFS8`` path counts already present (see
    :func:`with_paths`) are reused rather than recomputed.  All structural
    keys of the set come from one join with the catalog.
    """
    names = FEATURE_SETS[feature_set]
    key_sets = {name: KEY_SETS[name] for name in names if name in KEY_SETS}
    if key_sets and catalog is None:
        raise ValueError(f"{', '.join(key_sets)} need a structural-key catalog")
    ship_package(df.sparkSession)
    shared_paths = "DFS8" in df.columns
    at_once = bool(key_sets) or GRAPH in df.columns
    base = (with_graphs if at_once else with_graph)(df.drop(*[n for n in names if n != "DFS8"]))
    out = _with_intermediates(base, names, at_once)
    out = out.select(*out.columns, *[_feature_expr(n).alias(n) for n in names
                                     if n not in out.columns and n not in key_sets])
    if key_sets:
        out = _join_key_bits(out, catalog, key_sets)
    out = out.select(*[c for c in base.columns if c not in names], *names)
    if shared_paths and "DFS8" not in names:
        out = out.drop("DFS8")
    return out if keep_graph else out.drop(GRAPH)


def graph_summary(df: DataFrame) -> DataFrame:
    """Per compound: heavy atoms, heavy bonds, aromatic bonds and rings by size."""
    return _apply(df, "graph_summary", lambda g: F.struct(
        F.size(g["heavy"]).alias("n_heavy"), g["n_bonds"].alias("n_bonds"),
        g["n_aromatic"].alias("n_aromatic"),
        G.run_length_counts(F.transform(g["rings"], lambda r: F.lpad(F.size(r).cast("string"), 2, "0")))
        .alias("rings")))
