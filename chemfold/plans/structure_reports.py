"""Validation reports on the structure file and the molecule dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chemfold.functions.exprs import run_length_counts
from chemfold.plans.release import Release
from chemfold.tables import read_table


def sdf_error_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Structure records per parse outcome (NULL error for records that parsed)."""
    return Release.shared(spark, source_dir).compounds().groupBy("error").agg(
        F.count(F.lit(1)).alias("n_records"))


def element_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Atoms and compounds per element symbol over valid compounds.

    Elements are counted inside each compound's row first, so the shuffle
    carries one small row per (compound, element) and is combined map-side.
    """
    valid = Release.shared(spark, source_dir).valid_compounds()
    per_mol = valid.select(F.explode(run_length_counts(
        F.transform("atoms", lambda a: a["element"]))).alias("element", "n"))
    return per_mol.groupBy("element").agg(
        F.sum("n").cast("bigint").alias("n_atoms"), F.count(F.lit(1)).alias("n_compounds"))


def heavy_atom_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid compounds per heavy-atom count."""
    valid = Release.shared(spark, source_dir).valid_compounds()
    n_heavy = F.size(F.filter("atoms", lambda a: a["element"] != "H")).cast("int")
    return valid.groupBy(n_heavy.alias("n_heavy")).agg(F.count(F.lit(1)).alias("n_compounds"))


def structure_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Molecules without a structure, structures without a molecule, and both."""
    dictionary = read_table(spark, source_dir, "molecules").select(
        F.col("chembl_id").alias("mol_id")).distinct().withColumn("_d", F.lit(True))
    structures = Release.shared(spark, source_dir).valid_compounds().select("mol_id") \
        .distinct().withColumn("_s", F.lit(True))
    status = (F.when(F.col("_d") & F.col("_s"), F.lit("both"))
              .when(F.col("_d"), F.lit("no_structure")).otherwise(F.lit("no_molecule")))
    counted = (dictionary.join(structures, on="mol_id", how="full_outer")
               .groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("n_ids")))
    every = spark.createDataFrame([("both",), ("no_structure",), ("no_molecule",)], "status string")
    return every.join(counted, on="status", how="left").select(
        "status", F.coalesce(F.col("n_ids"), F.lit(0)).cast("bigint").alias("n_ids"))


def cluster_fold_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clusters of the mapping whose members sit in more than one fold."""
    mapping = read_table(spark, source_dir, "cluster_map")
    per_fold = mapping.groupBy("cluster_id", "fold").agg(F.count(F.lit(1)).alias("_n"))
    return (per_fold.groupBy("cluster_id")
            .agg(F.count(F.lit(1)).alias("n_folds"), F.sum("_n").cast("bigint").alias("n_members"))
            .where(F.col("n_folds") > 1))


def cluster_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many clusters have each size, exposing dominant scaffold families."""
    sizes = read_table(spark, source_dir, "cluster_map").groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("cluster_size"))
    return sizes.groupBy("cluster_size").agg(
        F.count(F.lit(1)).alias("n_clusters"),
        (F.count(F.lit(1)) * F.col("cluster_size")).alias("n_members"))


CLUSTER_FOLD_VIOLATIONS_SQL = """
SELECT cluster_id, count(DISTINCT fold) AS n_folds, count(*) AS n_members
FROM cluster_map GROUP BY cluster_id HAVING count(DISTINCT fold) > 1
"""

CLUSTER_SIZE_DISTRIBUTION_SQL = """
SELECT cluster_size, count(*) AS n_clusters, CAST(sum(cluster_size) AS BIGINT) AS n_members
FROM (SELECT cluster_id, count(*) AS cluster_size FROM cluster_map GROUP BY cluster_id)
GROUP BY cluster_size
"""
