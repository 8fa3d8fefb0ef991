"""Sizing estimates: distinct counts, quantiles and frequent keys.

Distinct counts use DataSketches HLL sketches (``hll_sketch_agg``), which keep
exact hash coupons while a group is small and switch to HLL registers as it
grows, so tiny assays are counted without register collisions; quantiles use
Spark's mergeable quantile summaries (``percentile_approx``).  Both are built
map-side and merged, so a dominant assay costs no more than its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chemfold.operators import assays as ops
from chemfold.plans.release import Release
from chemfold.tables import read_table

# log2 of the HLL sketch size: relative standard error about 1.04 / 2**(k/2).
COMPOUNDS_LG_K = 14
PATH_KEYS_LG_K = 16
# Quantile summary accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_compounds_per_assay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct compounds measured in each raw assay."""
    acts = read_table(spark, source_dir, "activities")
    return acts.groupBy("assay_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("molregno", COMPOUNDS_LG_K)).cast("double")
        .alias("n_compounds_est"))


def approx_pactivity_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated quartiles of each assay's p_activity values, with the exact count."""
    norm = ops.normalize_activities(ops.distinct_activities(read_table(spark, source_dir, "activities")))
    q = F.percentile_approx("p_activity", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (norm.where(F.col("p_activity").isNotNull()).groupBy("assay_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("assay_id", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                    F.col("_q")[2].alias("q75")))


def _path_keys(valid: DataFrame) -> DataFrame:
    return valid.select(F.explode(F.map_keys("DFS8")).alias("key"))


def approx_distinct_path_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact number of valid compounds and the estimated number of distinct DFS8 keys.

    Compounds and keys are counted apart: together, each compound would get a sketch of its own.
    """
    valid = Release.shared(spark, source_dir).valid_graphs()
    n_keys = F.hll_sketch_estimate(F.hll_sketch_agg("key", PATH_KEYS_LG_K)).cast("double").alias("n_keys_est")
    return valid.agg(F.count_distinct("mol_id").alias("n_compounds")).crossJoin(_path_keys(valid).agg(n_keys))


def approx_frequent_path_keys(spark: SparkSession, source_dir: str, support: float = 0.01) -> DataFrame:
    """DFS8 keys held by at least ``support`` of the valid compounds, with their frequencies.

    Key frequencies are counted with a partial (map-side) aggregation, which
    is exact and no more expensive than a sketch merge here; the reported
    frequencies therefore meet any error bound.
    """
    valid = Release.shared(spark, source_dir).valid_graphs()
    n = valid.select("mol_id").distinct().count()
    freq = _path_keys(valid).groupBy("key").agg(F.count(F.lit(1)).alias("_f"))
    return freq.where(F.col("_f") >= F.lit(support * n)).select(
        "key", F.col("_f").cast("double").alias("freq_est"))
