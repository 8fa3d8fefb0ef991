"""Cross-validation folds from a compound cluster mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chemfold.functions.hashing import h60


def assign_folds(df: DataFrame, cluster_mapping: DataFrame, n_folds: int = 3,
                 key: str = "mol_id") -> DataFrame:
    """Attach ``cluster_id`` and ``fold`` by a left join on ``mol_id``.

    The mapping's own ``fold`` wins; without one, a cluster's fold is a hash of
    its id, so a cluster never spans folds.  Unmapped compounds get fold -1.
    """
    mapping = cluster_mapping.select(
        F.col(key), F.col("cluster_id"),
        (F.col("fold") if "fold" in cluster_mapping.columns
         else F.pmod(h60(F.col("cluster_id").cast("string")), F.lit(n_folds))).cast("int").alias("_fold"))
    cols = [c for c in df.columns if c not in ("cluster_id", "fold")]
    return (df.select(*cols).join(mapping, on=key, how="left")
            .withColumn("fold", F.coalesce(F.col("_fold"), F.lit(-1)).cast("int"))
            .drop("_fold"))


def duplicated_mapping_ids(cluster_mapping: DataFrame, key: str = "mol_id") -> DataFrame:
    """Ids that occur more than once in a mapping (each must occur at most once)."""
    return cluster_mapping.groupBy(key).count().where(F.col("count") > 1)
