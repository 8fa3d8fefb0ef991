"""Training-record export: flat feature lists and labels, split by fold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chemfold.operators.folds import assign_folds

# The three export presets: which features each record set carries.
PRESETS = {
    "semisparse": ["CATS2D_clean", "SHED_clean", "PubChem", "maccs_fp", "rdkit_fp"],
    "sparse": ["ECFC4_clean", "ECFC6_clean", "DFS8_clean"],
    "tox_morgan": ["morgan_fp", "tox_fp"],
}


def record_rows(df: DataFrame, features: list[str], cluster_mapping: DataFrame) -> DataFrame:
    """The records before encoding: ids, fold, labels and each feature as flat lists.

    Sparse vectors become ``X_indices``, ``X_values`` and ``X_size``; bit sets
    become ``X_indices``.  Every record carries every feature, empty when
    nothing is set.
    """
    folded = assign_folds(df, cluster_mapping)
    cols = [F.col("dataset"), F.col("mol_id"), F.col("fold"),
            F.transform("labels", lambda l: l["assay_idx"]).alias("label_indices"),
            F.transform("labels", lambda l: l["label"]).alias("label_values")]
    for name in features:
        dtype = df.schema[name].dataType
        if isinstance(dtype, T.StructType):
            cols += [F.coalesce(F.col(f"{name}.indices"), F.array().cast("array<int>")).alias(f"{name}_indices"),
                     F.coalesce(F.col(f"{name}.values"), F.array().cast("array<double>")).alias(f"{name}_values"),
                     F.col(f"{name}.size").alias(f"{name}_size")]
        else:
            cols.append(F.coalesce(F.col(name), F.array().cast("array<int>")).alias(f"{name}_indices"))
    return folded.select(*cols)


def export_records(df: DataFrame, features: list[str], cluster_mapping: DataFrame, path: str) -> DataFrame:
    """Write ``record_rows`` as TFRecord files under ``path/fold=<k>/`` and return the rows."""
    from chemfold.sources.tfrecord import write_tfrecords
    rows = record_rows(df, features, cluster_mapping)
    write_tfrecords(rows, path, partition_by="fold")
    return rows
