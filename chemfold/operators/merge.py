"""Assay indexing, the compound-label merge, and stacking several sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chemfold.operators.ranking import dense_index


def index_assays(labels: DataFrame, dataset: str | None = "ChEMBL") -> DataFrame:
    """``dataset, assay_id, assay_idx``: a dense 0-based index in ascending (dataset, assay_id) order.

    ``labels`` may carry a ``dataset`` column (several sources); otherwise
    ``dataset`` names the single source.
    """
    if "dataset" not in labels.columns:
        labels = labels.withColumn("dataset", F.lit(dataset))
    assays = labels.select("dataset", "assay_id").distinct()
    return dense_index(assays, [F.col("dataset"), F.col("assay_id")], "assay_idx")


def extend_assay_index(old: DataFrame, labels: DataFrame) -> DataFrame:
    """``dataset, assay_id, assay_idx``: the index ``old``, followed by the assays that only ``labels`` has.

    Assays of ``old`` keep their numbers, even without labels; the others take the next ones in ascending order.
    """
    added = labels.select("dataset", "assay_id").distinct().join(old, ["dataset", "assay_id"], "left_anti")
    size = old.agg((F.coalesce(F.max("assay_idx"), F.lit(-1)) + 1).alias("_size"))  # one row
    numbered = dense_index(added, [F.col("dataset"), F.col("assay_id")], "_rank").join(F.broadcast(size))
    return old.select("dataset", "assay_id", "assay_idx").unionByName(
        numbered.select("dataset", "assay_id", (F.col("_rank") + F.col("_size")).cast("int").alias("assay_idx")))


def label_vectors(labels: DataFrame, assay_index: DataFrame) -> DataFrame:
    """One row per compound: ``labels`` as (assay_idx, label) pairs sorted by assay_idx.

    A compound's vector is bounded by the number of usable assays, and the
    aggregate combines map-side, so a compound measured in many assays does
    not move its raw rows through one task.
    """
    keyed = labels.join(assay_index, on=["dataset", "assay_id"], how="inner")
    return (keyed.groupBy("dataset", "mol_id")
            .agg(F.sort_array(F.collect_list(F.struct(
                F.col("assay_idx").cast("int").alias("assay_idx"),
                F.col("label").cast("int").alias("label")))).alias("labels")))


def merge_assays(compounds: DataFrame, labels: DataFrame, assay_index: DataFrame,
                 dataset: str = "ChEMBL") -> DataFrame:
    """Join valid compounds with their label vectors on ``(dataset, mol_id)``.

    Compounds without labels and labels without a compound are dropped; a
    missing label means unknown, not inactive.
    """
    if "dataset" not in labels.columns:
        labels = labels.withColumn("dataset", F.lit(dataset))
    vectors = label_vectors(labels, assay_index)
    return compounds.join(vectors, on=["dataset", "mol_id"], how="inner")


def union_sources(sources: dict[str, tuple[DataFrame, DataFrame]]) -> tuple[DataFrame, DataFrame]:
    """Stack named sources of (compounds, labels), tagging each row with its source.

    Ids are never matched across sources: every later key includes ``dataset``.
    """
    compounds = None
    labels = None
    for name, (comp, lab) in sources.items():
        comp = comp.withColumn("dataset", F.lit(name))
        lab = lab.withColumn("dataset", F.lit(name))
        compounds = comp if compounds is None else compounds.unionByName(comp)
        labels = lab if labels is None else labels.unionByName(lab)
    return compounds, labels
