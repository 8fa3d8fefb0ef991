"""From raw measurements to one label per compound and assay.

``process_assays`` composes the four steps below.  Every step is a
projection, a filter or a key aggregation, so the whole chain runs with
map-side partial aggregation and the shuffles Spark needs for the keys; a
dominant assay or compound is absorbed by the partial aggregates rather than
landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chemfold.functions.activity import activity_label, p_activity, value_nm


def distinct_activities(activities: DataFrame) -> DataFrame:
    """One row per activity_id: re-exported copies of a measurement count once."""
    return activities.dropDuplicates(["activity_id"])


def normalize_activities(df: DataFrame, value: str = "standard_value",
                         units: str = "standard_units") -> DataFrame:
    """Add ``value_nm`` (nanomolar) and ``p_activity`` (9 - log10 nM); drops no row."""
    nm = value_nm(F.col(value), F.col(units))
    return df.withColumn("value_nm", nm).withColumn("p_activity", p_activity(F.col("value_nm")))


def label_activities(df: DataFrame, comment: str = "activity_comment",
                     relation: str = "standard_relation", active: float = 5.5,
                     inactive: float = 4.5) -> DataFrame:
    """Add ``label`` (+1 / -1) by the labelling rules and drop undecided rows.

    Expects ``value_nm`` from :func:`normalize_activities`.
    """
    label = activity_label(F.col(comment), F.col(relation), F.col("value_nm"), active, inactive)
    return df.withColumn("label", label).where(F.col("label").isNotNull())


def resolve_replicates(df: DataFrame, keys=("mol_id", "assay_id")) -> DataFrame:
    """Reduce labelled rows to one label per key pair, dropping pairs whose labels disagree."""
    keys = list(keys)
    return (df.groupBy(*keys)
            .agg(F.min("label").alias("_lo"), F.max("label").alias("_hi"),
                 F.count(F.lit(1)).alias("n_measurements"))
            .where(F.col("_lo") == F.col("_hi"))
            .select(*keys, F.col("_lo").cast("int").alias("label"), "n_measurements"))


def assay_label_counts(pairs: DataFrame, assay: str = "assay_id") -> DataFrame:
    return (pairs.groupBy(assay)
            .agg(F.count(F.lit(1)).alias("n_compounds"),
                 F.count(F.when(F.col("label") == 1, 1)).alias("n_active"),
                 F.count(F.when(F.col("label") == -1, 1)).alias("n_inactive")))


def usable_assays(pairs: DataFrame, min_compounds: int = 100, assay: str = "assay_id") -> DataFrame:
    """Assays with at least ``min_compounds`` resolved pairs and both labels present."""
    return (assay_label_counts(pairs, assay)
            .where((F.col("n_compounds") >= min_compounds)
                   & (F.col("n_active") > 0) & (F.col("n_inactive") > 0)))


def filter_assays(pairs: DataFrame, min_compounds: int = 100, assay: str = "assay_id") -> DataFrame:
    """Keep the pairs of usable assays (a semi join against the per-assay aggregate)."""
    keep = usable_assays(pairs, min_compounds, assay).select(assay)
    return pairs.join(keep, on=assay, how="left_semi").select(*pairs.columns)


def process_assays(flat: DataFrame, min_compounds: int = 100, active: float = 5.5,
                   inactive: float = 4.5) -> DataFrame:
    """Flat measurement table -> (mol_id, assay_id, label, n_measurements) of usable assays.

    ``flat`` is the exported measurement table: one row per activity_id with
    ``mol_id``, ``assay_id``, ``relation``, ``value``, ``units`` and ``activity_comment``.
    """
    labelled = label_activities(
        normalize_activities(flat, value="value", units="units"),
        relation="relation", active=active, inactive=inactive)
    pairs = resolve_replicates(labelled.select("mol_id", "assay_id", "label"))
    return filter_assays(pairs, min_compounds)
