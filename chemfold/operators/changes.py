"""What a new release of the measurements changes in the training labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chemfold.operators.assays import label_activities, normalize_activities

RELEASES = ("old", "new")


def label_changes(flat: DataFrame, min_compounds: int = 100) -> DataFrame:
    """``mol_id, assay_id, change, label, assay_in_both`` for every label that only one release has.

    ``flat`` is the exported measurement table of both releases together, where ``in_old`` and ``in_new`` tell which ones a
    measurement belongs to.  Each release's labels are those that ``process_assays`` gives it, but both come from one
    pass: labels are reduced per compound and assay under either condition at once.  ``change`` is ``added`` or ``removed``.
    """
    labelled = label_activities(normalize_activities(flat, value="value", units="units"), relation="relation")
    within = lambda release: F.when(F.col(f"in_{release}"), F.col("label"))
    pairs = labelled.groupBy("mol_id", "assay_id").agg(*(
        f(within(release)).alias(f"{name}_{release}") for release in RELEASES for name, f in (("min", F.min), ("max", F.max))))
    pairs = pairs.select("mol_id", "assay_id", *(
        F.when(F.col(f"min_{r}") == F.col(f"max_{r}"), F.col(f"min_{r}")).alias(r) for r in RELEASES))
    usable = pairs.groupBy("assay_id").agg(*(
        ((F.count(r) >= min_compounds) & (F.count_if(F.col(r) == 1) > 0) & (F.count_if(F.col(r) == -1) > 0)).alias(f"usable_{r}") for r in RELEASES))
    kept = pairs.join(usable.where("usable_old or usable_new"), "assay_id").withColumns({r: F.when(F.col(f"usable_{r}"), F.col(r)) for r in RELEASES})
    return (kept.where(F.col("old").isNull() != F.col("new").isNull())
            .select("mol_id", "assay_id", F.when(F.col("old").isNull(), "added").otherwise("removed").alias("change"),
                    F.coalesce("new", "old").alias("label"), (F.col("usable_old") & F.col("usable_new")).alias("assay_in_both")))
