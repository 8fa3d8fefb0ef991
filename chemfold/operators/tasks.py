"""How the tasks of a training set, its assays, relate to one another and to structural alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 64  # labels of a compound that are paired in one row


def assay_overlap(merged: DataFrame) -> DataFrame:
    """``assay_idx_a, assay_idx_b, n_common, n_both_active, n_both_inactive`` of assays that share compounds.

    ``merged`` has a row for each compound, with its ``labels`` sorted by assay.  A compound in k assays makes k * k / 2
    pairs, so long label vectors are cut into blocks, and each two blocks are paired on their own, spread over all tasks.  Pairs are
    counted before they are shuffled.
    """
    n_blocks = F.ceil(F.size("labels") / BLOCK).cast("int")
    block = lambda at: F.slice("labels", at * BLOCK + 1, F.lit(BLOCK))
    blocks = (merged.where(F.size("labels") > 1).select("labels", n_blocks.alias("n"), F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("i"))
              .select("labels", "i", F.explode(F.sequence("i", F.col("n") - 1)).alias("j"))
              .select(block(F.col("i")).alias("one"), block(F.col("j")).alias("two")))
    pairs = F.flatten(F.transform("one", lambda a: F.transform(
        F.filter("two", lambda b: b["assay_idx"] > a["assay_idx"]),
        lambda b: F.struct(a["assay_idx"].alias("assay_idx_a"), b["assay_idx"].alias("assay_idx_b"), a["label"].alias("a"), b["label"].alias("b")))))
    return (blocks.repartition(F.xxhash64("one", "two")).select(F.inline(pairs)).groupBy("assay_idx_a", "assay_idx_b")
            .agg(F.count(F.lit(1)).alias("n_common"), F.count_if((F.col("a") == 1) & (F.col("b") == 1)).alias("n_both_active"),
                 F.count_if((F.col("a") == -1) & (F.col("b") == -1)).alias("n_both_inactive")))


def alert_enrichment(merged: DataFrame, alerts: str = "tox_fp") -> DataFrame:
    """Per assay and alert bit, the labelled compounds with and without the bit, and the log odds ratio.

    Only compounds that have a bit are counted by bit; those that lack it are what is left of the assay's total.  Half a
    compound is added to each count, so that the ratio is always finite; above 0, the alert goes with activity.
    """
    active, inactive = F.count_if(F.col("label") == 1), F.count_if(F.col("label") == -1)
    totals = merged.select(F.inline("labels")).groupBy("assay_idx").agg(active.alias("n_active"), inactive.alias("n_inactive"))
    having = (merged.select("labels", F.explode(alerts).alias("bit")).select("bit", F.inline("labels"))
              .groupBy("assay_idx", "bit").agg(active.alias("active_with"), inactive.alias("inactive_with")))
    counts = having.join(totals, "assay_idx").select(
        "assay_idx", "bit", "active_with", "inactive_with", (F.col("n_active") - F.col("active_with")).alias("active_without"),
        (F.col("n_inactive") - F.col("inactive_with")).alias("inactive_without"))
    odds = lambda a, b: (F.col(a) + 0.5) * (F.col(b) + 0.5)
    return counts.withColumn("log_odds", F.log(odds("active_with", "inactive_without") / odds("inactive_with", "active_without")))
