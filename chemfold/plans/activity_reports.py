"""Reports over the raw measurement table, used to audit unit and labelling rules.

Every report counts a re-exported measurement once (rows sharing an
activity_id are copies) and works on raw assay and molecule ids, so it also
covers measurements whose assay or molecule is missing from the dictionaries.
Each report has a SQL statement of the same result, for checking the Spark
plan against an independent engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chemfold.functions.activity import comment_form, comment_verdict, deciding_rule, unit_form
from chemfold.operators import assays as ops
from chemfold.tables import read_table

# Shared SQL fragments: one row per activity_id, value in nM, labels.
_DISTINCT_SQL = """
WITH acts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY activity_id) AS rn
    FROM activities) WHERE rn = 1
), norm AS (
  SELECT *, CASE WHEN standard_value > 0 THEN standard_value *
              CASE lower(trim(standard_units, ' '))
                WHEN 'pm' THEN 1e-3 WHEN 'nm' THEN 1.0 WHEN 'um' THEN 1e3
                WHEN 'mm' THEN 1e6 WHEN 'm' THEN 1e9 END END AS value_nm
  FROM acts
), lab AS (
  SELECT *, CASE
      WHEN lower(trim(activity_comment, ' ')) = 'active' THEN 1
      WHEN lower(trim(activity_comment, ' ')) IN ('inactive', 'not active') THEN -1
      WHEN trim(standard_relation, ' ') IN ('=', '~', '<', '<=') AND value_nm <= 3162.2776601683795 THEN 1
      WHEN trim(standard_relation, ' ') IN ('=', '~', '>', '>=') AND value_nm >= 31622.776601683792 THEN -1
    END AS label
  FROM norm
)
"""

NORMALIZE_ACTIVITIES_SQL = _DISTINCT_SQL + """
SELECT activity_id, value_nm, 9 - log10(value_nm) AS p_activity FROM norm
"""

LABEL_ACTIVITIES_SQL = _DISTINCT_SQL + """
SELECT activity_id, label FROM lab WHERE label IS NOT NULL
"""

RESOLVE_REPLICATES_SQL = _DISTINCT_SQL + """
SELECT molregno, assay_id, min(label) AS label, count(*) AS n_measurements
FROM lab WHERE label IS NOT NULL
GROUP BY molregno, assay_id HAVING min(label) = max(label)
"""

FILTER_ASSAYS_SQL = _DISTINCT_SQL + """
, pairs AS (
  SELECT molregno, assay_id, min(label) AS label FROM lab WHERE label IS NOT NULL
  GROUP BY molregno, assay_id HAVING min(label) = max(label))
SELECT assay_id, count(*) AS n_compounds,
       count(*) FILTER (WHERE label = 1) AS n_active,
       count(*) FILTER (WHERE label = -1) AS n_inactive
FROM pairs GROUP BY assay_id
HAVING count(*) >= 100 AND count(*) FILTER (WHERE label = 1) > 0
   AND count(*) FILTER (WHERE label = -1) > 0
"""

REPLICATE_CONFLICTS_SQL = _DISTINCT_SQL + """
SELECT molregno, assay_id, count(*) FILTER (WHERE label = 1) AS n_active,
       count(*) FILTER (WHERE label = -1) AS n_inactive
FROM lab WHERE label IS NOT NULL GROUP BY molregno, assay_id
HAVING min(label) <> max(label)
"""

UNIT_SUMMARY_SQL = _DISTINCT_SQL + """
SELECT lower(trim(standard_units, ' ')) AS unit, count(*) AS n_rows,
       count(value_nm) AS n_converted
FROM norm GROUP BY 1
"""

COMMENT_SUMMARY_SQL = _DISTINCT_SQL + """
SELECT lower(trim(activity_comment, ' ')) AS comment, count(*) AS n_rows,
       CASE WHEN lower(trim(activity_comment, ' ')) = 'active' THEN 'active'
            WHEN lower(trim(activity_comment, ' ')) IN ('inactive', 'not active') THEN 'inactive'
            ELSE 'none' END AS verdict
FROM acts WHERE activity_comment IS NOT NULL GROUP BY 1
"""

ASSAY_POTENCY_SUMMARY_SQL = _DISTINCT_SQL + """
SELECT assay_id, count(*) AS n_measurements, count(value_nm) AS n_valued,
       min(9 - log10(value_nm)) AS min_p, max(9 - log10(value_nm)) AS max_p,
       avg(9 - log10(value_nm)) AS mean_p
FROM norm GROUP BY assay_id
"""

ACTIVITY_ORPHANS_SQL = """
SELECT DISTINCT a.activity_id, a.assay_id, a.molregno,
       s.assay_id IS NULL AS missing_assay, m.molregno IS NULL AS missing_molecule
FROM activities a
LEFT JOIN (SELECT DISTINCT assay_id FROM assays) s ON a.assay_id = s.assay_id
LEFT JOIN (SELECT DISTINCT molregno FROM molecules) m ON a.molregno = m.molregno
WHERE s.assay_id IS NULL OR m.molregno IS NULL
"""

DUPLICATE_ACTIVITIES_SQL = """
WITH variants AS (
  SELECT activity_id, count(*) AS n FROM activities
  GROUP BY activity_id, assay_id, molregno, standard_type, standard_relation,
           standard_value, standard_units, activity_comment, deposited_at)
SELECT activity_id, CAST(sum(n) AS BIGINT) AS n_copies, count(*) = 1 AS identical
FROM variants GROUP BY activity_id HAVING sum(n) > 1
"""


LABEL_RULE_SUMMARY_SQL = _DISTINCT_SQL + """
SELECT assay_id, CASE
    WHEN label IS NULL THEN 'undecided'
    WHEN lower(trim(activity_comment, ' ')) IN ('active', 'inactive', 'not active') THEN 'comment'
    WHEN label = 1 THEN 'upper_bound' ELSE 'lower_bound' END AS rule, count(*) AS n_measurements
FROM lab GROUP BY ALL
"""

def _distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.distinct_activities(read_table(spark, source_dir, "activities"))


def _normalized(spark: SparkSession, source_dir: str) -> DataFrame:
    """Converted values, one row per activity_id.

    Copies are removed after the text columns are gone: rows of fixed width are grouped by a hash
    aggregate, without sorting.
    """
    norm = ops.normalize_activities(read_table(spark, source_dir, "activities"))
    return ops.distinct_activities(norm.select("activity_id", "assay_id", "value_nm", "p_activity"))


def _labelled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labels of decidable measurements, one row per activity_id; see :func:`_normalized`."""
    labelled = ops.label_activities(ops.normalize_activities(read_table(spark, source_dir, "activities")))
    return ops.distinct_activities(labelled.select("activity_id", "assay_id", "molregno", "label"))


def normalize_activities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each measurement in nM and on the p_activity scale."""
    return _normalized(spark, source_dir).select("activity_id", "value_nm", "p_activity")


def label_activities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each decidable measurement labelled +1 (active) or -1 (inactive)."""
    return _labelled(spark, source_dir).select("activity_id", "label")


def resolve_replicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """One label per raw (molregno, assay_id) whose measurements agree."""
    return ops.resolve_replicates(_labelled(spark, source_dir), keys=("molregno", "assay_id"))


def filter_assays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assays with at least 100 resolved compounds and both classes."""
    pairs = ops.resolve_replicates(_labelled(spark, source_dir), keys=("molregno", "assay_id"))
    return ops.usable_assays(pairs).select("assay_id", "n_compounds", "n_active", "n_inactive")


def replicate_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """(molregno, assay_id) pairs whose labelled measurements disagree."""
    return (_labelled(spark, source_dir).groupBy("molregno", "assay_id")
            .agg(F.count(F.when(F.col("label") == 1, 1)).alias("n_active"),
                 F.count(F.when(F.col("label") == -1, 1)).alias("n_inactive"))
            .where((F.col("n_active") > 0) & (F.col("n_inactive") > 0)))


def unit_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measurements per normalised unit, and how many convert to nM."""
    norm = ops.normalize_activities(_distinct(spark, source_dir))
    return (norm.groupBy(unit_form(F.col("standard_units")).alias("unit"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count("value_nm").alias("n_converted")))


def comment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measurements per normalised comment, with the label each form implies."""
    acts = _distinct(spark, source_dir).where(F.col("activity_comment").isNotNull())
    return (acts.groupBy(comment_form(F.col("activity_comment")).alias("comment"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .withColumn("verdict", comment_verdict(F.col("comment"))))


def assay_potency_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw assay: measurements, valued measurements and the p_activity range."""
    return (_normalized(spark, source_dir).groupBy("assay_id")
            .agg(F.count(F.lit(1)).alias("n_measurements"),
                 F.count("p_activity").alias("n_valued"),
                 F.min("p_activity").alias("min_p"), F.max("p_activity").alias("max_p"),
                 F.avg("p_activity").alias("mean_p")))


def activity_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measurements whose assay or molecule is missing, which the export drops."""
    acts = _distinct(spark, source_dir).select("activity_id", "assay_id", "molregno")
    assay_ids = read_table(spark, source_dir, "assays").select(
        "assay_id", F.lit(True).alias("_has_assay")).dropDuplicates(["assay_id"])
    mol_ids = read_table(spark, source_dir, "molecules").select(
        "molregno", F.lit(True).alias("_has_mol")).dropDuplicates(["molregno"])
    joined = (acts.join(assay_ids, on="assay_id", how="left")
              .join(mol_ids, on="molregno", how="left"))
    return (joined.select(
        "activity_id", "assay_id", "molregno",
        F.col("_has_assay").isNull().alias("missing_assay"),
        F.col("_has_mol").isNull().alias("missing_molecule"))
        .where(F.col("missing_assay") | F.col("missing_molecule")))


def duplicate_activities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measurements exported more than once, and whether all copies are equal.

    Rows are first counted per distinct full row (NULL equal to NULL), so a
    measurement with many copies is reduced map-side before its id is grouped.
    """
    acts = read_table(spark, source_dir, "activities")
    variants = acts.groupBy(*acts.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (variants.groupBy("activity_id")
            .agg(F.sum("_n").alias("n_copies"), (F.count(F.lit(1)) == 1).alias("identical"))
            .where(F.col("n_copies") > 1))


def label_rule_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measurements per assay and the rule that decides their label, to audit the thresholds."""
    acts = ops.normalize_activities(ops.distinct_activities(read_table(spark, source_dir, "activities").select(
        "activity_id", "assay_id", "activity_comment", "standard_relation", "standard_value", "standard_units")))
    rule = deciding_rule(F.col("activity_comment"), F.col("standard_relation"), F.col("value_nm"))
    return acts.groupBy("assay_id", rule.alias("rule")).agg(F.count(F.lit(1)).alias("n_measurements"))
