"""Declared schemas of the source and derived tables.

Every read passes one of these schemas, so no job ever infers types from data.
"""

from pyspark.sql import types as T

ACTIVITIES = T.StructType([
    T.StructField("activity_id", T.LongType(), False),
    T.StructField("assay_id", T.LongType(), False),
    T.StructField("molregno", T.LongType(), False),
    T.StructField("standard_type", T.StringType()),
    T.StructField("standard_relation", T.StringType()),
    T.StructField("standard_value", T.DoubleType()),
    T.StructField("standard_units", T.StringType()),
    T.StructField("activity_comment", T.StringType()),
    T.StructField("deposited_at", T.TimestampType()),
])

ASSAYS = T.StructType([
    T.StructField("assay_id", T.LongType(), False),
    T.StructField("chembl_id", T.StringType(), False),
    T.StructField("assay_type", T.StringType()),
    T.StructField("confidence_score", T.IntegerType()),
    T.StructField("assay_organism", T.StringType()),
    T.StructField("description", T.StringType()),
])

MOLECULES = T.StructType([
    T.StructField("molregno", T.LongType(), False),
    T.StructField("chembl_id", T.StringType(), False),
    T.StructField("pref_name", T.StringType()),
    T.StructField("max_phase", T.IntegerType()),
    T.StructField("molecule_type", T.StringType()),
    T.StructField("first_approval", T.IntegerType()),
])

SDF_RECORDS = T.StructType([
    T.StructField("record_no", T.LongType(), False),
    T.StructField("record", T.StringType(), False),
])

CLUSTER_MAP = T.StructType([
    T.StructField("mol_id", T.StringType(), False),
    T.StructField("cluster_id", T.LongType(), False),
    T.StructField("fold", T.IntegerType()),
])

KEY_CATALOG = T.StructType([
    T.StructField("key_set", T.StringType(), False),
    T.StructField("bit", T.IntegerType(), False),
    T.StructField("kind", T.StringType(), False),
    T.StructField("pattern", T.StringType(), False),
    T.StructField("min_count", T.IntegerType(), False),
])

SCREEN_OUTCOMES = T.StructType([
    T.StructField("outcome_id", T.LongType(), False),
    T.StructField("screen_id", T.StringType(), False),
    T.StructField("substance_id", T.StringType(), False),
    T.StructField("outcome", T.StringType()),
])

SOURCE_TABLES = {
    "activities": ACTIVITIES,
    "assays": ASSAYS,
    "molecules": MOLECULES,
    "sdf_records": SDF_RECORDS,
    "cluster_map": CLUSTER_MAP,
    "key_catalog": KEY_CATALOG,
    "screen_structures": SDF_RECORDS,
    "screen_outcomes": SCREEN_OUTCOMES,
}

ATOM = T.StructType([
    T.StructField("idx", T.IntegerType()),
    T.StructField("element", T.StringType()),
    T.StructField("charge", T.IntegerType()),
])

BOND = T.StructType([
    T.StructField("a", T.IntegerType()),
    T.StructField("b", T.IntegerType()),
    T.StructField("bond_order", T.IntegerType()),
])

LABEL = T.StructType([
    T.StructField("assay_idx", T.IntegerType()),
    T.StructField("label", T.IntegerType()),
])

SPARSE_VECTOR = T.StructType([
    T.StructField("size", T.IntegerType()),
    T.StructField("indices", T.ArrayType(T.IntegerType())),
    T.StructField("values", T.ArrayType(T.DoubleType())),
])

COMPOUNDS = T.StructType([
    T.StructField("record_no", T.LongType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("mol_id", T.StringType()),
    T.StructField("atoms", T.ArrayType(ATOM)),
    T.StructField("bonds", T.ArrayType(BOND)),
    T.StructField("error", T.StringType()),
])
