"""Structure records to compounds, and the valid-compound view used downstream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chemfold.functions.sdf import parse_record

COMPOUND_COLUMNS = ["record_no", "dataset", "mol_id", "atoms", "bonds", "error"]


def sdf_to_compounds(records: DataFrame, dataset: str = "ChEMBL",
                     id_field: str = "chembl_id") -> DataFrame:
    """One compound row per record: ``record_no, dataset, mol_id, atoms, bonds, error``.

    ``records`` has ``record_no`` and ``record``.  Parsing is a narrow projection,
    so it runs where the records are read, with no shuffle.
    """
    parsed = records.select("record_no", parse_record(F.col("record"), id_field).alias("p"))
    return parsed.select(
        "record_no", F.lit(dataset).alias("dataset"),
        F.col("p.mol_id").alias("mol_id"), F.col("p.atoms").alias("atoms"),
        F.col("p.bonds").alias("bonds"), F.col("p.error").alias("error"))


def valid_compounds(compounds: DataFrame) -> DataFrame:
    """Parsed compounds with an id; of rows sharing a mol_id, the smallest record_no.

    The first record per id is found by a hash aggregate over ``(mol_id,
    record_no)`` only and applied with a semi join, so the heavy atom and bond
    arrays are never sorted or aggregated, and a repeated id cannot concentrate
    whole rows in one task.
    """
    ok = compounds.where(F.col("error").isNull() & F.col("mol_id").isNotNull())
    first = ok.groupBy("mol_id").agg(F.min("record_no").alias("record_no"))
    return ok.join(first, on=["mol_id", "record_no"], how="left_semi")
