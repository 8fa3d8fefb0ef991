"""Which compounds have the same structure."""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from chemfold.functions.isomorphism import graph_of, same_graph
from chemfold.functions.structure_codes import structure_code
from chemfold.sources.shipping import ship_package


@F.pandas_udf(BooleanType())
def _same_structure(one: pd.DataFrame, two: pd.DataFrame) -> pd.Series:
    read = lambda rows: (graph_of(*x) for x in zip(rows["atoms"], rows["labels"], rows["bonds"]))
    return pd.Series([same_graph(a, b) for a, b in zip(read(one), read(two))], dtype=bool)


def identify_structures(graphs: DataFrame) -> DataFrame:
    """``mol_id, record_no, structure`` for rows with a prepared ``graph`` and a unique ``record_no``.

    ``structure`` is the smallest record number with the same heavy-atom graph: elements, charges, bonds
    and bond orders.  A hash finds the candidates; each is then compared exactly with the first of its
    hash, and those that differ form the next round's groups.  A round settles at least one structure
    of every hash, and hashes shared by different structures are rare, so one or two rounds are usual.
    """
    ship_package(graphs.sparkSession)
    g = F.col("graph")
    bonds = F.transform(g["heavy"], lambda i: F.transform(F.filter(g["nbr"][i], lambda e: e["v"] > i), lambda e: F.array(
        i.cast("int"), e["v"].cast("int"), e["o"].cast("int"))))
    drawn = F.struct(g["heavy"].alias("atoms"), F.transform(g["heavy"], lambda i: F.concat_ws(" ", g["el"][i], g["charge"][i].cast("string"))).alias("labels"),
                     F.flatten(F.flatten(bonds)).alias("bonds"))
    left = graphs.select("mol_id", "record_no", structure_code(g).alias("hash"), drawn.alias("drawn")).checkpoint()
    settled = []
    while not settled or not left.isEmpty():
        first = left.groupBy("hash").agg(F.min_by(F.struct("record_no", "drawn"), "record_no").alias("first"))
        paired = left.join(first, "hash")
        copies = F.col("drawn") == F.col("first.drawn")
        compared = (paired.where(copies).withColumn("same", F.lit(True))
                    .unionByName(paired.where(~copies).withColumn("same", _same_structure("drawn", "first.drawn"))).checkpoint())
        settled.append(compared.where("same").select("mol_id", "record_no", F.col("first.record_no").alias("structure")))
        left = compared.where("not same").select("mol_id", "record_no", "hash", "drawn")
    return reduce(DataFrame.unionByName, settled)
