"""Approximate nearest neighbours by cross-polytope hashing.

A fast pseudo-rotation (sign flips and Hadamard transforms) turns a unit vector; the signed axis
nearest to the result is its bucket.  Each of several tables has a rotation of its own.  A query
looks into the buckets of its few nearest axes in every table, and what it finds there is ranked by
exact inner products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chemfold.llm.text import stored
from chemfold.session import new_run_dir

TABLES, PROBES = 16, 7
SLICE = 8192  # vectors, and queries, of a bucket that one task compares at a time
GROUP = 16  # neighbouring buckets that are handled together


def rotations(vectors: np.ndarray, tables: int) -> Iterator[np.ndarray]:
    """The vectors under each table's pseudo-rotation, padded with zeros to a power of two."""
    size = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), size))
    padded[:, :vectors.shape[1]] = vectors
    for table in range(tables):
        signs = np.random.default_rng(table).choice([-1.0, 1.0], (3, size))
        turned = padded
        for flip in signs:
            turned = turned * flip
            half = 1
            while half < size:
                pairs = turned.reshape(len(turned), -1, 2, half)
                turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(turned), size)
                half *= 2
        yield turned / size ** 1.5


def _buckets(longest: float, tables: int, probes: int):
    @F.pandas_udf("array<int>")
    def buckets(vectors: pd.Series) -> pd.Series:
        x = np.array(vectors.tolist(), dtype=np.float64)
        if longest:  # queries need no last coordinate
            rest = np.sqrt(np.maximum(0, longest ** 2 - (x ** 2).sum(1, keepdims=True)))
            x = np.hstack([x, rest if probes == 1 else 0 * rest])
        found = []
        for table, turned in enumerate(rotations(x, tables)):
            axes = np.argsort(-np.abs(turned), 1, kind="stable")[:, :probes]
            found.append((table * turned.shape[1] + axes) * 2 + (np.take_along_axis(turned, axes, 1) > 0))
        return pd.Series(list(np.hstack(found).astype(np.int32)))
    return buckets


def _compare(keep: int):
    """For each query of a group of buckets, the ``keep`` best vectors in the buckets it asks for."""
    def compare(queries: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if len(queries) and len(index):
            a, b = (np.array(x["vector"].tolist(), dtype=np.float64) for x in (queries, index))
            asked, own, held, ids = (x.to_numpy() for x in (queries["bucket"], queries["query"], index["bucket"], index["node"]))
            parts = []
            for bucket in np.unique(asked):
                rows, there = np.flatnonzero(asked == bucket), np.flatnonzero(held == bucket)
                for lo in range(0, len(rows) if len(there) else 0, 512):
                    part = rows[lo:lo + 512]
                    scores = a[part] @ b[there].T
                    top = (np.argpartition(-scores, keep - 1, 1)[:, :keep] if len(there) > keep
                           else np.broadcast_to(np.arange(len(there)), scores.shape))
                    parts.append((np.repeat(own[part], top.shape[1]), ids[there[top]].ravel(), np.take_along_axis(scores, top, 1).ravel()))
            if parts:
                found = [np.concatenate(x) for x in zip(*parts)]
                order = np.lexsort((-found[2], found[0]))
                first = np.searchsorted(found[0][order], found[0][order])
                order = order[np.arange(len(order)) - first < keep]
                found = [x[order] for x in found]
        return pd.DataFrame(dict(zip(("query", "found", "score"), found)))
    return compare


def inner_product(a: Column, b: Column) -> Column:
    """Inner product of two arrays in double precision."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0), lambda s, x: s + x)


def smallest(df: DataFrame, group: list[str], order: list[Column], n: int, spread: Column) -> DataFrame:
    """The first ``n`` rows of each group; a hot group is first thinned in 64 parts."""
    part = df.withColumn("_part", F.pmod(F.xxhash64(spread), F.lit(64)))
    for keys in ([*group, "_part"], group):
        part = part.withColumn("_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("_rank") <= n)
    return part.drop("_part").withColumnRenamed("_rank", "rank")


def _search(index: DataFrame, queries: DataFrame, keep: int) -> DataFrame:
    """``query, found``: for each query, the ``keep`` best of the vectors that share a ``bucket`` with it."""
    # One row per bucket at most: TABLES times twice the padded length.  Every part of a bucket's queries meets every part of its vectors.
    count = lambda rows, name: rows.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / SLICE).alias(name))
    parts = F.broadcast(count(index, "parts").join(count(queries, "query_parts"), "bucket"))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    index = index.join(parts, "bucket").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts"))).withColumn("query_part", each("query_parts"))
    queries = queries.join(parts, "bucket").withColumn("query_part", F.pmod(F.xxhash64("query"), F.col("query_parts"))).withColumn("part", each("parts"))
    near = [F.floor(F.col("bucket") / GROUP).alias("group"), "part", "query_part"]
    found = (queries.select("bucket", "part", "query_part", "query", "vector").groupBy(*near)
             .cogroup(index.select("bucket", "part", "query_part", "node", "vector").groupBy(*near))
             .applyInPandas(_compare(keep), "query long, found long, score double"))
    best = found.groupBy("query", "found").agg(F.max("score").alias("score"))
    return smallest(best, ["query"], [F.desc("score"), F.col("found")], keep, F.col("found")).select("query", "found")


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` largest inner products found for each query.

    ``vectors`` has ``vec_id, embedding``; ``is_query`` picks the queries, and a query isn't its own
    neighbour.  Equal scores go by ``vec_id``.  Vectors that are null, empty, zero, of another length
    than most, or hold null or non-finite numbers take no part.  Equal vectors are searched once.  If
    lengths differ, a further coordinate makes them equal, so that the nearest directions are the
    largest products.
    """
    root = new_run_dir(vectors.sparkSession, "neighbours")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = (vectors.select("vec_id", F.col("embedding").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
            .where(finite & F.exists("vector", lambda x: x != 0)).dropDuplicates(["vec_id"]))
    length = rows.agg(F.mode(F.size("vector"), True)).first()[0] or 0
    rows = rows.where(F.size("vector") == length)
    nodes = stored(rows.groupBy("vector").agg(F.min("vec_id").alias("node"), F.max("asks").alias("asks")), f"{root}/nodes")
    of_node = nodes.select("node", F.col("vector").alias("same"))
    members = stored(rows.join(of_node, F.col("vector") == F.col("same")).select("vec_id", "asks", "node"), f"{root}/members")
    squares = nodes.select(inner_product(F.col("vector"), F.col("vector")).alias("s")).agg(F.min("s"), F.max("s")).first()
    longest = 0.0 if not squares[1] or squares[0] > 0.999 * squares[1] else squares[1] ** 0.5

    index = stored(nodes.select("node", "vector", F.explode(_buckets(longest, TABLES, 1)("vector")).alias("bucket")), f"{root}/index")
    asking = stored(nodes.where("asks").select(F.col("node").alias("query"), "vector", _buckets(longest, TABLES, PROBES)("vector").alias("buckets")),
                    f"{root}/queries")
    keep = k + 1  # the query itself is among what it finds
    best = stored(_search(index, asking.select("query", "vector", F.explode("buckets").alias("bucket")), keep + 4), f"{root}/found")
    # On small tables, or far from all others, the buckets hold too few vectors: such queries are compared with all of them.
    enough = min(keep, nodes.count())
    n_found = best.groupBy("query").agg(F.count(F.lit(1)).alias("n"))
    short = stored(asking.join(n_found, "query", "left").where(F.coalesce("n", F.lit(0)) < enough).select("query", "vector", F.lit(-1).alias("bucket")), f"{root}/short")
    if not short.isEmpty():
        whole = _search(nodes.select("node", "vector", F.lit(-1).alias("bucket")), short, keep + 4)
        best = best.join(short, "query", "left_anti").union(whole)
    vector_of = lambda name: nodes.select(F.col("node").alias(name), F.col("vector").alias(f"{name}_vector"))
    scored = (best.join(vector_of("query"), "query").join(vector_of("found"), "found")
              .select("query", "found", inner_product(F.col("query_vector"), F.col("found_vector")).alias("score")))
    few = smallest(members, ["node"], [F.col("vec_id")], keep, F.col("vec_id")).select(F.col("node").alias("found"), "vec_id")
    answers = smallest(scored.join(few, "found"), ["query"], [F.desc("score"), F.col("vec_id")], keep, F.col("vec_id"))
    answers = answers.groupBy("query").agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("minus"), "vec_id"))).alias("answers"))
    asked = members.where("asks").select(F.col("vec_id").alias("query_id"), F.col("node").alias("query"))
    others = F.slice(F.filter("answers", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return (asked.join(answers, "query").select("query_id", F.posexplode(others).alias("at", "one"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "one.vec_id", (-F.col("one.minus")).alias("score")))
