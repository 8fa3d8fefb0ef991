"""Corpus vocabularies for keyed features, and sparse re-encoding over them.

``build_vocabulary`` counts the compounds holding each key (document
frequency), keeps keys found in at least ``min_df`` compounds, and numbers
them densely per feature by frequency, then key.  ``clean_features`` replaces
each keyed feature ``X`` by ``X_clean``, a sparse vector over that vocabulary.

Both are joins and key aggregations: the vocabulary is never collected to the
driver, and a key present in most compounds is combined map-side when counted
and split by adaptive skew handling when joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chemfold.operators.ranking import dense_index


def _exploded(df: DataFrame, features: list[str], key_cols: list[str]) -> DataFrame:
    parts = None
    for name in features:
        part = df.select(*key_cols, F.lit(name).alias("feature"),
                         F.explode(F.col(name)).alias("key", "value"))
        parts = part if parts is None else parts.unionByName(part)
    return parts


def build_vocabulary(df: DataFrame, features: list[str], min_df: int = 2,
                     key_cols=("dataset", "mol_id")) -> DataFrame:
    """``feature, key, doc_freq, id``: kept keys with dense 0-based ids per feature.

    Ids follow doc_freq descending, then key ascending in binary order.
    """
    key_cols = [c for c in key_cols if c in df.columns]
    freq = (_exploded(df, features, key_cols).groupBy("feature", "key")
            .agg(F.count(F.lit(1)).alias("doc_freq"))
            .where(F.col("doc_freq") >= min_df))
    ranked = dense_index(freq, [F.col("feature"), F.col("doc_freq").desc(), F.col("key")], "_gid")
    firsts = ranked.groupBy("feature").agg(F.min("_gid").alias("_first"))
    return (ranked.join(F.broadcast(firsts), on="feature")
            .select("feature", "key", "doc_freq", (F.col("_gid") - F.col("_first")).cast("int").alias("id")))


def extend_vocabulary(old: DataFrame, df: DataFrame, features: list[str], min_df: int = 2,
                      key_cols=("dataset", "mol_id")) -> DataFrame:
    """``feature, key, id, doc_freq, is_new``: the vocabulary ``old``, extended by the keys of ``df``.

    Keys of ``old`` keep their ids, even if no compound of ``df`` has them any more, so models trained on
    them stay usable.  Keys that ``df`` adds are numbered on, by doc_freq descending, then key.
    """
    key_cols = [c for c in key_cols if c in df.columns]
    freq = _exploded(df, features, key_cols).groupBy("feature", "key").agg(F.count(F.lit(1)).alias("doc_freq")).checkpoint()
    kept = old.select("feature", "key", "id").join(freq, ["feature", "key"], "left").select(
        "feature", "key", "id", F.coalesce("doc_freq", F.lit(0)).alias("doc_freq"), F.lit(False).alias("is_new"))
    added = dense_index(freq.where(F.col("doc_freq") >= min_df).join(old, ["feature", "key"], "left_anti"),
                        [F.col("feature"), F.col("doc_freq").desc(), F.col("key")], "_gid")
    begins = added.groupBy("feature").agg(F.min("_gid").alias("_first")).join(
        old.groupBy("feature").agg((F.max("id") + 1).alias("_size")), "feature", "left")
    number = F.col("_gid") - F.col("_first") + F.coalesce("_size", F.lit(0))
    return kept.unionByName(added.join(F.broadcast(begins), "feature").select(  # a row for each feature
        "feature", "key", number.cast("int").alias("id"), "doc_freq", F.lit(True).alias("is_new")))


def vocabulary_sizes(vocabulary: DataFrame) -> DataFrame:
    return vocabulary.groupBy("feature").agg(F.count(F.lit(1)).cast("int").alias("size"))


def clean_features(df: DataFrame, features: list[str], vocabulary: DataFrame | None = None,
                   key_cols=("dataset", "mol_id"), min_df: int = 2) -> DataFrame:
    """Add ``X_clean`` ``struct<size, indices, values>`` for each keyed feature ``X``.

    Keys outside the vocabulary are dropped, values stay unscaled, indices
    ascend, and a compound with no surviving key gets empty arrays and the
    full size.  Without a vocabulary one is built from ``df`` itself.
    """
    key_cols = [c for c in key_cols if c in df.columns]
    if vocabulary is None:
        vocabulary = build_vocabulary(df, features, min_df, key_cols=key_cols)
    entries = (_exploded(df, features, key_cols)
               .join(vocabulary.select("feature", "key", "id"), on=["feature", "key"], how="inner"))
    vectors = entries.groupBy(*key_cols).agg(*[
        F.array_sort(F.collect_list(F.when(F.col("feature") == name, F.struct(
            F.col("id").alias("id"), F.col("value").cast("double").alias("value"))))).alias(f"_{name}")
        for name in features])
    sizes = {r["feature"]: r["size"] for r in vocabulary_sizes(vocabulary).collect()}
    out = df.join(vectors, on=key_cols, how="left")
    for name in features:
        entries_col = F.coalesce(F.col(f"_{name}"), F.array().cast("array<struct<id:int,value:double>>"))
        out = out.withColumn(f"{name}_clean", F.struct(
            F.lit(int(sizes.get(name, 0))).cast("int").alias("size"),
            F.transform(entries_col, lambda e: e["id"]).alias("indices"),
            F.transform(entries_col, lambda e: e["value"]).alias("values"))).drop(f"_{name}")
    return out
