"""The corpus pipeline: from raw documents to a cleaned and mixed training corpus.

Each stage takes the documents that the one before kept, as a table with the columns of
``documents``; the last returns how many copies of each document the mix takes.  Stages are written
to shared storage in between.  Texts may be null or empty: no stage drops a document for that alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chemfold.llm import byte_cnn, jobs, line_dedup, mixing, near_dedup, phrase_index
from chemfold.llm.text import free_name, stored
from chemfold.session import new_run_dir
from chemfold.sources.shipping import ship_package


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier gives at least an even chance of being good."""
    ship_package(spark)
    network = jobs.quality_network(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    score = free_name(docs, "score")
    return byte_cnn.score_quality(docs, network, score).where(F.col(score) >= 0.5).drop(score)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that earlier ones have; ``n_chars`` follows the text."""
    left = free_name(docs, "left")
    kept = line_dedup.drop_repeated_lines(docs).where("n_dropped > 0").select("doc_id", F.col("text").alias(left))
    text = F.coalesce(left, "text")
    return (docs.join(kept, "doc_id", "left").withColumn("text", text)
            .withColumn("n_chars", F.when(F.col(left).isNull(), F.col("n_chars")).otherwise(F.length(left)).cast("long"))
            .select(docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group whose five-word shingles are 0.8 similar or more."""
    ship_package(spark)
    return docs.join(near_dedup.near_duplicates(docs, size=5, percent=80).where("kept").select("doc_id"), "doc_id", "left_semi")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in the benchmark."""
    found = phrase_index.contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.where(phrase_index.is_contaminated()).select("doc_id"), "doc_id", "left_anti")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, source, size, source_size, target, rate, copies`` of every document left."""
    return mixing.mix_sources(docs)


STAGES = [
    ("quality", keep_good),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` and return the last one's result."""
    root = new_run_dir(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"{root}/{name}")
    return docs
