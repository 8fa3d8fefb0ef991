"""Jobs over a folder of tables: each applies one operation to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chemfold.llm import (byte_cnn, fill_middle, line_dedup, mixing, near_dedup, neighbours, ngram_lm, packing, page_text,
                          phrase_index, substring_dedup, token_counts, token_ids)
from chemfold.sources.shipping import ship_package


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _sha256(text):
    return F.sha2(F.encode(text, "UTF-8"), 256)


def token_count_report(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the tokenizer in ``TOKENIZER_DIR``, against a limit of 1024."""
    ship_package(spark)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.count_tokens(_table(spark, folder, "documents"), tokenizer, limit=1024)


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of each document an earlier one has, and the digest of what stays."""
    kept = line_dedup.drop_repeated_lines(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", _sha256("text").alias("kept_sha256"))


def fold(doc_id) -> F.Column:
    """0, 1 or 2 by a checksum of the id; documents of fold 1 are held out of training."""
    return F.crc32(doc_id.cast("string")) % 3


def quality_network(documents: DataFrame, labels: DataFrame) -> byte_cnn.ByteNetwork:
    learn = labels.where(fold(F.col("doc_id")) != 1).select("doc_id", F.col("quality").alias("label"))
    return byte_cnn.fit(documents, learn)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document by a network trained on the labelled ones of two folds."""
    ship_package(spark)
    documents = _table(spark, folder, "documents")
    network = quality_network(documents, _table(spark, folder, "labels"))
    return (byte_cnn.score_quality(documents.select("doc_id", "text"), network)
            .select("doc_id", (fold(F.col("doc_id")) == 1).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def source_mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with 3 : 1 : 2 weighted sources takes."""
    return (mixing.mix_sources(_table(spark, folder, "documents"))
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                    "source", "rate", "copies"))


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document inside 13-word passages of the benchmark, and the items they are from."""
    found = phrase_index.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        _sha256(F.array_join("item_ids", ",")).alias("items_sha256"),
                        phrase_index.is_contaminated().alias("contaminated"))


def neighbour_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    ship_package(spark)
    return neighbours.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.8 or more between their sets of word pairs."""
    ship_package(spark)
    return near_dedup.near_duplicates(_table(spark, folder, "documents"), size=2, percent=80)


def page_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    ship_package(spark)
    return page_text.main_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def passage_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in passages of an earlier one, and the digest of the rest."""
    ship_package(spark)
    kept = substring_dedup.remove_repeats(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", _sha256("text").alias("kept_sha256"))


def target_likeness_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much more every document is like those labelled good than like the corpus at large."""
    ship_package(spark)
    good = _table(spark, folder, "labels").where((F.col("quality") == 1) & (fold(F.col("doc_id")) != 1))
    return ngram_lm.cross_entropy_difference(_table(spark, folder, "documents"), good)


def fill_middle_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for learning to fill gaps, and restored: forms, lengths and digests."""
    ship_package(spark)
    moved = fill_middle.restore_texts(fill_middle.move_middles(_table(spark, folder, "documents")))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", _sha256("output").alias("output_sha256"),
                        _sha256("restored").alias("restored_sha256"))


def packing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2048 tokens."""
    ship_package(spark)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = token_ids.token_pieces(_table(spark, folder, "documents"), tokenizer, 2048, end=0)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), 2048)
