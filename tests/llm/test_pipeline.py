import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_pipeline_over_odd_documents(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs.where("doc_id < 0"), folder)
        assert kept.columns == docs.columns and kept.count() == 0, name
    mixed = corpus_pipeline.run(spark, folder)
    found = mixed.agg(F.count("*"), F.countDistinct("doc_id"), F.max("copies"), F.sum(F.col("copies") * F.col("size")), F.sum("size")).first()
    assert 0 < found[0] <= docs.count() and found[0] == found[1] and found[2] <= 2
    assert abs(found[3] / found[4] - 1.5) < 0.1


def test_stages_keep_other_columns(spark, data_root):
    """Columns named like those that stages use in between survive with their values."""
    folder = os.path.join(data_root, "sf0.001")
    names = ["score", "kept", "left", "Score_", "n_dropped", "component_id", "item_ids", "copies"]
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns({name: F.col("doc_id") * i for i, name in enumerate(names, 2)})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        assert kept.count() > 0 and all(kept.where(F.col(c) != F.col("doc_id") * i).count() == 0 for i, c in enumerate(names, 2)), name
    assert corpus_pipeline.mix(spark, docs, folder).count() == docs.count()
