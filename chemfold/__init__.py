"""chemfold: bioactivity training-data preparation as Spark jobs.

The package turns a bioactivity database release (measurements, assays, a
molecule dictionary and a structure file) into machine-learning training data:
activity labels per compound and assay, molecular graph features, sparse
feature vectors over corpus vocabularies, and TFRecord files split into
cluster-based cross-validation folds.

Layout:
    sources/    readers and writers (SQLite, SDF, stage tables, TFRecord)
    functions/  column expressions (units, labels, SDF parsing, graph helpers)
    operators/  DataFrame -> DataFrame steps (assays, merge, features, ...)
    plans/      the release workflow's tasks and audit reports
    streaming/  incremental versions of ingestion and labelling
"""

__version__ = "0.1.0"
