"""A small run of the workflow: stage tables and the label records read back from TFRecord files."""

import pytest
from pyspark.sql import functions as F

from chemfold.operators.export import record_rows
from chemfold.plans.release import Release


def test_label_records_round_trip(spark, sf001, scratch):
    release = Release(spark, sf001, run_dir=scratch + "/run", num_partitions=8, min_compounds=20)
    merged = release.merged()
    assert merged.count() > 0
    expected = record_rows(merged, [], release.table("cluster_map"))
    got = release.label_records()
    assert got.schema == expected.schema
    key = lambda r: repr(tuple(r))
    assert sorted(map(key, got.collect())) == sorted(map(key, expected.collect()))
    # A second call in the same run reads the stored files instead of writing again.
    again = release.label_records()
    assert again.count() == expected.count()
    folds = {r.fold for r in got.select("fold").distinct().collect()}
    assert folds <= {-1, 0, 1, 2}
    assert got.where(F.size("label_indices") != F.size("label_values")).count() == 0


def test_resumed_run_reuses_committed_record_sets(spark, sf001, scratch):
    run_dir = scratch + "/run"
    first = Release(spark, sf001, run_dir=run_dir, num_partitions=8, min_compounds=20)
    n = first.label_records().count()
    resumed = Release(spark, sf001, run_dir=run_dir, num_partitions=8, min_compounds=20, resume=True)
    assert resumed.label_records().count() == n


def test_joined_graphs_equal_prepared_graphs(spark, sf001, scratch):
    from chemfold.operators.features import with_paths
    release = Release(spark, sf001, run_dir=scratch + "/run", num_partitions=8, min_compounds=20)
    release.valid_graphs()  # so that the graphs are joined from this stage
    joined = release.graphs()
    prepared = with_paths(release.merged())
    assert joined.columns == prepared.columns

    def canon(df):
        return df.select(F.to_json(F.struct(
            "dataset", "mol_id", "record_no", "labels", "graph",
            F.array_sort(F.map_entries("DFS8")).alias("paths"))).alias("j"))

    assert joined.count() == prepared.count() > 0
    assert canon(joined).exceptAll(canon(prepared)).count() == 0
    assert canon(prepared).exceptAll(canon(joined)).count() == 0


def test_tox_stage_carries_the_compounds_unchanged(spark, sf001, scratch):
    release = Release(spark, sf001, run_dir=scratch + "/run", num_partitions=8, min_compounds=20)
    merged, tox = release.merged(), release.features_tox_partial()
    kept = tox.select(merged.columns)
    assert "tox_fp" in tox.columns and kept.count() == merged.count() > 0
    assert kept.exceptAll(merged).count() == 0


def test_published_copies_equal_the_run(spark, sf001, scratch):
    run = dict(run_dir=scratch + "/run", num_partitions=8, min_compounds=20, resume=True)
    first = Release(spark, sf001, **run)
    shards = first.shards().count()
    resumed = Release(spark, sf001, **run)
    assert resumed.shards().count() == shards
    listing = {r.name: r.n_rows for r in resumed.publish(scratch + "/results").collect()}
    n = resumed.merged().count()
    assert n > 0 and all(count == n for name, count in listing.items() if name.startswith("records_"))
    assert listing["sdf_shards"] == shards
    for name, stage in {"features_sparse_clean/vocabulary": resumed.vocabulary("sparse"),
                        "quarantine": resumed.quarantine(), "assay_index": resumed.assay_index()}.items():
        copy = spark.read.parquet(f"{scratch}/results/{name}")
        assert copy.count() == stage.count() == listing[name] and copy.exceptAll(stage).count() == 0
    with pytest.raises(FileExistsError):
        resumed.publish(scratch + "/results")


def test_graphs_of_labelled_compounds_need_no_others(spark, sf001, scratch):
    release = Release(spark, sf001, run_dir=scratch + "/run", num_partitions=8, min_compounds=20)
    alone = release.graphs().count()
    assert alone == release.merged().count() > 0
    assert not release.has_stage("valid_graphs")


def test_structures_need_no_path_counts(spark, sf001, scratch):
    release = Release(spark, sf001, run_dir=scratch + "/run", num_partitions=8, min_compounds=20)
    assert release.structures().count() == release.valid_compounds().count() > 0
    assert not release.has_stage("valid_graphs")
    stored = release.valid_prepared()
    assert stored.exceptAll(release.valid_graphs().drop("DFS8")).count() == 0


def test_labels_are_merged_without_structures(spark, sf001):
    release = Release(spark, sf001)
    columns = ["dataset", "mol_id", "record_no", "labels"]
    rows = lambda df: sorted(map(tuple, df.select(columns).collect()))
    labels = rows(release.merged_labels())
    assert labels and not release.has_stage("merged_data")
    assert labels == rows(release.merged())
