"""The release workflow: raw tables to published training records.

``Release`` holds one run: where the source tables are, the run directory
that receives stage tables, and the partition count for stored stages.  Each
task method builds its stage once per run (later calls read it back), so the
merged table is stored once and read by all three feature branches.  With
``resume=True`` a task whose stage is already complete is not recomputed,
which lets a stopped workflow continue where it stopped.

Task graph::

    activities, assays, molecules -> assays -> assays_processed --+
    sdf_records -> compounds ------------------------------------+-> merged_data
    merged_data -> semisparse / sparse / tox+morgan features -> clean -> records
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chemfold.operators import assays as assay_ops
from chemfold.operators.compounds import sdf_to_compounds, valid_compounds
from chemfold.operators.export import PRESETS, record_rows
from chemfold.operators.features import compute_features, with_graphs, with_paths
from chemfold.operators.merge import index_assays, merge_assays
from chemfold.operators.structures import identify_structures
from chemfold.operators.vocabulary import build_vocabulary, clean_features
from chemfold.sources import publish
from chemfold.sources.sdf import shard_of, shard_records
from chemfold.sources.stages import path_exists, read_stage, stage_complete, write_stage, write_whole
from chemfold.session import new_run_dir
from chemfold.tables import read_table

DATASET = "ChEMBL"

FLAT_COLUMNS = ["activity_id", "mol_id", "assay_id", "relation", "value", "units",
                "activity_comment", "deposited_at"]


def export_assays(activities: DataFrame, assays: DataFrame, molecules: DataFrame) -> DataFrame:
    """The flat measurement table: one row per activity_id with its assay and molecule ids.

    Inner joins drop measurements whose assay or molecule is missing.  The
    dimension tables are reduced to two columns before the joins, so adaptive
    execution can broadcast them when they are small and falls back to a
    shuffle join (with skew splitting for a dominant assay) when they are not.
    """
    acts = assay_ops.distinct_activities(activities)
    a = assays.select("assay_id", F.col("chembl_id").alias("assay_chembl_id"))
    m = molecules.select("molregno", F.col("chembl_id").alias("mol_id"))
    return (acts.join(a, on="assay_id", how="inner")
            .join(m, on="molregno", how="inner")
            .select("activity_id", "mol_id", F.col("assay_chembl_id").alias("assay_id"),
                    F.col("standard_relation").alias("relation"),
                    F.col("standard_value").alias("value"),
                    F.col("standard_units").alias("units"),
                    "activity_comment", "deposited_at"))


_SHARED: dict[tuple, "Release"] = {}


def _code_version() -> str:
    import hashlib
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    digest = hashlib.sha1()
    for base, _, files in sorted(os.walk(root)):
        for f in sorted(files):
            if f.endswith(".py"):
                with open(os.path.join(base, f), "rb") as fh:
                    digest.update(fh.read())
    return digest.hexdigest()[:10]


def _run_id(source_dir: str, fingerprint: tuple) -> str:
    """Run id from the source location, its files and the code version.

    The same sources under the same code always map to the same run, so a
    stopped run (or another session over the same release) resumes from its
    completed stages; any change to a source file or to the code starts anew.
    """
    import hashlib
    text = f"{os.path.abspath(source_dir)}|{fingerprint!r}|{_code_version()}"
    return "release-" + hashlib.sha1(text.encode()).hexdigest()[:12]


def _source_fingerprint(spark: SparkSession, source_dir: str) -> tuple:
    """Names, sizes and modification times of the source tables' files."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(source_dir)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    entries = []
    it = fs.listFiles(root, True)
    while it.hasNext():
        st = it.next()
        entries.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return tuple(sorted(entries))


class Release:
    """One run of the workflow over a release's source tables."""

    @classmethod
    def shared(cls, spark: SparkSession, source_dir: str) -> "Release":
        """The run that jobs over ``source_dir`` share within this session.

        Stage tables are computed once and read by every later job, as the
        workflow's branches read one stored merged table.  A change to any
        source file (size or modification time) starts a new run.
        """
        fingerprint = _source_fingerprint(spark, source_dir)
        key = (spark.sparkContext.applicationId, os.path.abspath(source_dir), fingerprint)
        if key not in _SHARED:
            from chemfold.session import runs_root
            run_dir = os.path.join(runs_root(spark), _run_id(source_dir, fingerprint))
            _SHARED[key] = cls(spark, source_dir, run_dir=run_dir, resume=True)
        return _SHARED[key]

    def __init__(self, spark: SparkSession, source_dir: str, run_dir: str | None = None,
                 num_partitions: int = 200, dataset: str = DATASET, resume: bool = False,
                 min_compounds: int = 100):
        self.spark = spark
        self.source_dir = source_dir
        self.run_dir = run_dir or new_run_dir(spark, "release")
        self.num_partitions = num_partitions
        self.dataset = dataset
        self.resume = resume
        self.min_compounds = min_compounds
        self._done: set[str] = set()

    # -- plumbing ---------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    def has_stage(self, name: str) -> bool:
        """Whether this run has stage ``name`` already."""
        return name in self._done or (self.resume and stage_complete(self.spark, self.run_dir, name))

    def stage(self, name: str, build, num_partitions: int | None = None,
              partition_cols: list[str] | None = None) -> DataFrame:
        """Write stage ``name`` from ``build()`` unless this run already has it."""
        if not self.has_stage(name):
            write_stage(build(), self.run_dir, name, num_partitions, partition_cols)
        self._done.add(name)
        return read_stage(self.spark, self.run_dir, name)

    def _write_once(self, name: str, path: str, write) -> None:
        """Write files other than a stage table to ``path`` unless this run already has them."""
        if name not in self._done and not (self.resume and path_exists(self.spark, path)):
            write_whole(self.spark, path, write)
        self._done.add(name)

    # -- ingestion ---------------------------------------------------------
    def assays_flat(self) -> DataFrame:
        """Stage ``chembl/assays``: the flat measurement table."""
        return self.stage("chembl/assays", lambda: export_assays(
            self.table("activities"), self.table("assays"), self.table("molecules")))

    def compounds(self) -> DataFrame:
        """Stage ``chembl/compounds``: every record parsed, bad ones kept with their error."""
        def build():
            records = self.table("sdf_records").repartition(self.num_partitions)
            return sdf_to_compounds(records, self.dataset)
        return self.stage("chembl/compounds", build)

    def shards(self, num_shards: int = 100) -> DataFrame:
        """Write ``chembl/data/sdf_shards/shard=<k>/`` and return (record_no, shard)."""
        path = os.path.join(self.run_dir, "chembl", "data", "sdf_shards")
        records = self.table("sdf_records")
        self._write_once("sdf_shards", path, lambda p: shard_records(records, p, num_shards))
        return records.select("record_no", shard_of(F.col("record_no"), num_shards).alias("shard"))

    def quarantine(self) -> DataFrame:
        """Stage ``chembl/quarantine``: records that failed to parse, with the original text."""
        def build():
            bad = self.compounds().where(F.col("error").isNotNull()).select("record_no", "error")
            return bad.join(self.table("sdf_records"), on="record_no", how="inner") \
                .select("record_no", "error", "record")
        return self.stage("chembl/quarantine", build)

    # -- labels ------------------------------------------------------------
    def assays_processed(self) -> DataFrame:
        """Stage ``chembl/assays_processed``: one label per usable (mol_id, assay_id)."""
        return self.stage("chembl/assays_processed", lambda: assay_ops.process_assays(
            self.assays_flat(), self.min_compounds), num_partitions=self.num_partitions)

    def assay_index(self) -> DataFrame:
        return self.stage("assay_index", lambda: index_assays(self.assays_processed(), self.dataset))

    def valid_compounds(self) -> DataFrame:
        return valid_compounds(self.compounds())

    def valid_graphs(self) -> DataFrame:
        """Stage ``valid_graphs``: every valid compound with its prepared graph and DFS8 counts.

        Read by the structure reports and structural-key jobs, which cover all
        valid compounds rather than only the labelled ones.
        """
        return self.stage("valid_graphs", lambda: with_paths(
            self.valid_prepared() if self.has_stage("valid_prepared") else self._valid_dealt()))

    def valid_prepared(self) -> DataFrame:
        """Valid compounds with their prepared graph, for jobs that need no path counts.

        Read from ``valid_graphs`` where the run has that stage, and otherwise stage ``valid_prepared``.
        """
        if self.has_stage("valid_graphs"):
            return self.valid_graphs().drop("DFS8")
        return self.stage("valid_prepared", lambda: with_graphs(self._valid_dealt()))

    def _valid_dealt(self) -> DataFrame:
        return self._dealt(self.valid_compounds().select("mol_id", "record_no", "atoms", "bonds"))

    def _dealt(self, compounds: DataFrame) -> DataFrame:
        """The compounds in the run's partitions, before their graphs and paths make them many times larger."""
        return compounds.repartition(self.num_partitions)

    def structures(self) -> DataFrame:
        """Stage ``structures``: ``mol_id, record_no, structure`` of every valid compound.

        Compounds with the same ``structure`` have the same heavy-atom graph.  The duplicate-structure
        and fold-leakage reports read it.
        """
        return self.stage("structures", lambda: identify_structures(self.valid_prepared()),
                          num_partitions=self.num_partitions)

    def merged(self) -> DataFrame:
        """Stage ``merged_data``: valid compounds with their label vectors."""
        return self.stage("merged_data", lambda: merge_assays(
            self.valid_compounds(), self.assays_processed(), self.assay_index(), self.dataset)
            .select("dataset", "mol_id", "record_no", "labels", "atoms", "bonds"),
            num_partitions=self.num_partitions)

    def merged_labels(self) -> DataFrame:
        """Merged compounds with their label vectors, for reports that need no structures.

        Read from ``merged_data`` where the run has that stage, and otherwise stage ``merged_labels``, for which no
        atoms and bonds are moved.
        """
        columns = ["dataset", "mol_id", "record_no", "labels"]
        if self.has_stage("merged_data"):
            return self.merged().select(columns)
        return self.stage("merged_labels", lambda: merge_assays(
            self.valid_compounds().select("dataset", "mol_id", "record_no"), self.assays_processed(), self.assay_index(), self.dataset)
            .select(columns))

    # -- features ------------------------------------------------------------
    def graphs(self) -> DataFrame:
        """Stage ``graphs``: merged compounds with their prepared graph and DFS8 path counts.

        Graph preparation and path enumeration are the costliest per-compound
        steps and every feature branch needs them, so they run once per run:
        merged compounds are valid compounds, so where the run has stored
        ``valid_graphs``, their graphs are taken from there by a join on the
        record number.  Otherwise only the merged compounds are prepared.
        """
        columns = ["dataset", "mol_id", "record_no", "labels", "atoms", "bonds", "graph", "DFS8"]

        def build() -> DataFrame:
            if self.has_stage("prepared"):
                return with_paths(self.prepared()).select(columns)
            if not self.has_stage("valid_graphs"):
                return with_paths(self._dealt(self.merged())).select(columns)
            stored = self.valid_graphs().select("record_no", "graph", "DFS8")
            return self.merged().join(stored, on="record_no").select(columns)
        return self.stage("graphs", build)

    def prepared(self) -> DataFrame:
        """Merged compounds with their prepared graph, for features that need no path counts.

        Read from ``graphs`` where the run has that stage, and otherwise stage ``prepared``.
        """
        if self.has_stage("graphs"):
            return self.graphs().drop("DFS8")
        return self.stage("prepared", lambda: with_graphs(self._dealt(self.merged())))

    def features_semisparse(self) -> DataFrame:
        """Stage ``features_semisparse``: CATS2D, SHED, PubChem, maccs_fp and rdkit_fp."""
        return self.stage("features_semisparse", lambda: compute_features(
            self.graphs().drop("atoms", "bonds"), "semisparse", self.table("key_catalog")))

    def features_sparse(self) -> DataFrame:
        """Stage ``features_sparse``: ECFC4, ECFC6 and DFS8 count maps."""
        return self.stage("features_sparse", lambda: compute_features(
            self.graphs().drop("atoms", "bonds"), "sparse"))

    def features_tox_partial(self) -> DataFrame:
        """Stage ``features_tox_morgan_partial``: merged compounds with tox_fp, read by the Morgan step."""
        return self.stage("features_tox_morgan_partial", lambda: compute_features(
            self.graphs(), "tox", self.table("key_catalog"), keep_graph=True))

    def features_tox_morgan(self) -> DataFrame:
        """Stage ``features_tox_morgan``: the tox table with morgan_fp appended."""
        return self.stage("features_tox_morgan", lambda: compute_features(
            self.features_tox_partial(), "morgan"))

    # -- cleaning --------------------------------------------------------------
    def vocabulary(self, branch: str) -> DataFrame:
        """Stage ``features_<branch>_clean/vocabulary`` for the keyed features of a branch."""
        table = self.features_semisparse() if branch == "semisparse" else self.features_sparse()
        return self.stage(f"features_{branch}_clean/vocabulary",
                          lambda: build_vocabulary(table, CLEANED[branch]))

    def cleaned(self, branch: str) -> DataFrame:
        """Stage ``features_<branch>_clean/data_clean``: keyed features as sparse vectors."""
        def build():
            table = self.features_semisparse() if branch == "semisparse" else self.features_sparse()
            return clean_features(table, CLEANED[branch], self.vocabulary(branch)) \
                .drop(*CLEANED[branch])
        return self.stage(f"features_{branch}_clean/data_clean", build)

    # -- export ----------------------------------------------------------------
    def export_table(self, preset: str) -> DataFrame:
        if preset == "semisparse":
            return self.cleaned("semisparse")
        if preset == "sparse":
            return self.cleaned("sparse")
        return self.features_tox_morgan()

    def records(self, preset: str) -> DataFrame:
        """Write ``records_<preset>/fold=<k>/*.tfrecord`` once per run; return the record rows."""
        from chemfold.sources.tfrecord import write_tfrecords
        name = f"records_{preset}"
        rows = record_rows(self.export_table(preset), PRESETS[preset], self.table("cluster_map"))
        self._write_once(name, os.path.join(self.run_dir, name), lambda p: write_tfrecords(rows, p, partition_by="fold"))
        return rows

    def label_records(self) -> DataFrame:
        """Write ``records_labels/fold=<k>/*.tfrecord`` (ids, fold, labels) once per run; read them back."""
        from chemfold.sources.tfrecord import read_tfrecords, write_tfrecords
        name = "records_labels"
        rows = record_rows(self.merged(), [], self.table("cluster_map"))
        path = os.path.join(self.run_dir, name)
        self._write_once(name, path, lambda p: write_tfrecords(rows, p, partition_by="fold"))
        return read_tfrecords(self.spark, path, rows.schema)

    # -- publishing ------------------------------------------------------------
    def publish(self, results_dir: str) -> DataFrame:
        """Copy all stage tables and record sets of the run to ``results_dir``; ``name, n_rows`` of each.

        Refuses to overwrite a published run, and completes one whose publishing was stopped.  Record
        sets are written again from their rows with the TFRecord sink, so no file passes through the
        Spark driver, and are counted from the published files.
        """
        tables = {
            "assays": self.assays_flat,
            "compounds": self.compounds,
            "quarantine": self.quarantine,
            "assays_processed": self.assays_processed,
            "assay_index": self.assay_index,
            "valid_graphs": self.valid_graphs,
            "structures": self.structures,
            "merged_data": self.merged,
            "graphs": self.graphs,
            "features_semisparse": self.features_semisparse,
            "features_sparse": self.features_sparse,
            "features_tox_morgan_partial": self.features_tox_partial,
            "features_tox_morgan": self.features_tox_morgan,
        }
        items = {name: publish.table(stage()) for name, stage in tables.items()}
        for branch in CLEANED:
            items[f"features_{branch}_clean/vocabulary"] = publish.table(self.vocabulary(branch))
            items[f"features_{branch}_clean/data_clean"] = publish.table(self.cleaned(branch))
        for preset in PRESETS:
            items[f"records_{preset}"] = publish.record_set(self.records(preset))
        items["records_labels"] = publish.record_set(record_rows(self.merged(), [], self.table("cluster_map")))
        items["sdf_shards"] = publish.sdf_shards(self.table("sdf_records"))
        return publish.publish_items(self.spark, items, results_dir)


# Keyed features that each branch prunes and re-encodes; bit features are exported as they are.
CLEANED = {"semisparse": ["CATS2D", "SHED"], "sparse": ["ECFC4", "ECFC6", "DFS8"]}


# -- registered jobs: each takes (spark, source_dir) and returns a DataFrame ----

def export_sqlite_assays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flat measurement table, written as the run's assays stage table."""
    return Release.shared(spark, source_dir).assays_flat().select(*FLAT_COLUMNS)


def process_assays(spark: SparkSession, source_dir: str) -> DataFrame:
    """One label per compound and usable assay, written as the processed assays stage."""
    return Release.shared(spark, source_dir).assays_processed().select(
        "mol_id", "assay_id", "label", "n_measurements")


def sdf_to_compounds_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every structure record parsed into a compound row, written as the compounds stage."""
    return Release.shared(spark, source_dir).compounds().select(
        "record_no", "dataset", "mol_id", "atoms", "bonds", "error")


def quarantine_sdf_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records that fail to parse, set apart with their error and original text."""
    return Release.shared(spark, source_dir).quarantine()


def index_assays_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense 0-based assay index in ascending assay id order."""
    return Release.shared(spark, source_dir).assay_index().select("dataset", "assay_id", "assay_idx")


def merge_assays_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labelled compounds with their label vectors, written once as ``merged_data``."""
    return Release.shared(spark, source_dir).merged().select("dataset", "mol_id", "record_no", "labels")


def export_tfrecords_semisparse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training records with CATS2D_clean, SHED_clean, PubChem, maccs_fp and rdkit_fp, by fold."""
    return Release.shared(spark, source_dir).records("semisparse")


def export_tfrecords_sparse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training records with ECFC4_clean, ECFC6_clean and DFS8_clean, by fold."""
    return Release.shared(spark, source_dir).records("sparse")


def export_tfrecords_tox_morgan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training records with morgan_fp and tox_fp, by fold."""
    return Release.shared(spark, source_dir).records("tox_morgan")


def write_tfrecords_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label records (dataset, mol_id, fold, label_indices, label_values) as read back from TFRecord files.

    The merged training labels are written by every executor as checksummed
    Example records split by fold, then read back file by file, so the result
    is the written data itself rather than the rows that were handed to the sink.
    """
    return Release.shared(spark, source_dir).label_records()


def shard_sdf(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every structure record written to one of 100 SDF shards; (record_no, shard)."""
    return Release.shared(spark, source_dir).shards(100)


def run_release(spark: SparkSession, source_dir: str, run_id: str | None = None,
                num_partitions: int = 200) -> DataFrame:
    """Run the whole workflow and publish it; a rerun of the same run resumes where it stopped.

    Without ``run_id`` this is the session's shared run over ``source_dir``,
    whose id is derived from the sources and the code version: stages that
    other jobs already built are published as they are, a rerun after a stop
    reuses every completed stage, and a run already published is listed
    rather than recomputed.
    """
    from chemfold.session import runs_root
    root = runs_root(spark)
    if run_id is None and num_partitions == 200:
        release = Release.shared(spark, source_dir)
    else:
        run_id = run_id or _run_id(source_dir, _source_fingerprint(spark, source_dir)) + f"-p{num_partitions}"
        release = Release(spark, source_dir, run_dir=os.path.join(root, run_id),
                          num_partitions=num_partitions, resume=True)
    return _published(release)


def results_location(release: Release) -> str:
    """Where a run is published by default: the folder of its name under ``results``."""
    from chemfold.session import runs_root
    return os.path.join(runs_root(release.spark), "results", os.path.basename(release.run_dir))


def _published(release: Release) -> DataFrame:
    """Publish a run to its results location, or list it if it is published already."""
    results_dir = results_location(release)
    listing = publish.published(release.spark, results_dir)
    return release.publish(results_dir) if listing is None else listing


def store_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the shared run over ``source_dir``; ``name, n_rows`` of its main tables and record sets.

    A run that is published already is listed and left as it is.
    """
    main = ["assays", "compounds", "assays_processed", "merged_data", *(f"records_{preset}" for preset in PRESETS)]
    return _published(Release.shared(spark, source_dir)).where(F.col("name").isin(main))
