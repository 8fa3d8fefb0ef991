"""Reports over structures, labels and folds equal plain counts over the tables that they summarise."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from chemfold.plans import estimates, structure_reports
from chemfold.plans.release import Release
from tests import brute


def result(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def parsed(spark, sf001):
    """Every structure record as the plain parser reads it, by record number."""
    return {r.record_no: brute.parse(r.record) for r in Release.shared(spark, sf001).table("sdf_records").collect()}


@pytest.fixture(scope="module")
def valid(parsed):
    """The elements of every valid compound; of records that share an id, the first counts."""
    first = {}
    for number in sorted(parsed):
        mol_id, atoms, _, error = parsed[number]
        if error is None and mol_id is not None:
            first.setdefault(mol_id, [a[1] for a in atoms])
    return first


@pytest.fixture(scope="module")
def merged(spark, sf001):
    """Mapped cluster, fold and labels of every merged compound."""
    release = Release.shared(spark, sf001)
    mapping = {r.mol_id: (r.cluster_id, r.fold) for r in release.table("cluster_map").collect()}
    return {r.mol_id: (*mapping.get(r.mol_id, (None, -1)), [tuple(x) for x in r.labels]) for r in release.merged().collect()}


def test_records_by_error(spark, sf001, parsed):
    assert result(structure_reports.sdf_error_report(spark, sf001)) == sorted(Counter(p[3] for p in parsed.values()).items(), key=repr)


def test_elements(spark, sf001, valid):
    atoms, compounds = Counter(), Counter()
    for elements in valid.values():
        atoms.update(elements)
        compounds.update(set(elements))
    assert result(structure_reports.element_counts(spark, sf001)) == sorted((e, atoms[e], compounds[e]) for e in atoms)


def test_sizes(spark, sf001, valid):
    sizes = Counter(sum(e != "H" for e in elements) for elements in valid.values())
    assert result(structure_reports.heavy_atom_histogram(spark, sf001)) == sorted(sizes.items(), key=repr)


def test_coverage(spark, sf001, valid):
    known = {r.chembl_id for r in Release.shared(spark, sf001).table("molecules").collect()}
    want = [("both", len(known & set(valid))), ("no_molecule", len(set(valid) - known)), ("no_structure", len(known - set(valid)))]
    assert result(structure_reports.structure_coverage(spark, sf001)) == want


def test_path_keys_are_estimated_by_one_sketch_for_all_compounds(spark, sf001, valid):
    graphs = Release.shared(spark, sf001).valid_graphs()
    exact = graphs.select(F.explode(F.map_keys("DFS8"))).distinct().count()
    got = estimates.approx_distinct_path_keys(spark, sf001)
    (n_compounds, n_keys), = got.collect()
    assert n_compounds == len(valid) and n_keys == pytest.approx(exact, rel=0.03)
    plan = got._jdf.queryExecution().sparkPlan().toString()
    assert not [step for step in plan.splitlines() if "hll_sketch_agg" in step and "keys=[]" not in step]
