"""Measurement normalisation, labelling, replicate resolution and assay filtering."""

import pytest
from pyspark.sql import functions as F

from chemfold.operators import assays as ops
from chemfold.plans import activity_reports as reports
from tests.conftest import duck, rows

LABEL_CASES = [
    # relation, value, units, comment, expected label (None = dropped)
    ("=", 3162.0, "nM", None, 1),
    ("=", 3163.0, "nM", None, None),
    ("=", 31622.0, "nM", None, None),
    ("=", 31623.0, "nM", None, -1),
    ("=", 1.0, "uM", None, 1),
    (">", 100.0, "nM", None, None),
    ("<", 100000.0, "nM", None, None),
    ("=", 50.0, "%", None, None),
    ("=", 0.0, "nM", None, None),
    ("=", 1.0, "nM", "Not Active", -1),
    ("=", None, "nM", "Active", 1),
    (" = ", 10.0, " NM ", None, 1),
    ("'='", 10.0, "nM", None, None),
    ("=", 10.0, "nM", " active", 1),
    ("<=", -5.0, "nM", None, None),
    ("~", 40000.0, "nM", "  INACTIVE ", -1),
    (None, 10.0, "nM", None, None),
    ("=", 10.0, None, None, None),
    ("=", 50000.0, "nM", "\u00a0Active", -1),
]


def test_label_boundaries(spark):
    df = spark.createDataFrame(
        [(i, *case[:4]) for i, case in enumerate(LABEL_CASES)],
        "activity_id long, standard_relation string, standard_value double, "
        "standard_units string, activity_comment string")
    labelled = ops.label_activities(ops.normalize_activities(df))
    got = {r.activity_id: r.label for r in labelled.collect()}
    want = {i: case[4] for i, case in enumerate(LABEL_CASES) if case[4] is not None}
    # A comment padded with a no-break space is not 'active'; its value decides instead.
    assert got == want


def test_normalize_keeps_every_row(spark):
    df = spark.createDataFrame([(1, 2.0, "mM"), (2, 5.0, "pM"), (3, -1.0, "nM"), (4, 3.0, "M"),
                                (5, 1.0, "ug.mL-1")],
                               "activity_id long, standard_value double, standard_units string")
    got = {r.activity_id: r.value_nm for r in ops.normalize_activities(df).collect()}
    assert got == {1: 2e6, 2: 5e-3, 3: None, 4: 3e9, 5: None}


def test_resolve_and_filter_on_built_rows(spark):
    # A pair with disagreeing labels is dropped; an assay needs both classes and enough pairs.
    rows_in = [("m1", "a1", 1), ("m1", "a1", 1), ("m2", "a1", -1), ("m3", "a1", 1), ("m3", "a1", -1),
               ("m1", "a2", 1), ("m2", "a2", 1)]
    df = spark.createDataFrame(rows_in, "mol_id string, assay_id string, label int")
    pairs = ops.resolve_replicates(df)
    assert rows(pairs) == [("m1", "a1", 1, 2), ("m1", "a2", 1, 1), ("m2", "a1", -1, 1), ("m2", "a2", 1, 1)]
    kept = ops.filter_assays(pairs, min_compounds=2)
    assert sorted(r.assay_id for r in kept.select("assay_id").distinct().collect()) == ["a1"]


def test_copies_count_once(spark):
    df = spark.createDataFrame([(7, "m", "a", "=", 1.0, "nM", None)] * 3,
                               "activity_id long, mol_id string, assay_id string, relation string, "
                               "value double, units string, activity_comment string")
    flat = ops.distinct_activities(df)
    pairs = ops.process_assays(flat, min_compounds=1)
    assert pairs.count() == 0  # one class only
    labelled = ops.label_activities(ops.normalize_activities(flat, "value", "units"), relation="relation")
    assert labelled.count() == 1


ORACLES = [
    ("normalize_activities", reports.normalize_activities, reports.NORMALIZE_ACTIVITIES_SQL),
    ("label_activities", reports.label_activities, reports.LABEL_ACTIVITIES_SQL),
    ("resolve_replicates", reports.resolve_replicates, reports.RESOLVE_REPLICATES_SQL),
    ("filter_assays", reports.filter_assays, reports.FILTER_ASSAYS_SQL),
    ("replicate_conflicts", reports.replicate_conflicts, reports.REPLICATE_CONFLICTS_SQL),
    ("unit_summary", reports.unit_summary, reports.UNIT_SUMMARY_SQL),
    ("comment_summary", reports.comment_summary, reports.COMMENT_SUMMARY_SQL),
    ("assay_potency_summary", reports.assay_potency_summary, reports.ASSAY_POTENCY_SUMMARY_SQL),
    ("activity_orphans", reports.activity_orphans, reports.ACTIVITY_ORPHANS_SQL),
    ("label_rule_summary", reports.label_rule_summary, reports.LABEL_RULE_SUMMARY_SQL),
    ("duplicate_activities", reports.duplicate_activities, reports.DUPLICATE_ACTIVITIES_SQL),
]


@pytest.mark.parametrize("name,job,sql", ORACLES, ids=[o[0] for o in ORACLES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reports_match_sql(spark, data_root, name, job, sql, scale):
    import os
    source = os.path.join(data_root, scale)
    if not os.path.isdir(source):
        pytest.skip(f"no {scale} tables")
    got = job(spark, source)
    want = duck(source).execute(sql).df()
    assert rows(got) == rows(want[got.columns])


def test_approx_compounds_within_bound(spark, sf001):
    from chemfold.plans.estimates import approx_compounds_per_assay
    est = {r.assay_id: r.n_compounds_est for r in approx_compounds_per_assay(spark, sf001).collect()}
    exact = {r[0]: r[1] for r in duck(sf001).execute(
        "SELECT assay_id, count(DISTINCT molregno) FROM activities GROUP BY 1").fetchall()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantiles_within_rank_bound(spark, sf001):
    import math
    from chemfold.plans.estimates import approx_pactivity_quantiles
    got = approx_pactivity_quantiles(spark, sf001).collect()
    values = {}
    for aid, p in duck(sf001).execute(
            "WITH a AS (SELECT DISTINCT ON (activity_id) * FROM activities), n AS ("
            "SELECT assay_id, CASE WHEN standard_value > 0 THEN standard_value * CASE lower(trim(standard_units, ' ')) "
            "WHEN 'pm' THEN 1e-3 WHEN 'nm' THEN 1 WHEN 'um' THEN 1e3 WHEN 'mm' THEN 1e6 WHEN 'm' THEN 1e9 END END AS v "
            "FROM a) SELECT assay_id, 9 - log10(v) FROM n WHERE v IS NOT NULL").fetchall():
        values.setdefault(aid, []).append(p)
    for r in got:
        vs = sorted(values[r.assay_id])
        assert r.n == len(vs)
        for q, est in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            target = math.ceil(q * len(vs))
            ranks = [i + 1 for i, v in enumerate(vs) if abs(v - est) < 1e-9]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(vs))


@pytest.mark.parametrize("report", ["label_activities", "resolve_replicates", "filter_assays"])
def test_copies_are_removed_without_sorting(spark, sf001, report):
    plan = getattr(reports, report)(spark, sf001)._jdf.queryExecution().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
