"""Physical plans: no Python evaluation, no cartesian products, pruned scans."""

import pytest

from chemfold.operators import features as FT
from chemfold.operators.compounds import sdf_to_compounds
from chemfold.plans import activity_reports
from chemfold.tables import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [activity_reports.label_activities, activity_reports.resolve_replicates,
                                 activity_reports.filter_assays, activity_reports.activity_orphans])
def test_activity_plans(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_feature_plan_is_one_narrow_stage(spark, sf001):
    compounds = sdf_to_compounds(read_table(spark, sf001, "sdf_records"))
    plan = _plan(FT.compute_features(compounds, "sparse"))
    assert "Exchange" not in plan and "EvalPython" not in plan


def test_scan_prunes_columns(spark, sf001):
    df = activity_reports.unit_summary(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<activity_id:bigint,standard_value:double,standard_units:string>" in plan
