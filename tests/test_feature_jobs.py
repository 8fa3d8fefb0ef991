"""Features of the training set, alone and in their sets, and the bits that follow from keyed features."""

import re

import pytest
from pyspark.sql import functions as F

from chemfold.plans import feature_jobs as jobs


def by_compound(df, name):
    return {r.mol_id: r[name] for r in df.select("mol_id", name).collect()}


@pytest.mark.parametrize("alone, name, together", [
    (jobs.ecfc4, "ECFC4", jobs.compute_sparse_features), (jobs.ecfc6, "ECFC6", jobs.compute_sparse_features),
    (jobs.cats2d, "CATS2D", jobs.compute_semisparse_features), (jobs.shed, "SHED", jobs.compute_semisparse_features),
    (jobs.path_fp, "rdkit_fp", jobs.compute_semisparse_features), (jobs.morgan_fp, "morgan_fp", jobs.compute_morgan_features)])
def test_a_feature_alone_is_that_of_its_set(spark, sf001, alone, name, together):
    got = by_compound(alone(spark, sf001), name)
    assert got and got == by_compound(together(spark, sf001), name)


def test_bits_follow_from_keys(spark, sf001):
    counts = jobs.compute_sparse_features(spark, sf001)
    circles = by_compound(counts, "ECFC4")
    assert by_compound(jobs.morgan_fp(spark, sf001), "morgan_fp") == {m: sorted({int(k) % 2048 for k in keys}) for m, keys in circles.items()}
    keys = counts.select(F.explode("DFS8").alias("key", "n")).select("key").distinct()
    bit = {r.key: r.h % 2048 for r in keys.select("key", F.xxhash64("key").alias("h")).collect() if 1 <= len(re.findall("[-=#:~]", r.key)) <= 7}
    paths = by_compound(counts, "DFS8")
    assert by_compound(jobs.path_fp(spark, sf001), "rdkit_fp") == {m: sorted({bit[k] for k in p if k in bit}) for m, p in paths.items()}
