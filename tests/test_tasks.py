"""Reports and models over the tasks of a training set equal plain versions."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from chemfold.operators.assays import process_assays
from chemfold.operators.changes import label_changes
from chemfold.operators.tasks import alert_enrichment, assay_overlap
from chemfold.plans.release import Release

MERGED = "dataset string, mol_id string, fold int, labels array<struct<assay_idx: int, label: int>>, tox_fp array<int>, DFS8 map<string, double>"


@pytest.fixture(scope="module")
def made_up(spark):
    """Compounds with random labels, alerts and keys; the first is in every one of 200 assays, the last has no keys."""
    rng = random.Random(3)
    rows = []
    for i in range(120):
        assays = range(200) if i == 0 else sorted(rng.sample(range(200), rng.choice([1, 2, 5, 70])))
        keys = rng.sample("abcdefgh", rng.randrange(1, 5)) if i < 119 else []
        rows.append(("X", f"M{i}", rng.choice([-1, 0, 1, 2]), [(a, rng.choice([-1, 1])) for a in assays], sorted(rng.sample(range(6), rng.randrange(4))), dict.fromkeys(keys, 1.0)))
    return rows, spark.createDataFrame(rows, MERGED).repartition(4)


def test_assay_overlap(made_up):
    rows, df = made_up
    want = defaultdict(lambda: [0, 0, 0])
    for _, _, _, labels, *_ in rows:
        for (a, x), (b, y) in combinations(labels, 2):
            for at, counts in enumerate((True, x == y == 1, x == y == -1)):
                want[a, b][at] += counts
    got = assay_overlap(df).collect()
    assert {tuple(r)[:2]: list(r)[2:] for r in got} == want and len(got) == len(want)
    assert assay_overlap(df.where("false")).count() == 0


def test_alert_enrichment(made_up):
    rows, df = made_up
    labels = [(a, x, set(bits)) for _, _, _, own, bits, _ in rows for a, x in own]
    want = {}
    for a, b in {(a, b) for a, _, bits in labels for b in bits}:
        n = Counter((x, b in bits) for c, x, bits in labels if c == a)
        odds = (n[1, True] + .5) * (n[-1, False] + .5) / ((n[-1, True] + .5) * (n[1, False] + .5))
        want[a, b] = (n[1, True], n[-1, True], n[1, False], n[-1, False], pytest.approx(math.log(odds)))
    assert {tuple(r)[:2]: tuple(r)[2:] for r in alert_enrichment(df).collect()} == want


def test_changes_equal_two_runs(spark, sf001):
    flat = Release.shared(spark, sf001).assays_flat().withColumns({
        "in_old": F.coalesce(F.unix_micros("deposited_at") < 1_530_403_200_000_000, F.lit(True)), "in_new": F.col("activity_id") % 50 != 0})
    old, new = ({(r.mol_id, r.assay_id): r.label for r in process_assays(flat.where(f"in_{name}"), 20).collect()} for name in ("old", "new"))
    both = {a for _, a in old} & {a for _, a in new}
    want = {(*k, "removed", x, k[1] in both) for k, x in old.items() if k not in new} | {(*k, "added", x, k[1] in both) for k, x in new.items() if k not in old}
    assert {tuple(r) for r in label_changes(flat, 20).collect()} == want and {w[2] for w in want} == {"added", "removed"}
