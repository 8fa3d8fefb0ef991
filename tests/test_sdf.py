"""SDF record parsing, reading and sharding."""

import gzip
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chemfold.operators.compounds import sdf_to_compounds, valid_compounds
from chemfold.sources.sdf import read_sdf, shard_records
from chemfold.tables import read_table
from tests import brute

ETHANOL = """ethanol
  fixture

  3  2  0  0  0  0  0  0  0  0999 V2000
    0.0000    0.0000    0.0000 C   0  0
    1.0000    0.0000    0.0000 C   0  0
    2.0000    0.0000    0.0000 O   0  0
  1  2  1  0
  2  3  1  0
M  END
> <chembl_id>
MOL1
"""


def _atom_line(el, code=0):
    return f"    0.0000    0.0000    0.0000 {el:<3} 0{code:3d}"


def _record(title, atoms, bonds, extra="", items="> <chembl_id>\nX1\n"):
    lines = [title, "  made up for the test", "", f"{len(atoms):3d}{len(bonds):3d}  0  0  0  0  0  0  0  0999 V2000"]
    lines += [_atom_line(el, code) for el, code in atoms]
    lines += [f"{a:3d}{b:3d}{o:3d}  0" for a, b, o in bonds]
    if extra:
        lines.append(extra)
    lines.append("M  END")
    return "\n".join(lines) + "\n" + items


CASES = {
    "ethanol": ETHANOL,
    "empty_title": _record("", [("C", 0)], []),
    "crlf": ETHANOL.replace("\n", "\r\n"),
    "no_final_newline": ETHANOL.rstrip("\n"),
    "big": _record("big", [("C", 0)] * 120, [(i, i + 1, 1) for i in range(1, 120)]),
    "no_bonds": _record("ion", [("Na", 3)], []),
    "charges": _record("chg", [("N", 0), ("O", 0)], [(1, 2, 1)], extra="M  CHG  2   1   1   2  -1"),
    "two_fragments": _record("salt", [("C", 0), ("C", 0), ("Cl", 5)], [(1, 2, 1)]),
    "truncated": "\n".join(_record("t", [("C", 0), ("C", 0)], [(1, 2, 1)]).split("\n")[:5]),
    "bad_bond": _record("bb", [("C", 0), ("C", 0)], [(1, 3, 1)]),
    "repeated_item": _record("rep", [("C", 0)], [], items="> <chembl_id>\nFIRST\n\n> <chembl_id>\nSECOND\n"),
    "no_id": _record("", [("C", 0)], [], items=""),
    "v3000": "v3\n  x\n\n  0  0  0     0  0            999 V3000\nM  END\n",
    "bad_counts": "bc\n  x\n\n  a  b  0\nM  END\n",
    "glued": ETHANOL + "\n$$$$\n" + ETHANOL,
}


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(i, name, text) for i, (name, text) in enumerate(CASES.items())],
                               "record_no long, name string, record string")
    out = sdf_to_compounds(df.select("record_no", "record")).join(df.select("record_no", "name"), "record_no")
    return {r.name: r for r in out.collect()}


def test_error_codes(parsed):
    errors = {name: r.error for name, r in parsed.items()}
    assert errors == {
        "ethanol": None, "empty_title": None, "crlf": None, "no_final_newline": None, "big": None,
        "no_bonds": None, "charges": None, "two_fragments": None, "truncated": "truncated",
        "bad_bond": "bad_bond", "repeated_item": None, "no_id": "no_id", "v3000": "v3000",
        "bad_counts": "bad_counts", "glued": "multiple_records"}
    assert all(r.atoms == [] and r.bonds == [] for r in parsed.values() if r.error)


def test_fields(parsed):
    eth = parsed["ethanol"]
    assert eth.mol_id == "MOL1" and eth.dataset == "ChEMBL"
    assert [(a.idx, a.element, a.charge) for a in eth.atoms] == [(0, "C", 0), (1, "C", 0), (2, "O", 0)]
    assert [(b.a, b.b, b.bond_order) for b in eth.bonds] == [(0, 1, 1), (1, 2, 1)]
    assert parsed["crlf"].atoms == eth.atoms and parsed["crlf"].mol_id == "MOL1"
    assert parsed["no_final_newline"].mol_id == "MOL1"
    assert len(parsed["big"].atoms) == 120 and len(parsed["big"].bonds) == 119
    assert [a.charge for a in parsed["no_bonds"].atoms] == [1]
    assert [a.charge for a in parsed["charges"].atoms] == [1, -1]
    assert [a.charge for a in parsed["two_fragments"].atoms] == [0, 0, -1]
    assert parsed["repeated_item"].mol_id == "FIRST"
    assert parsed["empty_title"].mol_id == "X1"


def test_matches_plain_python_parser(spark, sf001):
    records = read_table(spark, sf001, "sdf_records")
    got = {r.record_no: r for r in sdf_to_compounds(records).collect()}
    for r in records.toPandas().itertuples():
        mol_id, atoms, bonds, error = brute.parse(r.record)
        row = got[r.record_no]
        assert (row.mol_id, row.error) == (mol_id, error), r.record_no
        assert [tuple(a) for a in row.atoms] == atoms
        assert [tuple(b) for b in row.bonds] == bonds


def test_valid_compounds_first_record_per_id(spark):
    df = spark.createDataFrame([(5, ETHANOL), (2, ETHANOL), (9, CASES["no_id"])], "record_no long, record string")
    valid = valid_compounds(sdf_to_compounds(df)).collect()
    assert [(r.mol_id, r.record_no) for r in valid] == [("MOL1", 2)]


def _write(path, text, compress=False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = text.encode()
    with (gzip.open if compress else open)(path, "wb") as fh:
        fh.write(data)


@pytest.mark.parametrize("variant", ["plain", "gzip", "crlf"])
def test_read_sdf_files(spark, scratch, variant):
    texts = [CASES["ethanol"], CASES["big"], CASES["empty_title"], CASES["glued"]]
    body = "".join(t if t.endswith("\n") else t + "\n" for t in texts)
    body = "".join(t.rstrip("\n") + "\n$$$$\n" for t in texts)
    if variant == "crlf":
        body = body.replace("\n", "\r\n")
    path = os.path.join(scratch, variant, "file.sdf" + (".gz" if variant == "gzip" else ""))
    _write(path, body, compress=variant == "gzip")
    got = Counter(r.record.rstrip("\n") for r in read_sdf(spark, path, num_partitions=3).collect())
    want = Counter(p.rstrip("\n") for t in texts for p in t.replace("\r\n", "\n").split("\n$$$$\n"))
    assert got == want


def test_shards_keep_every_record(spark, scratch):
    texts = [CASES["ethanol"]] * 5 + [CASES["big"], CASES["charges"]]
    df = spark.createDataFrame(list(enumerate(texts)), "record_no long, record string")
    out = os.path.join(scratch, "shards")
    mapping = shard_records(df, out, num_shards=4)
    assert mapping.count() == len(texts)
    back = read_sdf(spark, out, line_ending="\n")
    assert Counter(r.record.rstrip("\n") for r in back.collect()) == Counter(t.rstrip("\n") for t in texts)
    assert {int(d.split("=")[1]) for d in os.listdir(out) if d.startswith("shard=")} <= set(range(4))


def test_charge_lines_replace_atom_codes(spark):
    """Records made up for the test: a charge line without entries, and one after the end of the block."""
    from pyspark.sql import functions as F

    from chemfold.functions.sdf import parse_record
    atom = "    0.0000    0.0000    0.0000 N   0  3  0  0  0"
    head = f"m1\n\n\n  1  0  0  0  0  0            999 V2000\n{atom}\n"
    texts = [head + "M  END\n", head + "M  CHG  0\nM  END\n", head + "M  END\n> <note>\nM  CHG  1   1  -1\n\n"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i long, record string").select("i", parse_record(F.col("record")).alias("p"))
    assert [r.p.atoms[0].charge for r in rows.orderBy("i").collect()] == [1, 0, 1]


def test_id_is_sought_once(spark):
    """Searching a whole record for its id is slow, so the parser's plan does it for the check and the value only."""
    df = sdf_to_compounds(spark.createDataFrame([(1, ETHANOL)], "record_no long, record string"))
    assert df._jdf.queryExecution().optimizedPlan().toString().count("<chembl_id>") == 2
