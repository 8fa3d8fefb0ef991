"""Parsing V2000 molfile records with column expressions.

A record is the text of one SDF entry without its ``$$$$`` terminator.  The
parser slices fixed columns, never splits on white space inside the atom and
bond blocks (counts above 99 run together), and never fails: a bad record gets
an error code and empty atom and bond arrays.

Error codes, first that applies:
    v3000            the counts line declares V3000
    multiple_records a ``$$$$`` line inside the text (two records glued)
    bad_counts       atom or bond count on line 4 is not an integer
    truncated        fewer atom or bond lines than counted, or no ``M  END``
    bad_bond         a bond field is not an integer or names a missing atom
    no_id            neither an id data item nor a title
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chemfold.functions.exprs import at, let, let_many

# Atom-block charge codes of the V2000 format and the charges they stand for.
CHARGE_CODES = {1: 3, 2: 2, 3: 1, 5: -1, 6: -2, 7: -3}

ERROR_CODES = ["v3000", "multiple_records", "bad_counts", "truncated", "bad_bond", "no_id"]


def _int_field(line: Column, start: int, length: int) -> Column:
    """The integer in a fixed-width field (1-based columns), NULL when it is not one."""
    return F.trim(F.substring(line, start, length)).try_cast("int")


def _charge_from_code(line: Column) -> Column:
    def charge(code: Column) -> Column:
        out = F.lit(0)
        for c, q in CHARGE_CODES.items():
            out = F.when(code == c, F.lit(q)).otherwise(out)
        return out

    return let(_int_field(line, 37, 3), charge)


def _chg_entries(lines: Column) -> Column:
    """(atom number, charge) pairs from every ``M  CHG`` line before ``M  END``; NULL without such a line."""
    end = F.array_position(F.transform(lines, lambda l: l.startswith("M  END")), True)
    chg_lines = F.filter(F.slice(lines, 1, F.greatest(end, F.lit(1)).cast("int")), lambda l: l.startswith("M  CHG"))

    def entries(line: Column) -> Column:
        tokens = F.split(F.trim(F.substring(line, F.lit(7), F.length(line))), " +")
        n_pairs = F.coalesce(at(tokens, 0).try_cast("int"), F.lit(0))
        return F.when(n_pairs > 0, F.transform(
            F.sequence(F.lit(0), n_pairs - 1),
            lambda k: F.struct(at(tokens, 1 + 2 * k).try_cast("int").alias("atom"),
                               at(tokens, 2 + 2 * k).try_cast("int").alias("charge")))
        ).otherwise(F.array().cast("array<struct<atom:int,charge:int>>"))

    return F.when(F.size(chg_lines) > 0, F.flatten(F.transform(chg_lines, entries)))


def _mol_id(text: Column, lines: Column, id_field: str) -> Column:
    item = rf"(?m)^>[^\n]*<{id_field}>[^\n]*\n([^\n]*)"
    title = F.trim(at(lines, 0))
    return F.when(text.rlike(item), F.regexp_extract(text, item, 1)).otherwise(
        F.when(title != "", title))


def parse_record(record: Column, id_field: str = "chembl_id") -> Column:
    """``struct<mol_id, atoms, bonds, error>`` for one record text."""
    text = F.regexp_replace(record, "\r\n", "\n")

    def with_text(t: Column) -> Column:
        return let(F.split(t, "\n", -1), lambda lines: _parse_lines(t, lines, id_field))

    return let(text, with_text)


def _parse_lines(text: Column, lines: Column, id_field: str) -> Column:
    counts = at(lines, 3)
    sizes = {"counts": counts, "na": _int_field(counts, 1, 3), "nb": _int_field(counts, 4, 3), "mol_id": _mol_id(text, lines, id_field)}
    return let_many(sizes, lambda counts, na, nb, mol_id: let(
        _structural_error(lines, counts, na, nb), lambda err: _parse_blocks(lines, na, nb, mol_id, err)))


def _structural_error(lines: Column, counts: Column, na: Column, nb: Column) -> Column:
    n_lines = F.size(lines)
    v3000 = F.coalesce(counts.contains("V3000"), F.lit(False))
    glued = F.exists(lines, lambda l: F.trim(l) == "$$$$")
    bad_counts = counts.isNull() | na.isNull() | nb.isNull() | (na < 0) | (nb < 0)
    has_end = F.exists(F.slice(lines, F.greatest(F.lit(1), 5 + na + nb), F.greatest(n_lines, F.lit(1))),
                       lambda l: l.startswith("M  END"))
    truncated = (n_lines < 4 + na + nb) | ~has_end
    return (F.when(v3000, F.lit("v3000"))
            .when(glued, F.lit("multiple_records"))
            .when(bad_counts, F.lit("bad_counts"))
            .when(truncated, F.lit("truncated")))


def _parse_blocks(lines: Column, na: Column, nb: Column, mol_id: Column, err: Column) -> Column:
    ok = err.isNull()
    atom_lines = F.when(ok, F.slice(lines, 5, na)).otherwise(F.array().cast("array<string>"))
    bond_lines = F.when(ok, F.slice(lines, 5 + na, nb)).otherwise(F.array().cast("array<string>"))
    raw_bonds = F.transform(bond_lines, lambda l: F.struct(
        (_int_field(l, 1, 3) - 1).alias("a"), (_int_field(l, 4, 3) - 1).alias("b"),
        _int_field(l, 7, 3).alias("bond_order")))

    def with_bonds(bonds: Column) -> Column:
        bad_bond = F.exists(bonds, lambda b: b["a"].isNull() | b["b"].isNull()
                            | b["bond_order"].isNull() | (b["a"] < 0) | (b["b"] < 0)
                            | (b["a"] >= na) | (b["b"] >= na))
        error = F.coalesce(err, F.when(bad_bond, F.lit("bad_bond")),
                           F.when(mol_id.isNull(), F.lit("no_id")))

        def with_charges(chg: Column, error: Column) -> Column:
            has_chg = chg.isNotNull()
            atoms = F.transform(atom_lines, lambda l, i: F.struct(
                i.cast("int").alias("idx"),
                F.trim(F.substring(l, 32, 3)).alias("element"),
                F.when(has_chg, F.coalesce(
                    F.try_element_at(F.filter(chg, lambda e: e["atom"] == i + 1), F.lit(-1))["charge"],
                    F.lit(0))).otherwise(_charge_from_code(l)).cast("int").alias("charge")))
            empty_atoms = F.array().cast("array<struct<idx:int,element:string,charge:int>>")
            empty_bonds = F.array().cast("array<struct<a:int,b:int,bond_order:int>>")
            return F.struct(
                mol_id.alias("mol_id"),
                F.when(error.isNull(), atoms).otherwise(empty_atoms).alias("atoms"),
                F.when(error.isNull(), bonds).otherwise(empty_bonds).alias("bonds"),
                error.alias("error"))

        return let_many({"chg": _chg_entries(lines), "error": error}, with_charges)

    return let(raw_bonds, with_bonds)
