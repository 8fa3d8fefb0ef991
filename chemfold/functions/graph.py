"""Molecular graph algorithms as per-row array expressions.

A compound's graph lives in its own row (atoms and bonds arrays), and every
algorithm here works inside that row with Spark's higher-order functions:
ring and path enumeration extend arrays of partial paths, distances come from
bit masks of the atoms reached so far, and circular atom ids come from
rounds of neighbour hashing.  Nothing is shuffled, so featurisation scales
with the number of compounds and runs wherever the compounds are.

Only heavy atoms (element other than H) take part; explicit hydrogens are
folded into a per-atom hydrogen count.  Arrays are indexed by the atom's
position in the record (``idx``); entries of hydrogen atoms are empty.

The chemistry is deliberately simple and documented:

* implicit hydrogens fill the lowest default valence that fits (C 4; N 3;
  O 2; S 2, 4, 6; P 3, 5; halogens 1), shifted by the charge for N, O, P, S
  and reduced by its magnitude for C and halogens; a bond drawn aromatic
  (order 4) counts 1.5, and O or S with such a bond gets none;
* rings are all simple cycles of 3 to 8 atoms, fused and bridged envelopes
  included;
* a bond is aromatic when drawn with order 4, or when it lies in a six-ring of
  C and N atoms each carrying a double bond within that ring, or in a
  five-ring with two ring double bonds whose remaining atom is N, O or S.
  Afterwards every aromatic bond has order 4.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chemfold.functions.exprs import at, let, let_many, run_length_counts

MAX_RING = 8

# Default valences used to place implicit hydrogens.
DEFAULT_VALENCES = {
    "C": [4], "N": [3], "O": [2], "S": [2, 4, 6], "P": [3, 5],
    "F": [1], "Cl": [1], "Br": [1], "I": [1],
}
# Elements whose allowed valence moves with the charge (N+ takes 4, O- takes 1).
CHARGE_SHIFTED = ["N", "O", "P", "S"]

# Bond symbols of path keys, by bond order; 4 is aromatic.
BOND_SYMBOLS = {1: "-", 2: "=", 3: "#", 4: ":"}

EMPTY_INT_ARRAY = "array<int>"


def _empty(type_str: str) -> Column:
    return F.array().cast(type_str)


def bond_symbol(order: Column) -> Column:
    out = F.lit("~")
    for o, s in BOND_SYMBOLS.items():
        out = F.when(order == o, F.lit(s)).otherwise(out)
    return out


def _valences(element: Column, charge: Column) -> Column:
    out = _empty(EMPTY_INT_ARRAY)
    for el, vals in DEFAULT_VALENCES.items():
        base = F.array(*[F.lit(v) for v in vals])
        if el in CHARGE_SHIFTED:
            adj = F.transform(base, lambda v: v + charge)
        else:
            adj = F.transform(base, lambda v: v - F.abs(charge))
        out = F.when(element == el, adj).otherwise(out)
    return out


def _cycles(nv: Column, heavy: Column, max_size: int = MAX_RING) -> Column:
    """Simple cycles of 3..max_size atoms as atom lists, each found once.

    A cycle is grown from its smallest atom through larger atoms only, and of
    its two directions the one whose second atom is smaller is kept.  Atoms
    outside the graph's 2-core (tree branches) are left out of the search.
    """
    return let(two_core(nv), lambda alive: let(
        F.transform(nv, lambda vs, i: F.when(alive[i], F.filter(vs, lambda v: alive[v]))
                    .otherwise(_empty(EMPTY_INT_ARRAY))),
        lambda core_nv: _grow_cycles(core_nv, F.filter(heavy, lambda s: alive[s]), max_size)))


def two_core(nv: Column) -> Column:
    """Per atom, whether it survives repeated removal of atoms with fewer than two
    neighbours; only these atoms can lie on a cycle."""
    init = F.struct(F.transform(nv, lambda vs: F.size(vs) >= 2).alias("alive"), F.lit(False).alias("done"))

    def step(acc: Column, _: Column) -> Column:
        return F.when(acc["done"], acc).otherwise(let(
            F.transform(acc["alive"], lambda a, i: a & (F.size(F.filter(nv[i], lambda v: acc["alive"][v])) >= 2)),
            lambda nxt: F.struct(nxt.alias("alive"),
                                 (nxt == acc["alive"]).alias("done"))))

    return F.aggregate(F.sequence(F.lit(0), F.greatest(F.size(nv), F.lit(1))), init, step)["alive"]


def _grow_cycles(nv: Column, starts: Column, max_size: int) -> Column:
    def extend(paths: Column) -> Column:
        return F.flatten(F.transform(paths, lambda p: F.transform(
            F.filter(nv[F.element_at(p, -1)], lambda v: (v > p[0]) & ~F.array_contains(p, v)),
            lambda v: F.concat(p, F.array(v)))))

    def closed(paths: Column, k: int) -> Column:
        return F.filter(paths, lambda p: (p[1] < p[k - 1]) & F.array_contains(nv[p[k - 1]], p[0]))

    def grow(paths: Column, k: int, found: list[Column]) -> Column:
        if k > max_size:
            return F.concat(*found) if found else _empty("array<array<int>>")
        return let(extend(paths), lambda nxt: grow(
            nxt, k + 1, found + ([closed(nxt, k)] if k >= 3 else [])))

    return grow(F.transform(starts, lambda s: F.array(s)), 2, [])


def prepare_graph(atoms: Column, bonds: Column) -> Column:
    """The prepared graph of one compound as a struct.

    Fields: ``el``, ``charge`` (per atom), ``heavy`` (heavy atom indices),
    ``nbr`` (per atom: heavy neighbours ``struct<v, o, s>`` with aromatic bonds
    as order 4 and ``s`` the bond's path-key symbol), ``hcount`` (explicit
    plus implicit hydrogens), ``in_ring``,
    ``aromatic`` (atom has an aromatic bond), ``rings`` (atom cycles),
    ``ring_aromatic`` (every ring bond aromatic), ``n_bonds`` and
    ``n_aromatic`` (heavy-atom bonds, and those aromatic).
    """
    is_h = F.transform(atoms, lambda a: a["element"] == "H")
    return let_many({"atoms": atoms, "bonds": bonds, "is_h": is_h}, _prepare)


def _prepare(atoms: Column, bonds: Column, is_h: Column) -> Column:
    n = F.size(atoms)
    el = F.transform(atoms, lambda a: a["element"])
    charge = F.transform(atoms, lambda a: F.coalesce(a["charge"], F.lit(0)))
    heavy = F.filter(F.sequence(F.lit(0), n - 1), lambda i: (n > 0) & ~is_h[i])
    heavy = F.when(n > 0, heavy).otherwise(_empty(EMPTY_INT_ARRAY))
    drawn = F.transform(bonds, lambda b: ~is_h[b["a"]] & ~is_h[b["b"]] & (b["a"] != b["b"]))

    def with_bonds(of_atom: Column, is_heavy: Column) -> Column:
        nb0 = F.transform(of_atom, lambda es, i: F.filter(es, lambda e: is_heavy[e["id"]]))
        # Hydrogens from the drawn bond orders, before aromaticity is perceived.
        hcount = F.transform(atoms, lambda a, i: F.when(is_h[i], F.lit(0)).otherwise(_hydrogen_count(a, of_atom[i], is_h)))
        return let(nb0, lambda nb: let(
            F.transform(nb, lambda es: F.transform(es, lambda e: e["v"])),
            lambda nv: let(_cycles(nv, heavy), lambda rings: _finish(
                el, charge, heavy, bonds, is_heavy, nb, rings, hcount))))

    return let_many({"of_atom": _bonds_by_atom(n, bonds), "is_heavy": drawn}, with_bonds)


def _bonds_by_atom(n: Column, bonds: Column) -> Column:
    """Per atom its bonds to other atoms as ``struct<v, o, id>``: the other atom, the order and the bond's position.

    Both ends of all bonds are sorted by atom once, behind a mark for each atom, and cut at the marks.
    """
    end = lambda a, b, o, id: F.struct(a.cast("int").alias("a"), id.cast("int").alias("id"), b.cast("int").alias("v"), o.cast("int").alias("o"))
    ends = F.flatten(F.transform(bonds, lambda b, j: F.when(b["a"] != b["b"], F.array(
        end(b["a"], b["b"], b["bond_order"], j), end(b["b"], b["a"], b["bond_order"], j))).otherwise(_empty("array<struct<a:int,id:int,v:int,o:int>>"))))
    marks = F.when(n >= 0, F.transform(F.sequence(F.lit(0), n), lambda i: end(i, F.lit(-1), F.lit(0), F.lit(-1))))

    def cut(ordered: Column) -> Column:
        at = F.filter(F.transform(ordered, lambda e, p: F.when(e["id"] < 0, p)), lambda p: p.isNotNull())
        return let(at, lambda at: F.transform(F.slice(at, F.lit(1), n), lambda p, i: F.transform(
            F.slice(ordered, p + 2, at[i + 1] - p - 1), lambda e: F.struct(e["v"], e["o"], e["id"]))))

    return let(F.sort_array(F.concat(marks, ends)), cut)


def _hydrogen_count(atom: Column, mine: Column, is_h: Column) -> Column:
    explicit = F.size(F.filter(mine, lambda b: is_h[b["v"]]))
    vsum = F.aggregate(mine, F.lit(0.0), lambda acc, b: acc + F.when(b["o"] == 4, F.lit(1.5))
                       .otherwise(b["o"].cast("double")))
    has_arom = F.exists(mine, lambda b: b["o"] == 4)
    element = atom["element"]
    fits = F.filter(_valences(element, F.coalesce(atom["charge"], F.lit(0))), lambda v: v >= vsum)
    implicit = F.when(element.isin("O", "S") & has_arom, F.lit(0)).otherwise(
        F.coalesce(F.floor(F.array_min(fits) - vsum).cast("int"), F.lit(0)))
    return (explicit + F.greatest(implicit, F.lit(0))).cast("int")


def _finish(el, charge, heavy, bonds, is_heavy, nb0, rings, hcount) -> Column:
    def bond_id(u: Column, v: Column) -> Column:
        return F.filter(nb0[u], lambda e: e["v"] == v)[0]["id"]

    def ring_info(r: Column) -> Column:
        s = F.size(r)
        ids = F.transform(F.sequence(F.lit(0), s - 1), lambda j: bond_id(r[j], r[(j + 1) % s]))
        return let(ids, lambda rb: let(F.transform(rb, lambda b: bonds[b]["bond_order"]), lambda ro: F.struct(
            rb.alias("bonds"),
            (F.forall(ro, lambda o: o == 4)).alias("all4"),
            (((s == 6) & F.forall(r, lambda x: el[x].isin("C", "N"))
              & F.forall(F.sequence(F.lit(0), s - 1),
                         lambda j: (ro[j] == 2) | (ro[(j + s - 1) % s] == 2)))
             | ((s == 5) & (F.size(F.filter(ro, lambda o: o == 2)) == 2) & let(
                 F.filter(F.sequence(F.lit(0), s - 1),
                          lambda j: (ro[j] != 2) & (ro[(j + s - 1) % s] != 2)),
                 lambda free: (F.size(free) == 1) & el[r[free[0]]].isin("N", "O", "S"))))
            .alias("qualifies"))))

    def with_info(info: Column) -> Column:
        arom_ids = F.array_distinct(F.flatten(F.transform(
            F.filter(info, lambda x: x["qualifies"]), lambda x: x["bonds"])))
        arom_bond = let(arom_ids, lambda ids: F.transform(bonds, lambda b, j: is_heavy[j] & (
            (b["bond_order"] == 4) | F.array_contains(ids, j))))

        def with_arom(ab: Column) -> Column:
            nbr = F.transform(nb0, lambda es: F.transform(es, lambda e: let(
                F.when(ab[e["id"]], F.lit(4)).otherwise(e["o"]), lambda o: F.struct(
                    e["v"].alias("v"), o.alias("o"), bond_symbol(o).alias("s")))))
            return let_many({"nb": nbr, "ring_atoms": F.array_distinct(F.flatten(rings))},
                            lambda nb, ring_atoms: F.struct(
                el.alias("el"), charge.alias("charge"), heavy.alias("heavy"), nb.alias("nbr"),
                hcount.alias("hcount"),
                F.transform(el, lambda _, i: F.array_contains(ring_atoms, i)).alias("in_ring"),
                F.transform(nb, lambda es: F.exists(es, lambda e: e["o"] == 4)).alias("aromatic"),
                rings.alias("rings"),
                F.transform(info, lambda x: F.forall(x["bonds"], lambda b: ab[b])).alias("ring_aromatic"),
                F.size(F.filter(is_heavy, lambda x: x)).alias("n_bonds"),
                F.size(F.filter(ab, lambda x: x)).alias("n_aromatic")))

        return let(arom_bond, with_arom)

    return let(F.transform(rings, ring_info), with_info)


# ---------------------------------------------------------------- paths ----

def path_keys(g: Column, max_bonds: int = 8, min_bonds: int = 0) -> Column:
    """Keys of all simple paths with ``min_bonds..max_bonds`` bonds, one per undirected path.

    A key alternates element symbols and bond symbols, read in the direction
    that gives the smaller string.  A path is grown from every start atom; of
    its two directions, the one starting at the smaller atom index is kept.
    """
    el, nbr = g["el"], g["nbr"]

    def extend(paths: Column, last: bool) -> Column:
        # A path of the full length isn't grown any further, so only the direction that is kept is built.
        kept = lambda p, e: (e["v"] > p["atoms"][0] if last else F.lit(True)) & ~F.array_contains(p["atoms"], e["v"])
        return F.flatten(F.transform(paths, lambda p: F.transform(
            F.filter(nbr[F.element_at(p["atoms"], -1)], lambda e: kept(p, e)),
            lambda e: F.struct(
                F.concat(p["atoms"], F.array(e["v"])).alias("atoms"),
                F.concat(p["fwd"], e["s"], el[e["v"]]).alias("fwd"),
                F.concat(el[e["v"]], e["s"], p["rev"]).alias("rev")))))

    def keys_of(paths: Column) -> Column:
        return F.transform(F.filter(paths, lambda p: p["atoms"][0] < F.element_at(p["atoms"], -1)),
                           lambda p: F.least(p["fwd"], p["rev"]))

    def grow(paths: Column, bonds: int, found: list[Column]) -> Column:
        if bonds > max_bonds:
            return F.concat(*found) if found else _empty("array<string>")
        return let(extend(paths, bonds == max_bonds), lambda nxt: grow(
            nxt, bonds + 1, found + ([keys_of(nxt)] if bonds >= min_bonds else [])))

    start = F.transform(g["heavy"], lambda s: F.struct(
        F.array(s).alias("atoms"), el[s].alias("fwd"), el[s].alias("rev")))
    singles = [F.transform(g["heavy"], lambda s: el[s])] if min_bonds == 0 else []
    if max_bonds == 0:
        return singles[0]
    return let(start, lambda st: grow(st, 1, singles))


def path_counts(g: Column, max_bonds: int = 8) -> Column:
    """``map<key, count>`` of linear paths with 0..max_bonds bonds (DFS8 for 8)."""
    return run_length_counts(path_keys(g, max_bonds))


def bond_count(key: Column) -> Column:
    """Number of bonds in a path key (bond symbols never occur in element symbols)."""
    return F.length(key) - F.length(F.translate(key, "-=#:~", ""))


def hashed_path_bits(paths: Column, min_bonds: int, max_bonds: int, n_bits: int) -> Column:
    """Bits of the path keys of a path-count map with ``min_bonds..max_bonds`` bonds."""
    keys = F.filter(F.map_keys(paths), lambda k: (bond_count(k) >= min_bonds) & (bond_count(k) <= max_bonds))
    return hashed_bits(keys, n_bits)


def hashed_bits(keys: Column, n_bits: int) -> Column:
    """Sorted distinct set bits ``pmod(xxhash64(key), n_bits)``."""
    return F.sort_array(F.array_distinct(
        F.transform(keys, lambda k: F.pmod(F.xxhash64(k), F.lit(n_bits)).cast("int"))))


# ------------------------------------------------------- circular ids ----

def _atom_invariant(g: Column, i: Column) -> Column:
    return F.xxhash64(F.concat_ws(
        "|", g["el"][i], F.size(g["nbr"][i]).cast("string"), g["hcount"][i].cast("string"),
        g["charge"][i].cast("string"), g["in_ring"][i].cast("int").cast("string"),
        g["aromatic"][i].cast("int").cast("string")))


def circular_ids_by_radius(g: Column, radius: int) -> Column:
    """Circular ids as one array per radius 0..radius (see :func:`circular_ids`)."""
    nbr, heavy = g["nbr"], g["heavy"]
    connected = F.filter(heavy, lambda i: F.size(nbr[i]) > 0)

    def step(prev: Column) -> Column:
        return F.transform(prev, lambda p, i: F.when(p.isNull(), p).otherwise(F.xxhash64(F.concat(
            p.cast("string"), F.lit("|"), F.array_join(F.sort_array(F.transform(
                nbr[i], lambda e: F.concat(e["o"].cast("string"), F.lit(":"), prev[e["v"]].cast("string")))),
                ",")))))

    def rounds(prev: Column, r: int, found: list[Column]) -> Column:
        if r > radius:
            return F.array(*found)
        return let(step(prev), lambda nxt: rounds(
            nxt, r + 1, found + [F.transform(connected, lambda i: nxt[i])]))

    init = F.transform(g["el"], lambda _, i: F.when(F.array_contains(heavy, i), _atom_invariant(g, i)))
    return let(init, lambda ids0: rounds(ids0, 1, [F.transform(heavy, lambda i: ids0[i])]))


def circular_ids(g: Column, radius: int) -> Column:
    """Circular environment ids of every heavy atom for radius 0..radius.

    The radius-0 id hashes element, heavy degree, hydrogen count, charge, ring
    and aromatic flags; each later id hashes the atom's previous id with the
    sorted ``order:previous-id`` list of its neighbours.  An atom with no heavy
    neighbour only emits its radius-0 id.
    """
    return F.flatten(circular_ids_by_radius(g, radius))


def circular_counts(g: Column, radius: int) -> Column:
    """``map<id as string, count>`` of circular ids up to ``radius`` (ECFC4: 2, ECFC6: 3)."""
    return run_length_counts(F.transform(circular_ids(g, radius), lambda x: x.cast("string")))


# ------------------------------------------------------------ distances ----

def distance_levels(g: Column) -> Column:
    """Which atoms lie how many bonds apart: ``array<block: array<distance: array<atom: bits>>>``.

    A block is 64 atoms, one bit for each.  The bits of atom ``i`` at distance ``d`` are the atoms of the block
    whose shortest path to ``i`` has ``d`` bonds.  The levels of a block end where no more atoms are reached, so
    atoms of other fragments, and hydrogens, are in none.
    """
    n = F.size(g["el"])
    nv = F.transform(g["nbr"], lambda es: F.transform(es, lambda e: e["v"]))
    zero = F.lit(0).cast("long")

    def of_block(near: Column, heavy: Column, block: Column) -> Column:
        start = F.transform(g["el"], lambda _, i: F.when((F.floor(i / 64) == block) & F.array_contains(heavy, i), _bit(i)).otherwise(zero))

        def step(acc: Column, _: Column) -> Column:
            reached = acc["reached"]
            return F.when(acc["done"], acc).otherwise(let(
                F.transform(near, lambda us, i: F.aggregate(us, reached[i], lambda a, u: a.bitwiseOR(reached[u]))),
                lambda grown: let(F.transform(grown, lambda m, i: m.bitwiseXOR(reached[i])), lambda new: let(
                    F.forall(new, lambda m: m == 0), lambda done: F.struct(
                        grown.alias("reached"), F.when(done, acc["levels"]).otherwise(F.concat(acc["levels"], F.array(new))).alias("levels"),
                        done.alias("done"))))))

        init = let(start, lambda s: F.struct(s.alias("reached"), F.array(s).alias("levels"), F.lit(False).alias("done")))
        return F.aggregate(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), init, step)["levels"]

    blocks = F.sequence(zero, F.floor(F.greatest(n - 1, F.lit(0)) / 64))
    return let_many({"near": nv, "heavy": g["heavy"]}, lambda near, heavy: F.transform(blocks, lambda block: of_block(near, heavy, block)))


def _bit(i: Column) -> Column:
    """The bit of atom ``i`` in its block of 64."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), (i % 64).cast("int"))


def distance_profile(g: Column) -> Column:
    """``map<distance, n_pairs>`` over unordered heavy-atom pairs of one fragment.

    64 atoms are searched from at once: each atom has a mask of those that reach it within ``k`` bonds.  Its
    neighbours' masks together with its own hold for ``k + 1`` bonds, and the bits that a step adds are the pairs
    at that distance.
    """
    n = F.size(g["el"])
    total = lambda masks: F.aggregate(masks, F.lit(0).cast("long"), lambda a, m: a + F.bit_count(m))

    def reached(nv: Column, block: Column) -> Column:
        """Pairs within 0, 1, 2, ... bonds of the atoms in a block of 64, until no more are reached."""
        start = F.transform(g["el"], lambda _, i: F.when(F.floor(i / 64) == block, F.call_function(
            "shiftleft", F.lit(1).cast("long"), (i % 64).cast("int"))).otherwise(F.lit(0).cast("long")))

        def step(acc: Column, _: Column) -> Column:
            grown = F.transform(acc["masks"], lambda m, i: F.aggregate(nv[i], m, lambda a, u: a.bitwiseOR(acc["masks"][u])))
            return F.when(acc["done"], acc).otherwise(let(grown, lambda masks: let(total(masks), lambda t: F.struct(
                masks.alias("masks"), F.concat(acc["totals"], F.array(t)).alias("totals"), (t == F.element_at(acc["totals"], -1)).alias("done")))))

        init = F.struct(start.alias("masks"), F.array(total(start)).alias("totals"), F.lit(False).alias("done"))
        return F.aggregate(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), init, step)["totals"]

    def profile(blocks: Column) -> Column:
        levels = F.array_max(F.transform(blocks, F.size))
        within = F.transform(F.sequence(F.lit(1), levels), lambda d: F.aggregate(
            blocks, F.lit(0).cast("long"), lambda a, t: a + F.element_at(t, F.least(d, F.size(t)))))
        return let(within, lambda w: F.map_from_entries(F.filter(F.transform(F.slice(w, 2, F.size(w)), lambda x, i: F.struct(
            F.lpad((i + 1).cast("string"), 6, "0").alias("key"), ((x - w[i]) / 2).alias("value"))), lambda e: e["value"] > 0)))

    near = F.transform(g["nbr"], lambda es: F.transform(es, lambda e: e["v"]))
    last = F.floor(F.greatest(n - 1, F.lit(0)) / 64)
    return let(near, lambda nv: let(F.transform(F.sequence(F.lit(0).cast("long"), last), lambda block: reached(nv, block)), profile))


# -------------------------------------------------------- pharmacophores ----

def atom_types(g: Column) -> Column:
    """Pharmacophore types per atom: A acceptor, D donor, L lipophilic, N negative,
    P positive, R aromatic (sorted, possibly several, empty for hydrogens)."""
    el, nbr, hc, ch = g["el"], g["nbr"], g["hcount"], g["charge"]
    heavy = g["heavy"]

    def types(i: Column) -> Column:
        e = el[i]
        nb_el = F.transform(nbr[i], lambda x: el[x["v"]])
        acid = e.isin("C", "S", "P") & F.exists(nbr[i], lambda x: (el[x["v"]] == "O") & (x["o"] == 2)) \
            & F.exists(nbr[i], lambda x: (el[x["v"]] == "O") & (x["o"] == 1) & (hc[x["v"]] > 0))
        flags = [
            ("A", (e == "O") | ((e == "N") & (hc[i] == 0))),
            ("D", e.isin("N", "O") & (hc[i] > 0)),
            ("L", e.isin("Cl", "Br", "I") | ((e == "C") & F.forall(nb_el, lambda x: x == "C"))
             | ((e == "S") & (F.size(nb_el) == 2) & F.forall(nb_el, lambda x: x == "C"))),
            ("N", (ch[i] < 0) | acid),
            ("P", (ch[i] > 0) | ((e == "N") & (hc[i] == 2))),
            ("R", g["aromatic"][i]),
        ]
        arr = F.array(*[F.when(c, F.lit(t)) for t, c in flags])
        return F.filter(arr, lambda x: x.isNotNull())

    return F.transform(el, lambda _, i: F.when(F.array_contains(heavy, i), types(i))
                       .otherwise(_empty("array<string>")))


def _type_pair(a: Column, b: Column) -> Column:
    return F.concat(F.least(a, b), F.lit("-"), F.greatest(a, b))


def _type_pair_distances(tp: Column, types, levels: Column, max_distance: int | None = None) -> Column:
    """``array<struct<pair, d, n>>``: atom pairs by their types and distance, where there are any.

    Each unordered atom pair counts once per combination of its types; distances beyond ``max_distance``,
    if given, are left out.  ``tp`` has the types of every atom.
    """
    total = lambda numbers: F.aggregate(numbers, F.lit(0).cast("long"), lambda a, x: a + x)
    having = lambda t: F.filter(F.transform(tp, lambda ts, i: F.when(F.array_contains(ts, t), i)), lambda i: i.isNotNull())
    bits = lambda atoms: F.transform(levels, lambda _, block: F.aggregate(
        F.filter(atoms, lambda i: F.floor(i / 64) == block), F.lit(0).cast("long"), lambda a, i: a.bitwiseOR(_bit(i))))
    typed = F.transform(F.filter(F.array(*[F.struct(F.lit(t).alias("t"), having(t).alias("atoms")) for t in sorted(types)]), lambda x: F.size(x["atoms"]) > 0),
                        lambda x: F.struct(x["t"], x["atoms"], bits(x["atoms"]).alias("bits")))
    furthest = F.array_max(F.transform(levels, lambda x: F.size(x))) - 1
    furthest = furthest if max_distance is None else F.least(furthest, F.lit(max_distance))

    def at_distance(x: Column, y: Column, d: Column) -> Column:
        n = total(F.zip_with(levels, y["bits"], lambda level, mask: let(F.get(level, d), lambda near: F.coalesce(total(
            F.transform(x["atoms"], lambda i: F.bit_count(near[i].bitwiseAND(mask)).cast("long"))), F.lit(0).cast("long")))))
        return F.struct(F.concat(x["t"], F.lit("-"), y["t"]).alias("pair"), d.alias("d"),
                        (n / F.when(x["t"] == y["t"], F.lit(2)).otherwise(F.lit(1))).alias("n"))

    def counted(ts: Column, distances: Column) -> Column:
        return F.flatten(F.flatten(F.transform(ts, lambda x, p: F.transform(
            F.slice(ts, p + 1, F.size(ts)), lambda y: F.transform(distances, lambda d: at_distance(x, y, d))))))

    distances = F.when(furthest > 0, F.sequence(F.lit(1), furthest)).otherwise(_empty(EMPTY_INT_ARRAY))
    return F.filter(let_many({"ts": typed, "distances": distances}, counted), lambda e: e["n"] > 0)


def cats2d(g: Column, max_distance: int = 9, types=("A", "D", "L", "N", "P"),
           levels: Column | None = None) -> Column:
    """``map<'X-Y:d', count>``: type pairs of atom pairs by bond distance 0..max_distance.

    Each unordered atom pair counts once per combination of its types; at
    distance 0 each unordered pair of one atom's own types (equal ones
    included) counts once.
    """
    allowed = F.array(*[F.lit(t) for t in types])

    def body(tp: Column, levels: Column) -> Column:
        self_pairs = F.flatten(F.transform(g["heavy"], lambda i: let(tp[i], lambda t: F.flatten(F.transform(
            t, lambda a, x: F.transform(F.slice(t, x + 1, F.size(t) - x),
                                        lambda b: F.concat(_type_pair(a, b), F.lit(":0"))))))))
        cross = F.transform(_type_pair_distances(tp, types, levels, max_distance), lambda e: F.struct(
            F.concat(e["pair"], F.lit(":"), e["d"].cast("string")).alias("key"), e["n"].alias("value")))
        return F.map_from_entries(F.sort_array(F.concat(F.map_entries(run_length_counts(self_pairs)), cross)))

    typed = F.transform(atom_types(g), lambda t: F.filter(t, lambda x: F.array_contains(allowed, x)))
    return let_many({"tp": typed, "levels": distance_levels(g) if levels is None else levels}, body)


def shed(g: Column, max_distance: int = 20, types=("A", "D", "L", "R"),
         levels: Column | None = None) -> Column:
    """``map<'X-Y', value>``: exp of the Shannon entropy of each type pair's distance distribution.

    Atom pairs at distance 1 or more count once per type combination;
    distances beyond ``max_distance`` count as ``max_distance``.
    """
    allowed = F.array(*[F.lit(t) for t in types])
    total = lambda numbers: F.aggregate(numbers, F.lit(0.0), lambda a, x: a + x)

    def entropy(es: Column) -> Column:
        far = total(F.transform(F.filter(es, lambda e: e["d"] >= max_distance), lambda e: e["n"]))
        counts = F.concat(F.transform(F.filter(es, lambda e: e["d"] < max_distance), lambda e: e["n"]), F.filter(F.array(far), lambda n: n > 0))
        return let(counts, lambda ns: let(total(ns), lambda tot: F.exp(-total(F.transform(ns, lambda n: (n / tot) * F.log(n / tot))))))

    def body(tp: Column, levels: Column) -> Column:
        return let(_type_pair_distances(tp, types, levels), lambda en: let(
            F.sort_array(F.array_distinct(F.transform(en, lambda e: e["pair"]))), lambda pairs: F.map_from_arrays(
                pairs, F.transform(pairs, lambda p: entropy(F.filter(en, lambda e: e["pair"] == p))))))

    typed = F.transform(atom_types(g), lambda t: F.filter(t, lambda x: F.array_contains(allowed, x)))
    return let_many({"tp": typed, "levels": distance_levels(g) if levels is None else levels}, body)


# ---------------------------------------------------------------- motifs ----

def neighborhood_patterns(g: Column) -> Column:
    """``X(Y,Z)`` and ``X(Y,Z,W)`` for every atom and set of 2 or 3 distinct heavy neighbours."""
    el, nbr = g["el"], g["nbr"]

    def of_atom(i: Column) -> Column:
        ne = F.transform(nbr[i], lambda e: el[e["v"]])
        k = F.size(ne)
        idx = F.sequence(F.lit(0), F.greatest(k - 1, F.lit(0)))

        def fmt(parts: Column) -> Column:
            return F.concat(el[i], F.lit("("), F.array_join(F.sort_array(parts), ","), F.lit(")"))

        pairs = F.flatten(F.transform(idx, lambda a: F.transform(
            F.filter(idx, lambda b: b > a), lambda b: fmt(F.array(ne[a], ne[b])))))
        triples = F.flatten(F.flatten(F.transform(idx, lambda a: F.transform(
            F.filter(idx, lambda b: b > a), lambda b: F.transform(
                F.filter(idx, lambda c: c > b), lambda c: fmt(F.array(ne[a], ne[b], ne[c])))))))
        return F.when(k >= 2, F.concat(pairs, triples)).otherwise(_empty("array<string>"))

    return F.flatten(F.transform(g["heavy"], of_atom))


def motif_counts(g: Column, elements: Column, dfs8: Column) -> Column:
    """``map<'kind:pattern', count>`` over the four motif kinds used by structural keys.

    ``elements`` are all atom symbols (explicit H included); ``dfs8`` is the
    compound's path-count map.
    """
    ring_keys = F.concat(
        F.transform(g["rings"], lambda r: F.size(r).cast("string")),
        F.transform(F.filter(F.transform(g["rings"], lambda r, i: F.struct(
            F.size(r).alias("size"), g["ring_aromatic"][i].alias("arom"))), lambda z: z["arom"]),
            lambda z: F.concat(z["size"].cast("string"), F.lit("a"))))
    prefixed = F.concat(
        F.transform(elements, lambda e: F.concat(F.lit("element:"), e)),
        F.transform(ring_keys, lambda r: F.concat(F.lit("ring:"), r)),
        F.transform(neighborhood_patterns(g), lambda p: F.concat(F.lit("neighborhood:"), p)))
    base = run_length_counts(prefixed)
    paths = F.transform_keys(dfs8, lambda k, _: F.concat(F.lit("path:"), k))
    return F.map_concat(base, paths)
