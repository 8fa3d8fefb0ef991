"""Plain-Python reference implementations used to check the Spark expressions.

They are written independently of the library, straight from the rules, and
work on one molecule at a time.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter

SYMBOL = {1: "-", 2: "=", 3: "#", 4: ":"}
CHARGE_CODE = {1: 3, 2: 2, 3: 1, 5: -1, 6: -2, 7: -3}


def parse(record: str):
    """(mol_id, atoms, bonds, error) for one V2000 record."""
    text = record.replace("\r\n", "\n")
    lines = text.split("\n")
    counts = lines[3] if len(lines) > 3 else None
    m = re.search(r"(?m)^>[^\n]*<chembl_id>[^\n]*\n([^\n]*)", text)
    title = lines[0].strip(" ")
    mol_id = m.group(1) if m else (title or None)

    def num(s):
        s = s.strip(" ")
        try:
            return int(s)
        except ValueError:
            return None

    if counts is not None and "V3000" in counts:
        return mol_id, [], [], "v3000"
    if any(line.strip(" ") == "$$$$" for line in lines):
        return mol_id, [], [], "multiple_records"
    na = num(counts[0:3]) if counts is not None else None
    nb = num(counts[3:6]) if counts is not None else None
    if na is None or nb is None or na < 0 or nb < 0:
        return mol_id, [], [], "bad_counts"
    if len(lines) < 4 + na + nb or not any(l.startswith("M  END") for l in lines[4 + na + nb:]):
        return mol_id, [], [], "truncated"
    bonds = []
    for line in lines[4 + na:4 + na + nb]:
        a, b, o = num(line[0:3]), num(line[3:6]), num(line[6:9])
        if a is None or b is None or o is None or not (1 <= a <= na and 1 <= b <= na):
            return mol_id, [], [], "bad_bond"
        bonds.append((a - 1, b - 1, o))
    if mol_id is None:
        return mol_id, [], [], "no_id"
    chg = {}
    chg_lines = [l for l in lines if l.startswith("M  CHG")]
    for line in chg_lines:
        tok = line[6:].split()
        n = int(tok[0])
        for k in range(n):
            chg[int(tok[1 + 2 * k])] = int(tok[2 + 2 * k])
    atoms = []
    for i, line in enumerate(lines[4:4 + na]):
        el = line[31:34].strip(" ")
        if chg_lines:
            q = chg.get(i + 1, 0)
        else:
            q = CHARGE_CODE.get(num(line[36:39]) if len(line) > 36 else None, 0)
        atoms.append((i, el, q))
    return mol_id, atoms, bonds, None


def heavy_graph(atoms, bonds):
    els = {i: e for i, e, _ in atoms if e != "H"}
    adj = {i: {} for i in els}
    for a, b, o in bonds:
        if a in els and b in els and a != b:
            adj[a][b] = o
            adj[b][a] = o
    return els, adj


def rings(adj, max_size=8):
    found = set()

    def walk(path):
        if len(path) > max_size:
            return
        u = path[-1]
        for v in adj[u]:
            if v == path[0] and len(path) >= 3:
                cyc = frozenset(path), tuple(sorted(min(path[i], path[(i + 1) % len(path)]) * 10**6 +
                                                     max(path[i], path[(i + 1) % len(path)])
                                                     for i in range(len(path))))
                found.add(cyc)
            elif v not in path and v > path[0]:
                walk(path + [v])

    for s in adj:
        walk([s])
    return [sorted(c[0]) for c in found], found


def aromatic_bonds(els, adj):
    _, found = rings(adj)
    arom = {(min(a, b), max(a, b)) for a in adj for b, o in adj[a].items() if o == 4}
    for atoms, edges in found:
        pairs = [(e // 10**6, e % 10**6) for e in edges]
        orders = {p: adj[p[0]][p[1]] for p in pairs}
        size = len(atoms)
        doubles = [p for p in pairs if orders[p] == 2]
        on_double = {x for p in doubles for x in p}
        if size == 6 and all(els[x] in ("C", "N") for x in atoms) and on_double == set(atoms):
            arom.update(pairs)
        if size == 5 and len(doubles) == 2:
            free = set(atoms) - on_double
            if len(free) == 1 and els[next(iter(free))] in ("N", "O", "S"):
                arom.update(pairs)
    return arom


def dfs8(els, adj, max_bonds=8):
    arom = aromatic_bonds(els, adj)

    def sym(a, b):
        return ":" if (min(a, b), max(a, b)) in arom else SYMBOL.get(adj[a][b], "~")

    counts = Counter()
    for s in adj:
        counts[els[s]] += 1
    seen = set()

    def walk(path):
        if len(path) >= 2:
            key = tuple(path) if path[0] < path[-1] else tuple(reversed(path))
            if key not in seen:
                seen.add(key)
                tokens = [els[key[0]]]
                for a, b in zip(key, key[1:]):
                    tokens += [sym(a, b), els[b]]
                fwd = "".join(tokens)
                rev = "".join(reversed(tokens))
                counts[min(fwd.encode(), rev.encode()).decode()] += 1
        if len(path) - 1 == max_bonds:
            return
        for v in adj[path[-1]]:
            if v not in path:
                walk(path + [v])

    for s in adj:
        walk([s])
    return counts


def distances(adj):
    out = Counter()
    nodes = sorted(adj)
    for s in nodes:
        dist = {s: 0}
        frontier = [s]
        while frontier:
            nxt = []
            for u in frontier:
                for v in adj[u]:
                    if v not in dist:
                        dist[v] = dist[u] + 1
                        nxt.append(v)
            frontier = nxt
        for t, d in dist.items():
            if t > s:
                out[d] += 1
    return out


def isomorphic(g1, g2):
    """Exact test by backtracking over atom mappings (small molecules only)."""
    (e1, q1, a1), (e2, q2, a2) = g1, g2
    if sorted(e1.values()) != sorted(e2.values()) or len(a1) != len(a2):
        return False
    n1 = sorted(a1)

    def extend(mapping, used):
        if len(mapping) == len(n1):
            return True
        u = n1[len(mapping)]
        for v in a2:
            if v in used or e1[u] != e2[v] or q1[u] != q2[v] or len(a1[u]) != len(a2[v]):
                continue
            ok = all((mapping[w] in a2[v]) == (w in a1[u]) and
                     (w not in a1[u] or a1[u][w] == a2[v][mapping[w]]) for w in mapping)
            if ok:
                mapping[u] = v
                if extend(mapping, used | {v}):
                    return True
                del mapping[u]
        return False

    return extend({}, frozenset())


def molecule(spec_atoms: str, bonds):
    """Atoms and bonds arrays for a molecule given as element letters separated by spaces."""
    atoms = [(i, e, 0) for i, e in enumerate(spec_atoms.split())]
    return atoms, [(a, b, o) for a, b, o in bonds]


def renumber(atoms, bonds, perm):
    """The same molecule with atom i moved to position perm[i]."""
    new_atoms = [None] * len(atoms)
    for i, e, q in atoms:
        new_atoms[perm[i]] = (perm[i], e, q)
    return new_atoms, [(perm[a], perm[b], o) for a, b, o in reversed(bonds)]


def permutations_of(n, limit=3):
    out = []
    for k, p in enumerate(itertools.permutations(range(n))):
        if k % 97 == 5:
            out.append(list(p))
        if len(out) >= limit:
            break
    return out
