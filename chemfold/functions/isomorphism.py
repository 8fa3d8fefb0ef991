"""Exact comparison of two labelled graphs.

Colours are refined over both graphs at once, so equal colours mean equal surroundings.  Where a colour
still has several atoms, one of the first graph is paired with each candidate of the second in turn.
Fragments are compared one at a time: being the same is transitive, so no pairing of whole fragments
ever has to be taken back.
"""

from __future__ import annotations

from collections import Counter

Graph = tuple[dict[int, str], dict[int, dict[int, int]]]  # atom labels; neighbours with bond orders


def graph_of(atoms: list[int], labels: list[str], bonds: list[int]) -> Graph:
    """A graph from parallel lists of atoms and labels, and bonds as a flat list ``a, b, order, ...``."""
    near = {int(a): {} for a in atoms}
    for a, b, order in zip(*[iter(map(int, bonds))] * 3):
        near[a][b] = near[b][a] = order
    return dict(zip(near, labels)), near


def fragments(graph: Graph) -> list[Graph]:
    labels, near = graph
    left, found = set(labels), []
    while left:
        reached, edge = set(), {min(left)}
        while edge:
            reached |= edge
            edge = {b for a in edge for b in near[a]} - reached
        found.append(({a: labels[a] for a in reached}, {a: near[a] for a in reached}))
        left -= reached
    return found


def _refine(colours: dict, near: dict) -> dict:
    while True:
        seen = {a: (c, tuple(sorted((o, colours[b]) for b, o in near[a].items()))) for a, c in colours.items()}
        number = {s: i for i, s in enumerate(sorted(set(seen.values())))}
        if len(number) == len(set(colours.values())):
            return colours
        colours = {a: number[s] for a, s in seen.items()}


def _pair_up(colours: dict, near: dict) -> bool:
    colours = _refine(colours, near)
    sides = [{}, {}]
    for atom, colour in colours.items():
        sides[atom[0]].setdefault(colour, []).append(atom)
    if {c: len(x) for c, x in sides[0].items()} != {c: len(x) for c, x in sides[1].items()}:
        return False
    several = [c for c, x in sides[0].items() if len(x) > 1]
    if not several:
        return True
    colour = min(several, key=lambda c: len(sides[0][c]))
    first = sides[0][colour][0]
    return any(_pair_up({**colours, first: -1, other: -1}, near) for other in sides[1][colour])


def _same_fragment(one: Graph, two: Graph) -> bool:
    if Counter(one[0].values()) != Counter(two[0].values()):
        return False
    near = {(side, a): {(side, b): o for b, o in x.items()} for side, g in enumerate((one, two)) for a, x in g[1].items()}
    number = {label: i for i, label in enumerate(sorted(set(one[0].values())))}
    return _pair_up({(side, a): number[x] for side, g in enumerate((one, two)) for a, x in g[0].items()}, near)


def same_graph(one: Graph, two: Graph) -> bool:
    """Whether some one-to-one mapping of the atoms preserves labels, bonds and bond orders."""
    others = fragments(two)
    for fragment in fragments(one):
        match = next((i for i, other in enumerate(others) if _same_fragment(fragment, other)), None)
        if match is None:
            return False
        del others[match]
    return not others
