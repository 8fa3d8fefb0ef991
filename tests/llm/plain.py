"""Plain Python versions of the operations, one text at a time, to compare results with."""

import hashlib
import re
import string
from collections import defaultdict

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SPACES = " \t\n\x0b\x0c\r"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def line_dedup(docs):
    keys = lambda t: [line.strip(SPACES).translate(LOWER) for line in (t or "").split("\n")]
    first = {}
    for i, t in sorted(docs):
        for k in keys(t):
            first.setdefault(k, i)
    out = {}
    for i, t in docs:
        lines = (t or "").split("\n")
        kept = [line for line, k in zip(lines, keys(t)) if len(k) < 10 or first[k] == i]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def contamination(docs, items, length=13):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    windows = defaultdict(set)
    for i, t in items:
        w = split(t)
        for s in range(max(1, len(w) - length + 1)) if w else ():
            windows[tuple(w[s:s + length])].add(str(i))
    sizes = {len(w) for w in windows}
    out = {}
    for i, t in docs:
        w, hit, found = split(t), set(), set()
        for n in sizes:
            for s in range(len(w) - n + 1):
                if (k := tuple(w[s:s + n])) in windows:
                    hit.update(range(s, s + n))
                    found |= windows[k]
        out[i] = (len(w), len(hit), sorted(found))
    return out


def repeats(docs, length=13):
    first = {}
    for i, t in sorted(docs):
        w = words(t)
        for s in range(len(w) - length + 1):
            first.setdefault(tuple(w[s:s + length]), i)
    out = {}
    for i, t in docs:
        w = words(t)
        gone = {p for s in range(len(w) - length + 1) if first[tuple(w[s:s + length])] < i for p in range(s, s + length)}
        out[i] = (len(w), len(gone), " ".join(x for p, x in enumerate(w) if p not in gone))
    return out


def near_duplicates(docs, size=2, percent=80):
    sets = {}
    for i, t in docs:
        w = words((t or "").translate(LOWER))
        sets[i] = {tuple(w[s:s + size]) for s in range(max(1, len(w) - size + 1))} if w else set()
    holders, parent = defaultdict(list), {i: i for i in sets}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i in sorted(sets):
        common = defaultdict(int)
        for s in sets[i]:
            for j in holders[s]:
                common[j] += 1
            holders[s].append(i)
        for j, both in common.items():
            if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((top(i), top(j)))
                parent[b] = a
    return {i: (len(s), top(i), top(i) == i) for i, s in sets.items()}


def mix_targets(sizes, weights=(3, 1, 2), share=1.5, cap=2):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, target, free = share * sum(sizes.values()), {}, set(names)
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * level > cap * sizes[s]}
        for s in full or free:
            target[s] = cap * sizes[s] if full else weight[s] * level
            left -= target[s] if full else 0
        free -= full or free
    return target
