"""Packed sequences hold every token of every document once, and are about as few as can be."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from chemfold.llm import jobs, packing, token_ids

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encode():
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(TOKENIZER)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def best_fit(lengths, capacity):
    """Sequences that best fit uses, piece by piece, from the longest down."""
    rooms = []
    for n in sorted(lengths, reverse=True):
        fits = [i for i, room in enumerate(rooms) if room >= n]
        if fits:
            rooms[min(fits, key=rooms.__getitem__)] -= n
        else:
            rooms.append(capacity - n)
    return len(rooms)


@pytest.mark.parametrize("seed", range(60))
def test_plan(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 2, 7, 30, 100])
    lengths = [min(capacity, 1 + int(rng.expovariate(1 / rng.choice([1, capacity / 4, capacity / 2])))) for _ in range(rng.choice([0, 1, 9, 300]))]
    counts = {n: lengths.count(n) for n in set(lengths)}
    plan, at = packing.Plan(counts, capacity), defaultdict(list)
    steps = sorted(plan.steps)
    for n, count in counts.items():
        own = [s for s in steps if s[0] == n]
        for i in range(count):
            _, first, each, sequence, offset = [s for s in own if s[1] <= i][-1]
            at[sequence + (i - first) // each].append((offset + (i - first) % each * n, n))
    assert sorted(at) == list(range(plan.n_sequences))
    for parts in at.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))] and sum(n for _, n in parts) <= capacity
    assert plan.n_sequences <= best_fit(lengths, capacity) * 1.03 + 1


def test_token_ids_of_all_characters(encode):
    """Every character gives the ids that the tokenizers library gives."""
    with open(TOKENIZER, encoding="utf-8") as f:
        ids = token_ids.TokenIds(f.read())
    characters = [chr(c) for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(f"a{c}b {c}1{c}{c} " for c in characters[i:i + 64]) for i in range(0, len(characters), 64)]
    texts += [" " * 1_000_000 + "a", "a" * 100_000, "x<|endoftext|>y <|endoftext|>"]
    assert not [i for i, t in enumerate(texts) if ids.encode(t).tolist() != encode(t)]


def check_pieces(rows, texts, encode, capacity, end):
    """Each document's pieces follow one another and hold its tokens; returns the pieces by sequence."""
    pieces, at = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        at[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == texts.keys()
    for i, text in texts.items():
        ids = np.array(encode(text) + [end], "<u4")
        cuts = sorted({0, len(ids), *range(len(ids), 0, -capacity)})
        assert sorted(pieces[i]) == [(k, lo, hi - lo, zlib.crc32(ids[lo:hi].tobytes())) for k, (lo, hi) in enumerate(zip(cuts, cuts[1:]))]
    for parts in at.values():
        parts.sort()
        assert [o for o, _ in parts] == np.cumsum([0] + [n for _, n in parts])[:-1].tolist() and sum(n for _, n in parts) <= capacity
    return at


@pytest.mark.parametrize("source", ["odd", "sample", "none"])
def test_report(spark, source, odd_docs, documents, scratch, encode):
    docs = {"odd": odd_docs.withColumnsRenamed({"key": "offset", "count": "length"}), "sample": documents, "none": odd_docs.where("doc_id < 0")}[source]
    docs.write.parquet(f"{scratch}/documents.parquet")
    rows = jobs.packing_report(spark, scratch).collect()
    at = check_pieces(rows, {r.doc_id: r.text for r in docs.collect()}, encode, 2048, 0)
    n_tokens = sum(r.length for r in rows)
    assert len(at) <= n_tokens / 2048 * 1.01 + 1 or len(at) <= best_fit([r.length for r in rows], 2048)


def test_sequences_hold_the_ids(spark, encode):
    docs = spark.createDataFrame([(i, "word " * i) for i in range(60)], "doc_id long, text string")
    packed = packing.pack(token_ids.token_pieces(docs, TOKENIZER, 64, end=9), 64)
    packed.persist()
    parts = {(r.sequence_id, r.offset): r.ids for r in packed.collect()}
    for r in packing.sequences(packed).collect():
        assert bytes(r.ids) == b"".join(bytes(ids) for (s, _), ids in sorted(parts.items()) if s == r.sequence_id) and len(r.ids) == 4 * r.length


def test_other_lengths_fail(spark):
    for bad in (None, -1, 11):
        with pytest.raises(Exception, match="lengths must lie"):
            packing.pack(spark.createDataFrame([(5,), (bad,)], "length int"), 10).collect()
