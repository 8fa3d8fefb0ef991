"""Operations on documents equal their plain versions, on odd texts and on the sample documents."""

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from chemfold.llm import line_dedup, mixing, near_dedup, phrase_index, token_counts
from tests.llm import plain
from tests.llm.conftest import pairs

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.fixture(params=["odd", "sample", "none"])
def docs(request, odd_docs, documents):
    return {"odd": odd_docs, "sample": documents, "none": odd_docs.where("doc_id < 0")}[request.param]


def test_token_counts(docs):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(TOKENIZER)
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.count_tokens(docs, TOKENIZER, 1024).collect()}
    want = {}
    for i, t in pairs(docs):
        n = len(tokenizer.encode(t or "", add_special_tokens=False).ids)
        want[i] = (len((t or "").encode()), n, n > 1024)
    assert got == want


def test_pre_tokens_of_all_characters():
    """Every character splits a text as the library splits it."""
    from tokenizers import Tokenizer
    with open(TOKENIZER, encoding="utf-8") as f:
        definition = f.read()
    counter, tokenizer = token_counts.PreTokenCounter(definition), Tokenizer.from_str(definition)
    characters = [chr(c) for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(f"a{c}b {c}1{c}{c} " for c in characters[i:i + 64]) for i in range(0, len(characters), 64)]
    wrong = [i for i, t in enumerate(texts) if counter.count(t) != len(tokenizer.encode(t, add_special_tokens=False).ids)]
    assert not wrong


def test_line_dedup(docs):
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == plain.line_dedup(pairs(docs))


def test_line_runs_are_compacted(spark, scratch):
    runs = line_dedup.LineRuns(spark, scratch, fan_in=2)
    for i in range(5):
        runs.add(spark.createDataFrame([(i, k, k) for k in (0, i, i + 1)], "doc_id long, key long, check long"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert sorted((r.key, r.first_doc) for r in runs.all().collect()) == [(0, 0), (1, 0), (2, 1), (3, 2), (4, 3), (5, 4)]


def test_contamination(docs, read, spark):
    items = read("benchmark").union(spark.createDataFrame([(900, "three"), (901, "c D e f"), (902, None), (902, "?"), (903, "w " * 20), (903, "w " * 20)],
                                                          "item_id long, text string"))
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in phrase_index.contamination(docs, items).collect()}
    assert got == plain.contamination(pairs(docs), [(r.item_id, r.text) for r in items.collect()])


def test_proximity_matches(spark):
    docs = spark.createDataFrame([(1, "red fox jumps"), (2, "red old fox jumps"), (3, "fox and hen are red")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "red fox")], "item_id long, text string")
    near = phrase_index.find_phrases(docs, items, slack=1)[0]
    assert {(r.doc_id, r.exact) for r in near.collect()} == {(1, True), (2, False)}
    assert [r.doc_id for r in phrase_index.find_phrases(docs, items)[0].collect()] == [1]


def test_near_duplicates(docs):
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs, 2, 80).collect()}
    assert got == plain.near_duplicates(pairs(docs))


@pytest.mark.parametrize("n", [200, 400])
def test_near_copies_are_compared_with_their_original(spark, scratch, monkeypatch, n):
    """Copies that are like the original but not like one another: pairs grow with their number, not its square."""
    rng, confirmed = np.random.default_rng(n), []
    original = [f"w{i}" for i in range(300)]

    def copy(i):
        words = list(original)
        for at in rng.choice(300, 15, replace=False):
            words[at] = f"c{i}-{at}"
        return " ".join(words)

    docs = spark.createDataFrame([(1000, " ".join(original))] + [(i, copy(i)) for i in range(n)], "doc_id long, text string")
    confirm = near_dedup._confirm
    monkeypatch.setattr(near_dedup, "_confirm", lambda pairs, *rest: confirmed.append(pairs.count()) or confirm(pairs, *rest))
    got = near_dedup.near_duplicates(docs, 2, 80).collect()
    assert {r.component_id for r in got} == {0} and sum(confirmed) <= 3 * n


def test_sketches_keep_pairs_at_the_limit(spark):
    """Sets that are exactly 0.8 similar pass, whatever their size."""
    rng, rows = np.random.default_rng(5), []
    for union in [50] * 1500 + [100] * 1500 + [200] * 1500 + [400] * 1000 + [1000] * 500:
        values = rng.integers(0, 1 << 64, union, dtype=np.uint64)
        pair = [np.sort(values[union // 10:]), np.sort(values[:-union // 10])]
        rows.append([union, *((len(v), n, sketch.tolist()) for v in pair for n, sketch in [near_dedup.odd_sketch(v)])])
    about = "struct<n_shingles: long, n_samples: long, sketch: array<long>>"
    pairs_at_limit = spark.createDataFrame(rows, f"size long, a {about}, b {about}")
    lost = pairs_at_limit.where(~near_dedup.similar_sketches(F.col("a"), F.col("b"), 0.8))
    assert [r.size for r in lost.select("size").collect()] == []


def test_mix(docs):
    got = mixing.mix_sources(docs).collect()
    sizes, taken, most, source = defaultdict(int), defaultdict(int), defaultdict(int), {r.doc_id: r.source for r in docs.collect()}
    assert sorted(r.doc_id for r in got) == sorted(source)
    for i, t in pairs(docs):
        sizes[source[i]] += len(plain.words(t))
        most[source[i]] = max(most[source[i]], len(plain.words(t)))
    want = plain.mix_targets(sizes)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source]) and 0 <= r.copies <= 2
        taken[r.source] += r.copies * r["size"]
    assert all(abs(taken[s] - want[s]) <= max(most[s], 1) for s in taken)


def test_mix_with_priors_reaches_targets(spark):
    docs = spark.createDataFrame([(i, "ab"[i % 2], 10 + i % 7, [0.1, 1.0, 1.8][i % 3]) for i in range(9000)], "doc_id long, source string, size long, base double")
    targets = spark.createDataFrame([("a", 90_000.0), ("b", 10_000.0)], "source string, target double")
    got = mixing.balance(docs, targets, 2.0, F.col("base")).groupBy("source").agg(
        F.sum(F.col("copies") * F.col("size")).alias("n"), F.max("copies").alias("most"))
    assert {r.source: (r.most, r.n) for r in got.collect()} == {
        "a": (2, pytest.approx(90_000, abs=17)), "b": (1, pytest.approx(10_000, abs=17))}
