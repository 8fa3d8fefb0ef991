"""Moved middles equal a plain version, text by text, and come back exactly."""

import hashlib
import re

import pytest

from chemfold.llm import fill_middle, jobs
from chemfold.llm.fill_middle import Markers
from tests.llm import plain


def moved(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    p, m, s = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, None)))
    spm = h[3] % 100 < 20
    return len(units), "spm" if spm else "psm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}" if spm else f"<P>{p}<S>{s}<M>{m}"


@pytest.fixture(params=["odd", "sample", "none"])
def docs(request, spark, odd_docs, documents):
    made_up = ["<P>", "a <M> b", "<", "P><S", "<<P", "é" * 50, "a", "日本語 and ASCII 𝄞𝄞", "x" * 3_000_000 + " é " * 100_000]
    odd = odd_docs.select("doc_id", "text", "key").union(
        spark.createDataFrame([(100 + 10 * i + j, t, "k") for i, t in enumerate(made_up) for j in range(9 if len(t) < 99 else 1)], "doc_id long, text string, key string"))
    return {"odd": odd.withColumnsRenamed({"key": "form"}), "sample": documents, "none": odd_docs.where("doc_id < 0")}[request.param]


def test_middles_equal_a_plain_version_and_come_back(docs):
    got = fill_middle.restore_texts(fill_middle.move_middles(docs)).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert len(got) == docs.count()
    for r in got:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == moved(r.doc_id, texts[r.doc_id])
        assert r.restored == (texts[r.doc_id] or "")


def test_report(spark, odd_docs, scratch):
    odd_docs.write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in jobs.fill_middle_report(spark, scratch).collect()}
    assert got == {r.doc_id: (*(m := moved(r.doc_id, r.text))[:4], plain.sha(m[4]), plain.sha(r.text or "")) for r in odd_docs.collect()}


def test_other_markers(spark):
    docs = spark.createDataFrame([(i, f"some text of {i} words <P>") for i in range(40)], "doc_id long, text string")
    markers = Markers("<|prefix|>", "<|suffix|>", "<|middle|>")
    got = fill_middle.restore_texts(fill_middle.move_middles(docs, "7", 0, 50, markers), markers).collect()
    assert {r.form for r in got} == {"psm", "spm"} and all(r.restored == f"some text of {r.doc_id} words <P>" for r in got)
    with pytest.raises(ValueError):
        fill_middle.move_middles(docs, markers=Markers("aba", "<S>", "<M>"))
