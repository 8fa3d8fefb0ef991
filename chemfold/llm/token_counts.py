"""Token counts of documents under a byte-level BPE tokenizer.

Most pre-tokens of a text are vocabulary strings that the merges rebuild as one token.  Which
strings those are is proven once, by encoding the whole vocabulary; a text is then split into
pre-tokens, the proven ones count as one each, and only the rest go through the merges.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PRE_TOKENS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
              r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
REMEMBERED = 200_000  # merged pre-tokens kept per worker; beyond it the memory starts anew


class PreTokenCounter:
    """Counts tokens of texts with the library's results, merging only unproven pre-tokens."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.split = regex.compile(PRE_TOKENS).findall
        special = [t["content"] for t in json.loads(definition)["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        strings = [s for s in (self.tokenizer.decode([i], skip_special_tokens=False)
                               for i in range(self.tokenizer.get_vocab_size())) if "�" not in s and s not in special]
        self.whole = {s: 1 for s, e in zip(strings, self._encode(strings)) if e == 1}
        self.merged: dict[str, int] = {}

    def _encode(self, texts: list[str]) -> list[int]:
        return [len(e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _plain(self, text: str) -> int:
        parts = self.split(text)
        counts = list(map(self.whole.get, parts))
        rest = [p for p, c in zip(parts, counts) if c is None]
        new = list({p for p in rest if p not in self.merged})
        if len(self.merged) + len(new) > REMEMBERED:
            self.merged.clear()
            new = list(set(rest))
        if new:
            self.merged.update(zip(new, self._encode(new)))
        return len(parts) - len(rest) + sum(map(self.merged.__getitem__, rest))

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if self.special is None or not self.special.search(text):
            return self._plain(text)
        return len(self.special.findall(text)) + sum(map(self._plain, self.special.split(text)))


def token_count(spark: SparkSession, tokenizer_file: str):
    """A column function giving a text's number of tokens (null and empty texts: 0).

    ``tokenizer_file`` is read here, on the driver; its text (a few MB at most, as the
    vocabulary is fixed) travels to the executors.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = PreTokenCounter(definition.value)
        for texts in batches:
            yield texts.map(counter.count, na_action=None).astype("int64")

    return count


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int, text: Column | str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every document.

    Repeated rows give repeated results, an empty table an empty one; other columns are ignored.
    """
    count = token_count(docs.sparkSession, tokenizer_file)
    return (docs.select("doc_id", F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
                        count(text).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
