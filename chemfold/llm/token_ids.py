"""Token ids of whole documents under a byte-level BPE tokenizer, cut into pieces of bounded length."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chemfold.llm.text import slices

#: How byte-level BPE splits a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class TokenIds:
    """Encodes texts as the tokenizers library does, by a library that is several times as fast.

    Merge ranks come from the tokenizer's own vocabulary.  Strings of special tokens within a text become
    those tokens.  The fast library gives up on runs of very many spaces; such texts go to the other one.
    """

    def __init__(self, definition: str):
        import tiktoken
        self.definition, self.exact = definition, None
        content = json.loads(definition)
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        # Vocabulary files write bytes as characters: printable ones as themselves, others from U+0100 on.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in printable]
        byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(byte[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
        self.fast = tiktoken.Encoding("documents", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            if self.exact is None:
                from tokenizers import Tokenizer
                os.environ["TOKENIZERS_PARALLELISM"] = "false"
                self.exact = Tokenizer.from_str(self.definition)
            return np.array(self.exact.encode(text, add_special_tokens=False).ids, np.uint32)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end: int | None = None) -> DataFrame:
    """``doc_id, piece, start, length, ids`` for every document, ``ids`` as little-endian 32-bit integers.

    The token ``end`` follows each document, if given.  Documents of more than ``capacity`` tokens are cut
    into pieces of that many, of which the first may be shorter; ``start`` counts the tokens before a piece.  Null and
    empty texts have the ``end`` token alone, and without one a single piece of no tokens.  Repeated
    rows give repeated pieces, an empty table an empty one; other columns are ignored.

    ``tokenizer_file`` is read here, on the driver; its text (a few MB, as vocabularies are) travels to
    the executors.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    after = np.array([] if end is None else [end], "<u4")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenIds(definition.value)
        for batch in (part for whole in batches for part in slices(whole, "text")):
            rows, pieces, starts, lengths, ids = [], [], [], [], []
            for row, text in enumerate(batch["text"]):
                tokens = np.concatenate([encoder.encode(text.as_py() or ""), after]).astype("<u4")
                cuts = [0, *range(len(tokens) % capacity or capacity, len(tokens), capacity), len(tokens)]
                for i, (lo, hi) in enumerate(zip(cuts, cuts[1:])):
                    rows.append(row)
                    pieces.append(i)
                    starts.append(lo)
                    lengths.append(hi - lo)
                    ids.append(tokens[lo:hi].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                 pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "piece", "start", "length", "ids"])

    docs = docs.select("doc_id", "text")
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(encode, f"doc_id {doc_id}, piece int, start long, length long, ids binary")
