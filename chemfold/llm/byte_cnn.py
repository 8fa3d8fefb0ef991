"""A quality classifier that reads bytes: a small convolutional network in numpy.

A text's UTF-8 bytes are covered by overlapping chunks.  Each learned filter looks at a few
consecutive bytes; its strongest response in a chunk is that chunk's feature.  The features'
means over all chunks of the text combine into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WIDTH, FILTERS, HALF = 4, 12, 64  # bytes a filter sees, filters, half a chunk's bytes
BLOCK = 1 << 14  # halves of chunks that are computed at a time


@dataclass
class ByteNetwork:
    """``table[j, b]`` holds the filters' weights for byte ``b`` at place ``j``."""

    table: np.ndarray
    bias: np.ndarray
    combine: np.ndarray
    offset: float

    def _responses(self, data: np.ndarray) -> np.ndarray:
        n = data.shape[-1] - WIDTH + 1
        total = self.table[0][data[..., :n]]
        for j in range(1, WIDTH):
            total += self.table[j][data[..., j:n + j]]
        return total

    def score(self, text: str | None) -> float:
        """Probability of good quality; null and empty texts are scored as a few zero bytes."""
        data = np.frombuffer((text or "").encode(), np.uint8)
        halves = max(2, -(-len(data) // HALF))
        data = np.concatenate([data, np.zeros(halves * HALF + WIDTH - 1 - len(data), np.uint8)])
        total, last = np.zeros(FILTERS), None
        for lo in range(0, halves, BLOCK):
            n = min(BLOCK, halves - lo)
            part = self._responses(data[lo * HALF:(lo + n) * HALF + WIDTH - 1]).reshape(n, HALF, FILTERS).max(1)
            part = part if last is None else np.concatenate([last, part])
            total += np.tanh(np.maximum(part[1:], part[:-1]) + self.bias).sum(0)  # a chunk: two halves
            last = part[-1:]
        return float(1 / (1 + np.exp(-np.clip(total / (halves - 1) @ self.combine + self.offset, -30, 30))))


def train(chunks: np.ndarray, labels: np.ndarray, epochs: int = 12, rate: float = 0.01, seed: int = 7) -> ByteNetwork:
    """Fit a network by Adam. ``chunks``: bytes of shape (texts, chunks, 2 * HALF + WIDTH - 1)."""
    rng = np.random.default_rng(seed)
    net = ByteNetwork(rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
                      rng.normal(0, 0.5, FILTERS).astype(np.float32), 0.0)
    params = [net.table, net.bias, net.combine, np.zeros(1, np.float32)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    step, places = 0, np.arange(WIDTH)
    for _ in range(epochs):
        order = rng.permutation(len(chunks))
        for lo in range(0, len(order), 32):
            x, y = chunks[order[lo:lo + 32]], labels[order[lo:lo + 32]]
            responses = net._responses(x)
            best = responses.argmax(2)
            hidden = np.tanh(np.take_along_axis(responses, best[:, :, None], 2)[:, :, 0] + net.bias)
            mean = hidden.mean(1)
            error = (1 / (1 + np.exp(-np.clip(mean @ net.combine + params[3], -30, 30))) - y) / len(y)
            inner = error[:, None, None] * net.combine * (1 - hidden ** 2) / x.shape[1]
            seen = np.take_along_axis(x[..., None], (best[:, :, None] + places[:, None]).reshape(*x.shape[:2], -1, 1), 2)
            table = np.zeros_like(net.table)
            for j in range(WIDTH):
                np.add.at(table[j], (seen.reshape(*x.shape[:2], WIDTH, FILTERS)[:, :, j], np.arange(FILTERS)), inner)
            step += 1
            for p, (m, v), g in zip(params, moments, [table, inner.sum((0, 1)), error @ mean, error.sum(keepdims=True)]):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= (rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    net.offset = float(params[3][0])
    return net


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 4000, chunks: int = 12) -> ByteNetwork:
    """Train on at most ``max_rows`` labelled documents, picked by a hash of their ids.

    ``labels`` has ``doc_id, label`` (0 or 1; null labels are skipped).  Of each text, ``chunks``
    evenly spaced excerpts are taken, which bounds what reaches the driver.  Without labels, all
    documents score one half.
    """
    size = 2 * HALF + WIDTH - 1
    picked = (labels.where("label is not null").dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    raw = F.encode(F.col("text"), "UTF-8")
    span = F.greatest(F.octet_length("text") - size, F.lit(0))
    places = F.transform(F.sequence(F.lit(0), F.lit(chunks - 1)),
                         lambda i: F.substring(raw, (span * i / max(chunks - 1, 1)).cast("int") + 1, F.lit(size)))
    rows = (docs.select("doc_id", "text").where("text is not null").join(F.broadcast(picked), "doc_id")
            .select("doc_id", "label", places.alias("chunks")).toPandas().sort_values("doc_id", ignore_index=True))
    if rows.empty:
        return ByteNetwork(np.zeros((WIDTH, 256, FILTERS), np.float32), np.zeros(FILTERS), np.zeros(FILTERS), 0.0)
    data = np.frombuffer(b"".join(bytes(c).ljust(size, b"\0") for r in rows["chunks"] for c in r), np.uint8)
    return train(data.reshape(len(rows), chunks, size), rows["label"].to_numpy(np.float32))


def score_quality(docs: DataFrame, network: ByteNetwork, name: str = "score") -> DataFrame:
    """All columns of ``docs`` and, as column ``name``, the probability of good quality of the whole text."""
    model = docs.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(model.value.score, na_action=None).astype("float64")

    return docs.withColumn(name, score("text"))
