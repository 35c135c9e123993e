"""A text-quality classifier: a small convolutional network over raw bytes.

Filters look at overlapping chunks of bytes that cover the whole text. Each
filter's strongest response anywhere in the text is kept (max-pooling), and a
logistic unit combines them into the probability that the text is good. The
network is plain numpy, trained on the driver on a bounded sample.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.arrow_text import slices
from contrail.llm.labelled import labelled_sample

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WIDTH, STRIDE, FILTERS, DEPTH = 16, 4, 24, 4


@dataclass
class ByteNetwork:
    code: np.ndarray  # (256, DEPTH): a learned code for each byte
    filters: np.ndarray  # (WIDTH * DEPTH, FILTERS)
    shift: np.ndarray  # (FILTERS,)
    weights: np.ndarray  # (FILTERS,)
    bias: float

    def chunks(self, data: np.ndarray) -> np.ndarray:
        """Overlapping chunks of ``WIDTH`` bytes, every ``STRIDE`` bytes; blanks
        fill up the last ones, so that every byte is in some chunk."""
        padded = np.full(max(WIDTH, -(-len(data) // STRIDE) * STRIDE + WIDTH - STRIDE), 32, np.uint8)
        padded[: len(data)] = data
        return np.lib.stride_tricks.sliding_window_view(padded, WIDTH)[::STRIDE]

    def responses(self, chunks: np.ndarray) -> np.ndarray:
        return self.code[chunks].reshape(len(chunks), -1) @ self.filters + self.shift

    def pooled(self, data: np.ndarray) -> np.ndarray:
        """Each filter's strongest response, at least 0, over a text of any length."""
        best, chunks = np.zeros(FILTERS, np.float32), self.chunks(data)
        for i in range(0, len(chunks), 8192):
            best = np.maximum(best, self.responses(chunks[i : i + 8192]).max(axis=0))
        return best

    def score(self, data: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.pooled(data) @ self.weights + self.bias, -30, 30))))


def fit_network(texts: list[bytes], labels: np.ndarray, epochs: int = 14, seed: int = 7) -> ByteNetwork:
    """Fit by Adam on the log loss. Only the chunk with a filter's strongest response
    gets a gradient. Without both classes the network returns the share of good texts."""
    rng = np.random.default_rng(seed)
    share = float(np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99))
    net = ByteNetwork(
        rng.normal(0, 0.5, (256, DEPTH)).astype(np.float32), rng.normal(0, 0.2, (WIDTH * DEPTH, FILTERS)).astype(np.float32),
        np.zeros(FILTERS, np.float32), rng.normal(0, 0.1, FILTERS).astype(np.float32), float(np.log(share / (1 - share))))
    if len(set(labels.tolist())) < 2:
        net.weights[:] = 0
        return net
    data = [net.chunks(np.frombuffer(t, np.uint8)) for t in texts]
    params = [net.code, net.filters, net.shift, net.weights, np.array([net.bias], np.float32)]
    first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for epoch in range(epochs):
        rate = 0.01 * (1 - epoch / epochs) + 0.0005
        for batch in np.array_split(rng.permutation(len(data)), max(1, len(data) // 32)):
            grads = [np.zeros_like(p) for p in params]
            for i in batch:
                out = net.responses(data[i])
                at = out.argmax(axis=0)
                top = np.maximum(out[at, np.arange(FILTERS)], 0)
                error = 1 / (1 + np.exp(-np.clip(top @ net.weights + params[4][0], -30, 30))) - labels[i]
                back = (error * net.weights * (top > 0)).astype(np.float32)
                seen = data[i][at]
                coded = net.code[seen].reshape(FILTERS, -1)
                grads[1] += coded.T * back
                grads[2] += back
                grads[3] += error * top
                grads[4] += error
                np.add.at(grads[0], seen, (net.filters.T * back[:, None]).reshape(FILTERS, WIDTH, DEPTH))
            step += 1
            for p, g, m, v in zip(params, grads, first, second):
                g = g / len(batch) + 1e-5 * p
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    net.bias = float(params[4][0])
    return net


def train_quality(docs: DataFrame, labels: DataFrame, max_good: int = 2500, max_bad: int = 1500) -> ByteNetwork:
    """Fit on at most so many documents with ``labels.quality`` 1 and 0."""
    sample = labelled_sample(docs, labels, "quality", {1: max_good, 0: max_bad}, max_chars=20_000)
    return fit_network([t.encode() for t in sample["text"].to_pylist()], sample["label"].to_numpy().astype(np.float32))


def _score(network):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = ByteNetwork(**network.value)
        for batch in slices(batches, "text"):
            texts = pc.fill_null(batch["text"], "").cast(pa.large_binary())
            _, offsets, data = texts.buffers()
            offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
            data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
            scores = [net.score(data[a:b]) for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])
    return run


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """``doc_id, score`` for each row of ``docs(doc_id, text, ...)``: the probability
    that its whole text is good. Null and empty texts are scored as blanks."""
    shared = docs.sparkSession.sparkContext.broadcast(vars(network))  # some 15 KB
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _score(shared), "doc_id long, score double")
