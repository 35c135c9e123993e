"""Toxic spans by a linear-chain conditional random field.

The field tags each word as toxic or not from the word, its beginnings and its
ending, and from the tags beside it. Labels are per document, so training words
are labelled first: a word or word beginning that stands in many different
contexts of toxic documents and in hardly any of clean ones is toxic there.
Marginal probabilities from a forward and a backward pass over the whole document
give its score, the highest of any word, and the offending places.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.arrow_text import mix, slices
from contrail.llm.labelled import labelled_sample

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORD = re.compile(r"[^\x09-\x0D\x20]+")
MARKS = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()) + "«»„“”‘’…–—¿¡"
#: Words of one training sequence.
BLOCK = 32


def words_of(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Words between ASCII white space, lower-cased and without outer marks, text
    after text, and their number per text."""
    words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat = words.flatten()
    text_of = np.repeat(np.arange(len(texts)), pc.list_value_length(words).to_numpy(zero_copy_only=False))
    filled = pc.not_equal(flat, "")
    raw = flat.filter(filled).dictionary_encode()
    clean = pc.utf8_trim(pc.utf8_lower(raw.dictionary), characters=MARKS)
    return (pa.DictionaryArray.from_arrays(raw.indices, clean),
            np.bincount(text_of[filled.to_numpy(zero_copy_only=False)], minlength=len(texts)))


def features(words: pa.Array) -> list[pa.Array]:
    """A word's features: itself, its first 3, 4 and 5 letters, its last 3."""
    return [words, *(pc.binary_join_element_wise(pc.utf8_slice_codeunits(words, 0, k), mark, "")
                     for k, mark in ((3, "<3"), (4, "<4"), (5, "<5"))),
            pc.binary_join_element_wise(pc.utf8_slice_codeunits(words, -3, None), ">", "")]


@dataclass
class ToxicityField:
    names: pa.Array  # features with a weight
    weights: np.ndarray
    bias: float
    moves: np.ndarray  # (2, 2): score of a tag after another

    def emissions(self, words: pa.Array) -> np.ndarray:
        """Score of the toxic tag for each of some distinct words."""
        total = np.full(len(words), self.bias)
        for f in features(words):
            at = pc.fill_null(pc.index_in(f, value_set=self.names), -1).to_numpy(zero_copy_only=False)
            total += np.append(self.weights, 0)[at]
        return total


def log_odds(scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward log odds of the toxic tag, for sequences (rows) of word
    scores. Their sum is that of the marginal probability. Words that fill up a
    row carry minus infinity and change nothing before them."""
    (stay, enter), (leave, hold) = np.exp(moves)
    forward, backward = np.empty_like(scores), np.zeros_like(scores)
    forward[:, 0] = scores[:, 0]
    for t in range(1, scores.shape[1]):
        odds = np.exp(np.minimum(forward[:, t - 1], 50))
        forward[:, t] = scores[:, t] + np.log((enter + hold * odds) / (stay + leave * odds))
    for t in range(scores.shape[1] - 2, -1, -1):
        odds = np.exp(np.minimum(scores[:, t + 1] + backward[:, t + 1], 50))
        backward[:, t] = np.where(np.isneginf(scores[:, t + 1]), 0, np.log((leave + hold * odds) / (stay + enter * odds)))
    return forward, backward


def toxic_features(words: pa.DictionaryArray, counts: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """For each distinct word, whether it is a sign of toxic documents: whether it or
    its beginning has significantly more different neighbours there (copies of a
    document add none) and hardly any elsewhere."""
    code = words.indices.to_numpy().astype(np.int64)
    doc = np.repeat(toxic, counts)
    beside = mix(np.append(0, code[:-1]).astype(np.uint64) << np.uint64(32) | np.append(code[1:], 0).astype(np.uint64))
    found = np.zeros(len(words.dictionary), bool)
    for f in features(words.dictionary)[:4]:
        f = f.dictionary_encode()
        group = f.indices.to_numpy()
        seen = np.unique(np.stack([group[code].astype(np.uint64), beside, doc.astype(np.uint64)]), axis=1)
        here = seen[2] == 1
        a, b = (np.bincount(seen[0][x].astype(np.int64), minlength=len(f.dictionary)) for x in (here, ~here))
        share = here.mean() if len(here) else 0.5
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = 2 * (np.where(a > 0, a * np.log(a / ((a + b) * share)), 0) + np.where(b > 0, b * np.log(b / ((a + b) * (1 - share))), 0))
        found |= ((gain > 20) & (a * (1 - share) > 20 * b * share))[group]
    return found & (pc.utf8_length(words.dictionary).to_numpy(zero_copy_only=False) > 2)


def fit_field(texts: pa.Array, toxic: np.ndarray, epochs: int = 12, least_steps: int = 150, seed: int = 7) -> ToxicityField:
    """Fit by AdaGrad on the likelihood of the labelled words' tags. Without toxic
    words in the sample, no word is toxic."""
    words, counts = words_of(texts)
    code = words.indices.to_numpy().astype(np.int64)
    tags = toxic_features(words, counts, toxic)[code] & np.repeat(toxic, counts) if len(code) else np.zeros(0, bool)
    if not tags.any():
        return ToxicityField(pa.array([], pa.string()), np.empty(0), -8.0, np.zeros((2, 2)))
    columns = [f.dictionary_encode() for f in features(words.dictionary)]
    names = pa.concat_arrays([c.dictionary for c in columns])
    first = np.cumsum([0] + [len(c.dictionary) for c in columns[:-1]])
    index = np.stack([c.indices.to_numpy() + n for c, n in zip(columns, first)], axis=1)

    starts = np.arange(0, len(code) - BLOCK + 1, BLOCK)
    rows = starts[:, None] + np.arange(BLOCK)
    rng = np.random.default_rng(seed)
    with_tags = tags[rows].any(axis=1)
    rest = rng.permutation(np.flatnonzero(~with_tags))[: 4 * with_tags.sum() + 2000]
    rows = rows[np.append(np.flatnonzero(with_tags), rest)]
    weights, bias, moves = np.zeros(len(names)), np.array([-4.0]), np.zeros((2, 2))
    sums = [np.full_like(p, 1e-6) for p in (weights, bias, moves)]
    batches = max(1, len(rows) // 256)
    for _ in range(max(epochs, -(-least_steps // batches))):
        for batch in np.array_split(rng.permutation(len(rows)), batches):
            x, y = index[code[rows[batch]]], tags[rows[batch]].astype(float)
            scores = weights[x].sum(axis=2) + bias[0]
            forward, backward = log_odds(scores, moves)
            error = y - 1 / (1 + np.exp(-np.clip(forward + backward, -50, 50)))
            left, right = forward[:, :-1], (scores + backward)[:, 1:]
            joint = np.exp(np.clip(np.stack([moves[i, j] + i * left + j * right for i in (0, 1) for j in (0, 1)]), -50, 50))
            joint /= joint.sum(axis=0)
            p, q = y[:, :-1], y[:, 1:]
            true = np.stack([(1 - p) * (1 - q), (1 - p) * q, p * (1 - q), p * q])
            slope = np.bincount(x.ravel(), np.repeat(error.ravel(), x.shape[2]), minlength=len(weights)) - 1e-3 * weights
            grads = slope, np.array([error.sum()]), (true - joint).sum(axis=(1, 2)).reshape(2, 2) - 0.1 * moves
            for value, grad, total, rate in zip((weights, bias, moves), grads, sums, (0.3, 0.1, 0.05)):
                total += grad * grad
                value += rate * grad / np.sqrt(total)
    used = np.abs(weights) > 0.01
    return ToxicityField(names.filter(pa.array(used)), weights[used], float(bias[0]), moves)


def train_toxicity(docs: DataFrame, labels: DataFrame, max_toxic: int = 1200, max_clean: int = 3600) -> ToxicityField:
    """Fit on at most so many documents with ``labels.toxic`` 1 and 0."""
    sample = labelled_sample(docs, labels, "toxic", {1: max_toxic, 0: max_clean}, max_chars=20_000).combine_chunks()
    texts = sample["text"].combine_chunks() if sample.num_rows else pa.array([], pa.string())
    return fit_field(texts if isinstance(texts, pa.Array) else pa.concat_arrays(texts.chunks), sample["label"].to_numpy() == 1)


def marginals(texts: pa.Array, model: ToxicityField) -> tuple[np.ndarray, list[list[tuple[int, int]]]]:
    """The highest probability of a toxic word in each text, and the places of all
    words that are more likely toxic than not."""
    words, counts = words_of(texts)
    scores = model.emissions(words.dictionary)[words.indices.to_numpy()] if len(words) else np.empty(0)
    first = np.cumsum(counts) - counts
    best, spans = np.zeros(len(counts)), [[] for _ in counts]
    size = np.frexp(counts.astype(float))[1]  # texts of similar length together
    for group in (np.flatnonzero((size == s) & (counts > 0)) for s in np.unique(size)):
        if not len(group):
            continue
        at = np.arange(counts[group].max())
        inside = at < counts[group][:, None]
        table = np.where(inside, scores[np.minimum(first[group][:, None] + at, len(scores) - 1)], -np.inf)
        forward, backward = log_odds(table, model.moves)
        chance = np.where(inside, 1 / (1 + np.exp(-np.clip(forward + backward, -50, 50))), 0)
        best[group] = chance.max(axis=1)
        for row in np.flatnonzero(best[group] > 0.5):
            text, hits = texts[int(group[row])].as_py(), set(np.flatnonzero(chance[row] > 0.5).tolist())
            spans[group[row]] = [m.span() for i, m in enumerate(WORD.finditer(text)) if i in hits]
    return best, spans


def _score(field):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = ToxicityField(**field.value)
        for batch in slices(batches, "text"):
            best, spans = marginals(batch["text"], model)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(best),
                pa.array([[{"start": a, "end": b} for a, b in s] for s in spans],
                         pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
            ], ["doc_id", "score", "spans"])
    return run


def score_toxicity(docs: DataFrame, field: ToxicityField) -> DataFrame:
    """``doc_id, score, spans`` for each row of ``docs(doc_id, text, ...)``: the highest
    probability that a word of the whole text is toxic, and the character offsets
    of all words that are more likely so than not. Null, empty and blank texts have
    score 0 and no spans."""
    shared = docs.sparkSession.sparkContext.broadcast(vars(field))  # bounded by the training sample
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _score(shared), "doc_id long, score double, spans array<struct<start: int, end: int>>")


def _clean(field, threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = ToxicityField(**field.value)
        for batch in slices(batches, "text"):
            yield batch.filter(pa.array(marginals(batch["text"], model)[0] < threshold))
    return run


def remove_toxic(docs: DataFrame, field: ToxicityField, threshold: float = 0.7) -> DataFrame:
    """``docs``, with all columns, without the documents that score ``threshold`` or
    more. They are filtered where they are read; nothing is shuffled."""
    shared = docs.sparkSession.sparkContext.broadcast(vars(field))
    return docs.mapInArrow(_clean(shared, threshold), docs.schema)
