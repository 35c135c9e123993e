"""Vectorised text handling on Arrow batches, shared by the operators that run
Python on the executors."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Ship this module with the task, so executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SLICE_BYTES = 3 << 20


def slices(batches: Iterator[pa.RecordBatch], column: str,
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``max_bytes`` in each piece;
    a single longer text is a piece of its own. Memory then follows the longest
    text, not the number of rows in a batch. What Arrow no longer needs is given back
    after each batch, as a Python worker lives on for the tasks of later stages."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes, dtype=np.int64) // max_bytes
        starts = np.flatnonzero(np.diff(block, prepend=-1))
        for a, b in zip(starts, [*starts[1:], batch.num_rows]):
            if b > a:
                yield batch.slice(a, b - a)
        pa.default_memory_pool().release_unused()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly (an invertible finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the white-space separated words of all texts, with A-Z
    lower-cased, and the number of words of each text (null: none)."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    flat = words.flatten().dictionary_encode()
    known = flat.dictionary.to_numpy(zero_copy_only=False)
    codes = flat.indices.to_numpy(zero_copy_only=False)
    hashes = pd.util.hash_array(known, categorize=False) if len(known) else np.empty(0, np.uint64)
    text_of = np.repeat(np.arange(len(texts)), pc.list_value_length(words).to_numpy(zero_copy_only=False))
    filled = np.array([w != "" for w in known], dtype=bool)[codes] if len(known) else np.empty(0, bool)
    return hashes[codes[filled]], np.bincount(text_of[filled], minlength=len(texts))


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of ``width`` consecutive words of each text, as
    sorted 64-bit hashes one text after another, and their number per text. A
    text of fewer words has one shingle, its whole sequence; one without words
    has none."""
    words, counts = word_hashes(texts)
    ends = np.cumsum(counts)
    windows = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    text_of = np.repeat(np.arange(len(counts)), windows)
    first = np.arange(len(text_of)) - np.repeat(np.cumsum(windows) - windows, windows) + (ends - counts)[text_of]
    value = np.zeros(len(text_of), np.uint64)
    for k in range(width):
        at = first + k
        inside = at < ends[text_of]
        word = words[np.minimum(at, len(words) - 1)] if len(words) else words
        value = np.where(inside, mix(value * np.uint64(0x9E3779B97F4A7C15) + word + np.uint64(1)), value)
    edges = np.concatenate([[0], np.cumsum(windows)]).tolist()
    for a, b in zip(edges, edges[1:]):
        value[a:b].sort()
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (text_of[1:] != text_of[:-1])
    return value[new], np.bincount(text_of[new], minlength=len(counts))
