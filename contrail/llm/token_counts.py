"""Token counts that follow edits without encoding whole documents again.

A document is cut into leaves of a few hundred characters, at places where the
tokenizer begins a new word whatever stands before. A segment tree over the leaves
keeps the number of tokens of every subtree, with the total at its root. An edit
encodes the leaves that it touches, and one more where it changes how a leaf
begins, and updates the sums above them.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.arrow_text import slices
from contrail.llm.tokens import read_tokenizer, worker_encoder

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: A leaf ends before a single space and a word, after 256 characters or more.
LEAF = re.compile(r".{256}.*?(?= \S)|.+", re.DOTALL)
WORD_START = re.compile(r" \S")
INDEX = "doc_id long, text string, leaf_chars array<int>, tree array<int>"


def build_tree(counts: list[int]) -> np.ndarray:
    """Sums of a binary tree: the root at 1, the children of ``i`` at ``2 i`` and
    ``2 i + 1``, the leaves last."""
    width = 1 << max(0, (len(counts) - 1).bit_length())
    tree = np.zeros(2 * width, np.int32)
    tree[width : width + len(counts)] = counts
    while width > 1:
        tree[width // 2 : width] = tree[width : 2 * width].reshape(-1, 2).sum(axis=1)
        width //= 2
    return tree


def edited(text: str, leaf_chars: list[int], tree: np.ndarray, start: int, length: int, insert: str,
           count) -> tuple[str, list[int], np.ndarray, int]:
    """Replace ``length`` characters at ``start`` by ``insert``. ``count`` encodes some
    texts and returns their numbers of tokens. Returns the new text, leaves and
    tree, and how many characters were encoded."""
    start = min(max(start, 0), len(text))
    stop = min(start + max(length, 0), len(text))
    ends = np.cumsum(leaf_chars) if leaf_chars else np.array([0])
    first = int(np.searchsorted(ends, start, side="right")) if start < len(text) else len(leaf_chars) - 1
    last = max(first, int(np.searchsorted(ends, stop, side="left")))
    first, last = max(first, 0), min(max(last, 0), max(len(leaf_chars) - 1, 0))
    begin = int(ends[first - 1]) if first else 0
    new = text[:start] + insert + text[stop:]
    grown = len(insert) - (stop - start)
    end = int(ends[last]) + grown
    while first and end > begin and not WORD_START.match(new, begin):
        first -= 1  # this leaf may now continue the word before
        begin = int(ends[first - 1]) if first else 0
    leaves = LEAF.findall(new[begin:end])
    counts = count(leaves)
    chars = [*leaf_chars[:first], *map(len, leaves), *leaf_chars[last + 1 :]]
    width = len(tree) // 2
    if len(leaves) == last - first + 1:
        for at, n in zip(range(width + first, width + last + 1), counts):
            change = n - tree[at]
            while at and change:
                tree[at] += change
                at //= 2
    else:  # the leaves move; their counts stay
        held = tree[width : width + len(leaf_chars)].tolist()
        tree = build_tree([*held[:first], *counts, *held[last + 1 :]])
    return new, chars, tree, sum(map(len, leaves))


def _index(tokenizer):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer)
        for batch in slices(batches, "text"):
            leaves = [LEAF.findall(t) for t in pc.fill_null(batch["text"], "").to_pylist()]
            _, counts = encoder.encode(pa.array([x for t in leaves for x in t], pa.string()))
            parts = np.split(counts, np.cumsum([len(t) for t in leaves])[:-1])
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], batch["text"], pa.array([[len(x) for x in t] for t in leaves], pa.list_(pa.int32())),
                pa.array([build_tree(x.tolist()) for x in parts], pa.list_(pa.int32())), *batch.columns[2:],
            ], ["doc_id", "text", "leaf_chars", "tree", *batch.schema.names[2:]])
    return run


def index_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id, text, leaf_chars, tree`` of each row of ``docs(doc_id, text, ...)``, and
    its ``edits`` if it has such a column. ``tree[1]`` is the number of tokens; a
    null or empty text has none and no leaves."""
    shared = docs.sparkSession.sparkContext.broadcast({"tokenizer": read_tokenizer(tokenizer)})  # a file of a few MB
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       *(["edits"] if "edits" in docs.columns else []))
    more = "".join(f", {f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[2:])
    return rows.mapInArrow(_index(shared), INDEX + more)


def _edit(tokenizer):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer)

        def count(leaves: list[str]) -> list[int]:
            return [len(x) for x in encoder.whole(leaves)] if leaves else []

        for batch in slices(batches, "text"):
            out = {name: [] for name in ("doc_id", "text", "leaf_chars", "tree", "n_tokens_before", "n_tokens", "n_chars_encoded")}
            for row in batch.to_pylist():
                text, chars, tree, total = row["text"], row["leaf_chars"], np.array(row["tree"], np.int32), 0
                before = int(tree[1])
                for edit in row["edits"] or ():
                    if edit is not None and edit["start"] is not None:
                        text, chars, tree, n = edited(text or "", chars, tree, edit["start"], edit["length"] or 0,
                                                      edit["insert"] or "", count)
                        total += n
                for name, value in zip(out, (row["doc_id"], text, chars, tree, before, int(tree[1]), total)):
                    out[name].append(value)
            yield pa.RecordBatch.from_pydict(out, pa.schema([
                ("doc_id", pa.int64()), ("text", pa.string()), ("leaf_chars", pa.list_(pa.int32())), ("tree", pa.list_(pa.int32())),
                ("n_tokens_before", pa.int64()), ("n_tokens", pa.int64()), ("n_chars_encoded", pa.int64())]))
    return run


def apply_edits(index: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Apply each document's ``edits``, an array of ``(start, length, insert)``, one after
    another to an index with that column. Returns the new index with
    ``n_tokens_before``, ``n_tokens`` and ``n_chars_encoded``.

    Places are in characters of the text as the edits before left it, and those
    beyond its end mean its end. Edits that are null or have no start change nothing.
    """
    shared = index.sparkSession.sparkContext.broadcast({"tokenizer": read_tokenizer(tokenizer)})
    return index.select("doc_id", "text", "leaf_chars", "tree", "edits").mapInArrow(
        _edit(shared), INDEX + ", n_tokens_before long, n_tokens long, n_chars_encoded long")
