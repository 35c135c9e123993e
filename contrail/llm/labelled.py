"""Bounded samples of labelled documents, for fitting classifiers on the driver."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, from the CRC-32 of its id as text."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows_per_class: dict[int, int],
                    max_chars: int = 50_000) -> pa.Table:
    """``text, label`` of up to ``rows_per_class[c]`` documents of each class ``c``,
    the same ones in every run. Longer texts than ``max_chars`` are not sampled.
    Labels of no document, null labels and null ids are passed over."""
    chosen = None
    for value, n in rows_per_class.items():
        some = labels.where((F.col(label) == value) & F.col("doc_id").isNotNull()).select(
            F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label")).distinct().orderBy(
            F.xxhash64("doc_id"), "doc_id").limit(n)
        chosen = some if chosen is None else chosen.union(some)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where(
        F.length("text").between(1, max_chars))
    return texts.join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").select("text", "label").toArrow()
