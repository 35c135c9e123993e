"""Near-duplicate documents: a similarity join on word shingles and its groups.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. Candidates come from parity sketches: a document's shingles are dealt
by hash over the places of a sketch, and a place keeps the XOR of what falls on
it. A shingle that only one of two documents has changes one place at most, so
the Hamming distance of two sketches is a lower bound of their symmetric
difference. Similar documents of a size band differ in at most ``d`` shingles;
of more than ``d`` parts of a sketch, at least one is then equal in both (the
pigeonhole principle), and an equi-join on single parts misses no link. Candidate
pairs too far apart by their sketches are dropped, the others verified on their
whole shingle sets.

Documents with equal shingle sets form one class and are compared once. First,
the documents that share a part are compared with one of them, the hub; then,
only those that are still in different components with one another. So groups are
exact, and a group of thousands of near copies isn't spelled out in pairs.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.arrow_text import mix, shingle_sets, slices
from contrail.llm.graph import connected_components
from contrail.session import ensure_checkpoint_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])


SPARE_PARTS, LEAST_PARTS = 1.1, 16
#: Members of a shared part that one task compares with as many others at a time.
BLOCK = 1000
#: Document ids that are sent to every task, to keep texts where they are. More are joined by a shuffle.
FEW_IDS = 1_000_000


def most_differing(size: int, similarity: float) -> int:
    """The most shingles that are in only one of a document of ``size`` shingles
    and a similar one, which has ``size / similarity`` shingles at most."""
    return int((size + size / similarity) * (1 - similarity) / (1 + similarity) + 1e-6)


def sketch_bands(size: int, similarity: float) -> list[tuple[int, int]]:
    """``(band, parts)`` of the sketches that a document of ``size`` shingles
    needs. Band ``b`` starts at ``similarity ** (-2 b)`` shingles. A document is
    in its own band and, if a similar one may be in the band before, there too.
    The number of parts exceeds what similar documents of the band differ in."""
    ratio = similarity ** -2
    band = int(math.log(size) / math.log(ratio) + 1e-9)
    found = []
    for b in (band, band - 1):
        end = ratio ** (b + 1)
        if b == band or b >= 0 and size * similarity <= end * (1 + 1e-9):
            found.append((b, int(most_differing(math.ceil(end / similarity), similarity) * SPARE_PARTS) + LEAST_PARTS))
    return found


def sketch_keys(shingles: np.ndarray, similarity: float) -> np.ndarray:
    """Join keys of a document's sketches, each of one part's content.

    If similar documents differ in at most ``d`` shingles, all but ``d`` of their
    parts are equal. Ordered by what the parts hold, the first of the equal ones
    is among the first ``d + 1`` parts of both, so only those are joined: the
    parts with most shingles, which unrelated documents hardly ever share."""
    differing, keys = most_differing(len(shingles), similarity), []
    for band, parts in sketch_bands(len(shingles), similarity):
        part = (shingles >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
        start = np.flatnonzero(np.diff(part.astype(np.int64), prepend=-1))
        held = np.diff(start, append=len(part))
        parity, part = np.bitwise_xor.reduceat(mix(shingles), start), part[start]
        if len(part) <= differing:  # parts without shingles come last
            empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), part)
            parity, part = np.append(parity, np.zeros(len(empty), np.uint64)), np.append(part, empty)
            held = np.append(held, np.zeros(len(empty), held.dtype))
        parity = mix(parity + part + (np.uint64(band) << np.uint64(40)))
        keys.append(parity[np.lexsort((parity, -held))[: differing + 1]])
    return np.concatenate(keys).view(np.int64)


def bit_sketch(shingles: np.ndarray) -> bytes:
    """Parity bits, one or two for a shingle, which tell unrelated documents apart. Their
    number is a power of two, so a sketch folds by XOR to the size of a smaller document's."""
    bits = 1 << max(7, (len(shingles) - 1).bit_length())
    odd = np.bincount((mix(shingles) & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def folded(sketch: bytes, size: int) -> np.ndarray:
    return np.bitwise_xor.reduce(np.frombuffer(sketch, np.uint64).reshape(-1, size // 8), axis=0)


def _describe(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            values, counts = shingle_sets(batch["text"], width)
            sets = np.split(values, np.cumsum(counts)[:-1])
            marks = [mix(x + np.uint64(len(x))) for x in sets]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"],
                pa.array(counts, pa.int64()),
                pa.array(np.array([m.sum(dtype=np.uint64) for m in marks], np.uint64).view(np.int64)),
                pa.array([bit_sketch(x) for x in sets], pa.binary()),
            ], ["doc_id", "n_shingles", "set_hash", "sketch"])
    return run


def _keys(width: int, similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()  # one hash for each document of the task: copies add no keys
        for batch in slices(batches, "text"):
            values, counts = shingle_sets(batch["text"], width)
            ids, keys = [], []
            for doc, x in zip(batch["doc_id"].to_pylist(), np.split(values, np.cumsum(counts)[:-1])):
                if len(x) and doc is not None and (mark := hash(x.tobytes())) not in seen:
                    seen.add(mark)
                    keys.append(sketch_keys(x, similarity))
                    ids.append(np.full(len(keys[-1]), doc, np.int64))
            if ids:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys)), pa.array(np.concatenate(ids))], ["key", "doc_id"])
    return run


def _near(similarity: float):
    """Keep the pairs whose sketches are near enough for similar documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for m, n, x, y in zip(*(batch[c].to_pylist() for c in ("a_n", "b_n", "a_sketch", "b_sketch"))):
                size = min(len(x), len(y))
                apart = int(np.bitwise_count(folded(x, size) ^ folded(y, size)).sum())
                keep.append(apart * (1 + similarity) <= (m + n) * (1 - similarity) + 1e-6)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _unconnected(similarity: float):
    """Of each run of rows with one key and pair of blocks, the pairs of a document of the
    first block and one of the second that are in different components and whose sketches
    are near enough."""
    def pairs(run: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids, comps, sizes, side = (run[c].to_numpy() for c in ("doc_id", "component", "n_shingles", "side"))
        sketches = run["sketch"].to_pylist()
        least = min(map(len, sketches))
        bits = np.stack([folded(x, least) for x in sketches])
        left, right = np.flatnonzero(side == 1), np.flatnonzero(side == 2)
        found = []
        for i in left:
            other = right[comps[right] != comps[i]]
            apart = np.bitwise_count(bits[other] ^ bits[i]).sum(axis=1, dtype=np.int64)
            near = other[apart * (1 + similarity) <= (sizes[other] + sizes[i]) * (1 - similarity) + 1e-6]
            found.append(np.stack([np.full(len(near), ids[i]), ids[near]]))
        a, b = np.concatenate(found, axis=1) if found else np.empty((2, 0), np.int64)
        return np.minimum(a, b), np.maximum(a, b)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            start = _run_starts(rows)
            for a, b in zip(start, start[1:]):
                if b - a > 1:
                    yield _pair_batch(*pairs(rows.slice(a, b - a)))
            rest = rows.slice(start[-1])
        if rest is not None and rest.num_rows > 1:
            yield _pair_batch(*pairs(rest))
    return run


def _run_starts(rows: pa.Table) -> list[int]:
    new = np.zeros(rows.num_rows, bool)
    new[:1] = True
    for c in ("key", "block", "against"):
        x = rows[c].to_numpy()
        new[1:] |= x[1:] != x[:-1]
    return np.flatnonzero(new).tolist()


def _pair_batch(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            values, counts = shingle_sets(batch["text"], width)
            offsets = pa.array(np.append(0, np.cumsum(counts)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.ListArray.from_arrays(offsets, pa.array(values.view(np.int64)))], ["doc_id", "shingles"])
    return run


def _similar(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["a_set"], batch["b_set"]):
                x, y = x.values.to_numpy(), y.values.to_numpy()
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _beside_texts(ids: DataFrame) -> DataFrame:
    """Distinct ``ids`` to join with texts, which are shuffled only if the ids are many."""
    ids = ids.distinct().checkpoint()
    return F.broadcast(ids) if ids.count() <= FEW_IDS else ids


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row for each row of ``docs(doc_id, text, ...)``: ``doc_id, n_shingles``
    and ``component_id``, the smallest ``doc_id`` that can be reached by links of
    ``percent`` per cent similarity or more (100 |A & B| >= percent |A | B|).

    Words are separated by ASCII white space, with A-Z lower-cased; a shingle is
    ``width`` consecutive words. A shorter text has its whole sequence as its only
    shingle. Null, empty and blank texts have none, link with nothing and are
    their own component. A row without ``doc_id`` has no component. Repeated rows
    and other columns are allowed; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    similarity = percent / 100
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = texts.mapInArrow(
        _describe(width), "doc_id long, n_shingles long, set_hash long, sketch binary").checkpoint()
    full = described.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = full.groupBy("set_hash", "n_shingles").agg(F.min("doc_id").alias("first_id"))
    member = full.select("doc_id", "set_hash", "n_shingles").join(classes, ["set_hash", "n_shingles"]).select(
        "doc_id", "first_id").distinct()

    # Documents that share a part of a sketch, beside the part's first document.
    # Both uses of the keys read one shuffle. Neither sorts, however many documents share a part.
    keys = texts.mapInArrow(_keys(width, similarity), "key long, doc_id long").where("key IS NOT NULL AND doc_id IS NOT NULL").repartition("key")
    hubs = keys.groupBy("key").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub <> last").select("key", "hub")
    shared = (
        keys.join(hubs.hint("shuffle_hash"), "key").where("hub <> doc_id")
        .join(member, "doc_id").select("key", "hub", F.col("first_id").alias("b"))
        .join(member.withColumnRenamed("doc_id", "hub"), "hub").select("key", F.col("first_id").alias("a"), "b")
        .where("a <> b").checkpoint()
    )
    sketches = full.select("doc_id", "n_shingles", "sketch").dropDuplicates(["doc_id"])

    def verified(pairs: DataFrame) -> DataFrame:
        pairs = pairs.checkpoint()
        ends = _beside_texts(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))
        sets = texts.join(ends, "doc_id", "left_semi").dropDuplicates(["doc_id"]).mapInArrow(
            _sets(width), "doc_id long, shingles array<long>")
        return (
            pairs.join(sets.toDF("a", "a_set"), "a").join(sets.toDF("b", "b_set"), "b")
            .mapInArrow(_similar(percent), "a long, b long").checkpoint()
        )

    to_hub = (
        shared.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        .join(sketches.toDF("a", "a_n", "a_sketch"), "a").join(sketches.toDF("b", "b_n", "b_sketch"), "b")
        .mapInArrow(_near(similarity), "a long, b long")
    )
    links = verified(to_hub)
    component = connected_components(links)

    # What shares a part but isn't connected yet. Any such pair has a document outside the
    # part's largest component, so these are compared, in blocks, with all that share it.
    placed = (
        shared.select("key", F.explode(F.array("a", "b")).alias("doc_id")).distinct()
        .join(component.withColumnRenamed("id", "doc_id"), "doc_id", "left")
        .withColumn("component", F.coalesce("component", "doc_id"))
    )
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("key")
    placed = placed.join(mixed, "key").checkpoint()
    members = placed.groupBy("key", "component").count()
    split = members.groupBy("key").agg(
        F.max_by("component", F.struct("count", "component")).alias("largest"), F.max("count").alias("most"), F.sum("count").alias("n"),
    ).where("n > most").select("key", "largest", F.ceil((F.col("n") - F.col("most")) / BLOCK).alias("outside"), F.ceil(F.col("n") / BLOCK).alias("all"))
    rows = placed.join(split, "key").join(sketches, "doc_id")

    def dealt(rows: DataFrame, side: int, own: str, other: str) -> DataFrame:
        """Each document in its own block of ``own``, beside every block of ``other``."""
        block, beside = F.pmod(F.xxhash64("doc_id"), own), F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))
        both = (block, beside) if side == 1 else (beside, block)
        return rows.select("key", both[0].alias("block"), both[1].alias("against"), "doc_id", "component", "n_shingles", "sketch",
                           F.lit(side).alias("side"))

    blocks = dealt(rows.where("component <> largest"), 1, "outside", "all").union(dealt(rows, 2, "all", "outside"))
    across = (
        blocks.repartition("key", "block", "against").sortWithinPartitions("key", "block", "against", "doc_id")
        .mapInArrow(_unconnected(similarity), "a long, b long").distinct()
    )
    component = connected_components(links.union(verified(across)))
    group = (
        member.join(component.withColumnRenamed("id", "first_id"), "first_id", "left")
        .select("doc_id", F.coalesce("component", "first_id").alias("component_id"))
    )
    return described.select("doc_id", "n_shingles").join(group, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def first_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with only the first document, by ``doc_id``, of each group of near
    duplicates. Rows without ``doc_id`` stay."""
    ensure_checkpoint_dir(docs.sparkSession)
    later = near_duplicate_groups(docs, width, percent).where("component_id <> doc_id").select("doc_id")
    return docs.join(_beside_texts(later), "doc_id", "left_anti").select(docs.columns)
