"""Packing tokenised documents into training sequences of a fixed length.

How pieces combine depends only on how many there are of each length, so a table
with one count per length is planned on the driver and the pieces are numbered and
placed on the executors. The plan first fixes pairs of lengths that provably
dominate all alternatives (Martello and Toth's reduction for bin packing), then
packs the rest best-fit, longest first.
"""

from __future__ import annotations

import sys
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.arrow_text import slices
from contrail.llm.tokens import TEXT_BYTES, read_tokenizer, worker_encoder
from contrail.session import ensure_checkpoint_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Pieces of one length are numbered in groups of about so many.
GROUP = 50_000


def _reachable(left: Counter, room: int) -> int:
    """Bit ``s`` is set if some remaining pieces have ``s`` tokens together."""
    sums, mask = 1, (1 << room + 1) - 1
    for length in sorted(left):
        for _ in range(min(left[length], room // length) if length <= room else 0):
            grown = sums | sums << length & mask
            if grown == sums:
                break
            sums = grown
    return sums


def fix_dominating(counts: Counter, capacity: int) -> tuple[list[tuple[tuple[int, ...], int]], Counter]:
    """Sequences that an optimal packing may contain for certain, and what is left.

    The best companion of a piece is the longest that fits beside it. If every
    other set of pieces that fits there could take the companion's own place, the
    pair dominates all alternatives and is fixed, as often as it occurs."""
    left, fixed, changed = Counter(counts), [], True
    while changed:
        changed = False
        for length in sorted(left, reverse=True):
            while left[length]:
                left[length] -= 1
                room = capacity - length
                mate = max((x for x, n in left.items() if n and x <= room), default=0)
                if mate and mate < room and _reachable(+left, room) >> mate + 1:
                    left[length] += 1
                    break
                left[length] += 1
                times = left[length] if mate != length else left[length] // 2
                times = min(times, left[mate]) if mate else times
                fixed.append(((length, mate) if mate else (length,), times))
                left[length] -= times
                left[mate] -= times if mate else 0
                changed = True
        left = +left
    return fixed, left


def best_fit(counts: Counter, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Pack the longest pieces first, each where it leaves the least room."""
    open_: dict[int, Counter] = defaultdict(Counter)  # room left -> sequences so far -> how many
    for length in sorted(counts, reverse=True):
        n = counts[length]
        while n:
            room = next((r for r in range(length, capacity) if open_.get(r)), None)
            if room is None:
                fit = capacity // length  # in new sequences, as many as fit
                if n >= fit:
                    open_[capacity - fit * length][(length,) * fit] += n // fit
                if n % fit:
                    open_[capacity - n % fit * length][(length,) * (n % fit)] += 1
                break
            held, times = open_[room].popitem()
            if times > n:
                open_[room][held] += times - n
            placed = min(times, n)
            open_[room - length][(*held, length)] += placed
            n -= placed
    return [(held, times) for group in open_.values() for held, times in group.items()]


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Kinds of sequences, as the lengths they hold, and how many there are of each."""
    fixed, left = fix_dominating(Counter(counts), capacity)
    return fixed + best_fit(left, capacity)


def _pieces(tokenizer, capacity: int, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer)
        for batch in slices(batches, "text", TEXT_BYTES):
            ids, counts = encoder.encode(batch["text"], end)
            pieces = -(-counts // capacity)
            doc = np.repeat(np.arange(len(counts)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            cut = counts - (pieces - 1) * capacity  # length of the first piece
            start = np.where(piece == 0, 0, cut[doc] + (piece - 1) * capacity)
            length = np.where(piece == 0, cut[doc], capacity)
            data = memoryview(ids.astype("<u4").tobytes())
            at = (np.cumsum(counts) - counts)[doc] + start
            crc = [zlib.crc32(data[4 * a : 4 * (a + n)]) for a, n in zip(at.tolist(), length.tolist())]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                pa.array(length, pa.int64()), pa.array(crc, pa.int64()),
            ], ["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def token_pieces(docs: DataFrame, capacity: int = 1024, tokenizer: str | None = None, end: int = 2) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of each document's tokens with
    the ``end`` token: one piece, or pieces of ``capacity`` tokens after a first
    one that may be shorter."""
    text = docs.sparkSession.sparkContext.broadcast({"tokenizer": read_tokenizer(tokenizer)})  # a file of a few MB
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _pieces(text, capacity, end), "doc_id long, piece int, start long, length long, ids_crc32 long")


def _place(length: np.ndarray, first: np.ndarray, sequence: np.ndarray, offset: np.ndarray):
    """Slots are sorted by length and by the number of the first piece they take."""
    key = (length.astype(np.int64) << 44) + first

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch["number"].to_numpy()
            slot = np.searchsorted(key, (batch["length"].to_numpy() << 44) + number, side="right") - 1
            kept = [batch[c] for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(sequence[slot] + number - first[slot]), pa.array(offset[slot])],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])
    return run


def pack_documents(docs: DataFrame, capacity: int = 1024, tokenizer: str | None = None, end: int = 2) -> DataFrame:
    """Pack ``docs(doc_id, text, ...)`` into sequences of ``capacity`` tokens at most:
    the columns of :func:`token_pieces`, the ``sequence_id`` each piece goes to and
    its ``offset`` there. Sequences have no gaps.

    Null and empty texts are documents of one token, the end token. Repeated rows
    and rows without ``doc_id`` are packed like any other. An empty table gives no
    sequences.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    pieces = token_pieces(docs, capacity, tokenizer, end).checkpoint()
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # capacity rows at most
    slots, taken, sequences = [], Counter(), 0
    for lengths, times in plan_sequences(counts, capacity):
        offset = 0
        for length in lengths:
            slots.append((length, taken[length], sequences, offset))
            taken[length] += times
            offset += length
        sequences += times
    slots = np.array(sorted(slots), np.int64).reshape(-1, 4).T

    # Number the pieces of each length from 0: within small groups, then group after group.
    groups = max(1, -(-max(counts.values(), default=1) // GROUP))
    dealt = pieces.withColumn("deal", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("deal").rowsBetween(Window.unboundedPreceding, -1)
    base = dealt.groupBy("length", "deal").count().select(
        "length", "deal", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    own = Window.partitionBy("length", "deal").orderBy("doc_id", "piece")
    return (
        dealt.withColumn("number", F.row_number().over(own) - 1).join(base, ["length", "deal"])
        .withColumn("number", F.col("number") + F.col("base"))
        .mapInArrow(_place(*slots), "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                    "sequence_id long, offset long")
    )
