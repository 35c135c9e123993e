"""Token ids stored as wavelet matrices, one for each shard of documents.

A wavelet matrix keeps a sequence as one bit-plane for each bit of its ids. After
each plane the ids are reordered, those with bit 0 first, so counts of ones give
access to single tokens, the number of times an id occurs in a range, and its
places, without decoding the rest. Shards are rows of a Parquet table, written and
read by Spark, so they can be in any store.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.arrow_text import slices
from contrail.llm.tokens import TEXT_BYTES, read_tokenizer, worker_encoder

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHARD_TOKENS = 1 << 20
SHARD_SCHEMA = ("part int, shard int, before long, n_tokens long, doc_ids array<long>, sizes array<long>, "
                "planes array<binary>, ranks array<binary>")
#: Bytes of a plane between two stored counts of its ones.
BLOCK = 64


class WaveletMatrix:
    """``planes``: packed bits, the highest bit of the ids first. ``ranks``: for each plane,
    the ones before each block of 512 bits, and their total. Look-ups read these counts and
    single blocks; only :meth:`decode` unpacks whole planes."""

    def __init__(self, planes: list[bytes], ranks: list[bytes], size: int):
        self.size = size
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self.ranks = [np.frombuffer(r, np.uint32) for r in ranks]

    @staticmethod
    def build(ids: np.ndarray) -> tuple[list[bytes], list[bytes]]:
        """``planes`` and ``ranks`` of ``ids``; as many as the largest id has bits."""
        planes, ranks = [], []
        width = int(ids.max()).bit_length() if len(ids) else 0
        rest = ids.astype(np.uint16 if width <= 16 else np.uint32)
        for k in range(width - 1, -1, -1):
            bit = (rest >> rest.dtype.type(k) & rest.dtype.type(1)).astype(bool)
            plane = np.packbits(bit)
            ones = np.add.reduceat(np.bitwise_count(plane), np.arange(0, len(plane), BLOCK), dtype=np.uint32)
            planes.append(plane.tobytes())
            ranks.append(np.append(np.uint32(0), np.cumsum(ones, dtype=np.uint32)).tobytes())
            rest = np.concatenate([rest[np.flatnonzero(~bit)], rest[np.flatnonzero(bit)]])
        return planes, ranks

    def decode(self) -> np.ndarray:
        """All ids, by undoing the planes' reordering from the last to the first."""
        rest = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for k, plane in enumerate(reversed(self.planes)):
            bit = np.unpackbits(plane, count=self.size).view(bool)
            ones = np.flatnonzero(bit)
            zeros = self.size - len(ones)
            ids = np.empty_like(rest)
            ids[np.flatnonzero(~bit)] = rest[:zeros]
            ids[ones] = rest[zeros:] | rest.dtype.type(1 << k)
            rest = ids
        return rest

    def _bit(self, k: int, at: int) -> int:
        return int(self.planes[k][at >> 3]) >> (7 - (at & 7)) & 1

    def _rank(self, k: int, at: int) -> int:
        """Ones before a place of a plane."""
        block, byte = at // (8 * BLOCK), at >> 3
        found = int(self.ranks[k][block]) + int(np.bitwise_count(self.planes[k][block * BLOCK : byte]).sum())
        return found + ((int(self.planes[k][byte]) >> (8 - (at & 7))).bit_count() if at & 7 else 0)

    def _select(self, k: int, numbers: np.ndarray, one: bool) -> np.ndarray:
        """Places of the ones, or zeros, with these ascending numbers in a plane."""
        before = self.ranks[k].astype(np.int64)
        if not one:
            before = np.minimum(np.arange(len(before)) * 8 * BLOCK, self.size) - before
        of = np.searchsorted(before, numbers, side="right") - 1
        blocks = np.unique(of)
        places = (blocks[:, None] * BLOCK + np.arange(BLOCK)).ravel()
        plane = self.planes[k][np.minimum(places, len(self.planes[k]) - 1)]
        row = (blocks[:, None] * 8 * BLOCK + np.arange(8 * BLOCK)).ravel()
        own = row[(np.unpackbits(plane).view(bool) == one) & (row < self.size)]
        first = np.searchsorted(own, blocks * 8 * BLOCK)
        return own[first[np.searchsorted(blocks, of)] + numbers - before[of]]

    def _zeros(self, k: int) -> int:
        return self.size - int(self.ranks[k][-1])

    def access(self, at: int) -> int:
        """The id at a place."""
        found = 0
        for k in range(len(self.planes)):
            bit, ones = self._bit(k, at), self._rank(k, at)
            found = found << 1 | bit
            at = self._zeros(k) + ones if bit else at - ones
        return found

    def _range(self, token: int, start: int, stop: int) -> tuple[int, int]:
        if token >> len(self.planes):
            return 0, 0
        for k in range(len(self.planes)):
            ones = self._rank(k, start), self._rank(k, stop)
            if token >> len(self.planes) - 1 - k & 1:
                start, stop = (self._zeros(k) + n for n in ones)
            else:
                start, stop = start - ones[0], stop - ones[1]
        return start, stop

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """How often ``token`` occurs from ``start`` to before ``stop``."""
        a, b = self._range(token, start, self.size if stop is None else stop)
        return b - a

    def places(self, token: int) -> np.ndarray:
        """Every place of ``token``, in order."""
        at = np.arange(*self._range(token, 0, self.size))
        for k in reversed(range(len(self.planes) if len(at) else 0)):
            one = bool(token >> len(self.planes) - 1 - k & 1)
            at = self._select(k, at - self._zeros(k) if one else at, one)
        return at


def _encode_shards(tokenizer, shard_tokens: int, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, shard, before = TaskContext.get().partitionId(), 0, 0
        encoder, held, size = worker_encoder(tokenizer), [], 0

        def row() -> pa.RecordBatch:
            ids = np.concatenate([x[0] for x in held])
            planes, ranks = WaveletMatrix.build(ids)
            return pa.RecordBatch.from_pylist([{
                "part": part, "shard": shard, "before": before, "n_tokens": len(ids), "doc_ids": [d for x in held for d in x[2]],
                "sizes": np.concatenate([x[1] for x in held]), "planes": planes, "ranks": ranks,
            }], pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("before", pa.int64()), ("n_tokens", pa.int64()),
                           ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary())),
                           ("ranks", pa.list_(pa.binary()))]))

        for batch in slices(batches, "text", TEXT_BYTES):
            ids, counts = encoder.encode(batch["text"], end)
            held.append((ids, counts, batch["doc_id"].to_pylist()))
            size += len(ids)
            if size >= shard_tokens:
                yield row()
                held, size, shard, before = [], 0, shard + 1, before + size
        if held:
            yield row()
    return run


def write_token_shards(docs: DataFrame, path: str, tokenizer: str | None = None, end: int = 2,
                       shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode ``docs(doc_id, text, ...)`` in ascending ``doc_id`` order, with ``end``
    after each document, and write the shards to a new folder ``path``.

    Null texts count as empty: the end token alone. Rows without ``doc_id`` come
    first; repeated rows are stored as often as they occur, and rows with one ``doc_id``
    in the order of their texts.
    """
    text = docs.sparkSession.sparkContext.broadcast({"tokenizer": read_tokenizer(tokenizer)})  # a file of a few MB
    (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
        .mapInArrow(_encode_shards(text, shard_tokens, end), SHARD_SCHEMA)
        .write.option("compression", "zstd").parquet(path)
    )


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """The shards with ``start``, the number of tokens in all shards before."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # A few bytes for each task that wrote shards, so they go to the planes and not the planes to them.
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("size")).select(
        "part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("part_start"))
    return shards.join(F.broadcast(parts), "part").withColumn("start", F.col("part_start") + F.col("before")).drop("part_start", "before")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            shard = batch.slice(row, 1).to_pylist()[0]
            data = memoryview(WaveletMatrix(shard["planes"], shard["ranks"], shard["n_tokens"]).decode().astype("<u4").tobytes())
            ends = np.cumsum(shard["sizes"])
            starts = ends - shard["sizes"]
            yield pa.RecordBatch.from_arrays([
                pa.array(shard["doc_ids"], pa.int64()), pa.array(starts + shard["start"]), pa.array(shard["sizes"], pa.int64()),
                pa.array([zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist())], pa.int64()),
            ], ["doc_id", "start", "n_tokens", "ids_crc32"])


def document_digests(shards: DataFrame) -> DataFrame:
    """Decode all shards: ``doc_id, start, n_tokens, ids_crc32`` of each document."""
    return shards.select("start", "n_tokens", "doc_ids", "sizes", "planes", "ranks").mapInArrow(
        _digests, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _count(token: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                ends = np.cumsum(shard["sizes"])
                at = np.searchsorted(ends, WaveletMatrix(shard["planes"], shard["ranks"], shard["n_tokens"]).places(token), side="right")
                docs, times = np.unique(at, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard["doc_ids"][i] for i in docs], pa.int64()), pa.array(times, pa.int64())], ["doc_id", "times"])
    return run


def find_token(shards: DataFrame, token: int) -> DataFrame:
    """``doc_id, times`` of the documents that hold ``token``."""
    return shards.select("n_tokens", "doc_ids", "sizes", "planes", "ranks").mapInArrow(_count(token), "doc_id long, times long")
