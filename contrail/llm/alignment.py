"""Aligning the tokens of two tokenizers over the same text.

Texts are encoded in Arrow batches by a byte-level BPE (A) and a SentencePiece model
(B). Cumulative sums over the lengths of the flattened tokens give each token's last
byte; a hash join of both sides on document and last byte finds where they agree, which
cuts the tokens into groups. Tokens whose bytes overlap are linked.

Each task counts in how many of its documents two ids are linked, in chunks of bounded
size; Spark adds the counts up and hands every chunk those of its own pairs. So what is
shuffled are pairs of ids in a chunk, not links.
"""

from __future__ import annotations

import hashlib
import os
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.arrow_text import slices
from contrail.llm.tokens import Encoder, read_tokenizer, worker_encoder
from contrail.session import run_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Bytes of text whose id pairs are counted together.
CHUNK_BYTES = 8 << 20
PER_DOC = ("n_a", "n_b", "n_groups", "n_links")
CHUNK = ("part int, chunk int, doc_ids array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
         "groups_sha256 array<string>, pairs array<long>, n_docs array<int>, sizes binary, pair_of binary, times binary")


def _byte_values() -> dict[str, int]:
    """Byte-level BPE writes a byte as a visible character: printable ones as
    themselves, the others as the characters from 256 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def byte_level_tokens(names: list[str]) -> pa.Array:
    """The bytes of each entry of a byte-level vocabulary."""
    value = _byte_values()
    return pa.array([bytes(value[c] for c in x) if all(c in value for c in x) else x.encode() for x in names], pa.binary())


def piece_tokens(pieces: list[str]) -> pa.Array:
    """The bytes of each SentencePiece piece; ``<0x41>`` is the byte 41."""
    return pa.array([bytes([int(p[3:5], 16)]) if len(p) == 6 and p.startswith("<0x") and p[5] == ">"
                     else p.replace("▁", " ").encode() for p in pieces], pa.binary())


class PieceEncoder(Encoder):
    """Ids of a SentencePiece BPE for texts that begin with the space that the model
    adds. Its pieces never go on after a space, so words can be encoded one by one; texts
    with several spaces on end, a last space or the sign for a space are encoded whole."""

    uneven = "  | $|\u2581"

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        self.pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.begins = np.array([p.startswith("\u2581") for p in self.pieces])
        self._forget()

    def whole(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode([t[1:] for t in texts], num_threads=1)


class TokenPair:
    """Both tokenizers with the bytes of their tokens."""

    def __init__(self, shared):
        self.a = worker_encoder(shared, plain=True)
        names = self.a.tokenizer.get_vocab()
        self.a_bytes = byte_level_tokens(sorted(names, key=names.get))
        self.b = PieceEncoder(shared.value["pieces"])
        self.b_bytes = piece_tokens(self.b.pieces)

    def encode(self, texts: pa.Array) -> tuple[pa.Array, pa.ListArray, pa.ListArray]:
        """The texts with a space before them, empty if null or empty, and their tokens.
        Those whose tokens don't spell the text are empty with no tokens."""
        texts = pc.fill_null(texts, "")
        spaced = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
        a, b = (pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(ids, pa.int32()))
                for ids, counts in (encoder.encode(spaced) for encoder in (self.a, self.b)))
        # First compare lengths, so that equal places hold the same byte of a text.
        for same in (self._same_length, self._same_bytes):
            right = same(spaced, a, b)
            if not right.all():
                right = pa.array(right)
                none = pa.scalar([], pa.list_(pa.int32()))
                spaced, a, b = pc.if_else(right, spaced, ""), pc.if_else(right, a, none), pc.if_else(right, b, none)
        return spaced, a, b

    def _same_length(self, spaced: pa.Array, a: pa.ListArray, b: pa.ListArray) -> np.ndarray:
        size = pc.binary_length(spaced).to_numpy()
        return (_sums(a, _lengths(self.a_bytes)) == size) & (_sums(b, _lengths(self.b_bytes)) == size)

    def _same_bytes(self, spaced: pa.Array, a: pa.ListArray, b: pa.ListArray) -> np.ndarray:
        text = _data(spaced.cast(pa.binary()))
        differs = (_data(self.a_bytes.take(a.flatten())) != text) | (_data(self.b_bytes.take(b.flatten())) != text)
        ends = np.cumsum(pc.binary_length(spaced).to_numpy())
        return np.diff(np.searchsorted(np.flatnonzero(differs), np.append(0, ends))) == 0


def _data(values: pa.Array) -> np.ndarray:
    """The joined bytes of a binary array."""
    if not len(values):
        return np.empty(0, np.uint8)
    ends = np.frombuffer(values.buffers()[1], np.int32)[values.offset : values.offset + len(values) + 1]
    return np.frombuffer(values.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]


def _lengths(tokens: pa.Array) -> np.ndarray:
    return pc.binary_length(tokens).to_numpy().astype(np.int64)


def _sums(lists: pa.ListArray, value: np.ndarray) -> np.ndarray:
    """The sum of the items' values in each list."""
    total = np.append(0, np.cumsum(value[lists.flatten().to_numpy()]))
    return np.diff(total[np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy()))])


def _ends(lists: pa.ListArray, value: np.ndarray, start: np.ndarray) -> pa.Table:
    """``end, at``: where each token ends and its place among all. Each document's sum
    goes on from its ``start``, so an end also tells the document."""
    doc = pc.list_parent_indices(lists).to_numpy()
    total = np.append(0, pc.cumulative_sum(pa.array(value[lists.flatten().to_numpy()])).to_numpy())
    before = total[lists.offsets.to_numpy()[:-1]] - start
    return pa.table({"end": total[1:] - before[doc], "at": np.arange(len(doc))})


def align(tokens: TokenPair, texts: pa.Array) -> tuple[dict, pa.Table]:
    """Each text's figures, and ``doc, pair, times``: how often ids are linked in it. A
    pair of ids is one number, ``a * size of B + b``."""
    spaced, a, b = tokens.encode(texts)
    sizes = pc.binary_length(spaced).to_numpy().astype(np.int64)
    start = np.cumsum(sizes) - sizes
    left, right = _ends(a, _lengths(tokens.a_bytes), start), _ends(b, _lengths(tokens.b_bytes), start)
    shared = left.join(right, "end", join_type="inner", right_suffix="_b", use_threads=False).sort_by("at")
    n_groups = np.diff(np.searchsorted(shared["end"].to_numpy(), np.append(start, sizes.sum()), side="right"))

    def grouped(lists: pa.ListArray, last: np.ndarray) -> pa.Array:
        offsets = pa.array(np.append(0, last + 1), pa.int32())
        return pc.binary_join(pa.ListArray.from_arrays(offsets, lists.flatten().cast(pa.string())), ",")

    groups = pc.binary_join_element_wise(grouped(a, shared["at"].to_numpy()), grouped(b, shared["at_b"].to_numpy()), "|")
    spelt = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n_groups)), pa.int32()), groups), ";")
    digests = [hashlib.sha256(x.encode()).hexdigest() if x else "" for x in spelt.to_pylist()]

    # A token is linked with those from the first to end after its start to the first to end with or after it.
    ends, others = left["end"].to_numpy(), right["end"].to_numpy()
    first = np.searchsorted(others, np.append(0, ends)[:-1], side="right")
    links = np.searchsorted(others, ends, side="left") - first + 1
    at = np.repeat(first - np.cumsum(links) + links, links) + np.arange(links.sum())
    pair = np.repeat(a.flatten().to_numpy().astype(np.int64), links) * len(tokens.b_bytes) + b.flatten().to_numpy()[at]
    of = np.repeat(pc.list_parent_indices(a).to_numpy(), links)
    linked = pa.table({"doc": of, "pair": pair}).group_by(["doc", "pair"], use_threads=False).aggregate([([], "count_all")])
    return {
        "n_a": pc.list_value_length(a).to_numpy(), "n_b": pc.list_value_length(b).to_numpy(), "n_groups": n_groups,
        "n_links": np.bincount(of, minlength=len(texts)), "groups_sha256": digests,
    }, linked.rename_columns(["doc", "pair", "times"])


def _chunk(part: int, number: int, ids: list, figures: list[dict], linked: list[pa.Table]) -> pa.RecordBatch:
    """A row for the documents of some slices, with their id pairs numbered."""
    table = pa.concat_tables(linked).sort_by([("doc", "ascending"), ("pair", "ascending")])
    n_docs = table.group_by("pair", use_threads=False).aggregate([([], "count_all")]).sort_by("pair")
    pairs = n_docs["pair"].to_numpy()
    row = {name: np.concatenate([f[name] for f in figures]) for name in (*PER_DOC, "groups_sha256")}
    schema = pa.schema([("part", pa.int32()), ("chunk", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                        *((name, pa.list_(pa.int64())) for name in PER_DOC), ("groups_sha256", pa.list_(pa.string())),
                        ("pairs", pa.list_(pa.int64())), ("n_docs", pa.list_(pa.int32())),
                        *((name, pa.binary()) for name in ("sizes", "pair_of", "times"))])
    return pa.RecordBatch.from_pylist([row | {
        "part": part, "chunk": number, "doc_ids": ids, "pairs": pairs, "n_docs": n_docs["count_all"].to_numpy(),
        "sizes": np.bincount(table["doc"].to_numpy(), minlength=len(ids)).astype(np.int32).tobytes(),
        "pair_of": np.searchsorted(pairs, table["pair"].to_numpy()).astype(np.int32).tobytes(),
        "times": table["times"].to_numpy().astype(np.int32).tobytes(),
    }], schema)


def _align_chunks(shared, chunk_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        if "pair" not in shared.value:
            shared.value["pair"] = TokenPair(shared)
        tokens, part, number = shared.value["pair"], TaskContext.get().partitionId(), 0
        ids, figures, linked, size = [], [], [], 0
        for batch in slices(batches, "text"):
            found, pairs = align(tokens, batch["text"])
            figures.append(found)
            linked.append(pairs.set_column(0, "doc", pc.add(pairs["doc"].cast(pa.int64()), len(ids))))
            ids += batch["doc_id"].to_pylist()
            size += pc.sum(pc.binary_length(batch["text"])).as_py() or 0
            if size >= chunk_bytes:
                yield _chunk(part, number, ids, figures, linked)
                ids, figures, linked, size, number = [], [], [], 0, number + 1
        if ids:
            yield _chunk(part, number, ids, figures, linked)
    return run


def _weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the corpus-wide counts of each document's links."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch[name][i] for name in batch.schema.names}
            sizes, pair_of, times = (np.frombuffer(row[x].as_py(), np.int32) for x in ("sizes", "pair_of", "times"))
            doc = np.repeat(np.arange(len(sizes)), sizes)
            count, best = np.zeros(0, np.int64), np.zeros(0, bool)
            if row["totals"].is_valid:
                totals = row["totals"].values
                order = np.argsort(totals.field("at").to_numpy())
                count = totals.field("count").to_numpy()[order]
                best = totals.field("best").to_numpy(zero_copy_only=False)[order]
            # Counts may pass what a float holds exactly, so they are added as integers.
            of_links = np.append(0, np.cumsum(times * count[pair_of]))
            ends = np.append(0, np.cumsum(sizes))
            yield pa.RecordBatch.from_arrays([
                row["doc_ids"].values, *(row[x].values for x in PER_DOC),
                pa.array(np.bincount(doc, times * best[pair_of], len(sizes)).astype(np.int64)),
                pa.array(np.diff(of_links[ends])), row["groups_sha256"].values,
            ], ["doc_id", *PER_DOC, "n_best", "count_sum", "groups_sha256"])


def align_tokenizers(docs: DataFrame, tokenizer: str | None = None, pieces: str | None = None,
                     chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """One row for each row of ``docs(doc_id, text, ...)``: ``doc_id``; the numbers of
    tokens of both tokenizers, ``n_a`` and ``n_b``, of groups and of links; ``n_best``,
    the links whose pair of ids no other pair of the same A id exceeds; ``count_sum``, the
    pairs' counts added up over the links; and ``groups_sha256`` of the groups, written
    ``a1,a2|b1;a3|b2,b3``.

    The count of a pair of ids is the number of rows in which it is linked. A encodes a
    space and the text, B the text, to which it adds the space. Special tokens' strings
    are ordinary text. Texts that are null, empty or not spelt by both tokenizers' tokens
    have no tokens and an empty digest. ``tokenizer`` and ``pieces`` are files, by default
    ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``.
    """
    spark = docs.sparkSession
    with open(pieces or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        shared = spark.sparkContext.broadcast({"tokenizer": read_tokenizer(tokenizer), "pieces": file.read()})  # a few MB
    path = f"{run_dir(spark, 'alignment')}/chunks"
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _align_chunks(shared, chunk_bytes), CHUNK).write.option("compression", "zstd").parquet(path)
    chunks = spark.read.schema(CHUNK).parquet(path)

    from sentencepiece import SentencePieceProcessor
    width = SentencePieceProcessor(model_proto=shared.value["pieces"]).get_piece_size()
    held = chunks.select("part", "chunk", F.posexplode(F.arrays_zip("pairs", "n_docs")).alias("at", "held")).select(
        "part", "chunk", "at", F.col("held.pairs").alias("pair"), F.col("held.n_docs").alias("n_docs"))
    counts = held.groupBy("pair").agg(F.sum("n_docs").alias("count")).withColumn("a", F.floor(F.col("pair") / width))
    counts = counts.join(counts.groupBy("a").agg(F.max("count").alias("most")), "a").select(
        "pair", "count", (F.col("count") == F.col("most")).alias("best"))
    totals = held.join(counts, "pair").groupBy("part", "chunk").agg(F.collect_list(F.struct("at", "count", "best")).alias("totals"))
    return chunks.drop("pairs", "n_docs").join(totals, ["part", "chunk"], "left").mapInArrow(
        _weigh, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
