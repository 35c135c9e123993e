"""The prefix trie of a collection of conversations: which begin alike, and how many
tokens are saved by handling shared beginnings once.

Conversations are sequences of turn ids. Equal ones become one row; these are sorted and
split into ranges. A task enters its range into a ternary search tree, the median first
so that the tree is balanced, and sums up each node. Only prefixes of a range's first or
last sequence can also lie in other ranges. These boundary nodes are passed on with what
lies below them, and merged in fewer ranges until one is left.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.session import ensure_checkpoint_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Sequences that one task enters into its tree, about.
RANGE = 4096
#: Conversation ids that are joined to one text before the texts of a node are hashed.
JOINED_IDS = 10_000
NONE = hashlib.sha256(b"").hexdigest()

# Sums that a node passes to its parent. Those of a path's nodes are arrays, one item for each depth.
SUMS = ("members", "children", "leaves", "saved")
PATH = "turns array<binary>, words array<long>, lowest array<long>, ends array<string>, " + ", ".join(f"{s} array<long>" for s in SUMS)
NODE = ("node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
        "n_leaves long, saved_tokens long, ends_sha256 string")


class TernaryTree:
    """Sequences of numbers. Each node has one item, and links to nodes with a lower, a
    higher and the next item; ``parent`` is the node of the item before. Node 0 is the
    root, without an item. Parents always come before their children."""

    def __init__(self):
        self.item, self.low, self.high, self.next = [-1], [0], [0], [0]
        self.parent, self.depth = [-1], [0]

    def _new(self, item: int, parent: int) -> int:
        for values, value in ((self.item, item), (self.low, 0), (self.high, 0), (self.next, 0), (self.parent, parent),
                              (self.depth, self.depth[parent] + 1)):
            values.append(value)
        return len(self.item) - 1

    def insert(self, sequence: list[int]) -> list[int]:
        """Nodes of the sequence and all its beginnings, from the root on."""
        nodes = [0]
        for item in sequence:
            links, at = self.next, nodes[-1]
            while node := links[at]:
                if item == self.item[node]:
                    break
                links, at = (self.low if item < self.item[node] else self.high), node
            else:
                node = links[at] = self._new(item, nodes[-1])
            nodes.append(node)
        return nodes


def medians(n: int) -> Iterator[int]:
    """0 to n - 1, every range's middle before its halves."""
    todo = [(0, n)]
    while todo:
        a, b = todo.pop()
        if a < b:
            middle = (a + b) // 2
            yield middle
            todo += [(middle + 1, b), (a, middle)]


def sum_range(paths: pa.Table, last: bool) -> tuple[pa.Table, list[dict]]:
    """Finished nodes of a sorted range of paths, and the paths of its boundary nodes;
    with ``last``, all nodes are finished."""
    turns = paths["turns"].combine_chunks()
    codes = turns.flatten().dictionary_encode()
    known = codes.dictionary.to_pylist()
    rank = np.empty(len(known), np.int64)
    rank[sorted(range(len(known)), key=known.__getitem__)] = np.arange(len(known))
    names = sorted(known)
    items = rank[codes.indices.to_numpy()].tolist() if known else []
    ends = np.append(0, np.cumsum(turns.value_lengths().to_numpy())).tolist()

    tree, entered = TernaryTree(), {}
    for i in medians(len(turns)):
        entered[i] = tree.insert(items[ends[i] : ends[i + 1]])
    size = len(tree.item)
    sums = {name: np.zeros(size, np.int64) for name in SUMS}
    words, lowest, digest = np.zeros(size, np.int64), np.full(size, np.iinfo(np.int64).max), [None] * size
    # What the rows say about each node of their paths, one row after another.
    at = np.array([node for i in range(len(turns)) for node in entered[i]], np.int64)
    for name in SUMS:
        np.add.at(sums[name], at, paths[name].combine_chunks().flatten().to_numpy())
    np.minimum.at(lowest, at, paths["lowest"].combine_chunks().flatten().to_numpy())
    np.maximum.at(words, at, paths["words"].combine_chunks().flatten().to_numpy())
    for node, text in zip(at.tolist(), paths["ends"].combine_chunks().flatten().to_pylist()):
        digest[node] = text or digest[node]

    border = np.zeros(size, bool)
    if not last:
        border[entered[0] + entered[len(turns) - 1]] = True
    ids = [hashlib.sha256(b"").digest()[:16]]
    for node in range(1, size):
        ids.append(hashlib.sha256(ids[tree.parent[node]] + names[tree.item[node]]).digest()[:16])

    members, children, leaves, saved = (sums[name].tolist() for name in SUMS)
    words, lowest, inner = words.tolist(), lowest.tolist(), (~border).tolist()
    for node in range(size - 1, -1, -1):  # children before their parents
        if not inner[node]:
            continue
        leaves[node] += not children[node]
        saved[node] += (members[node] - 1) * words[node]
        parent = tree.parent[node]
        if parent >= 0:
            members[parent] += members[node]
            children[parent] += 1
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]
            lowest[parent] = min(lowest[parent], lowest[node])
    done = np.flatnonzero(~border).tolist()
    # A parent on the border is named once it is merged.
    above = [tree.parent[node] for node in done]
    known_above = [p >= 0 and inner[p] for p in above]
    finished = pa.table([
        pa.array([ids[n] for n in done], pa.binary()), pa.array([ids[p] if p >= 0 else None for p in above], pa.binary()),
        pa.array([lowest[n] for n in done], pa.int64()), pa.array([tree.depth[n] for n in done], pa.int64()),
        pa.array([lowest[p] if ok else None for p, ok in zip(above, known_above)], pa.int64()),
        *(pa.array([x[n] for n in done], pa.int64()) for x in (members, children, leaves, saved)),
        pa.array([digest[n] or NONE for n in done], pa.string()),
    ], names=[c.split()[0] for c in NODE.split(", ")])

    left, told = [], set()
    for i in [] if last else sorted({0, len(turns) - 1}):
        path = entered[i]
        new = [node not in told for node in path]  # what both paths share is told once
        told.update(path)
        left.append({
            "turns": [names[tree.item[n]] for n in path[1:]], "words": [words[n] for n in path],
            "lowest": [lowest[n] for n in path], "ends": [digest[n] for n in path],
            **{name: [x[n] if ok else 0 for n, ok in zip(path, new)]
               for name, x in zip(SUMS, (members, children, leaves, saved))},
        })
    return finished, left


def _ranges(last: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = [b for b in batches if b.num_rows]
        if not paths:
            return
        finished, left = sum_range(pa.Table.from_batches(paths), last)
        fields = [f.split(" ", 1) for f in PATH.split(", ")]
        kinds = {"array<binary>": pa.list_(pa.binary()), "array<long>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string())}
        schema = pa.schema([(name, kinds[kind]) for name, kind in fields])
        empty = [pa.nulls(finished.num_rows, f.type) for f in schema]
        for batch in pa.table([*finished.columns, *empty], names=[*finished.column_names, *schema.names]).to_batches(10_000):
            yield batch
        if left:
            rest = pa.Table.from_pylist(left, schema)
            none = [pa.nulls(rest.num_rows, f.type) for f in finished.schema]
            yield pa.table([*none, *rest.columns], names=[*finished.column_names, *schema.names]).to_batches()[0]
    return run


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of up to ``JOINED_IDS`` ids of one sequence, in order."""
    held, sequence = [], None

    def text() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([
            pa.array([sequence], pa.binary()), pa.array([held[0]], pa.int64()), pa.array([len(held)], pa.int64()),
            pa.array([",".join(map(str, held))])], ["sequence", "first", "n", "ids"])

    for batch in batches:
        for key, conv in zip(batch["sequence"].to_pylist(), batch["conv_id"].to_pylist()):
            if held and (key != sequence or len(held) == JOINED_IDS):
                yield text()
                held = []
            sequence = key
            held.append(conv)
    if held:
        yield text()


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the sorted texts of each sequence one after another, holding one at a time."""
    found, sequence, hashed, lowest, n = [], None, None, None, 0
    for batch in batches:
        for key, first, count, ids in zip(*(batch[c].to_pylist() for c in ("sequence", "first", "n", "ids"))):
            if key != sequence or hashed is None:
                if hashed is not None:
                    found.append((sequence, lowest, n, hashed.hexdigest()))
                sequence, hashed, lowest, n = key, hashlib.sha256(), first, 0
            else:
                hashed.update(b",")
            hashed.update(ids.encode())
            n += count
        yield _hashed_batch(found)
        found = []
    if hashed is not None:
        yield _hashed_batch([(sequence, lowest, n, hashed.hexdigest())])


def _hashed_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.int64(), pa.string()))],
                                      ["sequence", "lowest", "n", "ends"])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, range_size: int = RANGE) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns(conv_id, turn,
    role, text)``, from the empty one on:

    ``conv_id``, the smallest of the conversations that begin so, and ``n_convs``, their
    number; ``depth``, its turns; ``parent_conv_id``, that of the beginning one turn
    shorter; ``n_children``, the beginnings one turn longer; ``n_leaves``, those below
    that no conversation goes on from; ``saved_tokens``, the words of its last turn times
    the conversations but one, added up over it and all below; and ``ends_sha256`` of the
    comma-joined ids of the conversations that end here.

    Turns are ordered by number, null first; equal numbers by a hash of the turn. Null
    roles and texts count as empty; repeated rows are repeated turns. Turns without
    ``conv_id`` are left out. ``conversations(conv_id)`` adds conversations that have no
    turns. A conversation becomes a row of 24 bytes for each turn. Without any
    conversation there are no rows.
    """
    spark = turns.sparkSession
    ensure_checkpoint_dir(spark)
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    words = F.size(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""))
    turn_id = F.substring(F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)), 1, 16)
    listed = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.struct(F.col("turn").cast("long").alias("turn"), turn_id.alias("id"),
                                                                 words.cast("long").alias("words")).alias("turn"))
    if conversations is not None:
        listed = listed.unionByName(conversations.where("conv_id IS NOT NULL").select(
            F.col("conv_id").cast("long").alias("conv_id"), F.lit(None).cast(listed.schema["turn"].dataType).alias("turn")))
    whole = listed.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns")).select(
        "conv_id", F.col("turns.id").alias("turns"), F.col("turns.words").alias("words"),
        F.unhex(F.sha2(F.array_join(F.transform("turns.id", lambda t: F.hex(t)), ""), 256)).alias("sequence"),
    ).checkpoint()

    # A sequence that very many conversations share is hashed from long texts of ids.
    joined = whole.select("sequence", "conv_id").repartitionByRange("sequence", "conv_id").sortWithinPartitions(
        "sequence", "conv_id").mapInArrow(_join_ids, "sequence binary, first long, n long, ids string")
    ends = joined.repartition("sequence").sortWithinPartitions("sequence", "first").mapInArrow(
        _hash_ids, "sequence binary, lowest long, n long, ends string")
    one = whole.groupBy("sequence").agg(F.min_by(F.struct("turns", "words"), "conv_id").alias("path"))
    size = F.size("path.turns")

    def at_end(value, other):  # an item for each depth, ``value`` for the whole sequence
        return F.concat(F.array_repeat(other, size), F.array(value))

    none = F.lit(0).cast("long")
    paths = one.join(ends, "sequence").select(
        "path.turns", F.concat(F.array(none), "path.words").alias("words"),
        at_end(F.col("lowest"), F.lit(2**63 - 1).cast("long")).alias("lowest"), at_end(F.col("ends"), F.lit(None).cast("string")).alias("ends"),
        at_end(F.col("n"), none).alias("members"), *(F.array_repeat(none, size + 1).alias(s) for s in SUMS[1:])).checkpoint()

    nodes, count = [], paths.count()
    while True:
        ranges = -(-count // max(range_size, 4))  # each leaves two paths at most, so their number at least halves
        dealt = paths.repartitionByRange(ranges, "turns") if ranges > 1 else paths.coalesce(1)
        summed = dealt.sortWithinPartitions("turns").mapInArrow(_ranges(ranges <= 1), f"{NODE}, {PATH}").checkpoint()
        nodes.append(summed.where("node IS NOT NULL").select(*(c.split()[0] for c in NODE.split(", "))))
        if ranges <= 1:
            break
        paths = summed.where("node IS NULL").select(*paths.columns)
        count = paths.count()
    found = reduce(DataFrame.union, nodes)
    if len(nodes) > 1:  # parents on a border were finished in a later pass than their children
        later = reduce(DataFrame.union, nodes[1:]).select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
        found = found.join(later, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
