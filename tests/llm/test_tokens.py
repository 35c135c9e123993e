from __future__ import annotations

import random
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from contrail.llm.arrow_text import slices
from contrail.llm.packing import fix_dominating, plan_sequences
from contrail.llm.token_shards import WaveletMatrix
from tests.llm.rows import some_words

TEXTS = {
    5: "a  b", 3: " a b ", 9: "", 1: None, 12: "a\n b \n c", 2: "x's 's  y z 　k", 8: "a   b   ", 7: "\n", 4: "é à\t b <|endoftext|> c\x1c d",
    6: " ".join(some_words(3000)), 11: "Short text. " * 200, 10: "Short text. " * 200,
}


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("size", [0, 1, 7, 512, 513, 2000, 4096])
def test_wavelet_matrix_answers_from_its_planes(size):
    for largest in (300, 200_000):
        ids = np.random.default_rng(size).integers(0, largest, size) ** 2 // largest
        matrix = WaveletMatrix(*WaveletMatrix.build(ids.astype(np.uint32)), size)
        assert (matrix.decode() == ids).all()
        assert [matrix.access(i) for i in range(0, size, 37)] == ids[::37].tolist()
        for token in (0, 1, 7, 250, 5000, *ids[:3].tolist()):
            assert matrix.places(token).tolist() == np.flatnonzero(ids == token).tolist()
            assert matrix.count(token, size // 9, size - size // 5) == (ids[size // 9 : size - size // 5] == token).sum()


def fewest(lengths, capacity):
    """The smallest number of sequences, by trying all ways."""
    best = len(lengths)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for r in {x for x in rooms if x >= lengths[i]}:
            rest = list(rooms)
            rest[rest.index(r)] -= lengths[i]
            place(i + 1, rest)
        place(i + 1, [*rooms, capacity - lengths[i]])
    place(0, [])
    return best


def test_fixed_pairs_leave_an_optimal_packing_possible():
    rng = random.Random(5)
    for _ in range(150):
        lengths = sorted((rng.randint(1, 20) for _ in range(9)), reverse=True)
        fixed, left = fix_dominating(Counter(lengths), 20)
        assert sum(n for _, n in fixed) + fewest(sorted(left.elements(), reverse=True), 20) == fewest(lengths, 20)
        plan = plan_sequences(Counter(lengths), 20)
        assert Counter(x for held, n in plan for x in held * n) == Counter(lengths) and all(sum(held) <= 20 for held, _ in plan)


def test_memory_is_given_back_after_each_batch(monkeypatch):
    released = []
    monkeypatch.setattr(pa, "default_memory_pool", lambda: SimpleNamespace(release_unused=lambda: released.append(1)))
    batch = pa.RecordBatch.from_pydict({"text": ["a" * 10] * 4})
    assert [b.num_rows for b in slices(iter([batch, batch]), "text", 25)] == [2, 2, 2, 2]
    assert len(released) == 2
