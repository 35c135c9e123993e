from __future__ import annotations

import random
import re

import numpy as np
import pytest

from contrail.llm import near_duplicates
from contrail.llm.graph import connected_components
from contrail.llm.near_duplicates import first_of_each_group, near_duplicate_groups
from tests.llm.rows import documents, some_words


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def by_comparing_all(texts, width, percent):
    sets, group = {i: shingles(t, width) for i, t in texts.items()}, {i: i for i in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = sorted((group[a], group[b]), reverse=True)
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


def made_up_texts():
    """Copies with more and more changed words, chains of them, and awkward texts."""
    rng, texts = random.Random(3), {}
    for group in range(12):
        words = some_words(rng.choice([3, 8, 20, 60, 150, 400]), seed=group)
        for copy in range(12):
            texts[len(texts)] = " ".join(words)
            if rng.random() < 0.7:
                for _ in range(max(1, len(words) // 80)):
                    words[rng.randrange(len(words))] = f"new{copy}"
    odd = [None, "", " \n\t", "one", "One", "one two", "one  TWO\n", "É a b c", "é a b c", "x " * 5000, "x " * 6000]
    return texts | {1000 + i: t for i, t in enumerate(odd)}


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 3])
def test_groups_match_a_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    texts = made_up_texts()
    for width, percent in ((3, 90), (5, 80)):
        got = {r.doc_id: (r.n_shingles, r.component_id)
               for r in near_duplicate_groups(documents(spark, texts), width, percent).collect()}
        assert got == by_comparing_all(texts, width, percent)


def test_many_compared_documents_are_joined_by_a_shuffle(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "FEW_IDS", 0)
    texts = made_up_texts()
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(documents(spark, texts)).collect()}
    assert got == by_comparing_all(texts, 5, 80)


def test_sketches_are_small():
    for size in (100, 1000, 5000):
        assert 8 * len(near_duplicates.bit_sketch(np.arange(size, dtype=np.uint64))) <= max(128, 2 * size)


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, {1: "a b c d e f", 2: "A b c d e f", 3: "quite another text it is", 4: None, 5: None})
    kept = first_of_each_group(docs.union(docs.where("doc_id = 3")))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 3, 4, 5]
    assert kept.columns == docs.columns
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_components_of_paths_and_loops(spark):
    path = [(i, i + 1) for i in range(40)]
    links = spark.createDataFrame([*path, (7, 7), (100, 102), (102, 101), (101, 100), (9, 8)], "a long, b long")
    got = {r.id: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100, 102: 100}
