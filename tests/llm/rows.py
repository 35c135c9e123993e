"""Small document tables for the tests, with awkward rows. All texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, key string, at int, line string, hub long, words int, block int"


def documents(spark, texts, sources=None):
    """``texts`` by ``doc_id``, with further columns whose names the operators use too."""
    sources = sources or {}
    rows = [(i, t, "en", sources.get(i, "a"), "k", 1, "l", 2, 3, 4) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


def some_words(n, seed=0, letters="abcdefgh"):
    rng = random.Random(seed)
    return [("".join(rng.choice(letters) for _ in range(rng.randint(2, 7)))) for _ in range(n)]
