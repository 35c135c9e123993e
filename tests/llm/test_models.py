from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from contrail.llm.jobs import document_quality, document_toxicity
from contrail.llm.neighbours import nearest_neighbours
from contrail.llm.quality import score_quality, train_quality
from contrail.llm.toxicity import ToxicityField, log_odds, marginals, remove_toxic, score_toxicity, train_toxicity
from tests.conftest import data_root
from tests.llm.rows import documents


def held_out_area(spark, scored, label):
    """Area under the ROC curve on the held-out documents; copies of texts count too."""
    labels = spark.read.parquet(os.path.join(data_root(), "sf0.1", "labels.parquet"))
    rows = scored.where("held_out").join(labels, "doc_id").select("score", F.col(label).alias("y")).toPandas()
    rank, y = rows.score.rank().to_numpy(), rows.y.to_numpy() == 1
    return (rank[y].sum() - y.sum() * (y.sum() + 1) / 2) / (y.sum() * (~y).sum())


def test_held_out_scores_separate_the_labels(spark):
    tables = os.path.join(data_root(), "sf0.1")
    assert held_out_area(spark, document_quality(spark, tables), "quality") > 0.97
    assert held_out_area(spark, document_toxicity(spark, tables), "toxic") > 0.92  # some labelled documents hold no such word


# Texts and insults made up for this test.
CLEAN = {i: f"the {a} went to the {b} and saw a {a} there in the {c}" for i, (a, b, c) in enumerate(
    (a, b, c) for a in ("fox", "owl", "hen", "cat", "dog", "elk") for b in ("barn", "lake", "hill", "road") for c in ("rain", "snow", "night"))}
TOXIC = {100 + i: " ".join([*t.split()[: i % 14], "grumblehead", *t.split()[i % 14 :]]) for i, t in CLEAN.items()}
ODD = {300: None, 301: "", 302: " \n ", 303: "x " * 50_000, 304: "A grumblehead, here!"}


def test_toxic_words_are_found_in_place(spark):
    docs = documents(spark, CLEAN | TOXIC | ODD)
    labels = spark.createDataFrame([(i, int(i in TOXIC)) for i in CLEAN | TOXIC] + [(None, 1), (999, 0)], "doc_id long, toxic int")
    field = train_toxicity(docs, labels)
    got = {r.doc_id: r for r in score_toxicity(docs, field).collect()}
    assert all(got[i].score > 0.7 for i in TOXIC) and all(got[i].score < 0.3 for i in CLEAN)
    assert [got[i].score for i in (300, 301, 302)] == [0, 0, 0] and got[303].score < 0.5
    assert [ODD[304][s.start : s.end] for s in got[304].spans] == ["grumblehead,"]
    kept = remove_toxic(docs, field)
    assert {r.doc_id for r in kept.collect()} == {*CLEAN, 300, 301, 302, 303} and kept.columns == docs.columns
    untrained = train_toxicity(docs, labels.limit(0))
    assert score_toxicity(docs, untrained).where("score > 0.5").count() == 0
    assert score_toxicity(docs.limit(0), field).count() == 0


def test_log_odds_equal_a_sum_over_all_taggings():
    rng = np.random.default_rng(1)
    scores, moves = rng.normal(size=(1, 5)), rng.normal(size=(2, 2))
    weight = np.zeros((5, 2))
    for tags in np.ndindex(*[2] * 5):
        total = np.exp(sum(scores[0, t] * y for t, y in enumerate(tags)) + sum(moves[a, b] for a, b in zip(tags, tags[1:])))
        weight[np.arange(5), tags] += total
    forward, backward = log_odds(scores, moves)
    assert np.allclose((forward + backward)[0], np.log(weight[:, 1] / weight[:, 0]))


def test_a_texts_score_does_not_depend_on_the_texts_beside_it():
    field = ToxicityField(pa.array(["vile"]), np.array([4.5]), -4.0, np.array([[0.5, -1.0], [-1.0, 1.0]]))
    text = "one two three four vile"  # made up
    alone, beside = marginals(pa.array([text]), field), marginals(pa.array([text, text + " five six"]), field)
    assert np.isclose(alone[0][0], beside[0][0], rtol=1e-12)
    assert alone[1][0] == beside[1][0]


def test_quality_scores_awkward_texts(spark):
    docs = documents(spark, {i: t for i, t in CLEAN.items()} | {100 + i: t.upper() + " $$$" for i, t in CLEAN.items()} | ODD)
    labels = spark.createDataFrame([(i, 1) for i in CLEAN] + [(100 + i, 0) for i in CLEAN], "doc_id long, quality int")
    got = {r.doc_id: r.score for r in score_quality(docs, train_quality(docs, labels)).collect()}
    assert len(got) == 2 * len(CLEAN) + len(ODD) and all(0 <= s <= 1 for s in got.values())
    assert min(got[i] for i in CLEAN) > max(got[100 + i] for i in CLEAN)
    network = train_quality(docs, labels.limit(0))
    assert {r.score for r in score_quality(docs, network).collect()} == {0.5}


def test_neighbours_equal_a_full_search(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(700, 8)).astype(np.float32)
    points[200:500] = points[200]  # many equal vectors
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    rows += [(1000, None), (1001, [0.0] * 8), (1002, [None] + [1.0] * 7), (1003, [float("nan")] * 8), (1004, [1.0, 2.0]), (1005, [float("inf")] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=7).collect()
    scores = np.round(points.astype(float) @ points.T.astype(float), 12)
    expected = {}
    for q in range(0, 700, 20):
        order = [i for i in np.lexsort((np.arange(700), -scores[q])) if i != q][:7]
        expected |= {(q, rank + 1): i for rank, i in enumerate(order)}
    assert {(r.query_id, r["rank"]): r.vec_id for r in got} == expected
    assert nearest_neighbours(vectors.limit(0), vectors).count() == 0


def test_short_vectors_find_their_true_neighbours(spark):
    points = np.random.default_rng(5).normal(size=(600, 8))
    lengths = np.where(np.arange(600) < 300, 1e-13, 1.0)  # short vectors among long ones
    schema = "vec_id long, embedding array<double>"
    for vectors, asked in ((points, points[:9] * 1e-12), (points * 1e-9, points[:9] * 1e-9), (points * lengths[:, None], points[:9])):
        got = nearest_neighbours(spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(vectors)], schema),
                                 spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(asked)], schema), k=400).collect()
        scores = asked @ vectors.T
        expected = {(q, rank + 1): i for q in range(9)
                    for rank, i in enumerate([i for i in np.argsort(-scores[q]) if i != q][:400])}
        assert {(r.query_id, r["rank"]): r.vec_id for r in got} == expected
