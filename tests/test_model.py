"""Spark ML jobs: exact index and feature tables, split laws, a closed-form
fit on one feature, and metrics against Spark's evaluator."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import functions as F

from contrail.jobs import model as mj
from contrail.operators import model as ml
from contrail.operators.weather_model import weather_model_rows
from contrail.sources.flights import read_typed_flights
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_index_and_feature_tables_match_sql(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_matches_sql(mj.index_categories(spark, tables_dir), tables_dir, mj.INDEX_CATEGORIES_SQL)
    assert_matches_sql(mj.model_feature_table(spark, tables_dir), tables_dir, mj.MODEL_FEATURE_TABLE_SQL)
    assert_matches_sql(mj.decode_origin_index(spark, tables_dir), tables_dir, mj.DECODE_ORIGIN_INDEX_SQL)


def test_split_covers_every_row_once_and_repeats(spark, small_dir):
    inputs = mj.prepare(spark, small_dir)
    n = inputs.rows.count()
    train, test = ml.split_train_test(inputs.rows)
    a, b = train.count(), test.count()
    assert a + b == n
    assert abs(a / n - 0.8) <= 4 * math.sqrt(0.16 / n)
    train2, _ = ml.split_train_test(inputs.rows)
    assert train.exceptAll(train2).count() == 0 and train2.exceptAll(train).count() == 0
    sizes = {r["set"]: r["rows"] for r in ml.split_sizes(train, test).collect()}
    assert sizes == {"train": a, "test": b}


def soft(z, t):
    return math.copysign(max(abs(z) - t, 0.0), z)


def test_one_feature_fit_matches_closed_form(spark):
    rng = random.Random(7)
    # Made-up points on a noisy line.
    xs = [rng.uniform(0, 100) for _ in range(3000)]
    ys = [3.0 * x - 40.0 + rng.gauss(0, 25) for x in xs]
    rows = spark.createDataFrame([(y, x) for x, y in zip(xs, ys)], "label double, f_0 double")
    model = ml.fit_regression(rows, 1)
    n = len(xs)
    mx, my = sum(xs) / n, sum(ys) / n
    cov = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / (n - 1)
    sx = math.sqrt(sum((x - mx) ** 2 for x in xs) / (n - 1))
    sy = math.sqrt(sum((y - my) ** 2 for y in ys) / (n - 1))
    lam, alpha = ml.REG_PARAM, ml.ELASTIC_NET_PARAM
    slope = soft(cov / sx, lam * alpha) / (1 + lam * (1 - alpha) / sy) / sx
    intercept = my - slope * mx
    assert model.coefficients[0] == pytest.approx(slope, rel=1e-4)
    assert model.intercept == pytest.approx(intercept, rel=1e-4)


def test_metrics_agree_with_spark_evaluator(spark):
    rng = random.Random(3)
    # Made-up labels and predictions.
    data = [(y, y + rng.gauss(0, 5)) for y in (rng.uniform(-50, 200) for _ in range(500))]
    pred = spark.createDataFrame(data, "label double, prediction double")
    got = ml.regression_metrics(pred).first()
    ev = RegressionEvaluator(labelCol="label", predictionCol="prediction")
    assert got["n"] == 500
    for name in ("r2", "mae", "rmse"):
        assert got[name] == pytest.approx(ev.evaluate(pred, {ev.metricName: name}), rel=1e-9)
    assert got["mae"] <= got["rmse"]


def test_fit_and_predict_are_consistent(spark, small_dir):
    coefs = {r["feature"]: r["coefficient"] for r in mj.fit_regression(spark, small_dir).collect()}
    assert list(coefs)[:len(ml.DELAY_FEATURES)] == list(ml.DELAY_FEATURES) and "intercept" in coefs
    report = mj.train_delay_model(spark, small_dir).first()
    inputs = mj.prepare(spark, small_dir)
    assert report["train_rows"] + report["test_rows"] == inputs.rows.count()
    assert report["mae"] <= report["rmse"]
    assert report["r2"] > 0.5
    pred = mj.predict_delays(spark, small_dir)
    assert pred.columns == ["label", "prediction"]
    assert pred.where(F.col("prediction").isNull()).count() == 0
    # A prediction is the intercept plus each coefficient times its feature.
    by_hand = F.lit(coefs["intercept"]) + sum(F.col(f"f_{i}") * coefs[name] for i, name in enumerate(ml.DELAY_FEATURES))
    _, test = ml.split_train_test(inputs.rows)
    expected = sorted((r[0], r[1]) for r in test.select("label", by_hand).collect())
    got = sorted(map(tuple, pred.collect()))
    assert len(got) == len(expected) and all(abs(x - y) < 1e-6 for a, b in zip(got, expected) for x, y in zip(a, b))


def test_split_and_metrics_jobs(spark, small_dir):
    sizes = {r["set"]: r["rows"] for r in mj.split_train_test(spark, small_dir).collect()}
    n = mj.prepare(spark, small_dir).rows.count()
    assert sizes["train"] + sizes["test"] == n and abs(sizes["train"] / n - 0.8) <= 4 * (0.16 / n) ** 0.5
    row, pred = mj.regression_metrics(spark, small_dir).first(), mj.predict_delays(spark, small_dir).toPandas()
    error, spread = pred.label - pred.prediction, pred.label - pred.label.mean()
    assert row["n"] == len(pred) == sizes["test"]
    assert abs(row["r2"] - (1 - (error**2).sum() / (spread**2).sum())) < 1e-9 and abs(row["mae"] - error.abs().mean()) < 1e-9


def test_origin_index_model_holds_out_well(spark, small_dir):
    report = mj.reference_origin_model(spark, small_dir).first()
    inputs = mj.prepare(spark, small_dir, "Origin2", ml.ORIGIN_FEATURES)
    assert report["train_rows"] + report["test_rows"] == inputs.rows.count()
    # The label is also a feature, so the hold-out fit is close to exact.
    assert report["r2"] > 0.9
    assert report["mae"] <= report["rmse"]


def test_decoded_codes_equal_the_indexed_codes(spark, odd_dir):
    indexed = mj.index_categories(spark, odd_dir)
    decoded = mj.decode_origin_index(spark, odd_dir)
    assert decoded.select("Origin_res").distinct().count() == decoded.count()
    pairs = indexed.join(decoded, "Origin2")
    assert pairs.count() == indexed.count()
    assert pairs.where(F.col("Origin") != F.col("Origin_res")).count() == 0


def test_saved_pipeline_scores_cleaned_flights(spark, small_dir, scratch):
    import os

    from pyspark.ml import PipelineModel

    inputs = mj.prepare(spark, small_dir)
    train, test = ml.split_train_test(inputs.rows)
    fitted = ml.fit_regression(train, len(ml.DELAY_FEATURES))
    model = ml.FittedDelayModel(inputs.indexer, ml.DELAY_FEATURES, "ArrDelay", fitted)
    path = os.path.join(scratch, "model")
    model.save(spark, path)
    loaded = PipelineModel.load(os.path.join(path, "pipeline"))
    cleaned = inputs.indexed.drop("Origin2", "Dest2", "UniqueCarrier2")
    scored = loaded.transform(cleaned).select("label", "prediction")
    direct = ml.predict(fitted, inputs.rows, len(ml.DELAY_FEATURES))
    a = scored.withColumn("prediction", F.round("prediction", 6))
    b = direct.withColumn("prediction", F.round("prediction", 6))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    layout = spark.read.json(os.path.join(path, "layout")).first()
    assert layout["label"] == "ArrDelay" and layout["features"] == list(ml.DELAY_FEATURES)


def test_split_by_key_keeps_equal_keys_together(spark):
    rows = spark.range(1000).selectExpr("id % 250 AS key").union(spark.createDataFrame([(None,)], "key long"))
    train, test = ml.split_train_test(rows, key="key")
    assert {r.key for r in train.collect()} == {k for k in range(250) if k % 100 < 80} | {None}
    assert {r.key for r in test.collect()} == {k for k in range(250) if k % 100 >= 80}


def test_weather_model_leaves_out_incomplete_flights(spark, small_dir):
    flights = read_typed_flights(spark, small_dir).withColumn("CRSDepTime", F.when(F.col("Month") > 1, F.col("CRSDepTime")))
    conditions = spark.createDataFrame([], "AirportCode string, Year int, Month int, DayofMonth int, conditions array<string>")
    rows = weather_model_rows(flights, conditions)
    assert rows.count() > 0 and rows.where("Month = 1").count() == 0
