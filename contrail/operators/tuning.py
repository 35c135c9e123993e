"""Choosing the delay regression's penalty on years that follow the training years.

A linear regression only needs the means and covariances of its rows, and so does its mean
squared error. These are summed up per year in one pass over the rows. Each fit then runs
on a few made-up points with the means and covariances of its training years, so the
number of candidates and folds adds no pass over the data.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

REG_PARAMS, ELASTIC_NET_PARAMS = (0.03, 0.3, 3.0), (0.0, 0.8)


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each year's sum of the products of any two columns, 1 among them."""
    found: dict[int, np.ndarray] = {}
    for batch in batches:
        years = batch["Year"].to_numpy()
        values = np.column_stack([np.ones(len(years)), *(c.to_numpy() for c in batch.columns[1:])])
        for year in np.unique(years).tolist():
            rows = values[years == year]
            found[year] = found.get(year, 0) + rows.T @ rows
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int32()), pa.array([m.ravel() for m in found.values()], pa.list_(pa.float64()))],
                                         ["Year", "products"])


def yearly_products(rows: DataFrame, year: str) -> dict[int, np.ndarray]:
    """For each value of the column ``year``, the matrix of summed products of 1 and all
    columns of ``rows``, in order. The columns are counted from their means, so that the
    sums stay exact however many rows there are."""
    means = rows.agg(*(F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in rows.columns)).first()
    centred = rows.select(F.col(year).cast("int").alias("Year"), *((F.col(c) - means[c]).alias(f"c_{c}") for c in rows.columns))
    summed = centred.mapInArrow(_products, "Year int, products array<double>").select(
        "Year", F.posexplode("products").alias("at", "value")).groupBy("Year", "at").agg(F.sum("value").alias("value"))
    size, found = len(rows.columns) + 1, {}
    for row in summed.collect():  # years times columns squared
        found.setdefault(row["Year"], np.zeros(size * size))[row["at"]] = row["value"]
    return {y: found[y].reshape(size, size) for y in sorted(found)}


def equal_moments(products: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The columns' means, and points around them with the covariances of the rows that
    ``products`` sums up. Columns that don't vary are 0 in all points."""
    mean = products[0, 1:] / products[0, 0]
    covariance = products[1:, 1:] / products[0, 0] - np.outer(mean, mean)
    varies = np.flatnonzero(np.diag(covariance) > 1e-9 * np.maximum(mean**2, 1e-3))
    scale = np.sqrt(np.diag(covariance)[varies])
    value, direction = np.linalg.eigh(covariance[np.ix_(varies, varies)] / np.outer(scale, scale))
    half = np.zeros((len(varies), len(mean)))
    half[:, varies] = np.sqrt(len(varies) * np.maximum(value, 0))[:, None] * direction.T * scale
    return mean, np.concatenate([half, -half]) if len(varies) else np.zeros((2, len(mean)))


def fold_errors(train: np.ndarray, test: np.ndarray, regression: LinearRegression, candidates: list[dict], spark) -> list[float]:
    """Root mean squared error on ``test`` of each candidate fitted on ``train``. Both are
    summed products of 1, the label and the features."""
    mean, points = equal_moments(train)
    rows = spark.createDataFrame([(float(p[0]), Vectors.dense(p[1:])) for p in points], ["label", "features"]).coalesce(1).persist()
    errors = []
    for model in regression.fit(rows, candidates):
        weights = np.where(points[:, 1:].any(axis=0), model.coefficients.toArray(), 0)
        off = np.concatenate([[weights @ mean[1:] - mean[0] - model.intercept, 1], -weights])  # label minus prediction
        errors.append(float(np.sqrt(max(off @ test @ off / test[0, 0], 0))))
    rows.unpersist()
    return errors


def compare_penalties(rows: DataFrame, year: str, regression: LinearRegression) -> list[tuple]:
    """``(regParam, elasticNetParam, folds, rmse, chosen)`` of each candidate, over ``rows``
    of a label and features, in that order.

    Every value of the column ``year`` but the first is a fold: candidates are fitted on all
    rows before it and tested on its own. ``rmse`` is the mean of the folds' errors. The
    smallest is chosen, of equal ones that with the smaller parameters. With one year only
    there are no folds, no errors and no choice.
    """
    pairs = list(product(REG_PARAMS, ELASTIC_NET_PARAMS))
    candidates = [{regression.regParam: r, regression.elasticNetParam: e} for r, e in pairs]
    train, errors = None, []
    for products in yearly_products(rows, year).values():
        if train is not None:
            errors.append(fold_errors(train, products, regression, candidates, rows.sparkSession))
        train = products if train is None else train + products
    if not errors:
        return [(*pair, 0, None, False) for pair in pairs]
    rmse = np.mean(errors, axis=0).tolist()
    best = min(zip(rmse, pairs))[1]
    return [(*pair, len(errors), error, pair == best) for pair, error in zip(pairs, rmse)]
