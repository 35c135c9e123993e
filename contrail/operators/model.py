"""Delay regression with Spark ML: encode, assemble, split, fit, score, evaluate.

Category indexes are fitted on all model rows before the split, so both sets
share one encoding. Fitting aggregates on the executors (``treeAggregate``
of gradients); only the fitted coefficients reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    IndexToString,
    SQLTransformer,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORY_INPUTS = ("Origin", "Dest", "UniqueCarrier")
CATEGORY_OUTPUTS = ("Origin2", "Dest2", "UniqueCarrier2")

# Facts known at departure time: the default arrival-delay features, in order.
DELAY_FEATURES = (
    "Year", "Month", "DayofMonth", "DayOfWeek", "CRSDepTime", "CRSArrTime",
    "CRSElapsedTime", "DepDelay", "Cancelled", "Diverted",
    "Origin2", "Dest2", "UniqueCarrier2",
)

# Origin-index set-up: every numeric model column but the clock times; the
# origin index is the label and also one of the features.
ORIGIN_FEATURES = (
    "Year", "Month", "DayofMonth", "DayOfWeek", "CRSDepTime", "CRSArrTime",
    "ActualElapsedTime", "CRSElapsedTime", "ArrDelay", "DepDelay", "Cancelled", "Diverted",
    "CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay",
    "ElapsedTime", "ElapsedTimeDelay", "Origin2", "Dest2", "UniqueCarrier2",
)

# Elastic-net settings of the delay regression.
MAX_ITER = 10
REG_PARAM = 0.3
ELASTIC_NET_PARAM = 0.8
SPLIT_WEIGHTS = (0.8, 0.2)
SPLIT_SEED = 42


def fit_category_indexer(df: DataFrame) -> StringIndexerModel:
    """Frequency-ranked indexes for origin, destination and carrier codes.

    The most frequent value gets 0.0; ties are ordered by value. One fit
    counts all three columns.
    """
    indexer = StringIndexer(
        inputCols=list(CATEGORY_INPUTS), outputCols=list(CATEGORY_OUTPUTS),
        stringOrderType="frequencyDesc", handleInvalid="keep",
    )
    return indexer.fit(df)


def index_categories(df: DataFrame, model: StringIndexerModel | None = None) -> DataFrame:
    """``df`` with ``Origin2``, ``Dest2`` and ``UniqueCarrier2`` appended."""
    model = model or fit_category_indexer(df)
    return model.transform(df)


def decode_category(indexed: DataFrame, model: StringIndexerModel, index_col: str = "Origin2",
                    out_col: str = "Origin_res") -> DataFrame:
    """One row per distinct index value with the code it stands for."""
    position = list(CATEGORY_OUTPUTS).index(index_col)
    labels = model.labelsArray[position]
    distinct = indexed.select(index_col).distinct()
    return IndexToString(inputCol=index_col, outputCol=out_col, labels=labels).transform(distinct)


def model_rows(indexed: DataFrame, label: str, features: tuple[str, ...]) -> DataFrame:
    """``label`` and the feature columns as doubles; rows with a NULL dropped."""
    sources = list(dict.fromkeys([label, *features]))
    # One conjunction of plain not-null tests on the source columns keeps the
    # optimizer's constraint inference linear in the number of features.
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in sources])
    cols = [F.col(label).cast("double").alias("label")] + [
        F.col(c).cast("double").alias(f"f_{i}") for i, c in enumerate(features)
    ]
    return indexed.where(present).select(*cols)


def feature_selection(label: str, features: tuple[str, ...]) -> SQLTransformer:
    """The :func:`model_rows` projection as a pipeline stage (for saved models)."""
    sources = list(dict.fromkeys([label, *features]))
    cols = [f"CAST(`{label}` AS DOUBLE) AS label"] + [
        f"CAST(`{c}` AS DOUBLE) AS f_{i}" for i, c in enumerate(features)
    ]
    where = " AND ".join(f"`{c}` IS NOT NULL" for c in sources)
    return SQLTransformer(statement=f"SELECT {', '.join(cols)} FROM __THIS__ WHERE {where}")


def assembler(n_features: int) -> VectorAssembler:
    """Packs ``f_0 .. f_{n-1}`` into ``features``."""
    return VectorAssembler(inputCols=[f"f_{i}" for i in range(n_features)], outputCol="features")


def feature_table(rows: DataFrame, n_features: int) -> DataFrame:
    """``label`` and ``features`` as an ``array<double>``, one row per model row."""
    assembled = assembler(n_features).transform(rows)
    return assembled.select("label", vector_to_array("features").alias("features"))


def split_train_test(rows: DataFrame, weights=SPLIT_WEIGHTS, seed: int = SPLIT_SEED, key: str | None = None):
    """Random split into (train, test); each row lands in exactly one.

    With ``key``, a column of whole numbers, rows are dealt by its last two digits:
    equal keys stay together, however the rows are stored. Rows without a key are
    training rows. Otherwise the split is seeded.

    The random numbers depend on the partitions and their order, so callers
    checkpoint what ``rows`` reads: both sets, and a recomputation after a lost
    executor, then see the same numbers, and nothing is sorted.
    """
    share = weights[0] / sum(weights)
    if key is not None:
        train = F.coalesce(F.pmod(F.col(key), F.lit(100)) < round(100 * share), F.lit(True))
        return rows.where(train), rows.where(~train)
    return rows.where(F.rand(seed) < share), rows.where(F.rand(seed) >= share)


def split_sizes(train: DataFrame, test: DataFrame) -> DataFrame:
    """Cache the training rows and count both sets: ``set, rows``."""
    train.persist(StorageLevel.MEMORY_AND_DISK)
    counts = (
        train.select(F.lit("train").alias("set"))
        .unionByName(test.select(F.lit("test").alias("set")))
        .groupBy("set").agg(F.count(F.lit(1)).alias("rows"))
    )
    return counts


def regression() -> LinearRegression:
    """Linear regression with intercept and an elastic-net penalty on
    standardized features; coefficients come back on the original scale."""
    return LinearRegression(
        featuresCol="features", labelCol="label", predictionCol="prediction",
        maxIter=MAX_ITER, regParam=REG_PARAM, elasticNetParam=ELASTIC_NET_PARAM,
        standardization=True, fitIntercept=True,
    )


@dataclass
class FittedDelayModel:
    """The fitted indexes, feature layout and regression of one training run."""

    indexer: StringIndexerModel
    features: tuple[str, ...]
    label: str
    regression: LinearRegressionModel

    def pipeline(self) -> PipelineModel:
        """Indexes, feature selection, assembler and regression as one model
        that scores cleaned model flights directly."""
        return PipelineModel(stages=[
            self.indexer, feature_selection(self.label, self.features),
            assembler(len(self.features)), self.regression,
        ])

    def save(self, spark, path: str) -> None:
        """Save indexes, assembler and regression as one pipeline, plus the
        feature layout (label and feature names in order)."""
        self.pipeline().write().overwrite().save(f"{path}/pipeline")
        layout = spark.createDataFrame(
            [(self.label, list(self.features))], "label string, features array<string>"
        )
        layout.coalesce(1).write.mode("overwrite").json(f"{path}/layout")

    def coefficients(self, spark) -> DataFrame:
        """``feature, coefficient`` in feature order, then ``intercept``."""
        values = list(self.regression.coefficients.toArray())
        rows = [(name, float(v)) for name, v in zip(self.features, values)]
        rows.append(("intercept", float(self.regression.intercept)))
        return spark.createDataFrame(rows, "feature string, coefficient double")


def fit_regression(train: DataFrame, n_features: int) -> LinearRegressionModel:
    """Fit the elastic-net regression on assembled training rows."""
    return regression().fit(assembler(n_features).transform(train))


def predict(model: LinearRegressionModel, test: DataFrame, n_features: int) -> DataFrame:
    """``label, prediction`` for every test row."""
    scored = model.transform(assembler(n_features).transform(test))
    return scored.select("label", "prediction")


def regression_metrics(pred: DataFrame) -> DataFrame:
    """``n, r2, mae, rmse`` of ``prediction`` against ``label`` in one pass.

    The total sum of squares is ``n * var_pop(label)``; Spark computes the
    variance with a numerically stable merge of partial moments.
    """
    err = F.col("label") - F.col("prediction")
    agg = pred.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(err * err).alias("sse"),
        F.sum(F.abs(err)).alias("sae"),
        F.var_pop("label").alias("var_y"),
    )
    sst = F.col("var_y") * F.col("n")
    return agg.select(
        F.col("n").cast("bigint").alias("n"),
        (F.lit(1.0) - F.col("sse") / sst).alias("r2"),
        (F.col("sae") / F.col("n")).alias("mae"),
        F.sqrt(F.col("sse") / F.col("n")).alias("rmse"),
    )
