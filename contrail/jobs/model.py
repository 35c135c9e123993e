"""Model jobs: category indexes, feature table, split, fit, scoring and metrics."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.jobs.flights import CLEAN_MODEL_FLIGHTS_SQL
from contrail.jobs.pages import build_daily_weather_table
from contrail.operators import cleaning
from contrail.operators import model as ml
from contrail.operators import tuning
from contrail.operators import weather_model as wm
from contrail.operators.weather import daily_conditions
from contrail.session import ensure_checkpoint_dir, run_dir
from contrail.sources.flights import read_typed_flights


@dataclass
class ModelInputs:
    """Fitted category indexes, the indexed flights and the model rows."""

    indexer: StringIndexerModel
    indexed: DataFrame
    rows: DataFrame
    label: str
    features: tuple[str, ...]


def prepare(spark: SparkSession, tables_dir: str, label: str = "ArrDelay",
            features: tuple[str, ...] = ml.DELAY_FEATURES) -> ModelInputs:
    """Clean, index (fitted on all rows) and select the model rows.

    The cleaned flights are checkpointed to the shared folder once: the index
    fit and the model rows both read that copy, so the raw records are parsed
    once, and the random split and every later pass see the same partitions
    even after a lost executor.
    """
    ensure_checkpoint_dir(spark)
    cleaned = cleaning.clean_model_flights(read_typed_flights(spark, tables_dir)).checkpoint(eager=True)
    indexer = ml.fit_category_indexer(cleaned)
    indexed = indexer.transform(cleaned)
    rows = ml.model_rows(indexed, label, features)
    return ModelInputs(indexer, indexed, rows, label, features)


def index_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model flights with frequency-ranked origin, destination and carrier indexes."""
    cleaned = cleaning.clean_model_flights(read_typed_flights(spark, tables_dir))
    return ml.index_categories(cleaned)


def _rank_sql(col: str) -> str:
    return (f"SELECT {col} AS v, CAST(row_number() OVER (ORDER BY count(*) DESC, {col}) - 1 AS DOUBLE) AS ix "
            f"FROM m GROUP BY {col}")


INDEX_CATEGORIES_SQL = f"""WITH m AS ({CLEAN_MODEL_FLIGHTS_SQL}),
o AS ({_rank_sql('Origin')}), d AS ({_rank_sql('Dest')}), c AS ({_rank_sql('UniqueCarrier')})
SELECT m.*, o.ix AS Origin2, d.ix AS Dest2, c.ix AS UniqueCarrier2
FROM m JOIN o ON m.Origin = o.v JOIN d ON m.Dest = d.v JOIN c ON m.UniqueCarrier = c.v"""


def decode_origin_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each origin index with the airport code it stands for."""
    cleaned = cleaning.clean_model_flights(read_typed_flights(spark, tables_dir))
    indexer = ml.fit_category_indexer(cleaned)
    return ml.decode_category(indexer.transform(cleaned), indexer)


DECODE_ORIGIN_INDEX_SQL = f"""WITH m AS ({CLEAN_MODEL_FLIGHTS_SQL})
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, Origin) - 1 AS DOUBLE) AS Origin2, Origin AS Origin_res
FROM m GROUP BY Origin"""


def model_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``label`` (arrival delay) and the feature array of every model row."""
    cleaned = cleaning.clean_model_flights(read_typed_flights(spark, tables_dir))
    indexed = ml.index_categories(cleaned)
    rows = ml.model_rows(indexed, "ArrDelay", ml.DELAY_FEATURES)
    return ml.feature_table(rows, len(ml.DELAY_FEATURES))


MODEL_FEATURE_TABLE_SQL = f"""WITH i AS ({INDEX_CATEGORIES_SQL})
SELECT CAST(ArrDelay AS DOUBLE) AS label,
  [CAST(Year AS DOUBLE), CAST(Month AS DOUBLE), CAST(DayofMonth AS DOUBLE), CAST(DayOfWeek AS DOUBLE),
   CAST(CRSDepTime AS DOUBLE), CAST(CRSArrTime AS DOUBLE), CAST(CRSElapsedTime AS DOUBLE),
   CAST(DepDelay AS DOUBLE), CAST(Cancelled AS DOUBLE), CAST(Diverted AS DOUBLE),
   Origin2, Dest2, UniqueCarrier2] AS features
FROM i WHERE ArrDelay IS NOT NULL AND Year IS NOT NULL AND Month IS NOT NULL AND DayofMonth IS NOT NULL
  AND DayOfWeek IS NOT NULL AND CRSDepTime IS NOT NULL AND CRSArrTime IS NOT NULL
  AND CRSElapsedTime IS NOT NULL AND DepDelay IS NOT NULL AND Cancelled IS NOT NULL
  AND Diverted IS NOT NULL"""


def split_train_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sizes of the seeded 80/20 split of the model rows. The training rows stay
    cached for a fit that follows in this session."""
    inputs = prepare(spark, tables_dir)
    train, test = ml.split_train_test(inputs.rows)
    return spark.createDataFrame(ml.split_sizes(train, test).collect(), "set string, rows bigint")


def _fit(spark: SparkSession, tables_dir: str, label: str = "ArrDelay",
         features: tuple[str, ...] = ml.DELAY_FEATURES):
    """Prepare, split, count both sets while caching the training rows, fit,
    then release the cache. Only the two set sizes reach the driver."""
    inputs = prepare(spark, tables_dir, label, features)
    train, test = ml.split_train_test(inputs.rows)
    sizes = {r["set"]: r["rows"] for r in ml.split_sizes(train, test).collect()}
    fitted = ml.fit_regression(train, len(features))
    train.unpersist()
    return inputs, test, sizes, ml.FittedDelayModel(inputs.indexer, features, label, fitted)


def fit_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients and intercept of the arrival-delay regression."""
    _, _, _, model = _fit(spark, tables_dir)
    return model.coefficients(spark)


def predict_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival delay and its prediction for every test row."""
    _, test, _, model = _fit(spark, tables_dir)
    return ml.predict(model.regression, test, len(model.features))


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out R², MAE and RMSE of the arrival-delay regression."""
    _, test, _, model = _fit(spark, tables_dir)
    return ml.regression_metrics(ml.predict(model.regression, test, len(model.features)))


def _train_and_report(spark: SparkSession, tables_dir: str, label: str,
                      features: tuple[str, ...], name: str) -> DataFrame:
    _, test, sizes, model = _fit(spark, tables_dir, label, features)
    model.save(spark, run_dir(spark, name))
    # One metrics row reaches the driver, next to the two set sizes.
    row = ml.regression_metrics(ml.predict(model.regression, test, len(features))).first()
    return spark.createDataFrame(
        [(int(sizes.get("train", 0)), int(sizes.get("test", 0)), row["r2"], row["mae"], row["rmse"])],
        "train_rows bigint, test_rows bigint, r2 double, mae double, rmse double",
    )


def train_delay_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, encode, split, fit, save, score and evaluate the arrival-delay model."""
    return _train_and_report(spark, tables_dir, "ArrDelay", ml.DELAY_FEATURES, "delay_model")


def tune_delay_model(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Choose the arrival-delay regression's penalty on years later than the training years.

    One row for each candidate: ``regParam, elasticNetParam``, the number of ``folds``, their
    mean ``rmse``, and whether it was ``chosen``. The chosen one is fitted on all rows and
    saved in the new folder ``target``. With one year only, none is chosen or saved.
    """
    inputs = prepare(spark, tables_dir)
    found = tuning.compare_penalties(inputs.rows, f"f_{inputs.features.index('Year')}", ml.regression())
    for reg_param, elastic_net, _, _, chosen in found:
        if chosen:
            final = ml.regression().setParams(regParam=reg_param, elasticNetParam=elastic_net)
            fitted = final.fit(ml.assembler(len(inputs.features)).transform(inputs.rows))
            ml.FittedDelayModel(inputs.indexer, inputs.features, inputs.label, fitted).save(spark, target or run_dir(spark, "tuned_delay_model"))
    return spark.createDataFrame(found, "regParam double, elasticNetParam double, folds int, rmse double, chosen boolean")


def reference_origin_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the origin airport index from flight facts, with the index itself
    among the features, and report split sizes and hold-out metrics."""
    return _train_and_report(spark, tables_dir, "Origin2", ml.ORIGIN_FEATURES, "origin_model")


def train_weather_delay_model(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Predict arrival delay from the schedule and the weather at both ends, and test
    it on the latest year.

    The model is fitted on all earlier years and saved, with its lists of categories
    and conditions, in the new folder ``target``. One row: the sizes of both sets, the
    errors on the latest year and that of predicting the mean. Errors are null if
    there is only one year.
    """
    ensure_checkpoint_dir(spark)
    conditions = daily_conditions(build_daily_weather_table(spark, tables_dir))
    rows = wm.weather_model_rows(read_typed_flights(spark, tables_dir), conditions).checkpoint()
    years = rows.groupBy("Year").agg(F.count("*").alias("n"), F.sum("label").alias("total")).orderBy("Year").collect()
    train_rows, test_rows = sum(y["n"] for y in years[:-1]), sum(y["n"] for y in years[-1:])
    errors = (None, None, None)
    if train_rows:
        model = wm.fit_weather_model(rows.where(F.col("Year") < years[-1]["Year"]))
        model.save(target or run_dir(spark, "weather_delay_model"))
        test = model.transform(rows.where(F.col("Year") == years[-1]["Year"]))
        errors = wm.prediction_errors(test, sum(y["total"] for y in years[:-1]) / train_rows).first()
    return spark.createDataFrame([(train_rows, test_rows, *errors)],
                                 "train_rows bigint, test_rows bigint, rmse double, mae double, baseline_rmse double")
