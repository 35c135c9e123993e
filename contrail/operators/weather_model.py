"""Arrival delay predicted from the schedule and the weather at both ends.

Airports, carriers and weather conditions become 0/1 indicators of the values seen
in training; other values have none.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.cleaning import completed_flights
from contrail.operators.model import regression

SCHEDULE = ("Month", "DayofMonth", "DayOfWeek", "CRSDepTime")
CATEGORIES = ("Origin", "Dest", "UniqueCarrier")
ENDS = ("Origin", "Dest")


def weather_model_rows(flights: DataFrame, conditions: DataFrame) -> DataFrame:
    """``Year``, ``label`` (arrival delay) and the facts known before departure of each
    completed flight, with the day's conditions at both ends. Flights that lack one of
    these facts are left out.

    Every list starts with an empty text, so that a vocabulary is never empty. As
    all rows have it, it carries no weight in the regression.
    """
    rows = completed_flights(flights).where("ArrDelay IS NOT NULL").select(
        "Year", *SCHEDULE, *CATEGORIES, F.col("ArrDelay").cast("double").alias("label")).dropna()
    for end in ENDS:
        rows = rows.join(conditions.withColumnsRenamed({"AirportCode": end, "conditions": f"{end}Weather"}),
                         [end, "Year", "Month", "DayofMonth"], "left")
    empty = F.array(F.lit(""))
    return rows.withColumns({f"{e}Weather": F.concat(empty, F.coalesce(f"{e}Weather", F.array().cast("array<string>"))) for e in ENDS})


def fit_weather_model(train: DataFrame) -> PipelineModel:
    """The regression with its lists of categories and conditions."""
    indexes, flags = [f"{c}Index" for c in CATEGORIES], [f"{c}Flags" for c in CATEGORIES]
    listed = [f"{e}Conditions" for e in ENDS]
    return Pipeline(stages=[
        # Unseen values get the last index, which the encoder drops.
        StringIndexer(inputCols=list(CATEGORIES), outputCols=indexes, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexes, outputCols=flags, dropLast=True),
        *(CountVectorizer(inputCol=f"{e}Weather", outputCol=c, binary=True) for e, c in zip(ENDS, listed)),
        VectorAssembler(inputCols=[*SCHEDULE, *flags, *listed], outputCol="features"),
        regression(),
    ]).fit(train)


def prediction_errors(scored: DataFrame, mean: float) -> DataFrame:
    """``rmse`` and ``mae`` of the predictions, and ``baseline_rmse`` of predicting ``mean``."""
    error = F.col("label") - F.col("prediction")
    return scored.agg(F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(F.abs(error)).alias("mae"),
                      F.sqrt(F.avg((F.col("label") - mean) * (F.col("label") - mean))).alias("baseline_rmse"))
