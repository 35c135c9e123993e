"""Flight cleaning steps and the four cleaning profiles.

Every step is a narrow transformation (filter or projection), so a whole
profile runs inside one whole-stage-codegen span with the Parquet scan; only
the optional hub restriction adds an aggregation over the completed flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.clock import hhmm_difference
from contrail.functions.flags import is_completed
from contrail.functions.numbers import whole_int
from contrail.operators.hubs import hub_network
from contrail.schemas import CAUSES

# Columns that no report or model uses.
UNUSED_COLUMNS: tuple[str, ...] = (
    "FlightNum", "Distance", "AirTime", "TaxiIn", "TaxiOut", "CancellationCode",
)


def completed_flights(df: DataFrame) -> DataFrame:
    """Flights that were neither cancelled nor diverted; a NULL flag drops the row."""
    return df.where(is_completed())


def cancelled_or_diverted(df: DataFrame) -> DataFrame:
    """The complement of :func:`completed_flights` (including NULL flags)."""
    return df.where(~F.coalesce(is_completed(), F.lit(False)))


def fill_delay_causes(df: DataFrame) -> DataFrame:
    """Missing cause minutes become 0; other columns are untouched.

    Cause columns are typed first, so ``NA`` or any unreadable text is 0 too.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns(
        {c: F.coalesce(whole_int(F.col(c), fields[c]), F.lit(0)) for c in CAUSES}
    )


def cast_numeric(df: DataFrame, cols: tuple[str, ...] = CAUSES + (
        "ActualElapsedTime", "ArrDelay", "DepDelay", "ArrTime")) -> DataFrame:
    """Read the named columns as ints: whole-number text stays, anything else is NULL."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns({c: whole_int(F.col(c), fields[c]) for c in cols})


def mask_zero_causes(df: DataFrame) -> DataFrame:
    """Zero cause minutes become NULL, so that means skip flights without that cause."""
    return df.withColumns({c: F.nullif(F.col(c), F.lit(0)) for c in CAUSES})


def add_elapsed_time(df: DataFrame) -> DataFrame:
    """``ElapsedTime`` = ``ArrTime - DepTime`` on raw HHMM numbers (not minutes)."""
    return df.withColumn("ElapsedTime", hhmm_difference(F.col("ArrTime"), F.col("DepTime")))


def scheduled_elapsed_hhmm(df: DataFrame) -> DataFrame:
    """Replace ``CRSElapsedTime`` by ``CRSArrTime - CRSDepTime`` on raw HHMM numbers."""
    return df.withColumn("CRSElapsedTime", hhmm_difference(F.col("CRSArrTime"), F.col("CRSDepTime")))


def add_elapsed_delay(df: DataFrame, basis: str = "minutes") -> DataFrame:
    """``ElapsedTimeDelay`` = scheduled minus actual flying time; positive is faster.

    ``basis="minutes"`` uses the stored ``CRSElapsedTime``; ``basis="hhmm"``
    first replaces it by the clock-number difference, as the delay analysis
    does.
    """
    if basis == "hhmm":
        df = scheduled_elapsed_hhmm(df)
    elif basis != "minutes":
        raise ValueError(f"basis must be 'minutes' or 'hhmm', not {basis!r}")
    return df.withColumn(
        "ElapsedTimeDelay", F.try_subtract(F.col("CRSElapsedTime"), F.col("ActualElapsedTime"))
    )


def drop_unused(df: DataFrame, also: str | None = None) -> DataFrame:
    """Drop the columns no report uses, and one more named by the profile."""
    cols = list(UNUSED_COLUMNS) + ([also] if also else [])
    return df.drop(*cols)


def clean_flights(df: DataFrame, basis: str = "minutes", hubs: int | None = None,
                  also_drop: str | None = None) -> DataFrame:
    """Typed flights to cleaned flights.

    Completed flights only, causes filled, ``ElapsedTime`` and
    ``ElapsedTimeDelay`` added under ``basis``, unused columns dropped and,
    when ``hubs`` is given, only flights between the ``hubs`` busiest
    departure airports kept. Repeated rows stay repeated.
    """
    out = (
        completed_flights(df)
        .transform(fill_delay_causes)
        .transform(add_elapsed_time)
        .transform(lambda d: add_elapsed_delay(d, basis))
        .transform(lambda d: drop_unused(d, also_drop))
    )
    if hubs is not None:
        out = hub_network(out, hubs)
    return out


def clean_hub_flights(df: DataFrame) -> DataFrame:
    """Flight preparation: minutes basis, carrier dropped, ten-hub network."""
    return clean_flights(df, basis="minutes", hubs=10, also_drop="UniqueCarrier")


def clean_analysis_flights(df: DataFrame) -> DataFrame:
    """Delay analysis: clock-number basis, weekday dropped, all airports."""
    return clean_flights(df, basis="hhmm", hubs=None, also_drop="DayOfWeek")


def clean_analysis_hub_flights(df: DataFrame) -> DataFrame:
    """Lateness and cause reports: clock-number basis, carrier dropped, ten hubs."""
    return clean_flights(df, basis="hhmm", hubs=10, also_drop="UniqueCarrier")


def clean_model_flights(df: DataFrame) -> DataFrame:
    """Model training: clock-number basis, tail number dropped, ten hubs."""
    return clean_flights(df, basis="hhmm", hubs=10, also_drop="TailNum")


def weather_delayed(df: DataFrame) -> DataFrame:
    """Flights with some delay attributed to weather."""
    return df.where(F.col("WeatherDelay") > 0)


def derive_elapsed_delay(df: DataFrame) -> DataFrame:
    """Both elapsed-time definitions side by side, for every flight row."""
    crs_hhmm = hhmm_difference(F.col("CRSArrTime"), F.col("CRSDepTime"))
    return df.select(
        "Year", "Month", "DayofMonth", "Origin", "Dest",
        hhmm_difference(F.col("ArrTime"), F.col("DepTime")).alias("ElapsedTime"),
        crs_hhmm.alias("crs_hhmm"),
        F.try_subtract(F.col("CRSElapsedTime"), F.col("ActualElapsedTime")).alias("etd_minutes"),
        F.try_subtract(crs_hhmm, F.col("ActualElapsedTime")).alias("etd_hhmm"),
    )


def late_flights(df: DataFrame, metric: str) -> DataFrame:
    """Flights whose ``metric`` (``ArrDelay`` or ``DepDelay``) is positive."""
    return df.where(F.col(metric) > 0)
