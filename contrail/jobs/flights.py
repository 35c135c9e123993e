"""Jobs over the flight records alone: cleaning profiles, hubs and profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.jobs.base_sql import (
    ANALYSIS_CLEAN,
    ANALYSIS_HUB_CLEAN,
    COMPLETED,
    TYPED_FLIGHTS,
    hub_only,
)
from contrail.operators import cleaning, hubs, quality
from contrail.schemas import (
    CAUSES,
    CLOCK_COLUMNS,
    FLIGHT_COLUMNS,
    FLIGHT_TEXT_COLUMNS,
    LANDED_TEXT_NUMBER_COLUMNS,
)
from contrail.sources.flights import read_flights, read_typed_flights


def completed_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed flights that were neither cancelled nor diverted, unchanged."""
    return cleaning.completed_flights(read_flights(spark, tables_dir))


COMPLETED_FLIGHTS_SQL = "SELECT * FROM flights WHERE Cancelled = 0 AND Diverted = 0"


def fill_delay_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed flight with its cause minutes typed and missing ones set to 0."""
    return cleaning.fill_delay_causes(read_flights(spark, tables_dir))


def _filled(c: str) -> str:
    return (f"coalesce(CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') "
            f"THEN TRY_CAST({c} AS INTEGER) END, 0) AS {c}")


FILL_DELAY_CAUSES_SQL = (
    "SELECT * REPLACE (" + ", ".join(_filled(c) for c in (
        "CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay")) + ") FROM flights"
)


def clean_hub_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flight preparation: completed hub flights, minutes-basis elapsed delay."""
    return cleaning.clean_hub_flights(read_typed_flights(spark, tables_dir))


CLEAN_HUB_FLIGHTS_SQL = hub_only(
    f"""SELECT Year, Month, DayofMonth, DayOfWeek, DepTime, CRSDepTime, ArrTime, CRSArrTime,
  TailNum, ActualElapsedTime, CRSElapsedTime, ArrDelay, DepDelay, Origin, Dest, Cancelled, Diverted,
  coalesce(CarrierDelay, 0) AS CarrierDelay, coalesce(WeatherDelay, 0) AS WeatherDelay,
  coalesce(NASDelay, 0) AS NASDelay, coalesce(SecurityDelay, 0) AS SecurityDelay,
  coalesce(LateAircraftDelay, 0) AS LateAircraftDelay,
  ArrTime - DepTime AS ElapsedTime, CRSElapsedTime - ActualElapsedTime AS ElapsedTimeDelay
FROM ({COMPLETED})"""
)


def clean_analysis_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay-analysis cleaning over all airports."""
    return cleaning.clean_analysis_flights(read_typed_flights(spark, tables_dir))


CLEAN_ANALYSIS_FLIGHTS_SQL = ANALYSIS_CLEAN


def clean_analysis_hub_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay-analysis cleaning restricted to the ten-hub network."""
    return cleaning.clean_analysis_hub_flights(read_typed_flights(spark, tables_dir))


CLEAN_ANALYSIS_HUB_FLIGHTS_SQL = ANALYSIS_HUB_CLEAN


def clean_model_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model-training cleaning: completed hub flights, tail number dropped."""
    return cleaning.clean_model_flights(read_typed_flights(spark, tables_dir))


CLEAN_MODEL_FLIGHTS_SQL = hub_only(
    f"""SELECT Year, Month, DayofMonth, DayOfWeek, DepTime, CRSDepTime, ArrTime, CRSArrTime,
  UniqueCarrier, ActualElapsedTime, CRSArrTime - CRSDepTime AS CRSElapsedTime,
  ArrDelay, DepDelay, Origin, Dest, Cancelled, Diverted,
  coalesce(CarrierDelay, 0) AS CarrierDelay, coalesce(WeatherDelay, 0) AS WeatherDelay,
  coalesce(NASDelay, 0) AS NASDelay, coalesce(SecurityDelay, 0) AS SecurityDelay,
  coalesce(LateAircraftDelay, 0) AS LateAircraftDelay,
  ArrTime - DepTime AS ElapsedTime,
  (CRSArrTime - CRSDepTime) - ActualElapsedTime AS ElapsedTimeDelay
FROM ({COMPLETED})"""
)


def weather_delayed_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analysis-cleaned flights with some delay attributed to weather."""
    return cleaning.weather_delayed(cleaning.clean_analysis_flights(read_typed_flights(spark, tables_dir)))


WEATHER_DELAYED_FLIGHTS_SQL = f"SELECT * FROM ({ANALYSIS_CLEAN}) WHERE WeatherDelay > 0"


def derive_elapsed_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both elapsed-time definitions for every flight row."""
    return cleaning.derive_elapsed_delay(read_typed_flights(spark, tables_dir))


DERIVE_ELAPSED_DELAY_SQL = f"""SELECT Year, Month, DayofMonth, Origin, Dest,
  ArrTime - DepTime AS ElapsedTime, CRSArrTime - CRSDepTime AS crs_hhmm,
  CRSElapsedTime - ActualElapsedTime AS etd_minutes,
  (CRSArrTime - CRSDepTime) - ActualElapsedTime AS etd_hhmm
FROM ({TYPED_FLIGHTS})"""


def airport_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed departures and arrivals per airport."""
    return hubs.airport_traffic(cleaning.completed_flights(read_typed_flights(spark, tables_dir)))


AIRPORT_TRAFFIC_SQL = f"""WITH c AS ({COMPLETED}),
e AS (SELECT Origin AS airport, 1 AS dep, 0 AS arr FROM c
      UNION ALL SELECT Dest, 0, 1 FROM c)
SELECT airport, CAST(sum(dep) AS BIGINT) AS origin_cnt, CAST(sum(arr) AS BIGINT) AS dest_cnt
FROM e GROUP BY airport"""


def top_origins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest departure airports by completed flights."""
    return hubs.top_origins(cleaning.completed_flights(read_typed_flights(spark, tables_dir)), 10)


TOP_ORIGINS_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, Origin) AS INTEGER) AS rank,
  Origin, count(*) AS origin_cnt
FROM ({COMPLETED}) GROUP BY Origin ORDER BY origin_cnt DESC, Origin LIMIT 10"""


def top_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest arrival airports by completed flights."""
    return hubs.top_destinations(cleaning.completed_flights(read_typed_flights(spark, tables_dir)), 10)


TOP_DESTINATIONS_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, Dest) AS INTEGER) AS rank,
  Dest, count(*) AS dest_cnt
FROM ({COMPLETED}) GROUP BY Dest ORDER BY dest_cnt DESC, Dest LIMIT 10"""


def hub_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed landed flights between the ten busiest departure airports."""
    completed = cleaning.completed_flights(read_flights(spark, tables_dir))
    return hubs.hub_network(completed, 10)


HUB_NETWORK_SQL = hub_only(COMPLETED_FLIGHTS_SQL)


def deduplicate_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct landed record with its number of copies."""
    return quality.deduplicate(read_flights(spark, tables_dir))


DEDUPLICATE_FLIGHTS_SQL = "SELECT *, count(*) AS copies FROM flights GROUP BY ALL"


def flight_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-column null, NA, unreadable and out-of-range counts of the landed flights."""
    return quality.flight_quality_report(read_flights(spark, tables_dir))


def _quality_branch(i: int, c: str) -> str:
    text = c in FLIGHT_TEXT_COLUMNS or c in LANDED_TEXT_NUMBER_COLUMNS
    numeric = c not in FLIGHT_TEXT_COLUMNS
    na = f"count(*) FILTER (WHERE {c} = 'NA')" if text else "0"
    bad = (f"count(*) FILTER (WHERE {c} IS NOT NULL AND {c} <> 'NA' "
           f"AND NOT regexp_full_match({c}, '[+-]?[0-9]+'))") if numeric and text else "0"
    value = (f"(CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END)"
             if text else c)
    if c == "Month":
        rule = f"{value} < 1 OR {value} > 12"
    elif c == "DayofMonth":
        rule = f"{value} < 1 OR {value} > 31"
    elif c == "DayOfWeek":
        rule = f"{value} < 1 OR {value} > 7"
    elif c in CLOCK_COLUMNS:
        rule = f"{value} < 0 OR {value} > 2400 OR {value} % 100 > 59"
    elif c in ("Cancelled", "Diverted"):
        rule = f"{value} NOT IN (0, 1)"
    elif c in ("ActualElapsedTime", "CRSElapsedTime", "AirTime", "TaxiIn", "TaxiOut", "Distance") + CAUSES:
        rule = f"{value} < 0"
    else:
        rule = None
    oor = f"count(*) FILTER (WHERE {value} IS NOT NULL AND ({rule}))" if numeric and rule else "0"
    return (f"SELECT '{c}' AS column, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
            f"CAST({na} AS BIGINT) AS na, CAST({bad} AS BIGINT) AS bad_number, "
            f"CAST({oor} AS BIGINT) AS out_of_range FROM flights")


def _quality_sql() -> str:
    return "\nUNION ALL\n".join(_quality_branch(i, c) for i, c in enumerate(FLIGHT_COLUMNS))


FLIGHT_QUALITY_REPORT_SQL = _quality_sql()
