"""SQL building blocks shared by the SQL statements that accompany the jobs.

The statements use plain SQL that runs on an embedded engine over the stored
tables registered as views under their own names.
"""

from __future__ import annotations

from contrail.schemas import FLIGHT_COLUMNS, FLIGHT_TEXT_COLUMNS, LANDED_TEXT_NUMBER_COLUMNS

WHOLE_NUMBER_REGEX = "[+-]?[0-9]+"


def _typed_column(c: str) -> str:
    if c in LANDED_TEXT_NUMBER_COLUMNS:
        return (f"CASE WHEN regexp_full_match({c}, '{WHOLE_NUMBER_REGEX}') "
                f"THEN TRY_CAST({c} AS INTEGER) END AS {c}")
    if c in FLIGHT_TEXT_COLUMNS:
        return c
    return f"CAST({c} AS INTEGER) AS {c}"


# The flights table typed: whole-number text to INTEGER, anything else NULL.
TYPED_FLIGHTS = "SELECT " + ",\n  ".join(_typed_column(c) for c in FLIGHT_COLUMNS) + "\nFROM flights"

# Typed flights that were neither cancelled nor diverted.
COMPLETED = f"SELECT * FROM ({TYPED_FLIGHTS}) WHERE Cancelled = 0 AND Diverted = 0"

_FILLED_CAUSES = (
    "coalesce(CarrierDelay, 0) AS CarrierDelay, coalesce(WeatherDelay, 0) AS WeatherDelay, "
    "coalesce(NASDelay, 0) AS NASDelay, coalesce(SecurityDelay, 0) AS SecurityDelay, "
    "coalesce(LateAircraftDelay, 0) AS LateAircraftDelay"
)

# Cleaned for the delay analysis: clock-number basis, weekday dropped.
ANALYSIS_CLEAN = f"""SELECT Year, Month, DayofMonth, DepTime, CRSDepTime, ArrTime, CRSArrTime,
  UniqueCarrier, TailNum, ActualElapsedTime, CRSArrTime - CRSDepTime AS CRSElapsedTime,
  ArrDelay, DepDelay, Origin, Dest, Cancelled, Diverted, {_FILLED_CAUSES},
  ArrTime - DepTime AS ElapsedTime,
  (CRSArrTime - CRSDepTime) - ActualElapsedTime AS ElapsedTimeDelay
FROM ({COMPLETED})"""

# The ten busiest departure airports over completed flights, ties by code.
HUBS = f"""SELECT Origin AS hub FROM ({COMPLETED})
GROUP BY Origin ORDER BY count(*) DESC, Origin LIMIT 10"""


def hub_only(relation: str) -> str:
    """Rows of ``relation`` whose Origin and Dest are both hubs."""
    return (f"SELECT * FROM ({relation}) r WHERE r.Origin IN (SELECT hub FROM ({HUBS})) "
            f"AND r.Dest IN (SELECT hub FROM ({HUBS}))")


# Cleaned hub flights for the lateness and cause reports (carrier dropped).
ANALYSIS_HUB_CLEAN = hub_only(
    f"""SELECT Year, Month, DayofMonth, DayOfWeek, DepTime, CRSDepTime, ArrTime, CRSArrTime,
  TailNum, ActualElapsedTime, CRSArrTime - CRSDepTime AS CRSElapsedTime,
  ArrDelay, DepDelay, Origin, Dest, Cancelled, Diverted, {_FILLED_CAUSES},
  ArrTime - DepTime AS ElapsedTime,
  (CRSArrTime - CRSDepTime) - ActualElapsedTime AS ElapsedTimeDelay
FROM ({COMPLETED})"""
)

# The scraped day label parsed into month, day and weekday numbers.
_MONTH = """CASE lower(regexp_extract(DateText, '^[^,]*,\\s*([A-Za-z]+)', 1))
    WHEN 'jan' THEN 1 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 WHEN 'apr' THEN 4
    WHEN 'may' THEN 5 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'aug' THEN 8
    WHEN 'sep' THEN 9 WHEN 'oct' THEN 10 WHEN 'nov' THEN 11 WHEN 'dec' THEN 12 END"""
_DAY = """TRY_CAST(NULLIF(regexp_extract(DateText, '^[^,]*,\\s*[A-Za-z]*\\s*([0-9]+)\\s*$', 1), '') AS INTEGER)"""
_WEEKDAY = """CASE lower(regexp_extract(DateText, '^\\s*([A-Za-z]+)\\s*,', 1))
    WHEN 'mon' THEN 1 WHEN 'tue' THEN 2 WHEN 'wed' THEN 3 WHEN 'thu' THEN 4
    WHEN 'fri' THEN 5 WHEN 'sat' THEN 6 WHEN 'sun' THEN 7 END"""

# Scraped rows with the parsed date parts added.
WEATHER_PARSED = f"""SELECT idx, Year, DateText, AirportCode, Weather,
  {_MONTH} AS Month, {_DAY} AS DayOfMonth, {_WEEKDAY} AS DayOfWeek
FROM weather_raw"""

# Daily weather parsed from the scraped rows.
WEATHER_DAILY = f"""SELECT Year, Month, DayOfMonth, DayOfWeek, AirportCode, Weather
FROM ({WEATHER_PARSED})"""

# One row per condition listed for an airport-day, pieces untrimmed.
WEATHER_TOKENS = f"""SELECT Year, Month, DayOfMonth, AirportCode, unnest(string_split(Weather, ',')) AS Weather
FROM ({WEATHER_DAILY}) WHERE Weather IS NOT NULL"""
