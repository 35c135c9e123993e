"""Weather jobs: daily weather, tokens, flight-weather joins and weather reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.jobs.base_sql import ANALYSIS_CLEAN, HUBS, WEATHER_DAILY, WEATHER_PARSED, WEATHER_TOKENS
from contrail.operators import cleaning, weather
from contrail.operators.hubs import hub_network
from contrail.session import run_dir
from contrail.sources.flights import read_typed_flights
from contrail.sources.tables import read_table
from contrail.sources.weather import read_weather_daily_csv, write_weather_daily


def daily_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily weather parsed from the scraped rows (not stored)."""
    return weather.clean_weather_daily(read_table(spark, tables_dir, "weather_raw"))


def tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Condition tokens of the scraped daily weather."""
    return weather.weather_tokens(daily_weather(spark, tables_dir))


def _analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_analysis_flights(read_typed_flights(spark, tables_dir))


def _analysis_hubs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hub_network(_analysis(spark, tables_dir), 10)


def clean_weather_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the scraped rows into daily weather, store it as CSV with a header,
    and return the stored table."""
    out = run_dir(spark, "weather_daily")
    write_weather_daily(daily_weather(spark, tables_dir), out)
    return read_weather_daily_csv(spark, out)


CLEAN_WEATHER_DAILY_SQL = WEATHER_DAILY


def weather_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listed condition of each scraped day."""
    return tokens(spark, tables_dir)


WEATHER_TOKENS_SQL = WEATHER_TOKENS

_FLIGHT_COLS = """f.Year, f.Month, f.DayofMonth, f.DepTime, f.CRSDepTime, f.ArrTime, f.CRSArrTime,
  f.UniqueCarrier, f.TailNum, f.ActualElapsedTime, f.CRSElapsedTime, f.ArrDelay, f.DepDelay,
  f.Origin, f.Dest, f.Cancelled, f.Diverted, f.CarrierDelay, f.WeatherDelay, f.NASDelay,
  f.SecurityDelay, f.LateAircraftDelay, f.ElapsedTime, f.ElapsedTimeDelay"""


def _matched_sql(side: str, hubs: bool = False) -> str:
    flights = f"SELECT * FROM ({ANALYSIS_CLEAN}) WHERE WeatherDelay > 0"
    if hubs:
        flights += (f" AND Origin IN (SELECT hub FROM ({HUBS})) "
                    f"AND Dest IN (SELECT hub FROM ({HUBS}))")
    return f"""SELECT {_FLIGHT_COLS}, t.Weather
FROM ({flights}) f JOIN ({WEATHER_TOKENS}) t
  ON f.Year = t.Year AND f.Month = t.Month AND f.DayofMonth = t.DayOfMonth AND f.{side} = t.AirportCode"""


def join_origin_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather-delayed flights paired with each origin condition of their day."""
    return weather.join_origin_weather(_analysis(spark, tables_dir), tokens(spark, tables_dir))


JOIN_ORIGIN_WEATHER_SQL = _matched_sql("Origin")


def join_dest_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather-delayed flights paired with each destination condition of their day."""
    return weather.join_dest_weather(_analysis(spark, tables_dir), tokens(spark, tables_dir))


JOIN_DEST_WEATHER_SQL = _matched_sql("Dest")


def join_either_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather-delayed flights paired with each condition at either end."""
    return weather.join_either_weather(_analysis(spark, tables_dir), tokens(spark, tables_dir))


JOIN_EITHER_WEATHER_SQL = f"""SELECT {_FLIGHT_COLS}, t.AirportCode, t.Weather
FROM (SELECT * FROM ({ANALYSIS_CLEAN}) WHERE WeatherDelay > 0) f JOIN ({WEATHER_TOKENS}) t
  ON f.Year = t.Year AND f.Month = t.Month AND f.DayofMonth = t.DayOfMonth
 AND (f.Origin = t.AirportCode OR f.Dest = t.AirportCode)"""


def weather_origin_volume_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per origin: matched hub rows with a gap and their mean, under origin weather."""
    matched = weather.join_origin_weather(_analysis_hubs(spark, tables_dir), tokens(spark, tables_dir))
    return weather.volume_delay(matched, "Origin")


WEATHER_ORIGIN_VOLUME_DELAY_SQL = f"""SELECT Origin, count(ElapsedTimeDelay) AS ETDC,
  avg(ElapsedTimeDelay) AS ETDM FROM ({_matched_sql('Origin', hubs=True)}) GROUP BY Origin
ORDER BY ETDC, Origin"""


def weather_dest_volume_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per destination: the same origin-weather matched hub rows."""
    matched = weather.join_origin_weather(_analysis_hubs(spark, tables_dir), tokens(spark, tables_dir))
    return weather.volume_delay(matched, "Dest")


WEATHER_DEST_VOLUME_DELAY_SQL = f"""SELECT Dest, count(ElapsedTimeDelay) AS ETDC,
  avg(ElapsedTimeDelay) AS ETDM FROM ({_matched_sql('Origin', hubs=True)}) GROUP BY Dest
ORDER BY ETDC, Dest"""


def weather_delay_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of weather-delayed flights and conditions at either end, per condition."""
    either = weather.join_either_weather(_analysis(spark, tables_dir), tokens(spark, tables_dir))
    return weather.weather_delay_frequency(either)


WEATHER_DELAY_FREQUENCY_SQL = f"""SELECT Weather, count(*) AS Count FROM ({JOIN_EITHER_WEATHER_SQL})
GROUP BY Weather ORDER BY Count DESC, Weather"""


def origin_weather_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean gap and matches per origin condition, largest gap first."""
    matched = weather.join_origin_weather(_analysis(spark, tables_dir), tokens(spark, tables_dir))
    return weather.weather_impact(matched)


ORIGIN_WEATHER_IMPACT_SQL = f"""SELECT Weather, avg(ElapsedTimeDelay) AS ETDM, count(*) AS Count
FROM ({_matched_sql('Origin')}) GROUP BY Weather ORDER BY ETDM DESC NULLS LAST, Weather"""


def dest_weather_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean gap and matches per destination condition, largest gap first."""
    matched = weather.join_dest_weather(_analysis(spark, tables_dir), tokens(spark, tables_dir))
    return weather.weather_impact(matched)


DEST_WEATHER_IMPACT_SQL = f"""SELECT Weather, avg(ElapsedTimeDelay) AS ETDM, count(*) AS Count
FROM ({_matched_sql('Dest')}) GROUP BY Weather ORDER BY ETDM DESC NULLS LAST, Weather"""


def route_weather_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hub route and origin condition: mean gap and matches of
    weather-delayed flights."""
    matched = weather.join_origin_weather(_analysis_hubs(spark, tables_dir), tokens(spark, tables_dir))
    return weather.route_weather_impact(matched)


ROUTE_WEATHER_IMPACT_SQL = f"""SELECT Origin, Dest, Weather, avg(ElapsedTimeDelay) AS ETDM, count(*) AS Count
FROM ({_matched_sql('Origin', hubs=True)}) GROUP BY Origin, Dest, Weather"""


def _band_sql(matched: str, value: str, name: str, clock: str = "CRSDepTime") -> str:
    return f"""WITH m AS ({matched}),
b AS (SELECT CASE WHEN {clock} < 600 THEN 0 WHEN {clock} < 1200 THEN 1
                  WHEN {clock} < 1800 THEN 2 WHEN {clock} < 2400 THEN 3 END AS band, {value} AS v FROM m),
s AS (SELECT band, avg(v) AS {name} FROM b WHERE band IS NOT NULL GROUP BY band)
SELECT CAST(k.band AS INTEGER) AS band, s.{name}
FROM (SELECT unnest([0, 1, 2, 3]) AS band) k LEFT JOIN s ON s.band = k.band ORDER BY k.band"""


def band_elapsed_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean gap per departure band of weather-delayed hub flights, origin weather."""
    matched = weather.join_origin_weather(_analysis_hubs(spark, tables_dir), tokens(spark, tables_dir))
    return weather.band_report(matched, "ElapsedTimeDelay", "ETDM")


BAND_ELAPSED_DELAY_SQL = _band_sql(_matched_sql("Origin", hubs=True), "ElapsedTimeDelay", "ETDM")


def band_arrival_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean arrival delay per departure band of weather-delayed hub flights."""
    matched = weather.join_origin_weather(_analysis_hubs(spark, tables_dir), tokens(spark, tables_dir))
    return weather.band_report(matched, "ArrDelay", "ArrM")


BAND_ARRIVAL_DELAY_SQL = _band_sql(_matched_sql("Origin", hubs=True), "ArrDelay", "ArrM")


def band_departure_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean departure delay per departure band of weather-delayed hub flights."""
    matched = weather.join_origin_weather(_analysis_hubs(spark, tables_dir), tokens(spark, tables_dir))
    return weather.band_report(matched, "DepDelay", "DepM")


BAND_DEPARTURE_DELAY_SQL = _band_sql(_matched_sql("Origin", hubs=True), "DepDelay", "DepM")


def band_dest_weather_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean gap per departure band of weather-delayed flights, destination weather."""
    matched = weather.join_dest_weather(_analysis(spark, tables_dir), tokens(spark, tables_dir))
    return weather.band_report(matched, "ElapsedTimeDelay", "ETDM", clock="CRSDepTime")


BAND_DEST_WEATHER_DELAY_SQL = _band_sql(_matched_sql("Dest"), "ElapsedTimeDelay", "ETDM")


def band_dest_weather_arrival_clock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean gap per scheduled-arrival band of weather-delayed flights, destination weather."""
    matched = weather.join_dest_weather(_analysis(spark, tables_dir), tokens(spark, tables_dir))
    return weather.band_report(matched, "ElapsedTimeDelay", "ETDM", clock="CRSArrTime")


BAND_DEST_WEATHER_ARRIVAL_CLOCK_SQL = _band_sql(_matched_sql("Dest"), "ElapsedTimeDelay", "ETDM", "CRSArrTime")


def weather_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport-days whose scraped rows disagree on the conditions."""
    return weather.weather_conflicts(daily_weather(spark, tables_dir))


WEATHER_CONFLICTS_SQL = f"""WITH d AS ({WEATHER_DAILY})
SELECT AirportCode, Year, Month, DayOfMonth, count(*) AS n_rows,
  list_sort(list_distinct(list(Weather))) AS conditions
FROM d WHERE Month IS NOT NULL AND DayOfMonth IS NOT NULL
GROUP BY AirportCode, Year, Month, DayOfMonth
HAVING count(DISTINCT Weather) + max(CASE WHEN Weather IS NULL THEN 1 ELSE 0 END) >= 2"""


def weather_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed, missing, repeated, unreadable and mis-dated days per airport and year."""
    return weather.weather_coverage_report(read_table(spark, tables_dir, "weather_raw"))


WEATHER_COVERAGE_REPORT_SQL = f"""WITH d AS ({WEATHER_PARSED}),
c AS (SELECT *, TRY_CAST(CASE WHEN Month IS NOT NULL AND DayOfMonth IS NOT NULL THEN
        printf('%04d-%02d-%02d', CASE WHEN Month = 12 THEN Year - 1 ELSE Year END, Month, DayOfMonth)
      END AS DATE) AS cal_date FROM d),
g AS (SELECT AirportCode, Year, count(*) AS listed,
        count(*) FILTER (WHERE cal_date IS NULL) AS unreadable,
        count(DISTINCT cal_date) AS dated_days,
        count(*) FILTER (WHERE cal_date IS NOT NULL AND DayOfWeek IS DISTINCT FROM isodow(cal_date))
          AS weekday_mismatch
      FROM c GROUP BY AirportCode, Year),
r AS (SELECT AirportCode, Year, count(*) AS distinct_rows FROM
        (SELECT DISTINCT idx, Year, DateText, AirportCode, Weather FROM weather_raw) GROUP BY AirportCode, Year)
SELECT g.AirportCode, g.Year, g.listed, g.unreadable,
  CAST(date_diff('day', make_date(g.Year - 1, 12, 1), make_date(g.Year, 11, 30)) + 1 AS BIGINT) AS expected_days,
  CAST(date_diff('day', make_date(g.Year - 1, 12, 1), make_date(g.Year, 11, 30)) + 1 - g.dated_days AS BIGINT)
    AS missing_days,
  g.listed - r.distinct_rows AS repeated_rows, g.weekday_mismatch
FROM g JOIN r ON g.AirportCode = r.AirportCode AND g.Year = r.Year"""
