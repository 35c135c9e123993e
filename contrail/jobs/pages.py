"""Weather page jobs: tagging, extraction, combining and merging daily weather."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from contrail.operators import cleaning, weather
from contrail.operators.weather_calendar import fill_missing_weather as fill_calendar
from contrail.operators.weather_effect import matched_weather_effect as weather_effect
from contrail.session import run_dir
from contrail.sources import pages as pg
from contrail.sources.flights import read_flights, read_typed_flights
from contrail.sources.tables import newest_version, next_version, read_table
from contrail.sources.weather import (
    read_weather_by_year,
    read_weather_combined,
    union_weather,
    weather_records,
    write_weather_by_year,
    write_weather_combined,
)


def _pages(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "weather_pages"), read_table(spark, tables_dir, "stations")


def tag_weather_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored page with the airport, year and season its URL encodes."""
    pages, stations = _pages(spark, tables_dir)
    return pg.tag_weather_pages(pages, stations)


_URL_PATH = "regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1)"
_PATH_PATTERN = "^/h/s/([^/]+)/([0-9]+)/([0-9]+)/Historical$"

TAG_WEATHER_PAGES_SQL = f"""WITH p AS (SELECT *, {_URL_PATH} AS path FROM weather_pages)
SELECT p.url, p.html, p.fetched_at, s.AirportCode,
  TRY_CAST(regexp_extract(p.path, '{_PATH_PATTERN}', 2) AS INTEGER) AS Year,
  TRY_CAST(regexp_extract(p.path, '{_PATH_PATTERN}', 3) AS INTEGER) AS Season
FROM p JOIN stations s ON s.station_id = regexp_extract(p.path, '{_PATH_PATTERN}', 1)
WHERE regexp_matches(p.path, '{_PATH_PATTERN}')
  AND TRY_CAST(regexp_extract(p.path, '{_PATH_PATTERN}', 3) AS INTEGER) BETWEEN 0 AND 3
  AND TRY_CAST(regexp_extract(p.path, '{_PATH_PATTERN}', 2) AS INTEGER) IS NOT NULL"""


def extract_weather_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract daily rows from each URL's latest successful fetch, store them as
    one raw output per year, list failed fetches and empty reports beside them, and return the
    stored rows."""
    pages, stations = _pages(spark, tables_dir)
    parsed = pg.parse_weather_pages(pg.tag_weather_pages(pages, stations))
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        out = run_dir(spark, "weather_pages")
        write_weather_by_year(pg.latest_successful_rows(parsed), f"{out}/by_year")
        pg.failed_fetches(parsed).write.mode("overwrite").parquet(f"{out}/failed_fetches")
        pg.empty_reports(parsed).write.mode("overwrite").parquet(f"{out}/empty_reports")
    finally:
        parsed.unpersist()
    return read_weather_by_year(spark, f"{out}/by_year")


def combine_weather_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stack the scraped file and the page rows by column name, store the result
    as one CSV dataset with a header, and return it."""
    pages, stations = _pages(spark, tables_dir)
    raw = read_table(spark, tables_dir, "weather_raw")
    combined = union_weather([weather_records(raw), pg.extract_weather_pages(pages, stations)])
    out = run_dir(spark, "weather_combined")
    write_weather_combined(combined, out, input_folders=[tables_dir])
    return read_weather_combined(spark, out)


def _candidates(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    pages, stations = _pages(spark, tables_dir)
    raw = weather.raw_daily_candidates(read_table(spark, tables_dir, "weather_raw"))
    page_rows = pg.extract_weather_pages(pages, stations, keep_source=True)
    return raw, weather.page_daily_candidates(page_rows)


def read_daily_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version of the stored daily weather table, if any."""
    version = newest_version(spark, path)
    return spark.read.parquet(f"{path}/version={version}") if version else None


def upsert_into(spark: SparkSession, path: str, candidates: DataFrame) -> None:
    """Merge candidate rows into the daily weather table stored at ``path``.

    The result is written as a new version beside the current one, and readers
    turn to it once it is complete, so a failure midway loses nothing.
    """
    merged = weather.merge_daily_weather(candidates, read_daily_table(spark, path))
    merged.write.parquet(f"{path}/version={next_version(spark, path)}")


def build_daily_weather_table(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Merge the scraped rows and then the fresh page rows into the daily weather
    table at ``target``, or into a new one, and read it back."""
    path = target or f"{run_dir(spark, 'weather_daily_table')}/table"
    for candidates in _candidates(spark, tables_dir):
        upsert_into(spark, path, candidates)
    return read_daily_table(spark, path)


def upsert_weather_daily(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Merge scraped and fresh page rows into the stored daily weather table (at
    ``target``, where it stays from run to run) and return the table."""
    return build_daily_weather_table(spark, tables_dir, target).select(
        "AirportCode", "Year", "Month", "DayOfMonth", "DayOfWeek", "Weather", "source"
    )


def flight_weather_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every completed flight with the stored daily weather at both ends.

    The weather is read back from the stored table, so Spark sizes it from its
    files: it is broadcast while small (one airport-day per row) and joined
    with a shuffle otherwise; the flights are never collected or shuffled for
    a small weather table.
    """
    daily = build_daily_weather_table(spark, tables_dir)
    completed = cleaning.completed_flights(read_typed_flights(spark, tables_dir))
    return weather.enrich_with_weather(completed, daily)


def weather_disruption_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per weather condition at the departure airport, how often flights are
    cancelled or leave late, beside all flights without that condition."""
    return weather.disruption_risk(
        read_typed_flights(spark, tables_dir), weather.daily_conditions(build_daily_weather_table(spark, tables_dir)))


# Over ``flights`` and ``daily_weather``, the merged daily weather table.
WEATHER_DISRUPTION_RISK_SQL = """WITH days AS (
  SELECT AirportCode, CASE WHEN Month = 12 THEN Year - 1 ELSE Year END AS y, Month AS m, DayOfMonth AS d,
    list_filter(list_transform(string_split(coalesce(Weather, ''), ','), lambda p: trim(p, E' \t\r\n\u00a0')), lambda p: p <> '') AS listed
  FROM daily_weather
), f AS (
  SELECT listed, Cancelled = 1 AS gone,
    CASE WHEN Cancelled = 0 AND Diverted = 0 AND regexp_full_match(DepDelay, '[+-]?[0-9]+') THEN CAST(DepDelay AS INTEGER) > 0 END AS late
  FROM flights JOIN days ON AirportCode = Origin AND y = flights.Year AND m = flights.Month AND d = flights.DayofMonth
), c AS (SELECT DISTINCT unnest(listed) AS Weather FROM f)
SELECT Weather, count(*) FILTER (list_contains(listed, Weather)) AS flights,
  avg(gone::INT) FILTER (list_contains(listed, Weather)) AS cancelled_share,
  avg(late::INT) FILTER (list_contains(listed, Weather)) AS late_share,
  count(*) FILTER (NOT list_contains(listed, Weather)) AS other_flights,
  avg(gone::INT) FILTER (NOT list_contains(listed, Weather)) AS other_cancelled_share,
  avg(late::INT) FILTER (NOT list_contains(listed, Weather)) AS other_late_share
FROM c, f GROUP BY Weather"""


def fill_missing_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily weather of each airport without gaps: an unlisted day takes the latest of
    the two days before."""
    return fill_calendar(build_daily_weather_table(spark, tables_dir))


# Over ``daily_weather``, the merged daily weather table.
FILL_MISSING_WEATHER_SQL = """WITH listed AS (
  SELECT AirportCode, Weather,
    TRY_CAST(printf('%04d-%02d-%02d', CASE WHEN Month = 12 THEN Year - 1 ELSE Year END, Month, DayOfMonth) AS DATE) AS date
  FROM daily_weather
), days AS (
  SELECT AirportCode, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM listed GROUP BY AirportCode
)
SELECT d.AirportCode, year(d.date)::INT AS Year, month(d.date)::INT AS Month, day(d.date)::INT AS DayOfMonth, l.Weather,
  (d.date - l.date)::INT AS age
FROM days d LEFT JOIN listed l ON l.AirportCode = d.AirportCode AND l.date BETWEEN d.date - 2 AND d.date
QUALIFY row_number() OVER (PARTITION BY d.AirportCode, d.date ORDER BY l.date DESC NULLS LAST) = 1"""


def matched_weather_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes that each weather condition at the departure airport adds to arrival delay,
    compared with flights of the same route, weekday and hour without it."""
    completed = cleaning.completed_flights(read_typed_flights(spark, tables_dir))
    return weather_effect(completed, weather.daily_conditions(build_daily_weather_table(spark, tables_dir)))


# Over ``flights`` and ``daily_weather``; every month is left out in turn.
MATCHED_WEATHER_EFFECT_SQL = """WITH days AS (
  SELECT AirportCode, CASE WHEN Month = 12 THEN Year - 1 ELSE Year END AS y, Month AS m, DayOfMonth AS d,
    list_filter(list_transform(string_split(coalesce(Weather, ''), ','), lambda p: trim(p, E' \t\r\n\u00a0')), lambda p: p <> '') AS listed
  FROM daily_weather
), f AS (
  SELECT Origin, Dest, DayOfWeek, CRSDepTime // 100 AS hour, y * 12 + m AS month, listed, CAST(ArrDelay AS INTEGER) AS delay
  FROM flights JOIN days ON AirportCode = Origin AND y = flights.Year AND m = flights.Month AND d = flights.DayofMonth
  WHERE Cancelled = 0 AND Diverted = 0 AND regexp_full_match(ArrDelay, '[+-]?[0-9]+')
), c AS (SELECT DISTINCT unnest(listed) AS Weather FROM f),
gone AS (SELECT NULL AS month UNION ALL SELECT DISTINCT month FROM f),
alike AS (
  SELECT gone.month AS gone, Weather, Origin, Dest, DayOfWeek, hour, count(*) FILTER (list_contains(listed, Weather)) AS hit,
    sum(delay) FILTER (list_contains(listed, Weather)) AS hit_delay, avg(delay) FILTER (NOT list_contains(listed, Weather)) AS other
  FROM f, c, gone WHERE gone.month IS NULL OR f.month <> gone.month GROUP BY ALL
), effects AS (
  SELECT gone, Weather, sum(hit) AS hit, sum(hit) FILTER (other IS NOT NULL) AS matched,
    sum(hit_delay - hit * other) / nullif(sum(hit) FILTER (other IS NOT NULL), 0) AS effect
  FROM alike GROUP BY ALL
), left_out AS (
  SELECT Weather, CASE WHEN count(effect) = (SELECT count(*) - 1 FROM gone) THEN sqrt((count(*) - 1) * var_pop(effect)) END AS std_error
  FROM effects WHERE gone IS NOT NULL GROUP BY Weather
)
SELECT Weather, CAST(hit AS BIGINT) AS hit, CAST(matched AS BIGINT) AS matched, effect, std_error
FROM effects JOIN left_out USING (Weather) WHERE gone IS NULL AND matched > 0"""


def weather_fetch_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather pages that the flights need but that are missing, failed or empty, with
    the number of flights that need each."""
    pages, stations = _pages(spark, tables_dir)
    return pg.pages_to_fetch(read_flights(spark, tables_dir), stations, read_table(spark, tables_dir, "weather_raw"), pages)


__all__ = [
    "build_daily_weather_table",
    "combine_weather_files",
    "extract_weather_pages",
    "fill_missing_weather",
    "flight_weather_enriched",
    "matched_weather_effect",
    "read_daily_table",
    "tag_weather_pages",
    "upsert_into",
    "upsert_weather_daily",
    "weather_disruption_risk",
    "weather_fetch_worklist",
]
