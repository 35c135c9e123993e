"""Streaming jobs over the flights table of a dataset folder.

Each job streams the flights table through a checkpoint and a sink, runs until all
available input is processed, and returns the stored result. Both are kept in
``target``, where the next run goes on with new files only; without one, in a fresh
folder under the shared one. The same ``start_*`` functions keep running on a
landing folder in production (``available_now=False``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.jobs import reports as rj
from contrail.jobs import weather as wj
from contrail.jobs.base_sql import ANALYSIS_CLEAN
from contrail.schemas import LANDED_FLEET_SCHEMA
from contrail.session import run_dir
from contrail.sources.tables import is_folder, read_table, table_path
from contrail.streaming import jobs as sj
from contrail.streaming.sources import landed_file_check, landed_flight_stream, typed_flight_stream

#: Part files that one micro-batch takes at most.
FILES_PER_BATCH = 500


def _landed(spark: SparkSession, tables_dir: str, name: str = "flights") -> tuple[str, str]:
    """Folder and file names of a table, be it a folder of part files or one file."""
    path = table_path(tables_dir, name)
    return (path, "*") if is_folder(spark, path) else (tables_dir, f"{name}.parquet")


def _flights_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_flight_stream(spark, *_landed(spark, tables_dir), max_files_per_trigger=FILES_PER_BATCH)


def streaming_flight_ingest(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Stream the landed flights into the typed Year-partitioned table."""
    base = target or run_dir(spark, "stream_ingest")
    sj.start_flight_ingest(_flights_stream(spark, tables_dir), f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return sj.read_ingested(spark, f"{base}/table")


def streaming_route_delay(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Maintain per-route gap counts and means as flights stream in."""
    base = target or run_dir(spark, "stream_route_delay")
    sj.start_route_delay(_flights_stream(spark, tables_dir), f"{base}/sink", f"{base}/checkpoint",
                         check=landed_file_check(spark, *_landed(spark, tables_dir))).awaitTermination()
    return sj.read_route_delay(spark, f"{base}/sink")


STREAMING_ROUTE_DELAY_SQL = f"""SELECT Origin, Dest, count(ElapsedTimeDelay) AS ETDC, avg(ElapsedTimeDelay) AS ETDM
FROM ({ANALYSIS_CLEAN}) GROUP BY Origin, Dest"""


def streaming_airport_daily_delays(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Maintain the daily operations summary per airport as flights stream in."""
    base = target or run_dir(spark, "stream_airport_daily")
    sj.start_airport_daily(_flights_stream(spark, tables_dir), f"{base}/sink", f"{base}/checkpoint",
                         check=landed_file_check(spark, *_landed(spark, tables_dir))).awaitTermination()
    return sj.read_airport_daily(spark, f"{base}/sink")


STREAMING_AIRPORT_DAILY_DELAYS_SQL = rj.AIRPORT_DAILY_DELAYS_SQL


def streaming_origin_weather_impact(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Maintain the per-condition origin-weather impact report as flights stream in."""
    base = target or run_dir(spark, "stream_weather_impact")
    q = sj.start_origin_weather_impact(
        _flights_stream(spark, tables_dir), wj.tokens(spark, tables_dir), f"{base}/sink", f"{base}/checkpoint",
        check=landed_file_check(spark, *_landed(spark, tables_dir)),
    )
    q.awaitTermination()
    return sj.read_origin_weather_impact(spark, f"{base}/sink")


STREAMING_ORIGIN_WEATHER_IMPACT_SQL = wj.ORIGIN_WEATHER_IMPACT_SQL


def streaming_aircraft_status(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Keep track of where each followed aircraft last landed, when, and how late, as
    flight records stream in."""
    base, files = target or run_dir(spark, "stream_aircraft_status"), _landed(spark, tables_dir, "fleet_flights")
    sj.start_aircraft_status(
        landed_flight_stream(spark, *files, max_files_per_trigger=FILES_PER_BATCH, schema=LANDED_FLEET_SCHEMA),
        read_table(spark, tables_dir, "airports"), f"{base}/sink", f"{base}/checkpoint",
        check=landed_file_check(spark, *files, schema=LANDED_FLEET_SCHEMA)).awaitTermination()
    return sj.read_aircraft_status(spark, f"{base}/sink")


_WHOLE = "CASE WHEN regexp_full_match({0}, '[+-]?[0-9]+') THEN TRY_CAST({0} AS INTEGER) END"
STREAMING_AIRCRAFT_STATUS_SQL = f"""SELECT TailNum, Dest AS Airport, make_timestamp(landed * 60000000) AS landed_at, ArrDelay, record_id
FROM (
  SELECT TailNum, Dest, record_id, {_WHOLE.format('ArrDelay')} AS ArrDelay,
    datediff('day', DATE '1970-01-01', make_date(Year, Month, DayofMonth)) * 1440 + CRSDepTime // 100 * 60 + CRSDepTime % 100
      - utc_offset + {_WHOLE.format('DepDelay')} + {_WHOLE.format('ActualElapsedTime')} AS landed
  FROM fleet_flights JOIN airports ON Origin = AirportCode
  WHERE Cancelled = 0 AND Diverted = 0 AND TailNum NOT IN ('0', '000000')
) WHERE landed IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY TailNum ORDER BY landed DESC, record_id) = 1"""
