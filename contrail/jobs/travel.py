"""Jobs over the day's timetable: trips with changes, crowded departures, and records that
contradict themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.flags import is_completed
from contrail.operators.consistency import with_reasons
from contrail.operators.crowding import departure_crowding as crowding
from contrail.operators.hubs import top_origins
from contrail.operators.quality import deduplicate
from contrail.operators.trips import earliest_arrivals as arrivals
from contrail.schemas import FLIGHT_COLUMNS
from contrail.session import run_dir
from contrail.sources.flights import read_flights, read_typed_flights, type_flights
from contrail.sources.tables import read_table, write_partitioned


def earliest_arrivals(spark: SparkSession, tables_dir: str, start: str | None = None) -> DataFrame:
    """How early a traveller from ``start``, by default the busiest departure airport, could
    reach each other airport on each day, as scheduled and as flown."""
    flights = read_typed_flights(spark, tables_dir)
    if start is None:
        busiest = top_origins(flights.where(is_completed()), 1).first()
        start = busiest["Origin"] if busiest else ""
    return arrivals(flights, read_table(spark, tables_dir, "airports"), start)


def departure_crowding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departure delay per airport and number of other departures planned within 30 minutes.
    Records that are equal as landed are one flight."""
    return crowding(type_flights(deduplicate(read_flights(spark, tables_dir)).drop("copies")))


DEPARTURE_CROWDING_SQL = """WITH f AS (
  SELECT *, epoch(make_date(Year, Month, DayofMonth)) // 60 + CRSDepTime // 100 * 60 + CRSDepTime % 100 AS minute
  FROM (SELECT DISTINCT * FROM flights)
), crowds AS (
  SELECT Origin, count(*) OVER (PARTITION BY Origin ORDER BY minute RANGE BETWEEN 30 PRECEDING AND 30 FOLLOWING) - 1 AS crowd,
    CASE WHEN Cancelled = 0 AND Diverted = 0 AND regexp_full_match(DepDelay, '[+-]?[0-9]+') THEN TRY_CAST(DepDelay AS INTEGER) END AS delay
  FROM f
)
SELECT Origin, crowd, count(*) AS flights, avg(delay) AS avg_depdelay FROM crowds GROUP BY Origin, crowd"""


def quarantine_flights(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Set aside the flight records that contradict themselves, with the reasons.

    They are written to ``target``'s folder ``quarantine``, all others to ``consistent``;
    together, both are the landed flights. Returns the former.
    """
    base, flights = target or run_dir(spark, "consistent_flights"), with_reasons(read_flights(spark, tables_dir))
    part = F.when(F.size("reasons") > 0, "quarantine").otherwise("consistent")
    write_partitioned(flights.withColumn("part", part), base, ["part"], overwrite="static")
    return spark.read.schema(flights.schema).parquet(f"{base}/part=quarantine").select(*FLIGHT_COLUMNS, "reasons")


_NUMBER = "CASE WHEN regexp_full_match({0}, '[+-]?[0-9]+') THEN TRY_CAST({0} AS INTEGER) END"
_N = {c: _NUMBER.format(c) for c in FLIGHT_COLUMNS}
_CAUSES = " + ".join(_N[c] for c in ("CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay"))
_TIME = "CASE WHEN {0} BETWEEN 0 AND 2400 AND {0} % 100 < 60 THEN ({0} // 100 * 60 + {0} % 100) % 1440 END"
QUARANTINE_FLIGHTS_SQL = f"""SELECT * FROM (SELECT {', '.join(FLIGHT_COLUMNS)}, list_filter([
  CASE WHEN DayOfWeek IS DISTINCT FROM isodow(TRY_CAST(printf('%04d-%02d-%02d', Year, Month, DayofMonth) AS DATE)) THEN 'weekday' END,
  CASE WHEN Cancelled = 1 AND {_N['ActualElapsedTime']} IS NOT NULL THEN 'status' END,
  CASE WHEN least({_N['ActualElapsedTime']}, {_N['AirTime']}, {_N['TaxiIn']}, {_N['TaxiOut']}) < 0 THEN 'negative' END,
  CASE WHEN {_N['AirTime']} + {_N['TaxiIn']} + {_N['TaxiOut']} <> {_N['ActualElapsedTime']} THEN 'duration' END,
  CASE WHEN {_N['ArrDelay']} - {_N['DepDelay']} <> {_N['ActualElapsedTime']} - {_N['CRSElapsedTime']} THEN 'delay' END,
  CASE WHEN ((({_TIME.format('CRSDepTime')}) + {_N['DepDelay']}) % 1440 + 1440) % 1440 <> ({_TIME.format('(' + _N['DepTime'] + ')')}) THEN 'clock' END,
  CASE WHEN {_CAUSES} <> {_N['ArrDelay']} THEN 'causes' END], lambda r: r IS NOT NULL) AS reasons
FROM flights) WHERE len(reasons) > 0"""
