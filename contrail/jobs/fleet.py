"""Jobs over the flights of followed aircraft."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from contrail.functions.numbers import whole_int
from contrail.operators.model import split_train_test
from contrail.schemas import FLIGHT_COLUMNS
from contrail.sources.tables import read_table

_WHOLE = "regexp_full_match({0}, '[+-]?[0-9]+') AND TRY_CAST({0} AS INTEGER) IS NOT NULL"


def split_keyed_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``record_id, set``: an 80/20 split of the completed flights that doesn't depend
    on how they are stored. Copies of a flight, equal in all but ``record_id``, go
    where the first of them goes, so later records never move an earlier one."""
    flights = read_table(spark, tables_dir, "fleet_flights").where("Cancelled = 0 AND Diverted = 0").where(
        whole_int(F.col("ArrDelay")).isNotNull())
    flight = F.struct(*FLIGHT_COLUMNS).alias("flight")  # as one value, missing fields are equal
    copied = flights.groupBy(flight).agg(F.min("record_id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    keyed = flights.select("record_id", flight).join(copied, "flight", "left").select(
        "record_id", F.coalesce("first", "record_id").alias("key"))
    train, test = split_train_test(keyed, key="key")
    return train.select("record_id", F.lit("train").alias("set")).union(test.select("record_id", F.lit("test")))


SPLIT_KEYED_FLIGHTS_SQL = f"""SELECT record_id,
  CASE WHEN min(record_id) OVER (PARTITION BY {', '.join(FLIGHT_COLUMNS)}) % 100 < 80 THEN 'train' ELSE 'test' END AS set
FROM fleet_flights WHERE Cancelled = 0 AND Diverted = 0 AND {_WHOLE.format('ArrDelay')}"""


def _planned_minutes() -> Column:
    """Scheduled departure in minutes of UTC since 1970."""
    day = F.datediff(F.make_date("Year", "Month", "DayofMonth"), F.lit("1970-01-01").cast("date"))
    clock = F.floor(F.col("CRSDepTime") / 100) * 60 + F.col("CRSDepTime") % 100
    return (day * 1440 + clock - F.col("utc_offset")).cast("int")


def _flown() -> WindowSpec:
    """An aircraft's flights in the order in which it flew them."""
    return Window.partitionBy("TailNum").orderBy("departs", "record_id")


def _legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed flights of known aircraft with ``departs``, their actual departure in
    minutes of UTC; of flights planned for the same minute, the first record."""
    airports = read_table(spark, tables_dir, "airports").select(F.col("AirportCode").alias("Origin"), "utc_offset")
    return (
        read_table(spark, tables_dir, "fleet_flights").where("Cancelled = 0 AND Diverted = 0 AND TailNum NOT IN ('0', '000000')")
        .withColumns({"late": whole_int(F.col("DepDelay")), "flown": whole_int(F.col("ActualElapsedTime")),
                      "late_in": whole_int(F.col("ArrDelay"))})
        .where("late IS NOT NULL AND flown IS NOT NULL").join(airports, "Origin").withColumn("planned", _planned_minutes())
        .groupBy("TailNum", "planned").agg(F.min_by(F.struct(
            "Year", "Month", "DayofMonth", "Origin", "Dest", "record_id", "late", "flown", "late_in"), "record_id").alias("leg"))
        .select("TailNum", "leg.*", (F.col("planned") + F.col("leg.late")).alias("departs"))
    )


def aircraft_turnaround(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes on the ground between an aircraft's consecutive flights of a day, in
    UTC: from each arrival to the next departure from the same airport. Negative
    minutes mean that the records contradict each other."""
    then = F.lead(F.struct("Year", "Month", "DayofMonth", "Origin", "record_id", "departs")).over(_flown())
    return _legs(spark, tables_dir).withColumn("next", then).where(
        "next.Year = Year AND next.Month = Month AND next.DayofMonth = DayofMonth AND next.Origin = Dest"
    ).select("TailNum", "Year", "Month", "DayofMonth", F.col("Dest").alias("Airport"), F.col("record_id").alias("arrived_record"),
             F.col("next.record_id").alias("departed_record"), (F.col("next.departs") - F.col("departs") - F.col("flown")).alias("ground_minutes"))


AIRCRAFT_TURNAROUND_SQL = f"""WITH planned AS (
  SELECT f.*, CAST(datediff('day', DATE '1970-01-01', make_date(Year, Month, DayofMonth)) * 1440
    + CRSDepTime // 100 * 60 + CRSDepTime % 100 - utc_offset AS INTEGER) AS planned
  FROM fleet_flights f JOIN airports ON Origin = AirportCode
  WHERE Cancelled = 0 AND Diverted = 0 AND TailNum NOT IN ('0', '000000')
    AND {_WHOLE.format('DepDelay')} AND {_WHOLE.format('ActualElapsedTime')}
), legs AS (
  SELECT *, planned + CAST(DepDelay AS INTEGER) AS departs FROM planned
  QUALIFY row_number() OVER (PARTITION BY TailNum, planned ORDER BY record_id) = 1
), pairs AS (
  SELECT *, lead(record_id) OVER w AS next_record, lead(departs) OVER w AS next_departs, lead(Origin) OVER w AS next_origin,
    lead(make_date(Year, Month, DayofMonth)) OVER w AS next_day
  FROM legs WINDOW w AS (PARTITION BY TailNum ORDER BY departs, record_id)
)
SELECT TailNum, Year, Month, DayofMonth, Dest AS Airport, record_id AS arrived_record, next_record AS departed_record,
  next_departs - departs - CAST(ActualElapsedTime AS INTEGER) AS ground_minutes
FROM pairs WHERE next_origin = Dest AND next_day = make_date(Year, Month, DayofMonth)"""


def delay_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of two or more flights in which an aircraft's lateness carries over: it
    lands late, and leaves late from there on its next flight of that day.

    One row per chain, named by its first flight: how many flights it has, its
    ``route``, the delay it set out with and the one it ended with. All windows and
    groups share one shuffle by aircraft, and a chain never outlasts a day.
    """
    before = F.lag(F.struct("Year", "Month", "DayofMonth", "Dest", "late_in")).over(_flown())
    carried = F.expr("before.Year = Year AND before.Month = Month AND before.DayofMonth = DayofMonth "
                     "AND before.Dest = Origin AND before.late_in > 0 AND late > 0")
    flights = F.array_sort(F.collect_list(F.struct(
        "departs", "record_id", "Year", "Month", "DayofMonth", "Origin", "Dest", "late", "late_in")))
    first, last = F.element_at("run", 1), F.element_at("run", -1)
    return (
        _legs(spark, tables_dir).withColumn("before", before)
        .withColumn("chain", F.count_if(~F.coalesce(carried, F.lit(False))).over(_flown()))
        .groupBy("TailNum", "chain").agg(flights.alias("run")).where(F.size("run") > 1)
        .select(first["record_id"].alias("first_record"), "TailNum", first["Year"].alias("Year"), first["Month"].alias("Month"),
                first["DayofMonth"].alias("DayofMonth"), F.size("run").cast("long").alias("flights"),
                F.concat(F.array(first["Origin"]), F.col("run.Dest")).alias("route"),
                first["late"].alias("first_delay"), last["late_in"].alias("last_delay"))
    )


# Chains are walked link by link, from each link that no other leads to.
DELAY_CHAINS_SQL = f"""WITH RECURSIVE links AS (
  SELECT arrived_record AS a, departed_record AS d, x.Origin AS start, x.Dest AS via, y.Dest AS stop
  FROM ({AIRCRAFT_TURNAROUND_SQL})
  JOIN fleet_flights x ON x.record_id = arrived_record JOIN fleet_flights y ON y.record_id = departed_record
  WHERE {_WHOLE.format('x.ArrDelay')} AND TRY_CAST(x.ArrDelay AS INTEGER) > 0 AND TRY_CAST(y.DepDelay AS INTEGER) > 0
), walk AS (
  SELECT a AS first, d AS last, [start, via, stop] AS route FROM links WHERE a NOT IN (SELECT d FROM links)
  UNION ALL SELECT first, d, list_append(route, stop) FROM walk JOIN links ON a = last
)
SELECT first AS first_record, f.TailNum, f.Year, f.Month, f.DayofMonth, len(route) - 1 AS flights, route,
  CAST(f.DepDelay AS INTEGER) AS first_delay,
  CASE WHEN {_WHOLE.format('l.ArrDelay')} THEN CAST(l.ArrDelay AS INTEGER) END AS last_delay
FROM walk JOIN fleet_flights f ON f.record_id = first JOIN fleet_flights l ON l.record_id = last
WHERE last NOT IN (SELECT a FROM links)"""
