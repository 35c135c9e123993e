"""Trips, crowded departures, contradictory records and corrected deliveries."""

from __future__ import annotations

from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from contrail.jobs import pages, travel
from contrail.jobs.deliveries import correct_flights, deliver_flights, stored_flights, stored_route_summary, summarise_routes
from contrail.operators.deltas import delivery_changes
from contrail.operators.trips import earliest_arrivals, timed_legs
from contrail.operators.weather_effect import matched_weather_effect
from contrail.schemas import FLIGHT_COLUMNS
from contrail.sources.flights import read_flights, read_typed_flights, type_flights
from contrail.sources.tables import read_table
from tests.compare import assert_matches_sql

FOLDERS = pytest.mark.parametrize("which", ["small_dir", "odd_dir"])


def _rows(df):
    return sorted(map(str, df.collect()))


def _plain_arrivals(legs, start, change):
    """Take the flights of each day in the order of departure."""
    days = defaultdict(list)
    for leg in legs:
        days[leg.Year, leg.Month, leg.DayofMonth, leg.flown].append(leg)
    found = {}
    for (*day, flown), flights in days.items():
        at = {start: -10**9}
        for leg in sorted(flights, key=lambda x: x.departs):
            if at.get(leg.Origin, 10**9) + (0 if leg.Origin == start else change) <= leg.departs and leg.Dest != start:
                at[leg.Dest] = min(at.get(leg.Dest, 10**9), leg.arrives)
        for airport, minute in at.items():
            if airport != start:
                found.setdefault((*day, airport), [None, None])[flown] = minute
    return {(*key, *times) for key, times in found.items()}


@FOLDERS
def test_earliest_arrivals_equal_a_plain_search(spark, request, which):
    """Flights of a whole month are moved to one day, so that trips have several flights."""
    tables_dir = request.getfixturevalue(which)
    flights, airports = read_typed_flights(spark, tables_dir), read_table(spark, tables_dir, "airports")
    for rows in (flights, flights.withColumn("DayofMonth", F.lit(1)), flights.withColumn("Month", F.lit(2)).withColumn("DayofMonth", F.lit(1))):
        start = rows.groupBy("Origin").count().orderBy(F.desc("count"), "Origin").first()["Origin"]
        expected = _plain_arrivals(timed_legs(rows, airports).collect(), start, 45)
        assert {tuple(r) for r in earliest_arrivals(rows, airports, start).collect()} == expected and expected
    assert travel.earliest_arrivals(spark, tables_dir).count() > 0
    assert earliest_arrivals(flights, airports, "nowhere").count() == 0


def test_trips_are_found_in_one_pass(spark, small_dir):
    """Nothing runs before the result is read, however many flights a trip has."""
    flights, airports = read_typed_flights(spark, small_dir), read_table(spark, small_dir, "airports")
    spark.sparkContext.setJobGroup("trips", "trips")
    earliest_arrivals(flights, airports, "ATL")
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("trips")
    with pytest.raises(ValueError):
        earliest_arrivals(flights, airports, "ATL", change=-1)


@FOLDERS
def test_jobs_match_sql(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_matches_sql(travel.departure_crowding(spark, tables_dir), tables_dir, travel.DEPARTURE_CROWDING_SQL)
    assert_matches_sql(travel.quarantine_flights(spark, tables_dir), tables_dir, travel.QUARANTINE_FLIGHTS_SQL)


def test_quarantined_and_consistent_flights_are_all_flights(spark, small_dir, scratch):
    for _ in range(2):
        travel.quarantine_flights(spark, small_dir, scratch)
    flights = read_flights(spark, small_dir)
    assert _rows(spark.read.parquet(scratch).select(*FLIGHT_COLUMNS)) == _rows(flights.select(*FLIGHT_COLUMNS))


@FOLDERS
def test_weather_jobs_match_sql(spark, request, scratch, which):
    tables_dir = request.getfixturevalue(which)
    pages.upsert_weather_daily(spark, tables_dir).coalesce(1).write.parquet(f"{scratch}/daily")
    db = duckdb.connect()
    db.execute(f"CREATE VIEW daily_weather AS FROM '{scratch}/daily/*.parquet'")
    db.execute(f"CREATE VIEW flights AS FROM '{tables_dir}/flights.parquet'")
    for job, sql in ((pages.fill_missing_weather, pages.FILL_MISSING_WEATHER_SQL), (pages.matched_weather_effect, pages.MATCHED_WEATHER_EFFECT_SQL)):
        expected, got = sorted(db.execute(sql).fetchall(), key=str), sorted(map(tuple, job(spark, tables_dir).collect()), key=str)
        assert len(got) == len(expected) > 3
        for a, b in zip(got, expected):
            assert all(x == (pytest.approx(y, rel=1e-6, abs=1e-6) if isinstance(y, float) else y) for x, y in zip(a, b, strict=True)), (a, b)


def test_a_planted_weather_effect_is_found(spark):
    """Made-up flights: rain adds twelve minutes, and rainy airports are late anyway."""
    flights = spark.range(20_000).selectExpr(
        "2005 AS Year", "cast(id % 12 + 1 AS int) AS Month", "cast(id % 28 + 1 AS int) AS DayofMonth", "cast(id % 7 + 1 AS int) AS DayOfWeek",
        "if(id % 3 = 0, 'AAA', 'BBB') AS Origin", "'CCC' AS Dest", "900 AS CRSDepTime", "cast(hash(id) % 5 AS int) AS noise")
    days = flights.select("Origin", "Year", "Month", "DayofMonth").distinct()
    rainy = F.pmod(F.hash("Month", "DayofMonth"), F.when(F.col("Origin") == "AAA", 2).otherwise(9)) == 0
    conditions = days.withColumnRenamed("Origin", "AirportCode").select(
        "*", F.when(F.pmod(F.hash("Month", "DayofMonth"), F.when(F.col("AirportCode") == "AAA", 2).otherwise(9)) == 0, F.array(F.lit("Rain")))
        .otherwise(F.array().cast("array<string>")).alias("conditions"))
    late = flights.withColumn("ArrDelay", F.when(F.col("Origin") == "AAA", 40).otherwise(0) + F.when(rainy, 12).otherwise(0) + F.col("noise"))
    results = [matched_weather_effect(late.repartition(n), conditions).first() for n in (1, 7)]
    assert results[0]["effect"] == pytest.approx(12, abs=0.3) and 0 < results[0]["std_error"] < 0.3
    assert tuple(results[0])[1:] == pytest.approx(tuple(results[1])[1:])


def test_flights_are_read_once_for_a_weather_effect(spark):
    flights = spark.range(9).selectExpr("2005 AS Year", "1 AS Month", "1 AS DayofMonth", "1 AS DayOfWeek", "'AAA' AS Origin", "'BBB' AS Dest", "900 AS CRSDepTime", "5 AS ArrDelay")
    conditions = spark.createDataFrame([(2005, 1, 1, "AAA", ["Rain"])], "Year int, Month int, DayofMonth int, AirportCode string, conditions array<string>")
    assert matched_weather_effect(flights, conditions)._jdf.queryExecution().executedPlan().toString().count("Range (") == 1


def test_corrections_change_the_stored_table(spark, small_dir, scratch):
    flights = read_flights(spark, small_dir)
    deliver_flights(flights, scratch)
    corrected = flights.where("Year <> 2007 AND (Year <> 2005 OR Month > 2)").withColumn(
        "ArrDelay", F.when((F.col("Year") == 2006) & (F.col("Month") == 3), "7").otherwise(F.col("ArrDelay"))).unionByName(flights.where("Year = 2004").limit(9))
    changes = correct_flights(flights, corrected, scratch)
    assert _rows(stored_flights(spark, scratch)) == _rows(type_flights(corrected))
    assert _rows(stored_route_summary(spark, scratch)) == _rows(summarise_routes(type_flights(corrected)))
    signed = lambda df, sign: {(*r[:-1], sign * r[-1]) for r in df.collect()}
    assert signed(delivery_changes(corrected, flights), -1) == signed(changes, 1)
    assert correct_flights(corrected, corrected.repartition(3), scratch).count() == 0
    assert _rows(stored_flights(spark, scratch)) == _rows(type_flights(corrected))


def test_a_correction_is_read_once(spark, small_dir, scratch):
    flights = read_flights(spark, small_dir).where("Year = 2005")
    deliver_flights(flights, scratch)
    # Each reading gives other aircraft, so a second one wouldn't fit the changes.
    changes = correct_flights(flights, flights.limit(50).withColumn("TailNum", F.expr("uuid()")), scratch)
    added = {r["TailNum"] for r in changes.where("change > 0").collect()}
    assert len(added) == 50 and added == {r["TailNum"] for r in stored_flights(spark, scratch).collect()}
