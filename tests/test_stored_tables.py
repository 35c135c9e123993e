"""Tables stored as folders of part files, reruns at a chosen place, and CSV files
whose columns come in another order. Changed columns and files are made up here."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from contrail.functions.dates import date_text_day, date_text_month, date_text_weekday
from contrail.functions.numbers import whole_int
from contrail.jobs import fleet, streams, travel
from contrail.sources.flights import read_flights
from contrail.sources import tables
from tests.compare import assert_matches_sql


@pytest.fixture()
def parts(spark, small_dir, scratch):
    """The dataset with its flights in three part files."""
    folder = os.path.join(scratch, "tables")
    os.makedirs(folder)
    for name in os.listdir(small_dir):
        if name != "flights.parquet":
            os.symlink(os.path.join(small_dir, name), os.path.join(folder, name))
    read_flights(spark, small_dir).repartition(3).write.parquet(os.path.join(folder, "flights.parquet"))
    return folder


@pytest.mark.parametrize("job, sql", [
    (streams.streaming_route_delay, streams.STREAMING_ROUTE_DELAY_SQL),
    (streams.streaming_airport_daily_delays, streams.STREAMING_AIRPORT_DAILY_DELAYS_SQL),
    (streams.streaming_origin_weather_impact, streams.STREAMING_ORIGIN_WEATHER_IMPACT_SQL),
])
def test_streams_read_folders_and_go_on_at_their_target(spark, small_dir, parts, scratch, job, sql):
    target = os.path.join(scratch, job.__name__)
    assert_matches_sql(job(spark, parts, target), small_dir, sql)
    assert_matches_sql(job(spark, parts, target), small_dir, sql)
    if job is streams.streaming_flight_ingest:
        flights = read_flights(spark, small_dir)
        flights.limit(5).write.mode("append").parquet(os.path.join(parts, "flights.parquet"))
        assert job(spark, parts, target).count() == flights.count() + 5


def test_text_patterns(spark):
    row = spark.createDataFrame([("12\n", "12", "Sat,\u00a0Jan\u00a05\u00a0")], "a string, b string, day string").select(
        whole_int(F.col("a")), whole_int(F.col("b")), date_text_weekday(F.col("day")), date_text_month(F.col("day")),
        date_text_day(F.col("day"))).first()
    assert tuple(row) == (None, 12, 6, 1, 5)


def test_fleet_jobs_match_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert_matches_sql(fleet.split_keyed_flights(spark, folder), folder, fleet.SPLIT_KEYED_FLIGHTS_SQL)
        assert_matches_sql(fleet.aircraft_turnaround(spark, folder), folder, fleet.AIRCRAFT_TURNAROUND_SQL)
        assert_matches_sql(fleet.delay_chains(spark, folder), folder, fleet.DELAY_CHAINS_SQL)


@pytest.mark.parametrize("job", [travel.quarantine_flights, streams.streaming_flight_ingest])
def test_flights_are_written_as_they_come(spark, small_dir, monkeypatch, job):
    """They aren't sorted by folder first, which takes memory for all rows of a task."""
    open_files, save = [], DataFrameWriter.save

    def noted(writer, *args, **kwargs):
        open_files.append(int(writer._spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")))
        return save(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "save", noted)
    assert job(spark, small_dir).count() > 0
    assert open_files and min(open_files) >= 6


def test_more_folders_than_open_files(spark, scratch, monkeypatch):
    monkeypatch.setattr(tables, "OPEN_PARTITIONS", 2)
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    tables.write_partitioned(spark.range(1000, numPartitions=2).selectExpr("id", "id % 7 AS part"), f"{scratch}/t", ["part"])
    found = spark.read.parquet(f"{scratch}/t")
    assert sorted(map(tuple, found.select("id", "part").collect())) == [(i, i % 7) for i in range(1000)]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before
