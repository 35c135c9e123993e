"""Flight deliveries into a stored table. The rows are made up from a few given ones."""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from contrail.jobs import deliveries
from contrail.jobs.deliveries import deliver_flights, stored_flights, stored_route_summary, summarise_routes
from contrail.jobs.pages import read_daily_table, upsert_into
from contrail.operators.weather import raw_daily_candidates
from contrail.sources.flights import read_flights, type_flights
from contrail.sources.tables import read_table


def _rows(df):
    return sorted(map(str, df.collect()))


def test_deliveries_replace_whole_years(spark, small_dir, scratch):
    flights = read_flights(spark, small_dir).where("Year IN (2004, 2005, 2006)")
    assert stored_flights(spark, scratch).count() == 0
    deliver_flights(flights, scratch)
    assert _rows(stored_flights(spark, scratch)) == _rows(type_flights(flights))

    corrected = flights.where("Year = 2005 AND Month < 3")
    expected = _rows(type_flights(flights.where("Year <> 2005").union(corrected)))
    for _ in range(2):
        deliver_flights(corrected, scratch)
        assert _rows(stored_flights(spark, scratch)) == expected
        assert _rows(stored_route_summary(spark, scratch)) == _rows(summarise_routes(stored_flights(spark, scratch)))

    with pytest.raises(Exception, match="broken off"):
        deliver_flights(flights.withColumn("Origin", F.when(F.col("Month") > 6, F.raise_error(F.lit("broken off"))).otherwise(F.col("Origin"))), scratch)
    with pytest.raises(ValueError, match="Year"):
        deliver_flights(flights.withColumn("Year", F.when(F.col("Month") > 6, F.col("Year"))), scratch)
    deliver_flights(flights.limit(0), scratch)
    assert _rows(stored_flights(spark, scratch)) == expected


def test_a_large_delivery_is_summed_in_small_shares(spark, small_dir, scratch, monkeypatch):
    flights = read_flights(spark, small_dir)
    monkeypatch.setattr(deliveries, "ROWS_SUMMED", 1000, raising=False)
    deliver_flights(flights, scratch)
    assert len(glob.glob(f"{scratch}/summary/*/part-*")) >= flights.count() // 2000 > 0
    assert _rows(stored_route_summary(spark, scratch)) == _rows(summarise_routes(type_flights(flights)))


def test_old_versions_can_be_deleted(spark, small_dir, scratch):
    flights = read_flights(spark, small_dir)
    for year in (2004, 2005, 2006):
        deliver_flights(flights.where(F.col("Year") == year), f"{scratch}/all/flights")
        upsert_into(spark, f"{scratch}/all/weather", raw_daily_candidates(read_table(spark, small_dir, "weather_raw").where(F.col("Year") == year)))
    weather = _rows(read_daily_table(spark, f"{scratch}/all/weather"))
    scratch = shutil.copytree(f"{scratch}/all", f"{scratch}/left", ignore=shutil.ignore_patterns("version=1"))
    for versions in (f"{scratch}/flights/years", f"{scratch}/weather"):
        os.makedirs(f"{versions}/version=9")  # a version that was broken off
    assert stored_flights(spark, f"{scratch}/flights").count() == flights.where("Year BETWEEN 2004 AND 2006").count()
    assert _rows(read_daily_table(spark, f"{scratch}/weather")) == weather
    deliver_flights(flights.where("Year = 2006").limit(3), f"{scratch}/flights")
    assert stored_flights(spark, f"{scratch}/flights").where("Year = 2006").count() == 3
    upsert_into(spark, f"{scratch}/weather", raw_daily_candidates(read_table(spark, small_dir, "weather_raw").where("Year = 2007")))
    assert read_daily_table(spark, f"{scratch}/weather").count() > len(weather)
