"""Typing and loading landed flight records."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from contrail.schemas import FLIGHT_COLUMNS
from contrail.sources.flights import (
    FlightLayoutError,
    read_flights,
    read_flights_csv,
    type_flights,
)


def test_layout_is_matched_by_name(spark, small_dir):
    landed = read_flights(spark, small_dir)
    with pytest.raises(FlightLayoutError):
        type_flights(landed.drop("TaxiIn"))
    with pytest.raises(FlightLayoutError):
        type_flights(landed.withColumn("Extra", F.lit(1)))
    with pytest.raises(FlightLayoutError):
        type_flights(landed.withColumnRenamed("ArrDelay", "ArrivalDelay"))
    reordered = landed.select(*reversed(FLIGHT_COLUMNS))
    assert type_flights(reordered).columns == list(FLIGHT_COLUMNS)


def test_whole_number_text_only(spark):
    values = [" 12", "12.0", "+5", "-7", "007", "NA", "", "1e3", "99999999999", None, "2400"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    from contrail.functions.numbers import whole_int

    got = [r[0] for r in df.select(whole_int(F.col("s"))).collect()]
    assert got == [None, None, 5, -7, 7, None, None, None, None, None, 2400]


def test_csv_files_read_by_header(spark, small_dir, scratch):
    landed = read_flights(spark, small_dir)
    path = os.path.join(scratch, "csv")
    landed.select(*reversed(FLIGHT_COLUMNS)).na.fill("NA").write.option("header", True).csv(path)
    typed = read_flights_csv(spark, path)
    assert typed.columns == list(FLIGHT_COLUMNS)
    assert typed.count() == landed.count()
    assert typed.exceptAll(type_flights(landed.na.fill("NA"))).count() == 0
