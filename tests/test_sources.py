"""Readers for scraper CSV files and yearly flight CSV files."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import functions as F

from contrail.schemas import FLIGHT_COLUMNS
from contrail.sources.flights import read_flights_csv, read_flight_year_files, read_flights, type_flights, union_years


def write_scraper_csv(path, rows):
    """A file laid out as the scraper writes it: a blank-named index column,
    then columns named 0-3. The rows are made up for the test."""
    pd.DataFrame(rows).to_csv(path, mode="w")


def test_yearly_flight_files_in_any_column_order(spark, small_dir, scratch):
    landed = read_flights(spark, small_dir).na.fill("NA")
    template = os.path.join(scratch, "flights_{year}")
    landed.where(F.col("Year") == 2003).write.option("header", True).csv(template.format(year=2003))
    landed.where(F.col("Year") == 2004).select(*reversed(FLIGHT_COLUMNS)) \
        .write.option("header", True).csv(template.format(year=2004))
    got = read_flight_year_files(spark, template, [2004, 2003])
    want = type_flights(landed.where(F.col("Year").isin(2003, 2004)))
    assert got.columns == list(FLIGHT_COLUMNS)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_union_years_keeps_repeats(spark, small_dir):
    typed = type_flights(read_flights(spark, small_dir))
    y3 = typed.where(F.col("Year") == 2003)
    stacked = union_years([y3, y3.select(*reversed(typed.columns))])
    assert stacked.count() == 2 * y3.count()


def test_folder_with_mixed_header_orders_loads_by_name(spark, small_dir, scratch):
    landed = read_flights(spark, small_dir).na.fill("NA").limit(20).toPandas()
    folder = os.path.join(scratch, "mixed")
    os.makedirs(folder)
    landed.to_csv(os.path.join(folder, "a.csv"), index=False)
    landed[list(reversed(FLIGHT_COLUMNS))].to_csv(os.path.join(folder, "b.csv"), index=False)
    loaded, alone = read_flights_csv(spark, folder), read_flights_csv(spark, os.path.join(folder, "a.csv"))
    assert loaded.count() == 40 and loaded.exceptAll(alone.union(alone)).count() == 0
