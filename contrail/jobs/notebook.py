"""The whole multi-year delay analysis as one job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.jobs.weather import tokens
from contrail.plans.notebook import clean_for_notebook, long_table, notebook_reports, notebook_years
from contrail.session import run_dir
from contrail.sources.flights import read_flight_years, read_typed_flights


def delay_report_notebook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report of the analysis years, in the long layout
    ``report, group_key, measure, value``.

    The landed records are read once with the year filter pushed into the
    scan, cleaned once and stored; all reports read that copy.
    """
    flights = read_typed_flights(spark, tables_dir).where(F.col("Year").isin(notebook_years()))
    analysis = clean_for_notebook(flights, f"{run_dir(spark, 'notebook')}/flights")
    return long_table(notebook_reports(analysis, tokens(spark, tables_dir)))


def delay_report_notebook_from_table(spark: SparkSession, table: str, tables_dir: str) -> DataFrame:
    """The same analysis over an ingested, Year-partitioned flight table: only
    the analysis years' partitions are listed and read."""
    analysis = clean_for_notebook(read_flight_years(spark, table, notebook_years()),
                                  f"{run_dir(spark, 'notebook')}/flights")
    return long_table(notebook_reports(analysis, tokens(spark, tables_dir)))
