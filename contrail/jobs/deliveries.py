"""A stored flight table with a monthly route summary, kept up to date by deliveries.

Each delivery replaces whole years. Its flights and their summary are written to
folders of their own; then a small list of years is stored that names the folder of
each. Readers follow the newest complete list, so a delivery counts as a whole or,
if it fails midway, not at all.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from contrail.operators.deltas import ROUTE_MONTH, amended_sums, compared_records, route_month_sums
from contrail.schemas import FLIGHT_COLUMNS, TYPED_FLIGHT_SCHEMA
from contrail.sources.flights import check_flight_layout, read_flight_table, type_flights, typed_columns, write_flight_table
from contrail.sources.tables import newest_version, next_version

#: Flights that one task sums up, on average: each can be the only one of its route and month.
ROWS_SUMMED = 250_000
YEARS_SCHEMA = "Year int, folder string"
SUMS_SCHEMA = "Year int, Month int, Origin string, Dest string, flights bigint, completed bigint, arrived bigint, arrdelay_sum bigint"


def _with_means(sums: DataFrame) -> DataFrame:
    return sums.select(*ROUTE_MONTH, "flights", "completed", F.try_divide("arrdelay_sum", "arrived").alias("avg_arrdelay"))


def summarise_routes(flights: DataFrame) -> DataFrame:
    """Flights, completed flights and their mean arrival delay per month and route."""
    return _with_means(route_month_sums(flights))


def _years(spark: SparkSession, target: str) -> dict[int, str]:
    """The folder that holds each stored year."""
    version = newest_version(spark, f"{target}/years")
    if not version:
        return {}
    return {r["Year"]: r["folder"] for r in spark.read.schema(YEARS_SCHEMA).parquet(f"{target}/years/version={version}").collect()}


def _publish(spark: SparkSession, target: str, folder: str, years: list[int]) -> None:
    """Let readers find these years in ``folder`` from now on."""
    placed = _years(spark, target) | dict.fromkeys(years, folder)
    version = next_version(spark, f"{target}/years")
    spark.createDataFrame(sorted(placed.items()), YEARS_SCHEMA).coalesce(1).write.parquet(f"{target}/years/version={version}")


def _refuse_yearless(flights: DataFrame) -> None:
    if not flights.where("Year IS NULL").isEmpty():
        raise ValueError("delivery refused: it has flights without a readable Year")


def deliver_flights(landed: DataFrame, target: str) -> None:
    """Replace the years of ``landed``, flights in the public layout, in the table at
    ``target``. Other years stay; the same delivery again changes nothing. A delivery
    with a flight of no year is refused. One delivery at a time may write to a table."""
    spark, folder, flights = landed.sparkSession, uuid.uuid4().hex, type_flights(landed)
    _refuse_yearless(flights)
    write_flight_table(flights, f"{target}/flights/{folder}")
    # Read by the year folders just written: no files, no years.
    flights = read_flight_table(spark, f"{target}/flights/{folder}")
    # Dealt out by what they are summed by, so a task's groups don't grow with the delivery.
    dealt = flights.select(*ROUTE_MONTH, "Cancelled", "Diverted", "ArrDelay").repartition(-(-flights.count() // ROWS_SUMMED) or 1, *ROUTE_MONTH)
    route_month_sums(dealt).write.parquet(f"{target}/summary/{folder}")
    delivered = spark.read.schema(SUMS_SCHEMA).parquet(f"{target}/summary/{folder}").select("Year").distinct().collect()
    _publish(spark, target, folder, [r["Year"] for r in delivered])


def correct_flights(stored: DataFrame, corrected: DataFrame, target: str) -> DataFrame:
    """Bring the table at ``target``, which holds the landed flights ``stored``, to those of
    ``corrected`` and return the records that were added and removed.

    The changes are kept in the table's ``changes`` folder. Only years with changes are
    written again, and their summary comes from the stored one and the changes, not from
    the flights. Equal deliveries write nothing but an empty list of changes. Both are
    compared once: what is written comes from the kept comparison.
    """
    spark, folder = stored.sparkSession, uuid.uuid4().hex
    for landed in (stored, corrected):
        check_flight_layout(landed)
        _refuse_yearless(type_flights(landed))
    columns = [F.col(c) for c in FLIGHT_COLUMNS]
    compared = compared_records(stored.select(*columns), corrected.select(*columns)).persist(StorageLevel.DISK_ONLY)
    compared.where("change <> 0").drop("copies").write.parquet(f"{target}/changes/{folder}")
    changes = spark.read.parquet(f"{target}/changes/{folder}")
    years = [r["Year"] for r in changes.select("Year").distinct().collect()]  # a year is a few bytes
    if years:
        copies = compared.where(F.col("Year").isin(years) & (F.col("copies") > 0)).withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        write_flight_table(type_flights(copies.select(*columns)), f"{target}/flights/{folder}")
        typed = changes.select("change", *(c.alias(n) for n, c in typed_columns(changes).items()))
        amended_sums(_stored_sums(spark, target).where(F.col("Year").isin(years)), typed).write.parquet(f"{target}/summary/{folder}")
        _publish(spark, target, folder, years)
    compared.unpersist()
    return changes


def _stored(spark: SparkSession, target: str, kind: str, read, schema) -> DataFrame:
    """The current years of one kind of folder, each folder scanned once."""
    years = _years(spark, target)
    parts = [read(f"{target}/{kind}/{folder}").where(F.col("Year").isin([y for y, f in years.items() if f == folder]))
             for folder in sorted(set(years.values()))]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def stored_flights(spark: SparkSession, target: str) -> DataFrame:
    """All flights of the table at ``target``, typed."""
    return _stored(spark, target, "flights", lambda path: read_flight_table(spark, path), TYPED_FLIGHT_SCHEMA)


def _stored_sums(spark: SparkSession, target: str) -> DataFrame:
    return _stored(spark, target, "summary", spark.read.schema(SUMS_SCHEMA).parquet, SUMS_SCHEMA)


def stored_route_summary(spark: SparkSession, target: str) -> DataFrame:
    """The monthly route summary stored with the table at ``target``."""
    return _with_means(_stored_sums(spark, target))
