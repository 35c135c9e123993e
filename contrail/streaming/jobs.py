"""Streaming flight ingest and continuously maintained delay reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.functions.clock import hhmm_difference
from contrail.functions.flags import is_completed
from contrail.functions.numbers import whole_int
from contrail.operators import cleaning
from contrail.operators.trips import clock_minutes
from contrail.operators.weather import join_origin_weather
from contrail.sources.flights import check_landed_files, read_flight_table
from contrail.streaming.sinks import read_running_aggregate, start_append, start_running_aggregate

ROUTE_KEYS = ["Origin", "Dest"]
DAY_KEYS = ["Origin", "Year", "Month", "DayofMonth"]
WEATHER_KEYS = ["Weather"]
AIRCRAFT_KEYS = ["TailNum"]


def start_flight_ingest(typed_stream: DataFrame, table: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Append each typed flight row to the Year-partitioned table exactly once. A
    file whose columns differ from the declared layout fails its batch."""
    def check(batch: DataFrame) -> DataFrame:
        files = [r[0] for r in batch.select("source_file").distinct().collect()]  # those of one batch
        check_landed_files(batch.sparkSession, files)
        return batch.drop("source_file")

    rows = typed_stream.withColumn("source_file", F.col("_metadata.file_path"))
    return start_append(rows, table, checkpoint, ["Year"], available_now, check)


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The streamed flight table in the declared column order."""
    return read_flight_table(spark, table)


def _gap(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "_etd",
        F.try_subtract(hhmm_difference(F.col("CRSArrTime"), F.col("CRSDepTime")), F.col("ActualElapsedTime")),
    )


def start_route_delay(typed_stream: DataFrame, path: str, checkpoint: str,
                      available_now: bool = True, **options) -> StreamingQuery:
    """Running count and sum of the elapsed-time gap per route."""
    rows = _gap(cleaning.completed_flights(typed_stream))
    measures = [F.count("_etd").alias("ETDC"), F.sum("_etd").alias("etd_sum")]
    return start_running_aggregate(rows, ROUTE_KEYS, measures, path, checkpoint, available_now, **options)


def read_route_delay(spark: SparkSession, path: str) -> DataFrame:
    """``Origin, Dest, ETDC, ETDM`` from the running totals."""
    t = read_running_aggregate(spark, path, ROUTE_KEYS)
    return t.select(
        *ROUTE_KEYS, F.col("ETDC").cast("bigint").alias("ETDC"),
        F.when(F.col("ETDC") > 0, F.col("etd_sum").cast("double") / F.col("ETDC")).alias("ETDM"),
    )


def start_airport_daily(typed_stream: DataFrame, path: str, checkpoint: str,
                        available_now: bool = True, **options) -> StreamingQuery:
    """Running daily operations totals per departure airport."""
    done = is_completed()
    dep = F.when(done, F.col("DepDelay"))
    arr = F.when(done, F.col("ArrDelay"))
    measures = [
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("Cancelled") == 1).alias("cancelled"),
        F.count_if(F.col("Diverted") == 1).alias("diverted"),
        F.count(dep).alias("dep_n"), F.sum(dep).alias("dep_sum"),
        F.count(arr).alias("arr_n"), F.sum(arr).alias("arr_sum"),
    ]
    return start_running_aggregate(typed_stream, DAY_KEYS, measures, path, checkpoint, available_now, **options)


def read_airport_daily(spark: SparkSession, path: str) -> DataFrame:
    """The daily operations summary from the running totals."""
    t = read_running_aggregate(spark, path, DAY_KEYS)
    return t.select(
        *DAY_KEYS, "flights", "cancelled", "diverted",
        F.when(F.col("dep_n") > 0, F.col("dep_sum").cast("double") / F.col("dep_n")).alias("avg_depdelay"),
        F.when(F.col("arr_n") > 0, F.col("arr_sum").cast("double") / F.col("arr_n")).alias("avg_arrdelay"),
    )


def start_origin_weather_impact(typed_stream: DataFrame, tokens: DataFrame, path: str, checkpoint: str,
                                available_now: bool = True, **options) -> StreamingQuery:
    """Running per-condition totals of weather-delayed flights under origin weather.

    A stream-static inner join against the stored condition tokens; the token
    side is re-read for each batch, so tokens stored later are picked up.
    """
    cleaned = cleaning.clean_analysis_flights(typed_stream)
    matched = join_origin_weather(cleaned, tokens)
    measures = [
        F.count("ElapsedTimeDelay").alias("etd_n"),
        F.sum("ElapsedTimeDelay").alias("etd_sum"),
        F.count(F.lit(1)).alias("Count"),
    ]
    return start_running_aggregate(matched, WEATHER_KEYS, measures, path, checkpoint, available_now, **options)


def read_origin_weather_impact(spark: SparkSession, path: str) -> DataFrame:
    """``Weather, ETDM, Count`` from the running totals, largest gap first."""
    t = read_running_aggregate(spark, path, WEATHER_KEYS)
    return t.select(
        "Weather",
        F.when(F.col("etd_n") > 0, F.col("etd_sum").cast("double") / F.col("etd_n")).alias("ETDM"),
        F.col("Count").cast("bigint").alias("Count"),
    ).orderBy(F.desc_nulls_last("ETDM"), F.asc("Weather"))


def start_aircraft_status(landed_stream: DataFrame, airports: DataFrame, path: str, checkpoint: str,
                          available_now: bool = True, **options) -> StreamingQuery:
    """Keep the latest landing of each known aircraft, in UTC.

    The state holds one landing for each aircraft. A later one replaces it; a record that
    arrives late, or again, doesn't.
    """
    offsets = airports.select(F.col("AirportCode").alias("Origin"), "utc_offset")
    landings = cleaning.completed_flights(landed_stream).where("TailNum NOT IN ('0', '000000')").join(offsets, "Origin")
    day = F.unix_date(F.make_date("Year", "Month", "DayofMonth")).cast("long")
    minutes = (day * 1440 + clock_minutes(F.col("CRSDepTime")) - F.col("utc_offset")
               + whole_int(F.col("DepDelay")) + whole_int(F.col("ActualElapsedTime")))
    landing = F.struct(
        F.timestamp_seconds(minutes * 60).alias("landed_at"), (-F.col("record_id")).alias("first_record"),  # of equally late ones
        F.col("Dest").alias("Airport"), whole_int(F.col("ArrDelay")).alias("ArrDelay"))
    return start_running_aggregate(landings.where(minutes.isNotNull()), AIRCRAFT_KEYS, [F.max(landing).alias("landing")],
                                   path, checkpoint, available_now, **options)


def read_aircraft_status(spark: SparkSession, path: str) -> DataFrame:
    """``TailNum, Airport, landed_at, ArrDelay, record_id`` of each aircraft's latest landing."""
    t = read_running_aggregate(spark, path, AIRCRAFT_KEYS)
    return t.select("TailNum", "landing.Airport", "landing.landed_at", "landing.ArrDelay", (-F.col("landing.first_record")).alias("record_id"))
