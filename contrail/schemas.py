"""Declared layouts of the flight and weather tables.

Schemas are declared, never inferred: one ``NA`` in a CSV column would make an
inferred numeric column text, and a reordered header would shift values.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 29 columns of the public airline on-time layout, in file order.
FLIGHT_COLUMNS: tuple[str, ...] = (
    "Year", "Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSDepTime",
    "ArrTime", "CRSArrTime", "UniqueCarrier", "FlightNum", "TailNum",
    "ActualElapsedTime", "CRSElapsedTime", "AirTime", "ArrDelay", "DepDelay",
    "Origin", "Dest", "Distance", "TaxiIn", "TaxiOut", "Cancelled",
    "CancellationCode", "Diverted", "CarrierDelay", "WeatherDelay",
    "NASDelay", "SecurityDelay", "LateAircraftDelay",
)

# Columns that stay text after typing; every other flight column is an int.
FLIGHT_TEXT_COLUMNS: frozenset[str] = frozenset(
    {"UniqueCarrier", "TailNum", "Origin", "Dest", "CancellationCode"}
)

# Minutes attributed to each delay cause.
CAUSES: tuple[str, ...] = (
    "CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay",
)

# Clock columns holding HHMM local times.
CLOCK_COLUMNS: tuple[str, ...] = ("DepTime", "ArrTime", "CRSDepTime", "CRSArrTime")

# Landed columns that the yearly CSV files can write as ``NA`` and that
# therefore arrive as text.
LANDED_TEXT_NUMBER_COLUMNS: tuple[str, ...] = (
    "DepTime", "ArrTime", "ActualElapsedTime", "CRSElapsedTime", "AirTime",
    "ArrDelay", "DepDelay", "TaxiIn", "TaxiOut",
) + CAUSES

TYPED_FLIGHT_SCHEMA = T.StructType(
    [
        T.StructField(c, T.StringType() if c in FLIGHT_TEXT_COLUMNS else T.IntegerType(), True)
        for c in FLIGHT_COLUMNS
    ]
)

LANDED_FLIGHT_SCHEMA = T.StructType(
    [
        T.StructField(
            c,
            T.StringType()
            if c in FLIGHT_TEXT_COLUMNS or c in LANDED_TEXT_NUMBER_COLUMNS
            else T.IntegerType(),
            True,
        )
        for c in FLIGHT_COLUMNS
    ]
)

# Flights of followed aircraft: each landed record has a key.
LANDED_FLEET_SCHEMA = T.StructType([T.StructField("record_id", T.LongType(), True), *LANDED_FLIGHT_SCHEMA.fields])

WEATHER_DAILY_SCHEMA = T.StructType(
    [
        T.StructField("Year", T.IntegerType(), True),
        T.StructField("Month", T.IntegerType(), True),
        T.StructField("DayOfMonth", T.IntegerType(), True),
        T.StructField("DayOfWeek", T.IntegerType(), True),
        T.StructField("AirportCode", T.StringType(), True),
        T.StructField("Weather", T.StringType(), True),
    ]
)

WEATHER_RECORD_COLUMNS: tuple[str, ...] = ("Year", "DateText", "AirportCode", "Weather")
