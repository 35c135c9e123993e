"""The daily weather as a calendar without gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_AGE = 2


def fill_missing_weather(daily: DataFrame, max_age: int = MAX_AGE) -> DataFrame:
    """``AirportCode, Year, Month, DayOfMonth, Weather, age``: every day from an airport's
    first listed one to its last. An unlisted day takes the latest of the ``max_age`` days
    before it, ``age`` days earlier; without any, both are null. A day listed without
    weather text counts as listed. Rows without a real date are left out.

    Winter listings carry the year they end in, so December days get the year before.
    Every listed day offers itself to the days after it, and each day takes the nearest
    offer, so nothing has to be sorted by airport.
    """
    year = F.when(F.col("Month") == 12, F.col("Year") - 1).otherwise(F.col("Year"))
    date = F.try_to_date(F.format_string("%04d-%02d-%02d", year, "Month", "DayOfMonth"), "yyyy-MM-dd")
    listed = daily.select("AirportCode", date.alias("listed"), "Weather").where("listed IS NOT NULL")
    span = listed.groupBy("AirportCode").agg(F.min("listed").alias("first"), F.max("listed").alias("last"))
    days = span.select("AirportCode", F.explode(F.sequence("first", "last")).alias("date"))
    offers = listed.select("AirportCode", "Weather", F.explode(F.sequence(F.lit(0), F.lit(max_age))).alias("age"), "listed").select(
        "AirportCode", F.date_add("listed", F.col("age")).alias("date"), F.struct("age", "Weather").alias("offer"))
    nearest = offers.groupBy("AirportCode", "date").agg(F.min("offer").alias("offer"))
    return days.join(nearest, ["AirportCode", "date"], "left").select(
        "AirportCode", F.year("date").alias("Year"), F.month("date").alias("Month"), F.dayofmonth("date").alias("DayOfMonth"),
        "offer.Weather", "offer.age")
