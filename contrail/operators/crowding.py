"""How departure delay changes with the number of other departures around the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.flags import is_completed
from contrail.operators.trips import clock_minutes

WINDOW_MINUTES = 30
DAY_MINUTES = 1440


def departure_crowding(flights: DataFrame, window: int = WINDOW_MINUTES) -> DataFrame:
    """``Origin, crowd, flights, avg_depdelay`` of typed flights. A flight's ``crowd`` is the
    number of others from its airport that are planned to leave at most ``window`` minutes
    before or after it, cancelled and diverted ones included. The mean is over completed
    flights with a known delay. Every row is a flight.

    Flights are counted per airport and minute first. Each day's minutes are then one
    group, together with those of its neighbours that are within the window, so groups are
    bounded however busy an airport is, and pairs of flights are never formed.
    """
    day = F.datediff(F.make_date("Year", "Month", "DayofMonth"), F.lit("1970-01-01").cast("date")).cast("long")
    delay = F.when(is_completed(), F.col("DepDelay"))
    minutes = flights.groupBy(
        "Origin", (day * DAY_MINUTES + clock_minutes(F.col("CRSDepTime"))).alias("minute")).agg(
        F.count("*").alias("flights"), F.count(delay).alias("known"), F.sum(delay).alias("delay"))
    own = F.floor(F.col("minute") / DAY_MINUTES)
    first, last = F.floor((F.col("minute") - window) / DAY_MINUTES), F.floor((F.col("minute") + window) / DAY_MINUTES)
    near = Window.partitionBy("Origin", "day").orderBy("minute").rangeBetween(-window, window)
    return (
        minutes.withColumn("own", own).withColumn("day", F.explode(F.sequence(first, last)))
        .withColumn("crowd", F.sum("flights").over(near) - 1).where("day = own")
        .groupBy("Origin", "crowd").agg(F.sum("flights").alias("flights"), F.try_divide(F.sum("delay"), F.sum("known")).alias("avg_depdelay"))
    )
