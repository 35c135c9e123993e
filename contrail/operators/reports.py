"""Delay reports over cleaned flights.

Each report is one hash aggregation (partial per partition, then final after
a shuffle on the group key), so even a key holding a third of all rows is
combined map-side before it moves. Count-and-mean pairs are computed in a
single ``agg`` instead of joining two aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.flags import is_completed
from contrail.operators.cleaning import late_flights
from contrail.operators.hubs import top_origins
from contrail.schemas import CAUSES


def _mean_delays(df: DataFrame, key: str, arr_name: str, dep_name: str) -> DataFrame:
    return df.groupBy(key).agg(
        F.avg("ArrDelay").alias(arr_name), F.avg("DepDelay").alias(dep_name)
    )


def delay_by_day(df: DataFrame) -> DataFrame:
    """Mean arrival and departure delay per day of the month."""
    return _mean_delays(df, "DayofMonth", "avg_arrdelay", "avg_depdelay")


def delay_by_month(df: DataFrame) -> DataFrame:
    """Mean arrival and departure delay per month."""
    return _mean_delays(df, "Month", "avg_arrdelay", "avg_depdelay")


def delay_by_weekday(df: DataFrame) -> DataFrame:
    """Mean arrival and departure delay per day of the week."""
    return _mean_delays(df, "DayOfWeek", "avg_arrdelay", "avg_depdelay")


def delay_by_carrier(df: DataFrame) -> DataFrame:
    """Mean arrival and departure delay per carrier."""
    return _mean_delays(df, "UniqueCarrier", "arrdelay_avg", "depdelay_avg")


def origin_arrival_stats(df: DataFrame) -> DataFrame:
    """Mean, largest and smallest arrival delay per departure airport (as numbers)."""
    return df.groupBy("Origin").agg(
        F.avg("ArrDelay").alias("avg_arrdelay"),
        F.max("ArrDelay").alias("max_arrdelay"),
        F.min("ArrDelay").alias("min_arrdelay"),
    )


def dest_departure_stats(df: DataFrame) -> DataFrame:
    """Mean, largest and smallest departure delay per arrival airport (as numbers)."""
    return df.groupBy("Dest").agg(
        F.avg("DepDelay").alias("avg_depdelay"),
        F.max("DepDelay").alias("max_depdelay"),
        F.min("DepDelay").alias("min_depdelay"),
    )


def route_elapsed_delay(cleaned: DataFrame) -> DataFrame:
    """``ETDM``, the mean ``ElapsedTimeDelay``, per directed route."""
    return cleaned.groupBy("Origin", "Dest").agg(F.avg("ElapsedTimeDelay").alias("ETDM"))


def _volume_delay(cleaned: DataFrame, side: str) -> DataFrame:
    return (
        cleaned.groupBy(side)
        .agg(F.count("ElapsedTimeDelay").alias("ETDC"), F.avg("ElapsedTimeDelay").alias("ETDM"))
        .orderBy("ETDC", side)
    )


def origin_volume_delay(cleaned: DataFrame) -> DataFrame:
    """``ETDC`` (non-null gaps) and ``ETDM`` per departure airport, smallest counts first."""
    return _volume_delay(cleaned, "Origin")


def dest_volume_delay(cleaned: DataFrame) -> DataFrame:
    """``ETDC`` and ``ETDM`` per arrival airport, smallest counts first."""
    return _volume_delay(cleaned, "Dest")


def route_delay_by_year(cleaned: DataFrame) -> DataFrame:
    """``ETDC`` and ``ETDM`` per year and directed route."""
    return cleaned.groupBy("Year", "Origin", "Dest").agg(
        F.count("ElapsedTimeDelay").alias("ETDC"), F.avg("ElapsedTimeDelay").alias("ETDM")
    )


def late_arrival_mean(df: DataFrame) -> DataFrame:
    """``delarr``, the mean positive ``ArrDelay``, per destination, ascending."""
    return (
        late_flights(df, "ArrDelay")
        .groupBy("Dest").agg(F.avg("ArrDelay").alias("delarr"))
        .orderBy("delarr", "Dest")
    )


def late_departure_mean(df: DataFrame) -> DataFrame:
    """``deldep``, the mean positive ``DepDelay``, per origin, ascending."""
    return (
        late_flights(df, "DepDelay")
        .groupBy("Origin").agg(F.avg("DepDelay").alias("deldep"))
        .orderBy("deldep", "Origin")
    )


def _cause_avgs(nonzero: bool) -> list[Column]:
    out = []
    for c in CAUSES:
        value = F.nullif(F.col(c), F.lit(0)) if nonzero else F.col(c)
        out.append(F.avg(value).alias(f"avg_{c}"))
    return out


def cause_means(filled: DataFrame) -> DataFrame:
    """One row: the mean of each cause column as given (missing already filled with 0)."""
    return filled.agg(*_cause_avgs(nonzero=False))


def cause_means_nonzero(df: DataFrame) -> DataFrame:
    """One row: each cause averaged over only the rows where it is non-zero."""
    return df.agg(*_cause_avgs(nonzero=True))


def route_cause_means(df: DataFrame) -> DataFrame:
    """Per route: ``flights`` and each cause's mean where it applied (non-zero)."""
    return df.groupBy("Origin", "Dest").agg(
        F.count(F.lit(1)).alias("flights"), *_cause_avgs(nonzero=True)
    )


def origin_cause_means(df: DataFrame) -> DataFrame:
    """Per departure airport: ``flights`` and each cause's mean where it applied."""
    return df.groupBy("Origin").agg(F.count(F.lit(1)).alias("flights"), *_cause_avgs(nonzero=True))


def airport_daily_delays(flights: DataFrame) -> DataFrame:
    """Daily operations per departure airport over all flights.

    ``flights`` counts rows, ``cancelled`` and ``diverted`` the flagged ones;
    the mean delays cover completed rows only.
    """
    done = is_completed()
    return flights.groupBy("Origin", "Year", "Month", "DayofMonth").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("Cancelled") == 1).alias("cancelled"),
        F.count_if(F.col("Diverted") == 1).alias("diverted"),
        F.avg(F.when(done, F.col("DepDelay"))).alias("avg_depdelay"),
        F.avg(F.when(done, F.col("ArrDelay"))).alias("avg_arrdelay"),
    )


def carrier_month_delays(completed: DataFrame) -> DataFrame:
    """Completed flights and mean delays per carrier and month."""
    return completed.groupBy("UniqueCarrier", "Year", "Month").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg("ArrDelay").alias("avg_arrdelay"),
        F.avg("DepDelay").alias("avg_depdelay"),
    )


def route_delay_matrix(cleaned: DataFrame, n: int = 10) -> DataFrame:
    """Route ``ETDM`` between the ``n`` busiest departure airports, as a matrix.

    One row per hub (``Origin``, ``origin_rank``) and one column ``to_k`` per
    hub rank k. The pivot values are the fixed ranks 1..n, so no extra job
    collects the distinct destinations; the hub table is at most n rows.
    """
    ranks = top_origins(cleaned, n).select(F.col("Origin").alias("hub"), F.col("rank"))
    small = F.broadcast(ranks)
    origin_side = small.select(F.col("hub").alias("Origin"), F.col("rank").alias("origin_rank"))
    dest_side = small.select(F.col("hub").alias("Dest"), F.col("rank").alias("dest_rank"))
    pairs = cleaned.select("Origin", "Dest", "ElapsedTimeDelay").join(
        F.broadcast(origin_side), "Origin"
    ).join(F.broadcast(dest_side), "Dest")
    matrix = (
        pairs.groupBy("Origin", "origin_rank")
        .pivot("dest_rank", list(range(1, n + 1)))
        .agg(F.avg("ElapsedTimeDelay"))
    )
    renamed = matrix.select(
        "Origin", *[F.col(str(k)).alias(f"to_{k}") for k in range(1, n + 1)]
    )
    return (
        origin_side.join(renamed, "Origin", "left")
        .select("Origin", F.col("origin_rank").cast("int").alias("origin_rank"),
                *[f"to_{k}" for k in range(1, n + 1)])
        .orderBy("origin_rank")
    )


def join_summaries(left: DataFrame, right: DataFrame, key: str | list[str]) -> DataFrame:
    """Join two summaries on their group key, keeping a single key column."""
    return left.join(right, key, "inner")


def order_report(df: DataFrame, by: str, descending: bool = False) -> DataFrame:
    """Sort a report on one measure, breaking ties by the remaining text keys."""
    keys = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string" and f.name != by]
    first = F.desc_nulls_last(by) if descending else F.asc(by)
    return df.orderBy(first, *keys)


def first_rows(df: DataFrame, order_by: list[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in a stated order (a repeatable preview)."""
    return df.orderBy(*order_by).limit(n)


def delay_by_hour(completed: DataFrame) -> DataFrame:
    """Completed flights and mean delays per scheduled departure hour.

    The hour is ``CRSDepTime div 100`` of the HHMM clock (a 2400 departure
    counts as hour 24), the hourly refinement of the four time-of-day bands.
    """
    hour = (F.col("CRSDepTime") / 100).cast("int")
    return completed.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg("ArrDelay").alias("avg_arrdelay"),
        F.avg("DepDelay").alias("avg_depdelay"),
    )


# Tail numbers that mean "aircraft unknown".
UNKNOWN_TAIL_NUMBERS = ("0", "000000")


def aircraft_utilisation(completed: DataFrame) -> DataFrame:
    """Per aircraft: completed flights, distinct routes and flying days, and
    mean arrival and departure delay.

    Unknown tail numbers (NULL, ``0``, ``000000``) form one row with a NULL
    ``TailNum``. That row can hold a large share of all flights; the distinct
    counts are computed by Spark's two-phase distinct aggregation (first per
    aircraft and route or day, combined per partition), so it is never
    gathered in one task.
    """
    known = F.when(~F.col("TailNum").isin(*UNKNOWN_TAIL_NUMBERS), F.col("TailNum"))
    return completed.groupBy(known.alias("TailNum")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_distinct("Origin", "Dest").alias("routes"),
        F.count_distinct("Year", "Month", "DayofMonth").alias("days"),
        F.avg("ArrDelay").alias("avg_arrdelay"),
        F.avg("DepDelay").alias("avg_depdelay"),
    )
