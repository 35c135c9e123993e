"""How many minutes a weather condition adds to arrival delay, from like flights.

Flights are alike if they share route, weekday and hour. Everything is computed from sums
per group of alike flights, condition and month, so no flight is paired with another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ALIKE = ["Origin", "Dest", "DayOfWeek", "hour"]
MONTH = ["Year", "Month"]


def _added(hit: Column, hit_sum: Column, n: Column, total: Column) -> Column:
    """``matched`` flights of a group and ``added``, the minutes by which they exceed the
    mean of the others: none if there are no others."""
    others = n - hit
    compared = (hit > 0) & (others > 0)
    return F.struct(F.when(compared, hit).otherwise(0).alias("matched"),
                    F.when(compared, hit_sum - hit * (total - hit_sum) / others).otherwise(0.0).alias("added"))


def matched_weather_effect(flights: DataFrame, conditions: DataFrame) -> DataFrame:
    """``Weather, hit, matched, effect, std_error`` of each condition at the departure
    airport. ``flights`` are typed and completed, ``conditions`` as of
    :func:`~contrail.operators.weather.daily_conditions`; flights without an arrival delay
    or without daily weather are left out.

    ``hit`` flights leave under the condition; those with alike flights without it are
    ``matched``. ``effect`` is by how much their delay exceeds the mean of these, on average.
    ``std_error`` is the jackknife's over months: the effect is computed again without each
    month. It is null if that leaves no matched flight for some month.
    """
    month = (F.col("Year") * 12 + F.col("Month")).alias("month")
    days = flights.where("ArrDelay IS NOT NULL").join(
        conditions.withColumnRenamed("AirportCode", "Origin"), ["Origin", *MONTH, "DayofMonth"]).select(
        "Origin", "Dest", "DayOfWeek", F.floor(F.col("CRSDepTime") / 100).alias("hour"), month, "conditions", "ArrDelay")
    # A null condition stands for all flights of a group.
    cells = days.withColumn("Weather", F.explode(F.array_append("conditions", F.lit(None).cast("string")))).groupBy(
        *ALIKE, "month", "Weather").agg(F.count("*").alias("n"), F.sum("ArrDelay").alias("total"))
    # From here on, the sums of a group stay together: for each condition its months, bounded
    # by the calendar, beside those of all flights.
    by_weather = cells.repartition(*ALIKE).groupBy(*ALIKE, "Weather").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"), F.collect_list(F.struct("month", "n", "total")).alias("months"))
    every = F.first(F.when(F.col("Weather").isNull(), F.struct("n", "total", "months")), ignorenulls=True).over(Window.partitionBy(*ALIKE))
    own = F.map_from_entries(F.transform("months", lambda m: F.struct(m["month"], F.struct(m["n"].alias("n"), m["total"].alias("total")))))
    # A month changes a group's sums only if the group has flights in it. No month: nothing is left out.
    nothing = F.struct(F.lit(None).cast("int").alias("month"), F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("total"))
    parts = by_weather.withColumn("every", every).where("Weather IS NOT NULL").select(
        "Weather", "n", "total", own.alias("own"), F.col("every.n").alias("all_n"), F.col("every.total").alias("all_total"),
        F.explode(F.array_append("every.months", nothing)).alias("out"))
    hits = lambda name: F.coalesce(F.try_element_at("own", F.col("out.month"))[name], F.lit(0))
    whole = _added(F.col("n"), F.col("total"), F.col("all_n"), F.col("all_total"))
    rest = _added(F.col("n") - hits("n"), F.col("total") - hits("total"), F.col("all_n") - F.col("out.n"), F.col("all_total") - F.col("out.total"))
    change = lambda name: F.sum(rest[name] - F.when(F.col("out.month").isNull(), 0).otherwise(whole[name])).alias(name)
    sums = parts.groupBy("Weather", F.col("out.month").alias("month")).agg(F.sum("n").alias("n"), change("matched"), change("added"))
    total = lambda name: F.sum(F.when(F.col("month").isNull(), F.col(name)))
    totals = sums.groupBy("Weather").agg(
        total("n").alias("hit"), total("matched").alias("matched"), total("added").alias("added"),
        F.collect_list(F.when(F.col("month").isNotNull(), F.struct("matched", "added"))).alias("changes"))  # one item for a month
    n_months = F.lit(days.select("month").distinct().count())
    effect = F.col("added") / F.col("matched")
    left = F.transform("changes", lambda c: F.try_divide(F.col("added") + c["added"], F.col("matched") + c["matched"]))
    # Months without any flight of a condition's groups leave its effect as it is.
    estimates = F.concat("estimates", F.array_repeat("effect", (n_months - F.size("estimates")).cast("int")))
    mean = lambda values: F.aggregate(values, F.lit(0.0), lambda total, x: total + x) / n_months
    spread = F.aggregate("estimates", F.lit(0.0), lambda total, x: total + (x - F.col("mean")) * (x - F.col("mean")))
    return (
        totals.where("matched > 0")
        .select("Weather", "hit", "matched", effect.alias("effect"), left.alias("estimates"))
        .withColumn("estimates", estimates).withColumn("mean", mean(F.col("estimates")))
        .select("Weather", "hit", "matched", "effect",
                F.sqrt((n_months - 1) / n_months * spread).alias("std_error"))
    )
