"""Lasting changes of a route's delay: monthly means cut into segments.

Spark reduces the flights to one mean for each route and month, so a route's series is as
long as the calendar, whatever its traffic. Each series is cut on its own.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Months of the shortest segment, and what a segment costs in variances times ln(months).
LEAST_MONTHS, PENALTY = 6, 3.0
#: Costs this near to one another are equal.
EQUAL = 1e-6


def segment_starts(values: np.ndarray, least: int = LEAST_MONTHS, penalty: float = PENALTY) -> list[int]:
    """Where the segments of the cheapest cut start.

    A cut costs the squared distances of all values from their segment's mean, and for
    each segment ``penalty`` times the variance of all values times the logarithm of their
    number. Of equally cheap cuts, the one with fewest segments is taken, then the one
    with the earliest breaks.
    """
    n = len(values)
    if n < 2 * least:
        return [0]
    values = np.asarray(values, np.float64) - np.mean(values)
    each = penalty * np.mean(values**2) * np.log(n)
    total, squares = (np.append(0, np.cumsum(x)) for x in (values, values**2))
    start, end = np.arange(n + 1)[:, None], np.arange(n + 1)[None, :]
    with np.errstate(all="ignore"):
        cost = squares[end] - squares[start] - (total[end] - total[start]) ** 2 / (end - start)
    cost = np.where(end - start >= least, np.maximum(cost, 0), np.inf) + each

    # rest[k][i]: the least cost of the values from i on in k + 1 segments.
    rest = [cost[:, n]]
    for _ in range(n // least - 1):
        rest.append((cost + rest[-1]).min(axis=1))
    most = min(r[0] for r in rest) + EQUAL
    left = next(k for k, r in enumerate(rest) if r[0] <= most)
    starts, spent = [0], 0.0
    while left:
        left -= 1
        after = spent + cost[starts[-1]] + rest[left]
        here = int(np.argmax(after <= max(most, after.min())))  # the first that still leads to a cheapest cut
        spent += cost[starts[-1], here]
        starts.append(here)
    return starts


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _starts(series: pd.Series) -> pd.Series:
    return series.map(segment_starts)


def route_delay_breaks(flights: DataFrame) -> DataFrame:
    """``Origin, Dest, Year, Month, months, avg_arrdelay``: the segments of each route's
    monthly mean arrival delay, each with its first month, its number of months and the
    unweighted mean of their values.

    ``flights`` are completed ones. Those without an arrival delay are left out, and so
    are months without any. Repeated rows count. A series of less than twelve months stays
    whole.
    """
    monthly = flights.where("ArrDelay IS NOT NULL").groupBy("Origin", "Dest", "Year", "Month").agg(F.avg("ArrDelay").alias("delay"))
    series = monthly.groupBy("Origin", "Dest").agg(F.array_sort(F.collect_list(F.struct("Year", "Month", "delay"))).alias("series"))
    cut = series.withColumn("starts", _starts(F.col("series.delay")))
    ends = F.concat(F.slice("starts", 2, F.size("starts")), F.array(F.size("series")))
    segment = F.slice("series", F.col("at.start") + 1, F.col("at.end") - F.col("at.start"))
    return cut.select("Origin", "Dest", "series", F.explode(F.arrays_zip(F.col("starts").alias("start"), ends.alias("end"))).alias("at")).select(
        "Origin", "Dest", segment.alias("segment")).select(
        "Origin", "Dest", F.col("segment")[0]["Year"].alias("Year"), F.col("segment")[0]["Month"].alias("Month"), F.size("segment").alias("months"),
        (F.aggregate("segment.delay", F.lit(0.0), lambda a, b: a + b) / F.size("segment")).alias("avg_arrdelay"))
