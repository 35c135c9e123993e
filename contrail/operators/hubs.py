"""Airport traffic, the busiest airports and the hub network.

The hub list is a top-n of a grouped count: a partial (map-side) count per
airport, one small shuffle of at most one row per airport and partition, and
a ``TakeOrderedAndProject``. It stays lazy (no collect to the driver) and is
at most ``n`` rows, so broadcasting it into the semi joins is bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.flags import is_completed


def _busiest(df: DataFrame, side: str, count_name: str, n: int) -> DataFrame:
    counts = df.groupBy(side).agg(F.count(F.lit(1)).alias(count_name))
    top = counts.orderBy(F.desc(count_name), F.asc(side)).limit(n)
    # The window runs over at most n rows, after the limit.
    order = Window.orderBy(F.desc(count_name), F.asc(side))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), side, count_name)


def top_origins(completed: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` busiest departure airports: ``rank, Origin, origin_cnt``; ties by code."""
    return _busiest(completed, "Origin", "origin_cnt", n)


def top_destinations(completed: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` busiest arrival airports: ``rank, Dest, dest_cnt``; ties by code."""
    return _busiest(completed, "Dest", "dest_cnt", n)


def airport_traffic(completed: DataFrame) -> DataFrame:
    """Completed departures and arrivals per airport code.

    Origins and destinations are stacked into one column and counted in a
    single aggregation, so the flights are read once.
    """
    ends = completed.select(
        F.explode(
            F.array(
                F.struct(F.col("Origin").alias("airport"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
                F.struct(F.col("Dest").alias("airport"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
            )
        ).alias("e")
    )
    return ends.groupBy(F.col("e.airport").alias("airport")).agg(
        F.sum("e.dep").cast("bigint").alias("origin_cnt"),
        F.sum("e.arr").cast("bigint").alias("dest_cnt"),
    )


def hub_airports(completed: DataFrame, n: int = 10) -> DataFrame:
    """One-column ``hub`` table of the ``n`` busiest departure airports."""
    return top_origins(completed, n).select(F.col("Origin").alias("hub"))


def hub_network(df: DataFrame, n: int = 10, hubs: DataFrame | None = None) -> DataFrame:
    """Flights whose origin and destination are both among the ``n`` hubs.

    Hubs are ranked over the completed rows of ``df`` unless ``hubs`` (a
    ``hub`` column) is given. Two broadcast semi joins keep ``df``'s columns
    in their original order.
    """
    if hubs is None:
        hubs = hub_airports(df.where(is_completed()), n)
    small = F.broadcast(hubs.select("hub"))
    out = df.join(small, df["Origin"] == small["hub"], "left_semi")
    return out.join(small, out["Dest"] == small["hub"], "left_semi")
