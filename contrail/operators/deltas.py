"""What a corrected delivery of records changes, and summaries brought up to date from
the changes alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.flags import is_completed

ROUTE_MONTH = ["Year", "Month", "Origin", "Dest"]
#: Sums that can be added to and taken from; means are derived from them.
ROUTE_SUMS = ["flights", "completed", "arrived", "arrdelay_sum"]


def compared_records(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """The distinct records of both, with all columns of ``stored``, ``change``: copies
    delivered minus copies stored, and ``copies``, those delivered. Missing values are equal.

    Copies are summed before they are shuffled, so a record that fills a third of a
    delivery is as cheap as any other. Deliveries that are dealt out alike aren't shuffled.
    """
    sides = [side.withColumns({"change": F.lit(sign), "copies": F.lit(copies)}) for side, sign, copies in ((stored, -1, 0), (delivered, 1, 1))]
    return sides[0].unionByName(sides[1]).groupBy(*stored.columns).agg(F.sum("change").alias("change"), F.sum("copies").alias("copies"))


def delivery_changes(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """The records of :func:`compared_records` whose number of copies differs, with ``change``."""
    return compared_records(stored, delivered).where("change <> 0").drop("copies")


def route_month_sums(flights: DataFrame, copies: Column | int = 1) -> DataFrame:
    """``flights``, ``completed``, ``arrived`` (completed, with a known arrival delay) and
    ``arrdelay_sum`` per month and route of typed flights, each counted ``copies`` times."""
    n = F.lit(copies) if isinstance(copies, int) else copies
    arrived = is_completed() & F.col("ArrDelay").isNotNull()
    total = lambda c: F.sum(c).cast("bigint")
    return flights.groupBy(*ROUTE_MONTH).agg(
        total(n).alias("flights"), total(F.when(is_completed(), n).otherwise(0)).alias("completed"),
        total(F.when(arrived, n).otherwise(0)).alias("arrived"),
        total(F.when(arrived, n * F.col("ArrDelay")).otherwise(0)).alias("arrdelay_sum"))


def amended_sums(sums: DataFrame, changes: DataFrame) -> DataFrame:
    """Stored :func:`route_month_sums` after typed ``changes`` with their ``change``. Routes
    without any flight left are gone."""
    return sums.unionByName(route_month_sums(changes, F.col("change"))).groupBy(*ROUTE_MONTH).agg(
        *(F.sum(c).cast("bigint").alias(c) for c in ROUTE_SUMS)).where("flights <> 0")
