"""Flight records whose values contradict each other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.numbers import whole_int
from contrail.operators.trips import clock_minutes
from contrail.schemas import CAUSES


#: Columns whose text is read as a number.
NUMBERS = ("CRSDepTime", "DepTime", "DepDelay", "ArrDelay", "ActualElapsedTime", "CRSElapsedTime", "AirTime", "TaxiIn", "TaxiOut", *CAUSES)


def _contradictions() -> dict[str, Column]:
    """Rules by name; each is true if a flight breaks it. ``number_...`` holds a column's
    number, null if it is unreadable; rules that compare numbers then hold."""
    number = lambda name: F.col(f"number_{name}")
    total = lambda *names: reduce(lambda a, b: a + b, map(number, names))

    def clock(name: str) -> Column:
        """Minutes after midnight; null for what is no time of day."""
        value = number(name)
        return F.when(value.between(0, 2400) & (value % 100 < 60), clock_minutes(value) % 1440)

    date = F.try_to_date(F.format_string("%04d-%02d-%02d", "Year", "Month", "DayofMonth"), "yyyy-MM-dd")
    return {
        "weekday": ~F.col("DayOfWeek").eqNullSafe(F.weekday(date) + 1),
        "status": (F.col("Cancelled") == 1) & number("ActualElapsedTime").isNotNull(),
        "negative": reduce(lambda a, b: a | b, (F.coalesce(number(c) < 0, F.lit(False))
                                                for c in ("ActualElapsedTime", "AirTime", "TaxiIn", "TaxiOut"))),
        "duration": total("AirTime", "TaxiIn", "TaxiOut") != number("ActualElapsedTime"),
        "delay": number("ArrDelay") - number("DepDelay") != number("ActualElapsedTime") - number("CRSElapsedTime"),
        "clock": F.pmod(clock("CRSDepTime") + number("DepDelay"), F.lit(1440)) != clock("DepTime"),
        "causes": total(*CAUSES) != number("ArrDelay"),
    }


def with_reasons(flights: DataFrame) -> DataFrame:
    """Landed flights with ``reasons``, the names of the rules that each breaks."""
    # Each text is read once, however many rules need its number.
    read = flights.select("*", *(whole_int(F.col(c)).cast("long").alias(f"number_{c}") for c in NUMBERS))
    broken = [F.when(F.coalesce(rule, F.lit(False)), F.lit(name)) for name, rule in _contradictions().items()]
    return read.select(*flights.columns, F.array_compact(F.array(*broken)).alias("reasons"))
