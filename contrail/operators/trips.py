"""Trips over several flights: how early a traveller can reach each airport.

The flights of a day are read once, in the order in which they leave. Whatever lands in
time for a flight left before it, so when a flight's turn comes, the earliest arrival at
its airport is known. One shuffle by day does; a task keeps one day's arrivals, at most
two for each airport, however many flights the day has.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.flags import is_completed

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DAY = ["Year", "Month", "DayofMonth"]
CHANGE_MINUTES = 45


def clock_minutes(clock: Column) -> Column:
    """Minutes after midnight of an HHMM number."""
    return (F.floor(clock / 100) * 60 + clock % 100).cast("int")


def timed_legs(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """``flown, Year, Month, DayofMonth, Origin, Dest, departs, arrives`` of typed flights,
    once as scheduled and once as flown, in minutes after 00:00 UTC of the flight's date.
    Flights without such times, or that take no time, are left out."""
    offsets = airports.select(F.col("AirportCode").alias("Origin"), "utc_offset")
    planned = clock_minutes(F.col("CRSDepTime")) - F.col("utc_offset")
    left = planned + F.col("DepDelay")
    times = F.inline(F.array(
        F.struct(F.lit(False).alias("flown"), planned.alias("departs"), F.col("CRSElapsedTime").alias("minutes")),
        F.struct(F.lit(True).alias("flown"), F.when(is_completed(), left).alias("departs"), F.col("ActualElapsedTime").alias("minutes"))))
    return flights.join(offsets, "Origin").select(*DAY, "Origin", "Dest", times).where("minutes > 0 AND departs IS NOT NULL").select(
        "flown", *DAY, "Origin", "Dest", "departs", (F.col("departs") + F.col("minutes")).alias("arrives"))


def _day_starts(legs: pa.RecordBatch) -> list[int]:
    """Where another day begins among legs ordered by day."""
    new = np.arange(legs.num_rows) == 0
    for c in DAY:
        new[1:] |= np.diff(legs[c].cast(pa.int64()).fill_null(-(2**40)).to_numpy()) != 0
    return np.flatnonzero(new).tolist()


def _values(column: pa.Array) -> list:
    """Values of a column without nulls; a repeated text is made once."""
    if pa.types.is_string(column.type):
        coded = column.dictionary_encode()
        texts = coded.dictionary.to_pylist()
        return [texts[i] for i in coded.indices.to_numpy().tolist()]
    return column.to_numpy(zero_copy_only=False).tolist()


def _arrivals(start: str, change: int):
    """The earliest arrivals of each day, from legs ordered by day and departure."""
    def rows(day: tuple, reached: tuple[dict, dict]) -> pa.RecordBatch:
        airports = sorted(reached[0].keys() | reached[1].keys())
        columns = [[part] * len(airports) for part in day] + [airports] + [[at.get(a) for a in airports] for at in reached]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.string() if i == 3 else pa.int32()) for i, c in enumerate(columns)],
            [*DAY, "Airport", "scheduled_arrival", "flown_arrival"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        day, reached = None, ({}, {})
        for batch in batches:
            first = _day_starts(batch)
            for begin, end in zip(first, [*first[1:], batch.num_rows]):
                legs = batch.slice(begin, end - begin)
                date = tuple(legs[c][0].as_py() for c in DAY)
                if date != day:
                    if day:
                        yield rows(day, reached)
                    day, reached = date, ({}, {})
                for flown, origin, dest, departs, arrives in zip(*(_values(legs[c]) for c in ("flown", "Origin", "Dest", "departs", "arrives"))):
                    at = reached[flown]
                    if origin == start or origin in at and at[origin] + change <= departs:
                        if dest not in at or arrives < at[dest]:
                            at[dest] = arrives
        if day:
            yield rows(day, reached)
    return run


def earliest_arrivals(flights: DataFrame, airports: DataFrame, start: str, change: int = CHANGE_MINUTES) -> DataFrame:
    """``Year, Month, DayofMonth, Airport, scheduled_arrival, flown_arrival``: the earliest
    possible arrival from ``start`` at every other airport that can be reached that day,
    in minutes after 00:00 UTC. Either is null if there is no such trip.

    A trip has flights of one date; each leaves where the one before landed, ``change``
    minutes later or more. The first may leave at any time. Flights without a whole date
    connect with no other.
    """
    if change < 0:
        raise ValueError(f"a change can't take {change} minutes")
    dated = F.col("Year").isNotNull() & F.col("Month").isNotNull() & F.col("DayofMonth").isNotNull()
    legs = timed_legs(flights, airports).where((F.col("Dest") != start) & (dated | (F.col("Origin") == start)))
    return (
        legs.select(*DAY, "flown", "Origin", "Dest", "departs", "arrives")
        .repartition(*DAY).sortWithinPartitions(*DAY, "departs")
        .mapInArrow(_arrivals(start, change), "Year int, Month int, DayofMonth int, Airport string, scheduled_arrival int, flown_arrival int")
    )
