"""HHMM clock arithmetic as the delay reports define it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hhmm_difference(later: Column, earlier: Column) -> Column:
    """``later - earlier`` on raw HHMM numbers, as plain numbers.

    10:05 - 09:55 gives 50 and an overnight flight goes negative: the result is
    not minutes. NULL when either side is NULL or the difference overflows.
    """
    return F.try_subtract(later, earlier)


def departure_band(clock: Column) -> Column:
    """Time-of-day band of an HHMM clock value.

    0 below 600, 1 for [600, 1200), 2 for [1200, 1800), 3 for [1800, 2400);
    2400 and above fall in no band (NULL).
    """
    return (
        F.when(clock < 600, F.lit(0))
        .when(clock < 1200, F.lit(1))
        .when(clock < 1800, F.lit(2))
        .when(clock < 2400, F.lit(3))
    )
