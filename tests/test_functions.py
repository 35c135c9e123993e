"""Column functions: day-label parsing, clock bands and number reading."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from contrail.functions import date_text_day, date_text_month, date_text_weekday, departure_band

LABELS = [
    ("Sat, Jan 5", (6, 1, 5)),
    ("Sat,Jan 5", (6, 1, 5)),
    ("Sat, Jan  5", (6, 1, 5)),
    ("Fri, DEC 19", (5, 12, 19)),
    ("  wed ,  feb 12  ", (3, 2, 12)),
    ("Saturday, Jan 5", (None, 1, 5)),
    ("Sat, Janu 5", (6, None, 5)),
    ("Sat, Jan x", (6, 1, None)),
    ("Sat, Jan", (6, 1, None)),
    ("Sat Jan 5", (None, None, None)),
    ("", (None, None, None)),
    (None, (None, None, None)),
]


def test_day_label_parts(spark):
    df = spark.createDataFrame([(t,) for t, _ in LABELS], "t string")
    got = df.select(date_text_weekday(F.col("t")), date_text_month(F.col("t")), date_text_day(F.col("t"))).collect()
    assert [tuple(r) for r in got] == [want for _, want in LABELS]


@pytest.mark.parametrize("clock,band", [(-5, 0), (0, 0), (559, 0), (600, 1), (1159, 1), (1200, 2),
                                        (1799, 2), (1800, 3), (2359, 3), (2400, None), (None, None)])
def test_departure_band_edges(spark, clock, band):
    df = spark.createDataFrame([(clock,)], "c int")
    assert df.select(departure_band(F.col("c"))).first()[0] == band
