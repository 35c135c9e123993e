"""Coverage and conflict checks on a handful of made-up scraped rows."""

from __future__ import annotations

import pytest

from contrail.operators import weather


@pytest.fixture(scope="module")
def raw(spark):
    rows = [
        (0, 2004, "Sun, Dec 1", "AAA", "Fog"),        # 2003-12-01 is a Monday: mismatch
        (1, 2004, "Mon, Dec 1", "AAA", "Fog"),        # same day listed again, matching weekday
        (2, 2004, "Mon, Dec 1", "AAA", "Fog"),        # same listing again under another idx
        (2, 2004, "Mon, Dec 1", "AAA", "Fog"),        # exact repeat
        (3, 2004, "Sun, Feb 29", "AAA", None),        # 2004 is a leap year: valid, Sunday
        (4, 2004, "Xyz, Mar 1", "AAA", "Rain"),       # unknown weekday name
        (5, 2004, "Mon, Jun  7", "AAA", "Rain"),      # two spaces
        (6, 2004, "Mon,JUN 7", "AAA", "Rain, Fog"),   # conflicting conditions for the same day
        (0, 2003, "Sat, Feb 29", "AAA", "Haze"),      # 2003 is not a leap year: unreadable
        (1, 2003, "Sat, Jan x", "AAA", "Haze"),       # non-numeric day: unreadable
    ]
    return spark.createDataFrame(rows, "idx bigint, Year int, DateText string, AirportCode string, Weather string")


def test_coverage_counts(raw):
    got = {r["Year"]: r.asDict() for r in weather.weather_coverage_report(raw).collect()}
    y4 = got[2004]
    assert y4["listed"] == 8
    assert y4["unreadable"] == 0
    assert y4["expected_days"] == 366          # 2003-12-01 .. 2004-11-30 spans 29 February
    assert y4["missing_days"] == 366 - 4       # Dec 1, Feb 29, Mar 1, Jun 7
    assert y4["repeated_rows"] == 1
    assert y4["weekday_mismatch"] == 2         # "Sun, Dec 1" and the unknown "Xyz"
    y3 = got[2003]
    assert y3["listed"] == 2 and y3["unreadable"] == 2 and y3["expected_days"] == 365
    assert y3["missing_days"] == 365


def test_conflicts(raw):
    daily = weather.clean_weather_daily(raw)
    got = {(r["Month"], r["DayOfMonth"]): r for r in weather.weather_conflicts(daily).collect()}
    assert set(got) == {(6, 7)}
    assert got[(6, 7)]["n_rows"] == 2
    assert got[(6, 7)]["conditions"] == ["Rain", "Rain, Fog"]
