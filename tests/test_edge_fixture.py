"""Operators on a hand-made eight-flight day with the awkward cases.

All eight flights are made up for the test and fly on Saturday 2008-01-05.
Weather that day: ATL lists "Rain, Fog", DTW lists "Fog", BOS has no row.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from contrail.operators import cleaning, hubs, reports, weather
from contrail.schemas import FLIGHT_COLUMNS

# id, Origin, Dest, CRSDep, CRSArr, CRSElapsed, Dep, Arr, ActualElapsed, DepDelay, ArrDelay,
# WeatherDelay, Cancelled, Diverted
ROWS = [
    (1, "ATL", "DTW", 559, 759, 120, 555, 750, 115, -4, -9, None, 0, 0),
    (2, "ATL", "DTW", 600, 800, 120, 740, 945, 125, 100, 105, 105, 0, 0),
    (3, "DTW", "ATL", 2330, 130, 120, 2355, 150, 115, 25, 20, 20, 0, 0),
    (4, "ATL", "DTW", 2400, 200, 120, 30, 230, 120, 30, 30, 30, 0, 0),
    (5, "ATL", "ATL", 1159, 1229, 30, 1215, 1245, 30, 16, 16, 16, 0, 0),
    (6, "DTW", "BOS", 1200, 1340, 100, 1218, 1358, 100, 18, 18, 0, 0, 0),
    (7, "ATL", "DTW", 900, 1100, 120, None, None, None, None, None, None, 1, 0),
    (8, "ATL", "DTW", 900, 1100, 120, 905, None, None, 5, None, None, 0, 1),
]


@pytest.fixture(scope="module")
def flights(spark):
    data = []
    for (fid, o, d, crs_dep, crs_arr, crs_el, dep, arr, act, dd, ad, wd, canc, div) in ROWS:
        row = dict.fromkeys(FLIGHT_COLUMNS)
        row.update(Year=2008, Month=1, DayofMonth=5, DayOfWeek=6, CRSDepTime=crs_dep, CRSArrTime=crs_arr,
                   CRSElapsedTime=crs_el, DepTime=dep, ArrTime=arr, ActualElapsedTime=act,
                   DepDelay=dd, ArrDelay=ad, WeatherDelay=wd, Cancelled=canc, Diverted=div,
                   Origin=o, Dest=d, UniqueCarrier="ZZ", FlightNum=fid)
        data.append(tuple(row[c] for c in FLIGHT_COLUMNS))
    from contrail.schemas import TYPED_FLIGHT_SCHEMA

    return spark.createDataFrame(data, TYPED_FLIGHT_SCHEMA)


@pytest.fixture(scope="module")
def tokens(spark):
    raw = spark.createDataFrame(
        [(0, 2008, "Sat, Jan 5", "ATL", "Rain, Fog"), (1, 2008, "Sat, Jan 5", "DTW", "Fog")],
        "idx bigint, Year int, DateText string, AirportCode string, Weather string",
    )
    return weather.weather_tokens(weather.clean_weather_daily(raw))


def ordered(df, col):
    return [r[col] for r in df.orderBy("FlightNum").collect()]


def test_completed(flights):
    assert ordered(cleaning.completed_flights(flights), "FlightNum") == [1, 2, 3, 4, 5, 6]
    assert cleaning.cancelled_or_diverted(flights).count() == 2


def test_elapsed_time_and_both_gap_bases(flights):
    done = cleaning.completed_flights(flights)
    assert ordered(cleaning.add_elapsed_time(done), "ElapsedTime") == [195, 205, -2205, 200, 30, 140]
    assert ordered(cleaning.add_elapsed_delay(done, "minutes"), "ElapsedTimeDelay") == [5, -5, 5, 0, 0, 0]
    assert ordered(cleaning.add_elapsed_delay(done, "hhmm"), "ElapsedTimeDelay") == [85, 75, -2315, -2320, 40, 40]


def test_hub_network_two_hubs(flights):
    done = cleaning.completed_flights(flights)
    out = hubs.hub_network(done, 2)
    assert ordered(out, "FlightNum") == [1, 2, 3, 4, 5]
    assert out.columns == done.columns


def test_weather_join_counts(flights, tokens):
    clean = cleaning.clean_analysis_flights(flights)
    assert weather.join_origin_weather(clean, tokens).count() == 7
    assert weather.join_dest_weather(clean, tokens).count() == 6
    assert weather.join_either_weather(clean, tokens).count() == 11


def test_weather_frequency_untrimmed_and_trimmed(flights, tokens):
    clean = cleaning.clean_analysis_flights(flights)
    got = {r["Weather"]: r["Count"] for r in
           weather.weather_delay_frequency(weather.join_either_weather(clean, tokens)).collect()}
    assert got == {"Rain": 4, " Fog": 4, "Fog": 3}
    trimmed = tokens.withColumn("Weather", F.trim("Weather"))
    got = {r["Weather"]: r["Count"] for r in
           weather.weather_delay_frequency(weather.join_either_weather(clean, trimmed)).collect()}
    assert got == {"Fog": 7, "Rain": 4}


def test_band_arrival_delay_keeps_empty_bands(flights, tokens):
    clean = hubs.hub_network(cleaning.clean_analysis_flights(flights), 10)
    matched = weather.join_origin_weather(clean, tokens)
    rows = weather.band_report(matched, "ArrDelay", "ArrM").collect()
    assert [r["band"] for r in rows] == [0, 1, 2, 3]
    assert [r["ArrM"] for r in rows] == [None, 60.5, None, 20.0]


def test_max_compares_numbers(flights):
    stats = reports.origin_arrival_stats(cleaning.completed_flights(flights))
    atl = stats.where(F.col("Origin") == "ATL").first()
    assert atl["max_arrdelay"] == 105


def test_cause_means_with_and_without_zeros(flights):
    filled = cleaning.fill_delay_causes(cleaning.completed_flights(flights))
    assert reports.cause_means(filled).first()["avg_WeatherDelay"] == pytest.approx(28.5)
    hub = cleaning.clean_analysis_hub_flights(flights)
    assert reports.cause_means_nonzero(hub).first()["avg_WeatherDelay"] == pytest.approx(42.75)


def test_origin_and_destination_totals_agree(flights):
    done = cleaning.clean_analysis_flights(flights)
    o = reports.origin_volume_delay(done).agg(F.sum("ETDC"), F.sum(F.col("ETDC") * F.col("ETDM"))).first()
    d = reports.dest_volume_delay(done).agg(F.sum("ETDC"), F.sum(F.col("ETDC") * F.col("ETDM"))).first()
    assert o[0] == d[0] and o[1] == pytest.approx(d[1])


def test_airport_traffic_totals(flights):
    done = cleaning.completed_flights(flights)
    t = hubs.airport_traffic(done).agg(F.sum("origin_cnt"), F.sum("dest_cnt")).first()
    assert t[0] == t[1] == 6


def test_trim_option_and_strip_text(spark):
    daily = spark.createDataFrame(
        [(2008, 1, 5, 6, "ATL", "Rain, Fog, Mist,")],
        "Year int, Month int, DayOfMonth int, DayOfWeek int, AirportCode string, Weather string",
    )
    raw = [r["Weather"] for r in weather.weather_tokens(daily).collect()]
    assert raw == ["Rain", " Fog", " Mist", ""]
    trimmed = [r["Weather"] for r in weather.weather_tokens(daily, trim=True).collect()]
    assert trimmed == ["Rain", "Fog", "Mist", ""]
    cells = spark.createDataFrame([("\n\t Light Rain  \n",)], "c string")
    assert weather.strip_text(cells, ["c"]).first()["c"] == "Light Rain"


def test_report_helpers(flights):
    done = cleaning.clean_analysis_flights(flights)
    counts = done.groupBy("Origin").count()
    means = reports.route_elapsed_delay(done).groupBy("Origin").agg(F.avg("ETDM").alias("m"))
    joined = reports.join_summaries(counts, means, "Origin")
    assert joined.columns == ["Origin", "count", "m"] and joined.count() == 2
    ordered_rows = reports.order_report(counts, "count", descending=True).collect()
    assert [r["Origin"] for r in ordered_rows] == ["ATL", "DTW"]
    assert reports.first_rows(done, ["FlightNum"], 2).count() == 2


def test_cast_numeric_and_mask_zero_causes(spark):
    from contrail.schemas import CAUSES

    # Made-up landed cells.
    row = {c: v for c, v in zip(CAUSES, ["12", "NA", "0", "", "-3"])}
    row.update(ActualElapsedTime="90", ArrDelay="x", DepDelay="+4", ArrTime="2400")
    df = spark.createDataFrame([tuple(row.values())], ", ".join(f"{k} string" for k in row))
    typed = cleaning.cast_numeric(df).first()
    assert [typed[c] for c in CAUSES] == [12, None, 0, None, -3]
    assert (typed["ActualElapsedTime"], typed["ArrDelay"], typed["DepDelay"], typed["ArrTime"]) == (90, None, 4, 2400)
    masked = cleaning.mask_zero_causes(cleaning.fill_delay_causes(df)).first()
    assert [masked[c] for c in CAUSES] == [12, None, None, None, -3]
