"""Weather at both ends of flights: disruption, pages still to fetch, the delay model."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from contrail.functions.dates import date_text_month
from contrail.jobs import model, pages
from contrail.operators.weather import daily_conditions, disruption_risk
from contrail.operators.weather_model import weather_model_rows
from contrail.sources.flights import read_typed_flights
from contrail.sources.pages import parse_report_rows
from contrail.sources.tables import read_table


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_disruption_risk_matches_sql(spark, request, scratch, which):
    tables_dir = request.getfixturevalue(which)
    pages.upsert_weather_daily(spark, tables_dir).coalesce(1).write.parquet(f"{scratch}/daily")
    db = duckdb.connect()
    db.execute(f"CREATE VIEW daily_weather AS FROM '{scratch}/daily/*.parquet'")
    db.execute(f"CREATE VIEW flights AS FROM '{tables_dir}/flights.parquet'")
    expected = {r[0]: r[1:] for r in db.execute(pages.WEATHER_DISRUPTION_RISK_SQL).fetchall() if r[1]}
    got = {r[0]: tuple(r)[1:] for r in pages.weather_disruption_risk(spark, tables_dir).collect()}
    assert got.keys() == expected.keys() and len(got) > 3
    for name, row in got.items():
        assert row == pytest.approx(expected[name]), name


def test_conditions_are_trimmed_and_count_once_a_day(spark):
    daily = spark.createDataFrame([("ATL", 2005, 12, 3, " Rain,\u00a0Fog ,Rain,,"), ("ATL", 2005, 1, 3, None)],
                                  "AirportCode string, Year int, Month int, DayOfMonth int, Weather string")
    rows = daily_conditions(daily).orderBy("Year").collect()
    assert [(r.Year, r.conditions) for r in rows] == [(2004, ["Rain", "Fog"]), (2005, [])]
    flights = spark.createDataFrame([("ATL", 2004, 12, 3, 1, 0, None), ("ATL", 2004, 12, 3, 0, 1, 9), ("JFK", 2004, 12, 3, 0, 0, 9)],
                                    "Origin string, Year int, Month int, DayofMonth int, Cancelled int, Diverted int, DepDelay int")
    assert sorted(map(tuple, disruption_risk(flights, daily_conditions(daily)).collect())) == [
        ("Fog", 2, 0.5, None, 0, None, None), ("Rain", 2, 0.5, None, 0, None, None)]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_fetch_worklist_matches_a_plain_search(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    season = {m: (m // 3 - 1) % 4 for m in range(1, 13)}
    stations = {r.AirportCode: r.station_id for r in read_table(spark, tables_dir, "stations").collect()}
    raw = read_table(spark, tables_dir, "weather_raw").withColumn("m", date_text_month(F.col("DateText"))).where("m IS NOT NULL")
    scraped = {(r.AirportCode, r.Year, season[r.m]) for r in raw.collect()}
    fetches = defaultdict(list)
    for p in read_table(spark, tables_dir, "weather_pages").collect():
        fetches[p.url].append((p.fetched_at, *parse_report_rows(p.html)))
    needed = Counter()
    for f in read_table(spark, tables_dir, "flights").select("Year", "Month", "Origin", "Dest").collect():
        needed.update((a, f.Year + (f.Month == 12), season[f.Month]) for a in {f.Origin, f.Dest} & stations.keys())
    expected = set()
    for (airport, year, s), n in needed.items():
        url = f"https://weather.example.com/h/s/{stations[airport]}/{year}/{s}/Historical"
        good = [(at, rows) for at, ok, rows in fetches[url] if ok]
        if (airport, year, s) not in scraped and not (good and max(good)[1]):
            expected.add((url, airport, year, s, n, "empty" if good else "failed" if fetches[url] else "missing"))
    assert {tuple(r) for r in pages.weather_fetch_worklist(spark, tables_dir).collect()} == expected and expected


def _elastic_net_error(rows, penalty=0.3, share=0.8):
    """RMSE on the latest year of the same regression, by proximal gradient steps."""
    latest = max(r.Year for r in rows)

    def facts(r):
        return {("Origin", r.Origin), ("Dest", r.Dest), ("Carrier", r.UniqueCarrier),
                *(("at origin", w) for w in r.OriginWeather), *(("at dest", w) for w in r.DestWeather)}

    train, test = ([r for r in rows if (r.Year == latest) == late] for late in (False, True))
    place = {f: 4 + i for i, f in enumerate(sorted(set().union(*map(facts, train))))}

    def table(rows):
        x = np.zeros((len(rows), 4 + len(place)))
        for i, r in enumerate(rows):
            x[i, :4] = r.Month, r.DayofMonth, r.DayOfWeek, r.CRSDepTime
            x[i, [place[f] for f in facts(r) if f in place]] = 1
        return x, np.array([r.label for r in rows])

    (x, y), (x_test, y_test) = table(train), table(test)
    mean, spread = x.mean(axis=0), x.std(axis=0)
    spread[spread == 0] = np.inf
    x = (x - mean) / spread
    gram, pull = x.T @ x / len(y), x.T @ (y - y.mean()) / len(y)
    step, weights = 1 / (np.linalg.eigvalsh(gram)[-1] + 1), np.zeros(len(pull))
    for _ in range(3000):
        weights -= step * (gram @ weights - pull + penalty * (1 - share) / y.std() * weights)
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * penalty * share, 0)
    return math.sqrt(((y_test - y.mean() - (x_test - mean) / spread @ weights) ** 2).mean())


def test_weather_model_matches_a_plain_fit(spark, small_dir, scratch):
    target = os.path.join(scratch, "model")
    row = model.train_weather_delay_model(spark, small_dir, target).first()
    daily = daily_conditions(pages.build_daily_weather_table(spark, small_dir))
    rows = weather_model_rows(read_typed_flights(spark, small_dir), daily).collect()
    latest = max(r.Year for r in rows)
    train, test = (np.array([r.label for r in rows if (r.Year == latest) == late]) for late in (False, True))
    assert (row.train_rows, row.test_rows) == (len(train), len(test))
    assert row.baseline_rmse == pytest.approx(math.sqrt(((test - train.mean()) ** 2).mean()))
    assert row.rmse == pytest.approx(_elastic_net_error(rows), rel=0.01)
    lists = [s.vocabulary for s in PipelineModel.load(target).stages if hasattr(s, "vocabulary")]
    assert len(lists) == 2 and all("Rain" in words for words in lists)


def test_weather_model_without_earlier_years(spark, small_dir, scratch):
    os.makedirs(f"{scratch}/one")
    for name in os.listdir(small_dir):
        if name != "flights.parquet":
            os.symlink(os.path.join(small_dir, name), f"{scratch}/one/{name}")
    read_table(spark, small_dir, "flights").where("Year = 2004").write.parquet(f"{scratch}/one/flights.parquet")
    row = model.train_weather_delay_model(spark, f"{scratch}/one").first()
    assert row.train_rows == 0 < row.test_rows and row[2:] == (None, None, None)
