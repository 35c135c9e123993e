"""Stored weather pages: tagging, extraction, failed fetches and merging.

The pages below are made up for the test; they follow the stored layout
(17 sibling sections, a decoy table, the daily table in the 18th child).
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from contrail.jobs import pages as pj
from contrail.operators import weather
from contrail.sources import pages as pg


def render(rows, decoy_at=5):
    """A history page whose daily table lists ``rows`` of (label, conditions);
    a label of None renders a row without a link."""
    sections = []
    for i in range(17):
        if i == decoy_at - 1:
            sections.append('<div class="flex_center"><table><tbody><tr><td><a href="/x">Decoy</a>'
                            '</td><td>Not weather</td></tr></tbody></table></div>')
        else:
            sections.append(f'<div class="c{i}"><h3>Section {i}</h3><p>Notes<br>more</p></div>')
    body = []
    for label, cond in rows:
        first = f'\n   <a href="/d">{label}</a>\n  ' if label is not None else "no link"
        body.append(f"<tr><td>{first}</td><td>\n\t{cond or ''}&nbsp;\n</td><td>9</td></tr>")
    table = ('<div class="wrap"><div class="flex_center"><table><thead><tr><th>Date</th><th>Cond</th>'
             f'</tr></thead><tbody>{"".join(body)}</tbody></table></div></div>')
    return (f'<html><body><nav><a href="/">Home</a></nav><div id="Report-Content">'
            f'{"".join(sections)}{table}<div class="foot">End</div></div></body></html>')


ERROR_PAGE = "<html><head><title>429</title></head><body><h1>Too Many Requests</h1></body></html>"


@pytest.fixture(scope="module")
def stored(spark):
    url = "https://weather.example.com/h/s/{}/{}/{}/Historical"
    t0 = dt.datetime(2009, 2, 2, 9, 0, 0)
    pages = [
        (url.format("111", 2004, 0), render([("Mon, Mar 1", "Rain, Fog"), (None, "Snow"),
                                              ("Tue, Mar 2", "")]), t0),
        # Refetched: the later successful fetch wins.
        (url.format("111", 2004, 1), render([("Tue, Jun 1", "Haze")]), t0),
        (url.format("111", 2004, 1), render([("Tue, Jun 1", "Clear"), ("Wed, Jun 2", "Mist")]),
         t0 + dt.timedelta(days=1)),
        # A later error page does not replace an earlier report.
        (url.format("222", 2005, 3), render([("Wed, Dec 1", "Light Snow, Mist")]), t0),
        (url.format("222", 2005, 3), ERROR_PAGE, t0 + dt.timedelta(days=2)),
        # Unknown station, bad season, and an unrelated path are dropped.
        (url.format("999", 2005, 0), render([("Fri, Mar 4", "Rain")]), t0),
        (url.format("111", 2005, 7), render([("Fri, Mar 4", "Rain")]), t0),
        ("https://weather.example.com/about", render([("Fri, Mar 4", "Rain")]), t0),
    ]
    page_df = spark.createDataFrame(pages, "url string, html string, fetched_at timestamp")
    stations = spark.createDataFrame([("111", "AAA"), ("222", "BBB")], "station_id string, AirportCode string")
    return page_df, stations


def test_parse_report_rows_pairs_cells_within_rows():
    ok, rows = pg.parse_report_rows(render([("Mon, Mar 1", "Rain"), (None, "Snow"), ("Tue, Mar 2", "")]))
    assert ok and rows == [("Mon, Mar 1", "Rain"), ("Tue, Mar 2", None)]
    assert pg.parse_report_rows(ERROR_PAGE) == (False, [])


def test_tagging(stored):
    pages, stations = stored
    tagged = pg.tag_weather_pages(pages, stations)
    got = sorted((r["AirportCode"], r["Year"], r["Season"]) for r in tagged.collect())
    assert got == [("AAA", 2004, 0), ("AAA", 2004, 1), ("AAA", 2004, 1), ("BBB", 2005, 3), ("BBB", 2005, 3)]
    assert pg.tag_weather_pages(pages, stations, years=[2005]).count() == 2


def test_extraction_uses_latest_successful_fetch(stored):
    pages, stations = stored
    got = sorted(tuple(r) for r in pg.extract_weather_pages(pages, stations).collect())
    assert got == sorted([
        (2004, "Mon, Mar 1", "AAA", "Rain, Fog"),
        (2004, "Tue, Mar 2", "AAA", None),
        (2004, "Tue, Jun 1", "AAA", "Clear"),
        (2004, "Wed, Jun 2", "AAA", "Mist"),
        (2005, "Wed, Dec 1", "BBB", "Light Snow, Mist"),
    ])
    parsed = pg.parse_weather_pages(pg.tag_weather_pages(pages, stations))
    failed = [r["url"] for r in pg.failed_fetches(parsed).collect()]
    assert failed == ["https://weather.example.com/h/s/222/2005/3/Historical"]


def test_merge_prefers_pages_and_is_idempotent(spark, stored, scratch):
    pages, stations = stored
    raw = spark.createDataFrame(
        [(0, 2004, "Mon, Mar 1", "AAA", "Fog"), (1, 2004, "Mon, Mar 1", "AAA", "Rain"),
         (2, 2004, "Thu, Mar 3", "AAA", "Haze"), (3, 2004, "Thu, Mar x", "AAA", "Haze")],
        "idx bigint, Year int, DateText string, AirportCode string, Weather string",
    )
    path = os.path.join(scratch, "daily")
    pj.upsert_into(spark, path, weather.raw_daily_candidates(raw))
    first = pj.read_daily_table(spark, path)
    assert {(r["DayOfMonth"], r["Weather"]) for r in first.collect()} == {(1, "Rain"), (3, "Haze")}
    page_rows = weather.page_daily_candidates(pg.extract_weather_pages(pages, stations, keep_source=True))
    pj.upsert_into(spark, path, page_rows)
    merged = sorted(tuple(r) for r in pj.read_daily_table(spark, path).drop("fetched_at").collect())
    pj.upsert_into(spark, path, page_rows)
    again = sorted(tuple(r) for r in pj.read_daily_table(spark, path).drop("fetched_at").collect())
    assert merged == again
    day1 = [r for r in merged if r[1] == 2004 and r[2] == 3 and r[3] == 1][0]
    assert day1[5] == "Rain, Fog" and day1[6] == "page"


def test_enrichment_keeps_every_completed_flight(spark, odd_dir):
    from contrail.jobs.flights import completed_flights

    enriched = pj.flight_weather_enriched(spark, odd_dir)
    daily = pj.upsert_weather_daily(spark, odd_dir).toPandas()
    assert not daily.duplicated(["AirportCode", "Year", "Month", "DayOfMonth"]).any()
    lookup = {(r.AirportCode, r.Year, r.Month, r.DayOfMonth): r.Weather for r in daily.itertuples()}
    got = enriched.toPandas()
    assert len(got) == completed_flights(spark, odd_dir).count()
    for r in got.itertuples():
        assert r.origin_weather == lookup.get((r.Origin, r.Year, r.Month, r.DayofMonth))
        assert r.dest_weather == lookup.get((r.Dest, r.Year, r.Month, r.DayofMonth))


def test_combined_rows_are_the_inputs(spark, odd_dir):
    combined = pj.combine_weather_files(spark, odd_dir)
    raw = spark.read.parquet(os.path.join(odd_dir, "weather_raw.parquet")).select(
        "Year", "DateText", "AirportCode", "Weather")
    pages = spark.read.parquet(os.path.join(odd_dir, "weather_pages.parquet"))
    stations = spark.read.parquet(os.path.join(odd_dir, "stations.parquet"))
    extracted = pg.extract_weather_pages(pages, stations)
    both = raw.unionByName(extracted)
    assert combined.count() == both.count()
    assert combined.exceptAll(both).count() == 0 and both.exceptAll(combined).count() == 0


def _regex_rows(html):
    """Brute-force reading of the stored layout: linked rows of the table in
    the ``wrap`` section, which holds the daily table in these pages."""
    import re

    start = html.find('<div class="wrap">')
    seg = html[start: html.find("</table>", start)]
    out = []
    for tr in re.findall(r"<tr>(.*?)</tr>", seg, flags=re.S):
        cells = re.findall(r"<td[^>]*>(.*?)</td>", tr, flags=re.S)
        link = re.search(r"<a [^>]*>(.*?)</a>", cells[0], flags=re.S) if cells else None
        if link:
            weather = cells[1].replace("&nbsp;", "\xa0").strip() if len(cells) > 1 else ""
            out.append((link.group(1).strip(), weather or None))
    return out


def test_parser_agrees_with_brute_force_on_stored_pages(odd_dir):
    import pyarrow.parquet as pq

    table = pq.read_table(os.path.join(odd_dir, "weather_pages.parquet"), columns=["html"])
    checked = 0
    for html in table.column("html").to_pylist():
        ok, rows = pg.parse_report_rows(html)
        if not ok:
            assert "Report-Content" not in html
            continue
        assert rows == _regex_rows(html)
        checked += 1
    assert checked > 0


def test_a_table_without_a_body_still_gives_its_rows():
    html = render([("Mon, Mar 1", "Rain"), (None, "Snow")])
    bare = html.replace("<tbody>", "").replace("</tbody>", "")
    assert pg.parse_report_rows(bare) == pg.parse_report_rows(html) == (True, [("Mon, Mar 1", "Rain")])


def test_extraction_job_stores_rows_failures_and_empty_reports(spark, stored, scratch):
    pages, stations = stored
    url = "https://weather.example.com/h/s/111/2003/0/Historical"
    empty = spark.createDataFrame([(url, render([]), dt.datetime(2009, 2, 2))], "url string, html string, fetched_at timestamp")
    stations.write.parquet(f"{scratch}/some/stations.parquet")
    pages.select(empty.columns).union(empty).write.parquet(f"{scratch}/some/weather_pages.parquet")
    direct = pg.extract_weather_pages(pages, stations)
    got = pj.extract_weather_pages(spark, f"{scratch}/some")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, direct.collect()), key=str)
    base = os.path.dirname(os.path.dirname(os.path.dirname(got.inputFiles()[0])))
    assert [r.url for r in spark.read.parquet(f"{base}/empty_reports").collect()] == [url]
    assert spark.read.parquet(f"{base}/failed_fetches").count() == 1
    stations.write.parquet(f"{scratch}/none/stations.parquet")
    empty.limit(0).write.parquet(f"{scratch}/none/weather_pages.parquet")
    assert pj.extract_weather_pages(spark, f"{scratch}/none").count() == 0


@pytest.mark.parametrize("tag", ["li", "option", "dt", "dd", "span", "p"])
def test_thousands_of_unclosed_tags(tag):
    """A made-up page whose report is followed by tags that are never closed."""
    table = "<div class='flex_center'><table><tr><td><a>Sat, Jan 5</a></td><td>Rain</td></tr></table></div>"
    page = f"<{tag}>x" * 5000 + "<div id='Report-Content'>" + "<i></i>" * 17 + f"<div>{table}</div></div>" + f"<{tag}>x" * 5000
    assert pg.parse_report_rows(page) == (True, [("Sat, Jan 5", "Rain")])
