"""Stored weather history pages: tagging by URL and extracting the daily table.

A page URL's path is ``/h/s/<station_id>/<year>/<season>/Historical`` (season
0 spring, 1 summer, 2 autumn, 3 winter). The daily table sits in the 18th child
element of ``#Report-Content``, inside the element with class ``flex_center``;
each body row whose first cell holds a link gives a day label (the link text)
and its conditions (the second cell).

Tagging is pure column expressions. Extraction parses HTML, which Spark's
built-in XML functions cannot do for real-world HTML, so it runs the standard
library's ``html.parser`` inside ``mapInPandas``: pages are parsed in Arrow
batches on the executors, never on the driver.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions.dates import date_text_month

# The parser below runs in Python workers. Serialise this module's functions
# by value, so workers need only pandas and the standard library, not this
# package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REPORT_ID = "Report-Content"
TABLE_CHILD_POSITION = 18
TABLE_CLASS = "flex_center"
URL_PATH_PATTERN = r"^/h/s/([^/]+)/([0-9]+)/([0-9]+)/Historical$"

SITE = "https://weather.example.com"

# Elements that never have content or an end tag.
_VOID = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input",
                   "link", "meta", "param", "source", "track", "wbr"})

# Elements that end where the next of their kind begins.
_NEXT_TO = {"p": ("p",), "li": ("li",), "option": ("option",), "dt": ("dt", "dd"), "dd": ("dt", "dd")}


def tag_weather_pages(pages: DataFrame, stations: DataFrame,
                      years: Iterable[int] | None = None) -> DataFrame:
    """Each page with the ``AirportCode``, ``Year`` and ``Season`` its URL encodes.

    Pages whose URL does not have the expected path, whose station is not in
    ``stations``, whose season is not 0-3 or whose year is not in ``years``
    (default: all) are dropped. Every fetch of a URL keeps its own row.
    """
    path = F.try_parse_url(F.col("url"), F.lit("PATH"))
    station = F.regexp_extract(path, URL_PATH_PATTERN, 1)
    year_text = F.regexp_extract(path, URL_PATH_PATTERN, 2)
    season_text = F.regexp_extract(path, URL_PATH_PATTERN, 3)
    tagged = pages.select(
        "url", "html", "fetched_at",
        station.alias("_station"),
        year_text.try_cast("int").alias("Year"),
        season_text.try_cast("int").alias("Season"),
    ).where((F.col("_station") != "") & F.col("Season").between(0, 3) & F.col("Year").isNotNull())
    if years is not None:
        tagged = tagged.where(F.col("Year").isin(sorted({int(y) for y in years})))
    codes = stations.select(F.col("station_id").alias("_station"), "AirportCode")
    return tagged.join(codes, "_station", "inner").select(
        "url", "html", "fetched_at", "AirportCode", "Year", "Season"
    )


class _Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str], parent: _Node | None):
        self.tag = tag
        self.attrs = attrs
        self.children: list[_Node | str] = []
        self.parent = parent

    def elements(self) -> list[_Node]:
        return [c for c in self.children if isinstance(c, _Node)]

    def text(self) -> str:
        return "".join(c for c in self._below() if isinstance(c, str))

    def walk(self) -> Iterator[_Node]:
        return (c for c in self._below() if isinstance(c, _Node))

    def _below(self) -> Iterator[_Node | str]:
        """All content in page order. Pages may nest thousands of elements."""
        todo = self.children[::-1]
        while todo:
            item = todo.pop()
            yield item
            if isinstance(item, _Node):
                todo += reversed(item.children)

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()


class _TreeBuilder(HTMLParser):
    """A forgiving element tree: unknown end tags are ignored, and table cells, rows,
    paragraphs, list items and options close implicitly as browsers close them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#document", {}, None)
        self.current = self.root

    def _close(self, tag: str) -> None:
        node = self.current
        while node is not None and node.tag != tag:
            node = node.parent
        if node is not None and node.parent is not None:
            self.current = node.parent

    def handle_starttag(self, tag, attrs):
        if tag in ("td", "th") and self.current.tag in ("td", "th"):
            self._close(self.current.tag)
        elif tag == "tr":
            for open_tag in ("td", "th", "tr"):
                if self.current.tag == open_tag:
                    self._close(open_tag)
        elif tag in _NEXT_TO and self.current.tag in _NEXT_TO[tag]:
            self._close(self.current.tag)
        node = _Node(tag, {k: (v or "") for k, v in attrs}, self.current)
        self.current.children.append(node)
        if tag not in _VOID:
            self.current = node

    def handle_startendtag(self, tag, attrs):
        self.current.children.append(_Node(tag, {k: (v or "") for k, v in attrs}, self.current))

    def handle_endtag(self, tag):
        if tag not in _VOID:
            self._close(tag)

    def handle_data(self, data):
        self.current.children.append(data)


def _body_rows(table: _Node) -> list[_Node]:
    """Rows of the table's bodies, or of the table itself if it has none."""
    parts = [p for p in table.elements() if p.tag == "tbody"] or [table]
    return [r for part in parts for r in part.elements() if r.tag == "tr"]


def parse_report_rows(html: str) -> tuple[bool, list[tuple[str, str | None]]]:
    """``(has_report, [(day label, conditions or None), ...])`` for one page.

    ``has_report`` is False when no element has the report id (an error page).
    Labels and conditions are stripped of surrounding white space, including
    line breaks, tabs and no-break spaces; empty conditions become None. Rows
    whose first cell holds no link are skipped.
    """
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    report = next((n for n in builder.root.walk() if n.attrs.get("id") == REPORT_ID), None)
    if report is None:
        return False, []
    children = report.elements()
    if len(children) < TABLE_CHILD_POSITION:
        return True, []
    holder = children[TABLE_CHILD_POSITION - 1]
    box = next((n for n in holder.walk() if TABLE_CLASS in n.classes()), None)
    if box is None:
        return True, []
    table = next((n for n in box.walk() if n.tag == "table"), None)
    if table is None:
        return True, []
    out = []
    for row in _body_rows(table):
        cells = [c for c in row.elements() if c.tag in ("td", "th")]
        if not cells:
            continue
        link = next((n for n in cells[0].walk() if n.tag == "a"), None)
        if link is None:
            continue
        label = link.text().strip()
        weather = cells[1].text().strip() if len(cells) > 1 else ""
        out.append((label, weather or None))
    return True, out


PARSED_PAGE_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("fetched_us", T.LongType()),
    T.StructField("AirportCode", T.StringType()),
    T.StructField("Year", T.IntegerType()),
    T.StructField("ok", T.BooleanType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("DateText", T.StringType()),
    T.StructField("Weather", T.StringType()),
])


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = {name: [] for name in PARSED_PAGE_SCHEMA.names}
        for url, fetched, airport, year, html in zip(
            batch["url"], batch["fetched_us"], batch["AirportCode"], batch["Year"], batch["html"]
        ):
            ok, rows = parse_report_rows(html)
            # One marker row per page records whether the fetch succeeded.
            entries = [(None, None, None)] + [(i, d, w) for i, (d, w) in enumerate(rows)]
            for pos, label, weather in entries:
                out["url"].append(url)
                out["fetched_us"].append(fetched)
                out["AirportCode"].append(airport)
                out["Year"].append(year)
                out["ok"].append(ok)
                out["pos"].append(pos)
                out["DateText"].append(label)
                out["Weather"].append(weather)
        frame = pd.DataFrame(out)
        frame["pos"] = frame["pos"].astype("Int32")
        frame["Year"] = frame["Year"].astype("Int32")
        yield frame


def parse_weather_pages(tagged: DataFrame) -> DataFrame:
    """Parse every tagged page on the executors.

    Returns ``url, fetched_at, AirportCode, Year, ok, pos, DateText, Weather``:
    one marker row per page (``pos`` NULL) telling whether it holds a report,
    plus one row per extracted table row (``pos`` its position on the page).
    """
    slim = tagged.select(
        "url", F.unix_micros("fetched_at").alias("fetched_us"), "AirportCode", "Year", "html"
    )
    # Pages compress so well that one scan split can hold very many of them.
    parsed = slim.repartition("url", "fetched_us").mapInPandas(_parse_batches, PARSED_PAGE_SCHEMA)
    return parsed.select(
        "url", F.timestamp_micros("fetched_us").alias("fetched_at"),
        "AirportCode", "Year", "ok", "pos", "DateText", "Weather",
    )


def latest_successful_rows(parsed: DataFrame) -> DataFrame:
    """Rows of each URL's latest fetch that holds a report.

    The window is partitioned by URL, so each group holds the rows of one
    URL's few fetches.
    """
    latest = F.max(F.when(F.col("ok"), F.col("fetched_at"))).over(Window.partitionBy("url"))
    return (
        parsed.withColumn("_latest", latest)
        .where(F.col("ok") & (F.col("fetched_at") == F.col("_latest")) & F.col("pos").isNotNull())
        .drop("_latest")
    )


def failed_fetches(parsed: DataFrame) -> DataFrame:
    """``url, fetched_at`` of fetches whose page has no report section."""
    return parsed.where(~F.col("ok") & F.col("pos").isNull()).select("url", "fetched_at")


def empty_reports(parsed: DataFrame) -> DataFrame:
    """``url, fetched_at`` of fetches whose page has a report but no daily rows."""
    return parsed.groupBy("url", "fetched_at").agg(
        F.bool_or("ok").alias("ok"), F.count("pos").alias("rows")).where("ok AND rows = 0").select("url", "fetched_at")


def page_season(month: Column) -> Column:
    """0 March to May, 1 June to August, 2 September to November, 3 December to February."""
    return F.floor((month % 12) / 3 + 3).cast("int") % 4


def pages_to_fetch(flights: DataFrame, stations: DataFrame, raw: DataFrame, pages: DataFrame, site: str = SITE) -> DataFrame:
    """Weather pages that flights need at either end and that gave no daily rows.

    ``url, AirportCode, Year, Season``, how many ``flights`` need the page, and the
    ``reason``: ``missing`` if it was never fetched, ``failed`` if no fetch holds a
    report, else ``empty``. Scraped rows of the same airport, year and season
    (``raw``) do instead of a page. Airports without a station need none.
    """
    month = F.col("Month")
    per_route = flights.groupBy("Year", "Month", "Origin", "Dest").agg(F.count("*").alias("flights"))
    needed = (
        per_route.withColumn("AirportCode", F.explode(F.array_distinct(F.array("Origin", "Dest"))))
        .groupBy("AirportCode", (F.col("Year") + (month == 12).cast("int")).alias("Year"), page_season(month).alias("Season"))
        .agg(F.sum("flights").alias("flights")).join(stations.select("AirportCode", "station_id"), "AirportCode")
        .withColumn("url", F.format_string(f"{site}/h/s/%s/%d/%d/Historical", "station_id", "Year", "Season"))
    )
    scraped = raw.select("AirportCode", "Year", page_season(date_text_month(F.col("DateText"))).alias("Season"))
    fetched = (
        parse_weather_pages(tag_weather_pages(pages, stations))
        .groupBy("url", "fetched_at").agg(F.bool_or("ok").alias("ok"), F.count("pos").alias("rows"))
        .groupBy("url").agg(F.bool_or("ok").alias("ok"), F.max_by("rows", F.when(F.col("ok"), F.col("fetched_at"))).alias("rows"))
    )
    return (
        needed.join(scraped, ["AirportCode", "Year", "Season"], "left_anti").join(fetched, "url", "left")
        .where("rows IS NULL OR rows = 0")
        .select("url", "AirportCode", "Year", "Season", "flights",
                F.when(F.col("ok").isNull(), "missing").when(~F.col("ok"), "failed").otherwise("empty").alias("reason"))
    )


def extract_weather_pages(pages: DataFrame, stations: DataFrame,
                          years: Iterable[int] | None = None, keep_source: bool = False) -> DataFrame:
    """Daily weather rows from each URL's latest successful fetch.

    Returns ``Year, DateText, AirportCode, Weather``; with ``keep_source`` also
    ``fetched_at`` and ``pos`` (the row's position on its page).
    """
    parsed = parse_weather_pages(tag_weather_pages(pages, stations, years))
    rows = latest_successful_rows(parsed)
    cols = ["Year", "DateText", "AirportCode", "Weather"]
    if keep_source:
        cols += ["fetched_at", "pos"]
    return rows.select(*cols)
