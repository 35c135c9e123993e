"""Daily weather from scraped rows, condition tokens and flight-weather joins.

The weather side is small and bounded (airports x days), while flights grow
without bound. Joins are plain equi-joins on the date and airport, so Spark
broadcasts the weather side when its measured size is under the broadcast
threshold and falls back to a shuffle join (with adaptive skew splitting)
when it is not. Flights are filtered to weather-delayed rows before the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.clock import departure_band
from contrail.functions.dates import date_text_day, date_text_month, date_text_weekday
from contrail.operators.cleaning import weather_delayed

def strip_text(df: DataFrame, cols: list[str]) -> DataFrame:
    """Strip white space, line breaks and no-break spaces around scraped cells."""
    edge = r"^[\s\u00a0]+|[\s\u00a0]+$"
    return df.withColumns({c: F.regexp_replace(F.col(c), edge, "") for c in cols})


def clean_weather_daily(raw: DataFrame) -> DataFrame:
    """Typed daily weather: the label ``Www, Mmm d`` split into numbers.

    ``Year`` stays as requested from the site (not corrected from the weekday);
    an unreadable part is NULL and the row stays. ``AirportCode`` and
    ``Weather`` are untouched and the scraper's row index is dropped.
    """
    text = F.col("DateText")
    return raw.select(
        F.col("Year").cast("int").alias("Year"),
        date_text_month(text).alias("Month"),
        date_text_day(text).alias("DayOfMonth"),
        date_text_weekday(text).alias("DayOfWeek"),
        "AirportCode",
        "Weather",
    )


def weather_tokens(daily: DataFrame, trim: bool = False) -> DataFrame:
    """One row per comma-separated condition of each day.

    Pieces are kept exactly as written (``' Fog'`` differs from ``'Fog'``) and
    an empty piece is kept; NULL weather gives no row. ``trim=True`` strips
    white space, including no-break spaces, around each piece.
    """
    piece = F.explode(F.split(F.col("Weather"), ",", -1)).alias("Weather")
    out = daily.where(F.col("Weather").isNotNull()).select(
        "Year", "Month", "DayOfMonth", "AirportCode", piece
    )
    if trim:
        out = strip_text(out, ["Weather"])
    return out


def daily_conditions(daily: DataFrame) -> DataFrame:
    """``AirportCode, Year, Month, DayofMonth, conditions`` of the merged daily
    weather: each day's different conditions without outer white space.

    Winter listings carry the year they end in, so December days get the year
    before, as flights have it. A day without weather text has no conditions.
    """
    pieces = F.transform(F.split("Weather", ",", -1), lambda p: F.regexp_replace(p, r"(?U)^\s+|\s+$", ""))
    return daily.select(
        "AirportCode", F.when(F.col("Month") == 12, F.col("Year") - 1).otherwise(F.col("Year")).alias("Year"), "Month",
        F.col("DayOfMonth").alias("DayofMonth"),
        F.coalesce(F.array_distinct(F.array_remove(pieces, "")), F.array().cast("array<string>")).alias("conditions"))


def disruption_risk(flights: DataFrame, conditions: DataFrame) -> DataFrame:
    """Per condition at the departure airport, how many flights left under it and the
    shares cancelled and late, beside the same for all other flights.

    ``flights`` are typed, with cancelled and diverted ones; those without daily
    weather are left out. They are summed per airport and day before the join, so
    a busy airport is no larger than any other.
    """
    flown = "Cancelled = 0 AND Diverted = 0 AND DepDelay IS NOT NULL"
    counts = {"flights": F.count("*"), "cancelled": F.count_if(F.col("Cancelled") == 1),
              "flown": F.count_if(F.expr(flown)), "late": F.count_if(F.expr(f"{flown} AND DepDelay > 0"))}
    days = flights.groupBy(F.col("Origin").alias("AirportCode"), "Year", "Month", "DayofMonth").agg(
        *(c.alias(name) for name, c in counts.items()))
    # A null condition stands for all flights with weather.
    sums = (
        days.join(conditions, ["AirportCode", "Year", "Month", "DayofMonth"])
        .withColumn("Weather", F.explode(F.array_append("conditions", F.lit(None).cast("string"))))
        .groupBy("Weather").agg(*(F.sum(c).alias(c) for c in counts))
    )
    everything = F.max(F.when(F.col("Weather").isNull(), F.struct(*counts))).over(Window.partitionBy(F.lit(0)))
    other = {c: F.col("everything")[c] - F.col(c) for c in counts}
    # One row per condition text: few, however many flights there are.
    return sums.withColumn("everything", everything).where("Weather IS NOT NULL").select(
        "Weather", "flights", F.try_divide("cancelled", "flights").alias("cancelled_share"),
        F.try_divide("late", "flown").alias("late_share"), other["flights"].alias("other_flights"),
        F.try_divide(other["cancelled"], other["flights"]).alias("other_cancelled_share"),
        F.try_divide(other["late"], other["flown"]).alias("other_late_share"))


def _token_side(tokens: DataFrame) -> DataFrame:
    # Flight and weather tables both name a day column (DayofMonth vs
    # DayOfMonth), and column names resolve ignoring case; rename the weather
    # keys so the join condition is unambiguous.
    return tokens.select(
        F.col("Year").alias("w_year"),
        F.col("Month").alias("w_month"),
        F.col("DayOfMonth").alias("w_day"),
        F.col("AirportCode").alias("w_airport"),
        F.col("Weather").alias("w_weather"),
    )


def _join_on(flights: DataFrame, tokens: DataFrame, airport: str, keep_airport: bool) -> DataFrame:
    w = _token_side(tokens)
    cond = (
        (flights["Year"] == w["w_year"])
        & (flights["Month"] == w["w_month"])
        & (flights["DayofMonth"] == w["w_day"])
        & (flights[airport] == w["w_airport"])
    )
    joined = flights.join(w, cond, "inner")
    extra = [F.col("w_airport").alias("AirportCode")] if keep_airport else []
    return joined.select(*[flights[c] for c in flights.columns], *extra, F.col("w_weather").alias("Weather"))


def join_origin_weather(flights: DataFrame, tokens: DataFrame) -> DataFrame:
    """Each weather-delayed flight paired with every condition at its origin that day."""
    return _join_on(weather_delayed(flights), tokens, "Origin", keep_airport=False)


def join_dest_weather(flights: DataFrame, tokens: DataFrame) -> DataFrame:
    """Each weather-delayed flight paired with every condition at its destination,
    using the flight date even for arrivals after midnight."""
    return _join_on(weather_delayed(flights), tokens, "Dest", keep_airport=False)


def join_either_weather(flights: DataFrame, tokens: DataFrame) -> DataFrame:
    """Each weather-delayed flight paired with every condition at either end.

    The OR condition is rewritten as an equi-join: each flight is expanded to
    its distinct end airports, then joined on date and airport. A condition at
    both ends gives two rows; a flight whose origin equals its destination
    matches each token once.
    """
    delayed = weather_delayed(flights)
    ends = delayed.withColumn("_end", F.explode(F.array_distinct(F.array("Origin", "Dest"))))
    w = _token_side(tokens)
    cond = (
        (ends["Year"] == w["w_year"])
        & (ends["Month"] == w["w_month"])
        & (ends["DayofMonth"] == w["w_day"])
        & (ends["_end"] == w["w_airport"])
    )
    return ends.join(w, cond, "inner").select(
        *[F.col(c) for c in delayed.columns],
        F.col("w_airport").alias("AirportCode"),
        F.col("w_weather").alias("Weather"),
    )


def volume_delay(matched: DataFrame, side: str) -> DataFrame:
    """``ETDC`` and ``ETDM`` per ``side`` over weather-matched rows."""
    return (
        matched.groupBy(side)
        .agg(F.count("ElapsedTimeDelay").alias("ETDC"), F.avg("ElapsedTimeDelay").alias("ETDM"))
        .orderBy("ETDC", side)
    )


def weather_delay_frequency(either: DataFrame) -> DataFrame:
    """Pairs per condition text, most frequent first."""
    return (
        either.groupBy("Weather").agg(F.count(F.lit(1)).alias("Count"))
        .orderBy(F.desc("Count"), F.asc("Weather"))
    )


def weather_impact(matched: DataFrame) -> DataFrame:
    """Per condition: mean gap ``ETDM`` and matches ``Count``, largest gap first."""
    return (
        matched.groupBy("Weather")
        .agg(F.avg("ElapsedTimeDelay").alias("ETDM"), F.count(F.lit(1)).alias("Count"))
        .orderBy(F.desc_nulls_last("ETDM"), F.asc("Weather"))
    )


def band_report(matched: DataFrame, value: str, name: str, clock: str = "CRSDepTime") -> DataFrame:
    """Mean of ``value`` per time-of-day band of ``clock``; always four rows.

    The four bands come from a literal four-row table, so an empty band is a
    row with a NULL mean rather than a missing row.
    """
    sums = (
        matched.select(departure_band(F.col(clock)).alias("band"), F.col(value).alias("v"))
        .where(F.col("band").isNotNull())
        .groupBy("band").agg(F.avg("v").alias(name))
    )
    bands = matched.sparkSession.range(4).select(F.col("id").cast("int").alias("band"))
    # ``sums`` has at most one row per band (four), so broadcasting it is bounded.
    return bands.join(F.broadcast(sums), "band", "left").select("band", name).orderBy("band")


def weather_conflicts(daily: DataFrame) -> DataFrame:
    """Airport-days listed with at least two different conditions texts.

    NULL counts as a value; ``conditions`` holds the distinct non-NULL texts in
    code-point order. Rows are first reduced to distinct (day, text) pairs with
    their counts, so the per-day lists are built from at most one row per text.
    """
    keys = ["AirportCode", "Year", "Month", "DayOfMonth"]
    valid = daily.where(F.col("Month").isNotNull() & F.col("DayOfMonth").isNotNull())
    texts = valid.groupBy(*keys, "Weather").agg(F.count(F.lit(1)).alias("n"))
    per_day = texts.groupBy(*keys).agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_texts"),
        F.sort_array(F.collect_list("Weather")).alias("conditions"),
    )
    return per_day.where(F.col("n_texts") >= 2).select(*keys, "n_rows", "conditions")


def weather_coverage_report(raw: DataFrame) -> DataFrame:
    """Scrape completeness per airport and requested year.

    A readable row's calendar date is its month and day in ``Year - 1`` for
    December and in ``Year`` otherwise; the span runs from 1 December of
    ``Year - 1`` to 30 November of ``Year``.
    """
    text = F.col("DateText")
    month = date_text_month(text)
    day = date_text_day(text)
    cal_year = F.when(month == 12, F.col("Year") - 1).otherwise(F.col("Year"))
    date = F.try_to_date(F.format_string("%04d-%02d-%02d", cal_year, month, day), "yyyy-MM-dd")
    # Weekday of the date, 1 = Monday ... 7 = Sunday.
    iso_weekday = F.weekday(date) + 1
    distinct_rows = raw.groupBy("idx", "Year", "DateText", "AirportCode", "Weather").agg(
        F.count(F.lit(1)).alias("copies")
    )
    dated = distinct_rows.select(
        "AirportCode", "Year", "copies", date.alias("cal_date"),
        date_text_weekday(text).alias("name_weekday"), iso_weekday.alias("true_weekday"),
    )
    span_start = F.make_date(F.col("Year") - 1, F.lit(12), F.lit(1))
    span_end = F.make_date(F.col("Year"), F.lit(11), F.lit(30))
    per_group = dated.groupBy("AirportCode", "Year").agg(
        F.sum("copies").cast("bigint").alias("listed"),
        F.sum(F.when(F.col("cal_date").isNull(), F.col("copies")).otherwise(0)).cast("bigint").alias("unreadable"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("cal_date").alias("dated_days"),
        F.sum(
            F.when(
                F.col("cal_date").isNotNull()
                & ~F.col("name_weekday").eqNullSafe(F.col("true_weekday")),
                F.col("copies"),
            ).otherwise(0)
        ).cast("bigint").alias("weekday_mismatch"),
    )
    expected = (F.datediff(span_end, span_start) + 1).cast("bigint")
    return per_group.select(
        "AirportCode", "Year", "listed", "unreadable",
        expected.alias("expected_days"),
        (expected - F.col("dated_days")).cast("bigint").alias("missing_days"),
        (F.col("listed") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
        "weekday_mismatch",
    )


# Stored daily weather: one row per airport-day with the priority of its
# source, so that merging the same input again changes nothing.
DAILY_TABLE_COLUMNS = ("AirportCode", "Year", "Month", "DayOfMonth", "DayOfWeek", "Weather",
                       "source", "fetched_at", "seq")


def raw_daily_candidates(raw: DataFrame) -> DataFrame:
    """Scraped rows as merge candidates: source ``raw``, ranked by ``idx``."""
    text = F.col("DateText")
    return raw.select(
        "AirportCode", F.col("Year").cast("int").alias("Year"),
        date_text_month(text).alias("Month"), date_text_day(text).alias("DayOfMonth"),
        date_text_weekday(text).alias("DayOfWeek"), "Weather",
        F.lit("raw").alias("source"), F.lit(None).cast("timestamp").alias("fetched_at"),
        F.col("idx").cast("bigint").alias("seq"),
    )


def page_daily_candidates(page_rows: DataFrame) -> DataFrame:
    """Rows extracted from pages (with ``fetched_at`` and ``pos``) as merge
    candidates: source ``page``, ranked by fetch time, then page position."""
    text = F.col("DateText")
    return page_rows.select(
        "AirportCode", F.col("Year").cast("int").alias("Year"),
        date_text_month(text).alias("Month"), date_text_day(text).alias("DayOfMonth"),
        date_text_weekday(text).alias("DayOfWeek"), "Weather",
        F.lit("page").alias("source"), F.col("fetched_at"),
        F.col("pos").cast("bigint").alias("seq"),
    )


def merge_daily_weather(candidates: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """One row per (AirportCode, Year, Month, DayOfMonth), newer data winning.

    Page rows beat scraped rows, a later fetch beats an earlier one, and then
    the larger ``seq`` (scraper row index or page position) wins. Rows without
    a month or day are left out. The winner of each key is picked with one
    ``max_by`` aggregate, which combines partially per partition, so a key
    repeated many times never gathers its rows in one place.
    """
    rows = candidates.select(*DAILY_TABLE_COLUMNS)
    if current is not None:
        rows = current.select(*DAILY_TABLE_COLUMNS).unionByName(rows)
    rows = rows.where(F.col("Month").isNotNull() & F.col("DayOfMonth").isNotNull())
    priority = F.struct(
        F.when(F.col("source") == "page", 1).otherwise(0),
        F.coalesce(F.col("fetched_at"), F.lit(0).cast("timestamp")),
        F.col("seq"),
        F.col("Weather"),
        F.col("DayOfWeek"),
    )
    winner = F.max_by(F.struct("DayOfWeek", "Weather", "source", "fetched_at", "seq"), priority)
    keys = ["AirportCode", "Year", "Month", "DayOfMonth"]
    return rows.groupBy(*keys).agg(winner.alias("w")).select(
        *keys, "w.DayOfWeek", "w.Weather", "w.source", "w.fetched_at", "w.seq"
    )


def enrich_with_weather(completed: DataFrame, daily: DataFrame) -> DataFrame:
    """Completed flights with the day's weather at both ends; none dropped.

    Two left joins on date and airport against one-row-per-airport-day weather,
    so each flight row stays exactly once.
    """
    def side(prefix: str) -> DataFrame:
        return daily.select(
            F.col("AirportCode").alias(f"{prefix}_airport"), F.col("Year").alias(f"{prefix}_year"),
            F.col("Month").alias(f"{prefix}_month"), F.col("DayOfMonth").alias(f"{prefix}_day"),
            F.col("Weather").alias(f"{prefix}_weather"),
        )

    o, d = side("origin"), side("dest")
    base = completed.select(
        "Year", "Month", "DayofMonth", "UniqueCarrier", "FlightNum", "Origin", "Dest",
        "CRSDepTime", "DepDelay", "ArrDelay", "WeatherDelay",
    )

    def cond(df: DataFrame, w: DataFrame, prefix: str, airport: str):
        return ((df["Year"] == w[f"{prefix}_year"]) & (df["Month"] == w[f"{prefix}_month"])
                & (df["DayofMonth"] == w[f"{prefix}_day"]) & (df[airport] == w[f"{prefix}_airport"]))

    with_origin = base.join(o, cond(base, o, "origin", "Origin"), "left")
    both = with_origin.join(d, cond(with_origin, d, "dest", "Dest"), "left")
    return both.select(*base.columns, "origin_weather", "dest_weather")


def route_weather_impact(matched: DataFrame) -> DataFrame:
    """Per route and condition: mean gap ``ETDM`` and matches ``Count``."""
    return matched.groupBy("Origin", "Dest", "Weather").agg(
        F.avg("ElapsedTimeDelay").alias("ETDM"), F.count(F.lit(1)).alias("Count")
    )
