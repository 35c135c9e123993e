"""The multi-year delay analysis: every route, airport, weather, band,
lateness and cause report over six yearly flight files, as one long table.

The flights are read in one scan restricted to the analysis years, cleaned
once and stored as Parquet in the shared folder; every report then reads
that copy instead of re-reading and re-cleaning the raw records. The
hub-restricted reports reuse the same copy through two broadcast semi
joins against the (at most ten-row) hub list.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators import cleaning, hubs, reports, weather

NOTEBOOK_YEARS = (2003, 2004, 2005, 2006, 2007, 2008)


def notebook_reports(analysis: DataFrame, tokens: DataFrame, n_hubs: int = 10) -> dict[str, DataFrame]:
    """Every report of the analysis, keyed by report name.

    ``analysis`` holds flights cleaned for the delay analysis (clock-number
    elapsed delay, all airports); ``tokens`` the daily condition tokens.
    """
    hub_flights = hubs.hub_network(analysis, n_hubs)
    origin_matched_hubs = weather.join_origin_weather(hub_flights, tokens)
    origin_matched = weather.join_origin_weather(analysis, tokens)
    dest_matched = weather.join_dest_weather(analysis, tokens)
    return {
        "route_elapsed_delay": reports.route_elapsed_delay(analysis),
        "origin_volume_delay": reports.origin_volume_delay(analysis),
        "dest_volume_delay": reports.dest_volume_delay(analysis),
        "band_elapsed_delay": weather.band_report(origin_matched_hubs, "ElapsedTimeDelay", "ETDM"),
        "band_arrival_delay": weather.band_report(origin_matched_hubs, "ArrDelay", "ArrM"),
        "band_departure_delay": weather.band_report(origin_matched_hubs, "DepDelay", "DepM"),
        "weather_origin_volume_delay": weather.volume_delay(origin_matched_hubs, "Origin"),
        "weather_dest_volume_delay": weather.volume_delay(origin_matched_hubs, "Dest"),
        "origin_weather_impact": weather.weather_impact(origin_matched),
        "dest_weather_impact": weather.weather_impact(dest_matched),
        "band_dest_weather_delay": weather.band_report(dest_matched, "ElapsedTimeDelay", "ETDM"),
        "band_dest_weather_arrival_clock": weather.band_report(
            dest_matched, "ElapsedTimeDelay", "ETDM", clock="CRSArrTime"),
        "late_arrival_mean": reports.late_arrival_mean(hub_flights),
        "late_departure_mean": reports.late_departure_mean(hub_flights),
        "cause_means_nonzero": reports.cause_means_nonzero(hub_flights),
    }


def to_long(name: str, report: DataFrame) -> DataFrame:
    """A report as ``report, group_key, measure, value`` rows.

    Text columns form the group key (joined with ``|``); every numeric column
    becomes one measure row.
    """
    text = [f.name for f in report.schema.fields if f.dataType.simpleString() == "string"]
    numeric = [f.name for f in report.schema.fields if f.name not in text]
    if "band" in numeric:
        numeric.remove("band")
        key = F.concat(F.lit("band="), F.col("band").cast("string"))
    elif text:
        key = F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("")) for c in text])
    else:
        key = F.lit("")
    measures = F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in numeric
    ])).alias("m")
    return report.select(F.lit(name).alias("report"), key.alias("group_key"), measures).select(
        "report", "group_key", "m.measure", "m.value"
    )


def long_table(named: dict[str, DataFrame]) -> DataFrame:
    """All reports stacked in the long layout."""
    return reduce(DataFrame.unionByName, [to_long(k, v) for k, v in named.items()])


def clean_for_notebook(flights: DataFrame, path: str) -> DataFrame:
    """The analysis cleaning, stored as Parquet at ``path``, so that each report
    reads only its own columns and rows."""
    cleaning.clean_analysis_flights(flights).write.parquet(path)
    return flights.sparkSession.read.parquet(path)


def notebook_years(years: Iterable[int] | None = None) -> list[int]:
    return sorted(years or NOTEBOOK_YEARS)
