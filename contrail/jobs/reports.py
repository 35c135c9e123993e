"""Delay report jobs over the flight records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.jobs.base_sql import ANALYSIS_CLEAN, ANALYSIS_HUB_CLEAN, COMPLETED, TYPED_FLIGHTS, hub_only
from contrail.operators import approx, breaks, cleaning, reports
from contrail.sources.flights import read_typed_flights


def _completed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.completed_flights(read_typed_flights(spark, tables_dir))


def _analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_analysis_flights(read_typed_flights(spark, tables_dir))


def _analysis_hubs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_analysis_hub_flights(read_typed_flights(spark, tables_dir))


def delay_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean delays per day of the month over completed flights."""
    return reports.delay_by_day(_completed(spark, tables_dir))


DELAY_BY_DAY_SQL = f"""SELECT DayofMonth, avg(ArrDelay) AS avg_arrdelay, avg(DepDelay) AS avg_depdelay
FROM ({COMPLETED}) GROUP BY DayofMonth"""


def delay_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean delays per month over completed flights."""
    return reports.delay_by_month(_completed(spark, tables_dir))


DELAY_BY_MONTH_SQL = f"""SELECT Month, avg(ArrDelay) AS avg_arrdelay, avg(DepDelay) AS avg_depdelay
FROM ({COMPLETED}) GROUP BY Month"""


def delay_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean delays per day of the week over completed flights."""
    return reports.delay_by_weekday(_completed(spark, tables_dir))


DELAY_BY_WEEKDAY_SQL = f"""SELECT DayOfWeek, avg(ArrDelay) AS avg_arrdelay, avg(DepDelay) AS avg_depdelay
FROM ({COMPLETED}) GROUP BY DayOfWeek"""


def delay_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean delays per carrier over completed flights."""
    return reports.delay_by_carrier(_completed(spark, tables_dir))


DELAY_BY_CARRIER_SQL = f"""SELECT UniqueCarrier, avg(ArrDelay) AS arrdelay_avg, avg(DepDelay) AS depdelay_avg
FROM ({COMPLETED}) GROUP BY UniqueCarrier"""


def origin_arrival_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival-delay mean, max and min per departure airport."""
    return reports.origin_arrival_stats(_completed(spark, tables_dir))


ORIGIN_ARRIVAL_STATS_SQL = f"""SELECT Origin, avg(ArrDelay) AS avg_arrdelay, max(ArrDelay) AS max_arrdelay,
  min(ArrDelay) AS min_arrdelay FROM ({COMPLETED}) GROUP BY Origin"""


def dest_departure_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departure-delay mean, max and min per arrival airport."""
    return reports.dest_departure_stats(_completed(spark, tables_dir))


DEST_DEPARTURE_STATS_SQL = f"""SELECT Dest, avg(DepDelay) AS avg_depdelay, max(DepDelay) AS max_depdelay,
  min(DepDelay) AS min_depdelay FROM ({COMPLETED}) GROUP BY Dest"""


def cause_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean minutes per cause over completed flights, missing causes as 0."""
    return reports.cause_means(cleaning.fill_delay_causes(_completed(spark, tables_dir)))


CAUSE_MEANS_SQL = f"""SELECT avg(coalesce(CarrierDelay, 0)) AS avg_CarrierDelay,
  avg(coalesce(WeatherDelay, 0)) AS avg_WeatherDelay, avg(coalesce(NASDelay, 0)) AS avg_NASDelay,
  avg(coalesce(SecurityDelay, 0)) AS avg_SecurityDelay,
  avg(coalesce(LateAircraftDelay, 0)) AS avg_LateAircraftDelay
FROM ({COMPLETED})"""

_NONZERO_CAUSES = """avg(NULLIF(CarrierDelay, 0)) AS avg_CarrierDelay,
  avg(NULLIF(WeatherDelay, 0)) AS avg_WeatherDelay, avg(NULLIF(NASDelay, 0)) AS avg_NASDelay,
  avg(NULLIF(SecurityDelay, 0)) AS avg_SecurityDelay,
  avg(NULLIF(LateAircraftDelay, 0)) AS avg_LateAircraftDelay"""


def cause_means_nonzero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cause's mean over the hub flights where it is non-zero."""
    return reports.cause_means_nonzero(_analysis_hubs(spark, tables_dir))


CAUSE_MEANS_NONZERO_SQL = f"SELECT {_NONZERO_CAUSES} FROM ({ANALYSIS_HUB_CLEAN})"


def route_cause_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hub route: flights and each cause's mean where it applied."""
    return reports.route_cause_means(_analysis_hubs(spark, tables_dir))


ROUTE_CAUSE_MEANS_SQL = f"""SELECT Origin, Dest, count(*) AS flights, {_NONZERO_CAUSES}
FROM ({ANALYSIS_HUB_CLEAN}) GROUP BY Origin, Dest"""


def origin_cause_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per departure airport: completed flights and each cause's mean where it applied."""
    return reports.origin_cause_means(_completed(spark, tables_dir))


ORIGIN_CAUSE_MEANS_SQL = f"""SELECT Origin, count(*) AS flights, {_NONZERO_CAUSES}
FROM ({COMPLETED}) GROUP BY Origin"""


def route_elapsed_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean clock-number elapsed-time gap per directed route, all airports."""
    return reports.route_elapsed_delay(_analysis(spark, tables_dir))


ROUTE_ELAPSED_DELAY_SQL = f"""SELECT Origin, Dest, avg(ElapsedTimeDelay) AS ETDM
FROM ({ANALYSIS_CLEAN}) GROUP BY Origin, Dest"""


def hub_route_elapsed_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean minutes-basis elapsed-time gap per route between the ten hubs."""
    return reports.route_elapsed_delay(cleaning.clean_hub_flights(read_typed_flights(spark, tables_dir)))


HUB_ROUTE_ELAPSED_DELAY_SQL = f"""SELECT Origin, Dest, avg(CRSElapsedTime - ActualElapsedTime) AS ETDM
FROM ({hub_only(COMPLETED)}) GROUP BY Origin, Dest"""


def origin_volume_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap count and mean per departure airport, smallest counts first."""
    return reports.origin_volume_delay(_analysis(spark, tables_dir))


ORIGIN_VOLUME_DELAY_SQL = f"""SELECT Origin, count(ElapsedTimeDelay) AS ETDC, avg(ElapsedTimeDelay) AS ETDM
FROM ({ANALYSIS_CLEAN}) GROUP BY Origin ORDER BY ETDC, Origin"""


def dest_volume_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap count and mean per arrival airport, smallest counts first."""
    return reports.dest_volume_delay(_analysis(spark, tables_dir))


DEST_VOLUME_DELAY_SQL = f"""SELECT Dest, count(ElapsedTimeDelay) AS ETDC, avg(ElapsedTimeDelay) AS ETDM
FROM ({ANALYSIS_CLEAN}) GROUP BY Dest ORDER BY ETDC, Dest"""


def route_delay_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap count and mean per year and route."""
    return reports.route_delay_by_year(_analysis(spark, tables_dir))


ROUTE_DELAY_BY_YEAR_SQL = f"""SELECT Year, Origin, Dest, count(ElapsedTimeDelay) AS ETDC,
  avg(ElapsedTimeDelay) AS ETDM FROM ({ANALYSIS_CLEAN}) GROUP BY Year, Origin, Dest"""


def late_arrival_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean positive arrival delay of hub flights per destination."""
    return reports.late_arrival_mean(_analysis_hubs(spark, tables_dir))


LATE_ARRIVAL_MEAN_SQL = f"""SELECT Dest, avg(ArrDelay) AS delarr FROM ({ANALYSIS_HUB_CLEAN})
WHERE ArrDelay > 0 GROUP BY Dest ORDER BY delarr, Dest"""


def late_departure_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean positive departure delay of hub flights per origin."""
    return reports.late_departure_mean(_analysis_hubs(spark, tables_dir))


LATE_DEPARTURE_MEAN_SQL = f"""SELECT Origin, avg(DepDelay) AS deldep FROM ({ANALYSIS_HUB_CLEAN})
WHERE DepDelay > 0 GROUP BY Origin ORDER BY deldep, Origin"""


def airport_daily_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily operations summary per departure airport."""
    return reports.airport_daily_delays(read_typed_flights(spark, tables_dir))


AIRPORT_DAILY_DELAYS_SQL = f"""SELECT Origin, Year, Month, DayofMonth, count(*) AS flights,
  count(*) FILTER (WHERE Cancelled = 1) AS cancelled, count(*) FILTER (WHERE Diverted = 1) AS diverted,
  avg(DepDelay) FILTER (WHERE Cancelled = 0 AND Diverted = 0) AS avg_depdelay,
  avg(ArrDelay) FILTER (WHERE Cancelled = 0 AND Diverted = 0) AS avg_arrdelay
FROM ({TYPED_FLIGHTS}) GROUP BY Origin, Year, Month, DayofMonth"""


def carrier_month_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed flights and mean delays per carrier and month."""
    return reports.carrier_month_delays(_completed(spark, tables_dir))


CARRIER_MONTH_DELAYS_SQL = f"""SELECT UniqueCarrier, Year, Month, count(*) AS flights,
  avg(ArrDelay) AS avg_arrdelay, avg(DepDelay) AS avg_depdelay
FROM ({COMPLETED}) GROUP BY UniqueCarrier, Year, Month"""


def route_delay_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route gap means between the ten busiest departure airports, as a matrix."""
    return reports.route_delay_matrix(_analysis(spark, tables_dir), 10)


ROUTE_DELAY_MATRIX_SQL = f"""WITH c AS ({ANALYSIS_CLEAN}),
r AS (SELECT Origin AS hub, CAST(row_number() OVER (ORDER BY count(*) DESC, Origin) AS INTEGER) AS rk
      FROM c GROUP BY Origin ORDER BY count(*) DESC, Origin LIMIT 10),
m AS (SELECT c.Origin, d.rk AS dest_rank, avg(c.ElapsedTimeDelay) AS etdm
      FROM c JOIN r d ON c.Dest = d.hub GROUP BY c.Origin, d.rk)
SELECT o.hub AS Origin, o.rk AS origin_rank,
""" + ",\n".join(
    f"  max(m.etdm) FILTER (WHERE m.dest_rank = {k}) AS to_{k}" for k in range(1, 11)
) + """
FROM r o LEFT JOIN m ON m.Origin = o.hub GROUP BY o.hub, o.rk ORDER BY o.rk"""


def delay_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed flights and mean delays per scheduled departure hour."""
    return reports.delay_by_hour(_completed(spark, tables_dir))


DELAY_BY_HOUR_SQL = f"""SELECT CAST(CRSDepTime // 100 AS INTEGER) AS hour, count(*) AS flights,
  avg(ArrDelay) AS avg_arrdelay, avg(DepDelay) AS avg_depdelay
FROM ({COMPLETED}) GROUP BY CAST(CRSDepTime // 100 AS INTEGER)"""


def aircraft_utilisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed flights, routes, days and mean delays per aircraft."""
    return reports.aircraft_utilisation(_completed(spark, tables_dir))


AIRCRAFT_UTILISATION_SQL = f"""SELECT CASE WHEN TailNum NOT IN ('0', '000000') THEN TailNum END AS TailNum,
  count(*) AS flights, count(DISTINCT (Origin, Dest)) AS routes,
  count(DISTINCT (Year, Month, DayofMonth)) AS days,
  avg(ArrDelay) AS avg_arrdelay, avg(DepDelay) AS avg_depdelay
FROM ({COMPLETED}) GROUP BY CASE WHEN TailNum NOT IN ('0', '000000') THEN TailNum END"""


def route_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of arrival delay per route."""
    return approx.route_delay_quantiles(_completed(spark, tables_dir))


def approx_top_origins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-pass estimate of the ten busiest departure airports."""
    return approx.approx_top_origins(_completed(spark, tables_dir), 10)



def route_delay_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The months in which a route's arrival delay changed for good, with its mean from
    each of them on."""
    return breaks.route_delay_breaks(_completed(spark, tables_dir))
