"""Flight cleaning, hub and report jobs against their SQL statements."""

from __future__ import annotations

import pytest

from contrail.jobs import flights as fj
from contrail.jobs import reports as rj
from tests.compare import assert_matches_sql

CASES = [
    (fj.completed_flights, fj.COMPLETED_FLIGHTS_SQL),
    (fj.fill_delay_causes, fj.FILL_DELAY_CAUSES_SQL),
    (fj.clean_hub_flights, fj.CLEAN_HUB_FLIGHTS_SQL),
    (fj.clean_analysis_flights, fj.CLEAN_ANALYSIS_FLIGHTS_SQL),
    (fj.clean_analysis_hub_flights, fj.CLEAN_ANALYSIS_HUB_FLIGHTS_SQL),
    (fj.clean_model_flights, fj.CLEAN_MODEL_FLIGHTS_SQL),
    (fj.weather_delayed_flights, fj.WEATHER_DELAYED_FLIGHTS_SQL),
    (fj.derive_elapsed_delay, fj.DERIVE_ELAPSED_DELAY_SQL),
    (fj.airport_traffic, fj.AIRPORT_TRAFFIC_SQL),
    (fj.top_origins, fj.TOP_ORIGINS_SQL),
    (fj.top_destinations, fj.TOP_DESTINATIONS_SQL),
    (fj.hub_network, fj.HUB_NETWORK_SQL),
    (fj.deduplicate_flights, fj.DEDUPLICATE_FLIGHTS_SQL),
    (rj.delay_by_day, rj.DELAY_BY_DAY_SQL),
    (rj.delay_by_month, rj.DELAY_BY_MONTH_SQL),
    (rj.delay_by_weekday, rj.DELAY_BY_WEEKDAY_SQL),
    (rj.delay_by_carrier, rj.DELAY_BY_CARRIER_SQL),
    (rj.delay_by_hour, rj.DELAY_BY_HOUR_SQL),
    (rj.aircraft_utilisation, rj.AIRCRAFT_UTILISATION_SQL),
    (rj.origin_arrival_stats, rj.ORIGIN_ARRIVAL_STATS_SQL),
    (rj.dest_departure_stats, rj.DEST_DEPARTURE_STATS_SQL),
    (rj.cause_means, rj.CAUSE_MEANS_SQL),
    (rj.cause_means_nonzero, rj.CAUSE_MEANS_NONZERO_SQL),
    (rj.route_cause_means, rj.ROUTE_CAUSE_MEANS_SQL),
    (rj.origin_cause_means, rj.ORIGIN_CAUSE_MEANS_SQL),
    (rj.route_elapsed_delay, rj.ROUTE_ELAPSED_DELAY_SQL),
    (rj.hub_route_elapsed_delay, rj.HUB_ROUTE_ELAPSED_DELAY_SQL),
    (rj.origin_volume_delay, rj.ORIGIN_VOLUME_DELAY_SQL),
    (rj.dest_volume_delay, rj.DEST_VOLUME_DELAY_SQL),
    (rj.route_delay_by_year, rj.ROUTE_DELAY_BY_YEAR_SQL),
    (rj.late_arrival_mean, rj.LATE_ARRIVAL_MEAN_SQL),
    (rj.late_departure_mean, rj.LATE_DEPARTURE_MEAN_SQL),
    (rj.airport_daily_delays, rj.AIRPORT_DAILY_DELAYS_SQL),
    (rj.carrier_month_delays, rj.CARRIER_MONTH_DELAYS_SQL),
    (rj.route_delay_matrix, rj.ROUTE_DELAY_MATRIX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, tables_dir), tables_dir, sql)


def test_quality_report_matches_sql(spark, odd_dir):
    assert_matches_sql(fj.flight_quality_report(spark, odd_dir), odd_dir, fj.FLIGHT_QUALITY_REPORT_SQL)
