"""Weather parsing, tokens, joins and weather reports against their SQL statements."""

from __future__ import annotations

import pytest

from contrail.jobs import weather as wj
from tests.compare import assert_matches_sql

CASES = [
    (wj.clean_weather_daily, wj.CLEAN_WEATHER_DAILY_SQL),
    (wj.weather_tokens, wj.WEATHER_TOKENS_SQL),
    (wj.join_origin_weather, wj.JOIN_ORIGIN_WEATHER_SQL),
    (wj.join_dest_weather, wj.JOIN_DEST_WEATHER_SQL),
    (wj.join_either_weather, wj.JOIN_EITHER_WEATHER_SQL),
    (wj.weather_origin_volume_delay, wj.WEATHER_ORIGIN_VOLUME_DELAY_SQL),
    (wj.weather_dest_volume_delay, wj.WEATHER_DEST_VOLUME_DELAY_SQL),
    (wj.weather_delay_frequency, wj.WEATHER_DELAY_FREQUENCY_SQL),
    (wj.origin_weather_impact, wj.ORIGIN_WEATHER_IMPACT_SQL),
    (wj.dest_weather_impact, wj.DEST_WEATHER_IMPACT_SQL),
    (wj.route_weather_impact, wj.ROUTE_WEATHER_IMPACT_SQL),
    (wj.band_elapsed_delay, wj.BAND_ELAPSED_DELAY_SQL),
    (wj.band_arrival_delay, wj.BAND_ARRIVAL_DELAY_SQL),
    (wj.band_departure_delay, wj.BAND_DEPARTURE_DELAY_SQL),
    (wj.band_dest_weather_delay, wj.BAND_DEST_WEATHER_DELAY_SQL),
    (wj.band_dest_weather_arrival_clock, wj.BAND_DEST_WEATHER_ARRIVAL_CLOCK_SQL),
    (wj.weather_conflicts, wj.WEATHER_CONFLICTS_SQL),
    (wj.weather_coverage_report, wj.WEATHER_COVERAGE_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, tables_dir), tables_dir, sql)
