"""Physical plans: no Cartesian products, no row-at-a-time Python, no shuffle
joins against small tables, partial aggregation before every shuffle, and
filters and column pruning reaching the Parquet scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from contrail.jobs import flights as fj
from contrail.jobs import reports as rj
from contrail.jobs import weather as wj

JOBS = [
    fj.clean_hub_flights, fj.hub_network, fj.airport_traffic, fj.top_origins, fj.deduplicate_flights,
    fj.flight_quality_report, rj.route_elapsed_delay, rj.origin_volume_delay, rj.hub_route_elapsed_delay,
    rj.route_delay_matrix, rj.route_cause_means, rj.airport_daily_delays, rj.late_arrival_mean,
    rj.route_delay_quantiles, rj.aircraft_utilisation, wj.join_either_weather, wj.origin_weather_impact, wj.band_elapsed_delay,
    wj.band_dest_weather_arrival_clock, wj.weather_delay_frequency, wj.weather_conflicts,
    wj.weather_coverage_report,
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_shape(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "SortMergeJoin"):
        assert banned not in text, banned
    if "HashAggregate" in text and "Exchange" in text:
        assert "partial_" in text


def test_scan_reads_only_needed_columns(spark, small_dir):
    text = plan_text(rj.route_elapsed_delay(spark, small_dir))
    assert "PushedFilters: [IsNotNull(Cancelled), IsNotNull(Diverted), EqualTo(Cancelled,0), EqualTo(Diverted,0)" in text
    schema_lines = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schema_lines and all("TailNum" not in line and "Distance" not in line for line in schema_lines)
