"""The multi-year analysis returns the same numbers as the single reports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from contrail.jobs import notebook as nj
from contrail.jobs import reports as rj
from contrail.jobs import weather as wj


@pytest.fixture(scope="module")
def long_table(spark, small_dir):
    return nj.delay_report_notebook(spark, small_dir).cache()


def measure(long_table, report, name):
    rows = long_table.where((F.col("report") == report) & (F.col("measure") == name)).collect()
    return {r["group_key"]: r["value"] for r in rows}


def test_reports_present(long_table):
    names = {r["report"] for r in long_table.select("report").distinct().collect()}
    assert {"route_elapsed_delay", "origin_volume_delay", "band_elapsed_delay", "late_arrival_mean",
            "origin_weather_impact", "cause_means_nonzero"} <= names


def test_origin_volume_matches_single_report(spark, small_dir, long_table):
    single = {r["Origin"]: r for r in rj.origin_volume_delay(spark, small_dir).collect()}
    counts = measure(long_table, "origin_volume_delay", "ETDC")
    means = measure(long_table, "origin_volume_delay", "ETDM")
    assert set(counts) == set(single)
    for k, r in single.items():
        assert counts[k] == r["ETDC"]
        assert (means[k] is None and r["ETDM"] is None) or means[k] == pytest.approx(r["ETDM"])


def test_bands_match_single_report(spark, small_dir, long_table):
    single = {f"band={r['band']}": r["ArrM"] for r in wj.band_arrival_delay(spark, small_dir).collect()}
    got = measure(long_table, "band_arrival_delay", "ArrM")
    assert set(got) == set(single)
    for k, v in single.items():
        assert (got[k] is None and v is None) or got[k] == pytest.approx(v)
