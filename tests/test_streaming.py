"""Streams over flight files that land in several parts, with restarts."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from contrail.operators import cleaning, reports
from contrail.sources.flights import read_typed_flights
from contrail.streaming import jobs as sj
from contrail.streaming.sources import typed_flight_stream
from contrail.jobs import reports as rj
from tests.compare import assert_matches_sql


def land(table, folder, start, stop, parts):
    """Write rows [start, stop) of ``table`` as ``parts`` files, in order."""
    n = stop - start
    for i in range(parts):
        lo = start + i * n // parts
        hi = start + (i + 1) * n // parts
        path = os.path.join(folder, f"flights-{start:07d}-{i:03d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        os.utime(path, (1_700_000_000 + start + i, 1_700_000_000 + start + i))


@pytest.fixture()
def landing(small_dir, scratch):
    table = pq.read_table(os.path.join(small_dir, "flights.parquet"))
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    return table, folder


def run(query):
    query.awaitTermination()


def test_running_route_delay_survives_restarts(spark, small_dir, scratch, landing):
    table, folder = landing
    half = table.num_rows // 2
    land(table, folder, 0, half, 3)
    sink, ck = os.path.join(scratch, "sink"), os.path.join(scratch, "ck")
    def stream():
        return typed_flight_stream(spark, folder, max_files_per_trigger=1)

    run(sj.start_route_delay(stream(), sink, ck))
    land(table, folder, half, table.num_rows, 2)
    run(sj.start_route_delay(stream(), sink, ck))
    # A restart with no new files must not change anything.
    run(sj.start_route_delay(stream(), sink, ck))
    got = sj.read_route_delay(spark, sink)
    assert_matches_sql(got, small_dir, rj.ROUTE_ELAPSED_DELAY_SQL.replace(
        "avg(ElapsedTimeDelay) AS ETDM", "count(ElapsedTimeDelay) AS ETDC, avg(ElapsedTimeDelay) AS ETDM"))
    batch = reports.route_elapsed_delay(cleaning.clean_analysis_flights(read_typed_flights(spark, small_dir)))
    assert got.count() == batch.count()


def test_ingest_appends_each_row_once(spark, small_dir, scratch, landing):
    table, folder = landing
    land(table, folder, 0, 1000, 2)
    out, ck = os.path.join(scratch, "table"), os.path.join(scratch, "ck")
    def stream():
        return typed_flight_stream(spark, folder, max_files_per_trigger=1)

    run(sj.start_flight_ingest(stream(), out, ck))
    land(table, folder, 1000, table.num_rows, 3)
    run(sj.start_flight_ingest(stream(), out, ck))
    run(sj.start_flight_ingest(stream(), out, ck))
    got = sj.read_ingested(spark, out)
    expected = read_typed_flights(spark, small_dir)
    assert got.count() == expected.count() == table.num_rows
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_airport_daily_stream_equals_batch(spark, small_dir, scratch, landing):
    table, folder = landing
    land(table, folder, 0, table.num_rows, 4)
    sink, ck = os.path.join(scratch, "sink"), os.path.join(scratch, "ck")
    run(sj.start_airport_daily(typed_flight_stream(spark, folder, max_files_per_trigger=2), sink, ck))
    assert_matches_sql(sj.read_airport_daily(spark, sink), small_dir, rj.AIRPORT_DAILY_DELAYS_SQL)


def test_weather_impact_stream_equals_batch(spark, small_dir, scratch, landing):
    from contrail.jobs import weather as wj

    table, folder = landing
    land(table, folder, 0, table.num_rows, 3)
    sink, ck = os.path.join(scratch, "sink"), os.path.join(scratch, "ck")
    stream = typed_flight_stream(spark, folder, max_files_per_trigger=1)
    run(sj.start_origin_weather_impact(stream, wj.tokens(spark, small_dir), sink, ck))
    got = sj.read_origin_weather_impact(spark, sink)
    assert_matches_sql(got, small_dir, wj.ORIGIN_WEATHER_IMPACT_SQL)
    assert got.where(F.col("Count") <= 0).count() == 0


def test_snapshot_then_more_batches(spark, small_dir, scratch, landing):
    from contrail.streaming.sinks import read_running_aggregate, snapshot_running_aggregate

    table, folder = landing
    half = table.num_rows // 2
    land(table, folder, 0, half, 2)
    sink, ck, snap = (os.path.join(scratch, n) for n in ("sink", "ck", "snap"))

    def stream():
        return typed_flight_stream(spark, folder, max_files_per_trigger=1)

    run(sj.start_route_delay(stream(), sink, ck))
    snapshot_running_aggregate(spark, sink, sj.ROUTE_KEYS, snap)
    land(table, folder, half, table.num_rows, 2)
    run(sj.start_route_delay(stream(), sink, ck))
    with_snapshot = read_running_aggregate(spark, sink, sj.ROUTE_KEYS, snapshot=snap)
    without = read_running_aggregate(spark, sink, sj.ROUTE_KEYS)
    assert with_snapshot.exceptAll(without).count() == 0 and without.exceptAll(with_snapshot).count() == 0
    assert with_snapshot.count() == without.count()
