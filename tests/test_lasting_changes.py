"""Breaks in delay series, penalties tested on later years, and aircraft followed in a stream."""

from __future__ import annotations

import os
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from contrail.jobs import model as mj
from contrail.jobs import reports as rj
from contrail.jobs import streams
from contrail.operators import model as ml
from contrail.operators import tuning
from contrail.operators.breaks import segment_starts
from contrail.schemas import LANDED_FLEET_SCHEMA
from contrail.sources.flights import read_typed_flights
from contrail.sources.tables import read_table
from contrail.streaming import jobs as sj
from contrail.streaming.sources import landed_flight_stream
from tests.compare import assert_matches_sql


def _every_cut(values, least, penalty):
    """Try all cuts; of equally cheap ones take the one with fewest, then earliest breaks."""
    n, found = len(values), []
    for k in range(n // least):
        for breaks in combinations(range(least, n), k):
            edges = [0, *breaks, n]
            parts = [values[a:b] for a, b in zip(edges, edges[1:])]
            if min(map(len, parts)) >= least:
                found.append((sum(((p - p.mean()) ** 2).sum() for p in parts) + len(parts) * penalty * values.var() * np.log(n), k, breaks))
    cheapest = min(found)[0]
    return [0, *min((k, breaks) for cost, k, breaks in found if cost <= cheapest + 1e-6)[1]]


def test_cuts_equal_a_search_of_all_cuts():
    rng = np.random.default_rng(5)
    for trial in range(150):
        n, least = int(rng.integers(4, 13)), int(rng.integers(2, 4))
        # Whole numbers make ties.
        values = rng.integers(0, 3, n).astype(float) + 8 * (np.arange(n) > n / 2) * (trial % 3)
        expected = _every_cut(values, least, 0.3) if n >= 2 * least else [0]
        assert segment_starts(values, least, 0.3) == expected == segment_starts(values + 1000, least, 0.3)
    assert segment_starts(np.zeros(72)) == [0] == segment_starts(np.arange(11.0))
    assert segment_starts(np.repeat([3.0, 20.0, 5.0], 24)) == [0, 24, 48]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_segments_cover_every_month_of_a_route(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    months = read_typed_flights(spark, tables_dir).where("Cancelled = 0 AND Diverted = 0 AND ArrDelay IS NOT NULL").groupBy(
        "Origin", "Dest", "Year", "Month").agg(F.avg("ArrDelay").alias("delay"))
    expected = {(r.Origin, r.Dest): r for r in months.groupBy("Origin", "Dest").agg(F.count("*").alias("n"), F.sum("delay").alias("total")).collect()}
    found = rj.route_delay_breaks(spark, tables_dir)
    assert found.columns == ["Origin", "Dest", "Year", "Month", "months", "avg_arrdelay"]
    got = found.groupBy("Origin", "Dest").agg(F.sum("months").alias("n"), F.sum(F.col("months") * F.col("avg_arrdelay")).alias("total")).collect()
    assert len(got) == len(expected) > 0
    for r in got:
        assert (r.n, r.total) == (expected[r.Origin, r.Dest].n, pytest.approx(expected[r.Origin, r.Dest].total))


def test_penalties_are_tested_on_later_years(spark, small_dir, scratch):
    """One pass of sums gives the errors of fits on the rows themselves."""
    found = {(r.regParam, r.elasticNetParam): r for r in mj.tune_delay_model(spark, small_dir, f"{scratch}/model").collect()}
    inputs = mj.prepare(spark, small_dir)
    rows = ml.assembler(len(inputs.features)).transform(inputs.rows).persist()
    years = sorted(r[0] for r in rows.select("f_0").distinct().collect())
    for (reg_param, elastic_net), row in list(found.items())[::3]:
        regression, errors = ml.regression().setParams(regParam=reg_param, elasticNetParam=elastic_net), []
        for year in years[1:]:
            scored = regression.fit(rows.where(F.col("f_0") < year)).transform(rows.where(F.col("f_0") == year))
            errors.append(ml.regression_metrics(scored).first()["rmse"])
        assert row.folds == len(years) - 1 and row.rmse == pytest.approx(np.mean(errors), rel=0.01)
    assert [r.rmse for r in found.values() if r.chosen] == [min(r.rmse for r in found.values())]
    assert PipelineModel.load(f"{scratch}/model/pipeline").transform(inputs.indexed.drop(*ml.CATEGORY_OUTPUTS)).count() > 0
    alone = tuning.compare_penalties(inputs.rows.where(F.col("f_0") == years[0]), "f_0", ml.regression())
    assert {r[2:] for r in alone} == {(0, None, False)} and len(alone) == 6


def test_aircraft_status_survives_restarts_and_late_records(spark, small_dir, odd_dir, scratch):
    for tables_dir in (small_dir, odd_dir):
        assert_matches_sql(streams.streaming_aircraft_status(spark, tables_dir), tables_dir, streams.STREAMING_AIRCRAFT_STATUS_SQL)
    table, folder = pq.read_table(f"{small_dir}/fleet_flights.parquet"), f"{scratch}/landing"
    os.makedirs(folder)
    # The last records land first, and some land twice.
    for i, (start, stop) in enumerate([(table.num_rows // 2, table.num_rows), (0, table.num_rows // 3), (table.num_rows // 4, table.num_rows // 2)]):
        pq.write_table(table.slice(start, stop - start), f"{folder}/{i}.parquet")
        stream = landed_flight_stream(spark, folder, max_files_per_trigger=1, schema=LANDED_FLEET_SCHEMA)
        sj.start_aircraft_status(stream, read_table(spark, small_dir, "airports"), f"{scratch}/sink", f"{scratch}/ck").awaitTermination()
    assert_matches_sql(sj.read_aircraft_status(spark, f"{scratch}/sink"), small_dir, streams.STREAMING_AIRCRAFT_STATUS_SQL)
