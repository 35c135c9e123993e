"""Sketch-based estimates checked against exact brute-force answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from contrail.jobs import reports as rj
from tests.compare import duck_rows


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_approx_top_origins_within_bounds(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    _, exact = duck_rows(tables_dir, "SELECT Origin, count(*) FROM flights WHERE Cancelled = 0 AND Diverted = 0 "
                                     "GROUP BY Origin ORDER BY 2 DESC, 1")
    n = sum(c for _, c in exact)
    truth = dict(exact)
    got = rj.approx_top_origins(spark, tables_dir).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1)) and len(got) == min(10, len(exact))
    for r in got:
        assert abs(r["approx_cnt"] - truth[r["Origin"]]) <= 0.001 * n
    tenth = exact[min(10, len(exact)) - 1][1]
    listed = {r["Origin"] for r in got}
    for origin, c in exact:
        if c > tenth + 0.002 * n:
            assert origin in listed


def test_route_quantiles_rank_within_bounds(spark, odd_dir):
    got = {(r["Origin"], r["Dest"]): r for r in rj.route_delay_quantiles(spark, odd_dir).collect()}
    from contrail.jobs.base_sql import COMPLETED

    _, rows = duck_rows(odd_dir, f"SELECT Origin, Dest, list(ArrDelay ORDER BY ArrDelay) FROM ({COMPLETED}) "
                                 "WHERE ArrDelay IS NOT NULL GROUP BY Origin, Dest")
    assert len(rows) == len(got)
    for origin, dest, values in rows:
        r = got[(origin, dest)]
        n = len(values)
        assert r["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[name]]
            assert ranks, (origin, dest, name)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9 or \
                min(ranks) <= target <= max(ranks)


def test_deduplicate_laws(spark, odd_dir):
    from contrail.jobs import flights as fj

    out = fj.deduplicate_flights(spark, odd_dir)
    landed = spark.read.parquet(f"{odd_dir}/flights.parquet")
    assert out.agg(F.sum("copies")).first()[0] == landed.count()
    assert out.count() == landed.distinct().count()
