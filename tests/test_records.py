"""Grouping wide records."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from contrail.jobs.flights import deduplicate_flights
from contrail.jobs.travel import departure_crowding
from contrail.operators.records import group_records


def test_records_are_grouped_like_their_columns(spark):
    # Texts made up from the characters that joined records use themselves.
    texts = [None, "", " ", "a", "\x1d", "\x1da", "\x1db", "\x1dc", "\x1e", "\x1f", "a\x1f", "\x1fa", "\x1e\x1f\x1d", "NA"]
    rows = [(i, a, b, i / 2 if i else None) for i in (None, 0, -7) for a in texts for b in texts]
    df = spark.createDataFrame(rows + rows[::3], "i int, a string, b string, x double")
    n = F.count("*").alias("n")
    found = group_records(df, df.columns, n)
    assert found.dtypes == df.groupBy(*df.columns).agg(n).dtypes
    assert sorted(map(str, found.collect())) == sorted(map(str, df.groupBy(*df.columns).agg(n).collect()))
    assert found.count() == len(rows)


@pytest.mark.parametrize("job", [deduplicate_flights, departure_crowding])
def test_flights_are_shuffled_as_one_text(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(_record#" in plan
