"""Sketch-based estimates: busiest airports and per-route delay quantiles.

Both are single-pass aggregates whose per-task state is a fixed-size sketch,
merged across partitions; a key holding a third of all rows costs no more
memory than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def approx_top_origins(completed: DataFrame, n: int = 10, max_items_tracked: int = 10000) -> DataFrame:
    """Estimated ``n`` busiest departure airports: ``rank, Origin, approx_cnt``.

    Uses Spark's frequent-items sketch (``approx_top_k``), which keeps at most
    ``max_items_tracked`` counters per task; counts are exact while the number
    of distinct airports stays below that. A few extra candidates are kept so
    that ties are ordered by code before the cut.
    """
    candidates = 4 * n
    sketch = completed.where(F.col("Origin").isNotNull()).agg(
        F.expr(f"approx_top_k(Origin, {candidates}, {max_items_tracked})").alias("top")
    )
    items = sketch.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("Origin"), F.col("t.count").cast("bigint").alias("approx_cnt")
    )
    # The window runs over the sketch's few candidates (4n rows at most).
    order = Window.orderBy(F.desc("approx_cnt"), F.asc("Origin"))
    ranked = items.select(F.row_number().over(order).cast("int").alias("rank"), "Origin", "approx_cnt")
    return ranked.where(F.col("rank") <= n)


def route_delay_quantiles(completed: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per route: ``n`` rows with an arrival delay, approximate ``p50`` and ``p90``.

    ``percentile_approx`` returns a value of the route whose rank is within
    ``n / accuracy`` of the exact one.
    """
    rows = completed.where(F.col("ArrDelay").isNotNull())
    q = F.percentile_approx("ArrDelay", [0.5, 0.9], accuracy)
    agg = rows.groupBy("Origin", "Dest").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(
        "Origin", "Dest", "n",
        F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"),
    )
