"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every end of ``links(a, b)``: the smallest id that
    can be reached. Nodes in no link are not listed.

    Every pass hangs each node's larger neighbours below its smallest one and
    then each node below its smallest smaller neighbour. Both are aggregations
    and joins by node, so no component is gathered anywhere, and the number of
    passes grows with the logarithm of the longest path. The table of a pass is
    checkpointed: a lost executor costs that pass at most.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        hung = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        hung = hung.where("u <> v").distinct()
        least = hung.groupBy("u").agg(F.min("v").alias("m"))
        edges = hung.join(least, "u").select(
            F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"),
        ).where("u <> v").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct())
