"""Removing boilerplate: lines that stand on several different sites.

Each distinct line has a HyperLogLog sketch of the sites it stands on. Sketches
merge in partial aggregation, so a line that is in a third of all documents is
as cheap as any other. Lines whose estimate is near the threshold get an exact
count before anything is removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: log2 of a sketch's buckets, and four standard errors of its estimate.
SKETCH_BITS = 10
MARGIN = 4 * 1.04 / 2 ** (SKETCH_BITS / 2)
#: Sites that make a line boilerplate. A collection may have few sites, and most copies
#: of a passage may be on one of them, so a higher number would keep licence lines.
MIN_SITES = 3


#: White space, also that before the line break of a Windows text.
SPACE = "".join(map(chr, [*range(9, 14), 32, 0x85, 0xA0, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x3000, 0xFEFF]))


def trimmed(text: Column) -> Column:
    """``text`` without white space around it."""
    return F.trim(text, F.lit(SPACE))


def _lines(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """``line`` (a hash of the trimmed line) and ``at`` of each non-blank line."""
    return (
        docs.select(*columns, F.posexplode(F.split(F.col("text").cast("string"), "\n")).alias("at", "line"))
        .withColumn("line", trimmed(F.col("line"))).where("line <> ''").withColumn("line", F.xxhash64("line"))
    )


def widespread_lines(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``line, first`` of the lines that stand on ``min_sites`` different values of
    ``source`` or more; ``first`` is the smallest ``(doc_id, at)`` that has it."""
    spread = _lines(docs, "doc_id", F.col("source").cast("string").alias("source")).groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("source", F.lit(SKETCH_BITS))).alias("sites"),
        F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "at"))).alias("first"),
    ).where(F.col("sites") >= int(min_sites * (1 - MARGIN))).checkpoint()
    unsure = F.col("sites") <= min_sites * (1 + MARGIN) + 1
    exact = (
        _lines(docs, F.col("source").cast("string").alias("source")).select("line", "source")
        .join(spread.where(unsure).select("line"), "line", "left_semi")
        .repartition("line", "source")  # lets Spark split the join's task of a very common line
        .groupBy("line", "source").agg(F.lit(1)).groupBy("line").agg(F.count("source").alias("n"))
        .where(F.col("n") >= min_sites).select("line")
    )
    return spread.where(~unsure).select("line", "first").union(
        spread.join(exact, "line", "left_semi").select("line", "first"))


def remove_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` with every widespread line removed from all documents but the first
    that has it, and ``n_lines_removed``. All other lines, blank ones included,
    stay in their order.

    Lines are compared without white space around them, and those of white space are blank. Rows without ``source`` count for no
    site; rows without ``doc_id`` are left as they are, as are null and empty
    texts. Rows with the same ``doc_id`` are treated alike.
    """
    wide = widespread_lines(docs, min_sites).checkpoint()
    spare = (
        _lines(docs, "doc_id").join(wide, "line")
        .where(~F.struct("doc_id", "at").eqNullSafe(F.col("first")))
        .groupBy("doc_id").agg(F.collect_set("at").alias("_spare"))
    )
    kept = F.filter(F.split(F.col("text").cast("string"), "\n"), lambda line, i: ~F.array_contains("_spare", i))
    return docs.join(spare, "doc_id", "left").select(
        *(F.when(F.col("_spare").isNull(), F.col(c).cast("string")).otherwise(F.array_join(kept, "\n")).alias(c)
          if c == "text" else F.col(c) for c in docs.columns),
        F.coalesce(F.size("_spare"), F.lit(0)).alias("n_lines_removed"))
