"""Profiling and de-duplicating the landed flight records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions.numbers import is_whole_number, whole_int
from contrail.operators.records import group_records
from contrail.schemas import CAUSES, CLOCK_COLUMNS, FLIGHT_COLUMNS

_NON_NEGATIVE = ("ActualElapsedTime", "CRSElapsedTime", "AirTime", "TaxiIn", "TaxiOut", "Distance") + CAUSES


def deduplicate(df: DataFrame) -> DataFrame:
    """One row per distinct record (NULL equal to NULL) plus ``copies``.

    A plain grouped count: copies of a record collapse in the map-side partial
    aggregate, so even a record repeated millions of times moves as one row per
    partition.
    """
    return group_records(df, df.columns, F.count(F.lit(1)).alias("copies"))


def _out_of_range(c: str, value: Column) -> Column:
    if c == "Month":
        return (value < 1) | (value > 12)
    if c == "DayofMonth":
        return (value < 1) | (value > 31)
    if c == "DayOfWeek":
        return (value < 1) | (value > 7)
    if c in CLOCK_COLUMNS:
        return (value < 0) | (value > 2400) | (value % 100 > 59)
    if c in ("Cancelled", "Diverted"):
        return ~value.isin(0, 1)
    if c in _NON_NEGATIVE:
        return value < 0
    return F.lit(False)


def _column_counts(df: DataFrame, columns: list[tuple[int, str]]) -> DataFrame:
    """``column, rows, nulls, na, bad_number, out_of_range`` for some columns,
    from one aggregation pass that reads only those columns."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    text_cols = {"UniqueCarrier", "TailNum", "Origin", "Dest", "CancellationCode"}
    prepared = []
    for i, c in columns:
        col = F.col(c)
        prepared.append(col.alias(f"c{i}"))
        if c not in text_cols:
            if isinstance(fields[c], T.StringType):
                prepared.append(is_whole_number(col).alias(f"w{i}"))
            prepared.append(whole_int(col, fields[c]).alias(f"v{i}"))
    rows = df.select(*prepared)
    zero = F.lit(0).cast("bigint")
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in columns:
        col = F.col(f"c{i}")
        is_text = isinstance(fields[c], T.StringType)
        aggs.append(F.count_if(col.isNull()).alias(f"n{i}"))
        aggs.append((F.count_if(col == "NA") if is_text else zero).alias(f"a{i}"))
        if c not in text_cols and is_text:
            bad = col.isNotNull() & (col != "NA") & ~F.col(f"w{i}")
            aggs.append(F.count_if(bad).alias(f"b{i}"))
        else:
            aggs.append(zero.alias(f"b{i}"))
        if c not in text_cols:
            value = F.col(f"v{i}")
            aggs.append(F.count_if(value.isNotNull() & _out_of_range(c, value)).alias(f"o{i}"))
        else:
            aggs.append(zero.alias(f"o{i}"))
    per_column = F.explode(F.array(*[
        F.struct(
            F.lit(c).alias("column"), F.col("rows").alias("rows"), F.col(f"n{i}").alias("nulls"),
            F.col(f"a{i}").alias("na"), F.col(f"b{i}").alias("bad_number"),
            F.col(f"o{i}").alias("out_of_range"),
        )
        for i, c in columns
    ])).alias("r")
    return rows.agg(*aggs).select(per_column).select("r.*")


def flight_quality_report(df: DataFrame, columns_per_pass: int = 15) -> DataFrame:
    """Per column: ``rows, nulls, na, bad_number, out_of_range``.

    Columns are profiled in groups; each group is one aggregation pass that
    reads only its own columns (so the groups together read each column once)
    and stays under Spark's whole-stage code generation field limit. Each
    text number is matched against the whole-number pattern once.
    """
    indexed = list(enumerate(FLIGHT_COLUMNS))
    groups = [indexed[k:k + columns_per_pass] for k in range(0, len(indexed), columns_per_pass)]
    parts = [_column_counts(df, g) for g in groups]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
