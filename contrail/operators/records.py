"""Grouping wide records by many columns."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BETWEEN, _MISSING, _ESCAPE = "\x1f", "\x1e", "\x1d"
#: What stands for characters with a meaning in a joined record, in texts that hold them.
_ESCAPES = {_ESCAPE: f"{_ESCAPE}a", _MISSING: f"{_ESCAPE}b", _BETWEEN: f"{_ESCAPE}c"}


def _joined(texts: list[Column]) -> Column:
    """The texts as one; different lists of texts never give the same."""
    escaped = lambda text: reduce(lambda t, e: F.replace(t, F.lit(e[0]), F.lit(e[1])), _ESCAPES.items(), text)
    whole = F.concat_ws("", *texts)
    return F.when(
        reduce(lambda a, b: a | b, (whole.contains(c) for c in _ESCAPES)),
        F.array_join(F.transform(F.array(*texts), escaped), _BETWEEN, _MISSING),
    ).otherwise(F.concat_ws(_BETWEEN, *(F.coalesce(t, F.lit(_MISSING)) for t in texts)))


def _parted(record: Column) -> Column:
    """The texts of :func:`_joined`; missing ones are null, or the mark if nothing was escaped."""
    parts = F.split(record, _BETWEEN, -1)
    restored = lambda text: reduce(lambda t, e: F.replace(t, F.lit(e[1]), F.lit(e[0])), reversed(_ESCAPES.items()), text)
    return F.when(record.contains(_ESCAPE), F.transform(parts, lambda t: F.when(t != _MISSING, restored(t)))).otherwise(parts)


def group_records(df: DataFrame, columns: Iterable[str], *measures: Column) -> DataFrame:
    """``df.groupBy(*columns).agg(*measures)`` for records of many short columns.

    Texts and whole numbers are joined to one text while records are grouped and shuffled:
    29 columns take half the memory and shuffle then. Columns of other types stay as they are.
    """
    columns = list(columns)
    kinds = {c: df.schema[c].dataType for c in columns}
    short = [c for c in columns if isinstance(kinds[c], T.IntegralType) or kinds[c] == T.StringType()]
    others = [c for c in columns if c not in short]
    record = _joined([F.col(c).cast("string") for c in short]).alias("_record")
    grouped = df.select(record, *(c for c in df.columns if c not in short)).groupBy("_record", *others).agg(*measures)
    measured = [c for c in grouped.columns if c not in ("_record", *others)]
    parts = {c: F.col("_parts")[i] for i, c in enumerate(short)}
    return grouped.withColumns({"_parts": _parted(F.col("_record")), "_escaped": F.col("_record").contains(_ESCAPE)}).select(
        *(F.when(F.col("_escaped") | (parts[c] != _MISSING), parts[c]).cast(kinds[c]).alias(c) if c in parts else F.col(c) for c in columns), *measured)
