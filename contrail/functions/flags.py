"""Flight status predicates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_completed() -> Column:
    """Neither cancelled nor diverted; a NULL flag does not count as completed."""
    return (F.col("Cancelled") == 0) & (F.col("Diverted") == 0)
