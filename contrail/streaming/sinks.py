"""Exactly-once streaming sinks for appended rows and running aggregates.

Appended rows of a micro-batch go to that batch's own partition, which a replay
after a failure overwrites.

Running aggregates keep their totals in the query's state store (restored from
the checkpoint after a restart). Each micro-batch writes the keys it updated
to its own ``batch_id=<n>`` folder, overwriting that folder, so replaying a
batch after a failure rewrites the same rows. A key's current totals are its
row in the highest batch that updated it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.sources.tables import write_partitioned


def start_append(stream: DataFrame, path: str, checkpoint: str, partition_by: list[str],
                 available_now: bool = True, check: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> StreamingQuery:
    """Append every row of ``stream`` to a Parquet folder exactly once. ``check`` sees
    each micro-batch first and may fail it or change its columns."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_partitioned(check(batch).withColumn("batch_id", F.lit(batch_id)), path, ["batch_id", *partition_by])

    writer = stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _epoch_writer(path: str, check: Callable[[], None]) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        check()
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def start_running_aggregate(stream: DataFrame, keys: list[str], measures: list[Column], path: str,
                            checkpoint: str, available_now: bool = True,
                            check: Callable[[], None] = lambda: None) -> StreamingQuery:
    """Keep ``measures`` (sums and counts) per ``keys`` up to date in ``path``. ``check``
    runs before each micro-batch is written and may fail it."""
    totals = stream.groupBy(*keys).agg(*measures)
    writer = (totals.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_epoch_writer(path, check)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_running_aggregate(spark: SparkSession, path: str, keys: list[str],
                           snapshot: str | None = None) -> DataFrame:
    """Current totals: each key's row from the latest batch that updated it.

    With ``snapshot`` (written by :func:`snapshot_running_aggregate`), only
    the batches after the snapshot are read next to it.
    """
    updates = spark.read.parquet(path)
    if snapshot is not None:
        base = spark.read.parquet(snapshot)
        upto = base.agg(F.max("batch_id")).first()[0]
        if upto is not None:
            updates = base.unionByName(updates.where(F.col("batch_id") > upto))
    values = [c for c in updates.columns if c not in keys and c != "batch_id"]
    latest = F.max_by(F.struct(*values), F.col("batch_id"))
    return updates.groupBy(*keys).agg(latest.alias("v")).select(*keys, "v.*")


def snapshot_running_aggregate(spark: SparkSession, path: str, keys: list[str], snapshot: str,
                               previous: str | None = None) -> None:
    """Write each key's latest row (with its ``batch_id``) to ``snapshot``.

    Later reads start from the snapshot and add only newer batches, so their
    cost stays bounded however many micro-batches the sink has seen. Batch
    folders older than the snapshot can then be expired by the storage's
    retention policy.
    """
    updates = spark.read.parquet(path)
    if previous is not None:
        base = spark.read.parquet(previous)
        upto = base.agg(F.max("batch_id")).first()[0]
        updates = base.unionByName(updates.where(F.col("batch_id") > upto)) if upto is not None else updates
    values = [c for c in updates.columns if c not in keys]
    latest = F.max_by(F.struct(*values), F.col("batch_id"))
    (updates.groupBy(*keys).agg(latest.alias("v")).select(*keys, "v.*")
        .write.mode("error").parquet(snapshot))
