"""Streaming sources of landed flight files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from contrail.schemas import LANDED_FLIGHT_SCHEMA
from contrail.sources.flights import check_landed_files, type_flights
from contrail.sources.tables import matching_files


def landed_flight_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                         max_files_per_trigger: int | None = None, schema: StructType = LANDED_FLIGHT_SCHEMA) -> DataFrame:
    """Landed flight records read as a stream of arriving Parquet files.

    Files are taken in modification order (oldest first); progress is tracked
    by the query's checkpoint, so a restarted query reads only new files.
    There is no watermark, so late rows are never dropped.
    """
    reader = (spark.readStream.schema(schema)
              .option("pathGlobFilter", file_glob)
              .option("latestFirst", "false"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def typed_flight_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed stream typed like the batch flight table."""
    return type_flights(landed_flight_stream(spark, folder, file_glob, max_files_per_trigger))


def landed_file_check(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                      schema: StructType = LANDED_FLIGHT_SCHEMA) -> Callable[[], None]:
    """A check that fails if a landed file lacks, adds or renames a column of ``schema``. Each
    call looks at the files that came since the last one, so it sees those of a
    micro-batch before the batch is stored."""
    seen: set[str] = set()

    def check() -> None:
        new = [f for f in matching_files(spark, folder, file_glob) if f not in seen]
        check_landed_files(spark, new, schema.names)
        seen.update(new)
    return check
