"""Flight records: declared layout, typing, yearly files and the typed table.

The landed records follow the public on-time layout. Numbers that the yearly
CSV files can write as ``NA`` arrive as text; typing turns whole-number text
into ints and everything else into NULL. Columns are matched by name, so a
missing, extra or renamed column fails the job instead of shifting values.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions.numbers import is_whole_number, whole_int
from contrail.schemas import (
    FLIGHT_COLUMNS,
    FLIGHT_TEXT_COLUMNS,
    TYPED_FLIGHT_SCHEMA,
)
from contrail.sources.tables import first_lines, part_columns, table_path, write_partitioned


class FlightLayoutError(ValueError):
    """The input's columns do not match the declared flight layout."""


def check_flight_layout(df: DataFrame, source: str = "") -> None:
    """Fail unless ``df`` has exactly the 29 declared columns, by name."""
    check_flight_columns(df.columns, source)


def check_flight_columns(columns: Iterable[str], source: str = "", declared: Iterable[str] = FLIGHT_COLUMNS) -> None:
    """Fail, naming ``source``, unless these are exactly the ``declared`` columns."""
    have = list(columns)
    missing = [c for c in declared if c not in have]
    extra = [c for c in have if c not in declared]
    repeated = sorted({c for c in have if have.count(c) > 1})
    if missing or extra or repeated:
        raise FlightLayoutError(
            f"flight layout mismatch{f' in {source}' if source else ''}: missing={missing} extra={extra} repeated={repeated}"
        )


def typed_columns(df: DataFrame) -> dict[str, Column]:
    """The declared columns of landed flights, typed: text columns exactly as stored,
    every other column an int (whole-number text becomes that number, anything else
    NULL)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return {c: F.col(c).cast("string") if c in FLIGHT_TEXT_COLUMNS else whole_int(F.col(c), types[c]) for c in FLIGHT_COLUMNS}


def type_flights(df: DataFrame) -> DataFrame:
    """Typed flights in the declared column order, see :func:`typed_columns`."""
    check_flight_layout(df)
    return df.select(*(column.alias(name) for name, column in typed_columns(df).items()))


def landed_number_problems(df: DataFrame) -> list[Column]:
    """Per-column counts of landed text that is neither a whole number nor ``NA``.

    Meant for ``DataFrame.observe`` so that the counts come from the pass that
    writes the table, not from a second scan.
    """
    metrics = []
    for c in FLIGHT_COLUMNS:
        if c in FLIGHT_TEXT_COLUMNS:
            continue
        text = F.col(c).cast("string")
        bad = text.isNotNull() & (text != "NA") & ~is_whole_number(text)
        metrics.append(F.count_if(bad).alias(c))
    return metrics


def read_landed_flights(spark: SparkSession, path: str) -> DataFrame:
    """Landed flight records stored as Parquet (a file or a folder of parts)."""
    return spark.read.parquet(path)


def check_landed_files(spark: SparkSession, files: Iterable[str], declared: Iterable[str] = FLIGHT_COLUMNS) -> None:
    """Fail if any of these Parquet files lacks, adds or renames a flight column.
    Without this, its values would silently be read as NULL."""
    for file, columns in part_columns(spark, files).items():
        check_flight_columns(columns, file, declared)


def read_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``flights`` table of a dataset folder, as landed. Each of its files must have
    the declared columns."""
    flights = read_landed_flights(spark, table_path(tables_dir, "flights"))
    check_landed_files(spark, flights.inputFiles())
    return flights


def read_typed_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``flights`` table of a dataset folder, typed."""
    return type_flights(read_flights(spark, tables_dir))


def _read_csv_files(spark: SparkSession, files: list[str], infer: bool) -> DataFrame:
    """CSV files with one header in common."""
    # Outer white space belongs to the text columns.
    reader = spark.read.options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    found = reader.csv(files)
    if infer:
        inferred = reader.option("inferSchema", True).csv(files).schema
        kinds = [T.StructField(f.name, T.StringType() if f.name in FLIGHT_TEXT_COLUMNS else f.dataType) for f in inferred]
        found = reader.schema(T.StructType(kinds)).option("enforceSchema", False).csv(files)
    return type_flights(found)


def read_flights_csv(spark: SparkSession, paths: str | Iterable[str], infer: bool = False) -> DataFrame:
    """Flight CSV files with a header, typed by the declared layout.

    Cells are read as text and matched to the layout by header name, then
    typed; ``NA`` becomes NULL. Files with the same header, also those in a folder,
    are one scan, and the scans are stacked by column name, so files whose columns
    come in another order line up. A header that lacks, adds or repeats a column
    fails and names its file. ``infer=True`` lets Spark infer the types of the number
    columns instead (one extra pass).
    """
    by_header: dict[tuple[str, ...], list[str]] = {}
    for file, line in sorted(first_lines(spark, spark.read.text([paths] if isinstance(paths, str) else list(paths)).inputFiles()).items()):
        header = tuple(next(csv.reader([(line or "").removeprefix("\ufeff")]), ()))
        check_flight_columns(header, file)
        by_header.setdefault(header, []).append(file)
    return reduce(DataFrame.unionByName, [_read_csv_files(spark, files, infer) for files in by_header.values()])


def write_flight_table(df: DataFrame, path: str, observation: Observation | None = None,
                       file_format: str = "parquet") -> None:
    """Write typed flights partitioned by ``Year``.

    Dynamic partition overwrite replaces exactly the years present in ``df``,
    so rerunning a load does not double its rows and leaves other years alone.
    """
    if observation is not None:
        df = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    write_partitioned(df, path, ["Year"], file_format=file_format)


def read_flight_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the typed flight table back in the declared column order."""
    df = spark.read.schema(TYPED_FLIGHT_SCHEMA).parquet(path)
    return df.select(*[F.col(c) for c in FLIGHT_COLUMNS])


def read_flight_years(spark: SparkSession, path: str, years: Iterable[int]) -> DataFrame:
    """One scan over the chosen years of the typed flight table.

    The ``Year`` filter prunes partitions, so only those folders are listed
    and read.
    """
    years = sorted({int(y) for y in years})
    return read_flight_table(spark, path).where(F.col("Year").isin(years))


def read_flight_year_files(spark: SparkSession, template: str, years: Iterable[int]) -> DataFrame:
    """One multi-path scan over yearly flight CSV files.

    ``template`` names a file with a ``{year}`` placeholder, for example
    ``"/landing/{year}.csv"``. Every file is matched to the layout by header
    name, so files whose columns come in another order still line up.
    """
    return read_flights_csv(spark, [template.format(year=int(y)) for y in sorted(set(years))])


def union_years(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack yearly flight frames by column name, keeping repeated rows."""
    return reduce(DataFrame.unionByName, list(frames))
