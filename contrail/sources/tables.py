"""Locating the stored tables of a dataset folder, and writing partitioned ones."""

from __future__ import annotations

import re
from collections.abc import Iterable
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` stored as Parquet in ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored Parquet table of a dataset folder."""
    return spark.read.parquet(table_path(tables_dir, name))


#: Partitions that a task writes to at once. It sorts only the rows of further ones.
OPEN_PARTITIONS = 32


def write_partitioned(df: DataFrame, path: str, by: Iterable[str], overwrite: str = "dynamic", file_format: str = "parquet") -> None:
    """Write ``df`` to ``path`` in a folder for each value of ``by``. ``overwrite`` replaces
    the folders that ``df`` has rows for (``dynamic``) or all (``static``).

    Rows are written as they come, to a file for each folder. By default, Spark sorts the
    rows of a task by folder first, which takes memory for its whole input.
    """
    conf, setting = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(setting)
    conf.set(setting, str(max(int(before), OPEN_PARTITIONS)))
    try:
        df.write.mode("overwrite").option("partitionOverwriteMode", overwrite).partitionBy(*by).format(file_format).save(path)
    finally:
        conf.set(setting, before)


def _file_status(spark: SparkSession, path: str):
    """Status of ``path`` in whatever store holds it, or None if there is none."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.getFileStatus(place) if store.exists(place) else None


def path_exists(spark: SparkSession, path: str) -> bool:
    return _file_status(spark, path) is not None


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder of part files, not a single file."""
    status = _file_status(spark, path)
    return status is not None and status.isDirectory()


def matching_files(spark: SparkSession, folder: str, file_glob: str) -> list[str]:
    """URIs of the files in ``folder`` that match ``file_glob``. Names with a leading
    ``_`` or ``.`` are Spark's own and left out."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, file_glob)
    found = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(place) or []
    return [f.getPath().toUri().toString() for f in found if f.isFile() and f.getPath().getName()[0] not in "_."]


def stored_versions(spark: SparkSession, path: str) -> dict[int, bool]:
    """Every ``version=<n>`` folder in ``path`` by number, and whether it was written
    completely. Numbers may be missing: old versions can be deleted at any time."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in store.listStatus(place)] if store.exists(place) else []
    found = [int(match[1]) for match in map(re.compile(r"version=(\d+)").fullmatch, names) if match]
    return {n: path_exists(spark, f"{path}/version={n}/_SUCCESS") for n in sorted(found)}


def newest_version(spark: SparkSession, path: str) -> int:
    """Number of the latest completely written version in ``path``, or 0."""
    return max((n for n, complete in stored_versions(spark, path).items() if complete), default=0)


def next_version(spark: SparkSession, path: str) -> int:
    """The number for a new version: above every folder there is, also broken-off ones."""
    return max(stored_versions(spark, path), default=0) + 1


def _each_file(spark: SparkSession, files: Iterable[str], read) -> dict:
    """``read(path)`` of each file on the driver: a few kilobytes of each, many at a time."""
    jvm, files = spark.sparkContext._jvm, list(files)
    with ThreadPool(64) as pool:
        return dict(zip(files, pool.map(lambda f: read(jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(f))), files)))


def part_columns(spark: SparkSession, files: Iterable[str]) -> dict[str, list[str]]:
    """Column names of each Parquet file (a URI), from its footer. Spark itself takes the
    columns of one file for all files of a folder."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()

    def columns(path) -> list[str]:
        reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(
            jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(path, conf))
        try:
            return [field.getName() for field in reader.getFileMetaData().getSchema().getFields()]
        finally:
            reader.close()

    return _each_file(spark, files, columns)


def first_lines(spark: SparkSession, files: Iterable[str]) -> dict[str, str | None]:
    """The first line of each text file (a URI), compressed or not; None if it is empty."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()

    def line(path) -> str | None:
        stream = path.getFileSystem(conf).open(path)
        try:
            codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
            text = jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8")
            return jvm.java.io.BufferedReader(text).readLine()
        finally:
            stream.close()

    return _each_file(spark, files, line)
