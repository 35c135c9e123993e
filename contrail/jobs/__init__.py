"""Runnable jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding the dataset's Parquet tables (``flights``,
``weather_raw``, ``weather_pages``, ``stations``). Jobs that store results
write them under the shared folder named by ``spark.checkpoint.dir``.

Beside many jobs sits a ``*_SQL`` constant: the same result stated in plain
SQL over those tables (registered as views under their names), used by the
tests as an independent statement of what the job returns.
"""
