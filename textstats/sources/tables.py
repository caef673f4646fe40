"""Parquet tables of a corpus folder.

A corpus folder holds one Parquet table per name, ``<folder>/<name>.parquet``:
``corpus_lines`` (one row per line of a source file), ``corpus_files`` (raw
files), ``stop_lists`` (stop-list files, one row per line) and the shared
text tables ``documents``, ``pages`` and ``conversations``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None,
               partitions: int | None = None) -> DataFrame:
    """One table of a corpus folder, reduced to ``columns``.

    A file is read by as many tasks as it has row groups. ``partitions`` deals the rows
    out to that many instead, for a small table that has too few.
    """
    df = spark.read.parquet(table_path(folder, name))
    if columns is not None:
        df = df.select(*columns)
    return df.repartition(partitions) if partitions else df


def stop_list_table(spark: SparkSession, folder: str) -> DataFrame:
    """The ``stop_lists`` table: ``list_name``, ``line_no``, ``entry``."""
    return spark.read.parquet(table_path(folder, "stop_lists"))

