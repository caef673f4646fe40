"""Streaming inputs.

Both sources watch a folder and read each file once, when it first appears,
also across restarts (the file log is kept in the query's checkpoint). New
files are taken in modification-time order; ``max_files_per_trigger`` bounds
how many go into one micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from textstats.sources.text_files import lines_directly_in


def _reader(spark: SparkSession, max_files_per_trigger: int | None):
    # By default a file much older than the newest one seen is never read.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader


def table_stream(spark: SparkSession, path: str, schema: StructType | str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of Parquet files landing in ``path``, with a fixed schema."""
    return _reader(spark, max_files_per_trigger).schema(schema).parquet(path)


def text_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files landing in ``path``, as column ``text``.

    The scan rules are those of :func:`textstats.sources.read_lines`: names
    starting with ``_`` or ``.`` are skipped and compressed files are opened
    by extension.
    """
    return lines_directly_in(spark, _reader(spark, max_files_per_trigger), path)
