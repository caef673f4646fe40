"""Plain-text inputs: corpus folders and stop-list files.

Both use Spark's text source, which follows the usual rules of a line-based
file input: a path may be a file, a folder or a glob; names starting with
``_`` or ``.`` are skipped, as are sub-folders whatever their names; files are decompressed by
extension (``.gz``, ``.bz2``, ...); lines end at LF, CR or CRLF and a final
terminator adds no empty line; a UTF-8 byte-order mark at the start of a
file is dropped and an invalid UTF-8 byte decodes to U+FFFD, which is never
part of a token. A missing path raises ``PATH_NOT_FOUND``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per line of the files at ``path``, as column ``text``."""
    if not isinstance(path, str):
        return reduce(DataFrame.union, [read_lines(spark, p) for p in path])
    return lines_directly_in(spark, spark.read, path)


def _depth(path: Column) -> Column:
    """How many names a path has after its scheme and host; 0 for the root of a bucket or file system."""
    return F.regexp_count(F.regexp_replace(path, r"^[\w+.-]+:(//[^/]*)?", ""), F.lit("[^/]+"))


def directly_in(path: Column, folder: str) -> Column:
    """Whether a file below ``folder`` lies directly in it."""
    return _depth(path) == _depth(F.lit(folder)) + 1


def lines_directly_in(spark: SparkSession, reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Lines of ``path`` as column ``text``; of a folder, only those of the files directly in it.

    By itself Spark takes a sub-folder named ``key=value`` for a partition, and then
    skips the files beside it. So all files below are listed, and deeper ones are pruned
    by their path before they are opened.
    """
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(place) or not files.getFileStatus(place).isDirectory():
        return reader.text(path).select(F.col("value").alias("text"))
    folder = files.makeQualified(place).toString()
    lines = reader.option("recursiveFileLookup", "true").text(path)
    return lines.where(directly_in(F.col("_metadata.file_path"), folder)).select(F.col("value").alias("text"))


def read_stopwords(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The distinct lines of a stop-list file, verbatim, as column ``word``.

    Entries are neither trimmed nor lower-cased, so an entry with a capital
    letter or a trailing space never matches a token. Repeated lines give one
    row.
    """
    return spark.read.text(path).select(F.col("value").alias("word")).distinct()
