"""The three jobs file to file: a folder of text files in, tab-separated lines out.

Each job takes an input path (a file, a folder or a glob), an output folder
that must not exist yet, and a stop-list file with one entry per line. It
reads the input by the text-scan rules of :mod:`textstats.sources.text_files`,
fails on a missing input or stop-list path, refuses an existing output folder
before doing any work, and leaves a ``_SUCCESS`` marker only when every output
file is complete.

* word frequencies: ``word<TAB>freq`` lines, ascending by word, bytewise;
* top words: the ``k`` most frequent words as ``word<TAB>freq`` lines, most
  frequent first, in one file;
* length by initial: ``first_char<TAB>avg_len`` lines, ascending by character.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textstats.operators.ranking import TOP_K
from textstats.operators.stopwords import StopWords
from textstats.plans import jobs
from textstats.sources.sinks import read_pairs, write_pairs
from textstats.sources.text_files import read_lines, read_stopwords


def _stop_words(spark: SparkSession, stop_list_path: str | None) -> StopWords:
    """The stop-list file as a frame; a missing file fails here, before any output."""
    return None if stop_list_path is None else read_stopwords(spark, stop_list_path)


def run_word_frequencies(spark: SparkSession, input_path: str, output_path: str,
                         stop_list_path: str | None = None, single_file: bool = False) -> DataFrame:
    """Count every kept word of the input; returns the written rows."""
    stop = _stop_words(spark, stop_list_path)
    result = jobs.word_frequencies(read_lines(spark, input_path), "text", stop)
    write_pairs(result, output_path, ["word"], single_file)
    return read_pairs(spark, output_path, "word", "freq", "bigint")


def run_top_words(spark: SparkSession, input_path: str, output_path: str,
                  stop_list_path: str | None = None, k: int = TOP_K) -> DataFrame:
    """Write the ``k`` most frequent kept words, most frequent first, as one
    file; returns the written rows with their line numbers as ``position``."""
    stop = _stop_words(spark, stop_list_path)
    best = jobs.top_words(read_lines(spark, input_path), "text", stop, k=k)
    write_pairs(best.select("word", "freq", "position"), output_path, ["position"], single_file=True)
    return read_ranked_pairs(spark, output_path)


def run_length_by_initial(spark: SparkSession, input_path: str, output_path: str,
                          stop_list_path: str | None = None, single_file: bool = False) -> DataFrame:
    """Mean kept-word length per first character; returns the written rows."""
    stop = _stop_words(spark, stop_list_path)
    result = jobs.length_by_initial(read_lines(spark, input_path), "text", stop)
    write_pairs(result, output_path, ["first_char"], single_file)
    return read_pairs(spark, output_path, "first_char", "avg_len", "double")


def read_ranked_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read a one-file ranked list back with line numbers as ``position``.

    The list is small (at most ``k`` lines), so it is read as one partition
    and numbered in file order.
    """
    lines = spark.read.text(path).coalesce(1).withColumn("line_id", F.monotonically_increasing_id())
    parts = F.split(F.col("value"), "\t")
    position = F.row_number().over(Window.orderBy("line_id")).cast("int")
    return lines.select(position.alias("position"), parts[0].alias("word"), parts[1].cast("bigint").alias("freq"))


JOBS = {
    "word-frequencies": run_word_frequencies,
    "top-words": run_top_words,
    "length-by-initial": run_length_by_initial,
}
