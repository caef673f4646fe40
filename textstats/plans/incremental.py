"""Incremental word counts: merge the counts of new lines into earlier ones.

The earlier result is a folder of ``word<TAB>freq`` lines, as written by the
file-to-file word-frequency job. Only the new lines are tokenized; their
counts are added word by word to the earlier counts (one shuffle, with partial
sums on both inputs) and written to a new folder, so the earlier result stays
as it was and running the same update twice gives the same output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textstats.operators.aggregate import merge_counts
from textstats.operators.stopwords import StopWords
from textstats.plans import jobs
from textstats.sources.sinks import read_pairs, write_pairs


def update_word_frequencies(spark: SparkSession, previous_path: str, new_lines: DataFrame, output_path: str,
                            col: str = "text", stopwords: StopWords = None) -> DataFrame:
    """Write earlier counts plus the counts of ``new_lines`` to ``output_path``
    (ascending by word) and return the written rows."""
    previous = read_pairs(spark, previous_path, "word", "freq", "bigint")
    fresh = jobs.word_frequencies(new_lines, col, stopwords)
    write_pairs(merge_counts(previous, fresh), output_path, ["word"])
    return read_pairs(spark, output_path, "word", "freq", "bigint")
