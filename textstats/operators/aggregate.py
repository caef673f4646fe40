"""Grouped statistics over token occurrences and word counts.

Every aggregate here is planned as a partial aggregate in the scan stage, a
hash shuffle on the grouping keys and a final merge, so a very common word or
one of the at most 36 first characters costs about one shuffled row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textstats.functions.rounding import round2
from textstats.functions.text import word_length


def count_words(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Occurrences per word (per group of ``by`` and word), as ``freq``."""
    return df.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("freq"))


def mean_length(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean ``word_len`` per first character, weighted by occurrence and
    rounded to two decimals, as ``avg_len``."""
    return df.groupBy(*by, "first_char").agg(round2(F.avg("word_len")).alias("avg_len"))


def length_sums(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Occurrences and total length per first character, the mergeable form
    of :func:`mean_length`."""
    return df.groupBy(*by, "first_char").agg(F.count(F.lit(1)).alias("occurrences"),
                                             F.sum("word_len").alias("total_len"))


def mean_from_sums(sums: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rounded means from merged sums, never from earlier rounded means."""
    return sums.select(*by, "first_char",
                       round2(F.col("total_len").cast("double") / F.col("occurrences")).alias("avg_len"))


def frequency_spectrum(counts: DataFrame) -> DataFrame:
    """Number of words per count value: ``freq``, ``words``."""
    return counts.groupBy("freq").agg(F.count(F.lit(1)).alias("words"))


def length_histogram(counts: DataFrame) -> DataFrame:
    """Occurrences and distinct words per word length, from word counts."""
    return (counts.groupBy(word_length("word").alias("word_len"))
            .agg(F.sum("freq").alias("occurrences"), F.count(F.lit(1)).alias("distinct_words")))


def document_frequency(term_counts: DataFrame, doc: str) -> DataFrame:
    """Per word, the number of documents containing it and its total count,
    from per-document counts (``doc``, ``word``, ``freq``)."""
    return term_counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"), F.sum("freq").alias("freq"))


def merge_counts(*counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add word counts from several frames, word by word."""
    cols = [*by, "word", "freq"]
    merged = counts[0].select(*cols)
    for more in counts[1:]:
        merged = merged.unionByName(more.select(*cols))
    return merged.groupBy(*by, "word").agg(F.sum("freq").cast("long").alias("freq"))
