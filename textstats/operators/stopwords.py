"""Stop-word removal.

A token is dropped when it equals, byte for byte, a non-null entry of the stop
list. Entries are not trimmed or lower-cased and repeats are harmless. The
filter keeps repeated tokens, so it is a hash anti-join, not a set difference.

A stop list can be a Python iterable or a one-column DataFrame (for example
from :func:`textstats.sources.read_stopwords`). ``None`` means the built-in
default list; an empty list removes nothing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textstats.functions.stopwords import DEFAULT_STOP_WORDS
from textstats.functions.text import as_column

StopWords = Iterable[str | None] | DataFrame | None


def stop_word_list(stopwords: Iterable[str | None] | None = None) -> list[str]:
    """The distinct non-null entries of a Python stop list, sorted; ``None`` is the built-in list."""
    return sorted({w for w in (DEFAULT_STOP_WORDS if stopwords is None else stopwords) if w is not None})


def is_stop_word(word: str | Column, entries: list[str]) -> Column:
    """True when ``word`` is one of ``entries`` (a hash-set lookup)."""
    if not entries:
        return F.lit(False)
    return as_column(word).isin(entries)


def remove_stopwords(df: DataFrame, stopwords: StopWords = None, col: str = "word") -> DataFrame:
    """Drop the rows whose ``col`` is a stop word, keeping every other row.

    A list from a Python iterable becomes a hash-set filter inside the scan
    stage. A DataFrame list is removed with a left anti-join, which Spark
    plans from the list's size: broadcast (a hash lookup in the scan stage,
    no shuffle of the tokens) while the list is under the broadcast
    threshold, a shuffled join beyond it. Either way no row of the list
    passes through the driver.
    """
    if isinstance(stopwords, DataFrame):
        key = stopwords.columns[0]
        stop = stopwords.select(F.col(key).cast("string").alias("__stop")).where(F.col("__stop").isNotNull())
        kept = df.join(stop, F.col(col) == F.col("__stop"), "left_anti")
        return kept.select(*df.columns)
    entries = stop_word_list(stopwords)
    return df.where(~is_stop_word(col, entries)) if entries else df


def mark_stop_words(df: DataFrame, stopwords: StopWords = None, col: str = "word", mark: str = "is_stop") -> DataFrame:
    """Add ``mark``, true where ``col`` is a stop word. A list in a DataFrame is joined, a Python list inlined."""
    if not isinstance(stopwords, DataFrame):
        return df.withColumn(mark, F.coalesce(is_stop_word(col, stop_word_list(stopwords)), F.lit(False)))
    entries = stopwords.select(F.col(stopwords.columns[0]).cast("string").alias("__stop")).where(
        F.col("__stop").isNotNull()).distinct()
    joined = df.join(entries, F.col(col) == F.col("__stop"), "left")
    return joined.select(*df.columns, F.col("__stop").isNotNull().alias(mark))
