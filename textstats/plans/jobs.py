"""The three word-statistics jobs over any DataFrame with a text column.

* :func:`word_frequencies` counts every kept word.
* :func:`top_words` keeps the ``k`` most frequent words, most frequent first.
* :func:`length_by_initial` gives the mean length of kept word occurrences
  per first character, rounded to two decimals.

All three lower-case the text, split it into runs of ASCII letters and digits
and drop stop words. Each takes ``by``, a list of pass-through columns to group
by (a collection, a language, a speaker role), and returns a lazy DataFrame;
the plan is one scan-and-tokenize stage with a partial aggregate, one shuffle
on the grouping keys, and a final aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textstats.operators.aggregate import count_words, length_sums, mean_from_sums
from textstats.operators.ranking import TOP_K, sort_by_frequency, sort_by_key, top_k, top_k_per_group
from textstats.operators.stopwords import StopWords, remove_stopwords
from textstats.operators.text import tokenize, word_features, word_occurrences


def _occurrences(df: DataFrame, col: str, stopwords: StopWords, by: Sequence[str]) -> DataFrame:
    return word_occurrences(df.select(*by, col), col, stopwords)


def word_frequencies(df: DataFrame, col: str = "text", stopwords: StopWords = None,
                     by: Sequence[str] = ()) -> DataFrame:
    """Occurrences of every kept word: (``by``..., ``word``, ``freq``).

    A stop list given as a DataFrame is removed from the counts, so a very common
    word is one row by then. In a stream it is removed from the tokens, before the state.
    """
    if isinstance(stopwords, DataFrame) and not df.isStreaming:
        return remove_stopwords(count_words(tokenize(df.select(*by, col), col), by), stopwords)
    return count_words(_occurrences(df, col, stopwords, by), by)


def word_frequencies_once_per_key(df: DataFrame, keys: Sequence[str], col: str = "text",
                                  stopwords: StopWords = None) -> DataFrame:
    """:func:`word_frequencies` where rows with equal ``keys`` (nulls equal)
    are copies of one line and count once."""
    return word_frequencies(df.select(*keys, col).dropDuplicates(list(keys)), col, stopwords)


def sorted_word_frequencies(df: DataFrame, col: str = "text", stopwords: StopWords = None) -> DataFrame:
    """:func:`word_frequencies` in ascending bytewise word order."""
    return sort_by_key(word_frequencies(df, col, stopwords), "word")


def top_words(df: DataFrame, col: str = "text", stopwords: StopWords = None, k: int = TOP_K,
              by: Sequence[str] = ()) -> DataFrame:
    """The ``k`` most frequent kept words, overall or per group of ``by``:
    (``by``..., ``position``, ``word``, ``freq``); ties go in word order."""
    counts = word_frequencies(df, col, stopwords, by)
    return top_k_per_group(counts, by, k) if by else top_k(counts, k)


def ranked_word_frequencies(df: DataFrame, col: str = "text", stopwords: StopWords = None) -> DataFrame:
    """Every kept word with its count, most frequent first."""
    return sort_by_frequency(word_frequencies(df, col, stopwords))


def length_by_initial(df: DataFrame, col: str = "text", stopwords: StopWords = None,
                      by: Sequence[str] = ()) -> DataFrame:
    """Mean length of kept word occurrences per first character, rounded to
    two decimals: (``by``..., ``first_char``, ``avg_len``).

    Stop words are removed from the tokens, so only sums per first character are shuffled."""
    return mean_from_sums(length_sums(word_features(_occurrences(df, col, stopwords, by)), by), by)


def sorted_length_by_initial(df: DataFrame, col: str = "text", stopwords: StopWords = None) -> DataFrame:
    """:func:`length_by_initial` in ascending first-character order."""
    return sort_by_key(length_by_initial(df, col, stopwords), "first_char")
