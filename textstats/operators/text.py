"""Row-level text operators: normalizing, splitting and token features.

Each operator keeps the other columns of its input, so identifiers such as a
file path, a document id or a language pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textstats.functions import text as T
from textstats.operators.stopwords import StopWords, remove_stopwords


def _replace(df: DataFrame, col: str, expr, name: str | None = None) -> DataFrame:
    name = name or col
    out = [expr.alias(name) if c == col else F.col(c) for c in df.columns]
    return df.select(*out)


def fold_case(df: DataFrame, col: str = "text") -> DataFrame:
    """Lower-case ``col`` by Unicode rules."""
    return _replace(df, col, T.folded(col))


def strip_punctuation(df: DataFrame, col: str = "text") -> DataFrame:
    """Replace every character of ``col`` that is not an ASCII letter, digit or
    space by one space. Nothing is deleted or trimmed."""
    return _replace(df, col, T.without_punctuation(col))


def normalize_text(df: DataFrame, col: str = "text") -> DataFrame:
    """Case folding followed by punctuation removal, in one projection."""
    return _replace(df, col, T.normalized(col))


def split_words(df: DataFrame, col: str = "text") -> DataFrame:
    """One row per whitespace-separated piece of ``col``, replacing it by ``word``.

    Repeats are kept and no empty piece is emitted; a null or blank value
    gives no rows.
    """
    return _replace(df, col, F.explode(T.pieces(col)), "word")


def tokenize(df: DataFrame, col: str = "text") -> DataFrame:
    """One row per token of ``col``, lower-cased, as ``word``."""
    return _replace(_replace(df, col, F.explode(T.tokens(col)), "word"), "word", F.lower("word"))


def word_occurrences(df: DataFrame, col: str = "text", stopwords: StopWords = None) -> DataFrame:
    """One row per kept token occurrence of ``col``, as ``word``."""
    return remove_stopwords(tokenize(df, col), stopwords)


def word_features(df: DataFrame, col: str = "word") -> DataFrame:
    """Add the first character and the length of each token occurrence."""
    return df.withColumns({"first_char": T.first_char(col), "word_len": T.word_length(col)})
