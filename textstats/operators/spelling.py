"""Likely misspellings among counted words.

A rare word that is one edit away from a much more common one was probably meant to be
that one. An edit adds, leaves out or replaces one letter, or swaps two neighbours.

No pair of words is ever compared. Each word is written down once for every way it could
be edited, with the edited place left open, so words one edit apart meet under the same
form. Each form belongs to few words, and of these only the most frequent one matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAST_LETTERS = 4
LEAST_RATIO = 10


def _form(kind: str, place: Column, text: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), place.cast("int").alias("place"), text.alias("text"))


def _edit_forms(word: Column) -> Column:
    """Every form of a word under which words one edit away meet it.

    ``replaced``: one letter is left open. ``swapped``: two neighbours are in order.
    ``shorter`` and ``whole``: a word without one letter meets the word that is just that.
    """
    size = F.length(word)

    def around(i: Column, width: int, middle: Column) -> Column:
        return F.concat(F.substring(word, F.lit(1), i - 1), middle, F.substring(word, i + width, size))

    def in_order(i: Column) -> Column:
        one, two = F.substring(word, i, F.lit(1)), F.substring(word, i + 1, F.lit(1))
        return F.concat(F.least(one, two), F.greatest(one, two))

    every, pairs = F.sequence(F.lit(1), size), F.sequence(F.lit(1), size - 1)
    return F.concat(
        F.transform(every, lambda i: _form("replaced", i, around(i, 1, F.lit("")))),
        F.transform(pairs, lambda i: _form("swapped", i, around(i, 2, in_order(i)))),
        F.array_distinct(F.transform(every, lambda i: _form("shorter", F.lit(0), around(i, 1, F.lit(""))))),
        F.array(_form("whole", F.lit(0), word)))


def likely_misspellings(counts: DataFrame, least_letters: int = LEAST_LETTERS,
                        ratio: int = LEAST_RATIO) -> DataFrame:
    """``word``, ``freq``, ``suggestion`` and ``suggestion_freq`` for each likely misspelling.

    ``counts`` has one row per ``word`` with its ``freq``. Only words of at least
    ``least_letters`` letters a to z take part. The suggestion is the most frequent word one
    edit away, if it is at least ``ratio`` times as frequent; of equal ones the first in order.
    """
    words = counts.where(F.col("word").rlike(f"^[a-z]{{{least_letters},}}$")).select("word", "freq")
    forms = words.select("word", "freq", F.inline(_edit_forms(F.col("word"))))
    whole, shorter = F.col("kind") == "whole", F.col("kind") == "shorter"
    # Words that miss different letters of one form are not one edit apart: they only meet the word that is the form.
    family = F.when(whole | shorter, "length").otherwise(F.col("kind"))
    this = F.struct((-F.col("freq")).alias("less"), "word")
    # A form is shared by at most 26 words for each place of a letter.
    alike = Window.partitionBy(family, "place", "text")
    met = forms.select("word", "freq", F.when(
        whole, F.min(F.when(shorter, this)).over(alike)).when(
        shorter, F.min(F.when(whole, this)).over(alike)).otherwise(F.min(this).over(alike)).alias("other"))
    likely = met.where((-F.col("other.less") >= ratio * F.col("freq")) & (F.col("other.word") != F.col("word")))
    best = likely.groupBy("word").agg(F.first("freq").alias("freq"), F.min("other").alias("other"))
    return best.select("word", "freq", F.col("other.word").alias("suggestion"), (-F.col("other.less")).alias("suggestion_freq"))
