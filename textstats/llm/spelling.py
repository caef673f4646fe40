"""Spelling variants of words, found with asymmetric chunks and grams.

Two words are near if one inserted, deleted or replaced character turns one into the
other. The shorter word of such a pair gives two disjoint chunks, its first and its
last half. The other word gives its positional grams of that length. One edit touches
only one of the chunks, so the other is a gram of the other word, at the same place or
one further. Joining chunks with grams within that shift finds every near pair, and an
edit distance confirms it.

Each word then points to its most frequent near word if that is much more frequent, and
following these pointers leads to the usual form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textstats.session import materialize

LEAST_LENGTH = 6
LEAST_COUNT = 5
# A word is a variant of a near word that is this many times as frequent.
LEAST_RATIO = 5


def _chunks() -> Column:
    """The two disjoint chunks of a word with their places, counted from 0."""
    size = F.floor(F.length("word") / 2).cast("int")
    first = F.struct(F.lit(0).alias("place"), F.substring("word", F.lit(1), size).alias("piece"))
    last = F.struct((F.length("word") - size).alias("place"), F.substring("word", -size, size).alias("piece"))
    return F.array(first, last)


def _grams() -> Column:
    """Where a word's grams may meet a chunk of a word as long, or one character shorter.

    ``size`` is the shorter word's length and ``place`` the chunk's place in it. Of all
    positional grams only those within the possible shift of a chunk's place are made.
    """
    def of(shorter: int) -> list[Column]:
        size = F.length("word") - shorter
        half = F.floor(size / 2).cast("int")
        return [F.struct(size.alias("size"), F.lit(0).alias("place"),
                         F.substring("word", F.lit(1), half).alias("piece")),
                F.struct(size.alias("size"), (size - half).alias("place"),
                         F.substring("word", size - half + shorter + 1, half).alias("piece"))]

    return F.array(*of(0), *of(1))


def near_pairs(counts: DataFrame) -> DataFrame:
    """Every pair of near words in both directions: ``word``, ``other`` and ``other_n``.

    ``counts`` has one row per word with its number of occurrences ``n``. Words of one
    character are not compared.
    """
    words = counts.where(F.length("word") > 1)
    short = words.select(F.col("word").alias("short"), F.col("n").alias("short_n"),
                         F.length("word").alias("size"), F.inline(_chunks()))
    long = words.select("word", "n", F.inline(_grams()))
    met = long.join(short, ["size", "place", "piece"])
    half = F.length("piece")
    # A pair that meets in both chunks counts at the first one.
    again = (F.col("place") > 0) & (F.substring("word", F.lit(1), half) == F.substring("short", F.lit(1), half))
    once = (F.length("word") > F.col("size")) | (F.col("short") < F.col("word"))
    near = met.where(once & ~again & (F.levenshtein("word", "short", 1) == 1))
    both = F.array(F.struct("word", F.col("short").alias("other"), F.col("short_n").alias("other_n")),
                   F.struct(F.col("short").alias("word"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    return near.select(F.inline(both))


def _roots(forms: DataFrame) -> DataFrame:
    """For each word with a form, the last word of its chain: each round doubles the steps taken."""
    steps = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = materialize(steps.join(further, "root", "left"))
        if joined.where(F.col("next").isNotNull()).isEmpty():
            return steps
        steps = joined.select("word", F.coalesce("next", "root").alias("root"))


def variants(occurrences: DataFrame, word_col: str = "word", least_length: int = LEAST_LENGTH,
             least_count: int = LEAST_COUNT, ratio: int = LEAST_RATIO) -> DataFrame:
    """One row per word: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``occurrences`` has one row per occurrence of a word; other columns are ignored, as are
    nulls, words under ``least_length`` characters and those that occur less than
    ``least_count`` times. ``form`` is the near word of largest count ``form_n`` (of equal
    ones the first in code-point order) if it occurs at least ``ratio`` times as often, else
    null. ``root`` ends the chain of forms and is the word itself without one. No words
    give no rows.
    """
    word = F.col(f"`{word_col}`").alias("word")
    counts = occurrences.select(word).where(F.length("word") >= least_length).groupBy("word").agg(
        F.count("*").alias("n"))
    counts = materialize(counts.where(F.col("n") >= least_count))
    best = F.min(F.struct((-F.col("other_n")).alias("less"), "other"))
    near = near_pairs(counts).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    much = -F.col("best.less") >= ratio * F.col("n")
    found = materialize(counts.join(near, "word", "left").select(
        "word", F.when(much, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(much, -F.col("best.less")).alias("form_n")))
    roots = _roots(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
