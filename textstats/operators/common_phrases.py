"""The longest phrases that recur across files.

If a phrase recurs, so does every part of it. So all phrases of the least length are counted
first, and only places where one of them recurs are looked at again. From each such place the
longest recurring phrase is found by bisection: a length is tried for all places at once, and
places whose phrase recurs keep it. The number of rounds grows with the logarithm of the
longest phrase.

A recurring phrase needs a fixed share of all files, so there are only so many of one length:
the words of a mean file divided by that share. Their table is small for any corpus.

Nearly all phrases of the least length are in a few files. To tell most of these apart without
keeping each of them with its files, occurrences are first counted in a fixed number of slots, by
hash. A phrase can't be in more files than its slot has occurrences, so the phrases of nearly
empty slots are left out before files are counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textstats.functions import text as T
from textstats.session import materialize

LEAST_WORDS = 3
LEAST_FILES = 2
LEAST_PERCENT = 2
# Slots in which phrases are counted first, as a power of two: many more than the words of a file divided by the share.
SLOTS_LOG2 = 20


def _enough(files: int, least_files: int, percent: int) -> Column:
    return (F.col("files") >= least_files) & (100 * F.col("files") >= percent * files)


def _recurring(places: DataFrame, phrase: Column, enough: Column) -> DataFrame:
    """``phrase`` (a hash, or null for none) and ``files`` for those in enough files."""
    found = places.select(phrase.alias("phrase"), F.xxhash64("file_path").alias("file")).where(
        F.col("phrase").isNotNull()).distinct()
    return found.groupBy("phrase").agg(F.count("*").alias("files")).where(enough)


def _possible(places: DataFrame, enough: Column) -> DataFrame:
    """Places without nearly all whose ``phrase`` isn't in enough files."""
    slot = F.shiftrightunsigned("phrase", 64 - SLOTS_LOG2).alias("slot")
    full = places.groupBy(slot).agg(F.count("*").alias("files")).where(enough)
    return places.select("*", slot).join(F.broadcast(full), "slot", "left_semi").select(*places.columns)


def longest_common_phrases(lines: DataFrame, file_col: str = "file_path", text_col: str = "line",
                           least_words: int = LEAST_WORDS, least_files: int = LEAST_FILES,
                           percent: int = LEAST_PERCENT) -> DataFrame:
    """``phrase``, ``words`` and ``files`` for each recurring phrase that is not part of a longer one.

    A phrase is a run of at least ``least_words`` words within a line. It recurs if it is in at
    least ``least_files`` files and ``percent`` of all files; files without words count among
    these. Repeats within a file and repeated rows add nothing.
    """
    enough = _enough(lines.agg(F.count_distinct(file_col)).first()[0], least_files, percent)
    # Words joined to one string take far less room than an array when lines are moved and kept.
    tokens = T.tokens(text_col)
    split = lines.where(F.size(tokens) >= least_words).select(
        F.col(file_col).alias("file_path"), F.lower(F.array_join(tokens, " ")).alias("text")).distinct()
    placed = materialize(split.withColumn("line", F.monotonically_increasing_id()))
    words = F.split("text", " ")

    def firsts(words: Column) -> Column:
        """Hashes of the phrases of least length of a line, in order."""
        return F.transform(F.sequence(F.lit(1), F.size(words) - (least_words - 1)),
                           lambda i: F.xxhash64(F.slice(words, i, F.lit(least_words))))

    # Lines as their first phrases, marked by whether they recur; then each place with the words up to the next gap.
    first = placed.select("file_path", words.alias("words")).select("file_path", F.explode(firsts(F.col("words"))).alias("phrase"))
    common = materialize(_recurring(_possible(first, enough), F.col("phrase"), enough).select("phrase"))
    alive = placed.select("*", words.alias("words")).select(
        "line", "file_path", "text", F.posexplode(firsts(F.col("words"))).alias("i", "phrase")).select(
        "line", "file_path", "text", (F.col("i") + 1).alias("at"), "phrase").join(
        F.broadcast(common), "phrase", "left_semi")
    # Only lines with such a phrase are moved, once each.
    alive = alive.groupBy("line").agg(F.first("file_path").alias("file_path"), F.first("text").alias("text"),
                                      F.sort_array(F.collect_list("at")).alias("alive"))
    ends = F.filter("alive", lambda i: ~F.array_contains("alive", i + 1))
    rest = alive.select("file_path", words.alias("words"), F.explode("alive").alias("at"), ends.alias("ends"))
    end = F.array_min(F.filter("ends", lambda e: e >= F.col("at")))
    places = materialize(rest.select(
        "file_path", F.slice("words", F.col("at"), end - F.col("at") + least_words).alias("rest"),
        F.lit(least_words).alias("size")))

    longest = places.agg(F.max(F.size("rest"))).first()[0] or 0
    step = 1 << max(longest - least_words, 0).bit_length()
    while step > 1:
        step //= 2
        tried = F.when(F.col("size") + step <= F.size("rest"), F.xxhash64(F.slice("rest", F.lit(1), F.col("size") + step)))
        good = materialize(_recurring(places, tried, enough).select("phrase", F.lit(step).alias("more")))
        places = places.withColumn("phrase", tried).join(
            F.broadcast(good), "phrase", "left").select(
            "file_path", "rest", (F.col("size") + F.coalesce("more", F.lit(0))).alias("size"))
    found = places.select("file_path", F.slice("rest", F.lit(1), F.col("size")).alias("words")).distinct()
    found = materialize(found.groupBy("words").agg(F.count("*").alias("files")))
    return _outermost(found, least_words).select(
        F.array_join("words", " ").alias("phrase"), F.size("words").cast("long").alias("words"), "files")


def _outermost(phrases: DataFrame, least_words: int) -> DataFrame:
    """Phrases that are not part of another one. They meet at the first words of the shorter phrase."""
    head = F.xxhash64(F.slice("words", F.lit(1), F.lit(least_words)))
    inside = F.posexplode(F.transform(F.sequence(F.lit(1), F.size("words") - (least_words - 1)),
                                      lambda i: F.xxhash64(F.slice("words", i, F.lit(least_words))))).alias("i", "head")
    longer = phrases.select(F.col("words").alias("longer"), inside)
    part = F.slice("longer", F.col("i") + 1, F.size("words")) == F.col("words")
    return phrases.withColumn("own", head).join(
        longer, (F.col("own") == F.col("head")) & (F.size("longer") > F.size("words")) & part, "left_anti")
