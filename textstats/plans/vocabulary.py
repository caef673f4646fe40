"""Queries on how a corpus's vocabulary and lines are made up.

They take ``(spark, folder)`` like those of :mod:`textstats.plans.corpus` and use the same words.
The ``*_SQL`` constants state the same results in DuckDB SQL, where SQL can.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textstats.operators.bursts import word_surges
from textstats.operators.common_phrases import longest_common_phrases
from textstats.operators.ranking import running_totals
from textstats.operators.spelling import likely_misspellings
from textstats.operators.stopwords import remove_stopwords
from textstats.operators.text import tokenize
from textstats.plans.corpus import core_stop_list, corpus_lines, daily_word_frequencies, word_frequencies_no_stop_list
from textstats.session import materialize

# The percentages of lines whose greatest length is given.
PERCENTS = (0, 1, 25, 50, 75, 99, 100)
# Size of the quantile sketches: ranks are off by about 0.3% of the lines.
QUANTILE_SKETCH_SIZE = 1000
# Size of the sets of words, as a power of two: an estimate is off by about 0.4% of both vocabularies together.
WORD_SKETCH_LOG2 = 16


def vocabulary_growth(spark: SparkSession, folder: str) -> DataFrame:
    """For each time of arrival: kept words so far, distinct ones among them and those that were new."""
    lines = corpus_lines(spark, folder, "arrived_at", "line")
    counts = tokenize(lines, "line").groupBy("arrived_at", "word").agg(F.count("*").alias("freq"))
    counts = materialize(remove_stopwords(counts, core_stop_list(spark, folder)))
    zero = F.lit(0).cast("long")
    new = counts.groupBy("word").agg(F.min("arrived_at").alias("arrived_at")).groupBy("arrived_at").agg(
        zero.alias("kept"), F.count("*").alias("new_words"))
    kept = counts.groupBy("arrived_at").agg(F.sum("freq").alias("kept"), zero.alias("new_words"))
    # Arrivals without a kept word have a row too.
    every = lines.select("arrived_at").distinct().select("arrived_at", zero.alias("kept"), zero.alias("new_words"))
    arrivals = every.union(kept).union(new).groupBy("arrived_at").agg(
        F.sum("kept").alias("kept"), F.sum("new_words").alias("new_words"))
    return running_totals(arrivals, "arrived_at", {"kept": "kept_tokens", "new_words": "distinct_words"}).select(
        "arrived_at", "kept_tokens", "distinct_words", "new_words")


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The longest phrases of three words or more in at least 2% of all files."""
    return longest_common_phrases(corpus_lines(spark, folder, "file_path", "line"))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Likely misspellings, each with the much more frequent word that was probably meant."""
    return likely_misspellings(word_frequencies_no_stop_list(spark, folder))


def word_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of days on which a word surges."""
    return word_surges(daily_word_frequencies(spark, folder))


def shared_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """About how many distinct kept words each two collections have in common."""
    lines = corpus_lines(spark, folder, "collection", "line")
    words = remove_stopwords(tokenize(lines, "line"), core_stop_list(spark, folder))
    sets = materialize(words.groupBy("collection").agg(F.theta_sketch_agg("word", WORD_SKETCH_LOG2).alias("words")))
    others = sets.select(F.col("collection").alias("other_collection"), F.col("words").alias("other_words"))
    # The result has a row for every pair, so every two sets have to meet.
    pairs = sets.join(others, F.col("collection") < F.col("other_collection"))
    return pairs.select("collection", "other_collection", F.theta_sketch_estimate(
        F.theta_intersection("words", "other_words")).alias("shared_words"))


def line_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """For each collection, the length that about 0, 1, 25, 50, 75, 99 and 100% of its lines don't exceed."""
    lengths = corpus_lines(spark, folder, "collection", "line").where(F.col("line").isNotNull()).select(
        "collection", F.char_length("line").cast("long").alias("length"))
    sketches = lengths.groupBy("collection").agg(
        F.kll_sketch_agg_bigint("length", QUANTILE_SKETCH_SIZE).alias("sketch"), F.min("length").alias("least"),
        F.max("length").alias("most"))
    inner = F.kll_sketch_get_quantile_bigint("sketch", F.array(*[F.lit(p / 100) for p in PERCENTS[1:-1]]))
    found = sketches.select("collection", F.concat(F.array("least"), inner, F.array("most")).alias("lengths"))
    percents = F.array(*[F.lit(p) for p in PERCENTS])
    return found.select("collection", F.inline(F.arrays_zip(percents.alias("percent"), F.col("lengths").alias("length"))))


VOCABULARY_GROWTH_SQL = """
WITH stop AS (SELECT DISTINCT entry AS word FROM stop_lists WHERE list_name = 'core' AND entry IS NOT NULL),
kept AS (SELECT * FROM (
           SELECT arrived_at, unnest(regexp_extract_all(lower(replace(line, chr(304), 'i' || chr(775))), '[a-z0-9]+')) AS word
           FROM corpus_lines) WHERE word NOT IN (SELECT word FROM stop)),
firsts AS (SELECT arrived_at, count(*) AS new_words FROM (
             SELECT word, min(arrived_at) AS arrived_at FROM kept GROUP BY word) GROUP BY 1),
uses AS (SELECT arrived_at, count(*) AS kept_tokens FROM kept GROUP BY 1),
arrivals AS (SELECT DISTINCT arrived_at FROM corpus_lines)
SELECT arrived_at, (sum(coalesce(kept_tokens, 0)) OVER (ORDER BY arrived_at))::BIGINT AS kept_tokens,
       (sum(coalesce(new_words, 0)) OVER (ORDER BY arrived_at))::BIGINT AS distinct_words,
       coalesce(new_words, 0) AS new_words
FROM arrivals LEFT JOIN uses USING (arrived_at) LEFT JOIN firsts USING (arrived_at)"""
