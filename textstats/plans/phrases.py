"""Queries that set words against each other: keywords of files, collocations and weekly trends.

They take ``(spark, folder)`` like those of :mod:`textstats.plans.corpus` and use the same words
and stop list. The ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textstats.functions import text as T
from textstats.operators.ranking import TOP_K
from textstats.operators.stopwords import remove_stopwords
from textstats.plans.corpus import core_stop_list, corpus_lines, daily_word_frequencies, file_term_counts
from textstats.session import materialize


# The most words whose number of files is broadcast: a table of a few MB.
COMMON_WORDS = 200_000


def _with_files(terms: DataFrame, most: int = COMMON_WORDS) -> DataFrame:
    """Word counts per file with ``files``, the number of files that have the word.

    Common words make up most of the rows and get it from a broadcast table, so only rows of rare
    words are moved to be joined. A word is common if it has at least one in ``most`` of all rows.
    However large the corpus, no more than ``most`` words can.
    """
    files = materialize(terms.groupBy("word").agg(F.count("*").alias("files")))
    least = files.agg(F.sum("files") / most).scalar()
    common = F.broadcast(files.where(F.col("files") >= least))
    rare = terms.join(common, "word", "left_anti").join(files, "word")
    return terms.join(common, "word").unionByName(rare)


def keywords_by_file(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` words that set each file apart: count in the file times the log of all files over those with it."""
    terms = materialize(file_term_counts(spark, folder))
    every = corpus_lines(spark, folder, "file_path").agg(F.count_distinct("file_path")).scalar()
    weighed = _with_files(terms).withColumn("weight", F.col("freq") * F.ln(every / F.col("files")))
    order = Window.partitionBy("file_path").orderBy(F.desc("weight"), "word")
    ranked = weighed.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
    return ranked.select("file_path", "position", "word", "freq", "files", "weight")


def _surprise(seen: Column, expected: Column) -> Column:
    return F.when(seen > 0, seen * F.ln(seen / expected)).otherwise(0.0)


def collocations(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` pairs of neighbouring kept words whose count is least likely to be chance (log-likelihood ratio)."""
    lines = corpus_lines(spark, folder, "line").select(T.tokens("line").alias("t")).where(F.size("t") > 1)
    pair = F.explode(F.arrays_zip(F.expr("slice(t, 1, size(t) - 1)").alias("first"),
                                  F.expr("slice(t, 2, size(t) - 1)").alias("second"))).alias("pair")
    counted = lines.select(pair).groupBy(F.lower("pair.first").alias("first_word"),
                                         F.lower("pair.second").alias("second_word")).agg(F.count("*").alias("freq"))
    stop = core_stop_list(spark, folder)
    pairs = materialize(remove_stopwords(remove_stopwords(counted, stop, "first_word"), stop, "second_word"))
    firsts = pairs.groupBy("first_word").agg(F.sum("freq").alias("r"))
    seconds = pairs.groupBy("second_word").agg(F.sum("freq").alias("c"))
    n, r, c = (F.col(x).cast("double") for x in ("freq", "r", "c"))
    every = pairs.agg(F.sum("freq").cast("double").alias("every")).scalar()
    tested = pairs.join(firsts, "first_word").join(seconds, "second_word").withColumn("every", every)
    total = F.col("every")
    score = 2 * (_surprise(n, r * c / total) + _surprise(r - n, r * (total - c) / total)
                 + _surprise(c - n, (total - r) * c / total)
                 + _surprise(total - r - c + n, (total - r) * (total - c) / total))
    best = tested.where(n > r * c / total).withColumn("score", score).orderBy(
        F.desc("score"), "first_word", "second_word").limit(k)
    order = Window.orderBy(F.desc("score"), "first_word", "second_word")  # over k rows
    return best.select(F.row_number().over(order).alias("position"), "first_word", "second_word", "freq", "score")


def word_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Each word's count in a week (from Monday, UTC) and the week before, and how its share of all words grew."""
    days = daily_word_frequencies(spark, folder).where(F.col("day").isNotNull())
    weeks = materialize(days.groupBy(F.trunc("day", "week").alias("week"), "word").agg(F.sum("freq").alias("freq")))
    none = F.lit(0).cast("long")
    later = weeks.select(F.date_add("week", 7).alias("week"), "word", none.alias("freq"), F.col("freq").alias("previous_freq"))
    both = weeks.select("week", "word", "freq", none.alias("previous_freq")).union(later).groupBy("week", "word").agg(
        F.sum("freq").alias("freq"), F.sum("previous_freq").alias("previous_freq"))
    totals = weeks.groupBy("week").agg(F.sum("freq").alias("total"))
    before = totals.select(F.date_add("week", 7).alias("week"), F.col("total").alias("previous_total"))
    known = both.join(totals, "week").join(before, "week", "left")
    growth = (F.col("freq") / F.col("total")) / (F.col("previous_freq") / F.col("previous_total"))
    return known.select("week", "word", "freq", "previous_freq",
                        F.when(F.col("previous_freq") > 0, growth).alias("growth"))


_WORDS = """
WITH stop AS (SELECT DISTINCT entry AS word FROM stop_lists WHERE list_name = 'core' AND entry IS NOT NULL),
lists AS (SELECT file_path, written_at, row_number() OVER () AS line_id,
                 regexp_extract_all(lower(replace(line, chr(304), 'i' || chr(775))), '[a-z0-9]+') AS words
          FROM corpus_lines),
kept AS (SELECT * FROM (SELECT file_path, written_at, unnest(words) AS word FROM lists)
         WHERE word NOT IN (SELECT word FROM stop)),
"""

KEYWORDS_BY_FILE_SQL = _WORDS + """
terms AS (SELECT file_path, word, count(*) AS freq FROM kept GROUP BY 1, 2),
weighed AS (SELECT *, count(*) OVER (PARTITION BY word) AS files,
                   (SELECT count(DISTINCT file_path) FROM corpus_lines) AS every FROM terms),
ranked AS (SELECT *, freq * ln(every / files) AS weight FROM weighed)
SELECT file_path, position, word, freq, files, weight FROM (
  SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY weight DESC, word) AS position FROM ranked)
WHERE position <= 200"""

COLLOCATIONS_SQL = _WORDS + """
pairs AS (SELECT a AS first_word, b AS second_word, count(*)::DOUBLE AS n FROM (
            SELECT unnest(words[:-2]) AS a, unnest(words[2:]) AS b FROM lists WHERE len(words) > 1)
          WHERE a NOT IN (SELECT word FROM stop) AND b NOT IN (SELECT word FROM stop) GROUP BY 1, 2),
cells AS (SELECT *, sum(n) OVER (PARTITION BY first_word) AS r, sum(n) OVER (PARTITION BY second_word) AS c,
                 sum(n) OVER () AS t FROM pairs),
scored AS (SELECT first_word, second_word, n::BIGINT AS freq, 2 * (
    n * ln(n * t / (r * c))
    + CASE WHEN r > n THEN (r - n) * ln((r - n) * t / (r * (t - c))) ELSE 0 END
    + CASE WHEN c > n THEN (c - n) * ln((c - n) * t / ((t - r) * c)) ELSE 0 END
    + CASE WHEN t - r - c + n > 0 THEN (t - r - c + n) * ln((t - r - c + n) * t / ((t - r) * (t - c))) ELSE 0 END)
    AS score FROM cells WHERE n > r * c / t)
SELECT row_number() OVER (ORDER BY score DESC, first_word, second_word) AS position, * FROM scored
ORDER BY position LIMIT 200"""

WORD_TRENDS_SQL = _WORDS + """
weeks AS (SELECT date_trunc('week', timezone('UTC', written_at))::DATE AS week, word, count(*) AS freq
          FROM kept WHERE written_at IS NOT NULL GROUP BY 1, 2),
totals AS (SELECT week, sum(freq) AS total FROM weeks GROUP BY 1),
pairs AS (SELECT coalesce(a.week, b.week + 7) AS week, coalesce(a.word, b.word) AS word,
                 coalesce(a.freq, 0) AS freq, coalesce(b.freq, 0) AS previous_freq
          FROM weeks a FULL JOIN weeks b ON a.week = b.week + 7 AND a.word = b.word)
SELECT p.week::DATE AS week, word, freq, previous_freq,
       CASE WHEN previous_freq > 0 THEN (freq / t.total) / (previous_freq / b.total) END AS growth
FROM pairs p JOIN totals t ON t.week = p.week LEFT JOIN totals b ON b.week + 7 = p.week"""
