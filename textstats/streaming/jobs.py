"""Structured Streaming forms of the word-statistics jobs.

Each job turns a streaming DataFrame of text rows into a running result kept in
a :class:`~textstats.streaming.results.ResultsTable`, and returns the started
``StreamingQuery``. Counts live in Spark's state store, so every batch only
tokenizes its new rows; progress and state are saved in ``checkpoint`` with
every batch, and a query restarted on the same checkpoint and results path
continues as if it had never stopped.

* :func:`start_word_frequencies` keeps the running count of every kept word
  (update mode: each batch writes the words it changed).
* :func:`start_top_words` keeps the current ``k`` most frequent words. A word
  outside the previous top list whose count did not change cannot enter it,
  so each batch ranks only the previous list and the words it changed.
* :func:`start_length_by_initial` keeps occurrence counts and total lengths
  per first character and writes means rounded from those sums.
* :func:`start_hourly_word_frequencies` counts kept words per UTC hour of an
  event-time column. Without ``allowed_lateness`` every late row is counted
  in its window; with it, windows older than the watermark are closed and
  their state dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from textstats.operators.aggregate import length_sums, mean_from_sums
from textstats.operators.ranking import TOP_K, top_k
from textstats.operators.stopwords import StopWords
from textstats.operators.text import word_features, word_occurrences
from textstats.plans import jobs
from textstats.streaming.results import ResultsTable

COUNTS_SCHEMA = StructType([StructField("word", StringType()), StructField("freq", LongType())])
TOP_SCHEMA = StructType([StructField("position", LongType()), StructField("word", StringType()),
                         StructField("freq", LongType())])
LENGTH_SCHEMA = StructType([StructField("first_char", StringType()), StructField("avg_len", DoubleType())])
HOURLY_SCHEMA = StructType([StructField("window_start", TimestampType()), StructField("word", StringType()),
                            StructField("freq", LongType())])


def _start(result: DataFrame, mode: str, sink, checkpoint: str, trigger: dict | None, name: str | None) -> StreamingQuery:
    writer = result.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def word_counts_table(spark: SparkSession, path: str) -> ResultsTable:
    return ResultsTable(spark, path, COUNTS_SCHEMA)


def top_words_table(spark: SparkSession, path: str) -> ResultsTable:
    return ResultsTable(spark, path, TOP_SCHEMA)


def length_table(spark: SparkSession, path: str) -> ResultsTable:
    return ResultsTable(spark, path, LENGTH_SCHEMA)


def hourly_table(spark: SparkSession, path: str) -> ResultsTable:
    return ResultsTable(spark, path, HOURLY_SCHEMA)


def start_word_frequencies(lines: DataFrame, results: ResultsTable, checkpoint: str, col: str = "text",
                           stopwords: StopWords = None, trigger: dict | None = None,
                           name: str | None = None) -> StreamingQuery:
    """Running kept-word counts; read them with ``results.latest_per_key(["word"])``."""
    counts = jobs.word_frequencies(lines, col, stopwords)
    return _start(counts, "update", results.write, checkpoint, trigger, name)


class _TopWordsSink:
    """foreachBatch function ranking the changed words with the previous list."""

    def __init__(self, results: ResultsTable, k: int):
        self.results = results
        self.k = k

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        previous = self.results.last_committed(before=batch_id)
        candidates = changed.select("word", "freq")
        if previous is not None:
            # The changed rows carry the words' new totals, never below the old ones.
            candidates = (candidates.unionByName(self.results.batch(previous).select("word", "freq"))
                          .groupBy("word").agg(F.max("freq").alias("freq")))
        self.results.write(top_k(candidates, self.k).select(F.col("position").cast("long"), "word", "freq"),
                           batch_id)


def start_top_words(lines: DataFrame, results: ResultsTable, checkpoint: str, col: str = "text",
                    stopwords: StopWords = None, k: int = TOP_K, trigger: dict | None = None,
                    name: str | None = None) -> StreamingQuery:
    """The current ``k`` most frequent kept words; read ``results.latest_snapshot()``."""
    counts = jobs.word_frequencies(lines, col, stopwords)
    return _start(counts, "update", _TopWordsSink(results, k), checkpoint, trigger, name)


class _MeansSink:
    def __init__(self, results: ResultsTable):
        self.results = results

    def __call__(self, sums: DataFrame, batch_id: int) -> None:
        self.results.write(mean_from_sums(sums), batch_id)


def start_length_by_initial(lines: DataFrame, results: ResultsTable, checkpoint: str, col: str = "text",
                            stopwords: StopWords = None, trigger: dict | None = None,
                            name: str | None = None) -> StreamingQuery:
    """Mean kept-word length per first character over all rows read so far.

    The state holds at most one row per character (36), so each batch writes
    the whole table (complete mode); read ``results.latest_snapshot()``.
    """
    features = word_features(word_occurrences(lines.select(col), col, stopwords))
    return _start(length_sums(features), "complete", _MeansSink(results), checkpoint, trigger, name)


def start_hourly_word_frequencies(lines: DataFrame, results: ResultsTable, checkpoint: str, event_time: str,
                                  col: str = "text", stopwords: StopWords = None,
                                  allowed_lateness: str | None = None, trigger: dict | None = None,
                                  name: str | None = None) -> StreamingQuery:
    """Kept word counts per hour ``[h, h+1)`` of ``event_time``; rows without a
    time are left out. Read ``results.latest_per_key(["window_start", "word"])``."""
    rows = lines.where(F.col(event_time).isNotNull()).select(event_time, col)
    if allowed_lateness:
        rows = rows.withWatermark(event_time, allowed_lateness)
    # A line's hour is worked out once, not for each of its words.
    occurrences = word_occurrences(rows.select(F.window(event_time, "1 hour").alias("w"), col), col, stopwords)
    counts = (occurrences.groupBy("w", "word")
              .agg(F.count(F.lit(1)).alias("freq"))
              .select(F.col("w.start").alias("window_start"), "word", "freq"))
    return _start(counts, "update", results.write, checkpoint, trigger, name)
