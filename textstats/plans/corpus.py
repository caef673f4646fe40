"""Word statistics over a corpus folder's tables.

Every function takes a session and a corpus folder holding ``corpus_lines``
(one row per line of a source file: ``file_path``, ``byte_offset``, ``line``,
``collection``, ``written_at``, ``arrived_at``) and ``stop_lists``, and returns
a lazy DataFrame over the whole table. Unless stated otherwise the stop list
is the folder's ``core`` list and every row counts, repeated rows included.

The ``*_SQL`` constants state the same results in DuckDB SQL over the tables
registered as views under their names; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textstats.functions.stopwords import DEFAULT_STOP_WORDS
from textstats.operators import aggregate as agg
from textstats.operators import approximate, ranking, stoplists, summary
from textstats.operators.text import normalize_text, word_features, word_occurrences
from textstats.plans import jobs
from textstats.sources.tables import read_table, stop_list_table

CORE_LIST = "core"


def corpus_lines(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The ``corpus_lines`` table, reduced to ``columns``."""
    return read_table(spark, folder, "corpus_lines", list(columns) or None)


def core_stop_list(spark: SparkSession, folder: str, list_name: str = CORE_LIST) -> DataFrame:
    """The non-null entries of one list of the folder's ``stop_lists`` table,
    as a one-column frame (``word``) for a planner-sized anti-join."""
    table = stop_list_table(spark, folder)
    return table.where((F.col("list_name") == list_name) & F.col("entry").isNotNull()).select(
        F.col("entry").alias("word"))


def utc_day(ts: str) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / micros_per_day).cast("int"))


# --- the three jobs on the line column --------------------------------------

def word_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Kept word counts over all lines."""
    return jobs.word_frequencies(corpus_lines(spark, folder, "line"), "line", core_stop_list(spark, folder))


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The 200 most frequent kept words, with positions 1 to n."""
    return jobs.top_words(corpus_lines(spark, folder, "line"), "line", core_stop_list(spark, folder))


def length_by_initial(spark: SparkSession, folder: str) -> DataFrame:
    """Mean kept-word length per first character, rounded to two decimals."""
    return jobs.length_by_initial(corpus_lines(spark, folder, "line"), "line", core_stop_list(spark, folder))


def word_frequencies_no_stop_list(spark: SparkSession, folder: str) -> DataFrame:
    """Raw token counts; an empty list removes nothing."""
    return jobs.word_frequencies(corpus_lines(spark, folder, "line"), "line", [])


def word_frequencies_default_stop_list(spark: SparkSession, folder: str) -> DataFrame:
    """Kept word counts with the built-in default stop list."""
    return jobs.word_frequencies(corpus_lines(spark, folder, "line"), "line", None)


def word_frequencies_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Kept word counts with each (file_path, byte_offset) line counted once."""
    lines = corpus_lines(spark, folder, "file_path", "byte_offset", "line")
    return jobs.word_frequencies_once_per_key(lines, ["file_path", "byte_offset"], "line",
                                              core_stop_list(spark, folder))


# --- grouped by a pass-through column ---------------------------------------

def word_frequencies_by_collection(spark: SparkSession, folder: str) -> DataFrame:
    """Kept word counts per collection."""
    lines = corpus_lines(spark, folder, "collection", "line")
    return jobs.word_frequencies(lines, "line", core_stop_list(spark, folder), by=["collection"])


def top_words_by_collection(spark: SparkSession, folder: str) -> DataFrame:
    """The 200 most frequent kept words of each collection, with positions."""
    lines = corpus_lines(spark, folder, "collection", "line")
    return jobs.top_words(lines, "line", core_stop_list(spark, folder), by=["collection"])


def length_by_initial_by_collection(spark: SparkSession, folder: str) -> DataFrame:
    """Mean kept-word length per first character within each collection."""
    lines = corpus_lines(spark, folder, "collection", "line")
    return jobs.length_by_initial(lines, "line", core_stop_list(spark, folder), by=["collection"])


def file_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Kept word counts per source file."""
    lines = corpus_lines(spark, folder, "file_path", "line")
    return jobs.word_frequencies(lines, "line", core_stop_list(spark, folder), by=["file_path"])


def document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Per kept word, the files containing it and its total occurrences."""
    return agg.document_frequency(file_term_counts(spark, folder), "file_path")


def daily_word_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Kept word counts per UTC day of ``written_at`` (null day for no stamp)."""
    lines = corpus_lines(spark, folder, "written_at", "line").select(utc_day("written_at").alias("day"), "line")
    return jobs.word_frequencies(lines, "line", core_stop_list(spark, folder), by=["day"])


def top_words_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """The 200 most frequent kept words of each UTC day of ``written_at``
    (lines without a stamp form the null day): day, position, word, freq."""
    lines = corpus_lines(spark, folder, "written_at", "line").select(utc_day("written_at").alias("day"), "line")
    return jobs.top_words(lines, "line", core_stop_list(spark, folder), by=["day"])


def top_words_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """The 200 most frequent kept words of each source file."""
    lines = corpus_lines(spark, folder, "file_path", "line")
    return jobs.top_words(lines, "line", core_stop_list(spark, folder), by=["file_path"])


def length_by_initial_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Mean kept-word length per first character for each UTC day of ``written_at`` (null day for no stamp)."""
    lines = corpus_lines(spark, folder, "written_at", "line").select(utc_day("written_at").alias("day"), "line")
    return jobs.length_by_initial(lines, "line", core_stop_list(spark, folder), by=["day"])


def length_by_initial_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Mean kept-word length per first character within each source file."""
    lines = corpus_lines(spark, folder, "file_path", "line")
    return jobs.length_by_initial(lines, "line", core_stop_list(spark, folder), by=["file_path"])


def stop_word_candidates(spark: SparkSession, folder: str, k: int = ranking.TOP_K) -> DataFrame:
    """The ``k`` kept words found in the most files, as candidates for the
    stop list: position, word, files, file_share (files over all files with
    any line) and freq; more files first, then more occurrences, then word."""
    spread = document_frequency(spark, folder)
    total = corpus_lines(spark, folder, "file_path").agg(F.count_distinct("file_path")).scalar()
    order = [F.desc("files"), F.desc("freq"), F.asc("word")]
    best = spread.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), "word", "files",
                       (F.col("files") / total).alias("file_share"), "freq")


# --- derived tables of the counts -------------------------------------------

def frequency_spectrum(spark: SparkSession, folder: str) -> DataFrame:
    """How many kept words occur exactly ``freq`` times, for every count that occurs."""
    return agg.frequency_spectrum(word_frequencies(spark, folder))


def word_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Kept occurrences and distinct kept words per word length."""
    return agg.length_histogram(word_frequencies(spark, folder))


def vocabulary_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The whole kept vocabulary numbered by descending count."""
    return ranking.rank_vocabulary(word_frequencies(spark, folder))


def top_words_with_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Every kept word with a count of at least the 200th largest."""
    return ranking.top_k_with_ties(word_frequencies(spark, folder))


# --- row-level operators -----------------------------------------------------

def normalize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each line lower-cased with everything but a-z, 0-9 and space made a space."""
    lines = corpus_lines(spark, folder, "file_path", "byte_offset", "line")
    return normalize_text(lines, "line").withColumnRenamed("line", "text")


def word_occurrences_of_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per kept token occurrence, with its line's file and offset."""
    lines = corpus_lines(spark, folder, "file_path", "byte_offset", "line")
    return word_occurrences(lines, "line", core_stop_list(spark, folder))


def token_features(spark: SparkSession, folder: str) -> DataFrame:
    """First character and length of each kept token occurrence."""
    return word_features(word_occurrences_of_lines(spark, folder))


def line_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens and kept tokens of every line, by file and byte offset."""
    lines = corpus_lines(spark, folder, "file_path", "byte_offset", "line")
    return summary.line_token_counts(lines, "line", core_stop_list(spark, folder), keep=["file_path", "byte_offset"])


# --- summaries ---------------------------------------------------------------

def corpus_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row of corpus size: lines, null lines, tokens, kept tokens, distinct kept words, files."""
    lines = corpus_lines(spark, folder, "file_path", "line")
    return summary.corpus_summary(lines, "line", core_stop_list(spark, folder), file_col="file_path")


def collection_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus summary of each collection."""
    lines = corpus_lines(spark, folder, "collection", "file_path", "line")
    return summary.corpus_summary(lines, "line", core_stop_list(spark, folder), by=["collection"],
                                  file_col="file_path")


# --- stop lists --------------------------------------------------------------

def read_stop_list(spark: SparkSession, folder: str) -> DataFrame:
    """Every list's distinct non-null entries, verbatim."""
    return stoplists.list_entries(stop_list_table(spark, folder))


def stop_list_lint(spark: SparkSession, folder: str) -> DataFrame:
    """Per list and distinct entry: its line count, whether it can ever match a token, and why not."""
    return stoplists.lint_stop_lists(stop_list_table(spark, folder))


def stop_word_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Per list and distinct entry, the token occurrences it removes."""
    return stoplists.stop_word_hits(word_frequencies_no_stop_list(spark, folder), stop_list_table(spark, folder))


def stop_list_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Per list, the tokens, kept tokens and remaining vocabulary it leaves."""
    return stoplists.stop_list_effect(word_frequencies_no_stop_list(spark, folder), stop_list_table(spark, folder))


# --- approximate -------------------------------------------------------------

def approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """About the 200 most frequent kept words, counts within 0.025% of all tokens."""
    lines = corpus_lines(spark, folder, "line")
    return approximate.approx_top_words(word_occurrences(lines, "line", core_stop_list(spark, folder)))


def approx_top_words_by_collection(spark: SparkSession, folder: str) -> DataFrame:
    """About the 200 most frequent kept words of each collection, counts within
    0.025% of the collection's tokens."""
    lines = corpus_lines(spark, folder, "collection", "line")
    occurrences = word_occurrences(lines, "line", core_stop_list(spark, folder))
    return approximate.approx_top_words(occurrences, by=["collection"])


def approx_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct kept words (HyperLogLog++, 1% relative error)."""
    lines = corpus_lines(spark, folder, "line")
    return approximate.approx_distinct_words(word_occurrences(lines, "line", core_stop_list(spark, folder)))


def approx_vocabulary_size_by_collection(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct kept words per collection."""
    lines = corpus_lines(spark, folder, "collection", "line")
    occurrences = word_occurrences(lines, "line", core_stop_list(spark, folder))
    return approximate.approx_distinct_words(occurrences, by=["collection"])


# --- DuckDB statements of the same results ------------------------------------

# Tokens as the engine defines them. DuckDB lower-cases U+0130 to a plain "i",
# where Java gives "i" plus U+0307 (a separator), so it is replaced first.
_TOKENS_OF_LINES = """
WITH stop AS (SELECT DISTINCT entry AS word FROM stop_lists WHERE list_name = 'core' AND entry IS NOT NULL),
tok AS (
  SELECT file_path, byte_offset, collection, written_at,
         unnest(regexp_extract_all(lower(replace(line, chr(304), 'i' || chr(775))), '[a-z0-9]+')) AS word
  FROM corpus_lines),
kept AS (SELECT * FROM tok WHERE word NOT IN (SELECT word FROM stop)),
counts AS (SELECT word, count(*) AS freq FROM kept GROUP BY word)
"""

WORD_FREQUENCIES_SQL = _TOKENS_OF_LINES + "SELECT word, freq FROM counts"

TOP_WORDS_SQL = _TOKENS_OF_LINES + """
SELECT CAST(position AS INTEGER) AS position, word, freq FROM (
  SELECT row_number() OVER (ORDER BY freq DESC, word) AS position, word, freq FROM counts)
WHERE position <= 200"""

LENGTH_BY_INITIAL_SQL = _TOKENS_OF_LINES + """
SELECT substr(word, 1, 1) AS first_char, CAST(printf('%.2f', avg(length(word))) AS DOUBLE) AS avg_len
FROM kept GROUP BY 1"""

WORD_FREQUENCIES_BY_COLLECTION_SQL = _TOKENS_OF_LINES + """
SELECT collection, word, count(*) AS freq FROM kept GROUP BY collection, word"""

TOP_WORDS_BY_COLLECTION_SQL = _TOKENS_OF_LINES + """
SELECT collection, CAST(position AS INTEGER) AS position, word, freq FROM (
  SELECT collection, word, freq,
         row_number() OVER (PARTITION BY collection ORDER BY freq DESC, word) AS position
  FROM (SELECT collection, word, count(*) AS freq FROM kept GROUP BY collection, word))
WHERE position <= 200"""

LENGTH_BY_INITIAL_BY_COLLECTION_SQL = _TOKENS_OF_LINES + """
SELECT collection, substr(word, 1, 1) AS first_char,
       CAST(printf('%.2f', avg(length(word))) AS DOUBLE) AS avg_len
FROM kept GROUP BY 1, 2"""

FILE_TERM_COUNTS_SQL = _TOKENS_OF_LINES + """
SELECT file_path, word, count(*) AS freq FROM kept GROUP BY file_path, word"""

DOCUMENT_FREQUENCY_SQL = _TOKENS_OF_LINES + """
SELECT word, count(DISTINCT file_path) AS files, count(*) AS freq FROM kept GROUP BY word"""

DAILY_WORD_FREQUENCIES_SQL = _TOKENS_OF_LINES + """
SELECT CAST(timezone('UTC', written_at) AS DATE) AS day, word, count(*) AS freq FROM kept GROUP BY 1, 2"""

TOP_WORDS_BY_DAY_SQL = _TOKENS_OF_LINES + """
SELECT day, CAST(position AS INTEGER) AS position, word, freq FROM (
  SELECT day, word, freq, row_number() OVER (PARTITION BY day ORDER BY freq DESC, word) AS position
  FROM (SELECT CAST(timezone('UTC', written_at) AS DATE) AS day, word, count(*) AS freq FROM kept GROUP BY 1, 2))
WHERE position <= 200"""

TOP_WORDS_BY_FILE_SQL = _TOKENS_OF_LINES + """
SELECT file_path, CAST(position AS INTEGER) AS position, word, freq FROM (
  SELECT file_path, word, freq, row_number() OVER (PARTITION BY file_path ORDER BY freq DESC, word) AS position
  FROM (SELECT file_path, word, count(*) AS freq FROM kept GROUP BY 1, 2))
WHERE position <= 200"""

LENGTH_BY_INITIAL_BY_DAY_SQL = _TOKENS_OF_LINES + """
SELECT CAST(timezone('UTC', written_at) AS DATE) AS day, substr(word, 1, 1) AS first_char,
       CAST(printf('%.2f', avg(length(word))) AS DOUBLE) AS avg_len
FROM kept GROUP BY 1, 2"""

LENGTH_BY_INITIAL_BY_FILE_SQL = _TOKENS_OF_LINES + """
SELECT file_path, substr(word, 1, 1) AS first_char,
       CAST(printf('%.2f', avg(length(word))) AS DOUBLE) AS avg_len
FROM kept GROUP BY 1, 2"""

FREQUENCY_SPECTRUM_SQL = _TOKENS_OF_LINES + """
SELECT freq, count(*) AS words FROM counts GROUP BY freq"""

WORD_LENGTH_HISTOGRAM_SQL = _TOKENS_OF_LINES + """
SELECT CAST(length(word) AS BIGINT) AS word_len, sum(freq)::BIGINT AS occurrences, count(*) AS distinct_words
FROM counts GROUP BY 1"""

TOP_WORDS_WITH_TIES_SQL = _TOKENS_OF_LINES + """
SELECT word, freq FROM counts
WHERE freq >= (SELECT min(freq) FROM (SELECT freq FROM counts ORDER BY freq DESC LIMIT 200))"""

VOCABULARY_RANKING_SQL = _TOKENS_OF_LINES + """
SELECT row_number() OVER (ORDER BY freq DESC, word) AS position, word, freq FROM counts"""

WORD_FREQUENCIES_NO_STOP_LIST_SQL = _TOKENS_OF_LINES + """
SELECT word, count(*) AS freq FROM tok GROUP BY word"""

WORD_FREQUENCIES_DEDUPLICATED_SQL = """
WITH stop AS (SELECT DISTINCT entry AS word FROM stop_lists WHERE list_name = 'core' AND entry IS NOT NULL),
lines AS (SELECT DISTINCT file_path, byte_offset, line FROM corpus_lines),
tok AS (SELECT unnest(regexp_extract_all(lower(replace(line, chr(304), 'i' || chr(775))), '[a-z0-9]+')) AS word
        FROM lines)
SELECT word, count(*) AS freq FROM tok WHERE word NOT IN (SELECT word FROM stop) GROUP BY word"""

NORMALIZE_LINES_SQL = """
SELECT file_path, byte_offset,
       regexp_replace(lower(replace(line, chr(304), 'i' || chr(775))), '[^a-zA-Z0-9 ]', ' ', 'g') AS text
FROM corpus_lines"""

WORD_OCCURRENCES_SQL = _TOKENS_OF_LINES + "SELECT file_path, byte_offset, word FROM kept"

TOKEN_FEATURES_SQL = _TOKENS_OF_LINES + """
SELECT file_path, byte_offset, word, substr(word, 1, 1) AS first_char, CAST(length(word) AS BIGINT) AS word_len
FROM kept"""

LINE_TOKEN_COUNTS_SQL = """
WITH stop AS (SELECT DISTINCT entry AS word FROM stop_lists WHERE list_name = 'core' AND entry IS NOT NULL),
numbered AS (SELECT row_number() OVER () AS rid, file_path, byte_offset, line FROM corpus_lines),
tok AS (SELECT rid, unnest(regexp_extract_all(lower(replace(line, chr(304), 'i' || chr(775))), '[a-z0-9]+')) AS word
        FROM numbered),
per AS (SELECT rid, count(*) AS tokens, count(*) FILTER (WHERE word NOT IN (SELECT word FROM stop)) AS kept
        FROM tok GROUP BY rid)
SELECT file_path, byte_offset, coalesce(tokens, 0)::BIGINT AS tokens, coalesce(kept, 0)::BIGINT AS kept_tokens
FROM numbered LEFT JOIN per USING (rid)"""

CORPUS_SUMMARY_SQL = _TOKENS_OF_LINES + """
SELECT (SELECT count(*) FROM corpus_lines) AS lines,
       (SELECT count(*) FROM corpus_lines WHERE line IS NULL) AS null_lines,
       (SELECT count(*) FROM tok) AS tokens,
       (SELECT count(*) FROM kept) AS kept_tokens,
       (SELECT count(DISTINCT word) FROM kept) AS distinct_words,
       (SELECT count(DISTINCT file_path) FROM corpus_lines) AS files"""

COLLECTION_SUMMARY_SQL = _TOKENS_OF_LINES + """
SELECT c.collection, c.lines, c.null_lines, coalesce(t.tokens, 0) AS tokens,
       coalesce(k.kept_tokens, 0) AS kept_tokens, coalesce(k.distinct_words, 0) AS distinct_words, c.files
FROM (SELECT collection, count(*) AS lines, count(*) FILTER (WHERE line IS NULL) AS null_lines,
             count(DISTINCT file_path) AS files FROM corpus_lines GROUP BY collection) c
LEFT JOIN (SELECT collection, count(*) AS tokens FROM tok GROUP BY collection) t USING (collection)
LEFT JOIN (SELECT collection, count(*) AS kept_tokens, count(DISTINCT word) AS distinct_words
           FROM kept GROUP BY collection) k USING (collection)"""

READ_STOP_LIST_SQL = """
SELECT DISTINCT list_name, entry AS word FROM stop_lists WHERE entry IS NOT NULL"""

STOP_LIST_LINT_SQL = """
SELECT list_name, entry, count(*) AS lines,
       coalesce(regexp_full_match(entry, '[a-z0-9]+'), false) AS usable,
       CASE WHEN regexp_full_match(entry, '[a-z0-9]+') THEN NULL
            WHEN entry IS NULL THEN 'null'
            WHEN length(entry) = 0 THEN 'empty'
            WHEN regexp_full_match(entry, '[ \t\n\x0B\f\r]+') THEN 'blank'
            WHEN contains(entry, chr(13)) THEN 'carriage_return'
            WHEN regexp_matches(entry, '^[ \t\n\x0B\f\r]|[ \t\n\x0B\f\r]$') THEN 'edge_space'
            WHEN regexp_matches(entry, '[A-Z]') THEN 'upper_case'
            WHEN contains(entry, ' ') THEN 'inner_space'
            ELSE 'other_character' END AS reason
FROM stop_lists GROUP BY list_name, entry"""

STOP_WORD_HITS_SQL = """
WITH raw AS (
  SELECT word, count(*) AS freq FROM (
    SELECT unnest(regexp_extract_all(lower(replace(line, chr(304), 'i' || chr(775))), '[a-z0-9]+')) AS word
    FROM corpus_lines) GROUP BY word),
entries AS (SELECT DISTINCT list_name, entry FROM stop_lists WHERE entry IS NOT NULL)
SELECT e.list_name, e.entry, coalesce(r.freq, 0) AS hits FROM entries e LEFT JOIN raw r ON r.word = e.entry"""

STOP_LIST_EFFECT_SQL = """
WITH raw AS (
  SELECT word, count(*) AS freq FROM (
    SELECT unnest(regexp_extract_all(lower(replace(line, chr(304), 'i' || chr(775))), '[a-z0-9]+')) AS word
    FROM corpus_lines) GROUP BY word),
entries AS (SELECT DISTINCT list_name, entry FROM stop_lists WHERE entry IS NOT NULL),
hit AS (SELECT e.list_name, sum(r.freq) AS hit_tokens, count(*) AS hit_words
        FROM entries e JOIN raw r ON r.word = e.entry GROUP BY e.list_name),
names AS (SELECT DISTINCT list_name FROM stop_lists)
SELECT n.list_name, (SELECT coalesce(sum(freq), 0) FROM raw)::BIGINT AS tokens,
       ((SELECT coalesce(sum(freq), 0) FROM raw) - coalesce(h.hit_tokens, 0))::BIGINT AS kept_tokens,
       ((SELECT count(*) FROM raw) - coalesce(h.hit_words, 0))::BIGINT AS distinct_words
FROM names n LEFT JOIN hit h USING (list_name)"""

STOP_WORD_CANDIDATES_SQL = _TOKENS_OF_LINES + """
SELECT CAST(position AS INTEGER) AS position, word, files, file_share, freq FROM (
  SELECT row_number() OVER (ORDER BY files DESC, freq DESC, word) AS position, word, files,
         files / (SELECT count(DISTINCT file_path) FROM corpus_lines) AS file_share, freq
  FROM (SELECT word, count(DISTINCT file_path) AS files, count(*) AS freq FROM kept GROUP BY word))
WHERE position <= 200"""

WORD_FREQUENCIES_DEFAULT_STOP_LIST_SQL = (
    "WITH stop AS (SELECT unnest([" + ", ".join(f"'{w}'" for w in DEFAULT_STOP_WORDS) + "]) AS word),\n"
    "tok AS (SELECT unnest(regexp_extract_all(lower(replace(line, chr(304), 'i' || chr(775))), '[a-z0-9]+')) AS word\n"
    "        FROM corpus_lines)\n"
    "SELECT word, count(*) AS freq FROM tok WHERE word NOT IN (SELECT word FROM stop) GROUP BY word")
