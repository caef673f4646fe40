"""The word-statistics jobs on the shared text tables of a folder.

``documents`` (``doc_id``, ``text``, ``lang``, ...), ``pages`` (``page_id``,
``url``, ``html``) and ``conversations`` (``conv_id``, ``turn``, ``role``,
``text``) are read from ``<folder>/<name>.parquet``. These jobs use the
ten-word ``SMALL_STOP_LIST``. Markup in pages is not removed, so tag and entity
names such as ``div`` or ``amp`` count as words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textstats.functions.stopwords import SMALL_STOP_LIST
from textstats.plans import jobs
from textstats.sources.tables import read_table

STOP = list(SMALL_STOP_LIST)


def documents_word_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Kept word counts of the documents' text."""
    return jobs.word_frequencies(read_table(spark, folder, "documents", ["text"]), "text", STOP)


def documents_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The 200 most frequent kept words of the documents' text."""
    return jobs.top_words(read_table(spark, folder, "documents", ["text"]), "text", STOP)


def documents_length_by_initial(spark: SparkSession, folder: str) -> DataFrame:
    """Mean kept-word length per first character of the documents' text."""
    return jobs.length_by_initial(read_table(spark, folder, "documents", ["text"]), "text", STOP)


def documents_top_words_by_lang(spark: SparkSession, folder: str) -> DataFrame:
    """The 200 most frequent kept words of each language's documents."""
    return jobs.top_words(read_table(spark, folder, "documents", ["lang", "text"]), "text", STOP, by=["lang"])


def pages_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The 200 most frequent kept words of the pages' raw HTML, markup included."""
    return jobs.top_words(read_table(spark, folder, "pages", ["html"]), "html", STOP)


def conversations_word_frequencies_by_role(spark: SparkSession, folder: str) -> DataFrame:
    """Kept word counts of the conversation turns of each speaker role."""
    return jobs.word_frequencies(read_table(spark, folder, "conversations", ["role", "text"]), "text", STOP,
                                 by=["role"])


_STOP_SQL = "WITH stop AS (SELECT unnest(['a', 'and', 'e', 'it', 'me', 'o', 's', 't', 'the', 'y']) AS word),\n"


def _kept_tokens_sql(table: str, col: str, keep: str = "") -> str:
    prefix = f"{keep}, " if keep else ""
    return (_STOP_SQL
            + f"tok AS (SELECT {prefix}unnest(regexp_extract_all(lower(replace({col}, chr(304), 'i' || chr(775))),"
            + f" '[a-z0-9]+')) AS word FROM {table}),\n"
            + "kept AS (SELECT * FROM tok WHERE word NOT IN (SELECT word FROM stop))\n")


def _top_sql(table: str, col: str) -> str:
    return _kept_tokens_sql(table, col) + """
SELECT CAST(position AS INTEGER) AS position, word, freq FROM (
  SELECT row_number() OVER (ORDER BY freq DESC, word) AS position, word, freq
  FROM (SELECT word, count(*) AS freq FROM kept GROUP BY word))
WHERE position <= 200"""


DOCUMENTS_WORD_FREQUENCIES_SQL = _kept_tokens_sql("documents", "text") + \
    "SELECT word, count(*) AS freq FROM kept GROUP BY word"

DOCUMENTS_TOP_WORDS_SQL = _top_sql("documents", "text")

DOCUMENTS_LENGTH_BY_INITIAL_SQL = _kept_tokens_sql("documents", "text") + """
SELECT substr(word, 1, 1) AS first_char, CAST(printf('%.2f', avg(length(word))) AS DOUBLE) AS avg_len
FROM kept GROUP BY 1"""

DOCUMENTS_TOP_WORDS_BY_LANG_SQL = _kept_tokens_sql("documents", "text", "lang") + """
SELECT lang, CAST(position AS INTEGER) AS position, word, freq FROM (
  SELECT lang, word, freq, row_number() OVER (PARTITION BY lang ORDER BY freq DESC, word) AS position
  FROM (SELECT lang, word, count(*) AS freq FROM kept GROUP BY lang, word))
WHERE position <= 200"""

PAGES_TOP_WORDS_SQL = _top_sql("pages", "html")

CONVERSATIONS_WORD_FREQUENCIES_BY_ROLE_SQL = _kept_tokens_sql("conversations", "text", "role") + \
    "SELECT role, word, count(*) AS freq FROM kept GROUP BY role, word"
