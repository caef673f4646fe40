"""Size summaries of a corpus: lines, tokens, kept tokens, vocabulary, files.

Each line is tokenized once and its tokens are exploded and counted in one
aggregate. Files are counted in a scan of their own, which reads only the file
column, so the tokens go through a single exact distinct count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textstats.functions import text as T
from textstats.operators.stopwords import StopWords, mark_stop_words


def line_token_counts(df: DataFrame, col: str = "text", stopwords: StopWords = None,
                      keep: Sequence[str] = ()) -> DataFrame:
    """Tokens and kept tokens of every row, next to the ``keep`` columns.

    One output row per input row; a null, empty or blank line gives 0 and 0. A
    line's tokens meet in the task that read them, so the shuffle has a row per line.
    """
    rows = df.select(*keep, F.monotonically_increasing_id().alias("__row"), T.tokens(col).alias("__tokens"))
    words = rows.select(*keep, "__row", F.explode_outer("__tokens").alias("word"))
    marked = mark_stop_words(words.withColumn("word", F.lower("word")), stopwords)
    counted = marked.groupBy("__row", *keep).agg(
        F.count("word").alias("tokens"), F.count_if(F.col("word").isNotNull() & ~F.col("is_stop")).alias("kept_tokens"))
    return counted.select(*keep, "tokens", "kept_tokens")


def corpus_summary(df: DataFrame, col: str = "text", stopwords: StopWords = None,
                   by: Sequence[str] = (), file_col: str | None = None) -> DataFrame:
    """Lines, null lines, tokens, kept tokens, distinct kept words and, with
    ``file_col``, distinct files; one row, or one row per group of ``by``.

    Every input row counts, repeated rows included. An empty input gives one
    row of zeros when ``by`` is empty.
    """
    exploded = df.select(*by, F.col(col).isNull().alias("__null"),
                         F.posexplode_outer(T.tokens(col)).alias("__pos", "word"))
    marked = mark_stop_words(exploded.withColumn("word", F.lower("word")), stopwords)
    first_of_line = F.col("__pos").isNull() | (F.col("__pos") == 0)
    kept = F.col("word").isNotNull() & ~F.col("is_stop")
    summary = marked.groupBy(*by).agg(
        F.count_if(first_of_line).alias("lines"),
        F.count_if(first_of_line & F.col("__null")).alias("null_lines"),
        F.count("word").alias("tokens"),
        F.count_if(kept).alias("kept_tokens"),
        F.count_distinct(F.when(kept, F.col("word"))).alias("distinct_words"),
    )
    if not file_col:
        return summary
    files = df.groupBy(*by).agg(F.count_distinct(file_col).alias("files"))
    if not by:
        return summary.withColumn("files", files.scalar())
    named = files.select(*[F.col(b).alias(f"__{b}") for b in by], "files")
    same = [F.col(b).eqNullSafe(F.col(f"__{b}")) for b in by]
    return summary.join(named, same).select(*summary.columns, "files")
