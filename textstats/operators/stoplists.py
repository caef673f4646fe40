"""Checks of stop lists against themselves and against a corpus.

``stop_lists`` frames have the columns ``list_name`` and ``entry``; one row per
line of a list file, so an entry may repeat and may be null. Corpus-side
figures start from the raw token counts (no stop list), so each list costs a
join with the vocabulary, never another pass over the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textstats.session import materialize

# An entry can equal a token only if it is a run of these characters. Patterns
# end with \z: in Java, $ also matches before a final line terminator.
USABLE_ENTRY = r"^[a-z0-9]+\z"

# Reasons an entry can never match, checked in this order.
LINT_REASONS = (
    ("null", lambda e: e.isNull()),
    ("empty", lambda e: F.length(e) == 0),
    ("blank", lambda e: e.rlike(r"^\s+\z")),
    ("carriage_return", lambda e: F.instr(e, "\r") > 0),
    ("edge_space", lambda e: e.rlike(r"^\s|\s\z")),
    ("upper_case", lambda e: e.rlike("[A-Z]")),
    ("inner_space", lambda e: F.instr(e, " ") > 0),
)


def list_entries(stop_lists: DataFrame) -> DataFrame:
    """One row per list and distinct non-null entry: ``list_name``, ``word``."""
    return (stop_lists.where(F.col("entry").isNotNull())
            .select("list_name", F.col("entry").alias("word")).distinct())


def lint_stop_lists(stop_lists: DataFrame) -> DataFrame:
    """Per list and distinct entry (null counting as one): the number of lines
    holding it, whether it can match a token, and why not."""
    entry = F.col("entry")
    reason = F.lit("other_character")
    for name, test in reversed(LINT_REASONS):
        reason = F.when(test(entry), F.lit(name)).otherwise(reason)
    usable = F.coalesce(entry.rlike(USABLE_ENTRY), F.lit(False))
    return (stop_lists.groupBy("list_name", "entry").agg(F.count(F.lit(1)).alias("lines"))
            .select("list_name", "entry", "lines", usable.alias("usable"),
                    F.when(usable, F.lit(None).cast("string")).otherwise(reason).alias("reason")))


def stop_word_hits(raw_counts: DataFrame, stop_lists: DataFrame) -> DataFrame:
    """Token occurrences equal to each distinct non-null entry of each list.

    ``raw_counts`` are word counts before any stop-word removal.
    """
    entries = list_entries(stop_lists)
    matched = (raw_counts.join(entries, "word")
               .select("list_name", "word", F.col("freq").alias("hits")))
    return (entries.join(matched, ["list_name", "word"], "left")
            .select("list_name", F.col("word").alias("entry"),
                    F.coalesce(F.col("hits"), F.lit(0)).cast("long").alias("hits")))


def stop_list_effect(raw_counts: DataFrame, stop_lists: DataFrame) -> DataFrame:
    """Tokens, kept tokens and remaining vocabulary under each list.

    The raw counts are saved once; their totals enter as scalar subqueries
    and, per list, the removed tokens and words are the matched entries'
    counts.
    """
    raw_counts = materialize(raw_counts)
    entries = list_entries(stop_lists)
    removed = (raw_counts.join(entries, "word")
               .groupBy("list_name").agg(F.sum("freq").alias("hit_tokens"),
                                         F.count(F.lit(1)).alias("hit_words")))
    tokens = raw_counts.agg(F.coalesce(F.sum("freq"), F.lit(0)).cast("long")).scalar()
    words = raw_counts.agg(F.count(F.lit(1)).cast("long")).scalar()
    names = stop_lists.select("list_name").distinct()
    joined = names.join(removed, "list_name", "left")
    return joined.select(
        "list_name",
        tokens.alias("tokens"),
        (tokens - F.coalesce(F.col("hit_tokens"), F.lit(0))).cast("long").alias("kept_tokens"),
        (words - F.coalesce(F.col("hit_words"), F.lit(0))).cast("long").alias("distinct_words"),
    )
