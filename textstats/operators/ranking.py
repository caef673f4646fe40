"""Sorting, top-k and ranking of word counts.

Ties in frequency are broken by word, ascending and bytewise, so every result
is repeatable. No operator here sorts or ranks the vocabulary in one task:

* ``top_k`` keeps the best ``k`` rows of every partition and merges those
  (``TakeOrderedAndProject``);
* ``top_k_per_group`` filters a ``row_number`` window, which Spark plans with
  a partial group limit before the shuffle, so each task sends at most ``k``
  rows per group, however large a group is;
* ``rank_vocabulary`` numbers a range-partitioned sort by partition offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textstats.session import checkpoint_root, materialize

TOP_K = 200


def by_frequency() -> list:
    return [F.desc("freq"), F.asc("word")]


def sort_by_key(df: DataFrame, key: str = "word") -> DataFrame:
    """Ascending bytewise order of ``key`` (digits before letters, 10 before 9)."""
    return df.orderBy(F.asc(key))


def sort_by_frequency(counts: DataFrame) -> DataFrame:
    """Descending frequency; equal counts in word order."""
    return counts.orderBy(*by_frequency())


def top_k(counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` most frequent words with their ``position``, 1 to n.

    Returns ``min(k, vocabulary size)`` rows, most frequent first.
    """
    best = counts.orderBy(*by_frequency()).limit(k)
    position = F.row_number().over(Window.orderBy(*by_frequency())).cast("int")
    return best.select(position.alias("position"), "word", "freq")


def top_k_per_group(counts: DataFrame, by: Sequence[str], k: int = TOP_K) -> DataFrame:
    """The ``k`` most frequent words of every group of ``by``, with positions."""
    order = Window.partitionBy(*by).orderBy(*by_frequency())
    ranked = counts.withColumn("position", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("position") <= k).select(*by, "position", "word", "freq")


def top_k_with_ties(counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """Every word whose count is at least the ``k``-th largest count.

    The counts are saved once; the cut-off comes from a scalar subquery over
    their ``k`` best rows, and the filter runs on every partition of them.
    """
    counts = materialize(counts)
    cutoff = counts.orderBy(F.desc("freq")).limit(k).agg(F.min("freq")).scalar()
    return counts.where(F.col("freq") >= cutoff).select("word", "freq")


def rank_vocabulary(counts: DataFrame) -> DataFrame:
    """Number the whole vocabulary 1 to n by descending frequency.

    The counts are sorted with range partitioning, so a frequency shared by a
    large part of the vocabulary is still spread over many tasks. Each row
    gets its partition and its index within the partition; these are saved
    with a checkpoint so that a recomputed task cannot renumber rows. A row's
    position is the number of rows in earlier partitions plus its index. The
    table of partition sizes has one row per partition and is broadcast.
    """
    checkpoint_root(counts.sparkSession)
    tagged = (counts.orderBy(*by_frequency())
              .select("word", "freq", F.spark_partition_id().alias("part"),
                      F.monotonically_increasing_id().alias("row_id"))
              .checkpoint())
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (tagged.groupBy("part").agg(F.count(F.lit(1)).alias("rows"), F.min("row_id").alias("first_id"))
               .select("part", "first_id", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before")))
    ranked = tagged.join(F.broadcast(offsets), "part")
    position = F.col("before") + F.col("row_id") - F.col("first_id") + 1
    return ranked.select(position.cast("long").alias("position"), "word", "freq")


def running_totals(df: DataFrame, by: str, sums: dict[str, str]) -> DataFrame:
    """Add the totals so far of columns, in ascending order of ``by``: ``sums`` maps each column to its total's name.

    Rows are spread by ranges of ``by`` and saved with their partition. Each partition adds up its
    own rows and starts from the totals of those before it, one row per partition.
    """
    tagged = materialize(df.repartitionByRange(by).withColumn("part", F.spark_partition_id()))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = tagged.groupBy("part").agg(*[F.sum(c).alias(c) for c in sums]).select(
        "part", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in sums])
    within = Window.partitionBy("part").orderBy(by)
    totals = {name: F.sum(c).over(within) + F.col(f"{c}_before") for c, name in sums.items()}
    return tagged.join(F.broadcast(starts), "part").withColumns(totals).select(*df.columns, *sums.values())
