"""Approximate statistics with bounded memory per task and group.

Distinct words use HyperLogLog++ and frequent words a frequent-items sketch, both
Spark's own. Sketches merge in the shuffle, so the vocabulary is never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textstats.operators.ranking import TOP_K

DEFAULT_RSD = 0.01
TRACKED_WORDS = 10_000


def approx_distinct_words(occurrences: DataFrame, by: Sequence[str] = (), rsd: float = DEFAULT_RSD) -> DataFrame:
    """Estimated number of distinct ``word`` values, overall or per group."""
    return occurrences.groupBy(*by).agg(F.approx_count_distinct("word", rsd).cast("long").alias("distinct_words"))


def approx_top_words(occurrences: DataFrame, k: int = TOP_K, tracked: int = TRACKED_WORDS,
                     by: Sequence[str] = ()) -> DataFrame:
    """About the ``k`` most frequent words with estimated ``freq``, overall or per group of ``by``.

    Counts are exact while there are fewer distinct words than ``tracked``. Beyond that
    they are off by a few times the number of occurrences divided by ``tracked`` at most.
    """
    best = F.expr(f"approx_top_k(word, {int(k)}, {int(tracked)})")
    return occurrences.groupBy(*by).agg(best.alias("best")).select(*by, F.inline("best").alias("word", "freq"))
