"""Document fingerprints: bottom-k sketches of word shingles, in built-in functions only.

A sketch is the ``k`` smallest distinct hashes of a text's shingles, in order. Two
sketches estimate how much of their union two texts share (resemblance) and how much
of one lies in the other (containment), and one alone estimates how many distinct
shingles its text has. The sketch of several texts together is the bottom ``k`` of
their sketches, so parts of a corpus can be sketched apart and merged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SKETCH_SIZE = 128


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once per row however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def sketch(text: Column, size: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The sketch of a text as a sorted array of hashes.

    Words are lower-cased and separated by white space. A text with fewer words than
    a shingle has one shingle; a null, empty or blank one has none, an empty sketch.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), "")
    hashes = F.transform(words, lambda word: F.xxhash64(word))

    def shingles(h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(h) - shingle_words, F.lit(0)))
        every = F.transform(starts, lambda i: F.xxhash64(*[F.get(h, i + j) for j in range(shingle_words)]))
        return F.when(F.size(h) > 0, F.slice(F.sort_array(F.array_distinct(every)), 1, size)).otherwise(
            F.array().cast("array<bigint>"))

    return _with(hashes, shingles)


def resemblance(left: Column, right: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of the two texts' shingles that both have, 0 to 1; two empty sketches give 1."""
    union = F.slice(F.sort_array(F.array_union(left, right)), 1, size)
    both = F.size(F.array_intersect(union, F.array_intersect(left, right)))
    return F.when(F.size(left) + F.size(right) > 0, both / F.greatest(F.size(union), F.lit(1))).otherwise(1.0)


def distinct_shingles(sketched: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact while the sketch isn't full."""
    reached = (F.element_at(sketched, -1).cast("double") + 2.0 ** 63) / 2.0 ** 64
    return F.when(F.size(sketched) < size, F.size(sketched).cast("double")).otherwise((size - 1) / reached)


def containment(left: Column, right: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of the left text's shingles that the right one has too, 0 to 1; 1 if the left has none."""
    alike, n, m = resemblance(left, right, size), distinct_shingles(left, size), distinct_shingles(right, size)
    return F.when(F.size(left) > 0, F.least(F.lit(1.0), alike * (n + m) / (1 + alike) / n)).otherwise(1.0)


def fingerprint(sketched: Column) -> Column:
    """A sketch as text: 16 hexadecimal digits per hash."""
    return F.lower(F.concat_ws("", F.transform(sketched, lambda h: F.lpad(F.hex(h), 16, "0"))))


def merge(sketched: DataFrame, by: list[str], sketch_col: str = "sketch", size: int = SKETCH_SIZE) -> DataFrame:
    """One sketch for each group of rows, as if their texts' shingles lay in one text.

    Each task passes on at most ``size`` hashes per group, however large the group.
    A group without shingles has no row.
    """
    hashes = sketched.select(*by, F.explode(sketch_col).alias("_hash")).distinct()
    first = F.row_number().over(Window.partitionBy(*by).orderBy("_hash"))
    least = hashes.withColumn("_place", first).where(F.col("_place") <= size)
    return least.groupBy(*by).agg(F.sort_array(F.collect_list("_hash")).alias(sketch_col))
