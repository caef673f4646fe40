"""Sharding by k-d tree, in built-in functions only.

Rows are points in a space of metadata. Starting from all of them, a part that is
to hold several shards is cut in two along its widest dimension, at the value that
divides its bytes in proportion to the shards on either side, until every part is one
shard of the target size. Rows alike in their metadata so end up in the same shard.

The weighted medians are distributed: bytes are summed in a histogram per part, and the
bin that holds the cut is looked at again in finer bins until the cut is near enough. Only
these histograms, at most BINS sums for each part, come to the driver. The cuts of a level
are a small table that the points are joined with.

Rows of one group, such as equal texts, are one point that no cut can divide. Only a
group too heavy for balanced shards is spread over several, by a hash of its rows' ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textstats.session import materialize

BINS_LOG2 = 10
# A key holds the scaled value in its upper bits and a hash of the row's group in the lower ones.
VALUE_BITS, TIE_BITS = 30, 30
# How far a cut may be off, as a share of one shard's bytes.
TOLERANCE = 0.002
# A group is spread over shards if it is heavier than this share of one shard.
HEAVY = 0.25


def _points(rows: DataFrame, id_col: str, group_col: str, dimensions: list[str], size_col: str, shards: int) -> DataFrame:
    """The rows as ``row``, with ``size`` and a key for each dimension: its scaled value, then a hash. Nulls come first."""
    known = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"))

    def of(name: str) -> Column:
        return F.col("row").getField(name)

    ends = known.agg(F.sum(of(size_col)), *[f(of(d).cast("double")) for d in dimensions for f in (F.min, F.max)]).first()
    group = F.xxhash64(of(group_col))
    heavy = known.groupBy(group.alias("group")).agg(F.sum(of(size_col)).alias("group_size")).where(
        F.col("group_size") > HEAVY * (ends[0] or 0) / shards).select("group", F.lit(True).alias("heavy"))
    # There are at most shards / HEAVY heavy groups.
    known = known.withColumn("group", group).join(F.broadcast(heavy), "group", "left")
    tie = F.when(F.col("heavy"), F.xxhash64(of(id_col))).otherwise(F.col("group")).bitwiseAND((1 << TIE_BITS) - 1)
    keys = []
    for i, dimension in enumerate(dimensions):
        low, high = ends[2 * i + 1] or 0.0, ends[2 * i + 2] or 0.0
        scaled = (of(dimension).cast("double") - low) / ((high - low) or 1.0) * ((1 << VALUE_BITS) - 2) + 1
        keys.append(F.shiftleft(F.coalesce(scaled.cast("long"), F.lit(0)), TIE_BITS) + tie)
    return known.select("row", of(size_col).alias("size"), F.array(*keys).alias("keys"))


def _cuts(points: DataFrame, parts: dict[int, int], dimensions: int, target: float) -> dict[int, tuple[int, int]]:
    """Dimension and cut of each part. ``parts`` maps the first shard of a part to its number of shards."""
    spark = points.sparkSession
    spans = [(F.max(F.get("keys", F.lit(i))) - F.min(F.get("keys", F.lit(i)))).alias(f"span_{i}") for i in range(dimensions)]
    found = points.groupBy("part").agg(F.sum("size").alias("bytes"), *spans).where(F.col("part").isin(list(parts)))
    cuts, still = {}, {}  # still: by part, the key's leading bits, the bytes before them and those wanted below the cut
    for row in found.collect():
        dimension = max(range(dimensions), key=lambda i: (row[f"span_{i}"], -i))
        cuts[row.part] = dimension, 0
        still[row.part] = 0, 0, row.bytes * (parts[row.part] // 2) / parts[row.part]
    shift = VALUE_BITS + TIE_BITS
    while still and shift:
        shift -= BINS_LOG2
        wanted = spark.createDataFrame([(part, cuts[part][0], lead) for part, (lead, _, _) in still.items()],
                                       "part int, dimension int, lead long")
        key = F.get("keys", F.col("dimension"))
        bins = points.join(F.broadcast(wanted), "part").where(F.shiftright(key, shift + BINS_LOG2) == F.col("lead"))
        sums: dict[int, list[tuple[int, int]]] = {}
        for part, at, size in bins.groupBy("part", F.shiftright(key, shift).alias("bin")).agg(F.sum("size")).collect():
            sums.setdefault(part, []).append((at, size))
        finer = {}
        for part, (_, before, goal) in still.items():
            for at, size in sorted(sums[part]):
                if before + size >= goal:
                    break
                before += size
            # The cut comes before or after this bin, or else inside it.
            after = before + size
            cuts[part] = cuts[part][0], (at if goal - before <= after - goal else at + 1) << shift
            if min(goal - before, after - goal) > TOLERANCE * target:
                finer[part] = at, before, goal
        still = finer
    return cuts


def assign(rows: DataFrame, dimensions: list[str], shards: int, size_col: str = "size", id_col: str = "doc_id",
           group_col: str | None = None) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, which numbers a shard's rows from 0 without gaps.

    ``size_col`` gives each row's bytes and ``dimensions`` numeric columns to cut along. Rows
    with equal ``group_col`` (by default the id) stay together unless they weigh more than HEAVY
    shards; their dimensions should be equal too. Keep texts out of ``rows``: they are saved and
    read for every level of the tree. Null values lie below all others. All other columns are
    kept; columns named ``shard`` and ``slot`` are replaced. Repeated rows stay; with few rows,
    some shards stay empty.
    """
    points = materialize(_points(rows, id_col, group_col or id_col, dimensions, size_col, shards).withColumn(
        "part", F.lit(0)))
    target = (points.agg(F.sum("size")).first()[0] or 0) / shards
    parts = {0: shards}
    while max(parts.values()) > 1:
        whole = {first: n for first, n in parts.items() if n > 1}
        cuts = _cuts(points, whole, len(dimensions), target)
        table = rows.sparkSession.createDataFrame(
            [(first, *cuts.get(first, (0, 0)), n // 2) for first, n in whole.items()],
            "part int, dimension int, cut long, below int")
        above = F.when(F.get("keys", F.col("dimension")) >= F.col("cut"), F.col("below")).otherwise(0)
        points = materialize(points.join(F.broadcast(table), "part", "left").select(
            "row", "size", "keys", (F.col("part") + above).alias("part")))
        parts = {k: v for first, n in parts.items() for k, v in
                 ([(first, n // 2), (first + n // 2, n - n // 2)] if n > 1 else [(first, n)])}
    # A shard's rows are numbered in several groups, each after the rows of the groups before it.
    groups = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    own_id = F.col("row").getField(id_col)
    placed = points.withColumn("batch", F.pmod(F.xxhash64(own_id, "keys"), F.lit(groups)))
    counts = placed.groupBy("part", "batch").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("part").orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("part", "batch", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    order = F.row_number().over(Window.partitionBy("part", "batch").orderBy(own_id))
    numbered = placed.withColumn("order", order).join(starts, ["part", "batch"])
    kept = [F.col("row").getField(c).alias(c) for c in rows.columns if c not in ("shard", "slot")]
    return numbered.select(*kept, F.col("part").alias("shard"), (F.col("start") + F.col("order") - 1).alias("slot"))
