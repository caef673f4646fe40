"""SimHash near-duplicates, found with the generalised pigeonhole principle.

A document's fingerprint has 64 bits, each the majority over the hashes of its
word shingles. Two documents are linked when their fingerprints differ in a few
bits only.

Search. The bits are grouped into partitions, correlated bits together. If two
fingerprints differ in at most ``d`` bits and the partitions' thresholds sum to
``d - partitions + 1``, some partition differs in no more bits than its own
threshold. The thresholds may be unequal: a dynamic program chooses those with
the fewest expected candidates, from collisions counted over all fingerprints.
Each fingerprint then probes its partitions' keys and every candidate is verified.

Skew. Equal fingerprints are one row from the start. A key shared by many
different fingerprints isn't compared pair by pair: two fingerprints at most two
bits apart have a common neighbour at most one bit from both, so such crowds are
linked through these neighbours, each of which has at most 65 fingerprints around
it. Wider distances take ``(d + 1) // 2`` bits around each fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textstats.llm.components import components
from textstats.session import materialize

BITS = 64
HASH_SEED = 42
# Hashes whose bits are counted at once, to bound memory on very long texts.
HASHES_AT_ONCE = 1 << 16
# A partition key shared by more fingerprints than this is linked through common neighbours.
CROWD = 64


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The fingerprint as a signed 64-bit integer; zero for a text without words.

    Words are separated by ASCII white space and A-Z are lower-cased. A text with
    fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    if len(words) <= shingle_words:
        spans = [(0, len(joined))]
    else:
        spans = list(zip(starts.tolist(), ends[shingle_words - 1:].tolist()))
    digest, ones = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for at in range(0, len(spans), HASHES_AT_ONCE):
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans[at:at + HASHES_AT_ONCE]], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(spans), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """``id_col`` and ``fingerprint`` of every row; other columns are dropped."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for given in batches:
            found = [fingerprint(t.as_py(), shingle_words) for t in given.column(1)]
            yield pa.RecordBatch.from_arrays([given.column(0), pa.array(found, pa.int64())], ["id", "fingerprint"])

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(rows, f"id {kind}, fingerprint long").withColumnRenamed("id", id_col)


def bit_correlations(distinct: DataFrame) -> np.ndarray:
    """How strongly each pair of bits goes together over all fingerprints (absolute, 64 x 64)."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, n = np.zeros((BITS, BITS)), 0
        for given in batches:
            raw = np.ascontiguousarray(given.column(0).to_numpy(zero_copy_only=False), "<i8")
            bits = np.unpackbits(raw.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            both, n = both + bits.T @ bits, n + len(bits)
        cells = np.r_[both.ravel(), n].astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(cells)), pa.int32()), pa.array(cells)], ["cell", "n"])

    # At most 4097 rows, whatever the input.
    counted = distinct.select("fingerprint").mapInArrow(sums, "cell int, n long").groupBy("cell").agg(F.sum("n"))
    cells = np.zeros(BITS * BITS + 1)
    for cell, n in counted.collect():
        cells[cell] = n
    share = cells[:-1].reshape(BITS, BITS) / max(cells[-1], 1)
    ones = np.diag(share)
    spread = np.sqrt(np.maximum(ones * (1 - ones), 1e-9))
    return np.abs((share - np.outer(ones, ones)) / np.outer(spread, spread))


def group_bits(correlation: np.ndarray, partitions: int) -> list[list[int]]:
    """Partitions of near-equal width; each takes the free bit most correlated with those it has."""
    free, groups = set(range(BITS)), []
    for i in range(partitions):
        width = BITS * (i + 1) // partitions - BITS * i // partitions
        group = [min(free)]
        free.discard(group[0])
        while len(group) < width:
            best = max(sorted(free), key=lambda b: correlation[b, group].sum())
            group.append(best)
            free.discard(best)
        groups.append(sorted(group))
    return groups


def _mask(bits: list[int]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def crowded_costs(distinct: DataFrame, groups: list[list[int]]) -> list[float]:
    """For each partition, the comparisons that equal keys would cause."""
    keys = [F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(_mask(g))).alias("key"))
            for i, g in enumerate(groups)]
    sizes = distinct.select(F.inline(F.array(*keys))).groupBy("part", "key").agg(F.count("*").alias("n"))
    pairs = F.col("n") * F.least(F.col("n") - 1, F.lit(CROWD)) / 2
    found = {r["part"]: float(r["pairs"]) for r in sizes.groupBy("part").agg(F.sum(pairs).alias("pairs")).collect()}
    return [found.get(i, 0.0) for i in range(len(groups))]


def allocate(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """Thresholds (-1 and up) that sum to ``total`` at the least cost; ``costs[i][t + 1]`` is that of ``t``."""
    best = {0: (0.0, [])}
    for options in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for i, more in enumerate(options):
                found = (cost + more, [*chosen, i - 1])
                if used + i - 1 not in step or found < step[used + i - 1]:
                    step[used + i - 1] = found
        best = step
    return best[total]


def plan_probes(distinct: DataFrame, distance: int) -> list[tuple[list[int], int]]:
    """Bit groups with their thresholds, the cheapest over all numbers of partitions."""
    correlation, rows = bit_correlations(distinct), distinct.count()
    plans = []
    for partitions in range(2, distance + 2) if distance else [1]:
        groups = group_bits(correlation, partitions)
        costs = []
        for group, pairs in zip(groups, crowded_costs(distinct, groups)):
            near = [sum(comb(len(group), k) for k in range(t + 1)) for t in range(distance + 1)]
            costs.append([0.0, *(rows * n + pairs * n for n in near)])
        cost, thresholds = allocate(costs, distance - partitions + 1)
        plans.append((cost, [(g, t) for g, t in zip(groups, thresholds) if t >= 0]))
    return min(plans, key=lambda p: p[0])[1]


def _flips(bits: list[int], most: int) -> list[int]:
    """Masks that change up to ``most`` of ``bits``; the first changes none."""
    return [_mask(list(chosen)) for k in range(most + 1) for chosen in combinations(bits, k)]


def near_links(distinct: DataFrame, distance: int) -> DataFrame:
    """Links (``left``, ``right``) that connect all fingerprints at most ``distance`` bits apart.

    Every returned link holds. Within a crowd not all pairs are returned, but
    enough to connect everything that the missing ones would.
    """
    index, probes = None, None
    for part, (group, threshold) in enumerate(plan_probes(distinct, distance)):
        key = F.col("fingerprint").bitwiseAND(F.lit(_mask(group)))
        own = distinct.select(F.lit(part).alias("part"), key.alias("key"), "fingerprint")
        flips = F.explode(F.array(*[F.lit(m) for m in _flips(group, threshold)])).alias("flip")
        probe = own if not threshold else own.select("part", "key", "fingerprint", flips).select(
            "part", F.col("key").bitwiseXOR(F.col("flip")).alias("key"), "fingerprint")
        index = own if index is None else index.union(own)
        probes = probe if probes is None else probes.union(probe)
    crowds = materialize(index.groupBy("part", "key").count().where(F.col("count") > CROWD).select("part", "key"))

    alone = probes.join(crowds, ["part", "key"], "left_anti").withColumnRenamed("fingerprint", "left")
    pairs = alone.join(index.withColumnRenamed("fingerprint", "right"), ["part", "key"]).where(
        (F.col("left") < F.col("right"))
        & (F.bit_count(F.col("left").bitwiseXOR(F.col("right"))) <= distance)).select("left", "right")

    crowded = probes.join(crowds, ["part", "key"], "left_semi").select("fingerprint").distinct()
    return pairs.union(_links_by_neighbours(crowded, distance))


def _links_by_neighbours(crowded: DataFrame, distance: int) -> DataFrame:
    """Link fingerprints to the smallest one around each common neighbour, if it is near enough."""
    around = F.explode(F.array(*[F.lit(m) for m in _flips(list(range(BITS)), (distance + 1) // 2)]))
    spread = crowded.select("fingerprint", around.alias("flip")).select(
        F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("neighbour"), "fingerprint")
    groups = spread.groupBy("neighbour").agg(F.collect_list("fingerprint").alias("near")).where(F.size("near") > 1)
    if distance % 2 == 0:
        # All within half the distance of the neighbour, so each pair among them is near.
        linked = groups.select(F.array_min("near").alias("left"), F.explode("near").alias("right"))
        return linked.where("left < right").distinct()
    pairs = groups.select(F.explode("near").alias("left"), "near").select("left", F.explode("near").alias("right"))
    return pairs.where((F.col("left") < F.col("right"))
                       & (F.bit_count(F.col("left").bitwiseXOR(F.col("right"))) <= distance)).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    distance: int = 2) -> DataFrame:
    """``id_col``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    Rows are linked when their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest id reachable over such links. Null, empty and
    blank texts have fingerprint zero and are linked like any other. Repeated rows
    stay. A null id is never a ``component_id``, which is null where no row of the
    component has an id. Other columns are ignored; an empty table gives no rows.
    """
    marked = materialize(fingerprints(docs, id_col, text_col, shingle_words))
    distinct = materialize(marked.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")))
    if distance:
        found = components(near_links(distinct.select("fingerprint"), distance))
        rooted = distinct.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
            "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
        least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
        named = rooted.join(least, "root").select("fingerprint", "component_id")
    else:
        named = distinct.withColumnRenamed("first_id", "component_id")
    return marked.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")


def keep_one_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                  distance: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate component: that with the smallest id.

    All columns stay. A row repeated with the same id and text is kept once. Rows of
    a component without any id are all kept, since none can be named to stand for it.
    """
    found = near_duplicates(docs, id_col, text_col, shingle_words, distance)
    kept = found.where(F.col(id_col).eqNullSafe(F.col("component_id"))).select(F.col(id_col).alias("_kept")).distinct()
    chosen = docs.join(kept, F.col(id_col).eqNullSafe(F.col("_kept")), "left_semi")
    return chosen.withColumn("_text", F.xxhash64(text_col)).dropDuplicates([id_col, "_text"]).drop("_text")
