"""How far the sources of each language differ in their words.

Words are counted by sorting pointers. Over the Arrow buffer of many texts, each task
notes where words start and sorts these pointers by what they point at, eight bytes at a
time: after each step only the slices of still equal pointers are sorted further. A run
of equal pointers is one word, and the documents and sources along the run give its
counts. Tasks sort bounded slices of their shard by themselves; Spark adds up the counts.

All shares are whole billionths with a floor, so results don't depend on the order of sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textstats.session import materialize

# Bytes of text whose pointers are sorted at once; a longer text is a slice of its own.
SLICE_BYTES = 8 << 20
LEAST_DOCUMENTS = 30
TERMS_LISTED = 50
# Added to every count, so that a word unseen in a source has a share too.
SMOOTHING = 5
BILLION = 1_000_000_000
# Shares (sources times words) that one task compares at once.
CELLS = 1 << 21

# The bytes of words: ASCII letters in lower case and all bytes of other characters. Others become 0.
FOLDED = np.array([b if b >= 0x80 or chr(b).isalpha() else 0 for b in bytes(range(256)).lower()], np.uint8)


def _next_eight(text: np.ndarray, at: np.ndarray, left: np.ndarray) -> np.ndarray:
    """The next eight bytes at each pointer as one number, with zeros after the word's end."""
    key = np.zeros(len(at), np.uint64)
    for i in range(8):
        key |= np.where(i < left, text[np.minimum(at + i, len(text) - 1)], 0).astype(np.uint64) << np.uint64(56 - 8 * i)
    return key


def sort_pointers(text: np.ndarray, at: np.ndarray, length: np.ndarray) -> np.ndarray:
    """For each word, how many pointers point at smaller words: equal words share a number."""
    rank, still, depth = np.zeros(len(at), np.int64), np.arange(len(at)), 0
    while len(still):
        key = _next_eight(text, at[still] + depth, length[still] - depth)
        order = np.lexsort((key, rank[still])) if depth else np.argsort(key)
        still, key = still[order], key[order]
        old = rank[still]
        slice_start = np.maximum.accumulate(np.where(np.r_[True, old[1:] != old[:-1]], np.arange(len(old)), 0))
        heads = np.r_[True, (old[1:] != old[:-1]) | (key[1:] != key[:-1])]
        run = np.cumsum(heads) - 1
        starts = np.flatnonzero(heads)
        rank[still] = old + starts[run] - slice_start
        depth += 8
        longer = np.maximum.reduceat(length[still], starts) > depth
        still = still[(longer & (np.diff(np.r_[starts, len(still)]) > 1))[run]]
    return rank


def count_slice(texts: pa.Array, group: np.ndarray) -> tuple[np.ndarray, list[bytes], np.ndarray, np.ndarray]:
    """Group, word, occurrences and documents for each word of each group of texts."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    text = FOLDED[np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]] if data else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = np.r_[False, text > 0, False]
    cut = np.zeros(len(text) + 1, bool)
    cut[offsets] = True
    at = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    length = np.flatnonzero(inside[:-1] & (~inside[1:] | cut)) - at
    if not len(at):
        return np.zeros(0, np.int64), [], np.zeros(0, np.int64), np.zeros(0, np.int64)
    by_group = np.argsort(group, kind="stable")
    place = np.empty(len(group), np.int64)
    place[by_group] = np.arange(len(group))
    doc = place[np.searchsorted(offsets, at, "right") - 1]
    key = sort_pointers(text, at, length) * len(group) + doc
    order = np.argsort(key)
    key = key[order]
    new_doc = np.r_[True, key[1:] != key[:-1]]
    word, owner = key // len(group), group[by_group][key % len(group)]
    heads = np.flatnonzero(np.r_[True, (word[1:] != word[:-1]) | (owner[1:] != owner[:-1])])
    whole, first = text.tobytes(), order[heads]
    words = [whole[a:a + n] for a, n in zip(at[first].tolist(), length[first].tolist())]
    return owner[heads], words, np.diff(np.r_[heads, len(key)]), np.add.reduceat(new_doc.astype(np.int64), heads)


def _slices(texts: pa.Array) -> Iterator[slice]:
    """Ranges of rows with about SLICE_BYTES of text each."""
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + SLICE_BYTES, "right")) - 1)
        yield slice(start, stop)
        start = stop


def term_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                source_col: str = "source") -> DataFrame:
    """``lang``, ``source``, ``term``, its occurrences ``n`` and the documents ``docs`` with it.

    A term is a run of letters A to Z and non-ASCII characters; only A to Z are lower-cased.
    Null texts, languages and sources are read as empty strings.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = pd.MultiIndex.from_arrays([batch.column(i).to_pandas() for i in (0, 1)])
            code, groups = pd.factorize(names)
            for part in _slices(batch.column(2)):
                owner, words, n, seen = count_slice(batch.column(2)[part], code[part])
                langs, sources = ([g[i] for g in groups] for i in (0, 1))
                columns = [pa.array(langs, pa.string()).take(pa.array(owner)),
                           pa.array(sources, pa.string()).take(pa.array(owner)),
                           pa.array(words, pa.binary()).cast(pa.string()), pa.array(n), pa.array(seen)]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "n", "docs"])

    given = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(name)
             for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))]
    found = docs.select(*given).mapInArrow(counted, "lang string, source string, term string, n long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of ``n`` among ``total`` occurrences of ``terms`` terms, in billionths, plus one; exact."""
    def exact(value: Column) -> Column:
        return value.cast("decimal(20,0)")

    numerator = exact(n + SMOOTHING) * F.lit(BILLION).cast("decimal(10,0)")
    return F.call_function("div", numerator, exact(total + SMOOTHING * terms)) + 1


def _distances(key: tuple, cells: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """Summed differences of shares between every two sources, over the terms of one bucket."""
    names = sources["source"].to_numpy()
    term, terms = pd.factorize(cells["term"])
    shares = np.repeat(sources["unseen"].to_numpy(np.int64)[:, None], len(terms), axis=1)
    shares[pd.Index(names).get_indexer(cells["source"]), term] = cells["p"]
    rows = []
    for i, name in enumerate(names):
        values = np.abs(shares - shares[i]).sum(axis=1)
        rows.append(pd.DataFrame({"lang": key[0], "source": name, "item": names, "value": values}).drop(i))
    return pd.concat(rows)


def divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
               least_documents: int = LEAST_DOCUMENTS, listed: int = TERMS_LISTED) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Terms in at least ``least_documents`` documents of a language are compared. Part
    ``pair`` gives the summed difference in shares to every other source of the language,
    part ``term`` the at most ``listed`` terms that a source uses more than its language
    does, by the difference. Ranks start at 1 with the largest value; ties go by item.

    Null texts, languages and sources count as empty ones; repeated rows all count. A source
    without terms still has its pairs. An empty table gives no rows.
    """
    in_lang = Window.partitionBy("lang", "term")
    counts = term_counts(docs, text_col, lang_col, source_col)
    kept = materialize(counts.withColumns({"lang_docs": F.sum("docs").over(in_lang), "lang_n": F.sum("n").over(in_lang)})
                       .where(F.col("lang_docs") >= least_documents).select("lang", "source", "term", "n", "lang_n"))

    sizes = kept.groupBy("lang", "term").agg(F.first("lang_n").alias("n")).groupBy("lang").agg(
        F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    known = docs.select(*[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(name)
                          for c, name in ((lang_col, "lang"), (source_col, "source"))]).distinct()
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = known.join(totals, ["lang", "source"], "left").join(sizes, "lang", "left").fillna(
        0, ["total", "terms", "lang_total"])
    sources = known.groupBy("lang").agg(F.count("*").alias("sources"))
    buckets = F.ceil(F.greatest(F.col("terms") * F.col("sources"), F.lit(1)) / CELLS).alias("buckets")
    unseen = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0)
    groups = materialize(groups.join(sources, "lang").select("*", buckets, unseen.alias("unseen")))

    shares = kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", _share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        _share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q"),
        F.pmod(F.xxhash64("term"), "buckets").alias("bucket"))
    spread = groups.select("lang", "source", "unseen", F.explode(F.sequence(F.lit(0), F.col("buckets") - 1)).alias("bucket"))
    pairs = shares.groupBy("lang", "bucket").cogroup(spread.groupBy("lang", "bucket")).applyInPandas(
        _distances, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    terms = shares.where(F.col("p") > F.col("q")).select(
        "lang", "source", F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    ranked = [rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank)
              for part, rows in (("pair", pairs), ("term", terms))]
    return ranked[0].union(ranked[1].where(F.col("rank") <= listed))
