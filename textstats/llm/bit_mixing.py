"""Log-probabilities of texts by online logistic context mixing.

A text is spelled as its words in lower case, each followed by a space, and an end mark.
Each byte is predicted bit by bit. Each predictor looks at some bytes before it, two of them
also at the document's topic, which is its most used word so far. A table tells how often the
next bit was 0 and 1 after a hash of that context and the byte's earlier bits. The odds of
these predictors are mixed with weights that a gate chooses by the place in the word and by
how many contexts are known. Weights are learned online, and an adaptive map refines the
mixed odds by what really came. At last, each word's probability is blended with its shares
among the document's earlier words and in the corpus. How much is learned within each document,
by keeping several blends and trusting those that did well so far.

A prediction depends on few bytes, so it is computed once for each distinct window of
bytes and topic in a slice of texts, however often the window occurs.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, repeat
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textstats.llm.columns import add_columns
from textstats.session import materialize, work_path

CONTEXT = 5
# How many bytes each predictor looks at, and whether at the topic.
PREDICTORS = ((1, False), (2, False), (3, False), (5, False), (1, True), (3, True))
# A gate for each place in a word, up to CONTEXT, and each number of known contexts.
GATES = (CONTEXT + 1) * (len(PREDICTORS) + 1)
# Hashed nodes of all contexts. Their counts are broadcast: 4 bytes a node, whatever the corpus's size.
SLOT_BITS = 22
# Distinct windows for each task that adds up the nodes, as each may hand on a row a node; so many tasks at least.
WINDOWS_AN_ADDER = 1 << 23
LEAST_ADDERS = 3
# A context counts as known from this many earlier bits on.
KNOWN = 4
RATE = 0.1
# What the adaptive map keeps of its counts from one step of learning to the next.
MEMORY = 0.99
# The adaptive map has this many steps a gate, each half a unit of log-odds wide.
STEPS = 33
# Bytes whose windows are looked at together, and entries that a task gathers before it hands them on.
SLICE_BYTES = 6 << 20
# The same for scoring, where each text's tokens are kept until its slice is done.
SCORED_BYTES = 3 << 20
ENTRIES = 1 << 22
WINDOWS_AT_ONCE = 1 << 13
# Predicted windows that a process remembers for later texts, at 16 bytes each.
REMEMBERED = 1 << 22
# Each task that learns weights looks at STEP_WINDOWS windows at a time, and goes over them again if there are too few
# for LEAST_STEPS. There are as many tasks as have enough windows; their weights are averaged.
STEP_WINDOWS = 4096
LEAST_STEPS = 300
# The most frequent words, whose counts are broadcast. Other words are looked up by a join.
FREQUENT_WORDS = 200_000
# Weights of a word's shares in the document so far and in the corpus; the rest is for its spelling.
BLENDS = ((0.0, 0.0), (0.05, 0.0), (0.15, 0.0), (0.35, 0.0), (0.03, 0.2), (0.1, 0.2), (0.25, 0.2), (0.05, 0.5),
          (0.2, 0.5), (0.0, 0.8))
MADE = ("n_tokens", "n_known", "base_score", "score", "bits_per_byte")


class Reading:
    """Texts taken apart for learning or scoring. Each distinct token has a number, which stands for it in ``numbers``."""

    def __init__(self):
        self.vocabulary: defaultdict[bytes, int] = defaultdict(count().__next__)
        self.clear()

    def clear(self) -> None:
        """Forget the texts, but not the numbers of their tokens."""
        self.spelled: list[bytes] = []
        self.marks: list[int] = []  # tokens of each text
        self.numbers = array("q")
        self.bytes = 0

    def add(self, text: str | None) -> None:
        """Take in a text's tokens. The end mark is an empty one. Only A to Z are lower-cased."""
        tokens = (text or "").encode("utf-8", "replace").lower().split()
        tokens.append(b"")
        self.numbers.extend(map(self.vocabulary.__getitem__, tokens))
        self.marks.append(len(tokens))
        tokens[-1] = b"\n"
        self.spelled.append(b" ".join(tokens))
        self.bytes += len(self.spelled[-1])

    def finish(self) -> None:
        """Work out for each token its ``text``, its ``sizes`` in bytes with the space or the end mark after it, and
        how often its document had it ``earlier``."""
        self.number = np.array(self.numbers)
        self.starts = np.cumsum([0, *self.marks[:-1]])
        self.text = np.repeat(np.arange(len(self.marks)), self.marks)
        self.sizes = np.fromiter(map(len, self.vocabulary), np.int64, len(self.vocabulary))[self.number] + 1
        key = self.text * len(self.vocabulary) + self.number
        order = np.argsort(key, kind="stable")
        key, place = key[order], np.arange(len(key))
        first = np.r_[True, key[1:] != key[:-1]]
        self.earlier = np.empty_like(place)
        self.earlier[order] = place - np.maximum.accumulate(np.where(first, place, 0))

    def used(self) -> np.ndarray:
        """Each token's share among the document's earlier ones."""
        return self.earlier / np.maximum(np.arange(len(self.number)) - self.starts[self.text], 1)

    def topics(self) -> tuple[np.ndarray, np.ndarray]:
        """The tokens from which a new topic holds, and its number: none at first, then the word used most, if thrice."""
        times = self.earlier + self.text * (len(self.number) + 1)
        most = np.flatnonzero((self.earlier > 1) & (times > np.r_[-1, np.maximum.accumulate(times)[:-1]]))
        words, kind = np.unique(self.number[most], return_inverse=True)
        names = list(self.vocabulary) if len(words) else []
        named = np.array([crc32(names[word]) % 255 + 1 for word in words], np.uint64)
        at = np.concatenate([self.starts, most + 1])
        order = np.argsort(at)
        return at[order], np.concatenate([np.zeros(len(self.starts), np.uint64), named[kind]])[order]

    def windows(self) -> np.ndarray:
        """For each byte, the byte, the CONTEXT bytes before it (zeros before a text) and the topic as one number."""
        data = np.frombuffer(b"".join([bytes(CONTEXT) + s for s in self.spelled]), np.uint8)
        found = np.zeros(len(data) - CONTEXT, np.uint64)
        for byte in range(CONTEXT + 1):
            found <<= np.uint64(8)
            found |= data[byte:byte + len(found)]
        inside = np.ones(len(found), bool)
        ends = np.cumsum([CONTEXT + len(s) for s in self.spelled])[:-1]
        inside[(ends[:, None] - CONTEXT + np.arange(CONTEXT)).ravel()] = False
        found = found[inside]
        at, topics = self.topics()
        first = np.r_[0, np.cumsum(self.sizes)][at]
        found |= np.repeat(topics << np.uint64(8 * CONTEXT + 8), np.diff(first, append=len(found)))
        return found


def nodes(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The table slots of the predictors (by predictor, window, bit) and the bits that came."""
    byte, bit = (found & np.uint64(255)).astype(np.int64)[:, None], np.arange(8)
    earlier = ((1 << bit) | (byte >> (8 - bit))).astype(np.uint64)
    before, topic = found >> np.uint64(8), found >> np.uint64(8 * CONTEXT + 8)
    slots = np.empty((len(PREDICTORS), len(found), 8), np.int64)
    for i, (length, with_topic) in enumerate(PREDICTORS):
        context = before & np.uint64((1 << 8 * length) - 1)
        if with_topic:
            context |= topic << np.uint64(8 * CONTEXT)
        mixed = (context + np.uint64(i + 1)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = ((mixed ^ (mixed >> np.uint64(31)))[:, None] + earlier) * np.uint64(0xC2B2AE3D27D4EB4F)
        slots[i] = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - SLOT_BITS)
    return slots, byte >> (7 - bit) & 1


def placed(known: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where sorted windows belong among sorted known ones, and which of them are new."""
    at = np.searchsorted(known, found)
    return at, known.take(at, mode="clip") != found if len(known) else np.ones(len(found), bool)


def places(found: np.ndarray) -> np.ndarray:
    """How many bytes of its word come before each window's last byte, at most CONTEXT."""
    place = np.full(len(found), CONTEXT)
    for i in range(CONTEXT, 0, -1):
        byte = found >> np.uint64(8 * i) & np.uint64(255)
        place[(byte == 32) | (byte == 0)] = i - 1
    return place


@dataclass
class Mixer:
    """Counts of 0 and 1 by slot, mixing weights by gate and bit, and refined log-odds by gate and step."""

    zeros: np.ndarray
    ones: np.ndarray
    weights: np.ndarray
    refined: np.ndarray

    def __post_init__(self):
        self.odds = self.known = self.both = None
        self.met, self.told = np.zeros(0, np.uint64), np.zeros(0)

    def inputs(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log-odds of each predictor, gates and bits."""
        if self.odds is None:
            zeros, ones = self.zeros.astype(np.float32), self.ones.astype(np.float32)
            self.odds, self.known = np.log((ones + 0.4) / (zeros + 0.4)), zeros + ones >= KNOWN
        slots, bits = nodes(found)
        return self.odds.take(slots), self.gate(found, self.known.take(slots)), bits

    def inputs_without(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same, from the counts without one occurrence of the window itself."""
        if self.both is None:
            self.both = self.zeros.astype(np.float32), self.ones.astype(np.float32)
        slots, bits = nodes(found)
        came = bits.astype(np.float32)
        zeros = np.maximum(self.both[0].take(slots) - (1 - came), 0)
        ones = np.maximum(self.both[1].take(slots) - came, 0)
        return np.log((ones + 0.4) / (zeros + 0.4)), self.gate(found, zeros + ones >= KNOWN), bits

    def gate(self, found: np.ndarray, known: np.ndarray) -> np.ndarray:
        return known.sum(axis=0, dtype=np.int8) + (len(PREDICTORS) + 1) * places(found)[:, None]

    def mix(self, odds: np.ndarray, gate: np.ndarray) -> np.ndarray:
        key, weights = gate * 8 + np.arange(8), np.ascontiguousarray(self.weights.reshape(-1, len(PREDICTORS)).T)
        return sum(o * w.take(key) for o, w in zip(odds, weights))

    def log_probability(self, found: np.ndarray) -> np.ndarray:
        """Natural logarithm of the probability of each window's last byte."""
        out = np.empty(len(found))
        for start in range(0, len(found), WINDOWS_AT_ONCE):
            odds, gate, bits = self.inputs(found[start:start + WINDOWS_AT_ONCE])
            mixed = self.mix(odds, gate)
            mixed = (mixed + self.refined[gate, _step(mixed)]) / 2
            out[start:start + len(bits)] = -np.logaddexp(0, np.where(bits == 1, -mixed, mixed)).sum(axis=1)
        return out

    def remembered(self, found: np.ndarray) -> np.ndarray:
        """The same for sorted, distinct windows, of which only new ones are computed. Too many are forgotten together."""
        at, new = placed(self.met, found)
        out = np.empty(len(found))
        out[~new], out[new] = self.told[at[~new]], self.log_probability(found[new])
        if len(self.met) + new.sum() > REMEMBERED:
            self.met, self.told = found, out
        else:
            self.met, self.told = np.insert(self.met, at[new], found[new]), np.insert(self.told, at[new], out[new])
        return out


def _step(odds: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(2 * odds) + STEPS // 2, 0, STEPS - 1).astype(int)


def _probability(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-odds))


@dataclass
class Model:
    """A mixer and the training words: ``counts`` of all, those of the ``frequent`` ones, and two totals."""

    mixer: Mixer
    counts: DataFrame
    frequent: dict[bytes, int]
    tokens: int
    kinds: int


def _gather(docs: DataFrame, text_col: str) -> DataFrame:
    """``word``, ``found`` and ``n``: the occurrences of each word (the end mark is an empty one) or of each window."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reading, words, seen, times = Reading(), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)

        def handed_on(least: int) -> Iterator[pa.RecordBatch]:
            nonlocal reading, words, seen, times
            if len(seen) >= least:
                yield pa.RecordBatch.from_arrays([pa.nulls(len(seen), pa.binary()), pa.array(seen.astype(np.int64)),
                                                  pa.array(times)], names=["word", "found", "n"])
                seen, times = seen[:0], times[:0]
            if len(words) >= least:
                yield pa.RecordBatch.from_arrays([pa.array(list(reading.vocabulary), pa.binary()), pa.nulls(len(words), pa.int64()),
                                                  pa.array(words)], names=["word", "found", "n"])
                reading, words = Reading(), words[:0]

        def merge() -> None:
            nonlocal words, seen, times
            reading.finish()
            more = np.bincount(reading.number, minlength=len(reading.vocabulary))
            more[:len(words)] += words
            words = more
            found = np.sort(reading.windows())
            first = np.flatnonzero(np.r_[True, found[1:] != found[:-1]])
            found, n = found[first], np.diff(first, append=len(found))
            at, new = placed(seen, found)
            times[at[~new]] += n[~new]
            seen, times = np.insert(seen, at[new], found[new]), np.insert(times, at[new], n[new])
            reading.clear()

        for given in batches:
            for text in given.column(0):
                reading.add(text.as_py())
                if reading.bytes >= SLICE_BYTES:
                    merge()
                    yield from handed_on(ENTRIES)
        if reading.spelled:
            merge()
        yield from handed_on(1)

    found = docs.select(F.col(f"`{text_col}`").cast("string")).mapInArrow(rows, "word binary, found long, n long")
    return found.groupBy("word", "found").agg(F.sum("n").alias("n"))


def _tables(found: DataFrame, windows: int) -> tuple[np.ndarray, np.ndarray]:
    """Counts of 0 and 1 for every slot. At most one row a slot comes to the driver."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(2 << SLOT_BITS, np.float32)  # first those of 0, then those of 1
        for batch in batches:
            times = np.asarray(batch.column(1)).astype(np.float32)
            for start in range(0, batch.num_rows, WINDOWS_AT_ONCE):
                slots, bits = nodes(np.asarray(batch.column(0))[start:start + WINDOWS_AT_ONCE].astype(np.uint64))
                n = np.broadcast_to(times[start:start + len(bits), None], bits.shape).ravel()
                ones = bits.ravel() << SLOT_BITS
                for slot in slots:
                    np.add.at(sums, slot.ravel() + ones, n)
        sums = sums.reshape(2, -1)
        used = np.flatnonzero(sums.any(axis=0))
        for start in range(0, len(used), 1 << 18):
            part = used[start:start + (1 << 18)]
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(sums[0, part]),
                                              pa.array(sums[1, part])], names=["slot", "zeros", "ones"])

    sums = found.coalesce(LEAST_ADDERS + windows // WINDOWS_AN_ADDER).mapInArrow(add_up, "slot int, zeros float, ones float").groupBy("slot").agg(
        F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"))
    # Counts too large for a half-precision number are scaled down together, which keeps their odds.
    scale = F.least(F.lit(1.0), 60000 / (F.col("zeros") + F.col("ones")))
    rows = sums.select("slot", *[(F.col(c) * scale).cast("float").alias(c) for c in ("zeros", "ones")]).toArrow()
    tables = np.zeros((2, 1 << SLOT_BITS), np.float16)
    tables[:, np.asarray(rows["slot"])] = [np.asarray(rows["zeros"]), np.asarray(rows["ones"])]
    return tables[0], tables[1]


def _learn_mixing(found: DataFrame, windows: int, zeros: np.ndarray, ones: np.ndarray) -> Mixer:
    """Learn weights and the adaptive map online, in tasks over disjoint windows; then average them.

    A window is predicted from the counts without one occurrence of itself.
    """
    untaught = np.full((GATES, 8, len(PREDICTORS)), 1.5 / len(PREDICTORS))
    tables = found.sparkSession.sparkContext.broadcast((zeros, ones))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer, came, seen = Mixer(*tables.value, untaught.copy(), np.zeros(0)), np.zeros((2, GATES * STEPS)), 0.0

        def step(found: np.ndarray, times: np.ndarray) -> None:
            odds, gate, bits = mixer.inputs_without(found)
            mixed = mixer.mix(odds, gate)
            came[:] *= MEMORY
            for b in (0, 1):
                came[b] += np.bincount((gate * STEPS + _step(mixed)).ravel(), (times * (bits == b)).ravel(), GATES * STEPS)
            error, key = (bits - _probability(mixed)) * times, (gate * 8 + np.arange(8)).ravel()
            slope = np.stack([np.bincount(key, (error * o).ravel(), GATES * 8) for o in odds], axis=1)
            total = np.bincount(key, np.broadcast_to(times, gate.shape).ravel(), GATES * 8)
            mixer.weights += RATE * (slope / np.maximum(total, 1)[:, None]).reshape(untaught.shape)

        first, steps = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, STEP_WINDOWS):
                part = batch.slice(at, STEP_WINDOWS)
                given = np.asarray(part.column(0)).astype(np.uint64), np.asarray(part.column(1)).astype(float)[:, None]
                step(*given)
                steps, seen = steps + 1, seen + float(given[1].sum())
                if steps <= LEAST_STEPS:
                    first.append(given)
        if seen:
            for i in range(steps, LEAST_STEPS):
                step(*first[i % len(first)])
            learned = np.concatenate([mixer.weights.ravel() * seen, came.ravel()])
            yield pa.RecordBatch.from_arrays([pa.array([seen]), pa.array([learned.tolist()])], names=["seen", "learned"])

    # The windows were dealt out by a hash when they were counted, so each task has a fair share of all kinds.
    dealt = found.coalesce(1 + windows // (LEAST_STEPS * STEP_WINDOWS)).sortWithinPartitions(F.xxhash64("found"))
    rows = dealt.mapInArrow(learn, "seen double, learned array<double>").collect()
    tables.unpersist()
    total = np.sum([r.learned for r in rows], axis=0) if rows else np.r_[untaught.ravel(), np.zeros(2 * GATES * STEPS)]
    weights = total[:untaught.size].reshape(untaught.shape) / (sum(r.seen for r in rows) or 1)
    came = total[untaught.size:].reshape(2, GATES, STEPS)
    expected = _probability((np.arange(STEPS) - STEPS // 2) / 2)
    return Mixer(zeros, ones, weights, np.log((came[1] + 2 * expected) / (came[0] + 2 * (1 - expected))))


def learn(docs: DataFrame, text_col: str = "text") -> Model:
    """Learn from all texts; a null text counts as an empty one, of which only the end mark is learned."""
    path = work_path(docs.sparkSession, "context-counts")
    _gather(docs, text_col).write.parquet(path)
    counts = docs.sparkSession.read.parquet(path)
    words = counts.where(F.col("word").isNotNull()).select("word", "n")
    found = counts.where(F.col("found").isNotNull()).select("found", "n")
    tokens, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    windows = found.count()
    frequent = words.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    return Model(_learn_mixing(found, windows, *_tables(found, windows)), words,
                 dict(zip(frequent["word"].to_pylist(), frequent["n"].to_pylist())), tokens, kinds)


def blended(tokens: np.ndarray, used: np.ndarray, common: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Log-probability of each document, from those of its tokens and their shares in document and corpus.

    The result is the mean over all blends, so each document soon follows the blend that suits it.
    """
    rarer = np.exp(np.minimum(-tokens, 600))
    totals = np.stack([np.add.reduceat(tokens + np.log(1 - d - c + (d * used + c * common) * rarer), starts)
                       for d, c in BLENDS])
    best = totals.max(axis=0)
    return best + np.log(np.exp(totals - best).mean(axis=0))


def score_texts(texts: list[str | None], mixer: Mixer, frequent: dict[bytes, int], corpus_tokens: int) -> list[pa.Array]:
    """For each text: its tokens, how many of them are frequent ones, the sum of log10 of one more than their counts, the
    others with their occurrences, the log10 probability and the bits per byte.

    Words outside ``frequent`` have no share in the corpus, so the probabilities of all texts add up to one at most.
    """
    reading = Reading()
    for text in texts:
        reading.add(text)
    reading.finish()
    code, kinds = pd.factorize(reading.windows())
    order = np.argsort(kinds)
    by_kind = np.empty(len(kinds))
    by_kind[order] = mixer.remembered(kinds[order])
    tokens = np.add.reduceat(by_kind[code], np.cumsum(np.r_[0, reading.sizes[:-1]]))
    words = len(reading.vocabulary)
    common = np.fromiter(map(frequent.get, reading.vocabulary, repeat(0)), np.int64, words)[reading.number]
    known = np.add.reduceat(common > 0, reading.starts, dtype=np.int64)
    base = np.add.reduceat(np.log10(common + 1), reading.starts)
    natural = blended(tokens, reading.used(), common / corpus_tokens, reading.starts)
    rare, times = np.unique((reading.text * words + reading.number)[common == 0], return_counts=True)
    rest = pa.StructArray.from_arrays([pa.array(list(reading.vocabulary), pa.binary()).take(pa.array(rare % words)),
                                       pa.array(times, pa.int64())], names=["word", "times"])
    ends = np.searchsorted(rare // words, np.arange(len(texts) + 1)).astype(np.int32)
    size = np.array([len(s) for s in reading.spelled])
    return [pa.array(reading.marks, pa.int64()), pa.array(known), pa.array(base), pa.ListArray.from_arrays(pa.array(ends), rest),
            pa.array(natural / np.log(10)), pa.array(-natural / np.log(2) / size)]


def score(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``bits_per_byte``.

    Tokens are the words and one end mark. ``score`` is the log10 probability of a text, and
    ``base_score`` that of its tokens drawn one by one with add-one smoothed training counts.
    ``n_known`` counts the tokens seen in training. A null or blank text is its end mark alone.
    All other columns are kept; columns with these names are replaced. Repeated rows stay.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((model.mixer, model.frequent))
    tokens = max(model.tokens, 1)

    def maker():
        mixer, frequent = shared.value

        def make(texts: pa.Array) -> list[pa.Array]:
            scored, part, size = [], [], 0
            for text in texts:
                part.append(text.as_py())
                size += len(part[-1] or "")
                if size >= SCORED_BYTES:
                    scored.append(score_texts(part, mixer, frequent, tokens))
                    part, size = [], 0
            if part:
                scored.append(score_texts(part, mixer, frequent, tokens))
            return [pa.concat_arrays(arrays) for arrays in zip(*scored)]

        return make

    kept = [c for c in docs.columns if c not in MADE]
    named = docs.select(*[F.col(f"`{c}`").alias(f"kept_{i}") for i, c in enumerate(kept)],
                        F.col(f"`{text_col}`").cast("string").alias("text"))
    made = ("n_tokens long, n_known long, base double, rest array<struct<word:binary,times:long>>, "
            "score double, bits_per_byte double")
    # Saved with a number for each row, under which the words looked up by the join are summed.
    scored = materialize(add_columns(named, [F.col("text")], made, maker, rows_at_once=1 << 14).drop("text").withColumn(
        "row", F.monotonically_increasing_id()))
    asked = scored.select("row", F.inline("rest"))
    n = F.coalesce("n", F.lit(0))
    found = asked.join(model.counts, "word", "left").groupBy("row").agg(
        F.sum(F.when(n > 0, F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * F.log10(n + 1)).alias("more_base"))
    known = F.col("n_known") + F.coalesce("more_known", F.lit(0))
    base = F.col("base") + F.coalesce("more_base", F.lit(0.0)) - F.col("n_tokens") * F.log10(F.lit(float(model.tokens + model.kinds + 1)))
    return scored.join(found, "row", "left").select(
        *[F.col(f"kept_{i}").alias(c) for i, c in enumerate(kept)], "n_tokens", known.alias("n_known"),
        base.alias("base_score"), "score", "bits_per_byte")
