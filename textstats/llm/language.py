"""Language identification with bit-sliced Bloom filters of character n-grams.

All languages share one table. Entry ``i`` is a mask with one bit per language,
so looking an n-gram up at a few entries and combining the masks with AND gives
every language that contains it at once. A document's hits are counted per
language and corrected for the filter's false positives, which are known from how
full each language's slice is. The language with most corrected hits wins.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textstats.llm.columns import add_columns

GRAM = 3
# An n-gram belongs to a language if it makes up this share of the language's n-grams,
# so a language has at most as many n-grams as this goes into one.
LEAST_SHARE = 1e-5
PROBES = 3
ENTRIES_PER_GRAM = 12
UNKNOWN = "und"
CODE_BITS = 21
# Characters whose n-grams are handled at once.
CHARS_AT_ONCE = 1 << 21


def letter_codes() -> np.ndarray:
    """For every code point itself if it is a letter, else zero."""
    return np.array([c if chr(c).isalpha() else 0 for c in range(sys.maxunicode + 1)], np.uint32)


def grams(texts: list[str], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all n-grams of the lower-cased texts, and the number of the text that each is from.

    Other characters than letters count as one gap. An n-gram has a letter in every
    place but the first and the last, so a gap may mark where a word begins or ends.
    """
    # Each text stands between gaps, so no n-gram reaches into the next one.
    codes = letters[np.frombuffer(("\n" + "\n\n".join(t.lower() for t in texts) + "\n").encode("utf-32-le", "replace"),
                                  np.uint32)].astype(np.uint64)
    lengths = np.array([len(t.lower()) + 2 for t in texts])
    owner = np.repeat(np.arange(len(texts)), lengths)
    if len(codes) < GRAM:
        return np.zeros(0, np.uint64), np.zeros(0, int)
    n = len(codes) - GRAM + 1
    keys, whole = np.zeros(n, np.uint64), np.ones(n, bool)
    for i in range(GRAM):
        keys = (keys << np.uint64(CODE_BITS)) | codes[i:i + n]
        if 0 < i < GRAM - 1:
            whole &= codes[i:i + n] > 0
    return keys[whole], owner[:n][whole]


def places(keys: np.ndarray, entries: int) -> Iterator[np.ndarray]:
    """The table entries of each key, one array per probe; ``entries`` is a power of two."""
    mixed = keys * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    low, high = mixed & np.uint64(0xFFFFFFFF), (mixed >> np.uint64(32)) | np.uint64(1)
    for i in range(PROBES):
        yield ((low + np.uint64(i) * high) & np.uint64(entries - 1)).astype(np.int64)


@dataclass
class Model:
    """``planes[p]`` holds one byte per entry for languages 8p to 8p + 7; ``wrong`` is each one's false positive rate."""

    languages: list[str]
    planes: np.ndarray
    wrong: np.ndarray


def build(profiles: dict[str, np.ndarray]) -> Model:
    """A model from the n-gram keys of each language."""
    languages = sorted(profiles)
    most = max((len(k) for k in profiles.values()), default=0)
    entries = 1 << max(10, int(most * ENTRIES_PER_GRAM).bit_length())
    planes = np.zeros((-(-len(languages) // 8), entries), np.uint8)
    for i, language in enumerate(languages):
        for at in places(profiles[language], entries):
            planes[i // 8, at] |= np.uint8(1 << i % 8)
    full = np.array([(planes[i // 8] >> (i % 8) & 1).mean() for i in range(len(languages))])
    return Model(languages, planes, full ** PROBES)


def learn(docs: DataFrame, text_col: str = "text", language_col: str = "lang") -> Model:
    """Learn the n-grams of each language from all rows with a text and a language."""
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_codes()
        for batch in batches:
            texts, languages = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for language in sorted(set(languages)):
                own = [t for t, k in zip(texts, languages) if k == language]
                for part in _parts(own):
                    keys, n = np.unique(grams(part, letters)[0], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([language] * len(keys), pa.string()),
                                                      pa.array(keys.view(np.int64)), pa.array(n)],
                                                     ["language", "gram", "n"])

    known = docs.where(F.col(text_col).isNotNull() & F.col(language_col).isNotNull())
    counted = known.select(F.col(text_col).cast("string"), F.col(language_col).cast("string")).mapInArrow(
        counts, "language string, gram long, n long").groupBy("language", "gram").agg(F.sum("n").alias("n"))
    # The sums of a language come from a second grouping of the same few rows, not from a window over a hot key.
    totals = counted.groupBy("language").agg(F.sum("n").alias("total"))
    common = counted.join(F.broadcast(totals), "language").where(F.col("n") >= LEAST_SHARE * F.col("total"))
    found: dict[str, list[int]] = {}
    for language, gram in common.select("language", "gram").collect():
        found.setdefault(language, []).append(gram)
    return build({k: np.array(v, np.int64).view(np.uint64) for k, v in found.items()})


def _parts(texts: list[str]) -> Iterator[list[str]]:
    """The texts in order, in parts of about CHARS_AT_ONCE characters."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= CHARS_AT_ONCE:
            yield part
            part, size = [], 0
    if part:
        yield part


def predict(texts: list[str], model: Model, letters: np.ndarray) -> list[tuple[str, float]]:
    """Language and score of each text: the corrected share of its n-grams that the language contains."""
    out = []
    for part in _parts(texts):
        keys, owner = grams(part, letters)
        total = np.bincount(owner, minlength=len(part))
        shares = np.zeros((len(model.languages), len(part)))
        at = list(places(keys, model.planes.shape[1]))
        for p, plane in enumerate(model.planes):
            masks = np.bitwise_and.reduce([plane[a] for a in at])
            for i in range(8 * p, min(8 * p + 8, len(model.languages))):
                hits = np.bincount(owner, masks >> (i % 8) & 1, len(part))
                shares[i] = (hits / np.maximum(total, 1) - model.wrong[i]) / max(1 - model.wrong[i], 1e-9)
        for j in range(len(part)):
            if not total[j] or not model.languages:
                out.append((UNKNOWN, 0.0))
            else:
                best = int(shares[:, j].argmax())
                out.append((model.languages[best], float(min(max(shares[best, j], 0.0), 1.0))))
    return out


def identify(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` with ``language`` and ``language_score`` (0 to 1).

    Every whole text is looked at. A null text and one without letters get ``und``
    and 0. Between equal languages the first by name wins. All other columns are kept.
    """
    def maker():
        letters = letter_codes()

        def make(texts: pa.Array) -> list[pa.Array]:
            found = predict([t or "" for t in texts.to_pylist()], model, letters)
            return [pa.array([k for k, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())]

        return make

    return add_columns(docs, [F.col(text_col).cast("string")], "language string, language_score double", maker)
