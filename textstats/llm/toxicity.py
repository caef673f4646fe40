"""Toxicity by multiple-instance learning: documents are labelled, sentences are scored.

A document is toxic if at least one of its sentences is. A sentence gets its
probability from the telling words in it, and noisy-or combines the sentences:
the document is clean only if every sentence is. A small leak stands for toxicity
that no known word explains; it doesn't grow with a document's length. Training
sees document labels only, and the fitted sentence scores then point at the
offending sentences.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textstats.llm.columns import add_columns, class_weights, labelled_sample

SENTENCE_END = re.compile(r"[.!?\n]+")
NOT_IN_WORDS = re.compile(r"[\W\d_]+")
# Training reads at most this many labelled documents of each class, chosen by a hash of their id.
SAMPLE_PER_CLASS = 2000
# A word needs this many training documents to be looked at.
LEAST_DOCS = 3
STEPS = 300
RATE = 0.1
# Pull of the word weights towards zero.
DECAY = 1e-4


@dataclass
class Model:
    """Log-odds: ``bias`` plus the weights of its known words for a sentence, ``leak`` for a document without any."""

    leak: float
    bias: float
    weights: dict[str, float]

    def sentence(self, text: str) -> float | None:
        """The log-odds of one lower-cased sentence; none if it has no known word."""
        words = self.weights.keys() & NOT_IN_WORDS.split(text)
        return self.bias + sum(self.weights[w] for w in sorted(words)) if words else None


def words_of(text: str) -> list[str]:
    """The distinct lower-cased words of a text."""
    return sorted(set(NOT_IN_WORDS.split(text.lower())) - {""})


def telling_words(counts: list[tuple[str, int, int]], share: float) -> list[str]:
    """Words that occur in more toxic documents than chance explains, given each word's documents and toxic documents.

    A word's documents are compared with the overall share of toxic ones. The
    likelihood ratio must exceed the number of words looked at, so that about
    one word at most gets in by luck. This holds for any mix of the two classes,
    so the documents count without weights.
    """
    def evidence(n: int, k: int) -> float:
        if k <= n * share:
            return 0.0
        return k * log(k / (n * share)) + ((n - k) * log((n - k) / (n * (1 - share))) if k < n else 0.0)

    return sorted(w for w, n, k in counts if evidence(n, k) > log(len(counts)))


def telling_sentences(text: str, vocabulary: dict[str, int]) -> list[list[int]]:
    """The numbers of the known words in each sentence that has any."""
    found = (sorted(vocabulary.keys() & NOT_IN_WORDS.split(s)) for s in SENTENCE_END.split(text.lower()))
    return [[vocabulary[w] for w in known] for known in found if known]


def fit(sample: list[tuple[str, int]], weights: tuple[float, float] = (1.0, 1.0)) -> Model:
    """Fit to a small list of texts and labels; ``learn`` does the same for tables."""
    seen, bad = Counter(), Counter()
    for text, label in sample:
        seen.update(words_of(text))
        if label:
            bad.update(words_of(text))
    share = sum(label for _, label in sample) / max(len(sample), 1)
    words = telling_words([(w, n, bad[w]) for w, n in seen.items() if n >= LEAST_DOCS], share) if 0 < share < 1 else []
    vocabulary = {w: i for i, w in enumerate(words)}
    return fit_sentences(vocabulary, [(telling_sentences(text, vocabulary), label) for text, label in sample], weights)


def fit_sentences(vocabulary: dict[str, int], sample: list[tuple[list[list[int]], int]],
                  weights: tuple[float, float] = (1.0, 1.0)) -> Model:
    """Fit word weights to document labels by gradient steps on the noisy-or likelihood.

    Each document is given by its ``telling_sentences`` and its label. A clean and a toxic
    document count as many times as ``weights`` says. Without documents of both classes the
    model knows no words and gives the share of toxic documents.
    """
    toxic = np.array([label for _, label in sample], float)
    counts = np.where(toxic == 1, weights[1], weights[0])
    share = (counts @ toxic + 0.5) / (counts.sum() + 1)
    if not 0 < toxic.sum() < len(sample):
        return Model(float(np.log(share / (1 - share))) if len(sample) else -10.0, 0.0, {})
    sentences = [(d, known) for d, (found, _) in enumerate(sample) for known in found]
    doc = np.array([d for d, _ in sentences], int)
    sentence = np.repeat(np.arange(len(sentences)), [len(known) for _, known in sentences])
    word = np.array([w for _, known in sentences for w in known], int)

    theta, mean, square = np.r_[np.ones(len(vocabulary)), 0.0, -3.0], 0.0, 0.0
    for step in range(1, STEPS + 1):
        odds = np.bincount(sentence, theta[word], len(doc)) + theta[-2]
        clean = np.exp(-np.bincount(doc, np.logaddexp(0, odds), len(toxic)) - np.logaddexp(0, theta[-1]))
        pull = np.where(toxic == 1, clean / np.maximum(1 - clean, 1e-9), -1.0) * counts / counts.sum()
        slope = pull[doc] / (1 + np.exp(-odds))
        gradient = np.r_[np.bincount(word, slope[sentence], len(vocabulary)), slope.sum(),
                         pull.sum() / (1 + np.exp(-theta[-1]))]
        gradient[:-1] -= DECAY * theta[:-1]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        theta += RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
    return Model(float(theta[-1]), float(theta[-2]), {w: float(theta[i]) for w, i in vocabulary.items()})


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", per_class: int = SAMPLE_PER_CLASS) -> Model:
    """Fit a model to labelled documents, at most ``per_class`` of each class.

    Words are counted and sentences searched in Spark tasks. Only the counts and the numbers of telling words
    come to the driver, never a text. Rows of ``labels`` with a null id or another label than 0 or 1 are ignored, as
    are labelled documents without a text.
    """
    sample = labelled_sample(docs, labels, label_col, per_class, id_col, text_col)
    sizes = dict(sample.groupBy("label").count().collect())
    share, words = sizes.get(1, 0) / max(sum(sizes.values()), 1), []
    if 0 < share < 1:
        found = add_columns(sample.select("text", "label"), [F.col("text")], "words array<string>",
                            lambda: lambda texts: [pa.array([words_of(t) for t in texts.to_pylist()], pa.list_(pa.string()))])
        counts = found.select("label", F.explode("words").alias("word")).groupBy("word").agg(
            F.count("*").alias("n"), F.sum("label").alias("bad")).where(F.col("n") >= LEAST_DOCS)
        words = telling_words([tuple(row) for row in counts.collect()], share)
    vocabulary = {w: i for i, w in enumerate(words)}

    def make(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([telling_sentences(t, vocabulary) for t in texts.to_pylist()], pa.list_(pa.list_(pa.int32())))]

    rows = add_columns(sample, [F.col("text")], "sentences array<array<int>>", lambda: make).select(
        "id", "label", "sentences").collect()
    taken = [(sentences, label) for _, label, sentences in sorted(rows)]
    return fit_sentences(vocabulary, taken, class_weights([label for _, label in taken], docs, labels, label_col, id_col,
                                                          text_col))


def score_text(text: str, model: Model) -> tuple[float, list[tuple[int, int, float]]]:
    """A document's probability and its offending sentences as (start, end, probability)."""
    lowered = text.lower()
    if len(lowered) != len(text):  # a letter that lower-cases to two would shift the spans
        lowered = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    total, found, start = float(np.logaddexp(0, model.leak)), [], 0
    for end in [*(m.start() for m in re.finditer(r"[.!?\n]", lowered)), len(lowered)]:
        odds = model.sentence(lowered[start:end]) if end > start else None
        if odds is not None:
            total += float(np.logaddexp(0, odds))
            if odds >= 0:
                found.append((start, end, float(1 / (1 + np.exp(-odds)))))
        start = end + 1
    return float(-np.expm1(-total)), found


def score(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``toxic_sentences``.

    ``toxic_sentences`` lists the sentences at least as likely toxic as not:
    ``start`` and ``end`` in code points, and their ``probability``. A null, empty or
    blank text has no known words and gets the leak's probability. All other columns are
    kept; columns with these two names are replaced.
    """
    sentences = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())]))

    def make(texts: pa.Array) -> list[pa.Array]:
        found = [score_text(t or "", model) for t in texts.to_pylist()]
        spans = [[dict(zip(("start", "end", "probability"), span)) for span in spans] for _, spans in found]
        return [pa.array([p for p, _ in found], pa.float64()), pa.array(spans, sentences)]

    made = "toxicity double, toxic_sentences array<struct<start:int,end:int,probability:double>>"
    return add_columns(docs, [F.col(text_col).cast("string")], made, lambda: make)
