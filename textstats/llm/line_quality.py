"""Quality rules: a linear-chain conditional random field marks lines as content or boilerplate.

Each line gives a few numbers (length, symbols, repeated words and so on). The
field weighs them together with how labels follow each other, and Viterbi decoding
finds the likeliest labels of all lines of a text. A document is kept if most of
its text is content, unless it already fails the base rules on length and
repetition.

Training needs document labels only. Lines of good documents count as content.
Lines of bad documents are labelled by a first fit that looks at each line alone,
so that an ordinary line in a bad document may still count as content.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textstats.llm.columns import add_columns, labelled_sample

SYMBOLS = "#*$%&|<>"
ASCII_SPACE = " \t\n\v\f\r"
WINDOW_WORDS = 8
# Training reads at most this many labelled documents of each class, in runs of this many lines.
SAMPLE_PER_CLASS = 1500
RUN_LINES = 32
# Of the runs of all those documents, at most this many of each class, chosen by a hash: 2.3 KB a run.
RUNS_PER_CLASS = 20_000
STEPS = 150
RATE = 0.1
DECAY = 1e-3
FEATURES = 9


@dataclass
class Model:
    """Log-odds of content: ``weights`` of a line's features, and ``moves[a][b]`` from label a to label b."""

    weights: list[float]
    moves: list[list[float]]


@dataclass
class Statistics:
    """Counts over a whole text; ``n_repeat_words`` are words in windows that occur more than once."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int


def repeated_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """How many words lie in a window of ``window`` words that occurs at least twice."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    first: dict[bytes, int] = {}
    numbers = np.fromiter(map(first.setdefault, words, range(len(words))), np.uint64, len(words))
    if len(first) == len(words):
        return 0
    # Two different windows get the same sum of products with a chance of about 2 to the -64.
    keys = np.zeros(n, np.uint64)
    for i in range(window):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + (numbers[i:i + n] + np.uint64(1)) * np.uint64(0xD1B54A32D192ED03)
        keys ^= keys >> np.uint64(29)
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(n, bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += again
    edges[window:] -= again
    return int((np.cumsum(edges) > 0).sum())


def statistics(text: str) -> Statistics:
    """Counts of words (between ASCII white space), their characters, symbols, repeated lines and words."""
    words = text.encode("utf-8", "replace").split()
    lines = [s for s in text.split("\n") if s.strip(ASCII_SPACE)]
    return Statistics(len(words), len(text) - sum(map(text.count, ASCII_SPACE)), sum(map(text.count, SYMBOLS)),
                      len(lines) - len(set(lines)), repeated_words(words))


def line_features(text: str) -> tuple[np.ndarray, list[str]]:
    """Features of each line with a word, and those lines."""
    lines, rows, seen = [s for s in text.split("\n") if s.strip(ASCII_SPACE)], [], set()
    for line in lines:
        words = line.split() or [line]
        n = len(words)
        rows.append((1.0, min(n, 20) / 20, min(1.0, sum(map(line.count, SYMBOLS)) / n), min(1.0, line.count("!") / n),
                     float(line.isupper()), len(set(words)) / n, float(line in seen),
                     float(line.rstrip()[-1:] in ".?!:;\"'”»"), min(len(line) / n, 20) / 20))
        seen.add(line)
    return np.array(rows, float).reshape(-1, FEATURES), lines


def viterbi(odds: np.ndarray, moves: list[list[float]]) -> list[int]:
    """The likeliest labels (1 is content) given each line's log-odds and the moves between labels."""
    (stay0, up), (down, stay1) = moves
    bad, good, back = 0.0, 0.0, []
    for i, line in enumerate(odds.tolist()):
        if i:
            from0, from1 = (bad + stay0, good + down), (bad + up, good + stay1)
            back.append((from0[1] > from0[0], from1[1] >= from1[0]))
            bad, good = max(from0), max(from1)
        good += line
    label = int(good >= bad)
    labels = [label]
    for came in reversed(back):
        label = int(came[label])
        labels.append(label)
    return labels[::-1] if len(odds) else []


def _climb(x: np.ndarray, y: np.ndarray, there: np.ndarray, chained: bool) -> Model:
    """Fit to runs of lines by gradient steps on the likelihood; ``there`` marks real lines among padding."""
    runs, length, _ = x.shape
    theta, mean, square = np.zeros(FEATURES + 4), 0.0, 0.0
    both, real = there[:, 1:] & there[:, :-1], there.sum()
    seen = np.array([[((y[:, :-1] == a) & (y[:, 1:] == b) & both).sum() for b in (0, 1)] for a in (0, 1)])
    for step in range(1, STEPS + 1):
        moves = theta[FEATURES:].reshape(2, 2)
        odds = np.stack([np.zeros((runs, length)), x @ theta[:FEATURES]], 2)
        ahead, behind = odds.copy(), np.zeros((runs, length, 2))
        for t in range(1, length):
            ahead[:, t] += np.logaddexp.reduce(ahead[:, t - 1, :, None] + moves, 1)
        for t in range(length - 2, -1, -1):
            after = np.logaddexp.reduce(moves + (odds[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
            behind[:, t] = np.where(both[:, t, None], after, 0.0)
        whole = np.logaddexp.reduce(ahead + behind, 2)
        chance = np.exp(ahead[:, :, 1] + behind[:, :, 1] - whole)
        gradient = np.zeros_like(theta)
        gradient[:FEATURES] = np.einsum("rt,rtf->f", (y - chance) * there, x)
        if chained:
            pair = (ahead[:, :-1, :, None] + moves + (odds[:, 1:] + behind[:, 1:])[:, :, None, :]
                    - whole[:, :-1, None, None])
            gradient[FEATURES:] = (seen - np.exp(np.where(both[..., None, None], pair, -np.inf)).sum((0, 1))).ravel()
        gradient = gradient / real - DECAY * theta
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        theta += RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
    return Model(theta[:FEATURES].tolist(), theta[FEATURES:].reshape(2, 2).tolist())


def runs_of(text: str) -> list[np.ndarray]:
    """The features of a text's lines in runs of RUN_LINES."""
    lines = line_features(text)[0]
    return [part for part in np.split(lines, range(RUN_LINES, len(lines), RUN_LINES)) if len(part)]


def fit(sample: list[tuple[str, int]]) -> Model:
    """Fit to a small list of texts labelled good (1) or bad (0); ``learn`` does the same for tables."""
    return fit_runs([(part, label) for text, label in sample for part in runs_of(text)])


def fit_runs(runs: list[tuple[np.ndarray, int]]) -> Model:
    """Fit to runs of line features with their documents' labels. Without both labels, every line counts as content."""
    if len({label for _, label in runs}) < 2:
        return Model([1.0] + [0.0] * (FEATURES - 1), [[0.0, 0.0], [0.0, 0.0]])
    x = np.zeros((len(runs), RUN_LINES, FEATURES))
    there = np.zeros((len(runs), RUN_LINES), bool)
    for i, (part, _) in enumerate(runs):
        x[i, :len(part)], there[i, :len(part)] = part, True
    y = np.repeat(np.array([[label] for _, label in runs]), RUN_LINES, 1)
    alone = _climb(x, y, there, chained=False)
    return _climb(x, np.where(x @ np.array(alone.weights) >= 0, 1, y), there, chained=True)


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", per_class: int = SAMPLE_PER_CLASS) -> Model:
    """Fit a model to labelled documents, at most ``per_class`` of each class.

    Spark tasks turn the texts into line features, and only those come to the driver.
    """
    def make(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([[part.tobytes() for part in runs_of(t)] for t in texts.to_pylist()], pa.list_(pa.binary()))]

    sample = labelled_sample(docs, labels, label_col, per_class, id_col, text_col)
    runs = add_columns(sample, [F.col("text")], "runs array<binary>", lambda: make).select(
        "id", "label", F.posexplode("runs").alias("run", "features"))
    rows = [row for label in (0, 1) for row in runs.where(F.col("label") == label).orderBy(
        F.xxhash64("id", "run"), "id", "run").limit(RUNS_PER_CLASS).collect()]
    return fit_runs([(np.frombuffer(r.features).reshape(-1, FEATURES), r.label)
                     for r in sorted(rows, key=lambda r: (r.id, r.run, r.label))])


def assess(docs: DataFrame, model: Model, text_col: str = "text", least_words: int = 20,
           most_repeated: int = 30, least_content: float = 0.5) -> DataFrame:
    """``docs`` with the counts of ``Statistics``, ``content_share``, ``line_labels``, ``base_failed`` and ``kept``.

    ``line_labels`` has one letter per line: ``c`` for content, ``b`` for boilerplate,
    ``-`` for a line without a word. ``base_failed`` holds for texts under
    ``least_words`` words and those with over ``most_repeated`` percent of repeated
    words. ``kept`` needs the base rules and a content share, by characters, of
    ``least_content``. A null text counts as empty, which fails the base rules.
    All other columns are kept.
    """
    def maker():
        weights = np.array(model.weights)

        def one(text: str) -> tuple:
            found, (features, lines) = statistics(text), line_features(text)
            labels = viterbi(features @ weights, model.moves)
            sizes = [len(s) for s in lines]
            share = sum(n for n, label in zip(sizes, labels) if label) / max(sum(sizes), 1)
            letters = iter(labels)
            marks = "".join("-" if not s.strip(ASCII_SPACE) else "bc"[next(letters)] for s in text.split("\n"))
            failed = found.n_words < least_words or 100 * found.n_repeat_words > most_repeated * found.n_words
            return (found.n_words, found.word_chars, found.n_symbols, found.n_dup_lines, found.n_repeat_words,
                    share, marks, failed, not failed and share >= least_content)

        def make(texts: pa.Array) -> list[pa.Array]:
            kinds = [pa.int64()] * 5 + [pa.float64(), pa.string(), pa.bool_(), pa.bool_()]
            return [pa.array(c, k) for c, k in zip(zip(*(one(t or "") for t in texts.to_pylist())), kinds)]

        return make

    made = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "content_share double, line_labels string, base_failed boolean, kept boolean")
    return add_columns(docs, [F.col(text_col).cast("string")], made, maker)


def keep_good(docs: DataFrame, model: Model, text_col: str = "text", **rules) -> DataFrame:
    """The rows of ``docs`` that ``assess`` keeps, with their own columns only."""
    marked = docs.withColumn("_given", F.struct(*[F.col(f"`{c}`") for c in docs.columns]))
    kept = assess(marked.select("_given", F.col(text_col).alias("_text")), model, "_text", **rules).where("kept")
    return kept.select("_given.*")
