"""Byte-pair encoding and decoding in batched numpy merge rounds.

Works with tokenizer files that lower-case text, drop white space and mark the
end of each word. New words of a batch are encoded together: their symbols lie
in one flat array, each round looks all neighbouring pairs up in the sorted keys
of the merge table by binary search, and every word merges its pair of lowest
rank. Words repeat, so a worker remembers the ids of those it has seen.
"""

from __future__ import annotations

import json
import re
import unicodedata
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textstats.llm.columns import add_columns

# How many distinct stretches of text a worker remembers, the first it meets, and their greatest length.
CACHE_SIZE = 500_000
CACHE_CHARS = 40
# Characters that Python takes for white space and the tokenizer does not.
SEPARATORS = "\x1c\x1d\x1e\x1f"
WHITE_SPACE = re.compile(rf"[^\S{SEPARATORS}]+")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte value in the vocabulary.

    Printable Latin-1 bytes stand for themselves; the others take the code
    points from 256 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class MergeTable:
    """Merges of a vocabulary as sorted pair keys with their ranks and results."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self.width = max(vocabulary.values()) + 1
        left, right, merged = (np.array([vocabulary[s] for s in side], np.int64)
                               for side in ([a for a, _ in merges], [b for _, b in merges], [a + b for a, b in merges]))
        keys = left * self.width + right
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.merged = keys[order], order, merged[order]
        self.none = len(keys)

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank of each pair (``none`` if it never merges) and its place among the keys."""
        keys = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, keys), self.none - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], self.none), at

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of many words to the end; ``word`` numbers each symbol's word, ascending."""
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols) > 1:
            rank, at = self.ranks_of(symbols[:-1], symbols[1:])
            rank[word[:-1] != word[1:]] = self.none
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lowest = np.minimum.reduceat(np.r_[rank, self.none], starts)
            lengths = np.diff(np.r_[starts, len(symbols)])
            each = np.repeat(lowest, lengths)
            hit = np.flatnonzero((rank == each[:-1]) & (rank < self.none))
            # Pairs that overlap, as in a run of one symbol, merge from the left.
            run = np.r_[True, np.diff(hit) != 1][:len(hit)]
            begin = np.maximum.accumulate(np.where(run, np.arange(len(hit)), 0))
            hit = hit[(np.arange(len(hit)) - begin) % 2 == 0]
            symbols = symbols.copy()
            symbols[hit] = self.merged[at[hit]]
            stays, active = np.ones(len(symbols), bool), each < self.none
            stays[hit + 1] = False
            done.append((symbols[~active], word[~active]))
            symbols, word = symbols[stays & active], word[stays & active]
        done.append((symbols, word))
        symbols, word = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]


class WordEncoder:
    """Encodes texts with a tokenizer file, stretch by stretch between white space."""

    def __init__(self, tokenizer: dict):
        model = tokenizer["model"]
        self.vocabulary = model["vocab"]
        self.suffix = model["end_of_word_suffix"] or ""
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.table = MergeTable(self.vocabulary, merges)
        self.added = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, self.added)) + ")")
        self.words = regex.compile("\n|" + tokenizer["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        characters = byte_characters()
        self.inner = np.array([self.vocabulary[c] for c in characters])
        self.last = np.array([self.vocabulary[c + self.suffix] for c in characters])
        self.known: dict[str, bytes] = {}

    def _lower(self, text: str) -> str:
        # Character by character: a capital sigma gives the same letter anywhere in a word.
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def _learn(self, stretches: list[str]) -> dict[str, bytes]:
        """Ids of new stretches. One pass finds all their words, one line each, and one merge serves them all."""
        parts, owner, fixed = stretches, np.arange(len(stretches)), {}
        if self.added_pattern.search("\n".join(stretches)):
            cut = [(i, part) for i, s in enumerate(stretches) for part in self.added_pattern.split(s)]
            fixed = {line: self.added[part] for line, (_, part) in enumerate(cut) if part in self.added}
            owner = np.array([i for i, _ in cut])
            parts = ["\0" if line in fixed else part for line, (_, part) in enumerate(cut)]
        words = self.words.findall(self._lower("\n".join(parts)))
        breaks = np.array([w == "\n" for w in words], bool)
        line = np.cumsum(breaks)[~breaks]
        words = [w.encode() for w in words if w != "\n"]
        if not words:
            return dict.fromkeys(stretches, b"")
        lengths = np.array([len(w) for w in words])
        raw = np.frombuffer(b"".join(words), np.uint8)
        symbols, ends = self.inner[raw], np.cumsum(lengths) - 1
        symbols[ends] = self.last[raw[ends]]
        for at, token in fixed.items():
            symbols[ends[np.searchsorted(line, at)]] = token
        ids, word = self.table.merge(symbols, np.repeat(np.arange(len(words)), lengths))
        bounds = 4 * np.searchsorted(owner[line[word]], np.arange(len(stretches) + 1))
        data = ids.astype("<i4").tobytes()
        return {s: data[a:b] for s, a, b in zip(stretches, bounds[:-1].tolist(), bounds[1:].tolist())}

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        cut = [WHITE_SPACE.split(t) if any(c in t for c in SEPARATORS) else t.split() for t in texts]
        known = self.known
        missing = {s for stretches in cut for s in stretches if s not in known}
        if not missing:
            return [b"".join(map(known.__getitem__, stretches)) for stretches in cut]
        new = self._learn(list(missing))
        out = [b"".join([new[s] if s in new else known[s] for s in stretches]) for stretches in cut]
        if len(known) < CACHE_SIZE:
            known.update((s, i) for s, i in new.items() if len(s) <= CACHE_CHARS)
        return out


def load_tokenizer(path: str) -> dict:
    with open(path, encoding="utf-8") as file:
        return json.load(file)


def _encoder(tokenizer_path: str):
    """A function from an array of texts to an array of their ids."""
    encoder = WordEncoder(load_tokenizer(tokenizer_path))

    def ids(texts: pa.Array) -> pa.Array:
        found = encoder.encode_batch([t or "" for t in texts.to_pylist()])
        bounds = np.cumsum([0, *(len(b) // 4 for b in found)]).astype(np.int32)
        return pa.ListArray.from_arrays(bounds, np.frombuffer(b"".join(found), np.int32))

    return ids


def _decoder(tokenizer_path: str):
    """A function from an array of ids to an array of their tokens, joined by spaces."""
    tokenizer = load_tokenizer(tokenizer_path)
    tokens = {i: t for t, i in tokenizer["model"]["vocab"].items()}
    tokens |= {t["id"]: t["content"] for t in tokenizer["added_tokens"]}

    def texts(arrays: pa.Array) -> pa.Array:
        found = map(tokens.get, arrays.flatten().to_pylist())
        lengths = [n or 0 for n in pc.list_value_length(arrays).to_pylist()]
        return pa.array([" ".join(filter(None, islice(found, n))) for n in lengths], pa.string())

    return texts


def encode(docs: DataFrame, tokenizer_path: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """Add ``ids_col`` (array of int): the ids of ``text_col``, without special tokens around it.

    Special tokens written in a text become their own ids, as the tokenizers
    library does by default. Null, empty and blank texts give an empty array. All
    other columns are kept; an existing ``ids_col`` is replaced.
    """
    def maker():
        ids = _encoder(tokenizer_path)
        return lambda texts: [ids(texts)]

    return add_columns(docs, [F.col(text_col).cast("string")], f"`{ids_col}` array<int>", maker)


def decode(docs: DataFrame, tokenizer_path: str, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """Add ``text_col``: the tokens of ``ids_col`` joined by spaces.

    This is what the tokenizers library returns for a file without a decoder,
    special tokens kept. Ids outside the vocabulary are skipped. A null or empty
    array gives an empty text. All other columns are kept.
    """
    def maker():
        texts = _decoder(tokenizer_path)
        return lambda ids: [texts(ids)]

    return add_columns(docs, [F.col(ids_col).cast("array<int>")], f"`{text_col}` string", maker)


def encode_and_decode(docs: DataFrame, tokenizer_path: str, text_col: str = "text", ids_col: str = "token_ids",
                      decoded_col: str = "decoded") -> DataFrame:
    """``encode`` and ``decode`` in one pass, so that a task needs only one Python worker."""
    def maker():
        ids, texts = _encoder(tokenizer_path), _decoder(tokenizer_path)

        def make(given: pa.Array) -> list[pa.Array]:
            found = ids(given)
            return [found, texts(found)]

        return make

    return add_columns(docs, [F.col(text_col).cast("string")], f"`{ids_col}` array<int>, `{decoded_col}` string", maker)
