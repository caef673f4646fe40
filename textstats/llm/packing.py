"""Packing tokenized documents into fixed windows with minimum bin slack.

Each document becomes its token ids plus an end id. Whole windows are cut off
first; what remains of each document (less than one window) waits in a pool.
A subset-sum dynamic program over the pool's lengths, held as a bit set, finds
the multiset of remainders that fills the next window closest to its capacity,
and walking back through the saved bit sets gives how often each length is used.

Every task packs its own rows in one pass over the input, so no text or token
is shuffled and memory is bounded by the pool. Slack that the program can't
avoid is closed by cutting the longest waiting remainder. The last tokens of a
task go out as sequences of power-of-two lengths, which need no padding.
"""

from __future__ import annotations

import re
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textstats.llm.bpe import byte_characters, load_tokenizer

# Remainders that wait in a task before windows are filled from them.
POOL_SIZE = 4096
# How many distinct stretches of text a worker remembers, the first it meets, and their greatest length.
CACHE_SIZE = 500_000
CACHE_CHARS = 40
ROWS_PER_BATCH = 2048
# A task's sequences are numbered from its partition number times this.
SEQUENCES_PER_TASK = 1 << 40


class StretchEncoder:
    """Token ids of texts, remembering the ids of stretches between single spaces.

    A byte-level tokenizer never joins characters across a single space that
    has other characters on both sides, so a text may be encoded stretch by
    stretch. The ids equal those of the tokenizers library for the whole text.
    Ids of this kind of vocabulary are also the merge ranks, which is what the
    faster tiktoken library takes.
    """

    WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    UNSAFE = re.compile(r"\s\s|\s\Z")

    def __init__(self, tokenizer_path: str):
        tokenizer = load_tokenizer(tokenizer_path)
        value = {c: b for b, c in enumerate(byte_characters())}
        special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        ranks = {bytes(value[c] for c in token): i for token, i in tokenizer["model"]["vocab"].items()
                 if token not in special}
        encoding = tiktoken.Encoding("file", pat_str=self.WORDS, mergeable_ranks=ranks, special_tokens=special)
        self.ids_of = lambda text: array("I", encoding.encode(text, allowed_special="all"))
        spelled = [*((i, len(t)) for t, i in ranks.items()), *((i, len(t.encode())) for t, i in special.items())]
        self.widths = np.zeros(max(i for i, _ in spelled) + 1, np.int64)
        for i, width in spelled:
            self.widths[i] = width
        self.known: dict[str, bytes] = {"": b""}

    def _learn(self, stretches: list[str], joined: str) -> dict[str, bytes]:
        """Encode all at once, then cut the ids where each stretch's bytes end."""
        ids = self.ids_of(joined)
        token_ends = np.cumsum(self.widths[np.frombuffer(ids, np.uint32)])
        ends = np.searchsorted(token_ends, np.cumsum([len(s.encode()) for s in stretches])) + 1
        data, cuts = ids.tobytes(), [0, *(4 * ends).tolist()]
        return {s: data[a:b] for s, a, b in zip(stretches, cuts, cuts[1:])}

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if "\0" in text:  # it marks the stretches below
            return self.ids_of(text).tobytes()
        known = self.known
        stretches = text.replace(" ", "\0 ").split("\0")
        missing = list(dict.fromkeys([s for s in stretches if s not in known]))
        if not missing:
            return b"".join(map(known.__getitem__, stretches))
        joined = "".join(missing)
        # Stretches with white space at an end are never remembered, so they always come by here.
        if self.UNSAFE.search(joined):
            return self.ids_of(text).tobytes()
        known.update(self._learn(missing, joined))
        ids = b"".join(map(known.__getitem__, stretches))
        full = len(known) > CACHE_SIZE
        for s in missing:
            if full or len(s) > CACHE_CHARS:
                del known[s]
        return ids


def closest_fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """Lengths and how often each is used, summing as close to ``capacity`` as possible.

    ``counts`` tells how many pieces of each length there are. Bit ``s`` of the
    set is on when some choice of the lengths seen so far sums to ``s``.
    """
    within = (1 << (capacity + 1)) - 1
    sums, layers = 1, []
    for length in sorted((n for n, c in counts.items() if c and n <= capacity), reverse=True):
        before, left, step = sums, min(counts[length], capacity // length), 1
        while left:
            take = min(step, left)
            sums |= (sums << (take * length)) & within
            left, step = left - take, step * 2
        layers.append((length, before))
        if sums >> capacity:
            break
    total, used = sums.bit_length() - 1, {}
    for length, before in reversed(layers):
        times = 0
        while not before >> total & 1:
            total, times = total - length, times + 1
        if times:
            used[length] = times
    return used


class Packer:
    """Fills windows from the pieces it is given; yields pieces with their place."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.pool: dict[int, list[tuple]] = defaultdict(list)
        self.waiting = 0

    def place(self, pieces: list[tuple]) -> Iterator[tuple]:
        """Put the pieces one after another into the next sequence."""
        offset = 0
        for doc, start, ids, doc_tokens in pieces:
            yield doc, start, len(ids) // 4, ids, doc_tokens, self.sequence, offset
            offset += len(ids) // 4
        self.sequence += 1

    def wait(self, piece: tuple) -> None:
        self.pool[len(piece[2]) // 4].append(piece)
        self.waiting += 1

    def take(self, length: int) -> tuple:
        pieces = self.pool[length]
        piece = pieces.pop()
        if not pieces:
            del self.pool[length]
        self.waiting -= 1
        return piece

    def cut(self, piece: tuple, length: int) -> tuple[tuple, tuple]:
        doc, start, ids, doc_tokens = piece
        return (doc, start, ids[:4 * length], doc_tokens), (doc, start + length, ids[4 * length:], doc_tokens)

    def add(self, doc, ids: bytes) -> Iterator[tuple]:
        total = len(ids) // 4
        whole = total - total % self.capacity
        for start in range(0, whole, self.capacity):
            yield from self.place([(doc, start, ids[4 * start:4 * (start + self.capacity)], total)])
        if whole < total:
            self.wait((doc, whole, ids[4 * whole:], total))

    def fill(self, keep: int) -> Iterator[tuple]:
        """Fill windows until at most ``keep`` pieces wait."""
        while self.waiting > keep:
            first = max(self.pool)
            pieces = [self.take(first)]
            used = closest_fill({n: len(p) for n, p in self.pool.items()}, self.capacity - first)
            pieces += [self.take(n) for n, times in used.items() for _ in range(times)]
            slack = self.capacity - sum(len(p[2]) // 4 for p in pieces)
            if slack and not self.waiting:
                yield from self.finish(pieces)
                return
            if slack:
                # No remaining piece fits into the slack, so the longest one is longer than it.
                head, rest = self.cut(self.take(max(self.pool)), slack)
                pieces.append(head)
                self.wait(rest)
            yield from self.place(pieces)

    def finish(self, pieces: list[tuple]) -> Iterator[tuple]:
        """The task's last tokens, in sequences whose lengths are powers of two."""
        left = sum(len(p[2]) // 4 for p in pieces)
        while left:
            room = size = 1 << (left.bit_length() - 1)
            chosen = []
            while room:
                piece = pieces.pop(0)
                if len(piece[2]) // 4 > room:
                    piece, rest = self.cut(piece, room)
                    pieces.insert(0, rest)
                chosen.append(piece)
                room -= len(piece[2]) // 4
            yield from self.place(chosen)
            left -= size


def pack(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
         capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """One row per piece of a document, with the sequence and offset where it lies.

    Columns: ``id_col``, ``start`` (the document's ids before the piece),
    ``length``, ``token_ids`` (binary, little-endian unsigned 32-bit),
    ``doc_tokens`` (all ids of the document, the end id included),
    ``sequence_id`` and ``offset`` (gapless from 0). Joining the pieces of a
    sequence by offset gives its tokens. A sequence holds ``capacity`` ids, or a
    smaller power of two at the end of a task.

    A null or empty text is one piece: the end id alone. Rows are packed as
    they come, so repeated rows and null ids are kept. Other columns are ignored.
    An empty table gives no rows.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    names = ["id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = StretchEncoder(tokenizer_path)
        packer = Packer(capacity, TaskContext.get().partitionId() * SEQUENCES_PER_TASK)
        end, out, kind = np.array([end_id], "<u4").tobytes(), [], None

        def batch() -> pa.RecordBatch:
            columns = list(zip(*out))
            out.clear()
            kinds = [kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

        for given in batches:
            kind = given.column(0).type
            for doc, text in zip(given.column(0).to_pylist(), given.column(1)):
                out.extend(packer.add(doc, encoder.encode(text.as_py() or "") + end))
                if packer.waiting >= POOL_SIZE:
                    out.extend(packer.fill(POOL_SIZE // 2))
                if len(out) >= ROWS_PER_BATCH:
                    yield batch()
        for row in packer.fill(0):
            out.append(row)
            if len(out) >= ROWS_PER_BATCH:
                yield batch()
        if out:
            yield batch()

    schema = (f"id {id_type}, start long, length long, token_ids binary, doc_tokens long, "
              "sequence_id long, offset long")
    return source.mapInArrow(rows, schema).withColumnRenamed("id", id_col)
