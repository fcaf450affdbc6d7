"""Byte-level BPE encoding and decoding with numpy.

A text is cut into pieces by the tokenizer's split pattern and each distinct
piece is encoded once.  Pieces of similar length form the rows of one padded
matrix of token ids.  Every round looks up all neighbouring pairs in a hash
table, merges the leftmost pair of least rank in each row, closes the gap, and
sets finished rows aside.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import map_texts, mix, spans, text_slices

# The split pattern that belongs to the rank files.  White space is what
# Unicode calls so: Python's \s also takes four control characters.
_S = r"\p{White_Space}"
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
           rf"| ?[^{_S}\p{{L}}\p{{N}}]+|{_S}+(?!\P{{White_Space}})|{_S}+")

NONE = np.int32(2**31 - 1)
# Longer pieces are merged one by one with a heap: a round touches a whole row,
# so a matrix would take time in the square of the length.
LONGEST_ROW = 256
# Pieces remembered between batches of a task.
CACHED_PIECES = 200_000


class Vocabulary:
    """Token bytes by id, and a hash table from pairs of ids to the id they merge into."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            tokens = [(base64.b64decode(token), int(rank)) for token, rank in (line.split() for line in lines if line.strip())]
        self.ranks = dict(tokens)
        size = max(self.ranks.values()) + 1
        by_id = [b""] * size
        for token, rank in tokens:
            by_id[rank] = token
        self.bytes = np.frombuffer(b"".join(by_id), np.uint8)
        self.lengths = np.array([len(token) for token in by_id], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [(self.ranks[left], self.ranks[right], rank) for token, rank in tokens for cut in range(1, len(token))
                 if (left := token[:cut]) in self.ranks and (right := token[cut:]) in self.ranks]
        self._fill(np.array(pairs, np.int64).reshape(-1, 3))

    def _fill(self, pairs: np.ndarray) -> None:
        """Open addressing: each round places the keys whose slot is free, the others move on by one."""
        slots = 1 << int(4 * len(pairs) + 16).bit_length()
        self.mask = np.int64(slots - 1)
        self.keys, self.merged = np.full(slots, -1, np.int64), np.full(slots, NONE, np.int32)
        keys, values = pairs[:, 0] << 32 | pairs[:, 1], pairs[:, 2].astype(np.int32)
        at, self.probes = self._slot(keys), 0
        while len(keys):
            free = np.flatnonzero(self.keys[at] == -1)
            _, first = np.unique(at[free], return_index=True)
            placed = free[first]
            self.keys[at[placed]], self.merged[at[placed]] = keys[placed], values[placed]
            rest = np.ones(len(keys), bool)
            rest[placed] = False
            keys, values, at = keys[rest], values[rest], (at[rest] + 1) & self.mask
            self.probes += 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (mix(keys.astype(np.uint64)) >> np.uint64(20)).astype(np.int64) & self.mask

    def merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id that each pair merges into, which is also its rank, or NONE."""
        keys = left.astype(np.int64) << 32 | right
        at = self._slot(keys)
        result = np.where(self.keys[at] == keys, self.merged[at], NONE)
        open_ = np.flatnonzero((self.keys[at] != keys) & (self.keys[at] != -1))
        for _ in range(self.probes):
            if not len(open_):
                break
            at[open_] = (at[open_] + 1) & self.mask
            seen = self.keys[at[open_]]
            hit = seen == keys[open_]
            result[open_[hit]] = self.merged[at[open_[hit]]]
            open_ = open_[~hit & (seen != -1)]
        return result

    def encode_rows(self, pieces: list[bytes], places: np.ndarray) -> list[tuple]:
        """Token ids of pieces of at most LONGEST_ROW bytes, as runs of (places, counts, ids)."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        runs: list[tuple] = []
        order = np.argsort(lengths, kind="stable")
        # A bucket spans lengths up to a quarter above its shortest, so little is padding.
        while len(order):
            width = int(lengths[order[0]] * 1.25)
            bucket = order[:max(1, min(np.searchsorted(lengths[order], width, "right"), (1 << 18) // (width + 1)))]
            order = order[len(bucket):]
            self._merge_bucket([pieces[i] for i in bucket.tolist()], places[bucket], runs)
        return runs

    def _merge_bucket(self, pieces: list[bytes], places: np.ndarray, runs: list) -> None:
        counts = np.array([len(piece) for piece in pieces])
        ids = np.zeros((len(pieces), int(counts.max()) + 1), np.int32)
        columns = np.arange(ids.shape[1])
        ids[columns < counts[:, None]] = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        ranks = np.full(ids.shape, NONE, np.int32)
        pair = columns < counts[:, None] - 1
        row, column = np.nonzero(pair)
        ranks[row, column] = self.merge_ranks(ids[row, column], ids[row, column + 1])
        while len(ids):
            at = ranks.argmin(axis=1)
            rows = np.arange(len(ids))
            least = ranks[rows, at]
            done = least == NONE
            if done.any():
                filled = np.arange(ids.shape[1]) < counts[done, None]
                runs.append((places[done], counts[done], ids[done][filled]))
                keep = ~done
                ids, ranks, counts, places, at, least = (x[keep] for x in (ids, ranks, counts, places, at, least))
                if not len(ids):
                    return
                width = int(counts.max()) + 1
                ids, ranks, rows = ids[:, :width], ranks[:, :width], rows[:len(ids)]
            # Close the gap behind the merged pair; the last column is always padding.
            source = np.arange(ids.shape[1] - 1)
            source = source + (source > at[:, None])
            ids[:, :-1], ranks[:, :-1] = np.take_along_axis(ids, source, 1), np.take_along_axis(ranks, source, 1)
            ids[rows, at] = least
            counts -= 1
            follows, leads = at + 1 < counts, at > 0
            ranks[rows, at] = NONE
            r = rows[follows]
            ranks[r, at[r]] = self.merge_ranks(ids[r, at[r]], ids[r, at[r] + 1])
            r = rows[leads]
            ranks[r, at[r] - 1] = self.merge_ranks(ids[r, at[r] - 1], ids[r, at[r]])

    def encode_long(self, piece: bytes) -> np.ndarray:
        """The same merges for one long piece: a heap of pairs over a linked list."""
        ids = self.single[np.frombuffer(piece, np.uint8)]
        ranks = self.merge_ranks(ids[:-1], ids[1:]).tolist()
        ids, n = ids.tolist(), len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(rank, i) for i, rank in enumerate(ranks) if rank != NONE]
        heapq.heapify(heap)
        ranks.append(int(NONE))
        token = [self.bytes[s:s + k].tobytes() for s, k in zip(self.starts[ids].tolist(), self.lengths[ids].tolist())]

        def rank_at(i: int) -> None:
            ranks[i] = self.ranks.get(token[i] + token[after[i]], int(NONE)) if after[i] < n else int(NONE)
            if ranks[i] != NONE:
                heapq.heappush(heap, (ranks[i], i))

        while heap:
            rank, i = heapq.heappop(heap)
            if ranks[i] != rank or ids[i] < 0:
                continue
            gone = after[i]
            ids[i], ids[gone], token[i] = rank, -1, token[i] + token[gone]
            ranks[gone] = int(NONE)
            after[i] = after[gone]
            if after[i] < n:
                before[after[i]] = i
            rank_at(i)
            if before[i] >= 0:
                rank_at(before[i])
        return np.array([i for i in ids if i >= 0], np.int32)

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All token ids in one array, and where each piece's ids start and how many they are."""
        raw = [piece.encode() for piece in pieces]
        short = np.array([i for i, piece in enumerate(raw) if len(piece) <= LONGEST_ROW], np.int64)
        runs = self.encode_rows([raw[i] for i in short.tolist()], short)
        for i, piece in enumerate(raw):
            if len(piece) > LONGEST_ROW:
                ids = self.encode_long(piece)
                runs.append((np.array([i]), np.array([len(ids)]), ids))
        starts, counts = np.zeros(len(raw), np.int64), np.zeros(len(raw), np.int64)
        if not runs:
            return np.zeros(0, np.int32), starts, counts
        places, lengths, ids = (np.concatenate(part) for part in zip(*runs))
        starts[places], counts[places] = np.cumsum(lengths) - lengths, lengths
        return ids, starts, counts


@lru_cache(maxsize=2)
def load_vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


class _Encoder:
    """Encodes texts; the ids of pieces met before are kept for the next batch."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.split = vocabulary, regex.compile(PATTERN).findall
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(0, np.int32)
        self.starts = self.counts = np.zeros(0, np.int64)

    def _learn(self, pieces: list[str]) -> None:
        ids, starts, counts = self.vocabulary.encode_pieces(pieces)
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces))))
        self.starts = np.concatenate([self.starts, starts + len(self.ids)])
        self.ids, self.counts = np.concatenate([self.ids, ids]), np.concatenate([self.counts, counts])

    def __call__(self, texts: list[str]) -> pa.ListArray:
        if len(self.known) > CACHED_PIECES:
            self._forget()
        split = [self.split(text) for text in texts]
        pieces = list(chain.from_iterable(split))
        if fresh := list(set(pieces) - self.known.keys()):
            self._learn(fresh)
        order = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))
        counts = self.counts[order]
        tokens = np.concatenate([[0], np.cumsum(counts)])
        ends = np.concatenate([[0], np.cumsum([len(text) for text in split])]).astype(np.int64)
        return pa.ListArray.from_arrays(pa.array(tokens[ends].astype(np.int32)),
                                        pa.array(self.ids[spans(self.starts[order], counts)]))


def _replace(batch: pa.RecordBatch, column: str, name: str, values: pa.Array) -> pa.RecordBatch:
    kept = [c for c in batch.schema.names if c != column]
    return pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), values], [*kept, name])


def _schema(df: DataFrame, column: str, added: str) -> str:
    return ", ".join([*(f"`{c}` {kind}" for c, kind in df.dtypes if c != column), added])


def encode(docs: DataFrame, ranks_path: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``ids``, the token ids of each whole text, in place of the text.

    ``ranks_path`` is a rank file (base64 token and rank per line) that every
    executor can open.  Special tokens are ordinary text.  Null counts as the
    empty text, which has no ids.  Other columns are kept; one named ``ids``
    is replaced.
    """
    docs = docs.drop("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(load_vocabulary(ranks_path))
        for batch in batches:
            for part in text_slices(batch, text_col):
                texts = [text or "" for text in part.column(text_col).to_pylist()]
                yield _replace(part, text_col, "ids", encoder(texts))

    return map_texts(docs, run, _schema(docs, text_col, "ids array<int>"))


def decode(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """``tokens`` with ``decoded``, the bytes that each row's ``ids`` stand for.

    Null ids give empty bytes.  Other columns are kept; one named ``decoded``
    is replaced.
    """
    tokens = tokens.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(ranks_path)
        for whole in batches:
            # Slices keep the decoded bytes of a batch within bounds.
            for start in range(0, whole.num_rows, 512):
                batch = whole.slice(start, 512)
                lists = batch.column("ids")
                counts = np.array(lists.value_lengths().fill_null(0), np.int64)
                ids = np.asarray(lists.flatten())
                lengths = vocabulary.lengths[ids]
                data = vocabulary.bytes[spans(vocabulary.starts[ids], lengths)]
                ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])]
                values = pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)])
                yield _replace(batch, "", "decoded", values.cast(pa.binary()))

    return map_texts(tokens, run, _schema(tokens, "", "decoded binary"))


def default_ranks() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def ids_text(ids: str = "ids"):
    """Decimal ids joined by commas."""
    return F.array_join(F.col(ids).cast("array<string>"), ",")
