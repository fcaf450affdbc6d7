"""A quality classifier on random-indexing word vectors.

Every word has a fixed sparse random index vector: one drawn from the word
itself plus one drawn from its ending, which rare words share with frequent
ones.  A word's vector is the sum of its own index vector and those of the
words around it, over the whole corpus, so words that keep the same company
point the same way.  Words share a table
of fixed size by hash: it can be broadcast whatever the corpus holds.  A
document is the mean of its words' vectors, which a small two-layer network
maps to a probability, calibrated by a temperature on rows that the training
did not see.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .words import Words, find_words, limit_batches, map_texts, mix, text_slices

SLOTS, DIMENSIONS, NONZERO, REACH = 1 << 15, 32, 2, 2
BLOCKS = 256
# Bytes of text whose contexts are counted at once, and words whose vectors are.
COUNTED_BYTES, POOLED_WORDS = 2 << 20, 1 << 15
# Vectors are whole multiples of 1 / PRECISION: their sums are exact in any order.
PRECISION = 1 << 20
# The network is fitted to at most this many labelled rows.
TRAINING_ROWS = 20_000


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(SLOTS - 1)).astype(np.int64)


def _endings(words: Words) -> np.ndarray:
    """A hash of each word's last two bytes."""
    last = words.data[words.ends - 1].astype(np.uint64)
    before = np.where(words.ends - words.starts > 1, words.data[np.maximum(words.ends - 2, 0)], 0)
    return mix((last << np.uint64(8)) + before.astype(np.uint64) + np.uint64(1))


def _add_contexts(table: np.ndarray, words: Words) -> None:
    hashes = words.hashes()
    slots = _slots(hashes)
    texts = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    signs = []
    for contexts, k in product((hashes, _endings(words)), range(NONZERO)):
        random = mix(contexts + np.uint64(k + 1))
        signs.append(((random % np.uint64(DIMENSIONS)).astype(np.int64), np.where(random >> np.uint64(63), 1.0, -1.0)))
    for reach in range(REACH + 1):
        near = np.flatnonzero(texts[reach:] == texts[:len(texts) - reach])
        for word, other in {(0, reach), (reach, 0)}:
            for dimension, sign in signs:
                table += np.bincount(slots[near + word] * DIMENSIONS + dimension[near + other], sign[near + other], len(table))


def word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """The table of word vectors, each of length 1, from every text of ``docs``.

    Each task sums its own table; blocks of the tables are added up in parallel.
    """
    size = SLOTS * DIMENSIONS // BLOCKS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(SLOTS * DIMENSIONS)
        for batch in batches:
            for part in text_slices(batch, text_col, COUNTED_BYTES):
                words = find_words(part.column(text_col))
                if len(words.starts):
                    _add_contexts(table, words)
        blocks = [block.tobytes() for block in table.astype(np.int64).reshape(BLOCKS, size)]
        yield pa.RecordBatch.from_arrays([pa.array(range(BLOCKS), pa.int32()), pa.array(blocks)], ["block", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, values in zip(batch.column("block").to_pylist(), batch.column("sums").to_pylist()):
                sums[block] = sums.get(block, 0) + np.frombuffer(values, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([v.tobytes() for v in sums.values()], pa.binary())],
                                         ["block", "sums"])

    schema = "block int, sums binary"
    summed = map_texts(docs.select(docs[text_col]), count, schema).repartition(16, "block").mapInArrow(add, schema)
    table = np.zeros((BLOCKS, size))
    for row in summed.collect():  # BLOCKS rows
        table[row.block] = np.frombuffer(row.sums, np.int64)
    table = table.reshape(SLOTS, DIMENSIONS)
    table /= np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1.0)
    return (np.round(table * PRECISION) / PRECISION).astype(np.float32)


def _pooled(vectors: np.ndarray, slots: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The sum of each text's word vectors."""
    sums, texts = np.zeros((len(counts), DIMENSIONS)), np.repeat(np.arange(len(counts)), counts)
    for low in range(0, len(slots), POOLED_WORDS):
        owners = texts[low:low + POOLED_WORDS]
        begins = np.flatnonzero(np.diff(owners, prepend=-1))
        sums[owners[begins]] += np.add.reduceat(vectors[slots[low:low + POOLED_WORDS]], begins, dtype=np.float64)
    return sums


def document_features(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Per text: its mean word vector, the share of words equal to the one before, and the log of its length."""
    words = find_words(texts)
    counts = np.diff(words.first)
    features = np.zeros((len(texts), DIMENSIONS + 2))
    filled = np.flatnonzero(counts)
    if len(filled):
        starts, hashes = words.first[:-1][filled], words.hashes()
        repeated = np.zeros(len(hashes))
        repeated[1:] = hashes[1:] == hashes[:-1]
        repeated[starts] = 0
        pooled = _pooled(vectors, _slots(hashes), counts)
        features[filled, :DIMENSIONS] = pooled[filled] / counts[filled, None]
        features[filled, DIMENSIONS] = np.add.reduceat(repeated, starts) / counts[filled]
        features[filled, DIMENSIONS + 1] = np.log1p(counts[filled])
    return features


@dataclass
class Network:
    """Two layers over standardised features; ``temperature`` divides the final logit."""

    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        inner, inner_bias, outer, outer_bias = self.layers
        return np.maximum((features - self.mean) / self.scale @ inner + inner_bias, 0) @ outer + outer_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -500, 500)))


def train(features: np.ndarray, labels: np.ndarray, hidden: int = 32, steps: int = 400, rate: float = 0.01) -> Network:
    """Fit to four fifths of the rows with Adam, then set the temperature on the rest.

    With rows of only one class, or none, every document gets that class's
    smoothed share as its score.
    """
    width = features.shape[1]
    random = np.random.default_rng(0)
    layers = [random.normal(0, width ** -0.5, (width, hidden)), np.zeros(hidden), random.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
    if len(set(labels.tolist())) < 2:
        share = (labels.sum() + 1) / (len(labels) + 2)
        layers[2], layers[3] = np.zeros(hidden), np.array([np.log(share / (1 - share))])
        return Network(np.zeros(width), np.ones(width), layers)
    rows = random.permutation(len(labels))
    held, fitted = rows[:len(rows) // 5], rows[len(rows) // 5:]
    network = Network(features[fitted].mean(axis=0), features[fitted].std(axis=0) + 1e-6, layers)
    x, y = (features[fitted] - network.mean) / network.scale, labels[fitted]
    first, second = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    for step in range(1, steps + 1):
        before = x @ layers[0] + layers[1]
        active = np.maximum(before, 0)
        error = (1 / (1 + np.exp(-np.clip(active @ layers[2] + layers[3], -500, 500))) - y) / len(y)
        back = np.outer(error, layers[2]) * (before > 0)
        slopes = [x.T @ back + 1e-4 * layers[0], back.sum(axis=0), active.T @ error + 1e-4 * layers[2], np.array([error.sum()])]
        for i, slope in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope ** 2
            layers[i] -= rate * first[i] / (1 - 0.9 ** step) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    if len(held):
        logits, sign = network.logits(features[held]), np.where(labels[held] == 1, -1.0, 1.0)
        choices = np.geomspace(0.25, 8, 60)
        network.temperature = float(min(choices, key=lambda t: np.logaddexp(0, sign * logits / t).mean()))
    return network


def held_out(id_: Column) -> Column:
    """A fixed third of all ids, kept from training."""
    return F.coalesce(F.crc32(id_.cast("string")) % 3 == 1, F.lit(False))


@dataclass
class QualityModel:
    vectors: np.ndarray
    network: Network


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", rows: int = TRAINING_ROWS) -> QualityModel:
    """Word vectors from all of ``docs``, and a network fitted to labelled ones.

    Labels of held-out ids are never read.  Of the rest, the ``rows`` with the
    smallest hash are used; null ids and labels are left out, and of labels
    that repeat an id the smallest counts.
    """
    vectors = word_vectors(docs, text_col)
    usable = labels.select(labels[id_col].alias("id"), labels[label_col].alias("label")).where(
        ~held_out(F.col("id")) & F.isnotnull("id") & F.isnotnull("label")).groupBy("id").agg(F.min("label").alias("label"))
    chosen = F.broadcast(usable.orderBy(F.xxhash64("id"), "id").limit(rows))
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).join(chosen, "id")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                features = document_features(part.column("text"), vectors)
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("label"), pa.array(features.tolist(), pa.list_(pa.float64()))],
                                                 ["id", "label", "features"])

    kinds = dict(texts.dtypes)
    found = map_texts(texts, describe, f"id {kinds['id']}, label {kinds['label']}, features array<double>").limit(2 * rows).toPandas()
    found = found.sort_values(["id", "label"], kind="stable")
    features = np.array(found["features"].tolist(), float).reshape(-1, DIMENSIONS + 2)
    return QualityModel(vectors, train(features, found["label"].to_numpy(float)))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", keep: list[str] | None = None,
                  name: str = "score") -> DataFrame:
    """The columns ``keep`` of ``docs`` (default: all) with the probability that each text is good.

    Null counts as the empty text, which gets a score like any other.  A
    column that already has the name is replaced.
    """
    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        parts = text_slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text")
        scores = [model.network.probabilities(document_features(part.column("text"), model.vectors)) for part in parts]
        return pa.array(np.concatenate(scores or [np.zeros(0)]))

    limit_batches(docs.sparkSession)
    kept = [docs[c] for c in (docs.columns if keep is None else keep) if c != name]
    return docs.select(*kept, score(docs[text_col]).alias(name))
