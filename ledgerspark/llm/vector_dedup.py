"""Near-duplicate vectors by cross-polytope hashing.

A vector is turned by random sign changes and fast Hadamard transforms; its
hash is the axis, with sign, that it then lies closest to.  Two turns make one
bucket, and several tables of buckets make sure that close vectors meet.  Each
vector also probes the buckets of its second-closest axes.  Every pair that
meets is then verified by its exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..tables import materialize
from .components import connected_components

TABLES = 12


def hadamard(values: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row; rows have a power of two entries."""
    rows, width, half = len(values), values.shape[1], 1
    while half < width:
        pairs = values.reshape(rows, width // (2 * half), 2, half)
        values = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(rows, width)
        half *= 2
    return values


def closest_axes(vectors: np.ndarray, seed: int) -> np.ndarray:
    """The closest and second-closest signed axis of each row after a pseudo-random rotation."""
    width = 1 << max(1, int(vectors.shape[1] - 1).bit_length())
    turned = np.zeros((len(vectors), width))
    turned[:, :vectors.shape[1]] = vectors
    signs = np.random.default_rng([seed, width]).choice([-1.0, 1.0], (3, width))
    for sign in signs:
        turned = hadamard(turned * sign) / np.sqrt(width)
    axes = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :2]
    return axes * 2 + (np.take_along_axis(turned, axes, 1) < 0)


def buckets(vectors: np.ndarray, table: int) -> np.ndarray:
    """Per row: its own bucket in the table, then the two it probes."""
    one, other = (closest_axes(vectors, 2 * table + k).astype(np.int64) for k in (0, 1))
    return np.stack([one[:, 0] << 32 | other[:, 0], one[:, 1] << 32 | other[:, 0], one[:, 0] << 32 | other[:, 1]], axis=1)


def _bucketed(vectors: DataFrame, tables: int) -> DataFrame:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            sizes = np.array(lists.value_lengths(), np.int64)
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                values = np.asarray(part.column("vector").flatten(), float).reshape(-1, size)
                for table in range(tables):
                    found = buckets(values, table)
                    for probe in range(3):
                        yield pa.RecordBatch.from_arrays(
                            [part.column("id"), part.column("label"), pa.array(np.full(len(found), table)), pa.array(found[:, probe]),
                             pa.array(np.full(len(found), probe == 0))], ["id", "label", "hash_table", "bucket", "own"])

    return vectors.select("id", "label", "vector").mapInArrow(
        place, f"id bigint, label {dict(vectors.dtypes)['label']}, hash_table bigint, bucket bigint, own boolean")


def link_vectors(vectors: DataFrame, cosine: float = 0.98, tables: int = TABLES, id_col: str = "vec_id",
                 vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """For every row: its id, ``n_links``, ``component_id`` and ``kept``.

    Rows link if their labels are equal and not null and the cosine of their
    vectors, in double precision, is at least ``cosine``.  Vectors that are
    null, empty or zero, or hold a null or non-finite entry, link with nothing,
    nor do rows without an id.  ``component_id`` is the smallest id reachable
    by links and ``kept`` marks the row that has it.  Rows that repeat an id
    count as one vector each and share their component.  Other columns are
    ignored.  An empty table gives an empty result.
    """
    rows = vectors.select(vectors[id_col].cast("bigint").alias("id"), vectors[label_col].alias("label"),
                          vectors[vector_col].cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = rows.where("id is not null and label is not null").where(finite & F.exists("vector", lambda x: x != 0))
    # Equal vectors are one, with the smallest id and a count.
    named = usable.select("id", "label", "vector", F.xxhash64("vector").alias("key"))
    heads = materialize(named.groupBy("label", "key", "vector").agg(F.min("id").alias("head"), F.count("id").alias("copies")))
    # A power of two brings the largest entry near 1 without rounding, so that no square overflows or vanishes.
    exponent = F.greatest(F.floor(F.log2(F.array_max(F.transform("vector", lambda x: F.abs(x))))), F.lit(-1000))
    scaled = heads.withColumn("factor", F.pow(F.lit(2.0), -exponent)).withColumn("vector", F.expr("transform(vector, x -> x * factor)"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    single = scaled.select(F.col("head").alias("id"), "label", "vector", "copies", norm.alias("norm"))

    placed = materialize(_bucketed(single, tables))
    own = placed.where("own").select(F.col("id").alias("other"), "label", "hash_table", "bucket")
    pairs = placed.join(own, ["label", "hash_table", "bucket"]).where("id != other").select(
        "label", F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()
    one, two = (single.select("label", *(F.col(c).alias(f"{side}_{c}") for c in ("id", "vector", "copies", "norm"))) for side in "ab")
    both = pairs.withColumnsRenamed({"a": "a_id", "b": "b_id"}).join(one, ["label", "a_id"]).join(two, ["label", "b_id"])
    dot = F.aggregate(F.zip_with("a_vector", "b_vector", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    links = materialize(both.where(dot / (F.col("a_norm") * F.col("b_norm")) >= cosine).select(
        "label", "a_id", "b_id", "a_copies", "b_copies"))

    reached = links.select("label", F.col("a_id").alias("head"), F.col("b_copies").alias("n")).union(
        links.select("label", "b_id", "a_copies")).groupBy("label", "head").agg(F.sum("n").alias("others"))
    joined = connected_components(links.select("a_id", "b_id")).withColumnRenamed("node", "head")
    classes = heads.join(reached, ["label", "head"], "left").join(joined, "head", "left").select(
        "label", "key", "vector", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
        F.coalesce("component", "head").alias("component_id"))
    found = rows.withColumn("key", F.xxhash64("vector")).join(classes, ["label", "key", "vector"], "left")
    component = F.when(F.isnotnull("id"), F.coalesce("component_id", "id"))
    return found.select(F.col("id").alias(id_col), F.when(F.isnotnull("id"), F.coalesce("n_links", F.lit(0))).otherwise(0).cast("bigint").alias("n_links"),
                        component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))
