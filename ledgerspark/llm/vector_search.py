"""Exact search for the vectors with the greatest inner products.

Scores are whole numbers.  The score of each query's k-th best match is
located digit by digit: all vectors are scored, every block of scores counts
how many fall into each bin, and the bin that the k-th best lies in becomes
the range of the next, finer histogram.  A last pass then keeps what reaches
the located score.

Queries and vectors travel in packed blocks, and every block of queries meets
every block of vectors once in a pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..tables import materialize
from .words import map_texts

# Groups of vectors that each query is sent to, at most.
GROUPS = 200
# A histogram has 2 ** BIN_BITS bins.
BIN_BITS = 11
QUERY_BLOCK = 1024
# Scores that a worker holds at a time.
SCORES = 1 << 20
LARGEST = (1 << 63) - 1
# Components count as no more than this, near the largest number of double precision.
HUGE = 1e308


def inner_products(rows: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Exact products of whole-numbered vectors; what no 64-bit integer can hold becomes the nearest one."""
    with np.errstate(over="ignore", invalid="ignore"):
        bound = np.abs(rows).max(axis=1, initial=0) * (np.abs(queries).max(initial=0) * rows.shape[1])
    result = np.zeros((len(rows), len(queries)), np.int64)
    floats = bound < 2.0 ** 53
    longs = (bound < 2.0 ** 63) & ~floats
    result[floats] = rows[floats] @ queries.T
    if longs.any():
        result[longs] = rows[longs].astype(np.int64) @ queries.astype(np.int64).T
    for i in np.flatnonzero(~floats & ~longs).tolist():
        row = [int(x) for x in rows[i]]
        for j, query in enumerate(queries.tolist()):
            result[i, j] = min(max(sum(a * int(b) for a, b in zip(row, query)), -LARGEST), LARGEST)
    return result


def _packed(rows: DataFrame, numbers: list[str], scale: int) -> DataFrame:
    """``rows`` in blocks of equally long vectors in whole numbers, with the columns ``numbers`` as packed integers."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array(batch.column("vector").value_lengths(), np.int64)
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                with np.errstate(over="ignore"):
                    values = np.floor(np.clip(np.asarray(part.column("vector").flatten(), float) * scale, -HUGE, HUGE)).tobytes()
                columns = [part.column(c).to_numpy().astype(np.int64).tobytes() for c in numbers]
                yield pa.RecordBatch.from_arrays([pa.array([size]), pa.array([values], pa.binary()), *(pa.array([c], pa.binary()) for c in columns)],
                                                 ["size", "vectors", *numbers])

    return map_texts(rows.select("vector", *numbers), pack, ", ".join(["size bigint, vectors binary", *(f"{c} binary" for c in numbers)]))


def _scored(pairs: DataFrame, top: int, keep: Callable, schema: str) -> DataFrame:
    """What ``keep`` makes of the scores of each pair of blocks.

    It gets the ids of some vectors and of the queries, their scores, the same
    raised by ``top`` as unsigned numbers, which of them count, and the
    queries' state.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                ids, query, prefix, need = (np.frombuffer(block[c], np.int64) for c in ("id", "query", "prefix", "need"))
                vectors = np.frombuffer(block["vectors"]).reshape(len(ids), block["size"])
                queries = np.frombuffer(block["query_vectors"]).reshape(len(query), block["size"])
                step = max(1, SCORES // len(query))
                for start in range(0, len(ids), step):
                    some = ids[start:start + step]
                    scores = inner_products(vectors[start:start + step], queries)
                    yield keep(some, query, scores, scores.view(np.uint64) + np.uint64(top), some[:, None] != query[None, :], prefix.view(np.uint64), need)

    return map_texts(pairs, score, schema)


def _count_bins(shift: int) -> Callable:
    """Histograms of the scores that begin with each query's prefix, from the top bin down as far as the k-th best may lie."""
    bins = 1 << BIN_BITS

    def count(ids, query, scores, raised, other, prefix, need):
        head = raised >> np.uint64(shift)
        inside = other & (head >> np.uint64(BIN_BITS) == prefix[None, :])
        owner = np.broadcast_to(np.arange(len(query)), inside.shape)[inside]
        found = np.bincount(owner * bins + (head[inside] & np.uint64(bins - 1)).astype(np.int64), minlength=len(query) * bins).reshape(-1, bins)
        higher = np.cumsum(found[:, ::-1], axis=1)[:, ::-1] - found
        who, which = np.nonzero((found > 0) & (higher < need[:, None]))
        return pa.RecordBatch.from_arrays([pa.array(query[who]), pa.array(need[who]), pa.array(which), pa.array(found[who, which])],
                                          ["query", "need", "bin", "n"])
    return count


def _reach(ids, query, scores, raised, other, prefix, need):
    """Scores above each query's k-th best, and of those equal to it as many as are needed, smallest ids first."""
    row, who = np.nonzero(other & (raised >= prefix[None, :]))
    score, tied = scores[row, who], raised[row, who] == prefix[who]
    order = np.lexsort((ids[row], tied, who))
    row, who, score, tied = row[order], who[order], score[order], tied[order]
    # Ties stand last among a query's scores.
    first_tie = np.searchsorted(who * 2 + tied, np.arange(len(query)) * 2 + 1)
    kept = ~tied | (np.arange(len(who)) - first_tie[who] < need[who])
    return pa.RecordBatch.from_arrays([pa.array(query[who[kept]]), pa.array(ids[row[kept]]), pa.array(score[kept])],
                                      ["query", "id", "score"])


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id",
                vector_col: str = "embedding") -> DataFrame:
    """The ``k`` best matches of every query: ``query_id``, ``rank`` from 1, the match's id and its ``score``.

    Each component x counts as floor(scale * x), and the score is the inner
    product.  Ties go to the smaller id.  Rows where ``is_query`` holds are
    queries; all others with vectors of the same length are candidates.  A
    query with fewer candidates gets them all.  Rows without an id, and
    vectors that are null or hold null or non-finite components, take no part.
    A row that repeats an id is a candidate of its own, but never matches that
    id, and only the greatest of its vectors is a query.  Other columns are
    ignored.  An empty table gives an empty result.
    """
    usable = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = materialize(vectors.select(
        vectors[id_col].cast("bigint").alias("id"), vectors[vector_col].cast("array<double>").alias("vector"), is_query.alias("asks")).where(
        F.col("id").isNotNull() & F.col("vector").isNotNull() & usable))
    packed = materialize(_packed(rows, ["id"], scale))
    queries = rows.where("asks").groupBy(F.col("id").alias("query")).agg(F.max("vector").alias("vector"))
    queries = materialize(queries.withColumns({"prefix": F.lit(0).cast("bigint"), "need": F.lit(k).cast("bigint")}))

    widest = rows.agg(F.max(F.size("vector")), F.max(F.array_max(F.transform("vector", lambda x: F.abs(x))))).first()
    top = min(LARGEST, (widest[0] or 0) * (int(min((widest[1] or 0) * scale, HUGE)) + 1) ** 2)
    slots, blocks = min(GROUPS, max(1, packed.count())), -(-queries.count() // QUERY_BLOCK)
    placed = packed.withColumn("slot", F.pmod(F.xxhash64("id"), F.lit(slots)))

    def meet(state: DataFrame) -> DataFrame:
        # The queries look small to the planner, which would broadcast all their copies: this join has to shuffle.
        asked = _packed(state.repartition(max(1, blocks)), ["query", "prefix", "need"], scale).withColumnRenamed("vectors", "query_vectors")
        return asked.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(slots - 1)).cast("array<bigint>"))).join(placed.hint("merge"), ["size", "slot"])

    passes = -(-max(1, (2 * top).bit_length()) // BIN_BITS)
    for shift in range((passes - 1) * BIN_BITS, -1, -BIN_BITS):
        bins = _scored(meet(queries), top, _count_bins(shift), "query bigint, need bigint, bin bigint, n bigint").groupBy(
            "query", "need", "bin").agg(F.sum("n").alias("n"))
        down = Window.partitionBy("query").orderBy(F.desc("bin"))
        located = bins.withColumn("reached", F.sum("n").over(down)).groupBy("query").agg(
            F.max(F.when(F.col("reached") >= F.col("need"), F.struct("bin", (F.col("reached") - F.col("n")).alias("higher")))).alias("hit"),
            F.sum(F.when(F.col("bin") > 0, F.col("n")).otherwise(0)).alias("all"))
        # With fewer candidates than needed, all of them are wanted: the range goes down to the lowest score.
        queries = materialize(queries.join(located, "query", "left").select(
            "query", "vector", (F.shiftleft("prefix", BIN_BITS) + F.coalesce("hit.bin", F.lit(0))).alias("prefix"),
            (F.col("need") - F.coalesce("hit.higher", "all", F.lit(0))).alias("need")))

    found = _scored(meet(queries), top, _reach, "query bigint, id bigint, score bigint")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(
        F.col("rank") <= k).select(F.col("query").alias("query_id"), "rank", F.col("id").alias(id_col), "score")
