"""Shards of nearly equal size, keeping documents with equal texts together.

Longest-processing-time scheduling: groups go by falling size to the shard
with the least load, which a heap holds.  Only groups larger than a fixed
fraction of the corpus are scheduled one by one; there cannot be more of those
than the fraction allows.  All others are first gathered by hash into a fixed
number of bundles, which are scheduled likewise.  The schedule is therefore
bounded, however many documents there are.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..tables import materialize

ROW_OVERHEAD = 8


def schedule(sizes: dict, shards: int) -> dict:
    """The shard of each item: by falling size to the least loaded shard, ties by key and number."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for item in sorted(sizes, key=lambda item: (-sizes[item], item)):
        load, shard = heapq.heappop(loads)
        placed[item] = shard
        heapq.heappush(loads, (load + sizes[item], shard))
    return placed


def assign_shards(docs: DataFrame, shards: int = 24, id_col: str = "doc_id", text_col: str = "text",
                  bundles_per_shard: int = 400) -> DataFrame:
    """For every row: its id, ``size`` in bytes, ``text_crc32``, ``shard`` and ``slot`` in the shard.

    A row's size is its text's UTF-8 length plus 8.  Null counts as the empty
    text.  Equal texts share a shard, even when one group outweighs the others
    and no even division exists.  Slots count from 0 without gaps.  Repeated
    rows get slots of their own; null ids come first in a unit.  An empty
    table gives an empty result.
    """
    spark = docs.sparkSession
    text = F.coalesce(docs[text_col], F.lit(""))
    # Texts whose 64-bit hashes collide merely share a shard.
    rows = materialize(docs.select(docs[id_col].alias("id"), (F.octet_length(text) + ROW_OVERHEAD).cast("bigint").alias("size"),
                                   F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("group")))
    total_size, total_rows = rows.agg(F.sum("size"), F.count("size")).first()
    bundles = shards * bundles_per_shard
    # Fewer than ``bundles`` groups can each hold more than that part of all bytes.
    large = F.broadcast(materialize(rows.groupBy("group").agg(F.sum("size").alias("bytes")).where(
        F.col("bytes") > (total_size or 0) / bundles).select("group", F.lit(True).alias("large"))))
    rows = rows.join(large, "group", "left").withColumn("large", F.isnotnull("large")).withColumn(
        "item", F.when(F.col("large"), F.col("group")).otherwise(F.pmod("group", F.lit(bundles))))
    items = {(r.large, r.item): (r.bytes, r.n) for r in rows.groupBy("large", "item").agg(
        F.sum("size").alias("bytes"), F.count("size").alias("n")).collect()}
    placed = schedule({item: size for item, (size, _) in items.items()}, shards)

    # Rows are numbered within units of a bundle's usual length: a large group has several.
    parts = {item: 1 + n * bundles // total_rows for item, (_, n) in items.items()}
    schema = "large boolean, item bigint, shard int, parts bigint"
    plan = spark.createDataFrame([(*item, placed[item], parts[item]) for item in placed], schema)
    rows = rows.join(F.broadcast(plan), ["large", "item"]).withColumn(
        "part", F.pmod(F.xxhash64("id"), F.col("parts")))
    unit = ["large", "item", "part"]
    filled = sorted(tuple(r) for r in rows.groupBy("shard", *unit).count().collect())
    starts, ends = [], dict.fromkeys(range(shards), 0)
    for shard, *key, count in filled:
        starts.append((*key, ends[shard]))
        ends[shard] += count
    offsets = F.broadcast(spark.createDataFrame(starts, "large boolean, item bigint, part bigint, start bigint"))
    place = F.row_number().over(Window.partitionBy(*unit).orderBy("id", "size", "text_crc32"))
    return rows.join(offsets, unit).select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("start") + place - 1).alias("slot"))
