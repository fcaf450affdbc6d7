"""Mixing sources to target weights by systematic sampling.

Each source gets a share of all words; its documents are then taken as often
as that share asks.  Within a source the documents stand in order of size, the
expected copies are summed along that order from a random offset, and a
document is taken once for every whole number the sum crosses.  Neighbours in
size stand in for each other, so the words taken stay within about one
document of the target, and any rerun takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.numbering import number_rows
from ..tables import bounded, materialize

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most_copies: int) -> DataFrame:
    """``sizes`` (source, source_size) with ``target``, the amount to take from each source.

    Weights repeat along the sources in code point order, null last.  No
    target exceeds ``most_copies`` times its source; what is cut off is shared
    again by weight.  Every source's target is therefore the smaller of its
    limit and ``level`` times its weight.  The limits are reached in the order
    of limit per weight, so running sums over that order give the level.
    """
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (order % len(weights) + 1).cast("int"))
    limited = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(most_copies))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    later = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0)))
             / F.sum("weight").over(later))
    levels = limited.withColumn("level", level)
    fits = F.when(F.col("level") <= F.col("limit") / F.col("weight"), F.struct(F.col("limit") / F.col("weight"), "level"))
    return levels.withColumn("level", F.min(fits).over(everything)["level"]).select(
        "source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, size: Column, id_col: str = "doc_id", source_col: str = "source",
                weights: tuple[float, ...] = (5, 2, 1), most_copies: int = 3, seed: int = 0) -> DataFrame:
    """``(row, size, source_size, target, copies)``: every row of ``docs`` and how often the mix takes it.

    ``row`` is the whole input row as a struct, so no column can clash.  Null
    sources form one source.  Rows without words have size 0 and add nothing
    whatever their copies.  Repeated rows and null ids are documents of their
    own.  An empty table gives an empty result.
    """
    rows = docs.select(F.struct("*").alias("row"), docs[source_col].alias("source"), docs[id_col].alias("id"),
                       size.alias("size"))
    placed = number_rows(rows, ["source"], ["size", "id"], "place")
    sizes = placed.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = bounded(source_targets(materialize(sizes), weights, most_copies).withColumnRenamed("source", "of"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # A multiple of 2**-20 adds to whole numbers without rounding.
    offset = F.pmod(F.xxhash64(F.coalesce("source", F.lit("")), F.lit(seed)), F.lit(1 << 20)) / F.lit(1 << 20)
    crossed = F.floor(F.col("place") * rate + offset) - F.floor((F.col("place") - 1) * rate + offset)
    return placed.join(targets, F.col("source").eqNullSafe(F.col("of"))).select(
        "row", "size", "source_size", "target", F.least(crossed, F.ceil(rate)).cast("bigint").alias("copies"))


def take_copies(mixed: DataFrame) -> DataFrame:
    """The mixed corpus: each row as often as it was taken, with its own columns."""
    repeated = mixed.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies")))
    return repeated.select("row.*")
