"""Row numbers within groups that never put a whole group on one task.

``row_number()`` over a window partitioned by the group sends every row of a
group to one task, so a company holding a third of the ledger would number a
third of the ledger alone.  Here a global sort range-partitions the rows on
the group and order keys instead: Spark samples the keys and cuts a hot group
into several sorted partitions.  Each row's place inside its partition comes
from ``monotonically_increasing_id`` (the partition index in the high bits,
the running row count in the low bits, assigned right after the sort).  A
compact table with one row per (group, partition) - at most the number of
groups plus the number of partitions - then says how many rows of the group
lie in earlier partitions, and is joined back behind a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..tables import bounded, join_small, materialize

_PART = "_numbering_part"
_ID = "_numbering_id"
_COUNT = "_numbering_rows"
_FIRST = "_numbering_first"
_BEFORE = "_numbering_before"


def number_rows(df: DataFrame, group_cols: list[str], order_cols: list,
                name: str = "position") -> DataFrame:
    """``df`` with a 1-based ``name`` column counting rows within each group
    in ``order_cols`` order (ascending, nulls first), like ``row_number()``.

    Null group keys form their own group.  Ties in ``order_cols`` are broken
    arbitrarily, as with ``row_number()``.
    """
    keys = [F.col(c) for c in group_cols] + [F.col(c) if isinstance(c, str) else c
                                             for c in order_cols]
    # Stored so that the partition cut and the ids stay fixed when a lost
    # executor recomputes a later stage.
    indexed = materialize(df.orderBy(*keys).select(
        "*", F.spark_partition_id().alias(_PART), F.monotonically_increasing_id().alias(_ID)))
    segments = indexed.groupBy(*group_cols, _PART).agg(
        F.count(F.lit(1)).alias(_COUNT), F.min(_ID).alias(_FIRST))
    earlier = (Window.partitionBy(*group_cols).orderBy(_PART)
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = bounded(segments.select(
        *[F.col(c).alias(f"_numbering_g{i}") for i, c in enumerate(group_cols)],
        F.col(_PART).alias(f"{_PART}_o"), _FIRST,
        F.coalesce(F.sum(_COUNT).over(earlier), F.lit(0)).alias(_BEFORE)))
    cond = [F.col(_PART) == F.col(f"{_PART}_o")] + [
        F.col(c).eqNullSafe(F.col(f"_numbering_g{i}")) for i, c in enumerate(group_cols)]
    joined = indexed.join(offsets, cond)
    position = (F.col(_BEFORE) + (F.col(_ID) - F.col(_FIRST)) + F.lit(1)).cast("bigint")
    return joined.select(*df.columns, position.alias(name))


def number_read_rows(read: DataFrame, whole: str, part: str, place: str, name: str = "position") -> DataFrame:
    """Rows of files that were read in parts, counted from 1 within each ``whole``.

    ``part`` orders the parts of a file or report, and ``place`` is
    ``monotonically_increasing_id`` taken while reading: the rows of one part
    have ids without gaps.  Both columns are dropped.
    """
    parts = read.groupBy(whole, part).agg(F.count(F.lit(1)).alias(_COUNT), F.min(place).alias(_FIRST))
    earlier = Window.partitionBy(whole).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    shifts = parts.select(whole, part, (F.coalesce(F.sum(_COUNT).over(earlier), F.lit(0)) - F.col(_FIRST) + 1).alias(_BEFORE))
    others = [c for c in read.columns if c not in (part, place)]
    return join_small(read, shifts, [whole, part]).select(*others, (F.col(place) + F.col(_BEFORE)).alias(name))


def sum_before(df: DataFrame, group_cols: list[str], order_cols: list[str], value: str, name: str, block_rows: int = 100_000) -> DataFrame:
    """``df`` with the sum of ``value`` over the earlier rows of each group, in ``order_cols`` order.

    A large group is summed in blocks of ``block_rows``, each of which starts
    from the total of those before.  Group keys are never null.
    """
    placed = materialize(number_rows(df, group_cols, order_cols, _ID).withColumn(_PART, F.expr(f"({_ID} - 1) div {block_rows}")))
    earlier = Window.partitionBy(*group_cols).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy(*group_cols, _PART).agg(F.sum(value).alias(_COUNT))
    carried = totals.select(*group_cols, _PART, F.coalesce(F.sum(_COUNT).over(earlier), F.lit(0)).alias(_BEFORE)).where(f"{_PART} > 0")
    inside = Window.partitionBy(*group_cols, _PART).orderBy(_ID).rowsBetween(Window.unboundedPreceding, -1)
    summed = placed.withColumn(_FIRST, F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return join_small(summed, carried, [*group_cols, _PART], "left").select(
        *df.columns, (F.col(_FIRST) + F.coalesce(_BEFORE, F.lit(0))).alias(name))
