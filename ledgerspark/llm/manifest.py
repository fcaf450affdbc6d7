"""A Merkle tree over a dataset: proofs that a row belongs to it unchanged.

Every group of rows (a source, say) has a tree of its own, and the roots of
the groups are the leaves of a last one.  Nodes are lowercase hex SHA-256
digests of up to FANOUT joined children.

Only every few levels are stored.  A proof needs the levels between as well:
they are made again from the stored nodes below, one aligned subtree at a
time, used for the proofs of that subtree and forgotten.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.numbering import number_rows
from ..tables import bounded, materialize

FANOUT = 16
# Levels from one stored level to the next: a subtree has FANOUT ** STORED_EVERY nodes at most.
STORED_EVERY = 3
PATH = "array<struct<before:string,after:string>>"


def leaf_digest(*columns: Column) -> Column:
    """Digest of a row: each value's length in UTF-8 bytes, a colon and the value, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def join_run(run: list[str]) -> str:
    return hashlib.sha256("".join(run).encode()).hexdigest()


def levels_up(nodes: int, most: int) -> int:
    """Levels above ``nodes`` nodes of one tree until one is left, ``most`` at most."""
    levels = 0
    while nodes > 1 and levels < most:
        nodes, levels = -(-nodes // FANOUT), levels + 1
    return levels


def runs(nodes: list[str]) -> list[list[str]]:
    return [nodes[i:i + FANOUT] for i in range(0, len(nodes), FANOUT)]


@dataclass(frozen=True)
class Tree:
    """The stored levels of all groups' trees, leaves first.

    A node has its ``group``, its ``place`` there from 0, its ``digest``, how
    many nodes ``rest`` on its level of the tree, and the ``block`` (subtree)
    it belongs to.
    """

    stored: list[DataFrame]
    every: int


def grow(leaves: DataFrame, order: list[str], every: int = STORED_EVERY) -> Tree:
    """Trees over ``leaves`` (``group``, ``digest`` and any others), each group in ``order``."""
    span = FANOUT ** every
    leaves = materialize(leaves)
    sizes = bounded(leaves.groupBy(F.col("group").alias("of")).agg(F.count("*").alias("rest")))
    placed = number_rows(leaves, ["group"], [*order, "digest"], "place").withColumn("place", F.col("place") - 1)
    nodes = materialize(placed.join(sizes, F.col("group").eqNullSafe(F.col("of"))).drop("of").withColumn("block", F.expr(f"place div {span}")))
    stored, most = [nodes], sizes.agg(F.max("rest")).first()[0] or 0

    def climb(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        digests, rest, block = table["digest"].to_pylist(), table["rest"][0].as_py(), table["block"][0].as_py()
        for _ in range(levels_up(rest, every)):
            digests = [join_run(run) for run in runs(digests)]
        return table.select(["group"]).slice(0, 1).append_column("digest", pa.array(digests)).append_column(
            "place", pa.array([block])).append_column("rest", pa.array([-(-rest // span)])).append_column("block", pa.array([block // span]))

    schema = f"group {dict(nodes.dtypes)['group']}, digest string, place bigint, rest bigint, block bigint"
    while most > 1:
        nodes = materialize(nodes.select("group", "digest", "place", "rest", "block").groupBy("group", "block").applyInArrow(climb, schema))
        stored.append(nodes)
        most = -(-most // span)
    return Tree(stored, every)


def descend(tree: Tree, roots: DataFrame) -> DataFrame:
    """Every leaf with its ``path``: per level the digests before and after the node in its run.

    ``roots`` has each group's ``path`` from its root on, with the ``subroot`` and
    ``root`` that all its leaves are given.
    """
    every = tree.every

    def extend(table: pa.Table, above: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        nodes, n = table["digest"].to_pylist(), table.num_rows
        steps, covers = [], np.arange(n)
        for _ in range(levels_up(table["rest"][0].as_py(), every)):
            beside = [[("".join(run[:i]), "".join(run[i + 1:])) for i in range(len(run))] for run in runs(nodes)]
            before, after = (pa.array([pair[side] for run in beside for pair in run]) for side in (0, 1))
            steps.append((before.take(pa.array(covers)), after.take(pa.array(covers))))
            nodes, covers = [join_run(run) for run in runs(nodes)], covers // FANOUT
        first = np.zeros(n, np.int64)
        steps += [tuple(pa.array([step[side]]).take(pa.array(first)) for side in ("before", "after")) for step in above["path"][0].as_py()]
        # From level by level to leaf by leaf.
        turned = pa.array(np.arange(len(steps) * n).reshape(len(steps), n).T.ravel())
        sides = [pa.concat_arrays([step[side] for step in steps] or [pa.array([], pa.string())]).take(turned) for side in (0, 1)]
        path = pa.ListArray.from_arrays(pa.array((np.arange(n + 1) * len(steps)).astype(np.int32)), pa.StructArray.from_arrays(sides, ["before", "after"]))
        for name in ("subroot", "root"):
            table = table.append_column(name, above[name].combine_chunks().take(pa.array(first)))
        return table.append_column("path", path)

    if len(tree.stored) == 1:
        return tree.stored[0].join(roots.withColumnRenamed("group", "of"), F.col("group").eqNullSafe(F.col("of"))).drop("of")
    found = roots.withColumn("place", F.lit(0).cast("bigint"))
    for nodes in reversed(tree.stored[:-1]):
        schema = T.StructType([*nodes.schema.fields, T.StructField("subroot", T.StringType()), T.StructField("root", T.StringType()),
                               T.StructField("path", T.ArrayType(T.StructType([T.StructField("before", T.StringType()),
                                                                               T.StructField("after", T.StringType())])))])
        upper = found.select("group", "place", "subroot", "root", "path")
        found = nodes.groupBy("group", "block").cogroup(upper.groupBy("group", "place")).applyInArrow(extend, schema)
    return found


def dataset_proofs(leaves: DataFrame, id_col: str = "doc_id", group_col: str = "source", digest_col: str = "leaf",
                   every: int = STORED_EVERY) -> DataFrame:
    """Every row of ``leaves`` with its group's ``subroot``, the dataset's ``root`` and the ``path`` between.

    The leaves of a group stand in order of their ids, null first, and of
    their digests where an id repeats.  Groups are ordered by their value,
    null first, strings by their bytes.  A group of one row has its leaf for
    its root.  Further columns are kept.  An empty table gives an empty result.
    """
    others = [c for c in leaves.columns if c not in (id_col, group_col, digest_col)]
    rows = leaves.select(leaves[group_col].alias("group"), leaves[digest_col].alias("digest"), leaves[id_col].alias("id"),
                         F.struct(F.lit(0).alias("_"), *(leaves[c] for c in others)).alias("others"))
    groups = grow(rows, ["id"], every)
    top = grow(groups.stored[-1].select(F.lit(0).alias("group"), "digest", F.col("group").alias("name")), ["name"], every)
    start = top.stored[-1].select("group", F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"),
                                  F.array().cast(PATH).alias("path"))
    roots = materialize(descend(top, start).select(F.col("name").alias("group"), F.col("digest").alias("subroot"), "root", "path"))
    return descend(groups, roots).select(F.col("id").alias(id_col), F.col("group").alias(group_col), F.col("digest").alias(digest_col),
                                         *(F.col("others")[c].alias(c) for c in others), "subroot", "root", "path")


def fold_path(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to along its path; the dataset's root if nothing was changed."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings_text(path: Column) -> Column:
    """All digests of a path, from the leaf's run up and from left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")
