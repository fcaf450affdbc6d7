"""Exact duplicates: texts that are equal once white space is deleted.

Documents are grouped by a 128-bit content hash together with the bytes
themselves, so two texts whose hashes collide stay apart.  Copies are combined
before the shuffle: a text that fills a third of the corpus crosses the
network once per task, and no task holds a group.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"


def content_hash(text: Column) -> Column:
    """128 bits, as binary."""
    return F.unhex(F.md5(text))


def _keyed(docs: DataFrame, id_col: str, text_col: str, digest: Callable[[Column], Column]) -> DataFrame:
    text = F.coalesce(docs[text_col], F.lit(""))
    normal = text
    for character in WHITE_SPACE:
        normal = F.replace(normal, F.lit(character), F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), docs[id_col].alias("id"), text.alias("text"), normal.alias("normal"))
    return rows.select("row", "id", F.length("text").alias("length"), "normal", digest(F.col("normal")).alias("hash"),
                       F.sha2("normal", 256).alias("sha256"),
                       F.coalesce("id", F.xxhash64("text")).alias("key"))


def _groups(keyed: DataFrame) -> DataFrame:
    """One row per distinct text: which row stays (``best``) and how many rows hold it."""
    best = F.min(F.struct((-F.col("length")).alias("shorter"), F.isnull("id").alias("unnamed"), "id", "key"))
    return keyed.groupBy("hash", "normal").agg(best.alias("best"), F.count(F.lit(1)).alias("group_size")).select(
        "hash", F.sha2("normal", 256).alias("sha256"), "best", "group_size")


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                digest: Callable[[Column], Column] = content_hash) -> DataFrame:
    """For every row: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the one with the most characters stays, then the smallest
    id.  Null counts as the empty text, and all empty texts are equal.  A null
    id comes last; rows that repeat both id and text count in the group's size
    and share one decision.  Other columns are ignored.  An empty table gives
    an empty result.
    """
    keyed = _keyed(docs, id_col, text_col, digest)
    found = keyed.select("id", "hash", "sha256").join(_groups(keyed), ["hash", "sha256"])
    return found.select(F.col("id").alias(id_col), F.col("best.id").alias("keep_id"), "group_size",
                        F.col("id").eqNullSafe(F.col("best.id")).alias("kept"), F.col("sha256").alias("text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each distinct text, all columns unchanged.

    The same row stays as in :func:`find_copies`; of fully repeated rows one stays.
    """
    keyed = _keyed(docs, id_col, text_col, content_hash)
    staying = _groups(keyed).select(F.col("best.key").alias("key"), "hash")
    return (keyed.select("row", "key", "hash").join(staying, ["key", "hash"])
            .dropDuplicates(["key", "hash"]).select("row.*"))
