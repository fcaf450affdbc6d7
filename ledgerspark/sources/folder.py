"""Raw ledger exports read from a folder of real files.

Any folder that Spark can reach will do, with files in all its subfolders.
The result has the layout of the landing tables, so the same ingest stages
it.  Large files are read by several tasks, which cut them into lines at
their own encoding's line feed.

Spark passes over files whose names begin with '_' or '.', and writes other
names in several ways.  Files are therefore read through a view of the folder
in which each one is called by its number.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.numbering import number_read_rows
from ..tables import bounded, materialize

# Files that one reader is given at most: each is an entry in its settings.
FILES_AT_ONCE = 5000
# A line feed by byte order, with the charset that makes the reader cut there.
LINE_FEEDS = {"": ("UTF-8", "0A"), "FFFE": ("UTF-16LE", "0A00"), "FEFF": ("UTF-16BE", "000A")}


def list_exports(spark: SparkSession, folder: str) -> list[tuple[str, str, int, dt.datetime]]:
    """Path below the folder, address, size and time of change of every '.csv' file, in any letter case."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    base = files.getFileStatus(root).getPath().toUri().getPath().rstrip("/") + "/"
    found, listed = [], files.listFiles(root, True)
    while listed.hasNext():
        status = listed.next()
        uri = status.getPath().toUri()
        name = uri.getPath()
        if name.lower().endswith(".csv"):
            changed = dt.datetime.fromtimestamp(status.getModificationTime() / 1000, dt.timezone.utc)
            found.append((name.removeprefix(base), uri.toString(), status.getLen(), changed))
    return sorted(found)


def _readers(spark: SparkSession, addresses: dict[int, str], charset: str) -> Iterator[DataFrame]:
    """Pieces of the files between line feeds, with their file, the block that holds them and their order in it."""
    numbers = sorted(addresses)
    for start in range(0, len(numbers), FILES_AT_ONCE):
        some = numbers[start:start + FILES_AT_ONCE]
        # A view stays open under its name, so each has a name of its own.
        view = f"exports-{uuid.uuid4().hex}"
        reader = spark.read.option("lineSep", "\n").option("encoding", charset)
        for number in some:
            reader = reader.option(f"fs.viewfs.mounttable.{view}.link./{number}", addresses[number])
        yield reader.text([f"viewfs://{view}/{number}" for number in some]).select(
            F.substring_index("_metadata.file_path", "/", -1).cast("bigint").alias("file_id"),
            F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place"),
            F.col("value").cast("binary").alias("raw"))


def _pieces(spark: SparkSession, addresses: dict[int, str], order: str) -> DataFrame | None:
    charset, feed = LINE_FEEDS[order]
    found = None
    for part in _readers(spark, addresses, charset):
        found = part if found is None else found.union(part)
    return found and materialize(found.withColumn("raw", F.concat("raw", F.unhex(F.lit(feed)))))


def numbered_lines(pieces: DataFrame) -> DataFrame:
    """``(file_id, line_no, raw)``: a line's number is its place in its block after all lines of earlier blocks."""
    return number_read_rows(pieces, "file_id", "block", "place", "line_no").select("file_id", F.col("line_no").cast("int"), "raw")


def read_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Every '.csv' file below ``folder`` and its lines, in the layout of the landing tables.

    ``path`` is the path below the folder, ``received_at`` the time of the last
    change.  Empty files have no lines.  Files are told apart by their first
    bytes: those in UTF-16 are read a second time and cut at its line feeds.
    """
    found = list_exports(spark, folder)
    columns = {"file_id": pa.array(range(len(found)), pa.int64()), "path": pa.array([f[0] for f in found], pa.string()),
               "size_bytes": pa.array([f[2] for f in found], pa.int64()),
               "received_at": pa.array([f[3] for f in found], pa.timestamp("us", "UTC"))}
    files = spark.createDataFrame(pa.table(columns))
    filled = {i: f[1] for i, f in enumerate(found) if f[2]}
    if not filled:
        return files, spark.createDataFrame([], "file_id bigint, line_no int, raw binary")
    plain = _pieces(spark, filled, "")
    mark = F.hex(F.substring("raw", 1, 2))
    starts = plain.where("block = 0").groupBy("file_id").agg(F.min("place").alias("place"))
    marked = materialize(plain.where(mark.isin("FFFE", "FEFF")).join(starts, ["file_id", "place"]).select("file_id", mark.alias("mark")))
    parts = [plain.join(bounded(marked.select("file_id")), "file_id", "left_anti").select(plain.columns)]
    wide: dict[str, dict[int, str]] = {}
    for row in marked.collect():
        wide.setdefault(row.mark, {})[row.file_id] = filled[row.file_id]
    for order, addresses in wide.items():
        parts.append(_pieces(spark, addresses, order))
    lines = numbered_lines(parts[0])
    for part in parts[1:]:
        lines = lines.union(numbered_lines(part))
    return files, lines
