"""Reading inputs, materialising results and joining bounded side tables.

Results that several later steps reuse are cut from their lineage by writing
them as Parquet tables under the session's ``spark.checkpoint.dir``, a folder
every executor can reach.  A lost executor then costs a re-read, not a
recomputation of the whole ledger.
"""

from __future__ import annotations

import tempfile
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A side table is broadcast only when a count shows it has at most this many
# rows; larger ones take a shuffle join, where adaptive execution splits skewed
# partitions.  Side tables here have one row per company, label, file or
# request, a few hundred bytes each.
BROADCAST_ROW_LIMIT = 200_000


# Folders made for local applications that name none.
_local_dirs: dict[str, str] = {}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table named ``name`` inside ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required.  A local session (one machine, as
    in tests) without it gets a fresh folder, the same one for the whole
    application.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
        application = spark.sparkContext.applicationId
        if application not in _local_dirs:
            _local_dirs[application] = tempfile.mkdtemp(prefix="ledgerspark-")
        folder = _local_dirs[application]
    return folder.rstrip("/")


# Attribute marking a DataFrame that is already a stored table.
MATERIALIZED = "_ledgerspark_stored"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once as a Parquet table in the shared folder and read
    it back: the lineage is cut, and the columnar copy gives the planner
    real sizes for later joins."""
    if getattr(df, MATERIALIZED, False):
        return df
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/stages/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    stored = spark.read.parquet(path)
    setattr(stored, MATERIALIZED, True)
    return stored


def write_table(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet table under the shared folder and read it back."""
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/tables/{name}-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


# Attribute holding the row count of a stored table, counted once.
ROW_COUNT = "_ledgerspark_rows"


def bounded(small: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Materialise a derived side table and mark it for broadcast if a count
    proves it small; otherwise return it for a shuffle join.  The count of a
    stored table is kept with it, so joining it again costs no second job."""
    small = materialize(small)
    rows = getattr(small, ROW_COUNT, None)
    if rows is None:
        rows = small.count()
        setattr(small, ROW_COUNT, rows)
    if rows <= max_rows:
        return F.broadcast(small)
    return small


def local_rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A DataFrame of text rows that the driver holds, made without Python workers."""
    names = [field.split()[0] for field in schema.split(",")]
    columns = [pa.array([row[i] for row in rows], pa.string()) for i in range(len(names))]
    return spark.createDataFrame(pa.table(columns, names=names)).coalesce(1)


def small_table(rows: DataFrame) -> DataFrame:
    """``rows``, known to be few, computed once and ready to be joined without another count."""
    found = rows.toArrow()
    table = rows.sparkSession.createDataFrame(found, rows.schema)
    setattr(table, MATERIALIZED, True)
    setattr(table, ROW_COUNT, found.num_rows)
    return table


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join a large table with a derived side table of checked size."""
    return big.join(bounded(small, max_rows), on, how)


# Rows that one task sorts or gathers at a time.  Adaptive execution joins partitions by their
# compressed size, which can be many times smaller than the rows in memory, and then they spill.
ROWS_PER_TASK = 250_000


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df``, which has about ``rows`` rows, hashed on ``keys`` into partitions that fit in a task's memory."""
    parts = -(-rows // ROWS_PER_TASK)
    if parts > df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(parts, *keys)
    return df.repartition(*keys)


def list_children(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Names of the entries directly under ``folder`` starting with ``prefix``
    (empty when the folder does not exist)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(root)
                  if s.getPath().getName().startswith(prefix))
