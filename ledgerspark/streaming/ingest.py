"""Staging landing files continuously as they arrive.

Arrivals are a stream of ``landing_files`` rows (one per file, in arrival
order); their bytes are looked up in ``landing_lines``.  Each micro-batch
runs the batch ingest on the files it received and writes the staged lines
and read errors into a folder named by the batch id, so a batch replayed
after a restart overwrites its own output: no file is lost or staged twice.
Of files that arrive under one path, the one received last counts.
The stream's checkpoint records which arrivals were processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources.landing import LEDGER_FIELDS, STAGED_LAYOUT, latest_files, ledger_ingest
from ..tables import join_small

STAGED_SCHEMA = ", ".join(["source_file string, line_no int, loaded_at timestamp", *(f"{c} string" for c in LEDGER_FIELDS)])


def ingest_batch(files: DataFrame, lines: DataFrame, out_dir: str, batch_id: int) -> None:
    """Stage one micro-batch of arrived files."""
    arrived_lines = lines.join(files.select("file_id"), "file_id", "left_semi")
    staged, errors = ledger_ingest(files, arrived_lines)
    staged.write.mode("overwrite").parquet(f"{out_dir}/staged/batch={batch_id:012d}")
    errors.write.mode("overwrite").parquet(f"{out_dir}/errors/batch={batch_id:012d}")
    latest_files(files).write.mode("overwrite").parquet(f"{out_dir}/files/batch={batch_id:012d}")


def start_ingest_stream(arrivals: DataFrame, lines: DataFrame, out_dir: str,
                        checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Stage every arriving file under ``out_dir`` (``staged`` and ``errors``)."""
    writer = (arrivals.writeStream
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda df, batch_id: ingest_batch(df, lines, out_dir, batch_id)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def staged_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """All lines staged so far by the ingest stream."""
    arrived = spark.read.schema("file_id bigint, path string, received_at timestamp, batch string").parquet(f"{out_dir}/files")
    last = arrived.groupBy(F.col("path").alias("source_file")).agg(F.max(F.struct("received_at", "file_id", "batch")).alias("last"))
    staged = spark.read.schema(f"{STAGED_SCHEMA}, batch string").parquet(f"{out_dir}/staged")
    return join_small(staged, last.select("source_file", "last.batch"), ["source_file", "batch"]).select(*STAGED_LAYOUT)
