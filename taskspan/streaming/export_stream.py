"""Continuous ingest of raw export files landing in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from taskspan.sources import raw_exports as R


def export_files_stream(spark: SparkSession, root: str, export_folder: str, output: str, checkpoint: str,
                        max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Ingest each newly landed ``*.csv`` file directly in ``root/export_folder`` exactly once.

    The file source lists only the folder's own ``*.csv`` files (no
    subfolders, no ``.tmp`` or README) and records processed files in the
    checkpoint.  Files are read in blocks, so a large one is shared among tasks.
    Each micro-batch writes its lines, its cleaned rows and its quarantine
    under folders named by the batch id, so a replayed batch overwrites its
    own output instead of adding to it.  ``file_name`` is the path relative
    to ``root``.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n").option("pathGlobFilter", "*.csv")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    levels = len([part for part in export_folder.split("/") if part]) + 1
    files = reader.load(f"{root.rstrip('/')}/{export_folder}").select(
        R.named_path(levels).alias("file_name"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))

    def ingest(batch: DataFrame, batch_id: int) -> None:
        lines = R.number_lines(batch, f"{output}/lines/batch={batch_id}")
        R.ingest_exports(lines, export_folder).write.mode("overwrite").parquet(f"{output}/picks/batch={batch_id}")
        R.quarantine(lines, export_folder).write.mode("overwrite").parquet(f"{output}/quarantine/batch={batch_id}")

    w = files.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()
