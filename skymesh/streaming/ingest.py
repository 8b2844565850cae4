"""Structured Streaming over arriving detection files.

Detections land as Parquet files in a source folder. Each micro-batch writes the latest
revision of the detections it brings under its batch id; a later ``ingest_time`` replaces
a revision, copies and older revisions change nothing, and late rows are never dropped.
What earlier batches have written is the state, so it lies in files and not in the
executors' memory. Source positions are in the stream's checkpoint, and a batch only reads
what the batches before it wrote, so one that is repeated after a failure overwrites its own
output with the same rows.

A batch costs something whatever it brings: the tables it is compared with are read. So batches
are filled up to ``BATCH_SIZE`` with the files that have arrived, not cut by the number of files.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from skymesh.functions.spatial import valid_position
from skymesh.session import path_exists
from skymesh.sources.detections import CLEAN_COLUMNS, DETECTION_SCHEMA, invalid_reason, latest_revisions

#: Most bytes of new files in a batch, unless the number of files is given.
BATCH_SIZE = 2**30


def read_detection_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Detections arriving as Parquet files, read with the explicit schema."""
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_SIZE)
    return spark.readStream.schema(DETECTION_SCHEMA).option(*limit).parquet(source_dir)


def drain(writer: DataStreamWriter, checkpoint: str) -> None:
    """Run a stream until its source holds nothing new; ``checkpoint`` lets the next run go on from there."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def batch_latest(batch: DataFrame, columns: Sequence[str] = CLEAN_COLUMNS) -> DataFrame:
    """Latest revision per detection of a batch: ``columns`` and a validity flag."""
    need = [c for c in CLEAN_COLUMNS if c in columns or c in ("detection_id", "ingest_time", "ra", "decl")]
    latest = latest_revisions(batch, need)
    return latest.select(*columns, valid_position(F.col("ra"), F.col("decl")).alias("is_valid"))


def written_revisions(spark: SparkSession, path: str, columns: Sequence[str] = CLEAN_COLUMNS) -> DataFrame:
    """What the batches have written to ``path``: ``columns``, ``is_valid`` and ``batch_id``."""
    schema = T.StructType([DETECTION_SCHEMA[c] for c in columns]).add("is_valid", "boolean").add("batch_id", "long")
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def latest_written(spark: SparkSession, path: str, columns: Sequence[str] = CLEAN_COLUMNS) -> DataFrame:
    """The clean detections, from the revisions that all batches have written to ``path``."""
    latest = latest_revisions(written_revisions(spark, path, columns), [*columns, "is_valid"])
    return latest.where("is_valid").select(*columns)


def follow_changes(
    spark: SparkSession,
    source: str,
    out_dir: str,
    files_per_batch: int | None,
    columns: Sequence[str],
    handle: Callable[[DataFrame, int], None],
) -> str:
    """Write the detections whose latest revision a batch changes under ``<out_dir>/changes``
    until the source is drained, and pass them to ``handle`` with the batch id: ``columns`` and
    ``is_valid`` of the new revision, and with the prefix ``old_`` those of the replaced one
    (null for a new detection). Returns the folder of the changes.

    A batch is computed once; ``handle`` gets its written changes, which it may read often.
    """
    path = f"{out_dir}/changes"
    kept = [*columns, "is_valid"]

    def write(batch: DataFrame, batch_id: int) -> None:
        earlier = latest_revisions(written_revisions(spark, path, columns).where(F.col("batch_id") < batch_id), kept)
        known = earlier.select("detection_id", *[F.col(c).alias(f"old_{c}") for c in kept])
        changed = batch_latest(batch, columns).join(known, "detection_id", "left")
        changed = changed.where(F.col("old_ingest_time").isNull() | (F.col("ingest_time") > F.col("old_ingest_time")))
        target = f"{path}/batch_id={batch_id}"
        changed.write.mode("overwrite").parquet(target)
        handle(spark.read.parquet(target), batch_id)

    drain(read_detection_stream(spark, source, files_per_batch).writeStream.foreachBatch(write), f"{out_dir}/_checkpoint")
    return path


def follow_latest(spark: SparkSession, source: str, out_dir: str, files_per_batch: int | None = None) -> str:
    """Write the latest revision of each detection that a batch brings under
    ``<out_dir>/changes`` until the source is drained; returns that folder.

    For readers that don't ask which revision was replaced: no earlier batch is read.
    """
    path = f"{out_dir}/changes"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch_latest(batch).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    drain(read_detection_stream(spark, source, files_per_batch).writeStream.foreachBatch(write), f"{out_dir}/_checkpoint")
    return path


def quarantine_invalid(spark: SparkSession, source: str, out_dir: str, files_per_batch: int | None = None) -> None:
    """Copy every delivered row without a valid position to ``<out_dir>/quarantine``, with the reason."""
    rows = read_detection_stream(spark, source, files_per_batch).select(*CLEAN_COLUMNS, invalid_reason(F.col("ra"), F.col("decl")).alias("reason"))
    drain(rows.where("reason is not null").writeStream.format("parquet").option("path", f"{out_dir}/quarantine"), f"{out_dir}/_quarantine_checkpoint")
