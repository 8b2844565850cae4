"""Streaming jobs over arriving detections.

Each job reads delivered detections as a file stream until nothing new is left, and
goes on from there when it is started again on the same output folder. What a
micro-batch writes is keyed by its batch id, so a batch repeated after a failure
overwrites its own output and nothing is lost or counted twice. Late rows are never
dropped: ``ingest_time`` decides which revision of a detection counts, whatever the
arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymesh.functions.spatial import DEFAULT_RADIUS
from skymesh.operators.boxjoin import box_join, nearest
from skymesh.plans.inputs import priors as prior_table
from skymesh.session import path_exists, work_dir
from skymesh.streaming.ingest import batch_latest, drain, follow_changes, follow_latest, latest_written, quarantine_invalid, read_detection_stream
from skymesh.streaming.regions import rematch_changed

MICROS_PER_DAY = 86_400_000_000


def detections_source(data_dir: str) -> str:
    """Stream source path of the delivered detections under ``data_dir``.

    A file stream needs a folder or a glob; the one-character class makes a
    glob that matches the table whether it is one Parquet file or a folder
    of part files.
    """
    return f"{data_dir.rstrip('/')}/detections.parque[t]"


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return (out_dir or work_dir(spark, name)).rstrip("/")


def utc_day(ts) -> F.Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def stream_ingest_detections(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    source: str | None = None,
) -> DataFrame:
    """Read detections as a stream and keep a table of the latest valid revision of
    each detection; rows without a valid position also go to ``<out_dir>/quarantine``.
    ``source`` (a folder of arriving Parquet files) defaults to the detections table of ``data_dir``."""
    out = _out(spark, out_dir, "stream-ingest")
    source = source or detections_source(data_dir)
    quarantine_invalid(spark, source, out, files_per_batch)
    return latest_written(spark, follow_latest(spark, source, out, files_per_batch))


COUNT_SCHEMA = "field_id int, ingest_day date, n bigint"


def stream_field_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    source: str | None = None,
) -> DataFrame:
    """Running count of clean detections per field and UTC ingest day.

    A detection counts once, in the day of its latest revision. Each batch writes what it
    adds to the counts and takes from them, one row per field and day; the
    counts are the sums of these rows.
    """
    out = _out(spark, out_dir, "stream-field-counts")

    def handle(changes: DataFrame, batch_id: int) -> None:
        sides = [
            changes.where(f"{old}is_valid").select(
                F.col(f"{old}field_id").alias("field_id"), utc_day(F.col(f"{old}ingest_time")).alias("ingest_day"), F.lit(n).cast("long").alias("n")
            )
            for old, n in (("", 1), ("old_", -1))
        ]
        added = sides[0].unionByName(sides[1]).groupBy("field_id", "ingest_day").agg(F.sum("n").alias("n"))
        added.where("n <> 0").write.mode("overwrite").parquet(f"{out}/counts/batch_id={batch_id}")

    columns = ["detection_id", "field_id", "ingest_time"]
    follow_changes(spark, source or detections_source(data_dir), out, files_per_batch, columns, handle)
    if not path_exists(spark, f"{out}/counts"):
        return spark.createDataFrame([], COUNT_SCHEMA)
    counts = spark.read.schema(COUNT_SCHEMA).parquet(f"{out}/counts")
    return counts.groupBy("field_id", "ingest_day").agg(F.sum("n").alias("n")).where("n > 0")


RESULT_SCHEMA = "detection_id bigint, ingest_time timestamp, is_valid boolean, cluster_id bigint, distance double"


def latest_results(results: DataFrame) -> DataFrame:
    """Per detection, the result of its latest revision, if that revision
    is valid."""
    rest = ["is_valid", "cluster_id", "distance"]
    r = results.groupBy("detection_id").agg(F.max(F.struct("ingest_time", *rest)).alias("_r"))
    return r.where(F.col("_r.is_valid")).select(
        "detection_id", F.col("_r.cluster_id").alias("cluster_id"), F.col("_r.distance").alias("distance")
    )


def stream_nearest_prior(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    radius: float = DEFAULT_RADIUS,
    source: str | None = None,
) -> DataFrame:
    """Tag each arriving detection with its nearest prior centroid inside
    the match box (null when there is none).

    Every batch appends one row per revision it brings, under its own batch
    folder; a later revision supersedes an earlier one when the results are
    read, and an invalid latest revision removes the detection.
    """
    out = _out(spark, out_dir, "stream-nearest-prior")
    centroids = prior_table(spark, data_dir).select("cluster_id", "ra", "decl")

    def handle(batch: DataFrame, batch_id: int) -> None:
        latest = batch_latest(batch).select("detection_id", "ingest_time", "is_valid", "ra", "decl")
        valid = latest.where(F.col("is_valid"))
        pairs = box_join(
            valid, centroids, radius, left_key="detection_id", right_key="cluster_id"
        )
        best = nearest(pairs, "detection_id", "cluster_id", count_as=None)
        rows = latest.join(best, "detection_id", "left").select(
            "detection_id",
            "ingest_time",
            "is_valid",
            F.when(F.col("is_valid"), F.col("cluster_id")).alias("cluster_id"),
            F.when(F.col("is_valid"), F.col("distance")).alias("distance"),
        )
        rows.write.mode("overwrite").parquet(f"{out}/results/batch_id={batch_id}")

    arriving = read_detection_stream(spark, source or detections_source(data_dir), files_per_batch)
    drain(arriving.writeStream.foreachBatch(handle), f"{out}/_checkpoint")
    if path_exists(spark, f"{out}/results"):
        results = spark.read.schema(RESULT_SCHEMA + ", batch_id long").parquet(f"{out}/results")
    else:
        results = spark.createDataFrame([], RESULT_SCHEMA)
    return latest_results(results)


MEMBER_SCHEMA = "detection_id bigint, cluster_id bigint, catalog_id int"
MEMBER_LOG_SCHEMA = "detection_id bigint, cluster_id bigint, catalog_id int, alive boolean, batch_id long"


def current_members(spark: SparkSession, log_path: str) -> DataFrame:
    """Memberships from the membership log: for each detection, the row of
    the latest batch that wrote it, unless that row removes it."""
    if not path_exists(spark, log_path):
        return spark.createDataFrame([], MEMBER_SCHEMA)
    log = spark.read.schema(MEMBER_LOG_SCHEMA).parquet(log_path)
    last = log.groupBy("detection_id").agg(
        F.max(F.struct("batch_id", "alive", "cluster_id", "catalog_id")).alias("_m")
    )
    return last.where(F.col("_m.alive")).select(
        "detection_id", F.col("_m.cluster_id").alias("cluster_id"), F.col("_m.catalog_id").alias("catalog_id")
    )


def stream_crossmatch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    radius: float = DEFAULT_RADIUS,
    source: str | None = None,
) -> DataFrame:
    """Keep the cross-match current while detections stream in.

    When a batch changes any clean detection, the sky regions it touches are matched again (see
    ``skymesh.streaming.regions``) and their memberships, plus removals of
    detections that left the clean table, are written to the membership log
    under the batch id. Once the stream is drained the members equal a cold
    cross-match of the clean table.
    """
    out = _out(spark, out_dir, "stream-crossmatch")
    log_path = f"{out}/memberships"
    columns = ["detection_id", "catalog_id", "ra", "decl", "ingest_time"]

    def handle(changes: DataFrame, batch_id: int) -> None:
        delta = rematch_changed(latest_written(spark, f"{out}/changes", columns), changes, radius, f"{out}/state/{batch_id:012d}")
        if delta is not None:
            delta.write.mode("overwrite").parquet(f"{log_path}/batch_id={batch_id}")

    follow_changes(spark, source or detections_source(data_dir), out, files_per_batch, columns, handle)
    return current_members(spark, log_path)
