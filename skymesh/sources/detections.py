"""Delivered detections: typed reading, revision collapse and validation.

Deliveries repeat rows (exact copies) and re-deliver revised rows under the
same ``detection_id`` with a later ``ingest_time``. The clean table keeps the
latest revision of each detection and only if its position is valid; the rest
goes to a quarantine table with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from skymesh.functions.spatial import valid_position

DETECTION_SCHEMA = T.StructType(
    [
        T.StructField("detection_id", T.LongType()),
        T.StructField("catalog_id", T.IntegerType()),
        T.StructField("object_id", T.LongType()),
        T.StructField("ra", T.DoubleType()),
        T.StructField("decl", T.DoubleType()),
        T.StructField("field_id", T.IntegerType()),
        T.StructField("mag", T.DoubleType()),
        T.StructField("mag_err", T.DoubleType()),
        T.StructField("flags", T.IntegerType()),
        T.StructField("source_name", T.StringType()),
        T.StructField("obs_time", T.TimestampType()),
        T.StructField("ingest_time", T.TimestampType()),
        T.StructField("true_size", T.IntegerType()),
        T.StructField("remarks", T.StringType()),
    ]
)

CLEAN_COLUMNS = [
    "detection_id",
    "catalog_id",
    "object_id",
    "ra",
    "decl",
    "field_id",
    "mag",
    "flags",
    "obs_time",
    "ingest_time",
    "true_size",
]
"""Columns of the clean detections table, in order."""


def read_detections(spark: SparkSession, path: str) -> DataFrame:
    """Read delivered detections (Parquet) with the explicit schema."""
    return spark.read.schema(DETECTION_SCHEMA).parquet(path)


def invalid_reason(ra, decl):
    """Short code for the first failed position rule, null when valid."""
    return (
        F.when(ra.isNull(), "null_ra")
        .when(decl.isNull(), "null_decl")
        .when(F.isnan(ra), "nan_ra")
        .when(F.isnan(decl), "nan_decl")
        .when((ra < 0.0) | (ra >= 360.0), "ra_out_of_range")
        .when((decl < -90.0) | (decl > 90.0), "decl_out_of_range")
    )


def latest_revisions(detections: DataFrame, columns=CLEAN_COLUMNS) -> DataFrame:
    """One row per detection_id: the row with the latest ingest_time.

    Rows equal in (detection_id, ingest_time) are identical, so it doesn't
    matter which of them gives a column. Each column is kept by its own
    ``max_by``, which hash aggregation can do: a detection delivered very many
    times collapses inside each map task, without a sort before the shuffle.
    """
    rest = [c for c in columns if c not in ("detection_id", "ingest_time")]
    latest = detections.groupBy("detection_id").agg(
        F.max("ingest_time").alias("ingest_time"), *[F.max_by(c, "ingest_time").alias(c) for c in rest]
    )
    return latest.select(*columns)


def clean_detections(detections: DataFrame, columns=None) -> DataFrame:
    """Latest valid revision of each detection, with the clean columns (or
    only ``columns``). The revision collapse carries just the requested
    columns plus the position it validates."""
    columns = list(columns or CLEAN_COLUMNS)
    need = [c for c in CLEAN_COLUMNS if c in columns or c in ("detection_id", "ingest_time", "ra", "decl")]
    latest = latest_revisions(detections, need)
    return latest.where(valid_position(F.col("ra"), F.col("decl"))).select(*columns)


def quarantined_detections(detections: DataFrame) -> DataFrame:
    """Latest revisions whose position is invalid, with ``reason``."""
    latest = latest_revisions(detections)
    return latest.withColumn(
        "reason", invalid_reason(F.col("ra"), F.col("decl"))
    ).where(F.col("reason").isNotNull())


def load_detections(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Write ``out_dir/clean`` and ``out_dir/quarantine`` from the delivered
    detections at ``source``; return the clean table as written.

    The latest revisions are computed once, kept while both tables are
    written and split by the validity test, so the two tables cover every
    detection_id exactly once.
    """
    latest = latest_revisions(read_detections(spark, source))
    tagged = latest.withColumn("reason", invalid_reason(F.col("ra"), F.col("decl")))
    out = out_dir.rstrip("/")
    tagged = tagged.persist(StorageLevel.MEMORY_AND_DISK)
    tagged.where(F.col("reason").isNull()).select(*CLEAN_COLUMNS).write.mode(
        "overwrite"
    ).parquet(f"{out}/clean")
    tagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
        f"{out}/quarantine"
    )
    tagged.unpersist()
    return spark.read.parquet(f"{out}/clean")


CLEAN_DETECTIONS_SQL = """
SELECT detection_id, catalog_id, object_id, ra, decl, field_id, mag, flags,
       obs_time, ingest_time, true_size
FROM (
  SELECT *, row_number() OVER (PARTITION BY detection_id ORDER BY ingest_time DESC) AS rev
  FROM detections
) AS d
WHERE rev = 1
  AND ra IS NOT NULL AND decl IS NOT NULL AND NOT isnan(ra)
  AND ra >= 0 AND ra < 360 AND decl >= -90 AND decl <= 90
"""
"""Plain SQL for the clean detections table over a ``detections`` view:
the latest revision of each detection, kept when its position is valid."""


def over_clean(body: str) -> str:
    """``body`` with the clean detections available as the view ``clean``."""
    return f"WITH clean AS ({CLEAN_DETECTIONS_SQL})\n{body}"
