"""Reading the survey tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skymesh.sources.detections import clean_detections, read_detections


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered detections, read with the explicit schema."""
    return read_detections(spark, f"{data_dir.rstrip('/')}/detections.parquet")


def clean(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Clean detections: latest valid revision of each detection_id, with
    only ``columns`` (all clean columns when none are named), so the scan
    and the revision collapse carry nothing else."""
    return clean_detections(detections(spark, data_dir), columns or None)


def priors(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "prior_centroids")
