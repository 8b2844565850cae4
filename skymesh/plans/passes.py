"""Multi-pass cross-match jobs over the clean detections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skymesh.operators import passes
from skymesh.plans.crossmatch import RECORD_COLUMNS
from skymesh.plans.inputs import clean


def match_epochs(spark: SparkSession, data_dir: str, epochs: int = 3, state_dir: str | None = None) -> DataFrame:
    """Exactly ``epochs`` passes, each warm-started from the last one's
    centroids; every pass's state is kept so a stopped run resumes."""
    recs = clean(spark, data_dir, *RECORD_COLUMNS)
    return passes.match_epochs(recs, epochs, state_dir=state_dir).select("detection_id", "cluster_id")


def match_until_stable(spark: SparkSession, data_dir: str, max_epochs: int = 20) -> DataFrame:
    """Passes until the number of clusters stops changing, at most
    ``max_epochs``."""
    recs = clean(spark, data_dir, *RECORD_COLUMNS)
    return passes.match_until_stable(recs, max_epochs).select("detection_id", "cluster_id", "passes")
