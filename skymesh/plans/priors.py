"""Jobs that relate clean detections to stored prior centroids: range and
nearest joins, one-to-one assignment, warm-start matching and its audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skymesh.functions.spatial import DEFAULT_RADIUS, planar_distance
from skymesh.operators.assign import assign_exclusive as assign_pairs
from skymesh.operators.boxjoin import box_join as grid_box_join
from skymesh.operators.boxjoin import nearest
from skymesh.operators.matching import match_catalogs, refine_clusters
from skymesh.operators.summaries import mates_agreement
from skymesh.plans.crossmatch import RECORD_COLUMNS
from skymesh.plans.inputs import clean, priors
from skymesh.session import Scratch, work_dir
from skymesh.sources.detections import over_clean


def prior_pairs(spark: SparkSession, data_dir: str, radius: float = DEFAULT_RADIUS, wrap_ra: bool = False) -> DataFrame:
    """(detection_id, cluster_id, distance) for every clean detection and
    prior centroid within the match box. The prior centroids are the
    exploded side of the grid join."""
    d = clean(spark, data_dir, "detection_id", "ra", "decl")
    p = priors(spark, data_dir).select("cluster_id", "ra", "decl")
    pairs = grid_box_join(p, d, radius, left_key="cluster_id", right_key="detection_id", wrap_ra=wrap_ra)
    return pairs.select("detection_id", "cluster_id", "distance")


def box_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every prior centroid within the match box of each clean detection."""
    return prior_pairs(spark, data_dir)


def box_join_wrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The match-box join with RA wrapped at 0/360."""
    return prior_pairs(spark, data_dir, wrap_ra=True)


def nearest_prior_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest prior centroid in the box of each detection, ties to the
    smaller cluster id, with the number of candidates."""
    return nearest(prior_pairs(spark, data_dir), "detection_id", "cluster_id")


def unmatched_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean detections with no prior centroid in their box."""
    c = clean(spark, data_dir, "detection_id", "catalog_id", "ra", "decl")
    return c.join(prior_pairs(spark, data_dir).select("detection_id"), "detection_id", "left_anti")


def stale_prior_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prior centroids with no clean detection in their box."""
    p = priors(spark, data_dir).select("cluster_id", "run_id", "ra", "decl")
    return p.join(prior_pairs(spark, data_dir).select("cluster_id"), "cluster_id", "left_anti")


def assign_exclusive(spark: SparkSession, data_dir: str, catalog_id: int = 2) -> DataFrame:
    """Greedy one-to-one assignment of one catalog's detections to prior
    centroids, closest pairs first."""
    c = clean(spark, data_dir, "detection_id", "catalog_id", "ra", "decl").where(
        F.col("catalog_id") == catalog_id
    ).select("detection_id", "ra", "decl")
    p = priors(spark, data_dir).select("cluster_id", "ra", "decl")
    pairs = grid_box_join(p, c, DEFAULT_RADIUS, left_key="cluster_id", right_key="detection_id")
    acc = assign_pairs(pairs, "detection_id", "cluster_id", scratch=Scratch(spark, "assign"))
    return acc.select("detection_id", "cluster_id", "distance")


def nearest_same_catalog(spark: SparkSession, data_dir: str, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """For each clean detection, its nearest other detection of the same
    catalog in the match box (ties to the smaller id), with the count."""
    c = clean(spark, data_dir, "detection_id", "catalog_id", "ra", "decl")
    pairs = grid_box_join(
        c, c, radius, left_key="detection_id", right_key="detection_id", right_as="neighbour_id", by=("catalog_id",)
    ).where(F.col("detection_id") != F.col("neighbour_id"))
    return nearest(pairs, "detection_id", "neighbour_id", count_as="n_neighbours")


def refine(spark: SparkSession, data_dir: str, state_dir: str | None = None):
    recs = clean(spark, data_dir, *RECORD_COLUMNS)
    p = priors(spark, data_dir).select("cluster_id", "ra", "decl")
    return refine_clusters(recs, p, state_dir=state_dir)


def refine_from_prior(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Warm-start cross-match from the prior centroids; writes the members
    (``<out>/members``) and the surviving centroids (``<out>/centroids``)."""
    out = (out_dir or work_dir(spark, "refine")).rstrip("/")
    members, centroids = refine(spark, data_dir, state_dir=f"{out}/state")
    members.select("detection_id", "cluster_id", "prior_id").write.mode("overwrite").parquet(f"{out}/members")
    centroids.write.mode("overwrite").parquet(f"{out}/centroids")
    return spark.read.parquet(f"{out}/members")


def prior_centroid_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each prior cluster that kept members moved in the warm pass."""
    _, centroids = refine(spark, data_dir)
    p = priors(spark, data_dir).select(
        F.col("cluster_id").alias("prior_id"), F.col("ra").alias("_pra"), F.col("decl").alias("_pdecl")
    )
    j = centroids.where(F.col("prior_id").isNotNull()).join(p, "prior_id")
    drift = planar_distance(F.col("ra") - F.col("_pra"), F.col("decl") - F.col("_pdecl"))
    return j.select("prior_id", "n_members", "ra", "decl", drift.alias("drift"))


def match_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog, detections whose cluster mates are the same in the cold
    cross-match and in the warm-start result."""
    recs = clean(spark, data_dir, *RECORD_COLUMNS)
    cold = match_catalogs(recs)
    warm, _ = refine(spark, data_dir)
    return mates_agreement(cold, warm)


# Plain SQL stating what the jobs above return, over views named after the
# tables; the box is written as a plain predicate so it shares nothing with
# the grid join.

_PRIOR_PAIRS = """
pairs AS (
  SELECT d.detection_id, p.cluster_id,
         sqrt((d.ra - p.ra) * (d.ra - p.ra) + (d.decl - p.decl) * (d.decl - p.decl)) AS distance
  FROM clean AS d JOIN prior_centroids AS p
    ON abs(d.ra - p.ra) <= CAST(0.003 AS DOUBLE) AND abs(d.decl - p.decl) <= CAST(0.003 AS DOUBLE)
)"""

BOX_JOIN_SQL = over_clean(f", {_PRIOR_PAIRS}\nSELECT detection_id, cluster_id, distance FROM pairs")

BOX_JOIN_WRAP_SQL = over_clean("""
, w AS (
  SELECT d.detection_id, p.cluster_id,
         ((((d.ra - p.ra + 180) % 360) + 360) % 360) - 180 AS dra, d.decl - p.decl AS ddecl
  FROM clean AS d JOIN prior_centroids AS p ON abs(d.decl - p.decl) <= CAST(0.003 AS DOUBLE)
)
SELECT detection_id, cluster_id, sqrt(dra * dra + ddecl * ddecl) AS distance
FROM w WHERE abs(dra) <= CAST(0.003 AS DOUBLE)
""")

NEAREST_PRIOR_CENTROID_SQL = over_clean(f""", {_PRIOR_PAIRS}
SELECT detection_id, cluster_id, distance, n_candidates FROM (
  SELECT *, row_number() OVER (PARTITION BY detection_id ORDER BY distance, cluster_id) AS k,
         count(*) OVER (PARTITION BY detection_id) AS n_candidates
  FROM pairs
) AS r WHERE k = 1
""")

UNMATCHED_DETECTIONS_SQL = over_clean(f""", {_PRIOR_PAIRS}
SELECT detection_id, catalog_id, ra, decl FROM clean
WHERE detection_id NOT IN (SELECT detection_id FROM pairs)
""")

STALE_PRIOR_CENTROIDS_SQL = over_clean(f""", {_PRIOR_PAIRS}
SELECT cluster_id, run_id, ra, decl FROM prior_centroids
WHERE cluster_id NOT IN (SELECT cluster_id FROM pairs)
""")

NEAREST_SAME_CATALOG_SQL = over_clean("""
, pairs AS (
  SELECT a.detection_id, b.detection_id AS neighbour_id,
         sqrt((a.ra - b.ra) * (a.ra - b.ra) + (a.decl - b.decl) * (a.decl - b.decl)) AS distance
  FROM clean AS a JOIN clean AS b
    ON a.catalog_id = b.catalog_id AND a.detection_id <> b.detection_id
   AND abs(a.ra - b.ra) <= CAST(0.003 AS DOUBLE) AND abs(a.decl - b.decl) <= CAST(0.003 AS DOUBLE)
)
SELECT detection_id, neighbour_id, distance, n_neighbours FROM (
  SELECT *, row_number() OVER (PARTITION BY detection_id ORDER BY distance, neighbour_id) AS k,
         count(*) OVER (PARTITION BY detection_id) AS n_neighbours
  FROM pairs
) AS r WHERE k = 1
""")
