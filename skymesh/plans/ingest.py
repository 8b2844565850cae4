"""Jobs on the delivered detections before any matching: loading and
cleaning, delivery audits, density and truth summaries, cheap estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skymesh.functions.spatial import cell_of, in_box
from skymesh.operators import matching
from skymesh.operators.boxjoin import box_join
from skymesh.plans.inputs import clean, detections, table
from skymesh.session import work_dir
from skymesh.sources import detections as det_source

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts) -> F.Column:
    """Calendar date (UTC) of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def load_detections(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate deliveries, keep the latest revision of each detection and
    write the clean table (``<out>/clean``) and the quarantine
    (``<out>/quarantine``, with a reason)."""
    out = (out_dir or work_dir(spark, "detections")).rstrip("/")
    return det_source.load_detections(spark, f"{data_dir.rstrip('/')}/detections.parquet", out)


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detection ids delivered in more than one row, with how many distinct
    versions (ingest times) they have."""
    d = detections(spark, data_dir).select("detection_id", "ingest_time")
    return (
        d.groupBy("detection_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("ingest_time").alias("n_versions"),
            F.min("ingest_time").alias("first_ingest"),
            F.max("ingest_time").alias("last_ingest"),
        )
        .where(F.col("n_rows") > 1)
    )


def late_arrivals(spark: SparkSession, data_dir: str, late_days: int = 30) -> DataFrame:
    """Per catalog and observing month (UTC): clean detections, those
    delivered more than ``late_days`` after observation, and the longest
    delay in days."""
    c = clean(spark, data_dir, "catalog_id", "obs_time", "ingest_time")
    delay = F.unix_micros(F.col("ingest_time")) - F.unix_micros(F.col("obs_time"))
    return (
        c.select("catalog_id", F.trunc(utc_date(F.col("obs_time")), "month").alias("obs_month"), delay.alias("_d"))
        .groupBy("catalog_id", "obs_month")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("_d") > F.lit(late_days * MICROS_PER_DAY)).alias("n_late"),
            (F.max("_d") / F.lit(float(MICROS_PER_DAY))).alias("max_delay_days"),
        )
    )


def field_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean detections per survey field and catalog, with the field's kind
    and name and the share of the catalog's detections."""
    per = clean(spark, data_dir, "field_id", "catalog_id").groupBy("field_id", "catalog_id").agg(F.count(F.lit(1)).alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("catalog_id"))
    fields = table(spark, data_dir, "sky_fields").select("field_id", "kind", "name")
    return per.join(fields, "field_id", "left").select(
        "field_id", "catalog_id", "kind", "name", "n", share.alias("share")
    )


def true_size_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truth objects whose delivered detections disagree with a stated
    true size."""
    c = clean(spark, data_dir, "object_id", "true_size").where(F.col("object_id").isNotNull())
    agg = c.groupBy("object_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("true_size").alias("min_true_size"),
        F.max("true_size").alias("max_true_size"),
    )
    n = F.col("n_rows")
    return agg.where(
        F.col("min_true_size").isNotNull()
        & ((F.col("min_true_size") != n) | (F.col("max_true_size") != n))
    )


def catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogs present in the clean detections with their sizes and names."""
    per = clean(spark, data_dir, "catalog_id").groupBy("catalog_id").agg(F.count(F.lit(1)).alias("n_detections"))
    names = table(spark, data_dir, "survey_catalogs").select("catalog_id", "name")
    return per.join(names, "catalog_id", "left").select("catalog_id", "name", "n_detections")


def truth_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean position and detection count of every truth object."""
    c = clean(spark, data_dir, "object_id", "catalog_id", "ra", "decl").where(F.col("object_id").isNotNull())
    return c.groupBy("object_id").agg(
        F.avg("ra").alias("ra"),
        F.avg("decl").alias("decl"),
        F.count(F.lit(1)).alias("n_detections"),
        F.count_distinct("catalog_id").alias("n_catalogs"),
    )


def select_catalog(spark: SparkSession, data_dir: str, catalog_id: int = 3) -> DataFrame:
    """One catalog's clean detections."""
    return matching.select_catalog(clean(spark, data_dir, "detection_id", "catalog_id", "ra", "decl"), catalog_id)


def crowded_cells(spark: SparkSession, data_dir: str, top: int = 100, cells_per_degree: int = 256) -> DataFrame:
    """The ``top`` densest match-grid cells (a top-k report)."""
    w = 1.0 / cells_per_degree
    c = clean(spark, data_dir, "catalog_id", "ra", "decl").select(
        cell_of(F.col("ra"), w).alias("cell_ra"), cell_of(F.col("decl"), w).alias("cell_decl"), "catalog_id"
    )
    per = c.groupBy("cell_ra", "cell_decl").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("catalog_id").alias("n_catalogs")
    )
    return per.orderBy(F.desc("n"), "cell_ra", "cell_decl").limit(top)


def approx_distinct_objects(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct truth objects per catalog."""
    c = clean(spark, data_dir, "catalog_id", "object_id").where(F.col("object_id").isNotNull())
    return c.groupBy("catalog_id").agg(
        F.approx_count_distinct("object_id", rsd).alias("est_objects"), F.count(F.lit(1)).alias("n_rows")
    )


def estimate_candidate_pairs(
    spark: SparkSession, data_dir: str, radii=(0.001, 0.003, 0.01), left_catalog: int = 2, right_catalog: int = 1
) -> DataFrame:
    """Candidate-pair counts between two catalogs for several match radii.

    One grid join at the largest radius, whose pairs are counted for every
    radius and not kept, so the counts are exact.
    """
    c = clean(spark, data_dir, "detection_id", "catalog_id", "ra", "decl")
    left = c.where(F.col("catalog_id") == left_catalog)
    right = c.where(F.col("catalog_id") == right_catalog)
    pairs = box_join(left, right, max(radii), left_key="detection_id", right_key="detection_id", right_as="seed_id")
    counts = [
        F.struct(F.lit(float(r)).alias("radius"), F.count_if(in_box(F.col("dra"), F.col("ddecl"), r)).alias("est_pairs"))
        for r in radii
    ]
    return pairs.agg(F.array(*counts).alias("c")).select(F.inline("c"))


# Plain SQL stating what the jobs above return, over views named after the
# tables; used to check the jobs on small data.

LOAD_DETECTIONS_SQL = det_source.CLEAN_DETECTIONS_SQL

DUPLICATE_DELIVERIES_SQL = """
SELECT detection_id, count(*) AS n_rows, count(DISTINCT ingest_time) AS n_versions,
       min(ingest_time) AS first_ingest, max(ingest_time) AS last_ingest
FROM detections GROUP BY detection_id HAVING count(*) > 1
"""

LATE_ARRIVALS_SQL = det_source.over_clean("""
SELECT catalog_id,
       CAST(date_trunc('month', CAST(epoch_us(obs_time) // 86400000000 AS INTEGER) * INTERVAL 1 DAY + DATE '1970-01-01') AS DATE) AS obs_month,
       count(*) AS n,
       count(*) FILTER (WHERE epoch_us(ingest_time) - epoch_us(obs_time) > 30 * 86400000000) AS n_late,
       max(epoch_us(ingest_time) - epoch_us(obs_time)) / 86400000000.0 AS max_delay_days
FROM clean GROUP BY 1, 2
""")

FIELD_DENSITY_SQL = det_source.over_clean("""
SELECT c.field_id, c.catalog_id, f.kind, f.name, c.n,
       c.n / sum(c.n) OVER (PARTITION BY c.catalog_id) AS share
FROM (SELECT field_id, catalog_id, count(*) AS n FROM clean GROUP BY 1, 2) AS c
LEFT JOIN sky_fields AS f ON f.field_id = c.field_id
""")

TRUE_SIZE_MISMATCH_SQL = det_source.over_clean("""
SELECT object_id, count(*) AS n_rows, min(true_size) AS min_true_size, max(true_size) AS max_true_size
FROM clean WHERE object_id IS NOT NULL GROUP BY object_id
HAVING min(true_size) <> count(*) OR max(true_size) <> count(*)
""")

CATALOG_SUMMARY_SQL = det_source.over_clean("""
SELECT c.catalog_id, s.name, c.n_detections
FROM (SELECT catalog_id, count(*) AS n_detections FROM clean GROUP BY 1) AS c
LEFT JOIN survey_catalogs AS s ON s.catalog_id = c.catalog_id
""")

TRUTH_CENTROIDS_SQL = det_source.over_clean("""
SELECT object_id, avg(ra) AS ra, avg(decl) AS decl, count(*) AS n_detections,
       count(DISTINCT catalog_id) AS n_catalogs
FROM clean WHERE object_id IS NOT NULL GROUP BY object_id
""")

SELECT_CATALOG_SQL = det_source.over_clean("""
SELECT detection_id, catalog_id, ra, decl FROM clean WHERE catalog_id = 3
""")

CROWDED_CELLS_SQL = det_source.over_clean("""
SELECT CAST(floor(ra * 256) AS BIGINT) AS cell_ra, CAST(floor(decl * 256) AS BIGINT) AS cell_decl,
       count(*) AS n, count(DISTINCT catalog_id) AS n_catalogs
FROM clean GROUP BY 1, 2 ORDER BY n DESC, cell_ra, cell_decl LIMIT 100
""")

ESTIMATE_CANDIDATE_PAIRS_SQL = det_source.over_clean("""
, radii(radius) AS (VALUES (CAST(0.001 AS DOUBLE)), (CAST(0.003 AS DOUBLE)), (CAST(0.01 AS DOUBLE)))
SELECT radius,
       (SELECT count(*) FROM clean AS a JOIN clean AS b
          ON a.catalog_id = 2 AND b.catalog_id = 1
         AND abs(a.ra - b.ra) <= radius AND abs(a.decl - b.decl) <= radius) AS est_pairs
FROM radii
""")
