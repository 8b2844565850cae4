"""The zoned job and its parts: RA zones from a cut file, per-zone matching,
boundary flags, influence spreading, boundary rematching, per-label scoring,
and audits of how well a cut file balances and splits the sky."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skymesh.functions.ordering import global_row_number
from skymesh.functions.spatial import DEFAULT_EPS, DEFAULT_RADIUS
from skymesh.functions.zones import count_leading, zone_id_of, zone_label
from skymesh.operators import quality, summaries, zones
from skymesh.operators.boxjoin import box_join
from skymesh.operators.passes import run_passes
from skymesh.plans.crossmatch import RECORD_COLUMNS, crossmatch, memberships
from skymesh.plans.inputs import clean, table
from skymesh.session import Scratch, work_dir
from skymesh.sources import catalog_text
from skymesh.sources.cuts import DEFAULT_CUT_SET, cut_values, read_cut_file, read_cut_points
from skymesh.sources.detections import over_clean
from skymesh.sources.sinks import write_report


def cuts_of(spark: SparkSession, data_dir: str, cut_set: str = DEFAULT_CUT_SET) -> list[float]:
    return cut_values(read_cut_points(table(spark, data_dir, "cut_points"), cut_set))


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(spark, data_dir, *RECORD_COLUMNS)


def assign_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone id and label of each clean detection for the 'quarters' cuts."""
    z = zones.assign_zones(records(spark, data_dir), cuts_of(spark, data_dir))
    return z.select("detection_id", "zone_id", "label")


def label_boundaries(spark: SparkSession, data_dir: str, cut_set: str = DEFAULT_CUT_SET) -> DataFrame:
    """Boundary strip labels of a cut set; fails when it has no cuts."""
    return zones.label_boundaries(read_cut_points(table(spark, data_dir, "cut_points"), cut_set))


def flag_boundary_records(spark: SparkSession, data_dir: str, eps: float = DEFAULT_EPS) -> DataFrame:
    f = zones.flag_boundary_records(records(spark, data_dir), cuts_of(spark, data_dir), eps)
    return f.select("detection_id", "zone_id", "is_boundary", "label")


def _zone_members(spark, data_dir):
    return zones.match_zones(records(spark, data_dir), cuts_of(spark, data_dir))


def match_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-match each RA zone on its own."""
    return _zone_members(spark, data_dir).select("detection_id", "zone_id", "cluster_id", "catalog_id")


def _stored_zone_members(spark, data_dir):
    """Zone members for jobs that read them several times."""
    return Scratch(spark, "zone-members").save(_zone_members(spark, data_dir), "members")


def _boundary_clusters(spark, data_dir, members, eps=DEFAULT_EPS):
    brec = zones.flag_boundary_records(members.drop("zone_id"), cuts_of(spark, data_dir), eps)
    return zones.flag_boundary_clusters(members, brec, eps)


def flag_boundary_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone clusters with their centroid and boundary flag and label."""
    return _boundary_clusters(spark, data_dir, _stored_zone_members(spark, data_dir))


def spread_influence(spark: SparkSession, data_dir: str, transitive: bool = True) -> DataFrame:
    """Boundary flags and labels passed from flagged clusters to their
    members and, transitively, to clusters near those members."""
    m = _stored_zone_members(spark, data_dir)
    cl = _boundary_clusters(spark, data_dir, m)
    return zones.spread_influence(m, cl, transitive=transitive).select(
        "detection_id", "cluster_id", "zone_id", "is_boundary", "label"
    )


def rematch_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged clusters dissolved and matched again per boundary label for
    two passes, united with the interior clusters."""
    m = _stored_zone_members(spark, data_dir)
    cl = _boundary_clusters(spark, data_dir, m)
    spread = zones.spread_influence(m, cl)
    return zones.rematch_boundaries(spread).select(
        "detection_id", "catalog_id", "cluster_id", "zone_id", "is_boundary", "label"
    )


def quality_by_label(members: DataFrame, key: str = "detection_id") -> DataFrame:
    """Correct, wrong and total judged clusters per label (``members``
    carry a ``label`` per cluster)."""
    j = quality.judge_clusters(members, key).join(
        members.groupBy("cluster_id").agg(F.min("label").alias("label")), "cluster_id"
    )
    return (
        j.where(F.col("verdict") != "unknown")
        .groupBy("label")
        .agg(F.count_if(F.col("verdict") == "correct").alias("correct"), F.count(F.lit(1)).alias("total"))
        .select("label", "correct", (F.col("total") - F.col("correct")).alias("wrong"), "total")
    )


def zone_quality(members: DataFrame, cuts: list[float]) -> DataFrame:
    """Correct, wrong and total clusters per zone of the centroid."""
    cent = members.groupBy("cluster_id").agg(F.avg("ra").alias("_cra"))
    return quality_by_label(members.join(cent, "cluster_id").withColumn("label", zone_label(zone_id_of(F.col("_cra"), cuts))))


def quality_by_zone(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, members_path: str | None = None
) -> DataFrame:
    """Correct, wrong and total clusters per zone of the centroid; writes the
    report as ';'-separated text with a header and prints the precision."""
    report = zone_quality(memberships(spark, data_dir, members_path), cuts_of(spark, data_dir))
    out = (out_dir or work_dir(spark, "quality-by-zone")).rstrip("/")
    return write_report(report, out)


def zone_edge_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truth objects whose detections fall in more than one RA zone."""
    cuts = cuts_of(spark, data_dir)
    z = records(spark, data_dir).where(F.col("object_id").isNotNull()).withColumn(
        "zone_id", zone_id_of(F.col("ra"), cuts)
    )
    last = len(cuts)
    return (
        z.groupBy("object_id")
        .agg(
            F.count_distinct("zone_id").alias("n_zones"),
            F.count(F.lit(1)).alias("n_detections"),
            (F.max((F.col("zone_id") == 0).cast("int")) + F.max((F.col("zone_id") == last).cast("int")) == 2).alias(
                "across_seam"
            ),
        )
        .where(F.col("n_zones") >= 2)
    )


def boundary_pairs_missed(
    spark: SparkSession, data_dir: str, radius: float = DEFAULT_RADIUS, eps: float = DEFAULT_EPS
) -> DataFrame:
    """Per cut: close cross-catalog pairs straddling it, and how many of
    them the boundary strip misses.

    Only detections within ``radius`` of a cut can straddle it, so both
    sides of the join are the thin strips around the cuts.
    """
    cuts = cuts_of(spark, data_dir)
    c = records(spark, data_dir).select("detection_id", "catalog_id", "ra", "decl")
    before = count_leading(cuts, lambda cut: F.col("ra") - cut > radius)
    reached = count_leading(cuts, lambda cut: cut - F.col("ra") <= radius)
    near = F.slice(F.lit(sorted(map(float, cuts))).cast("array<double>"), before + 1, reached - before)
    strip = c.withColumn("cut_ra", F.explode(near))
    lo = strip.where(F.col("ra") < F.col("cut_ra")).select(
        "detection_id", "ra", "decl", "cut_ra", F.col("catalog_id").alias("_lcat"), F.col("ra").alias("_lra")
    )
    hi = strip.where(F.col("ra") >= F.col("cut_ra")).select(
        F.col("detection_id").alias("_hid"), "ra", "decl", "cut_ra",
        F.col("catalog_id").alias("_hcat"), F.col("ra").alias("_hra"),
    )
    pairs = box_join(
        lo, hi, radius, left_key="detection_id", right_key="_hid", by=("cut_ra",),
        left_cols=("_lcat", "_lra"), right_cols=("_hcat", "_hra"),
    ).where(F.col("_lcat") != F.col("_hcat"))
    missed = (F.abs(F.col("_lra") - F.col("cut_ra")) > eps) | (F.abs(F.col("_hra") - F.col("cut_ra")) > eps)
    per = pairs.groupBy("cut_ra").agg(
        F.count(F.lit(1)).alias("straddling_pairs"), F.count_if(missed).alias("missed_pairs")
    )
    all_cuts = spark.createDataFrame([(float(x),) for x in cuts], "cut_ra double")
    return all_cuts.join(per, "cut_ra", "left").select(
        "cut_ra",
        F.coalesce(F.col("straddling_pairs"), F.lit(0)).cast("long").alias("straddling_pairs"),
        F.coalesce(F.col("missed_pairs"), F.lit(0)).cast("long").alias("missed_pairs"),
    )


def detections_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every cut set, clean detections per zone including empty zones,
    with the zone bounds."""
    cp = table(spark, data_dir, "cut_points")
    sets = sorted(r[0] for r in cp.select("cut_set").distinct().collect())
    c = records(spark, data_dir).select("ra")
    parts, bounds = [], []
    for s in sets:
        cuts = cut_values(read_cut_points(cp, s))
        edges = [0.0] + cuts + [360.0]
        bounds += [(s, i, edges[i], edges[i + 1]) for i in range(len(cuts) + 1)]
        parts.append(F.struct(F.lit(s).alias("cut_set"), zone_id_of(F.col("ra"), cuts).alias("zone_id")))
    counts = (
        c.select(F.explode(F.array(*parts)).alias("z"))
        .groupBy(F.col("z.cut_set").alias("cut_set"), F.col("z.zone_id").alias("zone_id"))
        .agg(F.count(F.lit(1)).alias("n_detections"))
    )
    zones_df = spark.createDataFrame(bounds, "cut_set string, zone_id int, ra_from double, ra_to double")
    return zones_df.join(counts, ["cut_set", "zone_id"], "left").select(
        "cut_set", "zone_id", "ra_from", "ra_to", F.coalesce(F.col("n_detections"), F.lit(0)).cast("long").alias(
            "n_detections"
        )
    )


def balanced_cuts(spark: SparkSession, data_dir: str, k: int = 4, accuracy: int = 100_000) -> DataFrame:
    """k - 1 RA cuts that split the clean detections into k zones of nearly
    equal size, from a mergeable quantile sketch (no sort of the data)."""
    probs = [(j + 1) / k for j in range(k - 1)]
    q = records(spark, data_dir).agg(F.percentile_approx("ra", probs, accuracy).alias("q"))
    return q.select(F.posexplode(F.array_distinct(F.col("q"))).alias("cut_index", "cut_ra")).select(
        F.col("cut_index").cast("int"), "cut_ra"
    )


def crossmatch_zoned_detections(
    spark: SparkSession,
    data_dir: str,
    cut_set: str = DEFAULT_CUT_SET,
    radius: float = DEFAULT_RADIUS,
    eps: float = DEFAULT_EPS,
) -> DataFrame:
    """The zoned match on the clean detections: each RA zone matched on its
    own, clusters near a boundary record flagged and rematched per boundary
    label, interior clusters kept. One row per detection with its cluster,
    zone and label."""
    cuts = cuts_of(spark, data_dir, cut_set)
    merged = zones.crossmatch_zoned(records(spark, data_dir), cuts, radius, eps)
    return merged.select("detection_id", "cluster_id", "zone_id", "is_boundary", "label")


def zoned_match_agreement(spark: SparkSession, data_dir: str, cut_set: str = DEFAULT_CUT_SET) -> DataFrame:
    """Per catalog, detections whose cluster mates are the same in the zoned
    match and in the flagship match, to measure what zoning with a narrow
    boundary strip costs."""
    flagship = crossmatch(spark, data_dir)
    return summaries.mates_agreement(flagship, crossmatch_zoned_detections(spark, data_dir, cut_set))


def zoned_crossmatch_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cut_set: str = DEFAULT_CUT_SET,
    radius: float = DEFAULT_RADIUS,
    eps: float = DEFAULT_EPS,
) -> DataFrame:
    """The whole zoned job on raw catalog text: parse the lines and the cut
    file, match each zone, flag boundary clusters, spread their influence,
    rematch the boundary records per label, unite, score per label and write
    the report."""
    out = (out_dir or work_dir(spark, "zoned")).rstrip("/")
    scratch = Scratch(spark, "zoned", f"{out}/scratch")
    lines = table(spark, data_dir, "catalog_lines")
    good = catalog_text.good_records(lines)
    recs = catalog_text.number_records(good, scratch, "detection_id")
    cuts = cuts_of(spark, data_dir, cut_set)
    merged = zones.crossmatch_zoned(recs, cuts, radius, eps)
    report = quality_by_label(merged)
    return write_report(report, f"{out}/report")


def match_catalog_folder(
    spark: SparkSession,
    catalog_folder: str,
    cut_file: str,
    out_dir: str,
    radius: float = DEFAULT_RADIUS,
    eps: float = DEFAULT_EPS,
) -> DataFrame:
    """The whole zoned job on files: a folder of catalog text (subfolders
    included) and a file with one RA cut per line.

    Unreadable lines go to ``<out_dir>/quarantine`` with a reason, the quality per
    label to ``<out_dir>/report``, replacing earlier output. Records are
    numbered by what they say, so it doesn't matter how lines are spread over files.
    """
    out = out_dir.rstrip("/")
    scratch = Scratch(spark, "catalog-folder")
    lines = spark.read.option("recursiveFileLookup", "true").text(catalog_folder).select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"))
    parsed = scratch.save(catalog_text.parse_lines(lines), "parsed")
    parsed.where("reason is not null").select("file", "line", "reason").write.mode("overwrite").parquet(f"{out}/quarantine")
    order = ["object_id", "catalog_id", "ra", "decl", "true_size"]
    recs = global_row_number(parsed.where("reason is null").select(*order), order, "detection_id", scratch)
    merged = zones.crossmatch_zoned(recs, cut_values(read_cut_file(spark, cut_file)), radius, eps)
    return write_report(quality_by_label(merged), f"{out}/report")


def match_zones_until_done(
    spark: SparkSession,
    data_dir: str,
    stop: str | Column = "pass_no >= 2 and 1000 * n_changed <= records",
    max_passes: int = 20,
    state_dir: str | None = None,
) -> DataFrame:
    """Match each zone in passes until the ``stop`` rule holds for it, and report every pass.

    The rule is a condition on a zone's ``pass_no``, ``records``, ``clusters``,
    ``clusters_before`` and ``n_changed`` (detections whose cluster mates changed).
    """
    placed = zones.assign_zones(records(spark, data_dir), cuts_of(spark, data_dir)).drop("label")
    run = run_passes(placed, by=("zone_id",), max_passes=max_passes, stop=stop, state_dir=state_dir)
    rows = []
    for n, report in enumerate(run.reports, start=1):
        members = run.after(n)
        zone = members.select("cluster_id", "zone_id").distinct()
        judged = quality.judge_clusters(members).join(zone, "cluster_id").groupBy("zone_id").agg(
            F.count_if(F.col("verdict") == "correct").alias("correct"), F.count_if(F.col("verdict") != "unknown").alias("total")
        )
        rows.append(report.join(judged, "zone_id").select("zone_id", "pass_no", "clusters", "n_changed", "correct", "total"))
    return reduce(DataFrame.unionByName, rows)


# Plain SQL stating what the jobs above return, over views named after the
# tables, for the 'quarters' cut set.

CUTS_SQL = """
cut_values AS (
  SELECT DISTINCT CAST(regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS DOUBLE) AS cut_ra
  FROM cut_points
  WHERE cut_set = 'quarters' AND regexp_replace(line, '^\\s+|\\s+$', '', 'g') <> ''
), cuts AS (
  SELECT CAST(row_number() OVER (ORDER BY cut_ra) - 1 AS INTEGER) AS cut_index, cut_ra FROM cut_values
), zoned AS (
  SELECT c.*, CAST((SELECT count(*) FROM cuts WHERE cuts.cut_ra <= c.ra) AS INTEGER) AS zone_id
  FROM clean AS c
)"""

READ_CUT_POINTS_SQL = f"""
WITH clean AS (SELECT 0.0 AS ra WHERE false), {CUTS_SQL}
SELECT cut_index, cut_ra FROM cuts
"""

ASSIGN_ZONES_SQL = over_clean(f""", {CUTS_SQL}
SELECT detection_id, zone_id, 'p_' || zone_id AS label FROM zoned
""")

LABEL_BOUNDARIES_SQL = f"""
WITH clean AS (SELECT 0.0 AS ra WHERE false), {CUTS_SQL}, n AS (SELECT count(*) AS n FROM cuts)
SELECT cut_ra,
       CASE WHEN n = 1 THEN 'p1p2' ELSE 'p' || (cut_index + 2) || 'p' || (cut_index + 1) END AS label,
       cut_index AS priority
FROM cuts, n
UNION ALL
SELECT 0.0, CASE WHEN n = 1 THEN 'p2p1' ELSE 'p' || (n + 1) || 'p1' END, CAST(n AS INTEGER) FROM n
UNION ALL
SELECT 360.0, CASE WHEN n = 1 THEN 'p2p1' ELSE 'p' || (n + 1) || 'p1' END, CAST(n + 1 AS INTEGER) FROM n
"""

FLAG_BOUNDARY_RECORDS_SQL = over_clean(f""", {CUTS_SQL}, n AS (SELECT count(*) AS n FROM cuts),
strips AS (
  SELECT cut_ra, CASE WHEN n = 1 THEN 'p1p2' ELSE 'p' || (cut_index + 2) || 'p' || (cut_index + 1) END AS label,
         cut_index AS priority FROM cuts, n
  UNION ALL SELECT 0.0, CASE WHEN n = 1 THEN 'p2p1' ELSE 'p' || (n + 1) || 'p1' END, n FROM n
  UNION ALL SELECT 360.0, CASE WHEN n = 1 THEN 'p2p1' ELSE 'p' || (n + 1) || 'p1' END, n + 1 FROM n
), hits AS (
  SELECT z.detection_id, s.label,
         row_number() OVER (PARTITION BY z.detection_id ORDER BY s.priority DESC) AS k
  FROM zoned AS z JOIN strips AS s ON abs(z.ra - s.cut_ra) <= CAST(0.000287 AS DOUBLE)
)
SELECT z.detection_id, z.zone_id, h.label IS NOT NULL AS is_boundary,
       coalesce(h.label, 'p_' || z.zone_id) AS label
FROM zoned AS z LEFT JOIN (SELECT * FROM hits WHERE k = 1) AS h ON h.detection_id = z.detection_id
""")

ZONE_EDGE_OBJECTS_SQL = over_clean(f""", {CUTS_SQL}
SELECT object_id, count(DISTINCT zone_id) AS n_zones, count(*) AS n_detections,
       bool_or(zone_id = 0) AND bool_or(zone_id = (SELECT count(*) FROM cuts)) AS across_seam
FROM zoned WHERE object_id IS NOT NULL GROUP BY object_id HAVING count(DISTINCT zone_id) >= 2
""")

BOUNDARY_PAIRS_MISSED_SQL = over_clean(f""", {CUTS_SQL}, pairs AS (
  SELECT k.cut_ra, a.ra AS lo_ra, b.ra AS hi_ra
  FROM cuts AS k
  JOIN clean AS a ON a.ra < k.cut_ra AND a.ra >= k.cut_ra - CAST(0.003 AS DOUBLE)
  JOIN clean AS b ON b.ra >= k.cut_ra AND b.ra <= k.cut_ra + CAST(0.003 AS DOUBLE)
   AND a.catalog_id <> b.catalog_id
   AND abs(a.ra - b.ra) <= CAST(0.003 AS DOUBLE) AND abs(a.decl - b.decl) <= CAST(0.003 AS DOUBLE)
)
SELECT k.cut_ra, count(p.cut_ra) AS straddling_pairs,
       count(p.cut_ra) FILTER (WHERE abs(p.lo_ra - p.cut_ra) > CAST(0.000287 AS DOUBLE)
                                  OR abs(p.hi_ra - p.cut_ra) > CAST(0.000287 AS DOUBLE)) AS missed_pairs
FROM cuts AS k LEFT JOIN pairs AS p ON p.cut_ra = k.cut_ra
GROUP BY k.cut_ra
""")

DETECTIONS_PER_ZONE_SQL = over_clean("""
, vals AS (
  SELECT DISTINCT cut_set, CAST(regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS DOUBLE) AS cut_ra
  FROM cut_points WHERE regexp_replace(line, '^\\s+|\\s+$', '', 'g') <> ''
), idx AS (
  SELECT cut_set, cut_ra, CAST(row_number() OVER (PARTITION BY cut_set ORDER BY cut_ra) AS INTEGER) AS zone_to
  FROM vals
), sets AS (SELECT cut_set, count(*) AS n FROM idx GROUP BY cut_set
), zones AS (
  SELECT s.cut_set, CAST(z.zone_id AS INTEGER) AS zone_id,
         coalesce((SELECT cut_ra FROM idx WHERE idx.cut_set = s.cut_set AND idx.zone_to = z.zone_id), 0.0) AS ra_from,
         coalesce((SELECT cut_ra FROM idx WHERE idx.cut_set = s.cut_set AND idx.zone_to = z.zone_id + 1), 360.0) AS ra_to
  FROM sets AS s, LATERAL (SELECT unnest(range(0, s.n + 1)) AS zone_id) AS z
)
SELECT z.cut_set, z.zone_id, z.ra_from, z.ra_to,
       (SELECT count(*) FROM clean AS c WHERE c.ra >= z.ra_from AND (c.ra < z.ra_to OR z.ra_to = 360.0)) AS n_detections
FROM zones AS z
""")
