"""Cross-match jobs over the clean detections and the reports built on
their memberships.

Every job takes the folder holding the survey tables; jobs that write take
an output folder, by default a fresh folder under the session's checkpoint
root (see ``skymesh.session``). Reports take ``members_path``, the members
table of an earlier run, so that several reports share one match.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skymesh.functions.spatial import DEFAULT_RADIUS
from skymesh.functions.zones import zone_id_of
from skymesh.operators import boxjoin, matching, quality, summaries
from skymesh.operators.matching import Matching, ambiguity, match_catalogs, run_matching
from skymesh.plans.inputs import clean, table
from skymesh.sources.cuts import cut_values, read_cut_points
from skymesh.session import Scratch, work_dir
from skymesh.sources.detections import over_clean

MEMBER_COLUMNS = ["detection_id", "cluster_id", "catalog_id", "ra", "decl", "object_id", "true_size"]
RECORD_COLUMNS = ["detection_id", "catalog_id", "ra", "decl", "object_id", "true_size", "field_id"]


def crossmatch(
    spark: SparkSession,
    data_dir: str,
    radius: float = DEFAULT_RADIUS,
    *,
    by=(),
    wrap_ra: bool = False,
    state_dir: str | None = None,
) -> DataFrame:
    """Cold cross-match of the clean detections: their columns plus
    ``cluster_id`` (not written)."""
    recs = clean(spark, data_dir, *RECORD_COLUMNS)
    return match_catalogs(recs, radius, by=by, wrap_ra=wrap_ra, state_dir=state_dir)


def memberships(spark: SparkSession, data_dir: str, members_path: str | None = None) -> DataFrame:
    """The members table that ``crossmatch_detections`` wrote at
    ``members_path``, or those of a new cold match when no path is given."""
    return spark.read.parquet(members_path) if members_path else crossmatch(spark, data_dir)


def crossmatch_run(spark: SparkSession, data_dir: str, radius: float = DEFAULT_RADIUS) -> Matching:
    """Cold cross-match with its per-step candidates and accepted pairs."""
    recs = clean(spark, data_dir, *RECORD_COLUMNS)
    return run_matching(recs, radius, full_rounds=True)


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return (out_dir or work_dir(spark, name)).rstrip("/")


def crossmatch_detections(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Flagship job: cluster the clean detections so that each cluster holds
    at most one detection per catalog, and write the members table.

    Writes ``<out_dir>/members`` (replacing earlier output) and keeps the
    per-catalog state under ``state_dir`` (default ``<out_dir>/state``), so a
    stopped run started again with the same folders resumes after the last
    finished catalog and gives the same result.
    """
    out = _out(spark, out_dir, "crossmatch")
    members = crossmatch(spark, data_dir, state_dir=state_dir or f"{out}/state")
    members.select(*MEMBER_COLUMNS).write.mode("overwrite").parquet(f"{out}/members")
    return spark.read.parquet(f"{out}/members")


def object_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, members_path: str | None = None
) -> DataFrame:
    """Each cross-matched object with its centroid and detection count;
    writes the object table."""
    out = _out(spark, out_dir, "objects")
    summaries.centroids(memberships(spark, data_dir, members_path)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def judge_clusters(spark: SparkSession, data_dir: str, members_path: str | None = None) -> DataFrame:
    """Verdict of every cluster against the truth labels."""
    return quality.judge_clusters(memberships(spark, data_dir, members_path))


def crossmatch_quality_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, members_path: str | None = None
) -> DataFrame:
    """Precision, recall and F-measure of the cross-match in one row;
    writes the report row."""
    out = _out(spark, out_dir, "quality")
    quality.quality_report(memberships(spark, data_dir, members_path)).coalesce(1).write.mode(
        "overwrite"
    ).parquet(out)
    return spark.read.parquet(out)


def quality_intervals(spark: SparkSession, data_dir: str, members_path: str | None = None) -> DataFrame:
    """Precision, recall and F-measure with 95 % intervals."""
    stored = memberships(spark, data_dir, members_path)
    return quality.quality_intervals(stored if members_path else Scratch(spark, "intervals").save(stored, "members"))


def complete_match_quality(spark: SparkSession, data_dir: str, n_catalogs: int = 5, members_path: str | None = None) -> DataFrame:
    """Scoring without truth sizes, for a survey of ``n_catalogs``."""
    return quality.complete_match_quality(memberships(spark, data_dir, members_path), n_catalogs)


def cluster_size_histogram(spark: SparkSession, data_dir: str, members_path: str | None = None) -> DataFrame:
    """Clusters by member count, with the correct and unknown ones."""
    j = quality.judge_clusters(memberships(spark, data_dir, members_path))
    return j.groupBy("n_members").agg(
        F.count(F.lit(1)).alias("n_clusters"),
        F.count_if(F.col("verdict") == "correct").alias("n_correct"),
        F.count_if(F.col("verdict") == "unknown").alias("n_unknown"),
    )


def quality_by_field(spark: SparkSession, data_dir: str, members_path: str | None = None) -> DataFrame:
    """Precision per survey field; a cluster belongs to the field of its
    member with the smallest detection id."""
    m = memberships(spark, data_dir, members_path)
    if "field_id" not in m.columns:
        m = m.join(clean(spark, data_dir, "detection_id", "field_id"), "detection_id", "left")
    fields = m.groupBy("cluster_id").agg(
        F.min_by("field_id", "detection_id").alias("field_id")
    )
    j = quality.judge_clusters(m).join(fields, "cluster_id")
    per = j.where(F.col("verdict") != "unknown").groupBy("field_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("verdict") == "correct").alias("correct"),
    )
    kinds = table(spark, data_dir, "sky_fields").select("field_id", "kind")
    return per.join(kinds, "field_id", "left").select(
        "field_id",
        "kind",
        "total",
        "correct",
        quality.ratio(F.col("correct"), F.col("total")).alias("precision"),
    )


def six(c):
    """Fixed six decimals, rounded half away from zero."""
    return F.format_string("%.6f", c)


def describe_members(spark: SparkSession, data_dir: str, cut_set: str = "quarters", members_path: str | None = None) -> DataFrame:
    """Each member and its centroid as printable text lines."""
    cuts = cut_values(read_cut_points(table(spark, data_dir, "cut_points"), cut_set))
    m = summaries.with_centroid(memberships(spark, data_dir, members_path))
    label = F.concat(F.lit("p_"), zone_id_of(F.col("ra"), cuts).cast("string"))
    member_text = F.concat(
        label,
        F.lit(" "),
        F.col("detection_id").cast("string"),
        F.lit(", ["),
        six(F.col("ra")),
        F.lit(", "),
        six(F.col("decl")),
        F.lit("], "),
        F.col("catalog_id").cast("string"),
        F.lit(" "),
        F.coalesce(F.col("true_size").cast("string"), F.lit("null")),
    )
    centroid_text = F.concat(F.lit("["), six(F.col("cra")), F.lit(", "), six(F.col("cdecl")), F.lit("]"))
    return m.select(
        "detection_id", "cluster_id", member_text.alias("member_text"), centroid_text.alias("centroid_text")
    )


def collect_clusters(spark: SparkSession, data_dir: str, members_path: str | None = None) -> DataFrame:
    """Each cluster with its members nested in one row."""
    return summaries.collect_clusters(memberships(spark, data_dir, members_path))


def catalog_counterpart(spark: SparkSession, data_dir: str, catalog_id: int = 3, members_path: str | None = None) -> DataFrame:
    """For each cluster, its member from ``catalog_id`` if any."""
    return summaries.catalog_counterpart(memberships(spark, data_dir, members_path), catalog_id)


def crossmatch_wrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-match with RA wrapped at 0/360."""
    return crossmatch(spark, data_dir, wrap_ra=True).select("detection_id", "cluster_id", "catalog_id")


def crossmatch_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-match each survey field on its own."""
    return crossmatch(spark, data_dir, by=("field_id",)).select("detection_id", "field_id", "cluster_id")


def fragmented_objects(spark: SparkSession, data_dir: str, members_path: str | None = None) -> DataFrame:
    return summaries.fragmented_objects(memberships(spark, data_dir, members_path))


def catalog_pair_overlap(spark: SparkSession, data_dir: str, members_path: str | None = None) -> DataFrame:
    return summaries.catalog_pair_overlap(memberships(spark, data_dir, members_path))


def catalog_combinations(spark: SparkSession, data_dir: str, members_path: str | None = None) -> DataFrame:
    """Clusters per combination of catalogs that detected the object."""
    return summaries.catalog_combinations(memberships(spark, data_dir, members_path))


def catalog_completeness(spark: SparkSession, data_dir: str, members_path: str | None = None) -> DataFrame:
    return summaries.catalog_completeness(memberships(spark, data_dir, members_path))


def match_offsets_by_catalog(spark: SparkSession, data_dir: str, members_path: str | None = None) -> DataFrame:
    return summaries.match_offsets(memberships(spark, data_dir, members_path))


def member_distance_histogram(spark: SparkSession, data_dir: str, members_path: str | None = None) -> DataFrame:
    return summaries.member_distance_histogram(memberships(spark, data_dir, members_path))


def match_rounds_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches settled by each assignment round of each catalog step."""
    acc = crossmatch_run(spark, data_dir).accepted
    return acc.groupBy("catalog_id", "round").agg(F.count(F.lit(1)).alias("matches"))


def match_ambiguity(spark: SparkSession, data_dir: str, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """How crowded the flagship match was: sum, mean and normalised count of
    candidates beyond the first per detection (see
    ``skymesh.operators.matching.ambiguity``)."""
    return ambiguity(clean(spark, data_dir, *RECORD_COLUMNS), radius)


def seed_clusters(spark: SparkSession, data_dir: str, seed_catalog: int = 1) -> DataFrame:
    """One memberless cluster at each detection of the seed catalog (or of
    the smallest catalog present when the seed catalog has none)."""
    return matching.seed_clusters(clean(spark, data_dir, "detection_id", "catalog_id", "ra", "decl"), seed_catalog)


def merged_photometry(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, members_path: str | None = None
) -> DataFrame:
    """Each object with its mean position, the flags and observation span of
    its members, and the measured magnitudes by catalog; writes the table."""
    measured = clean(spark, data_dir, "detection_id", "mag", "flags", "obs_time")
    bands = table(spark, data_dir, "survey_catalogs").groupBy("catalog_id").agg(F.min("band").alias("band"))
    members = memberships(spark, data_dir, members_path).select("detection_id", "cluster_id", "catalog_id", "ra", "decl")
    entry = F.when(F.col("mag").isNotNull() & ~F.isnan("mag"), F.struct("catalog_id", "band", "mag"))
    merged = members.join(measured, "detection_id").join(bands, "catalog_id", "left").groupBy("cluster_id").agg(
        F.avg("ra").alias("ra"),
        F.avg("decl").alias("decl"),
        F.count(F.lit(1)).alias("n_members"),
        F.coalesce(F.bit_or("flags"), F.lit(0)).alias("flags"),
        F.min("obs_time").alias("first_obs"),
        F.max("obs_time").alias("last_obs"),
        F.array_sort(F.collect_list(entry)).alias("photometry"),
    )
    out = _out(spark, out_dir, "photometry")
    merged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def match_radius_sweep(
    spark: SparkSession, data_dir: str, radii: Sequence[float] = (0.001, 0.003, 0.005, 0.01, 0.03)
) -> DataFrame:
    """Quality of the whole cross-match at each radius; ``best`` marks the
    largest F-measure, the smaller radius on ties. The clean records are
    written once and matched at every radius."""
    scratch = Scratch(spark, "radius-sweep")
    recs = scratch.save(clean(spark, data_dir, *RECORD_COLUMNS), "records")
    scores = ["correct", "total", "precision", "recall", "f_measure"]
    rows = []
    for radius in radii:
        members = scratch.save(match_catalogs(recs, radius), "members")
        rows.append(quality.quality_report(members).select(F.lit(radius).alias("radius"), *scores))
        rows.append(members.select(F.lit(radius).alias("radius"), F.count_distinct("cluster_id").alias("clusters")))
    found = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)
    swept = found.groupBy("radius").agg(*[F.max(c).alias(c) for c in ["clusters", *scores]])
    rank = F.row_number().over(Window.orderBy(F.col("f_measure").desc_nulls_last(), "radius"))
    return swept.withColumn("best", (rank == 1) & F.col("f_measure").isNotNull())


def score_pairs(spark: SparkSession, data_dir: str, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """Each detection of another catalog with each seed-catalog detection in
    its box, and their distance in position and brightness together: one
    radius weighs as much as one magnitude. Null where a magnitude is missing."""
    vector = F.array(F.col("ra") / radius, F.col("decl") / radius, F.nanvl("mag", F.lit(None).cast("double")))
    recs = clean(spark, data_dir, "detection_id", "catalog_id", "ra", "decl", "mag").withColumn("vector", vector)
    seeds = recs.where("catalog_id = 1").withColumnsRenamed({"detection_id": "seed_id", "vector": "seed_vector"})
    pairs = boxjoin.box_join(
        seeds, recs.where("catalog_id <> 1"), radius, left_key="seed_id", right_key="detection_id",
        left_cols=["seed_vector"], right_cols=["vector"],
    )
    return boxjoin.score_pairs(pairs, "vector", "seed_vector").select("detection_id", "seed_id", "distance")


def chance_match_rate(
    spark: SparkSession, data_dir: str, seed_catalog: int = 1, radius: float = DEFAULT_RADIUS, shift: float = 0.0625
) -> DataFrame:
    """Per catalog, how many detections have a seed-catalog detection in their
    box, and how many do so by chance: the mean count after all of them are
    moved ``shift`` degrees east, and west. No truth labels are needed."""
    c = clean(spark, data_dir, "catalog_id", "ra", "decl")
    others = c.where(F.col("catalog_id") != seed_catalog)
    moved = others.select("catalog_id", "decl", F.explode(F.array(F.lit(0.0), F.lit(shift), F.lit(-shift))).alias("shift"), (F.col("ra") + F.col("shift")).alias("ra"))
    ra = F.when(F.col("ra") >= 360.0, F.col("ra") - 360.0).when(F.col("ra") < 0.0, F.col("ra") + 360.0).otherwise(F.col("ra"))
    found = boxjoin.box_semi_join(moved.withColumn("ra", ra), c.where(F.col("catalog_id") == seed_catalog), radius)
    counts = found.groupBy("catalog_id").agg(
        F.count_if(F.col("shift") == 0.0).alias("matched"), (F.count_if(F.col("shift") != 0.0) / 2.0).alias("chance")
    )
    per = others.groupBy("catalog_id").agg(F.count(F.lit(1)).alias("n")).join(counts, "catalog_id", "left").fillna(0, ["matched", "chance"])
    return per.select("*", quality.ratio(F.col("chance"), F.col("matched")).alias("chance_share"))


CHANCE_MATCH_RATE_SQL = over_clean("""
, moved AS (
  SELECT catalog_id, decl, shift, CASE WHEN ra + shift >= 360 THEN ra + shift - 360 WHEN ra + shift < 0 THEN ra + shift + 360 ELSE ra + shift END AS ra
  FROM clean, (VALUES (CAST(0 AS DOUBLE)), (CAST(0.0625 AS DOUBLE)), (CAST(-0.0625 AS DOUBLE))) AS s(shift) WHERE catalog_id <> 1
), tried AS (
  SELECT catalog_id, shift, EXISTS (SELECT 1 FROM clean AS s WHERE s.catalog_id = 1 AND abs(m.ra - s.ra) <= 0.003 AND abs(m.decl - s.decl) <= 0.003) AS hit
  FROM moved AS m
), counts AS (
  SELECT catalog_id, count(*) FILTER (WHERE shift = 0) AS n, count(*) FILTER (WHERE hit AND shift = 0) AS matched,
         CAST(count(*) FILTER (WHERE hit AND shift <> 0) AS DOUBLE) / 2 AS chance
  FROM tried GROUP BY catalog_id
)
SELECT *, chance / nullif(matched, 0) AS chance_share FROM counts
""")
"""Plain SQL for chance_match_rate over a ``detections`` view."""


SCORE_PAIRS_SQL = over_clean("""
SELECT d.detection_id, s.detection_id AS seed_id,
       CASE WHEN NOT isnan(d.mag) AND NOT isnan(s.mag) THEN
           sqrt(power(d.ra / 0.003 - s.ra / 0.003, 2) + power(d.decl / 0.003 - s.decl / 0.003, 2) + power(d.mag - s.mag, 2))
       END AS distance
FROM clean d JOIN clean s ON abs(d.ra - s.ra) <= 0.003 AND abs(d.decl - s.decl) <= 0.003
    AND s.ra BETWEEN d.ra - 0.0031 AND d.ra + 0.0031
WHERE d.catalog_id <> 1 AND s.catalog_id = 1
""")
"""Plain SQL for score_pairs over a ``detections`` view."""


SEED_CLUSTERS_SQL = over_clean("""
SELECT detection_id AS cluster_id, ra, decl, CAST(0 AS BIGINT) AS n_members
FROM clean
WHERE catalog_id = coalesce((SELECT min(catalog_id) FROM clean WHERE catalog_id = 1),
                            (SELECT min(catalog_id) FROM clean))
""")
"""Plain SQL for seed_clusters over a ``detections`` view."""
