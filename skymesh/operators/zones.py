"""Zoned cross-matching: match RA zones separately, then repair the seams.

Each zone is matched on its own (zone id as a grouping column of the match,
so all zones run in the same Spark jobs). Clusters whose centroid sits near
a boundary record are flagged; their flag and label pass to their members
and, in the transitive form, to nearby clusters. Flagged clusters are
dissolved and their records matched again, grouped by boundary label, and
the result is united with the untouched interior clusters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymesh.functions.spatial import DEFAULT_EPS, DEFAULT_RADIUS, valid_position
from skymesh.functions.zones import boundary_label_of, cut_label, seam_label, zone_id_of, zone_label
from skymesh.operators.boxjoin import box_join
from skymesh.operators.components import components
from skymesh.operators.matching import match_catalogs
from skymesh.operators.passes import match_epochs
from skymesh.session import Scratch


def checked_zone(ra, decl, cuts: Sequence[float]):
    """Zone id of a position; a null, NaN or out-of-range position fails
    the job instead of landing silently in the first or last zone."""
    return F.when(valid_position(ra, decl), zone_id_of(ra, cuts)).otherwise(
        F.raise_error(F.lit("position outside ra [0, 360) / decl [-90, 90], or null or NaN")).cast("int")
    )


def assign_zones(records: DataFrame, cuts: Sequence[float]) -> DataFrame:
    """Add ``zone_id`` and ``label`` ('p_<zone_id>')."""
    z = checked_zone(F.col("ra"), F.col("decl"), cuts)
    return records.withColumn("zone_id", z).withColumn("label", zone_label(F.col("zone_id")))


def label_boundaries(cuts: DataFrame) -> DataFrame:
    """The boundary strips (cut_ra, label, priority) of sorted cut points
    (cut_index, cut_ra): one at each cut, then those at 0 and 360. Where
    strips overlap, the highest priority wins. Fails without any cut."""
    n = cuts.agg(F.count(F.lit(1)).cast("int").alias("n"))
    at_cuts = cuts.join(F.broadcast(n)).select(
        "cut_ra", cut_label(F.col("cut_index"), F.col("n")).alias("label"), F.col("cut_index").cast("int").alias("priority")
    )
    some = F.when(F.col("n") > 0, F.col("n")).otherwise(F.raise_error(F.lit("boundary labels need at least one cut")).cast("int"))
    edges = n.select(some.alias("n"), F.posexplode(F.array(F.lit(0.0), F.lit(360.0))).alias("i", "cut_ra"))
    at_edges = edges.select("cut_ra", seam_label(F.col("n")).alias("label"), (F.col("n") + F.col("i")).alias("priority"))
    return at_cuts.unionByName(at_edges)


def flag_boundary_records(records: DataFrame, cuts: Sequence[float], eps: float = DEFAULT_EPS) -> DataFrame:
    """Add ``zone_id``, ``is_boundary`` and ``label``: the boundary label
    for records in a strip, the zone label otherwise."""
    b = boundary_label_of(F.col("ra"), cuts, eps) if cuts else F.lit(None).cast("string")
    z = records.withColumn("zone_id", checked_zone(F.col("ra"), F.col("decl"), cuts)).withColumn("_b", b)
    return z.select(
        *[c for c in records.columns],
        "zone_id",
        F.col("_b").isNotNull().alias("is_boundary"),
        F.coalesce(F.col("_b"), zone_label(F.col("zone_id"))).alias("label"),
    )


def match_zones(records: DataFrame, cuts: Sequence[float], radius: float = DEFAULT_RADIUS, epochs: int = 1) -> DataFrame:
    """Cross-match every zone on its own in ``epochs`` passes; adds ``zone_id`` and ``cluster_id``."""
    z = records.withColumn("zone_id", checked_zone(F.col("ra"), F.col("decl"), cuts))
    if epochs > 1:
        return match_epochs(z, epochs, radius, by=("zone_id",))
    return match_catalogs(z, radius, by=("zone_id",))


def flag_boundary_clusters(
    members: DataFrame, boundary_records: DataFrame, eps: float = DEFAULT_EPS
) -> DataFrame:
    """One row per zone cluster: centroid, size, and whether a boundary
    record of its zone lies within +-eps of the centroid on both axes (its
    label then comes from the smallest such record id)."""
    cl = members.groupBy("cluster_id", "zone_id").agg(
        F.avg("ra").alias("ra"), F.avg("decl").alias("decl"), F.count(F.lit(1)).alias("n_members")
    )
    brec = boundary_records.where(F.col("is_boundary")).select(
        F.col("detection_id").alias("_rid"), "ra", "decl", "zone_id", F.col("label").alias("_blabel")
    )
    hits = box_join(
        cl, brec, eps, left_key="cluster_id", right_key="_rid", by=("zone_id",), right_cols=("_blabel",)
    )
    flag = hits.groupBy("cluster_id").agg(F.min_by("_blabel", "_rid").alias("_flabel"))
    return cl.join(flag, "cluster_id", "left").select(
        "cluster_id",
        "zone_id",
        "ra",
        "decl",
        "n_members",
        F.col("_flabel").isNotNull().alias("is_boundary"),
        F.coalesce(F.col("_flabel"), zone_label(F.col("zone_id"))).alias("label"),
    )


def spread_influence(
    members: DataFrame,
    clusters: DataFrame,
    eps: float = DEFAULT_EPS,
    transitive: bool = False,
) -> DataFrame:
    """Pass each flagged cluster's flag and label to its members.

    ``members``: detection_id, cluster_id, zone_id, ra, decl.
    ``clusters``: flag_boundary_clusters output. Returns the members with
    ``is_boundary`` and ``label`` of their cluster after spreading.

    With ``transitive``, clusters of a zone influence each other when the
    centroid of one lies within +-eps of a member of the other, and a flag
    reaches every cluster linked to a flagged one, however far along a chain.
    A cluster without a flag of its own gets the smallest label that reaches it.
    """
    state = clusters.select("cluster_id", "is_boundary", "label")
    if transitive:
        scratch = Scratch(members.sparkSession, "influence")
        centres = clusters.withColumnRenamed("cluster_id", "_near")
        touching = box_join(centres, members, eps, left_key="_near", right_key="detection_id", by=("zone_id",), right_cols=("cluster_id",))
        linked = components(touching.select("cluster_id", "_near"), scratch)
        state = state.join(linked.withColumnRenamed("id", "cluster_id"), "cluster_id", "left")
        reached = state.where("is_boundary").groupBy("component").agg(F.min("label").alias("_reached"))
        state = state.join(reached, "component", "left").select(
            "cluster_id",
            (F.col("is_boundary") | F.col("_reached").isNotNull()).alias("is_boundary"),
            F.when(~F.col("is_boundary"), F.coalesce("_reached", "label")).otherwise(F.col("label")).alias("label"),
        )
    return members.join(state, "cluster_id")


def split_clusters(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(interior, boundary) members by the boundary flag of their cluster."""
    return members.where(~F.col("is_boundary")), members.where(F.col("is_boundary"))


def rematch_boundaries(
    members: DataFrame,
    radius: float = DEFAULT_RADIUS,
    epochs: int = 2,
) -> DataFrame:
    """Dissolve flagged clusters and match their records again.

    ``members``: spread_influence output (detection_id, catalog_id, ra,
    decl, cluster_id, is_boundary, label, ...). Boundary records are grouped
    by label and matched for ``epochs`` passes; interior records keep their
    clusters. Returns the union with ``cluster_id``, ``label`` and
    ``is_boundary``.
    """
    interior, boundary = split_clusters(members)
    boundary = boundary.drop("cluster_id")
    rematched = match_epochs(boundary, epochs, radius, by=("label",))
    cols = interior.columns
    return interior.unionByName(rematched.select(*cols))


def crossmatch_zoned(
    records: DataFrame,
    cuts: Sequence[float],
    radius: float = DEFAULT_RADIUS,
    eps: float = DEFAULT_EPS,
    transitive: bool = False,
) -> DataFrame:
    """The whole zoned match: match every zone, flag clusters near a
    boundary record, spread the flags, rematch the boundary records per
    label and unite them with the interior clusters.

    ``records`` need ``detection_id``, ``catalog_id``, ``ra`` and ``decl``.
    Returns the records with ``cluster_id``, ``zone_id``, ``is_boundary``
    and ``label``.
    """
    scratch = Scratch(records.sparkSession, "zoned-match")
    members = scratch.save(match_zones(records, cuts, radius), "zone-members")
    flagged = flag_boundary_clusters(members, flag_boundary_records(members.drop("zone_id"), cuts, eps), eps)
    spread = scratch.save(spread_influence(members, flagged, eps, transitive), "spread")
    return rematch_boundaries(spread, radius)
