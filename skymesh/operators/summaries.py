"""Per-cluster and per-catalog summaries of a cross-match.

Members of one cluster number at most the catalog count, so windows and
aggregates keyed by cluster never gather an unbounded group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ARCSEC_PER_DEGREE = 3600.0


def mean_ra(wrap_ra: bool = False) -> Column:
    """Mean of ``ra`` as an aggregate. With ``wrap_ra``, positions on both sides
    of 0/360 are averaged across the seam: as seen from the opposite side of
    the sky they lie together. For groups less than 180 degrees wide."""
    if not wrap_ra:
        return F.avg("ra")
    across = F.pmod(F.avg(F.pmod(F.col("ra") + 180.0, F.lit(360.0))) + 180.0, F.lit(360.0))
    return F.when(F.max("ra") - F.min("ra") > 180.0, across).otherwise(F.avg("ra"))


def centroids(members: DataFrame, key_col: str = "cluster_id", wrap_ra: bool = False) -> DataFrame:
    """Unweighted mean position and size of every cluster."""
    return members.groupBy(key_col).agg(
        mean_ra(wrap_ra).alias("ra"),
        F.avg("decl").alias("decl"),
        F.count(F.lit(1)).alias("n_members"),
        F.size(F.collect_set("catalog_id")).cast("long").alias("n_catalogs"),
    )


def with_centroid(members: DataFrame) -> DataFrame:
    """Members plus their cluster's centroid (``cra``, ``cdecl``) and size
    (``csize``), by a window over the cluster."""
    w = Window.partitionBy("cluster_id")
    return members.select(
        "*",
        F.avg("ra").over(w).alias("cra"),
        F.avg("decl").over(w).alias("cdecl"),
        F.count(F.lit(1)).over(w).alias("csize"),
    )


def collect_clusters(members: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per cluster with its members nested, sorted by catalog.

    With ``by``, one row per group, whose clusters are nested in ``clusters``.
    A whole group must then fit in a row, so group by something small.
    """
    m = F.struct("catalog_id", "detection_id", "ra", "decl")
    nested = members.groupBy(*by, "cluster_id").agg(
        F.count(F.lit(1)).alias("n_members"),
        F.avg("ra").alias("ra"),
        F.avg("decl").alias("decl"),
        F.array_sort(F.collect_list(m)).alias("members"),
    )
    if not by:
        return nested
    return nested.groupBy(*by).agg(F.array_sort(F.collect_list(F.struct("cluster_id", "n_members", "ra", "decl", "members"))).alias("clusters"))


def explode_members(export: DataFrame) -> DataFrame:
    """One row per member of a nested export, whose records hold a ``label``
    and a list ``clusters`` of (``cluster_id``, ``members``)."""
    clusters = export.select("label", F.inline("clusters"))
    return clusters.select("label", "cluster_id", F.inline("members")).select(
        "label", "cluster_id", "detection_id", "catalog_id", "ra", "decl"
    )


def catalog_counterpart(members: DataFrame, catalog_id: int) -> DataFrame:
    """For each cluster: has it a member of ``catalog_id``, and which."""
    agg = members.groupBy("cluster_id").agg(
        F.max(F.when(F.col("catalog_id") == catalog_id, F.col("detection_id"))).alias(
            "counterpart_id"
        )
    )
    return agg.select(
        "cluster_id",
        F.col("counterpart_id").isNotNull().alias("has_counterpart"),
        "counterpart_id",
    )


def catalog_pair_overlap(members: DataFrame) -> DataFrame:
    """For each pair of catalogs a < b present, clusters holding both.

    Clusters are first counted by their combination of catalogs; only the
    combinations are expanded to pairs, so no pairs are formed per cluster.
    """
    pair = F.struct(F.col("a").alias("catalog_a"), F.col("b").alias("catalog_b"))
    sets = catalog_combinations(members).select("n_clusters", "catalogs", F.explode("catalogs").alias("a"))
    shared = sets.select("n_clusters", "a", F.explode("catalogs").alias("b")).where("a < b")
    counted = shared.groupBy(pair.alias("p")).agg(F.sum("n_clusters").alias("n"))
    present = members.select("catalog_id").distinct()
    pairs = present.select(F.col("catalog_id").alias("catalog_a")).join(
        present.select(F.col("catalog_id").alias("catalog_b")), F.col("catalog_a") < F.col("catalog_b")
    )
    return pairs.join(counted.select("p.*", "n"), ["catalog_a", "catalog_b"], "left").select(
        "catalog_a", "catalog_b", F.coalesce("n", F.lit(0)).cast("long").alias("shared_clusters")
    )


def catalog_completeness(members: DataFrame) -> DataFrame:
    """Per catalog: detections, share of all truth objects it holds, and
    share of its members whose cluster has a partner."""
    objects = members.agg(F.count_distinct("object_id")).scalar()
    sized = members.select(
        "catalog_id",
        "object_id",
        F.count(F.lit(1)).over(Window.partitionBy("cluster_id")).alias("csize"),
    )
    per = sized.groupBy("catalog_id").agg(
        F.count(F.lit(1)).alias("n_detections"),
        F.count_distinct("object_id").alias("_objs"),
        F.count_if(F.col("csize") >= 2).alias("_partnered"),
    )
    return per.select(
        "catalog_id",
        "n_detections",
        F.try_divide(F.col("_objs").cast("double"), objects.cast("double")).alias("coverage"),
        F.try_divide(F.col("_partnered").cast("double"), F.col("n_detections").cast("double")).alias(
            "partnered"
        ),
    )


def match_offsets(members: DataFrame) -> DataFrame:
    """Per catalog: mean RA and Dec offset from the cluster centroid and
    the RMS separation, in arc-seconds, over clusters with partners."""
    m = with_centroid(members).where(F.col("csize") >= 2)
    dra = (F.col("ra") - F.col("cra")) * ARCSEC_PER_DEGREE
    dde = (F.col("decl") - F.col("cdecl")) * ARCSEC_PER_DEGREE
    return m.groupBy("catalog_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(dra).alias("mean_dra"),
        F.avg(dde).alias("mean_ddecl"),
        F.sqrt(F.avg(dra * dra + dde * dde)).alias("rms_arcsec"),
    )


def member_distance_histogram(members: DataFrame, bin_width: float = 0.0001) -> DataFrame:
    """Counts of members by distance from their centroid, per catalog."""
    m = with_centroid(members).where(F.col("csize") >= 2)
    dra = F.col("ra") - F.col("cra")
    dde = F.col("decl") - F.col("cdecl")
    d = F.sqrt(dra * dra + dde * dde)
    return (
        m.select("catalog_id", F.floor(d / F.lit(bin_width)).cast("long").alias("bin"))
        .groupBy("catalog_id", "bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def fragmented_objects(members: DataFrame) -> DataFrame:
    """Truth objects whose detections ended up in two or more clusters."""
    return (
        members.where(F.col("object_id").isNotNull())
        .groupBy("object_id")
        .agg(
            F.count_distinct("cluster_id").alias("n_clusters"),
            F.count(F.lit(1)).alias("n_detections"),
        )
        .where(F.col("n_clusters") >= 2)
    )


def mates_agreement(first: DataFrame, second: DataFrame, key: str = "detection_id", per: Sequence[str] = ("catalog_id",)) -> DataFrame:
    """Per catalog, how many records have the same cluster mates in two
    memberships of the same records.

    ``first`` needs ``key``, the ``per`` columns and ``cluster_id``; ``second``
    needs ``key`` and ``cluster_id``. A record's mates agree exactly when its
    two clusters have the same members, i.e. when the records shared by the
    two clusters are all of each; three counts over bounded cluster windows
    check that without listing mates. Returns the ``per`` columns, n, n_same,
    n_changed.
    """
    a = first.select(key, *per, F.col("cluster_id").alias("_c1"))
    j = a.join(second.select(key, F.col("cluster_id").alias("_c2")), key)
    one = F.count(F.lit(1))
    j = j.select(
        *per,
        one.over(Window.partitionBy("_c1")).alias("_n1"),
        one.over(Window.partitionBy("_c2")).alias("_n2"),
        one.over(Window.partitionBy("_c1", "_c2")).alias("_k"),
    )
    same = (F.col("_k") == F.col("_n1")) & (F.col("_k") == F.col("_n2"))
    return j.groupBy(*per).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(same).alias("n_same")
    ).withColumn("n_changed", F.col("n") - F.col("n_same"))


def catalog_combinations(members: DataFrame) -> DataFrame:
    """How many clusters hold each combination of catalogs: ``catalogs``
    (the sorted catalog ids of a cluster) and ``n_clusters``. A cluster's
    list is bounded by the number of catalogs."""
    per = members.groupBy("cluster_id").agg(F.array_sort(F.collect_list("catalog_id")).alias("catalogs"))
    return per.groupBy("catalogs").agg(F.count(F.lit(1)).alias("n_clusters"))
