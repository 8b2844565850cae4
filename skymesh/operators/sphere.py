"""Cross-match by true angular distance.

Declination is cut into rings, and each ring into cells of right ascension that are at
least as wide on the sky as the match radius. A ring near a pole has few cells and the
one at the pole a single one, so the radius means the same everywhere, and cells join
across 0/360. As in the planar match, a position is copied to the cells in its reach, and
an equi-join on the cell is followed by the exact test.

Centroids are sums of unit vectors; a cluster's position is the direction of its sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymesh.functions.spatial import DEFAULT_RADIUS, cell_of, cell_span, cell_width, normalise_ra
from skymesh.operators.assign import assign_exclusive
from skymesh.operators.matching import catalog_ids
from skymesh.session import Scratch

AXES = ["x", "y", "z"]

#: Distances are multiples of this many degrees, so that rounding in the last digits decides no tie and no edge.
STEPS_PER_DEGREE = 1e12


def unit_vector(ra: Column, decl: Column) -> list[Column]:
    """The direction (ra, decl), in degrees, as x, y and z."""
    a, d = F.radians(ra), F.radians(decl)
    return [F.cos(d) * F.cos(a), F.cos(d) * F.sin(a), F.sin(d)]


def angular_distance(ra: Column, decl: Column, other_ra: Column, other_decl: Column) -> Column:
    """Angle in degrees between two directions; exact for tiny angles too."""
    across = F.sin(F.radians(ra - other_ra) / 2)
    along = F.sin(F.radians(decl - other_decl) / 2)
    half = F.sqrt(along * along + F.cos(F.radians(decl)) * F.cos(F.radians(other_decl)) * across * across)
    return F.rint(F.degrees(2 * F.asin(F.least(half, F.lit(1.0)))) * STEPS_PER_DEGREE) / STEPS_PER_DEGREE


def ring_cells(ring: Column, width: float) -> Column:
    """Number of cells in a ring of declination."""
    narrow = F.least(F.cos(F.radians(ring * width)), F.cos(F.radians((ring + 1) * width)))
    return F.greatest(F.lit(1), F.floor(360.0 * narrow / width)).cast("long")


def sphere_join(left: DataFrame, right: DataFrame, radius: float = DEFAULT_RADIUS, *, left_key: str, right_key: str) -> DataFrame:
    """All pairs at most ``radius`` degrees apart on the sky: both keys and ``distance``.

    Both sides need ``ra`` and ``decl``. ``left`` is copied to the cells in its reach, so
    pass the smaller side there. The radius must be below 90 degrees.
    """
    width = cell_width(radius)
    reach = radius * (1 + 1e-9) + 1e-12
    # The circle around a position spans this much right ascension on either side; around a pole, all of it.
    spread = F.degrees(F.asin(F.least(F.lit(1.0), F.sin(F.radians(F.lit(reach))) / F.cos(F.radians("_ldec"))))) + 1e-9
    spread = F.when(F.abs("_ldec") + reach < 90.0, F.least(spread, F.lit(180.0))).otherwise(180.0)
    near = left.select(F.col(left_key).alias("_lk"), normalise_ra(F.col("ra")).alias("_lra"), F.col("decl").alias("_ldec"))
    near = near.select("*", spread.alias("_spread"), F.explode(cell_span(F.col("_ldec"), reach, width)).alias("_ring")).withColumn("_n", ring_cells(F.col("_ring"), width))
    ends = [F.floor((F.col("_lra") + side * F.col("_spread")) * F.col("_n") / 360.0) for side in (-1, 1)]
    near = near.withColumn("_cell", F.explode(F.array_distinct(F.transform(F.sequence(*ends), lambda c: F.pmod(c, F.col("_n"))))))

    ring = cell_of(F.col("decl"), width)
    there = right.select(F.col(right_key).alias("_rk"), normalise_ra(F.col("ra")).alias("_rra"), F.col("decl").alias("_rdec"), ring.alias("_ring"))
    n = ring_cells(F.col("_ring"), width)
    there = there.withColumn("_cell", F.pmod(F.floor(F.col("_rra") * n / 360.0), n))
    pairs = near.join(there, ["_ring", "_cell"])
    distance = angular_distance(F.col("_lra"), F.col("_ldec"), F.col("_rra"), F.col("_rdec"))
    return pairs.select(F.col("_lk").alias(left_key), F.col("_rk").alias(right_key), distance.alias("distance")).where(F.col("distance") <= radius)


def match_sphere(records: DataFrame, radius: float = DEFAULT_RADIUS, *, key: str = "detection_id") -> DataFrame:
    """``records`` plus ``cluster_id``, the key of the record that founded its cluster.

    The rules are those of the planar match (catalogs in ascending order, closest pairs
    first, one record per catalog in a cluster), but the distance is the angle on the
    sky and every direction within ``radius`` is a candidate. ``records`` needs ``key``
    (unique), ``catalog_id``, ``ra`` and ``decl``. Every step's tables are written.
    """
    spark = records.sparkSession
    scratch = Scratch(spark, "sphere")
    path = f"{scratch.path}/records"
    records.write.partitionBy("catalog_id").parquet(path)
    stored = spark.read.schema(records.schema).parquet(path)
    clusters = None
    members = stored.limit(0).withColumn("cluster_id", F.col(key))
    for catalog in catalog_ids(stored):
        step = stored.where(F.col("catalog_id") == catalog)
        if clusters is None:
            joined = step.withColumn("cluster_id", F.col(key))
        else:
            pairs = sphere_join(step, clusters, radius, left_key=key, right_key="cluster_id")
            taken = assign_exclusive(pairs, key, "cluster_id", scratch=Scratch(spark, "step", f"{scratch.path}/catalog-{catalog}"))
            joined = step.join(taken.select(key, "cluster_id"), key, "left").withColumn("cluster_id", F.coalesce("cluster_id", key))
        joined = scratch.save(joined, f"members-{catalog}")
        members = joined if clusters is None else members.unionByName(joined)
        sums = joined.select("cluster_id", *[v.alias(a) for a, v in zip(AXES, unit_vector(F.col("ra"), F.col("decl")))])
        if clusters is not None:
            # a cluster gains at most one member in a step, so the order of adding can't change its sum
            sums = clusters.select("cluster_id", *AXES).unionByName(sums).groupBy("cluster_id").agg(*[F.sum(a).alias(a) for a in AXES])
        ra = normalise_ra(F.degrees(F.atan2("y", "x")))
        decl = F.degrees(F.atan2(F.col("z"), F.sqrt(F.col("x") * F.col("x") + F.col("y") * F.col("y"))))
        clusters = scratch.save(sums.select("*", ra.alias("ra"), decl.alias("decl")), f"clusters-{catalog}")
    return members
