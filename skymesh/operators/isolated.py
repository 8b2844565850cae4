"""Groups of records that a match can join without comparing candidates.

Most of the sky is empty: the records around an object are one per catalog, all within
one match box, and nothing else is near. Whatever the distances, such records join one
cluster: each newcomer has the others' centroid in its box and no rival for it. "Near" is
the reach of ``skymesh.operators.regions``, beyond which records never compete. A match that
starts from prior centroids has at most one of them in such a group, which is then its cluster.

The groups are found with a single shuffle, by tiles of the sky. A tile is cut into strips of
right ascension, and the records of a strip, with those in reach on either side, into runs that
no gap in declination wider than the reach divides. A run is such a group if it has no record
from outside the strip and the tile; all others are left to the match.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skymesh.functions.spatial import cell_of, cell_span, cell_width
from skymesh.operators.regions import harmonic

#: Catalogs in a match up to which the groups hold; more could drift across the gaps.
MOST_CATALOGS = 10

#: A tile has 2 ** TILE_BITS strips.
TILE_BITS = 5


def isolated_groups(records: DataFrame, radius: float, *, key: str, by: Sequence[str] = (), seed_catalog: int | None = None, priors: DataFrame | None = None) -> DataFrame:
    """Add to each record of an isolated group ``_ckey``, the key of the record that founds its
    cluster, and to the group's last record ``_n``, ``_sum_ra`` and ``_sum_decl``, the sums over its
    members in the order in which the match takes them. All are null for other records.

    ``priors`` (``cluster_id``, ``ra``, ``decl`` and the ``by`` columns) are returned as further rows with
    their id in ``_prior``, which is null for records; ``_prior_of`` is the id of the prior in a record's group."""
    reach = radius * harmonic(MOST_CATALOGS) * (1 + 1e-9)
    strip = cell_width(reach)
    tile = strip * 2**TILE_BITS
    within = float(radius) * (1 - 1e-9)

    placed = records.withColumn("_prior", F.lit(None).cast("long"))
    if priors is not None:
        placed = placed.unionByName(priors.select(F.col("cluster_id").cast("long").alias("_prior"), "ra", "decl", *by), allowMissingColumns=True)
    placed = placed.withColumn("_tx", F.explode_outer(cell_span(F.col("ra"), reach, tile)))
    placed = placed.withColumn("_ty", F.explode_outer(cell_span(F.col("decl"), reach, tile))).repartition(*by, "_tx", "_ty")
    strips = F.filter(cell_span(F.col("ra"), reach, strip), lambda s: F.shiftright(s, TILE_BITS) == F.col("_tx"))
    own = (F.col("_strip") == cell_of(F.col("ra"), strip)) & (F.col("_ty") == cell_of(F.col("decl"), tile))
    placed = placed.withColumn("_strip", F.explode_outer(strips)).withColumn("_own", F.coalesce(own, F.lit(True)))

    place = [*by, "_tx", "_ty", "_strip"]
    along = Window.partitionBy(*place).orderBy("decl")
    placed = placed.withColumn("_gap", F.coalesce(F.col("decl") - F.lag("decl").over(along) > reach, F.lit(True)).cast("int"))
    placed = placed.withColumn("_run", F.sum("_gap").over(along.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    taken = Window.partitionBy(*place, "_run").orderBy(F.col("catalog_id") != F.lit(seed_catalog), "catalog_id")
    so_far = taken.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run = taken.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    record = F.col("_prior").isNull()
    same = (F.lag("catalog_id").over(taken) == F.col("catalog_id")) | (F.lag("_prior").over(taken).isNotNull() & ~record)
    rival = ~F.col("_own") | F.coalesce(same, F.lit(False))
    placed = placed.withColumn("_rival", rival)
    fits = [F.max(c).over(run) - F.min(c).over(run) <= within for c in ("ra", "decl")]
    alone = reduce(lambda a, b: a & b, [~F.max("_rival").over(run), *fits, *[F.col(b).isNotNull() for b in by]])
    placed = placed.withColumns(
        {
            "_alone": alone,
            "_first": F.first(F.when(record, F.col(key)), ignorenulls=True).over(run).cast("long"),
            "_prior_of": F.max("_prior").over(run),
            "_size": F.count_if(record).over(run),
            "_n": F.count_if(record).over(so_far),
            "_sum_ra": F.sum(F.when(record, F.col("ra"))).over(so_far),
            "_sum_decl": F.sum(F.when(record, F.col("decl"))).over(so_far),
        }
    )
    last = F.col("_alone") & (F.col("_n") == F.col("_size")) & record
    return placed.where("_own").select(
        *records.columns,
        "_prior",
        F.when(F.col("_alone"), F.col("_first")).alias("_ckey"),
        F.when(F.col("_alone"), F.col("_prior_of")).alias("_prior_of"),
        *[F.when(last, F.col(c)).alias(c) for c in ("_n", "_sum_ra", "_sum_decl")],
    )
