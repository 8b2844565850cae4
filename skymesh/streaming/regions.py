"""Incremental re-matching of the sky regions a batch of changes touches.

The catalog-by-catalog match is local: the regions of ``skymesh.operators.regions`` can be
matched independently. When detections are added, revised or withdrawn, only regions that hold
one of their old or new positions can change. Those are matched again and spliced into the
previous memberships; everything else is kept as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymesh.functions.spatial import DEFAULT_RADIUS
from skymesh.operators.matching import match_catalogs
from skymesh.operators.regions import sky_regions
from skymesh.session import Scratch


def touched_records(clean: DataFrame, positions: DataFrame, radius: float, scratch: Scratch) -> DataFrame:
    """The ``clean`` records in regions that hold one of ``positions``, old or new.

    The positions take part in the regions, so a withdrawn detection still links what it linked.
    """
    both = clean.withColumn("_changed", F.lit(False)).unionByName(positions.withColumn("_changed", F.lit(True)), allowMissingColumns=True)
    placed = scratch.save(sky_regions(both, radius, scratch, name="_region"), "placed")
    touched = placed.where("_changed").select("_region").distinct()
    return placed.where(~F.col("_changed")).join(touched, "_region", "left_semi").select(*clean.columns)


def rematch_changed(
    clean: DataFrame,
    changed: DataFrame,
    radius: float = DEFAULT_RADIUS,
    state_dir: str | None = None,
) -> DataFrame | None:
    """Membership rows to upsert after the changes in ``changed``.

    ``clean``: the clean detections after the changes. ``changed``: the
    new revisions of changed detections and, with the prefix ``old_``, those they replace. Returns
    (detection_id, cluster_id, catalog_id, alive): the new memberships of
    every detection in the touched regions, and ``alive`` false for changed
    detections that left the clean table; None when nothing clean changed.
    Applied over the earlier memberships, the result equals a cold
    cross-match of ``clean``.
    """
    spark = clean.sparkSession
    scratch = Scratch(spark, "region", f"{state_dir}/region" if state_dir else None)
    after = changed.where(F.col("is_valid")).select("detection_id", "ra", "decl")
    before = changed.where(F.col("old_is_valid")).select("detection_id", F.col("old_ra").alias("ra"), F.col("old_decl").alias("decl"))
    positions = scratch.save(after.unionByName(before), "positions")
    if positions.isEmpty():
        return None
    records = scratch.save(clean.select("detection_id", "catalog_id", "ra", "decl"), "clean")
    if records.join(positions, "detection_id", "left_anti").isEmpty():
        redo = records  # every record changed, so every region is touched
    else:
        redo = touched_records(records, positions, radius, scratch)
    matched = match_catalogs(redo, radius, state_dir=state_dir).select("detection_id", "cluster_id", "catalog_id")
    gone = positions.select("detection_id").distinct().join(records, "detection_id", "left_anti").select(
        "detection_id",
        F.lit(None).cast("bigint").alias("cluster_id"),
        F.lit(None).cast("int").alias("catalog_id"),
    )
    return matched.withColumn("alive", F.lit(True)).unionByName(gone.withColumn("alive", F.lit(False)))
