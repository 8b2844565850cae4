"""Parts of the sky that can be matched independently.

A cluster of k members has every member within r * (H_k - 1) of its centroid on
each axis (H_k the k-th harmonic number), because each newcomer joins within r of
the centroid and moves it by at most r / (k + 1). A record that is a candidate of a
cluster, or of the centroid that a cluster left behind, is within r of it and so
within r * H_k of every member. With N catalogs, records that ever compete are thus
linked through records closer than r * H_N on both axes.

Records are first merged to grid cells, each with the box around its records, and
neighbouring cells are linked when their boxes come that close. So the links grow
with the occupied sky and not with the pairs in crowded fields. Regions may be larger
than need be, never smaller.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymesh.functions.spatial import cell_of, cell_width
from skymesh.operators.components import components
from skymesh.session import Scratch

#: Steps to half of a cell's neighbours; the other half has the cell as its neighbour.
HALF_RING = [(0, 1), (1, -1), (1, 0), (1, 1)]


def harmonic(n: int) -> float:
    return sum(1.0 / k for k in range(1, n + 1))


def sky_regions(records: DataFrame, radius: float, scratch: Scratch, *, key: str = "detection_id", by: Sequence[str] = (), name: str = "region") -> DataFrame:
    """Add ``name``, the smallest ``key`` of the record's region. Records that differ in a ``by`` column never share one."""
    by = list(by)
    reach = radius * harmonic(max(records.select("catalog_id").distinct().count(), 1)) * (1 + 1e-9)
    width = cell_width(reach)
    placed = records.withColumns({"_cx": cell_of(F.col("ra"), width), "_cy": cell_of(F.col("decl"), width)})
    cell = [*by, "_cx", "_cy"]
    box = [f(c).alias(f"{n}_{c}") for n, f in (("min", F.min), ("max", F.max)) for c in ("ra", "decl")]
    cells = scratch.save(placed.groupBy(*cell).agg(F.min(key).alias("_node"), *box), "cells")

    steps = F.array(*(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x, y in HALF_RING))
    near = cells.select("*", F.explode(steps).alias("_step")).withColumns({"_cx": F.col("_cx") + F.col("_step.x"), "_cy": F.col("_cy") + F.col("_step.y")})
    pairs = near.alias("a").join(cells.alias("b"), cell)
    close = [F.greatest(F.col(f"b.min_{c}") - F.col(f"a.max_{c}"), F.col(f"a.min_{c}") - F.col(f"b.max_{c}")) <= reach for c in ("ra", "decl")]
    linked = components(pairs.where(close[0] & close[1]).select(F.col("a._node").alias("u"), F.col("b._node").alias("v")), scratch)
    region = cells.join(linked, F.col("_node") == F.col("id"), "left").select(*cell, F.coalesce("component", "_node").alias(name))
    return placed.join(region, cell).select(*records.columns, name)
