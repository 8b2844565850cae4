"""Range joins on the sky written as grid equi-joins.

A plain box predicate plans as a nested-loop join. Here both sides get grid
cells of a power-of-two width w of four to eight radii: the probe side is exploded to the
one to four cells its box touches (about two on average, which is what gets shuffled), the build side keeps its own cell, and an
equi-join on the cell (plus any grouping columns) is followed by the exact box
test. Catalyst plans this as a hash or sort-merge join, partitioned on cells,
so dense sky regions spread over many tasks and AQE can split skewed cells.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymesh.functions.spatial import (
    DEFAULT_RADIUS,
    cell_of,
    cell_span,
    cell_width,
    in_box,
    planar_distance,
    ra_difference,
    vector_distance,
)


def box_join(
    left: DataFrame,
    right: DataFrame,
    radius: float = DEFAULT_RADIUS,
    *,
    left_key: str,
    right_key: str,
    left_pos: tuple[str, str] = ("ra", "decl"),
    right_pos: tuple[str, str] = ("ra", "decl"),
    by: Sequence[str] = (),
    wrap_ra: bool = False,
    left_cols: Sequence[str] = (),
    right_cols: Sequence[str] = (),
    right_as: str | None = None,
    distance: Callable[[Column, Column], Column] = planar_distance,
) -> DataFrame:
    """All (left, right) pairs with |dra| <= radius and |ddecl| <= radius.

    Returns ``left_key``, ``right_key`` (renamed ``right_as`` if given),
    ``distance``, ``dra`` and ``ddecl`` (left minus right), the ``by``
    columns, and any extra ``left_cols`` / ``right_cols``. ``left`` is the
    exploded side, so pass the smaller input there. Pairs must share every
    ``by`` column. With ``wrap_ra`` the RA difference wraps at 360.
    ``distance`` turns (dra, ddecl) into the ranking distance; it changes
    how candidates rank, never which pairs are in the box.
    """
    w = 4 * cell_width(radius)
    if wrap_ra and 360.0 % w:
        w = 360.0 / max(1, int(360.0 // radius))
    n_ra_cells = round(360.0 / w)
    by = list(by)
    rk_out = right_as or right_key
    if rk_out == left_key:
        raise ValueError("left and right keys need different output names")

    lra, ldec = left_pos
    rra, rdec = right_pos
    lx = left.select(
        F.col(left_key).alias("_lk"),
        F.col(lra).alias("_lra"),
        F.col(ldec).alias("_ldec"),
        *[F.col(b).alias(f"_by{i}") for i, b in enumerate(by)],
        *[F.col(c).alias(f"_l_{c}") for c in left_cols],
    )
    columns = cell_span(F.col("_lra"), radius, w)
    if wrap_ra:
        # Cells past the seam fold back; w divides 360, so they line up.
        columns = F.array_distinct(F.transform(columns, lambda x: F.pmod(x, F.lit(n_ra_cells))))
    lx = lx.withColumn("_cx", F.explode(columns))
    lx = lx.withColumn("_cy", F.explode(cell_span(F.col("_ldec"), radius, w)))

    rx_ra = F.pmod(F.col(rra), F.lit(360.0)) if wrap_ra else F.col(rra)
    rx = right.select(
        F.col(right_key).alias("_rk"),
        F.col(rra).alias("_rra"),
        F.col(rdec).alias("_rdec"),
        *[F.col(b).alias(f"_by{i}") for i, b in enumerate(by)],
        *[F.col(c).alias(f"_r_{c}") for c in right_cols],
        cell_of(rx_ra, w).alias("_cx"),
        cell_of(F.col(rdec), w).alias("_cy"),
    )

    keys = ["_cx", "_cy"] + [f"_by{i}" for i in range(len(by))]
    joined = lx.join(rx, keys, "inner")
    dra = ra_difference(F.col("_lra"), F.col("_rra"), wrap_ra)
    ddec = F.col("_ldec") - F.col("_rdec")
    joined = joined.withColumn("dra", dra).withColumn("ddecl", ddec)
    joined = joined.where(in_box(F.col("dra"), F.col("ddecl"), radius))
    return joined.select(
        F.col("_lk").alias(left_key),
        F.col("_rk").alias(rk_out),
        distance(F.col("dra"), F.col("ddecl")).alias("distance"),
        "dra",
        "ddecl",
        *[F.col(f"_by{i}").alias(b) for i, b in enumerate(by)],
        *[F.col(f"_l_{c}").alias(c) for c in left_cols],
        *[F.col(f"_r_{c}").alias(c) for c in right_cols],
    )


def box_semi_join(left: DataFrame, right: DataFrame, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """The ``left`` rows with at least one ``right`` position in their box.

    Here the right side is copied to the cells that its box touches, so each
    left row meets its candidates in one place and no pairs are made.
    """
    w = cell_width(radius)
    near = right.select(F.col("ra").alias("_rra"), F.col("decl").alias("_rdec"), F.explode(cell_span(F.col("ra"), radius, w)).alias("_rcx"))
    near = near.withColumn("_rcy", F.explode(cell_span(F.col("_rdec"), radius, w)))
    same_cell = (cell_of(F.col("ra"), w) == F.col("_rcx")) & (cell_of(F.col("decl"), w) == F.col("_rcy"))
    return left.join(near, same_cell & in_box(F.col("ra") - F.col("_rra"), F.col("decl") - F.col("_rdec"), radius), "left_semi")


def nearest(
    pairs: DataFrame,
    key: str,
    other: str,
    distance: str = "distance",
    count_as: str | None = "n_candidates",
) -> DataFrame:
    """Top-1 candidate per ``key`` by (distance, other), with the candidate
    count. A hash aggregate with map-side partial aggregation, so a key with
    many candidates never has to be sorted or held whole."""
    aggs = [F.min(F.struct(F.col(distance), F.col(other))).alias("_best")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = pairs.groupBy(key).agg(*aggs)
    cols = [
        F.col(key),
        F.col(f"_best.{other}").alias(other),
        F.col(f"_best.{distance}").alias(distance),
    ]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)


def score_pairs(
    pairs: DataFrame,
    left: str,
    right: str,
    distance: Callable[[Column, Column], Column] | None = None,
    name: str = "distance",
) -> DataFrame:
    """Add ``name``: the distance between the vectors in array columns
    ``left`` and ``right`` of each pair (Euclidean by default). Vectors of
    unequal length fail the job rather than give a number."""
    fn = distance or vector_distance
    return pairs.withColumn(name, fn(F.col(left), F.col(right)))
