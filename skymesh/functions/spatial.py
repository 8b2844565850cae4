"""Column expressions for planar sky geometry.

Positions are (ra, decl) in degrees. Distances are planar in degrees, with no
cos(decl) factor, and the match region is a square box of half-width
``radius``. With ``wrap_ra`` the RA difference is taken modulo 360 into
[-180, 180), so the 0/360 seam is not an edge.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_RADIUS = 0.003
"""Match radius in degrees (10.8 arc-seconds): half-width of the match box."""

DEFAULT_EPS = 0.000287
"""Half-width in degrees of the boundary strip around each RA cut."""


def cell_width(radius: float) -> float:
    """Smallest power of two that is at least ``radius`` (1/256 for 0.003).

    A power of two keeps ``ra / width`` exact and, up to 8 degrees, divides
    360, so wrapped cells line up with the seam.
    """
    if not radius > 0:
        raise ValueError(f"radius must be positive, got {radius}")
    return 2.0 ** math.ceil(math.log2(radius))


def wrapped_dra(ra: Column, ref_ra: Column) -> Column:
    """``ra - ref_ra`` taken modulo 360 into [-180, 180)."""
    return F.pmod(ra - ref_ra + F.lit(180.0), F.lit(360.0)) - F.lit(180.0)


def ra_difference(ra: Column, ref_ra: Column, wrap_ra: bool) -> Column:
    return wrapped_dra(ra, ref_ra) if wrap_ra else ra - ref_ra


def planar_distance(dra: Column, ddecl: Column) -> Column:
    """sqrt(dra^2 + ddecl^2); written out rather than hypot so that every
    engine rounds it the same way."""
    return F.sqrt(dra * dra + ddecl * ddecl)


def vector_distance(a: Column, b: Column) -> Column:
    """Euclidean distance between two numeric arrays of equal length, as a
    double; arrays of unequal length raise an error."""
    sq = F.aggregate(
        F.zip_with(a, b, lambda x, y: (x.cast("double") - y.cast("double")) * (x.cast("double") - y.cast("double"))),
        F.lit(0.0),
        lambda acc, v: acc + v,
    )
    return F.when(F.size(a) == F.size(b), F.sqrt(sq)).otherwise(
        F.raise_error(F.lit("vectors of unequal length")).cast("double")
    )


def in_box(dra: Column, ddecl: Column, radius: float) -> Column:
    """Square match box, edges included."""
    r = F.lit(float(radius))
    return (F.abs(dra) <= r) & (F.abs(ddecl) <= r)


def cell_of(coord: Column, width: float) -> Column:
    """Grid cell index of a coordinate."""
    return F.floor(coord / F.lit(float(width))).cast("long")


def cell_span(coord: Column, radius: float, width: float) -> Column:
    """Array of the cell indexes that the interval [coord - radius,
    coord + radius] touches: one or two cells when width >= radius.

    The interval is widened by a hair so that a pair which passes the exact
    box test in floating point always shares a cell.
    """
    pad = float(radius) * (1.0 + 1e-9)
    lo = cell_of(coord - F.lit(pad), width)
    hi = cell_of(coord + F.lit(pad), width)
    return F.sequence(lo, hi)


def normalise_ra(ra: Column) -> Column:
    """Map an RA into [0, 360)."""
    return F.pmod(ra, F.lit(360.0))


def valid_position(ra: Column, decl: Column) -> Column:
    """True when ra is in [0, 360) and decl in [-90, 90]; null or NaN
    coordinates are invalid."""
    return (
        ra.isNotNull()
        & decl.isNotNull()
        & ~F.isnan(ra)
        & ~F.isnan(decl)
        & (ra >= 0.0)
        & (ra < 360.0)
        & (decl >= -90.0)
        & (decl <= 90.0)
    )
