"""Right-ascension zones defined by a list of cut points.

Zone ``i`` is the half-open interval [cut[i-1], cut[i]), with 0 and 360 as
the outer edges; a position's zone id is the number of cuts <= its RA. The
cuts are one literal array that each row searches by halving, so the
expression has the same size for three cuts and for many thousands.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_leading(cuts: Sequence[float], holds: Callable[[Column], Column]) -> Column:
    """How many of the sorted cuts fulfil ``holds``, which must hold for all
    cuts up to some point and for none after it."""
    cuts = sorted(float(c) for c in cuts)
    if not cuts:
        return F.lit(0)
    steps = [1 << k for k in range(len(cuts).bit_length() - 1, -1, -1)]
    every = F.lit(cuts)

    def advance(found: Column, step: Column) -> Column:
        ahead = found + step
        return F.when((ahead <= len(cuts)) & holds(F.get(every, ahead - 1)), ahead).otherwise(found)

    return F.aggregate(F.lit(steps).cast("array<int>"), F.lit(0), advance)


def zone_id_of(ra: Column, cuts: Sequence[float]) -> Column:
    """Number of cuts <= ra, as an int."""
    return count_leading(cuts, lambda cut: cut <= ra).cast("int")


def zone_label(zone_id: Column) -> Column:
    """'p_<zone_id>'."""
    return F.concat(F.lit("p_"), zone_id.cast("string"))


def cut_label(cut_index: Column, n: Column) -> Column:
    """Label of the strip around a cut: ``p{i+2}p{i+1}`` for the 0-based cut
    i of several, ``p1p2`` for a single cut."""
    name = F.concat(F.lit("p"), (cut_index + 2).cast("string"), F.lit("p"), (cut_index + 1).cast("string"))
    return F.when(n == 1, F.lit("p1p2")).otherwise(name)


def seam_label(n: Column) -> Column:
    """Label of the strips at 0 and 360, which count as one boundary."""
    return F.when(n == 1, F.lit("p2p1")).otherwise(F.concat(F.lit("p"), (n + 1).cast("string"), F.lit("p1")))


def boundary_label_of(ra: Column, cuts: Sequence[float], eps: float) -> Column:
    """Label of the boundary strip that holds ``ra``, or null when none does.

    Where strips overlap, the seam comes before the cuts and a later cut
    before an earlier one.
    """
    n, half = F.lit(len(cuts)), F.lit(float(eps))
    last = count_leading(cuts, lambda cut: cut - ra <= half)
    near = F.abs(ra - F.get(F.lit(sorted(float(c) for c in cuts)), last - 1)) <= half
    at_seam = (F.abs(ra) <= half) | (F.abs(ra - 360.0) <= half)
    return F.when(at_seam, seam_label(n)).when((last > 0) & near, cut_label(last - 1, n))
