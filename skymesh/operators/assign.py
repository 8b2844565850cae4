"""One-to-one assignment of candidate pairs, closest pairs first.

Greedy matching takes pairs in ascending (distance, right key, left key) and
accepts a pair when neither end is taken yet. The same answer comes out of
rounds of a parallel rule: accept every pair that is the best of its left end
by (distance, right key) and the best of its right end by (distance, left
key); drop every pair touching an accepted end; repeat. Each round accepts at
least the globally shortest remaining pair, so the loop ends. A round is two
hash aggregates (with map-side partial aggregation) and two joins on the
keys; no key's pairs are ever gathered in one place.

This is how a competing record evicts a farther incumbent: the incumbent
simply loses its pair and tries its next candidate in a later round.

In crowded fields the pairs outnumber the positions by far. ``assign_in_box`` gives
the same answer from the positions: pairs are found again in each round, among what the
last one left open, and only the best of each end is ever shuffled or written. Where a
box holds very many candidates, pairs up to a small distance are settled first (``reaches``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymesh.functions.spatial import planar_distance
from skymesh.operators.boxjoin import box_join
from skymesh.session import Scratch

OPEN, DROPPED = 0, -1


def _round(pairs: DataFrame, lk: str, rk: str, d: str, rnd: int) -> DataFrame:
    """Tag every pair: accepted in this round (``round`` = rnd), dropped
    because an end was taken (-1) or still open (0)."""
    best_left = pairs.groupBy(lk).agg(
        F.min(F.struct(F.col(d), F.col(rk))).alias("_b")
    ).select(lk, F.col(f"_b.{rk}").alias(rk))
    best_right = pairs.groupBy(rk).agg(
        F.min(F.struct(F.col(d), F.col(lk))).alias("_b")
    ).select(F.col(f"_b.{lk}").alias(lk), rk)
    acc = best_left.join(best_right, [lk, rk], "inner")
    # Each accepted pair marks its two ends; a pair is accepted itself only
    # when its left end was taken together with this very right end.
    taken_l = acc.select(lk, F.col(rk).alias("_partner"))
    taken_r = acc.select(rk, F.lit(True).alias("_tr"))
    tagged = pairs.join(taken_l, lk, "left").join(taken_r, rk, "left")
    state = (
        F.when(F.col("_partner") == F.col(rk), F.lit(rnd))
        .when(F.col("_partner").isNotNull() | F.col("_tr").isNotNull(), F.lit(DROPPED))
        .otherwise(F.lit(OPEN))
    )
    return tagged.select(lk, rk, d, state.alias("round"))


def assign_exclusive(
    pairs: DataFrame,
    left_key: str,
    right_key: str,
    distance: str = "distance",
    *,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Greedy one-to-one matching of ``pairs``.

    Returns the accepted pairs with ``left_key``, ``right_key``,
    ``distance`` and ``round`` (1-based round that accepted the pair).
    ``pairs`` may be lazy: the first round reads it once and writes every
    pair with its state, so ``round_tables(scratch)`` can give back all
    candidates later. Each round's table is written under ``scratch`` so the
    lineage stays short; whether pairs remain is read from that table. Rounds
    go on for as long as pairs are open. Each accepts at least one pair; only
    distances that can't be compared could prevent that, and fail the job.
    """
    spark = pairs.sparkSession
    scratch = scratch or Scratch(spark, "assign")
    lk, rk, d = left_key, right_key, distance
    remaining = pairs.select(lk, rk, d)
    tables: list[DataFrame] = []
    rnd = 0
    while True:
        rnd += 1
        table = scratch.save(_round(remaining, lk, rk, d, rnd), f"round-{rnd}")
        tables.append(table.where(F.col("round") == rnd))
        remaining = table.where(F.col("round") == OPEN).select(lk, rk, d)
        left = table.agg(F.count_if(F.col("round") == OPEN), F.count_if(F.col("round") == rnd)).first()
        if left[0] == 0:
            break
        if left[1] == 0:
            raise RuntimeError("no pair could be accepted: distances must be comparable and not null")
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    return out


def assign_in_box(
    left: DataFrame,
    right: DataFrame,
    radius: float,
    *,
    left_key: str,
    right_key: str,
    by: Sequence[str] = (),
    wrap_ra: bool = False,
    distance: Callable[[Column, Column], Column] = planar_distance,
    reaches: Sequence[float] = (),
    scratch: Scratch,
) -> DataFrame:
    """``assign_exclusive`` of the pairs that ``box_join`` finds between ``left``
    and ``right``, with the same rounds, but without keeping pairs.

    ``reaches`` are ascending distances below ``radius``: all pairs up to the first are settled
    before longer ones are looked for, and so on. The pairs taken are the same, as the closest
    go first anyway, but more rounds may be counted. It needs the planar distance.

    Each round writes one row for each end that had a candidate: with its number where the
    pair was accepted, else ``OPEN`` for a left and ``DROPPED`` for a right end, which both go on.
    """
    lk, rk = left_key, right_key
    taken: DataFrame | None = None
    rnd = 0
    for reach in [*reaches, radius]:
        open_left, open_right = left, right
        if taken is not None:
            open_left, open_right = left.join(taken.select(lk), lk, "left_anti"), right.join(taken.select(rk), rk, "left_anti")
        while True:
            rnd += 1
            pairs = box_join(open_left, open_right, reach, left_key=lk, right_key=rk, by=by, wrap_ra=wrap_ra, distance=distance)
            if reach != radius:
                pairs = pairs.where(F.col("distance") <= reach)
            best_left = pairs.groupBy(lk).agg(F.min(F.struct("distance", rk)).alias("_b")).select(lk, f"_b.{rk}", "_b.distance", F.lit(True).alias("_l"))
            best_right = pairs.groupBy(rk).agg(F.min(F.struct("distance", lk)).alias("_b")).select(f"_b.{lk}", rk, F.lit(True).alias("_r"))
            state = F.when(F.col("_l") & F.col("_r"), rnd).when(F.col("_l"), OPEN).otherwise(DROPPED)
            ends = best_left.join(best_right, [lk, rk], "full_outer").select(lk, rk, "distance", state.alias("round"))
            table = scratch.save(ends, f"round-{rnd}")
            accepted = table.where(F.col("round") == rnd)
            taken = accepted if taken is None else taken.unionByName(accepted)
            n_left, n_right, n_taken = table.agg(*[F.count_if(F.col("round") == s) for s in (OPEN, DROPPED, rnd)]).first()
            if n_left and n_right and not n_taken:
                raise RuntimeError("no pair could be accepted: distances must be comparable and not null")
            if not n_left or not n_right:
                break
            open_left = left.join(table.where(F.col("round") == OPEN).select(lk), lk, "left_semi")
            open_right = right.join(table.where(F.col("round") == DROPPED).select(rk), rk, "left_semi")
    return taken
