"""Shards of nearly equal size, cut from the order of a key by sampled splitters.

Rows are drawn with chances by size, and evenly spaced draws become the splitters of
many small ranges. The ranges are then measured over all rows. One that holds over
twice its share is overfull: more draws are made inside it, until it is split or can't
be. Whole ranges, in order, are dealt to the shards by the bytes before them, so two
shards differ by about one range.

Rows with equal keys stay in one range while they fit; a larger group is cut at rows
inside it, so a key that holds a third of the data is spread like any other. Within a
shard, rows are numbered from 0 in key order. Each range is sorted on its own, and
the number of ranges grows with the rows.

A null key counts as an empty one, a null size as 0. Each repeated row gets a place of
its own. Rows without any size all go to the first shard. Columns named ``shard`` or
``slot`` are replaced, as ``withColumn`` does.
"""

from __future__ import annotations

from bisect import bisect_right

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skymesh.session import Scratch

#: Ranges that a shard is put together from, at least.
SHARD_RANGES = 128
#: Rows of a range, about; the splitters on the driver are one for each of these.
RANGE_ROWS = 1_000_000
#: Draws for each range.
RANGE_DRAWS = 8

PLACE = ["_key", "_tie", "_row"]


def _range_number(splitters: list[tuple]) -> Column:
    """The range that a row falls into: the number of splitters at or before its place."""

    @F.pandas_udf("int")
    def number(key: pd.Series, tie: pd.Series, row: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(splitters, place) for place in zip(key, tie, row)], dtype="int32")

    return number(*PLACE)


def _drawn(rows: DataFrame, share: float, seed: int) -> list[tuple]:
    """Places of rows in order, each as often as its size holds ``share / RANGE_DRAWS``, rounded up or down at random."""
    chance = F.pmod(F.xxhash64(F.lit(seed), "_tie", "_row"), F.lit(1 << 30)) / float(1 << 30)
    draws = F.floor(F.col("_size") * (RANGE_DRAWS / share) + chance)
    found = sorted(tuple(r) for r in rows.select(*PLACE, draws.alias("draws")).where("draws > 0").collect())
    return [(place, n) for *place, n in found]


def _splitters(draws: list[tuple], known: set[tuple]) -> set[tuple]:
    """Every ``RANGE_DRAWS``-th draw begins a range: at its key's first row or, if a range begins there already, at the row itself."""
    new, passed = set(), 0
    for place, n in draws:
        before, passed = passed // RANGE_DRAWS, passed + n
        if passed // RANGE_DRAWS > before:
            first = (place[0],)
            new.add(tuple(place) if first in new or first in known else first)
            if n > RANGE_DRAWS:  # larger than a range: the next one begins right after this row
                new |= {tuple(place), (*place, True)}
    return new - known


def with_shards(rows: DataFrame, shards: int, scratch: Scratch, key: str = "key", size: str = "size") -> DataFrame:
    """Add ``shard``, from 0, and ``slot``, the row's number within it, to ``rows``.

    ``key`` is a text column whose order the shards follow, ``size`` a whole number.
    """
    tie = F.xxhash64(*rows.columns)
    places = [F.coalesce(F.col(key).cast("string"), F.lit("")), tie, F.monotonically_increasing_id(), F.coalesce(F.col(size).cast("long"), F.lit(0))]
    stored = scratch.save(rows.select(F.struct(*rows.columns).alias("_all"), *(c.alias(n) for c, n in zip(places, [*PLACE, "_size"]))), "rows")
    slim = stored.select(*PLACE, "_size")
    total, n_rows = slim.agg(F.sum("_size"), F.count("*")).first()
    share = (total or 0) / max(SHARD_RANGES * shards, n_rows / RANGE_ROWS)

    splitters: list[tuple] = []
    part, seed = slim, 0
    while True:
        new = _splitters(_drawn(part, share, seed), set(splitters)) if share else set()
        splitters = sorted(new.union(splitters))
        numbered = slim.withColumn("_range", _range_number(splitters))
        ranges = sorted(numbered.groupBy("_range").agg(F.sum("_size").alias("size"), F.count("*").alias("rows")).collect())
        overfull = [r["_range"] for r in ranges if r["size"] > 2 * share and r["rows"] > 1]
        if not new or not overfull:
            break
        part, seed = numbered.where(F.col("_range").isin(overfull)), seed + 1

    dealt, before, filled = [], 0, [0] * shards
    for r in ranges:
        shard = min(int((before + r["size"] / 2) * shards / total), shards - 1) if total else 0
        dealt.append((r["_range"], shard, filled[shard]))
        before, filled[shard] = before + r["size"], filled[shard] + r["rows"]
    dealt = rows.sparkSession.createDataFrame(dealt, "_range int, _shard int, _first long")
    slot = F.col("_first") + F.row_number().over(Window.partitionBy("_range").orderBy(*PLACE)) - 1
    placed = stored.withColumn("_range", _range_number(splitters)).join(F.broadcast(dealt), "_range")
    kept = [F.col("_all")[c].alias(c) for c in rows.columns if c not in ("shard", "slot")]
    return placed.select(*kept, F.col("_shard").alias("shard"), slot.alias("slot"))
