"""Dense 1-based row numbers over a global order, computed in parallel.

A window with no partition key sorts everything in one task. Here the rows
are range-partitioned on the order columns, sorted inside each partition and
tagged with ``monotonically_increasing_id`` (partition id in the high bits,
position in the low bits). One small aggregate counts rows per partition, a
window over those few counts gives each partition its offset, and a broadcast
join of the offsets turns positions into global row numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skymesh.session import Scratch


def global_row_number(
    df: DataFrame,
    order: Sequence[str],
    name: str,
    scratch: Scratch,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ascending ``order``.

    ``order`` must be unique over the rows, so that the numbering is the same
    whatever the partitioning.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    tagged = scratch.save(tagged, f"rownum-{name}")
    part = F.shiftright(F.col("_mid"), 33)
    counts = tagged.groupBy(part.alias("_p")).agg(F.count(F.lit(1)).alias("_c"))
    # One row per partition: a handful of rows however large the data is.
    offsets = counts.select(
        "_p",
        (
            F.sum("_c").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1))
        ).alias("_off"),
    ).fillna(0, ["_off"])
    pos = F.col("_mid") - F.shiftleft(part, 33)
    return (
        tagged.withColumn("_p", part)
        .join(F.broadcast(offsets), "_p")
        .withColumn(name, (F.col("_off") + pos + 1).cast("long"))
        .drop("_p", "_off", "_mid")
    )
