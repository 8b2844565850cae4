"""RA cut files: one cut per line, in any order and spelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skymesh.functions.parsing import DECIMAL_PATTERN

DEFAULT_CUT_SET = "quarters"


def parse_cuts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Distinct cut values with ``cut_index`` = 0-based ascending rank.

    White space around a line is trimmed and empty lines dropped. A line that is not a decimal
    or exponent number fails the job. Repeated values count once, whatever
    their spelling. Cut files are small (a few lines), so ranking them in one
    window is fine.
    """
    v = F.regexp_replace(F.col(line_col), r"^\s+|\s+$", "")
    vals = lines.select(v.alias("_v")).where(F.col("_v") != "")
    vals = vals.select(
        F.when(
            F.col("_v").rlike(DECIMAL_PATTERN), F.col("_v").try_cast("double")
        ).otherwise(
            F.raise_error(F.concat(F.lit("unreadable cut line: "), F.col("_v")))
        ).alias("cut_ra")
    ).distinct()
    return vals.select(
        (F.row_number().over(Window.orderBy("cut_ra")) - 1).cast("int").alias("cut_index"),
        "cut_ra",
    )


def read_cut_points(cut_points: DataFrame, cut_set: str = DEFAULT_CUT_SET) -> DataFrame:
    """Cuts of one cut set from the cut_points table (cut_set, line_no, line)."""
    return parse_cuts(cut_points.where(F.col("cut_set") == cut_set))


def read_cut_file(spark, path: str) -> DataFrame:
    """Cuts from a text file with one RA per line."""
    return parse_cuts(spark.read.text(path), "value")


def cut_values(cuts: DataFrame) -> list[float]:
    """The ascending cut values as a Python list (a cut file is a handful of
    numbers; they become literals in zone expressions)."""
    return [float(r[0]) for r in cuts.orderBy("cut_index").select("cut_ra").collect()]
