"""Writers for job outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_report(counts: DataFrame, path: str, sep: str = ";") -> DataFrame:
    """Write per-label counts (label, correct, wrong, total) as delimited
    text with a header, replacing any earlier output at ``path``; print the
    overall precision and return the report as written."""
    spark = counts.sparkSession
    counts.coalesce(1).write.mode("overwrite").option("header", True).option("sep", sep).csv(path)
    written = spark.read.schema("label string, correct long, wrong long, total long").option(
        "header", True
    ).option("sep", sep).csv(path)
    tot = written.agg(F.sum("correct").alias("c"), F.sum("total").alias("t")).first()
    precision = (tot["c"] / tot["t"]) if tot["t"] else None
    print(f"precision: {precision}")
    return written
