"""Jobs on raw catalog text and cut files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymesh.functions.spatial import DEFAULT_RADIUS
from skymesh.operators.matching import match_catalogs
from skymesh.plans.inputs import table
from skymesh.session import Scratch, work_dir
from skymesh.sources import catalog_text
from skymesh.sources.cuts import DEFAULT_CUT_SET
from skymesh.sources.cuts import read_cut_points as cuts_of


def catalog_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "catalog_lines").select(
        F.col("file_name").cast("string"), F.col("line_no").cast("long"), F.col("line").cast("string")
    )


def parse_catalog_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Good catalog lines as typed records with a unique ``record_id`` (the
    record's rank in (file_name, line_no)); the rejected lines go, with the
    code of the first rule they break, to ``<out_dir>/quarantine``."""
    out = (out_dir or work_dir(spark, "parse")).rstrip("/")
    scratch = Scratch(spark, "parse", f"{out}/scratch")
    parsed = scratch.save(catalog_text.parse_lines(catalog_lines(spark, data_dir)), "parsed")
    parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason").write.mode(
        "overwrite"
    ).parquet(f"{out}/quarantine")
    good = parsed.where(F.col("reason").isNull()).select(*catalog_text.RECORD_COLUMNS)
    numbered = catalog_text.number_records(good, scratch)
    return numbered.select(
        "file_name", "line_no", "record_id", "object_id", "ra", "decl", "catalog_id", "true_size"
    )


def catalog_line_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected catalog line with the code of the first rule it breaks."""
    return catalog_text.line_errors(catalog_lines(spark, data_dir))


def read_cut_points(spark: SparkSession, data_dir: str, cut_set: str = DEFAULT_CUT_SET) -> DataFrame:
    """Sorted distinct cuts of one cut set with their 0-based indexes."""
    return cuts_of(table(spark, data_dir, "cut_points"), cut_set)


def crossmatch_catalog_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, radius: float = DEFAULT_RADIUS
) -> DataFrame:
    """Parse raw catalog lines, cross-match every good record and write the
    memberships (``<out>/members``) and the quarantined lines
    (``<out>/quarantine``).

    A record's id for founding clusters and breaking ties is its rank in
    (file_name, line_no); ``cluster_id`` is the rank of the founding record.
    """
    out = (out_dir or work_dir(spark, "catalog-files")).rstrip("/")
    lines = catalog_lines(spark, data_dir)
    parsed = catalog_text.parse_lines(lines)
    scratch = Scratch(spark, "catalog-files", f"{out}/scratch")
    parsed = scratch.save(parsed, "parsed")
    parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason").write.mode(
        "overwrite"
    ).parquet(f"{out}/quarantine")
    good = parsed.where(F.col("reason").isNull()).select(*catalog_text.RECORD_COLUMNS)
    numbered = catalog_text.number_records(good, scratch, "record_rank")
    members = match_catalogs(numbered, radius, key="record_rank", state_dir=f"{out}/state")
    members.select(
        "file_name", "line_no", "cluster_id", "object_id", "ra", "decl", "catalog_id", "true_size"
    ).write.mode("overwrite").parquet(f"{out}/members")
    return spark.read.parquet(f"{out}/members")
