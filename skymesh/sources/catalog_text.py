"""Raw catalog text: reading lines and parsing them into records.

A catalog line is ``object_id;ra;dec;catalog_id[;ignored...];true_size``.
Parsing strips a trailing CR and trailing ';', splits on ';', trims spaces
and tabs from each field and applies strict number rules. Lines that fail go
to a quarantine with the code of the first rule they break; together the good
and bad lines cover the input exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skymesh.functions.ordering import global_row_number
from skymesh.functions.parsing import parse_decimal, parse_integer, strip_blanks
from skymesh.session import Scratch

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

RECORD_COLUMNS = ["file_name", "line_no", "object_id", "ra", "decl", "catalog_id", "true_size"]


def read_catalog_text(spark: SparkSession, root: str) -> DataFrame:
    """Read every text file under ``root`` as (file_name, line_no, line).

    ``file_name`` is the path relative to ``root``; ``line_no`` is 1-based.
    Lines end at LF only, so a CR stays in the line for the parser to strip.
    Line numbers come from the file splits: each split's lines are counted,
    a cumulative count over the splits of a file gives the split's first line
    number, and a row's position inside its split adds the rest. No file has
    to be read by a single task.
    """
    root = root.rstrip("/")
    raw = (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(root)
        .select(
            "value",
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
        )
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    scratch = Scratch(spark, "catalog-text")
    raw = scratch.save(raw, "lines")
    blocks = raw.groupBy("_path", "_block").agg(
        F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    w = Window.partitionBy("_path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    marker = "/" + root.lstrip("/").split(":", 1)[-1].lstrip("/") + "/"
    rel = F.substring_index(F.col("_path"), marker, -1)
    return (
        raw.join(blocks.select("_path", "_block", "_first", "_before"), ["_path", "_block"])
        .select(
            rel.alias("file_name"),
            (F.col("_before") + F.col("_mid") - F.col("_first") + 1).cast("long").alias("line_no"),
            F.col("value").alias("line"),
        )
    )


def _fields(line: Column) -> Column:
    body = F.regexp_replace(F.regexp_replace(line, "\r+$", ""), ";+$", "")
    return F.split(body, ";")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Typed fields and a ``reason`` (null for good lines) for every line.

    Returns the input columns plus object_id, ra, decl, catalog_id,
    true_size and reason.
    """
    f = F.col("_f")
    n = F.size(f)
    tagged = lines.withColumn("_f", _fields(F.col("line"))).select(
        "*",
        parse_integer(strip_blanks(F.get(f, 0)), "bigint").alias("object_id"),
        parse_decimal(strip_blanks(F.get(f, 1))).alias("ra"),
        parse_decimal(strip_blanks(F.get(f, 2))).alias("decl"),
        parse_integer(strip_blanks(F.get(f, 3)), "int").alias("catalog_id"),
        F.when(
            n >= 5, parse_integer(strip_blanks(F.element_at(f, -1)), "int")
        ).alias("true_size"),
    )
    blank = F.trim(F.regexp_replace(F.col("line"), r"[\r\t]", " ")) == ""
    reason = (
        F.when(blank, "empty")
        .when(n < 4, "too_few_fields")
        .when(F.col("object_id").isNull(), "bad_object_id")
        .when(F.col("ra").isNull(), "bad_ra")
        .when(F.col("decl").isNull(), "bad_decl")
        .when(F.col("catalog_id").isNull(), "bad_catalog_id")
        .when((F.col("ra") < 0.0) | (F.col("ra") >= 360.0), "ra_out_of_range")
        .when((F.col("decl") < -90.0) | (F.col("decl") > 90.0), "decl_out_of_range")
        .when((n >= 5) & F.col("true_size").isNull(), "bad_true_size")
    )
    return tagged.withColumn("reason", reason).drop("_f")


def good_records(lines: DataFrame) -> DataFrame:
    """Good lines as typed records (file_name, line_no and the fields)."""
    return parse_lines(lines).where(F.col("reason").isNull()).select(*RECORD_COLUMNS)


def line_errors(lines: DataFrame) -> DataFrame:
    """Rejected lines: file_name, line_no, the raw line and the reason."""
    return parse_lines(lines).where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason"
    )


def number_records(records: DataFrame, scratch: Scratch, name: str = "record_id") -> DataFrame:
    """Add ``name`` = rank of the record in ascending (file_name, line_no),
    starting at 1, computed without a single-task sort."""
    return global_row_number(records, ["file_name", "line_no"], name, scratch)
