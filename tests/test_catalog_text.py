"""Parsing raw catalog lines and cut files."""

from __future__ import annotations

import pytest

from skymesh.sources import catalog_text
from skymesh.sources.cuts import parse_cuts

# Made-up catalog lines for the test, one per rule.
LINES = [
    ("1;12.5;40.25;1;1", True),
    ("2;12.625;-40.5;2", True),  # four fields: no true size
    ("3;10.5;-1.25;3;x;y;2;", True),  # ignored fields, trailing separator
    (" 4 ;\t10.5 ; -1.25\t; 2 ;3\r", True),  # blanks, tab and CR
    ("5;1.05e2;-2.5E-1;1;1", True),  # exponents
    ("12345678901234;0;0;1;1", True),  # object id beyond 32 bits
    ("6,315.0,-35.2,1,1", False),  # commas
    ("7;315.0;−35.2;1;1", False),  # Unicode minus
    ("", False),
    ("   ", False),
    ("# id;ra;dec;catalog;size", False),
    ("id;ra;dec;catalog;size", False),
    ("8;NaN;1;1;1", False),
    ("9;;1;1;1", False),
    ("10;360;1;1;1", False),
    ("11;-0.5;1;1;1", False),
    ("12;1;91;1;1", False),
    ("13;1;1;1;big", False),
    ("14;1;1", False),
    ("15;+1;1;1;1", False),
    ("16;1;1;1.5;1", False),
]


def test_good_and_bad_lines(spark):
    df = spark.createDataFrame(
        [("f.txt", i + 1, line) for i, (line, _) in enumerate(LINES)], catalog_text.LINE_SCHEMA
    )
    parsed = {r["line_no"]: r for r in catalog_text.parse_lines(df).collect()}
    for i, (line, good) in enumerate(LINES):
        r = parsed[i + 1]
        assert (r["reason"] is None) == good, (line, r["reason"])
    assert parsed[2]["true_size"] is None
    assert parsed[3]["true_size"] == 2
    assert (parsed[4]["object_id"], parsed[4]["ra"], parsed[4]["decl"], parsed[4]["true_size"]) == (4, 10.5, -1.25, 3)
    assert (parsed[5]["ra"], parsed[5]["decl"]) == (105.0, -0.25)
    assert parsed[6]["object_id"] == 12345678901234
    good = catalog_text.good_records(df).count()
    bad = catalog_text.line_errors(df).count()
    assert good + bad == len(LINES)


def test_cut_lines(spark):
    df = spark.createDataFrame([("90",), (" 90.0 ",), ("",), ("2.7e2",), ("180",)], "line string")
    got = [(r["cut_index"], r["cut_ra"]) for r in parse_cuts(df).orderBy("cut_index").collect()]
    assert got == [(0, 90.0), (1, 180.0), (2, 270.0)]


def test_unreadable_cut_fails(spark):
    df = spark.createDataFrame([("90",), ("ninety",)], "line string")
    with pytest.raises(Exception):
        parse_cuts(df).collect()


def test_record_numbers_follow_file_and_line(spark, tiny_dir):
    from skymesh.plans import catalog_files

    got = catalog_files.parse_catalog_lines(spark, tiny_dir)
    rows = sorted((r["file_name"], r["line_no"], r["record_id"]) for r in got.collect())
    assert [r[2] for r in rows] == list(range(1, len(rows) + 1))
