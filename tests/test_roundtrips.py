"""Round trips through files: catalog text written out and read back, the
report file, and the agreement of two memberships."""

from __future__ import annotations

import os
import tempfile

from skymesh.operators.summaries import mates_agreement
from skymesh.sources import catalog_text
from skymesh.sources.sinks import write_report


def test_catalog_text_round_trip(spark, tiny_dir):
    lines = spark.read.parquet(f"{tiny_dir}/catalog_lines.parquet").collect()
    root = tempfile.mkdtemp(prefix="skymesh-text-")
    by_file = {}
    for r in lines:
        by_file.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    for name, rows in by_file.items():
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        rows.sort()
        assert [n for n, _ in rows] == list(range(1, len(rows) + 1))
        with open(f"{root}/{name}", "w", newline="") as fh:
            fh.write("\n".join(t for _, t in rows) + "\n")
    got = catalog_text.read_catalog_text(spark, root).collect()
    assert sorted((r["file_name"], r["line_no"], r["line"]) for r in got) == sorted(
        (r["file_name"], r["line_no"], r["line"]) for r in lines
    )


def test_report_round_trip_replaces_earlier_output(spark, out_dir):
    path = f"{out_dir}/report"
    first = spark.createDataFrame([("p_0", 3, 1, 4)], "label string, correct long, wrong long, total long")
    write_report(first, path)
    second = spark.createDataFrame(
        [("p_1", 2, 0, 2), ("p4p1", 1, 1, 2)], "label string, correct long, wrong long, total long"
    )
    back = write_report(second, path)
    assert sorted(tuple(r) for r in back.collect()) == [("p4p1", 1, 1, 2), ("p_1", 2, 0, 2)]
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.startswith("part-"))
    assert text.splitlines()[0] == "label;correct;wrong;total"


def test_mates_agreement(spark):
    schema = "detection_id bigint, catalog_id int, cluster_id bigint"
    a = spark.createDataFrame([(1, 1, 1), (2, 2, 1), (3, 1, 3), (4, 2, 3), (5, 1, 5)], schema)
    b = spark.createDataFrame([(1, 1, 1), (2, 2, 1), (3, 1, 3), (4, 2, 5), (5, 1, 5)], schema)
    got = {r[0]: (r[1], r[2], r[3]) for r in mates_agreement(a, b).collect()}
    assert got == {1: (3, 1, 2), 2: (2, 1, 1)}


def test_cut_file_round_trip(spark):
    from skymesh.sources.cuts import cut_values, read_cut_file

    root = tempfile.mkdtemp(prefix="skymesh-cuts-")
    with open(f"{root}/cuts.txt", "w") as fh:
        fh.write("270\n 90.0 \n\n1.8e2\n90\n")
    assert cut_values(read_cut_file(spark, f"{root}/cuts.txt")) == [90.0, 180.0, 270.0]
