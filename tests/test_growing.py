"""Stored matches that grow, the seed catalog, chance matches, intervals, and jobs on files."""

from __future__ import annotations

import os
import random

import brute
import pytest
from compare import assert_same_rows, duckdb_frame
from pyspark.sql import functions as F

from skymesh.operators import matching, summaries, zones
from skymesh.plans import crossmatch, zoned
from skymesh.plans.crossmatch import RECORD_COLUMNS
from skymesh.plans.inputs import clean

RECORD = "detection_id long, catalog_id int, ra double, decl double"
MEMBER = "detection_id long, cluster_id long, catalog_id int, ra double, decl double, object_id long, true_size int"


def test_any_catalog_can_be_the_seed(spark, tiny_dir):
    records = clean(spark, tiny_dir, *RECORD_COLUMNS)
    rows = [r.asDict() for r in records.collect()]
    want, _ = brute.crossmatch([{**r, "catalog_id": 0 if r["catalog_id"] == 3 else r["catalog_id"]} for r in rows])
    assert {r.detection_id: r.cluster_id for r in matching.match_catalogs(records, seed_catalog=3).collect()} == want


def test_chance_matches_equal_plain_sql(spark, odd_dir):
    assert_same_rows(crossmatch.chance_match_rate(spark, odd_dir), duckdb_frame(odd_dir, crossmatch.CHANCE_MATCH_RATE_SQL))


def test_zoned_match_of_a_folder(spark, tiny_dir, out_dir):
    """Lines end in LF, CR or CRLF and lie in subfolders; the report is that of the table."""
    lines = [r.line for r in spark.read.parquet(f"{tiny_dir}/catalog_lines.parquet").collect()]
    for i, end in enumerate(("\n", "\r", "\r\n")):
        os.makedirs(f"{out_dir}/in/sub{i}/deeper")
        with open(f"{out_dir}/in/sub{i}/deeper/{i}.txt", "w", newline="") as f:
            f.write("".join(line.rstrip("\r") + end for line in lines[i::3]))
    with open(f"{out_dir}/cuts.txt", "w") as f:
        f.write("270\n 9e1\n\n180.0\n90\n")
    found = zoned.match_catalog_folder(spark, f"{out_dir}/in", f"{out_dir}/cuts.txt", f"{out_dir}/out").collect()
    assert sorted(found) == sorted(zoned.zoned_crossmatch_report(spark, tiny_dir, f"{out_dir}/table").collect())
    assert spark.read.parquet(f"{out_dir}/out/quarantine").count() > 0


def test_influence_passes_along_a_long_chain(spark):
    n = 2000
    members = spark.createDataFrame([(i, i, 0, 10 + i * 0.0002, 0.0) for i in range(n)] + [(n, n, 0, 30.0, 0.0)], "detection_id long, cluster_id long, zone_id int, ra double, decl double")
    clusters = members.withColumns({"is_boundary": F.col("cluster_id") == 7, "label": F.when(F.col("cluster_id") == 7, "p2p1").otherwise("p_0")})
    found = zones.spread_influence(members, clusters.drop("detection_id"), transitive=True).groupBy("is_boundary", "label").count().collect()
    assert sorted(map(tuple, found)) == [(False, "p_0", 1), (True, "p2p1", n)]


def test_groups_and_the_seam(spark, tiny_dir):
    rows = [(1, 1, 1, 359.999, 1.0, 1, 2), (2, 1, 2, 0.003, 1.0, 1, 2), (3, 3, 1, 10.0, 0.0, 2, 1)]
    members = spark.createDataFrame(rows, MEMBER)
    wrapped = {r.cluster_id: r.ra for r in summaries.centroids(members, wrap_ra=True).collect()}
    assert wrapped == pytest.approx({1: 0.001, 3: 10.0})
    nested = summaries.collect_clusters(members.withColumn("label", F.lit("p_0")), by=("label",)).first()
    assert [(c.cluster_id, [m.detection_id for m in c.members]) for c in nested.clusters] == [(1, [1, 2]), (3, [3])]

    records = clean(spark, tiny_dir, *RECORD_COLUMNS).withColumn("north", F.col("decl") > 0)
    grouped = {r.north: tuple(r)[1:] for r in matching.ambiguity(records, by=("north",)).collect()}
    assert grouped == {n: tuple(matching.ambiguity(records.where(F.col("north") == n)).first()) for n in (True, False)}
    cuts = [90.0, 180.0]
    twice = zones.match_zones(records, cuts, epochs=2).select("detection_id", "zone_id", "cluster_id").collect()
    rows = [{**r.asDict(), "zone": sum(c <= r.ra for c in cuts)} for r in records.collect()]
    _, first = brute.crossmatch(rows, by=("zone",))
    priors = [dict(cluster_id=c["first"], ra=c["ra"], decl=c["decl"], zone=c["by"][0]) for c in first.values()]
    member, second = brute.crossmatch(rows, by=("zone",), priors=priors)
    assert {r.detection_id: r.cluster_id for r in twice} == {k: second[c]["first"] for k, c in member.items()}
