"""Groups of records without rivals are joined as the catalog steps would join them."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from skymesh.operators.matching import run_matching

SCHEMA = "detection_id bigint, catalog_id int, ra double, decl double, zone int"


def everything(match):
    """The rows of all tables of a match, with distances to 12 digits."""
    pair = ["catalog_id", "detection_id", "ckey", F.round("distance", 12).alias("distance")]
    tables = match.members.select(*sorted(match.members.columns)), match.clusters.select(*sorted(match.clusters.columns)), match.accepted.select(*pair, "round"), match.candidates.select(*pair)
    return [sorted(map(str, t.collect())) for t in tables]


def scattered(n=400):
    """Objects on a patch of sky, some of them close together, each seen by up to five catalogs, now and then twice."""
    rng = random.Random(5)
    rows = []
    for _ in range(n):
        ra, decl, spread = 9.8 + rng.random() ** 3, -0.2 + rng.random() ** 3, rng.choice([1e-4, 1e-3])
        for catalog in range(1, 6):
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 2])):
                rows.append((len(rows) + 1, catalog, rng.gauss(ra, spread), rng.gauss(decl, spread), int(ra > 10.0)))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("options", [{}, {"seed_catalog": 3, "by": ("zone",)}])
def test_match_is_the_same_with_all_records_in_the_steps(spark, out_dir, options):
    spark.createDataFrame(scattered(), SCHEMA).write.parquet(f"{out_dir}/records")
    records = spark.read.parquet(f"{out_dir}/records")
    assert everything(run_matching(records, **options)) == everything(run_matching(records, full_rounds=True, **options))


def test_steps_get_only_records_with_rivals(spark, out_dir):
    lone = [(i, c, 10.1 + i // 3 * 0.05, 5.1 + c * 1e-4, 1) for i, c in zip(range(30), [1, 2, 3] * 10)]
    rivals = [(100, 1, 50.1, 0.1, 1), (101, 2, 50.1001, 0.1, 1), (102, 2, 50.1002, 0.1, 1)]
    no_place = [(200, 1, None, 0.1, 1), (201, 2, 60.1, None, 1), (202, 2, 70.1, 0.1, None)]
    records = spark.createDataFrame(lone + rivals + no_place, SCHEMA)
    match = run_matching(records, by=["zone"], state_dir=out_dir)
    (root,) = os.listdir(out_dir)
    in_steps = spark.read.parquet(f"{out_dir}/{root}/records").where("_split = 0")
    assert {r.detection_id for r in in_steps.collect()} == {100, 101, 102, 200, 201, 202}
    assert match.members.count() == 36
    assert match.clusters.count() == 10 + 2 + 3


def test_match_from_priors_is_the_same_with_all_records_in_the_steps(spark, out_dir):
    spark.createDataFrame(scattered(), SCHEMA).write.parquet(f"{out_dir}/records")
    records = spark.read.parquet(f"{out_dir}/records")
    # Every second object's first detection, moved a little, and priors far from all records.
    near = records.where("catalog_id = 1 and detection_id % 2 = 0").selectExpr("detection_id as cluster_id", "ra + 5e-4 as ra", "decl - 5e-4 as decl", "zone")
    far = spark.range(10_000, 10_010).selectExpr("id as cluster_id", "id / 100 as ra", "45.0D as decl", "1 as zone")
    near.unionByName(far).write.parquet(f"{out_dir}/priors")
    priors = spark.read.parquet(f"{out_dir}/priors")
    for by in ((), ("zone",)):
        got, want = run_matching(records, priors=priors, by=by, state_dir=f"{out_dir}/state"), run_matching(records, priors=priors, by=by, full_rounds=True)
        for match in (got, want):
            match.clusters = match.clusters.drop("ref_ra")
        assert everything(got) == everything(want)
        assert got.clusters.where("n_members = 0").count() >= 10
    for root in os.listdir(f"{out_dir}/state"):
        stored = spark.read.parquet(f"{out_dir}/state/{root}/records")
        assert stored.where("_split = 1 and _prior_of is not null").count() > 100
