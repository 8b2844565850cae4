"""Passes that match only what changed, against plain passes over everything."""

from __future__ import annotations

import random

import brute
import pytest
from pyspark.sql import functions as F

from skymesh.operators import passes
from skymesh.operators.regions import sky_regions
from skymesh.plans.crossmatch import RECORD_COLUMNS
from skymesh.plans.inputs import clean
from skymesh.session import Scratch

RECORD = "detection_id long, catalog_id int, ra double, decl double"


def plain_passes(rows, n, by=()):
    """Cluster of each record, by its earliest member, after each of ``n`` passes over all records."""
    priors, found = None, []
    for _ in range(n):
        member, clusters = brute.crossmatch(rows, by=by, priors=priors)
        found.append({k: clusters[c]["first"] for k, c in member.items()})
        priors = [dict(cluster_id=c["first"], ra=c["ra"], decl=c["decl"], **dict(zip(by, c["by"]))) for c in clusters.values() if c["n"]]
    return found


def crowded(seed, n=300):
    """Records on a small patch, dense enough for long chains, and some far from all others."""
    rng = random.Random(seed)
    near = [(i, rng.randint(1, 4), 50 + rng.randint(0, 150) * 0.001, rng.randint(0, 40) * 0.001) for i in range(n)]
    return near + [(n + 4 * i + c, c, 80.0 + i + rng.random() * 0.002, 5.0) for i in range(30) for c in (1, 2, 3, 4)]


@pytest.mark.parametrize("case", ["odd", 1])
def test_passes_equal_plain_passes(spark, odd_dir, case):
    recs = clean(spark, odd_dir, *RECORD_COLUMNS) if case == "odd" else spark.createDataFrame(crowded(case), RECORD)
    run = passes.run_passes(recs, max_passes=3)
    want = plain_passes([r.asDict() for r in recs.collect()], 3)
    for n in range(1, len(run.members) + 1):
        assert {r.detection_id: r.cluster_id for r in run.after(n).collect()} == want[n - 1]
    assert all(w == want[len(run.members) - 1] for w in want[len(run.members):])
    sizes = [m.count() for m in run.members]
    assert sizes == sorted(sizes, reverse=True)
    if case == "odd":
        assert sizes[1] < sizes[0] / 2


def test_each_group_stops_by_its_own_rule(spark):
    rows = [(*r, i % 2) for i, r in enumerate(crowded(3))]
    recs = spark.createDataFrame(rows, RECORD + ", half int")
    run = passes.run_passes(recs, by=("half",), max_passes=3, stop=F.expr("pass_no >= 2 and n_changed <= 0.02 * records"))
    reports = {(r.half, r.pass_no): r for report in run.reports for r in report.collect()}
    found = {r.detection_id: r.cluster_id for r in run.after().collect()}
    for half in (0, 1):
        part = [r.asDict() for r in recs.where(F.col("half") == half).collect()]
        want = plain_passes(part, 3)
        mates = [{k: frozenset(o for o in w if w[o] == c) for k, c in w.items()} for w in want]
        n = 1
        while True:
            changed = sum(mates[n - 1][k] != mates[n - 2][k] for k in mates[0]) if n > 1 else None
            got = reports.pop((half, n))
            assert (got.clusters, got.n_changed, got.records) == (len(set(want[n - 1].values())), changed, len(part))
            if n == 3 or (n > 1 and changed <= 0.02 * len(part)):
                break
            n += 1
        assert {k: found[k] for k in want[0]} == want[n - 1]
    assert not reports


def test_a_stopped_run_resumes(spark, tiny_dir, out_dir, monkeypatch):
    recs = clean(spark, tiny_dir, *RECORD_COLUMNS)
    want = {(r.detection_id, r.cluster_id) for r in passes.match_epochs(recs, 2).collect()}
    whole, calls = passes.run_matching, []

    def stops(*args, **kwargs):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return whole(*args, **kwargs)

    monkeypatch.setattr(passes, "run_matching", stops)
    with pytest.raises(RuntimeError):
        passes.match_epochs(recs, 2, state_dir=out_dir)
    written = spark.read.parquet(f"{out_dir}/*/members-001").inputFiles()
    assert {(r.detection_id, r.cluster_id) for r in passes.match_epochs(recs, 2, state_dir=out_dir).collect()} == want
    assert spark.read.parquet(f"{out_dir}/*/members-001").inputFiles() == written


def test_a_long_chain_is_one_region(spark):
    rows = [(i, 1, 10 + i * 0.0029, 0.0) for i in range(10_000)] + [(20_000, 1, 200.0, 0.0)]
    scratch = Scratch(spark, "chain")
    found = sky_regions(spark.createDataFrame(rows, RECORD), 0.003, scratch).groupBy("region").count().collect()
    assert sorted(map(tuple, found)) == [(0, 10_000), (20_000, 1)]
    assert scratch._n < 40
