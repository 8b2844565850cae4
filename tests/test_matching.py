"""The catalog-by-catalog cross-match: hand-traced cases, and agreement with
a plain-Python greedy version on the small tables."""

from __future__ import annotations

import brute
import pytest
from pyspark.sql import functions as F

from skymesh.operators import assign, matching
from skymesh.operators.assign import assign_exclusive
from skymesh.operators.matching import ambiguity, match_catalogs, refine_clusters, run_matching
from skymesh.plans import crossmatch as xm
from skymesh.plans import priors as pr
from skymesh.plans.inputs import clean

SCHEMA = "detection_id bigint, catalog_id int, ra double, decl double"


def run_case(spark, rows, **kw):
    """rows: (name, ra, decl, catalog); ids follow the listed order.
    Returns the clusters as sorted strings of member names."""
    names = {i + 1: r[0] for i, r in enumerate(rows)}
    df = spark.createDataFrame(
        [(i + 1, r[3], float(r[1]), float(r[2])) for i, r in enumerate(rows)], SCHEMA
    )
    got = match_catalogs(df, **kw).select("detection_id", "cluster_id").collect()
    groups = {}
    for r in got:
        groups.setdefault(r["cluster_id"], []).append(names[r["detection_id"]])
    return sorted("".join(sorted(g)) for g in groups.values())


CASES = {
    "triple": ([("a", 10, 5, 1), ("b", 10.0002, 5, 2), ("c", 10.0001, 5.0003, 3)], ["abc"]),
    "box": ([("a", 20, 0, 1), ("b", 20.0029, 0.0029, 2), ("c", 21, 0, 1), ("d", 21.0031, 0, 2)], ["ab", "c", "d"]),
    "evict": ([("a", 30, 0, 1), ("b", 30.002, 0, 2), ("c", 30.0005, 0, 2)], ["ac", "b"]),
    "order": ([("a", 40, 0, 1), ("b", 40.002, 0, 2), ("c", 39.9995, 0, 2)], ["ac", "b"]),
    "fallback": (
        [("a", 50, 0, 1), ("b", 50.002, 0, 1), ("c", 50.0001, 0, 2), ("d", 50.0008, 0, 2)],
        ["ac", "bd"],
    ),
    "noseed": ([("a", 60, 0, 2), ("b", 60.0002, 0, 3)], ["ab"]),
    "dup": ([("a", 70, 0, 1), ("b", 70, 0, 1)], ["a", "b"]),
    "drift": ([("a", 80, 0, 1), ("b", 80.0028, 0, 2), ("c", 80.0042, 0, 3)], ["abc"]),
    "corner": (
        [("a", 100, 0, 1), ("b", 100.0029, 0.0029, 2), ("c", 100.0031, 0.0014, 2)],
        ["ab", "c"],
    ),
    "gap": ([("a", 179.999, 0, 1), ("b", 180.001, 0, 2)], ["ab"]),
    "seam": ([("a", 359.9999, 0, 1), ("b", 0.0001, 0, 2)], ["a", "b"]),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_hand_traced_case(spark, case):
    rows, expected = CASES[case]
    assert run_case(spark, rows) == expected


def test_seam_joins_with_wrapped_ra(spark):
    rows, _ = CASES["seam"]
    assert run_case(spark, rows, wrap_ra=True) == ["ab"]


def test_empty_input_gives_empty_result(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert match_catalogs(df).count() == 0


def _brute_members(spark, data_dir, **kw):
    recs = [r.asDict() for r in clean(spark, data_dir).select(*xm.RECORD_COLUMNS).collect()]
    member, _ = brute.crossmatch(recs, **kw)
    return recs, member


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_flagship_equals_plain_greedy(spark, request, which, out_dir):
    data_dir = request.getfixturevalue(which)
    recs, member = _brute_members(spark, data_dir)
    got = xm.crossmatch_detections(spark, data_dir, out_dir)
    rows = {r["detection_id"]: r["cluster_id"] for r in got.collect()}
    assert rows == member
    assert got.columns == ["detection_id", "cluster_id", "catalog_id", "ra", "decl", "object_id", "true_size"]
    # No cluster holds two detections of one catalog.
    assert got.groupBy("cluster_id", "catalog_id").count().where("count > 1").count() == 0


def test_flagship_resumes_after_a_stop(spark, tiny_dir, out_dir, monkeypatch):
    from skymesh.operators import matching

    want = {r[0]: r[1] for r in xm.crossmatch_detections(spark, tiny_dir).collect()}
    step, started = matching._match_step, []

    def stopped(*args):
        started.append(args)
        if len(started) == 3:
            raise KeyboardInterrupt
        return step(*args)

    monkeypatch.setattr(matching, "_match_step", stopped)
    with pytest.raises(KeyboardInterrupt):
        xm.crossmatch_detections(spark, tiny_dir, out_dir)
    n_catalogs = clean(spark, tiny_dir, "catalog_id").distinct().count()
    assert {r[0]: r[1] for r in xm.crossmatch_detections(spark, tiny_dir, out_dir).collect()} == want
    assert len(started) == 3 + n_catalogs - 2  # the two finished catalogs aren't matched again


def test_new_delivery_under_the_same_name_is_matched(spark, tiny_dir, tmp_path):
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    detections = spark.read.parquet(f"{tiny_dir}/detections.parquet")
    priors = spark.read.parquet(f"{tiny_dir}/prior_centroids.parquet")
    for part, few in ((detections.where("detection_id % 2 = 0"), priors.limit(10)), (detections, priors)):
        part.coalesce(1).write.mode("overwrite").parquet(f"{data}/detections.parquet")
        few.coalesce(1).write.mode("overwrite").parquet(f"{data}/prior_centroids.parquet")
        kept = xm.crossmatch_detections(spark, data, out).count(), pr.refine_from_prior(spark, data, f"{out}/warm")
        fresh = pr.refine_from_prior(spark, data)
        assert kept[0] == clean(spark, data, "detection_id").count()
        assert sorted(kept[1].fillna(-1).collect()) == sorted(fresh.fillna(-1).collect())


def test_result_does_not_depend_on_row_order(spark, tiny_dir):
    recs = clean(spark, tiny_dir).select(*xm.RECORD_COLUMNS)
    a = {r[0]: r[1] for r in match_catalogs(recs).select("detection_id", "cluster_id").collect()}
    shuffled = recs.repartition(7, F.rand(3)).orderBy(F.rand(5))
    b = {r[0]: r[1] for r in match_catalogs(shuffled).select("detection_id", "cluster_id").collect()}
    assert a == b


def test_wrap_equals_plain_greedy(spark, odd_dir):
    _, member = _brute_members(spark, odd_dir, wrap_ra=True)
    got = {r[0]: r[1] for r in xm.crossmatch_wrap(spark, odd_dir).collect()}
    assert got == member


def test_by_field_equals_plain_greedy(spark, tiny_dir):
    _, member = _brute_members(spark, tiny_dir, by=("field_id",))
    got = {r[0]: r[2] for r in xm.crossmatch_by_field(spark, tiny_dir).collect()}
    assert got == member


def test_warm_start_equals_plain_greedy(spark, tiny_dir):
    recs = clean(spark, tiny_dir).select(*xm.RECORD_COLUMNS)
    pri = spark.read.parquet(f"{tiny_dir}/prior_centroids.parquet").select("cluster_id", "ra", "decl")
    member, clusters = brute.crossmatch(
        [r.asDict() for r in recs.collect()], priors=[r.asDict() for r in pri.collect()]
    )
    members, _ = refine_clusters(recs, pri)
    got = {r["detection_id"]: (r["cluster_id"], r["prior_id"]) for r in members.collect()}
    want = {}
    for k, ck in member.items():
        want[k] = (clusters[ck]["first"], ck[0] if ck[1] == 0 else None)
    assert got == want


def test_assign_exclusive_is_greedy(spark, tiny_dir):
    pairs = pr.prior_pairs(spark, tiny_dir)
    c2 = clean(spark, tiny_dir).where("catalog_id = 2").select("detection_id")
    p2 = pairs.join(c2, "detection_id", "left_semi")
    want = brute.greedy([(r["distance"], r["cluster_id"], r["detection_id"]) for r in p2.collect()])
    got = pr.assign_exclusive(spark, tiny_dir)
    assert {r[0]: (r[1], r[2]) for r in got.collect()} == want


def test_assign_exclusive_on_ties(spark):
    # Equal distances everywhere: ties go to the smaller cluster, then detection.
    rows = [(d, c, 1.0) for d in (1, 2, 3) for c in (10, 20)]
    pairs = spark.createDataFrame(rows, "detection_id bigint, cluster_id bigint, distance double")
    got = {r[0]: r[1] for r in assign_exclusive(pairs, "detection_id", "cluster_id").collect()}
    assert got == {1: 10, 2: 20}


def _records(spark, rows):
    return spark.createDataFrame(
        [(i + 1, r[3], float(r[1]), float(r[2])) for i, r in enumerate(rows)], SCHEMA
    )


def test_ambiguity_on_fallback(spark):
    r = ambiguity(_records(spark, CASES["fallback"][0])).first()
    assert (r["ambiguity_sum"], r["ambiguity_mean"], r["ambiguity_normalised"]) == (4, 1.0, 1.0)


# Made-up positions, each too far from the others to match.
EXAMPLE = [("1", 12.5, 40.0, 1), ("2", 12.6, 40.1, 2), ("3", 12.7, 40.0, 3), ("4", 12.8, 40.2, 1), ("5", 12.9, 40.3, 2)]


def test_example_rows_stay_single(spark):
    assert run_case(spark, EXAMPLE) == ["1", "2", "3", "4", "5"]
    r = ambiguity(_records(spark, EXAMPLE)).first()
    assert r["ambiguity_sum"] == -3


def test_catalog_files_match_equals_plain_greedy(spark, odd_dir, out_dir):
    from skymesh.plans import catalog_files

    good = catalog_files.parse_catalog_lines(spark, odd_dir).collect()
    recs = [
        {"rank": r["record_id"], "catalog_id": r["catalog_id"], "ra": r["ra"], "decl": r["decl"],
         "key": (r["file_name"], r["line_no"])}
        for r in good
    ]
    member, _ = brute.crossmatch(recs, key="rank")
    want = {r["key"]: member[r["rank"]] for r in recs}
    got = catalog_files.crossmatch_catalog_files(spark, odd_dir, out_dir)
    assert {(r["file_name"], r["line_no"]): r["cluster_id"] for r in got.collect()} == want
    assert got.count() == len(recs)


def test_until_stable_stops_each_group_on_its_own(spark, tiny_dir):
    from skymesh.operators.passes import match_until_stable

    recs = clean(spark, tiny_dir, "detection_id", "catalog_id", "ra", "decl").withColumn(
        "north", F.col("decl") >= 0
    )
    grouped = {
        r["detection_id"]: (r["cluster_id"], r["passes"])
        for r in match_until_stable(recs, 6, by=("north",)).collect()
    }
    want = {}
    for half in (True, False):
        part = recs.where(F.col("north") == half).drop("north")
        for r in match_until_stable(part, 6).collect():
            want[r["detection_id"]] = (r["cluster_id"], r["passes"])
    assert grouped == want


def test_crowded_fields_store_no_pairs(spark, out_dir):
    """In a crowd every record is near every cluster; what a step writes grows with the records."""
    rows = [(c * 1000 + i, c, 10.0 + (i * 7919 + c * 104729) % 1000 * 1e-6, (i * 31 + c * 17) % 97 * 1e-5) for c in (1, 2) for i in range(20)]
    crowd = spark.createDataFrame(rows, "detection_id bigint, catalog_id int, ra double, decl double")
    run = run_matching(crowd, state_dir=out_dir)
    assert run.candidates.count() == 20 * 20
    first = spark.read.parquet(f"{out_dir}/match-*/step-002-*/0001-round-1")
    assert first.count() <= 2 * 20
    pairs = run.candidates.select("detection_id", "ckey", "distance")
    want = {tuple(r) for r in assign_exclusive(pairs, "detection_id", "ckey").collect()}
    assert {tuple(r) for r in run.accepted.select("detection_id", "ckey", "distance", "round").collect()} == want


def test_crowded_boxes_settle_close_pairs_first(spark, monkeypatch):
    """With hundreds of records in a box, the first rounds look at near ones only, and the match is the same."""
    rows = [(c * 1000 + i, c, 10.0 + (i * 7919 + c * 104729) % 1009 * 5e-5, (i * 31 + c * 17) % 997 * 5e-5) for c in (1, 2, 3) for i in range(300)]
    crowd = spark.createDataFrame(rows, SCHEMA)
    monkeypatch.setattr(matching, "CROWDED", 0.05)
    radii = []
    join = assign.box_join
    monkeypatch.setattr(assign, "box_join", lambda left, right, radius, **kw: radii.append(radius) or join(left, right, radius, **kw))
    got = {r["detection_id"]: r["cluster_id"] for r in match_catalogs(crowd, 0.03).collect()}
    want, _ = brute.crossmatch([r.asDict() for r in crowd.collect()], 0.03)
    assert got == want
    assert radii[0] == 0.03 / 16 and set(radii) == {0.03 / 16, 0.03 / 4, 0.03}
