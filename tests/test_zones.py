"""RA zones, boundary strips and the zoned match on hand-traced cases."""

from __future__ import annotations

import pytest

from skymesh.operators import zones
from skymesh.plans.zoned import flag_boundary_clusters

QUARTERS = [90.0, 180.0, 270.0]
SCHEMA = "detection_id bigint, catalog_id int, ra double, decl double"


def boundary_rows(spark, cuts):
    points = spark.createDataFrame(list(enumerate(cuts)), "cut_index int, cut_ra double")
    return sorted((tuple(r) for r in zones.label_boundaries(points).collect()), key=lambda r: r[2])


def test_boundary_labels(spark):
    assert boundary_rows(spark, QUARTERS) == [
        (90.0, "p2p1", 0), (180.0, "p3p2", 1), (270.0, "p4p3", 2), (0.0, "p4p1", 3), (360.0, "p4p1", 4)
    ]
    assert boundary_rows(spark, [180.0]) == [(180.0, "p1p2", 0), (0.0, "p2p1", 1), (360.0, "p2p1", 2)]
    with pytest.raises(Exception, match="at least one cut"):
        boundary_rows(spark, [])


def test_five_thousand_cuts(spark):
    """Zones and strips of a long cut list, against a search in plain Python."""
    cuts = [0.07 * (i + 1) for i in range(5000)]
    eps = 0.01
    places = [0.0, 0.005, 0.07, 0.0701, 0.035, 123.456, 349.995, 350.0, 350.011, 359.995]
    df = spark.createDataFrame([(i, 1, ra, 0.0) for i, ra in enumerate(places)], SCHEMA)
    for r in zones.flag_boundary_records(df, cuts, eps).collect():
        zone = sum(c <= r["ra"] for c in cuts)
        strips = [f"p{i + 2}p{i + 1}" for i, c in enumerate(cuts) if abs(r["ra"] - c) <= eps]
        strips += ["p5001p1"] * (r["ra"] <= eps or 360 - r["ra"] <= eps)
        assert (r["zone_id"], r["is_boundary"]) == (zone, bool(strips))
        assert r["label"] == (strips[-1] if strips else f"p_{zone}")


def test_zone_ids(spark):
    df = spark.createDataFrame([(1, 1, 0.0, 0.0), (2, 1, 89.99, 0.0), (3, 1, 90.0, 0.0), (4, 1, 359.9, 0.0)], SCHEMA)
    got = {r["detection_id"]: (r["zone_id"], r["label"]) for r in zones.assign_zones(df, QUARTERS).collect()}
    assert got == {1: (0, "p_0"), 2: (0, "p_0"), 3: (1, "p_1"), 4: (3, "p_3")}
    assert {r["zone_id"] for r in zones.assign_zones(df, []).collect()} == {0}


def zoned(spark, rows, transitive=False):
    names = {i + 1: r[0] for i, r in enumerate(rows)}
    df = spark.createDataFrame([(i + 1, r[2], float(r[1]), 0.0) for i, r in enumerate(rows)], SCHEMA)
    out = zones.crossmatch_zoned(df, QUARTERS, transitive=transitive).collect()
    groups, flags = {}, {}
    for r in out:
        groups.setdefault(r["cluster_id"], []).append(names[r["detection_id"]])
        flags[names[r["detection_id"]]] = (r["is_boundary"], r["label"])
    return sorted("".join(sorted(g)) for g in groups.values()), flags


def test_cut_is_repaired(spark):
    groups, flags = zoned(spark, [("a", 89.9999, 1), ("b", 90.0001, 2)])
    assert groups == ["ab"]
    assert flags == {"a": (True, "p2p1"), "b": (True, "p2p1")}


def test_gap_wider_than_the_strip_stays_split(spark):
    groups, _ = zoned(spark, [("a", 179.999, 1), ("b", 180.001, 2)])
    assert groups == ["a", "b"]


def test_seam_shares_a_label_but_does_not_join(spark):
    groups, flags = zoned(spark, [("a", 359.9999, 1), ("b", 0.0001, 2)])
    assert groups == ["a", "b"]
    assert flags["a"][1] == flags["b"][1] == "p4p1"


def test_chain_influence(spark):
    rows = [("a", 270.0002, 1), ("b", 270.0004, 1), ("c", 270.0006, 1), ("d", 270.002, 1)]
    groups, flags = zoned(spark, rows)
    assert groups == ["a", "b", "c", "d"]
    assert {k for k, v in flags.items() if v[0]} == {"a", "b"}
    _, flags = zoned(spark, rows, transitive=True)
    assert {k for k, v in flags.items() if v[0]} == {"a", "b", "c"}


def test_invalid_positions_fail(spark):
    df = spark.createDataFrame([(1, 1, 400.25, 0.0)], SCHEMA)
    with pytest.raises(Exception):
        zones.assign_zones(df, QUARTERS).collect()
    df = spark.createDataFrame([(1, 1, None, 0.0)], SCHEMA)
    with pytest.raises(Exception):
        zones.assign_zones(df, QUARTERS).collect()


def test_boundary_clusters_come_from_stored_members(spark, tiny_dir):
    """The detections are not read again for the boundary strip once the zones are matched."""
    flagged = flag_boundary_clusters(spark, tiny_dir)
    assert not any("detections" in name for name in flagged.inputFiles())
