"""Reports on cross-match memberships, checked against pandas computations
on the memberships of the plain-Python greedy matcher (odd-row tables)."""

from __future__ import annotations

import math

import brute
import pandas as pd
import pytest

from skymesh.operators import summaries
from skymesh.plans.crossmatch import RECORD_COLUMNS
from skymesh.plans.inputs import clean


@pytest.fixture(scope="module")
def members(spark, odd_dir):
    recs = [r.asDict() for r in clean(spark, odd_dir).select(*RECORD_COLUMNS).collect()]
    member, _ = brute.crossmatch(recs)
    pdf = pd.DataFrame(recs)
    pdf["cluster_id"] = pdf["detection_id"].map(member)
    sdf = spark.createDataFrame(
        [tuple(r[c] for c in RECORD_COLUMNS) + (member[r["detection_id"]],) for r in recs],
        "detection_id bigint, catalog_id int, ra double, decl double, object_id bigint, true_size int, "
        "field_id int, cluster_id bigint",
    )
    return pdf, sdf


def _verdicts(pdf):
    out = {}
    for cid, g in pdf.groupby("cluster_id"):
        ref = g.sort_values("detection_id").iloc[0]
        objs = {("o", int(o)) if not pd.isna(o) else ("d", int(d)) for o, d in zip(g["object_id"], g["detection_id"])}
        if pd.isna(ref["true_size"]):
            v = "unknown"
        elif len(objs) > 1:
            v = "mixed"
        elif len(g) == int(ref["true_size"]):
            v = "correct"
        else:
            v = "incomplete"
        out[cid] = (len(g), len(objs), v)
    return out


def test_object_catalog(members):
    pdf, sdf = members
    got = {r[0]: (r[1], r[2], r[3], r[4]) for r in summaries.centroids(sdf).collect()}
    g = pdf.groupby("cluster_id")
    assert set(got) == set(g.groups)
    for cid, grp in g:
        ra, de, n, nc = got[cid]
        assert n == len(grp) == nc
        assert math.isclose(ra, grp["ra"].mean(), rel_tol=1e-12) and math.isclose(de, grp["decl"].mean(), abs_tol=1e-12)
    assert sum(v[2] for v in got.values()) == len(pdf)


def test_fragmented_objects(members):
    pdf, sdf = members
    k = pdf.dropna(subset=["object_id"]).groupby("object_id").agg(n_clusters=("cluster_id", "nunique"), n=("cluster_id", "size"))
    want = {int(o): (r.n_clusters, r.n) for o, r in k[k.n_clusters >= 2].iterrows()}
    got = {r[0]: (r[1], r[2]) for r in summaries.fragmented_objects(sdf).collect()}
    assert got == want


def test_catalog_pair_overlap(members):
    pdf, sdf = members
    cats = sorted(pdf["catalog_id"].unique())
    sets = pdf.groupby("cluster_id")["catalog_id"].apply(set)
    want = {(a, b): sum(1 for s in sets if a in s and b in s) for i, a in enumerate(cats) for b in cats[i + 1:]}
    got = {(r[0], r[1]): r[2] for r in summaries.catalog_pair_overlap(sdf).collect()}
    assert got == want


def test_catalog_completeness(members):
    pdf, sdf = members
    objects = pdf["object_id"].dropna().nunique()
    size = pdf.groupby("cluster_id")["detection_id"].transform("size")
    got = {r[0]: (r[1], r[2], r[3]) for r in summaries.catalog_completeness(sdf).collect()}
    for cat, g in pdf.groupby("catalog_id"):
        n, cov, part = got[cat]
        assert n == len(g)
        assert math.isclose(cov, g["object_id"].dropna().nunique() / objects)
        assert math.isclose(part, (size[g.index] >= 2).sum() / len(g))


def test_catalog_counterpart(members):
    pdf, sdf = members
    got = {r[0]: (r[1], r[2]) for r in summaries.catalog_counterpart(sdf, 3).collect()}
    for cid, g in pdf.groupby("cluster_id"):
        three = g[g["catalog_id"] == 3]["detection_id"].tolist()
        assert got[cid] == ((True, three[0]) if three else (False, None))


def test_collect_clusters_round_trips(members):
    pdf, sdf = members
    nested = summaries.collect_clusters(sdf)
    back = nested.selectExpr("cluster_id", "inline(members)").collect()
    assert sorted((r["detection_id"], r["cluster_id"]) for r in back) == sorted(
        zip(pdf["detection_id"], pdf["cluster_id"])
    )
    for r in nested.collect():
        cats = [m["catalog_id"] for m in r["members"]]
        assert cats == sorted(cats) and r["n_members"] == len(cats)


def test_offsets_and_distance_histogram(members):
    pdf, sdf = members
    c = pdf.groupby("cluster_id")[["ra", "decl"]].transform("mean")
    n = pdf.groupby("cluster_id")["detection_id"].transform("size")
    sel = pdf[n >= 2].assign(dra=(pdf["ra"] - c["ra"]), dde=(pdf["decl"] - c["decl"]))
    got = {r[0]: r for r in summaries.match_offsets(sdf).collect()}
    for cat, g in sel.groupby("catalog_id"):
        r = got[cat]
        assert r["n"] == len(g)
        assert math.isclose(r["mean_dra"], (g["dra"] * 3600).mean(), abs_tol=1e-9)
        rms = math.sqrt(((g["dra"] * 3600) ** 2 + (g["dde"] * 3600) ** 2).mean())
        assert math.isclose(r["rms_arcsec"], rms, rel_tol=1e-9)
    hist = {(r[0], r[1]): r[2] for r in summaries.member_distance_histogram(sdf).collect()}
    d = (sel["dra"] ** 2 + sel["dde"] ** 2) ** 0.5
    assert sum(hist.values()) == len(sel)
    assert max(b for _, b in hist) == int(math.floor(d.max() / 0.0001))


def test_catalog_combinations(members):
    pdf, sdf = members
    want = pdf.groupby("cluster_id")["catalog_id"].apply(lambda s: tuple(sorted(s))).value_counts().to_dict()
    got = {tuple(r["catalogs"]): r["n_clusters"] for r in summaries.catalog_combinations(sdf).collect()}
    assert got == want
