"""Plain-Python versions of the matching rules, used as test oracles.

They follow the rules literally (sort every candidate pair, take them
greedily) on small inputs, sharing no code with the Spark operators.
"""

from __future__ import annotations

import math
from collections import defaultdict


def clean_rows(rows):
    """rows: dicts of delivered detections. Latest revision, valid only."""
    latest = {}
    for r in rows:
        k = r["detection_id"]
        if k not in latest or r["ingest_time"] > latest[k]["ingest_time"]:
            latest[k] = r
    out = []
    for r in latest.values():
        ra, de = r["ra"], r["decl"]
        if ra is None or de is None or math.isnan(ra) or math.isnan(de):
            continue
        if 0 <= ra < 360 and -90 <= de <= 90:
            out.append(r)
    return out


def wrap(d):
    return ((d + 180.0) % 360.0) - 180.0


def greedy(pairs):
    """pairs: (distance, right, left). Accept in ascending order when both
    ends are free. Returns {left: (right, distance)}."""
    taken_l, taken_r, out = set(), set(), {}
    for dist, r, l in sorted(pairs):
        if l in taken_l or r in taken_r:
            continue
        taken_l.add(l)
        taken_r.add(r)
        out[l] = (r, dist)
    return out


def crossmatch(recs, radius=0.003, key="detection_id", by=(), wrap_ra=False, priors=None):
    """recs: dicts with key, catalog_id, ra, decl (+by). Returns
    {key: cluster_key} and the final cluster table."""
    clusters = {}  # ckey -> dict(ra, decl, n, ref, sdra, sdecl, by, first)
    if priors:
        for p in priors:
            clusters[(p["cluster_id"], 0)] = dict(
                ra=p["ra"], decl=p["decl"], n=0, ref=None, sdra=0.0, sdecl=0.0,
                by=tuple(p[b] for b in by), first=None)
    member = {}
    for cat in sorted({r["catalog_id"] for r in recs}):
        step = [r for r in recs if r["catalog_id"] == cat]
        grid = defaultdict(list)
        cell = 1 / 256
        for ck, c in clusters.items():
            grid[(math.floor((c["ra"] % 360 if wrap_ra else c["ra"]) / cell), math.floor(c["decl"] / cell), c["by"])].append(ck)
        pairs = []
        for r in step:
            bk = tuple(r[b] for b in by)
            seen = set()
            for cx in range(math.floor((r["ra"] - radius) / cell) - 1, math.floor((r["ra"] + radius) / cell) + 2):
                if wrap_ra:
                    cx = cx % round(360 / cell)
                for cy in range(math.floor((r["decl"] - radius) / cell) - 1, math.floor((r["decl"] + radius) / cell) + 2):
                    for ck in grid.get((cx, cy, bk), ()):
                        if ck in seen:
                            continue
                        seen.add(ck)
                        c = clusters[ck]
                        dra = wrap(r["ra"] - c["ra"]) if wrap_ra else r["ra"] - c["ra"]
                        dde = r["decl"] - c["decl"]
                        if abs(dra) <= radius and abs(dde) <= radius:
                            pairs.append((math.sqrt(dra * dra + dde * dde), ck, r[key]))
        acc = greedy(pairs)
        for r in step:
            k = r[key]
            if k in acc:
                ck = acc[k][0]
            else:
                ck = (k, 1) if priors is not None else k
                clusters[ck] = dict(ra=None, decl=None, n=0, ref=None, sdra=0.0, sdecl=0.0,
                                    by=tuple(r[b] for b in by), first=None)
            member[k] = ck
            c = clusters[ck]
            if c["n"] == 0:
                c["ref"] = r["ra"] if wrap_ra else 0.0
                c["first"] = k
            c["sdra"] += wrap(r["ra"] - c["ref"]) if wrap_ra else r["ra"]
            c["sdecl"] += r["decl"]
            c["n"] += 1
        for c in clusters.values():
            if c["n"] > 0:
                m = c["sdra"] / c["n"]
                c["ra"] = (c["ref"] + m) % 360.0 if wrap_ra else m
                c["decl"] = c["sdecl"] / c["n"]
    return member, clusters
