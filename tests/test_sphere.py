"""The match by angular distance against a plain greedy match with vectors."""

from __future__ import annotations

import math
import random

import brute
import pytest

from skymesh.operators.sphere import match_sphere, sphere_join

RADIUS = 0.003


def vector(ra, decl):
    a, d = math.radians(ra), math.radians(decl)
    return (math.cos(d) * math.cos(a), math.cos(d) * math.sin(a), math.sin(d))


def angle(u, v):
    cross = (u[1] * v[2] - u[2] * v[1], u[2] * v[0] - u[0] * v[2], u[0] * v[1] - u[1] * v[0])
    return math.degrees(math.atan2(math.hypot(*cross), sum(a * b for a, b in zip(u, v))))


def plain_match(records):
    """Sort all pairs of a step, take the closest first; sums of vectors as centroids."""
    sums, member = {}, {}
    for catalog in sorted({r[1] for r in records}):
        step = {r[0]: vector(*r[2:]) for r in records if r[1] == catalog}
        pairs = [(round(angle(v, s), 12), c, k) for k, v in step.items() for c, s in sums.items()]
        taken = brute.greedy(p for p in pairs if p[0] <= RADIUS)
        for k, v in step.items():
            member[k] = taken[k][0] if k in taken else k
            sums[member[k]] = tuple(a + b for a, b in zip(sums.get(member[k], (0, 0, 0)), v))
    return member


def crowded(seed):
    """Made-up records around the poles, the seam and mid declinations, a few radii apart."""
    rng = random.Random(seed)
    rows = []
    for centre_ra, centre_decl in [(0, 90), (77, -90), (0, 0), (359.999, 60), (120, 89.99), (10, -89.5), (200, -45)]:
        for _ in range(40):
            decl = centre_decl + rng.uniform(-0.01, 0.01)
            ra = centre_ra + (rng.uniform(0, 360) if abs(centre_decl) == 90 else rng.uniform(-0.01, 0.01) / math.cos(math.radians(centre_decl)))
            if abs(decl) > 90:
                decl, ra = math.copysign(180, decl) - decl, ra + 180
            rows.append((len(rows) + 1, rng.randint(1, 4), ra % 360, decl))
    rows += [(len(rows) + 1 + i, 1 + i, ra, decl) for i, (ra, decl) in enumerate([(5.0, 90.0), (185.0, 90.0), (300.0, 89.999)])]
    return rows


def matched(spark, rows):
    frame = spark.createDataFrame(rows, "detection_id long, catalog_id int, ra double, decl double")
    return {r.detection_id: r.cluster_id for r in match_sphere(frame).collect()}


def test_equals_plain_match(spark):
    rows = crowded(1)
    assert matched(spark, rows) == plain_match(rows)


def test_turning_the_sky_changes_nothing(spark):
    rows = crowded(2)
    turned = [(k, c, (ra + 123.456) % 360, decl) for k, c, ra, decl in reversed(rows)]
    assert matched(spark, rows) == matched(spark, turned)


@pytest.mark.parametrize("radius", [0.003, 1.0, 20.0])
def test_join_finds_every_pair(spark, radius):
    rng = random.Random(3)
    spots = [(i, rng.uniform(0, 360), math.degrees(math.asin(rng.uniform(-1, 1)))) for i in range(150)]
    spots += [(i + 150, (ra + rng.uniform(-1, 1) * radius) % 360, max(-90.0, min(90.0, decl + rng.uniform(-1, 1) * radius))) for i, ra, decl in spots]
    frame = spark.createDataFrame(spots, "a long, ra double, decl double")
    found = {(r.a, r.b) for r in sphere_join(frame, frame.withColumnRenamed("a", "b"), radius, left_key="a", right_key="b").collect()}
    assert found == {(i, j) for i, *p in spots for j, *q in spots if angle(vector(*p), vector(*q)) <= radius}


def test_no_records(spark):
    assert matched(spark, []) == {}
