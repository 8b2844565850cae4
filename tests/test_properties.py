"""Property checks on random small inputs: the grid box join equals a
filtered cross product, assignment equals sorted greedy matching, and the
cross-match keeps one detection per catalog per cluster and every detection
in exactly one cluster."""

from __future__ import annotations

import math

import brute
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from skymesh.operators.assign import assign_exclusive
from skymesh.operators.boxjoin import box_join
from skymesh.operators.matching import match_catalogs

# Positions on a coarse lattice near a cell corner and the 0/360 seam, so
# edges, exact ties and wrap cases come up often.
coord = st.integers(min_value=-40, max_value=40).map(lambda i: i * 0.0005)
point = st.tuples(
    st.sampled_from([0.0, 10.0 - 0.001, 359.99]).flatmap(lambda base: coord.map(lambda d: (base + d) % 360.0)),
    coord,
    st.integers(min_value=1, max_value=3),
)
points = st.lists(point, min_size=1, max_size=25)
SLOW = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _df(spark, pts):
    rows = [(i + 1, c, float(ra), float(de)) for i, (ra, de, c) in enumerate(pts)]
    return spark.createDataFrame(rows, "detection_id bigint, catalog_id int, ra double, decl double")


@SLOW
@given(left=points, right=points, wrap=st.booleans())
def test_box_join_equals_filtered_cross_product(spark, left, right, wrap):
    lf, rf = _df(spark, left), _df(spark, right).withColumnRenamed("detection_id", "rid")
    got = sorted(
        (r[0], r[1], round(r[2], 12))
        for r in box_join(lf, rf, 0.003, left_key="detection_id", right_key="rid", wrap_ra=wrap)
        .select("detection_id", "rid", "distance")
        .collect()
    )
    want = []
    for i, (ra1, de1, _) in enumerate(left):
        for j, (ra2, de2, _) in enumerate(right):
            dra = brute.wrap(ra1 - ra2) if wrap else ra1 - ra2
            dde = de1 - de2
            if abs(dra) <= 0.003 and abs(dde) <= 0.003:
                want.append((i + 1, j + 1, round(math.sqrt(dra * dra + dde * dde), 12)))
    assert got == sorted(want)


@SLOW
@given(
    pairs=st.lists(
        st.tuples(
            st.integers(1, 8), st.integers(1, 8), st.integers(0, 6).map(lambda d: d * 0.25)
        ),
        min_size=1,
        max_size=30,
        unique_by=lambda p: (p[0], p[1]),
    )
)
def test_assignment_equals_sorted_greedy(spark, pairs):
    df = spark.createDataFrame(
        [(a, b, d) for a, b, d in pairs], "detection_id bigint, cluster_id bigint, distance double"
    )
    got = {r[0]: (r[1], r[2]) for r in assign_exclusive(df, "detection_id", "cluster_id").collect()}
    assert got == brute.greedy([(d, b, a) for a, b, d in pairs])


@SLOW
@given(pts=points)
def test_crossmatch_invariants_and_greedy(spark, pts):
    df = _df(spark, pts)
    got = {r[0]: r[1] for r in match_catalogs(df).select("detection_id", "cluster_id").collect()}
    assert set(got) == set(range(1, len(pts) + 1))
    seen = set()
    for k, cid in got.items():
        cat = pts[k - 1][2]
        assert (cid, cat) not in seen
        seen.add((cid, cat))
    recs = [{"detection_id": i + 1, "catalog_id": c, "ra": ra, "decl": de} for i, (ra, de, c) in enumerate(pts)]
    member, _ = brute.crossmatch(recs)
    assert got == member
