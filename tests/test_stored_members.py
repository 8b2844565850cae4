"""Reports on the members table of an earlier run."""

from __future__ import annotations

import pytest

from skymesh.operators.summaries import explode_members
from skymesh.plans import crossmatch, zoned
from skymesh.plans.inputs import clean

REPORTS = [
    crossmatch.object_catalog, crossmatch.judge_clusters, crossmatch.crossmatch_quality_report,
    crossmatch.complete_match_quality, crossmatch.cluster_size_histogram, crossmatch.quality_by_field,
    crossmatch.describe_members, crossmatch.collect_clusters, crossmatch.catalog_counterpart,
    crossmatch.fragmented_objects, crossmatch.catalog_pair_overlap, crossmatch.catalog_combinations,
    crossmatch.catalog_completeness, crossmatch.match_offsets_by_catalog, crossmatch.member_distance_histogram,
    zoned.quality_by_zone,
]


def refuse(*args, **kwargs):
    raise AssertionError("a match was started")


def test_photometry_and_radius_sweep(spark, tiny_dir, out_dir):
    members = crossmatch.crossmatch_detections(spark, tiny_dir, out_dir)
    rows = clean(spark, tiny_dir, "detection_id", "mag", "flags", "obs_time").join(members, "detection_id").collect()
    bands = {r.catalog_id: r.band for r in spark.read.parquet(f"{tiny_dir}/survey_catalogs.parquet").collect()}
    want = {}
    for r in sorted(rows, key=lambda r: r.catalog_id):
        flags, times, mags = want.setdefault(r.cluster_id, [0, [], []])
        want[r.cluster_id][0] = flags | (r.flags or 0)
        times.append(r.obs_time)
        if r.mag is not None and r.mag == r.mag:
            mags.append((r.catalog_id, bands.get(r.catalog_id), r.mag))
    merged = crossmatch.merged_photometry(spark, tiny_dir, members_path=f"{out_dir}/members").collect()
    assert {r.cluster_id: [r.flags, r.n_members, r.first_obs, r.last_obs, list(map(tuple, r.photometry))] for r in merged} == {
        c: [flags, len(times), min(times), max(times), mags] for c, (flags, times, mags) in want.items()
    }

    swept = {r.radius: r for r in crossmatch.match_radius_sweep(spark, tiny_dir, (0.001, 0.003)).collect()}
    quality = crossmatch.crossmatch_quality_report(spark, tiny_dir, members_path=f"{out_dir}/members").first()
    assert [swept[0.003][c] for c in ("correct", "total", "recall")] == [quality[c] for c in ("correct", "total", "recall")]
    assert swept[0.003].clusters == len(want) < swept[0.001].clusters
    assert [r for r in swept if swept[r].best] == [max(swept, key=lambda r: (swept[r].f_measure, -r))]


def test_nested_export_is_flattened_to_members(spark):
    member = "struct<catalog_id:int,detection_id:bigint,ra:double,decl:double>"
    export = spark.createDataFrame(
        [("p_0", [(1, [(1, 1, 5.0, 0.0), (2, 7, 5.1, 0.1)]), (3, [(1, 3, 6.0, None)])]), ("p_1", [])],
        f"label string, clusters array<struct<cluster_id:bigint,members:array<{member}>>>",
    )
    assert sorted(map(tuple, explode_members(export).collect())) == [
        ("p_0", 1, 1, 1, 5.0, 0.0), ("p_0", 1, 7, 2, 5.1, 0.1), ("p_0", 3, 3, 1, 6.0, None),
    ]
