"""Jobs whose result plain SQL can state, checked against DuckDB running that
SQL over the same tables (the small scale and the copy with odd rows)."""

from __future__ import annotations

import pytest
from compare import assert_same_rows, duckdb_frame

from skymesh.plans import catalog_files, classifier, crossmatch, ingest, priors, zoned

CASES = [
    ("duplicate_deliveries", ingest.duplicate_deliveries, ingest.DUPLICATE_DELIVERIES_SQL),
    ("late_arrivals", ingest.late_arrivals, ingest.LATE_ARRIVALS_SQL),
    ("field_density", ingest.field_density, ingest.FIELD_DENSITY_SQL),
    ("true_size_mismatch", ingest.true_size_mismatch, ingest.TRUE_SIZE_MISMATCH_SQL),
    ("catalog_summary", ingest.catalog_summary, ingest.CATALOG_SUMMARY_SQL),
    ("truth_centroids", ingest.truth_centroids, ingest.TRUTH_CENTROIDS_SQL),
    ("select_catalog", ingest.select_catalog, ingest.SELECT_CATALOG_SQL),
    ("crowded_cells", ingest.crowded_cells, ingest.CROWDED_CELLS_SQL),
    ("estimate_candidate_pairs", ingest.estimate_candidate_pairs, ingest.ESTIMATE_CANDIDATE_PAIRS_SQL),
    ("seed_clusters", crossmatch.seed_clusters, crossmatch.SEED_CLUSTERS_SQL),
    ("score_pairs", crossmatch.score_pairs, crossmatch.SCORE_PAIRS_SQL),
    ("pair_features", classifier.pair_features, classifier.PAIR_FEATURES_SQL),
    ("box_join", priors.box_join, priors.BOX_JOIN_SQL),
    ("box_join_wrap", priors.box_join_wrap, priors.BOX_JOIN_WRAP_SQL),
    ("nearest_prior_centroid", priors.nearest_prior_centroid, priors.NEAREST_PRIOR_CENTROID_SQL),
    ("unmatched_detections", priors.unmatched_detections, priors.UNMATCHED_DETECTIONS_SQL),
    ("stale_prior_centroids", priors.stale_prior_centroids, priors.STALE_PRIOR_CENTROIDS_SQL),
    ("nearest_same_catalog", priors.nearest_same_catalog, priors.NEAREST_SAME_CATALOG_SQL),
    ("read_cut_points", catalog_files.read_cut_points, zoned.READ_CUT_POINTS_SQL),
    ("assign_zones", zoned.assign_zones, zoned.ASSIGN_ZONES_SQL),
    ("label_boundaries", zoned.label_boundaries, zoned.LABEL_BOUNDARIES_SQL),
    ("flag_boundary_records", zoned.flag_boundary_records, zoned.FLAG_BOUNDARY_RECORDS_SQL),
    ("zone_edge_objects", zoned.zone_edge_objects, zoned.ZONE_EDGE_OBJECTS_SQL),
    ("boundary_pairs_missed", zoned.boundary_pairs_missed, zoned.BOUNDARY_PAIRS_MISSED_SQL),
    ("detections_per_zone", zoned.detections_per_zone, zoned.DETECTIONS_PER_ZONE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_equals_sql(spark, request, which, name, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duckdb_frame(data_dir, sql))


def test_load_detections_equals_sql(spark, odd_dir, out_dir):
    got = ingest.load_detections(spark, odd_dir, out_dir)
    assert_same_rows(got, duckdb_frame(odd_dir, ingest.LOAD_DETECTIONS_SQL))
