"""Streaming jobs: after the whole table has arrived, in shuffled order and
in several batches, each equals its batch counterpart; a stopped query
restarted on the same folders continues without loss or double counting."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pyarrow.parquet as pq
import pytest

from skymesh.operators.matching import match_catalogs
from skymesh.plans import ingest, priors
from skymesh.plans.inputs import clean
from skymesh.streaming import jobs


def split_into_files(data_dir: str, n_files: int, seed: int = 7) -> tuple[str, list[str]]:
    """Write the detections, shuffled, as ``n_files`` Parquet files of a
    fresh folder that is not yet the stream source; returns the folder and
    the file names in arrival order."""
    t = pq.read_table(f"{data_dir}/detections.parquet")
    order = np.random.default_rng(seed).permutation(t.num_rows)
    staging = tempfile.mkdtemp(prefix="skymesh-arrivals-")
    names = []
    for i in range(n_files):
        name = f"part-{i:04d}.parquet"
        pq.write_table(t.take(order[i::n_files]), f"{staging}/{name}")
        names.append(name)
    return staging, names


def deliver(staging: str, names: list[str], source: str) -> None:
    os.makedirs(source, exist_ok=True)
    for n in names:
        os.link(f"{staging}/{n}", f"{source}/{n}")


@pytest.fixture(scope="module")
def arrivals(odd_dir):
    return split_into_files(odd_dir, 6)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_ingest_equals_batch_load_and_survives_restart(spark, odd_dir, arrivals, out_dir):
    staging, names = arrivals
    source = tempfile.mkdtemp(prefix="skymesh-source-")
    deliver(staging, names[:2], source)
    jobs.stream_ingest_detections(spark, odd_dir, out_dir, source=source)
    deliver(staging, names[2:], source)
    got = jobs.stream_ingest_detections(spark, odd_dir, out_dir, source=source)
    want = ingest.load_detections(spark, odd_dir, tempfile.mkdtemp(prefix="skymesh-load-"))
    assert _rows(got, want.columns) == _rows(want, want.columns)


def written_batches(folder: str) -> list[str]:
    return sorted(n for n in os.listdir(folder) if n.startswith("batch_id="))


def test_ingest_fills_batches_and_keeps_no_state_in_memory(spark, odd_dir, arrivals, out_dir):
    staging, names = arrivals
    source = tempfile.mkdtemp(prefix="skymesh-source-")
    deliver(staging, names, source)
    jobs.stream_ingest_detections(spark, odd_dir, out_dir, source=source)
    assert written_batches(f"{out_dir}/changes") == ["batch_id=0"]
    assert not os.path.exists(f"{out_dir}/_checkpoint/state")


def test_every_invalid_row_is_quarantined_once(spark, odd_dir, arrivals, out_dir):
    staging, names = arrivals
    source = tempfile.mkdtemp(prefix="skymesh-source-")
    for part in (names[:3], names[3:]):
        deliver(staging, part, source)
        jobs.stream_ingest_detections(spark, odd_dir, out_dir, files_per_batch=2, source=source)
    delivered = spark.read.parquet(f"{odd_dir}/detections.parquet")
    invalid = delivered.where("not coalesce(ra >= 0 and ra < 360 and decl >= -90 and decl <= 90, false)")
    got = spark.read.parquet(f"{out_dir}/quarantine")
    assert sorted(r.detection_id for r in got.collect()) == sorted(r.detection_id for r in invalid.collect())


def test_field_counts_equal_batch_counts(spark, odd_dir, arrivals, out_dir):
    staging, names = arrivals
    source = tempfile.mkdtemp(prefix="skymesh-source-")
    deliver(staging, names[:3], source)
    jobs.stream_field_counts(spark, odd_dir, out_dir, source=source)
    deliver(staging, names[3:], source)
    got = jobs.stream_field_counts(spark, odd_dir, out_dir, source=source)
    c = clean(spark, odd_dir)
    want = c.groupBy("field_id", jobs.utc_day(c["ingest_time"]).alias("ingest_day")).count()
    assert _rows(got, ["field_id", "ingest_day", "n"]) == _rows(want, ["field_id", "ingest_day", "count"])
    # Each run's files fill one batch, and a batch compares with what was written, not with state of its own.
    assert written_batches(f"{out_dir}/counts") == ["batch_id=0", "batch_id=1"]
    assert not os.path.exists(f"{out_dir}/_checkpoint/state")


def test_nearest_prior_equals_batch_nearest(spark, odd_dir, arrivals, out_dir):
    staging, names = arrivals
    source = tempfile.mkdtemp(prefix="skymesh-source-")
    deliver(staging, names, source)
    got = jobs.stream_nearest_prior(spark, odd_dir, out_dir, files_per_batch=2, source=source)
    best = priors.nearest_prior_centroid(spark, odd_dir)
    want = clean(spark, odd_dir).select("detection_id").join(best, "detection_id", "left")
    cols = ["detection_id", "cluster_id", "distance"]
    assert _rows(got, cols) == _rows(want.select(*cols), cols)


def test_nearest_prior_reads_the_centroids_once_for_all_waiting_files(spark, odd_dir, arrivals, out_dir):
    staging, names = arrivals
    source = tempfile.mkdtemp(prefix="skymesh-source-")
    deliver(staging, names, source)
    jobs.stream_nearest_prior(spark, odd_dir, out_dir, source=source)
    assert written_batches(f"{out_dir}/results") == ["batch_id=0"]


def test_crossmatch_stream_equals_cold_match(spark, tiny_dir, out_dir):
    staging, names = split_into_files(tiny_dir, 4, seed=11)
    source = tempfile.mkdtemp(prefix="skymesh-source-")
    deliver(staging, names[:2], source)
    jobs.stream_crossmatch(spark, tiny_dir, out_dir, source=source)
    deliver(staging, names[2:], source)
    got = jobs.stream_crossmatch(spark, tiny_dir, out_dir, source=source)
    recs = clean(spark, tiny_dir).select("detection_id", "catalog_id", "ra", "decl")
    want = match_catalogs(recs).select("detection_id", "cluster_id", "catalog_id")
    cols = ["detection_id", "cluster_id", "catalog_id"]
    assert _rows(got, cols) == _rows(want, cols)
