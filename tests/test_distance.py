"""Distances: vectors of any length, and a custom ranking distance in the
match (it changes how candidates rank, never which pairs are in the box)."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from skymesh.operators.boxjoin import score_pairs
from skymesh.operators.matching import match_catalogs


def test_vector_distance_on_embeddings(spark, tiny_dir):
    e = spark.read.parquet(f"{tiny_dir}/embeddings.parquet").select("vec_id", "embedding")
    nxt = e.select((F.col("vec_id") - 1).alias("vec_id"), F.col("embedding").alias("other"))
    pairs = score_pairs(e.join(nxt, "vec_id"), "embedding", "other")
    rows = pairs.collect()
    assert rows
    for r in rows:
        a = np.asarray(r["embedding"], dtype=float)
        b = np.asarray(r["other"], dtype=float)
        assert math.isclose(r["distance"], float(np.sqrt(((a - b) ** 2).sum())), rel_tol=1e-12)


def test_unequal_lengths_fail(spark):
    df = spark.createDataFrame([([1.0, 2.0], [1.0])], "a array<double>, b array<double>")
    with pytest.raises(Exception):
        score_pairs(df, "a", "b").collect()


def test_custom_distance_changes_ranking_only(spark):
    # b is nearer to a by Chebyshev distance, c is nearer by the planar one.
    rows = [(1, 1, 10.0, 0.0), (2, 2, 10.0021, 0.0021), (3, 2, 10.0, 0.0025)]
    df = spark.createDataFrame(rows, "detection_id bigint, catalog_id int, ra double, decl double")

    def chebyshev(dra, ddecl):
        return F.greatest(F.abs(dra), F.abs(ddecl))

    planar = {r[0]: r[1] for r in match_catalogs(df).select("detection_id", "cluster_id").collect()}
    cheb = {r[0]: r[1] for r in match_catalogs(df, distance=chebyshev).select("detection_id", "cluster_id").collect()}
    assert planar == {1: 1, 2: 2, 3: 1}
    assert cheb == {1: 1, 2: 1, 3: 3}
