"""Shards: nearly equal, whole, gapless, and in key order."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from skymesh.llm import jobs, sharding

ROW = "doc_id long, key string, size long, shard string"


def sharded(spark, scratch, rows, shards=4):
    return sharding.with_shards(spark.createDataFrame(rows, ROW), shards, scratch).toPandas()


def check(found, rows, shards=4, off=0.05):
    assert sorted(found["doc_id"].fillna(-1)) == sorted(-1 if r[0] is None else r[0] for r in rows)
    for _, part in found.groupby("shard"):
        part = part.sort_values("slot")
        assert part["slot"].tolist() == list(range(len(part)))
        assert part["key"].fillna("").is_monotonic_increasing
    sizes = found.groupby("shard")["size"].sum().reindex(range(shards), fill_value=0)
    assert (sizes - sizes.mean()).abs().max() <= off * sizes.mean() + found["size"].max()


def test_shards_are_near_equal_and_in_key_order(spark, scratch):
    sizes = np.random.default_rng(1).pareto(1.5, 5000) * 100 + 1
    rows = [(i, f"k{i * 7919 % 5000:05d}", int(s), "") for i, s in enumerate(sizes)]
    found = sharded(spark, scratch, rows)
    check(found, rows)
    edges = found.groupby("shard")["key"].agg(["min", "max"])
    assert (edges["max"].to_numpy()[:-1] < edges["min"].to_numpy()[1:]).all()


def test_a_key_with_half_of_all_rows_is_spread_and_small_groups_stay_whole(spark, scratch):
    rows = [(i, "hot" if i % 2 else f"k{i // 6}", 10, "") for i in range(6000)]
    found = sharded(spark, scratch, rows)
    check(found, rows)
    assert found.groupby("key")["shard"].nunique().drop("hot").max() == 1
    same = [(7, "same", 10, "")] * 3000
    check(sharded(spark, scratch, same), same)


@pytest.mark.parametrize("rows", [[], [(None, None, None, "x")] * 3, [(1, "a", 1 << 40, ""), (2, None, 5, ""), (2, "", 5, ""), (3, "b", 7, "")]])
def test_odd_rows(spark, scratch, rows):
    found = sharded(spark, scratch, rows)
    check(found, rows) if found["size"].notna().any() else None
    assert len(found) == len(rows)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_documents(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    texts = {r.doc_id: (r.text or "").encode() for r in jobs.table(spark, data_dir, "documents").collect()}
    found = jobs.document_shards(spark, data_dir).collect()
    assert len(found) == jobs.table(spark, data_dir, "documents").count()
    sizes, slots = np.zeros(8), {}
    for r in found:
        sizes[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert np.ptp(sizes) <= max(r.size for r in found) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    if folder == "small_dir":
        assert all((r.size, r.text_crc32) == (len(texts[r.doc_id]) + 1, zlib.crc32(texts[r.doc_id])) for r in found)
