"""Benchmark passages in documents, by greedy string tiling.

Words are compared in lower case and without punctuation. Documents and benchmark items
are joined on their seeds, the runs of ``SEED`` words; every pair that shares one is tiled:
the longest common run of unmarked words is marked first, until only runs shorter than
``SEED`` are left. Running hashes give the hash of any run in one step. No word is marked
twice. The share of the item's words that is marked doesn't depend on the order in which
its passages appear, so reordered items are found as well.

A bit table of fixed size tells tasks which seeds may be in the benchmark, so only those
leave a document; the benchmark itself is joined and never sent to every task. A shared
seed says which words the document has in its place, so documents' texts don't travel.

Null texts and items of fewer than ``SEED`` words hold nothing. Documents with equal texts
are compared once and get the same verdict; repeated items count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymesh.llm.words import WordCache, small_batches, window_hashes
from skymesh.session import Scratch

SEED = 5

#: 64-bit entries of the table of seeds that may be in the benchmark: 16 MB at most, whatever the benchmark's size.
TABLE_ENTRIES = 1 << 21

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def plain_hash(word: str) -> int:
    """Hash of a word's letters and digits; 0 for a word that has none."""
    plain = "".join(filter(str.isalnum, word.lower()))
    return xxhash.xxh3_64_intdigest(plain) | 1 if plain else 0


def plain_words(text: str | None, cache: WordCache) -> np.ndarray:
    words = (text or "").split()
    hashes = np.fromiter(map(cache.__getitem__, words), np.uint64, len(words))
    return hashes[hashes != 0]


class Tiles:
    """The words of a text, which of them are still free, and the hash of any run of them."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.free = words != 0
        powers = np.full((2, len(words) + 1), [[BASE], [INVERSE]], np.uint64)
        powers[:, 0] = 1
        self.powers, inverse = np.cumprod(powers, axis=1, dtype=np.uint64)
        self.sums = np.append(np.uint64(0), np.cumsum(words * inverse[:-1], dtype=np.uint64))

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and hashes of all runs of ``size`` free words."""
        marked = np.append(0, np.cumsum(~self.free))
        at = np.flatnonzero(marked[size:] == marked[:-size])
        return at, (self.sums[at + size] - self.sums[at]) * self.powers[at]

    def open(self, at: int, size: int) -> bool:
        """Whether a run that was free before others of its length were marked still is."""
        return bool(self.free[at] and self.free[at + size - 1])


def longest_common(a: Tiles, b: Tiles, least: int, most: int) -> int:
    """Length of the longest common run of free words from ``least`` to ``most``; less than ``least`` if there is none."""
    low = least - 1
    while low < most:
        size = (low + most + 1) // 2
        if np.isin(a.runs(size)[1], b.runs(size)[1]).any():
            low = size
        else:
            most = size - 1
    return low


def mark_common(a: Tiles, b: Tiles, size: int) -> None:
    """Mark common runs of ``size`` words, the longest there are, from the front of both texts."""
    (at_a, hash_a), (at_b, hash_b) = a.runs(size), b.runs(size)
    order = np.argsort(hash_b, kind="stable")
    at_b, hash_b = at_b[order], hash_b[order]
    first, last = (np.searchsorted(hash_b, hash_a, side) for side in ("left", "right"))
    upcoming: dict[int, int] = {}
    for k in np.flatnonzero(last > first):
        i, group = int(at_a[k]), int(first[k])
        if not a.open(i, size):
            continue
        n = upcoming.get(group, group)
        while n < last[k] and not b.open(int(at_b[n]), size):
            n += 1
        upcoming[group] = n
        if n < last[k]:
            j = int(at_b[n])
            if np.array_equal(a.words[i : i + size], b.words[j : j + size]):
                a.free[i : i + size] = b.free[j : j + size] = False


def tiled_words(item: np.ndarray, doc: np.ndarray, least: int = SEED) -> int:
    """Words of ``item`` that greedy tiling covers with runs of ``doc``; zeros in ``doc`` match nothing."""
    a, b = Tiles(item), Tiles(doc)
    size = longest_common(a, b, least, min(len(item), len(doc)))
    while size >= least:
        mark_common(a, b, size)
        size = longest_common(a, b, least, size - 1)
    return int((~a.free).sum())


def shared_words(item: np.ndarray, places: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The document's words under its shared seeds, taken from the item, with a zero at each gap."""
    known, at = np.unique(window_hashes(item, SEED).view(np.int64), return_index=True)
    steps = np.arange(SEED)
    where, pick = np.unique((places[:, None] + steps).ravel(), return_index=True)
    words = item[(at[np.searchsorted(known, seeds)][:, None] + steps).ravel()[pick]]
    return np.insert(words, np.flatnonzero(np.diff(where) > 1) + 1, np.uint64(0))


def _item_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cache = WordCache(plain_hash)
    for items in batches:
        words = [plain_words(t, cache) for t in items["text"]]
        items["words"] = [w.view(np.int64) for w in words]
        items["seeds"] = [np.unique(window_hashes(w, SEED)).view(np.int64) for w in words]
        yield items[["item", "item_id", "words", "seeds"]]


def seed_table(seeds: DataFrame) -> np.ndarray:
    """Bits of the seeds that occur; other seeds may share a bit with them."""
    entry = F.shiftrightunsigned("seed", 6).bitwiseAND(F.lit(TABLE_ENTRIES - 1)).alias("entry")
    bits = seeds.select(entry, F.expr("shiftleft(1L, cast(seed & 63 as int))").alias("bit")).groupBy("entry").agg(F.bit_or("bit").alias("bits")).toPandas()
    table = np.zeros(TABLE_ENTRIES, np.int64)
    table[bits["entry"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64)
    return table.view(np.uint64)


def _seed_hits(table: Broadcast):
    """For each text, the places and hashes of its seeds that may be in the benchmark."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordCache(plain_hash)
        bits = table.value
        for batch in small_batches(batches):
            keys, places, seeds = [], [], []
            for key, text in zip(batch["digest"].to_pylist(), batch["text"].to_pylist()):
                found = window_hashes(plain_words(text, cache), SEED)
                entry = (found >> np.uint64(6)) & np.uint64(TABLE_ENTRIES - 1)
                at = np.flatnonzero((bits[entry.astype(np.int64)] >> (found & np.uint64(63))) & np.uint64(1))
                if len(at):
                    keys.append(key)
                    places.append(at)
                    seeds.append(found[at].view(np.int64))
            lists = [pa.array(column, pa.list_(pa.int64())) for column in (places, seeds)]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), *lists], ["digest", "places", "seeds"])

    return find


def _tile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pairs in batches:
        coverage = []
        for words, places, seeds in zip(pairs["words"], pairs["places"], pairs["seeds"]):
            item = np.asarray(words, np.int64).view(np.uint64)
            coverage.append(tiled_words(item, shared_words(item, np.asarray(places), np.asarray(seeds))) / len(item))
        yield pairs[["digest", "item_id"]].assign(coverage=np.array(coverage, float))


def with_contamination(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.5, text: str = "text") -> DataFrame:
    """Add ``item_id`` and ``coverage`` of the item covered most, ``item_ids`` of all items covered to the threshold, and ``kept``.

    ``kept`` is false for documents that cover at least ``threshold`` of an item's words.
    Existing columns of these names are replaced.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "benchmark")
    numbered = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").dropna().distinct().withColumn("item", F.monotonically_increasing_id())
    items = scratch.save(numbered.mapInPandas(_item_words, "item long, item_id long, words array<long>, seeds array<long>"), "items")
    item_seeds = items.select("item", F.explode("seeds").alias("seed"))
    table = spark.sparkContext.broadcast(seed_table(item_seeds))

    digest = F.md5(F.col(text).cast("binary"))
    texts = docs.select(digest.alias("digest"), F.col(text).alias("text")).where("text is not null")
    hits = texts.mapInArrow(_seed_hits(table), "digest string, places array<long>, seeds array<long>").dropDuplicates(["digest"])
    hits = hits.select("digest", F.inline(F.arrays_zip(F.col("places").alias("place"), F.col("seeds").alias("seed"))).alias("place", "seed"))
    shared = hits.join(item_seeds, "seed").groupBy("digest", "item").agg(F.collect_list(F.struct("place", "seed")).alias("hits"))
    pairs = shared.join(items.drop("seeds"), "item").select("digest", "item_id", "words", F.col("hits.place").alias("places"), F.col("hits.seed").alias("seeds"))
    tiled = pairs.mapInPandas(_tile, "digest string, item_id long, coverage double")
    found = scratch.save(
        tiled.groupBy("digest").agg(
            F.max(F.struct("coverage", (-F.col("item_id")).alias("item"))).alias("best"),
            F.sort_array(F.collect_set(F.when(F.col("coverage") >= threshold, F.col("item_id")))).alias("item_ids"),
        ),
        "found",
    )
    judged = docs.drop("item_id", "coverage", "item_ids", "kept").withColumn("_digest", digest)
    judged = judged.join(found.withColumnRenamed("digest", "_digest"), "_digest", "left")
    return judged.withColumns({
        "item_id": -F.col("best.item"),
        "coverage": F.coalesce("best.coverage", F.lit(0.0)),
        "item_ids": F.coalesce("item_ids", F.array().cast("array<long>")),
    }).drop("_digest", "best").withColumn("kept", F.col("coverage") < threshold)
