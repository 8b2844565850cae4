"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix has as many words as all documents together. Each source's target follows
its weight, but no source is taken more than ``MOST_REPEATS`` times; what it can't
give goes to the others by weight. Text is taken in equal blocks of about
``BLOCK_WORDS`` words. The blocks of the whole mix go to the sources one by one,
each to the highest quotient of target and odd number (2 * blocks held + 1), and
a source's blocks go to its shards in the same way, by the words that a shard holds.

Within a shard, documents stand in a seeded random order, one after the other. The
shard's quota is taken from the front: whole passes first, then the first blocks of
one more pass. So a rerun takes the same words, and only the document on which a
quota ends is cut.

A source's number of shards grows with its size, so a hot source is spread over many
tasks. Documents without a source are a source of their own, which comes last. Null
and wordless texts have size 0 and add nothing. Without any words all targets are 0.

Every row is a document of its own, also if its ``doc_id`` is null or repeated. The
documents are read several times, so they should be a stored table.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from skymesh.llm.words import WORD_PATTERN
from skymesh.session import Scratch

BLOCK_WORDS = 32
MOST_REPEATS = 3
SHARD_WORDS = 1 << 17
MOST_SHARDS = 1 << 16


def sainte_lague(weights: np.ndarray, seats: int) -> np.ndarray:
    """Seats for each weight: every seat goes to the highest quotient weight / (2 * held + 1); ties to the first.

    Starts from the rounded shares, which are off by half a seat each at most, and moves the few seats that differ.
    """
    weights = np.asarray(weights, float)
    total = weights.sum()
    if seats <= 0 or total <= 0:
        return np.zeros(len(weights), np.int64)
    held = np.floor(weights * (seats / total) + 0.5).astype(np.int64)
    spare = seats - int(held.sum())
    if spare >= 0:
        queue = [(-w / (2 * h + 1), i) for i, (w, h) in enumerate(zip(weights, held))]
    else:
        queue = [(w / (2 * h - 1), -i) for i, (w, h) in enumerate(zip(weights, held)) if h]
    heapq.heapify(queue)
    for _ in range(abs(spare)):
        i = abs(queue[0][1])
        held[i] += 1 if spare > 0 else -1
        if held[i] or spare > 0:
            heapq.heapreplace(queue, (-weights[i] / (2 * held[i] + 1), i) if spare > 0 else (weights[i] / (2 * held[i] - 1), -i))
        else:
            heapq.heappop(queue)
    return held


def targets(sizes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Words wanted from each source: all words shared by weight, none above ``MOST_REPEATS`` times its size."""
    most = MOST_REPEATS * np.asarray(sizes, float)
    full = most == 0
    while True:
        left = sizes.sum() - most[full].sum()
        share = np.where(full, 0.0, weights)
        wanted = np.where(full, most, left * share / share.sum() if share.sum() else 0.0)
        over = ~full & (wanted > most)
        if not over.any():
            return wanted
        full |= over


def source_plan(sizes: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """``source``, ``source_size``, ``target``, ``blocks`` and ``shards`` from one (source, source_size) per source."""

    def plan(rows: pd.DataFrame) -> pd.DataFrame:
        names = rows["source"].where(rows["source"].notna(), None)
        rows = rows.iloc[sorted(range(len(rows)), key=lambda i: (names.iloc[i] is None, names.iloc[i] or ""))].reset_index(drop=True)
        size = rows["source_size"].to_numpy(float)
        target = targets(size, np.resize(np.array(weights, float), len(rows)))
        per_shard = max(SHARD_WORDS, size.sum() / MOST_SHARDS)
        return rows.assign(
            target=target,
            blocks=sainte_lague(target, math.floor(size.sum() / BLOCK_WORDS + 0.5)),
            shards=np.maximum(1, np.ceil(size / per_shard)).astype(np.int64),
        )

    return sizes.groupBy().applyInPandas(plan, "source string, source_size long, target double, blocks long, shards long")


def _shard_quotas(cells: DataFrame) -> DataFrame:
    """``held`` blocks in each shard and the ``quota`` taken from them, by source."""

    def share(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("shard").reset_index(drop=True)
        words = rows["words"].to_numpy()
        held = np.maximum(1, np.floor(words / BLOCK_WORDS + 0.5)).astype(np.int64)
        quota = np.minimum(sainte_lague(words, int(rows["blocks"].iloc[0])), MOST_REPEATS * held)
        return rows.assign(held=held, quota=quota)[["source", "shard", "words", "held", "quota"]]

    return cells.groupBy("source").applyInPandas(share, "source string, shard long, words long, held long, quota long")


def _measured(docs: DataFrame, *carried: Column) -> DataFrame:
    """``doc_id``, ``source``, ``size`` and a ``digest`` of the text for each row, and what is ``carried`` along."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    return docs.select("doc_id", F.col("source").cast("string"), size.alias("size"), F.xxhash64("text").alias("digest"), *carried)


def _drawn(rows: DataFrame, sizes: DataFrame, scratch: Scratch, weights: tuple[float, ...], seed: int) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` to measured ``rows``; ``sizes`` has the same rows, stored and with nothing carried."""
    plan = source_plan(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights)
    plan = scratch.save(plan, "plan").withColumnRenamed("source", "_source")
    key = ("doc_id", F.when(F.col("doc_id").isNull(), F.col("digest")))  # documents without an id are dealt by their text

    def dealt(measured: DataFrame) -> DataFrame:
        joined = measured.join(plan, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
        return joined.withColumn("shard", F.pmod(F.xxhash64(F.lit(seed + 1), *key), F.col("shards")))

    cells = dealt(sizes).groupBy("source", "shard").agg(F.sum("size").alias("words"), F.first("blocks").alias("blocks"))
    quotas = scratch.save(_shard_quotas(cells), "quotas").select(F.col("source").alias("_source"), F.col("shard").alias("_shard"), "words", "held", "quota")

    order = Window.partitionBy("source", "shard").orderBy(F.xxhash64(F.lit(seed), *key), "doc_id", "size", "digest").rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt(rows).withColumn("before", F.coalesce(F.sum("size").over(order), F.lit(0)))
    placed = placed.join(quotas, F.col("source").eqNullSafe(F.col("_source")) & (F.col("shard") == F.col("_shard")))
    last_pass = F.expr("(quota % held) * words div held")
    part = F.least(F.greatest(last_pass - F.col("before"), F.lit(0)), "size")
    return placed.select(*rows.columns, "source_size", "target", (F.expr("quota div held") * F.col("size") + part).alias("taken"))


def mixed_sizes(docs: DataFrame, scratch: Scratch, weights: tuple[float, ...] = (5, 2, 1), seed: int = 7) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` words of each document."""
    sizes = scratch.save(_measured(docs), "sizes")
    return _drawn(sizes, sizes, scratch, weights, seed).select("doc_id", "size", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame, scratch: Scratch, weights: tuple[float, ...] = (5, 2, 1), seed: int = 7) -> DataFrame:
    """The mix itself, with the columns of ``docs``: a row for each pass over a document; a last, partial pass has its first words."""
    sizes = scratch.save(_measured(docs), "sizes")
    drawn = _drawn(_measured(docs, F.struct(*docs.columns).alias("row")), sizes, scratch, weights, seed).where("taken > 0")
    passes = drawn.select("row.*", F.col("size").alias("_size"), F.explode(F.expr("transform(sequence(0, (taken - 1) div size), i -> least(size, taken - i * size))")).alias("_words"))
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")
    text = F.when(F.col("_words") == F.col("_size"), F.col("text")).otherwise(F.array_join(F.slice(words, 1, F.col("_words").cast("int")), " "))
    mixed = passes.withColumn("text", text)
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast("long"))
    return mixed.select(*docs.columns)
